"""Load the reference SQL queries that specify each job's output.

A job whose result can be expressed in SQL has a ``.sql`` file next to its module. The queries use
DuckDB's dialect, are not written for scale, and serve as documentation that the tests execute.
"""

import re
from pathlib import Path
from types import ModuleType

# Shared CTEs in dependency order, each defined by a .sql file in the model package.
_SHARED_CTES = (
    "clean_packets",
    "valid_packets",
    "samples",
    "site_samples",
    "register",
    "ranged_samples",
    "device_documents",
    "device_members",
    "device_records",
    "names",
    "labelled",
    "track",
    "report",
    "fixes",
    "usable_fixes",
    "smoothed_fixes",
    "flight_fixes",
    "judged_lines",
    "sentence_fixes",
    "usable_sentence_fixes",
    "position_readings",
    "true_places",
    "capture_originals",
    "boundary_edges",
)


def load_job_sql(job: ModuleType) -> str:
    """Load the ``.sql`` file next to a job's module and prepend the shared CTEs it needs."""
    return with_shared_ctes(Path(job.__file__).with_suffix(".sql").read_text())


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` references, directly or transitively."""
    ctes = []
    for cte_name in reversed(_SHARED_CTES):
        if any(re.search(rf"(FROM|JOIN) {cte_name}\b", sql) for sql in (query, *ctes)):
            body = (Path(__file__).parent / "model" / f"{cte_name}.sql").read_text()
            ctes.insert(0, f"{cte_name} AS (\n{body})")
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"
