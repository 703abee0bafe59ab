"""Find the intervals in which a rig flew outside its site's boundary or above its ceiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysweep.model.sites import with_site
from skysweep.model.telemetry import (
    get_fixes_with_duplicates,
    deduplicate_messages,
    usable,
)
from skysweep.operators.joins import lookup
from skysweep.operators.polygons import with_inside
from skysweep.operators.spells import sessionize
from skysweep.sources.tables import read_tables

_RULE_CHECKS_SQL = """
    inline(array(named_struct('rule', 'ceiling', 'broken', too_high),
                 named_struct('rule', 'boundary', 'broken', outside)))
"""


def geofence_breaches(
    telemetry: DataFrame, captures: DataFrame, sites: DataFrame
) -> DataFrame:
    """Evaluate the ceiling and boundary rules independently; an unset limit is never breached."""
    fixes = with_site(usable(get_fixes_with_duplicates(telemetry)), captures)
    fixes_with_ceiling = lookup(
        fixes, sites.select("site_id", "ceiling_m"), ["site_id"]
    )
    flagged_fixes = with_inside(fixes_with_ceiling, sites).selectExpr(
        "*", "(alt > ceiling_m) <=> true AS too_high", "inside <=> false AS outside"
    )
    rule_checks = deduplicate_messages(
        flagged_fixes, "site_id", "recv_ms", "alt", "too_high", "outside"
    ).selectExpr("*", _RULE_CHECKS_SQL)
    return (
        sessionize(
            rule_checks, ["capture_id", "site_id", "rule"], "broken", {"alt": F.max}
        )
        .where("broken")
        .selectExpr(
            "capture_id",
            "rule",
            "first_seq",
            "last_seq",
            "site_id",
            "start_ms",
            "end_ms",
            "length AS fixes",
            "alt AS max_alt",
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return geofence_breaches(
        *read_tables(spark, data_dir, "telemetry", "captures", "sites")
    )
