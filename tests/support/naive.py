"""Pure-Python helpers for brute-force reference implementations of the jobs."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable

from skysweep.specs import with_shared_ctes
from tests.support.compare import query


def query_rows(data_dir: str, sql: str) -> list[dict]:
    """Return the rows of a query that may reference shared CTEs such as ``site_samples``."""
    return query(data_dir, with_shared_ctes(sql)).to_pylist()


def group_by(
    rows: Iterable[dict], *keys: str, value: Callable = lambda row: row
) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(value(row))
    return dict(groups)


def distance_m(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    phi1 = math.radians(lat1)
    phi2 = math.radians(lat2)
    delta_lon = math.radians(lon2 - lon1)
    haversine = (
        math.sin((phi2 - phi1) / 2) ** 2
        + math.cos(phi1) * math.cos(phi2) * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))
