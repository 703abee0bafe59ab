"""Helpers for inspecting Spark query plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def planned(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def executed_plan(rows: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    rows.collect()
    return planned(rows).split("== Initial Plan ==")[0]


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Record every DataFrame written to Parquet or collected to the driver within the block."""
    recorded_dfs = []
    dataframe_cls = type(spark.range(0))

    def patch_action(cls: type, action: str):
        original = getattr(cls, action)

        def record(target, *args):
            recorded_dfs.append(target._df if cls is DataFrameWriter else target)
            return original(target, *args)

        return mock.patch.object(cls, action, record)

    with patch_action(DataFrameWriter, "parquet"), patch_action(
        dataframe_cls, "collect"
    ):
        with patch_action(dataframe_cls, "toArrow"):
            yield recorded_dfs


@contextmanager
def equi_joins_only(spark: SparkSession) -> Iterator[None]:
    """Assert that plans in the block have no Cartesian products, broadcasts or non-Arrow Python UDFs.

    Automatic broadcast joins are disabled, so any remaining broadcast is a forced one.
    """
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with recorded_plans(spark) as recorded_dfs:
            yield
        plans = "".join(map(planned, recorded_dfs))
    assert plans and not re.findall("CartesianProduct|Broadcast|BatchEvalPython", plans)


def count_column_scans(plan: str, column: str) -> int:
    """Count the Parquet file scans in the plan that read the given column."""
    return len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", plan))


def get_last_join_type(rows: DataFrame) -> str:
    """Return the physical operator of the final join, with automatic broadcast joins disabled."""
    with settings(rows.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return re.search(r"\w+Join", planned(rows.select("*")))[0]
