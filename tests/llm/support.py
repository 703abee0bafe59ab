"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from skysweep.llm.tables import SCHEMAS
from skysweep.specs import load_job_sql
from tests.support.compare import assert_matches_sql

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' internal columns, plus some that require escaping.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "key",
    "size",
    "block",
    "words",
    "n_words",
    "copies",
    "rate",
    "a.b",
    "x`y",
)


def random_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a JVM-backed DataFrame that can be read without a Python worker."""
    return spark.createDataFrame(
        spark.createDataFrame(list(rows), schema).toArrow(), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        "'kept' AS `" + name.replace("`", "``") + "`" for name in CONFLICTING_COLUMNS
    )
    return df.selectExpr("*", *extra_columns)


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "kept" for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_matches_reference_sql(
    spark: SparkSession, operator: ModuleType, data_dir: str
) -> None:
    views_sql = "".join(
        f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet';" for name in SCHEMAS
    )
    assert_matches_sql(
        operator.run(spark, data_dir), data_dir, views_sql + load_job_sql(operator)
    )
