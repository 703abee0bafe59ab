"""Write plain Parquet tables to a job's output directory."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skysweep.filesystem import FileSystem

_log = logging.getLogger(__name__)


def archive_existing_output(spark: SparkSession, out_dir: str, name: str) -> None:
    """Move any existing output ``name`` to ``_replaced`` so it is kept but not read as current."""
    filesystem = FileSystem(spark, out_dir)
    if filesystem.exists(f"{out_dir}/{name}"):
        suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        filesystem.make_folder(f"{out_dir}/_replaced")
        filesystem.move(
            f"{out_dir}/{name}",
            f"{out_dir}/_replaced/{name.replace('/', '-')}-{suffix}",
        )


def write_table(
    df: DataFrame, out_dir: str, name: str, *partition_by: str
) -> DataFrame:
    """Archive any previous version of table ``name``, write the new one and read it back."""
    path = f"{out_dir}/{name}"
    archive_existing_output(df.sparkSession, out_dir, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def quarantine(df: DataFrame, out_dir: str, name: str) -> int:
    """Write rejected rows to a quarantine table and return the row count, warning if nonzero."""
    observation = Observation()
    write_table(df.observe(observation, F.count("*").alias("rows")), out_dir, name)
    count = observation.get.get("rows", 0)
    if count:
        _log.warning("Set %d rows aside in %s/%s", count, out_dir, name)
    return count
