"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, current_timestamp, unix_millis

from skysweep.schemas import TABLES, conform_to_schema, to_ddl

# These tables hold highly compressible text, so a default-sized split takes minutes to parse.
_PARSE_HEAVY_TABLES = ("devices", "nmea_lines")


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_files(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read files in any Spark-supported format with the declared schema of ``table``."""
    return spark.read.schema(to_ddl(TABLES[table])).format(file_format).load(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning parse-heavy tables that have few splits."""
    df = read_files(spark, table_path(data_dir, table), table)
    return _repartition_to_cores(df) if table in _PARSE_HEAVY_TABLES else df


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def validate_table_schema(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise if a stored column is mistyped or missing; a missing one would be read as null."""
    conform_to_schema(spark.read.parquet(table_path(data_dir, table)), table)


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream the files arriving in ``folder`` with the declared schema of ``table``.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits micro-batch size.
    """
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    return reader.options(**options).format(file_format).load(folder)


def fill_arrival_time(telemetry: DataFrame) -> DataFrame:
    """Fill null ``recv_ms`` values with the current time.

    In a stream this is the micro-batch timestamp, which Spark preserves when replaying the batch.
    """
    now = unix_millis(current_timestamp())
    return telemetry.withColumn("recv_ms", coalesce("recv_ms", now))


def _repartition_to_cores(df: DataFrame) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > cores:
        return df
    return df.repartition(cores, "capture_id", "seq")
