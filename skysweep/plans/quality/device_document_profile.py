"""Profile the keys, value types and parse errors of the device JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    inline,
    isnull,
    length,
    when,
)

from skysweep.functions.documents import json_error_reason, json_field_types
from skysweep.sources.tables import read_table


def device_document_profile(devices: DataFrame) -> DataFrame:
    """Count documents by JSON key and value type.

    Unparseable documents are counted under a null ``json_key``, with the error reason as ``kind``.
    """
    error_entry = expr("array(named_struct('json_key', string(NULL), 'kind', defect))")
    profile_entries = when(isnull("defect"), json_field_types("device")).otherwise(
        error_entry
    )
    return (
        devices.withColumn("defect", json_error_reason("device"))
        .withColumn("bytes", length("device").cast("long"))
        .select("capture_id", "bytes", inline(profile_entries))
        .groupBy("json_key", "kind")
        .agg(
            count("*").alias("documents"),
            count_distinct("capture_id").alias("captures"),
            F.max("bytes").alias("max_bytes"),
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_document_profile(read_table(spark, data_dir, "devices"))
