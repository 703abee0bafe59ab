"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skysweep.filesystem import FileSystem
from skysweep.session import is_local_mode

_RUN_FOLDER = f"skysweep-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _create_temp_folder()


@functools.cache
def _create_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="skysweep-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's scratch folder."""
    return f"{get_shared_folder(spark)}/{_RUN_FOLDER}/{prefix}-{uuid.uuid4().hex[:12]}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Remove this run's scratch folders. DataFrames that read from them stop working."""
    root = get_shared_folder(spark)
    FileSystem(spark, root).remove(f"{root}/{_RUN_FOLDER}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Besides truncating the lineage, this gives the optimizer accurate size statistics, so
    downstream joins broadcast the table only if it is actually small.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
