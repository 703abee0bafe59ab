"""Helpers for idempotent micro-batch processing with ``foreachBatch``."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skysweep.filesystem import FileSystem
from skysweep.sinks.store import Store, Table


def for_each_batch(
    stream: DataFrame,
    out_dir: str,
    every: str | None,
    handler: Callable[[DataFrame, int], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each prepared, cached batch and its ID.

    A failed batch is replayed with the same ID.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(prepare(_rebind_to_session(batch, spark))) as prepared:
            # Consume the whole batch to commit streaming state, even if the handler reads only part.
            prepared.count()
            handler(prepared, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{out_dir}/_checkpoint").start()


def make_merge_handler(
    store: Store, merge: Callable[[Store, DataFrame], object]
) -> Callable[[DataFrame, int], None]:
    """Return a handler that merges each batch into the store exactly once."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        if not store.has_batch(batch_id):
            with store.load(batch_id):
                merge(store, batch)

    return handle_batch


def make_append_handler(store: Store, table: Table) -> Callable[[DataFrame, int], None]:
    """Return a handler that appends each batch's partial results to the table exactly once."""
    return make_merge_handler(store, lambda _, batch: store.append(table, batch))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def batch_partition_path(table: str, batch_id: int) -> str:
    """Return a batch's partition path in an append-only table. A replay overwrites only that path."""
    return f"{table}/batch={batch_id}"


def read_appended(
    spark: SparkSession, out_dir: str, table: str, schema: str
) -> DataFrame:
    """Read all batches of an append-only table, or an empty DataFrame if none exist yet."""
    table_path = f"{out_dir}/{table}"
    paths = [table_path] if FileSystem(spark, table_path).exists(table_path) else []
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def _rebind_to_session(batch: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a batch to ``spark``: a stateful query's session disables AQE, which skewed joins need."""
    view_name = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
