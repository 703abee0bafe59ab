"""Convert the fleet's telemetry stream to NMEA sentences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skysweep.model.sentences import to_sentences, write_sentence_files
from skysweep.model.telemetry import malformed
from skysweep.sinks.tables import quarantine, write_table
from skysweep.sinks.text_files import TextFiles
from skysweep.streaming.fixes import (
    SpeedState,
    new_messages,
    smoothed_fixes,
    with_telemetry_state,
)
from skysweep.streaming.runner import (
    batch_partition_path,
    cached,
    for_each_batch,
    read_appended,
)
from skysweep.workspace import run_concurrently


def start(
    telemetry: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Write ``text/<capture>.<batch>.nmea`` per batch. Read a capture's files in name order."""

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        rejected = malformed(messages.where("past_gate").select(*telemetry.columns))
        suffix = f".{batch_id:09d}.nmea"
        manifest_path = batch_partition_path("files", batch_id)
        text_sink = TextFiles(out_dir, "text", suffix, manifest_path, adding=True)
        with cached(to_sentences(smoothed_fixes(messages))) as sentences:
            run_concurrently(
                messages.sparkSession,
                lambda: write_table(
                    sentences, out_dir, batch_partition_path("sentences", batch_id)
                ),
                lambda: write_sentence_files(sentences, text_sink, messages),
                lambda: quarantine(
                    rejected, out_dir, batch_partition_path("malformed", batch_id)
                ),
            )

    stream = with_telemetry_state(telemetry, SpeedState)
    return for_each_batch(stream, out_dir, every, write_batch, prepare=new_messages)


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "capture_id string, seq long, pos int, sentence string"
    return read_appended(spark, out_dir, "sentences", schema)
