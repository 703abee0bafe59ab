"""Convert logged autopilot messages to the GGA and RMC sentences that a rig's logger reads."""

from pyspark.sql import DataFrame, SparkSession

from skysweep.model.sentences import to_sentences, write_sentence_files
from skysweep.plans.navigation.telemetry_fixes import telemetry_fixes
from skysweep.plans.quality.malformed_messages import malformed_messages
from skysweep.sinks.tables import quarantine, write_table
from skysweep.sinks.text_files import TextFiles
from skysweep.sources.tables import read_files, fill_arrival_time, table_path
from skysweep.workspace import new_scratch_path, run_concurrently


def convert_log(
    spark: SparkSession, telemetry_path: str, out_dir: str, form: str = "parquet"
) -> DataFrame:
    """Write ``text/<capture>.nmea`` and the ``malformed`` messages, and return the sentences.

    Missing arrival times default to the current time.
    """
    telemetry = fill_arrival_time(read_files(spark, telemetry_path, "telemetry", form))
    sentences, _ = run_concurrently(
        spark,
        lambda: write_table(
            to_sentences(telemetry_fixes(telemetry)), out_dir, "sentences"
        ),
        lambda: quarantine(malformed_messages(telemetry), out_dir, "malformed"),
    )
    write_sentence_files(sentences, TextFiles(out_dir, "text", ".nmea"))
    return sentences


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_scratch_path(spark, "nmea")
    return convert_log(spark, table_path(data_dir, "telemetry"), out_dir)
