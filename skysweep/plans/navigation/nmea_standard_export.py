"""Export fixes as standard NMEA (degrees and minutes), which parses correctly at any longitude."""

from pyspark.sql import DataFrame, SparkSession

from skysweep.model.sentences import to_sentences, write_sentence_files
from skysweep.model.telemetry import usable
from skysweep.plans.navigation.telemetry_fixes import telemetry_fixes
from skysweep.sinks.tables import write_table
from skysweep.sinks.text_files import TextFiles
from skysweep.sources.tables import read_table
from skysweep.workspace import new_scratch_path


def export_standard_nmea(telemetry: DataFrame, out_dir: str) -> DataFrame:
    """Write ``text/<capture>.nmea`` and return the sentences.

    Fixes without a usable position are not exported, but still contribute to the average speed.
    """
    fixes = usable(telemetry_fixes(telemetry))
    sentences = write_table(to_sentences(fixes, standard=True), out_dir, "sentences")
    write_sentence_files(sentences, TextFiles(out_dir, "text", ".nmea"))
    return sentences


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    telemetry = read_table(spark, data_dir, "telemetry")
    return export_standard_nmea(
        telemetry, out_dir or new_scratch_path(spark, "standard-nmea")
    )
