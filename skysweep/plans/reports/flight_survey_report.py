"""Build a flight's survey report from raw messages and packets, using telemetry positions.

Stored packet positions were serialized in a text format that corrupts large longitudes. Using
the autopilot's positions avoids that.
"""

from pyspark.sql import DataFrame, SparkSession

from skysweep.model import report
from skysweep.model.geotags import FIX_VALUES, get_surrounding_fixes
from skysweep.model.packets import require_packets, valid_packets
from skysweep.model.telemetry import get_fixes_with_duplicates
from skysweep.operators.joins import hashed_lookup
from skysweep.plans.quality.malformed_messages import malformed_messages
from skysweep.sinks.tables import quarantine, write_table
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize, new_scratch_path, run_concurrently


def build_flight_report(
    telemetry: DataFrame, packets: DataFrame, devices: DataFrame, out_dir: str
) -> DataFrame:
    """Write ``malformed``, ``geotagged_packets`` and ``report``, and return the report table."""
    require_packets(packets)
    untagged_packets = valid_packets(packets).drop(*FIX_VALUES)
    track = materialize(
        get_surrounding_fixes(
            untagged_packets, get_fixes_with_duplicates(telemetry)
        ).selectExpr(
            *report.SECOND_KEYS,
            *(
                f"earlier.{field} AS {name}"
                for field, name in zip(FIX_VALUES, report.POSITION_COLUMNS)
            ),
        )
    )
    report_rows = report.build_report_from_track(track, packets, devices)
    geotagged = hashed_lookup(untagged_packets, track, report.SECOND_KEYS)
    report_table, _, _ = run_concurrently(
        packets.sparkSession,
        lambda: write_table(report_rows, out_dir, "report"),
        lambda: write_table(geotagged, out_dir, "geotagged_packets"),
        lambda: quarantine(malformed_messages(telemetry), out_dir, "malformed"),
    )
    return report_table


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    tables = read_tables(spark, data_dir, "telemetry", "packets", "devices")
    return build_flight_report(
        *tables, out_dir or new_scratch_path(spark, "flight-report")
    )
