"""Report the receiver position and each transmitter's signal strength per capture and second."""

from pyspark.sql import DataFrame, SparkSession

from skysweep.model.packets import require_packets
from skysweep.model.report import REPORT_SCHEMA, build_survey_report
from skysweep.schemas import conform_to_schema
from skysweep.sinks.store import Store, Table
from skysweep.sources.tables import validate_table_schema, read_tables
from skysweep.workspace import new_scratch_path

REPORT = Table("report", REPORT_SCHEMA, key=["capture_id"])


def store_report(packets: DataFrame, devices: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the report rows of the input captures, leaving other captures unchanged."""
    packets = conform_to_schema(packets, "packets")
    devices = conform_to_schema(devices, "devices")
    require_packets(packets)
    store = Store(packets.sparkSession, out_dir)
    with store.load():
        capture_ids = packets.select("capture_id").distinct()
        store.replace(REPORT, build_survey_report(packets, devices), capture_ids)
    return store.read(REPORT)


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    for table in ("packets", "devices"):
        validate_table_schema(spark, data_dir, table)
    packets, devices = read_tables(spark, data_dir, "packets", "devices")
    return store_report(packets, devices, out_dir or new_scratch_path(spark, "report"))
