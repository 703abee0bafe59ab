"""Parse timestamped fixes from NMEA logs, for flights whose telemetry was not retained.

An RMC sentence provides time, position, speed and heading. Altitude comes from the preceding
line, if that line is the GGA sentence for the same fix.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, split, when

from skysweep.functions.clock import to_unix_seconds
from skysweep.functions.nmea import classify_line, extract_sentence_body
from skysweep.model.telemetry import usable
from skysweep.operators.ordered import previous, scan, seq_block
from skysweep.sources.tables import read_table

_NUMBER_PATTERN = r"\d+(?:\.\d+)?"
_POSITION_PATTERN = rf"{_NUMBER_PATTERN},[NS],{_NUMBER_PATTERN},[EW]"
_RMC_PATTERN = rf"\A\$GPRMC,\d{{6}},A,{_POSITION_PATTERN},{_NUMBER_PATTERN},{_NUMBER_PATTERN},\d{{6}}(,[^,]*){{3}}\z"
_GGA_PATTERN = rf"\A\$GPGGA(,[^,]*){{8}},-?{_NUMBER_PATTERN}(,[^,]*){{5}}\z"


def nmea_log_to_fixes(lines: DataFrame) -> DataFrame:
    lines_with_block = lines.fillna({"line": ""}).withColumn("block", seq_block())
    line_pairs = scan(
        lines_with_block, ["capture_id"], ["seq"], line_before=previous("line")
    )
    sentences = line_pairs.where(_is_valid_sentence("line", _RMC_PATTERN)).select(
        "capture_id",
        "seq",
        _split_sentence_fields("line").alias("rmc"),
        when(
            _is_valid_sentence("line_before", _GGA_PATTERN),
            _split_sentence_fields("line_before"),
        ).alias("gga"),
    )
    iso_date = expr("regexp_replace(get(rmc, 9), '(..)(..)(..)', '20$3-$2-$1')")
    is_same_fix = "gga[1] = rmc[1] AND slice(gga, 3, 4) = slice(rmc, 4, 4)"
    return (
        sentences.withColumn("ts_sec", to_unix_seconds(iso_date, get("rmc", 1)))
        .where("ts_sec IS NOT NULL")
        .selectExpr(
            "capture_id",
            "seq",
            "ts_sec",
            # Use get and try_cast: a filter on lat or lon may be pushed ahead of line validation.
            "0 + if(get(rmc, 4) = 'S', -1, 1) * try_cast(get(rmc, 3) AS double) AS lat",
            "0 + if(get(rmc, 6) = 'W', -1, 1) * try_cast(get(rmc, 5) AS double) AS lon",
            f"if({is_same_fix}, double(gga[9]), NULL) AS alt",
            "double(rmc[7]) AS knots",
            "double(rmc[8]) AS heading",
        )
    )


def usable_sentence_fixes(lines: DataFrame) -> DataFrame:
    """Return the fixes that have a satellite lock, adding ``recv_ms`` to match telemetry fixes."""
    return usable(nmea_log_to_fixes(lines)).withColumn("recv_ms", col("ts_sec") * 1000)


def _is_valid_sentence(line_col: str, pattern: str) -> Column:
    return col(line_col).rlike(pattern) & (classify_line(line_col) == "ok")


def _split_sentence_fields(line_col: str) -> Column:
    return split(extract_sentence_body(line_col), ",")


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return nmea_log_to_fixes(read_table(spark, data_dir, "nmea_lines"))
