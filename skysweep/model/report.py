"""Build the survey report: receiver position and per-transmitter signal strength for each second.

The long format, with one row per second and series, scales to large inputs. Signals are shuffled
once, partitioned by time block, and labels are only built after aggregation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    first,
    isnull,
    last,
    lit,
    max_by,
    struct,
    when,
)

from skysweep.functions.clock import utc_date, utc_time
from skysweep.functions.radio import MISSING, format_signal_label, wifi_channel
from skysweep.functions.units import PACKET_DEGREE_FACTOR, packet_degrees
from skysweep.model.devices import with_ssid, device_names
from skysweep.model.packets import IS_VALID, valid_packets
from skysweep.operators.groups import repartition_across_cluster
from skysweep.operators.joins import drop_null_keys
from skysweep.operators.ordered import (
    hour_block,
    last_non_null,
    running_count,
    scan,
    total_count,
)

SECOND_KEYS = ("capture_id", "ts_sec")
SERIES_KEYS = ("sourcemac", "channel", "mhz")
POSITION_COLUMNS = ("latitude", "longitude", "altitude", "heading")
LEADING_COLUMNS = ("date", "time", *POSITION_COLUMNS)
REPORT_COLUMNS = (*SECOND_KEYS, "label", *LEADING_COLUMNS, "signal")
REPORT_SCHEMA = (
    "capture_id string, ts_sec long, label string, date date, time string, latitude double, "
    "longitude double, altitude double, heading double, signal long"
)

# Headers of the leading columns in a wide-format report.
LEADING_HEADERS = ("Date", "Time", "Latitude", "Longitude", "Altitude", "Heading")


def build_survey_report(
    packets: DataFrame, devices: DataFrame, degree_factor: float = PACKET_DEGREE_FACTOR
) -> DataFrame:
    """Build the long-format report. Use ``degree_factor=1`` if packets are already in degrees."""
    track = forward_fill(
        build_track_per_second(position_readings(packets, degree_factor))
    )
    return build_report_from_track(track, packets, devices)


def build_report_from_track(
    track: DataFrame, packets: DataFrame, devices: DataFrame
) -> DataFrame:
    """Build the long-format report from a forward-filled track.

    ``track`` must have a row for every second that has valid packets.
    """
    series = with_series_keys(packets).withColumn("hour", hour_block())
    senders = series.select("capture_id", "hour", "sourcemac").distinct()
    ssids = with_ssid(senders, device_names(devices))
    report = build_report_blocks(
        series, ssids, track.withColumn("hour", hour_block()), "hour"
    )
    return report.select(*REPORT_COLUMNS)


def with_series_keys(packets: DataFrame) -> DataFrame:
    """Return the valid packets with ``channel`` and ``mhz``, which identify a sender's series."""
    return valid_packets(packets).withColumns(
        {"channel": wifi_channel("frequency"), "mhz": col("frequency") / 1000}
    )


def aggregate_peak_signal(
    series: DataFrame,
    keys: tuple[str, ...] = SERIES_KEYS,
    passthrough_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Return the maximum ``signal`` per series and second, or null if none was logged.

    ``passthrough_cols`` are kept in the output and must be constant per series and second.
    """
    max_exprs = (F.max(name).alias(name) for name in ("signal", *passthrough_cols))
    return series.groupBy(*SECOND_KEYS, *keys).agg(*max_exprs)


def with_label(series: DataFrame, ssids: DataFrame) -> DataFrame:
    """Add ``ssid`` and ``label``."""
    return with_ssid(series, ssids).withColumn(
        "label", format_signal_label("ssid", *SERIES_KEYS)
    )


def position_readings(
    packets: DataFrame, degree_factor: float = PACKET_DEGREE_FACTOR
) -> DataFrame:
    """Return the position columns of each valid packet.

    Each has a matching ``_seq`` column that holds the packet's ``seq``, or null for a null value.
    """
    coordinates = packet_degrees("lat", degree_factor), packet_degrees(
        "lon", degree_factor
    )
    positions = valid_packets(packets).select(
        *SECOND_KEYS, "seq", *coordinates, "alt", "heading"
    )
    return positions.toDF(*SECOND_KEYS, "seq", *POSITION_COLUMNS).selectExpr(
        *SECOND_KEYS,
        *POSITION_COLUMNS,
        *(f"nvl2({name}, seq, NULL) AS {name}_seq" for name in POSITION_COLUMNS),
    )


def build_track_per_second(readings: DataFrame, *block_cols: str) -> DataFrame:
    """Return the latest non-null value per second, independently for each position column.

    The output has the same columns as the input, so tracks from separate loads can be merged.
    ``block_cols`` are time block columns added to the grouping keys, which avoids a shuffle when
    the input is already partitioned by them.
    """
    return readings.groupBy(*SECOND_KEYS, *block_cols).agg(
        *(expr(f"max_by({name}, {name}_seq) AS {name}") for name in POSITION_COLUMNS),
        *(expr(f"max({name}_seq) AS {name}_seq") for name in POSITION_COLUMNS),
    )


def forward_fill(
    track: DataFrame, columns: tuple[str, ...] = POSITION_COLUMNS
) -> DataFrame:
    """Fill nulls in each column with the most recent non-null value from the same capture."""
    with_blocks = track.select(*SECOND_KEYS, hour_block().alias("block"), *columns)
    filled = scan(
        with_blocks,
        ["capture_id"],
        ["ts_sec"],
        **{name: last_non_null(name) for name in columns},
    )
    return filled.drop("block")


def with_date_and_time(track: DataFrame) -> DataFrame:
    return track.withColumns({"date": utc_date("ts_sec"), "time": utc_time("ts_sec")})


def build_report_blocks(
    series: DataFrame, ssids: DataFrame, track: DataFrame, block_col: str
) -> DataFrame:
    """Return labelled peak signals with date, time and position, in time order within each block.

    Every input must have ``block_col``, which identifies a time range within a capture. ``ssids``
    gives the ``ssid`` of each block's senders. ``track`` has one row per second, or several if it
    has ``_seq`` columns. A track row with a null timestamp holds its block's initial position.

    SSIDs and positions are unioned with the signals and forward-filled with window functions. This
    takes a single shuffle and avoids duplicating labels and positions in the shuffled data.
    """
    combined = (
        series.select(block_col, *SECOND_KEYS, *SERIES_KEYS, "signal")
        .unionByName(ssids, allowMissingColumns=True)
        .unionByName(track, allowMissingColumns=True)
    )
    position_aggs = (
        (max_by(name, f"{name}_seq") if f"{name}_seq" in track.columns else F.max(name))
        for name in POSITION_COLUMNS
    )
    running_window = Window.rowsBetween(Window.unboundedPreceding, 0)
    sender_window = running_window.partitionBy(
        block_col, "capture_id", "sourcemac"
    ).orderBy("ts_sec")
    block_window = running_window.partitionBy(block_col, "capture_id").orderBy(
        "ts_sec", "sourcemac"
    )
    is_track_row = isnull("sourcemac")
    date_time = struct(
        utc_date("ts_sec").alias("date"), utc_time("ts_sec").alias("time")
    )
    return (
        repartition_across_cluster(
            drop_null_keys(combined, ["capture_id"]), block_col, "capture_id"
        )
        .groupBy(block_col, "capture_id", "sourcemac", "ts_sec", "channel", "mhz")
        .agg(
            F.max("signal").alias("signal"),
            F.max("ssid").alias("ssid"),
            *(agg.alias(name) for agg, name in zip(position_aggs, POSITION_COLUMNS)),
        )
        .withColumn("ssid", coalesce(first("ssid").over(sender_window), lit(MISSING)))
        .withColumn("clock", when(is_track_row, date_time))
        .withColumns(
            {
                name: last(name, True).over(block_window)
                for name in ("clock", *POSITION_COLUMNS)
            }
        )
        .where(IS_VALID)
        .withColumn("label", format_signal_label("ssid", *SERIES_KEYS))
        .select(
            block_col,
            *SECOND_KEYS,
            *SERIES_KEYS,
            "label",
            "clock.*",
            *POSITION_COLUMNS,
            "signal",
        )
    )


def with_detection_order(
    first_seen: DataFrame, group_col: str, series_col: str
) -> DataFrame:
    """Number the series in each group by ``first_ts`` to set their column order in wide output.

    Adds the 1-based ``column_no`` and ``columns``, the number of series in the group.
    """
    with_blocks = first_seen.withColumn("block", hour_block("first_ts"))
    order_cols = ["first_ts", series_col]
    numbered = scan(
        with_blocks,
        [group_col],
        order_cols,
        column_no=running_count(),
        columns=total_count(),
    )
    return numbered.drop("block")


def build_report_legend(packets: DataFrame, devices: DataFrame) -> DataFrame:
    """List each capture's wide-report signal columns with series, ``label`` and ``packets``."""
    grouped = with_series_keys(packets).groupBy("capture_id", *SERIES_KEYS)
    series_stats = grouped.agg(
        F.min("ts_sec").alias("first_ts"), count("*").alias("packets")
    )
    return with_detection_order(
        with_label(series_stats, device_names(devices)), "capture_id", "label"
    )


def pivot_report(report: DataFrame, most_labels: int = 2000) -> DataFrame:
    """Pivot a long-format report to one column per label, for inspecting a few flights.

    A DataFrame cannot be arbitrarily wide, so this raises ``ValueError`` if there are more than
    ``most_labels`` labels. The CSV export has no such limit.
    """
    first_seen = report.groupBy("label").agg(F.min("ts_sec").alias("first_ts"))
    labels = [
        row.label
        for row in first_seen.orderBy("first_ts", "label").take(most_labels + 1)
    ]
    if len(labels) > most_labels:
        raise ValueError(
            f"More than {most_labels} labels: use the long report or the CSV export."
        )
    # Labels contain dots and may differ only in case, so pivot on their index and rename last.
    column_no = array_position(lit(labels).cast("array<string>"), col("label"))
    return (
        report.withColumn("column_no", column_no)
        .groupBy(*SECOND_KEYS, *LEADING_COLUMNS)
        .pivot("column_no", list(range(1, len(labels) + 1)))
        .agg(F.max("signal").cast("double"))
        .orderBy(*SECOND_KEYS)
        .drop("ts_sec")
        .toDF("capture_id", *LEADING_HEADERS, *labels)
    )
