import csv
import io
import json
import math
import random
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, split, transform

from skysweep.functions import (
    clock,
    csv_text,
    decimals,
    documents,
    geo,
    nmea,
    radio,
    sparse,
)
from tests.support import naive


@pytest.fixture(scope="module")
def apply(spark):
    """Return a function that evaluates expressions over a column ``v`` of the given values."""

    def evaluate(values, *expressions):
        table = pa.table({"n": range(len(values)), "v": values})
        rows = (
            spark.createDataFrame(table)
            .select("n", *expressions)
            .orderBy("n")
            .collect()
        )
        return [row[1] if len(row) == 2 else tuple(row[1:]) for row in rows]

    return evaluate


def test_maps_frequency_to_band_and_channel(apply):
    known = {
        2412000.0: ("2.4", 1),
        2416999.0: ("2.4", 1),
        2437000.0: ("2.4", 6),
        2472000.0: ("2.4", 13),
        5180000.0: ("5", 36),
        5825000.0: ("5", 165),
        5955000.0: ("6", 1),
        7115000.0: ("6", 233),
    }
    unknown = [
        2411999.0,
        2472001.0,
        2484000.0,
        5179999.0,
        5935000.0,
        0.0,
        2412.0,
        None,
        math.nan,
    ]
    actual = apply([*known, *unknown], radio.wifi_band("v"), radio.wifi_channel("v"))
    assert actual == [*known.values(), *[(None, None)] * len(unknown)]


@pytest.mark.parametrize("places", [1, 5])
def test_format_decimal_matches_printf(apply, places):
    rng = random.Random(places)
    values = [hundredths / 100 for hundredths in range(-500, 36_000, 5)]
    values += [rng.randrange(-36_000_000, 36_000_000) * 50 / 1e7 for _ in range(20_000)]
    values += [0.15, 12.25, -0.04, 0.999996, 2**62 / 1000, 1e-300]
    assert apply(values, decimals.format_decimal("v", places)) == [
        f"{v:.{places}f}" for v in values
    ]


def test_plain_decimals_avoids_scientific_notation(apply):
    values = [2437.0, 2.412, 0.0, 1e7, -12345678.9, 2.412e10, 5e-4, -1.25e-7, 1e-3]
    expected = [format(Decimal(repr(value)), "f") for value in values]
    assert apply(values, decimals.plain_decimals("v")) == expected


def test_utc_functions_ignore_session_time_zone(apply):
    los_angeles_dst_gap = int(datetime(2024, 3, 10, 2, 30, tzinfo=UTC).timestamp())
    seconds = [los_angeles_dst_gap, 0, -1, 1_704_067_199, 1_709_164_800]
    timestamps = [datetime.fromtimestamp(second, UTC) for second in seconds]
    actual = apply(
        seconds,
        clock.utc_date("v"),
        clock.utc_time("v"),
        clock.utc_month("v"),
        nmea.format_ddmmyy("v"),
    )
    assert actual == [
        (ts.date(), f"{ts:%H:%M:%S}", f"{ts:%Y-%m}", f"{ts:%d%m%y}")
        for ts in timestamps
    ]


def test_to_unix_seconds_returns_null_for_invalid_timestamps(apply):
    values = [
        "2024-02-29 235959",
        "2023-02-29 000000",
        "2024-01-01 240000",
        "2024-01-01 000060",
    ]
    values += ["2024-1-01 000000", "2024-13-01 000000", " "]
    parts = split("v", " ")
    assert (
        apply(values, clock.to_unix_seconds(parts[0], parts[1]))
        == [1_709_251_199] + [None] * 6
    )


def test_parse_signal_label_splits_at_last_bracket(apply):
    cases = {
        "Lab [old]  @ CH6 (shed) [AA]  @ CH1 (2412.0MHz)": (
            "Lab [old]  @ CH6 (shed)",
            "AA",
            1,
            2412.0,
        ),
        " a\nb  [BB]  @ CHNaN (nanMHz)": (" a\nb ", "BB", None, None),
        "Lab [AA] @ CH1 (2412.0MHz)": (None, None, None, None),
        "": (None, None, None, None),
    }
    assert apply(list(cases), *radio.parse_signal_label("v").values()) == list(
        cases.values()
    )


def test_extract_string_fields_parses_strictly(apply):
    # Synthetic JSON documents, some deliberately malformed.
    cases = {
        b'{"a.b": "Lab"}': "Lab",
        b' {"a.b": " "}\n': " ",
        b'{"a.b": "0", "seal": [1]}': "0",
        b'{"a.b": "\\u00e9\\n"}': "é\n",
        b'{"a.b": "old", "a.b": "new"}': "new",
        b'{"x": {"k": 1, "k": 2}, "a.b": "kept"}': "kept",
        **{
            b'{"a.b": %s}' % v: None
            for v in (b'""', b"null", b"0", b"5", b"true", b"[]", b"{}")
        },
        b'{"a": {"b": "nested"}}': None,
        b'{"A.B": "other case"}': None,
        b'{"a.b": "x"} trailing': None,
        b'{"a.b": "x"},{"a.b": "y"}': None,
        b'{"a.b": "x"},{"seal": "1"}] trailing': None,
        b'{"a.b": "x", "n": NaN}': None,
        b"{'a.b': 'x'}": None,
        b'[{"a.b": "x"}]': None,
        b'{"a.b": "cut': None,
        b'{"a.b": "\xff"}': None,
        b"": None,
        None: None,
    }
    actual = apply(list(cases), documents.extract_string_fields("v", {"name": "a.b"}))
    assert actual == list(cases.values())


def test_json_error_reason(apply):
    # Synthetic JSON documents, some deliberately malformed.
    cases = {
        None: "missing",
        b"\xc3(": "bad_utf8",
        b"": "bad_json",
        b"{'a': 1}": "bad_json",
        b'{"a": 1,}': "bad_json",
        b"1, 2": "bad_json",
        b"null": "not_object",
        b'"{"': "not_object",
        b"[{}]": "not_object",
        b" {}": None,
    }
    assert apply(list(cases), documents.json_error_reason("v")) == list(cases.values())


def test_json_field_types(apply):
    fields = {
        "text": "5",
        "n": 5,
        "t": True,
        "no": None,
        "l": ['"'],
        "o": {},
        'é"': "",
        "": "{",
    }
    body = json.dumps(fields)[:-1] + ', "n": 1e999, "text": false}'
    [actual] = apply([body.encode()], documents.json_field_types("v"))
    assert sorted(map(tuple, actual)) == [
        ("", "string"),
        ("l", "array"),
        ("n", "number"),
        ("no", "null"),
        ("o", "object"),
        ("t", "boolean"),
        ("text", "boolean"),
        ('é"', "string"),
    ]


def test_classify_nmea_line(apply):
    # Synthetic NMEA sentences, some deliberately malformed.
    cases = {
        "$A*41": "ok",
        "$J*4a": "ok",
        "$A*42": "bad_checksum",
        "": "empty",
        None: "empty",
    }
    unframed = [
        "$*00",
        "$A*41\n",
        " $A*41",
        "$A$*65",
        "$é*E9",
        "$A*4",
        "A*41",
        "$A*41$A*41",
    ]
    cases |= dict.fromkeys(unframed, "unframed") | {"$" + "~" * 100_000 + "*00": "ok"}
    assert apply(list(cases), nmea.classify_line("v")) == list(cases.values())


def test_csv_splitting_matches_csv_module(apply):
    rng = random.Random(3)

    def random_field() -> str:
        return "".join(
            rng.choices(["a", " ", ",", '"', "\n", "\r\n", "é"], k=rng.randrange(5))
        )

    tables = [
        [[random_field() for _ in range(3)] for _ in range(4)] for _ in range(200)
    ]
    bodies = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(table)
        bodies.append(buffer.getvalue())
    assert (
        apply(bodies, transform(csv_text.split_records("v"), csv_text.split_fields))
        == tables
    )


def test_quote_field_quotes_only_when_needed(apply):
    cases = {" a\\b ": " a\\b ", "a,b": '"a,b"', 'a"b': '"a""b"', "a\rb": '"a\rb"'}
    assert apply(list(cases), csv_text.quote_field("v")) == list(cases.values())


def test_converts_sparse_cells_to_dense_rows(spark):
    cells = spark.createDataFrame(
        [(1, 4, "d"), (1, 2, "b"), (1, 3, None), (2, 1, None)],
        "row int, at long, value string",
    )
    rows = (
        cells.groupBy("row")
        .agg(sparse.collect_cells("at", "value").alias("cells"))
        .orderBy("row")
    )
    width = lit(5)
    assert rows.select(
        sparse.to_dense_array("cells", width), sparse.to_dense_text("cells", width)
    ).collect() == [
        ([None, "b", None, "d", None], ",,b,,d,"),
        ([None] * 5, ",,,,,"),
    ]


def test_distances_and_bearings(apply):
    segments = [
        [0.0, 0, 0, 1],
        [10, 179.9999, 10, -179.9999],
        [33.3, 20, -33.3, -160],
        [5, 5, 4, 5],
    ]
    coord_cols = [col("v")[i] for i in range(4)]
    distances, bearings = zip(
        *apply(segments, geo.distance_m(*coord_cols), geo.bearing(*coord_cols))
    )
    assert distances == pytest.approx(
        [naive.distance_m(*segment) for segment in segments]
    )
    assert (bearings[0], bearings[1], bearings[3]) == pytest.approx(
        (90, 90, 180), abs=0.001
    )
