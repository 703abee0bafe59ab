import csv
import io
import itertools
import re
import sqlite3
from contextlib import closing
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skysweep import cli
from skysweep.model.report import LEADING_HEADERS
from skysweep.plans.ingest import (
    capture_archive_ingest,
    capture_files_to_reports,
    legacy_report_import,
)
from skysweep.schemas import DEVICE_FIELDS, PACKET_FIELDS
from skysweep.sinks import text_files
from skysweep.sources import capture_files
from skysweep.sources.capture_files import CaptureArchive, find_capture_files
from tests.support import flight
from tests.support.compare import assert_same_rows
from tests.support.datasets import read_rows
from tests.support.faults import fail_first_attempts
from tests.support.rows import NEW_YEAR_EPOCH_SEC, device, device_document, packet


def write_capture(path: Path, **tables: list[dict]) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    with closing(sqlite3.connect(path)) as conn, conn:
        for table, rows in tables.items():
            fields = {"packets": PACKET_FIELDS, "devices": DEVICE_FIELDS}[table]
            conn.execute(f"CREATE TABLE {table} ({', '.join(fields)})")
            conn.executemany(
                f"INSERT INTO {table} VALUES ({', '.join('?' * len(fields))})",
                [[row.get(field) for field in fields] for row in rows],
            )
    return path


@pytest.fixture
def archive(tmp_path) -> Path:
    """Create a directory of synthetic capture files, some valid and some deliberately corrupt."""
    archive_dir = tmp_path / "archive"
    write_capture(
        archive_dir / "run.db", packets=flight.PACKETS, devices=flight.DEVICES
    )
    write_capture(archive_dir / "nameless.db", packets=[packet()])
    write_capture(archive_dir / "silent.db", packets=[packet(None)], devices=[])
    write_capture(archive_dir / "tableless.db", devices=flight.DEVICES)
    (archive_dir / "text.db").write_text("not a database")
    (archive_dir / "empty.db").touch()
    corrupt_path = write_capture(
        archive_dir / "torn.db", packets=[packet() for _ in range(3000)]
    )
    with corrupt_path.open("r+b") as file:
        file.seek(8 * 4096)
        file.write(b"\xff" * 4096)
    return archive_dir


class TestCaptureFiles:
    def test_reports_status_per_file(self, spark, archive, out_dir):
        original_contents = {file: file.read_bytes() for file in archive.iterdir()}
        result = capture_files_to_reports.run(spark, f"{archive}/*.db", out_dir)
        failed_ids = ("silent", "tableless", "text", "empty", "torn")
        assert_same_rows(
            result,
            [("run", "written", 6, 2, 4, 10), ("nameless", "written", 1, 0, 1, 7)]
            + [(name, "no_packets", 0, None, None, None) for name in failed_ids],
        )
        problems = spark.read.parquet(f"{out_dir}/problems").select(
            "capture_id", "severity"
        )
        assert_same_rows(
            problems,
            [("nameless", "warning"), *((name, "error") for name in failed_ids)],
        )
        assert {file.name for file in Path(out_dir, "reports").iterdir()} == {
            "run.csv",
            "nameless.csv",
        }
        assert Path(out_dir, "reports/run.csv").read_text() == flight.EXPECTED_REPORT
        assert {
            file: file.read_bytes() for file in archive.iterdir()
        } == original_contents

    def test_task_retries_are_idempotent(self, spark, archive, out_dir):
        with (
            fail_first_attempts(capture_files, "_read_range"),
            fail_first_attempts(text_files, "_publish"),
        ):
            result = capture_files_to_reports.run(spark, f"{archive}/run.db", out_dir)
        assert_same_rows(result, [("run", "written", 6, 2, 4, 10)])
        assert [file.read_text() for file in Path(out_dir, "reports").iterdir()] == [
            flight.EXPECTED_REPORT
        ]

    def test_rerun_writes_complete_reports_and_removes_stale_ones(
        self, spark, archive, out_dir, monkeypatch
    ):
        monkeypatch.setattr(text_files, "PART_BYTES", 100)
        capture_files_to_reports.run(spark, f"{archive}/[nr]*.db", out_dir)
        with closing(sqlite3.connect(archive / "nameless.db")) as conn, conn:
            conn.execute("UPDATE packets SET sourcemac = NULL")
        capture_files_to_reports.run(spark, f"{archive}/[nr]*.db", out_dir)
        assert spark.read.parquet(f"{out_dir}/files").count() > 1
        assert [file.read_text() for file in Path(out_dir, "reports").iterdir()] == [
            flight.EXPECTED_REPORT
        ]

    def test_cli_fails_only_when_no_report_is_written(self, spark, archive, out_dir):
        for pattern, exit_code in (("[est]*.db", 1), ("[rs]*.db", 0)):
            command = [
                "run",
                "capture_files_to_reports",
                f"{archive}/{pattern}",
                out_dir,
            ]
            assert cli.main(command) == exit_code

    def test_missing_input_raises_without_writing_output(
        self, spark, tmp_path, out_dir
    ):
        with pytest.raises(FileNotFoundError):
            capture_files_to_reports.run(spark, f"{tmp_path}/absent.db", out_dir)
        assert not list(tmp_path.iterdir())

    def test_seq_is_contiguous_across_ranges_and_deleted_rows(self, spark, tmp_path):
        path = write_capture(
            tmp_path / "2024/june/a%20b.db",
            packets=[packet(signal=-n) for n in range(100)],
        )
        with closing(sqlite3.connect(path)) as conn, conn:
            conn.execute(
                "DELETE FROM packets WHERE signal % 3 = 0 OR signal BETWEEN -60 AND -40"
            )
        files = find_capture_files(spark, f"{tmp_path}/**/*.db")
        packets = CaptureArchive.open(files, rows_per_range=7).packets()
        remaining_signals = [-n for n in range(100) if n % 3 and not 40 <= n <= 60]
        expected = [
            ("2024/june/a b", seq, signal)
            for seq, signal in enumerate(remaining_signals, start=1)
        ]
        assert_same_rows(packets.select("capture_id", "seq", "signal"), expected)

    def test_type_mismatches_are_read_as_null(self, spark, tmp_path):
        mistyped_packet = packet(b"A\xff", "loud", frequency="abc", lat=1, alt=b"\x00")
        write_capture(
            tmp_path / "odd.db", packets=[mistyped_packet], devices=[device(7, "{}")]
        )
        archive = CaptureArchive.open(find_capture_files(spark, f"{tmp_path}/odd.db"))
        assert_same_rows(
            archive.packets(),
            [("odd", 1, NEW_YEAR_EPOCH_SEC, "A�", None, None, 1.0, None, None, None)],
        )
        assert_same_rows(archive.devices(), [("odd", 1, "7", b"{}")])


class TestLegacyReports:
    @staticmethod
    def cells_of(file_name: str, body: str | None):
        """Yield the expected rows for one report file, parsed with the standard library."""
        header, *records = list(csv.reader(io.StringIO(body or "", newline=""))) or [[]]
        if tuple(header[:6]) != LEADING_HEADERS:
            return
        for record_no, record in enumerate(records, start=1):
            try:
                timestamp = datetime.strptime(" ".join(record[:2]), "%Y-%m-%d %H:%M:%S")
                numbers = [
                    float(f) if f else None
                    for f, _ in zip(record[2:], header[2:], strict=True)
                ]
            except ValueError:
                continue
            ts_sec = int(timestamp.replace(tzinfo=UTC).timestamp())
            for column_no, (label, signal) in enumerate(
                zip(header[6:], numbers[4:]), start=1
            ):
                ssid, _, rest = label.rpartition(" [")
                mac, is_label, rest = rest.partition("]  @ CH")
                channel, _, mhz = rest.removesuffix("MHz)").partition(" (")
                label_fields = [None] * 4
                if is_label:
                    label_fields = (
                        ssid,
                        mac,
                        int(channel) if channel != "NaN" else None,
                        float(mhz) if mhz != "nan" else None,
                    )
                if signal is not None:
                    yield file_name, record_no, column_no, ts_sec, *numbers[
                        :4
                    ], *label_fields, signal

    def test_import_matches_reference(self, spark, data_dir):
        expected = [
            cell
            for file in read_rows(data_dir, "report_files")
            for cell in self.cells_of(**file)
        ]
        assert_same_rows(legacy_report_import.run(spark, data_dir), expected)
