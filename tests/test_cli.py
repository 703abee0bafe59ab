import shutil
from pathlib import Path

from skysweep import catalog, cli
from skysweep.plans.reports import device_names
from skysweep.specs import load_job_sql
from tests.support.compare import assert_matches_sql

README = Path(__file__).parents[1] / "README.md"


def test_every_job_is_listed_and_documented(capsys):
    assert cli.main(["list"]) == 0
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert job_names == [
        *catalog.discover_batch_jobs(),
        *catalog.discover_stream_jobs(),
    ]
    assert [name for name in job_names if f"`{name}`" not in README.read_text()] == []


def test_batch_job_writes_result(spark, tiny_dir, out_dir):
    assert cli.main(["run", "device_names", tiny_dir, out_dir]) == 0
    assert_matches_sql(
        spark.read.parquet(f"{out_dir}/result"), tiny_dir, load_job_sql(device_names)
    )


def test_stream_job_processes_available_files(spark, tiny_dir, tmp_path, out_dir):
    (tmp_path / "telemetry.parquet").mkdir()
    shutil.copy(
        f"{tiny_dir}/telemetry.parquet", tmp_path / "telemetry.parquet/first.parquet"
    )
    shutil.copy(f"{tiny_dir}/captures.parquet", tmp_path)
    assert cli.main(["run", "fleet_status_stream", str(tmp_path), out_dir]) == 0
    assert spark.read.parquet(f"{out_dir}/result").count() > 0


def test_missing_input_is_reported_in_one_line(spark, tmp_path, out_dir, capsys):
    for job in ("capture_files_to_reports", "coverage_grid"):
        assert cli.main(["run", job, f"{tmp_path}/absent", out_dir]) == 1
        assert "absent" in capsys.readouterr().err.splitlines()[-1]
    assert not Path(out_dir).exists()
