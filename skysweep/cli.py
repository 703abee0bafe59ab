"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skysweep import catalog
from skysweep.filesystem import FileSystem
from skysweep.model.packets import NoPacketsError
from skysweep.schemas import TABLES, SchemaError
from skysweep.session import build_session
from skysweep.sinks.tables import write_table
from skysweep.sources.tables import (
    validate_table_schema,
    read_stream,
    read_table,
    table_path,
)
from skysweep.workspace import cleanup_scratch

_STREAMED_TABLES = ("packets", "telemetry")
_BATCH_MB_PER_CORE = 64


def main(argv: Sequence[str] | None = None) -> int:
    jobs = catalog.discover_batch_jobs() | catalog.discover_stream_jobs()
    args = _build_parser(sorted(jobs)).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30}{catalog.get_job_description(job)}")
        return 0

    logging.basicConfig(format="%(levelname)s: %(message)s")
    spark = build_session(args.cores)
    job = jobs[args.job]
    try:
        result = write_table(_run_job(spark, job, args), args.out, "result")
        print(f"Wrote {result.count():,} rows to {args.out}/result")
        if hasattr(job, "verify"):
            job.verify(result)
    except (AnalysisException, FileNotFoundError, NoPacketsError, SchemaError) as error:
        print(f"ERROR: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    finally:
        cleanup_scratch(spark)
    return 0


def _run_job(
    spark: SparkSession, job: ModuleType, args: argparse.Namespace
) -> DataFrame:
    """Run a batch or streaming job to completion and return its result."""
    source, out_dir = args.source, args.out
    if hasattr(job, "start"):
        tables = [
            name for name in inspect.signature(job.start).parameters if name in TABLES
        ]
        inputs = {table: _read_input_stream(spark, table, args) for table in tables}
        job.start(**inputs, out_dir=out_dir, every=args.every).awaitTermination()
        return job.result(spark, out_dir)

    parameters = inspect.signature(job.run).parameters
    if "data_dir" in parameters:
        _warn_on_schema_mismatch(spark, source)
    kwargs = {"out_dir": out_dir, "cutoff": args.cutoff}
    return job.run(
        spark, source, **{name: kwargs[name] for name in kwargs if name in parameters}
    )


def _read_input_stream(
    spark: SparkSession, table: str, args: argparse.Namespace
) -> DataFrame:
    if table not in _STREAMED_TABLES:
        return read_table(spark, args.source, table)
    batch_mb = (
        args.batch_mb or _BATCH_MB_PER_CORE * spark.sparkContext.defaultParallelism
    )
    table_dir = table_path(args.source, table)
    return read_stream(
        spark, table_dir, table, maxBytesPerTrigger=str(batch_mb * 2**20)
    )


def _warn_on_schema_mismatch(spark: SparkSession, data_dir: str) -> None:
    fs = FileSystem(spark, data_dir)
    for table in (name for name in TABLES if fs.exists(table_path(data_dir, name))):
        try:
            validate_table_schema(spark, data_dir, table)
        except (AnalysisException, SchemaError) as error:
            logging.warning("%s", error)


def _build_parser(job_names: list[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skysweep", description="Wi-Fi survey and telemetry jobs"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names, metavar="job")
    run.add_argument("source", help="a data folder, or a pattern of capture files")
    run.add_argument("out", help="the job's own output folder")
    run.add_argument(
        "--cores", type=int, help="run on this many local threads, not on a cluster"
    )
    run.add_argument(
        "--every", help="keep a stream running, with a batch every e.g. '10 seconds'"
    )
    run.add_argument(
        "--batch-mb", type=int, help="the most input that a stream takes at once"
    )
    run.add_argument(
        "--cutoff", type=date.fromisoformat, help="expire packets before this day"
    )
    return parser
