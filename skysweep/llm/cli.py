"""The command line of the text operators: apply one, with its usual settings, to a data folder."""

import argparse
from collections.abc import Sequence

from skysweep.llm import (
    chat_format,
    decontamination,
    html_extraction,
    jaccard_join,
    license_scan,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    url_filter,
)
from skysweep.session import build_session
from skysweep.workspace import cleanup_scratch

OPERATORS = {
    "url_filter": url_filter.run,
    "html_extraction": html_extraction.run,
    "quality_rules": quality_rules.run,
    "quality_classifier": quality_classifier.run,
    "license_scan": license_scan.run,
    "jaccard_join": jaccard_join.run,
    "decontamination": decontamination.run,
    "chat_format": chat_format.run,
    "mixing": mixing.run,
    "sharding": sharding.run,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m skysweep.llm", description=__doc__)
    parser.add_argument("operator", choices=OPERATORS)
    parser.add_argument("data", help="the folder that holds the corpus tables")
    parser.add_argument("out", help="a new folder for the result, as Parquet")
    parser.add_argument("--cores", type=int, help="run on this many local threads")
    args = parser.parse_args(argv)

    spark = build_session(args.cores)
    try:
        OPERATORS[args.operator](spark, args.data).write.parquet(args.out)
    finally:
        cleanup_scratch(spark)
