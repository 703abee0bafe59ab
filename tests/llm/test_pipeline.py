import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.readwriter import DataFrameWriter

import corpus_pipeline
from skysweep.llm import cli
from skysweep.llm.tables import SCHEMAS, read_corpus
from skysweep.workspace import materialize
from tests.llm import support
from tests.llm.support import random_text, table
from tests.support.plans import planned

QUESTION = random_text("question", 30)


def write_corpus(spark, corpus_dir, docs: list[tuple]) -> str:
    docs_df = table(
        spark, [(n, text, None, s, None) for n, text, s in docs], SCHEMAS["documents"]
    )
    support.with_conflicting_columns(docs_df).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, [(0, QUESTION)], SCHEMAS["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_outputs_expected_rows_and_preserves_columns(spark, tmp_path):
    clean = [(n, random_text(n, 60), ("a", "b", None)[n % 3]) for n in range(30)]
    clean += [
        (None, random_text("no id", 60), "a"),
        (30, random_text("long", 20_000), "b"),
    ]
    low_quality = [(40, None, "a"), (41, "", None), (42, "spam " * 99, "a")]
    duplicates = [
        clean[0],
        (50, clean[1][1], "b"),
        (51, f"{clean[2][1]} and more", "a"),
    ]
    contaminated = [(60, f"{random_text(60, 100)} {QUESTION}", "a")]
    corpus_dir = write_corpus(
        spark, tmp_path, clean + low_quality + duplicates + contaminated
    )

    docs_df = read_corpus(spark, corpus_dir, "documents")
    ids_by_stage = {}
    python_op_counts = Counter()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        python_op_counts[name] += len(
            re.findall("Python|InArrow|InPandas", planned(writer._df))
        )
        original_write(writer, path)

    for name, stage in corpus_pipeline.STAGES:
        with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
            input_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes[: len(input_df.columns)] == input_df.dtypes
        assert docs_df.columns[len(input_df.columns) :] == ["shard", "slot"] * (
            name == "sharding"
        )
        rows = docs_df.collect()
        support.assert_conflicting_columns_preserved(rows)
        ids_by_stage[name] = Counter(row.doc_id for row in rows)

    def count_ids(rows: list[tuple]) -> Counter:
        return Counter(doc_id for doc_id, *_ in rows)

    assert ids_by_stage["quality_rules"] == count_ids(clean + duplicates + contaminated)
    assert ids_by_stage["jaccard_join"] == count_ids(clean + contaminated)
    assert ids_by_stage["decontamination"] == count_ids(clean)
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] <= count_ids(clean * 2)
    assert all(
        ids_by_stage["mixing"][doc_id] == 2
        for doc_id, _, source in clean
        if source == "a"
    )
    assert list(+python_op_counts) == ["jaccard_join", "decontamination"]


def test_output_is_empty_when_all_documents_are_rejected(spark, tmp_path):
    shards_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [(1, "too short", "a")])
    )
    assert shards_df.collect() == [] and shards_df.columns[-2:] == ["shard", "slot"]


def test_cli_writes_output_and_fails_if_path_exists(spark, tiny_dir, out_dir):
    cli.main(["license_scan", tiny_dir, out_dir])
    assert (
        spark.read.parquet(out_dir).count()
        == read_corpus(spark, tiny_dir, "documents").count()
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(["license_scan", tiny_dir, out_dir])
