import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from skysweep.llm import quality_classifier
from skysweep.llm.additive_model import CyclicBoostingTrainer
from skysweep.llm.quality_classifier import QualityClassifier
from skysweep.llm.tables import read_corpus
from skysweep.llm.text_features import FEATURES, extract_text_features
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support.compare import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_extracts_features_from_short_text():
    features = extract_text_features(pa.array(["No no, no, no,\n#1234", None, ""]))
    actual = dict(zip(FEATURES, features[0]))
    expected = {
        "words": 5,
        "commas": 0.15,
        "digits": 0.2,
        "word_length": 3.2,
        "short_words": 0.8,
    }
    expected |= {"distinct_words": 0.6, "commonest_word": 0.6, "distinct_phrases": 1}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not features[1:].any()


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(7).normal(size=(4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def fit_and_evaluate(num_pairs: int) -> tuple[float, list]:
        model = CyclicBoostingTrainer(pairs=num_pairs).fit(
            features[:3000], labels[:3000]
        )
        is_correct = (model.probability(features[3000:]) > 0.5) == labels[3000:]
        return is_correct.mean(), [term for term in model.tables if len(term) == 2]

    assert fit_and_evaluate(num_pairs=0)[0] < 0.6
    accuracy, pair_terms = fit_and_evaluate(num_pairs=1)
    assert accuracy > 0.97 and pair_terms == [(1, 3)]


def test_fit_and_score_handle_edge_case_rows(spark):
    docs = [
        (n, random_text(n, 30) if n % 2 else "BUY!! " * (20 + n)) for n in range(120)
    ]
    docs += [
        docs[1],
        (None, docs[1][1]),
        (200, None),
        (201, ""),
        (202, random_text(0, 60_000)),
    ]
    labels = [(n, n % 2) for n in range(100)] + [
        (1, 1),
        (3, None),
        (None, 0),
        (999, 0),
        (200, 0),
    ]
    docs_df = with_conflicting_columns(table(spark, docs))
    classifier = QualityClassifier(sample_rows=60)
    model = classifier.fit(
        docs_df, with_conflicting_columns(table(spark, labels, LABELS_SCHEMA))
    )
    rows = classifier.score(docs_df, model).collect()
    scores = dict(rows)
    assert len(rows) == len(docs) and all(0 <= score <= 1 for score in scores.values())
    assert [round(scores[n]) for n in range(120)] == [n % 2 for n in range(120)]
    assert scores[None] == scores[1] and scores[200] == scores[201]


def test_empty_labels_or_documents(spark):
    docs_df = table(spark, [(1, "text")])
    classifier = QualityClassifier()
    model = classifier.fit(docs_df, table(spark, [], LABELS_SCHEMA))
    assert_same_rows(classifier.score(docs_df, model), [(1, 0.5)])
    assert classifier.score(table(spark, []), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    labels_df = read_corpus(spark, data_dir, "labels")
    rows = quality_classifier.run(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.95
    )

    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    is_held_out = labels_df.doc_id.isin([row.doc_id for row in held_out_rows])
    flipped_label = col("quality").bitwiseXOR(is_held_out.cast("int"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(quality_classifier.run(spark, str(tmp_path)), rows)
