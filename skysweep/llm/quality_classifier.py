"""Score document quality with an additive model over text features.

The model is trained on a bounded sample of the labelled documents. Scoring is a single pass with no
shuffle and uses only the document text. Edge cases:

- Null text is scored as an empty string. Long texts are not truncated.
- Labels that are null, have a null id or match no document are ignored. For duplicate ids, the
  labels and the document features are each averaged.
- Rows are scored independently, including duplicates and null ids; equal texts get equal scores.
- With no labels, every score is 0.5. With no documents, the result is empty.
- Extra columns are ignored regardless of their names.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit, shiftrightunsigned, xxhash64

from skysweep.llm.additive_model import AdditiveModel, CyclicBoostingTrainer
from skysweep.llm.common.columns import column
from skysweep.llm.common.frames import semi_join_keys
from skysweep.llm.common.tokens import split_text_batches
from skysweep.llm.tables import read_corpus
from skysweep.llm.text_features import FEATURES, extract_text_features
from skysweep.workspace import materialize

MIN_QUALITY_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Quality classifier trained on up to ``sample_rows`` labelled documents sampled by id hash."""

    sample_rows: int = 50_000
    boosting: CyclicBoostingTrainer = CyclicBoostingTrainer()
    id_col: str = "doc_id"
    text_col: str = "text"
    label_col: str = "quality"

    def fit(self, docs_df: DataFrame, labels_df: DataFrame) -> AdditiveModel:
        """Train a model from a table of ids and labels (1 for good, 0 for bad)."""
        sample_df = self._sample(docs_df, labels_df)
        train_docs_df = semi_join_keys(
            docs_df, column(self.id_col), sample_df.select("id")
        )
        train_table = (
            self._per_text(train_docs_df, FEATURES, lambda features: features.T)
            .groupBy("id")
            .agg(*(avg(name).alias(name) for name in FEATURES))
            .join(sample_df, "id")
            .toArrow()
            .sort_by("draw")
        )
        features = np.column_stack([train_table[name].to_numpy() for name in FEATURES])
        return self.boosting.fit(features, train_table["label"].to_numpy())

    def score(self, docs_df: DataFrame, model: AdditiveModel) -> DataFrame:
        """Return each document's id and ``score``, the predicted probability that it is good."""
        scored_df = self._per_text(
            docs_df, ("score",), lambda features: [model.probability(features)]
        )
        return scored_df.withColumnRenamed("id", self.id_col)

    def _sample(self, docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        doc_id = column(self.id_col).alias("id")
        labelled_df = materialize(
            labels_df.groupBy(doc_id)
            .agg(avg(column(self.label_col).cast("double")).alias("label"))
            .where("label BETWEEN 0 AND 1")
            .join(docs_df.select(doc_id), "id", "left_semi")
            .withColumn("draw", shiftrightunsigned(xxhash64("id"), 11) / 2**53)
        )
        # Downsample first so the final top-k does not collect sample_rows rows from every task.
        fraction = (2 * self.sample_rows + 100) / max(labelled_df.count(), 1)
        downsampled_df = labelled_df.where(col("draw") < fraction)
        return materialize(downsampled_df.orderBy("draw").limit(self.sample_rows))

    def _per_text(
        self, docs_df: DataFrame, output_cols: tuple[str, ...], transform: Callable
    ) -> DataFrame:
        """Return ``id`` and the double columns ``transform`` computes from the feature matrix."""

        def process_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                columns = transform(extract_text_features(batch["text"]))
                yield pa.record_batch([batch["id"], *columns], ["id", *output_cols])

        texts_df = docs_df.select(
            column(self.id_col).alias("id"),
            column(self.text_col).cast("string").alias("text"),
        )
        schema_df = texts_df.select(
            "id", *(lit(0.0).alias(name) for name in output_cols)
        )
        return texts_df.mapInArrow(process_batches, schema_df.schema.toNullable())


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and predicted label, holding out 20% of labels for testing."""
    docs_df, labels_df = (
        read_corpus(spark, data_dir, table) for table in ("documents", "labels")
    )
    is_held_out = expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")
    classifier = QualityClassifier()
    return classifier.score(
        docs_df, classifier.fit(docs_df, labels_df.where(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )
