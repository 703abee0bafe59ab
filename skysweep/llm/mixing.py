"""Mix sources to target shares of a token budget using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate (its expected number of copies) that meets its source's target
while minimizing the relative entropy from sampling every document once. The rate is
``exp(tilt * size)``, capped at the maximum number of copies, where each source's tilt minimizes the
convex dual. Long documents are therefore upsampled or downsampled first, and as few documents as
possible are affected. Newton's method solves for all tilts at once, with one aggregation per
iteration. Pareto sampling (Rosén, 1997) then rounds the rates to copy counts, leaving every source
within half a document of its target. If that still exceeds the tolerance, progressively shorter
documents are rounded the other way to close the gap.

A document's size is its word count. Texts are scanned twice and are not shuffled, provided Spark
estimates the per-source table to be small enough to broadcast. Edge cases:

- A null source is treated like any other source. A source with no words has a target of 0.
- A null or blank text has size 0 and is never sampled. Long texts are never split or truncated.
- Random draws depend only on the seed, id and text, so reruns are deterministic and ids may be
  null. Duplicate rows are all counted, and all get the same number of copies.
- Empty input produces an empty result. ``mix`` preserves all columns, regardless of their names.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    concat,
    create_map,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nvl2,
    shiftrightunsigned,
    sign,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from skysweep.llm.common.columns import column, extract_words
from skysweep.llm.common.frames import row_as_struct
from skysweep.llm.common.running import with_range_blocks, running_sum
from skysweep.llm.tables import read_corpus
from skysweep.operators.joins import lookup
from skysweep.workspace import materialize

# Convergence tolerance for the rates, relative to the target; rounding corrects the residual.
_TOLERANCE = 1e-4
# Large enough to give even a one-word document the maximum copies or, when negated, zero.
_MAX_TILT = 1000.0
# Each sweep rounds up or down the documents within a size limit, up to a priority cutoff.
_SWEEPS_SCHEMA = "array<struct<up: boolean, longest: double, cutoff: double>>"


@dataclass(frozen=True)
class Mixer:
    """Samples ``budget`` times the corpus word count, with at most ``max_copies`` per document.

    ``weights`` maps sources to weights; omitted sources get 0. A sequence of weights is instead
    assigned round-robin to the sources in code point order, nulls last. Any shortfall in a source
    is redistributed to the others in proportion to their weights. Rounding stops once a source is
    within the relative ``tolerance`` of its target, or has no document short enough to get closer.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_copies: int = 2
    tolerance: float = 0.005
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "Give weights and a budget of at least 0, and allow a copy or more."
            )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return each input row, unchanged, once per sampled copy."""
        copy_counts = self._with_copies(docs, row_as_struct(docs))
        return copy_counts.withColumn(
            "copy", explode(array_repeat(lit(0), "copies"))
        ).select("row.*")

    def copies(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``."""
        copy_counts = self._with_copies(docs, column(self.id_col).alias("id"))
        doc_id = col("id").alias(self.id_col)
        return copy_counts.select(
            doc_id, "size", "source_size", "target", "rate", "copies"
        )

    def _with_copies(self, docs: DataFrame, payload: Column) -> DataFrame:
        text = column(self.text_col)
        hash_bits = shiftrightunsigned(
            xxhash64(lit(self.seed), column(self.id_col), text), 12
        )
        sized_docs = docs.select(
            payload,
            _source_key(column(self.source_col)).alias("source"),
            size(extract_words(text)).cast("long").alias("size"),
            ((hash_bits + 0.5) / 2**52).alias("draw"),
        )
        duplicate_groups = sized_docs.groupBy("source", "size", "draw")
        sampling_units = materialize(duplicate_groups.agg(F.sum("size").alias("words")))
        size_histogram = materialize(
            sampling_units.groupBy("source", "size").agg(F.sum("words").alias("words"))
        )
        tilts = self._balance(size_histogram, self._targets(size_histogram))
        copies = (floor("rate") + _is_rounded_up().cast("int")).cast("int")
        return self._rated(
            sized_docs, self._round(sampling_units, size_histogram, tilts)
        ).withColumn("copies", copies)

    def _rated(self, df: DataFrame, tilts: DataFrame) -> DataFrame:
        capped_rate = least(exp(col("tilt") * col("size")), lit(float(self.max_copies)))
        rate = when(col("size") > 0, capped_rate).otherwise(0.0)
        return lookup(df, tilts, ["source"]).withColumn("rate", rate)

    def _targets(self, size_histogram: DataFrame) -> DataFrame:
        """Compute per-source targets by water-filling: raise the words per unit of weight until no
        further source reaches its capacity."""
        sources = size_histogram.groupBy("source").agg(
            F.sum("words").alias("source_size"),
            expr("try_divide(sum(double(words) * size), sum(words)) AS typical_size"),
        )
        sources = materialize(self._weighted(sources))
        capacity = col("source_size") * self.max_copies
        weight = col("weight")
        level = 0.0
        while True:
            is_saturated = capacity <= weight * level
            remaining_budget = self.budget * F.sum("source_size") - F.sum(
                capacity * is_saturated.cast("int")
            )
            next_level = sources.agg(
                try_divide(remaining_budget, F.sum(when(~is_saturated, weight)))
            ).first()[0]
            if next_level is None or next_level <= level * (1 + 1e-14):
                return sources.withColumn(
                    "target", least(capacity.cast("double"), weight * level)
                )
            level = next_level

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            map_args = [
                arg
                for source, weight in self.weights.items()
                for arg in (_source_key(lit(source)), lit(float(weight)))
            ]
            weight = try_element_at(create_map(*map_args), "source")
            return sources.withColumn("weight", coalesce(weight, lit(0.0)))
        ranked = running_sum(
            with_range_blocks(sources, "source"), [], ["source"], rank=lit(1)
        )
        weight_array = lit([float(weight) for weight in self.weights])
        return ranked.withColumn(
            "weight", weight_array[(col("rank") - 1) % len(self.weights)]
        )

    def _balance(self, size_histogram: DataFrame, targets: DataFrame) -> DataFrame:
        """Solve for each source's ``tilt`` with a safeguarded Newton's method.

        The dual's gradient is the expected word count minus the target, and its Hessian is
        diagonal. The rate cap makes the gradient non-smooth, so a step that leaves the current
        bracket falls back to bisection.
        """
        source_cols = ["source", "source_size", "target"]
        tilt = col("tilt")
        target = col("target")
        expected = col("expected")
        log_ratio = log(try_divide(target, "source_size"))
        state = targets.select(
            *source_cols,
            when(target == 0, -_MAX_TILT)
            .when(target == col("source_size") * self.max_copies, _MAX_TILT)
            .otherwise(log_ratio / col("typical_size"))
            .alias("tilt"),
            least(log_ratio, lit(0.0)).alias("low"),
            greatest(log_ratio, lit(0.0)).alias("high"),
        )

        sampled_words = col("rate") * col("words")
        is_uncapped = col("rate") < self.max_copies
        converged = F.abs(expected - target) <= _TOLERANCE * target
        low = when(expected < target, tilt).otherwise(col("low"))
        high = when(expected > target, tilt).otherwise(col("high"))
        newton_tilt = tilt - try_divide(expected - target, "curvature")
        in_bracket = (low < newton_tilt) & (newton_tilt < high)
        next_tilt = (
            when(converged, tilt)
            .when(in_bracket, newton_tilt)
            .otherwise((low + high) / 2)
        )
        while True:
            state = materialize(
                self._rated(size_histogram, state)
                .groupBy(*source_cols, "tilt", "low", "high")
                .agg(
                    F.sum(sampled_words).alias("expected"),
                    F.sum(when(is_uncapped, sampled_words * col("size"))).alias(
                        "curvature"
                    ),
                )
                .withColumns(
                    {"tilt": next_tilt, "low": low, "high": high, "balanced": converged}
                )
            )
            if not state.where("NOT balanced").count():
                return state.select(*source_cols, "tilt")

    def _round(
        self, sampling_units: DataFrame, size_histogram: DataFrame, tilts: DataFrame
    ) -> DataFrame:
        """Return each source's tilt with the ``sweeps`` that round its rates to copy counts.

        The first sweep is the Pareto sample. Later sweeps flip the rounding only for documents no
        longer than the remaining gap, so each at least halves the gap or exhausts such documents.
        """
        deficit = col("lacking")
        cutoff = col("cutoff")
        state = materialize(
            self._rated(size_histogram, tilts)
            .groupBy(*tilts.columns)
            .agg((col("target") - F.sum(floor("rate") * col("words"))).alias("lacking"))
            .withColumns(
                {"sweeps": array().cast(_SWEEPS_SCHEMA), "longest": lit(float("inf"))}
            )
        )

        updated_sweeps = array_append(
            "sweeps", struct((deficit > 0).alias("up"), "longest", cutoff)
        )
        residual = deficit - sign(deficit) * coalesce("turned", lit(0))
        gap = F.abs(residual)
        needs_sweep = (gap > self.tolerance * col("target")) & (gap < col("longest"))
        state_updates = {
            "sweeps": nvl2(cutoff, updated_sweeps, "sweeps"),
            "lacking": residual,
            "longest": when(needs_sweep, gap),
        }
        while not (pending_sources := state.where("longest IS NOT NULL")).isEmpty():
            sweep_results = self._sweep(sampling_units, pending_sources)
            state = state.join(sweep_results, "source", "left").withColumns(
                state_updates
            )
            state = materialize(state.drop("cutoff", "turned"))
        return state.select(*tilts.columns, "sweeps")

    def _sweep(self, sampling_units: DataFrame, sources: DataFrame) -> DataFrame:
        """Find the ``cutoff`` per source whose flipped word count (``turned``) is nearest its gap."""
        round_up = col("lacking") > 0
        candidates = (
            self._rated(sampling_units, sources)
            .where((col("size") <= col("longest")) & (_is_rounded_up() != round_up))
            .select(
                "source",
                _rounding_priority(round_up).alias("place"),
                "words",
                "lacking",
            )
            .dropna()
        )
        candidates = with_range_blocks(candidates, "source", "place")
        return (
            running_sum(candidates, ["source"], ["place"], turned=col("words"))
            .where("turned - words / 2 < abs(lacking)")
            .groupBy("source")
            .agg(F.max("place").alias("cutoff"), F.max("turned").alias("turned"))
        )


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves the source sort order, with nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _rounding_priority(round_up: Column) -> Column:
    """Return a document's sort key for rounding up or down, or null if its rate is an integer.

    The key is the odds ratio of the draw to the rate's fractional part, negated for rounding down.
    """
    draw = col("draw")
    fraction = col("rate") - floor("rate")
    return try_divide(draw * (1 - fraction), (1 - draw) * fraction) * when(
        round_up, 1
    ).otherwise(-1)


def _is_rounded_up() -> Column:
    """Return whether the last sweep that applied to a document rounded it up."""

    def apply_sweep(rounded_up: Column, sweep: Column) -> Column:
        applies = (col("size") <= sweep["longest"]) & (
            _rounding_priority(sweep["up"]) <= sweep["cutoff"]
        )
        return when(applies, sweep["up"]).otherwise(rounded_up)

    return aggregate("sweeps", lit(False), apply_sweep)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document by the default mix, with source size and target."""
    copy_counts = Mixer().copies(read_corpus(spark, data_dir, "documents"))
    return copy_counts.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )
