"""Heuristic quality filters, run as a cascade that short-circuits on the first rejection.

Rules are profiled on a sample and ordered by rejections per unit cost, so expensive metrics are
computed only for texts that pass the cheap rules. The order affects which rule is reported for a
rejection, but never whether a document is kept. The cascade is a single expression over the scan
and needs no shuffle. Edge cases:

- Null or blank text has no words and all metrics are 0, so the default rules reject it.
- Long texts are not truncated. A metric exactly at a rule's threshold passes.
- Rows are evaluated independently, including duplicates and null ids.
- Empty input gives an empty result. ``keep`` returns all columns regardless of their names.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    reflect,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skysweep.llm.common.columns import WORD_PATTERN, column, let, extract_words
from skysweep.llm.tables import read_corpus

_REPEAT_WINDOW = 8


def build_text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Return the metric expressions available to rules. Each is evaluated only when needed."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_echoes": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 20),
    Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    Rule("shouting", lambda m: 100 * m["n_capitals"] > 35 * m["word_chars"]),
    Rule("stuttering", lambda m: 2 * m["n_echoes"] > m["n_words"]),
    Rule("unbroken", lambda m: m["word_chars"] > 25 * m["n_words"]),
    Rule("duplicate_lines", lambda m: 10 * m["n_dup_lines"] > 7 * m["n_lines"]),
)


class RuleEstimate(NamedTuple):
    """A rule's mean time per document and the fraction of the sample it is first to reject."""

    rule: Rule
    nanoseconds: float
    selectivity: float


@dataclass(frozen=True)
class Cascade:
    """Quality rules in evaluation order. A rule that evaluates to null does not reject the row."""

    rules: Sequence[Rule] = RULES
    id_col: str = "doc_id"
    text_col: str = "text"

    def tuned(self, docs_df: DataFrame, sample_rows: int = 2000) -> "Cascade":
        """Return a copy with the rules reordered to minimise estimated cost on ``docs_df``."""
        return replace(
            self, rules=tuple(est.rule for est in self.estimate(docs_df, sample_rows))
        )

    def estimate(
        self, docs_df: DataFrame, sample_rows: int = 2000
    ) -> list[RuleEstimate]:
        """Profile every rule on about ``sample_rows`` documents and rank the rules."""
        text, n_rules = self._text(), len(self.rules)
        sample_df = docs_df.sample(
            min(1.0, sample_rows / max(docs_df.count(), 1)), seed=0
        )
        metrics = build_text_metrics(col("text"), col("words"))
        # Array elements are evaluated in order, so each rule runs between two timestamps.
        trace_exprs = [_nano_time()]
        for rule in self.rules:
            trace_exprs += [when(rule.rejects(metrics), 1).otherwise(0), _nano_time()]
        trace = col("trace")
        elapsed_ns = (F.sum(trace[2 * i + 2] - trace[2 * i]) for i in range(n_rules))
        outcomes = (
            sample_df.select(
                text.alias("text"), explode(array(extract_words(text))).alias("words")
            )
            .select(array(*trace_exprs).alias("trace"))
            .groupBy(
                array(*(trace[2 * i + 1] for i in range(n_rules))).alias("verdicts")
            )
            .agg(F.count("*").alias("docs"), array(*elapsed_ns).alias("ns"))
            .collect()
        )
        sample_size = max(sum(row.docs for row in outcomes), 1)
        costs = [
            sum(row.ns[i] for row in outcomes) / sample_size for i in range(n_rules)
        ]
        return rank_rules(
            self.rules, costs, {tuple(row.verdicts): row.docs for row in outcomes}
        )

    def judge(
        self, docs_df: DataFrame, metric_names: Sequence[str] = ("n_words",)
    ) -> DataFrame:
        """Return each document's id, the requested metrics and ``rejected_by`` (null if kept)."""
        return docs_df.select(
            column(self.id_col), inline(array(self._verdict(metric_names)))
        )

    def keep(self, docs_df: DataFrame) -> DataFrame:
        """Return the rows that pass all rules."""
        return docs_df.where(self._verdict(["n_words"])["rejected_by"].isNull())

    def _text(self) -> Column:
        return coalesce(column(self.text_col), lit(""))

    def _verdict(self, metric_names: Sequence[str]) -> Column:
        def evaluate_words(words: Column) -> Column:
            lazy_metrics = build_text_metrics(self._text(), words)

            def apply_rules(values: Column) -> Column:
                metrics = lazy_metrics | {name: values[name] for name in metric_names}
                rejections = (
                    when(rule.rejects(metrics), rule.name) for rule in self.rules
                )
                first_rejection = coalesce(*rejections, lit(None).cast("string"))
                return values.withField("rejected_by", first_rejection)

            return let(
                struct(*(lazy_metrics[name].alias(name) for name in metric_names)),
                apply_rules,
            )

        return let(extract_words(self._text()), evaluate_words)


def rank_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcomes: Mapping[tuple[int, ...], int],
) -> list[RuleEstimate]:
    """Greedily order rules by the number of remaining documents they reject per unit cost.

    ``outcomes`` maps each combination of rule results to a document count, so a rule gets no credit
    for documents already rejected by an earlier one (Babu et al., 2004). Lower cost breaks ties.
    """
    remaining, unranked, ranked = Counter(outcomes), list(range(len(rules))), []
    sample_size = max(remaining.total(), 1)
    while unranked:
        n_rejected = {
            i: sum(n for results, n in remaining.items() if results[i])
            for i in unranked
        }
        best = max(
            unranked, key=lambda i: (n_rejected[i] / max(costs[i], 1), -costs[i])
        )
        ranked.append(
            RuleEstimate(rules[best], costs[best], n_rejected[best] / sample_size)
        )
        unranked.remove(best)
        remaining = {
            results: n for results, n in remaining.items() if not results[best]
        }
    return ranked


def _nano_time() -> Column:
    return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of every word 8-gram, built by doubling the n-gram width three times."""

    def double_width(ngrams: Column, width: int) -> Column:
        return let(
            ngrams,
            lambda arr: transform(arr, lambda x, i: xxhash64(x, get(arr, i + width))),
        )

    hashes = double_width(double_width(double_width(words, 1), 2), 4)
    return F.slice(hashes, 1, greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0)))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once."""

    def find_duplicate_starts(by_hash: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(by_hash, i - 1)["hash"], get(by_hash, i + 1)["hash"]
            )

        return sort_array(F.filter(by_hash, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(_REPEAT_WINDOW)
        lengths = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, width)
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    indexed = transform(windows, lambda x, i: struct(x.alias("hash"), i.alias("start")))
    n_repeated = let(
        let(sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) == size(windows), 0).otherwise(n_repeated)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it fails a base rule and whether it is kept."""
    docs_df = read_corpus(spark, data_dir, "documents")
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    too_short, repetitive = (
        rule.rejects({m: col(m) for m in metric_names}) for rule in BASE_RULES
    )
    evaluated_df = Cascade().tuned(docs_df).judge(docs_df, metric_names)
    return evaluated_df.select(
        "doc_id",
        *metric_names,
        (too_short | repetitive).alias("base_failed"),
        col("rejected_by").isNull().alias("kept"),
    )
