import random
import re
from collections import Counter

from skysweep.llm import quality_rules
from skysweep.llm.quality_rules import RULES, Cascade, Rule, rank_rules
from skysweep.llm.tables import read_corpus
from tests.llm import support
from tests.llm.support import random_text, spaced_words, table
from tests.support.compare import assert_same_rows
from tests.support.plans import planned

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_metrics(text: str | None) -> tuple:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "\n", "é😀#\t", "a\r\n", "\xa0 "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(150)]
    texts += [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        f"{random_text(1, 40_000)} {random_text(1, 20_000)}",
    ]
    metrics_df = (
        Cascade()
        .judge(table(spark, enumerate(texts)), METRIC_COLUMNS)
        .drop("rejected_by")
    )
    assert_same_rows(
        metrics_df,
        [(n, *reference_quality_metrics(text)) for n, text in enumerate(texts)],
    )


def test_rules_reject_violations_and_accept_boundary_values(spark):
    cases = [
        (None, random_text(1, 20)),
        ("too_short", random_text(1, 19)),
        ("too_short", None),
        (None, f"{random_text(1, 15)} {random_text(2, 70)} {random_text(1, 15)}"),
        (
            "repetitive",
            f"{random_text(1, 15)} {random_text(2, 69)} {random_text(1, 15)}",
        ),
        (None, random_text(1, 40) + "#" * 10),
        ("symbols", random_text(1, 40) + "#" * 11),
        ("shouting", " ".join(f"LOUD{n}" for n in range(30))),
        ("stuttering", " ".join(f"w{n // 3}" for n in range(30))),
        ("unbroken", random_text(1, 20) + "x" * 500),
        ("duplicate_lines", random_text(1, 90) + "\nmenu" * 9),
    ]
    result_df = Cascade().judge(table(spark, cases, "doc_id string, text string"))
    assert [row.rejected_by for row in result_df.collect()] == [
        rule for rule, _ in cases
    ]


def test_rules_are_ranked_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("costly", "cheap", "redundant", "rare")]
    outcome_counts = {
        (1, 1, 1, 0): 50,
        (1, 0, 0, 0): 10,
        (0, 0, 0, 1): 5,
        (0, 0, 0, 0): 35,
    }
    ranked = rank_rules(rules, [1000, 10, 11, 20], outcome_counts)
    assert [(entry.rule.name, entry.selectivity) for entry in ranked] == [
        ("cheap", 0.5),
        ("rare", 0.05),
        ("costly", 0.1),
        ("redundant", 0),
    ]


def test_tuning_orders_equally_selective_rules_by_cost(spark):
    rules = [
        Rule("costly", lambda m: m["n_repeat_words"] > 0),
        Rule("cheap", lambda m: m["n_words"] > 0),
    ]
    docs_df = table(spark, [(n, f"{random_text(n, 3000)} " * 2) for n in range(40)])
    assert [rule.name for rule in Cascade(rules).tuned(docs_df).rules] == [
        "cheap",
        "costly",
    ]


def test_rejection_short_circuits_later_rules(spark):
    divides_by_zero = Rule("ratio", lambda m: m["word_chars"] / m["n_words"] > 50)
    docs_df = table(spark, [(1, ""), (2, random_text(1, 30))])
    assert_same_rows(
        Cascade([RULES[0], divides_by_zero]).keep(docs_df).select("doc_id"), [(2,)]
    )


def test_keep_preserves_rows_without_shuffles_or_python_udfs(spark):
    valid_text = random_text(1, 30)
    rows = [(1, valid_text), (1, valid_text), (None, valid_text), (2, "")]
    docs_df = support.with_conflicting_columns(table(spark, rows))
    filtered_df = Cascade().tuned(docs_df).keep(docs_df)
    assert not re.search("Exchange|Python|Arrow", planned(filtered_df))
    assert_same_rows(filtered_df.select("doc_id"), [(1,), (1,), (None,)])
    support.assert_conflicting_columns_preserved(filtered_df.collect())


def test_empty_input(spark):
    docs_df = table(spark, [])
    assert Cascade().tuned(docs_df).judge(docs_df).collect() == []


def test_run_matches_reference_sql_and_labels(spark, data_dir):
    support.assert_matches_reference_sql(spark, quality_rules, data_dir)
    labels_df = read_corpus(spark, data_dir, "labels")
    result_df = quality_rules.run(spark, data_dir).join(labels_df, "doc_id")
    assert result_df.where("NOT base_failed AND kept != (quality = 1)").count() == 0
