import itertools
import random
from collections import Counter

import pytest

from skysweep.llm import license_scan
from skysweep.llm.license_scan import LicenseScanner
from skysweep.llm.licenses import TEMPLATES, LicenseTemplate
from skysweep.llm.tables import read_corpus
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support.compare import assert_same_rows


def reference_dice(left: str, right: str) -> float:
    a, b = (Counter(itertools.pairwise(text.split())) for text in (left, right))
    return 2 * (a & b).total() / (a.total() + b.total())


def test_matches_every_template_at_correct_offsets(spark):
    texts = [
        f"Ünï😀. {random_text(n, 30)}\n{t.text}\n\n{random_text(n, 9)}"
        for n, t in enumerate(TEMPLATES)
    ]
    rows = sorted(LicenseScanner().scan(table(spark, enumerate(texts))).collect())
    for row, text, template in zip(rows, texts, TEMPLATES, strict=True):
        [match] = row.matches
        assert (row.license, row.terms, text[match.start : match.stop]) == template
        assert row.dice == 1


def test_length_filter_has_no_false_negatives(spark):
    rng = random.Random(6)

    def random_sentence() -> str:
        return " ".join(rng.choices("abc", k=rng.randint(2, 30)))

    templates = [
        LicenseTemplate(str(n), "made up", random_sentence()) for n in range(25)
    ]
    texts = [random_sentence() for _ in range(400)]
    best_scores = [
        max(reference_dice(text, template.text) for template in templates)
        for text in texts
    ]
    assert 0.8 in best_scores and min(best_scores) < 0.8
    result_df = (
        LicenseScanner(templates)
        .scan(table(spark, enumerate(texts)))
        .select("doc_id", "dice")
    )
    assert_same_rows(
        result_df,
        [(n, dice if dice >= 0.8 else None) for n, dice in enumerate(best_scores)],
    )


def test_variants_near_misses_and_edge_cases(spark):
    mit_text = next(
        template.text for template in TEMPLATES if template.license == "MIT"
    )
    mit_comment = " * " + mit_text.replace('"', "”").replace(
        "THE AUTHORS", "ACME"
    ).replace("\n", "\n * ")
    cases = [
        ("MIT", 2, f"Copyright 2020 Acme. All rights reserved.\n{mit_comment}"),
        (
            "MIT",
            1,
            f"{random_text(1, 60_000)}. RELEASED under the M.I.T. Released under the mit licence",
        ),
        ("All-Rights-Reserved", 2, "All rights reserved. All rights reserved."),
        (None, 0, "Released under the BSD License."),
        (None, 0, "The tenant had all rights reserved for the coming year."),
        (None, 0, "All rights"),
        (None, 0, "reserved"),
        (None, 0, ""),
        (None, 0, None),
        (None, 0, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, cases, "doc_id string, count int, text string")
    )
    result_df = (
        LicenseScanner()
        .scan(docs_df.coalesce(1))
        .selectExpr("doc_id", "license", "size(matches)")
    )
    assert_same_rows(result_df, [(name, name, count) for name, count, _ in cases])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "word")]])
def test_empty_null_or_single_word_input(spark, rows):
    scanned_df = LicenseScanner().scan(table(spark, rows))
    assert_same_rows(scanned_df, [(1, None, None, None, [])] * len(rows))


def test_rejects_template_without_bigrams(spark):
    with pytest.raises(ValueError):
        LicenseScanner([LicenseTemplate("x", "y", "MIT")]).scan(table(spark, []))


def test_run_detects_licenses_in_corpus(spark, data_dir):
    docs_df = read_corpus(spark, data_dir, "documents")
    scanned_df = license_scan.run(spark, data_dir).join(docs_df, "doc_id")
    assert scanned_df.where(
        "(text RLIKE 'Licens|rights reserved') != (license IS NOT NULL)"
    ).isEmpty()
    assert scanned_df.select("license").dropna().distinct().count() == 5
