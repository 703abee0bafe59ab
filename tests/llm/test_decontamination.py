import random
import re

import pytest

from skysweep.llm import decontamination
from skysweep.llm.decontamination import Decontaminator
from skysweep.llm.positional_index import PositionalIndex
from tests.llm import support
from tests.llm.support import ASCII_LOWERCASE_MAP, random_text, table
from tests.support.compare import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def reference_hits(
    text: str | None, item: str | None, ngram_size: int, slop: int
) -> set[int]:
    words = tokenize_words(text)
    query = tokenize_words(item)
    hits = set()
    for offset in range(max(len(query) - ngram_size + 1, bool(query))):
        ngram = query[offset : offset + ngram_size]
        for start in (pos for pos, word in enumerate(words) if word == ngram[0]):
            remaining = ngram[:]
            for pos, word in enumerate(words[start : start + len(ngram) + slop], start):
                remaining = remaining[word == remaining[0] :]
                if not remaining:
                    hits.update(range(start, pos + 1))
                    break
    return hits


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_sliding_window(spark, out_dir, slop):
    rng = random.Random(8)

    def generate_text(token_limit: int) -> str:
        return "".join(
            rng.choices(["a ", "B, ", "b\n", "é-", "7."], k=rng.randrange(token_limit))
        )

    texts = [generate_text(40) for _ in range(120)] + [None, "", "...", "rare"]
    items = [generate_text(12) for _ in range(20)] + [None, "?", "rare", "a absent"]
    docs = table(spark, enumerate(texts), "id long, text string")
    PositionalIndex.build(docs, out_dir, segment_bytes=500)
    index = PositionalIndex.open(spark, out_dir)
    queries = table(spark, enumerate(items), "item long, text string")
    matches = index.search(queries, 5, slop, block_bytes=200)
    assert_same_rows(
        matches.join(index.documents(), ["segment", "offset"]).selectExpr(
            "id", "item", "explode(sequence(start, stop - 1))"
        ),
        [
            (doc_id, item_id, hit)
            for doc_id, text in enumerate(texts)
            for item_id, item in enumerate(items)
            for hit in reference_hits(text, item, 5, slop)
        ],
    )


def test_report_handles_threshold_boundary_and_edge_case_rows(spark):
    quote = random_text("quote", 13)
    other_text = random_text("other", 20)
    items = [
        (10, quote),
        (10, quote),
        (9, f"start {quote}"),
        (None, other_text),
        (3, None),
    ]
    docs = [
        (1, f"{random_text(1, 247)} {quote.upper()}!"),
        (2, f"{random_text(2, 248)} {quote}"),
    ]
    docs += [
        (3, quote.rpartition(" ")[0]),
        (3, quote.rpartition(" ")[2]),
        (4, None),
        (None, other_text),
    ]
    docs += [(5, f"{random_text(5, 80_000)} start {quote}")]
    decontaminator = Decontaminator()
    report = decontaminator.report(
        decontaminator.index(table(spark, docs).coalesce(1)),
        table(spark, items, ITEMS_SCHEMA),
    )
    assert_same_rows(
        report.drop("matches"),
        [
            (1, 260, 13, True, [9, 10]),
            (2, 261, 13, False, [9, 10]),
            (3, 12, 0, False, []),
            (3, 1, 0, False, []),
            (4, 0, 0, False, []),
            (None, 20, 20, True, []),
            (5, 80_014, 14, False, [9, 10]),
        ],
    )


def test_drops_contaminated_rows_by_text_not_id(spark):
    docs = [(1, "a secret"), (1, "clean"), (1, "clean"), (None, "Secret"), (None, None)]
    clean_docs = Decontaminator().decontaminate(
        support.with_conflicting_columns(table(spark, docs)),
        table(spark, [(1, "secret")], ITEMS_SCHEMA),
    )
    rows = clean_docs.collect()
    assert_same_rows(
        [row[:2] for row in rows], [(1, "clean"), (1, "clean"), (None, None)]
    )
    support.assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "")], [])]
)
def test_empty_corpus_or_benchmark(spark, docs, items):
    decontaminator = Decontaminator()
    report = decontaminator.report(
        decontaminator.index(table(spark, docs)), table(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(report, [(1, 0, 0, False, [], [])] * len(docs))


def test_matches_reference_on_sample_data(spark, data_dir):
    support.assert_matches_reference_sql(spark, decontamination, data_dir)
