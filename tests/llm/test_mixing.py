import math
import random
from collections import Counter, defaultdict

import pytest

from skysweep.llm import mixing
from skysweep.llm.mixing import Mixer
from skysweep.llm.tables import read_corpus
from tests.llm import support
from tests.llm.support import random_text, table
from tests.support.compare import assert_same_rows

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: dict, budget: float = 1.5) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_targets_met(rows: list, source_by_id: dict, get_sampled_size) -> dict:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[source_by_id[row.doc_id]].append(row)
    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        group = rows_by_source[source]
        assert all(
            (r.source_size, r.target) == pytest.approx((sizes[source], target))
            for r in group
        )
        assert (
            abs(sum(map(get_sampled_size, group)) - target)
            <= max(row.size for row in group) / 2
        )
        assert all(
            get_sampled_size(row) in (0, row.size, 2 * row.size) for row in group
        )
    return rows_by_source


def test_rates_are_exponentially_tilted_and_meet_targets(spark):
    rng = random.Random(2)
    sources = rng.choices(["Z", "a", "é", "😀", "", None], [1, 6, 2, 1, 1, 4], k=400)
    docs = [
        (n, random_text(n, int(rng.lognormvariate(3, 1))), s)
        for n, s in enumerate(sources)
    ]
    docs += [(400, None, "a"), (401, " ", "wordless"), (402, random_text(0, 3000), "a")]
    rows = Mixer().copies(table(spark, docs, SCHEMA)).collect()
    assert len(rows) == len(docs)

    source_by_id = {doc_id: source for doc_id, _, source in docs}
    for group in assert_targets_met(
        rows, source_by_id, lambda row: row.size * row.copies
    ).values():
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            group[0].target, rel=1e-4
        )
        tilts = [math.log(row.rate) / row.size for row in group if 0 < row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert_same_rows(
        Mixer().copies(table(spark, docs[::-1], SCHEMA).repartition(3)), rows
    )


def test_named_weights_duplicate_rows_and_extra_columns(spark):
    docs = [(1, "a b", "kept")] * 2 + [
        (None, "c", "kept"),
        (2, None, "kept"),
        (3, "d e", "other"),
    ]
    mixer = Mixer({"kept": 1, None: 1}, budget=9, max_copies=3)
    mixed_rows = mixer.mix(
        support.with_conflicting_columns(table(spark, docs, SCHEMA))
    ).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {1: 6, None: 3}
    support.assert_conflicting_columns_preserved(mixed_rows)


@pytest.mark.parametrize("budget", [0.6, 1.5])
def test_short_documents_offset_rounding_error_from_long_documents(spark, budget):
    sizes = [
        (source, size) for source in "abcdef" for size in [1000] * 6 + [*range(1, 70)]
    ]
    docs_df = table(
        spark,
        [(n, random_text(n, size), s) for n, (s, size) in enumerate(sizes)],
        SCHEMA,
    )
    target_fractions = Counter()
    for row in Mixer(weights=(1,), budget=budget).copies(docs_df).collect():
        assert row.copies in (math.floor(row.rate), math.ceil(row.rate))
        target_fractions[sizes[row.doc_id][0]] += row.size * row.copies / row.target
    assert list(target_fractions.values()) == pytest.approx([1] * 6, rel=0.005)


def test_empty_input(spark):
    assert Mixer().copies(table(spark, [], SCHEMA)).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Mixer(weights=(1, -1))


def test_run_meets_targets_on_corpus(spark, data_dir):
    source_by_id = dict(
        read_corpus(spark, data_dir, "documents").select("doc_id", "source").collect()
    )
    assert_targets_met(
        mixing.run(spark, data_dir).collect(), source_by_id, lambda row: row.taken
    )
