import itertools
import random
from fractions import Fraction
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from skysweep.llm import jaccard_join
from skysweep.llm.jaccard import rtree, tile_join
from skysweep.llm.jaccard.components import connected_components
from skysweep.llm.jaccard.tile_join import candidate_pairs
from skysweep.llm.jaccard_join import JaccardJoin
from tests.llm import support
from tests.llm.support import ASCII_LOWERCASE_MAP, random_text, spaced_words, table
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Drifting copies, a crowd of near copies, shared boilerplate, and tiny and odd texts."""
    chance, found = random.Random(9), []
    for family in range(12):
        words = random_text(family, chance.randrange(5, 150)).split()
        for _ in range(10):
            found.append(" ".join(words))
            at = chance.randrange(len(words))
            words[at : at + chance.randrange(2)] = [random_text(len(found) + 99, 1)]
    found += [f"{random_text('crowd', 60)} {random_text(n, n % 9)}" for n in range(50)]
    found += [" ".join(chance.choices("ab", k=chance.randrange(12))) for _ in range(60)]
    found += [
        None,
        None,
        "",
        " \n",
        "É",
        "é",
        found[0].upper(),
        found[0].replace(" ", "\t "),
    ]
    found += [
        random_text("long", 30_000),
        random_text("long", 29_000),
        random_text("tie", 12),
        random_text("tie", 11),
    ]
    return dict(zip(chance.sample(range(-(2**62), 2**62 - 1), len(found)), found))


def reference_similar_pairs(
    texts: dict, width: int, threshold: str
) -> tuple[dict, dict]:
    sets = {}
    for doc_id, text in texts.items():
        words = spaced_words((text or "").translate(ASCII_LOWERCASE_MAP))
        starts = range(max(len(words) - width + 1, bool(words)))
        sets[doc_id] = {tuple(words[at : at + width]) for at in starts}
    links = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        union = len(sets[a]) + len(sets[b]) - shared
        if shared and Fraction(shared, union) >= Fraction(threshold):
            links[a, b] = shared / union
    return sets, links


def reference_components(nodes, links) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in links:
        united = groups[a] | groups[b]
        groups.update(dict.fromkeys(united, united))
    return {node: min(group) for node, group in groups.items()}


@pytest.mark.parametrize(
    "join", [JaccardJoin(3, 0.9), JaccardJoin(5, 0.8, groups=8, tile_shingles=3000)]
)
def test_components_agree_with_comparing_all_pairs(spark, texts, join):
    sets, links = reference_similar_pairs(texts, join.width, str(join.threshold))
    component = reference_components(texts, links)
    assert_same_rows(
        join.link_counts(table(spark, texts.items())),
        [
            (n, len(sets[n]), component[n], sum(n in link for link in links))
            for n in texts
        ],
    )


def test_links_between_representatives(spark, texts):
    sets, links = reference_similar_pairs(texts, 2, "0.5")
    first = {
        n: min(m for m in sets if sets[m] == own) if own else n
        for n, own in sets.items()
    }
    pairs, members = JaccardJoin(2, 0.5, tile_shingles=9000).links(
        table(spark, texts.items())
    )
    assert_same_rows(members, first.items())
    between = [
        (a, b, alike)
        for (a, b), alike in links.items()
        if (first[a], first[b]) == (a, b)
    ]
    assert_same_rows(pairs, between)


def test_the_first_of_each_component_stays(spark, texts):
    component = reference_components(texts, reference_similar_pairs(texts, 3, "0.9")[1])
    kept = JaccardJoin(3, 0.9, tile_shingles=2000).deduplicate(
        table(spark, texts.items())
    )
    assert_same_rows(kept.select("doc_id"), zip(set(component.values())))


def test_a_tight_crowd_is_counted_without_forming_its_pairs(spark):
    crowd = [(n, f"{random_text('crowd', 80)} copy{n}") for n in range(3000)]

    def no_pairs(*_):
        raise AssertionError("Members of the crowd were compared.")

    no_pairs.__module__ = tile_join.__name__
    with mock.patch.object(tile_join, "candidate_pairs", no_pairs):
        found = JaccardJoin(tile_shingles=20_000).link_counts(table(spark, crowd))
    assert_same_rows(found, [(n, 77, 0, 2999) for n in range(3000)])


def test_the_tree_returns_exactly_the_pairs_that_the_bound_allows():
    chance = np.random.default_rng(10)
    counts = chance.poisson(3, (300, 6)) + 1
    block = chance.integers(3, size=300)
    pivot = np.arange(300).clip(60, 250)
    side = np.zeros(300, int)
    tile = pa.table(
        {"block": block, "side": side, "pivot": pivot, "counts": counts.tolist()}
    )
    found = [
        sorted(pair)
        for part in candidate_pairs(tile, Fraction(4, 5))
        for pair in zip(*part)
    ]
    overlap, union = (
        f(counts[:, None], counts).sum(axis=2) for f in (np.minimum, np.maximum)
    )
    may_pair = (block[:, None] == block) & (pivot[:, None] != pivot)
    allowed = np.triu(may_pair & (5 * overlap >= 4 * union), 1)
    assert found and sorted(found) == np.argwhere(allowed).tolist()


def test_boxes_spare_most_comparisons():
    points = np.random.default_rng(11).integers(10_000, size=(3000, 2))
    compared = []

    def near(boxes: rtree.Boxes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        compared.append(len(a))
        gaps = np.maximum(boxes.low[a] - boxes.high[b], boxes.low[b] - boxes.high[a])
        return (gaps <= 20).all(axis=1)

    assert sum(len(left) for left, _ in rtree.self_join(points, near, keys=1)) > 0
    assert sum(compared) < len(points) ** 2 / 100


def test_a_long_chain_and_a_hub_each_become_one_component(spark):
    nodes = random.Random(12).sample(range(1000), 60)
    links = [
        *itertools.pairwise(nodes[:30]),
        *((nodes[30], node) for node in nodes[31:]),
    ]
    edges = table(
        spark, [(max(link), min(link)) for link in links], "id long, parent long"
    )
    moved = [
        pair
        for pair in reference_components(nodes, links).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(connected_components(edges), moved)


def test_one_row_of_each_group_stays(spark):
    text = random_text(1, 100)
    docs = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, "a"),
        (4, "b"),
        (4, None),
    ]
    docs += [(None, text), (None, text), (5, None), (6, None)]
    kept = (
        JaccardJoin()
        .deduplicate(support.with_conflicting_columns(table(spark, docs)))
        .collect()
    )
    assert_same_rows([row[:2] for row in kept], [docs[1], (4, "b"), *docs[-4:]])
    support.assert_conflicting_columns_preserved(kept)


def test_no_documents(spark):
    assert JaccardJoin().components(table(spark, [])).collect() == []


def test_given_corpus(spark, data_dir):
    support.assert_matches_reference_sql(spark, jaccard_join, data_dir)
