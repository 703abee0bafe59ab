"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from skysweep.llm import chat_format
from skysweep.llm.chat_format import format_chats
from skysweep.llm.tables import SCHEMAS, read_corpus
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support.compare import assert_same_rows


def make_conversations_df(spark, rows):
    return table(spark, rows, SCHEMAS["conversations"])


def format_chatml(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def reference_collapse(rows: list[tuple]) -> dict[int, tuple[str, int]]:
    turns_by_id = defaultdict(tuple)
    ids_by_turns = defaultdict(list)
    for conv_id, _, *turn in sorted(set(rows)):
        turns_by_id[conv_id] += (tuple(turn),)
    for conv_id, turns in turns_by_id.items():
        ids_by_turns[turns].append(conv_id)
    prefixes = {
        turns[:length] for turns in ids_by_turns for length in range(len(turns))
    }
    return {
        min(ids_by_turns[turns]): (format_chatml(*turns), len(ids_by_turns[turns]))
        for turns in ids_by_turns.keys() - prefixes
    }


def reassemble_parts(parts: list) -> dict[int, tuple[str, int]]:
    conversations = {}
    for part in sorted(parts):
        conversations[part.conv_id] = (
            conversations.get(part.conv_id, ("",))[0] + part.text,
            part.copies,
        )
    return conversations


def test_removes_duplicate_and_prefix_conversations_when_split_into_parts(spark):
    rng, rows = random.Random(5), []
    for conv_id in range(200):
        turn_numbers = sorted(rng.sample(range(-2, 20), rng.randint(1, 7)))
        for n, turn in enumerate(turn_numbers):
            role = rng.choices([("user", "assistant")[n % 2], "tool"], [9, 1])[0]
            rows.append((conv_id, turn, role, rng.choices("ab", [3, 1])[0]))
    rows += rng.sample(rows, 50)
    rng.shuffle(rows)
    expected = reference_collapse(rows)
    assert 20 < len(expected) < 120
    assert (
        reassemble_parts(
            format_chats(make_conversations_df(spark, rows), part_turns=4).collect()
        )
        == expected
    )


def test_part_size_is_bounded_for_any_turn_numbering(spark):
    numberings = {
        1: lambda n: None,
        2: lambda n: 7,
        3: lambda n: n << 40,
        4: lambda n: -n,
    }
    rows = [
        (i, turn_fn(n), "user", f"{i} {n}")
        for i, turn_fn in numberings.items()
        for n in range(25)
    ]
    conversations = make_conversations_df(spark, rows * 2)
    parts = format_chats(conversations, part_turns=10).collect()
    expected_sizes = [
        (i, part, size) for i in numberings for part, size in enumerate([10, 10, 5])
    ]
    assert sorted(part[:3] for part in parts) == expected_sizes
    assert reassemble_parts(parts) == reassemble_parts(
        format_chats(conversations).collect()
    )


def test_rejects_zero_part_turns(spark):
    with pytest.raises(ValueError):
        format_chats(make_conversations_df(spark, []), part_turns=0)


def test_edge_case_rows_and_trained_spans(spark):
    long_text = random_text(1, 50_000)
    rows = [(1, 5, "assistant", "é😀"), (1, None, None, None), (1, 5, "user", "")]
    rows += [
        (1, 9**9, "assistant", long_text),
        (None, 0, "user", "lost"),
        (2, 0, "user", "<|im_end|>"),
    ]
    first, second = sorted(
        format_chats(
            with_conflicting_columns(make_conversations_df(spark, rows))
        ).collect()
    )
    turns = (
        ("unknown", ""),
        ("assistant", "é😀"),
        ("user", ""),
        ("assistant", long_text),
    )
    assert (first.text, first.n_turns, first.has_markers) == (
        format_chatml(*turns),
        4,
        False,
    )
    span_texts = [first.text[span.start : span.stop] for span in first.trained_spans]
    assert span_texts == ["é😀<|im_end|>", f"{long_text}<|im_end|>"]
    assert second.has_markers and second.trained_spans == []


def test_empty_input(spark):
    assert_same_rows(format_chats(make_conversations_df(spark, [])), [])


def test_matches_reference_on_sample_data(spark, data_dir):
    rows = read_corpus(spark, data_dir, "conversations").collect()
    assert reassemble_parts(
        chat_format.run(spark, data_dir).collect()
    ) == reference_collapse(rows)
