"""Format chat logs as training text, dropping conversations that are a prefix of a longer one.

A service that logs the full history with every request stores each conversation once per turn.
A rolling 128-bit hash over roles and texts identifies every prefix of every conversation. An
anti-join keeps the conversations whose full hash matches no proper prefix of another, and only
those are rendered. Deduplication uses hashes only. Text is shuffled once for rendering, and a
second time only for conversations that are too long for one row. Edge cases:

- Null text is treated as empty, and a null role as ``unknown``. Long texts are not truncated.
- Turn numbers are only used for ordering: gaps are allowed and nulls sort first. Ties are broken
  by role and then by the MD5 of the text. Duplicate rows count once.
- Among identical conversations, the smallest id is kept. Rows with a null id are dropped.
- Empty input gives an empty result, and extra columns are ignored regardless of name.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_set,
    concat,
    count,
    exists,
    length,
    lit,
    max_by,
    md5,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from skysweep.llm.common.frames import semi_join_keys, anti_join_keys
from skysweep.llm.common.running import with_range_blocks, running_sum, running_xor
from skysweep.llm.tables import read_corpus
from skysweep.operators.joins import lookup
from skysweep.workspace import materialize

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Render turns as ``opening + role + after_role + text + closing + separator`` (ChatML)."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            return concat(
                self._heading(turn), turn["text"], lit(self.closing + self.separator)
            )

        return array_join(transform(turns, render_turn), "")

    def trained_spans(self, turns: Column) -> Column:
        """Return the 0-based code point span of each trained turn's text and closing marker."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self._heading(turn))
            stop = start + length(turn["text"]) + len(self.closing)
            span = struct(start.alias("start"), stop.alias("stop"))
            is_trained = turn["role"].isin(*self.trained_roles)
            prev_spans = acc["spans"]
            spans = when(is_trained, array_append(prev_spans, span)).otherwise(
                prev_spans
            )
            return struct(
                (stop + len(self.separator)).alias("length"), spans.alias("spans")
            )

        empty_spans = array().cast("array<struct<start:int,stop:int>>").alias("spans")
        return aggregate(
            turns, struct(lit(0).alias("length"), empty_spans), accumulate_spans
        )["spans"]

    def has_markers(self, turns: Column) -> Column:
        """Check whether any role or text contains template markers, which could inject a turn."""
        markers = lit(list(filter(None, (self.opening, self.closing)))).cast(
            "array<string>"
        )
        return exists(
            turns,
            lambda turn: exists(markers, concat(turn["role"], turn["text"]).contains),
        )

    def _heading(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in a log of ``conv_id``, ``turn``, ``role`` and ``text``.

    The output has ``conv_id``, ``part``, ``n_turns``, ``text``, ``trained_spans``, ``has_markers``
    and ``copies``, the number of times the conversation was logged. A conversation of up to
    ``part_turns`` turns produces one row. Longer ones are split every ``part_turns`` turns,
    regardless of turn numbering, and concatenating the parts in order gives the full text.
    """
    if part_turns < 1:
        raise ValueError("A part must hold at least one turn.")
    turns = chat_log.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    digest = unhex(md5("text")).alias("digest")
    turns = turns.withColumn("place", struct("turn", "role", digest))
    prefixes = _compute_prefix_hashes(turns.select("conv_id", "place"))
    parts = (
        _assign_parts(turns, prefixes, part_turns)
        .groupBy("conv_id", "part")
        .agg(_sort_turns(collect_set(struct("turn", "role", "text"))).alias("turns"))
    )
    sorted_turns = col("turns")
    return parts.join(
        _deduplicate_parts(prefixes, part_turns), ["conv_id", "part"]
    ).select(
        "conv_id",
        "part",
        size(sorted_turns).cast("long").alias("n_turns"),
        template.render(sorted_turns).alias("text"),
        template.trained_spans(sorted_turns).alias("trained_spans"),
        template.has_markers(sorted_turns).alias("has_markers"),
        "copies",
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``position`` and the prefix hashes ``before`` and ``through`` that turn.

    Each turn is hashed with its position, and a prefix hash is the XOR of its turn hashes. This is
    order-sensitive, yet can be computed in parallel across the blocks of a conversation.
    """
    blocked_turns = with_range_blocks(turns.distinct(), "conv_id", "place")
    numbered = materialize(
        running_sum(blocked_turns, ["conv_id"], ["place"], position=lit(1))
    )
    hash_cols = "position", "place.role", "place.digest"
    turn_hashes = {half: xxhash64(lit(half), *hash_cols) for half in ("hi", "lo")}
    prev_hashes = (
        col(half).bitwiseXOR(h).alias(half) for half, h in turn_hashes.items()
    )
    return materialize(
        running_xor(numbered, ["conv_id"], ["position"], **turn_hashes).select(
            "conv_id",
            "place",
            "position",
            struct(*prev_hashes).alias("before"),
            struct(*turn_hashes).alias("through"),
        )
    )


def _deduplicate_parts(prefixes: DataFrame, part_turns: int) -> DataFrame:
    """Return the parts and ``copies`` of each distinct maximal conversation, by its smallest id."""
    return materialize(
        prefixes.groupBy("conv_id")
        .agg(
            max_by("through", "position").alias("hash"),
            F.max("position").alias("turns"),
        )
        .groupBy("hash")
        .agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("copies"),
            F.max("turns"),
        )
        .toDF("hash", "conv_id", "copies", "turns")
        .join(
            prefixes.select(col("before").alias("hash")).distinct(), "hash", "left_anti"
        )
        .selectExpr(
            "conv_id",
            f"explode(sequence(0, (turns - 1) div {part_turns})) part",
            "copies",
        )
    )


def _assign_parts(turns: DataFrame, prefixes: DataFrame, part_turns: int) -> DataFrame:
    """Add a ``part`` column. Only turns of multi-part conversations need the lookup join."""
    conv_id = col("conv_id")
    long_conv_ids = prefixes.where(col("position") == part_turns + 1).select(conv_id)
    part_lookup = prefixes.where(col("position") > part_turns).selectExpr(
        "conv_id", "place", f"(position - 1) div {part_turns} AS part"
    )
    multi_part = lookup(
        semi_join_keys(turns, conv_id, long_conv_ids),
        part_lookup,
        ["conv_id", "place"],
        "left",
    )
    single_part = anti_join_keys(turns, conv_id, long_conv_ids)
    return single_part.unionByName(multi_part, allowMissingColumns=True).fillna(
        {"part": 0}
    )


def _sort_turns(turns: Column) -> Column:
    def with_sort_key(turn: Column) -> Column:
        role = turn["role"].alias("role")
        text = turn["text"].alias("text")
        return struct(turn["turn"], role, md5(text), text)

    return sort_array(transform(turns, with_sort_key))


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all maximal conversations as ChatML, with the spans of assistant turns."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))
