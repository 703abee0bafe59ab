import random
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from skysweep.llm import sharding
from skysweep.llm.sharding import Sharder, jump_hash
from tests.llm import support
from tests.llm.support import random_text, table
from tests.support.compare import assert_same_rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows: list) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(3)
    shard_counts = [1, 2, 16, 1000, 2**31 - 1]
    keys = [0, 1, -1, 2**63 - 1, -(2**63), 2**32 - 1]
    keys += [rng.randrange(-(2**63), 2**63) for _ in range(300)]
    keys_df = table(spark, zip(keys), "key long")
    result_df = keys_df.select(
        "key", *(jump_hash(col("key"), count) for count in shard_counts)
    )
    assert_same_rows(
        result_df,
        [
            (key, *(reference_jump_hash(key, count) for count in shard_counts))
            for key in keys
        ],
    )


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    moves = Sharder(16, "id").moves(spark.range(20_000), 20).collect()
    assert {row.new_shard for row in moves} == {16, 17, 18, 19}
    assert len(moves) == pytest.approx(20_000 * 4 / 20, rel=0.05)


def test_assigns_slots_to_duplicate_and_null_rows(spark):
    docs = (
        [(n, "text") for n in range(300)]
        + [(7, "text")] * 40
        + [(None, None), (None, "")]
    )
    docs = support.with_conflicting_columns(table(spark, docs)).selectExpr(
        "*", "'old' AS Shard"
    )
    rows = Sharder(3).assign(docs.withColumn("tags", expr("map('a', 1)"))).collect()
    assert len(rows) == 342 and len({(row.doc_id, row.shard) for row in rows}) == 301
    assert_contiguous_slots(rows)
    support.assert_conflicting_columns_preserved(rows)


def test_shard_files_are_sorted_by_slot(spark, out_dir):
    Sharder(2, "id").write(spark.range(500), out_dir)
    slots_per_shard = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"]
        ]
        for shard_dir in Path(out_dir).glob("shard=*")
    ]
    assert sum(map(len, slots_per_shard)) == 500
    assert all(
        [slot.as_py() for slot in slots] == list(range(len(slots)))
        for slots in slots_per_shard
    )


def test_manifest(spark, tmp_path):
    texts = [
        None,
        "",
        "é😀",
        random_text(0, 50_000),
        *(random_text(n, 3) for n in range(200)),
    ]
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(sharding.run(spark, str(tmp_path)).collect())
    contents = [(text or "").encode() for text in texts]
    assert [(r.size, r.text_crc32) for r in rows] == [
        (len(c) + 1, zlib.crc32(c)) for c in contents
    ]
    assert {row.shard for row in rows} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    assert_contiguous_slots(rows)


def test_empty_input(spark):
    assert Sharder().assign(table(spark, [])).collect() == []
