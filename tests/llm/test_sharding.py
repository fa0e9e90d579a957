from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from footfall.llm.sharding import (
    SlotMap,
    SlotMapStore,
    assign_shards,
    moved_records,
    record_size,
    write_shards,
)
from tests.llm.corpora import (
    EXTRA_COLUMN_VALUE,
    Doc,
    create_corpus_df,
    make_docs,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows, collect_sorted_rows

SLOT_BYTES = random.Random(0).choices(range(2000), k=4096)


def compute_shard_sizes(
    slot_map: SlotMap, slot_bytes: list[int] = SLOT_BYTES
) -> list[int]:
    bytes_by_shard = Counter()
    for shard, size in zip(slot_map.shard_of_slot, slot_bytes):
        bytes_by_shard[shard] += size
    assert sorted(bytes_by_shard) == list(range(slot_map.n_shards))
    return list(bytes_by_shard.values())


@pytest.mark.parametrize("n_shards", [15, 17, 40])
def test_resizing_balances_shards_with_near_minimal_data_movement(n_shards):
    old_map = SlotMap.balanced(SLOT_BYTES, 16)
    new_map = old_map.rebalanced(SLOT_BYTES, n_shards)
    moved_bytes = sum(
        size
        for size, old_shard, new_shard in zip(
            SLOT_BYTES, old_map.shard_of_slot, new_map.shard_of_slot
        )
        if old_shard != new_shard
    )
    assert new_map.version == 2 and max(compute_shard_sizes(new_map)) <= 1.011 * min(
        compute_shard_sizes(new_map)
    )
    assert moved_bytes <= 1.05 * sum(SLOT_BYTES) * abs(n_shards - 16) / max(
        n_shards, 16
    )


def test_oversized_slot_gets_dedicated_shard():
    skewed_bytes = [sum(SLOT_BYTES), *SLOT_BYTES[1:]]
    largest, *others = sorted(
        compute_shard_sizes(
            SlotMap.balanced(SLOT_BYTES, 8).rebalanced(skewed_bytes, 8), skewed_bytes
        ),
        reverse=True,
    )
    assert largest == skewed_bytes[0] and max(others) < 1.01 * min(others)


def test_edge_case_rows_get_contiguous_positions_per_shard(spark, tmp_path):
    docs = [
        *make_docs(generate_text(seed, 20) for seed in range(300)),
        *make_edge_case_docs(),
    ]
    corpus_df = create_corpus_df(spark, docs, "shard", "text_hash")
    result = assign_shards(corpus_df, 4, SlotMapStore(spark, str(tmp_path)), n_slots=32)
    assert result.columns == [
        *corpus_df.columns,
        "virtual_slot",
        "position",
        "map_version",
    ]
    assert_rows(
        result.select(*Doc._fields, "text_hash"),
        [(*doc, EXTRA_COLUMN_VALUE) for doc in docs],
    )
    shard_positions = collect_sorted_rows(result.select("shard", "position"))
    row_counts = Counter(shard for shard, _ in shard_positions)
    assert shard_positions == [
        (shard, position) for shard in range(4) for position in range(row_counts[shard])
    ]


def test_duplicate_texts_do_not_skew_shards_and_map_versions_are_retained(
    spark, tmp_path
):
    store = SlotMapStore(spark, str(tmp_path / "map"))
    corpus_df = create_corpus_df(
        spark,
        make_docs(
            ["the same text"] * 2000
            + [generate_text(seed, seed % 50, 50) for seed in range(2000)]
        ),
    )
    sharded_df = assign_shards(corpus_df, 4, store)
    sizes = [
        size
        for _, size in collect_sorted_rows(
            sharded_df.groupBy("shard").agg(F.sum(record_size()))
        )
    ]
    assert max(sizes) < 1.01 * min(sizes)
    assert_rows(
        assign_shards(corpus_df.repartition(5), 4, store),
        collect_sorted_rows(sharded_df),
    )
    assert store.latest().version == 1

    write_shards(assign_shards(corpus_df, 5, store), str(tmp_path / "shards"))
    moved_df = moved_records(corpus_df, store.load(1), store.load(2))
    new_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=4"))
    assert_rows(
        moved_df.select("doc_id", "to_shard"),
        collect_sorted_rows(new_shard_df.select("doc_id", lit(4))),
    )
    with pytest.raises(FileExistsError):
        store.save(store.load(1))


def test_rejects_more_shards_than_slots(spark, tmp_path):
    with pytest.raises(ValueError, match="slots"):
        assign_shards(
            create_corpus_df(spark, []),
            9,
            SlotMapStore(spark, str(tmp_path)),
            n_slots=8,
        )
