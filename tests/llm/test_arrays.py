from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import key_counts, tasks
from footfall.llm.arrays import (
    KEY_COUNT_DTYPE,
    HashedWords,
    counted,
    pack,
    pack_sparse,
    count_by_key,
    unpack,
)
from footfall.llm.key_index import KeyIndex
from footfall.llm.lookup import HashIndexShard, SortedHashShard
from footfall.llm.perfect_hash import PerfectHash
from tests.llm.corpora import split_words

TEXTS = st.lists(
    st.none() | st.text("ab é\x00\x1c \t\n", max_size=30) | st.text("ab", min_size=40),
    min_size=1,
)


def random_keys(n: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, n)


def assert_same_partition(hashes: np.ndarray, values: list) -> None:
    assert len(hashes) == len(values)
    assert (
        len(set(zip(hashes.tolist(), values)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@settings(max_examples=200)
@given(TEXTS)
def test_hashes_match_iff_words_or_windows_match(texts):
    hashed = HashedWords.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert hashed.counts.tolist() == [len(words) for words in expected]
    assert_same_partition(hashed.hashes, [word for words in expected for word in words])
    assert_same_partition(
        hashed.windows(3),
        [tuple(words[i : i + 3]) for words in expected for i in range(len(words))],
    )


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * i + "b" + "a" * (size - i - 1)
        for size in range(1, 70)
        for i in range(size)
    ]
    assert_same_partition(HashedWords.of(pa.array(variants)).hashes, variants)


@pytest.mark.parametrize("n", [0, 1, 255, 256, 50_000])
def test_packets_round_trip(n):
    records = counted(random_keys(n), np.arange(n))
    assert unpack(pack(records), KEY_COUNT_DTYPE).tolist() == records.tolist()


def test_packet_counts_are_summed_across_multiple_merges(monkeypatch):
    monkeypatch.setattr(tasks, "KEYS_PER_TASK", 10)
    batches = [random_keys(300, seed) % 200 - 100 for seed in range(9)]
    totals = key_counts.merge_count_packets(
        key_counts.to_packets(count_by_key(batch), 3) for batch in batches
    )
    assert dict(totals.tolist()) == Counter(np.concatenate(batches).tolist())


def test_blocks_are_bounded_and_never_split_a_text(monkeypatch):
    monkeypatch.setattr(tasks, "KEYS_PER_TASK", 5)
    blocks = [["a" * 8, None, "b" * 8], ["c" * 8], ["d" * 95, ""], ["e" * 21]]
    texts = [text for block in blocks for text in block]
    assert [
        texts[block_slice] for block_slice in tasks.block_slices(pa.array(texts))
    ] == blocks


@pytest.mark.parametrize("n", [0, 1, 2, 63, 100_000])
def test_perfect_hash_is_minimal(n):
    keys = random_keys(n)
    perfect_hash = PerfectHash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n))
    assert (perfect_hash.slots(random_keys(1000, seed=1)) < n).all()


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(np.array([1, 2, 2]))


@pytest.mark.parametrize("n", [0, 1, 2, 341, 100_000])
def test_key_index_handles_present_and_missing_keys(n):
    keys = random_keys(n)
    boundary_keys = [0, -1, -(2**63), 2**63 - 1]
    for indexed_keys in (keys, np.append(keys, boundary_keys), np.arange(n) << 42):
        positions = {key: i for i, key in enumerate(indexed_keys.tolist())}
        queries = np.concatenate(
            [indexed_keys[::-1], indexed_keys, boundary_keys, random_keys(1000, seed=1)]
        )
        assert KeyIndex(indexed_keys).find(queries).tolist() == [
            positions.get(key, -1) for key in queries.tolist()
        ]


@pytest.mark.parametrize("n", [0, 1, 9, 5000])
@pytest.mark.parametrize("every", [1, 7, 10_000])
def test_sparse_packets_round_trip(n, every):
    positions = np.arange(1, n + 1)
    records = counted(
        random_keys(n) * (positions % (2 * every) == 0), positions % every == 0
    )
    for values in (records, records["key"], records["count"].astype(np.float32)):
        assert unpack(pack_sparse(values), values.dtype).tolist() == values.tolist()


@pytest.mark.parametrize("n", [0, 1000])
@pytest.mark.parametrize("shard_type", [SortedHashShard, HashIndexShard])
def test_shards_return_zero_for_missing_keys(shard_type, n):
    keys = random_keys(n)
    shard = shard_type(keys, np.arange(1, n + 1))
    assert shard.get(np.append(keys[::-1], 5)).tolist() == [*range(n, 0, -1), 0]
