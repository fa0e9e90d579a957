from __future__ import annotations

from collections import Counter

import pytest

from footfall.llm.arrays import KEY_COUNT_DTYPE, HashedWords, unpack
from footfall.llm.key_counts import merge_count_packets, build_count_packets
from footfall.llm.tasks import KEYS_PER_TASK_SETTING
from footfall.session import settings
from tests.llm.corpora import create_corpus_df, make_docs, split_words


@pytest.mark.parametrize("vocabulary", [50, 5000])
def test_task_emits_each_key_once_with_bounded_buffer(spark, vocabulary):
    texts = [
        " ".join(f"n{(start + offset) % vocabulary}" for offset in range(50))
        for start in range(0, 5000, 50)
    ]
    texts += [None, "", " "]
    with settings(spark, {KEYS_PER_TASK_SETTING: "200"}):
        docs_df = create_corpus_df(spark, make_docs(texts)).coalesce(1)
        packets = build_count_packets(
            docs_df, lambda block: HashedWords.of(block).hashes, 1
        ).toArrow()
    sizes = [
        len(unpack(packet, KEY_COUNT_DTYPE)) for packet in packets["packet"].to_pylist()
    ]
    assert sum(sizes) == vocabulary and max(sizes) <= 400
    expected = Counter(word for text in texts for word in split_words(text))
    assert sorted(merge_count_packets(packets.to_batches())["count"]) == sorted(
        expected.values()
    )
