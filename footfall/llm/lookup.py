"""Key lookups against sharded arrays, as an alternative to exploding documents into rows and joining.

Each block of documents requests the distinct keys it needs and computes its results from the returned values. Tables
whose measured size is small enough are broadcast. Otherwise keys are sent to their shards in packets and the values
are sent back, so no task ever holds more than one shard or one block. Shards and blocks are stored in bucketed tables
and read in place, so only the packets are shuffled. Both strategies produce the same rows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.arrays import partition_by_shard, mix64, pack, pack_sparse, unpack
from footfall.llm.key_index import KeyIndex
from footfall.llm.scratch import ScratchSpace
from footfall.llm.tasks import shard_count, ship_package, text_blocks

MAX_BROADCAST_BYTES = 64 << 20

_PACKET_SCHEMA = "table int, shard int, block long, packet binary"
_ROUTING_KEYS = ("table", "shard", "copy")
# Blocks are processed in a few waves, each of which releases its shuffle files before the next starts.
_BLOCKS_PER_WAVE, _MAX_WAVES = 64, 8
# Shards are replicated so that each replica serves roughly this many blocks' worth of keys.
_BLOCKS_PER_REPLICA = 8
# A shard is stored as a single row, which Spark copies several times in transit, so keep it well below task memory.
_SHARDS_PER_TASK = 4


class LookupRequest(NamedTuple):
    """A block's distinct keys for each table, and a callback that computes the result columns from their values."""

    keys: Sequence[np.ndarray]
    finish: Callable[..., Mapping[str, np.ndarray | pa.Array | list]]


RequestBuilder = Callable[[pa.RecordBatch], LookupRequest]
RequestHandler = Callable[[DataFrame], DataFrame]


class Shard(Protocol):
    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or zeros for missing keys."""


class SortedHashShard:
    """A shard that stores key hashes in a sorted array and looks them up by binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mix64(keys)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values[order]

    def get(self, keys: np.ndarray) -> np.ndarray:
        values = np.zeros(len(keys), self._values.dtype)
        hashes = mix64(keys)
        if len(self._hashes):
            order = np.argsort(hashes)
            idx = np.minimum(
                np.searchsorted(self._hashes, hashes[order]), len(self._hashes) - 1
            )
            is_match = self._hashes[idx] == hashes[order]
            values[order[is_match]] = self._values[idx[is_match]]
        return values


class HashIndexShard:
    """A shard stored as plain arrays that lazily builds a hash index of its keys in the task that queries it."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        # Sorted keys compress well. Missing keys resolve to the zero sentinel at index -1.
        self._keys = keys[order]
        self._values = np.append(values.take(order), np.zeros(1, values.dtype))

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(self._keys)

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._values.take(self._index.find(keys))


class TableLayout(NamedTuple):
    """The table metadata needed to route requests and decode responses."""

    n_shards: int
    value_type: np.dtype


@dataclass(frozen=True)
class ShardedTable:
    """A lookup table with 64-bit keys, stored as one (`shard`, `content`) row per shard."""

    shards: DataFrame
    layout: TableLayout
    n_bytes: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        value_type: np.dtype,
        scratch: ScratchSpace,
        shard_factory: Callable[[np.ndarray, np.ndarray], Shard] = SortedHashShard,
    ) -> ShardedTable:
        """Build a table from `df`, which must have a unique `key` and a column for each field of `value_type`."""
        spark = df.sparkSession
        ship_package(spark)
        n_shards = shard_count(spark, _SHARDS_PER_TASK * df.count(), least=1)

        def build_shard(shard_id_row: pa.Table, entries: pa.Table) -> pa.Table:
            values = np.empty(len(entries), value_type)
            for name in value_type.names:
                values[name] = entries[name].to_numpy()
            content = pickle.dumps(
                shard_factory(entries["key"].to_numpy(), values),
                pickle.HIGHEST_PROTOCOL,
            )
            return pa.table(
                {
                    "shard": shard_id_row["shard"],
                    "n_bytes": [len(content)],
                    "content": [content],
                }
            )

        shard_ids = (
            spark.range(n_shards)
            .select(col("id").cast("int").alias("shard"))
            .groupBy("shard")
        )
        entries_df = df.select(
            "key",
            *value_type.names,
            pmod("key", lit(n_shards)).cast("int").alias("shard"),
        )
        cogrouped = shard_ids.cogroup(entries_df.groupBy("shard"))
        shards = scratch.table(
            cogrouped.applyInArrow(
                build_shard, "shard int, n_bytes long, content binary"
            ),
            "shards",
        )
        return cls(
            shards,
            TableLayout(n_shards, value_type),
            shards.agg(F.sum("n_bytes")).first()[0],
        )


class BroadcastTable:
    """A sharded table whose shards are all broadcast, so every task can query them locally."""

    def __init__(self, table: ShardedTable):
        # Stream shards through the driver one at a time so it never holds the whole table in memory.
        broadcast = table.shards.sparkSession.sparkContext.broadcast
        self._shards = {
            row.shard: broadcast(pickle.loads(row.content))
            for row in table.shards.toLocalIterator()
        }
        self._value_type = table.layout.value_type

    def get(self, keys: np.ndarray) -> np.ndarray:
        values = np.empty(len(keys), self._value_type)
        for shard_id, idx in partition_by_shard(keys, len(self._shards)):
            values[idx] = self._shards[shard_id].value.get(keys[idx])
        return values


def can_broadcast(spark: SparkSession, tables: Sequence[ShardedTable]) -> bool:
    """Whether the tables together are within the setting `spark.footfall.maxBroadcastBytes`."""
    limit = int(
        spark.conf.get("spark.footfall.maxBroadcastBytes", str(MAX_BROADCAST_BYTES))
    )
    return sum(table.n_bytes for table in tables) <= limit


def lookup_join(
    docs: DataFrame,
    tables: Sequence[ShardedTable],
    build_request: RequestBuilder,
    result_ddl: str,
    scratch: ScratchSpace,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Replace `text` in `docs` with the columns in `result_ddl`, computed from the tables via `build_request`.

    Like `text`, columns in `drop` are passed to `build_request` but omitted from the output. The result no longer
    depends on the tables, but may read from `scratch`. `spark.footfall.maxBroadcastBytes` sets the broadcast threshold.
    """
    if not can_broadcast(docs.sparkSession, tables):
        return shuffle_lookup_join(
            docs, tables, build_request, result_ddl, scratch, drop
        )

    broadcast_tables = [BroadcastTable(table) for table in tables]
    schema = _result_schema(docs.drop(*drop), result_ddl)

    def process_block(block: pa.RecordBatch) -> pa.RecordBatch:
        request = build_request(block)
        return _build_result_batch(
            block,
            request,
            [table.get(keys) for table, keys in zip(broadcast_tables, request.keys)],
            schema,
        )

    return docs.mapInArrow(
        lambda batches: map(process_block, text_blocks(batches)), schema
    )


def shuffle_lookup_join(
    docs: DataFrame,
    tables: Sequence[ShardedTable],
    build_request: RequestBuilder,
    result_ddl: str,
    scratch: ScratchSpace,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Like `lookup_join`, but always shuffle keys to the shards instead of broadcasting, regardless of table size."""
    return route_requests(
        docs,
        [table.layout for table in tables],
        partial(_replicate_shards, tables),
        build_request,
        result_ddl,
        scratch,
        drop,
    )


def route_requests(
    docs: DataFrame,
    layouts: Sequence[TableLayout],
    handler_factory: Callable[[int, ScratchSpace], RequestHandler],
    build_request: RequestBuilder,
    result_ddl: str,
    scratch: ScratchSpace,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Run a lookup join by exchanging request and response packets. The result is stored in `scratch`.

    `handler_factory` is called once, with the number of blocks per wave and a scratch space that lasts for all waves.
    The handler it returns is called once per wave. It receives requests with `table`, `shard`, `block` and a `packet`
    of keys, and returns the same rows with packets of values, which must not depend on how requests are batched.
    Blocks are materialised first, so a retried task requests the same keys.
    """
    ship_package(docs.sparkSession)
    schema = _result_schema(docs.drop(*drop), result_ddl)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, content in zip(batch["block"].to_pylist(), batch["content"]):
                rows = [
                    {
                        "table": table_id,
                        "shard": shard_id,
                        "block": block_id,
                        "packet": pack(keys.take(idx)),
                    }
                    for table_id, keys in enumerate(
                        build_request(_deserialize_block(content)).keys
                    )
                    for shard_id, idx in partition_by_shard(
                        keys, layouts[table_id].n_shards
                    )
                ]
                yield pa.RecordBatch.from_pylist(rows, packet_schema)

    def apply_responses(stored: pa.Table, responses: pa.Table) -> pa.Table:
        block = _deserialize_block(stored["content"][0])
        request = build_request(block)
        packets = {
            (row["table"], row["shard"]): row["packet"] for row in responses.to_pylist()
        }
        values = [
            np.empty(len(keys), layout.value_type)
            for keys, layout in zip(request.keys, layouts)
        ]
        for table_id, (keys, layout) in enumerate(zip(request.keys, layouts)):
            for shard_id, idx in partition_by_shard(keys, layout.n_shards):
                values[table_id].put(
                    idx, unpack(packets[table_id, shard_id], layout.value_type)
                )
        return pa.Table.from_batches(
            [_build_result_batch(block, request, values, schema)]
        )

    packet_schema = to_arrow_schema(StructType.fromDDL(_PACKET_SCHEMA))
    wave_results = []
    with ScratchSpace(docs.sparkSession) as routing_scratch:
        serialized_df = docs.mapInArrow(_serialize_blocks, "content binary").withColumn(
            "block", monotonically_increasing_id()
        )
        with_lane_df = serialized_df.withColumn(
            "lane", pmod(F.hash("block"), lit(_MAX_WAVES))
        )
        blocks_df = routing_scratch.bucketed(
            with_lane_df, "blocks", ["block"], partition_by="lane"
        )
        n_blocks = blocks_df.count()
        n_full_waves = n_blocks // max(
            _BLOCKS_PER_WAVE, 4 * docs.sparkSession.sparkContext.defaultParallelism
        )
        n_waves = min(_MAX_WAVES, 1 << n_full_waves.bit_length())
        handle_requests = handler_factory(
            math.ceil(n_blocks / n_waves), routing_scratch
        )
        for wave_id in range(n_waves):
            wave_df = blocks_df.where(col("lane") % n_waves == wave_id)
            responses_df = handle_requests(
                wave_df.mapInArrow(emit_requests, _PACKET_SCHEMA)
            )
            result_df = (
                wave_df.groupBy("block")
                .cogroup(responses_df.groupBy("block"))
                .applyInArrow(apply_responses, schema)
            )
            wave_results.append(scratch.table(result_df, "answered"))
    return reduce(DataFrame.union, wave_results)


def build_responses(requests: pa.Table, packets: Sequence[bytes]) -> pa.Table:
    """Build response rows from the routing columns of `requests` and the given `packets`."""
    return requests.select(["table", "shard", "block"]).append_column(
        "packet", pa.array(packets, pa.binary())
    )


def _replicate_shards(
    tables: Sequence[ShardedTable], n_blocks: int, scratch: ScratchSpace
) -> RequestHandler:
    """Store enough shard replicas for waves of `n_blocks` blocks, bucketed by routing key, and return their handler."""
    replica_counts = [
        1 + n_blocks // (_BLOCKS_PER_REPLICA * table.layout.n_shards)
        for table in tables
    ]
    n_copies = lit(replica_counts)[col("table")]
    shard_dfs = (
        table.shards.withColumn("table", lit(table_id))
        for table_id, table in enumerate(tables)
    )
    shards = reduce(DataFrame.union, shard_dfs).withColumn(
        "copy", explode(sequence(lit(0), n_copies - 1))
    )
    return partial(
        _lookup_in_shards, scratch.bucketed(shards, "copies", _ROUTING_KEYS), n_copies
    )


def _lookup_in_shards(
    shards: DataFrame, n_copies: Column, requests: DataFrame
) -> DataFrame:
    requests = requests.withColumn("copy", pmod(F.hash("block"), n_copies))
    return (
        shards.groupBy(*_ROUTING_KEYS)
        .cogroup(requests.groupBy(*_ROUTING_KEYS))
        .applyInArrow(_serve_shard_requests, _PACKET_SCHEMA)
    )


def _serve_shard_requests(stored: pa.Table, requests: pa.Table) -> pa.Table:
    shard = pickle.loads(stored["content"][0].as_buffer())
    value_arrays = (
        shard.get(unpack(packet.as_py(), np.int64)) for packet in requests["packet"]
    )
    return build_responses(requests, [pack_sparse(values) for values in value_arrays])


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block in text_blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})


def _deserialize_block(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _result_schema(docs: DataFrame, result_ddl: str) -> StructType:
    return StructType([*docs.drop("text").schema, *StructType.fromDDL(result_ddl)])


def _build_result_batch(
    block: pa.RecordBatch, request: LookupRequest, values: list, schema: StructType
) -> pa.RecordBatch:
    columns = dict(zip(block.column_names, block.columns)) | dict(
        request.finish(*values)
    )
    return pa.RecordBatch.from_pydict(columns, to_arrow_schema(schema))
