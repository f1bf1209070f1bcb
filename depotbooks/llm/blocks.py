"""Text blocks that store their positions in arrays and exchange keys with each other through a shuffle.

One row per byte would be about thirty times the size of the corpus. Instead, positions stay in their block, each
block sends only its distinct keys, and keys for the same bucket are packed into one row. This also limits skew: a
bucket receives even a hot key only once per block.
"""

import io
import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from depotbooks.llm.arrays import (
    LOW_BYTE_MASKS,
    binary_array,
    flag_run_starts,
    sliding_uint64,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
)
from depotbooks.llm.batches import Columns, arrow_schema, map_chunks, record_batch

BLOCK_BYTES = 5 << 18
POSITIONS_PER_BUCKET = 1 << 20

# ``positions`` is the number of positions in the block that can still emit a key.
BLOCK_SCHEMA = "positions bigint, content binary"
_MESSAGE_SCHEMA = "bucket bigint, block bigint, records binary"


class Block(NamedTuple):
    """Passages concatenated in ``data``, each with its document id and its start offset in that document.

    Positions with equal ``classes`` share a prefix up to the length compared so far; class 0 marks eliminated
    positions. A class has the same value in ``ranks`` in every block, or 0 if it occurs in no other block.
    """

    doc_ids: np.ndarray
    starts: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    classes: np.ndarray = np.empty(0, np.int32)
    ranks: np.ndarray = np.empty(0, np.uint64)

    def pack(self) -> bytes:
        stream = io.BytesIO()
        # Delta-encode the classes: they are numbered by first occurrence, so nearly all deltas are 0 or 1.
        for array in self._replace(classes=np.diff(self.classes, prepend=np.int32(0))):
            np.save(stream, array)
        return zstandard.compress(stream.getbuffer(), 1)

    @classmethod
    def unpack(cls, content: bytes) -> "Block":
        stream = io.BytesIO(zstandard.decompress(content))
        block = cls(*(np.load(stream) for _ in cls._fields))
        return block._replace(classes=np.cumsum(block.classes, dtype=np.int32))


class KeyExchange(Protocol):
    """One round trip that shuffles keys from blocks to buckets and returns the responses to the blocks."""

    record_widths: Sequence[int]
    answer_width: int
    schema: str

    def ask(self, block: Block) -> tuple[Sequence[np.ndarray], Any]:
        """Return the numeric request columns (the first two form the key) and any state that ``settle`` needs."""

    def answer(
        self,
        records: Sequence[np.ndarray],
        group_ids: np.ndarray,
        global_ids: np.ndarray,
    ) -> np.ndarray:
        """Return one number per distinct key.

        ``group_ids`` maps each record to its key's index, and ``global_ids`` holds a globally unique id per key.
        """

    def settle(self, block: Block, state: Any, responses: np.ndarray) -> Columns:
        """Return the block's output rows, given the responses in the order of its request records."""


def to_blocks(passages: DataFrame) -> DataFrame:
    """Pack adjacent rows of ``doc_id``, ``start`` and ``bytes`` into blocks."""

    def pack_block(doc_ids: pa.Array, starts: pa.Array, texts: pa.Array) -> Columns:
        block = Block(doc_ids.to_numpy(), starts.to_numpy(), *flatten_bytes(texts))
        return [len(block.data)], [block.pack()]

    return map_chunks(
        passages.select("doc_id", "start", "bytes"),
        BLOCK_SCHEMA,
        pack_block,
        BLOCK_BYTES,
    )


def assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Assign each block a unique id. The ids are stable only once the result is materialised."""
    return blocks.withColumn("block", monotonically_increasing_id())


def run_key_exchange(blocks: DataFrame, exchange: KeyExchange) -> DataFrame:
    """Run ``exchange`` on materialised blocks with ids. Keys are recomputed to apply the responses, not stored."""
    num_buckets = math.ceil(
        (blocks.agg(F.sum("positions")).first()[0] or 1) / POSITIONS_PER_BUCKET
    )
    message_schema = arrow_schema(_MESSAGE_SCHEMA)
    result_schema = arrow_schema(exchange.schema)

    def sort_by_bucket(records: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        bucket_ids = (mix64(mix64(records[0]) + records[1]) % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        return order, bucket_ids[order]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The initial keys are plain text, which zstd halves in size. Spark's own fast codec does not shrink it.
        compress = zstandard.ZstdCompressor(1).compress
        for batch in batches:
            for block_id, content in zip(batch["block"].to_pylist(), batch["content"]):
                records, _ = exchange.ask(Block.unpack(content.as_py()))
                order, bucket_ids = sort_by_bucket(records)
                starts = np.flatnonzero(flag_run_starts(bucket_ids))
                packed = _to_bytes(
                    [column[order] for column in records], exchange.record_widths
                )
                payloads = [
                    compress(packed[start:end].data)
                    for start, end in pairwise([*starts.tolist(), len(order)])
                ]
                yield record_batch(
                    [bucket_ids[starts], np.full(len(starts), block_id), payloads],
                    message_schema,
                )

    def build_responses(requests: pa.Table) -> pa.Table:
        bucket_ids, block_ids, packed = (
            column.combine_chunks() for column in requests.columns
        )
        data, offsets = flatten_bytes(
            pa.array(map(zstandard.ZstdDecompressor().decompress, packed.to_pylist()))
        )
        records = _from_bytes(data, exchange.record_widths)
        group_ids = _dense_ranks(records[0], records[1])
        global_ids = (
            np.arange(group_ids.max() + 1) * num_buckets + bucket_ids[0].as_py() + 1
        )
        responses = _to_bytes(
            [exchange.answer(records, group_ids, global_ids)[group_ids]],
            [exchange.answer_width],
        )
        payloads = binary_array(responses, offsets // sum(exchange.record_widths))
        return pa.Table.from_batches(
            [record_batch([bucket_ids, block_ids, payloads], message_schema)]
        )

    def apply_responses(block_table: pa.Table, response_table: pa.Table) -> pa.Table:
        block = Block.unpack(block_table["content"][0].as_py())
        records, state = exchange.ask(block)
        data, _ = flatten_bytes(
            response_table.sort_by("bucket")["records"].combine_chunks()
        )
        responses = np.empty(len(records[0]), np.uint64)
        responses[sort_by_bucket(records)[0]] = _from_bytes(
            data, [exchange.answer_width]
        )[0]
        return pa.Table.from_batches(
            [record_batch(exchange.settle(block, state, responses), result_schema)]
        )

    responses_df = (
        blocks.mapInArrow(build_requests, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(build_responses, _MESSAGE_SCHEMA)
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(apply_responses, exchange.schema)
    )


def _dense_ranks(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each ``(primary, secondary)`` pair."""
    order = np.lexsort([secondary, primary])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = (
        lengths_to_offsets(
            flag_run_starts(primary[order]) | flag_run_starts(secondary[order])
        )[1:]
        - 1
    )
    return ranks


def _to_bytes(columns: Sequence[np.ndarray], widths: Sequence[int]) -> np.ndarray:
    """Serialise the columns to one row of bytes per record, keeping the low ``width`` bytes of each value."""
    low_bytes = [
        column.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        for column, width in zip(columns, widths)
    ]
    return np.hstack(low_bytes)


def _from_bytes(data: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    windows = sliding_uint64(data)
    num_records = len(data) // sum(widths)
    return [
        windows[offset :: sum(widths)][:num_records] & LOW_BYTE_MASKS[width]
        for offset, width in zip(lengths_to_offsets(widths), widths)
    ]
