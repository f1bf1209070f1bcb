"""Read and write compact binary token files for training, Huffman-coded using corpus-wide token frequencies.

A directory contains shards of documents in ascending ``doc_id`` order, with file names that sort in the same order.
The ``manifest`` Parquet table lists the shards and is written last, so a directory without it is incomplete. Each
shard is self-contained::

    "TOKHUFF1", then the vocabulary size, document count and block count                 3 x int64
    the code length of each token id, 0 if it has no code                                uint8 each
    each document's doc_id, then each document's token count                             int64 each
    each block's checkpoint: its bit offset in the encoded ids                           int64 each
    the encoded ids (see ``huffman``)

All numbers are little-endian.
"""

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id

from depotbooks.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from depotbooks.llm.batches import BATCH_BYTES, Columns, map_chunks
from depotbooks.llm.corpus import deduplicate_by_doc_id
from depotbooks.llm.huffman import (
    HuffmanCode,
    compute_block_layout,
    compute_code_lengths,
)
from depotbooks.llm.steps import Step
from depotbooks.llm.tokenizing import TextEncoder
from depotbooks.operators.running import running_sum
from depotbooks.sources.storage import (
    SharedPath,
    resolve_filesystem,
    write_file_atomically,
)

# Maximum shard size, unless the shard consists of a single larger document.
SHARD_BYTES = 2 * BATCH_BYTES

_MAGIC = b"TOKHUFF1"
_HEADER_FORMAT = "<8s3q"
_MANIFEST_SCHEMA = "file string, first_doc_id bigint, n_docs bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int = 0,
    max_code_bits: int = 18,
) -> None:
    """Tokenize each ``text``, append ``eos_id`` and write the ids to ``output_dir``, which must be new or empty.

    Null or empty text produces only the EOS token. Null and duplicate ``doc_id`` values are handled by
    ``deduplicate_by_doc_id``, and other columns are ignored. Empty input produces a manifest with no shards. Texts
    are tokenized once, and only the encoded data is shuffled. Shard writes are atomic and idempotent on task retry.
    """
    target = SharedPath(docs.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    encoder = TextEncoder(tokenizer_path)
    vocab_size = max(encoder.vocabulary_size, eos_id + 1)
    id_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")

    texts = deduplicate_by_doc_id(docs.select("doc_id", "text")).select(
        "doc_id", make_valid_utf8("text")
    )
    tokenize = partial(_tokenize, encoder, eos_id, id_dtype)
    tokenized = Step(
        map_chunks(texts, "doc_id bigint, ids binary", tokenize, 2 * BATCH_BYTES)
    )
    code = HuffmanCode(
        compute_code_lengths(
            _count_ids(tokenized.rows, id_dtype, vocab_size), max_code_bits
        )
    )

    encoded_schema = "doc_id bigint, n_tokens bigint, checkpoints binary, coded binary"
    encoded = Step(
        map_chunks(tokenized.rows, encoded_schema, partial(_encode, code, id_dtype)),
        replaces=tokenized,
    )
    sorted_docs = encoded.rows.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id"
    )
    shard_metadata = map_chunks(
        sorted_docs,
        _MANIFEST_SCHEMA,
        partial(_write_shard, str(target), code.lengths),
        SHARD_BYTES,
    )
    shards = Step(
        shard_metadata.withColumn("part", spark_partition_id()), replaces=encoded
    ).rows

    manifest = running_sum(
        shards, [], col("part"), ["first_doc_id"], {"n_tokens": "end"}
    )
    manifest = manifest.selectExpr(
        "file", "first_doc_id", "n_docs", "n_tokens", "end - n_tokens AS start"
    )
    manifest.write.parquet(str(target / "manifest"))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode token files into ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``file`` and ``ids``.

    ``ids`` is a binary column of packed little-endian unsigned 32-bit integers.
    """
    source = SharedPath(spark, input_dir)
    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        str(source / "manifest")
    )
    shards = manifest.select("file", "start").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, file string, ids binary"
    return map_chunks(shards, schema, partial(_read_shard, str(source)), chunk_bytes=0)


def decode_shard(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a shard into its doc_ids, a flat array of token ids, and per-document offsets into that array."""
    magic, vocab_size, n_docs, n_blocks = struct.unpack_from(_HEADER_FORMAT, content)
    if magic != _MAGIC:
        raise ValueError("not a shard of token ids")
    body = np.frombuffer(content, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    code_lengths, index, encoded = np.split(
        body, [vocab_size, vocab_size + 8 * (2 * n_docs + n_blocks)]
    )
    doc_ids, n_tokens, checkpoints = np.split(
        index.view("<i8").copy(), [n_docs, 2 * n_docs]
    )
    token_offsets = lengths_to_offsets(n_tokens)
    block_sizes = np.diff(
        compute_block_layout(token_offsets)[0], append=token_offsets[-1]
    )
    return (
        doc_ids,
        HuffmanCode(code_lengths).decode(encoded, checkpoints, block_sizes),
        token_offsets,
    )


def _tokenize(
    encoder: TextEncoder,
    eos_id: int,
    id_dtype: np.dtype,
    doc_ids: pa.Array,
    texts: pa.Array,
) -> Columns:
    ids, offsets = encoder.encode(texts)
    ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
    return doc_ids, binary_array(ids_with_eos, offsets + np.arange(len(offsets)))


def _count_ids(tokenized: DataFrame, id_dtype: np.dtype, vocab_size: int) -> np.ndarray:
    """Count occurrences of each token id in the corpus. Collects at most one row per id to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode(
    code: HuffmanCode, id_dtype: np.dtype, doc_ids: pa.Array, ids: pa.Array
) -> Columns:
    data, offsets = flatten_bytes(ids)
    token_offsets = offsets // id_dtype.itemsize
    encoded, byte_offsets, checkpoints = code.encode(data.view(id_dtype), token_offsets)
    checkpoints = binary_array(
        checkpoints.astype("<i8"), compute_block_layout(token_offsets)[1]
    )
    return (
        doc_ids,
        np.diff(token_offsets),
        checkpoints,
        binary_array(encoded, byte_offsets),
    )


def _write_shard(
    output_dir: str,
    code_lengths: np.ndarray,
    doc_ids: pa.Array,
    n_tokens: pa.Array,
    checkpoints: pa.Array,
    encoded: pa.Array,
) -> Columns:
    doc_ids = doc_ids.to_numpy()
    n_tokens = n_tokens.to_numpy()
    data, byte_offsets = flatten_bytes(encoded)
    doc_checkpoints, checkpoint_offsets = flatten_bytes(checkpoints)
    shard_checkpoints = (
        doc_checkpoints.view("<i8")
        + 8 * byte_offsets[offsets_to_row_indices(checkpoint_offsets // 8)]
    )
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(code_lengths), len(doc_ids), len(shard_checkpoints)
    )
    index = np.concatenate([doc_ids, n_tokens, shard_checkpoints]).astype("<i8")

    filename = f"tokens-{int(doc_ids[0]) + 2**63:016x}.huff"
    write_file_atomically(
        *resolve_filesystem(output_dir),
        filename,
        b"".join([header, code_lengths, index, data]),
    )
    return [filename], doc_ids[:1], [len(doc_ids)], [n_tokens.sum()]


def _read_shard(input_dir: str, filenames: pa.Array, starts: pa.Array) -> Columns:
    (filename,), (start,) = filenames.to_pylist(), starts.to_pylist()
    filesystem, root = resolve_filesystem(input_dir)
    with filesystem.open_input_file(f"{root}/{filename}") as stream:
        doc_ids, ids, offsets = decode_shard(stream.read())
    return (
        doc_ids,
        start + offsets[:-1],
        np.diff(offsets),
        [filename] * len(doc_ids),
        binary_array(ids, offsets),
    )
