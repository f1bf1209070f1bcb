import random
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from depotbooks.llm import queries, token_files, tokenizing
from depotbooks.llm.arrays import lengths_to_offsets
from depotbooks.llm.huffman import BLOCK_TOKENS, HuffmanCode, compute_code_lengths
from depotbooks.llm.token_files import decode_shard, read_token_files, write_token_files
from depotbooks.llm.tokenizing import TextEncoder
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_prose


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


def expected_rows(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    for doc_id in sorted(texts):
        token_ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            0,
        ]
        yield doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes()
        start += len(token_ids)


@pytest.mark.parametrize("counts", [[1, 1, 2, 3, 5, 80], [4, 4, 4, 4, 4], [9, 1], [7]])
@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits).astype(int)
    candidates = map(np.array, product(range(1, max_bits + 1), repeat=len(counts)))
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() <= 1
    )
    assert lengths[1:] @ counts == min(
        candidate @ counts for candidate in candidates if (0.5**candidate).sum() <= 1
    )


def test_rejects_too_many_token_ids_for_max_bits():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, int), 3)


def test_codes_are_canonical():
    encoded, _, _ = HuffmanCode(np.array([3, 1, 3, 2], np.uint8)).encode(
        np.array([1, 3, 0, 2]), np.array([0, 4])
    )
    assert encoded.tolist() == [0b0_10_110_11, 0b1_0000000]


def test_blocks_decode_independently_from_checkpoints():
    token_ids = np.minimum(
        np.random.default_rng(0).zipf(1.3, 5 * BLOCK_TOKENS + 7), 4000
    )
    codec = HuffmanCode(compute_code_lengths(np.bincount(token_ids), 10))
    encoded, _, checkpoints = codec.encode(token_ids, np.array([0, len(token_ids)]))
    decoded = codec.decode(encoded, checkpoints[[5, 2]], np.array([7, BLOCK_TOKENS]))
    assert decoded.tolist() == [
        *token_ids[-7:],
        *token_ids[2 * BLOCK_TOKENS : 3 * BLOCK_TOKENS],
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 30_000)
    fragments = [
        *"ab sST'.,!|<>1 \n\t\r\x0b\x1c\x00\x85\xa0  　éà日🙂",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    encoder = TextEncoder(f"{tokenizer_dir}/{name}")
    for _ in range(5):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)),
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert offsets.tolist() == lengths_to_offsets(list(map(len, expected))).tolist()
        assert token_ids.tolist() == [
            token_id for sequence in expected for token_id in sequence
        ]


def test_sample_data_round_trip_matches_reference_tokenizer(
    spark, sample_dir, sample_column, tokenizer_file
):
    expected = expected_rows(tokenizer_file, sample_column("documents", "text"))
    actual = sorted(
        map(tuple, queries.token_digests(spark, sample_dir).drop("path").collect())
    )
    assert actual == [(*row, zlib.crc32(token_bytes)) for *row, token_bytes in expected]


def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, documents, tokenizer_file, output, monkeypatch
):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 400)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 200_000),
        *(generate_prose(seed % 20, 30) for seed in range(40)),
    ]
    texts = {
        (index * 37) % 101 * 2**50 - 2**55: text for index, text in enumerate(texts)
    }
    docs = documents([*texts.items(), *texts.items(), (None, "no id")]).withColumn(
        "ids", lit(1)
    )
    write_token_files(docs, output, tokenizer_file)

    actual = sorted(map(tuple, read_token_files(spark, output).drop("file").collect()))
    assert actual == list(expected_rows(tokenizer_file, texts))
    shard_doc_ids = [
        decode_shard(path.read_bytes())[0]
        for path in sorted(Path(output).glob("*.huff"))
    ]
    assert len(shard_doc_ids) > 5 and np.concatenate(shard_doc_ids).tolist() == sorted(
        texts
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, output, tokenizer_file)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_corpus_without_text_round_trips(
    spark, documents, tokenizer_file, output, texts
):
    write_token_files(documents(texts), output, tokenizer_file)
    actual = sorted(map(tuple, read_token_files(spark, output).drop("file").collect()))
    assert actual == list(expected_rows(tokenizer_file, texts))
