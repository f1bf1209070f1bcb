import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from depotbooks.llm import blocks, queries, repeated_passages
from depotbooks.llm.repeated_passages import remove_repeated_passages
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_random_words, generate_prose


def collect_dedup_results(docs, min_bytes=50):
    rows = remove_repeated_passages(docs, min_bytes).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        row.doc_id: (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    }


def test_sample_data_matches_brute_force(spark, sample_dir, sample_column):
    texts = sample_column("documents", "text")
    expected = {
        (
            doc_id,
            n_bytes := len(texts[doc_id].encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in plain.repeated_passages(texts, 50).items()
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("min_bytes", [1, 12, 50, 64])
def test_many_small_blocks_and_buckets_match_brute_force(
    documents, monkeypatch, min_bytes
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2500)
    monkeypatch.setattr(blocks, "POSITIONS_PER_BUCKET", 5000)
    monkeypatch.setattr(repeated_passages, "PIECE_BYTES", 700)
    rng = random.Random(0)
    source_text = generate_prose(0, 900, "cc")
    texts_with_excerpts = [
        generate_prose(seed, 5, "bb")
        + source_text[(start := rng.randrange(5000)) : start + 40 + seed]
        + generate_prose(seed, 3)
        for seed in range(40)
    ]
    low_entropy_texts = ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(10)]
    texts = [
        source_text,
        *texts_with_excerpts,
        *low_entropy_texts,
        *(replace_random_words(source_text, seed, 30) for seed in range(4)),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [generate_prose(9, 20)] * 40
    texts = {
        (index * 7919) % 1009 * 2**40 - 2**49: text for index, text in enumerate(texts)
    }
    assert collect_dedup_results(
        documents(texts), min_bytes
    ) == plain.repeated_passages(texts, min_bytes)


def test_applies_exact_threshold_and_ignores_cross_boundary_and_same_document_matches(
    documents,
):
    digits = "".join(map(str, range(100, 140)))
    texts = {
        1: digits[:60],
        2: digits[60:],
        3: f"<{digits[35:85]}>",
        4: f"<{digits[:49]}>",
        5: f"[{digits[:50]}]",
    }
    actual = collect_dedup_results(documents(texts | {6: "z" * 200}))
    assert {doc_id: spans for doc_id, (spans, _) in actual.items() if spans} == {
        5: [(1, 51)]
    }
    assert actual[5][1] == b"[]"


def test_deduplicates_rows_and_overwrites_conflicting_columns(documents):
    text = "é" * 40
    docs = documents([(1, text), (1, text), (None, text), (2, text), (3, None)])
    docs = docs.withColumns(
        {
            name: lit(0)
            for name in ("removed_spans", "kept_bytes", "start", "whole", "gap")
        }
    )
    assert collect_dedup_results(docs) == {
        1: ([], text.encode()),
        2: ([(0, 80)], b""),
        3: ([], b""),
    }


def test_empty_input_returns_no_rows(documents):
    assert collect_dedup_results(documents({})) == {}
