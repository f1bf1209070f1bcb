import numpy as np
from pyspark.sql.functions import lit

from depotbooks.llm.fingerprints import (
    estimate_similarity,
    with_fingerprints,
    with_signatures,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_random_words, generate_prose


def test_fingerprint_depends_only_on_full_text(documents):
    long_text = generate_prose(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 3001,
        "ab",
        "ba",
        long_text,
        long_text + ".",
        *(generate_prose(seed, seed) for seed in range(2, 40)),
    ]
    docs = documents([(None, text) for text in texts + texts[::-1]]).withColumn(
        "fingerprint", lit(1)
    )
    fingerprints = [
        row.fingerprint for row in with_fingerprints(docs, fingerprint="text").collect()
    ]
    assert fingerprints == fingerprints[::-1]
    assert (
        fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == len(texts) - 1
    )


def test_interior_signatures_are_independent_of_passage_offset(documents):
    passage = generate_prose(1, 2000)
    prefixes = ["", "x", "xy", generate_prose(2, 17), generate_prose(3, 500)]
    docs = documents(
        {len(prefix): prefix + passage + prefix[::-1] for prefix in prefixes}
    )
    interior_signatures = [
        {
            (start - row.doc_id, signature)
            for start, end, signature in row.signatures
            if end - start <= 32 and 3000 <= start - row.doc_id <= len(passage) - 3000
        }
        for row in with_signatures(docs, min_bytes=8).collect()
    ]
    assert len(interior_signatures[0]) > 300 and all(
        actual == interior_signatures[0] for actual in interior_signatures
    )


def test_equal_signatures_imply_equal_bytes(documents):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(1, 3000),
                replace_random_words(generate_prose(1, 3000), 0, 50),
            ]
        )
    )
    bytes_by_signature = {}
    for row in with_signatures(documents(texts), min_bytes=2).collect():
        for start, end, signature in row.signatures:
            assert (
                bytes_by_signature.setdefault(signature, row.text.encode()[start:end])
                == row.text.encode()[start:end]
            )


def test_similarity_decreases_with_edit_count(spark):
    text = generate_prose(1, 1000, "bb")
    candidates = [
        text,
        replace_random_words(text, 0, 10),
        replace_random_words(text, 0, 100),
        generate_prose(2, 1000, "cc"),
    ]
    pairs_df = spark.createDataFrame(
        [*((text, candidate) for candidate in candidates), (None, ""), ("", text)],
        "a string, b string",
    )
    scores = [
        row[0]
        for row in with_fingerprints(pairs_df, a="a", b="b")
        .select(estimate_similarity("a", "b"))
        .collect()
    ]
    assert (
        scores[0] == 1
        and np.all(np.diff(scores[:4]) < 0)
        and scores[1] > 0.7
        and scores[3] < 0.05
    )
    assert scores[4:] == [1, 0]


def test_empty_input_returns_no_rows(documents):
    assert with_fingerprints(documents({}), fingerprint="text").collect() == []
