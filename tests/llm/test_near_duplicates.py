import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from depotbooks.llm import near_duplicates, queries
from depotbooks.llm.arrays import mix64, lengths_to_offsets
from depotbooks.llm.hyperminhash import (
    BUCKETS,
    Banding,
    estimate_jaccard,
    compute_register_probabilities,
    build_sketches,
)
from depotbooks.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_random_words, generate_prose


def rows(df):
    return set(map(tuple, df.collect()))


def test_register_stores_leading_zeros_and_mantissa_bits():
    hashes = np.array(
        [0b0001_1010_0000_01 << 50 | 7, 1 << 63 | 7, 1 << 63 | 9], np.uint64
    )
    (registers,) = build_sketches(hashes, np.array([0, 3]))
    assert (registers[7], registers[9], np.count_nonzero(registers)) == (
        4 << 10 | 0b1010_0000_01,
        1 << 10,
        2,
    )


@pytest.mark.parametrize(
    "size, shift", [(20, 5), (900, 100), (5000, 2500), (5000, 5000)]
)
def test_corrected_jaccard_estimate_is_unbiased(size, shift):
    element_sets = np.arange(1500)[:, None] * 10**6 + np.arange(size)
    sizes = np.full(len(element_sets), size)
    left_sketches, right_sketches = (
        build_sketches(mix64(element_sets.ravel() + delta), lengths_to_offsets(sizes))
        for delta in (0, shift)
    )
    estimates = estimate_jaccard(
        left_sketches,
        right_sketches,
        compute_register_probabilities(sizes),
        compute_register_probabilities(sizes),
    )
    assert (
        abs(estimates.mean() - (size - shift) / (size + shift))
        < 4 * estimates.std() / len(element_sets) ** 0.5
    )


def test_banding_fits_sketch_and_bounds_false_negative_rate():
    n_bands, rows_per_band = Banding.for_threshold(0.8, 1e-7)
    assert (
        n_bands * rows_per_band <= BUCKETS
        and (1 - 0.8**rows_per_band) ** n_bands <= 1e-7
    )
    with pytest.raises(ValueError):
        Banding.for_threshold(0.01, 1e-7)


def test_sample_data_matches_brute_force(spark, sample_dir, sample_column):
    expected = plain.near_duplicate_groups(sample_column("documents", "text"), 4)
    assert rows(queries.near_duplicates(spark, sample_dir)) == expected


@pytest.mark.parametrize("crowded_blocks", [0, 1, 1000])
def test_skewed_group_chain_and_edge_cases_match_brute_force_with_small_tiles(
    documents, monkeypatch, crowded_blocks
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 16)
    monkeypatch.setattr(near_duplicates, "CROWDED_BLOCKS", crowded_blocks)
    edited_copies = [
        replace_random_words(generate_prose(1, 150), seed, 1 + seed % 7)
        for seed in range(200)
    ]
    edit_chain = [generate_prose(2, 100)]
    for seed in range(40):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 2))
    words = [f"w{i}" for i in range(14)]
    at_and_below_threshold = [
        " ".join(words),
        " ".join(words[:12]),
        " ".join(words[3:]),
    ]
    short_texts = ["Two words", "two\tWORDS", "two words more", "É", "é"]
    texts = [
        *edited_copies,
        *edit_chain,
        *at_and_below_threshold,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
        *[generate_prose(3, 30)] * 100,
    ]
    texts += [
        generate_prose(4, 60_000),
        replace_random_words(generate_prose(4, 60_000), 0, 500),
    ]
    texts = {(index * 7919) % 1009 - 500: text for index, text in enumerate(texts)}
    assert rows(
        find_near_duplicate_groups(documents(texts))
    ) == plain.near_duplicate_groups(texts, 5)


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(documents, monkeypatch):
    original_join_linked = near_duplicates._join_linked
    comparison_counts = []

    def join_linked_spy(tiles, *args):
        comparison_counts.append(
            tiles.groupBy("tile")
            .count()
            .agg(expr("zeroifnull(sum(count * count))"))
            .first()[0]
        )
        return original_join_linked(tiles, *args)

    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 16)
    monkeypatch.setattr(near_duplicates, "_join_linked", join_linked_spy)
    texts = {
        doc_id: f"{generate_prose('common', 60)} {generate_prose(doc_id, 30)}"
        for doc_id in range(4000)
    }
    texts[4000] = f"{texts[7]} and more"
    assert rows(
        find_near_duplicate_groups(documents(texts))
        .filter("NOT kept")
        .select("component_id")
    ) == {(7,)}
    assert sum(comparison_counts) < 30 * len(texts)


def test_keeps_one_row_per_group_and_preserves_input_columns(documents):
    text = generate_prose(1, 40)
    docs = documents(
        [
            (2, text),
            (2, text),
            (3, text),
            (None, text),
            (4, "a"),
            (4, "b"),
            (5, None),
            (6, None),
        ]
    )
    docs = docs.withColumns(
        {name: lit(name) for name in ("kept", "component_id", "row", "place", "count")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = sorted(
        (row.doc_id, row.text, row.kept) for row in deduplicated_df.collect()
    )
    assert actual == [
        (2, text, "kept"),
        (4, "b", "kept"),
        (5, None, "kept"),
        (6, None, "kept"),
    ]


def test_empty_input_returns_no_groups(documents):
    assert find_near_duplicate_groups(documents({})).collect() == []
