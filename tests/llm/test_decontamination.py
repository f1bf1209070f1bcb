import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from depotbooks.llm import queries
from depotbooks.llm.automaton import ItemAutomaton
from depotbooks.llm.decontamination import decontaminate, find_contamination
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_prose


@pytest.fixture
def benchmark_of(spark):
    return lambda items: spark.createDataFrame(
        items, "item_id bigint, text string"
    ).coalesce(1)


@pytest.mark.parametrize("seed", range(30))
def test_automaton_finds_all_ngrams_and_longest_match(seed):
    rng = random.Random(seed)
    items = [
        (str(item_id), bytes(rng.choices(range(3), k=rng.randrange(12))))
        for item_id in range(8)
    ]
    stream = bytes(rng.choices(range(4), k=150))
    max_match_length, occurrences = ItemAutomaton(items, 4).read(stream)

    matches = [
        (start, end, item_id, len(words))
        for item_id, words in items
        for start in range(len(stream))
        for end in range(start + 1, len(stream) + 1)
        if stream[start:end] in words
    ]
    assert max_match_length == max(end - start for start, end, _, _ in matches)
    expected_ngrams = {
        (start, end, item_id)
        for start, end, item_id, size in matches
        if end - start == min(4, size)
    }
    assert {
        (start, end, item_id)
        for start, end, item_ids in occurrences
        for item_id in item_ids
    } == expected_ngrams


def test_sample_data_matches_brute_force(spark, sample_dir, sample_column):
    reference = plain.measure_contamination(
        sample_column("documents", "text"),
        sample_column("benchmark", "text").items(),
        13,
    )
    expected = {
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            20 * n_hit >= n_words > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in reference.items()
    }
    assert any(row[-1] for row in expected)
    assert (
        set(map(tuple, queries.contamination(spark, sample_dir).collect())) == expected
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200])
def test_edge_case_items_match_brute_force_with_single_or_multiple_automata(
    documents, benchmark_of, automaton_bytes
):
    items = [
        (9, generate_prose(1, 30)),
        (10, generate_prose(1, 20)),
        (11, "Ka, RI!"),
        (12, None),
        (13, "?!"),
        (14, "naïve"),
    ]
    items += [(9, "ab ab")]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(1, 12),
                generate_prose(1, 13).upper(),
                generate_prose(1, 50),
                generate_prose(2, 100_000),
            ]
        )
    )
    actual = find_contamination(
        documents(texts), benchmark_of(items * 2), automaton_bytes=automaton_bytes
    ).collect()
    expected = plain.measure_contamination(texts, items, 13)
    assert {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids) for row in actual
    } == expected


def test_drops_contaminated_rows_and_strips_matches_below_threshold(
    documents, benchmark_of
):
    texts = [
        (1, "é " * 38 + "Red fox."),
        (2, "é " * 39 + "Red, fox."),
        (3, "red hen"),
        (3, "red hen"),
        (None, None),
    ]
    docs = documents(texts).withColumns(
        {name: lit(7) for name in ("contaminated", "n_hit", "row", "hit_spans")}
    )
    cleaned_df = decontaminate(docs, benchmark_of([(None, "red fox")]))
    assert cleaned_df.columns == docs.columns
    actual = [(row.doc_id, row.text, row.contaminated) for row in cleaned_df.collect()]
    assert actual == [
        (2, "é " * 39 + ".", 7),
        (3, "red hen", 7),
        (3, "red hen", 7),
        (None, None, 7),
    ]
    assert [
        row.n_hit
        for row in find_contamination(docs, benchmark_of([(1, "hen")])).collect()
    ] == [0, 0, 1, 1, 0]


def test_handles_empty_benchmark_and_empty_corpus(documents, benchmark_of):
    assert decontaminate(documents({1: "red fox"}), benchmark_of([])).count() == 1
    assert decontaminate(documents({}), benchmark_of([(1, "red fox")])).count() == 0
