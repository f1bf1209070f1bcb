"""Detect and remove benchmark passages in training text to prevent test set leakage.

The words of every document are streamed through a suffix automaton of the benchmark, which tracks the longest match
at each word. Documents are never shuffled.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from depotbooks.llm.arrays import list_array, row_sums, find_true_runs
from depotbooks.llm.automaton import ItemAutomaton
from depotbooks.llm.batches import Columns, with_computed_columns
from depotbooks.llm.corpus import SPANS_TYPE, remove_byte_spans
from depotbooks.llm.steps import Step
from depotbooks.llm.words import ALPHANUMERIC, Words, split_words

_MATCH_SCHEMA = f"n_words bigint, n_hit bigint, longest_match bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    coverage_limit: float = 0.05,
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each row of ``docs`` with the overlap between its ``text`` and ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of an item, or all of a shorter item. A word inside an occurrence of a window is a *hit*.

    - ``n_words`` and ``n_hit``: the number of words and of hits.
    - ``longest_match``: the length of the longest run of words found in any item, even if shorter than a window.
    - ``hit_spans`` and ``clean_text``: the byte spans of consecutive hits, and the text with those spans removed.
    - ``item_ids``: the distinct ids of items with a matching window, as sorted strings. A null id becomes ``''``.
    - ``contaminated``: whether there are hits and they make up at least ``coverage_limit`` of the words.

    Rows are matched independently, so duplicate rows get identical results. Null or empty texts and items have no
    words. Other columns are preserved unless they have one of these names.

    Each task holds an automaton for about ``automaton_bytes`` of items, which needs a hundred times that in memory.
    A larger benchmark is sharded across several automata, which are applied to the documents in sequence.
    """
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    )
    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws("", "item_id", "text")))).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / automaton_bytes)

    annotated = docs.withColumns(
        {
            "longest_match": lit(0),
            "hit_spans": array().cast(SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    checkpoint = None
    for shard in range(num_shards):
        if shard:
            checkpoint = Step(annotated, replaces=checkpoint)
            annotated = checkpoint.rows
        matcher = _Matcher(
            items.filter(
                pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
            ).toArrow(),
            window,
        )
        annotated = with_computed_columns(
            annotated,
            _MATCH_SCHEMA,
            matcher,
            "text",
            "longest_match",
            "hit_spans",
            "item_ids",
        )

    limit = Fraction(coverage_limit).limit_denominator()
    reaches_limit = col("n_hit") * limit.denominator >= col("n_words") * limit.numerator
    has_hits = col("n_hit") > 0
    clean_text = when(
        has_hits, remove_byte_spans("text", "hit_spans").cast("string")
    ).otherwise(col("text"))
    return annotated.withColumns(
        {"contaminated": has_hits & reaches_limit, "clean_text": clean_text}
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    coverage_limit: float = 0.05,
) -> DataFrame:
    """Drop contaminated rows from ``docs`` and remove the hit spans from the ``text`` of the remaining rows."""
    annotated = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window, coverage_limit
    )
    cleaned = annotated.filter("NOT contaminated").select(
        col("row").withField("text", col("clean_text")).alias("row")
    )
    return cleaned.select("row.*")


def _split_normalised_words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _hits_to_byte_spans(words: Words, hit_mask: np.ndarray) -> pa.Array:
    rows, run_starts, run_ends = find_true_runs(hit_mask, words.offsets)
    bounds = [
        words.starts[run_starts],
        words.starts[run_ends - 1] + words.lengths[run_ends - 1],
    ] - words.text_offsets[rows]
    spans = pa.StructArray.from_arrays(list(bounds), ["start", "end"])
    return list_array(spans, np.searchsorted(run_starts, words.offsets))


class _Matcher:
    """Matches texts against one benchmark shard and merges the results with those of earlier shards."""

    def __init__(self, items: pa.Table, window: int):
        words = _split_normalised_words(items["text"].combine_chunks())
        encoded = words.strings().dictionary_encode()
        item_word_ids = list_array(encoded.indices, words.offsets).to_pylist()
        self._vocabulary = encoded.dictionary
        self._automaton = ItemAutomaton(
            list(zip(items["item_id"].to_pylist(), item_word_ids)), window
        )

    def __call__(
        self,
        texts: pa.Array,
        longest_matches: pa.Array,
        spans: pa.Array,
        item_ids: pa.Array,
    ) -> Columns:
        words = _split_normalised_words(texts)
        word_ids = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        longest_matches, item_ids = longest_matches.to_pylist(), [
            set(ids) for ids in item_ids.to_pylist()
        ]

        hit_mask = np.zeros(len(word_ids), bool)
        for text_start, previous_spans in zip(words.text_offsets, spans.to_pylist()):
            for span in previous_spans:
                hit_mask[
                    slice(
                        *np.searchsorted(
                            words.starts, text_start + [span["start"], span["end"]]
                        )
                    )
                ] = True

        word_id_list = word_ids.tolist()
        for row, (row_start, row_end) in enumerate(
            zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())
        ):
            longest_in_shard, occurrences = self._automaton.read(
                word_id_list[row_start:row_end]
            )
            longest_matches[row] = max(longest_matches[row], longest_in_shard)
            for start, end, _ in occurrences:
                hit_mask[row_start + start : row_start + end] = True
            item_ids[row].update(*{ids for _, _, ids in occurrences})

        n_words = np.diff(words.offsets)
        n_hit = row_sums(hit_mask, words.offsets)
        return (
            n_words,
            n_hit,
            longest_matches,
            _hits_to_byte_spans(words, hit_mask),
            list(map(sorted, item_ids)),
        )
