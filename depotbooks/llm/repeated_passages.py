"""Exact substring deduplication across documents using prefix doubling (Manber and Myers, 1993).

Each suffix is initially ranked by its first few bytes. Each pass pairs the rank at every position with the rank at
an increasing offset, sorts the pairs across the cluster and re-ranks them, doubling the prefix length that a rank
represents. A suffix is dropped once its rank is unique. At the threshold length, suffixes of equal rank are adjacent
in the suffix array, and all except those in the earliest document mark the start of a duplicate.

Most of a corpus is not duplicated, so a prefilter first discards suffixes that cannot match. It has no false
negatives and only selects candidates, which are then ranked by their exact bytes rather than by hashes.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    octet_length,
    sort_array,
    struct,
)

from depotbooks.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    binary_array,
    flag_run_starts,
    sliding_uint64,
    find_first_indices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from depotbooks.llm.batches import Columns
from depotbooks.llm.blocks import (
    BLOCK_SCHEMA,
    Block,
    run_key_exchange,
    assign_block_ids,
    to_blocks,
)
from depotbooks.llm.corpus import SPANS_TYPE, remove_byte_spans, deduplicate_by_doc_id
from depotbooks.llm.steps import Step
from depotbooks.operators.joins import lookup

# Longer texts are split into overlapping chunks to avoid skewed block sizes.
PIECE_BYTES = 1 << 20

_INITIAL_PREFIX_BYTES = 7
_ANCHOR_BYTES = 24


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Add or replace the ``removed_spans`` and ``kept_bytes`` (remaining UTF-8 bytes) columns.

    A byte is removed if it is part of a substring of length ``min_bytes`` that also occurs in a document with a
    smaller ``doc_id``. Matches are found in the original input and never cross document boundaries. Repeats within
    a single document are kept. A span may start or end mid-character, so ``kept_bytes`` is binary. Null text is
    treated as empty. Null and duplicate ``doc_id`` values are handled by ``deduplicate_by_doc_id``, and other
    columns are unchanged.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    unique_docs = deduplicate_by_doc_id(docs).drop("removed_spans")
    corpus = Step(
        assign_block_ids(to_blocks(_split_into_passages(unique_docs, min_bytes)))
    )

    # Duplicate passages share a minimum anchor. Colocating them in one block ranks all copies for the cost of one.
    candidates = (
        run_key_exchange(corpus.rows, _SharedAnchorFilter(min_bytes))
        .hint("rebalance", "anchor")
        .sortWithinPartitions("anchor")
    )
    blocks = Step(assign_block_ids(to_blocks(candidates)), replaces=corpus)

    # Ranks never outnumber positions and buckets are balanced, so two bits of headroom are enough.
    rank_width = (
        4 * (blocks.rows.agg(F.sum("positions")).first()[0] or 0)
    ).bit_length() // 8 + 1
    *intermediate_passes, final_pass = pairwise(_prefix_lengths(min_bytes))
    for prefix_len, target_len in intermediate_passes:
        blocks = Step(
            assign_block_ids(
                run_key_exchange(
                    blocks.rows, _PrefixDoublingPass(prefix_len, target_len, rank_width)
                )
            ),
            replaces=blocks,
        )
    spans = Step(
        _merge_spans(
            run_key_exchange(
                blocks.rows, _FinalPrefixDoublingPass(*final_pass, rank_width)
            )
        ),
        replaces=blocks,
    )

    with_spans = lookup(unique_docs, spans.rows, ["doc_id"])
    with_spans = with_spans.withColumn(
        "removed_spans", coalesce("removed_spans", array().cast(SPANS_TYPE))
    )
    return with_spans.withColumn(
        "kept_bytes", remove_byte_spans("text", "removed_spans")
    )


def _prefix_lengths(min_bytes: int) -> list[int]:
    """Return the initial prefix length and the length after each pass, e.g. 7, 13, 25, 50 for a 50-byte threshold."""
    lengths = [(min_bytes + 1) // 2, min_bytes]
    while lengths[0] > _INITIAL_PREFIX_BYTES:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _split_into_passages(docs: DataFrame, min_bytes: int) -> DataFrame:
    starts_expr = f"sequence(0L, length(whole) - {min_bytes}, {PIECE_BYTES})"
    passage_expr = f"struct(start, substring(whole, start + 1, {PIECE_BYTES + min_bytes - 1}) AS bytes)"
    eligible_docs = docs.where(octet_length("text") >= min_bytes).selectExpr(
        "doc_id", "cast(text AS binary) AS whole"
    )
    return eligible_docs.selectExpr(
        "doc_id", f"inline(transform({starts_expr}, start -> {passage_expr}))"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("removed_spans"))
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive positions that share an anchor. ``codes`` indexes into the block's ``anchors``."""

    starts: np.ndarray
    ends: np.ndarray
    passages: np.ndarray
    codes: np.ndarray
    anchors: np.ndarray


class _SharedAnchorFilter:
    """Prefilter that keeps byte ranges whose anchors also occur in another document.

    A window's anchor is its minimizer: the minimum hash of its short substrings. Identical windows have the same
    anchor and adjacent windows usually share one, so there are far fewer anchors than positions.
    """

    record_widths = (3, 3)
    answer_width = 1
    schema = "doc_id bigint, start bigint, bytes binary, anchor bigint"

    def __init__(self, min_bytes: int):
        self._min_bytes = min_bytes
        self._anchor_bytes = min((min_bytes + 1) // 2, _ANCHOR_BYTES)

    def ask(self, block: Block) -> tuple[list[np.ndarray], _AnchorRuns]:
        minimizers = self._least_hashes(block.data)
        last_starts = block.offsets[1:] - self._min_bytes
        bounds = np.append(
            np.flatnonzero(
                flag_run_starts(
                    minimizers, np.concatenate([block.offsets, last_starts + 1])
                )
            ),
            len(minimizers),
        )
        passages = np.searchsorted(block.offsets, bounds[:-1], "right") - 1
        is_valid = bounds[:-1] <= last_starts[passages]
        codes, anchors = pd.factorize(mix64(minimizers[bounds[:-1][is_valid]]) >> 16)
        return [anchors >> 24, anchors], _AnchorRuns(
            bounds[:-1][is_valid],
            bounds[1:][is_valid],
            passages[is_valid],
            codes,
            anchors,
        )

    def answer(
        self,
        records: list[np.ndarray],
        group_indices: np.ndarray,
        global_ids: np.ndarray,
    ) -> np.ndarray:
        return np.bincount(group_indices) > 1

    def settle(self, block: Block, runs: _AnchorRuns, responses: np.ndarray) -> Columns:
        starts, ends, passages, codes, anchors = runs
        doc_ids = block.doc_ids[passages]
        is_shared = responses > 0
        is_shared[
            codes[doc_ids != doc_ids[find_first_indices(codes, len(anchors))][codes]]
        ] = True

        passage, start_idx, end_idx = find_true_runs(
            is_shared[codes], np.searchsorted(starts, block.offsets)
        )
        lengths = ends[end_idx - 1] - 1 + self._min_bytes - starts[start_idx]
        texts = binary_array(
            block.data[concat_ranges(starts[start_idx], lengths)],
            lengths_to_offsets(lengths),
        )
        min_anchors = np.minimum.reduceat(
            anchors[codes[is_shared[codes]]],
            lengths_to_offsets(end_idx - start_idx)[:-1],
        )
        return (
            block.doc_ids[passage],
            starts[start_idx] - block.offsets[passage] + block.starts[passage],
            texts,
            min_anchors,
        )

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        windows = sliding_uint64(data)
        hashes = np.zeros(len(data) - self._anchor_bytes + 1, np.uint64)
        for offset in range(0, self._anchor_bytes, 8):
            hashes += (
                windows[offset : offset + len(hashes)]
                & LOW_BYTE_MASKS[min(self._anchor_bytes - offset, 8)]
            )
            hashes *= GOLDEN_RATIO_64
        covered_bytes = self._anchor_bytes
        while covered_bytes < self._min_bytes:
            step = min(
                covered_bytes - self._anchor_bytes + 1, self._min_bytes - covered_bytes
            )
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered_bytes = covered_bytes + step
        return hashes


class _RankPairs(NamedTuple):
    """Active suffix positions, their rank pair codes, and a mask of the pairs that may occur in other blocks."""

    positions: np.ndarray
    codes: np.ndarray
    is_asked: np.ndarray


class _PrefixDoublingPass:
    """Derives ranks for ``target_len``-byte prefixes from the ranks of ``prefix_len``-byte prefixes."""

    schema = BLOCK_SCHEMA

    def __init__(self, prefix_len: int, target_len: int, rank_width: int):
        self._known, self._wanted = prefix_len, target_len
        self.record_widths = (
            prefix_len if prefix_len <= _INITIAL_PREFIX_BYTES else rank_width,
        ) * 2
        self.answer_width = rank_width

    def ask(self, block: Block) -> tuple[list[np.ndarray], _RankPairs]:
        classes, ranks = block.classes, block.ranks
        if self._known <= _INITIAL_PREFIX_BYTES:
            codes, prefixes = pd.factorize(
                sliding_uint64(block.data)[:-1] & LOW_BYTE_MASKS[self._known]
            )
            classes = codes + 1
            ranks = np.insert(prefixes + 1, 0, 0)

        offset = self._wanted - self._known
        is_active = classes > 0
        is_active[: len(classes) - offset] &= classes[offset:] > 0
        is_active[
            concat_ranges(
                block.offsets[1:] - self._wanted + 1,
                np.full(len(block.doc_ids), self._wanted - 1),
            )
        ] = False
        positions = np.flatnonzero(is_active)

        codes, pairs = pd.factorize(
            classes[positions].astype(np.int64) << 32 | classes[offset:][positions]
        )
        left_ranks = ranks[pairs >> 32]
        right_ranks = ranks[pairs & 0xFFFFFFFF]
        needs_exchange = (left_ranks > 0) & (right_ranks > 0)
        return [left_ranks[needs_exchange], right_ranks[needs_exchange]], _RankPairs(
            positions, codes, needs_exchange
        )

    def answer(
        self,
        records: list[np.ndarray],
        group_indices: np.ndarray,
        global_ids: np.ndarray,
    ) -> np.ndarray:
        if global_ids[-1] >> 8 * self.answer_width:
            raise OverflowError("a bucket holds several times its share of the ranks")
        return global_ids * (np.bincount(group_indices) > 1)

    def settle(self, block: Block, pairs: _RankPairs, responses: np.ndarray) -> Columns:
        ranks = np.zeros(len(pairs.is_asked), np.uint64)
        ranks[pairs.is_asked] = responses
        counts = np.bincount(pairs.codes)
        is_duplicate = (ranks > 0) | (counts > 1)
        classes = np.zeros(len(block.data), np.int32)
        classes[pairs.positions] = (np.cumsum(is_duplicate) * is_duplicate)[pairs.codes]
        ranked_block = block._replace(
            classes=classes, ranks=np.insert(ranks[is_duplicate], 0, 0)
        )
        return [counts[ranks > 0].sum()], [ranked_block.pack()]


class _FinalPrefixDoublingPass(_PrefixDoublingPass):
    """Extends prefixes to the threshold length, resolving each pair to its minimum ``doc_id`` instead of a rank."""

    schema = "doc_id bigint, start bigint, end bigint"

    def __init__(self, prefix_len: int, target_len: int, rank_width: int):
        super().__init__(prefix_len, target_len, rank_width)
        self.record_widths += (8,)
        self.answer_width = 8

    def ask(
        self, block: Block
    ) -> tuple[list[np.ndarray], tuple[_RankPairs, np.ndarray, np.ndarray]]:
        records, pairs = super().ask(block)
        doc_ids = np.repeat(
            block.doc_ids, np.diff(np.searchsorted(pairs.positions, block.offsets))
        )
        min_doc_ids = _min_by_group(doc_ids, pairs.codes, len(pairs.is_asked))
        return [*records, min_doc_ids[pairs.is_asked]], (pairs, doc_ids, min_doc_ids)

    def answer(
        self,
        records: list[np.ndarray],
        group_indices: np.ndarray,
        global_ids: np.ndarray,
    ) -> np.ndarray:
        return _min_by_group(records[2].view(np.int64), group_indices, len(global_ids))

    def settle(
        self,
        block: Block,
        state: tuple[_RankPairs, np.ndarray, np.ndarray],
        responses: np.ndarray,
    ) -> Columns:
        pairs, doc_ids, min_doc_ids = state
        min_doc_ids[pairs.is_asked] = responses.view(np.int64)
        is_duplicate_start = np.zeros(len(block.data), bool)
        is_duplicate_start[pairs.positions] = doc_ids > min_doc_ids[pairs.codes]
        passage, start_idx, end_idx = find_true_runs(is_duplicate_start, block.offsets)
        shift = block.starts[passage] - block.offsets[passage]
        return (
            block.doc_ids[passage],
            start_idx + shift,
            end_idx - 1 + self._wanted + shift,
        )


def _min_by_group(
    values: np.ndarray, group_indices: np.ndarray, n_groups: int
) -> np.ndarray:
    min_values = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_indices, values)
    return min_values
