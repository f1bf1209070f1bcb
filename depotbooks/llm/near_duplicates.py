"""Find near-duplicate documents with HyperMinHash and verify matches against the full shingle sets.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Assign sketches to buckets with LSH banding. Only documents that share a bucket are compared.
3. Compare each document with its most frequent hub, where a hub is the smallest id in a bucket. This connects most
   of a duplicate group with one comparison per document, regardless of group size.
4. Exhaustively search buckets that still contain multiple components, in tiles of bounded size. Pairs in the same
   component are skipped, so the cost is the bucket size times the number of members outside its largest component.
5. Apply prefix filtering to buckets that a common passage has filled with unrelated documents. Members are rebucketed
   by their rarest shingles, of which any two similar documents share at least one (Bayardo, Ma and Srikant, 2007).

Similarity is first estimated from the sketches. Text is joined in only for pairs that may reach the threshold.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from depotbooks.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    flag_run_starts,
    flatten_bytes,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from depotbooks.llm.batches import Columns, map_chunks
from depotbooks.llm.corpus import deduplicate_by_doc_id
from depotbooks.llm.hyperminhash import (
    BUCKETS,
    Banding,
    estimate_jaccard,
    jaccard_lower_bound,
    compute_register_probabilities,
    build_sketches,
)
from depotbooks.llm.steps import Step, compact_partitions
from depotbooks.llm.words import NOT_SPACE, split_words
from depotbooks.operators.components import connected_components
from depotbooks.operators.joins import lookup, only, anti_join

# Approximate number of documents per block (fewer for long documents). A tile is a pair of blocks.
BLOCK_DOCS = 256
_TYPICAL_DOC_BYTES = 8192
_PAIR_BATCH_SIZE = 1 << 13

# A bucket is oversized if it has more than this many blocks outside its largest component.
CROWDED_BLOCKS = 4

_SKETCH_SCHEMA = "doc_id bigint, n_bytes bigint, n_shingles bigint, digest binary, registers binary, bands array<bigint>"
_CANDIDATE_SCHEMA = (
    "tile bigint, doc_id bigint, component bigint, partners array<bigint>"
)
_EDGE_SCHEMA = "one bigint, other bigint"


class _MatchConfig(NamedTuple):
    shingle_words: int
    threshold: Fraction
    banding: Banding


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-7,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Text is ASCII-lowercased and split on ASCII whitespace. Shingles are the distinct n-grams of ``shingle_words``
    words; a shorter text forms a single shingle. Two documents match if their shingle sets have a Jaccard similarity
    of at least ``threshold``. ``component_id`` is the smallest id in the connected component, and ``kept`` flags it.

    Null or blank text never matches. Null and duplicate ``doc_id`` values are handled by ``deduplicate_by_doc_id``,
    and other columns are ignored. There are no false positives. A pair exactly at the threshold is missed with a
    probability of about ``false_negative_rate``.
    """
    return _cluster_documents(
        deduplicate_by_doc_id(docs.select("doc_id", "text")),
        shingle_words,
        threshold,
        false_negative_rate,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-7,
) -> DataFrame:
    """Keep one row per group, as selected by ``find_near_duplicate_groups``, preserving all columns."""
    unique_docs = deduplicate_by_doc_id(docs)
    groups = _cluster_documents(
        unique_docs.select("doc_id", "text"),
        shingle_words,
        threshold,
        false_negative_rate,
    )
    return anti_join(unique_docs, groups.filter("NOT kept").select("doc_id"))


def _cluster_documents(
    texts: DataFrame, shingle_words: int, threshold: float, false_negative_rate: float
) -> DataFrame:
    config = _MatchConfig(
        shingle_words,
        Fraction(threshold).limit_denominator(),
        Banding.for_threshold(threshold, false_negative_rate),
    )
    banded = Step(
        map_chunks(texts, _SKETCH_SCHEMA, partial(_sketch_documents, config)).drop(
            "registers"
        )
    ).rows
    by_digest = banded.filter("n_shingles > 0").groupBy("digest")
    distinct_docs = by_digest.agg(
        *(F.min(name).alias(name) for name in ("doc_id", "n_bytes", "bands"))
    )
    buckets = Step(compact_partitions(_find_shared_buckets(distinct_docs)))

    # Few documents share a bucket, so recomputing their sketches is cheaper than storing and shuffling all sketches.
    candidate_texts = Step(only(texts, buckets.rows.select("doc_id").distinct()))
    sketches = Step(
        map_chunks(
            candidate_texts.rows, _SKETCH_SCHEMA, partial(_sketch_documents, config)
        )
    )

    hub_roots = _join_linked(
        _build_hub_tiles(buckets.rows), sketches.rows, candidate_texts.rows, config
    )
    members = _update_components(
        buckets.rows.drop("hub").withColumn("component", col("doc_id")), hub_roots
    )
    blocks = Step(
        compact_partitions(_split_unresolved_buckets(members)), replaces=buckets
    )
    oversized_buckets = blocks.rows.filter(col("other_blocks") > CROWDED_BLOCKS)
    if not oversized_buckets.isEmpty():
        rebucketed = _split_unresolved_buckets(
            _bucket_by_rare_shingles(oversized_buckets, candidate_texts.rows, config)
        )
        blocks = Step(
            blocks.rows.filter(col("other_blocks") <= CROWDED_BLOCKS).unionByName(
                rebucketed
            ),
            replaces=blocks,
        )
    block_roots = _join_linked(
        _build_block_tiles(blocks.rows), sketches.rows, candidate_texts.rows, config
    )
    for step in (blocks, sketches, candidate_texts):
        step.discard()

    membership = lookup(
        banded, by_digest.agg(F.min("doc_id").alias("first")), ["digest"]
    )
    membership = membership.select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("component")
    )
    clustered = _update_components(
        _update_components(membership, hub_roots), block_roots
    )
    return clustered.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id = component AS kept",
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple documents, with each bucket's smallest id as ``hub``."""
    members = sketches.select(
        "doc_id", "n_bytes", posexplode("bands").alias("band", "bucket")
    )
    hubs = members.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("size")
    )
    return lookup(members, hubs.filter("size > 1").drop("size"), ["bucket"], "inner")


def _update_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = lookup(
        rows, roots.withColumnRenamed("node", "component"), ["component"]
    )
    return with_roots.withColumn("component", coalesce("root", "component")).drop(
        "root"
    )


def _build_hub_tiles(buckets: DataFrame) -> DataFrame:
    """Build two-document tiles that pair each document with its most frequent hub."""
    hub_counts = buckets.filter("doc_id != hub").groupBy("doc_id", "hub").count()
    pairs = hub_counts.groupBy(col("doc_id").alias("tile")).agg(
        expr("max(struct(count, hub)).hub AS hub")
    )
    members = pairs.selectExpr("tile", "explode(array(tile, hub)) AS doc_id")
    return members.selectExpr(
        "tile", "0 AS band", "doc_id AS side", "doc_id", "doc_id AS component"
    )


def _split_unresolved_buckets(buckets: DataFrame) -> DataFrame:
    """Hash-partition each multi-component bucket into blocks, placing its largest component in the last blocks.

    Buckets with identical members are deduplicated, keeping the one with the lowest band.
    """
    weighted = buckets.withColumn(
        "load", greatest(col("n_bytes"), lit(_TYPICAL_DOC_BYTES))
    )
    block_bytes = BLOCK_DOCS * _TYPICAL_DOC_BYTES
    block_counts = (
        weighted.groupBy("bucket", "band", "component")
        .agg(F.sum("load").alias("load"), bit_xor(xxhash64("doc_id")).alias("members"))
        .groupBy("bucket", "band")
        .agg(
            F.sum("load").alias("total"),
            F.max(struct("load", "component")).alias("largest"),
            bit_xor("members").alias("members"),
        )
        .filter("total > largest.load")
        .groupBy("members")
        .agg(expr("min(struct(band, bucket, total, largest)) AS chosen"))
        .select("chosen.*")
        .selectExpr(
            "bucket",
            "largest.component AS largest",
            f"ceil((total - largest.load) / {block_bytes}) AS other_blocks",
            f"if(total > {block_bytes}, ceil(largest.load / {block_bytes}), 0) AS largest_blocks",
        )
    )
    block_expr = """if(component = largest AND largest_blocks > 0,
        other_blocks + pmod(xxhash64(doc_id), largest_blocks), pmod(xxhash64(doc_id), other_blocks))"""
    return lookup(buckets, block_counts, ["bucket"], "inner").withColumn(
        "block", expr(block_expr)
    )


def _bucket_by_rare_shingles(
    oversized_buckets: DataFrame, texts: DataFrame, config: _MatchConfig
) -> DataFrame:
    """Bucket each document by its k + 1 rarest shingles, where k is the most a matching document can be missing."""

    def explode_shingles(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        shingles, offsets = _build_shingle_sets(texts, config.shingle_words)
        sizes = np.diff(offsets)
        row_indices = offsets_to_row_indices(offsets)
        max_missing = (
            sizes
            * (config.threshold.denominator - config.threshold.numerator)
            // config.threshold.denominator
        )
        return (
            doc_ids.take(row_indices),
            max_missing[row_indices],
            shingles.view(np.int64),
        )

    members = oversized_buckets.select("doc_id", "n_bytes", "component").distinct()
    texts = only(texts, members.select("doc_id"))
    shingles = map_chunks(
        texts, "doc_id bigint, may_lack bigint, bucket bigint", explode_shingles
    )
    rarity_rank = (
        row_number().over(Window.partitionBy("doc_id").orderBy("count", "bucket")) - 1
    )
    ranked = lookup(
        shingles, shingles.groupBy("bucket").count(), ["bucket"]
    ).withColumn("rarer", rarity_rank)
    prefix_shingles = ranked.filter("rarer <= may_lack AND count > 1").selectExpr(
        "doc_id", "bucket", "0 AS band"
    )
    return lookup(prefix_shingles, members, ["doc_id"], "inner")


def _build_block_tiles(blocks: DataFrame) -> DataFrame:
    """Build a tile per block pair in a bucket, including self-pairs, unless both are in the largest component."""
    last_partner = "other_blocks + if(block < other_blocks, largest_blocks, 0) - 1"
    return blocks.selectExpr(
        "*", f"explode(sequence(0, {last_partner})) AS partner"
    ).selectExpr(
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
        "band",
        "if(block = partner, doc_id, block) AS side",
        "doc_id",
        "component",
    )


def _join_linked(
    tiles: DataFrame, sketches: DataFrame, texts: DataFrame, config: _MatchConfig
) -> DataFrame:
    """Compare tile members that differ in ``side`` and ``component``, and map matched components to their roots."""

    def collect_by_tile(members: DataFrame, doc_data: DataFrame) -> DataFrame:
        joined = lookup(members, doc_data, ["doc_id"], "inner")
        return (
            joined.repartition("tile")
            .groupBy("tile")
            .agg(collect_list(struct(*joined.drop("tile").columns)))
        )

    tile_sketches = collect_by_tile(
        tiles, sketches.select("doc_id", "n_shingles", "registers", "bands")
    )
    candidates = map_chunks(
        tile_sketches, _CANDIDATE_SCHEMA, partial(_screen_candidates, config)
    )
    edges = map_chunks(
        collect_by_tile(candidates, texts),
        _EDGE_SCHEMA,
        partial(_verify_candidates, config),
    )
    return connected_components(Step(compact_partitions(edges)).rows, "one", "other")


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with the row offsets."""
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    # Zero-pad short texts so that their words form a single shingle.
    padding = np.maximum(shingle_words - n_words, 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    rolling_hashes = np.zeros(len(hashes) - shingle_words + 1, np.uint64)
    for position in range(shingle_words):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += hashes[position : position + len(rolling_hashes)]

    shingles = mix64(
        rolling_hashes[
            concat_ranges(lengths_to_offsets(n_words + padding)[:-1], counts)
        ]
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    run_starts = np.flatnonzero(flag_run_starts(shingles, offsets))
    return shingles[run_starts], np.searchsorted(run_starts, offsets)


def _sketch_documents(
    config: _MatchConfig, doc_ids: pa.Array, texts: pa.Array
) -> Columns:
    shingles, offsets = _build_shingle_sets(texts, config.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end].data)
        for start, end in pairwise(offsets.tolist())
    ]
    registers = build_sketches(shingles, offsets)
    rows = np.arange(len(offsets))
    bands = list_array(
        config.banding.keys(registers).ravel(), rows * config.banding.bands
    )
    return (
        doc_ids,
        pc.binary_length(texts),
        np.diff(offsets),
        digests,
        binary_array(registers, rows),
        bands,
    )


def _screen_candidates(
    config: _MatchConfig, tiles: pa.Array, members: pa.ListArray
) -> Columns:
    """Return both documents of each pair whose sketches may reach the threshold. One lists the other as a partner."""
    offsets = lengths_to_offsets(members.value_lengths().to_numpy())
    *numeric_columns, registers, bands = members.flatten().flatten()
    band, side, doc_id, component, size = (
        column.to_numpy() for column in numeric_columns
    )
    registers = flatten_bytes(registers)[0].view("<u2").reshape(-1, BUCKETS)
    bands = bands.flatten().to_numpy().reshape(-1, config.banding.bands)
    probabilities = compute_register_probabilities(size)
    tile = offsets_to_row_indices(offsets)

    indices = np.arange(len(doc_id))
    n_following = offsets[tile + 1] - indices - 1
    pairs = np.stack(
        [np.repeat(indices, n_following), concat_ranges(indices + 1, n_following)]
    )
    pairs = pairs[:, np.not_equal(*side[pairs]) & np.not_equal(*component[pairs])]
    pairs = pairs[
        :,
        _meets_threshold(
            size[pairs].min(axis=0), size[pairs].max(axis=0), config.threshold
        ),
    ]

    candidate_pairs = []
    for batch in np.array_split(pairs, pairs.shape[1] // _PAIR_BATCH_SIZE + 1, axis=1):
        # Compare a pair that shares multiple buckets only in its first matching band.
        batch = batch[:, np.equal(*bands[batch]).argmax(axis=1) >= band[batch[0]]]
        candidate_pairs.append(
            batch[
                :,
                estimate_jaccard(*registers[batch], *probabilities[batch])
                >= jaccard_lower_bound(config.threshold),
            ]
        )
    left, right = np.hstack(candidate_pairs)
    candidates = np.union1d(left, right)
    partners = list_array(
        doc_id[right], np.searchsorted(left, np.append(candidates, len(indices)))
    )
    return (
        tiles.take(tile[candidates]),
        doc_id[candidates],
        component[candidates],
        partners,
    )


def _verify_candidates(
    config: _MatchConfig, _: pa.Array, members: pa.ListArray
) -> Columns:
    """Return edges between components using exact Jaccard similarity, skipping pairs that are already connected."""
    doc_ids, components, partners, texts = members.flatten().flatten()
    shingles, offsets = _build_shingle_sets(texts, config.shingle_words)
    shingle_sets = dict(zip(doc_ids.to_pylist(), np.split(shingles, offsets[1:-1])))
    component_by_doc = dict(zip(doc_ids.to_pylist(), components.to_pylist()))
    parents = {}

    def find_root(doc_id: int) -> int:
        while component_by_doc[doc_id] in parents:
            component_by_doc[doc_id] = parents[component_by_doc[doc_id]]
        return component_by_doc[doc_id]

    for left_id, right_ids in zip(doc_ids.to_pylist(), partners.to_pylist()):
        for right_id in right_ids:
            min_root, max_root = sorted([find_root(left_id), find_root(right_id)])
            if min_root != max_root:
                overlap = len(
                    np.intersect1d(
                        shingle_sets[left_id],
                        shingle_sets[right_id],
                        assume_unique=True,
                    )
                )
                if _meets_threshold(
                    overlap,
                    len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap,
                    config.threshold,
                ):
                    parents[max_root] = min_root
    return list(parents), list(parents.values())


def _meets_threshold[Count: (int, np.ndarray)](
    count: Count, total: Count, threshold: Fraction
) -> bool | np.ndarray:
    return count * threshold.denominator >= total * threshold.numerator
