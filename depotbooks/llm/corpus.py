"""Shared helpers for document tables: deduplication by id, byte spans and training samples."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    octet_length,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from depotbooks.llm.steps import Step
from depotbooks.operators.joins import lookup

# Zero-based, end-exclusive ranges of a text's UTF-8 bytes, sorted and non-overlapping.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare or order documents.

    Rows with a null ``doc_id`` cannot be identified or ranked and are dropped. Among rows with the same id, the one
    whose text sorts last is kept. The texts are shuffled only if there are duplicate ids.
    """
    valid_docs = docs.filter("doc_id IS NOT NULL")
    if (
        valid_docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return valid_docs
    dedup_window = Window.partitionBy("doc_id").orderBy(
        desc("row.text"), to_json("row")
    )
    ranked = valid_docs.select("doc_id", struct("*").alias("row")).withColumn(
        "place", row_number().over(dedup_window)
    )
    return ranked.filter("place = 1").select("row.*")


def remove_byte_spans(text_col: str, spans_col: str) -> Column:
    """Return the bytes of ``text_col`` with the ranges in ``spans_col`` (``SPANS_TYPE``) removed.

    A null text is treated as empty.
    """
    gap_start = f"coalesce(get({spans_col}, gap - 1).end, 0)"
    gap_end = f"coalesce(get({spans_col}, gap).start, length(whole))"
    gap_text = (
        f"cast(substring(whole, {gap_start} + 1, {gap_end} - {gap_start}) AS string)"
    )
    joined = (
        f"array_join(transform(sequence(0, size({spans_col})), gap -> {gap_text}), '')"
    )
    # The outer transform only binds the bytes to a variable, to avoid copying them out of the row for each gap.
    return expr(
        f"cast(transform(array(cast(coalesce({text_col}, '') AS binary)), whole -> {joined})[0] AS binary)"
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes_per_label: int
) -> DataFrame:
    """Return a bounded, stratified random sample of distinct examples.

    The result has ``label``, a sort ``key`` and every column of ``docs`` except ``doc_id``. ``labels`` has ``doc_id``
    and ``label``. Rows are drawn evenly across labels up to ``max_rows`` in total, then each label is capped at its
    first ``max_bytes_per_label`` bytes. Texts are never truncated. Null labels and empty texts are excluded.
    """
    input_cols = docs.drop("doc_id").columns
    keyed = docs.withColumn("key", xxhash64(*input_cols))
    sizes = keyed.select("doc_id", "key", octet_length("text").alias("bytes"))
    valid_labels = labels.select("doc_id", "label").filter("label IS NOT NULL")
    eligible = lookup(
        sizes.filter(col("bytes").between(1, max_bytes_per_label)),
        valid_labels,
        ["doc_id"],
        "inner",
    )
    examples = Step(eligible.select("key", "label", "bytes").distinct()).rows

    # Keys are uniformly distributed, so a key approximates the row's rank within its label without a per-label sort.
    approx_rank = (col("key") / 2.0**64 + 0.5) * col("count")
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("label").orderBy("key"))
    sampled_keys = (
        lookup(examples, examples.groupBy("label").count(), ["label"])
        .orderBy(approx_rank, "label")
        .limit(max_rows)
        .select("key", "label", cumulative_bytes.alias("bytes_so_far"))
        .filter(col("bytes_so_far") <= max_bytes_per_label)
    )
    return (
        keyed.join(broadcast(sampled_keys), "key")
        .select("label", "key", *input_cols)
        .distinct()
    )


class BinaryExamples(NamedTuple):
    """A collected sample with labels 0 and 1, and the additive log-odds correction for its class sampling rates."""

    rows: pa.Table
    log_odds_correction: float


def collect_binary_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> BinaryExamples:
    """Collect at most ``max_bytes`` of text from ``sample_labelled_docs``. Labels other than 0 and 1 are ignored."""
    binary_labels = labels.select(
        "doc_id", col("label").try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    total_counts = binary_labels.agg(
        expr("count_if(label = 0)"), expr("count_if(label = 1)")
    ).first()
    sample = sample_labelled_docs(
        docs, binary_labels, max_rows, max_bytes // 2
    ).toArrow()
    sample_counts = np.bincount(sample["label"].to_numpy(), minlength=2)
    log_weights = np.log((np.array(total_counts) + 1) / (sample_counts + 1))
    return BinaryExamples(
        sample.sort_by([("label", "ascending"), ("key", "ascending")]),
        log_weights[1] - log_weights[0],
    )
