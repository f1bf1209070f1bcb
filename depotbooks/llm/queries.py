"""Predefined ``(spark, data_dir)`` queries over ``documents``, ``pages``, ``labels`` and ``benchmark``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, crc32, length, lit

from depotbooks.llm.corpus import read_table
from depotbooks.llm.decontamination import find_contamination
from depotbooks.llm.language import fit_languages, identify_language
from depotbooks.llm.main_text import extract_main_text, fit_weights, label_by_markup
from depotbooks.llm.mixing import mix_to_targets, with_tokens_and_topic
from depotbooks.llm.near_duplicates import find_near_duplicate_groups
from depotbooks.llm.quality import fit_quality, score_quality
from depotbooks.llm.repeated_passages import remove_repeated_passages
from depotbooks.llm.segmentation import read_pieces
from depotbooks.llm.token_files import read_token_files, write_token_files
from depotbooks.llm.toxicity import fit_toxicity, score_toxicity
from depotbooks.sinks.scratch import new_scratch_path

# Scores at or above this threshold are classified as label 1.
SCORE_THRESHOLD = 0.3

# Keep half the tokens. Large sources are downsampled the most, and large languages and topics less so.
MIX_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
MIX_KEEP_SHARE = 0.5


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a public tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def held_out(num_folds: int, fold: int) -> Column:
    """Return a boolean column flagging rows in the holdout fold, assigned by the CRC32 of ``doc_id``."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False)
    ).alias("held_out")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_holdout)
        .select("doc_id", col(label_col).alias("label"))
    )


def read_toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_training_labels(spark, data_dir, "toxic", held_out(4, 2))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_weights(label_by_markup(pages)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = held_out(5, 0)
    model = fit_quality(
        docs,
        read_training_labels(spark, data_dir, "quality", is_holdout),
        metadata=["n_chars"],
    )
    return _select_predictions(score_quality(docs, model), is_holdout)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, token count and checksum after a round trip through token files."""
    return write_and_digest_tokens(read_table(spark, data_dir, "documents"))


def write_and_digest_tokens(docs: DataFrame) -> DataFrame:
    """Write token files to a new path under the shared checkpoint directory and summarize their contents."""
    output_dir = new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, get_tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(docs.sparkSession, output_dir).select(
        "doc_id",
        "start",
        "n_tokens",
        crc32("ids").alias("ids_crc32"),
        concat_ws("/", lit(output_dir), "file").alias("path"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with earlier ones (matches of 50+ bytes) and hash the remaining bytes."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "cast(coalesce(octet_length(text), 0) AS bigint) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "cast(size(removed_spans) AS bigint) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = held_out(4, 2)
    model = fit_languages(
        docs.filter(~is_holdout),
        read_pieces(get_tokenizer_path("byte_bpe_multi_50k.tiktoken")),
    )
    return identify_language(docs, model).select(
        "doc_id", is_holdout, "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        score_toxicity(docs, fit_toxicity(docs, read_toxicity_labels(spark, data_dir))),
        held_out(4, 2),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matched items."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and sampled flag, raked to source, language and topic targets."""
    annotated = with_tokens_and_topic(read_table(spark, data_dir, "documents"))
    mixed = mix_to_targets(annotated, MIX_TARGETS, MIX_KEEP_SHARE)
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def _select_predictions(scored: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    return scored.select("doc_id", is_holdout, "score", predicted.alias("predicted"))
