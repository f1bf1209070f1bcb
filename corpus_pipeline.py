"""Five-stage pipeline from raw documents to token files for training. Part of ``depotbooks.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. All stages but the last return the retained documents and preserve the input columns, regardless of their
names. Null and empty texts pass every filter, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from depotbooks.llm.corpus import read_table
from depotbooks.llm.decontamination import decontaminate
from depotbooks.llm.mixing import mix_to_targets, with_tokens_and_topic
from depotbooks.llm.near_duplicates import drop_near_duplicates
from depotbooks.llm.queries import (
    MIX_KEEP_SHARE,
    MIX_TARGETS,
    SCORE_THRESHOLD,
    read_toxicity_labels,
    write_and_digest_tokens,
)
from depotbooks.llm.steps import Step
from depotbooks.llm.token_files import write_token_files
from depotbooks.llm.toxicity import drop_toxic, fit_toxicity
from depotbooks.session import start_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those it flags. Keep all if there are no labels."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_toxicity_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model, SCORE_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Also drop null IDs and deduplicate by ID."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, strip smaller benchmark overlaps from the rest, and recompute ``n_chars``."""
    decontaminated_df = decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    return decontaminated_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic shares by raking. A null source or language is its own group."""
    annotated_df = with_tokens_and_topic(
        docs.select("doc_id", "text", "source", "lang", struct("*").alias("row"))
    )
    return (
        mix_to_targets(annotated_df, MIX_TARGETS, MIX_KEEP_SHARE)
        .filter("sampled")
        .select("row.*")
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, then read them back and return each document's position, length, checksum and file."""
    return write_and_digest_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet for the next stage to read."""
    return _apply_stages(STAGES, spark, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, writing the token files to the given output directory instead of the checkpoint directory."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new or empty folder for the token files")
    parser.add_argument("tokenizer", help="tokenizer file of the tokenizers library")
    args = parser.parse_args(argv)
    filtered_df = _apply_stages(
        STAGES[:-1], start_session("corpus-pipeline"), args.tables
    )
    write_token_files(filtered_df, args.output, args.tokenizer)


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in stages:
        checkpoint = Step(stage(spark, docs, sf_dir), replaces=checkpoint)
        docs = checkpoint.rows
    return docs


if __name__ == "__main__":
    main()
