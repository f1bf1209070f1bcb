import pytest
from pyspark.sql.functions import crc32, lit

import corpus_pipeline
from depotbooks.llm.steps import Step
from depotbooks.llm.token_files import read_token_files
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
    insert_insults,
)

TOXIC_DOC_IDS = set(range(0, 200, 5))
NEAR_COPY, EXACT_COPY, CONTAMINATED, QUOTING, LONG = range(200, 205)
BENCHMARK_ITEM = generate_prose("item", 20, "bb")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with one case per stage, edge-case rows, and names that collide with stage columns."""
    texts = [
        (
            insert_insults(generate_prose(seed, 80), seed)
            if seed in TOXIC_DOC_IDS
            else generate_prose(seed, 80)
        )
        for seed in range(200)
    ]
    texts += [
        replace_random_words(texts[1], 0, 1),
        texts[2],
        f"{generate_prose(202, 50)} {BENCHMARK_ITEM}",
        f"{generate_prose(203, 900)} {BENCHMARK_ITEM}",
    ]
    texts += [generate_prose(204, 100_000), *EDGE_CASE_TEXTS]
    rows = [
        (
            doc_id,
            text,
            [None, "aa", "aa"][doc_id % 3],
            [None, "books", "web", "web"][doc_id % 4],
            None,
        )
        for doc_id, text in enumerate(texts)
    ]
    docs = spark.createDataFrame([*rows, rows[3], (None,) * 5], DOCUMENTS_SCHEMA)
    conflicting_columns = (
        "score",
        "kept",
        "contaminated",
        "topic",
        "n_tokens",
        "probability",
        "sampled",
        "row",
        "start",
        "label",
    )
    base_dir = tmp_path_factory.mktemp("corpus")
    docs.withColumns({name: lit(name) for name in conflicting_columns}).coalesce(
        2
    ).write.parquet(f"{base_dir}/documents.parquet")
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(180)],
        "doc_id bigint, toxic int",
    )
    labels.write.parquet(f"{base_dir}/labels.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{base_dir}/benchmark.parquet")
    return str(base_dir)


def test_each_stage_changes_only_expected_rows(
    spark, corpus_dir, tokenizer_dir, output
):
    docs = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = Step(stage(spark, docs, corpus_dir)).rows
        rows_by_stage[name] = {row.doc_id: row for row in docs.collect()}
        assert name == "token_files" or docs.dtypes == input_df.dtypes

    assert {row.doc_id for row in input_df.collect()} - rows_by_stage[
        "toxicity"
    ].keys() == TOXIC_DOC_IDS
    assert rows_by_stage["toxicity"].keys() - rows_by_stage[
        "near_duplicates"
    ].keys() == {NEAR_COPY, EXACT_COPY, None}
    assert rows_by_stage["near_duplicates"].keys() - rows_by_stage[
        "decontamination"
    ].keys() == {CONTAMINATED}
    quoting_row = rows_by_stage["decontamination"][QUOTING]
    assert (quoting_row.text, quoting_row.n_chars) == (
        generate_prose(203, 900) + " ",
        len(generate_prose(203, 900)) + 1,
    )
    assert (
        set() < rows_by_stage["mixing"].keys() < rows_by_stage["decontamination"].keys()
    )
    assert rows_by_stage["token_files"].keys() == rows_by_stage["mixing"].keys()

    corpus_pipeline.main([corpus_dir, output, f"{tokenizer_dir}/byte_bpe_50k.json"])
    output_df = read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", crc32("ids")
    )
    assert sorted(output_df.collect()) == sorted(docs.drop("path").collect())
    assert sorted(
        corpus_pipeline.run(spark, corpus_dir).drop("path").collect()
    ) == sorted(output_df.collect())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(
    spark, documents, corpus_dir, tokenizer_dir, name, stage
):
    assert stage(spark, documents({}), corpus_dir).collect() == []
