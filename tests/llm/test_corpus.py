from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql.functions import col

from depotbooks.llm.batches import iter_chunks
from depotbooks.llm.corpus import sample_labelled_docs
from depotbooks.llm.queries import held_out, read_training_labels
from depotbooks.llm.steps import Step


def test_chunks_respect_size_limit_and_preserve_rows_in_order():
    texts = ["a" * 10] * 50 + ["b" * 1000] + [None] * 5
    chunks = list(iter_chunks(pa.array(texts), 100))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks)


def test_sample_is_balanced_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "rpad(id % 2000, 10, '.') AS text"
    )
    labels = docs.select("doc_id", (col("doc_id") % 100 == 0).alias("label"))

    def collect_sample(df, max_rows, max_bytes):
        return sorted(
            (row.label, row.text)
            for row in sample_labelled_docs(df, labels, max_rows, max_bytes).collect()
        )

    sample = collect_sample(docs, 60, 10_000)
    assert [label for label, _ in sample] == [False] * 40 + [True] * 20 and len(
        set(sample)
    ) == 60
    assert collect_sample(docs.repartition(5), 60, 10_000) == sample
    assert len(collect_sample(docs, 60, 55)) == 10


def test_training_labels_exclude_held_out_fold(spark, sample_dir):
    labels = read_training_labels(spark, sample_dir, "toxic", held_out(4, 2))
    assert {
        row[0] for row in labels.selectExpr("crc32(string(doc_id)) % 4").collect()
    } == {0, 1, 3}


def test_step_deletes_replaced_table_only_after_write(spark):
    first_step = Step(spark.range(5))
    (first_dir,) = {
        Path(urlparse(uri).path).parent for uri in first_step.rows.inputFiles()
    }
    second_step = Step(first_step.rows.filter("id > 2"), replaces=first_step)
    assert not first_dir.exists() and second_step.rows.count() == 2
