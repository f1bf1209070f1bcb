import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from depotbooks.llm import queries
from depotbooks.llm.arrays import lengths_to_offsets
from depotbooks.llm.language import fit_languages, identify_language
from depotbooks.llm.segmentation import Lattice, Vocabulary
from tests.llm.made_up import EDGE_CASE_TEXTS, SYLLABLES, generate_prose

SYLLABLE_BYTES = [
    syllable.encode() for syllables in SYLLABLES.values() for syllable in syllables
]


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary([b"ab", b"ba", b"aba", b"abab", b"bbbbb"])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(vocabulary.pieces)))
    words = [b"ababa", b"b", b"abbbabab"]
    word_counts = np.array([2, 1, 3])
    likelihoods = []
    expected_counts = np.zeros(len(probabilities))
    for word, count in zip(words, word_counts):
        segmentations = []
        for split_mask in product([False, True], repeat=len(word) - 1):
            pieces = [
                word[start:end]
                for start, end in pairwise(
                    [0, *(np.flatnonzero(split_mask) + 1), len(word)]
                )
            ]
            if all(piece in vocabulary.pieces for piece in pieces):
                segmentations.append(
                    [vocabulary.pieces.index(piece) for piece in pieces]
                )
        likelihoods.append(
            sum(probabilities[piece_ids].prod() for piece_ids in segmentations)
        )
        for piece_ids in segmentations:
            np.add.at(
                expected_counts,
                piece_ids,
                count * probabilities[piece_ids].prod() / likelihoods[-1],
            )

    lattice = Lattice(
        vocabulary,
        np.frombuffer(b"".join(words), np.uint8),
        lengths_to_offsets(list(map(len, words))),
    )
    assert lattice.log_likelihoods(probabilities[:, None])[:, 0] == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(probabilities, word_counts) == pytest.approx(
        expected_counts
    )


def test_classifies_unseen_and_edge_case_texts_using_all_words(spark, documents):
    examples = [
        (generate_prose(seed, 50, lang), lang)
        for seed in range(20)
        for lang in SYLLABLES
    ]
    examples += [(None, "aa"), ("", "zz"), (generate_prose(0, 50), None), *examples]
    model = fit_languages(
        spark.createDataFrame(examples, "text string, lang string"), SYLLABLE_BYTES
    )

    mixed_language_text = (
        generate_prose(1, 20_000, "aa") + " " + generate_prose(1, 100_000, "cc")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        mixed_language_text,
        *(generate_prose(99, 6, lang).upper() for lang in SYLLABLES),
    ]
    docs = documents([(None, text) for text in texts * 2]).withColumns(
        {"score": lit("x"), "lang_pred": lit(1)}
    )
    predictions = [
        (row.lang_pred, row.score) for row in identify_language(docs, model).collect()
    ]
    assert predictions[: len(texts)] == predictions[len(texts) :]
    assert [lang for lang, _ in predictions[-4:]] == ["cc", "aa", "bb", "cc"]
    for text, (lang, score) in zip(texts, predictions):
        assert (
            1 / 3 <= score <= 1
            if any(map(str.isalpha, text or ""))
            else (lang, score) == ("und", 0)
        )


def test_language_ties_are_broken_alphabetically(spark, documents):
    model = fit_languages(
        spark.createDataFrame(
            [("same", "b"), ("same", "a")], "text string, lang string"
        ),
        SYLLABLE_BYTES,
    )
    assert identify_language(documents({1: "same"}), model).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)


def test_predicts_undetermined_without_training_data(documents):
    model = fit_languages(documents({}), SYLLABLE_BYTES)
    assert identify_language(documents({}), model).collect() == []
    assert identify_language(documents({1: "words"}), model).first().lang_pred == "und"


def test_accuracy_on_held_out_sample_data(
    spark, sample_dir, sample_column, tokenizer_dir
):
    labels = sample_column("documents", "lang")
    predictions = queries.languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
