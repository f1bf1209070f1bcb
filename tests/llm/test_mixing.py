from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from depotbooks.llm import queries
from depotbooks.llm.mixing import fit_rates, mix_to_targets, with_tokens_and_topic


@pytest.fixture(scope="module")
def skewed(spark):
    """Return synthetic documents skewed towards one source, with language correlated with source."""
    return spark.range(0, 30_000, 1, 3).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "if(id % 7 < if(id % 10 < 6, 6, 3), 'en', 'de') AS lang",
        "if(id % 3 = 0, 'law', 'general') AS topic",
        "10 + id % 23 AS n_tokens",
    )


def sum_tokens_by(strata, dimension):
    totals = Counter()
    for stratum in strata:
        totals[stratum[dimension]] += stratum.tokens * stratum.probability
    return totals


def test_sample_meets_source_language_and_topic_targets(skewed):
    targets = {
        "source": {"web": 0.5, "books": 0.35, None: 0.15},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": 0,
    }
    mixed_df = mix_to_targets(
        skewed.withColumn("probability", lit("theirs")), targets, 0.25
    )
    strata = mixed_df.groupBy(*targets, "probability").agg(
        F.sum("n_tokens").alias("tokens"), expr("sum(n_tokens * int(sampled)) AS drawn")
    )
    strata = strata.collect()
    token_budget = 0.25 * sum(stratum.tokens for stratum in strata)
    for dimension, shares in (
        targets | {"topic": {"law": 0.5, "general": 0.5}}
    ).items():
        expected = {value: share * token_budget for value, share in shares.items()}
        assert sum_tokens_by(strata, dimension) == pytest.approx(
            expected, abs=0.001 * token_budget
        )
    assert all(
        abs(stratum.drawn - stratum.tokens * stratum.probability) < 0.02 * token_budget
        for stratum in strata
    )

    rates = {
        (stratum.source, stratum.lang): stratum.probability
        for stratum in strata
        if stratum.topic == "general"
    }
    assert rates["web", "en"] / rates["web", "de"] == pytest.approx(
        rates["books", "en"] / rates["books", "de"]
    )


def test_small_source_is_fully_sampled_and_shortfall_is_redistributed(skewed):
    strata = fit_rates(skewed, {"source": 0}, 0.6).collect()
    total_tokens = sum(stratum.tokens for stratum in strata)
    shares = {
        source: tokens / total_tokens
        for source, tokens in sum_tokens_by(strata, "source").items()
    }
    assert shares == pytest.approx({None: 0.1, "web": 0.25, "books": 0.25}, abs=0.002)


def test_fit_converges_quickly_with_heavily_skewed_sources(spark):
    token_counts = {"web": (101_000, 2000), "books": (1000, 2000), "news": (2000, 5000)}
    rows = [
        (source, lang, count)
        for source, counts in token_counts.items()
        for lang, count in zip(("en", "de"), counts)
    ]
    docs = spark.createDataFrame(
        rows, "source string, lang string, n_tokens bigint"
    ).coalesce(1)
    strata = fit_rates(docs, {"source": 0.5, "lang": 0.7}, 0.5, max_sweeps=3).collect()
    assert sum_tokens_by(strata, "source") == pytest.approx(
        {"web": 46_500, "books": 3000, "news": 7000}, abs=50
    )
    assert sum_tokens_by(strata, "lang") == pytest.approx(
        {"en": 47_868, "de": 8632}, abs=50
    )


def test_excludes_values_without_target_weight(skewed):
    rates = {
        stratum.source: stratum.probability
        for stratum in fit_rates(skewed, {"source": {"books": 1}}, 0.9).collect()
    }
    assert rates == pytest.approx({"books": 1, "web": 0, None: 0})


def test_last_target_takes_precedence_when_targets_conflict(skewed):
    correlated_df = skewed.withColumn("script", col("lang"))
    strata = fit_rates(
        correlated_df, {"lang": {"en": 9, "de": 1}, "script": {"en": 1, "de": 1}}, 0.2
    ).collect()
    assert sum_tokens_by(strata, "script")["en"] == pytest.approx(
        sum_tokens_by(strata, "script")["de"]
    )


def test_token_counts_and_topics_for_edge_case_rows(documents):
    texts = [
        None,
        "",
        "Licensed; see the LICENSE or ask the API.",
        "price of software",
        "é-1 " * 100_000,
    ]
    docs = documents([(None, text) for text in texts]).withColumns(
        {"topic": lit(1), "n_tokens": lit("x")}
    )
    actual = [
        (row.n_tokens, row.topic) for row in with_tokens_and_topic(docs).collect()
    ]
    assert actual == [
        (0, "general"),
        (0, "general"),
        (8, "law"),
        (3, "commerce"),
        (200_000, "general"),
    ]


def test_samples_duplicates_consistently_and_handles_zero_token_input(documents):
    def collect_mixture(pairs):
        return mix_to_targets(
            with_tokens_and_topic(documents(pairs)), {"source": 1}, 0.5
        ).collect()

    sampled_flags = [
        row.sampled
        for row in collect_mixture(
            [(doc_id, "a b") for doc_id in [None, *range(40)]] * 2
        )
    ]
    assert (
        sampled_flags[:41] == sampled_flags[41:] and 10 < sum(sampled_flags[:41]) < 30
    )
    assert [row.probability for row in collect_mixture([(1, None), (2, "")])] == [0, 0]
    assert collect_mixture([]) == []


def test_sample_corpus_retains_half_of_tokens_without_python_udfs(spark, sample_dir):
    mixed_df = queries.mixture(spark, sample_dir)
    assert mixed_df.agg(expr("sum(n_tokens * probability) / sum(n_tokens)")).first()[
        0
    ] == pytest.approx(0.5, abs=0.002)
    assert not any(
        keyword in mixed_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
