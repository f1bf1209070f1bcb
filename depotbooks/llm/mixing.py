"""Sample a corpus to match target token distributions over source, language and topic simultaneously.

Documents are aggregated into cells, one per combination of the three dimensions. Iterative proportional fitting
(raking) then scales the cells' sampling rates to match each dimension's marginal targets in turn until convergence.
Only DataFrame functions are used and only the aggregated cells are shuffled, so a skewed source adds no cost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    map_from_arrays,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from depotbooks.llm.steps import Step
from depotbooks.operators.joins import lookup

# A dimension's target: either a relative weight per value, or an exponent applied to each value's token count.
# An exponent of 1 preserves the current distribution, and 0 makes it uniform.
Target = Mapping[str | None, float] | float

# Keywords used to infer topics for corpora that have no topic labels.
TOPIC_KEYWORDS = {
    "commerce": ("customer", "discount", "invoice", "price", "shipping"),
    "computing": ("api", "database", "password", "server", "software", "token"),
    "health": ("disease", "doctor", "patient", "symptoms", "treatment"),
    "law": ("copyright", "court", "licence", "license", "licensed"),
    "science": ("equation", "experiment", "hypothesis", "molecule", "theorem"),
}
GENERAL_TOPIC = "general"

# Cap rates to prevent overflow when a target is unreachable. A rate this high already selects every document.
_MAX_RATE = 1e12


def with_tokens_and_topic(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add or replace ``n_tokens`` (the number of alphanumeric tokens in ``text``) and ``topic``.

    The topic with the most distinct keyword matches is assigned, with ties broken alphabetically. Documents with
    no matches get ``GENERAL_TOPIC``. Null text has zero tokens.
    """
    tokens = regexp_extract_all(
        lower(coalesce("text", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    all_keywords = lit(
        sorted({word for words in keywords.values() for word in words})
    ).cast("array<string>")
    topic_ranks = [
        struct(
            (-size(array_intersect("topic", lit(list(words))))).alias("rank"),
            lit(topic).alias("name"),
        )
        for topic, words in keywords.items()
    ]
    best_topic = array_min(array(*topic_ranks))["name"] if topic_ranks else lit(None)
    # Store intermediate values in the output columns to avoid name collisions with the caller's columns.
    return (
        docs.withColumn("n_tokens", tokens)
        .withColumns(
            {
                "topic": array_intersect("n_tokens", all_keywords),
                "n_tokens": size("n_tokens"),
            }
        )
        .withColumn(
            "topic", when(size("topic") > 0, best_topic).otherwise(GENERAL_TOPIC)
        )
        .withColumn("n_tokens", col("n_tokens").cast("bigint"))
    )


def fit_rates(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
) -> DataFrame:
    """Fit sampling rates and return one row per cell with its dimension values, ``tokens`` and ``probability``.

    ``keep_share`` is the fraction of the total ``n_tokens`` to sample. Null is treated as a separate value, and values
    missing from a weight mapping get weight 0. Sampling is without replacement: a value with too few tokens to meet
    its target is fully sampled, and the shortfall is redistributed across the other values by weight.

    Fitting converges when each dimension's total absolute error is at most ``tolerance`` times the sample size. If
    targets conflict, it stops when an iteration makes negligible change, and the last dimension gets the best fit.
    """
    if not targets or not 0 <= keep_share <= 1:
        raise ValueError("give at least one target, and a keep_share from 0 to 1")
    tokens = F.sum(greatest("n_tokens", lit(0))).cast("double")
    cells = Step(docs.groupBy(*targets).agg(tokens.alias("tokens")))
    with_targets = cells.rows.withColumn("rate", lit(float(keep_share)))
    for dimension, target in targets.items():
        with_targets = lookup(
            with_targets,
            _compute_token_targets(cells.rows, dimension, target, keep_share),
            [dimension],
            match_nulls=True,
        )

    cells = Step(with_targets, replaces=cells)
    for _ in range(max_sweeps):
        raked = cells.rows.withColumn("probability_before", _sampling_probability())
        for dimension in targets:
            raked = _rake(raked, dimension)
        cells = Step(raked, replaces=cells)
        max_error, change = _measure_convergence(cells.rows, list(targets))
        if max_error <= tolerance or change <= tolerance / 100:
            break
    return cells.rows.select(
        *targets, "tokens", _sampling_probability().alias("probability")
    )


def mix_to_targets(
    docs: DataFrame, targets: Mapping[str, Target], keep_share: float, seed: int = 0
) -> DataFrame:
    """Add or replace ``probability``, fitted by ``fit_rates``, and the ``sampled`` flag.

    Sampling uses a hash of ``seed``, ``doc_id`` and ``text``, so task retries and duplicate rows get the same result.
    Null and negative ``n_tokens`` count as 0, and those rows are still sampled with their cell's probability.
    """
    rates = fit_rates(docs, targets, keep_share).drop("tokens")
    uniform_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 11
    ) / float(1 << 53)
    with_probability = lookup(
        docs.drop("probability"), rates, list(targets), match_nulls=True
    )
    return with_probability.withColumn("sampled", uniform_hash < col("probability"))


def _sampling_probability() -> Column:
    return least("rate", lit(1.0))


def _compute_token_targets(
    cells: DataFrame, dimension: str, target: Target, keep_share: float
) -> DataFrame:
    """Compute each dimension value's target token count: ``level * weight``, capped at its available tokens."""
    if isinstance(target, Mapping):
        weights = {
            value: float(weight)
            for value, weight in target.items()
            if value is not None
        }
        weight_map = map_from_arrays(
            lit(list(weights)).cast("array<string>"), lit(list(weights.values()))
        )
        configured_weight = when(col(dimension).isNull(), target.get(None)).otherwise(
            weight_map[col(dimension).cast("string")]
        )
        weight = coalesce(configured_weight.cast("double"), lit(0.0))
    else:
        weight = when(col("tokens") > 0, F.pow("tokens", lit(target))).otherwise(0.0)
    marginals = (
        cells.groupBy(dimension)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("weight", weight)
    )

    # Water-filling: values are exhausted in order of tokens per unit weight. Each value's candidate level is the
    # remaining budget over the remaining weight, assuming only earlier values are exhausted. The true level is the max.
    # Rounding groups values within about 0.1% of each other, which bounds the size of the single-partition window.
    supply_window = Window.orderBy("supply")
    exhausted_tokens = coalesce(
        F.sum("tokens").over(supply_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
    )
    remaining_weight = F.sum("weight").over(Window.orderBy(desc("supply")))
    token_budget = keep_share * F.sum("tokens").over(Window.partitionBy())
    supply = coalesce(
        F.round(log1p(try_divide("tokens", "weight")), 3), lit(float("inf"))
    )
    level = (
        marginals.groupBy(supply.alias("supply"))
        .agg(F.sum("tokens").alias("tokens"), F.sum("weight").alias("weight"))
        .select(
            try_divide(token_budget - exhausted_tokens, remaining_weight).alias("level")
        )
        .agg(coalesce(F.max("level"), lit(0.0)))
    )
    return marginals.select(
        dimension,
        least("tokens", level.scalar() * col("weight")).alias(f"{dimension}_goal"),
    )


def _rake(cells: DataFrame, dimension: str) -> DataFrame:
    """Scale cell rates by the ratio of target to expected tokens for each value of ``dimension``.

    Fully sampled cells cannot contribute more, so a shortfall is measured against unsaturated cells only.
    """
    expected_tokens = col("tokens") * _sampling_probability()
    marginals = cells.groupBy(dimension).agg(
        F.sum(expected_tokens).alias("given"),
        F.sum(when(col("rate") < 1, expected_tokens)).alias("raisable"),
    )
    shortfall = col(f"{dimension}_goal") - col("given")
    scale_up = when(shortfall > 0, 1 + try_divide(shortfall, "raisable"))
    scale = coalesce(scale_up, try_divide(f"{dimension}_goal", "given"), lit(0.0))
    joined = lookup(cells, marginals, [dimension], match_nulls=True)
    return joined.withColumn("rate", least(col("rate") * scale, lit(_MAX_RATE))).drop(
        "given", "raisable"
    )


def _measure_convergence(
    cells: DataFrame, dimensions: Sequence[str]
) -> tuple[float, float]:
    """Return the largest per-dimension error and the last iteration's change, as fractions of the sample size."""
    marginals = [
        expr(
            f"struct('{name}' AS dimension, cast({name} AS string) AS value, {name}_goal AS goal)"
        )
        for name in dimensions
    ]
    expected_tokens = col("tokens") * _sampling_probability()
    token_change = col("tokens") * F.abs(
        _sampling_probability() - col("probability_before")
    )
    metrics = (
        cells.select(
            inline(array(*marginals)),
            expected_tokens.alias("given"),
            token_change.alias("moved"),
        )
        .groupBy("dimension", "value")
        .agg(
            F.max("goal").alias("goal"),
            F.sum("given").alias("given"),
            F.sum("moved").alias("moved"),
        )
        .groupBy("dimension")
        .agg(
            expr("try_divide(sum(abs(given - goal)), sum(goal))"),
            expr("try_divide(sum(moved), sum(goal))"),
        )
        .collect()
    )
    return max((row[1] or 0.0 for row in metrics), default=0.0), max(
        (row[2] or 0.0 for row in metrics), default=0.0
    )
