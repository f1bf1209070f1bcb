"""Skew-tolerant join helpers, used for all large lookups against keyed tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# ``lookup``, or a drop-in replacement for rows that are already suitably partitioned.
Lookup = Callable[..., DataFrame]

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 19


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: str = "true",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` on identically named keys, keeping the plan eligible for skew join optimisation.

    Spark broadcasts ``table`` if it is small enough. Otherwise adaptive query execution (AQE) splits a skewed
    partition into several tasks, but only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A table just grouped by the join key, or a subsequent aggregation on it, would
    silently disable that. Also joining on a hash of the keys gives the join its own partitioning.

    ``where`` is an additional SQL join condition over both sides. ``match_nulls`` enables null-safe key equality.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    equality_op = "<=>" if match_nulls else "="
    conditions = [
        f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})",
        *(
            f"{left_key} {equality_op} {right_key}"
            for left_key, right_key in key_aliases.items()
        ),
        f"({where})",
    ]
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def only(rows: DataFrame, keys: DataFrame, match_nulls: bool = False) -> DataFrame:
    """Left semi join ``rows`` to ``keys`` on all columns of ``keys``."""
    return lookup(rows, keys, keys.columns, "left_semi", match_nulls=match_nulls)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all the rows that ``only`` keeps, plus some false positives, without shuffling ``rows``.

    Each key sets one bit in a bounded-size Bloom filter, which is broadcast. More keys only raise the false
    positive rate.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {SIEVE_WORDS})"
    bit_index = f"int({key_hash} & 63)"
    bloom_filter = keys.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND bit_get(_bits, {bit_index}) = 1"),
        "left_semi",
    )


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left anti join ``rows`` to ``keys`` on all columns of ``keys``."""
    return lookup(rows, keys, keys.columns, "left_anti")
