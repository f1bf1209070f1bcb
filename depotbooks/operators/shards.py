"""Partition the lines once, so that duplicate flagging and lookup joins run without reshuffling them.

The first stripe of each month goes to its book's home shard, so a typical book is co-located with its lookup tables
in one task. Each further stripe of a large month goes to a separate shard, where only the lookup rows it uses are
replicated. A line's shard depends only on the line and the shard count, so the query plan is the same at any scale.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, greatest, lit

from depotbooks.layout import BOOK_MONTH_KEY
from depotbooks.operators.joins import lookup
from depotbooks.operators.running import is_after_first_stripe, row_stripe
from depotbooks.session import shuffle_partitions
from depotbooks.sources.storage import estimate_size_bytes

STRIPE_KEY = ("shard", *BOOK_MONTH_KEY, "stripe")

# Roughly 400,000 raw lines stored as Parquet. Each shard is sorted by a single task.
BYTES_PER_SHARD = 3 << 20

# An aggregate function that can merge its own partial results, such as sum or min, and its input SQL expression.
Total = tuple[Callable[[Column | str], Column], str]


class Shards:
    """Partition the input by shard and expose it as ``lines``, with ``shard`` and ``stripe`` columns added.

    Lines with a null book or month are dropped unless ``keep_nulls`` is set.
    """

    def __init__(self, lines: DataFrame, keep_nulls: bool = False, at_least: int = 1):
        self._count = max(shuffle_partitions(lines.sparkSession), at_least)
        self._home = f"pmod(hash(book_id), {self._count})"
        overflow_shard = f"int(pmod(hash(book_id, month) + stripe, {self._count}))"
        # Downstream joins infer this filter for only some consumers. Applying it here lets all reuse the same shuffle.
        lines_with_shard = (
            lines.filter(
                "true" if keep_nulls else "book_id IS NOT NULL AND month IS NOT NULL"
            )
            .withColumn("stripe", greatest(row_stripe(), lit(0)))
            .withColumn(
                "shard",
                expr(f"coalesce(if(stripe = 0, {self._home}, {overflow_shard}), 0)"),
            )
        )
        self._away = lines_with_shard.filter(is_after_first_stripe())
        self.lines = self._deal(lines_with_shard)

    @classmethod
    def of_stored(cls, lines: DataFrame) -> "Shards":
        """Shard a stored table of raw lines, scaling the shard count with file size to keep shard size bounded."""
        return cls(lines, at_least=ceil(estimate_size_bytes(lines) / BYTES_PER_SHARD))

    def lookup(
        self,
        rows: DataFrame,
        table: DataFrame,
        on: Sequence[str],
        *,
        where: str = "true",
        match_nulls: bool = False,
    ) -> DataFrame:
        """Join like ``joins.lookup``, without reshuffling ``rows``.

        ``rows`` must derive from the sharded lines, and the join keys must include the book.
        """
        overflow_shards_by_key = self._away.groupBy(*on).agg(
            collect_set("shard").alias("shard")
        )
        target_shard = expr(
            f"explode(array_union(array({self._home}), coalesce(shard, array())))"
        )
        replicated_table = lookup(
            table, overflow_shards_by_key, on, match_nulls=match_nulls
        ).withColumn("shard", target_shard)
        return self.join(
            rows, replicated_table, on, where=where, match_nulls=match_nulls
        )

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        on: Sequence[str],
        how: str = "left",
        *,
        where: str = "true",
        match_nulls: bool = False,
    ) -> DataFrame:
        """Join without reshuffling ``rows``. ``table`` must have a ``shard`` column and few rows per shard."""
        sharded_table = (
            self._deal(table).withColumnRenamed("shard", "_shard").hint("shuffle_hash")
        )
        joined = lookup(
            rows,
            sharded_table,
            on,
            how,
            where=f"shard = _shard AND ({where})",
            match_nulls=match_nulls,
        )
        return joined.drop("_shard")

    def of_long_months(self) -> DataFrame:
        """Return the ``lines`` of months that extend beyond their first stripe."""
        return self.join(self.lines, self._long_months(), BOOK_MONTH_KEY, "inner")

    def totals(self, key: str, **aggregations: Total) -> DataFrame:
        """Compute the named ``aggregations`` per book, month and ``key``, which is a SQL expression.

        Single-stripe months are aggregated locally. For larger months, only per-shard partial aggregates are shuffled.
        """
        long_months = self._long_months().withColumn("is_long", lit(True))
        flagged = self.join(
            self.lines, long_months, BOOK_MONTH_KEY, match_nulls=True
        ).withColumn("key", expr(key))
        agg_exprs = [
            agg_func(expr(input_expr)).alias(name)
            for name, (agg_func, input_expr) in aggregations.items()
        ]
        merge_exprs = [
            agg_func(name).alias(name) for name, (agg_func, _) in aggregations.items()
        ]
        complete_aggs, partial_aggs = (
            flagged.filter(predicate)
            .groupBy(*BOOK_MONTH_KEY, "key", "shard")
            .agg(*agg_exprs)
            .drop("shard")
            for predicate in ("is_long IS NULL", "is_long")
        )
        return complete_aggs.unionByName(
            partial_aggs.groupBy(*BOOK_MONTH_KEY, "key").agg(*merge_exprs)
        )

    def _long_months(self) -> DataFrame:
        return self._away.selectExpr(
            f"explode(array(shard, {self._home})) AS shard", *BOOK_MONTH_KEY
        ).distinct()

    def _deal(self, rows: DataFrame) -> DataFrame:
        # With hash partitioning, Spark would reshuffle for a join on additional keys. Partitioning by ID avoids that.
        return rows.repartitionById(self._count, "shard")
