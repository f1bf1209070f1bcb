"""Cluster spelling variants of customer names, which exact-match deduplication misses.

Two spellings are linked if their lowercase forms are within edit distance 1 (one insertion, deletion or substitution).
That holds exactly when both match one pattern 'prefix ? suffix', where ? matches zero or one character.
Spellings are therefore grouped by pattern and linked to the first in their group, avoiding pairwise comparisons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from depotbooks.operators.components import connected_components
from depotbooks.operators.joins import lookup
from depotbooks.sinks.scratch import materialize


def customer_name_groups(lines: DataFrame) -> DataFrame:
    """Return each book's customer spellings with the most frequent spelling and size of their cluster."""
    spellings = materialize(
        lines.filter("customer IS NOT NULL")
        .groupBy("book_id", "customer")
        .agg(count("*").alias("lines"))
        .withColumn("node", expr("md5(concat(book_id, '|', lower(customer)))"))
    )
    components = connected_components(_one_edit_links(spellings), "node", "first_node")
    members = lookup(spellings, components, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )
    clusters = members.groupBy("root").agg(
        expr("min(struct(-lines, customer)).customer AS main_spelling"),
        count("*").alias("spellings"),
    )
    return lookup(members, clusters, ["root"]).select(
        "book_id", "customer", "lines", "main_spelling", "spellings"
    )


def _one_edit_links(spellings: DataFrame) -> DataFrame:
    """Build edges from each spelling to the first spelling that shares a pattern with it.

    Generating all 2n + 1 patterns for a name of length n would cost O(n^2). Instead, the wildcard positions are
    split into blocks of about sqrt(n). The text around each block is hashed into a blocking key, ``frame``, and
    the positions inside the block are expanded only for spellings that share that key.
    """
    blocks = (
        # The wildcard matches zero or one character of the name.
        spellings.selectExpr(
            "book_id",
            "node",
            "lower(customer) AS name",
            "explode(array(0, 1)) AS taken",
        )
        .selectExpr(
            "*",
            "length(name) + 1 - taken AS positions",
            "int(ceil(sqrt(positions))) AS block_size",
        )
        .filter("positions > 0")
        .selectExpr("*", "explode(sequence(0, positions - 1, block_size)) AS start")
        .selectExpr("*", "least(block_size, positions - start) AS width")
        .selectExpr(
            "node",
            "taken",
            "width",
            "substring(name, start + 1, width - 1 + taken) AS block",
            """md5(concat_ws('|', book_id, positions, start, left(name, start), right(name, positions - start - width)))
               AS frame""",
        )
    )
    patterns = (
        materialize(_filter_shared_keys(blocks, ["frame"]).drop("first_node"))
        .selectExpr("*", "explode(sequence(0, width - 1)) AS wildcard")
        .selectExpr(
            "*",
            "left(block, wildcard) || substring(block, wildcard + 1 + taken) AS rest",
        )
    )
    return _filter_shared_keys(patterns, ["frame", "wildcard", "rest"])


def _filter_shared_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose key is shared by multiple spellings, adding the key's smallest node as ``first_node``."""
    node_bounds = rows.groupBy(*keys).agg(
        F.min("node").alias("first_node"), F.max("node").alias("last_node")
    )
    # Force a sort-merge join: Spark estimates the size of exploded rows from their input and could wrongly broadcast.
    return lookup(
        rows,
        node_bounds.filter("first_node < last_node").drop("last_node").hint("merge"),
        keys,
        "inner",
    )
