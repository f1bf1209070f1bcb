"""Sales rep suggestions for lines with a missing or unknown rep, which block their book from being published.

Customers usually stay with one rep, so the suggestion is the customer's most frequent rep, ignoring case and
spaces in the customer name. Unseen customers fall back to the rep with the most customers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from depotbooks.layout import BOOK_MONTH_KEY
from depotbooks.operators.joins import lookup
from depotbooks.operators.repeats import real_lines
from depotbooks.operators.reps import REP_KEY
from depotbooks.sinks.scratch import materialize

_ACCOUNT_KEY = ("book_id", "account")


def suggest_reps(lines_df: DataFrame, reps_df: DataFrame) -> DataFrame:
    """Return a ``suggested_rep`` for each deduplicated line without a known rep (role 'repair').

    Each book's latest month is held out from training. Its lines with a known rep also get a suggestion
    (role 'test'), so that accuracy can be measured.
    """
    known_reps_df = (
        reps_df.select(*REP_KEY).distinct().withColumn("is_listed", lit(True))
    )
    latest_df = (
        lines_df.select(*BOOK_MONTH_KEY)
        .distinct()
        .groupBy("book_id")
        .agg(F.max("month").alias("latest_month"))
    )
    role = "CASE WHEN is_listed IS NULL THEN 'repair' WHEN month = latest_month THEN 'test' ELSE 'learn' END AS role"
    account = "xxhash64(lower(replace(customer, ' '))) AS account"
    deduped_df = materialize(
        lookup(
            lookup(real_lines(lines_df), known_reps_df, REP_KEY), latest_df, ["book_id"]
        ).selectExpr(
            *BOOK_MONTH_KEY, "source_row", role, "rep_code", account, "sale_date"
        )
    )
    account_rep_df = materialize(
        deduped_df.filter("role = 'learn'")
        .groupBy(*_ACCOUNT_KEY, "rep_code")
        .agg(count("*").alias("lines"), F.max("sale_date").alias("last_sale"))
        .groupBy(*_ACCOUNT_KEY)
        .agg(expr("max(struct(lines, last_sale, rep_code)).rep_code AS usual_rep"))
    )
    fallback_rep_df = (
        account_rep_df.groupBy("book_id", "usual_rep")
        .agg(count("*").alias("accounts"))
        .groupBy("book_id")
        .agg(expr("max(struct(accounts, usual_rep)).usual_rep AS busiest_rep"))
    )
    inference_df = lookup(
        deduped_df.filter("role != 'learn'"), fallback_rep_df, ["book_id"], "inner"
    )
    return lookup(inference_df, account_rep_df, _ACCOUNT_KEY).selectExpr(
        *BOOK_MONTH_KEY,
        "source_row",
        "role",
        "rep_code",
        "coalesce(usual_rep, busiest_rep) AS suggested_rep"
    )
