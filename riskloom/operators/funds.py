"""Following money through the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import materialize


def trace_fraud_funds(rows: DataFrame) -> DataFrame:
    """Accounts that received fraudulent money, directly or through others.

    A transfer is tainted if it is a fraud, or if its payer received a
    tainted transfer strictly earlier. Per receiving account: the time of its
    first tainted transfer, their number and amount, and what the account
    cashed out later. ``rows`` are distinct ledger rows.

    Only each account's earliest taint matters, so every round passes on the
    accounts whose time was found or moved forward in the last one; there are
    as many rounds as the longest chain has links.
    """
    usable = rows.filter(F.col("nameOrig").isNotNull() & (F.col("amount") > 0) & ~F.isnan("amount")
                         & F.col("type").isin("TRANSFER", "CASH_OUT"))
    usable = materialize(usable.select("type", "amount", "nameOrig", "nameDest", "ts",
                                       F.coalesce(F.col("isFraud") == 1, F.lit(False)).alias("fraud")))
    transfers = usable.filter((F.col("type") == "TRANSFER") & F.col("nameDest").isNotNull())
    first = materialize(transfers.filter("fraud").groupBy(F.col("nameDest").alias("account")).agg(
        F.min("ts").alias("first_at")))
    moved = first
    while not moved.isEmpty():
        passed = transfers.join(moved.withColumnRenamed("account", "nameOrig"), "nameOrig").filter(
            "ts > first_at").groupBy(F.col("nameDest").alias("account")).agg(F.min("ts").alias("at"))
        moved = materialize(passed.join(first, "account", "left").filter("first_at is null or at < first_at").select(
            "account", F.col("at").alias("first_at")))
        first = materialize(first.union(moved).groupBy("account").agg(F.min("first_at").alias("first_at")))

    payer = first.select(F.col("account").alias("nameOrig"), F.col("first_at").alias("since"))
    tainted = transfers.join(payer, "nameOrig", "left").filter(F.col("fraud") | (F.col("ts") > F.col("since")))
    received = tainted.groupBy(F.col("nameDest").alias("account")).agg(
        F.min("ts").alias("first_at"), F.count(F.lit(1)).alias("n_transfers"), F.sum("amount").alias("amount"))
    cashed = usable.filter("type = 'CASH_OUT'").join(payer, "nameOrig").filter("ts > since").groupBy(
        F.col("nameOrig").alias("account")).agg(F.sum("amount").alias("cashed_out"))
    return received.join(cashed, "account", "left").select(
        "account", "first_at", "n_transfers", "amount", F.coalesce("cashed_out", F.lit(0.0)).alias("cashed_out"))
