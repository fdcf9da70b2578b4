"""Ledger preparation: validation, cleaning, derived features, encoding and
scaling, as column projections plus fitted ``pyspark.ml`` stages.

Derived features are computed from unscaled values; scaling comes last.
Every step except fitting is a narrow projection or filter, so the whole
chain runs in one stage per scan.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import materialize, stack_rows
from riskloom.functions.quantiles import exact_quantile_row
from riskloom.operators.scaling import PopulationScaler
from riskloom.sources.tables import TXN_TYPES

REQUIRED_COLUMNS = ("step", "type", "amount", "isFraud")

# Columns standardised by the full and the quick preparation.
FULL_SCALED = ["amount", "amount_log", "amount_sqrt", "step", "oldbalanceOrg", "newbalanceOrig",
               "oldbalanceDest", "newbalanceDest", "balance_diff_orig", "balance_diff_dest"]
QUICK_SCALED = [c for c in FULL_SCALED if c != "amount_sqrt"]


class ValidationError(ValueError):
    """Raised when a ledger fails a validation check."""


def validation_report(df: DataFrame) -> DataFrame:
    """Five checks in order, each counted independently over the rows:
    columns present, numeric amount, amount present, type valid, label valid."""
    cols = set(df.columns)
    present = all(c in cols for c in REQUIRED_COLUMNS)
    numeric = "amount" in cols and isinstance(df.schema["amount"].dataType, T.NumericType)
    rows = F.count(F.lit(1))
    if "amount" in cols and numeric:
        amount_bad = F.count_if(F.col("amount").isNull() | F.isnan(F.col("amount").cast("double")))
    else:
        amount_bad = rows
    type_bad = (F.count_if(~F.coalesce(F.col("type").isin(*TXN_TYPES), F.lit(False)))
                if "type" in cols else rows)
    label_bad = (F.count_if(~F.coalesce(F.col("isFraud").isin(0, 1), F.lit(False)))
                 if "isFraud" in cols else rows)
    counts = df.agg(rows.alias("n"), amount_bad.alias("a"), type_bad.alias("t"), label_bad.alias("l"))
    checks = [
        (1, "columns_present", F.lit(0).cast("long") if present else F.col("n")),
        (2, "amount_numeric", F.lit(0).cast("long") if numeric else F.col("n")),
        (3, "amount_not_null", F.col("a")),
        (4, "type_valid", F.col("t")),
        (5, "label_valid", F.col("l")),
    ]
    long = counts.select(stack_rows(["position", "check", "failed"], checks))
    return long.withColumn("passed", F.col("failed") == 0)


def assert_valid(df: DataFrame) -> None:
    """Run the checks and stop with an error naming the first failure."""
    failed = [r for r in validation_report(df).orderBy("position").collect() if not r["passed"]]
    if failed:
        first = failed[0]
        raise ValidationError(f"ledger validation failed: {first['check']} ({first['failed']} rows)")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null (or NaN) in any column."""
    return df.na.drop(how="any")


def trim_outliers(df: DataFrame, col: str = "amount", q: float = 0.999) -> DataFrame:
    """Keep rows whose value is at most the exact interpolated q-quantile."""
    threshold = exact_quantile_row(df.select(col), col, [q]).select(F.col("q_0").alias("_thr"))
    # one-row broadcast
    return df.crossJoin(F.broadcast(threshold)).filter(F.col(col) <= F.col("_thr")).drop("_thr")


def drop_zero_amounts(df: DataFrame) -> DataFrame:
    """Drop zero amounts that are not fraud (zero-amount fraud is kept)."""
    return df.filter(~((F.col("amount") == 0) & (F.col("isFraud") == 0)))


def log_amount(amount: Column) -> Column:
    """ln(1 + amount); null at or below -1, where it is undefined."""
    return F.when(amount > F.lit(-1.0), F.log1p(amount))


def amount_features(df: DataFrame, with_sqrt: bool = True) -> DataFrame:
    """amount_log = ln(1 + amount) (null at or below -1) and amount_sqrt."""
    out = {"amount_log": log_amount(F.col("amount"))}
    if with_sqrt:
        out["amount_sqrt"] = F.sqrt(F.col("amount"))
    return df.withColumns(out)


def balance_diffs(df: DataFrame) -> DataFrame:
    """Payer balance drop (old - new) and receiver balance gain (new - old)."""
    return df.withColumns({
        "balance_diff_orig": F.col("oldbalanceOrg") - F.col("newbalanceOrig"),
        "balance_diff_dest": F.col("newbalanceDest") - F.col("oldbalanceDest")})


def _flag(cond: Column) -> Column:
    return cond.cast("int")


def transaction_flags(df: DataFrame) -> DataFrame:
    """0/1 flags: round amount (multiple of 1,000), transfer or cash-out,
    and empty payer or receiver (both on the old balance)."""
    return df.withColumns({
        "is_round_amount": _flag((F.col("amount") % F.lit(1000.0)) == 0),
        "is_transfer_or_cash_out": _flag(F.col("type").isin("TRANSFER", "CASH_OUT")),
        "orig_balance_zero": _flag(F.col("oldbalanceOrg") == 0),
        "dest_balance_zero": _flag(F.col("oldbalanceDest") == 0)})


def type_encoder(col: str = "type", out: str = "type_code") -> StringIndexer:
    """Code = rank of the value among the sorted values seen at fit; an
    unseen value is an error."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="alphabetAsc",
                         handleInvalid="error")


def preparation_pipeline(scaled: Sequence[str]) -> Pipeline:
    """Type encoder followed by the population scaler."""
    return Pipeline(stages=[type_encoder(), PopulationScaler(inputCols=list(scaled))])


def apply_preparation(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Transform with a fitted preparation and expose ``type_encoded`` as int."""
    out = model.transform(df)
    return out.withColumn("type_encoded", F.col("type_code").cast("int")).drop("type_code")


def derive_features(df: DataFrame, with_sqrt: bool) -> DataFrame:
    return transaction_flags(balance_diffs(amount_features(df, with_sqrt)))


def preprocess_full(valid: DataFrame) -> tuple[DataFrame, DataFrame, PipelineModel]:
    """Full preparation of valid rows: validate (stop on failure), drop
    incomplete rows, trim amounts above the 0.999 quantile, drop zero
    non-fraud amounts, derive features, fit encoder and scaler. Each of
    these passes reads one written copy of the rows.

    Returns (unscaled feature frame, scaled frame, fitted model).
    """
    valid = materialize(valid)
    assert_valid(valid)
    kept = drop_zero_amounts(trim_outliers(drop_incomplete(valid)))
    features = derive_features(kept, with_sqrt=True)
    model = preparation_pipeline(FULL_SCALED).fit(features)
    return features, apply_preparation(model, features), model


def preprocess_quick(rows: DataFrame) -> tuple[DataFrame, DataFrame, PipelineModel]:
    """Quick preparation: drop incomplete rows, derive features (no square
    root), fit encoder and scaler. No validation or trimming."""
    features = derive_features(materialize(drop_incomplete(rows)), with_sqrt=False)
    model = preparation_pipeline(QUICK_SCALED).fit(features)
    return features, apply_preparation(model, features), model


def preprocess_sampled(rows: DataFrame, head: int = 50_000, n: int = 1_000,
                       seed: int = 42) -> tuple[DataFrame, DataFrame, PipelineModel]:
    """As the quick preparation, but the encoder is fitted on the first
    ``head`` complete rows by txn_id and the scaler on ``n`` of those,
    chosen by a seeded hash of txn_id so reruns pick the same rows.

    Both fitting sets are bounded top-k selections; every row is transformed.
    """
    features = derive_features(materialize(drop_incomplete(rows)), with_sqrt=False)
    first = features.orderBy("txn_id").limit(head)
    encoder = type_encoder().fit(first)
    sample = (first.withColumn("_h", F.xxhash64(F.col("txn_id"), F.lit(seed)))
              .orderBy("_h", "txn_id").limit(n).drop("_h"))
    scaler = PopulationScaler(inputCols=QUICK_SCALED).fit(sample)
    model = PipelineModel(stages=[encoder, scaler])
    return features, apply_preparation(model, features), model


def time_features(df: DataFrame) -> DataFrame:
    """hour = step mod 24 (non-negative), day = floor(step / 24)."""
    return df.withColumns({"hour": F.pmod(F.col("step"), F.lit(24)).cast("int"),
                           "day": F.floor(F.col("step") / 24).cast("int")})


def balance_changes(df: DataFrame) -> DataFrame:
    """New minus old balance for payer and receiver."""
    return df.withColumns({
        "balance_change_orig": F.col("newbalanceOrig") - F.col("oldbalanceOrg"),
        "balance_change_dest": F.col("newbalanceDest") - F.col("oldbalanceDest")})


def rolling_count(df: DataFrame, steps: int = 24, key: str = "nameOrig",
                  out: str = "rolling_count") -> DataFrame:
    """Rows of the same key with step in [step - steps + 1, step], the row
    and equal steps included; null when key or step is null.

    Rows are first counted per (key, step), which bounds even the busiest
    key to one row per distinct step; the trailing-range sum runs over that
    small table, and the counts join back on (key, step), a join key the
    busy account spreads over all its steps.
    """
    counted = (df.filter(F.col(key).isNotNull() & F.col("step").isNotNull())
               .groupBy(key, "step").agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(key).orderBy("step").rangeBetween(-(steps - 1), 0)
    rolled = counted.select(key, "step", F.sum("_c").over(w).alias(out))
    return df.join(rolled, [key, "step"], "left")


def extended_features(df: DataFrame) -> DataFrame:
    """Feature set of the tuned fraud model, from unscaled values."""
    out = time_features(balance_changes(df))
    return out.withColumns({
        "log_amount": log_amount(F.col("amount")),
        "amount_rounded": _flag((F.col("amount") % F.lit(1000.0)) == 0),
        "balance_ratio_orig": F.try_divide(F.col("newbalanceOrig"), F.col("oldbalanceOrg") + F.lit(1.0)),
        "balance_ratio_dest": F.try_divide(F.col("newbalanceDest"), F.col("oldbalanceDest") + F.lit(1.0)),
        **{f"type_{t}": _flag(F.col("type") == F.lit(t)) for t in sorted(TXN_TYPES)}})


# Fraud-model features in order, chosen among those present.
FRAUD_FEATURE_ORDER = (["amount", "log_amount", "amount_rounded", "hour", "day", "step",
                        "balance_change_orig", "balance_ratio_orig", "balance_change_dest",
                        "balance_ratio_dest", "rolling_count"]
                       + [f"type_{t}" for t in sorted(TXN_TYPES)]
                       + ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"])


def select_fraud_features(df: DataFrame, keep: Sequence[str] = ("txn_id",)) -> DataFrame:
    """The fraud features present in ``df``, in model order."""
    present = [c for c in FRAUD_FEATURE_ORDER if c in df.columns]
    return df.select(*keep, *present)
