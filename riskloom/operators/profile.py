"""Ledger profiling: summaries, missing values, cardinality, class balance,
histograms, box statistics, distributions, correlations and activity.

Each profile is a small number of aggregate passes; wide profiles compute
all columns in one pass and unpivot the one-row result (no shuffle of the
ledger per column).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import materialize, round_half_even, stack_rows
from riskloom.functions.quantiles import exact_quantiles


def _present(df: DataFrame, c: str):
    """Not null and, for floating columns, not NaN."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return F.col(c).isNotNull()


def _value(df: DataFrame, c: str):
    """The value as double with NaN read as missing."""
    return F.when(_present(df, c), F.col(c).cast("double"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    The summary pass and the three quartile passes read one written copy of
    the cleaned columns, so the input (a deduplicated ledger) is computed once."""
    clean = materialize(df.select(*[_value(df, c).alias(c) for c in columns]))
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    basic = clean.agg(*aggs)
    basic_long = basic.select(stack_rows(
        ["column", "count", "mean", "std", "min", "max"],
        [(c, F.col(f"{c}__count"), F.col(f"{c}__mean"), F.col(f"{c}__std"),
          F.col(f"{c}__min"), F.col(f"{c}__max")) for c in columns]))
    quart = exact_quantiles(clean, list(columns), [0.25, 0.5, 0.75], materialize_input=False)
    quart_wide = quart.groupBy("column").agg(*[
        F.max(F.when(F.col("q") == q, F.col("value"))).alias(name)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    return (basic_long.join(quart_wide, "column", "left")
            .select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing count (null, or NaN in doubles) and percentage per column,
    only where positive, ranked by count descending then name."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(~_present(df, c)).alias(c) for c in cols])
    long = counts.select(F.col("__rows"), stack_rows(
        ["column", "missing"], [(c, F.col(c)) for c in cols]))
    long = long.filter(F.col("missing") > 0).withColumn(
        "pct", F.lit(100.0) * F.col("missing") / F.col("__rows"))
    w = Window.orderBy(F.col("missing").desc(), F.col("column").asc())
    # at most one row per column: a tiny single-partition window
    return long.select(F.row_number().over(w).alias("rank"), "column", "missing", "pct")


def _as_text(df: DataFrame, c: str):
    """A short text that present values share only if they are equal; null for missing ones."""
    kind, value = df.schema[c].dataType, F.col(c)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        value = value + F.lit(0.0)       # -0.0 equals 0.0
    elif isinstance(kind, T.TimestampType):
        value = F.unix_micros(value)     # its text is ambiguous when clocks are put back
    return F.when(_present(df, c), value.cast("string"))


def value_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A row (number of the column, its value as text) for each present value."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(df.columns.index(c)).alias("at"), _as_text(df, c).alias("value")) for c in columns]))).filter("value is not null")


def cardinality_profile(df: DataFrame, small: int = 20) -> DataFrame:
    """Type name, exact distinct non-null count, and the values (sorted by
    code point) of text columns with fewer than ``small`` distinct values.

    Values are counted as distinct (column, text) pairs, so a task keeps one
    short key for each value and not one as wide as the table. Value lists
    are only gathered for columns already known to be small.
    """
    cols = df.columns
    # the counts and the value lists both read the input: compute it once
    df = materialize(df)
    counts = value_pairs(df, cols).distinct().groupBy("at").count().agg(*[
        F.coalesce(F.max(F.when(F.col("at") == i, F.col("count"))), F.lit(0)).alias(c) for i, c in enumerate(cols)])
    sizes = counts.first()
    long = counts.sparkSession.createDataFrame(
        [(c, df.schema[c].dataType.simpleString(), sizes[i]) for i, c in enumerate(cols)],
        "column string, data_type string, n_distinct long")
    listed = [c for i, c in enumerate(cols) if isinstance(df.schema[c].dataType, T.StringType) and 0 < sizes[i] < small]
    if not listed:
        return long.withColumn("values", F.lit(None).cast("array<string>"))
    values = value_pairs(df, listed).groupBy("at").agg(F.array_sort(F.collect_set("value")).alias("values"))
    named = values.withColumn("column", F.array(*[F.lit(c) for c in cols])[F.col("at")])
    return long.join(named, "column", "left").select("column", "data_type", "n_distinct", "values")


def class_balance(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Class counts, fraud rate, negatives per positive and an imbalance flag."""
    c = df.filter(F.col(label).isin(0, 1)).agg(
        F.count_if(F.col(label) == 0).alias("n_legit"),
        F.count_if(F.col(label) == 1).alias("n_fraud"))
    total = F.col("n_legit") + F.col("n_fraud")
    ratio = F.try_divide(F.col("n_legit").cast("double"), F.col("n_fraud").cast("double"))
    return c.select("n_legit", "n_fraud",
                    F.coalesce(F.try_divide(F.col("n_fraud").cast("double"), total.cast("double")),
                               F.lit(0.0)).alias("fraud_rate"),
                    ratio.alias("neg_per_pos"),
                    F.coalesce(ratio > F.lit(10.0), F.lit(False)).alias("imbalanced"))


def histogram(df: DataFrame, col: str, bins: int = 50, by: str | None = None,
              by_values: Sequence = ()) -> DataFrame:
    """Equal-width histogram over min..max, last bin closed, empty bins
    included. With ``by``, the same edges are shared by every class in
    ``by_values`` and an 'all' series is added; rows (label, bin, lower,
    upper, count)."""
    vals = df.select(_value(df, col).alias("_v"), *([F.col(by)] if by else [])).filter(
        F.col("_v").isNotNull())
    rng = vals.agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    rng = rng.select(F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                     F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    # min and max: a one-row broadcast
    raw = F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int"), F.lit(bins - 1))
    lower = F.col("_lo") + F.col("_b0") * F.col("_w")
    upper = F.col("_lo") + (F.col("_b0") + 1) * F.col("_w")
    # the division can round across an edge; settle on the edges themselves
    binned = (vals.crossJoin(F.broadcast(rng)).withColumn("_b0", raw)
              .withColumn("bin", F.when(F.col("_v") < lower, F.col("_b0") - 1)
                          .when((F.col("_v") >= upper) & (F.col("_b0") < bins - 1), F.col("_b0") + 1)
                          .otherwise(F.col("_b0"))))
    labels = [("all", F.lit(True))]
    if by:
        labels += [(str(v), F.col(by) == F.lit(v)) for v in by_values]
    tagged = binned.select("bin", F.explode(F.array(*[
        F.when(cond, F.lit(name)) for name, cond in labels])).alias("label")).filter(
        F.col("label").isNotNull())
    counts = tagged.groupBy("label", "bin").agg(F.count(F.lit(1)).alias("count"))
    label_names = F.array(*[F.lit(name) for name, _ in labels])
    grid = (rng.select("_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
            .select("*", F.explode(label_names).alias("label")))
    out = grid.join(counts, ["label", "bin"], "left")
    return out.select("label", "bin",
                      (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                      (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR, and outlier count per class."""
    vals = materialize(df.select(F.col(by), _value(df, col).alias(col)).filter(F.col(col).isNotNull()))
    q = exact_quantiles(vals, [col], [0.25, 0.5, 0.75], by=[by], materialize_input=False)
    qw = q.groupBy(by).agg(*[F.max(F.when(F.col("q") == p, F.col("value"))).alias(n)
                             for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    qw = qw.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "_lo": F.col("q1") - F.lit(1.5) * F.col("iqr"),
        "_hi": F.col("q3") + F.lit(1.5) * F.col("iqr")})
    # one row per class: broadcast
    joined = vals.join(F.broadcast(qw), by)
    v = F.col(col)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    agg = joined.groupBy(by).agg(F.min(F.when(inside, v)).alias("lower_whisker"),
                                 F.max(F.when(inside, v)).alias("upper_whisker"),
                                 F.count_if(~inside).alias("n_outliers"))
    return qw.join(agg, by).select(by, "q1", "median", "q3", "lower_whisker", "upper_whisker",
                                   "n_outliers")


def type_distribution(df: DataFrame) -> DataFrame:
    """Count and percentage of rows per type (as stored)."""
    counts = df.groupBy("type").agg(F.count(F.lit(1)).alias("txn_count"))
    total = F.sum("txn_count").over(Window.partitionBy())
    # one row per distinct type: a tiny window
    return counts.select("type", "txn_count", (F.lit(100.0) * F.col("txn_count") / total).alias("pct"))


def fraud_by_type(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Rows, frauds and fraud rate per type over rows with a 0/1 label."""
    return (df.filter(F.col(label).isin(0, 1)).groupBy("type")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(label) == 1).alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("total")))


def high_risk_types(df: DataFrame, label: str = "isFraud", factor: float = 2.0) -> DataFrame:
    """Types whose fraud rate is above ``factor`` times the overall rate."""
    per_type = fraud_by_type(df, label)
    w = Window.partitionBy()
    overall = F.sum("frauds").over(w) / F.sum("total").over(w)
    return (per_type.withColumn("overall_rate", overall)
            .filter(F.col("fraud_rate") > F.lit(factor) * F.col("overall_rate"))
            .select("type", "fraud_rate", "overall_rate"))


def correlation_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson correlation per (a, b) over pairwise-complete rows:
    population covariance over the product of population deviations;
    null with fewer than 2 rows or a zero deviation. One aggregate pass."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = _present(df, a) & _present(df, b)
        x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.covar_pop(x, y).alias(f"cv{i}"),
                 F.stddev_pop(x).alias(f"sx{i}"), F.stddev_pop(y).alias(f"sy{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        den = F.col(f"sx{i}") * F.col(f"sy{i}")
        corr = F.when((F.col(f"n{i}") >= 2) & (den != 0), F.col(f"cv{i}") / den)
        rows.append((a, b, corr))
    return wide.select(stack_rows(["col_a", "col_b", "corr"], rows))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlation of every ordered pair, the diagonal included. Each
    unordered pair is aggregated once and mirrored (the statistic is
    symmetric), halving the aggregate work of the single pass."""
    cols = list(columns)
    half = correlation_pairs(df, [(a, b) for i, a in enumerate(cols) for b in cols[i:]])
    rows = half.select(F.explode(F.array(
        F.struct("col_a", "col_b", "corr"),
        F.when(F.col("col_a") != F.col("col_b"),
               F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr")))).alias("_r"))
    return rows.filter(F.col("_r").isNotNull()).select("_r.*")


def top_correlations(df: DataFrame, label: str, features: Sequence[str], k: int = 10) -> DataFrame:
    """Features ranked by |corr| with the label, nulls last."""
    corr = correlation_pairs(df, [(f, label) for f in features]).select(
        F.col("col_a").alias("feature"), "corr")
    corr = corr.withColumns({"abs_corr": F.abs("corr"),
                             "direction": F.when(F.col("corr") > 0, "positive")
                             .when(F.col("corr") < 0, "negative")})
    w = Window.orderBy(F.col("abs_corr").desc_nulls_last(), F.col("feature").asc())
    return (corr.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("rank", "feature", "corr", "abs_corr", "direction"))


def time_profile(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Count and fraud rate per hour of day, with the step range."""
    rows = df.filter(F.col("step").isNotNull() & F.col(label).isin(0, 1))
    per_hour = rows.groupBy(F.pmod(F.col("step"), F.lit(24)).alias("hour")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.avg((F.col(label) == 1).cast("double")).alias("fraud_rate"),
        F.min("step").alias("_mn"), F.max("step").alias("_mx"))
    w = Window.partitionBy()
    # at most 24 rows: a tiny window
    return per_hour.select(
        F.col("hour").cast("int"), "txn_count", "fraud_rate",
        F.min("_mn").over(w).alias("min_step"), F.max("_mx").over(w).alias("max_step"),
        (F.floor(F.max("_mx").over(w) / 24) + 1).cast("int").alias("span_days"))


def customer_stats(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Per payer: count, total, mean, sample std (rounded half-even to 2
    places) over usable amounts, and fraud count."""
    amt = _value(df, "amount")
    return (df.filter(F.col("nameOrig").isNotNull()).groupBy("nameOrig")
            .agg(F.count(amt).alias("txn_count"), round_half_even(F.sum(amt), 2).alias("total"),
                 round_half_even(F.avg(amt), 2).alias("mean"),
                 round_half_even(F.stddev_samp(amt), 2).alias("std"),
                 F.count_if(F.col(label) == 1).alias("frauds")))


def customer_activity(df: DataFrame) -> DataFrame:
    """Distinct payers, mean rows per payer and mean total amount per payer.

    Two-level aggregate: per payer first (the hot payer is one partial
    aggregate row per task), then a global one."""
    amt = _value(df, "amount")
    per = (df.filter(F.col("nameOrig").isNotNull()).groupBy("nameOrig")
           .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(amt), F.lit(0.0)).alias("total")))
    return per.agg(F.count(F.lit(1)).alias("n_customers"),
                   (F.sum("n") / F.count(F.lit(1))).alias("mean_txns"),
                   F.avg("total").alias("mean_total_amount"))


def top_customers(df: DataFrame, k: int = 10) -> DataFrame:
    """The k payers with the most rows, with their total usable amount."""
    amt = _value(df, "amount")
    per = (df.filter(F.col("nameOrig").isNotNull()).groupBy("nameOrig")
           .agg(F.count(F.lit(1)).alias("txn_count"), F.sum(amt).alias("total_amount")))
    top = per.orderBy(F.col("txn_count").desc(), F.col("nameOrig").asc()).limit(k)
    w = Window.orderBy(F.col("txn_count").desc(), F.col("nameOrig").asc())
    return top.select(F.row_number().over(w).alias("rank"), "nameOrig", "txn_count", "total_amount")


def compare_datasets(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Row and column counts of two frames and the column names added and removed."""
    raw_cols, proc_cols = raw.columns, processed.columns
    added = sorted(set(proc_cols) - set(raw_cols))
    removed = sorted(set(raw_cols) - set(proc_cols))
    a = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    b = processed.agg(F.count(F.lit(1)).alias("processed_rows"))
    return a.crossJoin(b).select(
        "raw_rows", F.lit(len(raw_cols)).alias("raw_cols"), "processed_rows",
        F.lit(len(proc_cols)).alias("processed_cols"),
        F.array(*[F.lit(x) for x in added]).cast("array<string>").alias("added"),
        F.array(*[F.lit(x) for x in removed]).cast("array<string>").alias("removed"))


def approx_quantiles_by(df: DataFrame, col: str, by: str, qs: Sequence[float],
                        accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch; every
    returned value is an actual value of the group."""
    vals = df.select(by, _value(df, col).alias("_v")).filter(F.col("_v").isNotNull())
    agg = vals.groupBy(by).agg(F.percentile_approx("_v", list(qs), accuracy).alias("_qs"),
                               F.count(F.lit(1)).alias("n"))
    return agg.select(by, "n", F.posexplode("_qs").alias("_i", col)).select(
        by, F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        col, "n")


def daily_profile(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Transactions, frauds and fraud rate per day (24 steps; step 0 is in day 0)."""
    rows = df.filter(F.col("step").isNotNull() & F.col(label).isin(0, 1))
    return rows.groupBy(F.floor(F.col("step") / 24).cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.count_if(F.col(label) == 1).alias("n_fraud")).withColumn(
        "fraud_rate", F.col("n_fraud") / F.col("txn_count"))


def ledger_histograms(df: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histograms of the amounts' base-10 logarithm and of each
    payer's number and total of transactions. A measure without values has no rows."""
    amount = _value(df, "amount")
    payers = materialize(df.filter(F.col("nameOrig").isNotNull()).groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("txns_per_customer"),
        round_half_even(F.coalesce(F.sum(amount), F.lit(0.0)), 2).alias("amount_per_customer")))
    logs = df.select(F.when(amount > 0, F.log10(amount)).alias("log10_amount"))
    parts = [histogram(source, name, bins).filter(F.col("lower").isNotNull()).select(
        F.lit(name).alias("measure"), "bin", "lower", "upper", "count")
        for source, name in ((logs, "log10_amount"), (payers, "txns_per_customer"), (payers, "amount_per_customer"))]
    return parts[0].union(parts[1]).union(parts[2])
