"""How well the rules and the monitor agree with the producer's attack labels.

The labels are ground truth from the traffic producer; they are used only to
measure and tune detection, never as an input to it.  Every report here is one
pass of conditional counts followed by an unpivot, so a grid of thresholds
costs one scan rather than one job per setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_MONITOR, MINUTE_KEY, METRICS, MonitorSettings
from cardwatch.operators.baseline import with_baseline
from cardwatch.operators.metrics import minute_buckets, minute_metrics

K = list(MINUTE_KEY)


def _confusion_row(name: str, flag: Column, truth: Column) -> list[Column]:
    flag = F.coalesce(flag, F.lit(False))
    return [F.count_if(flag & truth).alias(f"{name}__tp"), F.count_if(flag & ~truth).alias(f"{name}__fp"),
            F.count_if(~flag & truth).alias(f"{name}__fn"), F.count_if(~flag & ~truth).alias(f"{name}__tn")]


def _precision_recall(df: DataFrame) -> DataFrame:
    tp, fp, fn = F.col("tp").cast("double"), F.col("fp").cast("double"), F.col("fn").cast("double")
    return df.select("*", F.try_divide(tp, tp + fp).alias("precision"),
                     F.try_divide(tp, tp + fn).alias("recall"))


def _unpivot(counts: DataFrame, labels: list[tuple], label_cols: list[str], metrics: list[str]) -> DataFrame:
    """Turn one row of name__metric columns into one row per name."""
    parts = []
    for values, name in labels:
        parts.append(", ".join([*[repr(v) if not isinstance(v, str) else f"'{v}'" for v in values],
                                *[f"`{name}__{m}`" for m in metrics]]))
    expr = f"stack({len(labels)}, {', '.join(parts)}) as ({', '.join(label_cols + metrics)})"
    return counts.selectExpr(expr)


def labelled_rows(ruled: DataFrame, labels: DataFrame) -> DataFrame:
    """Transactions whose id has a label, with is_attack attached (equality join)."""
    lab = labels.select(F.col("transaction_id").alias("_lid"), "is_attack")
    return ruled.join(lab, ruled["transaction_id"] == lab["_lid"], "inner").drop("_lid")


def rule_accuracy(verdicts: DataFrame, labels: DataFrame) -> DataFrame:
    """tp, fp, fn, tn, precision and recall of each rule and of any rule."""
    rows = labelled_rows(verdicts, labels)
    truth = F.col("is_attack")
    rules = [("velocity", F.col("flag_velocity")), ("low_value", F.col("flag_low_value")),
             ("declines", F.col("flag_declines")), ("distinct_cards", F.col("flag_distinct_cards")),
             ("any", F.col("is_fraud"))]
    counts = rows.agg(*[c for name, flag in rules for c in _confusion_row(name, flag, truth)])
    out = _unpivot(counts, [((name,), name) for name, _ in rules], ["rule"], ["tp", "fp", "fn", "tn"])
    return _precision_recall(out.select("rule", *[F.col(c).cast("long").alias(c)
                                                  for c in ("tp", "fp", "fn", "tn")]))


# Grid of the rule threshold sweep: (rule, thresholds) with the other setting kept.
RULE_GRID: tuple[tuple[str, tuple[int, ...]], ...] = (
    ("velocity", (5, 10, 15, 20)),
    ("low_value", (3, 5, 8)),
    ("declines", (3, 5, 8)),
    ("distinct_cards", (4, 8, 12, 16)),
)


def rule_threshold_sweep(features: DataFrame, labels: DataFrame, low_share: float = 0.8,
                         decline_rate: float = 0.5) -> DataFrame:
    """Confusion counts of each rule at each threshold of RULE_GRID, in one pass."""
    rows = labelled_rows(features, labels)
    n, low = F.col("window_count"), F.col("low_count")
    decl, cards = F.col("declined_count"), F.col("distinct_cards")
    rate = F.try_divide(decl.cast("double"), n.cast("double"))
    tests = {
        "velocity": lambda k: n >= k,
        "low_value": lambda k: (low >= k) & (low >= F.lit(low_share) * n),
        "declines": lambda k: (n >= k) & (rate >= F.lit(decline_rate)),
        "distinct_cards": lambda k: cards >= k,
    }
    truth = F.col("is_attack")
    aggs, labels_out = [], []
    for rule, thresholds in RULE_GRID:
        for k in thresholds:
            name = f"{rule}_{k}"
            aggs += _confusion_row(name, tests[rule](k), truth)
            labels_out.append(((rule, k), name))
    counts = rows.agg(*aggs)
    out = _unpivot(counts, labels_out, ["rule", "threshold"], ["tp", "fp", "fn", "tn"])
    return _precision_recall(out.select("rule", F.col("threshold").cast("long").alias("threshold"),
                                        *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")]))


def attack_minutes(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Merchant-minutes (merchant and time known) holding at least one labelled attack row."""
    lab = labels.where(F.col("is_attack")).select(F.col("transaction_id").alias("_lid")).distinct()
    bucketed = minute_buckets(tx.where(F.col("merchant_id").isNotNull() & F.col("timestamp").isNotNull()))
    return (bucketed.join(lab, bucketed["transaction_id"] == lab["_lid"], "left_semi")
            .select(*K).distinct().withColumn("_attack", F.lit(True)))


def _with_attack(monitor_rows: DataFrame, tx: DataFrame, labels: DataFrame) -> DataFrame:
    known = monitor_rows.where(F.col("merchant_id").isNotNull() & F.col("date").isNotNull())
    return (known.join(attack_minutes(tx, labels), on=K, how="left")
            .withColumn("_attack", F.coalesce(F.col("_attack"), F.lit(False))))


def monitor_accuracy(monitor: DataFrame, tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Minutes per outcome (tp, fp, fn, tn) of the monitor's alerts against attack minutes."""
    rows = _with_attack(monitor, tx, labels)
    counts = rows.agg(*_confusion_row("m", F.col("is_alert"), F.col("_attack")))
    out = counts.selectExpr("stack(4, 'tp', `m__tp`, 'fp', `m__fp`, 'fn', `m__fn`, 'tn', `m__tn`) "
                            "as (outcome, minutes)")
    return out.select("outcome", F.col("minutes").cast("long").alias("minutes"))


# Grid of the monitor threshold sweep.
Z_GRID: tuple[float, ...] = (2.0, 2.5, 3.0, 3.5, 4.0)
VOLUME_GRID: tuple[int, ...] = (5, 10, 20)


def monitor_threshold_sweep(tx: DataFrame, labels: DataFrame,
                            settings: MonitorSettings = DEFAULT_MONITOR) -> DataFrame:
    """Alert counts and label agreement of the monitor for every (z, min_volume) of the grid.

    Scores do not depend on z or the volume gate, so they are computed once; a
    minute alerts at (z, v) when its volume is at least v and its largest score
    is above z.  All grid points are counted in one aggregate.
    """
    scored = with_baseline(minute_metrics(tx, settings), settings)
    best = F.greatest(*[F.col(f"score_{m}") for m, _ in METRICS])
    rows = _with_attack(scored.select(*K, "total_transactions", best.alias("_best")), tx, labels)
    truth = F.col("_attack")
    aggs, labels_out = [], []
    for z in Z_GRID:
        for v in VOLUME_GRID:
            name = f"g{int(z * 10)}_{v}"
            alert = (F.col("total_transactions") >= v) & F.coalesce(F.col("_best") > F.lit(z), F.lit(False))
            aggs += [F.count_if(alert).alias(f"{name}__alert_minutes"),
                     F.count_distinct(F.when(alert, F.col("merchant_id"))).alias(f"{name}__alert_merchants")]
            aggs += _confusion_row(name, alert, truth)[:3]
            labels_out.append(((z, v), name))
    counts = rows.agg(*aggs)
    out = _unpivot(counts, labels_out, ["z", "min_volume"],
                   ["alert_minutes", "alert_merchants", "tp", "fp", "fn"])
    out = out.select(F.col("z").cast("double").alias("z"), F.col("min_volume").cast("long").alias("min_volume"),
                     *[F.col(c).cast("long").alias(c) for c in ("alert_minutes", "alert_merchants", "tp", "fp", "fn")])
    return _precision_recall(out)
