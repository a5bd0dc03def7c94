"""Forecast load volumes and failure risk from load history.

Both models combine a per-target baseline with a weekday effect and are fitted using only aggregations.
The ledger is reduced to counts in one pass, so fitting is deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    greatest,
    lit,
    log1p,
    percentile,
    struct,
    weekday,
    when,
)

from tierline.frames import materialize
from tierline.functions.columns import total
from tierline.functions.times import instant
from tierline.ledger.audit import has_failed, has_succeeded

ANOMALY_FACTOR = 5

# Log volumes are binned in steps of 1/200: each bin is 0.5% wide, and under 9,000 bins cover any bigint.
_BINS_PER_UNIT = 200
# Prior strengths, as pseudo-counts of loads, for shrinking a group estimate toward a pooled estimate.
_WEEKDAY_VOLUME_PRIOR = 5
_WEEKDAY_FAILURE_PRIOR = 200
_JOB_FAILURE_PRIOR = 50


def score_volumes(loads: DataFrame, train_before: datetime) -> DataFrame:
    """Predict ``expected_rows`` for successful loads at or after ``train_before`` and flag anomalies as ``unusual``.

    The model is a median polish of log volumes, which makes it robust to the outliers it should detect.
    It adds the target's median to a blend of the global and per-target weekday effects, weighting
    the latter by its sample size. Unseen targets fall back to the global median.
    """
    valid_loads = loads.filter(has_succeeded() & (col("records_read") >= 0))
    training_loads, scoring_loads = _split_by_time(valid_loads, train_before)
    volume_bin = (
        F.round(log1p("records_read") * _BINS_PER_UNIT).cast("int").alias("bin")
    )
    histogram = materialize(
        training_loads.groupBy("target_object", "weekday", volume_bin).count()
    ).rows

    baselines = _median_bin(histogram, ["target_object"], "level").drop("support")
    residuals = histogram.join(baselines, "target_object").withColumn(
        "bin", col("bin") - col("level")
    )
    global_weekday_effects = _median_bin(residuals, ["weekday"], "shared").drop(
        "support"
    )
    target_weekday_effects = _median_bin(residuals, ["target_object", "weekday"], "own")
    global_median = histogram.agg(percentile("bin", 0.5, col("count"))).scalar()

    weight = col("support") / (col("support") + _WEEKDAY_VOLUME_PRIOR)
    effect = coalesce(
        weight * col("own") + (1 - weight) * col("shared"), col("shared"), lit(0)
    )
    log_volume = greatest(
        (coalesce("level", global_median) + effect) / _BINS_PER_UNIT, lit(0.0)
    )
    scored = (
        scoring_loads.join(baselines, "target_object", "left")
        .join(target_weekday_effects, ["target_object", "weekday"], "left")
        .join(_broadcast_weekday_effects(global_weekday_effects), "weekday", "left")
        .withColumn("expected_rows", expm1(log_volume))
        .select(
            "audit_id",
            "target_object",
            "load_timestamp",
            "records_read",
            "expected_rows",
        )
    )
    abs_log_error = F.abs(log1p("records_read") - log1p("expected_rows"))
    return scored.withColumn("unusual", abs_log_error > math.log(ANOMALY_FACTOR))


def score_failure_risk(loads: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the failure probability, ``risk``, of each successful or failed load at or after ``train_before``.

    Each target's failure rate is shrunk toward the global rate, with a prior strength estimated from the
    variance between targets. Unseen targets fall back to their job's rate. A weekday effect scales the odds.
    """
    completed_loads = loads.filter(has_failed() | has_succeeded()).withColumn(
        "failed", has_failed()
    )
    training_loads, scoring_loads = _split_by_time(completed_loads, train_before)
    counts, totals = materialize(
        training_loads.groupBy("job_id", "target_object", "weekday").agg(
            count("*").alias("loads"), count_if("failed").alias("failures")
        ),
        loads=F.sum("loads"),
        failures=F.sum("failures"),
    )
    base_rate = lit(((totals["failures"] or 0) + 0.5) / ((totals["loads"] or 0) + 1))
    target_prior = _estimate_prior_strength(counts, base_rate)

    def aggregate_counts(group_col: str) -> DataFrame:
        sums = struct(
            F.sum("loads").alias("loads"), F.sum("failures").alias("failures")
        )
        return counts.groupBy(group_col).agg(sums.alias(f"of_{group_col}"))

    def smooth_rate(group_col: str, prior_rate: Column, strength: float) -> Column:
        observed = col(f"of_{group_col}")
        return coalesce(
            (observed["failures"] + strength * prior_rate)
            / (observed["loads"] + strength),
            prior_rate,
        )

    job_rate = smooth_rate("job_id", base_rate, _JOB_FAILURE_PRIOR)
    is_unseen = col("of_target_object").isNull()
    target_rate = when(is_unseen, job_rate).otherwise(
        smooth_rate("target_object", base_rate, target_prior)
    )
    odds = (
        _odds(target_rate)
        * _odds(smooth_rate("weekday", base_rate, _WEEKDAY_FAILURE_PRIOR))
        / _odds(base_rate)
    )
    return (
        scoring_loads.join(aggregate_counts("target_object"), "target_object", "left")
        .join(aggregate_counts("job_id"), "job_id", "left")
        .join(
            _broadcast_weekday_effects(aggregate_counts("weekday")), "weekday", "left"
        )
        .select(
            "audit_id",
            "target_object",
            "load_timestamp",
            "failed",
            (odds / (1 + odds)).alias("risk"),
        )
    )


def _estimate_prior_strength(counts: DataFrame, base_rate: Column) -> float:
    """Estimate the prior strength of ``base_rate``, in loads, using the beta-binomial method of moments.

    Greater overdispersion between targets gives a weaker prior. Decimals keep the sum exact,
    so it does not depend on task order.
    """
    num_loads = F.sum("loads")
    chi_squared = (F.sum("failures") - num_loads * base_rate) ** 2 / (
        num_loads * base_rate * (1 - base_rate)
    )
    stats = counts.groupBy("target_object").agg(
        chi_squared.cast("decimal(28,6)").alias("scatter"), num_loads.alias("loads")
    )
    excess_dispersion, within_target_dof = stats.agg(
        total(col("scatter") - 1) + 1, total(col("loads") - 1)
    ).first()
    correlation = min(
        max(float(excess_dispersion) / max(within_target_dof, 1), 0.001), 0.5
    )
    return 1 / correlation - 1


def _split_by_time(
    loads: DataFrame, train_before: datetime
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate loads, add ``weekday``, and split into those before ``train_before`` and those at or after it."""
    with_weekday = loads.distinct().withColumn(
        "weekday", weekday(col("load_timestamp").cast("date"))
    )
    is_training = col("load_timestamp") < instant(train_before)
    return with_weekday.filter(is_training), with_weekday.filter(~is_training)


def _median_bin(
    histogram: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return each group's median ``bin`` and load count (``support``). Window partitions hold one row per bin."""
    window = Window.partitionBy(*group_cols)
    bin_counts = histogram.groupBy(*group_cols, "bin").agg(
        F.sum("count").alias("count")
    )
    cumulative_counts = bin_counts.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("bin")),
            "support": F.sum("count").over(window),
        }
    )
    median_bins = cumulative_counts.filter(
        "2 * reached >= support AND 2 * (reached - count) <= support"
    )
    return median_bins.groupBy(*group_cols, "support").agg(avg("bin").alias(output_col))


def _broadcast_weekday_effects(effects: DataFrame) -> DataFrame:
    """Broadcast the weekday effects (at most seven rows). A shuffle on weekday would use only seven tasks."""
    return broadcast(effects)


def _odds(rate: Column) -> Column:
    return rate / greatest(1 - rate, lit(1e-12))
