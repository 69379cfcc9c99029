"""Forecast a book's next weekly count from its history.

Counts are modelled on a log scale as a per-book level plus weekly noise. The forecast shrinks the
book's mean toward the global mean, more strongly when its observations are few or noisy
(Buhlmann credibility). The within-book and between-book variances are estimated from the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    greatest,
    lit,
    log1p,
    max_by,
    try_divide,
    var_pop,
    when,
)

from mentionrank.operators.counts import readings
from mentionrank.session import materialize


def backtest(counts: DataFrame) -> DataFrame:
    """Hold out the latest run and forecast it from the earlier runs.

    Returns one row per request with an earlier observation: its ``last_count``, the ``actual`` count
    in the latest run, and the ``forecast``, which uses no data from that run.
    """
    is_holdout = col("run_id") == counts.agg(F.max("run_id")).scalar()
    count = col("total_count")
    valid_readings = (
        readings(counts).filter(count >= 0).withColumn("held_out", is_holdout)
    )
    is_train = ~col("held_out")
    log_count = when(is_train, log1p(count))
    book_stats = materialize(
        valid_readings.groupBy("request_url")
        .agg(
            max_by(count, when(is_train, col("run_id"))).alias("last_count"),
            F.max(when(~is_train, count)).alias("actual"),
            F.count(log_count).alias("readings"),
            avg(log_count).alias("level"),
            var_pop(log_count).alias("scatter"),
        )
        .filter("readings > 0")
    )

    n = col("readings")
    within_variance = coalesce(
        try_divide(F.sum(n * col("scatter")), F.sum(n - 1)), lit(0.0)
    )
    between_variance = greatest(
        var_pop("level") - within_variance * avg(1 / n), lit(1e-9)
    )
    global_mean, prior_weight = book_stats.agg(
        avg("level"), within_variance / between_variance
    ).first()

    log_forecast = (n * col("level") + prior_weight * (global_mean or 0.0)) / (
        n + prior_weight
    )
    return book_stats.select(
        "request_url", "last_count", "actual", expm1(log_forecast).alias("forecast")
    )
