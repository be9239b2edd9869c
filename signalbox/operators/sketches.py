"""Approximate aggregates over the full history, using mergeable sketches of bounded size per stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import utc_date
from signalbox.operators.history import RUN_KEY
from signalbox.operators.relational import filter_not_null

_PERCENTS = (50, 90, 99)


def approx_delay_percentiles(
    stop_updates: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 of all reported arrival delays per stop, with a relative rank error of 1/accuracy."""
    estimates = F.percentile_approx(
        "arrival_delay", [percent / 100 for percent in _PERCENTS], accuracy
    )
    return (
        filter_not_null(stop_updates, "stop_id", "arrival_delay")
        .groupBy("stop_id")
        .agg(
            F.count("*").alias("nb_updates"),
            *(
                estimates[index].alias(f"p{percent}_delay")
                for index, percent in enumerate(_PERCENTS)
            ),
        )
    )


def approx_distinct_runs(stop_updates: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct runs per stop and UTC polling day, plus a total per stop with a null date.

    The total is the union of the daily HyperLogLog sketches, of ``2 ** precision`` registers each, so the
    history is read once. The default precision has a standard error under 1%.
    """
    daily_sketches = (
        filter_not_null(stop_updates, "stop_id", *RUN_KEY)
        .groupBy("stop_id", utc_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("nb_updates"),
            F.hll_sketch_agg(F.xxhash64(*RUN_KEY), precision).alias("runs"),
        )
    )
    return daily_sketches.groupingSets(
        [["stop_id", "fetch_date"], ["stop_id"]], "stop_id", "fetch_date"
    ).agg(
        F.sum("nb_updates").alias("nb_updates"),
        F.hll_sketch_estimate(F.hll_union_agg("runs")).alias("approx_runs"),
    )
