"""Cluster stations by their hourly departure profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.numbers import floor_div
from signalbox.functions.times import HOUR
from signalbox.operators.calls import timed_departures, with_station
from signalbox.operators.relational import count_by
from signalbox.session import cached, run_concurrently
from signalbox.sources.scratch import materialize


def build_station_profiles(
    stop_times: DataFrame, stops: DataFrame, min_departures: int = 20
) -> DataFrame:
    """Compute the departure count, peak hour and ``profile`` of each station with at least ``min_departures``.

    The profile holds the share of the station's departures in each of the 24 hours of the day.
    """
    hour = (floor_div(F.col("departs"), HOUR) % 24).alias("hour")
    stop_hour_counts = count_by(
        timed_departures(stop_times), ["stop_id", hour], "weight"
    )
    hourly_counts = F.array(
        *(
            F.expr(f"sum(if(hour = {hour_of_day}, weight, 0))")
            for hour_of_day in range(24)
        )
    )
    return (
        with_station(stop_hour_counts, stops)
        .groupBy("station_id")
        .agg(F.sum("weight").alias("nb_departures"), hourly_counts.alias("counts"))
        .filter(F.col("nb_departures") >= min_departures)
        .select(
            "station_id",
            "nb_departures",
            (F.array_position("counts", F.array_max("counts")) - 1).alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("nb_departures")).alias(
                "profile"
            ),
        )
    )


def cluster_station_profiles(
    stop_times: DataFrame, stops: DataFrame, k: int = 3, restarts: int = 10
) -> DataFrame:
    """Group stations into ``k`` clusters by departure profile, using the best of ``restarts`` k-means runs."""
    profiles = materialize(build_station_profiles(stop_times, stops))
    station_columns = ["station_id", "nb_departures", "peak_hour"]

    distinct_profiles = sorted(
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    )
    if len(distinct_profiles) <= k:
        cluster_id = (
            F.array_position(
                F.lit(distinct_profiles).cast("array<array<double>>"), F.col("profile")
            )
            - 1
        )
        return profiles.select(*station_columns, cluster_id.alias("cluster_id"))

    with cached(
        profiles.select(*station_columns, array_to_vector("profile").alias("features"))
    ) as features_df:

        def fit_kmeans(seed: int) -> tuple[int, float, KMeansModel]:
            model = KMeans(k=k, seed=seed, maxIter=50).fit(features_df)
            nonempty_cluster_count = sum(
                size > 0 for size in model.summary.clusterSizes
            )
            return -nonempty_cluster_count, model.summary.trainingCost, model

        *_, best_model = min(
            run_concurrently(stop_times.sparkSession, fit_kmeans, range(restarts)),
            key=lambda result: result[:2],
        )
    return best_model.transform(features_df).select(
        *station_columns, F.col("prediction").cast("bigint").alias("cluster_id")
    )
