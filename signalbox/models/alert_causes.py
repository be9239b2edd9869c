"""Infer an alert's cause from its text."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.codes import CAUSES
from signalbox.operators.alerts import latest_alerts
from signalbox.operators.relational import join_lookup
from signalbox.sources.scratch import materialize

# Causes 1 (unknown) and 2 (other) are not useful as training labels.
_INFORMATIVE_CAUSE_RANGE = (3, len(CAUSES))
_SMOOTHING = 0.5
_WEAK_WORD_WEIGHT = 0.1


def _alert_words() -> Column:
    """Extract the distinct case-folded words of an alert's texts. Uppercasing makes the German sharp s match 'SS'."""
    folded_text = F.lower(F.upper(F.lower(F.concat_ws(" ", "texts.text_value"))))
    return F.array_distinct(
        F.regexp_extract_all(folded_text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def infer_alert_cause(alerts: DataFrame, split_time: datetime.datetime) -> DataFrame:
    """Train on alerts first seen before ``split_time`` with an informative cause, and predict the cause of the rest.

    The model is naive Bayes over the words of all languages. It is stored as a table with one row per word and
    joined to the words of the alerts to score, so the vocabulary is neither capped nor hashed.
    """
    is_training = F.col("cause").between(*_INFORMATIVE_CAUSE_RANGE) & (
        F.col("first_seen") < F.lit(split_time)
    )
    examples = materialize(
        latest_alerts(alerts, "cause", "texts").select(
            "alert_id",
            "cause",
            F.coalesce(is_training, F.lit(False)).alias("is_training"),
            _alert_words().alias("words"),
        )
    )
    training_df = examples.filter("is_training")
    scoring_df = examples.filter("NOT is_training")
    class_stats = sorted(
        training_df.groupBy("cause")
        .agg(F.count("*"), F.sum(F.array_size("words")))
        .collect()
    )
    if not class_stats:
        return scoring_df.select(
            "alert_id", "cause", F.lit(None).cast("bigint").alias("predicted_cause")
        )

    causes, alert_counts, word_counts = zip(*class_stats)
    word_shares = [
        (count + 1) / (sum(word_counts) + len(causes)) for count in word_counts
    ]
    word_log_odds = _compute_word_log_odds(training_df, causes, word_shares)

    def score_cause(index: int) -> Column:
        log_odds = F.coalesce(F.sum(F.get("evidence", index)), F.lit(0.0)) + math.log(
            alert_counts[index]
        )
        return F.struct(
            log_odds.cast("decimal(20, 6)"),
            F.lit(causes[index]).cast("bigint").alias("cause"),
        )

    best_candidate = F.array_max(F.array(*map(score_cause, range(len(causes)))))
    return (
        join_lookup(
            scoring_df.select(
                "alert_id", "cause", F.explode_outer("words").alias("word")
            ),
            word_log_odds,
            "word",
        )
        .groupBy("alert_id", "cause")
        .agg(best_candidate["cause"].alias("predicted_cause"))
    )


def _compute_word_log_odds(
    training_df: DataFrame, causes: Sequence[int], word_shares: Sequence[float]
) -> DataFrame:
    """Compute each word's log odds per cause, given each cause's share of all words.

    A word gets full weight only if its G-test statistic across causes is more than three standard deviations
    above the value expected by chance. Smoothing is proportional to the shares, so it favors no cause.
    """
    counts = F.array(*(F.count_if(F.col("cause") == cause) for cause in causes))
    word_counts = (
        training_df.select("cause", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(counts.alias("counts"), F.count("*").alias("total"))
    )

    def g_test_term(count: Column, share: Column) -> Column:
        return F.when(
            count > 0, 2 * count * F.log(count / (share * F.col("total")))
        ).otherwise(0.0)

    def log_odds(count: Column, share: Column) -> Column:
        return F.col("weight") * F.log1p(count / (share * _SMOOTHING * len(causes)))

    dof = len(causes) - 1
    g_test_terms = F.zip_with("counts", F.lit(word_shares), g_test_term)
    is_significant = F.aggregate(
        g_test_terms, F.lit(0.0), lambda acc, x: acc + x
    ) > dof + 3 * math.sqrt(2 * dof)
    weighted_words = word_counts.withColumn(
        "weight", F.when(is_significant, 1.0).otherwise(_WEAK_WORD_WEIGHT)
    )
    return weighted_words.select(
        "word", F.zip_with("counts", F.lit(word_shares), log_odds).alias("evidence")
    )
