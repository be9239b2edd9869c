"""Score document quality from text features and site-level priors, using hierarchical empirical Bayes.

A logistic regression on text features gives each document a probability of being high quality. Aggregated by
path and by host, those probabilities give every site a posterior quality rate: a path is shrunk towards its
host, and a host towards the whole corpus. The shrinkage strength is estimated from the between-site variance.
The leave-one-out rate of a document's path then replaces the corpus rate as its prior.

The texts are scanned once. Site totals are partially aggregated before any shuffle, so large hosts cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.bloom import bloom_anti_join
from signalbox.llm.columns import doc_id, text_or_empty
from signalbox.llm.learning import fit_logistic, sample_per_class
from signalbox.llm.words import Words, as_structs, distinct, map_texts, small_batches
from signalbox.operators.relational import join_lookup
from signalbox.sources.scratch import materialize

EXAMPLES_PER_CLASS = 50_000

# The byte values counted by each character-ratio feature.
_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "separators": b"|/\\<>[]{}=_~",
    "symbols": b"#$%&*+@^`",
    "line_breaks": b"\n",
}
_FEATURES = [
    *_BYTE_CLASSES,
    "log_words",
    "brevity",
    "short_words",
    "stutter",
    "repeated_words",
    "repeated_lines",
]

# Added to the denominator of byte ratios, so that a single capital or digit doesn't dominate a very short text.
_SMOOTHING_BYTES = 40
_MIN_RATE = 1e-3
_FULL_POOLING = 1e12


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (without ``www.``) and top-level directory; both are null if it can't be parsed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    examples_per_class: int = EXAMPLES_PER_CLASS,
) -> DataFrame:
    """Return ``doc_id``, the posterior ``score`` and ``kept`` (score of at least 0.5) for each input row.

    The output also has the text-only ``text_score``, and the ``host_rate`` and ``path_rate`` of the row's ``host``
    and ``path``; ``text_hash`` distinguishes rows with the same id. The classifier is fitted on at most
    ``examples_per_class`` documents for each value of ``labels.quality``; the rates cover all documents.

    A text without words scores 0 and is excluded from site rates. If there are no labels, all other rows are kept.
    A null host or path is treated as a regular site. Duplicate rows each count and get the same score. A row with
    a null id, or whose id is shared by a different text, is scored but excluded from training.
    """
    keys = [key.alias(name) for name, key in _row_keys(host, path).items()]
    features = map_texts(
        text_or_empty(),
        _extract_features,
        ", ".join(f"{name} float" for name in _FEATURES),
    )
    with small_batches(docs.sparkSession):
        features_df = materialize(docs.select(*keys, features.alias("shape")))
    has_words = F.col("shape.log_words") > 0
    text_logit = _fit_classifier(
        sample_per_class(
            features_df.filter(has_words), labels, "quality", examples_per_class
        )
    )
    scored = features_df.select(
        *_row_keys(host, path),
        text_logit.alias("evidence"),
        has_words.cast("int").alias("own"),
        F.when(has_words, _sigmoid(text_logit)).otherwise(0.0).alias("text_score"),
    )
    with_rates, corpus_rate = with_site_rates(scored)
    posterior = _sigmoid(
        F.col("evidence")
        + (_log_odds(F.col("path_rate")) - _log_odds(F.lit(corpus_rate)))
    )
    score = F.round(posterior * F.col("own"), 9)
    return with_rates.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).alias("kept"),
        *(
            F.round(name, 9).alias(name)
            for name in ("text_score", "host_rate", "path_rate")
        ),
        *("host", "path", "text_hash"),
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    examples_per_class: int = EXAMPLES_PER_CLASS,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` marks as kept, preserving all columns."""
    keys = _row_keys(host, path)
    rejected = score_quality(docs, labels, host, path, examples_per_class).filter(
        "NOT kept"
    )
    return bloom_anti_join(docs, list(keys.values()), rejected.select(*keys))


def with_site_rates(scored: DataFrame) -> tuple[DataFrame, float]:
    """Add the leave-one-out posterior ``host_rate`` and ``path_rate``; also return the corpus rate.

    ``scored`` needs ``host``, ``path``, ``text_score`` and ``own``, which is 1 for rows included in the rates, else 0.
    """
    score, weight = F.col("text_score"), F.col("own")
    paths = scored.groupBy("host", "path").agg(
        F.sum(weight).alias("path_size"),
        F.sum(score).alias("path_good"),
        F.sum(score * score).alias("squares"),
    )
    paths = materialize(paths)
    hosts = paths.groupBy("host").agg(
        F.sum("path_size").alias("host_size"), F.sum("path_good").alias("host_good")
    )
    site_stats = materialize(join_lookup(paths, hosts, "host"))
    corpus_rate, host_strength, path_strength = _fit_priors(
        site_stats.filter("path_size > 0")
    )

    def shrink_rate(level: str, prior: Column, strength: float) -> Column:
        return (F.col(f"{level}_good") - score + prior * strength) / (
            F.col(f"{level}_size") - weight + strength
        )

    joined = join_lookup(scored, site_stats, ["host", "path"])
    joined = joined.withColumn(
        "host_rate", shrink_rate("host", F.lit(corpus_rate), host_strength)
    )
    return (
        joined.withColumn(
            "path_rate", shrink_rate("path", F.col("host_rate"), path_strength)
        ),
        corpus_rate,
    )


def _fit_priors(site_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus rate and the strengths of the host and path priors, as document pseudo-counts.

    Uses the method of moments for a nested ANOVA. A level with no between-site variance beyond sampling
    noise is fully pooled.
    """
    sums = site_stats.selectExpr(
        "sum(path_size) AS size",
        "sum(path_good) AS good",
        "count(*) AS nb_paths",
        "round(sum(path_size / host_size)) AS nb_hosts",
        "sum(squares) AS by_document",
        "sum(path_good * path_good / path_size) AS by_path",
        "sum(path_good * host_good / host_size) AS by_host",
        "sum(pow(path_size, 2) / host_size) AS paths_in_hosts",
        "sum(pow(path_size, 2)) / sum(path_size) AS paths_in_all",
        "sum(double(path_size) * host_size) / sum(path_size) AS hosts_in_all",
    ).first()
    if not sums.nb_paths:
        return 0.5, _FULL_POOLING, _FULL_POOLING

    def estimate_variance(sum_squares: float, divisor: float) -> float:
        return max(sum_squares, 0) / divisor if divisor > 0.5 else 0.0

    def estimate_strength(within_var: float, between_var: float) -> float:
        return (
            max(within_var / between_var, 1.0)
            if between_var > 1 / _FULL_POOLING
            else _FULL_POOLING
        )

    doc_var = estimate_variance(
        sums.by_document - sums.by_path, sums.size - sums.nb_paths
    )
    path_var = estimate_variance(
        sums.by_path - sums.by_host - doc_var * (sums.nb_paths - sums.nb_hosts),
        sums.size - sums.paths_in_hosts,
    )
    expected_noise = doc_var * (sums.nb_hosts - 1) + path_var * (
        sums.paths_in_hosts - sums.paths_in_all
    )
    host_var = estimate_variance(
        sums.by_host - sums.good**2 / sums.size - expected_noise,
        sums.size - sums.hosts_in_all,
    )
    return (
        sums.good / sums.size,
        estimate_strength(doc_var + path_var, host_var),
        estimate_strength(doc_var, path_var),
    )


def _row_keys(host: Column, path: Column) -> dict[str, Column]:
    return {
        "doc_id": doc_id(),
        "host": host.cast("string"),
        "path": path.cast("string"),
        "text_hash": F.xxhash64(text_or_empty()),
    }


def _fit_classifier(examples: DataFrame) -> Column:
    """Fit the classifier and return the log-odds of high quality as an expression over the ``shape`` features."""
    unambiguous = F.when(F.min("shape") == F.max("shape"), F.min("shape")).alias(
        "shape"
    )
    deduplicated = (
        examples.groupBy("doc_id", "label", "weight")
        .agg(unambiguous)
        .filter("shape IS NOT NULL")
    )
    table = (
        deduplicated.select("doc_id", "label", "weight", "shape.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.column_stack([table[name].to_numpy() for name in _FEATURES]).astype(
        float
    )
    intercept, *coefs = fit_logistic(
        features, table["label"].to_numpy(), table["weight"].to_numpy()
    ).tolist()
    return sum(
        (F.col("shape")[name] * coef for name, coef in zip(_FEATURES, coefs)),
        F.lit(intercept),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(rate: Column) -> Column:
    return F.log((rate + _MIN_RATE) / (1 - rate + _MIN_RATE))


def _extract_features(texts: Sequence[bytes]) -> pa.Array:
    """Compute surface features for each text. They apply to any language with whitespace-separated words."""
    words = Words(texts)
    hashes = words.hashes()
    nb_words = words.counts + 1
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    ).reshape(-1, 256)
    nb_bytes = counts.sum(axis=1) + _SMOOTHING_BYTES
    text_lines = [[line for line in text.splitlines() if line] for text in texts]
    features = {
        name: counts[:, list(chars)].sum(axis=1) / nb_bytes
        for name, chars in _BYTE_CLASSES.items()
    } | {
        "log_words": np.log(nb_words),
        "brevity": nb_words**-0.5,
        "short_words": words.total(words.ends - words.starts <= 3) / nb_words,
        "stutter": words.total(
            (hashes == np.roll(hashes, -1)) & (words.remaining() > 1)
        )
        / nb_words,
        "repeated_words": [
            len(values) - len(distinct(values)) for values in words.per_text(hashes)
        ]
        / nb_words,
        "repeated_lines": [
            sum(map(len, lines)) - sum(map(len, set(lines))) for lines in text_lines
        ]
        / nb_bytes,
    }
    return as_structs(**{name: features[name].astype(np.float32) for name in _FEATURES})
