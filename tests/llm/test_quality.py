"""The low-quality texts in these tests are generated by corrupting synthetic prose."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalbox.llm import queries
from signalbox.llm.learning import fit_logistic, sample_per_class, sigmoid
from signalbox.llm.quality import (
    drop_low_quality,
    score_quality,
    parse_host_and_path,
    with_site_rates,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    labels,
    random_prose,
    table,
)
from tests.support import sorted_rows


def site_rates(spark, rows: list[tuple]) -> dict[tuple, float]:
    """Return the posterior quality rate for a new document at each (host, path)."""
    probes = [(*site, 0.0, 0) for site in {row[:2] for row in rows}]
    scored = table(
        spark,
        rows + probes,
        host=pa.string(),
        path=pa.string(),
        text_score=pa.float64(),
        own=pa.int32(),
    )
    return {
        (row.host, row.path): row.path_rate
        for row in with_site_rates(scored)[0].filter("own = 0").collect()
    }


def test_held_out_documents_are_classified_correctly(spark, sample):
    docs = queries.read_corpus(spark, sample)
    labels_df = queries.read_corpus(spark, sample, "labels")
    scored = score_quality(
        docs, labels_df.filter("doc_id % 2 = 0"), *queries.document_site()
    )
    held_out = scored.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1


def test_posterior_rates_have_lower_mse_than_site_and_corpus_means(spark):
    rng, rows, true_rates, site_means = np.random.default_rng(0), [], {}, {}
    for host, host_rate in enumerate(rng.beta(6, 2, 150)):
        for path in "abc":
            site = str(host), path
            true_rates[site] = rng.beta(20 * host_rate, 20 * (1 - host_rate))
            outcomes = (rng.random(rng.choice([1, 3, 30])) < true_rates[site]).astype(
                float
            )
            rows += [(*site, outcome, 1) for outcome in outcomes]
            site_means[site] = outcomes.mean()

    def mse(rates: dict[tuple, float]) -> float:
        return np.mean([(rates[site] - rate) ** 2 for site, rate in true_rates.items()])

    pooled = dict.fromkeys(true_rates, np.mean([row[2] for row in rows]))
    assert mse(site_rates(spark, rows)) < 0.6 * min(mse(site_means), mse(pooled))


def test_sparse_site_rates_shrink_towards_host_and_corpus_means(spark):
    rows = [
        (f"fine{host}", "a", float(n > 0), 1) for host in range(20) for n in range(10)
    ]
    rows += [("spam", "a", float(n < 4), 1) for n in range(40)] + [
        ("spam", "new", 0.0, 1),
        ("new", "new", 0.0, 1),
    ]
    rates = site_rates(spark, rows)
    assert (
        rates["spam", "new"] < 0.15
        and 0.3 < rates["new", "new"] < 0.76 < rates["fine0", "a"] < 0.9
    )


def test_borderline_text_is_kept_on_good_host_and_dropped_on_bad_host(spark):
    rng = Random(0)
    borderline_text = "THE SAME | doubtful | text 12"
    rows = [(n, random_prose(rng, 80), "good") for n in range(60)] + [
        (n, "BUY NOW!! " * n, "bad") for n in range(60, 120)
    ]
    rows += [(n, borderline_text, "good" if n % 2 else "bad") for n in range(120, 130)]
    labels_df = labels(
        spark, "quality", [(n, int(source == "good")) for n, _, source in rows]
    )
    scored = score_quality(
        documents(spark, rows), labels_df, *queries.document_site()
    ).collect()
    assert all(row.kept == (row.host == "good") for row in scored)
    assert all(0.3 < row.text_score < 0.7 for row in scored if row.doc_id >= 120)


def test_edge_case_rows(spark):
    rng = Random(1)
    high_quality = [(n, random_prose(rng, 20 + 30 * n), None, None) for n in range(30)]
    low_quality = [(n, "BUY!! | " * 5 * n, None, None) for n in range(30, 60)]
    label_rows = [(n, int(n < 30)) for n in range(60)] + [
        (None, 1),
        (0, 0),
        (0, None),
        (31, 7),
        (999, 0),
    ]
    high_quality += [
        high_quality[0],
        (None, random_prose(rng, 50), None, None),
        (30, random_prose(rng, 60), None, None),
    ]
    high_quality += [(70, random_prose(rng, 200_000), "s", "l")]
    docs = documents(spark, [*high_quality, *low_quality, (71, None), (72, " ")])
    filtered = drop_low_quality(
        docs, labels(spark, "quality", label_rows), *queries.document_site()
    )
    assert sorted_rows(filtered) == sorted_rows(
        (*row, *CONFLICTING_COLUMNS) for row in high_quality
    )


def test_keeps_all_non_blank_texts_without_labels(spark, no_documents):
    empty_labels = labels(spark, "quality", [])
    site_cols = queries.document_site()
    scored = score_quality(
        documents(spark, [(1, "a"), (2, "!! b", "s"), (3, "")]),
        empty_labels,
        *site_cols,
    )
    assert sorted_rows(scored.select("doc_id", "score", "kept")) == [
        (1, 0.5, True),
        (2, 0.5, True),
        (3, 0.0, False),
    ]
    assert sorted_rows(score_quality(no_documents, empty_labels, *site_cols)) == []


def test_parses_host_and_path_from_urls(spark):
    expected = {"https://WWW.Example.com/en/a/1?x#y": ("example.com", "en")}
    expected |= {
        "http://m.example.com/a": ("m.example.com", ""),
        "not a url": (None, None),
        None: (None, None),
    }
    urls = table(spark, [(url,) for url in expected], url=pa.string())
    assert {
        url: tuple(site)
        for url, *site in urls.select(
            "url", *parse_host_and_path(F.col("url"))
        ).collect()
    } == expected


def test_stratified_sample_is_capped_per_class_and_reweighted(spark):
    labels_df = spark.range(5000).selectExpr("id AS doc_id", "int(id < 20) AS quality")
    sample = sample_per_class(labels_df.select("doc_id"), labels_df, "quality", 60)
    assert sorted_rows(sample.groupBy("label").agg(F.count("*"), F.sum("weight"))) == [
        (0, 60, 4980.0),
        (1, 20, 20.0),
    ]


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal([5, 0], [1, 0.1], (50_000, 2))
    outcomes = (rng.random(50_000) < sigmoid(-4 + features @ [1, -10])).astype(int)
    assert fit_logistic(features, outcomes, np.ones(50_000)) == pytest.approx(
        [-4, 1, -10], rel=0.05
    )
