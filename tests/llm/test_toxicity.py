"""The insults in these tests are made-up words."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalbox.llm import queries
from signalbox.llm.crf import LinearChainCRF, forward_backward
from signalbox.llm.toxicity import score_toxicity, train_on_documents, train_on_spans
from tests.llm.brute_force import area_under_curve
from tests.llm.support import documents, labels, random_prose, table
from tests.support import executed_plan, sorted_rows

INSULT = "grobnik zurf"


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 6.0])
def test_marginals_match_brute_force_enumeration(coupling):
    scores = np.random.default_rng(0).normal(-coupling / 2, 2, 11)
    has_next = np.array([1, 1, 1, 1, 1, 1, 0, 0, 1, 1, 0], bool)
    tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
    pair_indicators = tag_sequences * np.roll(tag_sequences, -1, axis=1) * has_next
    potentials = np.exp(tag_sequences @ scores + coupling * pair_indicators.sum(axis=1))
    token_marginals, pair_marginals = forward_backward(scores, has_next, coupling)
    assert token_marginals == pytest.approx(
        potentials @ tag_sequences / potentials.sum()
    )
    assert pair_marginals == pytest.approx(
        potentials @ pair_indicators / potentials.sum()
    )


def test_crf_learns_tag_that_depends_on_adjacent_tag():
    token_ids = [0, 1, 2, 0, 2, 0]
    tags = [0, 1, 1, 0, 0, 0]
    features = np.array([token_ids * 200], np.uint64)
    has_next = np.array([1, 1, 1, 1, 1, 0] * 200, bool)
    model = LinearChainCRF.fit(features, has_next, np.array(tags * 200, bool))
    assert model.coupling > 1
    assert (model.marginals(features, has_next)[:6] > 0.5).tolist() == tags


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = Random(0), []
    for i in range(200):
        prefix = random_prose(rng, rng.randint(1, 80)) + " "
        suffix = " " + random_prose(rng, 20)
        span = {"start": len(prefix), "end": len(prefix + INSULT)}
        rows.append(
            (prefix + INSULT + suffix, [span], 1)
            if i % 2
            else (prefix + suffix, None, 0)
        )
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    examples = table(
        spark,
        [*rows, (None, [], 0), (INSULT, [], None)],
        text=pa.string(),
        spans=spans_type,
        label=pa.int32(),
    )
    return train_on_spans(examples.withColumn("weight", F.lit(1.0)))


def test_span_offsets_use_code_points_and_edge_case_rows_are_scored(spark, model):
    long_text = random_prose(Random(1), 200_000)
    rows = [
        (1, None),
        (2, " ?! "),
        (None, f"İé🚆 “{INSULT.upper()}”"),
        (3, "an er"),
        (3, "an er"),
    ]
    rows += [(4, f"{long_text} {INSULT}")]
    scored = score_toxicity(documents(spark, rows), model)
    offsets = "transform(spans, span -> array(span.start, span.end))"
    assert sorted_rows(
        scored.selectExpr("doc_id", "score >= 0.5", "score = 0", offsets)
    ) == [
        (None, True, False, [[5, 5 + len(INSULT)]]),
        (1, False, True, []),
        (2, False, True, []),
        *[(3, False, False, [])] * 2,
        (4, True, False, [[len(long_text) + 1, len(long_text) + 1 + len(INSULT)]]),
    ]
    assert "Exchange" not in executed_plan(scored)


def test_held_out_scores_meet_auc_recall_and_false_positive_thresholds(
    spark, data_root
):
    location = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, location).filter("held_out")
    rows = scored.join(
        queries.read_corpus(spark, location, "labels"), "doc_id"
    ).collect()
    toxic_scores, clean_scores = (
        [row.score for row in rows if row.toxic == label] for label in (1, 0)
    )
    assert area_under_curve(toxic_scores, clean_scores) > 0.95
    assert (
        np.mean(np.array(toxic_scores) >= 0.5) > 0.9
        and np.mean(np.array(clean_scores) >= 0.5) < 0.01
    )


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, sample, tmp_path
):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped = F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    docs = queries.read_corpus(spark, sample)
    labels_df = queries.read_corpus(spark, sample, "labels")
    labels_df.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = (
        queries.toxicity_scores(spark, location) for location in (sample, str(tmp_path))
    )
    baseline_scores, modified_scores = (
        dict(result.select("doc_id", "score").collect()) for result in results
    )
    assert baseline_scores == pytest.approx(modified_scores, abs=1e-9)


def test_benign_words_in_heavily_duplicated_toxic_text_are_not_flagged(spark):
    rng = Random(2)
    benign_text = "lamp chair table window garden river stone cloud"
    texts = [
        f"{random_prose(rng, 30)} {INSULT * (n % 2)} {random_prose(rng, 30)}"
        for n in range(100)
    ]
    texts += [f"{benign_text} {INSULT}"] * 100
    labels_df = labels(
        spark, "toxic", [(n, int(INSULT in text)) for n, text in enumerate(texts)]
    )
    model = train_on_documents(documents(spark, enumerate(texts)), labels_df)
    scored = score_toxicity(
        documents(spark, [(1, benign_text), (2, f"an {INSULT}")]), model
    )
    assert sorted_rows(scored.selectExpr("doc_id", "score >= 0.5", "size(spans)")) == [
        (1, False, 0),
        (2, True, 1),
    ]


def test_empty_training_set_yields_zero_scores(spark, no_documents):
    model = train_on_documents(no_documents, labels(spark, "toxic", []))
    assert sorted_rows(score_toxicity(documents(spark, [(1, INSULT)]), model)) == [
        (1, 0.0, [])
    ]
    assert sorted_rows(score_toxicity(no_documents, model)) == []
