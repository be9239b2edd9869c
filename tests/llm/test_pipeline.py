"""Tests for each stage of the corpus pipeline. The low-quality texts are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import corpus_pipeline
from signalbox.llm.queries import read_corpus
from signalbox.sources.scratch import materialize
from tests.llm.brute_force import exact_duplicate_groups, near_duplicate_groups, words
from tests.llm.support import documents, labels, random_prose
from tests.support import load_rows, sorted_rows


def collect_stage_outputs(spark, docs, location: str) -> list[list]:
    """Collect each stage's output rows, asserting that all stages but the last preserve the input schema."""
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, location))
        results.append(docs.collect())
    return results


def texts(rows) -> list[tuple]:
    return sorted_rows((row.doc_id, row.text) for row in rows)


def test_each_stage_processes_previous_stage_output(spark, sample):
    filtered, exact_deduped, near_deduped, mixed, packed = collect_stage_outputs(
        spark, read_corpus(spark, sample), sample
    )
    retained_ids = {row.doc_id for row in filtered}
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in retained_ids)
        for row in load_rows(sample, "labels")
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
    )
    assert {row.doc_id for row in exact_deduped} == {
        row[0] for row in exact_duplicate_groups(texts(filtered)) if row[3]
    }
    assert {row.doc_id for row in near_deduped} == {
        row[0] for row in near_duplicate_groups(texts(exact_deduped), 5) if row[3]
    }
    assert len(filtered) > len(exact_deduped) > len(near_deduped) and set(mixed) < set(
        near_deduped
    )

    tokens_before, tokens_after = (
        sum(len(words(row.text)) for row in rows) for rows in (near_deduped, mixed)
    )
    assert (
        abs(tokens_after / tokens_before - 1.5) < 0.02
        and max(Counter(mixed).values()) == 2
    )
    assert sorted_rows(
        chunk for row in packed for chunk in zip(row.doc_ids, row.texts)
    ) == texts(mixed)


def test_edge_case_rows(spark, tmp_path):
    rng = Random(0)
    rows = [(n, random_prose(rng, 50 + 40 * n), "s") for n in range(20)]
    rows += [(n, "BUY!! | " * 9 * n, "s") for n in range(20, 40)]
    labels(spark, "quality", [(n, int(n < 20)) for n in range(40)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows += [
        rows[0],
        (40, rows[1][1]),
        (41, rows[19][1] + " more"),
        (42, None),
        (43, ""),
    ]
    rows += [(None, random_prose(rng, 300)), (44, random_prose(rng, 100_000))]
    *filter_outputs, mixed, packed = collect_stage_outputs(
        spark, documents(spark, rows), str(tmp_path)
    )
    assert [
        Counter(row.doc_id for row in stage_rows) for stage_rows in filter_outputs
    ] == [
        Counter([*range(20), 0, 40, 41, None, 44]),
        Counter([0, *range(2, 20), 40, 41, None, 44]),
        Counter([0, *range(2, 20), 40, None, 44]),
    ]
    assert (
        sum(row.n_tokens for row in packed)
        == sum(len(words(row.text)) for row in mixed)
        > 100_000
    )


def test_empty_tables(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, "quality", []).write.parquet(f"{tmp_path}/labels.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert (sequences.columns, sequences.count()) == (
        ["sequence_id", "capacity", "n_tokens", "doc_ids", "texts"],
        0,
    )
