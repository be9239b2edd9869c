from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalbox.llm import queries
from signalbox.llm.mixing import assign_cyclic_weights, mix_sources
from tests.llm.brute_force import mix_targets, sainte_lague, words
from tests.llm.support import CONFLICTING_COLUMNS, documents, make_numbered_words, table
from tests.support import executed_plan, load_rows, sorted_rows


def weights(spark, **by_source: float):
    return table(spark, by_source.items(), source=pa.string(), weight=pa.float64())


def assert_near_targets(result, docs: list[tuple]) -> None:
    rows = result.collect()
    source_sizes = Counter()
    sampled_tokens = Counter()
    for _, text, source in docs:
        source_sizes[source] += len(words(text))
    targets = mix_targets(source_sizes)
    assert sorted_rows(
        (row.doc_id, row.size, row.source) for row in rows
    ) == sorted_rows(
        (doc_id, len(words(text)), source) for doc_id, text, source in docs
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
    assert all(
        abs(sampled_tokens[source] - target) < 256 for source, target in targets.items()
    )


def test_sample_mix_approximates_targets_without_python_udfs(spark, sample):
    result = queries.source_mix(spark, sample)
    assert_near_targets(
        result,
        [
            (row["doc_id"], row["text"], row["source"])
            for row in load_rows(sample, "documents")
        ],
    )
    assert "Python" not in executed_plan(result)
    repartitioned = queries.read_corpus(spark, sample).repartition(5)
    assert sorted_rows(queries.standard_mix(repartitioned).taken()) == sorted_rows(
        result
    )


def test_shard_quotas_match_sainte_lague_allocation(spark):
    source_weights = {"a": 8, "b": 4, "c": 2, "d": 2}
    docs = documents(
        spark,
        [
            (doc_id, make_numbered_words(0, 10), "abcd"[doc_id % 4])
            for doc_id in range(256)
        ],
    )
    mix = mix_sources(
        docs,
        weights(spark, **source_weights),
        volume=0.25,
        block_tokens=16,
        blocks_per_shard=7,
    )
    expected_quotas = Counter(
        (block_id // 7, source)
        for block_id, source in enumerate(sainte_lague(source_weights, 40))
    )
    assert sorted_rows(mix.quotas()) == sorted(
        (*key, blocks) for key, blocks in expected_quotas.items()
    )
    assert sorted_rows(mix.pieces.groupBy("seat").agg(F.sum("length"))) == [
        (block_id, 16) for block_id in range(1, 41)
    ]


def test_sampling_depends_on_seed_and_repeats_or_drops_full_rows(spark):
    docs = documents(
        spark,
        [
            (doc_id, make_numbered_words(0, 9), "abc"[doc_id % 3])
            for doc_id in range(90)
        ],
    )
    mix, reseeded_mix = (
        mix_sources(docs, weights(spark, a=3, b=1), 0.7, 2, block_tokens=4, seed=seed)
        for seed in (0, 1)
    )
    copies = {row.doc_id: (row.taken + 4) // 9 for row in mix.taken().collect()}
    mixed = sorted_rows(mix.apply_to(docs))
    assert Counter(row[0] for row in mixed) == +Counter(copies) and set(
        copies.values()
    ) == {0, 1, 2}
    assert {row[2] for row in mixed} == {"a", "b"} and {row[4:] for row in mixed} == {
        CONFLICTING_COLUMNS
    }
    assert sorted_rows(reseeded_mix.apply_to(docs)) != mixed


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [
            (1, "x", source)
            for source in (None, "é", "source9", "source10", "Z", "", "Z")
        ],
    )
    expected = {"": 5, "Z": 2, "source10": 1, "source9": 5, "é": 2, None: 1}
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == expected


def test_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, "", None),
        (None, make_numbered_words(0, 900), None),
        (3, "long " * 300_000, "hot"),
    ]
    rows += [(4, make_numbered_words(0, 700), "twice")] * 2
    assert_near_targets(queries.standard_mix(documents(spark, rows)).taken(), rows)


def test_empty_table(no_documents):
    assert sorted_rows(queries.standard_mix(no_documents).taken()) == []
