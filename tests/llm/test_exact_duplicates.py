from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from signalbox.llm import queries
from signalbox.llm.bloom import BloomFilter, bloom_anti_join
from signalbox.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from tests.llm.brute_force import exact_duplicate_groups, sha256
from tests.llm.support import CONFLICTING_COLUMNS, documents
from tests.support import assert_same_rows, executed_plan, sorted_rows

LONG_TEXT = "long " * 400_000
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (3, "a"),
    (None, "a"),
    (4, "a "),
    (None, "b"),
]
EDGE_CASE_DOCS += [(5, LONG_TEXT), (6, LONG_TEXT), (7, LONG_TEXT + "!")]


def test_sample_matches_brute_force_without_python_udfs(spark, sample, sample_texts):
    result = queries.exact_duplicate_groups(spark, sample)
    assert_same_rows(result, exact_duplicate_groups(sample_texts))
    assert "Python" not in executed_plan(result)


def test_saturated_bloom_filter_does_not_change_result(spark, sample, sample_texts):
    assert_same_rows(
        exact_duplicates(queries.read_corpus(spark, sample), 1),
        exact_duplicate_groups(sample_texts),
    )


def test_edge_case_rows(spark):
    assert sorted_rows(exact_duplicates(documents(spark, EDGE_CASE_DOCS))) == [
        (None, None, 1, True, sha256("b")),
        (None, 3, 3, False, sha256("a")),
        (1, 2, 2, False, sha256("")),
        (2, 2, 2, True, sha256("")),
        *[(3, 3, 3, True, sha256("a"))] * 2,
        (4, 4, 1, True, sha256("a ")),
        (5, 6, 2, False, sha256(LONG_TEXT)),
        (6, 6, 2, True, sha256(LONG_TEXT)),
        (7, 7, 1, True, sha256(LONG_TEXT + "!")),
    ]


def test_keeps_one_full_row_per_text(spark):
    expected = [
        (None, "b"),
        (2, ""),
        (3, "a"),
        (4, "a "),
        (6, LONG_TEXT),
        (7, LONG_TEXT + "!"),
    ]
    assert sorted_rows(drop_exact_duplicates(documents(spark, EDGE_CASE_DOCS))) == [
        (*row, None, None, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_doc_id_tie_break_is_independent_of_input_order(spark):
    rows = [(1, "a", source) for source in "xyz"]
    forward_result, reversed_result = (
        sorted_rows(drop_exact_duplicates(documents(spark, ordered_rows)))
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result and len(forward_result) == 1


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_empty_table(no_documents, operator):
    assert sorted_rows(operator(no_documents)) == []


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 10000, -1, if(id < 12000, id div 2, id)) AS key"
    )
    candidates, unique = BloomFilter.of_repeats(df, F.xxhash64("key")).split(
        df, F.xxhash64("key")
    )
    assert unique.filter("key < 12000").isEmpty()
    assert 12_000 <= candidates.count() == 30_000 - unique.count() < 12_300


def test_bloom_anti_join_drops_matching_keys_including_null(spark):
    docs = documents(spark, [(None, "a"), (1, "b"), (1, "c"), (2, "d")])
    result = bloom_anti_join(
        docs, [F.col("doc_id")], docs.filter("text < 'c'").select("doc_id")
    )
    assert sorted_rows(result) == [(2, "d", None, None, *CONFLICTING_COLUMNS)]
