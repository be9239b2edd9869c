from __future__ import annotations

from collections import Counter

import pytest

from signalbox.llm import queries
from signalbox.llm.packing import (
    SEQUENCE_LENGTHS,
    pack_best_fit,
    pack_texts,
    plan_sequences,
)
from tests.llm.brute_force import words
from tests.llm.support import documents, make_numbered_words
from tests.support import sorted_rows


def test_item_is_assigned_by_best_fit_not_first_fit():
    assert pack_best_fit([7, 4, 4, 2], {10: 1}) == [
        (0, 10, 0),
        (1, 10, 0),
        (1, 10, 4),
        (1, 10, 8),
    ]


def test_new_bin_minimises_cost_per_token_and_shrinks_to_fit():
    costs = {5: 6, 8: 8, 16: 20}
    assert pack_best_fit([12, 5, 5, 4, 3], costs) == [
        (0, 16, 0),
        (1, 8, 0),
        (2, 5, 0),
        (0, 16, 12),
        (1, 8, 5),
    ]


def test_sample_packing_is_complete_efficient_and_deterministic(
    spark, sample, sample_texts
):
    plan = queries.packed_sequences(spark, sample).collect()
    doc_tokens, sequence_tokens = Counter(), Counter()
    for chunk in sorted(plan, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_tokens[chunk.sequence_id, chunk.capacity]
        sequence_tokens[chunk.sequence_id, chunk.capacity] += chunk.length
        doc_tokens[chunk.doc_id] += chunk.length
    assert doc_tokens == {doc_id: len(words(text)) for doc_id, text in sample_texts}
    assert all(
        capacity == min(n for n in SEQUENCE_LENGTHS if n >= used)
        for (_, capacity), used in sequence_tokens.items()
    )
    assert sequence_tokens.total() > 0.99 * sum(
        capacity for _, capacity in sequence_tokens
    )
    assert sorted_rows(
        plan_sequences(queries.read_corpus(spark, sample).repartition(5)).drop(
            "text_hash"
        )
    ) == sorted_rows(plan)


def test_duplicate_rows_are_distributed_across_groups(spark):
    plan = plan_sequences(
        documents(spark, [(1, "a b c")] * 1000), {9: 1}, group_pieces=100
    ).collect()
    assert sorted(chunk.copy for chunk in plan) == list(range(1000))
    assert max(Counter(chunk.sequence_id >> 32 for chunk in plan).values()) < 150


def test_edge_case_rows(spark):
    rows = [(1, None), (2, " "), (3, "a\nb"), (3, "a\nb"), (3, "c d"), (None, "e")]
    rows += [(4, make_numbered_words(0, 9).replace(" ", "\t"))]
    docs, costs = documents(spark, rows), {2: 3, 4: 4}
    chunks = plan_sequences(docs, costs).selectExpr(
        "doc_id", "copy", "start", "length", "sequence_id IS NOT NULL"
    )
    assert sorted_rows(chunks) == [
        *[(None, 0, 0, 1, True), (1, 0, 0, 0, False), (2, 0, 0, 0, False)],
        *[(3, 0, 0, 2, True), (3, 0, 0, 2, True), (3, 1, 0, 2, True)],
        *[(4, 0, 0, 4, True), (4, 0, 4, 4, True), (4, 0, 8, 1, True)],
    ]
    sequences = pack_texts(docs, costs).collect()
    assert [
        (row.capacity, row.n_tokens, len(words(" ".join(row.texts))))
        for row in sequences
    ] == [(4, 4, 4)] * 4
    split_chunks = [
        (4, make_numbered_words(0, 4)),
        (4, make_numbered_words(4, 8)),
        (4, "w8"),
    ]
    assert sorted_rows(
        chunk for row in sequences for chunk in zip(row.doc_ids, row.texts)
    ) == sorted_rows(rows[2:6] + split_chunks)


def test_preserves_all_words_of_very_long_text(spark):
    sequences = (
        pack_texts(documents(spark, [(1, make_numbered_words(0, 200_000))]))
        .orderBy("sequence_id")
        .collect()
    )
    assert " ".join(
        text for row in sequences for text in row.texts
    ) == make_numbered_words(0, 200_000)


@pytest.mark.parametrize("operator", [plan_sequences, pack_texts])
def test_empty_table(no_documents, operator):
    assert sorted_rows(operator(no_documents)) == []
