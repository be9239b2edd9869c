from __future__ import annotations

from random import Random

import numpy as np
import pytest

from signalbox.llm import queries, set_sketch
from signalbox.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.brute_force import near_duplicate_groups
from tests.llm.support import CONFLICTING_COLUMNS, documents, make_numbered_words
from tests.support import assert_same_rows, sorted_rows


def random_set(seed: int, size: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


@pytest.mark.parametrize("size", [2, 40, 50_000])
def test_merged_sketches_equal_sketch_of_union(size):
    members = random_set(0, size)
    left, right, empty = set_sketch.compute_sketches(
        [members[: size // 2 + 1], members[size // 2 :], members[:0]], 128
    )
    (union_sketch,) = set_sketch.compute_sketches([members], 128)
    assert (
        set_sketch.merge(set_sketch.merge(left, right), empty) == union_sketch
    ).all()


@pytest.mark.parametrize(("first", "last"), [(0, 160), (20, 180), (60, 140)])
def test_jaccard_mle_is_unbiased_and_as_precise_as_register_match_rate(first, last):
    true_jaccard = (last - first) / 200
    mle_estimates = []
    match_rates = []
    for members in (random_set(seed, 200) for seed in range(300)):
        left, right = set_sketch.compute_sketches(
            [members[:last], members[first:]], 256
        )
        mle_estimates.extend(
            set_sketch.estimate_jaccard(
                left, last, right[None], np.array([200 - first])
            )
        )
        match_rates.append((left == right).mean())
    assert np.mean(mle_estimates) == pytest.approx(true_jaccard, abs=0.006)
    assert (
        np.std(mle_estimates)
        < 1.05 * np.std(match_rates)
        < 1.2 * np.sqrt(true_jaccard * (1 - true_jaccard) / 256)
    )


def test_pairs_at_threshold_share_lsh_band_and_meet_minimum_estimate():
    config = SimilarityConfig()
    for members in (random_set(seed, 50) for seed in range(500)):
        sketches = config.sketches([members[:45], members[5:]])
        assert np.equal(*set_sketch.band_keys(sketches, config.nb_bands)).any()
        assert (
            set_sketch.estimate_jaccard(sketches[0], 45, sketches[1:], np.array([45]))
            >= config.least_estimate()
        )


def test_sample_matches_brute_force(spark, sample, sample_texts):
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample),
        near_duplicate_groups(sample_texts, 2),
    )


def test_large_group_near_threshold_preserves_edges_across_tiles(spark):
    rng, rows = Random(1), []
    for doc_id in rng.sample(range(-500, 500), 400):
        words = make_numbered_words(0, 50).split()
        for position in rng.sample(range(0, 50, 3), rng.choice([3, 3, 4, 5])):
            words[position] = "changed"
        rows.append((doc_id, " ".join(words)))
    expected = near_duplicate_groups(rows, 3)
    assert 20 < len({component for _, _, component, _ in expected}) < 300
    assert_same_rows(
        find_near_duplicates(
            documents(spark, rows), SimilarityConfig(shingle_words=3), 15_000
        ),
        expected,
    )


def test_long_chain_with_shuffled_ids_forms_one_component(spark):
    ids = Random(2).sample(range(1000), 120)
    rows = [
        (doc_id, make_numbered_words(8 * step, 8 * step + 100))
        for step, doc_id in enumerate(ids)
    ]
    expected = [(doc_id, 96, min(ids), doc_id == min(ids)) for doc_id in ids]
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected)


def test_threshold_transitivity_case_folding_and_edge_case_rows(spark):
    long_text = make_numbered_words(0, 200_000, "x")
    expected = {
        (3, make_numbered_words(0, 12)): (8, 3),
        (4, make_numbered_words(0, 14)): (10, 3),
        (5, make_numbered_words(2, 14).upper().replace(" ", "\t\r\n")): (8, 3),
        (6, make_numbered_words(0, 10)): (6, 6),
        (7, "É b"): (1, 7),
        (8, "é b"): (1, 8),
        (9, " é  B "): (1, 8),
        (10, None): (0, 10),
        (11, ""): (0, 11),
        (12, " "): (0, 12),
        (None, make_numbered_words(0, 12)): (8, None),
        (13, long_text): (199_996, 13),
        (14, long_text + " more"): (199_997, 13),
    }
    rows = [*expected, (4, make_numbered_words(0, 14))]
    expected_rows = [
        (row[0], *expected[row], row[0] == expected[row][1]) for row in rows
    ]
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected_rows)


def test_keeps_one_full_row_per_group(spark):
    rows = [
        (2, make_numbered_words(0, 40)),
        (1, make_numbered_words(1, 40)),
        (3, None),
        (None, make_numbered_words(0, 40)),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert_same_rows(
        deduplicated, [(*row, None, None, *CONFLICTING_COLUMNS) for row in rows[1:]]
    )


def test_empty_table(no_documents):
    assert sorted_rows(find_near_duplicates(no_documents)) == []
