from __future__ import annotations

from random import Random

import pytest

from signalbox.llm import queries
from signalbox.llm.substrings import find_longest_repeats, remove_repeats
from signalbox.llm.words import Words
from tests.llm.brute_force import sha256, remove_repeated_spans
from tests.llm.support import documents, make_numbered_words
from tests.support import assert_same_rows, executed_plan, sorted_rows


def test_sample_matches_brute_force_with_single_file_scan(spark, sample, sample_texts):
    result = queries.repeated_passages(spark, sample)
    assert_same_rows(
        result,
        [(*row[:3], sha256(row[3])) for row in remove_repeated_spans(sample_texts, 20)],
    )
    assert executed_plan(result).count("FileScan") == 1


@pytest.mark.parametrize("window", [1, 7, 13, 20])
def test_small_vocabulary_across_many_blocks_matches_brute_force(spark, window):
    rng = Random(window)
    phrases = [
        " ".join(rng.choices(["a", "A", "é\xa0b"], k=rng.randint(1, 14)))
        for _ in range(12)
    ]
    ids = rng.sample(range(-(2**62), 2**62, 2**40), 120)
    rows = [
        (doc_id, rng.choice(" \t\n\v\f\r").join(rng.choices(phrases, k=doc_id % 11)))
        for doc_id in ids
    ]
    result = remove_repeats(documents(spark, rows), window, block_bytes=1000)
    assert_same_rows(result.drop("removed"), remove_repeated_spans(rows, window))


def test_window_length_and_edge_case_rows(spark):
    passage = make_numbered_words(0, 20)
    long_text = make_numbered_words(0, 300_000, "x")
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, f"a\n{passage}  b {passage}"),
        (3, make_numbered_words(0, 19)),
    ]
    rows += [
        (4, None),
        (5, " "),
        (6, "z " * 30),
        (7, f"{long_text} {make_numbered_words(0, 25, 'x')}"),
    ]
    result = remove_repeats(documents(spark, rows)).selectExpr(
        "* EXCEPT (removed)", "string(removed)"
    )
    assert sorted_rows(result) == [
        (None, 20, 20, "", "[{0, 20}]"),
        (1, 20, 0, passage, "[]"),
        (1, 20, 20, "", "[{0, 20}]"),
        (2, 42, 40, "a b", "[{1, 21}, {22, 42}]"),
        (3, 19, 0, make_numbered_words(0, 19), "[]"),
        (4, 0, 0, "", "[]"),
        (5, 0, 0, "", "[]"),
        (6, 30, 29, "z", "[{1, 30}]"),
        (7, 300_025, 25, long_text, "[{300000, 300025}]"),
    ]


def test_window_doubles_until_no_candidates_remain(spark):
    rows = [
        (1, make_numbered_words(0, 100)),
        (2, make_numbered_words(50, 90)),
        (3, make_numbered_words(0, 19)),
        (4, make_numbered_words(96, 104)),
        (5, None),
    ]
    lengths = find_longest_repeats(documents(spark, rows), block_bytes=200)
    assert sorted_rows(lengths) == [(1, 40), (2, 40), (3, 10), (4, 0), (5, 0)]


def test_empty_table(no_documents):
    assert (
        sorted_rows(remove_repeats(no_documents))
        == sorted_rows(find_longest_repeats(no_documents))
        == []
    )


def test_words_differing_by_one_byte_have_distinct_hashes():
    variants = {
        b"a" * prefix_len + changed_byte + b"a" * suffix_len
        for prefix_len in range(80)
        for suffix_len in (0, 9)
        for changed_byte in (b"b", b"\0")
    }
    hashes = Words([b" ".join(variants), b"", b"\n".join(variants)]).hashes().tolist()
    assert (
        len(set(hashes)) == len(variants)
        and hashes[: len(variants)] == hashes[len(variants) :]
    )
