"""All names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import product
from random import Random

from signalbox.llm import queries
from signalbox.llm.personal_data import ENTITY_DETECTORS, RedactionPolicy, sanitise
from tests.llm.brute_force import entity_spans, sha256
from tests.llm.support import documents
from tests.support import assert_same_rows, executed_plan, sorted_rows

CARD = "4111 1111-1111 1111"
ENTITIES_ONLY = RedactionPolicy(generalise_from=2)


def spans_by_id(result) -> dict[int, list[tuple]]:
    return {
        row.doc_id: [(span.kind, span.start, span.end) for span in row.spans]
        for row in result.collect()
    }


def test_sample_matches_reference_regexes_without_python_udfs(
    spark, sample, sample_texts
):
    expected = []
    for doc_id, text in sample_texts:
        spans = entity_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *(counts[kind] for kind in ENTITY_DETECTORS),
                sha256(serialised_spans),
            )
        )
    result = queries.personal_data_spans(spark, sample)
    assert_same_rows(result.drop("spans"), expected)
    assert "Python" not in executed_plan(result)


def test_random_fragments_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [*"..@@-_+ (é🚆\na", "1", "25", "256", "0000000000007", "1.2.", "b.c"]
    fragments += [CARD, "+1 (555) 010", "0000000"]
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    expected = dict(enumerate(map(entity_spans, texts)))
    assert {span[0] for spans in expected.values() for span in spans} == set(
        ENTITY_DETECTORS
    )
    assert (
        spans_by_id(sanitise(documents(spark, enumerate(texts)), ENTITIES_ONLY))
        == expected
    )


def test_terms_are_removed_or_generalised_by_disclosure_risk(spark):
    expected_by_text = {
        "ask Quillon Brax at qb@example.org": "ask  [name] at [email]",
        "🚆 QB@example.org is brax, QUILLON": "🚆 [email] is [word], ",
        "Brax alone is at home": "[name] alone is at home",
        "Seldom at 10.0.0.1": "Seldom at [ip]",
    }
    texts = [*expected_by_text, "Seldom at 10.0.0.1", *(["ask who is at home"] * 400)]
    result = (
        sanitise(documents(spark, enumerate(texts)))
        .filter("doc_id < 5")
        .select("doc_id", "text")
    )
    assert sorted_rows(result) == [
        (doc_id, expected_by_text[text]) for doc_id, text in enumerate(texts[:5])
    ]


def test_terms_are_redacted_in_rows_without_entities_regardless_of_doc_id(spark):
    rows = [
        (1, "Brax is at qb@example.org"),
        (2, "ask Brax at qb@example.org"),
        *[(3, "ask who is at home")] * 400,
    ]
    rows += [
        (None, "🚆 Brax, brax"),
        (None, "🚆 Brax, brax"),
        (None, "Braxton is at home"),
    ]
    result = sanitise(
        documents(spark, rows), RedactionPolicy(generalise_from=0.8)
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    null_id_rows = [
        (row.text, [(span.start, span.end) for span in row.spans])
        for row in result
        if row.doc_id is None
    ]
    assert sorted(null_id_rows) == [
        ("Braxton is at home", []),
        *[("🚆 [name], [word]", [(2, 6), (8, 12)])] * 2,
    ]


def test_cooccurrence_is_counted_regardless_of_distance_or_intervening_matches(spark):
    body = "ask who is at home " * 20
    expected_by_text = {
        f"Quillon {body}qb@example.org": f" {body}[email]",
        f"Quillon, {body}qb@example.org": f", {body}[email]",
        "Brax at 12 is " + CARD: " at 12 is [card]",
        "Brax is 34 at " + CARD: " is 34 at [card]",
        "Vesper at 10.0.0.2 is 10.0.0.1": " at [ip] is [ip]",
        "Vesper at 10.0.0.3 is 10.0.0.1": " at [ip] is [ip]",
        "Orrin at o@example.org": " at [email]",
        "Orrin is o@example.org": " is [email]",
        **{
            f"Orrin {body * n}o@example.org": f" {body * n}[email]" for n in range(1, 9)
        },
    }
    result = sanitise(
        documents(spark, enumerate([*expected_by_text, *[body] * 400]))
    ).select("doc_id", "text")
    assert dict(sorted_rows(result)) == dict(
        enumerate([*expected_by_text.values(), *[body] * 400])
    )


def test_multi_entity_and_duplicate_documents_match_brute_force(spark):
    rng = Random(2)
    policy = RedactionPolicy(min_texts=3, generalise_from=0.7, remove_from=0.9)
    texts = []
    for _ in range(300):
        people = rng.sample(range(40), rng.randint(1, 3))
        words = [
            f"n{person + int(rng.expovariate(2))}x{rng.randrange(3)}"
            for person in people
        ]
        words += [
            f"n{person}x0@example.org 10.0.0.{person}"
            for person in people
            if rng.random() < 0.7
        ]
        texts += [" and ".join(rng.sample(words, len(words)))] * rng.choice([1, 1, 4])
    doc_freq = Counter()
    cooccurrences = defaultdict(list)
    for text in texts:
        entities = {text[start:end] for _, start, end in entity_spans(text)}
        terms = set(re.findall(r"\w+", text))
        doc_freq.update(entities | terms)
        for pair in product(entities, terms):
            cooccurrences[pair].append(text)
    disclosure = defaultdict(float)
    for (entity, term), pair_texts in cooccurrences.items():
        if len(set(pair_texts)) >= policy.min_texts:
            pmi = math.log(
                len(pair_texts) * len(texts) / doc_freq[entity] / doc_freq[term]
            )
            disclosure[term] = max(
                disclosure[term], pmi / math.log(len(texts) / doc_freq[entity])
            )
    expected = [
        (
            doc_id,
            *match.span(),
            "" if disclosure[match[0]] >= policy.remove_from else "[number]",
        )
        for doc_id, text in enumerate(texts)
        for match in re.finditer(r"\S+", text)
        if disclosure[match[0]] >= policy.generalise_from
    ]
    assert {row[3] for row in expected} == {"", "[number]"}
    spans = sanitise(documents(spark, enumerate(texts)), policy).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_same_rows(spans.filter("kind = 'term'").drop("kind"), expected)


def test_redacted_terms_match_brute_force(spark):
    rng = Random(1)
    policy = RedactionPolicy(generalise_from=0.8)
    texts = []
    for _ in range(400):
        person = rng.randrange(26)
        words = [
            chr(97 + (person + int(rng.expovariate(1))) % 26) * rng.randint(2, 4)
            for _ in range(5)
        ]
        texts.append(
            " ".join(
                [*words[:3], *[f"10.0.0.{person}"] * (rng.random() < 0.8), *words[3:]]
            )
        )
    doc_freq = Counter(word for text in texts for word in set(text.split()))
    cooccurrences = defaultdict(list)
    for words in (text.split() for text in texts if "." in text):
        for term in {*words[:3], *words[4:]}:
            cooccurrences[words[3], term].append(tuple(words))
    sensitive_terms = {
        term
        for (entity, term), pair_texts in cooccurrences.items()
        if len(set(pair_texts)) >= 2
        and math.log(len(pair_texts) * 400 / doc_freq[entity] / doc_freq[term])
        >= 0.8 * math.log(400 / doc_freq[entity])
    }
    assert 5 < len(sensitive_terms) < 70
    actual_spans = spans_by_id(sanitise(documents(spark, enumerate(texts)), policy))
    for doc_id, text in enumerate(texts):
        term_spans = [
            ("term", *match.span())
            for match in re.finditer("[a-z]+", text)
            if match[0] in sensitive_terms
        ]
        assert actual_spans[doc_id] == sorted(
            term_spans + entity_spans(text), key=lambda span: span[1]
        )


def test_redacts_every_name_in_long_list(spark):
    contact_list = "".join(f"name{n} a{n}@b.c, " for n in range(10_000))
    result = sanitise(
        documents(spark, enumerate([f"{contact_list}old", f"{contact_list}new", "ask"]))
    ).select("doc_id", "text")
    assert sorted_rows(result) == [
        (0, " [email], " * 10_000 + "old"),
        (1, " [email], " * 10_000 + "new"),
        (2, "ask"),
    ]


def test_edge_case_rows(spark):
    long_runs = "a" * 500_000 + " " + "7" * 500_000
    expected_by_row = {
        (1, None): "",
        (2, ""): "",
        (None, "a@b.c"): "[email]",
        (3, "\ufeffx +1 10.20.30.255\ufeff y"): "\ufeffx [phone]\ufeff y",
        (4, "1.2.3.4@b.c!"): "[email]!",
        (
            5,
            f"{long_runs} x {CARD} b@{'c.' * 50_000}",
        ): f"{long_runs} x [card] [email].",
        (6, "é 1.1.1.1, " * 20_000): "é [ip], " * 20_000,
    }
    result = sanitise(documents(spark, [*expected_by_row, (None, "a@b.c")])).select(
        "doc_id", "text"
    )
    assert_same_rows(
        result,
        [(None, "[email]"), *((row[0], text) for row, text in expected_by_row.items())],
    )


def test_empty_table(no_documents):
    assert sorted_rows(sanitise(no_documents)) == []
