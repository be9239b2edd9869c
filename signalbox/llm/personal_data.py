"""Redact personal data (PII) and the terms that could re-identify it, using only DataFrame operations.

The protected entities are the email addresses, IP addresses, card numbers and phone numbers in the corpus.
Masking an entity is not enough if a co-occurring term, such as a surname, still identifies it. Following Sanchez
and Batet, "C-sanitized" (2016), a term's *disclosure* of an entity is their pointwise mutual information divided
by the entity's information content: 0 if they are independent, and 1 if the term never occurs without the entity.

Counts cover the whole corpus, and a disclosing term is redacted from every document, whether or not it contains
the entity. Bloom filters let most documents that need no redaction skip the shuffle.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.bloom import BloomFilter
from signalbox.llm.columns import doc_id, evaluate_once, prefix_scan, text_or_empty
from signalbox.operators.relational import count_by, join_lookup
from signalbox.sources.scratch import materialize, materialize_and_measure

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"

_SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,replacement:string>>"


@dataclass(frozen=True)
class RedactionPolicy:
    """Thresholds that determine which terms are redacted.

    A term and an entity co-occur in any document that contains both, at any distance. This includes terms inside
    a match, such as the surname in an email address. They must co-occur in at least ``min_texts`` distinct texts,
    so that coincidences and duplicates do not count as evidence. A term is replaced by a placeholder for its class
    if its disclosure is at least ``generalise_from``, and removed if it is at least ``remove_from``.
    """

    min_texts: int = 2
    generalise_from: float = 0.9
    remove_from: float = 0.99


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), compute_luhn_term
    )
    has_valid_checksum = (
        F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), has_valid_checksum
    ).otherwise(False)


class _EntityDetector(NamedTuple):
    """Detector for one entity type: a cheap text prefilter, a regex pattern and a match validator."""

    may_hold: Callable[[Column], Column]
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
ENTITY_DETECTORS = {
    "email": _EntityDetector(
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _EntityDetector(
        lambda text: text.rlike(r"\.[0-9]"),
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
    ),
    "card": _EntityDetector(
        lambda text: text.rlike("[0-9]"), r"[0-9](?:[ -]?[0-9])++", _is_card_number
    ),
    "phone": _EntityDetector(
        lambda text: text.contains("+"),
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return each input row's ``doc_id``, sanitised ``text``, and the ``spans`` redacted from the original text.

    A span has a ``kind`` (a key of ``ENTITY_DETECTORS``, or 'term'), a ``start`` and an exclusive ``end`` in code
    points, and a ``replacement``. Spans are sorted by start and then by kind. Each kind is matched independently,
    leftmost first, so spans of different kinds may overlap; the first span's replacement then covers all of them.

    Empty texts stay empty. Rows with a null or duplicate ID are processed normally. Duplicate rows get the same
    result and count as a single text towards ``min_texts``.
    """
    texts = docs.select(doc_id(), text_or_empty().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    mentions = _find_entity_mentions(F.col("text"))
    # A generator evaluates the search once per row, whereas filtering on a plain column would re-evaluate it.
    with_entities = texts.withColumn(
        "entities",
        F.explode_outer(F.array(F.array_distinct(mentions.getField("entity")))),
    )
    pii_texts = with_entities.filter(F.size("entities") > 0)
    pii_texts = materialize(
        count_by(pii_texts, ["text_hash", "text", "entities"], "copies")
    )
    disclosing_terms, term_filter = _materialize_with_bloom_filter(
        _find_disclosing_terms(texts, pii_texts, policy), F.xxhash64("term")
    )

    def filter_disclosing_terms(terms: DataFrame) -> DataFrame:
        return join_lookup(
            term_filter.split(terms, F.xxhash64("term"))[0],
            disclosing_terms,
            "term",
            "inner",
        )

    sensitive_hashes = (
        filter_disclosing_terms(_distinct_terms(texts))
        .select("text_hash")
        .union(pii_texts.select("text_hash"))
    )
    _, text_filter = _materialize_with_bloom_filter(
        sensitive_hashes.distinct(), F.col("text_hash")
    )
    candidates, clean_texts = text_filter.split(texts, F.col("text_hash"))
    candidates = candidates.select(
        "doc_id", "text", mentions.getField("span").alias("matched")
    )
    candidates = materialize(
        candidates.withColumn("row", F.monotonically_increasing_id())
    )

    occurrences = candidates.select(
        "row", F.inline(_find_matches(F.col("text"), TERM_PATTERN))
    ).withColumn("term", F.lower("value"))
    replacement = F.when(F.col("disclosure") >= policy.remove_from, "").otherwise(
        _generalise_term(F.col("value"))
    )
    term_span = _span(F.col("start"), F.col("end"), "term", replacement)
    term_spans = (
        filter_disclosing_terms(occurrences)
        .groupBy("row")
        .agg(F.collect_list(term_span).alias("terms"))
    )

    spans = _drop_covered_terms(
        F.sort_array(F.concat("matched", F.coalesce("terms", F.array())))
    )
    with_spans = candidates.join(term_spans, "row", "left").withColumn("spans", spans)
    redacted = with_spans.select(
        "doc_id",
        _apply_replacements(F.col("text"), F.col("spans")).alias("text"),
        "spans",
    )
    unchanged = clean_texts.select("doc_id", "text", F.array().cast(_SPANS_TYPE))
    return redacted.union(unchanged).withColumn(
        "spans", F.transform("spans", lambda span: span.dropFields("rank"))
    )


def _materialize_with_bloom_filter(
    df: DataFrame, key_hash: Column
) -> tuple[DataFrame, BloomFilter]:
    """Materialize ``df`` as a scratch table and return it with a Bloom filter over ``key_hash``."""
    materialized, row_count = materialize_and_measure(df, F.count("*"))
    return materialized, BloomFilter.of(materialized, key_hash, row_count)


def _find_disclosing_terms(
    texts: DataFrame, pii_texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each ``term`` that the policy redacts, with its maximum ``disclosure`` of any entity."""
    information_content = F.log(texts.count() / F.col("with_entity"))

    def compute_disclosure(cooccurrence_count: Column) -> Column:
        return F.try_divide(
            information_content + F.log(cooccurrence_count / F.col("with_term")),
            information_content,
        )

    entities = materialize(_find_recurring_entities(pii_texts, policy.min_texts))
    doc_frequencies = count_by(_distinct_terms(texts), ["term"], "with_term").filter(
        F.col("with_term") >= policy.min_texts
    )
    terms = join_lookup(
        _distinct_terms(pii_texts.join(entities, "text_hash", "left_semi")),
        doc_frequencies,
        "term",
        "inner",
    )

    # Co-occurrence is bounded by the lower document frequency. Prune pairs that miss the threshold even at that bound.
    can_meet_threshold = (
        compute_disclosure(F.least("with_entity", "with_term"))
        >= policy.generalise_from
    )
    cooccurrences = join_lookup(terms, entities, "text_hash", "inner").filter(
        can_meet_threshold
    )
    pair_counts = cooccurrences.groupBy(
        "entity", "with_entity", "term", "with_term"
    ).agg(F.sum("copies").alias("with_both"), F.count("*").alias("nb_texts"))
    max_disclosure = F.max(compute_disclosure(F.col("with_both"))).alias("disclosure")
    term_scores = (
        pair_counts.filter(F.col("nb_texts") >= policy.min_texts)
        .groupBy("term")
        .agg(max_disclosure)
    )
    return term_scores.filter(F.col("disclosure") >= policy.generalise_from)


def _find_recurring_entities(pii_texts: DataFrame, min_texts: int) -> DataFrame:
    """Return the mentions and document frequency (``with_entity``) of entities in at least ``min_texts`` texts.

    Entities that occur in exactly the same texts have the same disclosure for every term, so only one is kept.
    Near-duplicates of a long address list then produce one pair per term instead of one per term and address.
    """
    mentions = pii_texts.select(
        "text_hash", "copies", F.explode("entities").alias("entity")
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.count("*").alias("nb_texts"),
        F.bit_xor("text_hash").alias("texts_hash"),
    )
    by_text_set = entity_stats.filter(F.col("nb_texts") >= min_texts).groupBy(
        "with_entity", "nb_texts", "texts_hash"
    )
    representatives = by_text_set.agg(F.min("entity").alias("entity")).select(
        "entity", "with_entity"
    )
    return join_lookup(mentions, representatives, "entity", "inner")


def _distinct_terms(texts: DataFrame) -> DataFrame:
    """Explode each row into one (``text_hash``, ``term``) pair per distinct lowercased term."""
    terms = F.transform(
        F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0), lambda term: F.lower(term)
    )
    return texts.select("text_hash", F.explode(F.array_distinct(terms)).alias("term"))


def _generalise_term(term: Column) -> Column:
    """Return the placeholder for a term's class: ``[number]``, ``[name]`` or ``[word]``."""
    return (
        F.when(term.rlike(r"\p{N}"), "[number]")
        .when(term.rlike(r"^\p{Lu}"), "[name]")
        .otherwise("[word]")
    )


def _span(start: Column, end: Column, kind: str, replacement: Column) -> Column:
    rank = F.lit([*ENTITY_DETECTORS, "term"].index(kind))
    fields = {
        "start": start,
        "rank": rank,
        "end": end,
        "kind": F.lit(kind),
        "replacement": replacement,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``value``, ``start`` and ``end`` of each regex match."""

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_match_structs(ends: Column) -> Column:
            return F.transform(
                values,
                lambda value, i: F.struct(
                    value.alias("value"),
                    (ends[i + 1] - F.length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                ),
            )

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return evaluate_once(
            prefix_scan(offset_deltas, lambda acc, delta: acc + delta),
            build_match_structs,
        )

    matches_and_gaps = F.array(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern)
    )
    return evaluate_once(matches_and_gaps, lambda pair: add_offsets(pair[0], pair[1]))


def _find_entity_mentions(text: Column) -> Column:
    """Return each valid match's ``span`` and ``entity``, a hash of its normalized value."""

    def detect_mentions(kind: str, detector: _EntityDetector) -> Column:
        def build_mention(match: Column) -> Column:
            normalized = (
                _extract_digits(match.value)
                if kind in ("card", "phone")
                else F.lower(match.value)
            )
            return F.struct(
                _span(match.start, match.end, kind, F.lit(f"[{kind}]")).alias("span"),
                F.xxhash64(F.lit(kind), normalized).alias("entity"),
            )

        valid_matches = F.filter(
            _find_matches(text, detector.pattern),
            lambda match: detector.is_valid(match.value),
        )
        return F.when(
            detector.may_hold(text), F.transform(valid_matches, build_mention)
        ).otherwise(F.array())

    mentions = F.concat(
        *(
            detect_mentions(kind, detector)
            for kind, detector in ENTITY_DETECTORS.items()
        )
    )
    return F.when(text.rlike("[0-9@]"), mentions).otherwise(F.array())


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(spans.getField("end"), lambda acc, end: F.greatest(acc, end))


def _drop_covered_terms(sorted_spans: Column) -> Column:
    def filter_spans(spans: Column) -> Column:
        return evaluate_once(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: (span.kind != "term") | (span.end > max_ends[i])
            ),
        )

    return evaluate_once(sorted_spans, filter_spans)


def _apply_replacements(text: Column, spans: Column) -> Column:
    """Apply the span replacements to a text. UTF-32 is fixed-width, so slicing needs no scan from the start."""

    def build_redacted_text(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one in case the segment starts with its own.
            segment = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def replace_span(span: Column, i: Column) -> Column:
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), span.replacement),
            )

        return F.concat_ws(
            "",
            F.transform(spans, replace_span),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    return evaluate_once(
        F.encode(text, "UTF-32"),
        lambda encoded: evaluate_once(
            _running_max_end(spans),
            lambda max_ends: build_redacted_text(encoded, max_ends),
        ),
    )
