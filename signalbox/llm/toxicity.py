"""Tag toxic spans with a linear-chain conditional random field (CRF), and score documents from its marginals.

The CRF is trained on token labels. When only document labels are available, token labels are derived by weak
supervision: Spark counts the toxic and clean examples containing each word and stem, and those far more frequent
in toxic examples (*cues*) are labelled toxic there. A document's score is a logistic function of its token
marginals and its length, so a single borderline word doesn't flag a long text.

Training uses a bounded sample. Scoring reads only the text, row by row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.llm.columns import doc_id, text_or_empty
from signalbox.llm.crf import LinearChainCRF
from signalbox.llm.learning import fit_logistic, sample_per_class, sigmoid
from signalbox.llm.words import (
    Words,
    as_lists,
    as_structs,
    distinct,
    map_texts,
    mix64,
    window_hashes,
)
from signalbox.sources.scratch import materialize

EXAMPLES_PER_CLASS = 5_000
TRAINING_BYTES = 8 << 20

# Lookup table: 1 for each byte value that is part of a token. Non-ASCII separators are replaced with spaces first.
_TOKEN_BYTES = bytes(value > 127 or chr(value).isalnum() for value in range(256))
_STEM_BYTES = 6
_SIGNATURE_WORDS = 5
_SIGNATURE_SIZE = 3

# The toxic-to-clean frequency ratio a cue must exceed, and its minimum G-test statistic (p is about 1e-5).
_CUE_RATIO = 8
_MIN_CUE_EVIDENCE = 19
_MAX_CUES = 20_000
_CUE_PASSES = 3

_SUMMARY_FEATURES = ("log_expected", "any_toxic", "log_length")
_SPANS_TYPE = "array<struct<start:bigint,end:bigint,probability:double>>"


class _Tokens:
    """The lower-cased alphanumeric tokens of a batch of texts, with their CRF features."""

    def __init__(self, texts: Sequence[bytes]):
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.large_string()
        )
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(decoded, r"[^\x00-\x7f\pL\pM\pN]", " ")
        )
        self.words = Words(normalized.cast(pa.large_binary()).to_pylist(), _TOKEN_BYTES)
        self.goes_on = self.words.remaining() > 1
        word_hashes = self.words.hashes()
        stem_hashes = mix64(self.words.hashes(_STEM_BYTES) + 1)
        prev_word_hashes = mix64(np.roll(word_hashes * self.goes_on, 1) + 2)
        self.features = np.stack([word_hashes, stem_hashes, prev_word_hashes])
        self.cues = self.features[:2]

    def code_points(self, token_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given tokens within their texts, in code points."""
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self.words.data, np.uint8) >> 6 == 2
        )
        text_offsets = self.words.text_starts[
            np.searchsorted(self.words.bounds, token_idx, "right") - 1
        ]
        byte_offsets = np.stack(
            [text_offsets, self.words.starts[token_idx], self.words.ends[token_idx]]
        )
        text_offsets, starts, ends = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return starts - text_offsets, ends - text_offsets

    def spans(self, probs: np.ndarray) -> pa.Array:
        """Return each text's spans of consecutive tokens with probability above 0.5, with the maximum per span."""
        is_toxic = probs > 0.5
        continues = is_toxic & np.roll(is_toxic, -1) & self.goes_on
        first_idx = np.flatnonzero(is_toxic & ~np.roll(continues, 1))
        last_idx = np.flatnonzero(is_toxic & ~continues)
        spans = as_structs(
            start=self.code_points(first_idx)[0],
            end=self.code_points(last_idx)[1],
            probability=np.maximum.reduceat(probs, first_idx, dtype=float),
        )
        return as_lists(spans, np.searchsorted(first_idx, self.words.bounds))

    def within(self, spans: Sequence[Sequence[dict]]) -> np.ndarray:
        """Return a mask of the tokens that overlap one of their text's spans."""
        in_span = np.zeros(len(self.goes_on), bool)
        columns = (in_span, *self.code_points(np.arange(len(in_span))))
        for text_spans, mask, starts, ends in zip(
            spans, *map(self.words.per_text, columns)
        ):
            for span in text_spans:
                mask[
                    np.searchsorted(ends, span["start"], "right") : np.searchsorted(
                        starts, span["end"]
                    )
                ] = True
        return in_span

    def summary(self, probs: np.ndarray) -> np.ndarray:
        """Compute per-text features: log expected toxic token count, probability of any toxic token, and log length."""
        expected = self.words.total(probs)
        return np.column_stack(
            [
                np.log1p(expected),
                -np.expm1(-expected),
                np.log1p(self.words.counts / 500),
            ]
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A CRF token tagger and the logistic regression that turns its marginals into a document score."""

    tagger: LinearChainCRF
    calibration: np.ndarray

    def judge(self, texts: Sequence[bytes]) -> pa.Array:
        tokens = _Tokens(texts)
        probs = self.tagger.marginals(tokens.features, tokens.goes_on)
        scores = sigmoid(
            self.calibration[0]
            + (tokens.summary(probs) * self.calibration[1:]).sum(axis=1)
        )
        return as_structs(
            score=scores * (tokens.words.counts > 0), spans=tokens.spans(probs)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the toxic ``spans`` for each input row.

    A span has a ``start`` and an exclusive ``end`` in code points, and a ``probability``. A text without
    letters or digits scores 0. Identical texts get identical results regardless of id, including null ids.
    """
    prediction = map_texts(
        text_or_empty(), model.judge, f"score double, spans {_SPANS_TYPE}"
    )
    return docs.select(doc_id(), prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def train_on_spans(
    examples: DataFrame,
    max_examples: int = 2 * EXAMPLES_PER_CLASS,
    training_bytes: int = TRAINING_BYTES,
) -> ToxicityModel:
    """Train a model on rows with a ``text``, its toxic ``spans``, a ``label`` (1 if toxic) and a ``weight``.

    The CRF is trained on at most ``training_bytes`` of whole texts, half per label. The document score is then
    calibrated on at most ``max_examples`` texts of any length. Without toxic examples, the model flags nothing.
    """
    rows = examples.filter("label IN (0, 1) AND weight > 0").select(
        text_or_empty().cast("binary").alias("text"),
        F.coalesce("spans", F.array()).alias("spans"),
        "label",
        "weight",
    )
    annotated = rows.filter("label = 0 OR size(spans) > 0")
    crf_examples = (
        _sample_within_budget(annotated, training_bytes // 2).toArrow().sort_by("text")
    )
    tokens = _Tokens(crf_examples["text"].to_pylist())
    tagger = LinearChainCRF.fit(
        tokens.features,
        tokens.goes_on,
        tokens.within(crf_examples["spans"].to_pylist()),
    )

    def summarise(texts: Sequence[bytes]) -> pa.Array:
        batch = _Tokens(texts)
        return as_structs(
            **dict(
                zip(
                    _SUMMARY_FEATURES,
                    batch.summary(tagger.marginals(batch.features, batch.goes_on)).T,
                )
            )
        )

    summary = map_texts(
        F.col("text"),
        summarise,
        ", ".join(f"{name} double" for name in _SUMMARY_FEATURES),
    )
    summaries = materialize(
        rows.select(
            F.xxhash64("text").alias("key"), "label", "weight", summary.alias("summary")
        )
    )
    sample = (
        summaries.orderBy("key", "label")
        .limit(max_examples)
        .select("label", "weight", "summary.*")
        .toArrow()
    )
    labels, weights, *features = (column.to_numpy() for column in sample.columns)
    calibration = fit_logistic(np.column_stack(features), labels, weights)
    return ToxicityModel(
        tagger, calibration if labels.any() else np.append(-np.inf, calibration[1:])
    )


def train_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    training_bytes: int = TRAINING_BYTES,
) -> ToxicityModel:
    """Train a model on at most ``examples_per_class`` documents for each value of ``labels.toxic``."""
    sample = sample_per_class(
        docs.select(doc_id(), text_or_empty().alias("text")),
        labels,
        "toxic",
        examples_per_class,
    )
    profile = map_texts(
        F.col("text"),
        _extract_cues_and_signatures,
        "cues array<bigint>, signature array<bigint>",
    )
    sample = materialize(sample.withColumn("profile", profile))
    examples = materialize(_deduplicate_examples(sample))
    cues = _find_cues(examples)

    def tag_cue_spans(texts: Sequence[bytes]) -> pa.Array:
        tokens = _Tokens(texts)
        return tokens.spans(np.isin(tokens.cues, cues).any(axis=0))

    spans = F.when(
        F.col("label") == 1, map_texts(F.col("text"), tag_cue_spans, _SPANS_TYPE)
    )
    annotated = materialize(
        examples.select("text", "label", "weight", spans.alias("spans"))
    )
    return train_on_spans(annotated, 2 * examples_per_class, training_bytes)


def _extract_cues_and_signatures(texts: Sequence[bytes]) -> pa.Array:
    """Extract each text's distinct candidate cues and a bottom-k MinHash signature for near-duplicate detection."""
    tokens = _Tokens(texts)
    cues = [distinct(hashes.ravel()) for hashes in tokens.words.per_text(tokens.cues.T)]
    shingles = tokens.words.per_text(
        window_hashes(tokens.features[0], _SIGNATURE_WORDS)
    )
    signatures = [
        distinct(hashes[: 1 - _SIGNATURE_WORDS])[:_SIGNATURE_SIZE]
        for hashes in shingles
    ]
    lists = [
        pa.array([row.view(np.int64) for row in column], pa.list_(pa.int64()))
        for column in (cues, signatures)
    ]
    return as_structs(cues=lists[0], signature=lists[1])


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop examples whose signature was mostly seen before, so a duplicated text's words don't all become cues."""
    shingles = sample.select(
        "doc_id", "label", F.explode("profile.signature").alias("phrase")
    )
    first_occurrences = shingles.groupBy("label", "phrase").agg(
        F.min("doc_id").alias("doc_id")
    )
    new_shingle_counts = first_occurrences.groupBy("doc_id").agg(
        F.count("*").alias("nb_new")
    )
    with_counts = sample.join(F.broadcast(new_shingle_counts), "doc_id", "left").fillna(
        0, "nb_new"
    )
    return with_counts.filter(2 * F.col("nb_new") >= F.size("profile.signature"))


def _find_cues(examples: DataFrame) -> np.ndarray:
    """Return the hashes of the words and stems that distinguish toxic examples from clean ones.

    Later passes exclude toxic examples that already contain a cue, so that cues in rare languages are also found.
    """
    cues: list[int] = []
    for _ in range(_CUE_PASSES):
        if not (new_cues := _select_discriminative_cues(examples)):
            break
        cues += new_cues
        has_cue = F.arrays_overlap(
            "profile.cues", F.from_json(F.lit(str(new_cues)), "array<bigint>")
        )
        examples = examples.filter((F.col("label") == 0) | ~has_cue)
    return np.array(cues, np.int64).view(np.uint64)


def _select_discriminative_cues(examples: DataFrame) -> list[int]:
    nb_clean, nb_toxic = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    counts = examples.select("label", F.explode("profile.cues").alias("cue")).groupBy(
        "cue"
    )
    counts = counts.agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood(*freqs: Column) -> Column:
        return sum(
            F.when(freq > 0, freq * F.log(F.try_divide(freq, sum(freqs)))).otherwise(0)
            for freq in freqs
        )

    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        nb_toxic - toxic, nb_clean - clean
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(F.lit(nb_toxic), F.lit(nb_clean))
    )
    significant = counts.filter(
        (toxic * nb_clean > _CUE_RATIO * clean * nb_toxic)
        & (g_statistic >= _MIN_CUE_EVIDENCE)
    )
    return (
        significant.orderBy(g_statistic.desc(), "cue")
        .limit(_MAX_CUES)
        .toArrow()["cue"]
        .to_pylist()
    )


def _sample_within_budget(examples: DataFrame, bytes_per_label: int) -> DataFrame:
    """Sample whole texts within a per-label byte budget, favouring short texts because they yield more examples."""
    keyed = examples.withColumn("key", F.xxhash64("text"))
    sizes = keyed.groupBy("label", "key").agg(
        F.sum(F.length("text") + 64).alias("bytes")
    )
    sizes = sizes.withColumn("turn", (F.col("key") / 2.0**64 + 0.5) * F.sqrt("bytes"))
    candidates = (
        sizes.filter(F.col("bytes") <= bytes_per_label)
        .orderBy("turn")
        .limit(bytes_per_label // 32)
    )
    cum_bytes = F.sum("bytes").over(Window.partitionBy("label").orderBy("turn", "key"))
    sampled = (
        candidates.withColumn("spent", cum_bytes)
        .filter(F.col("spent") <= bytes_per_label)
        .select("label", "key")
    )
    return keyed.join(F.broadcast(sampled), ["label", "key"])
