"""Predefined corpus queries: each applies one operator to a whole table in a directory of Parquet tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm import (
    mixing,
    packing,
    personal_data,
    quality,
    substrings,
    toxicity,
    warc,
)
from signalbox.llm.exact_duplicates import exact_duplicates
from signalbox.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from signalbox.sources.files import escape_glob_path
from signalbox.sources.scratch import create_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
HELD_OUT_FOLDS = 5


def read_corpus(
    spark: SparkSession, location: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table."""
    return spark.read.parquet(escape_glob_path(f"{location}/{name}.parquet"))


def document_site() -> tuple[Column, Column]:
    """Return the source and language columns as proxies for host and path, since documents have no URL."""
    return F.col("source"), F.col("lang")


def standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix 1.5 times the corpus size, with cyclic source weights of 5, 2, 1 and at most two epochs per source."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        volume=1.5,
        max_epochs=2,
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality score, based on its text and site, and whether it is kept."""
    docs = read_corpus(spark, location)
    labels = read_corpus(spark, location, "labels")
    return quality.score_quality(docs, labels, *document_site()).drop("text_hash")


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's PII entity counts by kind, a digest of the entity spans, and all redacted spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_entities(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return personal_data.sanitise(read_corpus(spark, location)).select(
        "doc_id",
        *map(count_entities, personal_data.ENTITY_DETECTORS),
        F.sha2(
            serialize_spans(F.filter("spans", lambda span: span.kind != "term")), 256
        ).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose word bigrams have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_corpus(spark, location), SimilarityConfig(shingle_words=2)
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    return standard_mix(read_corpus(spark, location)).taken()


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate 20-word windows; return each document's total and removed word counts and remaining text digest."""
    trimmed = substrings.remove_repeats(read_corpus(spark, location), window=20)
    return trimmed.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep in each group."""
    return exact_duplicates(read_corpus(spark, location))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. One document in five is held out from training."""
    docs = read_corpus(spark, location)
    labels = read_corpus(spark, location, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    scored = toxicity.score_toxicity(
        docs, toxicity.train_on_documents(docs, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def archived_pages(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``output`` (a scratch directory by default) and list the records read back."""
    output_dir = output or create_scratch_dir(spark, "archives")
    chunks = warc.build_page_chunks(
        read_corpus(spark, location, "pages"), datetime.now(UTC)
    )
    warc.write_warc(chunks, output_dir, in_order=True)
    records = warc.index_records(warc.read_warc(spark, output_dir, with_data=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of 512 to 8,192 words."""
    return packing.plan_sequences(read_corpus(spark, location)).drop("text_hash")
