"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, including extra columns with any name. Empty input produces empty output, and
long texts are read in full.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from signalbox.llm.exact_duplicates import drop_exact_duplicates
from signalbox.llm.near_duplicates import drop_near_duplicates
from signalbox.llm.packing import pack_texts
from signalbox.llm.quality import drop_low_quality
from signalbox.llm.queries import document_site, read_corpus, standard_mix
from signalbox.session import build_session
from signalbox.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with null or empty text.

    The classifier is trained on the ``labels`` table. Rows with a null id, source or language are scored like any
    other, and duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, read_corpus(spark, sf_dir, "labels"), *document_site()
    )


def keep_one_of_each_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents that share 80% of their five-word shingles are clustered transitively. Rows with no words or no id
    are kept, and rows with the same id are either all kept or all dropped.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix, returning each zero, one or two times.

    Null is treated as a separate source. Every duplicate row counts towards its source's total; empty texts don't.
    """
    return standard_mix(docs).apply_to(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with the ids and texts of its documents.

    Every row with at least one word is packed, including duplicates and rows with no id. Texts are cut at 8,192 words.
    """
    return pack_texts(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_of_each_text),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
