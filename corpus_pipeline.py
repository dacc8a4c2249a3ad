"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which also contains
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, regardless of
their names. Text is never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS TARGET
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.contamination import drop_contaminated
from footfall.llm.corpus import read_table
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.packing import pack_by_retrieval
from footfall.llm.pseudonyms import pseudonymize
from footfall.llm.quality import fit_quality_model
from footfall.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY, get_pseudonym_key
from footfall.llm.vocabularies import WordVocabulary
from footfall.scratch import materialized
from footfall.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents.

    Null text is scored as empty text, and duplicate rows get the same result. Without labels, all rows are kept.
    """
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (80% five-word shingle overlap).

    Identical rows are deduplicated, null ids sort last, and texts that are null or have no words are never clustered.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80% of the five-word shingles of a benchmark item.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows, null texts and text lengths."""
    return pseudonymize(docs, get_pseudonym_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokenized chunks into 2048-token sequences. Null or empty text becomes a single end token."""
    return pack_by_retrieval(docs, WordVocabulary(PACKING_VOCABULARY), END_OF_DOCUMENT)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output in the shared directory."""

    @materialized
    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        # Recursing lets each stage's input be deleted as soon as its output is written.
        *upstream_stages, (_, last_stage) = stages
        return last_stage(
            spark,
            apply_stages(docs, upstream_stages) if upstream_stages else docs,
            sf_dir,
        )

    return apply_stages(read_table(spark, sf_dir, "documents"), STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, pseudonymize and pack a corpus."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.target
    )
