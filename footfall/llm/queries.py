"""Queries that apply each operator to a full corpus table, given a Spark session and the corpus folder."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.attribution import count_tokens_per_sentence
from footfall.llm.contamination import flag_contamination
from footfall.llm.corpus import in_fold, read_table
from footfall.llm.fertility import evaluate_fertility
from footfall.llm.language import fit_language_profiles
from footfall.llm.near_duplicates import ChosenPathConfig, find_near_duplicate_groups
from footfall.llm.packing import pack_by_retrieval
from footfall.llm.pseudonyms import pseudonymize_text
from footfall.llm.quality import fit_quality_model
from footfall.llm.repeats import remove_repeated_substrings
from footfall.llm.vocabularies import (
    ByteBpeVocabulary,
    SentencePieceVocabulary,
    WordVocabulary,
)
from footfall.llm.warc import (
    PAGE_ID_HEADER,
    read_archives,
    resolve_revisits,
    write_archives,
)
from footfall.scratch import materialize, scratch_folder

logger = logging.getLogger(__name__)

KEY_VARIABLE = "FOOTFALL_PSEUDONYM_KEY"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def get_pseudonym_key() -> str:
    """Read the pseudonymization key from the environment. If unset, warn and return a non-secret key for trial runs."""
    if key := os.environ.get(KEY_VARIABLE):
        return key
    logger.warning("%s is not set, so anyone can undo these pseudonyms", KEY_VARIABLE)
    return "public key for trial runs"


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC and read them back, returning each page's payload size, digest and revisit target."""
    archive_dir = scratch_folder(spark)
    write_archives(read_table(spark, folder, "pages"), archive_dir)
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].cast("long")
    records = read_archives(spark, archive_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        page_id.alias("page_id"),
        page_id.alias("stored_with"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    resolved = resolve_revisits(
        materialize(records), ["stored_with", "payload_bytes", "payload_digest"]
    )
    refers_to_expr = "CASE record_type WHEN 'revisit' THEN stored_with END AS refers_to"
    return resolved.selectExpr(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to_expr
    )


def tokeniser_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's base counts and fertility under two public tokenizers, flagging per-language outliers."""
    vocabularies = {
        "pieces": SentencePieceVocabulary("piece_bpe_32k.model"),
        "bytes": ByteBpeVocabulary("byte_bpe_multi_50k.tiktoken"),
    }
    return evaluate_fertility(read_table(spark, folder, "documents"), vocabularies)


def feistel_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document's text and report the types of the replaced values."""
    docs = read_table(spark, folder, "documents")
    pseudonymized = docs.select(
        "doc_id", F.inline(F.array(pseudonymize_text("text", get_pseudonym_key())))
    )
    return pseudonymized.withColumn("n_replaced", F.size("kinds").cast("long"))


def chosen_path_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents into connected components, at 0.85 Jaccard similarity of three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"),
        ChosenPathConfig(threshold=0.85, shingle_words=3),
    )


def hyperdimensional_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, folds=4)
    predictions = fit_language_profiles(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the matching item ids and the highest containment score."""
    flagged = flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    max_containment_expr = "coalesce(get(matches, 0).containment, 0D) AS containment"
    return flagged.selectExpr(
        "doc_id", "contaminated", "matches.item_id AS item_ids", max_containment_expr
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining bytes."""
    return remove_repeated_substrings(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def retrieval_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each chunk's position and a checksum of its token ids."""
    docs = read_table(spark, folder, "documents")
    chunks = pack_by_retrieval(
        docs, WordVocabulary(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def token_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per sentence in each document. A token that spans a boundary is assigned by its midpoint."""
    return count_tokens_per_sentence(
        read_table(spark, folder, "documents"),
        ByteBpeVocabulary("byte_bpe_50k.tiktoken"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score and class, holding out a fifth of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, folds=5)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    return model.classify(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


QUERIES = (
    warc_round_trip,
    tokeniser_fertility,
    feistel_pseudonyms,
    chosen_path_duplicates,
    hyperdimensional_languages,
    benchmark_contamination,
    repeated_spans,
    retrieval_packing,
    token_attribution,
    quality_scores,
)
