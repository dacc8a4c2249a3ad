"""Quality filters based on tokenizer fertility.

A public vocabulary is a cheap model of typical text. Garbled or encoded text splits into short tokens and single
bytes, while padding merges into a few long tokens or repeats the same few. Typical values vary by language, so each
document is compared with the median for its language, falling back to the median for its script.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    WHITE_SPACE,
    RaggedArray,
    WordSpans,
    to_code_points,
    hash_ngrams,
    map_code_points,
    slice_text_batches,
)
from footfall.llm.corpus import select_ids_and_texts
from footfall.llm.tasks import map_and_materialize, broadcast_value
from footfall.llm.vocabularies import (
    ENCODE_BATCH_BYTES,
    ByteBpeVocabulary,
    SentencePieceVocabulary,
    CachingWordEncoder,
)
from footfall.operators.joins import LookupTable, join_lookups
from footfall.scratch import materialize

FERTILITY_METRICS = ("chars_per_token", "fallback_share", "entropy")

_SYMBOLS = b"#*$%&|<>"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BASE_FAILED_SQL = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed"

# Entropy is normalized by the maximum possible for the token count. For prose it plateaus at about this many tokens.
_SATURATED_TOKENS = 256


@dataclass(frozen=True)
class FertilityThresholds:
    """Allowed deviation of a document from the medians of its language or script.

    Characters per token may differ by ``length_factor`` in either direction, the byte-fallback share may exceed the
    median by ``extra_fallback``, and entropy must be at least ``entropy_share`` of the median. A language or script
    needs at least ``min_documents`` that pass the base rules to get its own baseline.
    """

    length_factor: float = 1.25
    extra_fallback: float = 0.1
    entropy_share: float = 0.85
    min_documents: int = 20

    def broken(self, metric: str, value: Column, median: Column) -> Column:
        if metric == "chars_per_token":
            return ~value.between(
                median / self.length_factor, median * self.length_factor
            )
        if metric == "fallback_share":
            return value > median + self.extra_fallback
        return value < median * self.entropy_share


def evaluate_fertility(
    docs: DataFrame,
    vocabularies: Mapping[str, SentencePieceVocabulary | ByteBpeVocabulary],
    thresholds: FertilityThresholds = FertilityThresholds(),
) -> DataFrame:
    """Compute metrics for each row (``doc_id``, ``text``, ``lang``) with each vocabulary and set the ``kept`` flag.

    Words are split on ASCII whitespace. The base counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated
    trigram). ``base_failed`` is true if there are fewer than 50 words or more than half are in repeated trigrams.

    Each vocabulary adds ``NAME_chars_per_token``, ``NAME_fallback_share`` and ``NAME_entropy``, computed over all
    words. ``band`` names the row's baseline group and ``outside`` lists the out-of-range metrics. A row is kept if
    that list is empty and the base rules pass. Range bounds are inclusive.

    Null text has no words and all its metrics are 0. A null or rare language falls back to the script. If the script
    has no baseline either, only the base rules apply. Null and duplicate ids pass through, other columns are ignored,
    and empty input returns no rows.
    """
    metrics = {
        f"{name}_{metric}": metric
        for name in vocabularies
        for metric in FERTILITY_METRICS
    }
    columns = [
        "doc_id long",
        "lang string",
        *(f"{count} long" for count in _COUNT_COLUMNS),
        "script string",
    ]
    columns += [f"`{name}` double" for name in metrics]
    encoders = {
        name: (CachingWordEncoder(vocabulary), vocabulary.fallbacks())
        for name, vocabulary in vocabularies.items()
    }
    compute_metrics = partial(
        _compute_fertility_metrics, broadcast_value(docs.sparkSession, encoders)
    )
    texts = select_ids_and_texts(docs, F.col("lang").cast("string"))
    metrics_df = map_and_materialize(
        texts, compute_metrics, ", ".join(columns)
    ).selectExpr("*", _BASE_FAILED_SQL)

    baselines = [
        LookupTable(
            _compute_group_medians(metrics_df, group_col, metrics, thresholds),
            [group_col],
        )
        for group_col in ("lang", "script")
    ]
    joined_df = join_lookups(metrics_df, *baselines, spread_by=["doc_id"]).withColumn(
        "norm", F.coalesce("lang_norm", "script_norm")
    )
    checks = (
        F.when(thresholds.broken(metric, F.col(name), F.col("norm")[name]), name)
        for name, metric in metrics.items()
    )
    violations = F.array_compact(F.array(*checks))
    is_valid = ~F.col("base_failed") & (F.size(violations) == 0)
    detail_cols = ["script", "norm.band", violations.alias("outside"), *metrics]
    return joined_df.select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", is_valid.alias("kept"), *detail_cols
    )


def _compute_group_medians(
    metrics_df: DataFrame,
    group_col: str,
    metrics: Mapping[str, str],
    thresholds: FertilityThresholds,
) -> DataFrame:
    """Compute exact per-group medians. Rounding values to three decimals bounds the histogram size for any group."""
    medians = (F.median(F.round(name, 3)).alias(name) for name in metrics)
    baseline = F.struct(
        F.concat(F.lit(f"{group_col}:"), group_col).alias("band"), *medians
    )
    valid_df = metrics_df.where(f"NOT base_failed AND {group_col} IS NOT NULL")
    baselines_df = valid_df.groupBy(group_col).agg(
        baseline.alias(f"{group_col}_norm"), F.count("*").alias("documents")
    )
    return materialize(
        baselines_df.where(F.col("documents") >= thresholds.min_documents).drop(
            "documents"
        )
    )


def _compute_fertility_metrics(
    encoders: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, ENCODE_BATCH_BYTES):
        result = pa.concat_batches(
            [_compute_base_counts(chunk) for chunk in slice_text_batches([batch])]
        )
        for name, (encoder, is_fallback) in encoders.value.items():
            token_ids = encoder.encode(batch["text"])
            n_tokens = np.maximum(token_ids.sizes, 1)
            distinct, counts = token_ids.counted()
            entropy = (
                np.log2(n_tokens) - distinct.sums(counts * np.log2(counts)) / n_tokens
            )
            values = (
                result["word_chars"].to_numpy() / n_tokens,
                distinct.sums(counts * is_fallback[distinct.values]) / n_tokens,
                np.maximum(entropy, 0)
                / np.log2(np.clip(n_tokens, 2, _SATURATED_TOKENS)),
            )
            for metric, column in zip(FERTILITY_METRICS, values):
                result = result.append_column(f"{name}_{metric}", pa.array(column))
        yield result


def _compute_base_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = WordSpans(batch["text"])
    hashes = words.hashes()
    word_char_lead_bytes = bytes(
        byte for byte in range(256) if byte & 0xC0 != 0x80 and byte not in WHITE_SPACE
    )
    counts = (
        hashes.sizes,
        words.text.sums(words.text.is_among(word_char_lead_bytes)),
        words.text.sums(words.text.is_among(_SYMBOLS)),
        [
            _count_duplicate_lines(text)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ],
        _count_repeated_words(hashes),
    )
    columns = {
        "doc_id": batch["doc_id"],
        "lang": batch["lang"],
        **dict(zip(_COUNT_COLUMNS, counts)),
    }
    return pa.record_batch(
        {**columns, "script": _detect_dominant_scripts(batch["text"])}
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    trigrams = hash_ngrams(words, 3)
    rows = trigrams.row_numbers()
    trigram_ids = (
        pa.array(trigrams.values + rows.view(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    first_words = repeated + (words.offsets - trigrams.offsets)[rows[repeated]]
    covered = np.zeros(len(words.values), bool)
    covered[first_words[:, None] + np.arange(3)] = True
    return words.sums(covered)


def _detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return each text's most frequent script, breaking ties alphabetically.

    A letter's script is taken from the first word of its Unicode name.
    """
    script_ids: dict[str, int] = {}

    def get_script_id(character: str) -> int:
        if not character.isalpha():
            return 0
        return script_ids.setdefault(
            unicodedata.name(character, "OTHER").split()[0], len(script_ids) + 1
        )

    characters = to_code_points(texts)
    scripts = map_code_points(characters.values, get_script_id, np.uint16)
    names = sorted(script_ids)
    letter_counts = np.column_stack(
        [
            np.zeros(len(texts)),
            *(characters.sums(scripts == script_ids[name]) for name in names),
        ]
    )
    return pa.array([None, *names], pa.string()).take(letter_counts.argmax(axis=1))
