"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random bipolar vector. A trigram is the elementwise product of its letters' vectors, each rotated by
its position, so that order matters and distinct trigrams are nearly orthogonal. A text vector is the weighted sum of
its trigrams, and a language prototype is the same sum over its training texts. The prediction is the language with
the highest cosine similarity.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    to_code_points,
    mix64,
    map_code_points,
    slice_text_batches,
)
from footfall.llm.tasks import apply_text_udf
from footfall.scratch import materialize

UNDETERMINED = "und"

# ISO 639-3 defines fewer languages than this, so a column with more distinct labels cannot hold language codes.
MAX_LANGUAGES = 10_000

_LETTERS_PER_GRAM, _BITS_PER_LETTER = 3, 21
_SPACE = ord(" ")
_TRIGRAM_BATCH_SIZE = 1024
_COUNT_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class LanguageProfiles:
    """Alphabetically sorted ``languages``, each with a unit-length prototype vector."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` (cosine similarity, clipped at 0) for each row.

        Predictions use the full text and nothing else. Null texts and texts without letters get ``und`` with score 0,
        as do all texts if no language was learned. Ties are broken alphabetically. Null and duplicate ids pass
        through, other columns are ignored, and empty input returns no rows.
        """
        prediction = apply_text_udf(
            docs.sparkSession, self._nearest, "lang_pred string, score double"
        )
        return docs.select("doc_id", prediction.alias("best")).select(
            "doc_id", "best.*"
        )

    def _nearest(self, texts: pa.Array) -> pa.Array:
        trigrams, counts = _extract_trigrams(texts).counted()
        # Log-scale the counts so that repeated trigrams do not dominate. Integer weights keep the sums exact.
        vectors = _sum_trigram_vectors(
            trigrams, np.frexp(counts)[1], self.prototypes.shape[1]
        )
        cosines = np.column_stack(
            [
                np.where(trigrams.sizes > 0, -2.0, 0.0),
                _l2_normalize(vectors) @ self.prototypes.T,
            ]
        )
        labels = pa.array([UNDETERMINED, *self.languages]).take(cosines.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, cosines.max(axis=1).clip(0, 1).round(9)], ["lang_pred", "score"]
        )


def fit_language_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Fit a prototype for each ``lang`` from all its texts. Rows with no language or no letters are ignored.

    Trigrams are weighted by the square root of their count, so a heavily duplicated text does not dominate a profile.
    ``dimensions`` must be a multiple of 64. Unrelated vectors have cosine similarity of about ``1 / sqrt(dimensions)``.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def sum_vectors_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("lang")
            runs = pc.run_end_encode(batch["lang"])
            trigrams = RaggedArray(
                batch["gram"].to_numpy(), np.append(0, runs.run_ends)
            )
            for lang, vector in zip(
                runs.values,
                _sum_trigram_vectors(trigrams, batch["weight"].to_numpy(), dimensions),
            ):
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, dimensions),
                        "at": range(dimensions),
                        "part": vector,
                    }
                )

    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sums = materialize(
        labelled.selectExpr("string(lang)", "make_valid_utf8(text) AS text")
        .mapInArrow(_count_trigrams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.ceil(F.sqrt(F.sum("count"))).alias("weight"))
        .mapInArrow(sum_vectors_by_language, "lang string, at bigint, part double")
        .groupBy("lang", "at")
        .agg(F.sum("part").alias("sum"))
    )
    if sums.count() > MAX_LANGUAGES * dimensions:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    table = sums.toArrow().sort_by([("lang", "ascending"), ("at", "ascending")])
    languages = table["lang"].to_pylist()[::dimensions]
    return LanguageProfiles(
        languages, _l2_normalize(table["sum"].to_numpy().reshape(-1, dimensions))
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(
        (batch.sort_by("lang") for batch in batches), _COUNT_BATCH_BYTES
    ):
        runs = pc.run_end_encode(batch["lang"])
        per_text = _extract_trigrams(batch["text"])
        trigrams, counts = RaggedArray(
            per_text.values, per_text.offsets[np.append(0, runs.run_ends)]
        ).counted()
        yield pa.record_batch(
            {
                "lang": runs.values.take(trigrams.row_numbers()),
                "gram": trigrams.values,
                "count": counts,
            }
        )


def _extract_trigrams(texts: pa.Array) -> RaggedArray:
    """Extract each text's lowercase character trigrams, normalizing word boundaries to a single space."""
    characters = to_code_points(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    )
    has_letter = characters.reduce(
        np.maximum, map_code_points(characters.values, str.isalpha, bool)
    )
    letters = map_code_points(characters.values, _normalize_character, np.uint32)
    mask = np.append(True, (letters[1:] != _SPACE) | (letters[:-1] != _SPACE))
    mask[characters.offsets[:-1]] = True
    letters = RaggedArray(letters, characters.offsets).where(
        mask & np.repeat(has_letter, characters.sizes)
    )

    trigrams = letters.values.astype(np.int64)
    is_complete = np.ones(len(letters.values), bool)
    for position in range(1, _LETTERS_PER_GRAM):
        trigrams <<= _BITS_PER_LETTER
        trigrams[:-position] |= letters.values[position:]
        is_complete[letters.offsets[1:][has_letter] - position] = False
    return RaggedArray(trigrams, letters.offsets).where(is_complete)


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit vectors. A set bit represents -1, so XOR acts as multiplication."""
    word_indices = np.arange(dimensions // 64, dtype=np.uint64)
    packed = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(_LETTERS_PER_GRAM):
        letters, inverse = np.unique(
            trigrams >> (position * _BITS_PER_LETTER) & (2**_BITS_PER_LETTER - 1),
            return_inverse=True,
        )
        random_bits = mix64(
            ((letters.astype(np.uint64)[:, None] << np.uint64(32)) + word_indices)
            * HASH_MULTIPLIER
        )
        packed ^= np.roll(random_bits.view(np.uint8), position, axis=1)[inverse]
    return np.unpackbits(packed, axis=1)


def _sum_trigram_vectors(
    trigrams: RaggedArray, weights: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of trigram vectors per row. Trigrams must be distinct within a row."""
    distinct = np.unique(trigrams.values)
    rows = trigrams.row_numbers()
    columns = np.searchsorted(distinct, trigrams.values)
    negative_sums = np.zeros((len(trigrams), dimensions))
    for start in range(0, len(distinct), _TRIGRAM_BATCH_SIZE):
        block = distinct[start : start + _TRIGRAM_BATCH_SIZE]
        in_block = columns // _TRIGRAM_BATCH_SIZE == start // _TRIGRAM_BATCH_SIZE
        block_weights = np.zeros((len(trigrams), len(block)), np.float32)
        block_weights[rows[in_block], columns[in_block] - start] = weights[in_block]
        negative_sums += block_weights @ _encode_trigrams(block, dimensions).astype(
            np.float32
        )
    return trigrams.sums(weights)[:, None] - 2 * negative_sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
