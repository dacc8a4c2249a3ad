"""Per-section token counts from a single encoding of each document.

Encoding sections separately gives wrong counts because tokens merge across section boundaries. Instead, each token's
character span is interval-joined to the sections, and an attribution rule assigns the tokens that cross a boundary.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    RaggedArray,
    concat_ranges,
    running_total,
    slice_text_batches,
)
from footfall.llm.corpus import select_ids_and_texts
from footfall.llm.tasks import broadcast_value
from footfall.llm.vocabularies import ByteBpeVocabulary

ATTRIBUTION_RULES = ("first", "middle", "last")

# A sentence includes its trailing whitespace, so the next sentence's first token usually crosses the boundary.
SENTENCE_END_PATTERN = r"[.!?]\s+|\n\s*"

_TOKEN_COUNTS_SCHEMA = (
    "doc_id bigint, section bigint, name string, start bigint, end bigint, "
    "n_tokens bigint, n_crossing bigint, doc_tokens bigint"
)


class _Sections(NamedTuple):
    """The section count of each text, with the flattened names and character spans of all sections."""

    counts: np.ndarray
    names: pa.Array
    starts: np.ndarray
    ends: np.ndarray


def count_tokens_per_section(
    docs: DataFrame,
    vocabulary: ByteBpeVocabulary,
    sections: Column | str = "sections",
    rule: str = "middle",
) -> DataFrame:
    """Return one row of token counts per section.

    ``sections`` is an array of ``(name, start, end)`` with zero-based, end-exclusive character offsets.

    ``n_tokens`` counts the tokens whose ``first``, ``middle`` or ``last`` character, depending on ``rule``, is in the
    section. For even-length tokens, ``middle`` uses the later of the two middle characters. If the sections cover a
    text without gaps or overlaps, their counts sum to ``doc_tokens``. ``n_crossing`` counts the tokens that are only
    partly in the section, regardless of the rule. A token that contains part of a character spans that character.

    Sections may overlap or leave gaps. Null bounds default to the start or end of the text, and other bounds are
    clipped to it. A row without sections gets one unnamed section for the whole text, and null text is treated as
    empty. Null and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    sections_type = "array<struct<name: string, start: bigint, end: bigint>>"
    sections_col = (F.col(sections) if isinstance(sections, str) else sections).cast(
        sections_type
    )
    with_default = F.when(F.size(sections_col) > 0, sections_col).otherwise(
        F.expr("array(struct(NULL, NULL, NULL))").cast(sections_type)
    )
    return _count(
        select_ids_and_texts(docs, with_default.alias("sections")),
        vocabulary,
        _extract_sections,
        rule,
    )


def count_tokens_per_field(
    df: DataFrame,
    vocabulary: ByteBpeVocabulary,
    *fields: str,
    separator: str = "\n\n",
    rule: str = "middle",
) -> DataFrame:
    """Apply ``count_tokens_per_section`` to the concatenated fields. A separator counts toward the preceding field."""
    field_cols = [F.coalesce(field, F.lit("")) for field in fields]
    starts = [F.lit(0)]
    for field_col in field_cols:
        starts.append(starts[-1] + F.length(field_col) + len(separator))
    sections = F.array(*map(F.struct, map(F.lit, fields), starts, starts[1:]))
    docs = df.select(
        "doc_id",
        F.concat_ws(separator, *field_cols).alias("text"),
        sections.alias("sections"),
    )
    return count_tokens_per_section(docs, vocabulary, rule=rule)


def count_tokens_per_sentence(
    docs: DataFrame,
    vocabulary: ByteBpeVocabulary,
    ending: str = SENTENCE_END_PATTERN,
    rule: str = "middle",
) -> DataFrame:
    """Split each text into unnamed sections after every ``ending`` match and count as in ``count_tokens_per_section``."""
    return _count(
        select_ids_and_texts(docs),
        vocabulary,
        partial(_split_sections_by_pattern, re.compile(ending)),
        rule,
    ).drop("name")


def _count(
    df: DataFrame,
    vocabulary: ByteBpeVocabulary,
    find: Callable[..., _Sections],
    rule: str,
) -> DataFrame:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {ATTRIBUTION_RULES}")
    vocabulary_broadcast = broadcast_value(
        df.sparkSession, (vocabulary, vocabulary.token_lengths())
    )
    return df.mapInArrow(
        partial(_join_intervals, vocabulary_broadcast, find, rule), _TOKEN_COUNTS_SCHEMA
    )


def _extract_sections(batch: pa.RecordBatch) -> _Sections:
    names, starts, ends = batch["sections"].flatten().flatten()
    counts = batch["sections"].value_lengths().to_numpy()
    return _Sections(
        counts, names, starts.fill_null(0).to_numpy(), ends.fill_null(2**62).to_numpy()
    )


def _split_sections_by_pattern(ending: re.Pattern, batch: pa.RecordBatch) -> _Sections:
    counts, starts, ends = [], [], []
    for text in batch["text"].to_pylist():
        boundaries = [
            boundary
            for match in ending.finditer(text)
            if 0 < (boundary := match.end()) < len(text)
        ]
        counts.append(len(boundaries) + 1)
        starts += [0, *boundaries]
        ends += [*boundaries, len(text)]
    return _Sections(
        np.array(counts),
        pa.nulls(len(starts), pa.string()),
        np.array(starts),
        np.array(ends),
    )


def _join_intervals(
    shared: Broadcast,
    find: Callable[..., _Sections],
    rule: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Join token spans to sections by binary search. Batch-wide character offsets keep the spans sorted."""
    vocabulary, token_lengths = shared.value
    for batch in slice_text_batches(batches):
        texts = RaggedArray.from_arrow(batch["text"])
        tokens = vocabulary.encode(batch["text"])
        char_offsets = running_total(texts.values & 0xC0 != 0x80)
        byte_bounds = running_total(token_lengths[tokens.values])
        first_chars = char_offsets[byte_bounds[:-1] + 1] - 1
        last_chars = char_offsets[byte_bounds[1:]] - 1
        anchors = {
            "first": first_chars,
            "middle": (first_chars + last_chars + 1) >> 1,
            "last": last_chars,
        }[rule]

        sections = find(batch)
        rows = np.repeat(np.arange(len(texts)), sections.counts)
        doc_offsets = char_offsets[texts.offsets]
        lengths = np.diff(doc_offsets)[rows]
        starts = np.clip(sections.starts, 0, lengths)
        ends = np.clip(sections.ends, starts, lengths)
        low = doc_offsets[rows] + starts
        high = doc_offsets[rows] + ends

        n_overlapping = (
            np.searchsorted(first_chars, high) - np.searchsorted(last_chars, low)
        ) * (high > low)
        n_contained = np.maximum(
            np.searchsorted(last_chars, high) - np.searchsorted(first_chars, low), 0
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "section": concat_ranges(
                    np.zeros(len(texts), np.int64), sections.counts
                ),
                "name": sections.names,
                "start": starts,
                "end": ends,
                "n_tokens": np.searchsorted(anchors, high)
                - np.searchsorted(anchors, low),
                "n_crossing": n_overlapping - n_contained,
                "doc_tokens": tokens.sizes[rows],
            }
        )
