import base64
import math
import random
import re
from collections import Counter

import pytest

from footfall.llm.fertility import evaluate_fertility
from footfall.llm.vocabularies import ByteBpeVocabulary, SentencePieceVocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def vocabularies():
    return {
        "pieces": SentencePieceVocabulary("piece_bpe_32k.model"),
        "bytes": ByteBpeVocabulary("byte_bpe_multi_50k.tiktoken"),
    }


def base_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        num_repeated_words,
        len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
    )


def test_base_counts_match_python_reference(spark, vocabularies):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        "a\n\n\na\n \n \na \na\r\n#<b>",
        "a b",
        "a a a a",
        " ".join(unique_words),
        " ".join(unique_words[1:]),
    ]
    texts += [" ".join(unique_words + ["r"] * num_repeats) for num_repeats in (50, 51)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = evaluate_fertility(make_documents_df(spark, rows), vocabularies)
    assert collect_multiset(result_df, *result_df.columns[:7]) == Counter(
        (doc_id, *base_counts(text or "")) for doc_id, text in rows
    )
    assert result_df.where("kept = base_failed OR band IS NOT NULL").isEmpty()


def test_token_metrics_match_full_text_encoding(spark, vocabularies):
    text = "Plain words, then ᚠᚢᚦ and 🦔 which no piece covers, then plain words"
    (row,) = evaluate_fertility(
        make_documents_df(spark, [(1, text)]), vocabularies
    ).collect()
    tokenizer = vocabularies["pieces"].tokenizer
    token_ids = tokenizer.encode(text)
    entropy = -sum(
        count / len(token_ids) * math.log2(count / len(token_ids))
        for count in Counter(token_ids).values()
    )
    assert row.pieces_chars_per_token == pytest.approx(
        len(text.replace(" ", "")) / len(token_ids)
    )
    assert row.pieces_fallback_share == pytest.approx(
        sum(map(tokenizer.is_byte, token_ids)) / len(token_ids)
    )
    assert row.pieces_entropy == pytest.approx(entropy / math.log2(len(token_ids)))
    assert row.pieces_fallback_share > 0 and row.bytes_fallback_share > 0


def test_outlier_bands_are_computed_per_language_or_script(either_size, vocabularies):
    clean_rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed, lang in enumerate(["en", "ru"] * 25)
    ]
    clean_rows += [
        (50, generate_text(50, 200, "ru"), None),
        (51, generate_text(51, 200, "ru"), "uk"),
    ]
    # Synthetic outliers: base64 data, mojibake and low-entropy text built from two syllables.
    rng = random.Random(0)
    outlier_rows = [
        (
            100,
            " ".join(base64.b64encode(rng.randbytes(9)).decode() for _ in range(100)),
            "en",
        ),
        (
            101,
            generate_text(1, 200, "ru")
            .encode()[:1500]
            .decode("utf-16")
            .replace("\ud020", " "),
            "ru",
        ),
        (
            102,
            " ".join("".join(rng.choices(["the", "and"], k=6)) for _ in range(100)),
            "en",
        ),
    ]
    result_df = evaluate_fertility(
        make_documents_df(either_size, clean_rows + outlier_rows), vocabularies
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.kept} == {
        100,
        101,
        102,
    }
    assert [rows_by_id[doc_id].band for doc_id in (0, 1, 50, 51)] == [
        "lang:en",
        "lang:ru",
        *["script:CYRILLIC"] * 2,
    ]
    for doc_id, metric in [
        (100, "chars_per_token"),
        (101, "fallback_share"),
        (102, "entropy"),
    ]:
        assert f"pieces_{metric}" in rows_by_id[doc_id].outside


def test_empty_input_returns_no_rows(spark, vocabularies):
    assert (
        evaluate_fertility(make_documents_df(spark, []), vocabularies).collect() == []
    )
