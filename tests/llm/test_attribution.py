import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm.attribution import (
    ATTRIBUTION_RULES,
    count_tokens_per_field,
    count_tokens_per_section,
    count_tokens_per_sentence,
)
from footfall.llm.vocabularies import TOKENIZER_DIR_VARIABLE, ByteBpeVocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpeVocabulary("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def spans_of():
    """Return a function that gets reference token offsets from a Hugging Face tokenizer with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_VARIABLE], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_section_token_counts_match_brute_force(spark, vocabulary, spans_of, rule):
    rows = [
        (1, generate_text(1, 30)),
        (2, generate_text(2, 30, "ru")),
        (3, "internationalization 東京😀 it's"),
        (4, None),
        (5, "a"),
    ]
    bounds = [
        (None, 3),
        (3, 4),
        (4, 4),
        (4, 22),
        (10, 23),
        (23, None),
        (50, 9999),
        (-4, 2),
        (9, 7),
    ]
    sections = F.array(
        *(
            F.struct(F.lit("part"), *(F.lit(bound).cast("int") for bound in pair))
            for pair in bounds
        )
    )
    result_df = count_tokens_per_section(
        make_documents_df(spark, rows), vocabulary, sections, rule
    )

    expected = Counter()
    for doc_id, text in rows:
        tokens = [range(*span) for span in spans_of(text)]
        for section_index, (start, end) in enumerate(bounds):
            section = range(start or 0, 9999 if end is None else end)
            n_tokens = sum(
                token[{"first": 0, "middle": len(token) // 2, "last": -1}[rule]]
                in section
                for token in tokens
            )
            n_crossing = sum(
                len({offset in section for offset in token}) == 2 for token in tokens
            )
            expected[doc_id, section_index, n_tokens, n_crossing, len(tokens)] += 1
    assert (
        collect_multiset(
            result_df, "doc_id", "section", "n_tokens", "n_crossing", "doc_tokens"
        )
        == expected
    )


def test_sentence_lengths_and_token_counts_sum_to_document_totals(
    spark, vocabulary, spans_of
):
    token_counts, char_counts = Counter(), Counter()
    for row in count_tokens_per_sentence(
        make_documents_df(spark, EDGE_CASE_ROWS), vocabulary
    ).collect():
        token_counts[row.doc_id] += row.n_tokens
        char_counts[row.doc_id] += row.end - row.start
    assert token_counts.keys() == {doc_id for doc_id, _ in EDGE_CASE_ROWS}
    for doc_id, text in EDGE_CASE_ROWS:
        token_counts[doc_id] -= len(spans_of(text))
        char_counts[doc_id] -= len(text or "")
    assert not any(token_counts.values()) and not any(char_counts.values())


def test_token_spanning_two_fields_is_counted_once(spark, vocabulary):
    docs_df = make_documents_df(spark, [(1, "inter", "national"), (2, None, "word")])
    result_df = count_tokens_per_field(
        docs_df, vocabulary, "text", "lang", separator=""
    )
    expected = [
        (1, "text", 0, 1),
        (1, "lang", 1, 1),
        (2, "text", 0, 0),
        (2, "lang", 1, 0),
    ]
    assert collect_multiset(
        result_df, "doc_id", "name", "n_tokens", "n_crossing"
    ) == Counter(expected)


def test_handles_null_sections_long_whitespace_and_empty_input(spark, vocabulary):
    (row,) = count_tokens_per_section(
        make_documents_df(spark, [(1, " " * 1_200_000 + "x")]), vocabulary, F.lit(None)
    ).collect()
    assert (row.name, row.start, row.end, row.n_tokens) == (
        None,
        0,
        1_200_001,
        1_200_000,
    )
    assert (
        count_tokens_per_sentence(make_documents_df(spark, []), vocabulary).collect()
        == []
    )
