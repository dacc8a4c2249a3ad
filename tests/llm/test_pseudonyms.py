"""Tests for PII pseudonymization. All names, numbers and keys are synthetic."""

import random
import re
import unicodedata
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from footfall.llm.feistel import permute
from footfall.llm.pseudonyms import pseudonymize, pseudonymize_text
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
)
from tests.support import evaluate, get_executed_plan

KEY = "a key for tests"
VALID_PII = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": [
        "DE89370400440532013000",
        "GB82 WEST 1234 5698 7654 32",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
    ],
    "ssn": ["123-45-6789", "667-01-0001"],
    "phone": [
        *("+1 (212) 555-0187", "212-555-0187", "+12125550187"),
        *("+49 30 5550187", "+49 (30) 555-0187", "+33.1.99.00.12.34"),
    ],
    "ip": ["192.0.2.17", "10.200.30.4"],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "29/02/1984"],
    "email": ["Jo.Doe+42@example.com", "zoé@mail.example.org"],
}
INVALID_PII = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-12-3456",
    "123-00-4567",
    "300.1.1.1",
    "1.2.3.4.5",
]
INVALID_PII += [
    "01.2.3.4",
    "1983-02-29",
    "1850-01-01",
    "13/13/2000",
    "a@b",
    "id4111111111111111",
    "version 2.0, page 17",
]
INVALID_PII += ["31/04/2000", "+48.8583701", "+25.000.000.000"]


def pseudonymize_values(spark, values, key=KEY, inverse=False):
    return evaluate(spark, "string", values, pseudonymize_text("value", key, inverse))


def shape(text):
    return [unicodedata.category(char) if char.isalnum() else char for char in text]


def test_replaces_only_valid_pii_and_preserves_format(spark):
    cases = [
        (pii_type, value)
        for pii_type, examples in VALID_PII.items()
        for value in examples
    ]
    results = pseudonymize_values(
        spark, [f"See {value}, or ({value})." for _, value in cases] + INVALID_PII
    )
    pseudonyms = {}
    for (pii_type, value), result in zip(cases, results):
        first, second = re.fullmatch(
            r"See (.*), or \((.*)\)\.", result["text"]
        ).groups()
        assert (
            first == second != value
            and shape(first) == shape(value)
            and result["kinds"] == [pii_type, pii_type]
        )
        pseudonyms[value] = re.sub(r"\D", "", first)
    assert results[len(cases) :] == [
        {"text": value, "kinds": []} for value in INVALID_PII
    ]

    assert pseudonyms["4111111111111111"] == pseudonyms["4111 1111 1111 1111"]
    assert (
        pseudonyms["+1 (212) 555-0187"]
        == "1" + pseudonyms["212-555-0187"]
        == pseudonyms["+12125550187"]
    )
    assert pseudonyms["+49 30 5550187"] == pseudonyms["+49 (30) 555-0187"]
    day = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["29.02.1984"], pseudonyms["02/29/1984"]) == (
        f"{day:%d%m%Y}",
        f"{day:%m%d%Y}",
    )


def test_pseudonyms_are_reversible_and_key_dependent(spark):
    # The inverse revalidates its input, so the round trip also checks that every pseudonym is a valid value.
    rng = random.Random(0)
    values = [value for examples in VALID_PII.values() for value in examples]
    values += [
        re.sub(r"(?<!\+)\d", lambda _: rng.choice("0123456789"), value)
        for value in values * 20
    ]
    values += [str(date(1900, 1, 1) + timedelta(days)) for days in (0, 1, 73_048)]
    pseudonyms = [result["text"] for result in pseudonymize_values(spark, values)]
    assert [
        result["text"]
        for result in pseudonymize_values(spark, pseudonyms, inverse=True)
    ] == values
    assert all(
        result["text"] != text
        for result, text in zip(
            pseudonymize_values(spark, values[:18], "another key"), pseudonyms
        )
    )


def test_replaces_iban_regardless_of_trailing_text(spark):
    iban = "BE68 5390 0754 7034"
    suffixes = ["", " 100 euros", " BANK", " 2024"]
    pseudonym, *suffixed_results = (
        result["text"]
        for result in pseudonymize_values(spark, [iban + suffix for suffix in suffixes])
    )
    assert pseudonym != iban and suffixed_results == [
        pseudonym + suffix for suffix in suffixes[1:]
    ]


def test_day_first_and_month_first_dates_remain_distinguishable(spark):
    days = [date(1984, 1, 1) + timedelta(offset) for offset in range(366)]
    values = [f"{day:%d/%m/%Y}" for day in days]
    pseudonyms = [result["text"] for result in pseudonymize_values(spark, values)]
    assert all(text != value for text, value in zip(pseudonyms, values))
    assert [int(text[:2]) > 12 for text in pseudonyms] == [day.day > 12 for day in days]
    assert [
        result["text"]
        for result in pseudonymize_values(spark, pseudonyms, inverse=True)
    ] == values


def test_feistel_network_permutes_entire_domain(spark):
    digits = F.expr("array(value % 7, value div 7 % 10, value div 70)")
    permuted_digits = evaluate(
        spark, "int", range(210), permute(digits, F.lit([7, 10, 3]), F.lit(KEY))
    )
    permutation = [
        first + 7 * second + 70 * third for first, second, third in permuted_digits
    ]
    assert sorted(permutation) == list(range(210))
    assert sum(i == value for i, value in enumerate(permutation)) < 8


def test_edge_case_rows_are_unchanged_and_long_texts_are_fully_scanned(spark):
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (
                1,
                f"{generate_text(1, 50_000)} {'1' * 20_000} {'a.' * 20_000}@ 192.0.2.17",
            ),
        ],
    )
    result_df = pseudonymize(docs, KEY)
    ((changed_row, _),) = (collect_multiset(result_df) - collect_multiset(docs)).items()
    assert changed_row[0] == 1 and not changed_row[1].endswith("192.0.2.17")
    assert result_df.count() == docs.count()
    assert not re.search("Python|Arrow|Join", get_executed_plan(result_df))
    assert (
        collect_multiset(pseudonymize(make_documents_df(spark, []), KEY)) == Counter()
    )
    with pytest.raises(ValueError):
        pseudonymize(docs, "")
