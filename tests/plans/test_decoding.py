"""Tests for message decoding. All payloads are synthetic, and many are intentionally malformed."""

import json
import random

from footfall.plans.decoding.messages import decode_messages
from footfall.schemas import MESSAGES
from tests.awkward import EDGE_CASE_PAYLOADS
from tests.support import make_row, rows_of, table


def decode_payloads(spark, payloads, *columns):
    messages_df = table(
        spark,
        MESSAGES,
        [make_row(offset, value=value) for offset, value in enumerate(payloads)],
    )
    return [
        row[1:]
        for row in rows_of(decode_messages(messages_df).select("msg_offset", *columns))
    ]


def expected_rejection_reason(payload: bytes | None) -> str | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    if not payload:
        return "empty"
    try:
        event = json.loads(payload.decode(), parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(event, dict):
        return "malformed"
    return "missing_id" if event.get("id") is None else None


def test_rejection_reasons_match_strict_json_parser(spark):
    rng = random.Random(3)
    valid_json = b'{"id":"a\\"b","time_stamp":12,"ip":null,"x":{"y":[1,2.5]},"option":[{"k":"v"},null],"store_id":true}'
    payloads = [
        *EDGE_CASE_PAYLOADS,
        b'{"id":"a","x":NaN}',
        b'{"id":"a"}],"seal":1}',
        b' \n{"id":""}\t',
    ]
    payloads += [valid_json[:end] for end in range(len(valid_json) + 1)]
    for _ in range(2000):
        start = rng.randrange(len(valid_json))
        random_bytes = bytes(rng.choices(b'{}[]",:\\ 0a', k=rng.randint(0, 2)))
        payloads.append(
            valid_json[:start] + random_bytes + valid_json[start + rng.randint(0, 2) :]
        )

    actual = [reason for (reason,) in decode_payloads(spark, payloads, "reason")]
    assert dict(zip(payloads, actual)) == {
        payload: expected_rejection_reason(payload) for payload in payloads
    }


def test_non_string_values_in_string_fields_are_serialized_as_json(spark):
    payload = b'{"id":7,"ip":false,"store_id":12.50,"product_id":{ "sku": 7 },"option":[{"size":54}]}'
    assert decode_payloads(
        spark, [payload], "id", "ip", "store_id", "product_id", "option"
    ) == [("7", "false", "12.5", '{"sku":7}', [[("size", "54")]])]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payloads = [
        b'{"time_stamp":"1","show_recommendation":"true","option":{"k":"v"},"id":"a"}',
        b'{"time_stamp":1.5,"show_recommendation":1,"option":[{"k":"v"},3],"id":"a"}',
        b'{"time_stamp":9223372036854775808,"show_recommendation":[true],"option":"[]","id":"a"}',
        b'{"time_stamp":{"id":"b"},"show_recommendation":"","option":[[{"id":"b"}],{"id":"c"}],"id":"a"}',
    ]
    actual = decode_payloads(
        spark, payloads, "id", "time_stamp", "show_recommendation", "option"
    )
    assert actual == [("a", None, None, None)] * len(payloads)


def test_duplicate_json_keys_keep_last_value(spark):
    payloads = [
        b'{"id":"a","id":"b","time_stamp":"x","time_stamp":2,"option":[{"k":"1","j":"2","k":"3"}]}',
        b'{"id":"a","ID":"b","time_stamp":2,"time_stamp":"x","option":[],"option":7}',
    ]
    assert decode_payloads(spark, payloads, "id", "time_stamp", "option") == [
        ("b", 2, [[("j", "2"), ("k", "3")]]),
        ("a", None, None),
    ]


def test_long_strings_are_not_truncated(spark):
    url = 'https://shop.test/"é\\' * 20_000
    payloads = [
        json.dumps({"id": "a", "time_stamp": ts, "current_url": url}).encode()
        for ts in (1, "wrong")
    ]
    assert decode_payloads(spark, payloads, "current_url") == [(url,), (url,)]
