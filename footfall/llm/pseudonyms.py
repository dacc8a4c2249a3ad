"""Format-preserving pseudonymization of personal data (PII) using only built-in Spark functions.

Each value that passes validation is mapped to a valid value of the same format by a keyed permutation. Equal values
therefore get the same pseudonym in every document without a lookup table or shuffle, distinct values never collide,
and the text still reads naturally. Anyone with the key can reverse the mapping.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.feistel import let, permute

Cipher = Callable[[Column, Column], Column]

# The 17 * 4297 days from 1900 to 2099 are encoded as two mixed-radix digits.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)

# Three in five dates fall after the 12th of the month, so cycle walking almost certainly reaches one within this limit.
_MAX_CYCLE_WALK_STEPS = 64

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

# In an email address, each character is replaced with one from the same alphabet.
_ALPHABETS = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")

_NOT_AFTER_WORD = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
_NOT_BEFORE_WORD = r"(?![0-9A-Za-z]|[.-][0-9])"
_EMAIL_LOCAL_CHAR = "[A-Za-zÀ-ÖØ-öø-ÿ0-9._+-]"


class _PiiFormat(NamedTuple):
    """A regex that matches candidates, and a function that returns a candidate's pseudonym, or null if it is invalid."""

    kind: str
    pattern: str
    replace: Callable[[Column, Cipher], Column]
    after: str = _NOT_BEFORE_WORD


def pseudonymize_text(text: Column | str, key: str, inverse: bool = False) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``kinds`` of PII replaced, in order of appearance.

    * ``card``: 13 to 19 digits passing the Luhn check. The first digit is preserved and the check digit recomputed.
    * ``iban``: must pass the mod-97 check. Letters are preserved and the check digits recomputed.
    * ``ssn``: an area, group and serial number that can be issued.
    * ``phone``: North American numbers, and international numbers of 8 or more digits, which keep their first three.
    * ``ip``: four octets up to 255, each of which keeps its number of digits.
    * ``date``: a valid date from 1900 to 2099 as ``YYYY-MM-DD``, ``YYYY/MM/DD``, ``DD.MM.YYYY`` or ``MM/DD/YYYY``.
      An unambiguous ``DD/MM/YYYY`` date stays unambiguous, and gets a different pseudonym if the usual one would not.
    * ``email``: the letters and digits before the ``@``.

    Separators, case and length are preserved, and a value gets the same pseudonym regardless of punctuation.
    Candidates that fail validation are left unchanged. Set ``inverse`` to restore the original values. A digest of the
    key appears in the query plan, so plans and event logs must be protected like the key itself.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    text = F.col(text) if isinstance(text, str) else text

    def pseudonymize_match(value: Column) -> Column:
        tagged_pseudonyms = []
        for fmt in (_EMAIL_FORMAT, *_NUMERIC_FORMATS):
            cipher = partial(
                permute, key=F.lit(f"{key_digest}|{fmt.kind}"), inverse=inverse
            )
            pseudonym = F.when(
                value.rlike(f"^(?:{fmt.pattern})$"), fmt.replace(value, cipher)
            )
            tagged_pseudonyms.append(let(pseudonym, partial(_tag_with_kind, fmt.kind)))
        return F.coalesce(*tagged_pseudonyms, _tag_with_kind(None, value))

    def apply_replacements(replacements: Column) -> Column:
        result = _interleave(
            F.split(text, _PII_CANDIDATE_PATTERN), replacements["value"]
        )
        return F.struct(
            result.alias("text"), F.array_compact(replacements["kind"]).alias("kinds")
        )

    unchanged = F.struct(
        text.alias("text"), F.array().cast("array<string>").alias("kinds")
    )
    replacements = F.transform(
        F.regexp_extract_all(text, F.lit(_PII_CANDIDATE_PATTERN), 0), pseudonymize_match
    )
    return F.when(
        text.rlike("[0-9@]"), let(replacements, apply_replacements)
    ).otherwise(unchanged)


def pseudonymize(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """Return ``docs`` with its ``text`` column pseudonymized by ``pseudonymize_text``.

    Null and empty texts are unchanged, texts of any length are scanned in full, and the leftmost of overlapping
    candidates is used. No other column is read, so nulls, duplicate rows and extra columns pass through.
    """
    return docs.withColumn("text", pseudonymize_text("text", key, inverse)["text"])


def _tag_with_kind(kind: str | None, value: Column) -> Column:
    return F.when(
        value.isNotNull(),
        F.struct(value.alias("value"), F.lit(kind).cast("string").alias("kind")),
    )


def _interleave(segments: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments, values, lambda segment, value: F.concat_ws("", segment, value)
        ),
        "",
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<bigint>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return _interleave(F.split(value, "[0-9]"), digits)


def _permute_decimal(
    digits: Column, prefix_len: Column | int, cipher: Cipher
) -> Column:
    """Apply the cipher to all but the first ``prefix_len`` digits."""
    suffix_len = F.size(digits) - prefix_len
    return F.concat(
        F.slice(digits, 1, prefix_len),
        cipher(
            F.slice(digits, prefix_len + 1, suffix_len),
            F.array_repeat(F.lit(10), suffix_len),
        ),
    )


def _luhn_check_digit(digits: Column) -> Column:
    doubled = F.array(*(F.lit(sum(divmod(2 * digit, 10))) for digit in range(10)))
    terms = F.transform(
        F.reverse(digits),
        lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return F.pmod(
        -F.aggregate(terms, F.lit(0).cast("long"), lambda acc, term: acc + term),
        F.lit(10),
    )


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    def format_with_check_digit(digits: Column) -> Column:
        return _replace_digits(value, F.array_append(digits, _luhn_check_digit(digits)))

    def replace_if_valid(payload: Column) -> Column:
        return F.when(
            format_with_check_digit(payload) == value,
            let(_permute_decimal(payload, 1, cipher), format_with_check_digit),
        )

    return let(_extract_digits(F.left(value, F.length(value) - 1)), replace_if_valid)


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))

    def build_iban(bban: Column) -> Column:
        chars = F.regexp_extract_all(
            F.concat(bban, country, F.lit("00")), F.lit("[0-9A-Z]"), 0
        )
        numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, bban)

    permuted_account = _replace_digits(
        account,
        let(
            _extract_digits(account), lambda digits: _permute_decimal(digits, 0, cipher)
        ),
    )
    return F.when(build_iban(account) == value, let(permuted_account, build_iban))


def _build_iban_pattern() -> str:
    """Build the IBAN regex. IBANs in groups of four end at their country's length, to exclude a following number or word."""
    country_patterns = []
    for length, countries in _IBAN_COUNTRIES.items():
        num_groups, remainder = divmod(length - 4, 4)
        last_group = f" [0-9A-Z]{{{remainder}}}" if remainder else ""
        country_patterns.append(
            rf"(?:{'|'.join(countries.split())})\d\d(?: [0-9A-Z]{{4}}){{{num_groups}}}{last_group}"
        )
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)"
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join([*country_patterns, fallback_pattern])})"


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    def format_ssn(parts: Column) -> Column:
        skips_666 = (parts[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", parts[0] + 1 + skips_666, parts[1] + 1, parts[2] + 1
        )

    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    zero_based_parts = F.array(
        area - 1 - (area > 666).cast("int"), group - 1, serial - 1
    )
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(cipher(zero_based_parts, F.lit([898, 99, 9999])), format_ssn)
    )


def _permute_within_ranges(
    numbers: Column, lower_bounds: Column, sizes: Column, cipher: Cipher
) -> Column:
    """Apply the cipher to the numbers, keeping each within its own range."""
    permuted = cipher(
        F.zip_with(numbers, lower_bounds, lambda number, low: number - low), sizes
    )
    return F.zip_with(permuted, lower_bounds, lambda number, low: number + low)


def _pseudonymize_nanp_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a North American number, preserving whether its area code and exchange each start with a valid 2-9."""

    def replace_national_digits(national_digits: Column) -> Column:
        lower_bounds = F.transform(
            national_digits,
            lambda digit, i: F.when(i.isin(0, 3) & (digit >= 2), 2).otherwise(0),
        )
        sizes = F.transform(
            national_digits,
            lambda digit, i: F.when(~i.isin(0, 3), 10).when(digit >= 2, 8).otherwise(2),
        )
        prefix = F.slice(_extract_digits(value), 1, F.size(_extract_digits(value)) - 10)
        return _replace_digits(
            value,
            F.concat(
                prefix,
                _permute_within_ranges(national_digits, lower_bounds, sizes, cipher),
            ),
        )

    return let(F.slice(_extract_digits(value), -10, 10), replace_national_digits)


def _pseudonymize_international_phone(value: Column, cipher: Cipher) -> Column:
    return _replace_digits(
        value,
        let(_extract_digits(value), lambda digits: _permute_decimal(digits, 3, cipher)),
    )


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    def replace_if_valid(octets: Column) -> Column:
        lower_bounds = F.transform(
            octets,
            lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100),
        )
        sizes = F.transform(
            octets,
            lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        is_valid = (F.array_max(octets) <= 255) & (F.array_join(octets, ".") == value)
        return F.when(
            is_valid,
            F.array_join(
                _permute_within_ranges(octets, lower_bounds, sizes, cipher), "."
            ),
        )

    return let(F.split(value, r"\.").cast("array<bigint>"), replace_if_valid)


def _pseudonymize_date(
    fields: str, value: Column, cipher: Cipher, from_day: int = 1
) -> Column:
    """Pseudonymize a date whose year, month and day are ordered as in ``fields``, such as ``dmy``.

    Dates whose day of month is at least ``from_day`` are permuted among themselves by cycle walking: the permutation
    is repeated until it yields another such date (Black and Rogaway, 2002).
    """
    first_day, (num_groups, group_size) = F.lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def permute_date(date: Column) -> Column:
        day_offset = F.date_diff(date, first_day)
        permuted = cipher(
            F.array(F.floor(day_offset / group_size), day_offset % group_size),
            F.lit(list(_DAY_RADICES)),
        )
        return let(
            permuted,
            lambda digits: F.date_add(
                first_day, (digits[0] * group_size + digits[1]).cast("int")
            ),
        )

    def cycle_walk(date: Column, step: Column) -> Column:
        return F.when((step > 1) & (F.day(date) >= from_day), date).otherwise(
            permute_date(date)
        )

    def format_date(date: Column) -> Column:
        parts = F.split(date.cast("string"), "-")
        return _replace_digits(
            value,
            _extract_digits(F.concat(*(parts["ymd".index(field)] for field in fields))),
        )

    def replace_if_valid(date: Column) -> Column:
        steps = F.sequence(
            F.lit(1), F.lit(1 if from_day == 1 else _MAX_CYCLE_WALK_STEPS)
        )
        is_valid = F.date_diff(date, first_day).between(
            0, num_groups * group_size - 1
        ) & (F.day(date) >= from_day)
        return F.when(is_valid, let(F.aggregate(steps, date, cycle_walk), format_date))

    iso_date = F.concat_ws(
        "-", *(F.split(value, "[-./]")[fields.index(field)] for field in "ymd")
    )
    return let(iso_date.try_cast("date"), replace_if_valid)


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    local_part, domain = (F.substring_index(value, "@", side) for side in (1, -1))
    alphabets = list(
        dict.fromkeys([*_ALPHABETS, *(alphabet.upper() for alphabet in _ALPHABETS)])
    )
    char_pattern = f"[{''.join(alphabets)}]"
    chars = F.regexp_extract_all(local_part, F.lit(char_pattern), 0)

    def replace_chars(char_alphabets: Column) -> Column:
        digits = F.zip_with(
            char_alphabets, chars, lambda alphabet, char: F.instr(alphabet, char) - 1
        )
        permuted = cipher(
            digits, F.transform(char_alphabets, lambda alphabet: F.length(alphabet))
        ).cast("array<int>")
        return F.zip_with(
            char_alphabets,
            permuted,
            lambda alphabet, digit: F.substr(alphabet, digit + 1, F.lit(1)),
        )

    matched_alphabets = F.transform(
        chars,
        lambda char: F.filter(
            F.lit(alphabets), lambda alphabet: alphabet.contains(char)
        )[0],
    )
    return F.concat(
        _interleave(
            F.split(local_part, char_pattern), let(matched_alphabets, replace_chars)
        ),
        F.lit("@"),
        domain,
    )


# Plain or grouped digits, a parenthesized area code, or dot-separated with more dots than a decimal or an amount has.
_INTERNATIONAL_PHONE_PATTERNS = (
    r"\+[2-9](?:[ -]?\d){7,14}",
    r"\+[2-9]\d{0,2} ?\(\d{1,4}\)(?:[ -]?\d){6,10}",
    r"\+[2-9]\d{0,2}\.\d{1,3}(?:\.\d\d){3,4}",
)
_EMAIL_FORMAT = _PiiFormat(
    "email",
    _EMAIL_LOCAL_CHAR + r"{1,64}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}[A-Za-z]{2,63}",
    _pseudonymize_email,
)
_NUMERIC_FORMATS = (
    _PiiFormat("iban", _build_iban_pattern(), _pseudonymize_iban),
    _PiiFormat(
        "date",
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d",
        partial(_pseudonymize_date, "ymd"),
        after=r"(?![.-]?\d)",
    ),
    _PiiFormat("date", r"\d\d\.\d\d\.\d{4}", partial(_pseudonymize_date, "dmy")),
    _PiiFormat("date", r"\d\d/\d\d/\d{4}", partial(_pseudonymize_date, "mdy")),
    _PiiFormat(
        "date", r"\d\d/\d\d/\d{4}", partial(_pseudonymize_date, "dmy", from_day=13)
    ),
    _PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
        _pseudonymize_nanp_phone,
    ),
    _PiiFormat(
        "phone",
        "|".join(_INTERNATIONAL_PHONE_PATTERNS),
        _pseudonymize_international_phone,
    ),
    _PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
)
_NUMERIC_PII_PATTERN = "|".join(
    f"(?:{fmt.pattern}){fmt.after}" for fmt in _NUMERIC_FORMATS
)
_PII_CANDIDATE_PATTERN = f"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_FORMAT.pattern}|(?=[0-9A-Z+(]){_NOT_AFTER_WORD}(?:{_NUMERIC_PII_PATTERN})"
