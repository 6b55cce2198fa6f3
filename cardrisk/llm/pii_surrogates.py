"""Column expressions that generate format-preserving PII surrogates from a secret key.

A surrogate preserves the kind, script and format of the original. Card and account numbers get valid check digits,
given names keep their gender, and surnames keep any suffix that indicates gender or origin.
"""

import hashlib
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from cardrisk.llm.pii_names import GIVEN_NAMES

# (lowercase character class, replacement alphabet) pairs. The first matching class is used.
_ALPHABETS = (
    (r"\p{N}", string.digits),
    ("[aeiouàáâäèéêëìíîïòóôöùúûü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    ("[αεηιουωάέήίόύώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδζκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجحدرزسعفقكلمن"),
    (r"\p{IsHebrew}", "בגדזחטלמנספקרשת"),
    (r"[\p{IsDevanagari}&&\p{L}]", "कगचजतदनपबमयरलवस"),
    (r"[\p{IsThai}&&\p{L}]", "กคงจชดตทนบปพมรส"),
    (r"\p{IsHangul}", "가나다라마바사아자하민서준"),
    (r"\p{IsHiragana}", "あかきさしたちなにはまみやらわ"),
    (r"\p{IsKatakana}", "アカキサシタチナニハマミヤラワ"),
    (r"\p{IsHan}", "王李刘陈杨黄赵周吴林山川明华文平安东海云"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)

# Suffixes for synthetic given names, by script and gender.
_GIVEN_NAME_SUFFIXES = {
    ("Latin", "female"): "ina",
    ("Latin", "male"): "us",
    ("Cyrillic", "female"): "ина",
    ("Cyrillic", "male"): "ий",
    ("Greek", "female"): "ία",
    ("Greek", "male"): "ος",
}

# Surname suffixes that indicate gender or origin.
_SURNAME_SUFFIX_PATTERN = (
    "(?<=..)(?:sk[ai]|[oe]va?|son|sen|mann|ez|ская|ский|[ое]ва?|ина?|ος|ου|ης|η)$"
)

# Number of attempts that sample from `GIVEN_NAMES`, and number of attempts before a surrogate grows by one character.
_NAME_LIST_ATTEMPTS = 2
_ATTEMPTS_PER_LENGTH = 8

_HMAC_BLOCK_BYTES = 64


def hmac_seed(key: bytes, *fields: Column) -> Column:
    """Compute the HMAC-SHA-256 of the newline-joined fields. Surrogates cannot be traced back without the key."""
    key = (hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key).ljust(
        _HMAC_BLOCK_BYTES, b"\0"
    )
    digest = concat_ws("\n", *fields).cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in key)), digest), 256)
        )
    return digest


def surrogate(
    kind: Column, identity: Column, gender: Column, attempt: Column, seed: Column
) -> Column:
    """Generate a surrogate for `identity` from `seed`. Later attempts use a larger value space to avoid exhaustion."""
    pad_length = floor(attempt / _ATTEMPTS_PER_LENGTH).cast("int")
    padded = concat(repeat(left(identity, lit(1)), pad_length), identity)
    return (
        when(
            kind == "given_name",
            _generate_given_name(identity, padded, gender, attempt, seed),
        )
        .when(
            kind == "surname",
            _scramble_keeping_suffix(_SURNAME_SUFFIX_PATTERN, padded, seed),
        )
        .when(kind == "email", _scramble_keeping_suffix(r"\.\p{L}+$", padded, seed))
        .when(kind == "card", _generate_card_number(identity, seed))
        .when(kind == "iban", _generate_iban(identity, seed))
        .when(
            kind == "ip_address", _generate_ip_address(identity, pad_length > 0, seed)
        )
        .when(kind == "ipv6_address", _scramble_hex(identity, seed))
        .when(kind == "phone", _generate_phone_number(padded, seed))
        .when(
            (kind == "secret") & identity.rlike("^(?=.*[a-f])[0-9a-f]{16,}$"),
            _scramble_hex(identity, seed),
        )
        .otherwise(_scramble(padded, seed))
    )


def _draw(upper_bound: Column | int, seed: Column, index: Column) -> Column:
    return pmod(xxhash64(seed, index), lit(upper_bound)).cast("int")


def _pick_char(alphabet: str, seed: Column, index: Column) -> Column:
    return substring(lit(alphabet), _draw(len(alphabet), seed, index) + 1, 1)


def _scramble(text: Column, seed: Column) -> Column:
    """Replace each digit, vowel and consonant with a pseudorandom one of the same class, script and case."""

    def replace_char(char: Column, index: Column) -> Column:
        lower = F.lower(char)
        alphabet = coalesce(
            *[when(lower.rlike(pattern), letters) for pattern, letters in _ALPHABETS],
            char,
        )
        replacement = substring(alphabet, _draw(length(alphabet), seed, index) + 1, 1)
        return when(lower != char, upper(replacement)).otherwise(replacement)

    return array_join(
        transform(regexp_extract_all(text, lit("(?s)."), 0), replace_char), ""
    )


def _scramble_keeping_suffix(suffix_pattern: str, text: Column, seed: Column) -> Column:
    return concat(
        _scramble(regexp_replace(text, suffix_pattern, ""), seed),
        regexp_extract(text, suffix_pattern, 0),
    )


def _scramble_hex(text: Column, seed: Column) -> Column:
    def replace_char(char: Column, index: Column) -> Column:
        return when(char == ":", char).otherwise(
            _pick_char("0123456789abcdef", seed, index)
        )

    return array_join(transform(split(text, ""), replace_char), "")


def _generate_given_name(
    identity: Column, padded: Column, gender: Column, attempt: Column, seed: Column
) -> Column:
    pools = {group: names.lower().split() for group, names in GIVEN_NAMES.items()}
    gender = coalesce(
        *[when(identity.isin(pool), group[1]) for group, pool in pools.items()], gender
    )
    in_group = {
        group: identity.rlike(rf"^\p{{Is{group[0]}}}") & (gender == group[1])
        for group in pools
    }
    pool = coalesce(
        *[
            when(in_group[group], split(lit(" ".join(names)), " "))
            for group, names in pools.items()
        ]
    )
    sampled_name = when(
        attempt < _NAME_LIST_ATTEMPTS, get(pool, _draw(array_size(pool), seed, lit(0)))
    )
    suffix = coalesce(
        *[when(in_group[group], text) for group, text in _GIVEN_NAME_SUFFIXES.items()],
        lit(""),
    )
    stem = left(padded, greatest(length(padded) - length(suffix), lit(3)))
    return coalesce(sampled_name, concat(_scramble(stem, seed), suffix))


def _generate_phone_number(digits: Column, seed: Column) -> Column:
    return concat(
        _pick_char("23456789", seed, lit(-1)), _scramble(substr(digits, lit(2)), seed)
    )


def _generate_card_number(digits: Column, seed: Column) -> Column:
    """Generate a number with the same length and card network that passes the Luhn check."""
    payload = concat(
        left(digits, lit(1)), _scramble(substring(digits, 2, length(digits) - 2), seed)
    )

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (2 - index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    total = aggregate(
        transform(split(reverse(payload), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same length and country code and valid check digits."""
    country = left(iban, lit(2))
    account = _scramble(substr(iban, lit(5)), seed)
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""),
        lit(0),
        lambda acc, char: concat(acc.cast("string"), conv(char, 36, 10)).cast("int")
        % 97,
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ip_address(
    address: Column, allow_any_width: Column, seed: Column
) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        low = when(allow_any_width, 1).otherwise(
            element_at(lit([1, 10, 100]), length(octet))
        )
        high = when(allow_any_width, 254).otherwise(
            element_at(lit([9, 99, 254]), length(octet))
        )
        return (low + _draw(high - low + 1, seed, index)).cast("string")

    return array_join(transform(split(address, r"\."), replace_octet), ".")
