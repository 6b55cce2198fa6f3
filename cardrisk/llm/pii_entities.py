"""PII detection patterns and mention parsing.

A mention consists of one or more *parts*. Each has a preserved prefix (`lead`), such as a title, a country code or
`password=`, and a `value` of some `kind` that is replaced. Values with the same normalized `identity` are the same
entity, regardless of spacing or case.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    element_at,
    get,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from cardrisk.llm.pii_names import NAME_PART_PATTERN, PERSON_PATTERN, TITLES

DIGIT_KINDS = ("card", "national_id", "phone")
CASE_SENSITIVE_KINDS = ("secret", "access_key")
NAME_KINDS = ("given_name", "surname")

# Thai, Japanese and Chinese characters. These scripts have no spaces, so any of them may be adjacent to a mention.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF"


def _exclude_unspaced_scripts(char_class: str) -> str:
    return f"[{char_class}&&[^{_UNSPACED_SCRIPT_RANGES}]]"


_IN_WORD = _exclude_unspaced_scripts(r"\p{L}\p{N}_")
_LETTER = _exclude_unspaced_scripts(r"\p{L}")
WORD_START = f"(?<!{_IN_WORD})"
WORD_END = f"(?!{_IN_WORD})"

_EMAIL_LOCAL_PART = (
    _exclude_unspaced_scripts(r"\p{L}\p{N}")
    + _exclude_unspaced_scripts(r"\p{L}\p{N}._%+\-")
    + "{0,63}+"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_HEXTETS = f"{_HEXTET}(?::{_HEXTET}){{0,5}}"

# (prefix, value) patterns for each entity kind except names, in order of precedence.
# Card numbers are matched by length, without a checksum, because a mistyped number is still sensitive.
_ENTITY_PATTERNS = {
    "email": (
        "",
        rf"(?:{_EMAIL_LOCAL_PART}|[{_UNSPACED_SCRIPT_RANGES}]{{1,3}})@(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}"
        rf"(?:{_LETTER}{{2,24}}|[{_UNSPACED_SCRIPT_RANGES}]{{2}})",
    ),
    # An unquoted value after a colon may be ordinary prose, so it must contain a digit to match.
    "secret": (
        r"(?i:password|passwd|secret|token|api[_-]?key)(?: ?= ?[\"']?|[\"']?: ?(?:[\"']|(?=\S{0,255}\d)))",
        r"[^\s\"']{5,}[^\s\"'.,;]",
    ),
    "access_key": (r"(?:AKIA|ASIA|gh[pousr]_|sk_live_)", r"[A-Za-z0-9]{16,255}"),
    "iban": ("", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"),
    "card": ("", r"\d{4}(?:\d{11,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"),
    "national_id": ("", r"\d{3}-\d\d-\d{4}"),
    "ip_address": ("", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "ipv6_address": (
        "",
        rf"(?=[0-9A-Fa-f]{{4}}:)(?<!:)(?:{_HEXTET}(?::{_HEXTET}){{7}}|{_HEXTETS}::{_HEXTETS})",
    ),
    "phone": (
        r"(?:\+(?:[17]|\d{3}(?!\d)|\d\d)[ .-]?)?",
        r"(?=[\d(])(?:(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|(?<=\+\d{1,3}[ .-]?)\d(?:[ .-]?\d){7,11})",
    ),
}

MENTION_PATTERN = f"{WORD_START}(?:{'|'.join(prefix + value for prefix, value in _ENTITY_PATTERNS.values())}|{PERSON_PATTERN}){WORD_END}"


def parse_mention(mention: Column) -> Column:
    """Parse a `MENTION_PATTERN` match into an ordered array of parts.

    Each part has `kind`, `lead`, `value`, `identity` and the `gender` implied by a title, if any.
    """
    non_name_cases = []
    for kind, (prefix_pattern, value_pattern) in _ENTITY_PATTERNS.items():
        pattern = f"^({prefix_pattern})({value_pattern})$"
        prefix, value = (regexp_extract(mention, pattern, group) for group in (1, 2))
        part = _build_part_struct(
            lit(kind), prefix, value, _normalize_identity(kind, value)
        )
        non_name_cases.append(when(mention.rlike(pattern), array(part)))

    prefixes, words = (
        regexp_extract_all(mention, lit(NAME_PART_PATTERN), group) for group in (1, 2)
    )
    gender = coalesce(
        *[
            when(rtrim(prefixes[0]).isin(TITLES[label].split()), label)
            for label in ("female", "male")
        ]
    )

    def build_name_part(word: Column, index: Column) -> Column:
        is_initial = length(word) == 1
        kind = (
            when(index == size(words) - 1, "surname")
            .when(is_initial, "initial")
            .otherwise("given_name")
        )
        # There are too few letters to give each a unique surrogate, so an initial's identity includes the surname.
        identity = lower(concat_ws(" ", word, when(is_initial, element_at(words, -1))))
        return _build_part_struct(kind, get(prefixes, index), word, identity, gender)

    return coalesce(*non_name_cases, transform(words, build_name_part))


def _normalize_identity(kind: str, value: Column) -> Column:
    """Return the canonical form shared by all formatting variants of an entity."""
    if kind in (*DIGIT_KINDS, "iban"):
        return regexp_replace(value, "[^A-Z0-9]", "")
    return value if kind in CASE_SENSITIVE_KINDS else lower(value)


def format_like_original(kind: Column, original: Column, surrogate: Column) -> Column:
    """Format `surrogate` with the separators and casing of `original`, a value of the same kind."""
    chars = split(surrogate, "")
    with_separators = zip_with(
        split(original, "[A-Z0-9]", -1),
        chars,
        lambda sep, char: concat_ws("", sep, char),
    )
    with_casing = zip_with(
        split(original, ""),
        chars,
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    return (
        when(kind.isin(*DIGIT_KINDS, "iban"), array_join(with_separators, ""))
        .when(kind.isin(*CASE_SENSITIVE_KINDS), surrogate)
        .when(kind == "initial", upper(left(surrogate, lit(1))))
        .when(kind.isin(*NAME_KINDS) & (original == upper(original)), upper(surrogate))
        .otherwise(array_join(with_casing, ""))
    )


def _build_part_struct(
    kind: Column,
    prefix: Column,
    value: Column,
    identity: Column,
    gender: Column | None = None,
) -> Column:
    fields = {
        "kind": kind,
        "lead": prefix,
        "value": value,
        "identity": identity,
        "gender": lit(gender).cast("string"),
    }
    return struct(*[field.alias(name) for name, field in fields.items()])
