"""Column expressions that generate surrogates preserving entity type, script, gender and format."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    element_at,
    encode,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    right,
    split,
    str_to_map,
    substr,
    substring,
    transform,
    translate,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
)

from clicktide.llm.entities import KEY_PREFIX, WEB_TOKEN_PREFIX, NameLists

# Vowels, then consonants, by script. A character is replaced from the first group containing it.
_LETTER_GROUPS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_ALPHABETS = (
    string.digits,
    *_LETTER_GROUPS,
    *(letters.upper() for letters in _LETTER_GROUPS),
)
_HEX = (string.digits, "abcdef", "ABCDEF")
# Name suffixes that indicate gender.
_GENDERED_SUFFIX_PATTERN = (
    "(?<=..)(?:ova|eva|ov|ev|sk[aiy]|a|[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|ας|η)$"
)
# Non-identifying parts of a value to preserve: country, network, issuer and suffix.
_PRESERVED_PREFIXES = {
    "phone": r"^\+(?:[17]|\d\d)",
    "card": r"^\d",
    "iban": "^[A-Z]{2}",
    "ipv6": "^.",
    "secret": f"^(?:{KEY_PREFIX}|{WEB_TOKEN_PREFIX})",
}
_PRESERVED_SUFFIXES = {"email": r"\.[^.]+$", "surname": _GENDERED_SUFFIX_PATTERN}
_DIGIT_KINDS = ("phone", "card", "national_id", "iban")
_CASE_INSENSITIVE_KINDS = ("email", "ipv6", "mac_address")


def canonicalize(kind: Column, mention: Column) -> Column:
    """Normalize a mention to the canonical value shared by all formats of the same entity."""
    return (
        when(kind.isin(*_DIGIT_KINDS), regexp_replace(mention, r"[^\w+]", ""))
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), lower(mention))
        .otherwise(mention)
    )


def stem(kind: Column, value: Column) -> Column:
    """Strip the gendered suffix from a surname. Other canonical values are unchanged."""
    return when(
        kind == "surname", regexp_replace(value, _GENDERED_SUFFIX_PATTERN, "")
    ).otherwise(value)


def match_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply a mention's letter case or separators to a canonical surrogate."""

    def replace_char(character: Column, index: Column) -> Column:
        offset = regexp_count(left(mention, index), lit(r"[\w+]"))
        replacement = substring(surrogate, offset + 1, 1)
        return when(character.rlike(r"[\w+]"), replacement).otherwise(character)

    return (
        when(surrogate.startswith("["), surrogate)
        .when(kind.isin(*_DIGIT_KINDS), _map_characters(mention, replace_char))
        .when(
            kind.isin(*_CASE_INSENSITIVE_KINDS) & (mention == upper(mention)),
            upper(surrogate),
        )
        .otherwise(surrogate)
    )


def generate_surrogate(
    kind: Column, value: Column, seed: Column, key: str, given_names: NameLists
) -> Column:
    """Generate a surrogate for a canonical value, determined by `seed` (`key` for given names)."""
    is_hex = kind.isin("secret", "ipv6", "mac_address") & value.rlike(
        r"^[\p{XDigit}:-]+$"
    )
    prefix_len, suffix_len = (
        _preserved_length(kind, value, patterns)
        for patterns in (_PRESERVED_PREFIXES, _PRESERVED_SUFFIXES)
    )
    middle = substring(value, prefix_len + 1, length(value) - prefix_len - suffix_len)
    scrambled = when(is_hex, _scramble(middle, seed, _HEX))
    scrambled = scrambled.otherwise(_scramble(middle, seed, _ALPHABETS))

    def with_check_digits(surrogate: Column) -> Column:
        return (
            when(kind == "card", _with_luhn_check_digit(surrogate))
            .when(kind == "iban", _with_iban_check_digits(surrogate))
            .otherwise(surrogate)
        )

    surrogate_array = array(
        concat(left(value, prefix_len), scrambled, right(value, suffix_len))
    )
    return (
        when(
            kind == "given_name",
            try_element_at(_build_name_mapping(key, given_names), value),
        )
        .when(kind == "ipv4", _scramble_ipv4(value, seed))
        .otherwise(transform(surrogate_array, with_check_digits)[0])
    )


def _preserved_length(kind: Column, value: Column, patterns: dict[str, str]) -> Column:
    matches = (
        when(kind == name, regexp_extract(value, pattern, 0))
        for name, pattern in patterns.items()
    )
    return length(coalesce(*matches, lit("")))


def _map_characters(
    text: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    return array_join(transform(split(text, ""), replace), "")


def _random_index(seed: Column, index: Column, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, index), num_choices).cast("int")


def _scramble(text: Column, seed: Column, alphabets: Sequence[str]) -> Column:
    """Resample each character from its alphabet, using nearby code points for unlisted letters."""

    def resample_char(character: Column, index: Column) -> Column:
        alphabet = get(
            F.filter(lit([*alphabets]), lambda chars: chars.contains(character)), 0
        )
        replacement = substring(
            alphabet, _random_index(seed, index, length(alphabet)) + 1, 1
        )
        return coalesce(
            replacement,
            _random_nearby_letter(character, _random_index(seed, index, lit(16))),
        )

    return _map_characters(text, resample_char)


def _random_nearby_letter(character: Column, offset: Column) -> Column:
    """Pick a letter from the same block of 16 code points, and therefore the same script.

    Falls back to the original character unless both are letters of the same Unicode category.
    """
    hex_prefix = left(F.hex(encode(character, "UTF-32")), lit(7))
    candidate = decode(unhex(concat(hex_prefix, F.hex(offset))), "UTF-32")
    is_same_category = concat(character, candidate).rlike(
        r"\p{Ll}{2}|\p{Lu}{2}|\p{Lo}{2}"
    )
    return when(is_same_category, candidate).otherwise(character)


def _scramble_ipv4(address: Column, seed: Column) -> Column:
    """Replace each octet with a pseudorandom one that has the same number of digits."""

    def resample_octet(octet: Column, index: Column) -> Column:
        min_value = element_at(lit([1, 10, 100]), length(octet))
        num_choices = element_at(lit([9, 90, 155]), length(octet))
        return (min_value + _random_index(seed, index, num_choices)).cast("string")

    return array_join(transform(split(address, r"\."), resample_octet), ".")


def _with_luhn_check_digit(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    payload = left(number, length(number) - 1)
    weighted_digits = transform(split(reverse(payload), ""), weight_digit)
    total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    def update_mod97(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    country = left(iban, lit(2))
    bban = substr(iban, lit(5))
    remainder = aggregate(
        split(concat(bban, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), bban)


def _build_name_mapping(key: str, given_names: NameLists) -> Column:
    """Map each given name to the next in its list, ordered by keyed hash, to avoid collisions."""
    pairs = []
    for names in given_names:
        shuffled = sorted(
            names, key=lambda name: hashlib.sha256(f"{key} {name}".encode()).digest()
        )
        pairs += map(":".join, zip(shuffled, [*shuffled[1:], shuffled[0]]))
    return str_to_map(lit(",".join(pairs)))
