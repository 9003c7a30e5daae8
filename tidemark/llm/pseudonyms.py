"""Format-preserving pseudonymization of PII using only native Spark expressions.

Each value that passes validation is mapped by a keyed permutation to another valid value of the same
PII type: card numbers still have a valid check digit, and dates are still real dates. The mapping is
deterministic, one-to-one and independent of punctuation, so records stay joinable across documents
without a lookup table. Anyone with the key can reverse it.

A hash of the key appears in the query plan, so plans and event logs are as sensitive as the key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    decode,
    element_at,
    flatten,
    floor,
    format_string,
    get,
    left,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from tidemark.errors import InputError
from tidemark.llm import personal_formats as formats
from tidemark.llm.feistel import FeistelNetwork
from tidemark.llm.frames import let, with_struct_fields

# The years 1900 through 2100 contain exactly 142 * 517 days.
MIN_DATE = date(1900, 1, 1)
DAY_RADICES = (142, 517)
# Inclusive character ranges used to permute an email's local part: digits and Latin, Greek, Cyrillic,
# Hebrew, Arabic, Devanagari, kana, Han and Hangul letters. Uppercase ranges are derived from the lowercase ones.
LOCAL_PART_RANGES = (
    *("09", "az", "àö", "øþ", "αρ", "σω", "ая", "ѐџ"),
    *("\u05d0\u05ea", "\u0621\u063a", "\u0641\u064a", "\u0905\u0939"),
    *("\u3041\u3096", "\u30a1\u30fa", "\u4e00\u9fff", "\uac00\ud7a3"),
)
# Cycle-walking limit for dates. Two or three steps are typical; the odds of exceeding the limit are 1 in 10^27.
_MAX_STEPS = 128


@dataclass(frozen=True)
class PiiType:
    """A PII type: its detection regex and a pseudonym function that returns null for invalid values.

    If a match can contain surrounding text, ``parts`` splits it so that each value is a separate element.
    """

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelNetwork], Column]
    parts: Callable[[Column], Column] = array


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<long>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits of ``value`` in order, preserving all other characters."""
    return _interleave(split(value, "[0-9]"), digits.cast("array<string>"))


def _interleave(separators: Column, values: Column) -> Column:
    return array_join(
        zip_with(separators, values, lambda sep, value: concat_ws("", sep, value)), ""
    )


def _permute_digits(digits: Column, cipher: FeistelNetwork, tweak: Column) -> Column:
    return let(
        digits,
        lambda arr: cipher.permute(arr, array_repeat(lit(10), F.size(arr)), tweak),
    )


def _fields(
    value: Column, cipher: FeistelNetwork, tweak: str, *fields: tuple[int, int, int]
) -> Column:
    """Permute the trailing digits of ``value`` as numeric fields, each specified as ``(width, min, max)``."""
    length = sum(width for width, _, _ in fields)

    def permute(digits: Column) -> Column:
        offsets = [
            length - sum(width for width, _, _ in fields[:i])
            for i in range(len(fields))
        ]
        numbers = [
            substring(digits, -offset, width).cast("long") - low
            for offset, (width, low, _) in zip(offsets, fields)
        ]
        permuted = cipher.permute(
            array(*numbers),
            lit([high - low + 1 for _, low, high in fields]),
            lit(tweak),
        )
        template = "".join(f"%0{width}d" for width, _, _ in fields)
        suffix = let(
            permuted,
            lambda arr: format_string(
                template, *(arr[i] + low for i, (_, low, _) in enumerate(fields))
            ),
        )
        return concat(left(digits, F.length(digits) - length), suffix)

    return _replace_digits(
        value, _extract_digits(let(regexp_replace(value, "[^0-9]", ""), permute))
    )


def _characters(
    value: Column, cipher: FeistelNetwork, tweak: Column, ranges: Sequence[str]
) -> Column:
    """Permute each character within its range, preserving case. Characters outside ``ranges`` are unchanged."""

    def get_char_range(char: Column) -> Column:
        code = F.ascii(char)
        char_range = struct(F.ascii(char).alias("first"), lit(1).alias("radix"))
        for first, last in sorted({*ranges, *map(str.upper, ranges)}):
            candidate = struct(
                lit(ord(first)).alias("first"),
                lit(ord(last) - ord(first) + 1).alias("radix"),
            )
            char_range = when(code.between(ord(first), ord(last)), candidate).otherwise(
                char_range
            )
        return char_range

    def permute(char_ranges: Column) -> Column:
        digits = zip_with(
            split(value, ""),
            char_ranges,
            lambda char, char_range: F.ascii(char) - char_range["first"],
        )
        permuted = cipher.permute(digits, char_ranges["radix"], tweak)
        codes = zip_with(
            permuted,
            char_ranges,
            lambda digit, char_range: lpad(F.hex(digit + char_range["first"]), 8, "0"),
        )
        return decode(unhex(array_join(codes, "")), "UTF-32")

    return let(transform(split(value, ""), get_char_range), permute)


def _pseudonymize_email(value: Column, cipher: FeistelNetwork) -> Column:
    """Permute the local part case-insensitively, preserving the domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat(
        _characters(local_part, cipher, lower(domain), LOCAL_PART_RANGES),
        lit("@"),
        domain,
    )


def _pseudonymize_secret(value: Column, cipher: FeistelNetwork) -> Column:
    """Permute a secret, preserving its key name or issuer prefix, trailing punctuation and any hex format.

    A value after a key name counts as a secret only if it contains a digit, or a symbol followed by a letter.
    """

    def permute(prefix: Column) -> Column:
        rest = substr(value, F.length(prefix) + 1)
        secret = regexp_extract(rest, r"\A.*[0-9A-Za-z]", 0)
        permuted = _characters(secret, cipher, lit("secret"), ["09", "af", "gz"])
        is_secret = secret.rlike("[0-9]|[!@#$%^&*][A-Za-z]") | ~prefix.rlike("[=:]")
        return when(
            is_secret, concat(prefix, permuted, substr(rest, F.length(secret) + 1))
        )

    return let(
        regexp_extract(
            value, rf"\A(?:AKIA|gh[opsu]_|{formats.SECRET_NAME_PATTERN})", 0
        ),
        permute,
    )


def _luhn_check_digit(payload: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(payload),
        lambda digit, i: when(i % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return pmod(
        -aggregate(terms, lit(0).cast("long"), lambda acc, term: acc + term), lit(10)
    )


def _is_valid_card(digits: Column) -> Column:
    size = F.size(digits)
    is_valid = digits[0].between(2, 6) & (
        _luhn_check_digit(F.slice(digits, 1, size - 1)) == digits[size - 1]
    )
    return when(size.between(13, 19), is_valid).otherwise(False)


def _pseudonymize_card(value: Column, cipher: FeistelNetwork) -> Column:
    """Permute a card number, preserving the leading network digit and recomputing the Luhn check digit."""

    def permute(digits: Column) -> Column:
        payload = concat(
            F.slice(digits, 1, 1),
            _permute_digits(
                F.slice(digits, 2, F.size(digits) - 2), cipher, lit("card")
            ),
        )
        card_digits = let(
            payload, lambda arr: array_append(arr, _luhn_check_digit(arr))
        )
        return when(_is_valid_card(digits), _replace_digits(value, card_digits))

    return let(_extract_digits(value), permute)


def _split_around_cards(run: Column) -> Column:
    """Split a run of digit groups around each valid four-group card number, scanning left to right.

    Candidates that start with "20" are skipped because their first group looks like a year.
    """
    step = len("0000 ")
    width = len("0000 0000 0000 0000")

    def split_run(run_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substr(run_bytes, start + 1, end - start).cast("string")

        def add_card_bounds(bounds: Column, start: Column) -> Column:
            span = slice_text(start, start + width)
            is_next_card = (
                (start >= element_at(bounds, -1))
                & ~span.startswith("20")
                & let(_extract_digits(span), _is_valid_card)
            )
            return when(
                is_next_card, concat(bounds, array(start, start + width))
            ).otherwise(bounds)

        def split_at_bounds(bounds: Column) -> Column:
            return transform(
                bounds,
                lambda start, i: slice_text(
                    start, coalesce(get(bounds, i + 1), F.length(run_bytes))
                ),
            )

        starts = sequence(lit(0), F.length(run_bytes) - width, lit(step))
        return let(aggregate(starts, array(lit(0)), add_card_bounds), split_at_bounds)

    return when(F.length(run) > width, let(run.cast("binary"), split_run)).otherwise(
        array(run)
    )


def _pseudonymize_iban(value: Column, cipher: FeistelNetwork) -> Column:
    """Permute an IBAN's digits, preserving the country code and letters and recomputing both check digits."""

    def compute_check_digits(iban: Column) -> Column:
        rotated = regexp_replace(replace(iban, lit(" ")), "^(..)..(.*)$", "$2$1\\00")
        numbers = transform(
            split(rotated, ""), lambda char: conv(char, 36, 10).cast("int")
        )
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return format_string("%02d", 98 - remainder)

    account = substr(value, lit(5))
    permuted = _replace_digits(
        account, _permute_digits(_extract_digits(account), cipher, left(value, lit(2)))
    )
    pseudonym = let(
        concat(left(value, lit(4)), permuted),
        lambda iban: overlay(iban, compute_check_digits(iban), 3),
    )
    return when(compute_check_digits(value) == substring(value, 3, 2), pseudonym)


def _pseudonymize_phone(value: Column, cipher: FeistelNetwork) -> Column:
    """Permute a phone number, mapping North American numbers to valid North American numbers.

    Other numbers keep their first three digits, which contain the country code.
    """
    north_american = _fields(
        value, cipher, "phone", (3, 200, 999), (3, 200, 999), (4, 0, 9999)
    )

    def permute_international(digits: Column) -> Column:
        prefix = F.slice(digits, 1, 3)
        permuted = concat(
            prefix,
            _permute_digits(F.slice(digits, 4, 12), cipher, prefix.cast("string")),
        )
        return when(F.size(digits).between(8, 15), _replace_digits(value, permuted))

    is_north_american = value.rlike(rf"\A(?:{formats.NORTH_AMERICAN_PHONE_PATTERN})\z")
    return when(is_north_american, north_american).otherwise(
        let(_extract_digits(value), permute_international)
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelNetwork) -> Column:
    """Permute an SSN. Area 666 is never issued, so 899 temporarily maps to it to give the contiguous range 1-898."""
    permuted = _fields(
        regexp_replace(value, "^899", "666"),
        cipher,
        "ssn",
        (3, 1, 898),
        (2, 1, 99),
        (4, 1, 9999),
    )
    return regexp_replace(permuted, "^666", "899")


def _pseudonymize_ip_address(value: Column, cipher: FeistelNetwork) -> Column:
    octets = cipher.permute(split(value, r"\."), lit([256] * 4), lit("ipv4"))
    return array_join(octets.cast("array<string>"), ".")


def _pseudonymize_date(value: Column, cipher: FeistelNetwork) -> Column:
    """Permute a valid date in 1900-2100 formatted as ``2024-03-31``, ``31.03.2024``, ``03/31/2024`` or ``31/03/2024``.

    Ambiguous slash-separated dates are parsed month-first. To make the pseudonym parse the same way,
    cycle walking preserves whether the day of the month is at most 12. The result is still a permutation.
    """
    major, minor = DAY_RADICES
    is_day_first = value.rlike(r"\A(?:1[3-9]|[23][0-9])/")
    iso = regexp_replace(
        regexp_replace(value, r"(..)\.(..)\.(....)", "$3-$2-$1"),
        "(..)/(..)/(....)",
        when(is_day_first, "$3-$2-$1").otherwise("$3-$1-$2"),
    )
    template = when(value.contains("."), "$3.$2.$1").when(is_day_first, "$3/$2/$1")
    template = template.when(value.contains("/"), "$2/$3/$1").otherwise("$0")

    def is_ambiguous(days: Column) -> Column:
        return dayofmonth(date_add(lit(MIN_DATE), days)) <= 12

    def permute(days: Column) -> Column:
        def cycle_walk(current: Column, step: Column) -> Column:
            permuted = cipher.permute(
                array(floor(current / minor), current % minor),
                lit([major, minor]),
                lit("date"),
            )
            candidate = let(permuted, lambda arr: (arr[0] * minor + arr[1]).cast("int"))
            return when(
                (step > 0) & (is_ambiguous(current) == is_ambiguous(days)), current
            ).otherwise(candidate)

        new_date = date_add(
            lit(MIN_DATE),
            aggregate(sequence(lit(0), lit(_MAX_STEPS)), days, cycle_walk),
        )
        formatted = regexp_replace(
            new_date.cast("string"), "(....)-(..)-(..)", template
        )
        return when(days.between(0, major * minor - 1), formatted)

    return let(datediff(iso.try_cast("date"), lit(MIN_DATE)), permute)


# If several types match at the same position, the first one listed takes precedence.
PII_TYPES = (
    PiiType("email", formats.EMAIL_PATTERN, _pseudonymize_email),
    PiiType("secret", formats.SECRET_PATTERN, _pseudonymize_secret),
    PiiType("iban", formats.IBAN_PATTERN, _pseudonymize_iban),
    PiiType("phone", formats.PHONE_PATTERN, _pseudonymize_phone),
    PiiType("card", formats.CARD_PATTERN, _pseudonymize_card, _split_around_cards),
    PiiType("ssn", formats.SSN_PATTERN, _pseudonymize_ssn),
    PiiType("ip_address", formats.IP_ADDRESS_PATTERN, _pseudonymize_ip_address),
    PiiType("date", formats.DATE_PATTERN, _pseudonymize_date),
)


def pseudonymize(
    documents: DataFrame,
    key: str,
    pii_types: Sequence[PiiType] = PII_TYPES,
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymize PII throughout ``text`` and add ``pii_kinds``, the type of each replaced value in order.

    Values that fail validation and all other text are unchanged. Null text stays null, and null or empty
    text gives an empty ``pii_kinds``. Rows are processed independently with no shuffle, so duplicates are
    preserved and empty input gives empty output. An existing ``pii_kinds`` column is overwritten.

    Set ``inverse`` to restore values pseudonymized with the same key. This can fail only inside a longer
    run of digits, where a pseudonym and adjacent digits may happen to form another valid value.
    """
    if not key:
        raise InputError("Pseudonyms need a key")
    cipher = FeistelNetwork(key, inverse)
    text = col("text").cast("string")
    pattern = rf"{formats.VALUE_START_PATTERN}(?:{'|'.join(pii_type.pattern for pii_type in pii_types)})"

    def pseudonymize_as(pii_type: PiiType, match: Column) -> Column:
        def pseudonymize_part(part: Column) -> Column:
            pseudonym = pii_type.pseudonym(part, cipher).alias("pseudonym")
            return struct(
                lit(pii_type.name).alias("kind"), part.alias("value"), pseudonym
            )

        return transform(pii_type.parts(match), pseudonymize_part)

    def pseudonymize_match(match: Column) -> Column:
        parts = pseudonymize_as(
            PiiType("", "", lambda *_: lit(None).cast("string")), match
        )
        for pii_type in reversed(pii_types):
            parts = when(
                match.rlike(rf"\A(?:{pii_type.pattern})\z"),
                pseudonymize_as(pii_type, match),
            ).otherwise(parts)
        return parts

    def concat_parts(parts: Column) -> Column:
        return array_join(
            transform(parts, lambda part: coalesce(part["pseudonym"], part["value"])),
            "",
        )

    def rewrite_text(match_parts: Column) -> Column:
        rewritten = _interleave(
            split(text, pattern), transform(match_parts, concat_parts)
        )
        replaced = F.filter(
            flatten(match_parts), lambda part: part["pseudonym"].isNotNull()
        )
        new_text = when(F.size(match_parts) > 0, rewritten).otherwise(text)
        return struct(new_text.alias("text"), replaced["kind"].alias("pii_kinds"))

    matches = regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)
    return with_struct_fields(
        documents, let(transform(matches, pseudonymize_match), rewrite_text)
    )
