"""Java regular expressions for detecting personally identifiable information (PII).

Where a country defines a fixed length for a number, the pattern stops at that length so that trailing
text is not included in the match and cannot make validation fail.
"""

from __future__ import annotations

# IBAN length -> country codes.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# (min, max) number of digits after the calling code -> country calling codes.
PHONE_LENGTHS = {
    (6, 11): "39 49",
    (7, 9): "46 353",
    (8, 8): "45 47 65",
    (8, 9): "32 36 971 972",
    (8, 10): "20 64 82",
    (9, 9): "27 31 33 34 40 41 48 61 351 380 420",
    (9, 10): "44 81",
    (10, 10): "7 30 52 90 91",
    (10, 11): "55 86",
}

# Boundaries prevent matches inside a word or a longer dotted or hyphenated number.
_START_BOUNDARY = r"(?<![0-9][.\-/])"
_END_BOUNDARY = r"(?![0-9A-Za-z_@]|[.\-/][0-9])"

_KNOWN_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})..(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)
_GENERIC_IBAN_PATTERN = r"....(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9]{1,3})?)"
IBAN_PATTERN = rf"(?=[A-Z]{{2}}[0-9]{{2}})(?:{_KNOWN_IBAN_PATTERN}|{_GENERIC_IBAN_PATTERN}){_END_BOUNDARY}"

# A card number may appear anywhere in a run of more than four 4-digit groups.
_UNEVEN_GROUPS_PATTERN = r"[ -][0-9]{6}[ -][0-9]{5}"
_EVEN_GROUPS_PATTERN = (
    rf"[0-9]{{4}}(?:[ -][0-9]{{4}}){{3,}}(?!{_UNEVEN_GROUPS_PATTERN})"
)
CARD_PATTERN = rf"{_START_BOUNDARY}(?:[2-6][0-9]{{12,18}}|[2-6][0-9]{{3}}{_UNEVEN_GROUPS_PATTERN}|{_EVEN_GROUPS_PATTERN}){_END_BOUNDARY}"

SSN_PATTERN = rf"{_START_BOUNDARY}(?!000|666)[0-8][0-9]{{2}}-(?!00)[0-9]{{2}}-(?!0000)[0-9]{{4}}{_END_BOUNDARY}"

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IP_ADDRESS_PATTERN = rf"{_START_BOUNDARY}{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?![0-9A-Za-z_@]|\.[0-9])"

_BARE_DATE_PATTERN = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})"
DATE_PATTERN = rf"(?=[0-9])(?:{_START_BOUNDARY}|(?<={_BARE_DATE_PATTERN}[-/])){_BARE_DATE_PATTERN}(?:{_END_BOUNDARY}|(?=T[0-9]|[-/]{_BARE_DATE_PATTERN}))"

NORTH_AMERICAN_PHONE_PATTERN = (
    r"(?:\+1[ .-]?|1-)?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}"
    r"|\+1 ?[2-9][0-9]{2} ?[2-9][0-9]{2}[ -]?[0-9]{4}"
)
# Once a phone number reaches its minimum length, do not consume digits that start another PII value.
_PHONE_DIGIT_PATTERN = r"(?:\)?[ .-]?\(?[0-9])"
_EXTRA_PHONE_DIGIT_PATTERN = rf"(?:(?! (?:{CARD_PATTERN}|{_BARE_DATE_PATTERN}|{SSN_PATTERN}|{IP_ADDRESS_PATTERN}|{NORTH_AMERICAN_PHONE_PATTERN})){_PHONE_DIGIT_PATTERN})"
_INTERNATIONAL_PHONE_PATTERN = "|".join(
    f"(?:{codes.replace(' ', '|')}){_PHONE_DIGIT_PATTERN}{{{min_digits}}}{_EXTRA_PHONE_DIGIT_PATTERN}{{0,{max_digits - min_digits}}}"
    for (min_digits, max_digits), codes in [*PHONE_LENGTHS.items(), ((7, 14), "[1-9]")]
)
PHONE_PATTERN = rf"(?=[0-9(+]){_START_BOUNDARY}(?:{NORTH_AMERICAN_PHONE_PATTERN}|\+(?:{_INTERNATIONAL_PHONE_PATTERN})){_END_BOUNDARY}"

SECRET_NAME_PATTERN = (
    r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? {0,2}[=:] {0,2}[\"']?"
)
_PROVIDER_KEY_PATTERN = r"(?:AKIA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36})(?![0-9A-Za-z])"
# An ampersand is part of the secret unless it starts the next URL query parameter.
SECRET_PATTERN = rf"{_PROVIDER_KEY_PATTERN}|{SECRET_NAME_PATTERN}(?!{_PROVIDER_KEY_PATTERN})(?:[0-9A-Za-z_+/=.!?@#$%^*~|-]|&(?!\w++=)){{8,}}+"

# Letters cover the scripts from Latin to Sinhala. Kana, Han and Hangul are matched separately because
# CJK text may adjoin an email address without whitespace.
_ALPHANUMERIC_CHARS = r"0-9A-Za-z[\u00C0-\u0DFF\u1E00-\u1FFF&&[\p{L}\p{M}]]"
_CJK_CHAR = r"[\u3041-\u30FF\u4E00-\u9FFF\uAC00-\uD7A3]"
_LOCAL_PART_PATTERN = rf"(?<![{_ALPHANUMERIC_CHARS}])[{_ALPHANUMERIC_CHARS}][{_ALPHANUMERIC_CHARS}._%+-]{{0,63}}+|(?<!{_CJK_CHAR}){_CJK_CHAR}++"
EMAIL_PATTERN = rf"(?:{_LOCAL_PART_PATTERN})@(?:[-{_ALPHANUMERIC_CHARS}]{{1,63}}\.){{1,8}}(?:(?![0-9])[{_ALPHANUMERIC_CHARS}]){{2,24}}"

# Matches the positions where any of the patterns above can start.
VALUE_START_PATTERN = r"(?<![0-9A-Za-z])(?=[0-9A-Za-z(+\u00C0-\uD7A3])"
