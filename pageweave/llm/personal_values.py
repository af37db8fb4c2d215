"""Detection patterns, validation and format-preserving pseudonymization for each PII type."""

from __future__ import annotations

import ipaddress
import math
import re
import string
import unicodedata
from collections.abc import Callable
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pageweave.llm.feistel import FeistelCipher

# Permutation cost is quadratic in the input length, so longer values are split into chunks.
CHUNK_CHARS = 512
# Dates are permuted within fixed eras of ERA_YEARS years, aligned to ERA_START.
ERA_START, ERA_YEARS = 1900, 200
MONTHS = "January February March April May June July August September October November December".split()

_DIGITS = (string.digits,)
_ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEXADECIMAL = (string.digits, "abcdef", "ABCDEF")
# Value ranges of one-, two- and three-digit IPv4 octets.
_OCTET_RANGES = (range(10), range(10, 100), range(100, 256))
_CARD_LENGTHS = range(13, 20)

Replacer = Callable[[str, FeistelCipher], "str | None"]


class PiiFormat(NamedTuple):
    """One format of a `kind` of PII. `replace` returns a value's pseudonym, or None if invalid.

    When trailing groups could belong to either the value or the following text, the longest valid
    match is used, or the shortest if `shortest_first` is set.
    """

    kind: str
    pattern: str
    replace: Replacer
    shortest_first: bool = False


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _fill_layout(layout: str, replacements: str, pattern: str = r"\d") -> str:
    """Replace each match of `pattern` (a digit by default) in `layout` with the next replacement."""
    remaining = iter(replacements)
    return re.sub(pattern, lambda _: next(remaining), layout)


def _has_case(character: str) -> bool:
    swapped = character.swapcase()
    return (
        swapped != character and len(swapped) == 1 and swapped.swapcase() == character
    )


def _get_alphabets(text: str) -> tuple[str, ...]:
    """Return the cipher alphabets for `text`.

    Non-ASCII alphanumerics are grouped by 128-code-point block, Unicode category and whether they
    have case.
    """

    def classify_char(character: str) -> tuple:
        return (
            ord(character) // 128,
            unicodedata.category(character),
            _has_case(character),
        )

    classes = {classify_char(c) for c in set(text) if c.isalnum() and not c.isascii()}
    blocks = (
        (cls, map(chr, range(128 * cls[0], 128 * cls[0] + 128))) for cls in classes
    )
    return *_ALPHANUMERIC, *(
        "".join(c for c in block if classify_char(c) == cls) for cls, block in blocks
    )


def _permute_preserving_case(text: str, permute: Callable[[str], str]) -> str:
    """Permute the lowercased text, then restore uppercase at the original positions."""
    lower = "".join(c.lower() if _has_case(c) else c for c in text)
    return "".join(
        new if a == b else new.upper() for a, b, new in zip(text, lower, permute(lower))
    )


def _permute_in_chunks(
    text: str, tweak: str, permute: Callable[[str, str], str]
) -> str:
    # Split evenly to avoid a short final chunk, which would often map to itself.
    n_chunks = math.ceil(len(text) / CHUNK_CHARS)
    bounds = enumerate(pairwise(len(text) * n // n_chunks for n in range(n_chunks + 1)))
    return "".join(
        permute(text[a:b], f"{tweak} {n}" if n else tweak) for n, (a, b) in bounds
    )


def luhn_check_digit(payload: str) -> int:
    """Compute the Luhn check digit for a card number payload."""
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return -sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number, or return None if it is invalid.

    Each digit that could end a card number is permuted as an offset from the Luhn check digit.
    Zero offsets are preserved, so the pseudonym is valid at the same lengths and parses the same.
    """
    digits = _extract_digits(value)
    min_payload = _CARD_LENGTHS.start - 1
    offsets = [
        (int(digits[n]) - luhn_check_digit(digits[:n])) % 10
        for n in range(min_payload, len(digits))
    ]
    if len(digits) not in _CARD_LENGTHS or offsets[-1]:
        return None
    alphabets = [
        *_DIGITS * (min_payload - 1),
        *(range(1, 10) if offset else [0] for offset in offsets),
    ]
    symbols = cipher.symbols(
        [*digits[1:min_payload], *offsets], alphabets, f"card {digits[0]}"
    )
    pseudonym = "".join([digits[0], *symbols[: min_payload - 1]])
    for offset in symbols[min_payload - 1 :]:
        pseudonym += str((luhn_check_digit(pseudonym) + offset) % 10)
    return _fill_layout(value, pseudonym)


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    compact = re.sub("[ -]", "", value)
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if iban_check_digits(country, account) != check_digits:
        return None
    account = cipher.text(account, _ALPHANUMERIC, f"iban {country}")
    return _fill_layout(
        value, country + iban_check_digits(country, account) + account, r"\w"
    )


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    def is_valid_ssn(number: str) -> bool:
        return not re.search(r"^(000|666|9)|\b00\b|0000$", number)

    return (
        cipher.text(value, _DIGITS, "ssn", is_valid_ssn)
        if is_valid_ssn(value)
        else None
    )


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str:
    digits = _extract_digits(value)
    # Preserve the country code: one digit in zones 1 and 7, and at least two elsewhere.
    prefix_len = (
        (1 if digits[0] in "17" else 2) if value[0] == "+" else len(digits) - 10
    )
    return _fill_layout(
        value, digits[:prefix_len] + cipher.text(digits[prefix_len:], _DIGITS, "phone")
    )


def _pseudonymize_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    alphabets = [_OCTET_RANGES[len(octet) - 1] for octet in value.split(".")]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.symbols(octets, alphabets, "ip_address")))


def _pseudonymize_ipv6(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv6 address, or return None if it is invalid.

    Leading zeros and all-zero groups are preserved, so the compressed and expanded forms map to
    the same address.
    """

    def permute(address: str) -> str:
        groups = re.findall(significant_pattern := "[1-9a-f][0-9a-f]*", address)
        alphabets = [
            string.digits[not i :] if digit.isdigit() else "abcdef"
            for group in groups
            for i, digit in enumerate(group)
        ]
        permuted = iter(cipher.symbols("".join(groups), alphabets, "ipv6_address"))
        return _fill_layout(
            address,
            ["".join(next(permuted) for _ in g) for g in groups],
            significant_pattern,
        )

    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return _permute_preserving_case(value, permute)


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str:
    def permute(chunk: str, tweak: str) -> str:
        return cipher.text(chunk, _get_alphabets(chunk), tweak)

    local_part, domain = value.split("@")
    tweak = f"email {domain.lower()}"
    return f"{_permute_preserving_case(local_part, lambda lower: _permute_in_chunks(lower, tweak, permute))}@{domain}"


def _pseudonymize_secret(value: str, cipher: FeistelCipher) -> str | None:
    def is_hexadecimal(chunk: str) -> bool:
        return chunk.isascii() and not re.search("[g-zG-Z]", chunk)

    def permute(chunk: str, tweak: str) -> str:
        if is_hexadecimal(chunk):
            return cipher.text(chunk, _HEXADECIMAL, tweak)
        return cipher.text(
            chunk,
            _get_alphabets(chunk),
            tweak,
            lambda permuted: not is_hexadecimal(permuted),
        )

    prefix, secret = re.fullmatch(
        r"([^=:]*[=:][ \t]*[\"']?|AKIA|gh._|eyJ)(.*)", value
    ).groups()
    # A bare "key" set to a plain word is a sort key or field name, not a secret.
    if re.fullmatch(r"(?i)key\W+[a-z_.]{1,15}", value, re.ASCII):
        return None
    return prefix + _permute_in_chunks(secret, "secret", permute)


def _permute_date(original: date, cipher: FeistelCipher) -> date:
    """Permute a date within its era, preserving digit counts and day/month ambiguity."""

    def classify_date(day: date) -> tuple[bool, ...]:
        return day.month < 10, day.day < 10, day.day > 12

    first_year = original.year - (original.year - ERA_START) % ERA_YEARS
    first_day = date(max(first_year, date.min.year), 1, 1)
    last_day = date(min(first_year + ERA_YEARS - 1, date.max.year), 12, 31)
    era = range(first_day.toordinal(), last_day.toordinal() + 1)
    permuted = original
    while True:
        permuted = date.fromordinal(
            *cipher.symbols([permuted.toordinal()], [era], "date")
        )
        if classify_date(permuted) == classify_date(original):
            return permuted


def _make_date_replacer(*field_orders: str) -> Replacer:
    """Build a date replacer that uses the first field order (e.g. "dmy") giving a valid date."""

    def replace(value: str, cipher: FeistelCipher) -> str | None:
        for order in field_orders:
            fields = dict(zip(order, re.findall(r"\w+", value)))
            has_month_name = fields["m"] in MONTHS
            month = (
                MONTHS.index(fields["m"]) + 1 if has_month_name else int(fields["m"])
            )
            try:
                parsed = date(int(fields["y"]), month, int(fields["d"]))
            except ValueError:
                continue
            permuted = _permute_date(parsed, cipher)
            formatted = {
                f: str(n).zfill(len(fields[f]))
                for f, n in zip("ymd", permuted.timetuple())
            }
            if has_month_name:
                formatted["m"] = MONTHS[permuted.month - 1]
            return _fill_layout(value, [formatted[field] for field in order], r"\w+")
        return None

    return replace


_MONTH_PATTERN = f"(?:{'|'.join(MONTHS)})"
# Thai, Lao, Chinese and Japanese do not separate words with spaces, so an email local part must
# be either entirely in these scripts or entirely outside them.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u2e80-\u9fff"
_EMAIL_LOCAL_CHAR_PATTERNS = (
    rf"(?u:[^\W{_UNSPACED_SCRIPT_RANGES}]|[.%+\u0300-\u036f-])",
    rf"(?u:(?=\w)[{_UNSPACED_SCRIPT_RANGES}])",
)
_EMAIL_LOCAL_PART_PATTERN = "|".join(
    f"(?<!{part}){part}+" for part in _EMAIL_LOCAL_CHAR_PATTERNS
)
_DOMAIN_PATTERN = r"(?u:[\w-]+\.)+(?:[A-Za-z]{2,}|(?u:[^\W\x00-\x7f]{2,}))"
_SECRET_KEYWORD_PATTERN = "token|secret|password|passwd|passphrase|pwd"
_KEY_NAME_PATTERN = (
    r"(?i:(?<![a-z])|api|access|auth|private|secret)(?i:key)|(?<=[a-z])Key"
)
# Exclude false positives in prose ("The secret: be kind") and code ("token = next(tokens)").
_NON_SECRET_PATTERN = (
    r"(?i:key|token|secret):[ \t]*[A-Za-z]+[ ,.;!?]|(?i:key|token)[ =]+[A-Za-z_.]+[(\[]"
)
_SECRET_NAME_PATTERN = rf"(?<!\w-)(?!{_NON_SECRET_PATTERN})(?:\w-?)*?(?:(?i:{_SECRET_KEYWORD_PATTERN})|{_KEY_NAME_PATTERN})"
_SECRET_VALUE_PATTERN = (
    r""""[^"\n]+(?=")|'[^'\n]+(?=')|["']?(?:(?![&;,]\w+=)[^\s"'])*(?u:\w)"""
)
_CARD_PATTERNS = [
    rf"(?=(?:\d{sep}?){{13}})\d{{4,19}}(?:{sep}\d{{3,15}}){{0,5}}(?:{sep}\d\d?)?"
    for sep in " -"
]
_HEX_DIGIT_PATTERN = "[0-9A-Fa-f]"
_IPV6 = rf"{_HEX_DIGIT_PATTERN}{{4}}(?:::?{_HEX_DIGIT_PATTERN}{{1,4}}){{1,7}}(?:::)?(?!\.\d)"

FORMATS = (
    PiiFormat(
        "email",
        f"(?:{_EMAIL_LOCAL_PART_PATTERN})@{_DOMAIN_PATTERN}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "secret",
        rf"{_SECRET_NAME_PATTERN}[\"']?[ \t]*[=:][ \t]*(?:{_SECRET_VALUE_PATTERN})",
        _pseudonymize_secret,
    ),
    PiiFormat(
        "secret", r"AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}", _pseudonymize_secret
    ),
    PiiFormat("secret", r"(?<!-)eyJ[\w-]+(?:\.[\w-]+)+", _pseudonymize_secret),
    PiiFormat("iban", r"[A-Z]{2}\d\d(?:[ -]?[A-Z0-9]){11,30}", _pseudonymize_iban),
    *(
        PiiFormat("card", pattern, _pseudonymize_card, shortest_first=True)
        for pattern in _CARD_PATTERNS
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}|\d{3} \d\d \d{4}", _pseudonymize_ssn),
    PiiFormat(
        "ip_address", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4
    ),
    PiiFormat("ip_address", _IPV6, _pseudonymize_ipv6),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymize_phone,
    ),
    PiiFormat("phone", r"\+[1-9](?:[ .()-]{0,2}\d){7,14}", _pseudonymize_phone),
    PiiFormat(
        "date", r"\d{4}(?:-\d\d?-|/\d\d?/|\.\d\d\.)\d\d?", _make_date_replacer("ymd")
    ),
    PiiFormat("date", r"\d\d?/\d\d?/\d{4}", _make_date_replacer("mdy", "dmy")),
    PiiFormat(
        "date", r"\d\d?(?:\.\d\d?\.|-\d\d?-)\d{4}", _make_date_replacer("dmy", "mdy")
    ),
    PiiFormat("date", rf"{_MONTH_PATTERN} \d\d?,? \d{{4}}", _make_date_replacer("mdy")),
    PiiFormat("date", rf"\d\d? {_MONTH_PATTERN} \d{{4}}", _make_date_replacer("dmy")),
)
# Every format contains a match for this pattern and none spans multiple lines, so texts and lines
# without a match can be skipped.
PREFILTER_PATTERN = rf"[0-9@]|AKIA|gh[pousr]_|eyJ|:{_HEX_DIGIT_PATTERN}*:|(?i:{_SECRET_KEYWORD_PATTERN}|key)[\"']?[ \t]*[=:]"
