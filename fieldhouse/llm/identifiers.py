"""Patterns, validation and format-preserving pseudonymization for each kind of PII identifier.

A pseudonym keeps the separators and length of the original (except for month names) and passes the
same validation. It depends only on the value, not its formatting, so `555-123-4567` and
`(555) 123 4567` map to the same digits.
"""

from __future__ import annotations

import calendar
import ipaddress
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import islice
from string import ascii_lowercase, digits
from typing import NamedTuple

from fieldhouse.llm.feistel import FeistelCipher

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH_PATTERN = f"(?:{'|'.join(f'{name[:3]}(?:{name[3:]})?' for name in _MONTHS)})"
_YEAR_PATTERN = r"(?:19|20)\d\d"

# Values are permuted within their class, which preserves their width and how they are parsed.
_OCTET_CLASSES = (range(10), range(10, 100), range(100, 256))
_MONTH_CLASSES = (range(1, 10), range(10, 13))
_DAY_CLASSES = (*_MONTH_CLASSES, range(13, 32))
_LEADING_PHONE_DIGITS = ("01", "23456789")
_SSN_FIELDS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
_HEX_CLASSES = (digits, "abcdef")
_LEADING_HEX_CLASSES = (digits[1:], "abcdef")
# Digits, plus the Latin, accented Latin, Greek and Cyrillic letters with a one-to-one case mapping.
_ALPHABETS = (
    digits,
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿāăąćčďđēėęěğīįľłńňőœřśşšţťūůűųźżž",
    "άέήίαβγδεζηθικλμνξοπρστυφχψωόύώ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюяёєії",
)
_SYMBOL_PATTERN = f"[{''.join(_ALPHABETS)}{''.join(_ALPHABETS[1:]).upper()}]"
# Non-ASCII characters allowed in an email address: the letters and diacritics of those scripts.
_EXTENDED_LETTERS = r"\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0300-\u036f\u0386-\u04ff"


class IdentifierKind(NamedTuple):
    """A regex for candidates, and a pseudonymization function that returns None if invalid."""

    pattern: str
    pseudonym: Callable[[str, FeistelCipher], str | None]

    def is_valid(self, candidate: str) -> bool:
        """Return whether a pattern match also passes the checksum and range checks."""
        return self.pseudonym(candidate, _IdentityCipher()) is not None


class _IdentityCipher:
    """A no-op cipher, used when only validation is needed."""

    def permute(self, values: Sequence, *_: object) -> list:
        return list(values)


def _pseudonymize_email(text: str, cipher: FeistelCipher) -> str:
    """Permute the mailbox and domain separately, so addresses that share a domain still do."""
    mailbox, domain = text.split("@")
    name, tld = domain.rsplit(".", 1)
    return f"{_permute_alphanumerics(mailbox, cipher, 'mailbox')}@{_permute_alphanumerics(name, cipher, 'domain')}.{tld}"


def _pseudonymize_iban(text: str, cipher: FeistelCipher) -> str | None:
    """Permute the account number, keeping the country code and recomputing the check digits."""
    country, account = text[:2], text[4:]
    if text[2:4] != _iban_check_digits(country, account):
        return None
    account = _permute_alphanumerics(account, cipher, f"iban {country}")
    return country + _iban_check_digits(country, account) + account


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(symbol, 36)) for symbol in f"{account}{country}00" if symbol != " "
    )
    return f"{98 - int(number) % 97:02d}"


def _pseudonymize_card(text: str, cipher: FeistelCipher) -> str | None:
    """Permute a card number, keeping the leading network digit and recomputing the Luhn digit."""
    network, *account, check_digit = re.findall(r"\d", text)
    if check_digit != _luhn_check_digit([network, *account]):
        return None
    payload = [
        network,
        *cipher.permute(account, [digits] * len(account), f"card {network}"),
    ]
    return _replace_matches(r"\d", text, [*payload, _luhn_check_digit(payload)])


def _luhn_check_digit(payload: Sequence[str]) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _pseudonymize_ssn(text: str, cipher: FeistelCipher) -> str | None:
    fields = [int(field) for field in text.split("-")]
    if not all(
        field in allowed for field, allowed in zip(fields, _SSN_FIELDS, strict=True)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*cipher.permute(fields, _SSN_FIELDS, "ssn"))


def _pseudonymize_phone(text: str, cipher: FeistelCipher) -> str:
    """Permute a phone number, keeping a North American country code, else the first two digits."""
    all_digits = re.findall(r"\d", text)
    if text[0] == "+" and all_digits[0] != "1":
        prefix, number = all_digits[:2], all_digits[2:]
        number = cipher.permute(
            number, [digits] * len(number), f"phone {''.join(prefix)}"
        )
    else:
        prefix = all_digits[:-10]
        number = all_digits[-10:]
        domains = [digits] * 10
        for position in (0, 3):
            domains[position] = _find_value_class(
                number[position], _LEADING_PHONE_DIGITS
            )
        number = cipher.permute(number, domains, "phone 1")
    return _replace_matches(r"\d", text, [*prefix, *number])


def _pseudonymize_ip_address(text: str, cipher: FeistelCipher) -> str | None:
    return (
        _pseudonymize_ipv6(text, cipher)
        if ":" in text
        else _pseudonymize_ipv4(text, cipher)
    )


def _pseudonymize_ipv6(text: str, cipher: FeistelCipher) -> str | None:
    """Permute an address, keeping leading zeros so expanded and compressed forms map alike."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return None
    significant_pattern = "(?i)[1-9a-f][0-9a-f]*"
    groups = re.findall(significant_pattern, text)
    domains = [
        _find_value_class(symbol, _HEX_CLASSES if position else _LEADING_HEX_CLASSES)
        for group in groups
        for position, symbol in enumerate(group.lower())
    ]
    permuted = iter(
        _permute_preserving_case("".join(groups), domains, cipher, "ipv6 address")
    )
    return _replace_matches(
        significant_pattern,
        text,
        ("".join(islice(permuted, len(group))) for group in groups),
    )


def _pseudonymize_ipv4(text: str, cipher: FeistelCipher) -> str | None:
    octets = [int(octet) for octet in text.split(".")]
    if max(octets) > 255 or ".".join(map(str, octets)) != text:
        return None
    domains = [_find_value_class(octet, _OCTET_CLASSES) for octet in octets]
    return ".".join(map(str, cipher.permute(octets, domains, "ip address")))


def _pseudonymize_date(text: str, cipher: FeistelCipher) -> str | None:
    """Map a date to another valid date in the same decade.

    Ambiguous slash-separated dates are parsed month first.
    """
    fields = re.findall(r"\w+", text)
    month_first = fields[0].isalpha() or "/" in text and int(fields[0]) <= 12
    layout = (
        "ymd"
        if re.fullmatch(_YEAR_PATTERN, fields[0])
        else "mdy" if month_first else "dmy"
    )
    ymd_fields = [fields[layout.index(part)] for part in "ymd"]
    year, month, day = date = [_parse_date_field(field) for field in ymd_fields]
    if not _is_valid_date(date):
        return None
    decade = range(year - year % 10, year - year % 10 + 10)
    domains = [
        decade,
        _find_value_class(month, _MONTH_CLASSES),
        _find_value_class(day, _DAY_CLASSES),
    ]
    permuted = cipher.permute(
        date, domains, f"date {[domain[0] for domain in domains]}", _is_valid_date
    )
    formatted = dict(
        zip("ymd", map(_format_date_field, ymd_fields, permuted), strict=True)
    )
    return _replace_matches(r"\w+", text, (formatted[part] for part in layout))


def _is_valid_date(date: Sequence[int]) -> bool:
    year, month, day = date
    return 1 <= month <= 12 and 1 <= day <= calendar.monthrange(year, month)[1]


def _parse_date_field(field: str) -> int:
    return (
        int(field)
        if field.isdigit()
        else [name[:3] for name in _MONTHS].index(field[:3]) + 1
    )


def _format_date_field(field: str, number: int) -> str:
    if field.isdigit():
        return str(number).zfill(len(field))
    return _MONTHS[number - 1] if field in _MONTHS else _MONTHS[number - 1][:3]


def _permute_alphanumerics(text: str, cipher: FeistelCipher, tweak: str) -> str:
    """Map digits to digits and letters to letters of the same alphabet."""
    symbols = re.findall(_SYMBOL_PATTERN, text)
    domains = [_find_value_class(symbol.lower(), _ALPHABETS) for symbol in symbols]
    return _replace_matches(
        _SYMBOL_PATTERN, text, _permute_preserving_case(symbols, domains, cipher, tweak)
    )


def _permute_preserving_case(
    symbols: Sequence[str], domains: Sequence[str], cipher: FeistelCipher, tweak: str
) -> list[str]:
    """Permute the lowercased symbols, then restore the original case at each position."""
    permuted = cipher.permute([symbol.lower() for symbol in symbols], domains, tweak)
    return [
        new.upper() if old.isupper() else new
        for old, new in zip(symbols, permuted, strict=True)
    ]


def _find_value_class(value: int | str, classes: Iterable[Sequence]) -> Sequence:
    return next(members for members in classes if value in members)


def _replace_matches(pattern: str, text: str, replacements: Iterable[str]) -> str:
    remaining = iter(replacements)
    return re.sub(pattern, lambda match: next(remaining), text)


# Order matters: patterns are tried in this order at each position in the text.
IDENTIFIER_KINDS = {
    "email": IdentifierKind(
        rf"(?<![_.%+{_EXTENDED_LETTERS}-])[\w.%+{_EXTENDED_LETTERS}-]{{1,256}}+"
        rf"@(?:[A-Za-z0-9{_EXTENDED_LETTERS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        _pseudonymize_email,
    ),
    "iban": IdentifierKind(
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{1,4}){2,7})",
        _pseudonymize_iban,
    ),
    "card": IdentifierKind(
        r"\d{4}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    "ssn": IdentifierKind(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "phone": IdentifierKind(
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|(?:1[.-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-]|[2-9]\d\d \d{3}[ -])\d{4}"
        r"|\+[2-9](?:[ ()-]{0,2}\d){8,14}",
        _pseudonymize_phone,
    ),
    "ip_address": IdentifierKind(
        r"\d{1,3}(?:\.\d{1,3}){3}|(?i:(?=[a-f:]{0,38}\d)[\da-f]{4}(?:::?[\da-f]{1,4}){1,7}(?:::)?)",
        _pseudonymize_ip_address,
    ),
    "date": IdentifierKind(
        rf"{_YEAR_PATTERN}(?:-\d\d?-|/\d\d?/)\d\d?|\d\d?(?:\.\d\d?\.|/\d\d?/|-\d\d?-| {_MONTH_PATTERN} ){_YEAR_PATTERN}"
        rf"|{_MONTH_PATTERN} \d\d?, {_YEAR_PATTERN}",
        _pseudonymize_date,
    ),
}
