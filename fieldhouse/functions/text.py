"""Text functions: exact matching, Unicode trimming and CSV cells."""

from __future__ import annotations

import string

from fieldhouse.functions.sql import literal

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
# The look-behind keeps the search linear on text with long inner runs of white space.
_PADDING_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def full_match(text: str, pattern: str) -> str:
    """Whether the whole text matches a regular expression; a trailing line break does not."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def strip(text: str) -> str:
    """The text without leading and trailing Unicode white space; `trim` only removes blanks."""
    return f"regexp_replace({text}, {literal(_PADDING_PATTERN)}, '')"


def ascii_lower(text: str) -> str:
    """The text with A to Z in lower case and every other character as it is."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def contains_all(text: str, *parts: str) -> str:
    """Whether the text contains every part. False, never null, if any is null or empty."""
    tests = " AND ".join(f"{part} <> '' AND contains({text}, {part})" for part in parts)
    return f"coalesce({tests}, false)"


def lines(text: str) -> str:
    """The lines of a text, which may end in LF or CRLF."""
    line_break = literal(r"\r?\n")
    return f"split({text}, {line_break})"


def split_csv_line(line: str) -> str:
    """The cells of one CSV line as an array, however many there are.

    `from_csv` needs the number of columns in advance, which differs from file to file.
    """
    cell = literal(f',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)')
    enclosed = literal(f'^"({_QUOTED_TEXT_PATTERN})"?')
    unquoted = f"""replace(regexp_replace(cell, {enclosed}, '$1'), '""', '"')"""
    return f"""CASE WHEN contains({line}, '"')
        THEN transform(
            regexp_extract_all(concat(',', {line}), {cell}),
            cell -> IF(startswith(cell, '"'), {unquoted}, cell))
        ELSE split({line}, ',') END"""
