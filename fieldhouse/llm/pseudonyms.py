"""Replace personal identifiers (PII) with format-preserving pseudonyms.

A pseudonym is a keyed permutation of the original value. Equal values therefore stay linked across
documents, tasks and runs without a lookup table or a shuffle, distinct values never collide, and
anyone with the key can restore them. Keep the key as secret as the original texts.

In rare cases a pseudonym would combine with adjacent digits to form another identifier. The
permutation is then reapplied (cycle walking) until the text parses as it did before. This keeps the
replacement reversible, but that one mention is no longer linked to the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from fieldhouse.llm.feistel import FeistelCipher
from fieldhouse.llm.identifiers import IDENTIFIER_KINDS
from fieldhouse.llm.texts import apply_text_udf, as_strings, unique_column_name

# Every identifier contains one of these characters, and none spans multiple lines.
_PREFILTER_PATTERN = "[0-9@]"
# An identifier cannot be part of a longer word or dotted number, but a time may follow a date.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"
# Upper bound on the length of an identifier that has a checksum or range check.
_CONTEXT_CHARS = 48
_LOOKBEHIND_CHARS = 2


class Pseudonymizer:
    """Pseudonymize identifiers of the given `kinds`, one text at a time."""

    def __init__(
        self,
        key: bytes,
        kinds: Sequence[str] = tuple(IDENTIFIER_KINDS),
        reverse: bool = False,
    ):
        if not kinds or set(kinds) - IDENTIFIER_KINDS.keys():
            raise ValueError(
                f"Choose one or more kinds from {', '.join(IDENTIFIER_KINDS)}"
            )
        self._cipher = FeistelCipher(key, reverse)
        self._reverse = reverse
        alternatives = (
            f"(?P<{name}>{kind.pattern})"
            for name, kind in IDENTIFIER_KINDS.items()
            if name in kinds
        )
        self._candidates = re.compile(
            f"{_LEFT_BOUNDARY}(?:{'|'.join(alternatives)}){_RIGHT_BOUNDARY}", re.ASCII
        )
        self._patterns = {
            n: re.compile(IDENTIFIER_KINDS[n].pattern, re.ASCII)
            for n in IDENTIFIER_KINDS
            if n in kinds
        }
        self._telltale = re.compile(_PREFILTER_PATTERN)
        self._ending = re.compile(_RIGHT_BOUNDARY, re.ASCII)

    def rewrite(self, text: str) -> tuple[str, Counter[str]]:
        """Return the pseudonymized text and the number of replacements per kind."""
        kind_counts: Counter[str] = Counter()
        lines = (
            (
                self._rewrite_line(line, kind_counts)
                if self._telltale.search(line)
                else line
            )
            for line in text.split("\n")
        )
        return "\n".join(lines), kind_counts

    def identifiers(self, line: str, start: int = 0) -> Iterator[tuple[str, int, int]]:
        """Yield the kind, start and end of each identifier.

        An invalid candidate is rescanned, since it may overlap a shorter or later valid match.
        """
        while candidate := self._candidates.search(line, start):
            kind, start, end = candidate.lastgroup, *candidate.span()
            if not IDENTIFIER_KINDS[kind].is_valid(candidate[0]):
                kind, end = next(self._beginning_at(line, start), (None, start + 1))
            if kind:
                yield kind, start, end
            start = end

    def _beginning_at(self, line: str, start: int) -> Iterator[tuple[str, int]]:
        candidate_ends = range(min(start + _CONTEXT_CHARS, len(line)), start, -1)
        ends = [end for end in candidate_ends if self._ending.match(line, end)]
        for (kind, pattern), end in product(self._patterns.items(), ends):
            if pattern.fullmatch(line, start, end) and IDENTIFIER_KINDS[kind].is_valid(
                line[start:end]
            ):
                yield kind, end

    def _rewrite_line(self, line: str, kind_counts: Counter[str]) -> str:
        """Replace identifiers left to right, or right to left when restoring the originals."""
        spans = list(self.identifiers(line))
        kind_counts.update(kind for kind, _, _ in spans)
        boundaries = [0, *(offset for _, *span in spans for offset in span), len(line)]
        segments = [line[start:end] for start, end in pairwise(boundaries)]
        for span_index in sorted(range(len(spans)), reverse=self._reverse):
            index, kind = 2 * span_index + 1, IDENTIFIER_KINDS[spans[span_index][0]]
            before, after = _get_surrounding_context(segments, index)
            expected_spans = self._reading(before, segments[index], after)
            while True:
                segments[index] = kind.pseudonym(segments[index], self._cipher)
                if self._reading(before, segments[index], after) == expected_spans:
                    break
        return "".join(segments)

    def _reading(
        self, before: str, value: str, after: str
    ) -> list[tuple[str, int, int]]:
        """Return the identifier spans through `value`; the last span's end is a from-the-right offset."""
        text, spans = before + value + after, []
        for kind, start, end in self.identifiers(text, _LOOKBEHIND_CHARS):
            if end > len(before):
                return [*spans, (kind, start, end - len(text))]
            spans.append((kind, start, end))
        return spans


def _get_surrounding_context(segments: list[str], index: int) -> tuple[str, str]:
    """Return the text before and after a segment. The left context never starts mid-identifier."""
    before, after, left, right = "", "", index, index
    while left > 0 and (len(before) < _CONTEXT_CHARS or left % 2):
        left -= 1
        before = (
            segments[left]
            if left % 2
            else segments[left][-_CONTEXT_CHARS - _LOOKBEHIND_CHARS :]
        ) + before
    while right + 1 < len(segments) and len(after) < _CONTEXT_CHARS:
        right += 1
        after += segments[right][:_CONTEXT_CHARS]
    is_truncated = len(segments[left]) > _CONTEXT_CHARS + _LOOKBEHIND_CHARS
    return before if is_truncated else " " * _LOOKBEHIND_CHARS + before, after


def pseudonymize(
    documents_df: DataFrame,
    key: bytes,
    kinds: Sequence[str] = tuple(IDENTIFIER_KINDS),
    text_col: str = "text",
    counts: str | None = None,
    reverse: bool = False,
) -> DataFrame:
    """Pseudonymize the identifiers in `text_col`, or restore the originals if `reverse` is set.

    Replaces email and IP addresses, phone, card and social security numbers, IBANs and dates in
    texts of any length. Matches that fail their checksum or range check are left unchanged, as is
    everything else: a null text stays null, and a text without identifiers is not modified.
    Duplicate rows are rewritten identically. If `counts` is given, that column is set to a struct
    with the number of replacements per kind. All other columns pass through.
    """
    pseudonymizer = Pseudonymizer(key, kinds, reverse)
    rewritten_col = unique_column_name(documents_df, "rewritten")
    temp_counts_col = unique_column_name(documents_df, "tally")

    def rewrite_batch(texts: pa.Array) -> dict[str, list]:
        results = [pseudonymizer.rewrite(original) for original in as_strings(texts)]
        return {
            rewritten_col: [
                new_text if kind_counts.total() else None
                for new_text, kind_counts in results
            ],
            temp_counts_col: [
                {kind: kind_counts[kind] for kind in kinds}
                for _, kind_counts in results
            ],
        }

    fields = ", ".join(f"{kind}: bigint" for kind in kinds)
    candidate_text = when(col(text_col).rlike(_PREFILTER_PATTERN), col(text_col))
    return (
        apply_text_udf(
            documents_df,
            candidate_text,
            rewrite_batch,
            f"{rewritten_col} string, {temp_counts_col} struct<{fields}>",
        )
        .withColumn(text_col, coalesce(rewritten_col, text_col))
        .withColumns({counts: col(temp_counts_col)} if counts else {})
        .drop(rewritten_col, temp_counts_col)
    )
