"""Allow or block pages by URL, applying site rules first and glob rules as a fallback.

Both kinds of rule are compiled into a `GlobAutomaton`. The filter is a map-only transformation,
so it is unaffected by data skew across hosts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nvl2,
    regexp_extract,
    split,
    translate,
    when,
)

from fieldhouse.llm.globs import GlobAutomaton, escape
from fieldhouse.llm.texts import apply_text_udf, as_bytes, unique_column_name
from fieldhouse.session import materialize_to_files

ALLOW, BLOCK = "allow", "block"
# Maximum pattern characters per broadcast, equivalent to 16 MB of automaton tables.
MAX_AUTOMATON_STATES = 250_000

# Hostname keywords that indicate gambling, adult content, drug sales, spam or advertising.
_BLOCKED_HOST_KEYWORDS = (
    "casino casinos poker bets betting gambling "
    "adult porn porno xxx escort escorts "
    "pills viagra cialis "
    "spam ads adserver"
).split()
# Paths of login forms, shopping carts and executables, which contain no useful text.
_BLOCKED_PATHS = ("wp-login.php", "wp-admin/**", "cart", "checkout", "**.exe", "**.apk")
BLOCKED_GLOBS = (
    *(f"*[.-]{keyword}[0-9.-]*/**" for keyword in _BLOCKED_HOST_KEYWORDS),
    *(f"*/{path}" for path in _BLOCKED_PATHS),
)


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or "/" in self.host
            or self.path[:1] != "/"
        ):
            raise ValueError(f"Not a verdict, a host and a path from the root: {self}")

    @property
    def name(self) -> str:
        """The rule name used in the output, such as `example.org/en/`."""
        return self.host.encode().lower().decode() + self.path


def classify_urls(
    pages_df: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    blocked_globs: Sequence[str] = BLOCKED_GLOBS,
    url_col: str = "url",
    automaton_states: int = MAX_AUTOMATON_STATES,
) -> DataFrame:
    """Add `host`, `path`, the matching site `rule` or `glob` (if any) and the `verdict`.

    The host extends from the first `://` to the next `/`, `?` or `#`, with ASCII letters
    lowercased. The path continues up to a `?` or `#`. The longest matching site rule takes
    precedence, and block rules win ties. If no site rule matches, a URL is blocked when its
    `canonical_url` matches one of the globs. A null URL or one without `://` has an empty host and
    path, which no site rule matches. Duplicate rows get the same verdict. Existing columns with
    these five names are overwritten; all others pass through.
    """
    sorted_rules = sorted(
        site_rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    site_patterns = [
        (f"*.{escape(rule.name)}**", f"{rule.verdict} {rule.name}")
        for rule in sorted_rules
    ]
    glob_patterns = [(glob, glob) for glob in blocked_globs]

    def extract_url_part(group: int) -> Column:
        return coalesce(regexp_extract(url_col, "://([^/?#]*)([^?#]*)", group), lit(""))

    host = translate(extract_url_part(1), ascii_uppercase, ascii_lowercase)
    labeled_df = pages_df.withColumns({"host": host, "path": extract_url_part(2)})
    labeled_df = _with_match_label(
        labeled_df,
        "rule",
        site_patterns,
        lambda address: b"." + address,
        automaton_states,
    )
    labeled_df = _with_match_label(
        labeled_df, "glob", glob_patterns, canonical_url, automaton_states
    )
    rule_parts = split("rule", " ", 2)
    return labeled_df.withColumns(
        {
            "rule": rule_parts[1],
            "glob": when(rule_parts.isNull(), col("glob")),
            "verdict": coalesce(rule_parts[0], nvl2("glob", lit(BLOCK), lit(ALLOW))),
        }
    )


def canonical_url(address: bytes) -> bytes:
    """Normalise a host and path for glob matching, giving a form such as `.example.org/a/b`.

    The result is percent-decoded and lowercased, with the user info, port, trailing host dot,
    empty segments and dot segments removed. The leading dot lets `*.example.org` match both that
    host and its subdomains.
    """
    authority, _, path = address.partition(b"/")
    host = unquote_to_bytes(
        re.sub(rb":\d*$", b"", authority.rpartition(b"@")[2])
    ).strip(b". ")
    raw_segments = unquote_to_bytes(path).split(b"/")
    segments: list[bytes] = []
    for segment in raw_segments:
        if segment == b"..":
            del segments[-1:]
        elif segment not in (b"", b"."):
            segments.append(segment)
    if raw_segments[-1] in (b"", b".", b".."):
        segments.append(b"")
    return b"/".join([b"." + host, *segments]).lower()


def _with_match_label(
    pages_df: DataFrame,
    name: str,
    rules: Sequence[tuple[str, str]],
    spell: Callable[[bytes], bytes],
    automaton_states: int,
) -> DataFrame:
    """Set column `name` to the label of the first (glob, label) rule matching the host and path.

    `spell` normalises the host and path before matching. Rules that do not fit in one automaton
    are applied in additional passes over the pages.
    """
    pages_df = pages_df.withColumn(name, lit(None).cast("string"))
    match_col = unique_column_name(pages_df, "found")
    cumulative_sizes = accumulate(len(glob.encode()) + 1 for glob, _ in rules)
    for pass_index, rule_group in groupby(
        rules, lambda rule: (next(cumulative_sizes) - 1) // automaton_states
    ):
        globs, labels = zip(*rule_group, strict=True)
        rules_broadcast = pages_df.sparkSession.sparkContext.broadcast(
            (GlobAutomaton(globs), [*labels, None])
        )
        match_fn = partial(
            _match_batch, shared=rules_broadcast, spell=spell, name=match_col
        )
        pages_df = materialize_to_files(pages_df) if pass_index else pages_df
        pages_df = apply_text_udf(
            pages_df, concat("host", "path"), match_fn, f"{match_col} string"
        )
        pages_df = pages_df.withColumn(name, coalesce(name, match_col)).drop(match_col)
    return pages_df


def _match_batch(
    addresses: pa.Array, shared: Broadcast, spell: Callable[[bytes], bytes], name: str
) -> dict[str, list]:
    automaton, labels = shared.value
    match_indices = automaton.first_matches(
        [spell(address) for address in as_bytes(addresses)]
    )
    return {name: [labels[index] for index in match_indices]}
