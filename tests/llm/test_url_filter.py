"""Test the glob automaton against regular expressions, and the URL classification that uses it."""

import random
import re

import pytest

from fieldhouse.llm import queries
from fieldhouse.llm.globs import GlobAutomaton, escape
from fieldhouse.llm.settings import SITE_RULES
from fieldhouse.llm.url_filter import (
    MAX_AUTOMATON_STATES,
    SiteRule,
    canonical_url,
    classify_urls,
)
from tests.llm import support
from tests.support.compare import assert_same_rows, collect

PAGES_SCHEMA = "page_id bigint, url string"
GLOB_TO_REGEX = {
    "a*": "a[^/]*",
    "b**": "b.*",
    "?": "[^/]",
    "[a-b]": "[ab]",
    "[!a]": "[^a/]",
}
GLOB_TO_REGEX |= {"[*]": r"\*", "a": "a", "b": "b", "/": "/", "é": "é"}
LONG_PATH = "/x" * 20_000 + ".EXE"
# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/1": ("", "", None, "allow"),
    "HTTP://M.Example.ORG/es/?http://com/": (
        "m.example.org",
        "/es/",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
    "http://example.org/en/12#top": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?x=/es/": ("example.org", "", None, "allow"),
    "://com/de/": ("com", "/de/", "com/de/", "block"),
    "http://É.net/x.com/de/\n": ("É.net", "/x.com/de/\n", None, "allow"),
    "http://casino-win.com/fr/1": ("casino-win.com", "/fr/1", "com/fr/", "allow"),
    "http://me@c%61sino24.net.:80": ("me@c%61sino24.net.:80", "", None, "block"),
    "http://roads.net/casino.html": ("roads.net", "/casino.html", None, "allow"),
    f"http://a.net{LONG_PATH}": ("a.net", LONG_PATH, None, "block"),
}


@pytest.mark.parametrize("patterns", [0, 1, 150])
def test_automaton_matches_regex_reference(patterns):
    rng = random.Random(patterns)
    pattern_tokens = [
        rng.choices(list(GLOB_TO_REGEX), k=rng.randrange(3, 8)) for _ in range(patterns)
    ]
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, tokens))) for tokens in pattern_tokens
    ]
    texts = ["".join(rng.choices("aab/é*", k=rng.randrange(9))) for _ in range(3000)]
    expected = [
        next((i for i, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]
    automaton = GlobAutomaton(["".join(tokens) for tokens in pattern_tokens])
    assert (
        automaton.first_matches([text.encode() for text in texts]).tolist() == expected
    )
    assert len(set(expected)) > patterns / 2


def test_matches_long_pattern_with_escaped_special_characters():
    text = "a[b]*?!-" * 30
    automaton = GlobAutomaton(["", f"*{escape(text)}", "**"])
    matches = automaton.first_matches([b"", f"x{text}".encode(), text[1:].encode()])
    assert matches.tolist() == [0, 1, 2]


def test_canonical_urls():
    assert (
        canonical_url(b"u:p@www.example.org.:8080/A//b/../%63/./")
        == b".www.example.org/a/c/"
    )
    assert (
        canonical_url(b"example.org")
        == canonical_url(b"example.org/..")
        == b".example.org/"
    )


def test_sample_verdicts_match_reference_sql(spark, corpus_dir):
    expected = support.run_reference_sql(
        "url_verdicts", pages=support.read_sample_table("pages")
    )
    assert_same_rows(queries.url_verdicts(spark, corpus_dir).drop("glob"), expected)


@pytest.mark.parametrize("states", [MAX_AUTOMATON_STATES, 200])
def test_classifies_edge_case_urls_with_single_or_multiple_automata(spark, states):
    pages_df = support.make_df(
        spark, [(None, url) for url in [*CASES, *CASES]], PAGES_SCHEMA
    )
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS rule", "3 AS verdict")
    rows = collect(classify_urls(pages_df, SITE_RULES, automaton_states=states))
    support.assert_extra_columns_intact(rows)
    assert len(rows) == 2 * len(CASES)
    for row in rows:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == CASES[
            row["url"]
        ]
        assert bool(row["glob"]) == (row["verdict"] == "block" and not row["rule"])
    assert classify_urls(pages_df.limit(0)).collect() == []


def test_block_rule_takes_precedence_at_equal_length(spark):
    rules = [SiteRule("allow", "A.net"), SiteRule("block", "net", "/xy")]
    pages_df = support.make_df(spark, [(1, "http://a.net/xy")], PAGES_SCHEMA)
    assert classify_urls(pages_df, rules, []).select("rule", "verdict").first() == (
        "net/xy",
        "block",
    )
    with pytest.raises(ValueError, match="Not a verdict"):
        SiteRule("deny", "net")
