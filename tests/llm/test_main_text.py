"""Tests for main text extraction on synthetic page layouts and the sample corpus."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldhouse.llm import queries
from fieldhouse.llm.main_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from tests.llm import support
from tests.support.compare import collect


def make_sentences(seed, num_words):
    return " ".join(support.prose(seed, num_words).split())


def wrap_in_tags(tag, texts):
    return "".join(f"<{tag}>{text}</{tag.split()[0]}>" for text in texts)


BLOCKS = [
    "Title",
    "Short.",
    make_sentences(1, 90),
    "Ok.",
    make_sentences(2, 40),
    make_sentences(3, 300),
    "End.",
]
TITLE = wrap_in_tags("h1", BLOCKS[:1])
BODY = wrap_in_tags("p", BLOCKS[1:])
LINKS = "<ul>" + wrap_in_tags("li", ['<a href="/x">Some other page</a>'] * 5) + "</ul>"
NOTICE = make_sentences(4, 25)
CHATTER = wrap_in_tags("p", [make_sentences(5, 400), make_sentences(6, 400)])
TAGS = "p li td a h1 main article nav div html svg".split()
TAG_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
TAG_FRAGMENTS += [
    "some words ",
    "<",
    "&#x110000;",
    "<![",
    "<!--",
    "<div class",
    "<br/>",
    "\x00",
]
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{TITLE}{BODY}"
    f"</article><section id=comments><article>{CHATTER}</article></section></main>"
    f"<aside>{CHATTER}</aside><footer>{NOTICE}</footer>",
    "named": f"<body class=sidebar><div class=cookieBar>{NOTICE}</div><div class='post tag-social'>"
    f"{TITLE}<div class=share>Share this</div>{BODY}<div class=comment-list>{CHATTER}</div></div>",
    "unnamed": f"<div class=a>{LINKS}</div><div class=b><p>{NOTICE}</p></div><div class=c>{TITLE}"
    f"{BODY}</div><div class=d>{wrap_in_tags('div', [f'<b>Reader</b><p>{NOTICE}</p>'] * 4)}</div>"
    f"<div class=e>{NOTICE}</div>",
    "no classes": f"<div>{LINKS}</div><div>{TITLE}{BODY}</div><div>{LINKS}</div><div>Imprint</div>",
    "flat": f"{LINKS}{TITLE}{BODY}{LINKS}<div>Imprint</div>",
    "divs as paragraphs": f"<div>{LINKS}</div><div>{wrap_in_tags('div', BLOCKS)}</div><div>Imprint</div>",
    "title outside": f"{LINKS}<div>{TITLE}<div class=text>{BODY}</div></div><div>{NOTICE}</div>",
    "sections": f"{LINKS}<div>{TITLE}<section>{wrap_in_tags('p', BLOCKS[1:4])}</section>"
    f"<section>{wrap_in_tags('p', BLOCKS[4:])}</section></div>",
    "table": f"<table><tr><td>{LINKS}<td>{'<br><br>'.join(BLOCKS)}<tr><td>Imprint</table>",
    "form around all": f"<form><div class=menu>{LINKS}</div><div>{TITLE}{BODY}</div></form>",
    "interrupted": f"<article><header>{TITLE}<p>By someone</header>{wrap_in_tags('p', BLOCKS[1:3])}"
    f"<div class=ad>{NOTICE}</div><form>{NOTICE}<input></form><p hidden>{NOTICE}</p>{LINKS}"
    f"<script>let p = '</p><p>no';</script>{wrap_in_tags('p', BLOCKS[3:])}"
    f"<article>{CHATTER}</article></article>",
    "unclosed": f"<head><title>Site</title><body><nav>{LINKS}</nav>{TITLE}"
    f"<p><b>{'<p>'.join(BLOCKS[1:])}",
    "body outside the article": f"<article>{TITLE}{wrap_in_tags('p', BLOCKS[1:2])}</article>"
    f"<div class=story>{wrap_in_tags('p', BLOCKS[2:])}</div>{LINKS}<div>Imprint</div>",
    "body outside main": f"<main>{TITLE}{wrap_in_tags('p', BLOCKS[1:2])}</main>{LINKS}"
    f"<div class=story>{wrap_in_tags('p', BLOCKS[2:])}</div><div>Imprint</div>",
    "sibling articles": f"{LINKS}<article>{TITLE}{wrap_in_tags('p', BLOCKS[1:4])}</article>"
    f"{wrap_in_tags('article', [wrap_in_tags('p', BLOCKS[4:6]), wrap_in_tags('p', BLOCKS[6:])])}<div>Imprint</div>",
    "unlike sibling articles": f"<article class=one>{TITLE}{wrap_in_tags('p', BLOCKS[1:4])}</article>"
    f"<article class=two>{wrap_in_tags('p', BLOCKS[4:])}</article>{LINKS}<article>Imprint</article>",
    "sparse end of an article": f"<article>{TITLE}{BODY}<div>{LINKS}Imprint</div></article>",
    "section named like a frame": f"<article>{TITLE}{wrap_in_tags('p', BLOCKS[1:3])}"
    f"<section id=social-impact>{wrap_in_tags('h2', BLOCKS[3:4])}{wrap_in_tags('p', BLOCKS[4:6])}</section>"
    f"<div class=social-icons>Follow us</div>{wrap_in_tags('p', BLOCKS[6:])}</article>",
    "post in a widget": f"<div>Site</div><div class='widget Blog'>{wrap_in_tags('p', BLOCKS)}</div>",
    "legal text": f"{LINKS}<div class=legal-text>{wrap_in_tags('p', BLOCKS)}</div>",
    "teaser in a header": f"<article><header>{wrap_in_tags('h2', BLOCKS[:2])}<p>By someone"
    f"{wrap_in_tags('p', BLOCKS[2:3])}</header>{wrap_in_tags('p', BLOCKS[3:])}</article>",
    "foreign comments": f"<div>{TITLE}{BODY}</div><div id=disqus_thread>{CHATTER}</div>"
    f"<section id=kommentare>{CHATTER}</section>",
    "deep": "<div>" * 20_000 + TITLE + BODY + "</span>" * 20_000,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize("threshold", [0, np.inf])
@pytest.mark.parametrize("layout", ["no classes", "flat", "table", "unnamed"])
def test_extraction_depends_on_cluster_threshold(monkeypatch, layout, threshold):
    monkeypatch.setattr(
        "fieldhouse.llm.main_text.cluster_threshold", lambda _: threshold
    )
    assert main_text(LAYOUTS[layout]).split("\n") != BLOCKS


def test_keeps_inline_text_with_boilerplate_class_names():
    page = '<p>The <span class="search-term">quick</span> fox and <a href=x class=related>dog</a>.'
    assert main_text(page) == "The quick fox and dog."


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=30))
def test_smoothing_and_clustering_match_reference(values):
    kernel = {offset: np.exp(-offset * offset / 2) for offset in range(-3, 4)}
    sums = [
        sum(kernel.get(i - j, 0) * v for j, v in enumerate(values))
        for i in range(len(values))
    ]
    assert smooth(np.array(values)) == pytest.approx(
        np.array(sums) / sum(kernel.values())
    )
    sorted_values = np.sort([0, *values])
    splits = [np.split(sorted_values, [i]) for i in range(1, len(sorted_values))]
    inertia = {
        (low.mean() + high.mean()) / 2: low.var() * len(low) + high.var() * len(high)
        for low, high in splits
        if 2 * low.mean() < high.mean()
    }
    best = [
        midpoint
        for midpoint in inertia
        if inertia[midpoint] <= min(inertia.values()) + 1e-9
    ]
    assert cluster_threshold(np.array(values)) in map(pytest.approx, best)


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_keeps_dense_text_outside_largest_container(tag):
    blocks = [make_sentences(seed, 60) for seed in range(12)]
    page = wrap_in_tags(tag, [TITLE + wrap_in_tags("p", blocks[:10])]) + LINKS
    page += f"<div class=rest>{wrap_in_tags('p', blocks[10:])}</div>{LINKS}"
    assert main_text(page).split("\n") == ["Title", *blocks]


def test_keeps_all_text_when_page_has_no_boilerplate():
    page = "".join(
        f"<div class=part{n}>{wrap_in_tags('p', [NOTICE] * 3)}</div>"
        for n in range(500)
    )
    assert main_text(page).split("\n") == [NOTICE] * 1500


def test_handles_html_entities_inline_markup_and_whitespace():
    page = "<article><p>  A&amp;B &lt;i&gt;\n\tcaf&#233;&nbsp; un<b>bro</b>ken "
    page += "<a href=x>link</a><!-- no --><ul><li>one<li><a href=x>two</a></ul>"
    page += "<![odd]><table><tr><td>cell</table>"
    assert main_text(page) == "A&B <i> café unbroken link\none\ntwo\ncell"


def test_smoothing_moves_short_line_between_dense_lines_into_upper_cluster():
    smoothed = smooth(np.array([1, 0, 1, 0, 0, 0, 20, 22, 1, 19, 21, 0, 0, 0, 1]))
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        6,
        7,
        8,
        9,
        10,
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TAG_FRAGMENTS), max_size=40))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line == line.strip() != "" for line in text.split("\n"))


def test_sample_page_text_matches_article_content(spark, corpus_dir):
    pages = {
        row["page_id"]: row for row in support.read_sample_table("pages").to_pylist()
    }
    for row in queries.page_texts(spark, corpus_dir).collect():
        page = pages.pop(row.page_id)
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected = "\n".join(filter(None, blocks))
        assert row[1:] == (page["url"], expected, len(expected))
    assert not pages


def test_handles_edge_case_rows(spark):
    rows = [
        *support.make_edge_case_rows()[:7],
        (None, LINKS),
        (9, LAYOUTS["flat"]),
        (9, LAYOUTS["flat"]),
    ]
    pages = support.make_df(spark, rows, "page_id bigint, html string").selectExpr(
        "*", "0 AS text"
    )
    extracted = collect(extract_main_text(pages))
    support.assert_extra_columns_intact(extracted)
    assert len(extracted) == len(rows)
    overrides = {LINKS: "", LAYOUTS["flat"]: "\n".join(BLOCKS)}
    for row in extracted:
        assert row["text"] == overrides.get(
            row["html"], " ".join((row["html"] or "").split())
        )
    assert extract_main_text(pages.limit(0)).collect() == []
