"""Tests for HTML parsing, tree alignment and main text extraction. The pages are synthetic."""

import html
import re
from collections import Counter
from random import Random

import pytest

from tests.llm.support import (
    row_multiset,
    executed_plan,
    pages,
    prose,
    sql_row_multiset,
    with_conflicting_columns,
)
from tests.support import dataset_path
from tickloom.llm.html.alignment import Part, Slot, match_trees
from tickloom.llm.html.dom import parse_page
from tickloom.llm.html.extraction import extract_main_text
from tickloom.llm.html.wrapper import extract_site_texts
from tickloom.llm.queries import page_texts


def extract(*sources):
    return extract_site_texts([parse_page(source) for source in sources])


def story(number):
    return [
        prose(100 * number + block, 5 if block == 0 else 30)
        for block in range(3 + number % 3)
    ]


def unmarked_page(number):
    """Build a page with no markup to distinguish the article from long terms or varying teasers."""
    headline, *paragraphs = story(number)
    return (
        "<div><div>Offer of the week</div></div>" * (number % 2)
        + f"<div><ul><li><a href=/>Home</a><li><a href=/{number}>Page {number}</a></ul></div>"
        + f"<div><h1>{headline}</h1><div><p>{'<p>'.join(paragraphs)}<p>Follow us!</div></div>"
        + f"<div><h3>{prose(-number - 1, 6)}</h3></div>"
        + f"<table><tr><td>{prose(7777, 300)}</table>"
    )


def test_query_extracts_article_from_every_sample_page(spark):
    expected = Counter()
    for page_id, url, source in sql_row_multiset(
        "SELECT page_id, url, html FROM pages"
    ):
        article = re.search("<article>.*</article>", source, re.DOTALL)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, url, text, len(text)] += 1
    texts_df = page_texts(spark, dataset_path("sf0.01"))
    assert len(re.findall(r"\bExchange", executed_plan(texts_df))) == 1
    assert row_multiset(texts_df) == expected


def test_learns_template_from_other_pages():
    assert prose(7777, 300) in extract(unmarked_page(0))[0]
    assert extract(*map(unmarked_page, range(6))) == [
        " ".join(story(n)) for n in range(6)
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>{0}</h1><p>{1}<p>{2}</div><div>{posts}</div>",
        "<div class=x><h1>{0}</h1><div>{1}</div><div>{2}</div></div><div class=y>{posts}</div>",
        "<div class=x><h1>{0}</h1><p>{1}</div><div>{offer}</div><div class=x><p>{2}</div>",
        "<table><tr><td>{offer}<td><h1>{0}</h1>{1}<br><br>{2}<tr><td>{posts}</table>",
        "<h1>{0}</h1><p>{1}<div class=z>{offer}</div><p>{2}",
    ],
)
def test_removes_unmarked_comments_and_rotating_ads(layout):
    def build_page(number):
        seeds = range(number, 40, 8)
        posts = (
            f"<div><b>{prose(seed, 1)}</b><p>{prose(seed, 25)}</div>" for seed in seeds
        )
        return layout.format(
            *story(number), posts="".join(posts), offer=f"Offer {number % 3}"
        )

    assert extract(*map(build_page, range(1, 9))) == [
        " ".join(story(n)[:3]) for n in range(1, 9)
    ]


@pytest.mark.parametrize("count", [1, 8])
@pytest.mark.parametrize(
    "layout",
    [
        "<form><div><a href=/>Home</a></div><div><h2>{0}</h2><p>{1}<p>{2}</div></form>",
        "<div class='page has-sidebar'><div><h2>{0}</h2><p>{1}<p>{2}</div><aside>Side</aside>",
        "<article class='post category-social tag-cookies'><h2>{0}</h2><p>{1}<p>{2}</article>",
        "<div><h1>{0}</h1><div class='text comments-open no-ads'><p>{1}<p>{2}</div></div>",
        "<header>Site</header><div><header class=entry-header><h1>{0}</h1></header><p>{1}<p>{2}",
        "<article><h1>{0}</h1><section id=social-life-of-bees><p>{1}<p>{2}</section></article>",
        "<article><h1>{0}</h1><article><p>{1}</article><article><p>{2}</article></article>",
        "<article><h1>{0}</h1><p>{1}<pre><span class=comment>{2}</span></pre></article>",
    ],
)
def test_keeps_article_with_boilerplate_like_markup(layout, count):
    articles = [story(number)[:3] for number in range(count)]
    assert extract(*(layout.format(*blocks) for blocks in articles)) == list(
        map(" ".join, articles)
    )


@pytest.mark.parametrize("count", [1, 8])
@pytest.mark.parametrize(
    "furniture",
    [
        "<section><article><p>{}</article></section>",
        "</article><article><h3><a href=/next>Next</a></h3><p>{}",
        "<ol class=commentlist><li>{}</ol>",
        "<div class=reply>{}</div>",
        "<div class=adslot>{}</div>",
        "<div class='ad no-border'>{}</div>",
        "<div role=alert>{}</div>",
        "<div style='DISPLAY: NONE'>{}</div>",
        "<span class=share-buttons>{}</span>",
    ],
)
def test_removes_varying_boilerplate_in_and_around_article(furniture, count):
    layout = (
        "<main><article><h1>{}</h1><p>{}<p>{}</p>" + furniture + "</article></main>"
    )
    articles = [story(number)[:3] for number in range(count)]
    sources = [
        layout.format(*blocks, prose(5000 + n, 30)) for n, blocks in enumerate(articles)
    ]
    assert extract(*sources) == list(map(" ".join, articles))


def test_boilerplate_only_page_returns_empty_text():
    assert extract("<form><p>Name<p>Password</form>") == [""]
    assert extract(f"<form><p>{prose(1)}</form><footer>Imprint</footer>") == [""]


def test_splits_skewed_host_and_processes_hosts_independently(spark):
    rows = [(n, f"https://Hot.test/{n}", unmarked_page(n)) for n in range(200)]
    df = pages(spark, [*rows, (200, "https://other.test/", "<p>Follow us!")])
    texts = dict(
        extract_main_text(df, cohort_pages=25).select("page_id", "text").collect()
    )
    assert texts == {n: " ".join(story(n)) for n in range(200)} | {200: "Follow us!"}


@pytest.mark.parametrize("tag", ["article", "div"])
def test_exact_and_near_duplicates_are_not_treated_as_template(tag):
    endings = ["", "", "one", "two", "three"]
    sources = [
        f"<{tag}><h1>Title</h1><p>{prose(1)}<p>{ending}</{tag}>" for ending in endings
    ]
    assert extract(*sources) == [
        f"Title {prose(1)} {ending}".strip() for ending in endings
    ]


@pytest.mark.parametrize(
    ("layout", "lead"),
    [
        ("<main><p>Lead<section><p>{}</section></main>", "Lead "),
        ("<p>Lead<div><p>{}</div>", "Lead "),
        ("<p>Notice<main><p>{}</main>", ""),
        ("<main><p>Notice<article><p>{}</article></main>", ""),
    ],
)
def test_keeps_text_adjacent_to_body_unless_outside_article(layout, lead):
    assert extract(layout.format(prose(1))) == [lead + prose(1)]


def test_removes_boilerplate_from_single_page():
    source = f"""<!doctype html><title>T</title><style>p{{}}</style><body><form>
        <header><h1>Site</h1></header><nav>Menu</nav><div id=cookieBar>Cookies</div>
        <div class="has-sidebar"><main><article><header><h1>Head</h1></header>
        <p>One <span class=ad>Buy</span> two<div class="share-box">Share</div>
        <h2 id=comments-in-code>Three</h2><ul><li>four<li><a href=x>five</a></ul>
        <p hidden>Hidden<table><tr><td>six<td>seven</table><footer>Tags</footer></article>
        <section id=comments><article><p>{prose(1, 500)}</article></section></main>
        <aside>Side</aside></div><form><label>Mail</label><button>Go</button></form></form>"""
    assert extract(source) == ["Head One two Three four five six seven"]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a&amp;lt;b &#233;&#x1F600; &nosuch; 1 < 2", "a&lt;b é😀 &nosuch; 1 < 2"),
        (
            "<P>un<B>bro</b>ken<br/>line\n\t end <p><b>next<p>last",
            "unbroken line end next last",
        ),
        ("a<script>x='</p><p>'</SCRIPT>b<!-- <p>c -->d<![odd]>e<?pi?>", "abde"),
        (
            '<p title="a>b">c</p></div>d<svg/>e<svg><text>f</text></svg><a href="',
            "c de",
        ),
        ("<b>" * 500 + "a<i><nav>b</i>c</nav>d", "a d"),
        ("<article class=has-comments><h1>a</h1></article><aside>b c d</aside>", "a"),
        ("<div>" * 5000 + "deep<p>er", "deep er"),
        ("&#" + "9" * 5000 + ";" + "<a " * 200_000, "\ufffd"),
    ],
    ids=[
        "references",
        "blocks",
        "invisible",
        "broken",
        "unclosed",
        "misnamed",
        "deep",
        "endless",
    ],
)
def test_parsing_matches_browser_behavior(source, text):
    assert extract(source) == [text]


def test_handles_random_malformed_markup():
    tags = "div p li ul td tr table article main nav h1 a b svg script".split()
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")] + [
        *'<>&"x',
        "<!--",
        "y z",
    ]
    sources = ["".join(Random(seed).choices(fragments, k=80)) for seed in range(600)]
    assert (
        sum(len(extract(*sources[start : start + 20])) for start in range(0, 600, 20))
        == 600
    )


def test_tree_matching_preserves_order_and_ancestry():
    def build_tree(node_type, label, *children):
        subtrees = [build_tree(node_type, *child) for child in children]
        return Part(label, [], subtrees) if node_type is Part else Slot(label, subtrees)

    page = build_tree(Part, "r", ("a", "x", "y"), "b", ("c", "z"))
    site = build_tree(Slot, "r", "b", ("a", "x", "y"), "c", ("d", "z"))
    matching = match_trees(page, site)
    assert matching.size == 5
    assert {
        page_idx: site_idx for page_idx, (site_idx, _) in matching.children.items()
    } == {0: 1, 2: 2}


def test_handles_edge_case_rows(spark):
    blocks = [prose(n, 10) for n in range(20_000)]
    long_html = "".join(
        f"<div>{text}</div>" if n % 2 else f"<p>{text}" for n, text in enumerate(blocks)
    )
    cases = [((1, "http://a.test/", "<p>same"), "same")] * 100 + [
        ((2, "http://a.test/", None), ""),
        ((3, "http://a.test/", ""), ""),
        ((None, None, "<p>no address"), "no address"),
        ((4, "relative", "<nav>only a menu</nav>"), ""),
        ((5, "http://a.test/long", long_html), " ".join(blocks)),
    ]
    texts_df = extract_main_text(
        with_conflicting_columns(pages(spark, [row for row, _ in cases]))
    )
    assert row_multiset(texts_df) == Counter((*row[:2], text) for row, text in cases)
    assert extract_main_text(pages(spark, [])).isEmpty()
