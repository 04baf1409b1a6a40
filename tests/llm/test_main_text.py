from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hostlens.llm.main_text import choose_nodes, extract_main_text, main_texts, train_extractor
from hostlens.llm.page_layouts import MAIN_LETTER, _Page
from hostlens.llm.page_tree import Forest, PageTree, read_page

STORY = [f"Paragraph {i} of the made-up story goes on, and on, with many words about nothing in particular." for i in range(6)]


def page(inner):
    return (
        "<html><head><title>T</title><script>var a='<p>x</p>';</script></head><body><nav><ul><li><a href=/>Home</a></li><li><a href=/>News</a></li></ul></nav>"
        f"{inner}<footer>&copy; Somebody</footer></body></html>"
    )


def test_known_pages(spark):
    body = "".join(f"<p>{p}</p>" for p in STORY)
    comments = '<div class="comments"><div class="comment"><p>First! I agree with all that.</p></div></div>'
    cases = {
        1: (page(f"<article><h1>The &amp; Title</h1>{body}</article>"), ["The & Title", *STORY]),
        2: (page(f'<div class="content"><h1>Title</h1>{body}{comments}</div><div class="sidebar"><h3>Related</h3><ul><li><a href=/>One</a></li></ul></div>'), ["Title", *STORY]),
        3: (page(f'<article><p>{STORY[0]}<p><b>{STORY[1]}<br><p>a  b\n c<script>no()</script><!-- no --></article>'), [*STORY[:2], "a b c"]),
        4: (None, []),
        5: ("", []),
        6: ("<nav><a href=/>x</a></nav>", []),
    }
    df = spark.createDataFrame([(i, "u", h, "extra") for i, (h, _) in cases.items()], "page_id long, url string, html string, text string")
    got = {x["page_id"]: x for x in extract_main_text(df).collect()}
    for i, (_, blocks) in cases.items():
        assert got[i]["text"] == "\n".join(blocks), i
        assert got[i]["n_chars"] == len(got[i]["text"])
    assert extract_main_text(df.limit(0)).count() == 0


def test_layouts_not_trained_on():
    trees = [read_page(_Page(seed).html()) for seed in range(10**6, 10**6 + 300)]
    texts = main_texts(train_extractor(), trees)
    right = sum(text == "\n".join(b for b in t.text if b and MAIN_LETTER in b) for text, t in zip(texts, trees))
    assert right >= 0.85 * len(trees)


def test_broken_and_deep_pages():
    deep = "<div>" * 3000 + "text" + "</div>" * 10
    assert len(main_texts(train_extractor(), [read_page(h) for h in (deep, "<<<>", "</p></div>", "a & b &#0; &bogus;", "<p" * 50)])) == 5


def test_unclosed_elements_hide_no_text():
    def texts(html):
        return [t for t in read_page(html).text if t]

    assert texts("<html><head><title>T</title><meta charset=utf-8><body><p>one</p><p>two</p></body></html>") == ["one", "two"]
    assert texts("<head><title>T<body><p>one") == ["one"]
    for tag in ("button", "select", "noscript", "iframe", "object", "video", "textarea"):
        assert texts(f"<div><{tag}>unseen</div><p>one</p>") == ["one"], tag
        assert texts(f"<body><{tag}>unseen<p>one</p><p>two</p></body>") == ["one", "two"], tag
        assert texts(f"<div><{tag}><p>unseen</p></{tag}>one</div>") == ["one"], tag
    for tag in ("svg", "math", "iframe"):
        assert texts(f'<p>one <{tag} class="x"/>two</p><p>three</p>') == ["one two", "three"], tag
    assert texts("<p><svg/>one<svg><text>unseen</text></svg></p>") == ["one"]
    assert texts("<button>a<p>one</p><button>b</button>") == ["one"]


@pytest.mark.parametrize("blocks", [5, 12])
@pytest.mark.parametrize(
    "layout",
    [
        '<body class="single has-sidebar menu-open">{nav}<div class="content">{story}</div>{footer}</body>',
        '<body class="header-fixed footer-dark cookie-notice-set">{nav}<article>{story}</article>{footer}</body>',
        '<body><form action="/" method="post">{nav}<div class="content">{story}</div>{footer}</form></body>',
        '<body>{nav}<table><tr><td><ul><li><a href="/">One</a></li><li><a href="/">Two</a></li></ul></td><td>{story}</td></tr></table>{footer}</body>',
        "<body><table><tr><td>{story}</td></tr></table></body>",
        "<body>{nav}{story}{footer}</body>",
        "<body>{story}</body>",
        "<body>{nav}<div>{story}</div>{footer}</body>",
        "<body>{nav}<article><header>{title}</header>{text}</article>{footer}</body>",
    ],
)
def test_ordinary_layouts_keep_the_whole_article(layout, blocks):
    paragraphs = [f"Paragraph {i} of the made-up story goes on, and on, with many words about nothing in particular." for i in range(blocks)]
    title, text = "<h1>The title of it</h1>", "".join(f"<p>{p}</p>" for p in paragraphs)
    nav = '<nav><ul><li><a href="/">Home</a></li><li><a href="/">News</a></li></ul></nav>'
    html = layout.format(nav=nav, title=title, text=text, story=title + text, footer="<footer>&copy; Somebody</footer>")
    assert main_texts(train_extractor(), [read_page(f"<html>{html}</html>")]) == ["\n".join(["The title of it", *paragraphs])]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.floats(-4, 4)), min_size=1, max_size=8))
def test_no_consistent_choice_is_likelier(nodes):
    """Against all choices in which nothing below a rejected node is kept."""
    tree = PageTree()
    for at, (above, _) in enumerate(nodes):
        tree.add(min(above, at - 1), "div")
    odds = np.array([value for _, value in nodes])

    def likelihood(kept):
        return sum(-np.logaddexp(0, -o) if k else -np.logaddexp(0, o) for k, o in zip(kept, odds))

    consistent = [kept for kept in product([False, True], repeat=len(nodes)) if all(not k or p < 0 or kept[p] for k, p in zip(kept, tree.parent))]
    assert likelihood(choose_nodes(Forest([tree]), odds)) == pytest.approx(max(map(likelihood, consistent)))
    assert tuple(choose_nodes(Forest([tree]), odds)) in consistent
