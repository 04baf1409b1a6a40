"""Generated web pages whose main text is known, to train the extraction on.

The pages vary in markup, names, order and length. Their text is filler that
only tells its role, as nothing but amounts of text is learned from it.
"""

from __future__ import annotations

from random import Random

MAIN_LETTER, OTHER_LETTER = "m", "o"


class _Page:
    def __init__(self, seed: int):
        self.r = Random(seed)
        # Some sites name their elements after nothing.
        self.plain_names = self.r.random() < 0.25

    def words(self, letter: str, least: int, most: int) -> str:
        n = self.r.randint(least, most)
        return " ".join(letter * self.r.randint(2, 9) + self.r.choice(["", "", "", "", "", "", ",", "."]) for _ in range(n))

    def wrap(self, inner: str, tags: list[str], names: list[str]) -> str:
        tag, name = self.r.choice(tags), self.r.choice(names)
        if self.plain_names:
            name = f"x{self.r.randint(1, 99)}"
        return f'<{tag} {self.r.choice(["class", "id", "class"])}="{name}">{inner}</{tag}>'

    def links(self, least: int, most: int) -> str:
        items = [f'<a href="/">{self.words(OTHER_LETTER, 1, 4)}</a>' for _ in range(self.r.randint(least, most))]
        return f"<ul>{''.join(f'<li>{i}</li>' for i in items)}</ul>" if self.r.random() < 0.8 else " ".join(items)

    def menu(self) -> str:
        return f"<nav>{self.links(3, 12)}</nav>" if self.r.random() < 0.6 else self.wrap(self.links(3, 12), ["div"], ["menu", "navbar", "main-nav", "breadcrumbs"])

    def header(self) -> str:
        inner = f"<h1>{self.words(OTHER_LETTER, 1, 5)}</h1><p>{self.words(OTHER_LETTER, 2, 9)}</p>"
        return f"<header>{inner}</header>" if self.r.random() < 0.6 else self.wrap(inner, ["div"], ["header", "masthead", "site-header", "top banner"])

    def footer(self) -> str:
        inner = self.r.choice(["&copy; ", ""]) + self.words(OTHER_LETTER, 3, 30) + self.r.choice(["", self.links(2, 8)])
        return f"<footer>{inner}</footer>" if self.r.random() < 0.7 else self.wrap(inner, ["div"], ["footer", "site-footer", "copyright"])

    def advert(self) -> str:
        return self.wrap(self.words(OTHER_LETTER, 3, 40), ["div", "aside", "section"], ["ad", "ads", "advert", "sponsored", "promo-box", "ad-slot"])

    def notice(self) -> str:
        inner = f"<p>{self.words(OTHER_LETTER, 5, 50)}</p>"
        return self.wrap(inner, ["div", "section"], ["cookie-notice", "notice", "alert", "newsletter", "consent", "popup"])

    def sidebar(self) -> str:
        inner = f"<h3>{self.words(OTHER_LETTER, 1, 4)}</h3>" + self.r.choice([self.links(3, 10), f"<p>{self.words(OTHER_LETTER, 8, 60)}</p>"])
        return f"<aside>{inner}</aside>" if self.r.random() < 0.6 else self.wrap(inner, ["div"], ["sidebar", "widget", "related", "side-rail"])

    def form(self) -> str:
        return f'<form action="/"><label>{self.words(OTHER_LETTER, 1, 6)}</label><input name="q"><p>{self.words(OTHER_LETTER, 1, 20)}</p></form>'

    def comments(self) -> str:
        each = [f'<div class="comment"><p>{self.words(OTHER_LETTER, 4, 90)}</p></div>' for _ in range(self.r.randint(1, 8))]
        return self.wrap(f"<h3>{self.words(OTHER_LETTER, 1, 2)}</h3>" + "".join(each), ["div", "section", "ol"], ["comments", "comment-list", "responses discussion", "replies"])

    def article(self) -> str:
        title = f"<{(h := self.r.choice(['h1', 'h1', 'h2']))}>{self.words(MAIN_LETTER, 1, 14)}</{h}>" if self.r.random() < 0.9 else ""
        kind = self.r.random()
        if kind < 0.35 and self.r.random() < 0.3:
            title = f"<header>{title}</header>"
        blocks = []
        for _ in range(self.r.choice([1, 1, 2, 3, 5, 8, 13, 30])):
            text = self.words(MAIN_LETTER, 1, self.r.choice([3, 20, 120, 300]))
            kinds = ["<p>%s</p>"] * 12 + ["<h2>%s</h2>", "<blockquote>%s</blockquote>", "<ul><li>%s</li></ul>", "<p><b>%s<br>", "<pre>%s</pre>", "<div>%s</div>", "<table><tr><td>%s</td></tr></table>"]
            blocks.append(self.r.choice(kinds) % text)
        extras = [self.advert, self.sidebar, self.form, self.comments, self.notice]
        for extra in self.r.sample(extras, self.r.choice([0, 0, 0, 1, 2])):
            at = len(blocks) if extra == self.comments else self.r.randint(0, len(blocks))
            blocks.insert(at, extra())
        inner = title + "".join(blocks)
        if kind < 0.35:
            return f"<article>{inner}</article>"
        if kind < 0.6:
            return inner
        if kind < 0.7:
            return f"<div>{inner}</div>"
        return self.wrap(inner, ["div", "div", "section", "main"], ["content", "post", "entry-content", "article-body", "story", "main-text"])

    def html(self) -> str:
        before = [f() for f in (self.header, self.menu, self.notice, self.advert, self.sidebar, self.form) if self.r.random() < 0.45]
        after = [f() for f in (self.comments, self.sidebar, self.advert, self.menu, self.notice) if self.r.random() < 0.3]
        self.r.shuffle(before)
        footer, layout = self.footer() if self.r.random() < 0.8 else "", self.r.random()
        if layout < 0.15:
            cells = ["".join(before), self.article(), "".join(after)]
            rows = "".join(f"<td>{cell}</td>" for cell in cells if cell)
            body = f"<table><tr>{rows}</tr></table>{footer}"
        else:
            body = "".join([*before, self.article(), *after, footer])
        if self.r.random() < 0.1:
            body = f'<form action="/" method="post">{body}</form>'
        for _ in range(self.r.choice([0, 0, 1, 2])):
            body = f'<div class="{self.r.choice(["wrapper", "container", "page", "row"])}">{body}</div>'
        return f"<html><head><title>t</title></head><body>{body}</body></html>"


def example_pages(count: int) -> list[str]:
    """The same pages for the same count."""
    return [_Page(seed).html() for seed in range(count)]
