"""Labelled training pages: articles of random words laid out in the ways that web pages commonly are.

Only the layout carries information, so the words are random syllables. Each
page mixes a main text with menus, headers, sidebars, notices, adverts, forms,
reader comments and footers, in changing order, nesting and markup.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Words that sites put into ``class`` and ``id`` of each kind of page part.
NAMES = {
    "main": "content post entry article story body text main page-content post-body article-body entry-content single",
    "menu": "nav menu navbar navigation breadcrumbs breadcrumb topbar links pagination pager tabs toc skip",
    "header": "header masthead top branding site-header logo tagline banner hero-top",
    "sidebar": "sidebar aside side widget related recommended popular trending more-stories teaser rail",
    "notice": "cookie cookies consent notice gdpr alert message banner popup modal overlay paywall disclaimer",
    "advert": "ad ads advert advertisement sponsored sponsor promo promotion adsense banner-ad commercial partner",
    "form": "newsletter subscribe signup search login contact-form form share social",
    "comments": "comments comment comment-list replies reply responses discussion disqus reader-comments feedback",
    "footer": "footer site-footer bottom copyright legal credits colophon foot",
}
_TAGS = {"menu": "nav", "header": "header", "sidebar": "aside", "footer": "footer", "form": "form", "comments": "section"}
_SYLLABLES = "ba ke lo mi nu ra se ti vo za che dri fla gro plu ska tre wen pon lis".split()


class _Page:
    """One page under construction: its markup and the texts of its main blocks."""

    def __init__(self, seed: int):
        self.pick = random.Random(seed)
        self.main: set[str] = set()

    def words(self, least: int, most: int) -> str:
        """A capitalised run of random words, sometimes with marks between them."""
        count = self.pick.randint(least, most)
        mark = self.pick.choice(["", "", "", "", ",", "!!", "***", " |"])
        words = ["".join(self.pick.choices(_SYLLABLES, k=self.pick.randint(1, 4))) for _ in range(count)]
        words = [w + mark if self.pick.random() < 0.3 else w for w in words]
        return " ".join(words).capitalize() + self.pick.choice([".", ".", ".", "", "!", "?"])

    def named(self, kind: str, inner: str, tag: str | None = None) -> str:
        """``inner`` in an element that tells its kind by tag, by name or by both."""
        name = self.pick.choice(NAMES[kind].split())
        tag = tag or (_TAGS.get(kind, "div") if self.pick.random() < 0.5 else "div")
        plain = tag != "div" and self.pick.random() < 0.5
        return f"<{tag}>{inner}</{tag}>" if plain else f'<{tag} {self.pick.choice(["class", "class", "id"])}="{name}">{inner}</{tag}>'

    def block(self, tag: str, least: int, most: int, main: bool) -> str:
        text = self.words(least, most)
        if main:
            self.main.add(text)
        inner = text
        if self.pick.random() < 0.15:
            inner = f"<b>{text}</b>"
        elif self.pick.random() < 0.15:
            first, _, rest = text.partition(" ")
            inner = f'<a href="/x">{first}</a> {rest}'
        return f"<{tag}>{inner}</{tag}>"

    def links(self) -> str:
        items = "".join(f'<li><a href="/x">{self.words(1, 3)}</a></li>' for _ in range(self.pick.randint(2, 8)))
        return f"<ul>{items}</ul>"

    def part(self, kind: str) -> str:
        """One part of the page that is not main text."""
        if kind == "menu":
            return self.named(kind, self.links())
        if kind == "comments":
            said = "".join(self.named(kind, self.block("p", 3, 60, False), "div") for _ in range(self.pick.randint(1, 4)))
            return self.named(kind, self.block("h3", 1, 3, False) + said)
        if kind == "form":
            return self.named(kind, f"<label>{self.words(1, 4)}</label><input><p>{self.words(3, 15)}</p>")
        if kind == "footer":
            return self.named(kind, f"&copy; {self.words(2, 12)}" + (self.links() if self.pick.random() < 0.4 else ""))
        if kind == "sidebar" and self.pick.random() < 0.5:
            return self.named(kind, self.block("h3", 1, 4, False) + self.links())
        inner = self.words(2, 30) if self.pick.random() < 0.5 else self.block("p", 3, 50, False)
        return self.named(kind, inner)

    def article(self) -> str:
        """The main text, sometimes with foreign parts inside."""
        title = self.block("h1", 1, 12, True)
        parts = [f"<header>{title}</header>" if self.pick.random() < 0.2 else title]
        for _ in range(self.pick.choice([1, 2, 3, 5, 8, 14])):
            kind = self.pick.choices(["p", "h2", "li", "blockquote", "td", "pre", "div"], [20, 2, 2, 1, 1, 1, 2])[0]
            least, most = self.pick.choice([(1, 4), (5, 40), (30, 120)])
            block = self.block(kind, least, most, True)
            parts.append({"li": f"<ul>{block}</ul>", "td": f"<table><tr>{block}</tr></table>"}.get(kind, block))
        for kind in ("advert", "sidebar", "form", "menu", "notice"):
            if self.pick.random() < 0.12:
                parts.insert(self.pick.randint(1, len(parts)), self.part(kind))
        if self.pick.random() < 0.15:
            parts.append(self.part("comments"))
        inner = "".join(parts)
        style = self.pick.random()
        if style < 0.45:
            return f"<article>{inner}</article>"
        if style < 0.6:
            return f"<main>{inner}</main>"
        return self.named("main", inner, self.pick.choice(["div", "div", "section", "article", "main"]))

    def html(self) -> str:
        def some(*kinds: str) -> str:
            return "".join(self.part(kind) for kind in kinds if self.pick.random() < 0.5)

        before = some("notice", "header", "menu", "advert", "sidebar", "form")
        after = some("advert", "comments", "sidebar", "form", "menu", "notice", "footer")
        inner = before + self.article() + after
        if self.pick.random() < 0.3:
            inner = f'<div class="{self.pick.choice(["wrapper", "container", "page", "site"])}">{inner}</div>'
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{inner}</body></html>"


def labelled_pages(count: int) -> Iterator[tuple[str, set[str]]]:
    """``count`` pages, always the same ones: the markup of each and the texts of its main blocks."""
    for seed in range(count):
        page = _Page(seed)
        yield page.html(), page.main
