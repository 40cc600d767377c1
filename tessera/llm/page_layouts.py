"""Made-up web pages whose main text is known, to fit the extraction of it on.

A page mixes an article with what surrounds articles on the web, in changing
order, tags and depth. Most parts carry a name that is usual for them, some a
meaningless one or none, so that a model learns to go by structure as well.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

import numpy as np

# For each part of a page: the tags it comes in, and usual words of its class or id.
PARTS = {
    "article": ("article article main div div section td", "article content post entry story main body text blog page single"),
    "menu": ("nav nav ul div section", "nav menu navbar navigation breadcrumb tab pagination pager toolbar toc skip"),
    "header": ("header header div", "header masthead topbar banner logo brand branding site top"),
    "footer": ("footer footer div section", "footer copyright legal bottom colophon imprint foot"),
    "sidebar": ("aside aside div td section", "sidebar aside widget related recommended popular trending secondary rail archive tag"),
    "notice": ("div div section aside dialog", "cookie consent notice gdpr popup modal alert newsletter paywall overlay message warning disclaimer"),
    "advert": ("div div aside section", "ad ads advert advertisement sponsored sponsor promo promotion adsense adslot dfp commercial"),
    "form": ("form form div", "form search login subscribe signup contact register"),
    "comments": ("section div ol ul", "comment comments reply replies discussion disqus respond thread feedback"),
    "share": ("div ul p", "share social follow button tool print meta byline"),
}
PLAIN_NAMES = "row col container wrapper inner outer box block grid flex item left right center wrap area module".split()


@dataclass
class Page:
    """The ``html`` written so far, and for each block of text whether it is ``main`` text."""

    random: np.random.Generator
    html: list[str] = field(default_factory=list)
    main: list[bool] = field(default_factory=list)

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def any(self, words: str | list) -> Any:
        words = words.split() if isinstance(words, str) else words
        return words[self.random.integers(len(words))]

    def words(self, count: int) -> str:
        """So many words of random letters, most with the marks of sentences."""
        letters = self.random.integers(97, 123, (count, 9), np.uint8)
        lengths = self.random.integers(1, 10, count)
        marks = self.random.random(count) * self.any([1, 1, 1, 1, 1, 0.05]) + self.any([0] * 9 + [1])
        stop = self.any([".", ".", ".", ".", "!!", " |"])
        return " ".join(
            w[:n].tobytes().decode() + (stop if m > 0.9 else "," if m > 0.84 else "")
            for w, n, m in zip(letters, lengths, marks, strict=True)
        )

    def block(self, tag: str, count: int, main: bool, link: bool = False) -> None:
        """An element with one block of text, which may hold inline tags."""
        text = self.words(max(1, count))
        if link:
            text = f'<a href="/{self.words(1)}">{text}</a>'
        elif count > 8 and self.chance(0.2):
            text = f'<b>{text[:40]}</b>{text[40:]} <a href="/x">{self.words(2)}</a>'
        self.html.append(f"<{tag}>{text}</{tag}>")
        self.main.append(main)

    def open(self, part: str) -> str:
        """Start an element for ``part``; gives what ends it."""
        tags, names = PARTS[part]
        tag, name = self.any(tags), self.any(names)
        # Comments and lines like "share this" can read like an article; only their name tells them apart.
        if part not in ("comments", "share") and self.chance(0.25):
            name = "" if self.chance(0.5) else self.any(PLAIN_NAMES)
        if name and self.chance(0.4):
            name += self.any(["-", " ", "_"]) + self.any(PLAIN_NAMES)
        self.html.append(f'<{tag} {"id" if self.chance(0.25) else "class"}="{name}">' if name else f"<{tag}>")
        return f"</{tag}>"

    def links(self) -> None:
        """A list of links, or links in a row."""
        if self.chance(0.7):
            self.html.append("<ul>")
            for _ in range(self.random.integers(2, 12)):
                self.block("li", self.random.integers(1, 5), False, link=True)
            self.html.append("</ul>")
        else:
            self.html.append("".join(f'<a href="/">{self.words(1)}</a> ' for _ in range(self.random.integers(1, 9))))
            self.main.append(False)

    def beside(self, part: str) -> None:
        """One part that is not main text."""
        end = self.open(part)
        if part == "comments":
            self.block("h3", 2, False)
            for _ in range(self.random.integers(1, 9)):
                tag = self.any("li div article")
                self.html.append(f"<{tag}>")
                self.block(self.any("span div cite h4"), 2, False) if self.chance(0.7) else None
                for _ in range(self.random.integers(1, 3)):
                    self.block("p", int(self.random.lognormal(2.7, 1)), False)
                self.html.append(f"</{tag}>")
        elif part == "form":
            for _ in range(self.random.integers(1, 5)):
                self.block("p" if self.chance(0.5) else "div", self.random.integers(1, 6), False)
                self.html.append('<input name="x">')
        elif part in ("menu", "share") or self.chance(0.5) and part != "advert":
            if self.chance(0.3):
                self.block(self.any("h2 h3 h4 div"), self.random.integers(1, 5), False)
            self.links()
        elif self.chance(0.5):
            self.html.append(self.words(self.random.integers(1, 25)))
            self.main.append(False)
        else:
            for _ in range(self.random.integers(1, 4)):
                self.block(self.any("p p div h4"), int(self.random.lognormal(2, 1)), False)
        self.html.append(end)

    def article(self) -> None:
        """The main text, with a few parts in it that are not."""
        end = self.open("article")
        if self.chance(0.8):
            head = self.chance(0.2)
            self.html.append("<header>" if head else "")
            self.block(self.any("h1 h1 h2"), self.random.integers(1, 13), True)
            self.html.append("</header>" if head else "")
        if self.chance(0.15):
            self.beside("share")
        wrapped = self.chance(0.3)
        self.html.append(f'<div class="{self.any(PLAIN_NAMES + PARTS["article"][1].split())}">' if wrapped else "")
        middle, spread = self.random.lognormal(1, 2.2) + 1, self.any([0.7, 1.2, 2.5])
        for _ in range(int(min(60, self.random.lognormal(1.5, 1.3)))):
            kind = self.random.random()
            if kind < 0.82:
                self.block("p", int(min(2000, self.random.lognormal(np.log(middle), spread))) + 1, True)
            elif kind < 0.87:
                self.block(self.any("h2 h3 h4"), self.random.integers(1, 9), True)
            elif kind < 0.91:
                tag = self.any("ul ol")
                self.html.append(f"<{tag}>")
                for _ in range(self.random.integers(2, 8)):
                    self.block("li", self.random.integers(1, 20), True)
                self.html.append(f"</{tag}>")
            elif kind < 0.94:
                self.html.append("<table>")
                for _ in range(self.random.integers(1, 5)):
                    self.html.append("<tr>")
                    for _ in range(3):
                        self.block("td", self.random.integers(1, 4), True)
                    self.html.append("</tr>")
                self.html.append("</table>")
            elif kind < 0.97:
                self.block(self.any("blockquote pre figcaption"), self.random.integers(3, 40), True)
            else:
                self.beside(self.any("advert share sidebar notice form"))
        if True not in self.main:
            self.block("p", int(middle) + 1, True)
        self.html.append("</div>" if wrapped else "")
        self.html.append(end)


def made_up_page(random: np.random.Generator) -> Page:
    """A page with an article and any of the other parts around it."""
    page = Page(random)
    page.html.append('<!DOCTYPE html><html><head><title>x</title><script>var a = "<p>";</script></head><body>')
    depth = random.integers(0, 4)
    page.html += [f'<div class="{page.any(PLAIN_NAMES)}">' if page.chance(0.7) else "<div>"] * depth
    for part in ("header", "menu", "notice", "advert", "sidebar", "form"):
        if page.chance(0.7 if part == "menu" else 0.35):
            page.beside(part)
    page.article()
    for part in ("share", "comments", "advert", "sidebar", "menu", "notice", "form", "footer"):
        if page.chance(0.75 if part == "footer" else 0.3):
            page.beside(part)
    page.html += ["</div>"] * depth
    page.html.append("</body></html>")
    return page
