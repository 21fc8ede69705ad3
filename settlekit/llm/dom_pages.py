"""Made-up web pages whose main text is known, to train the page extractor on.

Pages combine article bodies with menus, headers, footers, sidebars, notices, adverts, forms
and reader comments in many layouts. Elements of the main text carry the attribute ``MARK``,
which the extractor never uses as a feature.
"""

from __future__ import annotations

import random

MARK = "data-main-text"

BODIES = ["article", 'div class="content"', 'div class="post-body"', "main", 'div id="story"', 'section class="entry"', "div", 'div class="article-text"']
CLUTTER = {
    "links": ['nav', 'div class="menu"', 'ul class="nav-links"', 'div class="related"', 'aside class="sidebar"', 'div id="breadcrumbs"', 'div class="tags"', 'div class="share"'],
    "line": ["header", "footer", 'div class="ad"', 'div class="advert"', 'div class="cookie-notice"', 'div class="banner"', 'div id="footer"', 'div class="copyright"', 'div class="promo"', 'p class="notice"', "aside"],
    "comments": ['div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div class="replies"'],
    "form": ["form", 'div class="newsletter"', 'div class="login"'],
}


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choice("aeiourstnlmdhc") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(w + rng.choice([".", ",", "", "", "", "", ""]) for w in words).capitalize() + "."


def _element(opening: str, inside: str, mark: bool = False) -> str:
    return f"<{opening}{f' {MARK}=1' if mark else ''}>{inside}</{opening.split()[0]}>"


def _clutter(rng: random.Random) -> str:
    kind = rng.choices(list(CLUTTER), [4, 5, 2, 1])[0]
    opening = rng.choice(CLUTTER[kind])
    if kind == "links":
        items = "".join(f'<li><a href="/{i}">{_words(rng, 1, 4)}</a></li>' for i in range(rng.randint(2, 12)))
        return _element(opening, items if opening.startswith("ul") else f"<ul>{items}</ul>")
    if kind == "comments":
        each = lambda: _element(rng.choice(['div class="comment"', "li", 'p class="reply"']), _element("p", _words(rng, 3, 60)))
        return _element(opening, "".join(each() for _ in range(rng.randint(1, 6))))
    if kind == "form":
        return _element(opening, f"<label>{_words(rng, 1, 3)}</label><input name=q><button>{_words(rng, 1, 2)}</button>")
    text = _words(rng, 2, 25)
    if opening == "header":
        text = _element(rng.choice(["h1", "h2", "p", "div"]), _words(rng, 1, 5)) + rng.choice(["", f"<p>{text}</p>"])
    return _element(opening, rng.choice([text, f"<p>{text}</p>", f'<a href="/x">{text}</a>']))


def _paragraph(rng: random.Random) -> str:
    text = _words(rng, 1, 120)
    if rng.random() < 0.2:
        text = f'{text} <a href="/y">{_words(rng, 1, 4)}</a> {_words(rng, 2, 20)}'
    if rng.random() < 0.15:
        return f"<p {MARK}=1><b {MARK}=1>{text}<br>"
    return _element(rng.choices(["p", "h2", "blockquote", "ul", "pre", "div"], [20, 2, 1, 1, 1, 2])[0], text, True)


def training_pages(count: int = 1000, seed: int = 11) -> list[str]:
    """The same ``count`` pages for the same seed."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        parts = [_element("h1", _words(rng, 2, 14), True)] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 14)):
            parts.append(_paragraph(rng))
            if rng.random() < 0.06:
                parts.append(_clutter(rng))
        body = _element(rng.choice(BODIES), "".join(parts), True)
        if rng.random() < 0.3:
            body = _element(rng.choice(['div id="page"', 'div class="wrapper"', "main"]), _clutter(rng) + body + _clutter(rng), True)
        before, after = ("".join(_clutter(rng) for _ in range(rng.randint(0, 4))) for _ in range(2))
        pages.append(f"<html><head><title>{_words(rng, 2, 9)}</title></head><body>{before}{body}{after}</body></html>")
    return pages
