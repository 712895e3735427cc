"""Extract the main text of web pages.

A page is read as a flat row of text blocks.  A decision tree tells the article's
blocks from the rest by the number of words and the share of linked words in
each block and its neighbours, and by the kind of element it stands in.  The
tree is trained on the few labelled pages below.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from siteledger.llm.text import map_texts

#: What follows a tag's name.  A quote only opens a value right behind an equals sign.
_REST = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>script|style|noscript|template|svg|title|iframe|object|select|textarea|button)\b"
    + _REST + r"(?:>.*?(?:</(?P=hidden)\s*(?:>|\Z)|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>" + _REST + r")(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
#: Elements that run within a line; all others begin a new block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                    "ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BESIDE = frozenset("nav footer aside form menu dialog".split())
#: Those that an article never stands in; a form may span the whole page.
_NEVER_AROUND = _BESIDE - {"form"}
#: Names of these tell how the page is laid out, not what they hold.
_WHOLE = frozenset("html body main article".split())
#: Names such as no-sidebar or comments-open tell of another element.
_BESIDE_NAMES = re.compile(r"\b(?<!\bno-)(?<!\bhas-)(?<!\bwith-)(?<!\bwithout-)"
                           r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|menu|nav\w*|footer|"
                           r"comments?|cookies?|consent|notice|popup|modal|share|social|related|subscribe|"
                           r"newsletter|breadcrumbs?|pager|pagination|login)\b(?!-(?:open|closed)\b)", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: Made-up pages.  Blocks marked + belong to the article.
LABELLED = (
    "<nav><ul><li><a>Home</a><li><a>World news</a></ul></nav><article><h1>+Rain at last</h1><p>+It rained."
    "<p>+After nine dry weeks the valley saw a full day of steady rain and the river rose again.</article>"
    "<aside><p>Our readers also liked these stories about weather, rivers and the farms along them.</aside>"
    "<footer>Copyright the valley paper, all rights reserved, printed daily since the first year</footer>",
    "<div class=menu><a>Start</a> <a>Shop</a> <a>Help</a></div><div><p>+The new bridge opens on Monday after "
    "two years of work by the town and its neighbours.<p>+Cars must wait.<p>+Walkers may cross from Sunday "
    "evening, when the mayor cuts the ribbon and the band plays.</div><div><a>More</a> <a>Next page</a></div>",
    "<div class='ad'>Buy two lamps and get one free in every shop of our chain until the end of the month."
    "</div><article><p>+Lamps were lit by hand.</p><p>+One man walked the whole street each night with a "
    "ladder and a small flame.</p></article><div id=comments><p>I remember the man with the ladder very well, "
    "he lived next door to us for years.</p></div>",
    "<header><a>Log in</a></header><main><h2>+Bread</h2><ul><li>+flour<li>+water<li>+salt</ul><p>+Mix it all, "
    "wait an hour, then <a>bake</a> it until it sounds hollow when you knock on it.</main><form>Your address "
    "please, so that we can send the letter with new recipes every week</form><div><a>Imprint</a></div>",
    "<div class=banner>Big summer sale.</div><article><h1>+How a small town in the hills came to have the "
    "longest wooden stair of the whole country and why it is still there</h1><p>+It is steep.</article>"
    "<div class=promo>Sale ends soon.</div><div class=related>How the next town along the same road came to "
    "have a stone stair that is nearly as long, though not as steep</div><footer>Made by hand.</footer>",
    "<aside>Today only.</aside><p>+A clock without hands hangs over the door of the old school, and no one can "
    "say for how long it has been there.<div class=notice>We use cookies.</div><p>+Some say it never ran.",
    "<table><tr><td><a>A to F</a><td><a>G to M</a></table><p>+Snails are slow animals that carry a house and "
    "leave a shining path wherever they go at night.<p>+They like rain, and eat almost any leaf they find on "
    "their way through the garden.<div><a>Snails</a> <a>Slugs</a> <a>Worms</a></div>",
    "<article><h1>+Where to walk</h1><p>+Three paths leave the village, and each of them has a page of its own."
    "<ul><li>+<a>The mill path</a><li>+<a>The lake path along the old railway</a><li>+<a>The ridge</a></ul>"
    "</article><div><a>Older</a> <a>Newer</a></div>",
    "<div><a>Front page</a></div><div>Sunday edition</div><div><a>Sport</a> <a>Books</a></div><div>+The last "
    "ferry of the season left the harbour at noon with nine people and a dog on board.</div><div>+No one waved."
    "</div><div>+It comes back in April, when the ice has gone and the first guests ask for rooms.</div>"
    "<div><a>Letters</a></div><div>Printed weekly</div><div><a>Contact</a> <a>Jobs</a></div>",
)


def blocks(page: str) -> list[tuple[str, int, int, int]]:
    """Text blocks in page order: (text, words, linked words, place).

    place is 1 inside an article or main element, -1 in one that stands beside
    the text, such as a menu, an advert, a form or comments, and else 0.
    """
    found: list[tuple[str, int, int, int]] = []
    parts: list[str] = []
    linked, in_link, article_seen, open_elements = 0, False, False, [("", 0)]
    still_open: Counter[str] = Counter()

    def close_block() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            found.append((" ".join(words), len(words), min(linked, len(words)), open_elements[-1][1]))
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(page):
        if m["text"]:
            parts.append(m["text"])
            linked += in_link * len(m["text"].split())
        elif m["tag"]:
            tag = m["tag"].lower()
            if tag in _INLINE:
                in_link = not m["end"] if tag == "a" else in_link
                if tag in _VOID:
                    parts.append(" ")
                continue
            close_block()
            if tag in _VOID:
                continue
            if m["end"]:
                while still_open[tag]:
                    closed, _ = open_elements.pop()
                    still_open[closed] -= 1
                    if closed == tag:
                        break
                continue
            place = open_elements[-1][1]
            names = "" if tag in _WHOLE else " ".join(_NAMES.findall(m["rest"]))
            if tag in _BESIDE or tag == "header" and place < 1 or names and _BESIDE_NAMES.search(names):
                place = -1
            elif tag in ("article", "main"):
                if place < 0 and (tag == "main" or not article_seen) and not any(
                        t in _NEVER_AROUND for t, _ in open_elements):
                    # What holds the article is the frame of the page, whatever its name says.
                    open_elements[:] = [(t, max(p, 0)) for t, p in open_elements]
                    place = 0
                place = 1 if place == 0 else place
                article_seen |= tag == "article" and place == 1
            if tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option"):
                # These end where the next one begins.
                while open_elements[-1][0] in ("p", tag):
                    still_open[open_elements.pop()[0]] -= 1
            open_elements.append((tag, place))
            still_open[tag] += 1
    close_block()
    return found


def _features(found: list[tuple[str, int, int, int]]) -> np.ndarray:
    """Words and link density of the block before, the block and the block after; its place."""
    own = np.array([(words, linked / words) for _, words, linked, _ in found])
    edge = np.zeros((1, 2))
    return np.hstack([np.vstack([edge, own[:-1]]), own, np.vstack([own[1:], edge]),
                      np.array([[place] for *_, place in found])])


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple:
    """A decision tree of (feature, bound, tree up to the bound, tree above it); leaves are labels."""
    if labels.all() or not labels.any():
        return bool(labels[0]),
    best = None
    for f in reversed(range(rows.shape[1])):
        values = np.unique(rows[:, f])
        for bound in (values[:-1] + values[1:]) / 2:
            low = rows[:, f] <= bound
            impurity = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (low, ~low))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, f, bound, low
    if best is None:
        return bool(labels.mean() >= 0.5),
    _, f, bound, low = best
    return f, bound, grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


def _classify(tree: tuple, rows: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(rows), tree[0])
    f, bound, low, high = tree
    return np.where(rows[:, f] <= bound, _classify(low, rows), _classify(high, rows))


@cache
def trained_tree() -> tuple:
    pages = [blocks(page) for page in LABELLED]
    labels = np.array([text.startswith("+") for page in pages for text, *_ in page])
    return grow_tree(np.vstack([_features(page) for page in pages]), labels)


def main_text(page: str, tree: tuple) -> str:
    found = blocks(page)
    if not found:
        return ""
    return " ".join(block[0] for block, keep in zip(found, _classify(tree, _features(found))) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the article of the page, and ``n_chars``, its code points.

    Character references are decoded, white space inside a block becomes one
    space, blocks are joined by one space.  A null or empty page, or one without
    an article, has an empty text.  Markup cut off at the end of a page is
    dropped.  Pages are read one by one, so repeated rows and empty tables need
    no special care.
    """
    tree = trained_tree()

    def run(raw: list[bytes]) -> dict[str, list]:
        texts = [main_text(page.decode(), tree) for page in raw]
        return {"text": texts, "n_chars": [len(t) for t in texts]}

    return map_texts(pages, run, "text string, n_chars long", text="html")
