"""The main text of web pages by the distribution of text over blocks.

Markup is stripped first. Blocks that are menus, notices, adverts, forms or the like are left out,
and where a page marks its article, so is all that lies outside. Main text shows as a rise in the
sum of text lengths over a few neighbouring blocks. The text from the first block where that sum
surges to the last one before it has dived for good is kept, with the blocks next to it that belong
to it: those of the same marked article, or else headings, paragraphs and list items.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wellpanel.llm.texts import with_text_columns

#: Blocks whose lengths are summed, and the characters at which text surges.
BLOCKS, SURGE = 3, 80

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>|<[!?][^<>]*+>",
    re.I | re.S,
)
#: Elements that stay within a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no main text, and whole names (of a class, id, role or label) that say so.
ASIDE = frozenset("nav header footer aside form menu dialog button select head".split())
NAMES = frozenset(
    """ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    disqus footer header menu modal nav navbar navigation newsletter notice notices pagination popup promo promos promotion recommended related reply replies responses
    share sharing sidebar social sponsor sponsored sponsors subscribe toolbar widget ad-banner ad-container ad-slot ad-wrapper comment-list comments-area
    comments-section cookie-banner cookie-bar cookie-consent cookie-notice disqus_thread main-menu main-nav main-navigation nav-links newsletter-signup page-footer
    page-header related-articles related-links related-posts related-stories share-bar share-buttons share-links side-bar site-footer site-header site-nav
    site-navigation social-icons social-links social-media social-share top-nav""".split()
)
NAMED = re.compile(r"(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s>\"']+))", re.I)
MAIN = frozenset({"article", "main"})
#: Elements that hold running text, unless it is all links.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd blockquote pre td th caption figcaption".split())
#: A paragraph or list item that isn't closed ends where one of these begins.
ENDS_ITSELF = {"p": None, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th", "tr"}, "tr": {"tr"}}


def with_main_text(df: DataFrame, page: str = "html", keep: list[str] | None = None) -> DataFrame:
    """df with text, the page's main text, and n_chars, its code points.

    Blocks are joined by an empty line; white space in a block is one space. NULL and empty pages,
    and pages without main text, have an empty text. Repeated rows get equal texts; columns of df
    named as a result are replaced; an empty table gives an empty table. keep names the columns of
    df to return.
    """
    compute = lambda: lambda pages: ((t, len(t)) for t in map(main_text, pages))
    return with_text_columns(df, page, {"text": "string", "n_chars": "long"}, compute, keep)


class Block(NamedTuple):
    text: str
    article: int  # the number of the marked article that it lies in, or 0
    main: int  # the same for the page's main part, which may hold more than the article
    prose: bool


def main_text(page: str) -> str:
    blocks, around = page_blocks(page)
    if around and not any(b.article or b.main for b in blocks):  # the article may lie in what looks like an aside
        shown, _ = page_blocks(page, around)
        if sum(len(b.text) for b in shown) > 2 * sum(len(b.text) for b in blocks):
            blocks = shown
    marked = [b for b in blocks if b.article] or [b._replace(article=b.main) for b in blocks if b.main]
    blocks = marked or blocks
    if not blocks:
        return ""
    sums = np.convolve([len(b.text) for b in blocks], np.ones(BLOCKS, np.int64))
    high = np.flatnonzero(sums >= min(SURGE, sums.max()))
    first, last = max(high[0] - BLOCKS + 1, 0), min(high[-1], len(blocks) - 1)
    belongs = lambda block, beside: block.article == beside.article if block.article else block.prose
    while first and belongs(blocks[first - 1], blocks[first]):
        first -= 1
    while last + 1 < len(blocks) and belongs(blocks[last + 1], blocks[last]):
        last += 1
    return "\n\n".join(b.text for b in blocks[first : last + 1])


def page_blocks(page: str, shown: frozenset[int] = frozenset()) -> tuple[list[Block], frozenset[int]]:
    """The page's blocks that hold text and are no asides, and where asides begin that hold a marked
    article, or forms that hold a main heading. Asides that begin at one of shown count as text."""
    blocks, parts = [], []
    open_tags: list[tuple[str, str]] = []  # each with the element that makes its block
    n_open: Counter[str] = Counter()
    asides: list[tuple[int, int, bool]] = []  # depth and start of those that are open, and whether they are no form
    around: set[int] = set()
    seen = no_forms = 0  # how many open asides are in around, and how many are no forms
    number = dict.fromkeys(MAIN, 0)
    at = 0
    plain = False  # whether the block has words outside links

    def add(text: str) -> None:
        nonlocal plain
        if not asides:
            parts.append(text)
            plain = plain or (not n_open["a"] and any(map(str.isalnum, text)))

    def end_block() -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            article, main = (number[m] if n_open[m] else 0 for m in ("article", "main"))
            blocks.append(Block(text, article, main, plain and bool(open_tags) and open_tags[-1][1] in PROSE))
        parts.clear()
        plain = False

    for tag in TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name in VOID and name != "hr":
            continue
        if name not in INLINE:
            end_block()
        if tag[2]:
            closed = "" if n_open[name] else name
            while closed != name:
                closed, _ = open_tags.pop()
                n_open[closed] -= 1
        elif name != "hr" and not tag[4].endswith("/"):
            last, block = open_tags[-1] if open_tags else ("", "")
            if last in ENDS_ITSELF and name not in INLINE and name in (ENDS_ITSELF[last] or {name}):
                open_tags.pop()
                n_open[last] -= 1
                block = open_tags[-1][1] if open_tags else ""
            number[name] = number.get(name, 0) + (not n_open[name])
            open_tags.append((name, block if name in INLINE else name))
            n_open[name] += 1
            if name in MAIN or (name == "h1" and not no_forms):
                around.update(start for _, start, _ in asides[seen:])
                seen = len(asides)
            if name not in INLINE and tag.start() not in shown and is_aside(name, tag[4], n_open["article"] + n_open["main"] > 0):
                asides.append((len(open_tags), tag.start(), name != "form"))
                no_forms += name != "form"
        while asides and asides[-1][0] > len(open_tags):
            no_forms -= asides.pop()[2]
            seen = min(seen, len(asides))
    add(page[at:])
    end_block()
    return blocks, frozenset(around)


def is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether a block element holds no main text; an article's own header belongs to it."""
    found = {name} & ASIDE
    if name not in {"html", "body", *MAIN}:
        for attribute, *values in NAMED.findall(attributes):
            value = "".join(values).lower()
            found |= NAMES.intersection([value.strip()] if attribute.lower() == "aria-label" else value.split())
    return bool(found - {"header"} if in_article else found)
