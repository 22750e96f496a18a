"""Main text of web pages by two passes of block rules.

The first pass classifies each block by its links, its length and its share of
stop words.  Blocks too short to tell take their label from decided
neighbours in the second pass.  Page structure helps both: what stands in menus,
footers, forms and the like never counts, and an article element speaks for the
blocks in it where the rules leave a doubt.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pluvial.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to in a is that it was for on are as with his they be at this have from or by not but
der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat dass sie
de la le les et des en un une du est que pour dans qui par sur au avec plus ne se pas sont ce
el los las y que se por con para una del al lo como más pero sus o su
""".split())
#: Elements whose content is never main text.
SKIPPED = frozenset("title script style noscript template svg iframe nav footer aside form button select textarea "
                    "dialog object canvas".split())
#: Elements that end one block and begin another.
BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary "
                   "table tbody td tfoot th thead title tr ul".split())
#: Elements whose content is no markup.
RAW = frozenset("script style template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out: the open elements that a start tag ends, and what shields those around it.
IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr", "td", "th"), ("table",)),
} | dict.fromkeys(("tbody", "thead", "tfoot"), (("tbody", "thead", "tfoot", "tr", "td", "th"), ("table",)))
END_OPTIONAL = frozenset("p li dt dd td th tr tbody thead tfoot".split())
#: Names in class, id or role that mark page furniture: such a word alone, or joined only with others
#: and with words for parts of a page.  Others, as in "has-sidebar", tell of the layout around the text.
_WORD = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disqus|footer|menu|nav|navbar|"
         r"navigation|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|"
         r"subscribe|widget)")
_PART = r"(?:area|articles|bar|box|buttons?|form|icons?|items?|links?|list|posts|section|site|slot|\d+)"
FURNITURE = re.compile(rf"(?<!\S)(?:{_PART}[_-]+)*+{_WORD}(?:[_-]+(?:{_WORD}|{_PART}))*+(?!\S)", re.I)
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>",
                    re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

MOSTLY_LINKS = 0.4
#: Lengths in bytes, as scripts with fewer letters a word use more bytes a letter.
SHORT, LONG = 60, 200
#: Shares of stop words in a block's words, and in a page's words where its language is among those of the list.
FEW_STOP_WORDS, MANY_STOP_WORDS, KNOWN_LANGUAGE = 0.12, 0.25, 0.08
SENTENCE_ENDS = tuple(".!?…。！？।؟")


def tags_of(page: str) -> list[tuple[int, int, str, bool, str]]:
    """A page's tags and comments: where each starts and ends, name (none for comments), whether it closes, attributes."""
    tags, at = [], 0
    while m := MARKUP.search(page, at):
        at, name = m.end(), (m[2] or "").lower()
        if name in RAW and not m[1]:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            name = ""
        elif name in ("html", "head", "body"):  # their tags may be left out, so they bound nothing
            name = ""
        tags.append((m.start(), at, name, bool(m[1]), m[3] or ""))
    return tags


def element_ends(tags: list[tuple[int, int, str, bool, str]]) -> dict[int, tuple[int, bool]]:
    """For each start tag the tag that ends its element, and whether that is the element's own end.

    An element that is never closed ends with the one around it; for paragraphs,
    list items and table cells, which need no end tag, that is their own end, as
    is the start of the next one.
    """
    ends: dict[int, tuple[int, bool]] = {}
    stack: list[int] = []
    blocks: list[int] = []
    opened: dict[str, list[int]] = defaultdict(list)

    def close(first: int, at: int) -> None:
        """End the open elements from ``first`` on."""
        while stack and stack[-1] >= first:
            i = stack.pop()
            name = tags[i][2]
            if blocks and blocks[-1] == i:
                blocks.pop()
            if i not in ends:
                opened[name].pop()
                ends[i] = at, i == first or name in END_OPTIONAL

    for at, (_, _, name, closing, _) in enumerate(tags):
        if not name or name in VOID:
            continue
        if not closing:
            if name in BLOCKS and opened["p"]:
                close(opened["p"][-1], at)
            ended, shields = IMPLIED_ENDS.get(name, ((), ()))
            shield = max((opened[n][-1] for n in shields if opened[n]), default=-1)
            inside = [opened[n][-1] for n in ended if opened[n] and opened[n][-1] > shield]
            if inside:
                close(min(inside), at)
            stack.append(at)
            opened[name].append(at)
            if name in BLOCKS:
                blocks.append(at)
        elif opened[name]:
            first = opened[name][-1]
            if name in BLOCKS or not blocks or blocks[-1] < first:
                close(first, at)
            else:  # blocks go on after an inline element that began outside them
                opened[name].pop()
                ends[first] = at, True
    close(-1, len(tags))
    return ends


def is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    return (name in SKIPPED or name == "header" and not in_article
            or any(FURNITURE.search(v.strip("\"'")) for v in NAMED.findall(attributes)))


def blocks_of(page: str) -> list[tuple[str, float, bool]]:
    """A page's blocks outside its furniture: text, share of it in links, whether in an article."""
    out: list[tuple[str, float, bool]] = []
    pieces: list[str] = []
    linked: list[str] = []
    tags = tags_of(page)
    ends = element_ends(tags)
    starts = {names: [i for i, t in enumerate(tags) if t[2] in names and not t[3]]
              for names in (("main",), ("article", "main"), ("article", "main", "h1"))}
    article = 0  # the tag up to which an article goes
    in_link = in_article = False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            links = " ".join(html.unescape("".join(linked)).split())
            # In an article, a sentence may be mostly a link; a list of links has no words around them.
            told = in_article and text.endswith(SENTENCE_ENDS) and letters(text) > letters(links)
            out.append((text, 0 if told else len(links) / len(text), in_article))
        pieces.clear()
        linked.clear()

    def say(text: str) -> None:
        if text:
            pieces.append(text)
            if in_link:
                linked.append(text)

    i = at = 0
    while i < len(tags):
        start, stop, name, closing, attributes = tags[i]
        say(page[at:start])
        at = stop
        if name in BLOCKS:
            end_block()
            in_link = False
        elif name == "br":
            say(" ")
        elif name == "a":
            in_link = not closing
        in_article = i < article
        if name in ("article", "main") and not closing:
            article = max(article, ends[i][0])
            in_article = True
        elif name and not closing and name not in VOID and is_furniture(name, attributes, in_article):
            end, own = ends[i]
            # The main element is never furniture, and a form around the story spans the page.
            # Furniture that is never closed ends where the article begins.
            inner = starts[("article", "main", "h1") if name == "form" else ("main",) if own else ("article", "main")]
            k = bisect_right(inner, i)
            i = min(end, inner[k]) if k < len(inner) else end
            at = tags[i][0] if i < len(tags) else len(page)
            continue
        i += 1
    say(page[at:])
    end_block()
    return out


def letters(text: str) -> int:
    return sum(map(str.isalpha, text))


def stop_words(text: str) -> tuple[int, int]:
    """How many words of a text are stop words, and how many it has."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words), len(words)


def label(text: str, links: float, in_article: bool, known_language: bool) -> bool | None:
    """First pass: True for main text, False for the rest, None if the block alone does not tell.

    A long text with few stop words can be a list or a notice, so its neighbours
    decide, unless it stands in an article or the list lacks the page's language.
    There, whole sentences count double instead.
    """
    if links > MOSTLY_LINKS:
        return False
    stops, words = stop_words(text)
    size = len(text.encode())
    if not known_language and text.endswith(SENTENCE_ENDS):
        size *= 2
    if stops >= MANY_STOP_WORDS * words and size >= SHORT:
        return True
    return True if size >= LONG and (stops >= FEW_STOP_WORDS * words or in_article or not known_language) else None


def settled(labels: list[bool | None], in_article: bool, alone: bool) -> list[bool]:
    """Second pass: each block's label, or for undecided ones that of their decided neighbours.

    In an article only furniture on both sides makes a block furniture.
    Elsewhere the nearest neighbour decides, main text on a tie.  ``alone`` is
    the label where no block is decided.
    """
    sides = []  # from either end: distance to the last decided block, whether that is furniture
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        away, furniture = len(labels) + 1, None
        side = [(0, False)] * len(labels)
        for i in order:
            away, furniture = (0, not labels[i]) if labels[i] is not None else (away + 1, furniture)
            side[i] = away, furniture
        sides.append(side)
    out = []
    for before, after in zip(*sides, strict=True):
        if before[1] is None and after[1] is None:
            out.append(alone)
        elif in_article:
            out.append(not (before[1] and after[1]))
        else:
            out.append(not min(side for side in (before, after) if side[1] is not None)[1])
    return out


def main_text(page: str) -> str:
    """The page's main text: its blocks in order, joined by an empty line.

    Blocks in articles and those outside are settled apart, so that a short
    line beside an article does not pass for a part of it.
    """
    blocks = blocks_of(page)
    stops, words = map(sum, zip((0, 0), *(stop_words(text) for text, links, _ in blocks if links <= MOSTLY_LINKS)))
    first = [label(*b, stops >= KNOWN_LANGUAGE * words) for b in blocks]
    marked = any(b[2] for b in blocks)
    good = {}
    for side in (True, False):
        own = [i for i, b in enumerate(blocks) if b[2] == side]
        good.update(zip(own, settled([first[i] for i in own], side, side or not marked), strict=True))
    return "\n\n".join(b[0] for i, b in enumerate(blocks) if good[i])


def extract(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text, n_chars.

    A null or empty page has empty text.  Rows are independent: repeated rows
    repeat their text, null keys stay, and other columns are ignored.
    """
    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [main_text(h or "") for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": found,
                                "n_chars": [len(t) for t in found]})

    return pages.select("page_id", "url", "html").mapInPandas(
        texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract(read_table(spark, data_dir, "pages"))
