"""Main text of web pages: flat text blocks, judged by a small decision tree.

A page is read once from start to end and cut into blocks of text at its block-level
tags.  Each block is described by its number of words, the share of them inside links,
the same of its two neighbours, and whether it stands in a part that is marked as
article or as furniture.  A decision tree grown from the labelled blocks below tells
main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words, share of them in links (percent), the same of the block before and after, in an
# article (1 or 0), in furniture (1 or 0), and whether such a block is main text.
LABELLED_BLOCKS = """
  1 100    1 100    1 100  0 0  0
  2 100    0   0    2 100  0 1  0
  6 100    5 100   30   0  0 1  0
 12   0    6 100    8   0  0 1  0
 14   0    3   0    0   0  0 1  0
 60   0   12   0   40   5  0 1  0
 35  10   80   0   20   0  0 1  0
  9   0    2 100   70   0  1 0  1
  1   0   40   0   55   0  1 0  1
 90   0    9   0   40   0  1 0  1
 45  12   90   0   60   0  1 0  1
  3   0    0   0    0   0  1 0  1
  4 100   70   0   50   0  1 0  1
  7   0   60   0    5 100  1 0  1
 50   0   60   0    3   0  1 0  1
  3   0   40   0    2   0  1 0  1
 30   5   60   0    0   0  1 0  1
  8   0    3   0    3   0  1 0  1
 60   0    1   0    1 100  1 0  1
  2   0    2   0    2   0  1 0  1
 70  40   30   0    2   0  1 0  1
  5  80    1   0    3   0  1 0  1
  1   0    0   0    0   0  1 0  1
 25   0   45   0   12   0  1 1  0
  5 100   80   0    5 100  1 1  0
 70   0    8   0   10   0  1 1  0
 80   0   12   0   95   3  0 0  1
 40   5   60   0   50   0  0 0  1
120   8    2 100    4 100  0 0  1
 22   0   90   0   85   0  0 0  1
  7   0    3 100   90   0  0 0  1
  4   0   80   0   75   0  0 0  1
  3   0    0   0   17   0  0 0  1
 17   0    3   0   17   0  0 0  1
 17   0   17   0   17   0  0 0  1
 17   0   17   0    0   0  0 0  1
  6   0    5   0    7   0  0 0  1
  7   0    6   0    0   0  0 0  1
  5   0    0   0    6   0  0 0  1
  3   0    2 100    2 100  0 0  0
  8  60    6  90    5 100  0 0  0
 12  75   30   0    9  80  0 0  0
 20  90   15  85   25  95  0 0  0
  6   0    4 100    0   0  0 0  0
  9   0    5  90    3 100  0 0  0
 14   0    3   0   90   0  0 1  0
  3 100    3 100  120   0  0 1  0
 16   0    2 100   75   0  0 1  0
  2 100    0   0   80   0  0 1  0
 50   0   60   0   70   0  0 1  0
  2 100    2 100   80   0  0 0  0
  1 100   95   0    1 100  0 0  0
  4 100   60   0   70   0  0 0  0
 10   0   80   0   90   0  1 1  0
 30   0   55   0   65   0  1 1  0
 95   0   60   0   70   0  1 1  1
110   2   95   0   80   0  0 1  1
140   5    9   0  120   3  0 1  1
180   0    2 100    3 100  0 1  1
130  70   10  90   20  80  0 1  0
"""

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
SILENT_TAGS = frozenset("applet audio button canvas datalist head iframe math noscript object select svg template title video".split())
FURNITURE_TAGS = frozenset("aside dialog footer form menu nav".split())
ARTICLE_TAGS = frozenset("article main".split())
# These hold the page or its article, whatever layout their names tell of.
WHOLE_TAGS = frozenset("article body html main".split())
# Names given to page furniture in class, id and role attributes: one of these words, alone or with words of place and form.
FURNITURE_NAMES = re.compile(r"""(?=(?:.*[-_])?(?:{0})(?:[-_]|$))(?:(?:{0}|{1})(?:[-_]+|$))+""".format(
    r"""ads?|advert[a-z0-9]*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|discussion|disqus|disclaimer|footer|gdpr|header|login|menu|modal|nav|navbar|
navigation|newsletter|notices?|pagination|popup|promo[a-z0-9]*|related|replies|reply|search|share|sharing|sidebar|signup|social|sponsor[a-z0-9]*|
subscribe|toolbar|widget""".replace("\n", ""),
    r"""area|articles?|bar|block|bottom|box|buttons?|container|count|fb|form|global|icons?|inner|item|left|links?|list|main|page|posts?|primary|right|
secondary|section|site|slot|stories|text|thread|threads|top|unit|wrap|wrapper|[0-9]+""".replace("\n", "")), re.I)
ARTICLE_NAMES = re.compile(r"(?<![a-z])(?:article|articlebody|entry|post|story|content|main)(?![a-z])", re.I)

# What follows a tag's name: quotes count only right after an equals sign, and a tag that is never closed takes the rest of the page.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)|[^=>]++)*+(?:>|\Z)"""
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <(?P<raw>script|style|textarea|xmp)(?=[\s/>])ATTRIBUTES.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>|\Z)
| <(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>ATTRIBUTES) | <[!?/][^>]*+(?:>|\Z) | (?P<text>[^<]+|<)""".replace("ATTRIBUTES", ATTRIBUTES), re.X | re.I | re.S)
NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    article: bool
    furniture: bool


def text_blocks(page: str) -> list[Block]:
    """All text blocks of a page in order, with character references decoded and white space made single."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, bool, bool, bool]] = []  # name, in an article, in furniture, silent
    counts: Counter[str] = Counter()  # open tags by name
    parts: list[str] = []
    linked, links = 0, 0

    def end_block() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            _, article, furniture, _ = open_tags[-1] if open_tags else ("", False, False, False)
            blocks.append(Block(" ".join(words), len(words), linked, article, furniture))
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        silent = bool(open_tags) and open_tags[-1][3]
        if token["text"] is not None:
            if not silent:
                parts.append(token["text"])
                if links:
                    linked += len(token["text"].split())
            continue
        if token["name"] is None:
            continue
        name = token["name"].lower()
        if name == "br":
            parts.append(" ")
        if name in BLOCK_TAGS:
            end_block()
            links = 0
        if name == "a":
            links = 0 if token["close"] else 1
        elif token["close"]:
            closed = not counts[name]  # a stray tag closes nothing
            while not closed:
                ended = open_tags.pop()[0]
                counts[ended] -= 1
                closed = ended == name
        elif name not in VOID_TAGS and (name in BLOCK_TAGS or name in SILENT_TAGS):
            # A new paragraph or list item ends one that was left open.
            while open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] == name == "li"):
                counts[open_tags.pop()[0]] -= 1
            _, article, furniture, silent = open_tags[-1] if open_tags else ("", False, False, False)
            names = " ".join("".join(m) for m in NAMING.findall(token["rest"]))
            furniture |= (name in FURNITURE_TAGS or name == "header" and not article
                          or name not in WHOLE_TAGS and any(map(FURNITURE_NAMES.fullmatch, names.split())))
            article |= name in ARTICLE_TAGS or bool(names and ARTICLE_NAMES.search(names))
            counts[name] += 1
            open_tags.append((name, article, furniture, silent or name in SILENT_TAGS))
    end_block()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    own = np.array([(b.words, 100 * b.linked / b.words) for b in blocks], dtype=np.float64).reshape(-1, 2)
    none = np.zeros((1, 2))
    marks = np.array([(b.article, b.furniture) for b in blocks], dtype=np.float64).reshape(-1, 2)
    return np.hstack([own, np.vstack([none, own])[:-1], np.vstack([own, none])[1:], marks])


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | float:
    """A decision tree ``(column, place, low side, high side)`` that parts the labels with the least Gini impurity."""
    if len(set(labels)) < 2:
        return float(labels[0])
    impurity = lambda y: len(y) * y.mean() * (1 - y.mean()) if len(y) else 0.0
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for place in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= place
            cost = impurity(labels[low]) + impurity(labels[~low])
            if best is None or cost < best[0] - 1e-9:
                best = cost, column, place, low
    if best is None:
        return float(labels.mean())
    _, column, place, low = best
    return column, place, grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


def fitted_tree(table: str = LABELLED_BLOCKS) -> tuple | float:
    rows = np.array([line.split() for line in table.strip().splitlines()], dtype=np.float64)
    return grow_tree(rows[:, :-1], rows[:, -1])


def is_main(row: np.ndarray, tree: tuple | float) -> bool:
    while isinstance(tree, tuple):
        column, place, low, high = tree
        tree = low if row[column] <= place else high
    return tree >= 0.5


def main_text(page: str | None, tree: tuple | float) -> str:
    blocks = text_blocks(page or "")
    return "\n".join(b.text for b, row in zip(blocks, block_features(blocks)) if is_main(row, tree))


def _extract_batches(batches: Iterator[pa.RecordBatch], tree: tuple | float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py(), tree) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                          pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page: its main blocks in order, one to a line.

    Pages without main text, empty ones and nulls have an empty text.
    """
    columns = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(partial(_extract_batches, tree=fitted_tree()), "page_id bigint, url string, text string, n_chars bigint")
