"""Main text of web pages from flat text blocks.

A page is cut into blocks at block-level tags. Each block, a list as a whole, is described by its words and link
density, those of its neighbours, and whether it stands in page furniture or in an article.
A decision tree, trained on a small labelled table, keeps or drops it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article", "named")

#: Blocks outside elements named like page furniture, judged by hand: the other eight features, then 1 for main text and 0 for the rest.
LABELLED_BLOCKS = [
    # Pages that mark their article: length does not matter inside it, furniture never counts.
    (60, 0.0, 9, 0.0, 45, 0.0, 0, 1, 1), (9, 0.0, 1, 1.0, 60, 0.0, 0, 1, 1), (1, 0.0, 30, 0.0, 40, 0.0, 0, 1, 1),
    (2, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1), (120, 0.1, 60, 0.0, 3, 0.0, 0, 1, 1), (14, 0.5, 60, 0.0, 30, 0.0, 0, 1, 1),
    (3, 0.0, 12, 0.0, 2, 0.0, 0, 1, 1), (5, 1.0, 40, 0.0, 35, 0.0, 0, 1, 1), (25, 0.0, 25, 0.0, 10, 0.0, 0, 1, 1),
    (7, 0.0, 2, 0.0, 48, 0.0, 0, 1, 1), (5, 0.0, 2, 0.0, 16, 0.0, 0, 1, 1), (3, 0.0, 1, 0.0, 3, 0.0, 0, 1, 1),
    (4, 0.0, 2, 1.0, 2, 1.0, 0, 1, 1), (6, 0.9, 3, 1.0, 4, 1.0, 0, 1, 1), (2, 1.0, 2, 1.0, 2, 0.0, 0, 1, 1),
    (5, 0.0, 4, 0.0, 0, 0.0, 0, 1, 1), (18, 0.8, 3, 0.0, 6, 1.0, 0, 1, 1), (1, 0.0, 1, 0.0, 1, 0.0, 0, 1, 1),
    (9, 0.0, 1, 1.0, 2, 0.0, 0, 1, 1), (30, 0.9, 5, 0.8, 4, 1.0, 0, 1, 1), (7, 0.2, 3, 0.0, 0, 0.0, 0, 1, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (2, 1.0, 2, 1.0, 2, 1.0, 1, 0, 0), (12, 0.0, 1, 1.0, 9, 0.0, 1, 0, 0),
    (14, 0.1, 60, 0.0, 0, 0.0, 1, 0, 0), (80, 0.0, 50, 0.0, 20, 0.0, 1, 0, 0), (30, 0.0, 40, 0.0, 45, 0.0, 1, 1, 0),
    (6, 0.0, 70, 0.0, 40, 0.0, 1, 1, 0), (55, 0.0, 9, 0.0, 60, 0.0, 1, 0, 0), (4, 0.0, 4, 0.0, 4, 0.0, 1, 1, 0),
    # Pages without such marks: long prose and what stands between it, against lists of links and loose ends.
    (45, 0.0, 8, 0.0, 60, 0.0, 0, 0, 1), (70, 0.05, 45, 0.0, 52, 0.0, 0, 0, 1), (30, 0.1, 70, 0.0, 25, 0.1, 0, 0, 1),
    (22, 0.0, 5, 0.0, 18, 0.0, 0, 0, 1), (8, 0.0, 2, 1.0, 50, 0.0, 0, 0, 1), (5, 0.0, 40, 0.0, 35, 0.0, 0, 0, 1),
    (16, 0.0, 30, 0.0, 4, 0.0, 0, 0, 1), (10, 0.0, 25, 0.0, 22, 0.0, 0, 0, 1), (35, 0.2, 3, 1.0, 28, 0.0, 0, 0, 1),
    (21, 0.0, 24, 0.0, 1, 1.0, 0, 0, 1), (40, 0.05, 35, 0.0, 2, 1.0, 0, 0, 1), (60, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (26, 0.0, 30, 0.0, 0, 0.0, 0, 0, 1), (90, 0.1, 2, 1.0, 3, 1.0, 0, 0, 1), (19, 0.0, 50, 0.0, 4, 0.0, 0, 0, 1),
    (1, 1.0, 21, 0.0, 1, 1.0, 0, 0, 0), (2, 1.0, 60, 0.0, 0, 0.0, 0, 0, 0), (1, 1.0, 2, 1.0, 40, 0.0, 0, 0, 0),
    (3, 1.0, 45, 0.0, 30, 0.0, 0, 0, 0), (8, 0.9, 25, 0.0, 2, 1.0, 0, 0, 0), (15, 0.8, 1, 1.0, 22, 0.0, 0, 0, 0),
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0), (1, 1.0, 0, 0.0, 3, 1.0, 0, 0, 0), (6, 0.9, 3, 1.0, 45, 0.0, 0, 0, 0),
    (30, 0.9, 5, 0.8, 4, 1.0, 0, 0, 0), (18, 0.7, 40, 0.0, 6, 1.0, 0, 0, 0), (4, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0),
    (3, 0.0, 4, 0.0, 2, 0.0, 0, 0, 0), (5, 0.0, 45, 0.0, 2, 1.0, 0, 0, 0), (7, 0.2, 3, 0.0, 0, 0.0, 0, 0, 0),
]
#: The same for blocks inside elements named like page furniture. On pages with an article the name is right, and they
#: count as inside it. Elsewhere it may be that of a wrapper around the whole page, where long prose is main text.
LABELLED_NAMED_BLOCKS = [
    (45, 0.0, 8, 0.0, 60, 0.0, 0, 0, 1), (70, 0.05, 45, 0.0, 52, 0.0, 0, 0, 1), (30, 0.1, 70, 0.0, 25, 0.1, 0, 0, 1),
    (22, 0.0, 5, 0.0, 28, 0.0, 0, 0, 1), (21, 0.0, 24, 0.0, 1, 1.0, 0, 0, 1), (40, 0.05, 35, 0.0, 2, 1.0, 0, 0, 1),
    (26, 0.0, 30, 0.0, 0, 0.0, 0, 0, 1), (60, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (90, 0.1, 2, 1.0, 3, 1.0, 0, 0, 1),
    (1, 1.0, 21, 0.0, 1, 1.0, 0, 0, 0), (3, 0.0, 2, 1.0, 9, 0.0, 0, 0, 0), (12, 0.0, 1, 1.0, 9, 0.0, 0, 0, 0),
    (5, 0.0, 45, 0.0, 30, 0.0, 0, 0, 0), (8, 0.0, 2, 1.0, 50, 0.0, 0, 0, 0), (14, 0.1, 60, 0.0, 0, 0.0, 0, 0, 0),
    (30, 0.9, 5, 0.8, 4, 1.0, 0, 0, 0), (4, 0.0, 30, 0.0, 2, 1.0, 0, 0, 0), (15, 0.8, 1, 1.0, 22, 0.0, 0, 0, 0),
    (80, 0.0, 50, 0.0, 20, 0.0, 0, 1, 0), (30, 0.0, 40, 0.0, 45, 0.0, 0, 1, 0), (6, 0.0, 70, 0.0, 40, 0.0, 0, 1, 0),
    (4, 0.0, 4, 0.0, 4, 0.0, 0, 1, 0), (60, 0.0, 9, 0.0, 45, 0.0, 0, 1, 0), (2, 1.0, 2, 1.0, 2, 0.0, 0, 1, 0),
    (25, 0.0, 25, 0.0, 10, 0.0, 0, 1, 0), (120, 0.1, 60, 0.0, 3, 0.0, 0, 1, 0), (9, 0.0, 1, 1.0, 60, 0.0, 0, 1, 0),
    (55, 0.0, 9, 0.0, 60, 0.0, 1, 0, 0), (14, 0.1, 60, 0.0, 0, 0.0, 1, 0, 0), (30, 0.0, 40, 0.0, 45, 0.0, 1, 1, 0),
]

#: Elements whose content is not text of the page.
_SILENT = frozenset("script style noscript template title textarea select button option svg annotation annotation-xml iframe object canvas audio video".split())
#: Elements that end a block.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose end tag may be missing: they end where one of these begins.
_ENDED_BY = {
    "p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    **dict.fromkeys(("td", "th"), {"td", "th", "tr", "thead", "tbody", "tfoot"}), "tr": {"tr", "thead", "tbody", "tfoot"},
}
_LISTS = frozenset("ul ol dl".split())
#: Elements that hold page furniture.
_FURNITURE = frozenset("nav footer aside form menu dialog search".split())
#: Words in class, id or role that say the same.
_FURNITURE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|header|"
    r"cookies?|consent|notices?|alert|popup|modal|overlay|newsletter|subscri\w+|sign-?up|login|share|social|related|recommended|"
    r"comments?|comment-\w+|replies|disqus|widget|toolbar|pagination|complementary|contentinfo|copyright|skip-?link)(?:$|[\s_-])", re.I
)
_ARTICLE_WORDS = re.compile(r"(?:^|[\s_-])(?:article|articlebody|post-?(?:body|content)|entry-?content|main-?content|story)(?:$|[\s_-])", re.I)
#: Headings of an article's parts are often named so.
_HEADER_NAME = re.compile(r"\S*header\S*", re.I)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Ids of sections in an article name its topics, except for these.
_COMMENTS_ID = re.compile(r"\bid\s*=\s*[\"']?(?:comments?|replies|respond|disqus\w*)(?:[\"'\s>]|$)", re.I)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = re.compile(r"\shidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[A-Za-z][A-Za-z0-9:-]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?][^>]*>?", re.S
)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_ID = re.compile(r"\bid\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)


class Block(NamedTuple):
    text: str
    link_words: int
    furniture: bool
    article: bool
    named: bool
    #: Number of the outermost list around the block, 0 for none.
    listed: int


#: An open element: its name and what it says about the blocks inside.
_OUTSIDE = ("", False, False, False, 0)


class _Reader:
    """Collects the blocks of one page."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, bool, int]] = []
        self.lists = 0
        self.article_read = False
        self.parts: list[str] = []
        self.linked: list[str] = []
        self.links = 0

    def text(self, raw: str) -> None:
        self.parts.append(raw)
        if self.links:
            self.linked.append(raw)

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        if text:
            _, furniture, article, named, listed = self.open[-1] if self.open else _OUTSIDE
            self.blocks.append(Block(text, len(unescape(" ".join(self.linked)).split()), furniture, article, named, listed))
            self.article_read |= article and not furniture and not named
        self.parts, self.linked = [], []

    def start_tag(self, name: str, rest: str) -> None:
        if name == "a":
            self.links = 1
            return
        if name == "br":
            self.parts.append(" ")
        if name not in _BLOCKS:
            return
        self.end_block()
        while self.open and name in _ENDED_BY.get(self.open[-1][0], ()):
            self.open.pop()
        if name in _EMPTY or name == "p" and not rest:
            return
        _, furniture, article, named, listed = self.open[-1] if self.open else _OUTSIDE
        if name in _LISTS and not listed:
            self.lists += 1
            listed = self.lists
        names = " ".join("".join(found) for found in _NAMES.findall(rest)) if rest else ""
        own = name in ("article", "main") or bool(names and _ARTICLE_WORDS.search(names))
        page_part = name not in ("html", "body", "main", "article")
        furniture = furniture or name in _FURNITURE or name == "header" and not article or bool(
            page_part and rest and _HIDDEN.search(" " + rest)
        )
        if own and named and not article and not self.article_read:
            # The page's article shows that the elements around it are wrappers. Later ones may be comments or teasers.
            self.open = [(*element[:3], False, element[4]) for element in self.open]
            named = False
        if article:
            names = _HEADER_NAME.sub("", names)
        if page_part and names and _FURNITURE_WORDS.search(names) and not (article and name in _HEADINGS):
            if article and name == "section" and not _COMMENTS_ID.search(rest):
                names = " ".join("".join(found) for found in _NAMES.findall(_ID.sub("", rest)))
            named = named or bool(_FURNITURE_WORDS.search(names))
        self.open.append((name, furniture, article or own, named, listed))

    def end_tag(self, name: str) -> None:
        if name == "a":
            self.links = 0
        elif name in _BLOCKS:
            self.end_block()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == name:
                    del self.open[i:]
                    break


def page_blocks(html: str) -> list[Block]:
    """Visible text blocks in page order, character references decoded and white space collapsed."""
    reader, at, n = _Reader(), 0, len(html)
    while at < n:
        tag = _MARKUP.search(html, at)
        if not tag:
            break
        if tag.start() > at:
            reader.text(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["close"]:
            reader.end_tag(name)
        elif name in _SILENT and not tag["rest"].endswith("/"):
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else n
        else:
            reader.start_tag(name, tag["rest"].strip())
    reader.text(html[at:])
    reader.end_block()
    return reader.blocks


def train_tree(spark: SparkSession, labelled: list[tuple] | None = None) -> tuple:
    """Fit the tree and return it as nested tuples (feature, threshold, left, right) with 0.0 or 1.0 as leaves."""
    labelled = labelled or [
        (*row[:-1], named, row[-1]) for named, blocks in enumerate((LABELLED_BLOCKS, LABELLED_NAMED_BLOCKS)) for row in blocks
    ]
    rows = [tuple(float(x) for x in row) for row in labelled]
    frame = spark.createDataFrame(rows, [*FEATURES, "label"]).coalesce(1)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(frame)
    model = DecisionTreeClassifier(maxDepth=6, maxBins=64, seed=7).fit(vectors)

    def read(node) -> tuple | float:
        if node.numDescendants() == 0:
            return node.prediction()
        return node.split().featureIndex(), node.split().threshold(), read(node.leftChild()), read(node.rightChild())

    return read(model._call_java("rootNode"))


def main_text(html: str, tree: tuple) -> str:
    """Blocks that the tree keeps, joined by empty lines. A list is judged as one, so that it isn't torn apart."""
    blocks = page_blocks(html)
    units = [list(unit) for _, unit in groupby(blocks, lambda block: block[2:] if block.listed else id(block))]
    sizes = [(0.0, 0.0)]
    for unit in units:
        words = sum(block.text.count(" ") + 1 for block in unit)
        sizes.append((float(words), min(sum(block.link_words for block in unit) / words, 1.0)))
    sizes.append((0.0, 0.0))

    def kept(wrapped: bool) -> str:
        texts = []
        for i, unit in enumerate(units, start=1):
            block = unit[0]
            article = block.article or block.named and not wrapped
            features = (*sizes[i], *sizes[i - 1], *sizes[i + 1], float(block.furniture), float(article), float(block.named))
            node = tree
            while isinstance(node, tuple):
                node = node[2] if features[node[0]] <= node[1] else node[3]
            if node:
                texts.extend(block.text for block in unit)
        return "\n\n".join(texts)

    text = kept(wrapped=False)
    if any(block.named for block in blocks) and not any(block.article for block in blocks):
        # Where most of the prose would go with the named elements, they are wrappers.
        whole = kept(wrapped=True)
        text = whole if len(whole) > 2 * len(text) else text
    return text


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html): columns page_id, url, text and n_chars.

    A null or empty page, and one without main text, has an empty text. Broken markup is read as
    far as it goes: an unclosed comment or script hides the rest of the page.
    """
    tree = train_tree(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", tree) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
