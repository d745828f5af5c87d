"""Main text of web pages, with the site's template removed.

Every page is read into text blocks that know which elements enclose them.
Text is left out for one of three reasons:

* its element says that it is no article text: navigation, header, footer,
  aside, form, script, style and the like, or a class, id or role such as
  ``sidebar``, ``cookie``, ``ad`` or ``comments``.  Names are compared whole:
  ``site-header`` counts, ``article-header`` and ``social-history`` do not.
  A header inside the article holds its title and stays;
* the page marks its article (``<article>`` or ``<main>``) and the text is
  outside of it;
* it belongs to the site's template: a container whose whole subtree (tags,
  attributes and text, by hash) is found on many pages of the same host or of
  one section of it, the first directory of the path (often a language).
  Spark counts the subtree hashes of each host and section.  Pages with equal
  text count as one, so copies of an article do not make it a template.
  Paragraphs, headings and other plain text blocks are never taken for
  template, so passages that articles share stay.

Character references are decoded, white space within a block becomes one
space, and blocks are joined by line feeds.  A null page is empty; pages with
a null URL share the empty host.  Unclosed and stray tags are tolerated, and
time and memory grow with a page's length only, however deep its elements nest.
Repeated rows give repeated results, an empty table gives an empty one, and
columns other than ``page_id``, ``url`` and ``html`` are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.url_rules import url_host, url_path
from linkloom.operators.steps import cut
from linkloom.sources.tables import read_table

#: A subtree is template if it is on this many different pages of a host or section and on this share of them.
LEAST_PAGES, LEAST_SHARE = 5, 0.3
#: Template tables of at most this many subtrees are sent to every task; larger ones are joined by a shuffle.
BROADCAST_SUBTREES = 1_000_000

FRAME_TAGS = frozenset(
    "aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg template textarea".split()
)
FRAME_NAMES = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header
    menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsored
    subscribe toolbar widget""".split()
)
#: Words that change nothing when a frame's name is made of several, as in ``ad-slot``.
FILLER_NAMES = frozenset("bar buttons container icons inner links site slot unit wrapper".split())
ARTICLE_TAGS = frozenset({"article", "main"})
TEXT_BLOCKS = frozenset("address blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
CONTAINERS = frozenset("body details div dl fieldset figure html ol section summary table tbody tfoot thead tr ul".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>
    |<[a-z!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_NAME = re.compile(r"[a-z0-9]+")

Batches = Iterator[pa.RecordBatch]


def _names_frame(attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role says that an element is no article text."""
    for value in _NAMES.findall(attributes):
        for name in value.lower().split():
            words = set(_NAME.findall(name))
            says = (words & FRAME_NAMES) - ({"header"} if in_article else set())
            if says and words <= FRAME_NAMES | FILLER_NAMES:
                return True
    return False


class _Element:
    """An open element; ``subtree`` is the number of the innermost counted subtree around its text, or -1."""

    __slots__ = ("tag", "frame", "article", "subtree", "digest")

    def __init__(self, tag: str, frame: bool, article: bool, subtree: int):
        self.tag, self.frame, self.article, self.subtree = tag, frame, article, subtree
        self.digest = blake2b(digest_size=8)


class PageReader:
    """The blocks of one page: ``blocks`` of (text, in the article, innermost subtree) and the ``subtrees``' hashes."""

    def __init__(self, source: str):
        self.blocks: list[tuple[str, bool, int]] = []
        self.subtrees: list[int] = []
        self._around: list[int] = []  # the subtree that encloses each subtree
        self.has_article = False
        self._pieces: list[str] = []
        self._open = [_Element("", False, False, -1)]
        self._open_tags: Counter[str] = Counter()
        at = 0
        for token in _TOKEN.finditer(source):
            self._text(source[at : token.start()])
            at = token.end()
            if tag := token["tag"]:
                tag = tag.lower()
                if token["close"]:
                    self._end(tag)
                else:
                    self._start(tag, token["attributes"])
        self._text(source[at:])
        self._break()
        while len(self._open) > 1:
            self._pop()

    def _text(self, text: str) -> None:
        top = self._open[-1]
        if text and not top.frame:
            self._pieces.append(html.unescape(text))
            top.digest.update(text.encode("utf-8", "replace"))

    def _break(self) -> None:
        text = " ".join("".join(self._pieces).split())
        self._pieces.clear()
        if text:
            self.blocks.append((text, self._open[-1].article, self._open[-1].subtree))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in EMPTY_TAGS:
            self._pieces.append(" ")
            return
        top = self._open[-1]
        if tag in TEXT_BLOCKS or tag in CONTAINERS or tag in FRAME_TAGS or tag in ARTICLE_TAGS:
            self._break()
            if top.tag == tag and tag in TEXT_BLOCKS:
                self._pop()
                top = self._open[-1]
        frame = tag in FRAME_TAGS and not (tag == "header" and top.article)
        frame |= bool(attributes) and tag not in ("html", "body") and _names_frame(attributes, top.article)
        article = tag in ARTICLE_TAGS and not frame
        self.has_article |= article
        subtree = top.subtree
        if tag in CONTAINERS and tag not in ("html", "body") and not frame and not top.frame:
            subtree = len(self.subtrees)
            self.subtrees.append(0)
            self._around.append(top.subtree)
        element = _Element(tag, frame or top.frame and not article, article or top.article, subtree)
        element.digest.update(f"<{tag}{attributes}>".encode("utf-8", "replace"))
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            if tag in TEXT_BLOCKS or tag in CONTAINERS or tag in FRAME_TAGS or tag in ARTICLE_TAGS:
                self._break()
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        top = self._open[-1]
        digest = element.digest.digest()
        top.digest.update(digest)
        if element.subtree != top.subtree:
            self.subtrees[element.subtree] = int.from_bytes(digest, "little", signed=True)
        return element.tag

    def text(self, template: frozenset[int] = frozenset()) -> str:
        """The article's blocks outside the ``template`` subtrees, one per line."""
        gone: list[bool] = []
        for digest, around in zip(self.subtrees, self._around, strict=True):
            gone.append(digest in template or around >= 0 and gone[around])
        gone.append(False)  # for text in no subtree, whose number is -1
        return "\n".join(text for text, article, subtree in self.blocks if (article or not self.has_article) and not gone[subtree])


def _subtree_hashes(batches: Batches) -> Batches:
    """``(host, section, content, subtree)`` for every subtree of a page, and once with a null subtree for the page."""
    for batch in batches:
        rows, contents, hashes = [], [], []
        for i, source in enumerate(batch.column(2)):
            page = PageReader(source.as_py() or "")
            found = [None, *set(page.subtrees)]
            content = blake2b(page.text().encode("utf-8", "replace"), digest_size=8).digest()
            rows += [i] * len(found)
            contents += [int.from_bytes(content, "little", signed=True)] * len(found)
            hashes += found
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), batch.column(1).take(at), pa.array(contents, pa.int64()), pa.array(hashes, pa.int64())],
            ["host", "section", "content", "subtree"],
        )


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """``(part, subtrees)``: hashes of the subtrees found on many different pages of each host and section.

    A host or section has at most (subtrees per page) / ``least_share`` of them.
    """
    counts = cut(
        pages.select("host", "section", "html")
        .mapInArrow(_subtree_hashes, "host string, section string, content long, subtree long")
        .select(F.explode(F.array("host", "section")).alias("part"), "subtree", "content")
        .filter("part is not null")
        .distinct()
        .groupBy("part", "subtree")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= least_pages)
    )
    total = counts.filter("subtree is null").select("part", F.col("n").alias("pages"))
    return (
        counts.filter("subtree is not null")
        .join(total, "part")
        .filter(F.col("n") >= F.col("pages") * least_share)
        .groupBy("part")
        .agg(F.collect_list("subtree").alias("subtrees"))
    )


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages`` (``page_id``, ``url``, ``html``)."""
    directory = F.regexp_extract(url_path("url"), "^/+[^/]+/", 0)
    section = F.when(directory != "", F.concat(url_host("url"), directory))
    pages = pages.select("page_id", "url", "html", url_host("url").alias("host"), section.alias("section"))
    templates = cut(site_templates(pages))
    if (templates.agg(F.sum(F.size("subtrees"))).first()[0] or 0) <= BROADCAST_SUBTREES:
        templates = F.broadcast(templates)

    def extract(batches: Batches) -> Batches:
        for batch in batches:
            texts = [
                PageReader(source.as_py() or "").text(frozenset((of_host.as_py() or []) + (of_section.as_py() or [])))
                for source, of_host, of_section in zip(batch.column(2), batch.column(3), batch.column(4), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = (
        pages.join(templates.toDF("host", "of_host"), "host", "left")
        .join(templates.toDF("section", "of_section"), "section", "left")
        .select("page_id", "url", "html", "of_host", "of_section")
    )
    return rows.mapInArrow(extract, pages.select("page_id", "url").schema.add("text", "string"))


def page_articles(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every crawled page and its length in characters."""
    texts = main_texts(read_table(spark, base, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
