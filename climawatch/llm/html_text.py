"""Main text of web pages, without what their site repeats on every page.

1. Every element of a page is hashed with all it contains.
2. Spark counts on how many pages of a host each hash occurs. Subtrees found on
   several of them are the site's template, however large the site is. Pages with
   the same text count as one.
3. A second pass over the page deletes those subtrees, and elements whose tag or
   class says that they are menus, adverts, notices, forms, comments and the
   like, and takes the text blocks of the article.

Paragraphs, headings and other blocks of running text are never taken for a template:
people write the same sentence on many pages. Whatever encloses the page's article or
main element is no menu or form, even if its tag or class says so.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climawatch import workspace
from climawatch.llm.batches import in_small_batches
from climawatch.sources import tables

#: A subtree is part of the template if it is on at least so many pages of its host.
LEAST_PAGES = 5

#: A comment, or a tag. Where its quotes are not in order, a tag ends at the next ``>``.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*+)>|<[!?/][^>]*>", re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+|\d+")

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.I) for tag in
       "script style title textarea noscript iframe template xmp".split()}
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Blocks that hold running text.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dd dt td th tr figcaption".split())
#: Blocks that the next one of their kind ends.
ENDED_BY_NEXT = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                 "th": {"td", "th"}, "option": {"option"}}
OUTSIDE = frozenset("nav aside footer form button select menu dialog svg math canvas audio video object".split())
#: Words in a class, id or role that mark what is no part of the text.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu modal "
    "nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored "
    "subscribe widget".split())

#: Names of elements that hold readers' comments, which may be articles too. "has-comments" is none.
COMMENTS = re.compile(r"(?:^|\s)comment")


def _names(attributes: str) -> str:
    """Class, id and role in lower case."""
    return " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(attributes)).lower()


def _is_outside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in OUTSIDE or tag == "header" and not in_article:
        return True
    if tag in ("article", "main", "body", "html") or not attributes:
        return False
    return not OUTSIDE_NAMES.isdisjoint(WORD.findall(_names(attributes)))


class _Open:
    """An element that has begun: what it holds so far.

    ``outside`` counts the elements that are no part of the text among it and those around it.
    """

    __slots__ = ("article", "attributes", "content", "depth", "first_block", "is_outside", "outside", "parent", "tag", "within")

    def __init__(self, tag: str, attributes: str, parent: _Open | None, first_block: int):
        self.tag, self.attributes, self.parent, self.first_block = tag, attributes, parent, first_block
        self.depth = parent.depth + 1 if parent else 0
        self.within = self if tag in BLOCKS or not parent else parent.within  # the innermost block here
        self.article = parent.article if parent else 0
        if tag == "article":
            self.article = 2
        elif tag == "main":
            self.article = max(1, self.article)
        self.is_outside = _is_outside(tag, attributes, self.article == 2)
        self.outside = (parent.outside if parent else 0) + self.is_outside
        self.content = [tag.encode(), attributes.encode("utf-8", "surrogatepass")]


def _take_in(inner: set[_Open], elements: list[_Open]) -> None:
    """Count what encloses the inner elements as part of the text. Elements are in the order in which they begin."""
    for element in reversed(elements):
        if element in inner and element.parent:
            element.parent.is_outside = False
            inner.add(element.parent)
    for element in elements:
        element.outside = (element.parent.outside if element.parent else 0) + element.is_outside


def _wrapped_article(elements: list[_Open], blocks: list[tuple[_Open, str]]) -> _Open | None:
    """The page's article if it lies in an element that seems to be no part of the text.

    That is the longest of the least enclosed articles, if it is longer than the text outside such
    elements. Teasers and comments may be articles too; they are shorter, or named as comments.
    """
    seen = [(element.article, len(text)) for element, text in blocks if not element.outside]
    best = max((article for article, _ in seen), default=0)
    if best == 2:
        return None
    owners: dict[_Open, _Open | None] = {}
    comments: set[_Open] = set()
    for element in elements:
        owners[element] = element if element.tag == "article" else owners.get(element.parent)
        if element.parent in comments or (element.is_outside or element.tag == "article") and COMMENTS.search(
                _names(element.attributes)):
            comments.add(element)
    sizes: dict[_Open, int] = {}
    for element, text in blocks:
        owner = owners[element]
        if owner and owner not in comments and element.outside == owner.outside:
            sizes[owner] = sizes.get(owner, 0) + len(text)
    found = min(sizes, key=lambda a: (a.outside, -sizes[a]), default=None)
    return found if found and sizes[found] > sum(n for article, n in seen if article == best) else None


def read_page(page: str | None, is_template: Callable[[int], bool] = lambda digest: False) -> tuple[str, list[int]]:
    """The page's main text, and the hashes of those of its elements that may be part of a template.

    The text is that of its articles, else of its main element, else of the whole page.
    Subtrees for which ``is_template`` is true are left out. The time grows with the page's size only, however
    malformed it is.
    """
    page = page or ""
    last = page.rfind(">") + 1  # no tag ends after it
    n_open: Counter[str] = Counter()
    blocks: list[tuple[_Open, str]] = []
    closed: list[tuple[int, _Open, int]] = []  # digest, element and number of blocks at its end
    stack = [_Open("html", "", None, 0)]
    elements = stack.copy()
    text: list[str] = []

    def end_block() -> None:
        if text:
            if whole := " ".join("".join(text).split()):
                blocks.append((stack[-1], whole))
            text.clear()

    def close(depth: int) -> None:
        """End all elements from this depth of the stack."""
        while len(stack) > depth:
            top = stack[-1]
            if top.tag in BLOCKS:
                end_block()
            stack.pop()
            n_open[top.tag] -= 1
            digest = xxhash.xxh64_intdigest(b"\0".join(top.content)) >> 1
            stack[-1].content.append(digest.to_bytes(8, "little"))
            top.content.clear()
            if top.tag in BLOCKS and top.tag not in ("article", "main", "body", "html"):
                closed.append((digest, top, len(blocks)))

    def add(raw: str) -> None:
        if raw:
            text.append(html.unescape(raw) if "&" in raw else raw)
            stack[-1].content.append(raw.encode("utf-8", "surrogatepass"))

    at = 0
    while found := TOKEN.search(page, at, last):
        add(page[at:found.start()])
        at = found.end()
        if not (name := found[2]):
            if page.startswith("<!--", found.start()) and not found[0].endswith("-->"):
                at = len(page)
            continue
        tag = name.lower()
        if found[1]:
            if n_open[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            elif tag in BLOCKS:
                end_block()
            continue
        if tag in RAW:
            ended = RAW[tag].search(page, at, last)
            at = ended.end() if ended[0] else len(page)
            continue
        if tag in BLOCKS:
            end_block()
            around = stack[-1].within
            if around.tag == "p" or around.tag in ENDED_BY_NEXT.get(tag, ()):
                close(around.depth)
        if tag == "br":
            text.append(" ")
        elif tag not in VOID and not (tag in ("html", "body") and n_open[tag]):
            stack.append(_Open(tag, found[3], stack[-1], len(blocks)))
            n_open[tag] += 1
            elements.append(stack[-1])
    add(page[at:].partition("<!--")[0])
    close(1)
    end_block()
    if any(e.article and e.outside for e in elements):
        _take_in({e for e in elements if e.tag == "main"}, elements)
        if article := _wrapped_article(elements, blocks):
            _take_in({article}, elements)
    digests: list[int] = []
    template_ends: dict[int, int] = {}  # by first block; an element ends after those that it holds
    for digest, element, end in closed:
        if element.tag not in TEXT_BLOCKS:
            digests.append(digest)
            if is_template(digest):
                template_ends[element.first_block] = end
    kept: list[tuple[int, str]] = []
    after = 0
    for number, (element, whole) in enumerate(blocks):
        after = max(after, template_ends.get(number, 0))
        if number >= after and not element.outside:
            kept.append((element.article, whole))
    best = max((article for article, _ in kept), default=0)
    return "\n".join(whole for article, whole in kept if article == best), digests


def page_host(url: Column) -> Column:
    """The host of an address in lower case, empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def page_templates(pages: DataFrame) -> DataFrame:
    """For each page that has some, the hashes of its subtrees that recur on its host.

    Takes ``page`` (a key), ``host`` and ``html``. A page's list holds nothing but its own
    subtrees, so it stays short however many recur on the host.
    """

    kind = pa.struct([("text", pa.int64()), ("subtrees", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<text:long,subtrees:array<long>>")
    def parts(pages: pa.Array) -> pa.Array:
        read = (read_page(p.as_py()) for p in pages)
        return pa.array([{"text": xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1,
                          "subtrees": sorted(set(digests))} for text, digests in read], kind)

    parsed = workspace.materialize(pages.select("page", "host", parts("html").alias("parts")))
    found = parsed.select("page", "host", "parts.text", F.explode("parts.subtrees").alias("subtree"))
    # Written as a table, so that the join can split a subtree that is on very many pages over several tasks
    path = workspace.new_location(pages.sparkSession, "recurring")
    found.select("host", "subtree", "text").distinct().groupBy("host", "subtree").count().filter(
        F.col("count") >= LEAST_PAGES).drop("count").write.parquet(path)
    recurring = pages.sparkSession.read.parquet(path)
    return found.join(recurring, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("template"))


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of each page (``page_id``, ``url``, ``html``); a null page has an empty text.

    Pages without a host are read without a template.
    """
    located = in_small_batches(pages).select("page_id", "url", "html", page_host(F.col("url")).alias("host"),
                                             F.xxhash64("page_id", "url", "html").alias("page"))
    templates = page_templates(located.filter("host <> ''"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, template in zip(batch["html"], batch["template"], strict=True):
                known = frozenset(template.as_py() or ())
                texts.append(read_page(page.as_py(), known.__contains__)[0])
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    return located.join(templates, "page", "left").select("page_id", "url", "html", "template").mapInArrow(
        read, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = main_texts(tables.read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
