"""Main text of web pages by the consensus of each host's pages.

Pages of one host share a layout. Every page scores its containers by the text
they hold outside links and boilerplate. From the best one it climbs to the article
or main element around it, or else to where the text around it belongs to it as well,
and votes for the path of that container: tag names with classes, numbers in them
generalised. Votes are counted per host,
inside each task first, and every page is then read again through the path that
won on its host. A page that lacks this path keeps its own best container.

Markup may be cut off, wrongly nested or missing. Missing and empty pages have an empty text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventlens.llm.storage import materialise

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe svg annotation annotation-xml".split())
#: Elements that are never part of the main text.
BOILERPLATE = frozenset("head nav header footer aside form button select dialog menu audio video canvas object".split()) | RAW
#: Elements that do not begin a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr math mfenced mfrac mi mn mo mover mroot mrow ms mspace "
                   "msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
#: Elements that may hold the main text.
CONTAINERS = frozenset("article main section div td body".split())
#: Elements that a following one of the same kind ends.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Words in a class or id that mark an element as boilerplate.
MARKS = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
                  "consent disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination "
                  "popup promo promoted related reply replies share sharing sidebar social sponsor sponsored subscribe "
                  "toolbar widget".split())
#: Words that turn a mark after them into a statement about the layout, as in "with-sidebar".
MODIFIERS = frozenset("with without has no".split())
#: Marks that are also topics of a text, as in "share-prices" or "comment-on-law" ...
TOPICS = frozenset("banner comment comments consent footer header notice related reply replies share sharing social sponsor".split())
#: ... unless only such words follow, which name a part of the layout.
LAYOUT = frozenset("area articles author avatar bar block body bottom box btn button buttons col column columns container content "
                   "count email entry facebook form group icon icons inner item items left link links linkedin list main media "
                   "meta more nav news on outer page pages panel post posts respond right row section site stories text this "
                   "thread title top twitter user via whatsapp wrap wrapper".split())
#: Share of a page's text from which an element around it is not boilerplate, whatever its name.
MOST = 0.8
#: Elements that say themselves that they hold the main text.
MAIN = ("article", "main")
#: Comments, declarations and tags. A quote begins a value only after an equals sign.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"
                   r"<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"\b(class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Share of a container's score that its parent gets as well.
PARENT_SHARE = 0.7


def is_mark(name: str) -> bool:
    """Whether a class or id names boilerplate."""
    words = [word for word in re.split(r"[^a-z]+", name.lower()) if word]
    return any(word in MARKS and (k == 0 or words[k - 1] not in MODIFIERS) and (
        word not in TOPICS or LAYOUT.union(MARKS).issuperset(words[k + 1:])) for k, word in enumerate(words))


class _Element:
    __slots__ = ("tag", "path", "skip", "link", "container", "score", "parent", "begin", "end", "plain", "linked",
                 "never", "mark", "inside", "main")

    def __init__(self, tag: str, parent: _Element | None, names: list[str], kept: bool = False, begin: int = 0) -> None:
        self.tag, self.parent, self.score = tag, parent, 0.0
        self.begin = self.end = begin  # its blocks of text
        self.plain = self.linked = 0  # letters outside and inside links
        step = ".".join([tag, *sorted(re.sub(r"\d+", "#", name) for name in names)])
        # A digest of the path, as the paths of deeply nested elements are long.
        self.path = "" if not parent else parent.path if tag not in CONTAINERS else hashlib.blake2b(
            f"{parent.path}/{step}".encode("utf-8", "replace"), digest_size=16).hexdigest()
        marked = tag == "form" or tag not in ("body", "html", "article", "main") and any(map(is_mark, names))
        self.never = bool(parent and parent.never) or tag in BOILERPLATE and tag != "form"
        self.mark = self if marked and not kept else parent.mark if parent else None
        self.inside, self.main = 0, False  # of a marked element: letters outside links, and whether an article is in it
        self.skip = self.never or self.mark is not None
        self.link = tag == "a" or bool(parent and parent.link)
        self.container = self if tag in CONTAINERS or not parent else parent.container


def containers(page: str, kept: frozenset[int] = frozenset()) -> tuple[list[_Element], list[str]]:
    """The containers of a page with their scores, and its blocks of text, both in page order.

    A container's blocks, from its ``begin`` to its ``end``, are those of everything inside it; white space in a block is
    one space. Marked elements and
    forms are left out, but not those that begin at a place in ``kept``. If the page has no article outside of them,
    those around an article or most of the text are kept.
    """
    top = node = _Element("", None, [])
    found, blocks, pieces, letters, linked, position = [top], [], [], 0, 0, 0
    opened = Counter()  # elements by tag that are open
    marks, free, article = {}, 0, False  # marked elements by place; letters and an article outside of them

    def text(raw: str) -> None:
        nonlocal letters, linked, free
        if raw and not node.never and not node.link:
            if node.mark:
                node.mark.inside += len(raw.strip())
            else:
                free += len(raw.strip())
        if raw and not node.skip:
            pieces.append(raw)
            letters += 0 if node.link else len(raw)
            linked += len(raw) if node.link else 0

    def end_block() -> None:
        nonlocal pieces, letters, linked
        if pieces and (block := " ".join(html.unescape("".join(pieces)).split())):
            blocks.append(block)
            holder = node.container
            holder.score += letters
            holder.plain += letters
            holder.linked += linked
            holder.end = len(blocks)
        pieces, letters, linked = [], 0, 0

    while token := TOKEN.search(page, position):
        text(page[position:token.start()])
        position = token.end()
        closing, tag = token[1], (token[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            text(" ")
        if closing:
            above = node if opened[tag] else top
            while above.parent and above.tag != tag and (tag not in INLINE or above.tag in INLINE):
                above = above.parent
            if above.parent and above.tag == tag:  # an inline end tag closes no block
                while node is not above.parent:
                    opened[node.tag] -= 1
                    node = node.parent
        elif tag in RAW:
            closes = re.compile(f"</{tag}\\s*>", re.I).search(page, position)
            position = closes.end() if closes else len(page)
        elif tag not in VOID and not token[0].endswith("/>"):
            while tag not in INLINE and node.tag in INLINE or node.tag == tag and tag in SELF_CLOSING or (
                    node.tag == "p" and tag not in INLINE):
                opened[node.tag] -= 1
                node = node.parent
            opened[tag] += 1
            node = _Element(tag, node, [n for a in ATTRIBUTE.finditer(token[3]) for n in (a[2] or a[3] or a[4] or "").split()],
                            token.start() in kept, len(blocks))
            if node.mark is node:
                marks[token.start()] = node
            if tag in MAIN and not node.never:
                if node.mark:
                    node.mark.main = True
                else:
                    article = True
            if node.container is node:
                found.append(node)
    text(page[position:])
    end_block()
    if marks and not article and not kept:
        for mark in reversed(marks.values()):
            if outer := mark.parent.mark:
                outer.inside += mark.inside
                outer.main |= mark.main
            else:
                free += mark.inside
        if kept := frozenset(at for at, m in marks.items() if not m.never and (m.main or m.inside > MOST * free)):
            return containers(page, kept)
    for inner in reversed(found[1:]):
        outer = inner.parent.container
        outer.score += PARENT_SHARE * inner.score
        outer.plain += inner.plain
        outer.linked += inner.linked
        outer.end = max(outer.end, inner.end)
    return found, blocks


def best_container(found: list[_Element]) -> _Element:
    """The whole main text around the container with the highest score, the first of equals.

    That is the outermost article around it, or else the main element. Without these, a parent is taken as long as
    what it adds is text and not mostly links.
    """
    best = node = max(found, key=lambda c: c.score)
    around = [node]
    while node.parent:
        node = node.parent.container
        around.append(node)
    for tag in MAIN:
        if homes := [c for c in around if c.tag == tag]:
            return homes[-1]
    for outer in around[1:]:
        plain, linked = outer.plain - best.plain, outer.linked - best.linked
        if 2 * linked > plain:
            break
        if plain:
            best = outer
    return best


def best_path(page: str | None) -> str:
    """Path of the container that holds the page's main text."""
    return best_container(containers(page or "")[0]).path


def text_at(page: str | None, path: str | None) -> str:
    """Text of the containers at ``path``, or of the page's best container if it has none with text."""
    found, blocks = containers(page or "")
    chosen = [c for c in found if c.path == path and c.begin < c.end]
    return "\n".join(block for c in chosen or [best_container(found)] for block in blocks[c.begin:c.end])


def extract_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` without the markup column, with the main text in ``text_col``; a column of that name is replaced."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)", 1))

    def vote(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            paths = [best_path(page.as_py()) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["_host", "_path"])

    votes = pages.select(host.alias("_host"), html_col).mapInArrow(vote, "_host string, _path string").groupBy(
        "_host", "_path").agg(F.count(F.lit(1)).alias("_votes"))
    first = F.row_number().over(Window.partitionBy("_host").orderBy(F.desc("_votes"), "_path"))
    winners = materialise(votes.withColumn("_rank", first).filter("_rank = 1").select("_host", "_path"), "host-paths")

    def extract(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts = [text_at(page.as_py(), path.as_py()) for page, path in zip(batch.column(html_col), batch.column("_path"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())],
                                             [*kept, text_col])

    rows = pages.withColumn("_host", host).join(winners, "_host", "left")
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    fields = [f for f in pages.schema.fields if f.name in kept]
    return rows.select(*kept, html_col, "_path").mapInArrow(extract, StructType([*fields, StructField(text_col, StringType())]))
