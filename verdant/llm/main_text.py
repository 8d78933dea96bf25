"""Main text of web pages, by wrappers learnt from the pages of each host.

Pages of one host come from few templates.  Their element trees are aligned by
simple tree matching: the largest number of elements that can be paired while
parents and order stay the same.  A slot that reads the same on all pages is
template; a slot whose text varies is content.  Wrappers merge, so each task
learns from the pages it reads, and only small trees are shuffled.

Parts that varying text cannot tell from an article are left out by what they
are: menus, adverts, forms, comments and the like, from their tag, role, or
class and id names.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.settings import output_dir

BLOCK_TAGS = frozenset(
    "html body main article section header hgroup h1 h2 h3 h4 h5 h6 p div blockquote pre figure figcaption address center "
    "ul ol li dl dt dd details summary table caption thead tbody tfoot tr td th hr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their text is no markup and runs up to their own end tag.
RAW_TAGS = frozenset("script style title textarea noscript template iframe noembed noframes xmp".split())
LEFT_OUT_TAGS = frozenset("head nav footer aside form button select datalist dialog menu object audio video canvas svg".split())
LEFT_OUT_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar contentinfo complementary footer "
    "sidebar aside widget ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "cookie cookies consent gdpr notice notices notification alert alertdialog popup modal overlay newsletter subscribe "
    "signup login search social share sharing comment comments disqus reply replies respond related recommended".split()
)
# Class names that tell of a page's state, such as "has-sidebar", name no part.
_STATE = re.compile(r"^(?:has|no|with|without|is)-|-(?:open|closed|enabled|disabled|on|off)$")
# Which open elements a new one ends; all other blocks end a paragraph.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_WITHIN = frozenset("ul ol dl table".split())

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>?")
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

DEEPEST = 100  # elements nested deeper count as part of the one at this depth
MOST_SLOTS = 2000  # a wrapper drops its rarest slots beyond this; their text then counts as content
ENOUGH_PAGES = 5  # different pages that must share a slot's text before it counts as template
MOST_WRAPPERS = 2000  # wrappers a task holds before it hands them on
LINKED = 0.75  # share of linked characters from which a slot is a menu, outside articles


class Element:
    """A block element: ``parts`` are its texts and block elements in order."""

    __slots__ = ("label", "tag", "parts", "linked")

    def __init__(self, label: str, tag: str) -> None:
        self.label, self.tag, self.parts, self.linked = label, tag, [], 0


def _names(attributes: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)}


def _left_out(tag: str, names: dict[str, str], in_article: bool) -> bool:
    if tag in LEFT_OUT_TAGS or (tag == "header" and not in_article):
        return True
    if not names or tag in ("html", "body", "main"):
        return False
    tokens = [t for value in names.values() for t in value.lower().split() if not _STATE.search(t)]
    words = {w for t in tokens for w in re.findall("[a-z]+", t)}
    if tag == "article":
        return bool(words & {"comment", "comments", "reply", "ad", "advert", "sponsored"})
    return not words.isdisjoint(LEFT_OUT_NAMES) or ("header" in words and not in_article)


def _label(tag: str, names: dict[str, str]) -> str:
    """The tag with its first class or id that has no digits: numbered names differ from page to page."""
    for value in (names.get("class", ""), names.get("id", "")):
        for token in value.split():
            if not any(c.isdigit() for c in token):
                return f"{tag}.{token}"
    return tag


def parse(html: str) -> Element:
    """Block elements of a page without the parts that are left out.

    Broken markup never fails: unclosed elements end with their parent or the
    page, stray end tags are ignored, and a ``<`` that starts no tag is text.
    """
    root = Element("page", "page")
    stack = [("page", root, False)]  # tag, element that takes its text (None: left out), whether in an article
    inline: list[str] = []
    linked = 0
    links = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(inline).split())
        element = stack[-1][1]
        if text and element is not None:
            element.parts.append(text)
            element.linked += min(linked, len(text))
        inline.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and stack[-1][1] is not None:
            text = unescape(text) if "&" in text else text
            inline.append(text)
            linked += len(text) if links else 0

    at, size, pattern = 0, len(html), _TAG
    while at < size:
        start = html.find("<", at)
        if start < 0:
            add(html[at:])
            break
        add(html[at:start])
        following = html[start + 1 : start + 2]
        if following in ("!", "?"):
            close = "-->" if html.startswith("<!--", start) else ">"
            end = html.find(close, start + 2)
            at = size if end < 0 else end + len(close)
            continue
        found = pattern.match(html, start)
        if found is None and (following.isalpha() or following == "/"):
            # a quote stays open up to the end, so quotes no longer tell where tags end
            pattern = _LOOSE_TAG
            found = pattern.match(html, start)
        if found is None:
            add("<")
            at = start + 1
            continue
        at = found.end()
        tag = found[2].lower()
        if found[1]:
            if tag == "a":
                links = max(links - 1, 0)
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag), 0)
            if depth:
                end_block()
                del stack[depth:]
            continue
        if tag in RAW_TAGS:
            end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else size
            continue
        if tag == "br":
            add(" ")
        elif tag == "a":
            links += 1
        if tag == "hr":
            end_block()
        if tag in VOID_TAGS:
            continue
        if tag in BLOCK_TAGS:
            end_block()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in _ENDS.get(tag, ("p",)):
                    del stack[depth:]
                    break
                if tag not in _ENDS or stack[depth][0] in _WITHIN:
                    break
        _, parent, in_article = stack[-1]
        names = _names(found[3]) if "=" in found[3] and parent is not None else {}
        if parent is None or _left_out(tag, names, in_article):
            end_block()
            stack.append((tag, None, in_article))
        elif tag in BLOCK_TAGS:
            element = parent
            if len(stack) < DEEPEST:
                element = Element(_label(tag, names), tag)
                parent.parts.append(element)
            stack.append((tag, element, in_article or tag in ("article", "main")))
    end_block()
    return root


# A slot of a wrapper, as stored: what it matches, the text that all its elements share (None where
# texts differ), hashes of a few different pages that share it, its characters, those in links, the
# number of pages that have it, and the slots inside it.
LABEL, TEXT, SHARED_BY, SIZE, IN_LINKS, PAGES, SLOTS = range(7)


def slots_of(elements: list[Element], page: int = 0) -> list:
    """The slot of one or more sibling elements of one kind; ``page`` is a hash of the page's text."""
    texts = [" ".join(p for p in e.parts if isinstance(p, str)) for e in elements]
    inside: dict[str, list[Element]] = {}
    for e in elements:
        for part in e.parts:
            if isinstance(part, Element):
                inside.setdefault(part.label, []).append(part)
    same = texts[0] if texts.count(texts[0]) == len(texts) else None
    size, linked = sum(map(len, texts)), sum(e.linked for e in elements)
    return [elements[0].label, same, [page] if same else [], size, linked, 1, [slots_of(x, page) for x in inside.values()]]


def _matches(a: list, b: list) -> list[list[int]]:
    """Simple tree matching: how many slots of ``a[:i]`` and ``b[:j]``, with all inside them, can be paired in order."""
    most = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            pair = most[i - 1][j - 1] + 1 + _matches(x[SLOTS], y[SLOTS])[-1][-1] if x[LABEL] == y[LABEL] else 0
            most[i][j] = max(most[i - 1][j], most[i][j - 1], pair)
    return most


def paired(a: list, b: list) -> list[tuple[int, int]]:
    """The slots of two lists that the largest matching pairs."""
    if [s[LABEL] for s in a] == [s[LABEL] for s in b]:
        return [(i, i) for i in range(len(a))]
    most, pairs, i, j = _matches(a, b), [], len(a), len(b)
    while i and j:
        if most[i][j] == most[i - 1][j]:
            i -= 1
        elif most[i][j] == most[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def merge(a: list, b: list) -> list:
    """One slot for both: what differs varies, what only one has stays in its place."""
    slots, i, j = [], 0, 0
    for x, y in [*paired(a[SLOTS], b[SLOTS]), (len(a[SLOTS]), len(b[SLOTS]))]:
        slots += a[SLOTS][i:x] + b[SLOTS][j:y]
        if x < len(a[SLOTS]):
            slots.append(merge(a[SLOTS][x], b[SLOTS][y]))
        i, j = x + 1, y + 1
    text = a[TEXT] if a[TEXT] == b[TEXT] else None
    shared_by = sorted({*a[SHARED_BY], *b[SHARED_BY]})[:ENOUGH_PAGES] if text else []
    return [a[LABEL], text, shared_by, *(a[k] + b[k] for k in (SIZE, IN_LINKS, PAGES)), slots]


def _page_counts(slot: list) -> list[int]:
    return [slot[PAGES]] + [n for s in slot[SLOTS] for n in _page_counts(s)]


def trimmed(wrapper: list) -> list:
    """The wrapper without its rarest slots, once it has more than ``MOST_SLOTS``."""
    counts = sorted(_page_counts(wrapper), reverse=True)
    if len(counts) <= MOST_SLOTS:
        return wrapper

    def common(slot: list) -> list:
        return [*slot[:SLOTS], [common(s) for s in slot[SLOTS] if s[PAGES] > counts[MOST_SLOTS]]]

    return common(wrapper)


def _text(element: Element) -> Iterator[str]:
    for part in element.parts:
        if isinstance(part, str):
            yield part
        else:
            yield from _text(part)


def _find(element: Element, tag: str) -> list[Element]:
    inside = [p for p in element.parts if isinstance(p, Element)]
    return [x for p in inside for x in ([p] if p.tag == tag else _find(p, tag))]


def _template_slots(page: list, host: list, in_article: bool, found: set[int]) -> None:
    """Note the page's slots that are template by the host's wrapper."""
    if page[TEXT] and len(host[SHARED_BY]) >= ENOUGH_PAGES:
        found.add(id(page))
    elif not in_article and host[SIZE] and host[IN_LINKS] > LINKED * host[SIZE]:
        found.add(id(page))
    for i, j in paired(page[SLOTS], host[SLOTS]):
        _template_slots(page[SLOTS][i], host[SLOTS][j], in_article, found)


def _content(element: Element, slot: list, template: set[int]) -> Iterator[str]:
    # a heading belongs to its article even where all pages share it
    keep = id(slot) not in template or element.tag in ("h1", "h2", "h3")
    inside = {s[LABEL]: s for s in slot[SLOTS]}
    for part in element.parts:
        if isinstance(part, Element):
            yield from _content(part, inside[part.label], template)
        elif keep:
            yield part


def extract(html: str, wrapper: list | None) -> str:
    """The page's content: its longest article, else its main part, else all that the wrapper does not call template."""
    page = parse(html)
    slot, template = slots_of([page]), set()
    articles = _find(page, "article") or _find(page, "main")
    if wrapper is not None:
        _template_slots(slot, wrapper, bool(articles), template)
    kept = set()
    if articles:
        kept = {id(max(articles, key=lambda a: sum(map(len, _text(a)))))}

    def pieces(element: Element, own: list) -> Iterator[str]:
        if not kept or id(element) in kept:
            yield from _content(element, own, template)
            return
        inside = {s[LABEL]: s for s in own[SLOTS]}
        for part in element.parts:
            if isinstance(part, Element):
                yield from pieces(part, inside[part.label])

    return " ".join(pieces(page, slot))


def _merged(a: list | None, b: list) -> list:
    return b if a is None else trimmed(merge(a, b))


def _wrapper_batch(found: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"host": pa.array(found, pa.string()), "wrapper": pa.array(map(json.dumps, found.values()), pa.string())})


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, list] = {}
    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page = parse(html.as_py() or "")
            found[host] = _merged(found.get(host), slots_of([page], xxhash.xxh3_64_intdigest("\n".join(_text(page)))))
            if len(found) >= MOST_WRAPPERS:
                yield _wrapper_batch(found)
                found = {}
    yield _wrapper_batch(found)


def _merge_group(rows: pa.Table) -> pa.Table:
    whole = None
    for wrapper in rows["wrapper"]:
        whole = _merged(whole, json.loads(wrapper.as_py()))
    return pa.Table.from_batches([_wrapper_batch({rows["host"][0].as_py(): whole})])


_merge_group.__annotations__ = {"rows": pa.Table, "return": pa.Table}


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per ``host`` of pages with ``host`` and ``html``."""
    columns = "host string, wrapper string"
    parts = pages.select("host", "html").mapInArrow(_learn, columns)
    # a host on very many pages is merged in parts first
    parts = parts.withColumn("part", F.spark_partition_id() % 64).groupBy("host", "part").applyInArrow(_merge_group, columns)
    return parts.groupBy("host").applyInArrow(_merge_group, columns)


def with_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """Add a page's main text, its blocks joined by spaces, as ``name``.

    ``pages`` has ``url`` and ``html``; other columns stay, and one called
    ``name`` is replaced.  A NULL or empty page has an empty text.  Pages
    without a readable URL form one host.  Copies of a page count once where
    a wrapper needs different pages.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    path = f"{output_dir(spark, None, 'page-wrappers')}/wrappers"
    host_wrappers(pages.select(host.alias("host"), "html")).write.parquet(path)
    # read back with its true size, by which Spark chooses how to join
    wrappers = spark.read.parquet(path).select(F.col("host").alias("_host"), F.col("wrapper").alias("_wrapper"))
    joined = pages.drop(name).withColumn("_host", host).join(wrappers, "_host", "left").drop("_host")
    kept = [c for c in joined.columns if c != "_wrapper"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, wrapper = None, None
        for batch in batches:
            texts = []
            for html, stored in zip(batch["html"], batch["_wrapper"].to_pylist()):
                if stored != last:
                    last, wrapper = stored, json.loads(stored) if stored else None
                texts.append(extract(html.as_py() or "", wrapper))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], names=[*kept, name])

    schema = joined.select(*kept, F.lit("").alias(name)).schema
    return joined.mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every stored web page."""
    texts = with_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
