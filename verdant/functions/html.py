"""HTML element tables: the one Python stage of the extraction jobs.

Captured pages are real-world HTML, not XML: void tags without an end tag,
unclosed paragraphs, truncated documents, ads between listing cards.  Spark
has no HTML parser, so a small standard-library walker runs inside
``mapInArrow`` and turns each page into an array of element structs.  Every
selector, profile and field rule is then an ordinary Column expression over
that array (``filter``, ``exists``, ``try_element_at``), so the Python part
stays a tokenizer and the rules stay declarative.

Element fields:

``id``         0-based document order of the start tag
``tag``        lower-case tag name
``classes``    class attribute split on white space
``attrs``      attribute map (last duplicate wins; value-less attributes are '')
``t0``, ``t1``  the element's text nodes (its own and its descendants') are the
               page's text nodes ``t0 .. t1-1``; see ``text_of``
``path``       ids of the enclosing elements, outermost first
``last``       id of the element's last descendant (its own id when it has none);
               the descendants are exactly the ids ``id+1 .. last``
``start``      character offset of ``<`` of the start tag
``inner_start`` offset just after the start tag
``inner_end``  offset of the end tag (or where the element was closed implicitly)
``end``        offset just after the end tag

Text nodes are stored once per page, in two arrays next to the elements:
``pieces`` (as written, entities decoded) and ``stripped`` (each stripped of
white space).  An element's text - its text nodes stripped, empties dropped,
joined with '' - is built in Spark only where a rule reads it, so a page's
text crosses the Python boundary once instead of once per nesting level.

Tree rules: void elements (``br``, ``img``, ...) and ``<x/>`` close at once;
an end tag closes the nearest open element of that name and every element
opened inside it; an end tag with no open element of its name is ignored;
elements still open at the end of input end there.  Script and style text
belongs to its own element only.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Ship this module's code with the tasks that run it (pickled by value), so
# executors need only PySpark and pyarrow, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML void elements: they never take an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "keygen command basefont bgsound frame image isindex menuitem nextid spacer".split()
)
_RAW_TEXT_TAGS = frozenset(("script", "style"))
# Tags as most pages write them, except those after which text may be read differently.
_PLAIN_TAG = re.compile(r'<([a-zA-Z][a-zA-Z0-9]*)((?: [a-zA-Z-]+="[^"&]*")*)>')
_READ_APART = frozenset("script style title textarea xmp iframe noembed noframes noscript plaintext".split())
_PLAIN_ATTRIBUTE = re.compile(r' ([a-zA-Z-]+)="([^"]*)"')
_PLAIN_END_TAG = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)>")

ELEMENT = StructType(
    [
        StructField("id", IntegerType()),
        StructField("tag", StringType()),
        StructField("classes", ArrayType(StringType())),
        StructField("attrs", MapType(StringType(), StringType())),
        StructField("t0", IntegerType()),
        StructField("t1", IntegerType()),
        StructField("path", ArrayType(IntegerType())),
        StructField("last", IntegerType()),
        StructField("start", IntegerType()),
        StructField("inner_start", IntegerType()),
        StructField("inner_end", IntegerType()),
        StructField("end", IntegerType()),
    ]
)

_ARROW_ELEMENT = pa.struct(
    [
        ("id", pa.int32()),
        ("tag", pa.string()),
        ("classes", pa.list_(pa.string())),
        ("attrs", pa.map_(pa.string(), pa.string())),
        ("t0", pa.int32()),
        ("t1", pa.int32()),
        ("path", pa.list_(pa.int32())),
        ("last", pa.int32()),
        ("start", pa.int32()),
        ("inner_start", pa.int32()),
        ("inner_end", pa.int32()),
        ("end", pa.int32()),
    ]
)
# Places of the fields that the walker reads or fills in later.
_TAG, _T1, _PATH, _LAST, _INNER_END, _END = (ELEMENT.names.index(n) for n in ("tag", "t1", "path", "last", "inner_end", "end"))
# Pages are walked in slices of about this many bytes of HTML; their element tables take some forty times as much.
_SLICE_BYTES = 1 << 19


def _sorted_out(attrs: list[tuple[str, str | None]]) -> tuple[list[str], list[tuple[str, str]]]:
    """The classes, and the attributes with the last of each name only."""
    named = {key: value or "" for key, value in attrs}
    return named.get("class", "").split(), list(named.items())


def _attributes(written: str) -> tuple[list[str], list[tuple[str, str]]]:
    """Classes and attributes of a plain tag, from what follows its name."""
    return _sorted_out([(key.lower(), value) for key, value in _PLAIN_ATTRIBUTE.findall(written)])


class _Walker(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.html = html
        self.at = 0
        self.elements: list[list] = []
        self.stack: list[list] = []
        self.path: list[int] = []  # ids of the open elements; never changed in place, as elements share it
        self.texts: list[str] = []
        self.known: dict[str, tuple] = {}  # what ``_attributes`` gave: the cards of a page repeat their classes

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip declarations like ``<![x[ y ]]>``, which the tokenizer refuses, up to their ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else len(self.rawdata)

    def updatepos(self, i: int, j: int) -> int:
        """Follow the offset in the page; lines and columns are not needed."""
        self.at += max(j - i, 0)
        return j

    def parse_starttag(self, i: int) -> int:
        """Read plain tags by pattern; the tokenizer reads all others, at several times the cost."""
        end = self._plain_run(i)
        return end if end > i else super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        end = i if self.cdata_elem is not None else self._plain_run(i)
        return end if end > i else super().parse_endtag(i)

    def _plain_run(self, i: int) -> int:
        """Read plain tags, and the text between them, from ``i`` on; returns where the run ends."""
        page, before = self.rawdata, self.at - i
        known = self.known
        while True:
            closes = page.startswith("/", i + 1)
            tag = (_PLAIN_END_TAG if closes else _PLAIN_TAG).match(page, i)
            if not tag:
                return i
            name, end = tag[1].lower(), tag.end()
            if closes:
                self._end(name, before + i, before + end)
            elif name in _READ_APART:
                return i
            else:
                found = known.get(tag[2])
                if found is None:
                    found = known[tag[2]] = _attributes(tag[2])
                self._start(name, found, before + i, before + end)
            i = page.find("<", end)
            if i < 0:
                return end
            if i > end:
                text = page[end:i]
                self.handle_data(unescape(text) if "&" in text else text)

    def _start(self, tag: str, found: tuple[list, list], start: int, inner: int, empty: bool = False) -> None:
        number, at = len(self.elements), len(self.texts)
        # the fields of ELEMENT; those of a void element are final, the others wait for its end
        element = [number, tag, *found, at, at, self.path, number, start, inner, inner, inner]
        self.elements.append(element)
        if not empty and tag not in VOID_TAGS:
            self.stack.append(element)
            self.path = [*self.path, number]

    def _close(self, inner_end: int, end: int) -> None:
        """Close the innermost open element."""
        element = self.stack.pop()
        element[_T1], element[_LAST] = len(self.texts), len(self.elements) - 1
        element[_INNER_END], element[_END] = inner_end, end
        self.path = element[_PATH]

    def _end(self, tag: str, start: int, end: int) -> None:
        """Close the nearest open element of this name and all that are open inside it."""
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][_TAG] == tag:
                while len(self.stack) > depth + 1:
                    self._close(start, start)
                self._close(start, end)
                return

    def handle_starttag(self, tag, attrs):
        self._start(tag, _sorted_out(attrs), self.at, self.at + len(self.get_starttag_text() or ""))

    def handle_startendtag(self, tag, attrs):
        self._start(tag, _sorted_out(attrs), self.at, self.at + len(self.get_starttag_text() or ""), empty=True)

    def handle_endtag(self, tag):
        close_at = self.html.find(">", self.at)
        self._end(tag, self.at, len(self.html) if close_at < 0 else close_at + 1)

    def handle_data(self, data):
        if self.stack and self.stack[-1][_TAG] in _RAW_TEXT_TAGS:
            return
        self.texts.append(data)

    def finish(self) -> list[list]:
        self.close()
        while self.stack:
            self._close(len(self.html), len(self.html))
        return self.elements


def _walked(html: str | None) -> tuple[list[list], list[str]] | None:
    """Elements, as lists of their fields, and text nodes of one document; NULL in, NULL out.

    What stands before a place that cannot be read is kept.
    """
    if html is None:
        return None
    walker = _Walker(html)
    try:
        walker.feed(html)
    except (AssertionError, ValueError):
        pass  # the tokenizer gave up here; it never fails the job
    return walker.finish(), walker.texts


def walk(html: str | None) -> tuple[list[dict], list[str]] | None:
    """(elements, text nodes) of one document, as ``with_elements`` finds them; NULL in, NULL out."""
    doc = _walked(html)
    return doc and ([dict(zip(ELEMENT.names, e)) for e in doc[0]], doc[1])


def _element_tables(docs: list[tuple[list[list], list[str]] | None]) -> pa.Array:
    """Element tables of pages as one Arrow array, built field by field."""
    fields = list(zip(*(e for doc in docs if doc for e in doc[0]))) or [()] * len(_ARROW_ELEMENT)
    elements = pa.StructArray.from_arrays([pa.array(f, of.type) for f, of in zip(fields, _ARROW_ELEMENT)], fields=list(_ARROW_ELEMENT))
    ends = accumulate((len(doc[0]) if doc else 0 for doc in docs), initial=0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), elements, mask=pa.array([doc is None for doc in docs], pa.bool_()))


def _slices(batch: pa.RecordBatch, html: pa.Array) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole pages of about ``_SLICE_BYTES``."""
    first, held = 0, 0
    for row, size in enumerate(pc.binary_length(html).to_pylist(), start=1):
        held += size or 0
        if held >= _SLICE_BYTES or row == len(html):
            yield batch.slice(first, row - first)
            first, held = row, 0


def descendants(elements: Column, element: Column) -> Column:
    """The element's descendants in document order: a slice, not a scan of the page."""
    return F.slice(elements, element["id"] + 2, element["last"] - element["id"])


def element_text(doc: tuple[list[dict], list[str]], element: dict, raw: bool = False) -> str:
    """Python form of ``text_of`` for one walked element (used by tests and tools)."""
    pieces = doc[1][element["t0"] : element["t1"]]
    return "".join(pieces) if raw else "".join(p.strip() for p in pieces)


def with_elements(
    df: DataFrame, html_col: str, out_col: str = "elements", distinct_key: str | None = None
) -> DataFrame:
    """Append the element table of ``html_col`` as ``out_col``, with the page's text
    nodes as ``pieces`` and ``stripped``.

    Narrow: runs per Arrow batch inside the scan's tasks, no shuffle.  Select
    only the columns later stages need before calling it, so the Python
    worker receives the key columns and the HTML and nothing else.

    ``distinct_key`` names a column whose repeated values are exact copies of
    a row: a task keeps the first row of each key it sees and drops the rest,
    a map-side combine, so however many copies exist, at most one per task
    reaches later shuffles (which still remove the copies across tasks).
    """
    texts = ArrayType(StringType())
    schema = StructType(
        df.schema.fields
        + [
            StructField(out_col, ArrayType(ELEMENT)),
            StructField("pieces", texts),
            StructField("stripped", texts),
        ]
    )
    names = df.columns
    text_type = pa.list_(pa.string())

    def walk_slice(batch):
        docs = [_walked(h) for h in batch.column(names.index(html_col)).to_pylist()]
        elements = _element_tables(docs)
        pieces = pa.array([d[1] if d else None for d in docs], type=text_type)
        stripped = pa.array([[p.strip() for p in d[1]] if d else None for d in docs], type=text_type)
        return pa.RecordBatch.from_arrays(
            list(batch.columns) + [elements, pieces, stripped],
            names=names + [out_col, "pieces", "stripped"],
        )

    def first_copies(batch, seen: set):
        if distinct_key is None:
            return batch
        keys = batch.column(names.index(distinct_key)).to_pylist()
        keep = []
        for k in keys:
            keep.append(k not in seen)
            seen.add(k)
        return batch if all(keep) else batch.filter(pa.array(keep))

    def run(batches):
        seen: set = set()
        for whole in batches:
            whole = first_copies(whole, seen)
            # walk in slices so a batch never holds the element tables of all its pages at once
            for part in _slices(whole, whole.column(names.index(html_col))):
                yield walk_slice(part)
            whole = part = None  # let go of this batch before the next one is read

    return df.mapInArrow(run, schema)


def text_of(element: Column, texts: Column) -> Column:
    """An element's text from the page's text nodes (``stripped`` or ``pieces``)."""
    return F.array_join(F.slice(texts, element["t0"] + 1, element["t1"] - element["t0"]), "")


def with_texts(elements: Column, stripped: Column, pieces: Column | None = None) -> Column:
    """Elements with ``text`` (stripped pieces joined) and, when ``pieces`` is given,
    ``raw`` (pieces as written) added."""
    if pieces is None:
        return F.transform(elements, lambda e: e.withField("text", text_of(e, stripped)))
    return F.transform(
        elements,
        lambda e: e.withField("text", text_of(e, stripped)).withField("raw", text_of(e, pieces)),
    )
