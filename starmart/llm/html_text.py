"""Extract the main text of web pages by comparing pages of the same site.

A page is read into lines, one for each block of text. Elements that are never part
of an article leave at once: scripts, menus, forms, and whatever names itself an
advert, a notice or a comment, unless an article begins inside. The rest of a site's frame shows by its repetition:
each page is paired with the page of the same host whose URL path is nearest and that isn't a copy of it, their
lines are aligned by longest common subsequence, and shared lines are deleted.
Lines inside the element that a page marks as its article stay, even if another
article has them too.
"""

from __future__ import annotations

import html
import os.path
import re
from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import slices

# A quote opens a value only after an equals sign; a tag that is still open where the next begins is text.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^<>])*+)>|[^<]+|<""", re.DOTALL
)
_RAW = {name: re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE) for name in ("script", "style", "textarea", "title", "noscript")}
_LABEL = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)

# Elements that never hold article text.
FRAME_ELEMENTS = {
    "nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "svg", "iframe", "button",
    "select", "textarea", "dialog", "title", "menu", "object", "canvas", "audio", "video",
}
# Words by which elements name themselves parts of a page's frame, as a whole label or as its last word.
FRAME_LABELS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "banner", "sidebar", "menu", "nav", "navbar",
    "navigation", "breadcrumb", "breadcrumbs", "header", "footer", "cookie", "cookies", "consent", "notice", "popup",
    "modal", "newsletter", "subscribe", "share", "social", "related", "comment", "comments", "respond", "contentinfo",
    "complementary", "search", "alert",
}
# First words of labels that tell what an element has or lacks, not what it is.
FEATURE_PREFIXES = {"has", "no", "with", "without"}
ARTICLE_ELEMENTS = {"article", "main"}
# Elements within a line; all others end it.
INLINE_ELEMENTS = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID_ELEMENTS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_CELLS = {"td", "th", "caption"}
_SECTIONS = {"thead", "tbody", "tfoot"}
_TABLE_PARTS = _CELLS | _SECTIONS | {"table", "tr"}
_TABLE_BORDERS = _CELLS | {"table"}
_PARAGRAPH_BORDERS = _TABLE_BORDERS | {"button", "object"}
# Elements whose end tag may be left out: which ones a start tag ends, and the elements that this doesn't reach beyond.
_LISTS = {"ul", "ol", "menu", "dl", "table", "section", "article", "main", "nav", "aside", "header", "footer", "form"} | _CELLS
IMPLIED_ENDS = {
    "li": ({"li"}, _LISTS), "dt": ({"dt", "dd"}, _LISTS), "dd": ({"dt", "dd"}, _LISTS),
    "td": (_CELLS, {"table"}), "th": (_CELLS, {"table"}), "tr": (_CELLS | {"tr"}, {"table"}),
    **{name: (_CELLS | _SECTIONS | {"tr"}, {"table"}) for name in _SECTIONS},
}
OPTIONAL_ENDS = {"p", "li", "dt", "dd", "tr"} | _CELLS | _SECTIONS
# Start tags that end an open paragraph.
PARAGRAPH_ENDS = {
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "div", "dd", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol",
    "p", "pre", "section", "summary", "table", "ul",
}
ARTICLE_MARK = "\x01"
# Of two pages that share more than this, one is a copy of the other and tells nothing about the frame.
COPY_SHARE = 0.8
# How many different pages on either side are looked at for one that isn't a copy.
REACH = 4
# Hosts with more pages are cut into parts of about this size; there are never more large hosts than the second number.
PART_PAGES, LARGE_HOSTS = 2_000, 50_000
# What pages are ordered by.
PLACE = ("host", "path", "id", "digest")


def _is_frame(name: str, attributes: str) -> bool:
    if name in FRAME_ELEMENTS:
        return True
    if not attributes or name in ARTICLE_ELEMENTS or name in ("html", "body"):
        return False
    labels = " ".join(next(filter(None, found), "") for found in _LABEL.findall(attributes)).lower()
    words = [re.split("[_-]+", label) for label in labels.split()]
    return any(own[-1] in FRAME_LABELS and own[0] not in FEATURE_PREFIXES for own in words) or bool(_HIDDEN.search(attributes))


class _Lines:
    """Collects a page's lines while its elements open and close.

    Text in a frame element is held apart until the element ends. It is dropped then,
    but kept if an article began inside, or if an element that only its label makes a
    frame lacks its end tag, as nobody knows what belongs to it.
    """

    def __init__(self):
        self.opened: list[str] = []
        self.places: dict[str, list[int]] = {}  # where in ``opened`` each name stands
        self.frames: list[int] = []  # where in ``opened`` frame elements stand
        self.held: list[tuple[list[str], list[str]]] = [([], [])]  # lines and the parts of an unfinished one, for each frame
        self.articles = 0

    def end_line(self):
        lines, parts = self.held[-1]
        if line := " ".join(html.unescape("".join(parts)).split()):
            lines.append((ARTICLE_MARK if self.articles else "") + line)
        parts.clear()

    def keep_frame(self):
        """Hand the text of the innermost frame to what surrounds it."""
        self.end_line()
        lines, _ = self.held.pop()
        self.frames.pop()
        self.end_line()
        self.held[-1][0].extend(lines)

    def close(self, at: int):
        """End the element at a place in ``opened`` and all inside it; -1 stands for the page."""
        while len(self.opened) > max(at, 0):
            name, place = self.opened[-1], len(self.opened) - 1
            if self.frames and self.frames[-1] == place:
                if place == at or name in FRAME_ELEMENTS or name in OPTIONAL_ENDS:
                    self.held.pop()
                    self.frames.pop()
                else:
                    self.keep_frame()
            self.opened.pop()
            self.places[name].pop()
            if name in ARTICLE_ELEMENTS:
                self.end_line()
                self.articles -= 1

    def last(self, names: set[str]) -> int:
        """The innermost place of any of these elements, -1 if none is open."""
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)

    def start(self, name: str, is_frame: bool):
        if name in PARAGRAPH_ENDS and self.places.get("p") and self.last({"p"}) > self.last(_PARAGRAPH_BORDERS):
            self.close(self.last({"p"}))
        ended, within = IMPLIED_ENDS.get(name, ((), ()))
        while ended and (at := self.last(ended)) > self.last(within):
            self.close(at)
        if name in VOID_ELEMENTS:
            return
        if name in ARTICLE_ELEMENTS:
            while self.frames:
                self.keep_frame()
            self.articles += 1
        if is_frame:
            self.frames.append(len(self.opened))
            self.held.append(([], []))
        self.places.setdefault(name, []).append(len(self.opened))
        self.opened.append(name)

    def end(self, name: str):
        """An end tag counts for the innermost element of its name, but not across the border of a table cell."""
        at = self.last({name})
        if at >= 0 and (name in _TABLE_PARTS or at > self.last(_TABLE_BORDERS)):
            self.close(at)


def page_lines(page: str) -> list[str]:
    """The lines of a page outside its frame; those in a marked article begin with ``ARTICLE_MARK``."""
    found, at = _Lines(), 0
    while token := _TOKEN.match(page, at):
        at = token.end()
        name = token[2]
        if name is None:
            if token[0][:2] not in ("<!", "<?"):
                found.held[-1][1].append(token[0])
            continue
        name, closing = name.lower(), bool(token[1])
        if name in _RAW and not closing:
            end = _RAW[name].search(page, at)
            at = end.end() if end else len(page)
            found.end_line()
            continue
        if name not in INLINE_ELEMENTS:
            found.end_line()
        if closing:
            found.end(name)
        elif token[3].endswith("/") and (name == "svg" or found.places.get("svg")):
            continue  # only in drawings does a slash end an element
        else:
            found.start(name, name not in VOID_ELEMENTS and _is_frame(name, token[3]))
    found.end_line()
    found.close(-1)
    return found.held[0][0]


def common_lines(lines: list[str], others: list[str]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``others``.

    A line that a page repeats is told apart by its count so far: its third
    occurrence matches only the third one of the other page. That makes the
    subsequence a longest increasing one, found in little more than linear time.
    """
    seen, places = Counter(), {}
    for at, line in enumerate(others):
        places[line, seen[line]] = at
        seen[line] += 1
    seen.clear()
    tails, ends, before = [], [], {}
    for at, line in enumerate(lines):
        place = places.get((line, seen[line]))
        seen[line] += 1
        if place is None:
            continue
        k = bisect_left(tails, place)
        before[at] = ends[k - 1] if k else None
        tails[k:k + 1], ends[k:k + 1] = [place], [at]
    common, at = set(), ends[-1] if ends else None
    while at is not None:
        common.add(at)
        at = before[at]
    return common


def is_copy(lines: list[str], shared: set[int]) -> bool:
    """Whether what a page shares with another is its article and not just the frame.

    Lines count by the square of their length, as articles have the long lines and frames many short ones.
    """
    weights = [len(line) ** 2 for line in lines]
    return sum(weights[k] for k in shared) > COPY_SHARE * sum(weights)


def main_text(lines: list[str], neighbours: Iterable[list[str]]) -> str:
    """The page's lines without those shared with the first neighbour that isn't a copy of it, joined by spaces."""
    plain, frame = [line.lstrip(ARTICLE_MARK) for line in lines], set()
    for neighbour in neighbours:
        shared = common_lines(plain, [line.lstrip(ARTICLE_MARK) for line in neighbour])
        if not is_copy(plain, shared):
            frame = shared
            break
    return " ".join(text for k, text in enumerate(plain) if k not in frame or lines[k][0] == ARTICLE_MARK)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Successive pages of one group with the same lines, as one run that holds the lines once."""
    run = None
    for batch in batches:
        for start in range(0, len(batch), 500):
            for page in batch.slice(start, 500).to_pylist():
                group, lines = (page["host"], page["part"]), page["lines"]
                if run is None or run["group"] != group or run["text"] != lines:
                    if run:
                        yield run
                    run = {"group": group, "text": lines, "lines": lines.split("\n") if lines else [], "path": page["path"], "pages": []}
                if not page["is_guest"]:
                    run["pages"].append((page["id"], page["url"], page["path"]))
    if run:
        yield run


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages arrive ordered by group and path; each is compared with those around it, the nearest path first."""
    first = next(batches, None)
    if first is None:
        return
    id_type = first.schema.field("id").type

    def finished(run: dict, around: list[dict]) -> pa.RecordBatch:
        near, known, texts = [other for other in around if other["group"] == run["group"]], {}, []
        for _, _, path in run["pages"]:
            shared = [-len(os.path.commonprefix([path, other["path"]])) for other in near]
            order = tuple(sorted(range(len(near)), key=shared.__getitem__))
            if order not in known:
                known[order] = main_text(run["lines"], (near[k]["lines"] for k in order))
            texts.append(known[order])
        ids, urls, _ = zip(*run["pages"])
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(urls, pa.string()), pa.array(texts, pa.string())], names=["id", "url", "text"])

    window: deque[dict | None] = deque([None] * (2 * REACH + 1), maxlen=2 * REACH + 1)
    for run in chain(_runs(chain([first], batches)), [None] * REACH):
        window.append(run)
        if (middle := window[REACH]) and middle["pages"]:
            # From the middle outwards, so that of equally near paths the closest page comes first.
            around = [window[REACH + side * k] for k in range(1, REACH + 1) for side in (-1, 1)]
            yield finished(middle, [other for other in around if other])


def _place(page: dict) -> tuple:
    """Where a page stands among all pages, in the order by which Spark sorts ``PLACE``."""
    return page["host"], page["path"], page["id"] is not None, page["id"], page["digest"]


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first pages of the outermost runs of a sorted partition, as many as a page beyond it can be compared with."""
    from pyspark import TaskContext

    first, last, before = [], deque(maxlen=REACH + 1), None
    for batch in batches:
        for page in batch.to_pylist():
            if (page["host"], page["digest"]) != before:
                before = page["host"], page["digest"]
                last.append(page)
                if len(first) <= REACH:
                    first.append(page)
    if first:
        part, schema = TaskContext.get().partitionId(), batch.schema
        for side, pages in enumerate((first, last)):
            rows = pa.RecordBatch.from_pylist(list(pages), schema)
            yield rows.append_column("part", pa.array([part] * len(rows), pa.int64())).append_column("side", pa.array([side] * len(rows), pa.int64()))


def _guests(parts: list[tuple[list[dict], list[dict]]]) -> dict[tuple, list[int]]:
    """The pages that parts need besides their own: the place of each and the parts it visits.

    ``parts`` holds the first pages of every part's first and last runs. A run that goes on in the
    next part is one run, however many parts it fills, and its first page stands for it.
    """
    guests: dict[tuple, list[int]] = {}

    def same(a: dict, b: dict) -> bool:
        return (a["host"], a["digest"]) == (b["host"], b["digest"])

    before: deque[dict] = deque(maxlen=REACH + 1)
    for part, (_, last) in enumerate(parts):
        for page in before:
            guests.setdefault(_place(page), []).append(part)
        for page in last:
            if not before or not same(before[-1], page):
                before.append(page)
    after: deque[dict] = deque(maxlen=REACH + 1)
    for part in reversed(range(len(parts))):
        for page in after:
            guests.setdefault(_place(page), []).append(part)
        for page in reversed(parts[part][0]):
            if after and same(after[0], page):
                after[0] = page
            else:
                after.appendleft(page)
    return guests


def _lines_and_parts(starts: list[tuple], guests: dict[tuple, list[int]]):
    """Read pages into lines and deal those of large hosts into the parts that begin at ``starts``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in slices(batch["html"]):
                pages = batch.slice(offset, len(texts)).drop_columns(["html", "is_large"])
                is_large = batch["is_large"].slice(offset, len(texts)).to_pylist()
                offset += len(texts)
                lines = ["\n".join(page_lines(text or "")) for text in texts.to_pylist()]
                digests = [blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest() for text in lines]
                rows, parts = list(range(len(lines))), [0] * len(lines)
                if starts and any(is_large):
                    for k, page in enumerate(pages.select(["host", "path", "id"]).to_pylist()):
                        if is_large[k]:
                            place = _place(page | {"digest": digests[k]})
                            parts[k] = bisect_right(starts, place) - 1
                            visited = guests.get(place, ())
                            rows.extend([k] * len(visited))
                            parts.extend(visited)
                is_guest = [False] * len(lines) + [True] * (len(rows) - len(lines))
                found = pages.append_column("digest", pa.array(digests, pa.binary())).append_column("lines", pa.array(lines, pa.string())).take(pa.array(rows, pa.int64()))
                yield found.append_column("part", pa.array(parts, pa.int64())).append_column("is_guest", pa.array(is_guest, pa.bool_()))

    return read


def _with_lines(pages: DataFrame, id_type: str) -> DataFrame:
    """Pages as lines, each with its ``part``; pages that other parts need for comparison come once more as guests.

    Hosts with up to ``PART_PAGES`` pages are one part. Larger ones are cut along the order of
    their paths, and every part gets the nearest pages beyond its borders too. So a page
    is compared with the same pages as if its host were in one piece, wherever the cuts are. To find
    those pages, the ones of large hosts are read once more beforehand, which leaves only their digests.
    """
    total = pages.count()
    size = max(PART_PAGES, -(-total // LARGE_HOSTS))
    large = pages.groupBy("host").agg(F.count(F.lit(1)).alias("own")).where(F.col("own") > size)
    held = large.agg(F.sum("own")).first()[0]
    schema = f"id {id_type}, url string, host string, path string, digest binary, lines string, part long, is_guest boolean"
    if not held:
        return pages.withColumn("is_large", F.lit(False)).mapInArrow(_lines_and_parts([], {}), schema)
    large = F.broadcast(large.select("host", F.lit(True).alias("is_large")))
    known = pages.join(large, "host").select("id", "url", "host", "path", "html", "is_large")
    places = known.mapInArrow(_lines_and_parts([], {}), schema).select(*PLACE).checkpoint()
    sorted_places = places.repartitionByRange(-(-held // size), *PLACE).sortWithinPartitions(*PLACE)
    edges: dict[int, tuple[list[dict], list[dict]]] = {}
    for row in sorted_places.mapInArrow(_edges, f"host string, path string, id {id_type}, digest binary, part long, side long").collect():
        page = row.asDict()
        page["digest"] = bytes(page["digest"])
        edges.setdefault(page.pop("part"), ([], []))[page.pop("side")].append(page)
    parts = [edges[part] for part in sorted(edges)]
    starts = [_place(first[0]) for first, _ in parts]
    flagged = pages.join(large, "host", "left").select("id", "url", "host", "path", "html", F.coalesce("is_large", F.lit(False)).alias("is_large"))
    return flagged.mapInArrow(_lines_and_parts(starts, _guests(parts)), schema)


def extract_main_text(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Every page's ``id``, ``url`` and main ``text``; null and empty pages have an empty text.

    A page is compared with the pages of its host that have the nearest paths, copies of it left out.
    Pages without a host are compared with each other.
    """
    id_type = pages.schema[id_col].dataType.simpleString()
    url = F.col(url_col)
    placed = pages.select(
        F.col(id_col).alias("id"),
        url.alias("url"),
        F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1), F.lit("")).alias("path"),
        F.col(html_col).alias("html"),
    )
    return (
        _with_lines(placed, id_type)
        .repartition("host", "part")
        .sortWithinPartitions("host", "part", "path", "id", "digest")
        .drop("digest")
        .mapInArrow(_compare_neighbours, f"id {id_type}, url string, text string")
    )
