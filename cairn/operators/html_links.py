"""Links of ordinary web pages, which are HTML but seldom well-formed XML.

Start tags are found the way the HTML standard reads text: markup inside
comments, scripts, styles and titles is plain text, elements need not be
closed, and whatever the page's end cuts off doesn't count. Only tags are
read and no tree is built, so an ill-formed page loses no links and a long one
needs no more memory than its text. Addresses are resolved by RFC 3986.
"""

from __future__ import annotations

import html.entities
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANK = "\t\n\f\r "

_MARKUP = re.compile(r"<(?:(?P<start>[A-Za-z])|(?P<end>/[A-Za-z])|(?P<comment>!--)|(?P<other>[!?]|/(?!>)))")
_TAG_NAME = re.compile(rf"[^{_BLANK}/>]*")
_CLOSE = re.compile(">")
# Both <!--> and <!---> are complete comments.
_EMPTY_COMMENT, _COMMENT_END = re.compile("-?>"), re.compile("--!?>")
_ATTRIBUTE = re.compile(rf"""
    [{_BLANK}/]*+
    (?: (?P<close>>)
      | (?P<name>[^{_BLANK}/>][^{_BLANK}/>=]*+)
        (?: [{_BLANK}]*+ = [{_BLANK}]*+
            (?: "(?P<double>[^"]*+)"?+ | '(?P<single>[^']*+)'?+ | (?P<bare>[^{_BLANK}>]*+) ) )?+ )""".replace(_BLANK, r"\t\n\f\r\x20"), re.VERBOSE)

# Elements whose content is text up to their own end tag.
_TEXT_ELEMENTS = {"title", "textarea", "style", "xmp", "iframe", "noembed", "noframes", "script"}
_TEXT_END = {name: re.compile(rf"</(?={name}[{_BLANK}/>])", re.IGNORECASE) for name in _TEXT_ELEMENTS}
# A script may hold a comment, and scripts inside it that are closed on their own.
_SCRIPT_PARTS = re.compile(rf"<!--|-->|<(/?)(?=script[{_BLANK}/>])", re.IGNORECASE)

_REFERENCE = re.compile(r"&(?:\#(?:[xX]([0-9A-Fa-f]+)|([0-9]+));?|([A-Za-z][A-Za-z0-9]*)(;|=?))")

_ADDRESS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?", re.DOTALL)

_LEADING_DOTS = re.compile(r"\A(?:(?:\.\.?/)+(?:\.\.?\Z)?|\.\.?\Z)")
_SEGMENT = re.compile(r"/[^/]*|[^/]+")


def _decoded(reference: re.Match) -> str:
    hexadecimal, decimal, name, after = reference.groups()
    if name:
        # Without a semicolon, only old names that end there count: &copy=1 is a parameter.
        known = html.entities.html5.get(name + (";" if after == ";" else ""))
        return reference[0] if known is None or after == "=" else known
    digits = (hexadecimal or decimal).lstrip("0")
    number = int(digits or "0", 16 if hexadecimal else 10) if len(digits) < 9 else 0
    if not 0 < number <= 0x10FFFF or 0xD800 <= number < 0xE000:
        return "�"
    if 0x80 <= number < 0xA0:
        # These numbers mean Windows-1252 characters where it has one.
        return bytes([number]).decode("cp1252", "ignore") or chr(number)
    return chr(number)


def attribute_text(value: str) -> str:
    """An attribute's value with its character references decoded."""
    return _REFERENCE.sub(_decoded, value.replace("\0", "�")) if "&" in value or "\0" in value else value


def _script_end(text: str, place: int) -> int:
    """Where the end tag of a script begins, or -1."""
    commented = nested = False
    while part := _SCRIPT_PARTS.search(text, place):
        place = part.end()
        if part[0] == "<!--":
            if not commented:
                commented, place = True, place - 2
        elif part[0] == "-->":
            commented = nested = False
        elif part[1]:
            if not nested:
                return part.start()
            nested = False
        else:
            nested = commented
    return -1


def link_addresses(page: str) -> Iterator[str]:
    """The ``href`` of every ``a`` start tag, in page order, without white space at its ends."""
    text = page.replace("\r\n", "\n").replace("\r", "\n") if "\r" in page else page
    place = 0
    while found := _MARKUP.search(text, place):
        if found["comment"]:
            closed = _EMPTY_COMMENT.match(text, found.end()) or _COMMENT_END.search(text, found.end())
        elif found["other"]:
            closed = _CLOSE.search(text, found.end())
        else:
            name = _TAG_NAME.match(text, found.end() - 1)
            href, closed = None, _ATTRIBUTE.match(text, name.end())
            while closed and not closed["close"]:
                if href is None and closed["name"].lower() == "href":
                    href = closed["double"] or closed["single"] or closed["bare"] or ""
                closed = _ATTRIBUTE.match(text, closed.end())
            if closed and found["start"]:
                tag = name[0].lower()
                if tag == "a" and href is not None:
                    yield attribute_text(href).strip(_BLANK)
                if tag == "plaintext":
                    return
                if tag in _TEXT_ELEMENTS:
                    end = _TEXT_END[tag].search(text, closed.end())
                    place = _script_end(text, closed.end()) if tag == "script" else end.start() if end else -1
                    if place < 0:
                        return
                    continue
        if not closed:
            return
        place = closed.end()


def _without_dots(path: str) -> str:
    """``path`` with its ``.`` and ``..`` segments applied."""
    path = _LEADING_DOTS.sub("", path)
    kept: list[str] = []
    segments = _SEGMENT.findall(path)
    for segment in segments:
        if segment == "/..":
            del kept[-1:]
        elif segment != "/.":
            kept.append(segment)
    return "".join(kept) + ("/" if segments and segments[-1] in ("/.", "/..") else "")


def resolve(href: str, base: str | None) -> str | None:
    """``href`` as an address of its own, without its fragment; null when it needs a base and there is none."""
    scheme, host, path, query = _ADDRESS.match(href).groups()
    if scheme is None:
        if base is None:
            return None
        scheme, base_host, base_path, base_query = _ADDRESS.match(base).groups()
        if host is None:
            host = base_host
            if not path:
                path, query = base_path, base_query if query is None else query
            else:
                if not path.startswith("/"):
                    path = "/" + path if host is not None and not base_path else base_path[:base_path.rfind("/") + 1] + path
                path = _without_dots(path)
        else:
            path = _without_dots(path)
    else:
        path = _without_dots(path)
    return "".join([f"{scheme}:" if scheme is not None else "", f"//{host}" if host is not None else "", path,
                    f"?{query}" if query is not None else ""])


# Pages read, and links returned, together.
_PAGES, _LINKS = 100, 20_000


def page_links(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``(key, pos, href, target)`` for every link of every page; ``pos`` counts a page's links from 0."""
    fields = ["key", "pos", "href", "target"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int32(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=fields)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for first in range(0, batch.num_rows, _PAGES):
                some = batch.slice(first, _PAGES)
                for number, base, text in zip(*(some.column(name).to_pylist() for name in ("key", "url", "html")), strict=True):
                    for pos, href in enumerate(link_addresses(text)):
                        rows.append((number, pos, href, resolve(href, base)))
                        if len(rows) == _LINKS:
                            yield batch_of(rows)
                            rows = []
        if rows:
            yield batch_of(rows)

    return (pages.where(F.col(page).isNotNull())
            .select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.col(page).alias("html"))
            .mapInArrow(links, "key long, pos int, href string, target string").withColumnRenamed("key", key))
