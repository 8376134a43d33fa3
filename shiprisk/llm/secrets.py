"""Find credentials in texts, also inside encoded parts.

Every text starts a worklist of layers.  A layer is scanned with the patterns
below, then each encoded part in it (URL and Unicode escapes, base64, gzip or
zlib data) becomes a new layer, until no layer gives a new one.  Layers seen
before are skipped, so data that unpack to themselves end too.  Positions in a
layer map back to the characters of the text that they came from.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shiprisk.llm.batches import add_text_columns

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")  # a run with a later start is shorter still, so short runs need no match
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
ENCODED_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
ENCODED = ENCODED_BYTES + b"=%\\\r\n"
BLOCK = 1 << 16  # bytes that are unpacked at once
PIECE = 64 << 20  # bytes of unpacked data that are scanned at once
OVERLAP = 1 << 12  # bytes at least that two pieces share

Span = tuple[int, int, str]
Place = Callable[[int, int], tuple[int, int]]


def scan(text: str) -> list[Span]:
    """(start, end, kind) of the plain credentials of one layer."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def as_text(data: bytes) -> str:
    """Bytes as text; each byte that isn't valid UTF-8 becomes one character, so positions stay known."""
    return data.decode("utf-8", "surrogateescape")


def unescape(run: str) -> str:
    """Text of a run of URL or Unicode escapes."""
    if run[0] == "%":
        return as_text(bytes.fromhex(run.replace("%", "")))
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "surrogatepass")


def is_packed(data: bytes) -> bool:
    """Whether data start like gzip or zlib data."""
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 1 and (data[0] << 8 | data[1]) % 31 == 0)


def unpack(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Content of all members of gzip or zlib data, in blocks, up to the end or the first damage."""
    engine = None
    for block in blocks:
        while block:
            engine = engine or zlib.decompressobj(wbits=47)
            try:
                content = engine.decompress(block, BLOCK)
            except zlib.error:
                return
            if content:
                yield content
            block = engine.unconsumed_tail
            if engine.eof:
                block, engine = engine.unused_data.lstrip(b"\0"), None
    if engine and (content := engine.flush()):
        yield content


def whole_character(data: bytearray, at: int) -> int:
    """Last place up to ``at`` in an encoded part from which the rest can be decoded by itself."""
    if line := data.rfind(b"\n", max(0, at - OVERLAP), at) + 1:
        return line
    if (escape := max(data.rfind(b"%", max(0, at - 2), at), data.rfind(b"\\", max(0, at - 5), at))) >= 0:
        return escape
    return at - (at - len(data[:at].rstrip(ENCODED_BYTES))) % 4


def pieces(blocks: Iterable[bytes]) -> Iterator[str]:
    """Texts of about ``PIECE`` bytes that overlap, so that what one cuts off is whole in the next."""
    held = bytearray()
    for block in blocks:
        held += block
        if len(held) >= PIECE:
            yield as_text(bytes(held))
            # the next one starts before any encoded part that reaches the end
            half = len(held) // 2
            start = half + len(held[half:-min(OVERLAP, half // 2)].rstrip(ENCODED))
            del held[:start if start > half else whole_character(held, half)]
    yield as_text(bytes(held))


def packed_texts(data: bytes) -> Iterator[str] | None:
    """Content of packed data, also if packed more than once; None if they aren't packed, or damaged from the start."""
    first, rest = data[:BLOCK], (data[i:i + BLOCK] for i in range(BLOCK, len(data), BLOCK))
    seen: set[bytes] = set()
    unpacked = False
    while is_packed(first) and first not in seen:
        seen.add(first)
        inner = unpack(chain([first], rest))
        content = next(inner, None)
        if content is None:
            break
        first, rest, unpacked = content, inner, True
    return pieces(chain([first], rest)) if unpacked else None


def base64_parts(text: str) -> Iterator[list[tuple[int, int]]]:
    """Start and end of the lines of each base64 part: single runs, and those wrapped at one width."""
    for m in BASE64.finditer(text):
        yield [m.span()]
    for m in WRAPPED.finditer(text):
        lines = [(m.start() + r.start(), m.start() + r.end()) for r in BASE64_LINE.finditer(m[0])]
        sizes = [b - a for a, b in lines]
        at = before = 0
        while at < len(lines):
            end = at + 1
            while end < len(lines) and sizes[end] == sizes[at]:
                end += 1
            end += end < len(lines) and sizes[end] < sizes[at]  # the last line may be shorter
            if end > at + 1:
                yield lines[at:end]
            if at - before == 1 and sizes[before] < sizes[at]:  # a first line shortened by what stands before it
                yield lines[before:end]
            before, at = at, end


def inner_layers(text: str) -> Iterator[tuple[str, Place]]:
    """Encoded parts of a layer: new text, and a function from a span of it to the span that it came from."""
    if "%" in text or "\\u" in text:
        parts, at, size = [], 0, 0
        # of each escaped character: its place in the new text, and where its escape starts and ends
        places, starts, ends = array("q"), array("q"), array("q")
        for m in ESCAPES.finditer(text):
            plain = unescape(m[0])
            parts += [text[at:m.start()], plain]
            size += m.start() - at
            where = m.start()
            for place, c in enumerate(plain, size):
                places.append(place)
                starts.append(where)
                where += 3 * len(c.encode("utf-8", "surrogateescape")) if m[0][0] == "%" else 6 * (1 + (ord(c) > 0xFFFF))
                ends.append(where)
            size += len(plain)
            at = m.end()
        if parts:
            yield "".join([*parts, text[at:]]), partial(unescaped_span, places, starts, ends)
    for lines in base64_parts(text):
        run = "".join([text[a:b] for a, b in lines]).rstrip("=")
        run = run[:len(run) - (len(run) % 4 == 1)]  # a single last character holds no byte
        data = base64.b64decode(run.replace("-", "+").replace("_", "/") + "=" * (-len(run) % 4))
        contents = packed_texts(data)
        if contents is not None:
            whole = lines[0][0], lines[-1][1]
            for layer in contents:
                yield layer, lambda a, b, whole=whole: whole
        else:
            layer = as_text(data)
            yield layer, partial(encoded_span, layer, lines)


def unescaped_span(places: array, starts: array, ends: array, a: int, b: int) -> tuple[int, int]:
    """Where a span of a text without escapes stands in the text with them."""
    def origin(at: int) -> tuple[int, int]:
        i = bisect_right(places, at) - 1
        if i >= 0 and places[i] == at:
            return starts[i], ends[i]
        start = ends[i] + at - places[i] - 1 if i >= 0 else at
        return start, start + 1

    return origin(a)[0], origin(b - 1)[1]


def encoded_span(layer: str, lines: list[tuple[int, int]], a: int, b: int) -> tuple[int, int]:
    """Where the base64 characters of a span of the decoded text stand."""
    if not layer.isascii():
        a, b = (len(layer[:i].encode("utf-8", "surrogateescape")) for i in (a, b))
    first, last = a * 4 // 3, -(-b * 4 // 3) - 1
    start = end = -1
    for begin, stop in lines:
        if start < 0 and first < stop - begin:
            start = begin + first
        if last < stop - begin:
            end = begin + last + 1
            break
        first -= stop - begin
        last -= stop - begin
    return start, end


def without_parts(spans: set[Span], base: list[Span]) -> set[Span]:
    """Spans without those that hold a part of another's secret, as a single line of wrapped data does."""
    kept, starts, reach = set(base), {}, -1
    for a, b, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
        if starts.get(kind) != a and not (kind == "hex" and b <= reach):
            kept.add((a, b, kind))
        starts[kind] = a
        if kind == "hex":
            reach = max(reach, b)
    return kept


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Credentials written plainly, and all with those of inner layers; by start, then kind."""
    order = lambda s: (s[0], KINDS.index(s[2]), s[1])
    base = sorted(scan(text), key=order)
    found, seen = set(base), set()
    work: list[tuple[Iterator[tuple[str, Place]], list[Place]]] = [(inner_layers(text), [])]
    while work:
        layers, places = work[-1]
        layer, place = next(layers, (None, None))
        if layer is None:
            work.pop()
            continue
        if not layer:
            continue
        inner = [place, *places]

        def origin(a: int, b: int) -> tuple[int, int]:
            for p in inner:
                a, b = p(a, b)
            return a, b

        key = hash(layer), len(layer), origin(0, len(layer))
        if key in seen:
            continue
        seen.add(key)
        found |= {(*origin(a, b), kind) for a, b, kind in scan(layer)}
        work.append((inner_layers(layer), inner))
    return base, sorted(without_parts(found, base), key=order)


def find_secrets(docs: DataFrame, text_column: str = "text", base_column: str = "plain_secrets",
                 all_column: str = "secrets") -> DataFrame:
    """Add the credentials of every whole text as arrays of ``kind, start, end``.

    ``plain_secrets`` has those written plainly, ``secrets`` those inside
    encoded parts as well; positions are code points, the end exclusive, and an
    encoded credential covers the characters that hold it.  Kinds are
    ``assign`` (a value given to a password, secret, token or key), ``access``
    (cloud access keys) and ``hex`` (long hexadecimal strings).  A null or empty
    text has none.  Compressed parts are read to their end.
    """
    kind = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                     T.StructField("end", T.IntegerType())]))

    def prepare():
        def compute(texts: list[str]) -> list:
            spans = [find_spans(t) for t in texts]
            return [[[{"kind": k, "start": a, "end": b} for a, b, k in own[i]] for own in spans] for i in (0, 1)]

        return compute

    return add_text_columns(docs, text_column, [T.StructField(base_column, kind), T.StructField(all_column, kind)],
                            prepare)
