"""Credentials in texts, also where they are encoded.

Each text is scanned as it stands. Whatever in it decodes - URL escapes,
Unicode escapes, UTF-16, base64, compressed data inside base64 - makes a new
layer that is scanned and decoded in turn, until no layer gives a new one. Every
character of a layer knows which part of the original text it came from, so a
finding in any layer is reported as a span of the original.

All that is looked for is ASCII. Decoded bytes are therefore read as one
character each, and need not be valid text as a whole. Nothing tells where in a
run of base64 characters the data begins, so each run is decoded from its first
four characters on; wrapped lines count as one run.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

#: Kinds of findings, in the order in which ties on a position are listed.
KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Runs of fewer characters do not count, so the scan skips them at once.
HEX = re.compile(r"[0-9a-f]{24,}")

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
#: ASCII characters as UTF-16 has them, in either byte order.
WIDE = re.compile(r"(?:[\x01-\x7f]\x00){6,}[\x01-\x7f]?")
LINE_BREAK = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*")
BASE64 = re.compile(rf"[A-Za-z0-9+/_-]{{16,}}(?:{LINE_BREAK.pattern}[A-Za-z0-9+/_-]+)*={{0,2}}")

#: The shortest stretch of bytes that can hold a credential, encoded or not.
READABLE = re.compile(rb"[\t\n\r -~]{12}|(?:[\t\n\r -~]\x00){11}")

#: How compressed data begins, and what opens it.
PACKED = (
    (b"\x1f\x8b\x08", lambda: zlib.decompressobj(31)),
    (b"\x78\x01", zlib.decompressobj), (b"\x78\x5e", zlib.decompressobj),
    (b"\x78\x9c", zlib.decompressobj), (b"\x78\xda", zlib.decompressobj),
    (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ\x00", lzma.LZMADecompressor),
)
#: How the same beginnings look in base64.
PACKED_BASE64 = re.compile(r"H4sI|e(?:A[E-H]|F[4-7]|J[w-z]|N[o-r])|Qlpo[MNO]|[/_]Td6WFoA")

#: Unpacked data is scanned in texts of about ``PIECE`` characters that share ``OVERLAP`` characters.
PIECE, OVERLAP = 1 << 22, 1 << 16
#: A place where no encoded data goes on. Data without one is kept together up to ``LONGEST`` characters.
GAP = re.compile(r"[^A-Za-z0-9+/_=%\\&#;{}\s\x00-]|(?<=\S) (?=\S)|\x00\x00")
LONGEST = 1 << 26

FINDINGS = "array<struct<kind: string, start: long, end: long, layer: string>>"


@dataclass
class Layer:
    """A text and, for each character or for all alike, the part of the original it stands for."""

    text: str
    start: np.ndarray | int
    end: np.ndarray | int
    path: str

    def span(self, a: int, b: int) -> tuple[int, int]:
        """The part of the original that the characters from ``a`` to before ``b`` stand for."""
        return (self.start, self.end) if isinstance(self.start, int) else (int(self.start[a]), int(self.end[b - 1]))


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each credential in plain text."""
    if ":" in text or "=" in text:
        for m in ASSIGN.finditer(text):
            if m.end(1) - m.start(1) >= 6:
                yield "assign", m.start(), m.end()
    for m in ACCESS.finditer(text):
        if m.end() - m.start() >= 20:
            yield "access", m.start(), m.end()
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _replaced(layer: Layer, pattern: re.Pattern, decode, name: str) -> Layer | None:
    """``layer`` with each match decoded in place; ``decode`` gives the new text and the width of each character."""
    texts, starts, ends, done = [], [], [], 0
    for m in pattern.finditer(layer.text):
        if (new := decode(m)) is None:
            continue
        text, widths = new
        texts += [layer.text[done : m.start()], text]
        if not isinstance(layer.start, int):
            cuts = m.start() + np.concatenate([[0], np.cumsum(widths)])
            starts += [layer.start[done : m.start()], layer.start[cuts[:-1]]]
            ends += [layer.end[done : m.start()], layer.end[cuts[1:] - 1]]
        done = m.end()
    if not texts:
        return None
    if isinstance(layer.start, int):
        return Layer("".join(texts) + layer.text[done:], layer.start, layer.end, f"{layer.path}>{name}")
    return Layer("".join(texts) + layer.text[done:], np.concatenate([*starts, layer.start[done:]]),
                 np.concatenate([*ends, layer.end[done:]]), f"{layer.path}>{name}")


def _url(m: re.Match) -> tuple[str, list[int]]:
    raw = bytes.fromhex(m[0].replace("%", ""))
    try:
        text = raw.decode()
        return text, [3 * len(c.encode()) for c in text]
    except UnicodeDecodeError:
        return raw.decode("latin-1"), [3] * len(raw)


def _escape(m: re.Match) -> tuple[str, list[int]] | None:
    code = int(m[6]) if m[6] else int(next(filter(None, m.groups())), 16)
    return (chr(code), [len(m[0])]) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def _wide(m: re.Match) -> tuple[str, list[int]]:
    text = m[0][::2]
    return text, [2] * (len(m[0]) // 2) + [1] * (len(m[0]) % 2)


def _opener(data: bytes):
    return next((opener for mark, opener in PACKED if data.startswith(mark)), None)


def _unpacked(source: Iterator[bytes | None], after: list[bytes] | None = None) -> Iterator[bytes | None]:
    """What compressed data holds, all members of it, piece by piece; a None at the end says that it stops short.

    ``after`` gets what follows the last member.
    """
    data = next(source, None) or b""
    while opener := _opener(data):
        reader = opener()
        while not reader.eof:
            try:
                out = reader.decompress(data, PIECE)
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                yield None
                return
            data = getattr(reader, "unconsumed_tail", b"")
            if out:
                yield out
            elif not reader.eof and not (data := next(source, None)):
                yield None
                return
        data = reader.unused_data.lstrip(b"\x00")
        if len(data) < 6:
            data += next(source, None) or b""
    if after is not None:
        after.append(data)


def _contents(raw: bytes) -> tuple[Iterator[bytes | None], int]:
    """What is left of ``raw`` when nothing in it is compressed any more, and how many times it was."""
    pieces, head, seen, depth = iter([raw]), raw, set(), 0
    while _opener(head) and head not in seen:  # some data unpacks to itself
        seen.add(head)
        inner = _unpacked(pieces)
        first = next(inner, None)
        if first is None:
            # Two bytes can look like packed data by chance, the longer marks hardly.
            broken = [] if head.startswith(b"\x78") else [None]
            return chain([head] if depth or broken else [], pieces, broken), depth
        pieces, head, depth = chain([first], inner), first, depth + 1
    return pieces, depth


def _texts(pieces: Iterator[bytes]) -> Iterator[str]:
    """The pieces as overlapping texts, cut where no encoded data goes on."""
    text = ""
    for piece in pieces:
        text += piece.decode("latin-1")
        if len(text) < PIECE:
            continue
        back, cut = OVERLAP, 0
        while not cut and back < 2 * len(text):
            cut = max((m.end() for m in GAP.finditer(text, max(0, len(text) - back))), default=0)
            back *= 2
        if cut > OVERLAP or len(text) >= LONGEST:
            cut = cut if cut > OVERLAP else len(text)
            yield text[:cut]
            text = text[cut - OVERLAP :]
    yield text


def _limited(pieces: Iterator[bytes | None], limit: int | None, short: list) -> Iterator[bytes]:
    """The pieces up to ``limit`` bytes in all; ``short`` gets an entry if that, or what they come from, is not the whole."""
    total = 0
    for piece in pieces:
        if piece is None or (limit is not None and total + len(piece) > limit):
            short.append(True)
            if piece:
                yield piece[: limit - total]
            return
        total += len(piece)
        yield piece


def _opened(layer: Layer, limit: int | None, unread: set[tuple[int, int]]) -> Iterator[Layer]:
    """The texts that the base64 runs of ``layer`` hold; ``unread`` gets the spans of compressed data not read to its end."""
    for m in BASE64.finditer(layer.text):
        body, at = m[0].rstrip("="), None
        if "\n" in body or "\\" in body:
            inside = np.ones(len(body), bool)
            for gap in LINE_BREAK.finditer(body):
                inside[gap.start() : gap.end()] = False
            body, at = LINE_BREAK.sub("", body), m.start() + np.flatnonzero(inside)
        for first in range(4):
            raw = _decoded(body[first:])
            if not READABLE.search(raw):
                continue
            text, path = raw.decode("latin-1"), f"{layer.path}>base64"
            if isinstance(layer.start, int):
                yield Layer(text, layer.start, layer.end, path)
                continue
            ends = np.arange(1, len(text) + 1)
            begin, end = first + (ends - 1) * 4 // 3, first - (-ends * 4 // 3) - 1
            begin, end = (m.start() + begin, m.start() + end) if at is None else (at[begin], at[end])
            end[-1] = m.end() - 1  # with the padding
            yield Layer(text, layer.start[begin], layer.end[end], path)
        for mark in PACKED_BASE64.finditer(body):
            raw, begin, end, after = _decoded(body[mark.start() :]), m.start() + mark.start(), m.end(), []
            if at is not None:
                # A word on the next line can look like one more line of the data.
                deque(_unpacked(iter([raw]), after), maxlen=0)
                begin = int(at[mark.start()])
                if after and (after[0] or not m[0].endswith("=")):
                    end = int(at[mark.start() - (len(after[0]) - len(raw)) * 4 // 3 - 1]) + 1
            (pieces, depth), span, short = _contents(raw), layer.span(begin, end), []
            for text in _texts(_limited(pieces, limit, short)):
                if text:
                    yield Layer(text, *span, f"{layer.path}>base64" + ">compressed" * depth)
            if short:
                unread.add(span)


def _decoded(body: str) -> bytes:
    """The bytes of base64 characters of either alphabet; a last one that is too few for a byte is left out."""
    body = body[: len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body + "=" * (-len(body) % 4), altchars=b"-_")


def _inner(layer: Layer, limit: int | None, unread: set[tuple[int, int]]) -> Iterator[Layer]:
    """All layers that come out of ``layer`` in one step."""
    steps = (("%", URL_ESCAPES, _url, "url"), ("\\&", UNICODE_ESCAPES, _escape, "unicode"), ("\x00", WIDE, _wide, "utf16"))
    for signs, pattern, decode, name in steps:
        if any(c in layer.text for c in signs) and (new := _replaced(layer, pattern, decode, name)):
            yield new
    yield from _opened(layer, limit, unread)


def _search(text: str, limit: int | None) -> tuple[list[tuple[str, int, int, str]], set[tuple[int, int]]]:
    """All findings, and the spans of compressed data that was not read to its end."""
    found = {(kind, a, b): "text" for kind, a, b in scan(text)}
    unread: set[tuple[int, int]] = set()
    if "%" in text or "\\" in text or "&#" in text or "\x00" in text or BASE64.search(text):
        place = np.arange(len(text) + 1)
        # Layers are made one at a time, as long data has many.
        todo, seen = [_inner(Layer(text, place[:-1], place[1:], "text"), limit, unread)], set()
        while todo:
            if (layer := next(todo[-1], None)) is None:
                todo.pop()
                continue
            key = (hash(layer.text), len(layer.text), *layer.span(0, len(layer.text)))
            if key in seen:
                continue
            seen.add(key)
            for kind, a, b in scan(layer.text):
                found.setdefault((kind, *layer.span(a, b)), layer.path)
            todo.append(_inner(layer, limit, unread))
    order = sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))
    return [(*f, found[f]) for f in order], unread


def find_secrets(text: str, max_unpacked: int | None = None) -> tuple[list[tuple[str, int, int, str]], int]:
    """All findings in ``text`` and its layers, and the number of places with compressed data read in part only.

    A finding is (kind, start, end, layer), in code points of ``text``, end
    exclusive, ordered by start, kind and end. The same span of the same kind
    is listed once, with the first layer that showed it. Compressed data is
    read to its end, or up to ``max_unpacked`` bytes if given.
    """
    found, unread = _search(text, max_unpacked)
    return found, len(unread)


def secret_findings(docs: DataFrame, *, text_col: str = "text", max_unpacked: int | None = None) -> DataFrame:
    """``docs`` with the credentials found in each text.

    Adds ``findings``, an array of kind (``assign``: a value given to a name
    like password; ``access``: a cloud access key; ``hex``: a long hexadecimal
    value), start and end in code points, and ``layer``, which is ``text`` for
    plain findings and else says how they were encoded; and ``n_partly_read``,
    the number of places with compressed data that is broken off or damaged, or
    longer than ``max_unpacked`` bytes if that is given; it is scanned up to there. Columns of these names are replaced. Null and
    empty texts have no findings.
    """
    kept = docs.select([c for c in docs.columns if c not in ("findings", "n_partly_read")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layer", pa.string())]))
        for batch in batches:
            results = [find_secrets(text.as_py() or "", max_unpacked) for text in batch[text_col]]
            rows = [[dict(zip(("kind", "start", "end", "layer"), f, strict=True)) for f in found] for found, _ in results]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rows, kind), pa.array([n for _, n in results], pa.int64())],
                [*batch.schema.names, "findings", "n_partly_read"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields]).add("findings", DataType.fromDDL(FINDINGS)).add("n_partly_read", "long"))


def redact(text: str, findings: list[tuple[str, int, int, str]], mark: str = "[REDACTED]") -> str:
    """``text`` with every found span, or run of overlapping spans, replaced by ``mark``."""
    parts, done = [], 0
    for _, start, end, _ in findings:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_secrets(docs: DataFrame, *, text_col: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every credential in ``text_col`` replaced by ``mark``; all else stays as it is.

    Compressed data that cannot be read to its end is replaced too, as nobody can tell what it holds.
    """

    def clean(text: str) -> str:
        found, unread = _search(text, None)
        return redact(text, sorted([*found, *(("unread", a, b, "") for a, b in unread)], key=lambda f: f[1]), mark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x if not x else clean(x) for x in (text.as_py() for text in batch[text_col])]
            at = batch.schema.get_field_index(text_col)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
