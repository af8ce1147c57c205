"""Secrets in texts, also where they hide under URL, Unicode, base64 or compressed layers.

A worklist starts with the text as it stands. Each layer taken from it is scanned for secrets and
then unwrapped in every way that applies; what comes out goes on the worklist unless the same
text from the same place has been there before. So nested layers are followed until nothing new
appears, a layer that decodes to itself ends the search, and a secret that is repeated is found at each place. Every character of a layer knows which stretch of
the original text it comes from, so a secret is always reported by its place in the original.

Compressed layers are inflated and scanned in overlapping pieces, so one of any size takes about 250 MB.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds of secrets in order, their patterns, the group whose length counts and its least length.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})")
WRAPPED = 60  # columns from which a line is taken for wrapped base64 even if the next one is the last
TEXT = re.compile(r"[^\x00-\x08\x0e-\x1f\x7f\udc80-\udcff]{14,}")  # no secret is shorter, encoded or not
COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")
PIECE, OVERLAP = 1 << 24, 1 << 22  # bytes of inflated data that are scanned at a time, and that two pieces share


def find(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the secrets that stand in ``text`` itself, sorted."""
    found = []
    for kind, (_, pattern, group, least) in enumerate(KINDS):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


class Same(Sequence):
    """One number for every character of a text, however long."""

    def __init__(self, value: int, length: int):
        self.value, self.length = value, length

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, i):
        return [self.value] * len(range(self.length)[i]) if isinstance(i, slice) else self.value


class Layer:
    """A text and, for each character, where in the original it starts and ends."""

    def __init__(self, text: str, starts=None, ends=None):
        self.text = text
        self.starts = range(len(text)) if starts is None else starts
        self.ends = range(1, len(text) + 1) if ends is None else ends

    def replaced(self, pattern: re.Pattern, decode) -> Layer | None:
        """This layer with each match decoded in its place: ``decode`` gives (character,
        characters it took) pairs, or none if a match is no text."""
        if isinstance(self.starts, Same):  # all that a compressed stretch holds has the same place
            text = pattern.sub(lambda m: "".join(c for c, _ in decode(m[0])) or m[0], self.text)
            return None if text == self.text else Layer(text, Same(self.starts[0], len(text)), Same(self.ends[0], len(text)))
        texts, starts, ends, at, changed = [], [], [], 0, False
        for m in pattern.finditer(self.text):
            if not (pairs := decode(m[0])):
                continue
            texts.append(self.text[at:m.start()])
            starts += self.starts[at:m.start()]
            ends += self.ends[at:m.start()]
            at = m.start()
            for c, width in pairs:
                texts.append(c)
                starts.append(self.starts[at])
                ends.append(self.ends[at + width - 1])
                at += width
            changed = True
        if not changed:
            return None
        return Layer("".join(texts) + self.text[at:], starts + list(self.starts[at:]), ends + list(self.ends[at:]))

    def inner(self) -> Iterator[Layer]:
        """What this layer holds, unwrapped in each way that applies, one at a time as each may be large."""
        yield from self.unpacked()
        for sign, pattern, decode in (("%", PERCENT, _percent), ("\\", ESCAPES, _escapes)):
            if sign in self.text and (new := self.replaced(pattern, decode)):
                yield new

    def unpacked(self) -> Iterator[Layer]:
        """A layer for each text in base64, compressed or not.

        Four characters hold three bytes, so decoding from each of the first four characters covers
        every place where base64 may begin, such as after a '/' that belongs to a path. There the
        bytes around a text are no part of it: '/', '-' and '_' never decode to a letter or digit."""
        for run, places, last in _base64_runs(self.text):
            for skipped in range(4):
                data, at = _from_base64(run[skipped:]), places[skipped:]
                byte = done = 0
                whole = data.decode(errors="surrogateescape")
                for m in TEXT.finditer(whole):
                    byte += len(whole[done:m.start()].encode(errors="surrogateescape"))
                    starts, ends, done = [], [], m.end()
                    for c in m[0]:
                        starts.append(self.starts[at[byte * 4 // 3]])
                        byte += len(c.encode())
                        ends.append(self.ends[at[min(-(-byte * 4 // 3), len(at)) - 1]])
                    yield Layer(m[0], starts, ends)
                for first, end, text in _inflated(data):
                    start = self.starts[at[first * 4 // 3]]
                    end = self.ends[last - 1 if end == len(data) else at[-(-end * 4 // 3) - 1]]
                    yield Layer(text, Same(start, len(text)), Same(end, len(text)))


def _base64_runs(text: str) -> Iterator[tuple[str, Sequence[int], int]]:
    """Each run of base64 without its padding, where its characters stand, and where it ends.

    Lines of equal length, and a shorter last one, are one run, as base64 is often wrapped. A line that
    begins with a secret of its own begins a new run, and so do short lines after a single one."""
    end = 0
    while m := BASE64.search(text, end):
        end, width = m.end(), len(m[0])
        lines, places = [m[0]], [*range(m.start(), end)]
        while lines[-1][-1] != "=" and len(lines[-1]) == width and (n := NEXT_LINE.match(text, end)) and (
                len(n[1]) == width or len(n[1]) < width and (len(lines) > 1 or width >= WRAPPED)) and not _begins_secret(n[1]):
            lines.append(n[1])
            places += range(n.start(1), n.end(1))
            end = n.end()
        run = "".join(lines).rstrip("=")
        yield run, places[:len(run)], end


def _begins_secret(line: str) -> bool:
    return any(start == 0 for start, _, _ in find(_from_base64(line.rstrip("=")).decode("latin-1")))


def _text(data: bytes) -> str | None:
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return None if CONTROL.search(text) else text


def _from_base64(run: str) -> bytes:
    """The bytes of base64 without padding; a single last character holds none."""
    run = run[:len(run) - (len(run) % 4 == 1)].translate({ord("-"): "+", ord("_"): "/"})
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _inflated(data: bytes) -> Iterator[tuple[int, int, str]]:
    """(start, end, text) of the texts in each gzip or zlib stream in ``data``."""
    end = 0
    for m in COMPRESSED.finditer(data):
        if m.start() < end:
            continue
        packed = memoryview(data)[m.start():]
        size, unused = 0, b""
        for piece, unused in _pieces(packed):  # to find the end, which all its texts share
            size += len(piece)
        if not size:
            continue
        end = len(data) - len(unused)
        before = b""
        for piece, _ in [(piece, unused)] if size == len(piece) else _pieces(packed):
            for found in TEXT.finditer((before + piece).decode(errors="surrogateescape")):
                yield m.start(), end, found[0]
            before = piece[-OVERLAP:]


def _pieces(packed: memoryview) -> Iterator[tuple[bytes, bytes]]:
    """What a gzip or zlib stream inflates to, up to its end or first error, in pieces of bounded size,
    each with the data known to follow the stream."""
    stream = zlib.decompressobj(wbits=47)
    try:
        while piece := stream.decompress(packed, PIECE):
            yield piece, stream.unused_data
            packed = stream.unconsumed_tail
    except zlib.error:
        return


def _percent(run: str) -> list[tuple[str, int]]:
    text = _text(bytes.fromhex(run.replace("%", "")))
    return [(c, 3 * len(c.encode())) for c in text or ""]


def _escapes(run: str) -> list[tuple[str, int]]:
    pairs, high = [], None
    for m in re.finditer(r"\\[ux]([0-9A-Fa-f]+)", run):
        code = int(m[1], 16)
        if high is not None and 0xDC00 <= code < 0xE000:
            pairs[-1] = (chr(0x10000 + (high - 0xD800 << 10) + code - 0xDC00), 12)
            high = None
            continue
        high = code if 0xD800 <= code < 0xDC00 else None
        pairs.append(("�" if 0xD800 <= code < 0xE000 else chr(code), len(m[0])))
    return pairs


def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Secrets of the text itself, and those of all its layers, as (start, kind number, end) in
    code points of the original, sorted."""
    base = find(text)
    found, seen, todo = set(base), set(), [iter([Layer(text)])]
    while todo:
        if (layer := next(todo[-1], None)) is None:
            todo.pop()
            continue
        digest = hashlib.sha256(layer.text.encode(errors="surrogatepass")).digest()
        place = (digest, *layer.starts[:1], *layer.ends[-1:])
        if place not in seen:
            seen.add(place)
            if layer.text is not text:
                found |= {(layer.starts[a], kind, layer.ends[b - 1]) for a, kind, b in find(layer.text)}
            todo.append(layer.inner())
    return base, sorted(found)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind][0]}:{start}:{end}" for start, kind, end in spans)


def secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_assign, n_access and n_hex (secrets that
    stand in the text itself), base_sha256 (digest of their list), spans (those of every layer, as
    kind:start:end) and n_hidden (how many of these show only after decoding). Null texts count as
    empty; other columns are ignored."""
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                base, every = scan(text or "")
                kinds = [kind for _, kind, _ in base]
                rows.append((*map(kinds.count, range(len(KINDS))), hashlib.sha256(_listed(base).encode()).hexdigest(),
                             _listed(every), len(set(every) - set(base))))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_hidden"])

    found = F.pandas_udf(of, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_hidden long")
    return docs.select("doc_id", found("text").alias("s")).select("doc_id", "s.*")
