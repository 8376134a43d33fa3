"""Split texts into the pre-tokens of byte-level BPE vocabularies, a batch at a time.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found from the kinds of neighbouring characters.  Equal pre-tokens are then
encoded once: words repeat, so most of a text costs array operations only.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import regex

from shiprisk.llm.batches import SpanHasher, chunks, expand, mix

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 250_000  # characters that are split at once; array operations need some 100 bytes for each
OTHER, LETTER, NUMBER, SPACE, END = range(5)
# A space between two letters always starts a pre-token, so long texts may be cut there.
SAFE_CUT = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")

# encode(pre-tokens) -> (all ids, number of ids of each)
Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def character_kinds() -> np.ndarray:
    """Kind of every code point, as the pattern's classes have it."""
    kinds = np.zeros(0x110000, np.uint8)
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    every = "".join(map(chr, points))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            kinds[points[m.start()]:points[m.end() - 1] + 1] = kind
    return kinds


def pieces(text: str, limit: int = PART_CHARS) -> list[str]:
    """``text`` in slices of about ``limit`` characters that split as the whole does."""
    cuts, at = [0], limit
    while at < len(text) and (m := SAFE_CUT.search(text, at)):
        cuts.append(m.start())
        at = m.start() + limit
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


class PieceEncoder:
    """Token ids of texts; each distinct pre-token is encoded once while it is remembered.

    ``remember`` bounds the pre-tokens kept between calls, and so the memory;
    it changes no result.
    """

    def __init__(self, kinds: np.ndarray, encode: Encode, remember: int = 300_000) -> None:
        self.kinds, self.encode, self.remember = kinds, encode, remember
        self.hasher = SpanHasher()
        self.forget()

    def forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.counts = np.zeros(0, np.int64)

    def split(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The joined texts; start, end and hash of every pre-token; first pre-token of each text."""
        joined = "\n".join(texts) + "\n\n\n"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        kind = self.kinds[codes]
        text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        kind[text_ends] = END
        kind[text_ends[-1]:] = END
        before = np.concatenate([[np.uint8(END)], kind[:-1]])
        begins = kind != before
        # white space before another character leaves its last character: a blank joins
        # what follows, any other stands alone
        after = np.flatnonzero((before == SPACE) & (kind < SPACE))
        begins[after - 1] = True
        begins[after[codes[after - 1] == 32]] = False
        quote = np.flatnonzero((codes == 39) & begins & (kind == OTHER))
        one, two = codes[quote + 1], codes[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & (kind[quote + 1] == LETTER)
        long = np.zeros(len(quote), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b)) & (kind[quote + 2] == LETTER)
        for which, size in ((short, 2), (long, 3)):
            begins[quote[which] + 1] = False
            begins[quote[which] + size] = True
        bounds = np.flatnonzero(begins | (kind == END))
        real = np.flatnonzero(kind[bounds] != END)
        starts, ends = bounds[real], bounds[real + 1]
        values = mix(codes.astype(np.uint64) + np.uint64(1))
        hashes = self.hasher(values, starts, ends)
        first = np.searchsorted(starts, np.concatenate([[0], text_ends]))
        return joined, starts, ends, hashes, first

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (unsigned 32-bit), and where each text's ids begin, and the end."""
        ids = [np.zeros(0, np.uint32)]

        def gather(slots: np.ndarray) -> None:
            begins = (np.cumsum(self.counts) - self.counts)[slots]
            ids.append(self.ids[expand(begins, self.counts[slots])])

        counts = self.count(texts, gather)
        return np.concatenate(ids), np.concatenate([[0], np.cumsum(counts)])

    def count(self, texts: list[str], use: Callable[[np.ndarray], None] = lambda slots: None) -> np.ndarray:
        """Number of ids of each text.  ``use`` gets the remembered pre-tokens of each part in turn."""
        parts = [pieces(t) for t in texts]
        flat = [p for own in parts for p in own]
        lengths = [np.zeros(0, np.int64)]
        for start, end in chunks([len(p) for p in flat], PART_CHARS):
            slots, first = self.lookup(flat[start:end])
            use(slots)
            lengths.append(np.diff(np.concatenate([[0], np.cumsum(self.counts[slots])])[first]))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        return np.diff(ends[np.cumsum([0, *map(len, parts)])])

    def lookup(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.slots) > self.remember:
            self.forget()
        joined, starts, ends, hashes, first = self.split(texts)
        distinct, where, back = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        found = np.array([self.slots.get(k, -1) for k in keys], np.int64)
        new = np.flatnonzero(found < 0)
        if len(new):
            at = where[new]
            words = [joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            ids, counts = self.encode(words)
            found[new] = len(self.counts) + np.arange(len(new))
            self.slots.update(zip((keys[i] for i in new.tolist()), found[new].tolist(), strict=True))
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.counts = np.concatenate([self.counts, counts])
        return found[back], first
