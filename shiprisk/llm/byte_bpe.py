"""Byte-level BPE encoding and decoding with a ranked vocabulary.

Pre-tokens of similar length share a padded matrix of token ids.  In each
round every row merges its leftmost pair of lowest rank; the ranks of pairs
come from a hash table, and merged columns are closed up.  Rows without a
known pair leave the matrix.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shiprisk.llm.batches import add_text_columns, expand
from shiprisk.llm.pretokens import PieceEncoder, character_kinds

NONE = np.int64(1 << 40)
LONG = 512  # bytes of a pre-token from which equal pairs are merged together


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairRanks:
    """Hash table from a pair of token ids to the id of their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full((1 << self.bits) + 64, -1, np.int64)
        self.values = np.full(len(self.keys), NONE, np.int64)
        keys, values = (np.array([p[i] for p in pairs], np.int64) for i in (0, 1))
        at, self.probes = self.slot(keys), 0
        while len(keys):
            self.probes += 1
            if at.max(initial=0) >= len(self.keys):
                raise ValueError("the pair table is too full")
            free = np.flatnonzero(self.keys[at] < 0)
            _, first = np.unique(at[free], return_index=True)
            placed = free[first]
            self.keys[at[placed]], self.values[at[placed]] = keys[placed], values[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, values, at = keys[left], values[left], at[left] + 1

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair; ``NONE`` where the vocabulary has none or an id is below 0."""
        keys = ((left << 32) | right).ravel()
        at = self.slot(keys)
        out = np.where(self.keys[at] == keys, self.values[at], NONE)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            seen = self.keys[at[open_] + step]
            hit = seen == keys[open_]
            out[open_[hit]] = self.values[at[open_[hit]] + step]
            open_ = open_[~hit & (seen >= 0)]
        out = out.reshape(left.shape)
        out[(left < 0) | (right < 0)] = NONE
        return out


class BytePairEncoder:
    """Encode pre-tokens, and decode ids, with one vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = dict(ranks)
        self.pairs = PairRanks(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        size = max(ranks.values()) + 1
        self.lengths = np.zeros(size, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and the number of ids of each."""
        raw = [w.encode("utf-8", "replace") for w in words]
        whole = np.array([self.ranks.get(w, -1) for w in raw], np.int64)
        counts = np.ones(len(raw), np.int64)
        merged = []  # (word numbers, number of ids of each, their ids)
        rest = np.flatnonzero(whole < 0)
        sizes = np.array([len(raw[i]) for i in rest.tolist()], np.int64)
        widths = np.maximum(4, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        for width in np.unique(widths):
            rows = rest[widths == width]
            if width > LONG:
                for i in rows:
                    ids = self.merge_long(self.bytes[np.frombuffer(raw[i], np.uint8)])
                    merged.append((np.array([i]), np.array([len(ids)]), ids))
                continue
            matrix = np.full((len(rows), width), -1, np.int64)
            matrix[np.arange(width) < sizes[widths == width][:, None]] = self.bytes[
                np.frombuffer(b"".join(raw[i] for i in rows.tolist()), np.uint8)]
            merged.extend(self.merge(matrix, rows))
        for rows, own, _ in merged:
            counts[rows] = own
        out = np.zeros(counts.sum(), np.int64)
        begins = np.cumsum(counts) - counts
        out[begins] = whole
        for rows, own, ids in merged:
            out[expand(begins[rows], own)] = ids
        return out, counts

    def merge(self, ids: np.ndarray, rows: np.ndarray):
        """Merge every row of a padded matrix to its end; gives rows, their numbers of ids, the ids."""
        ranks = self.pairs(ids[:, :-1], ids[:, 1:])
        while len(rows):
            column = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), column]
            over = lowest == NONE
            if over.any():
                ended = ids[over]
                yield rows[over], (ended >= 0).sum(axis=1), ended[ended >= 0]
                ids, ranks, rows = ids[~over], ranks[~over], rows[~over]
                column, lowest = column[~over], lowest[~over]
                if not len(rows):
                    return
            each = np.arange(len(rows))
            ids[each, column] = lowest
            width = ids.shape[1]
            keep = np.arange(width) != (column + 1)[:, None]
            ids = np.concatenate([ids[keep].reshape(len(rows), width - 1), np.full((len(rows), 1), -1)], axis=1)
            keep = np.arange(width - 1) != column[:, None]
            ranks = np.concatenate([ranks[keep].reshape(len(rows), width - 2), np.full((len(rows), 1), NONE)], axis=1)
            ranks[each, column] = self.pairs(ids[each, column], ids[each, column + 1])
            left = np.flatnonzero(column > 0)
            ranks[left, column[left] - 1] = self.pairs(ids[left, column[left] - 1], ids[left, column[left]])

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long pre-token.

        All pairs of the lowest rank are merged together as long as none of the
        pairs that arise on the way would have come first; else only the leftmost.
        """
        while len(ids) > 1:
            ranks = self.pairs(ids[:-1], ids[1:])
            lowest = ranks.min()
            if lowest == NONE:
                break
            at = np.flatnonzero(ranks == lowest)
            run = np.concatenate([[True], np.diff(at) > 1])  # of "aaaa" the 1st and 3rd pair merge
            first = np.maximum.accumulate(np.where(run, at, 0))
            at = at[(at - first) % 2 == 0]
            merged = ids.copy()
            merged[at] = lowest
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            merged = merged[keep]
            now = at - np.arange(len(at))
            following = np.concatenate([ids, [-1]])[at + 2]
            around = np.concatenate([[-1], merged, [-1]])
            arisen = np.concatenate([self.pairs(np.full(len(at), lowest), following),
                                     self.pairs(around[now], around[now + 1]),
                                     self.pairs(around[now + 1], around[now + 2])])
            if arisen.min() < lowest:
                merged = np.concatenate([ids[:at[0]], [lowest], ids[at[0] + 2:]])
            ids = merged
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the tokens one after the other."""
        return self.flat[expand(self.starts[ids], self.lengths[ids])].tobytes()


def encode_texts(docs: DataFrame, ranks: Mapping[bytes, int], text_column: str = "text",
                 ids_column: str = "token_ids", decoded_column: str = "decoded") -> DataFrame:
    """Encode every whole text, and decode the ids again.

    Adds ``token_ids`` (the ids as little-endian unsigned 32-bit integers) and
    ``decoded`` (the bytes that these ids stand for); columns of these names are
    replaced.  No special tokens are made, and their strings are ordinary text.
    A null or empty text has no ids.  Rows stay as they are, repeated ones too.
    """
    bpe, kinds = BytePairEncoder(ranks), character_kinds()

    def prepare():
        encoder = PieceEncoder(kinds, bpe.encode)

        def compute(texts: list[str]) -> list:
            ids, bounds = encoder(texts)
            own = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            return [[x.astype("<u4").tobytes() for x in own], [bpe.decode(x) for x in own]]

        return compute

    return add_text_columns(docs, text_column, [T.StructField(ids_column, T.BinaryType()),
                                                T.StructField(decoded_column, T.BinaryType())], prepare)
