"""Count the tokens of texts without encoding most of their words.

Before any text is read, every vocabulary string is encoded alone.  Those that
give one token form the shortcut: a pre-token among them counts as one.  Only
the other pre-tokens go through the tokenizer's merges, each once per task.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shiprisk.llm.batches import add_text_columns
from shiprisk.llm.pretokens import PieceEncoder, character_kinds


def read_tokenizer(path: str) -> str:
    """Definition of a byte-level BPE tokenizer, as the tokenizers library reads it."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    step = Tokenizer.from_str(definition).pre_tokenizer
    said = str(step)
    if "ByteLevel" not in said or "add_prefix_space=True" in said:
        raise ValueError(f"{path}: only byte-level vocabularies without a prefix space are supported")
    return definition


def special_pattern(tokenizer: Tokenizer) -> re.Pattern | None:
    """Matches the strings that the tokenizer takes out of a text before it splits it."""
    added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    return re.compile("|".join(map(re.escape, added))) if added else None


def byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be seen."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unseen = [b for b in range(256) if b not in seen]
    return dict(zip(seen, seen, strict=True)) | {b: 256 + i for i, b in enumerate(unseen)}


def encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pre-tokens one after the other, and the number of ids of each."""
    letters, tokenize = byte_letters(), tokenizer.model.tokenize
    own = [[t.id for t in tokenize(w.encode("utf-8", "replace").decode("latin-1").translate(letters))] for w in words]
    return (np.fromiter((i for ids in own for i in ids), np.int64),
            np.fromiter(map(len, own), np.int64, len(own)))


def single_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that the tokenizer encodes, alone, as just one token."""
    tokenizer = Tokenizer.from_str(definition)
    words = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    counts = [len(e.ids) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
    return frozenset(w for w, n in zip(words, counts, strict=True) if n == 1 and "�" not in w)


def count_tokens(docs: DataFrame, definition: str, text_column: str = "text",
                 count_column: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text.

    Counts are those of ``Tokenizer.encode(text, add_special_tokens=False)``
    without truncation or padding; strings of special tokens inside a text
    count as that token.  A null or empty text has none.  A column of the new
    name is replaced; rows stay as they are, repeated ones too.
    """
    single, kinds = single_tokens(definition), character_kinds()

    def prepare():
        tokenizer = Tokenizer.from_str(definition)
        special = special_pattern(tokenizer)

        def sizes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            counts = np.ones(len(words), np.int64)
            rest = [i for i, w in enumerate(words) if w not in single]
            if rest:
                counts[rest] = encode_words(tokenizer, [words[i] for i in rest])[1]
            return np.zeros(0, np.int64), counts

        encoder = PieceEncoder(kinds, sizes)

        def compute(texts: list[str]) -> list:
            counts = encoder.count(texts)
            if special:
                for i, t in enumerate(texts):
                    if special.search(t):
                        counts[i] = len(tokenizer.encode(t, add_special_tokens=False).ids)
            return [counts]

        return compute

    return add_text_columns(docs, text_column, [T.StructField(count_column, T.LongType())], prepare)
