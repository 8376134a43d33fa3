import os

import pytest

from shiprisk.llm.pretokens import PATTERN


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts with odd rows: null, empty, repeated and very long ones, a null id, columns that clash."""
    texts = [None, "", "  \n\t ", "one", "a b c d", "It's John's, they'll say: 'sure' \n\n  x\t\ty  ",
             "\x1c\x1d café 中文字 ١٢٣   end<|endoftext|>more", "word " * 3000, "a" * 5000, "Zażółć gęślą jaźń " * 400,
             "same text", "same text"]
    rows = [(i if i else None, t, "x", 7) for i, t in enumerate(texts)] + [(11, "same text", "x", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, keys int")


@pytest.fixture(scope="session")
def pattern():
    return PATTERN
