import os
from collections import Counter

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from shiprisk.llm import byte_bpe, token_counts, token_store
from shiprisk.llm.pretokens import PieceEncoder, character_kinds


def test_ids_equal_those_of_the_library_and_decode_to_the_text(documents, tokenizer_dir, pattern):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encode_texts(documents, ranks).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_every_code_point_splits_as_in_the_library(tokenizer_dir, pattern):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoder = PieceEncoder(character_kinds(), byte_bpe.BytePairEncoder(ranks).encode)
    texts = [f"a{chr(c)}1{chr(c)} {chr(c)}{chr(c)}!" for c in range(0, 0x30000, 7) if not 0xD800 <= c < 0xE000]
    ids, bounds = encoder(texts)
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == library.encode_ordinary(text), hex(ord(text[1]))


def test_counts_equal_those_of_the_library(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(documents, token_counts.read_tokenizer(path)).collect()
    assert [r.n_tokens for r in rows] == [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in rows]


def test_files_give_back_all_ids_in_order(spark, documents, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    folder = os.path.join(scratch, "ids")
    token_store.write_token_ids(documents, folder, token_counts.read_tokenizer(path))
    found = Counter((r.doc_id, r.start, bytes(r.token_ids)) for r in token_store.read_token_ids(spark, folder).collect())
    expected, start = Counter(), 0
    for r in sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or "")):
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 0]
        expected[r.doc_id, start, np.array(ids, "<u4").tobytes()] += 1
        start += len(ids)
    assert found == expected


def test_an_empty_table_gives_empty_results(spark, documents, tokenizer_dir, scratch):
    none = documents.where("false")
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    definition = token_counts.read_tokenizer(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    assert byte_bpe.encode_texts(none, ranks).count() == 0
    assert token_counts.count_tokens(none, definition).count() == 0
    token_store.write_token_ids(none, os.path.join(scratch, "none"), definition)
    assert token_store.read_token_ids(spark, os.path.join(scratch, "none")).count() == 0
