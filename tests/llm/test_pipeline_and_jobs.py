"""The corpus pipeline stage by stage, and the columns of the corpus jobs against plain rules."""

import hashlib
import re
import zlib
from itertools import combinations

import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from shiprisk.llm import jobs
from shiprisk.llm.byte_bpe import read_ranks

ITEM = "Which of the seven rivers that cross the old kingdom carries the most water in a dry summer month?"
STORY = " ".join(f"word{i} of a calm story" for i in range(60))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents with odd rows and columns that clash, labels and a benchmark."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {1: STORY, 2: STORY + " the end", 3: f"{STORY[::-1]} {ITEM} and more", 4: "### $$$ ### $$$ " * 20, 5: None, 6: "",
             7: " ".join(f"other{i} tale told by" for i in range(50)) + " write to ann@site.example.org"}
    for i in range(100, 300):
        texts[i] = "### $$$ " * 20 + str(i) if i % 2 else " ".join(f"t{i}x{k} of a calm tale" for k in range(30))
    rows = [(i, t, "en", "s", len(t or ""), 1, "k") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, matches int, score string") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(100, 300)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality classifier"](spark, docs, tables)
    assert good.columns == docs.columns
    kept = {r.doc_id for r in good.collect()}
    assert {1, 2, 3, 7, 100} <= kept and not {4, 101, 299} & kept
    single = {r.doc_id for r in stages["near duplicates"](spark, docs, tables).collect()}
    assert len({1, 2} & single) == 1 and {3, 5, 6, 7} <= single
    clean = stages["benchmark decontamination"](spark, docs, tables)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in clean.collect()} == {3}
    redacted = {r.doc_id: r for r in stages["personal data"](spark, docs, tables).collect()}
    assert redacted[7].text.endswith(" write to <EMAIL>") and redacted[7].n_chars == len(redacted[7].text)
    assert redacted[1].text == STORY and redacted[5].text is None


def test_the_whole_pipeline(spark, tables):
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert len({1, 2} & set(out)) == 1 and {7, 100} <= set(out) and not {3, 4, 101} & set(out)
    assert "<EMAIL>" in out[7].text and len(out[7].token_ids) % 4 == 0


def test_no_documents_give_no_documents(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0, name


def test_job_columns_equal_plain_rules(spark, small_dir, tokenizer_dir, pattern):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    library = tiktoken.Encoding("own", pat_str=pattern, special_tokens={},
                                mergeable_ranks=read_ranks(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"))
    packed = lambda ids: b"".join(int(i).to_bytes(4, "little") for i in ids)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    encoded = {r.doc_id: r for r in jobs.encode_and_decode(spark, small_dir).collect()}
    counted = {r.doc_id: r for r in jobs.count_tokens(spark, small_dir).collect()}
    stored = {r.doc_id: r for r in jobs.store_token_ids(spark, small_dir).collect()}
    ruled = {r.doc_id: r for r in jobs.rule_verdicts(spark, small_dir).collect()}
    grouped = {r.doc_id: r for r in jobs.near_duplicate_documents(spark, small_dir).collect()}
    assert all(set(found) == set(texts) for found in (encoded, counted, stored, ruled, grouped))
    other = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    start, shingles = 0, {}
    for n, text in sorted(texts.items()):
        ids = library.encode_ordinary(text)
        assert tuple(encoded[n])[1:4] == (len(ids), digest(packed(ids)), digest(text.encode()))
        ids = other.encode(text, add_special_tokens=False).ids
        assert tuple(counted[n])[1:4] == (len(text.encode()), len(ids), len(ids) > 1024)
        assert tuple(stored[n])[1:4] == (start, len(ids) + 1, zlib.crc32(packed([*ids, 0])))
        start += len(ids) + 1
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert ruled[n].base_failed == (len(words) < 10 or 100 * ruled[n].n_repeat_words > 20 * len(words))
        assert not (ruled[n].base_failed and ruled[n].kept)
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles[n] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {n: n for n in texts}
    for a, b in combinations(sorted(texts), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b]):
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    assert {n: (r.n_shingles, r.component_id) for n, r in grouped.items()} == {n: (len(shingles[n]), group[n]) for n in texts}
