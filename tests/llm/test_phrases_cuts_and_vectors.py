"""Phrases, rearranged texts and vector search against independent SQL, and on odd rows."""

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import shiprisk.llm
from shiprisk.llm import fill_in_middle, jobs, phrases, vector_search
from tests.compare import diff_rows

SQL = Path(shiprisk.llm.__file__).with_name("sql")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["common_phrases", "rearranged_texts", "nearest_vectors"])
def test_jobs_equal_their_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    found = getattr(jobs, name)(spark, tables)
    with duckdb.connect() as db:
        for table in ("documents", "embeddings"):
            db.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables}/{table}.parquet')")
        expected = db.execute((SQL / f"{name}.sql").read_text())
        assert diff_rows(found.columns, [tuple(r) for r in found.collect()], [c[0] for c in expected.description],
                         expected.fetchall()) is None


@pytest.mark.parametrize("by", ["word", "character"])
def test_every_text_is_restored(spark, documents, by):
    extra = spark.createDataFrame([(50 + i, t, "x", 7) for i, t in enumerate(
        ["has <P> inside", "<S", "P><", "aé中𝄞 " * 50, "𝄞", " é", "long wörds " * 150_000])], documents.schema)
    docs = documents.union(extra).withColumnRenamed("n_tokens", "form")  # a column that clashes
    rows = fill_in_middle.fill_in_middle(docs, percent=100, by=by).withColumn(
        "restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = r.text or ""
        assert r.restored == text
        assert (r.form == "plain") == (not text or "<P>" in text)
        if r.form != "plain":
            prefix = r.output.split("<P>")[1].split("<S>" if r.form == "psm" else "<M>")[0]
            assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(r.output.split("<M>")[1]))
            assert text.startswith(prefix)


def test_phrases_settle_in_rounds(spark, monkeypatch):
    """Few wanted results leave most pairs ungrown, and give the head of the full list."""
    pick = np.random.default_rng(4)
    words = [f"W{i}" for i in range(30)]
    texts = [" ".join(pick.choice(words, 40, p=np.arange(1, 31) / 465)) + (" new york city. " if i % 3 else ", big  apple pie\tx ") * 3
             for i in range(300)]
    docs = spark.createDataFrame([(t, None if i % 2 else "xx") for i, t in enumerate(texts)] + [(None, "yy"), ("", None)],
                                 "text string, lang string")
    monkeypatch.setattr(phrases, "REACHES", (None,))
    full = sorted(map(tuple, phrases.collocations(docs, top=10**6).collect()))
    monkeypatch.setattr(phrases, "REACHES", (1, 2, None))
    for top in (1, 5, 40):
        assert sorted(map(tuple, phrases.collocations(docs, top=top).collect())) == [r for r in full if r[1] <= top]
    assert {r[0] for r in full} == {"xx", "und"}
    assert phrases.collocations(docs.where("false")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 3_000_000_041, 5_000_000_029
    row = spark.range(1).selectExpr(f"{a}L a", f"{left}L l", f"{right}L r").select(phrases.millionths("a", "l", "r"))
    assert row.first()[0] == 10**6 * a * a // (left * right)


def test_the_best_vectors_of_all(spark):
    pick = np.random.default_rng(7)
    rows = [(i, pick.normal(size=12).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 420)]  # one very common vector
    rows += [(500, None), (501, []), (502, [1.0] * 11), (503, [math.nan] * 12), (504, [None] + [1.0] * 11),
             (None, [1.0] * 12), (505, [math.inf] * 12), (506, [1e9] * 12)]
    docs = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<double>")
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v and len(v) == 12
              and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in usable if i % 9 == 0):
        scored = sorted((-sum(map(int.__mul__, usable[q], v)), i) for i, v in usable.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    found = vector_search.best_matches(docs, docs.where("vec_id % 9 = 0"), shard_rows=100, block_rows=20)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.best_matches(docs.where("false"), docs).count() == 0
    pair = docs.where("vec_id < 2")
    assert [r["rank"] for r in vector_search.best_matches(pair, pair).collect()] == [1, 1]
