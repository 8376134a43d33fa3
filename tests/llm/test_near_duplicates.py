import random
import re
from itertools import combinations

from shiprisk.llm import near_duplicates


def groups_by_brute_force(rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    ids = [[r[0] for r, g in zip(rows, group, strict=True) if g == own and r[0] is not None] for own in group]
    return sorted(((r[0], len(s), min(i, default=None) if s else r[0]) for r, s, i in zip(rows, sets, ids, strict=True)), key=str)


def corpus():
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = [pick.choice(words) for _ in range(60)]  # many documents quote it
    rows = [(None, "a null id"), (1, None), (2, ""), (3, " \n"), (4, "Two words"), (5, "two WORDS"), (6, "two words more")]
    for base in range(12):
        text = [pick.choice(words) for _ in range(pick.randint(20, 200))]
        for copy in range(pick.choice([1, 2, 15])):
            own = list(text)
            for _ in range(copy % 5):
                own[pick.randrange(len(own))] = pick.choice(words)
            rows.append((100 * base + copy + 10, " ".join(own)))
    rows += [(2000 + i, " ".join([pick.choice(words) for _ in range(pick.randint(5, 90))] + passage)) for i in range(150)]
    return rows + rows[20:24]


def test_groups_equal_those_of_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, keys string")
    found = near_duplicates.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == groups_by_brute_force(rows)


def test_one_document_of_each_group_stays(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    wordless = [r for r in rows if not (r[1] or "").strip()]
    expected = {c for _, n, c in groups_by_brute_force(rows) if n}
    assert {r.doc_id for r in kept if (r.text or "").strip()} == expected
    assert len(kept) == len(expected) + len(wordless)


def test_an_empty_table_has_no_groups(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0


def test_a_table_of_one_short_text(spark):
    for text in ("two words", "now three words"):
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        assert [r.n_shingles for r in near_duplicates.with_signatures(docs, "text").collect()] == [1]
