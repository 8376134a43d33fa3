import base64
import gzip
import random
import re
from collections import Counter

from shiprisk.llm import decontamination, personal_data, quality_model, quality_rules, secrets


def test_measures_equal_a_plain_count(spark, documents):
    rows = quality_rules.measure(documents).collect()
    assert len(rows) == documents.count()
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_the_order_of_rules_changes_no_verdict(spark, documents):
    texts = ["plain words of an honest text that says things", "### bad $$$ text %%% with &&& marks", "ALL OF THIS IS LOUD TEXT",
             "same\nsame\nsame\nother", "WOW!!! YES!!! NOW!!!", "", None]
    docs = spark.createDataFrame([(t, 5) for t in texts], "text string, n_words int")
    ordered = quality_rules.order_rules(docs)
    assert sorted(ordered) == sorted(quality_rules.RULES)
    known = quality_rules.MEASURED
    measured = quality_rules.measure(docs)
    for order in (ordered, ordered[::-1]):
        names = quality_rules.first_rejection(order, quality_rules.from_text(measured["text"], known))
        assert [r[0] for r in measured.select(names).collect()] == [
            None, "symbols", "shouting", "repeated_lines", "exclamations", None, None]
        # measures computed only where they are needed give the same
        assert [tuple(r) for r in quality_rules.drop_bad_documents(docs, order).collect()] == [(texts[i], 5) for i in (0, 5, 6)]
    assert quality_rules.drop_bad_documents(docs.limit(0)).count() == 0
    assert len(quality_rules.order_rules(docs.limit(0))) == len(ordered)
    assert quality_rules.drop_bad_documents(documents).columns == documents.columns


def test_the_model_tells_held_out_texts_apart(spark):
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choice(["tree", "river", "stone", "house"]) + ("" if i % 2 else "###") for _ in range(40)), 200)
            for i in range(400)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scored = quality_model.score_quality(docs, quality_model.train(docs, labels)).where("doc_id >= 200").collect()
    assert len(scored) == 200 and all((r.score >= 0.7) == (r.doc_id % 2 == 1) for r in scored)
    untrained = quality_model.train(docs, labels.where("false"))
    assert {r.score for r in quality_model.score_quality(docs, untrained).collect()} == {0.5}


def test_secrets_are_found_through_layers():
    # made-up credentials
    inner = base64.b64encode(gzip.compress(b"password = hunter2222")).decode()
    text = f"token: abcdef77 and {base64.b64encode(inner.encode()).decode()} or %74oken%3Dqwerty12 AKIA{'B' * 16}"
    base, every = secrets.find_spans(text)
    assert [text[a:b] for a, b, _ in base] == ["token: abcdef77", "AKIA" + "B" * 16]
    assert set(base) < set(every)
    assert "%74oken%3Dqwerty12" in {text[a:b] for a, b, _ in every}
    assert any(kind == "assign" and text[a:b].startswith(base64.b64encode(inner.encode()).decode()[:8]) for a, b, kind in every)


def test_secrets_in_wrapped_base64():
    # made-up credentials
    plain = b"some words before it, so that the line ends within: password = hunter2222hunter3333, and more words after it"
    for head, end in (("", "\n"), ("-----BEGIN CERTIFICATE-----\n", "\r\n")):
        wrapped = base64.encodebytes(plain).decode().replace("\n", end)
        text = f"{head}{wrapped}-----END-----"
        (a, b, kind), = secrets.find_spans(text)[1]
        assert kind == "assign" and "\n" in text[a:b]
        run = re.sub(r"\s", "", wrapped)
        start, stop = plain.index(b"password"), plain.index(b", and")
        assert re.sub(r"\s", "", text[a:b]) == run[start * 4 // 3:-(-stop * 4 // 3)]
    packed = base64.encodebytes(gzip.compress(" ".join(map(str, range(500))).encode() + b" token=abcdef77")).decode()
    assert secrets.find_spans(packed)[1] == [(0, len(packed) - 1, "assign")]


def test_secrets_beside_any_character_and_in_all_members(monkeypatch):
    # made-up credentials
    for odd in ("\u00a0", "\u3000", "\ufeff", "\u200b", "\0"):
        text = base64.b64encode(f"{odd}password=hunter2222 {odd}".encode()).decode()
        assert [k for _, _, k in secrets.find_spans(text)[1]] == ["assign"]
    text = base64.b64encode(b"\xff\xfe\x80 password=hunter2222").decode()
    assert secrets.find_spans(text)[1] == [(5, len(text.rstrip("=")), "assign")]
    monkeypatch.setattr(secrets, "PIECE", 1 << 17)
    inner = base64.b64encode(b"x" * 20_000 + b" token=abcdef77").decode().encode()
    for content in (b"- " * 200_000 + b"token=abcdef77", b". " * 60_000 + inner + b" ." * 100_000):
        text = base64.b64encode(gzip.compress(b"first") + gzip.compress(content)).decode()
        assert secrets.find_spans(text)[1] == [(0, len(text), "assign")]


def test_places_of_secrets_beside_escapes():
    # made-up credentials among characters of one to four bytes
    pick = random.Random(5)
    for _ in range(300):
        plain = "".join(pick.choice("ab é中😀=") for _ in range(pick.randint(0, 8))) + " token=abcdef77"
        written, places = "", []
        for c in plain:
            form = pick.choice([c, c, "".join(f"%{b:02X}" for b in c.encode()),
                                "".join(f"\\u{int.from_bytes(u):04x}" for u in [c.encode("utf-16-be")[i:i + 2] for i in range(0, 4, 2)] if u)])
            places.append(len(written))
            written += form
        start = places[plain.index("token=")]
        assert (start, len(written), "assign") in secrets.find_spans(written)[1], written


def test_encoded_parts_longer_than_a_piece(monkeypatch):
    # made-up credentials
    monkeypatch.setattr(secrets, "PIECE", 1 << 17)
    for before in range(400_000, 400_004):
        long = b"x " * (before // 2) + b"y" * (before % 2) + b" token=abcdef77 " + b"z " * 90_000
        for inner in (base64.b64encode(long), base64.encodebytes(long), "".join(f"%{b:02x}" for b in long[-200_000:]).encode()):
            text = base64.b64encode(gzip.compress(b"- - " + inner + b" - -")).decode()
            assert [k for _, _, k in secrets.find_spans(text)[1]] == ["assign"]


def test_secrets_of_odd_rows(documents):
    rows = secrets.find_secrets(documents).collect()
    assert len(rows) == documents.count()
    assert {(r.doc_id, *map(tuple, r.secrets)) for r in rows if r.secrets} == {(8, ("hex", 0, 5000))}


def test_test_items_are_found_with_edits(spark):
    item = "The quick brown fox jumps over the lazy dog near the old river bank at dawn"
    edited = item.replace("brown", "brawn").replace("river", "rivers")
    texts = {1: f"Before. {item}! After", 2: f"x {edited.upper()} y", 3: item[:40], 4: None, 5: "", 6: "nothing of the kind"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (7, item), (8, "the"), (9, None)], "item_id long, text string")
    found = {r.doc_id: r.matches for r in decontamination.find_items(docs, items).collect()}
    assert [(m.item_id, m.errors, m.single_word) for m in found[1]] == [(7, 0, False), (7, 0, False), (8, 0, True)]
    assert texts[1][found[1][0].start:found[1][0].end] == item
    assert [(m.item_id, m.errors, m.single_word) for m in found[2]] == [(7, 2, False), (7, 2, False), (8, 0, True)]
    assert all([(m.item_id, m.single_word) for m in found[i]] == [(8, True)] for i in (3, 6)) and found[4] == found[5] == []
    assert decontamination.drop_contaminated(docs, items).count() == 4
    # blocks of items give the same
    assert decontamination.drop_contaminated(docs, items, block_chars=50).count() == 4
    blocks = decontamination.find_items(docs, items, block_chars=50)
    assert {r.doc_id: sorted(r.matches) for r in blocks.collect()} == {n: sorted(m) for n, m in found.items()}
    assert blocks._jdf.queryExecution().toString().count("MapInArrow") <= 5  # one search in the plan, in all its forms


def test_items_of_one_word_are_marked(spark):
    docs = spark.createDataFrame([(1, "Say Pneumonia, please", 0), (2, "pneumonias", 0), (3, None, 0)],
                                 "doc_id long, text string, matches int")
    items = spark.createDataFrame([(1, "pneumonia"), (2, " - "), (None, "")], "item_id long, text string")
    found = decontamination.find_items(docs, items).collect()
    assert [[tuple(m) for m in r.matches] for r in found] == [[(1, 0, 4, 13, True)], [], []]
    assert decontamination.drop_contaminated(docs, items).collect() == docs.collect()
    assert decontamination.drop_contaminated(docs, items, single_words=True).count() == 2
    assert decontamination.drop_contaminated(docs.limit(0), items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 3


def test_short_items_are_found_word_for_word():
    find = decontamination.ItemFinder(["Who wrote Hamlet?", "the"], 0.05, 40)
    text = "Quiz: who wrote  HAMLET? The end"
    assert [(m.item, m.errors, text[m.start:m.end]) for m in find(text)] == [(0, 0, "who wrote  HAMLET"), (1, 0, "The")]
    assert find("who wrote hamlets") == find("who wrote other plays") == []


def test_edit_distance_against_the_plain_recurrence():
    pick = random.Random(1)
    for _ in range(200):
        a, b = ("".join(pick.choice("abc") for _ in range(pick.randint(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        masks = {c: sum(1 << i for i, x in enumerate(a) if x == c) for c in a}
        assert decontamination.closest(a, masks, b)[0] == min(row)


def test_personal_data_is_found_and_redacted(spark):
    # made-up addresses and numbers
    text = "é mail ann@site.example.org%x@y.de, host 10.0.0.255 not 10.0.0.256, card 4111 1111-1111 1111, call +49 (30) 1234567."
    odd = [(1, text), (2, None), (3, ""), (4, "order 123-456-7890 of 12/05/2024"), (5, "Phone: 555-123-4567 now"), (5, "1" * 3000)]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    rows = personal_data.find_personal_data(docs).collect()
    assert [(s.kind, text[s.start:s.end]) for s in rows[0].strict_spans] == [
        ("email", "ann@site.example.org"), ("email", "%x@y.de"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"),
        ("phone", "+49 (30) 1234567")]
    assert [len(r.personal_spans) for r in rows[1:]] == [0, 0, 0, 1, 0]
    clean = [r.text for r in personal_data.redact(docs).collect()]
    assert clean[0] == "é mail <EMAIL><EMAIL>, host <IP> not 10.0.0.256, card <CARD>, call <PHONE>."
    assert clean[1:4] == [None, "", odd[3][1]] and clean[4] == "Phone: <PHONE> now"


def test_cards_side_by_side_are_redacted(spark):
    # made-up card numbers, and numbers that only look like some
    texts = {"pay 4111111111111111 5500000000000004 now": "pay <CARD> <CARD> now",
             "4111 1111 1111 1111 5500-0000-0000-0004": "<CARD> <CARD>",
             "card 4111-1111-1111-1111 12 28, ok": "card <CARD> 12 28, ok",
             "é 2024 378282246310005 123": "é 2024 <CARD> 123",
             "no 4111111111111112 5500000000000005": "no 4111111111111112 5500000000000005"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.text for r in personal_data.redact(docs).collect()] == list(texts.values())
    assert all(r.strict_spans == [] for r in personal_data.find_personal_data(docs).collect())
