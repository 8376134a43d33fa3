"""Personal data: plain rules against a direct reading, judged candidates on sentences unlike the training ones, odd rows.

All addresses and numbers are made up for the tests.
"""

import random
import re
import time

from shiprisk.llm import personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_plain_rules_against_a_direct_reading(spark):
    pick = random.Random(8)
    parts = ["a.b@c.de", "@", "x@y", "10.0.0.1", "256.1.1.1", "4111 1111 1111 1111", "5500-0000-0000-0004", "+49 30 123", "(45)", " ", " ", ",",
             "é", "𝒳", "+1", "7", "88", ".", "-", "0", "\n"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 40))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        expected = [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
                    for m in re.finditer(pattern, texts[row.doc_id]) if passes(kind, m[0])]
        assert [tuple(s) for s in row.strict_spans] == expected, texts[row.doc_id]
        assert set(expected) <= {tuple(s) for s in row.personal_spans}


def test_judged_candidates_in_free_sentences(spark):
    personal = ["Call 5551234567 now", "my number is 555-123-4567", "ring me on 07700 900123", "Telefon: 030/1234567", "bob at example dot com",
                "Dial 020 7946 0958 for help", "Our office phone is 03 9876 5432.", "Her mobile: 0412 345 678", "(212) 555-0175 is open all day",
                "jane.doe at mailbox dot co dot uk is mine"]
    other = ["order 5551234567 shipped", "The population was 123 456 789 in 2010", "See page 12.345 of the report", "isbn 978-3-16-148410-0",
             "Look at example dot com for more", "on 12/05/2024 we met", "serial 1234567890", "tracking number 555-123-4567",
             "between 1990-1999 and 2000", "timestamp 1700000000"]
    docs = spark.createDataFrame(list(enumerate(personal + other)), "i int, text string")
    clean = {r.i: r.text for r in personal_data.redact(docs).collect()}
    assert [t for i, t in enumerate(personal) if "<" not in clean[i]] == []
    assert [clean[i + len(personal)] for i in range(len(other))] == other


def test_very_long_texts_and_odd_tables(spark):
    addresses = " ".join(f"a{i}@b{i}.org" for i in range(100_000))
    docs = spark.createDataFrame([(addresses, 1, "x"), ("12 " * 20_000, 2, "y"), (None, None, None)],
                                 "text string, strict_spans int, personal_spans string")
    began = time.perf_counter()
    rows = personal_data.redact(docs).collect()
    assert time.perf_counter() - began < 60  # minutes if time grew with the square of the matches
    assert [r.text for r in rows] == [" ".join(["<EMAIL>"] * 100_000), "12 " * 20_000, None]
    assert [(r.strict_spans, r.personal_spans) for r in rows] == [(1, "x"), (2, "y"), (None, None)]
    assert personal_data.redact(docs.limit(0)).count() == 0
