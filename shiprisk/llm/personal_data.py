"""Find personal data in texts, and redact it, with column expressions only.

Strict patterns find what has an unmistakable form.  Looser generators propose
further spans, which may overlap; boosted trees judge each by its format and the
words before it, and a threshold for each kind, set on examples that were held
out, selects the redactions.  The trees become a SQL expression, so texts never leave the JVM.
"""

from __future__ import annotations

import random
import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.expressions import all_matches, blocks_of, count_below, let, part, running, text_or_empty

KINDS = ("email", "ip", "card", "phone")
# The patterns keep what they have matched (++), so long runs cost linear time.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",  # shorter runs fail anyway
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = (
    ("phone", r"(?<![0-9A-Za-z+.-])(?:(?:\(?0?[0-9]{2,4}\)?[\x20./-]{1,2}){1,3}[0-9]{3,8}|[0-9]{9,11})(?![0-9A-Za-z]|[.-][0-9])"),
    ("email", r"(?i)(?<![A-Za-z0-9._-])[A-Za-z0-9][A-Za-z0-9._-]{0,63}\x20?[\[(<{]\x20?at\x20?[\])>}]\x20?"
              r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[(<{]\x20?dot\x20?[\])>}]\x20?)[A-Za-z0-9-]{2,63}){1,3}"),
    ("email", r"(?i)(?<![A-Za-z0-9._-])[A-Za-z0-9][A-Za-z0-9._-]{0,63}\x20at\x20[A-Za-z0-9-]{1,63}(?:\x20dot\x20[A-Za-z0-9-]{2,63}){1,3}"),
)
CONTEXT = 32  # characters before a candidate that the trees see, back to the last candidate at most
SPANS = "array<struct<kind:string,start:int,end:int>>"
# What the trees know of a candidate: {c}own is its text, {c}before the characters before it.
FEATURES = {
    "digits": "length(regexp_replace({c}own, '[^0-9]', ''))",
    "groups": "size(regexp_extract_all({c}own, '[0-9]+', 0))",
    "last_group": "length(regexp_extract({c}own, '([0-9]+)$', 1))",
    "brackets": "cast({c}own rlike '[(]' as int)",
    "leading_zero": "cast({c}own rlike '^[(]?0' as int)",
    "luhn": "cast({c}checked as int)",
    "card_layout": "cast({c}own rlike '^([0-9]{{13,19}}|[0-9]{{4}}([ -][0-9]{{4}}){{2,3}}([ -][0-9]{{1,4}})?|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4,5}})$' as int)",
    "slashes_or_points": "length(regexp_replace({c}own, '[^./]', ''))",
    "letters": "least(20, length(regexp_replace({c}own, '[^A-Za-z]', '')))",
    "spoken_place": "cast({c}own rlike '(?i)^(look|looking|looked|is|are|was|were|be|it|hosted|available|found|site|page|us|all|more|online|live|meet|sold|read|shop|here) at ' as int)",
    "called": "cast({c}before rlike '(?i)(^|[^a-z])(tele)?(phone|tel|telefon|telefono|call|ring|dial|text|fax|mobile|cell|handy|contact|mail|email|write|reach|my number)"
              "([^a-z0-9]+(me|us|him|her|them|on|at|is|no|number|under|to))*[^a-z0-9]*$' as int)",
    "numbered": "cast({c}before rlike '(?i)(^|[^a-z])(order|invoice|no|nr|ref|id|isbn|version|part|item|page|date|from|code|total|account|serial|ticket)"
                "([^a-z0-9]+(no|number|is|of))*[^a-z0-9]*$' as int)",
}


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check of payment cards."""
    def weighed(i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + weighed(i)) % 10 == 0


def is_card(text: Column) -> Column:
    """Whether the digits of a text can be the number of a payment card."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(F.lit(False))


def passes(kind: str, match: Column) -> Column:
    """The part of a strict rule that its pattern doesn't state."""
    if kind == "ip":
        small = lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")
        return F.forall(F.split(match["text"], r"\."), small)
    if kind == "card":
        return is_card(match["text"])
    if kind == "phone":
        return F.length(F.regexp_replace(match["text"], "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def of_kind(kind: str, found: Column) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                 m["end"].alias("end"))).cast(SPANS)


def keep_valid(kind: str, found: Column) -> Column:
    return F.filter(found, lambda m: passes(kind, m))


def numbers_within(run: Column) -> Column:
    """All parts of a run of digits that can be card numbers and cut no group of digits.

    A run may hold several card numbers, or one with a date or code beside it.
    One blank or hyphen stands between two groups.  Running totals of the check,
    with every second digit doubled, tell at once whether a part passes.
    """
    def total(digits: Column, odd: int) -> Column:
        doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return running(F.transform(digits, lambda d, i: F.when(i % 2 == odd, doubled(d)).otherwise(d)), lambda a, b: a + b)

    def parts(known: Column) -> Column:
        digits_to = lambda group: F.coalesce(F.get(known["ends"], group), F.lit(0))

        def passes_check(first: Column, end: Column) -> Column:
            upto = lambda i: F.when(end % 2 == 0, F.get(known["even"], i)).otherwise(F.get(known["odd"], i))
            return (upto(end - 1) - F.coalesce(upto(first - 1), F.lit(0))) % 10 == 0

        def from_group(group: Column) -> Column:
            first = digits_to(group - 1)
            ends = F.filter(F.sequence(group, F.least(group + 18, F.size(known["ends"]) - 1)), lambda last:
                            (digits_to(last) - first).between(13, 19) & passes_check(first, digits_to(last)))
            return F.transform(ends, lambda last: F.struct(
                (run["start"] + first + group).alias("start"), (run["start"] + digits_to(last) + last).alias("end"),
                part(known["blocks"], first + group, digits_to(last) + last).alias("text"),
                F.when(group == 0, run["between"]).otherwise(F.lit("")).alias("between")))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(known["ends"]) - 1), from_group))

    groups = F.split(run["text"], r"[\x20-]")
    digits = F.transform(F.split(F.regexp_replace(run["text"], r"[\x20-]", ""), ""), lambda d: d.cast("int"))
    return let(digits, lambda own: let(F.struct(
        running(F.transform(groups, lambda g: F.length(g)), lambda a, b: a + b).alias("ends"),
        total(own, 0).alias("even"), total(own, 1).alias("odd"), blocks_of(run["text"]).alias("blocks")), parts))


def card_candidates(text: Column) -> Column:
    """Possible card numbers in the runs of digits that aren't one card number as a whole."""
    failed = F.filter(all_matches(text, PATTERNS["card"]), lambda m: ~passes("card", m))
    return F.flatten(F.transform(failed, numbers_within))


def proposals(kind: str, found: Column) -> Column:
    """Candidates of one generator, each with its text and the characters before it."""
    return F.transform(found, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["text"].alias("own"),
        F.lit(kind == "card").alias("checked"), F.right(m["between"], F.lit(CONTEXT)).alias("before")))


def outside(candidates: Column, taken: Column) -> Column:
    """Candidates that overlap none of the spans taken already."""
    def free(known: Column) -> Column:
        # of the spans that start before a candidate ends, the farthest end decides
        return F.filter(candidates, lambda c: F.coalesce(
            F.get(known["ends"], count_below(known["starts"], c["end"]) - 1) <= c["start"], F.lit(True)))

    ordered = F.array_sort(F.transform(taken, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    return F.when(F.size(candidates) > 0, let(ordered, lambda spans: let(F.struct(
        F.transform(spans, lambda s: s["start"]).alias("starts"),
        running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("ends")), free))).otherwise(candidates)


def examples(n: int = 4000, seed: int = 11) -> list[tuple[str, str, str, float]]:
    """Made-up candidates for training: (kind, words before, candidate, 1.0 if personal)."""
    pick = random.Random(seed)
    digits = lambda k: "".join(pick.choice("0123456789") for _ in range(k))
    name = lambda: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(pick.randint(3, 9)))
    call = ("phone: ", "Call ", "tel. ", "fax ", "mobile ", "call me at ", "ring me on ", "my number is ", "Telefon: ",
            "text us on ", "reach me: ", "contact: ", "phone no. ", "Phone number: ")
    write = ("mail ", "write to ", "", "contact: ", "and ", "reach me: ", "or ", "from ", "ask ")
    count = ("order ", "invoice no. ", "ref ", "item ", "ISBN ", "order number is ", "account ", "", "the ", "with ", "id: ")
    dated = ("on ", "date: ", "from ", "", "since ", "call on ", "write by ", "phone ", "in ")
    personal = [
        ("phone", (*call, "", "at ", "and "), lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"),
        ("phone", call, lambda: f"{digits(3)}-{digits(3)}-{digits(4)}"),
        ("phone", call, lambda: f"{digits(3)}.{digits(3)}.{digits(4)}"),
        ("phone", call, lambda: f"0{digits(3)} {digits(7)}"),
        ("phone", call, lambda: f"0{digits(4)} {digits(6)}"),
        ("phone", call, lambda: f"0{digits(2)}/{digits(7)}"),
        ("phone", call, lambda: digits(pick.choice((10, 10, 11)))),
        ("email", write, lambda: f"{name()}.{name()} [at] {name()}.com"),
        ("email", write, lambda: f"{name()} (at) {name()} (dot) org"),
        ("email", write, lambda: f"{name()} at {name()} dot com"),
    ]
    other = [
        ("phone", dated, lambda: f"{digits(2)}/{digits(2)}/{digits(4)}"),
        ("phone", dated, lambda: f"{digits(2)}.{digits(2)}.{digits(4)}"),
        ("phone", dated, lambda: f"{digits(4)}-{digits(3)}"),
        ("phone", count, lambda: f"{digits(3)}-{digits(3)}-{digits(4)}"),
        ("phone", ("total ", "about ", "of ", "", "sold "), lambda: f"{digits(3)} {digits(3)} {digits(3)}"),
        ("phone", ("version ", "", "part ", "the "), lambda: f"{digits(2)}.{digits(3)}"),
        ("phone", count, lambda: f"{digits(3)} {digits(3)} {digits(4)}"),
        ("phone", count, lambda: f"{digits(3)}.{digits(3)}.{digits(4)}"),
        ("phone", count, lambda: digits(pick.randint(9, 11))),
        ("email", ("", "we ", "have a ", "the shop "), lambda: f"{pick.choice(('look', 'is', 'hosted', 'available', 'more', 'site'))} at {name()} dot com"),
    ]
    rows = []
    for i in range(n):
        kind, before, make = pick.choice(personal if i % 2 else other)
        rows.append((kind, pick.choice(before), make(), float(i % 2)))
    rows += card_examples(n // 4, seed)
    pick.shuffle(rows)  # every part of them has both labels
    return rows


def card_examples(n: int, seed: int) -> list[tuple[str, str, str, float]]:
    """Made-up card numbers, and others that only pass the check by chance, as in rows of a table."""
    pick = random.Random(seed)
    layouts = [(16,), (4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (13,), (15,), (19,), (4, 4, 4, 4, 3)]
    rows = []
    for i in range(n):
        sizes = pick.choice(layouts)
        chance = i % 2 == 0
        if chance:
            sizes = [pick.choice((1, 2, 3, 5, 6)) for _ in range(4)]
            sizes.append(max(1, 14 - sum(sizes)))
        body = [pick.randrange(10) for _ in range(sum(sizes) - 1)]
        total = sum(d if k % 2 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(body)))
        digits, groups = "".join(map(str, [*body, -total % 10])), []
        for size in sizes:
            groups.append(digits[:size])
            digits = digits[size:]
        rows.append(("card", pick.choice(("", "card ", "and ", "order ", "no. ", "the ")), pick.choice(" -").join(groups),
                     float(i % 2)))
    return rows


def tree_sql(lines: list[str], at: int = 0) -> tuple[str, int]:
    """SQL of the printed decision tree that starts at a line, for a candidate ``c``; and the line after it."""
    line = lines[at].strip()
    if line.startswith("Predict"):
        return f"cast({line.split(':')[1].strip()} as double)", at + 1
    feature, bound = re.match(r"If \(feature (\d+) <= ([-\d.eE]+)\)", line).groups()
    yes, at = tree_sql(lines, at + 1)
    no, at = tree_sql(lines, at + 1)  # skips the line with Else
    return f"if(c.{list(FEATURES)[int(feature)]} <= {bound}, {yes}, {no})", at


def lowest_score(scored: list, precision: float) -> float:
    """Lowest score from which on enough examples are personal; they come by falling score."""
    threshold, good = scored[0].raw, 0
    for i, row in enumerate(scored, 1):
        good += row.label
        if good >= precision * i and (i == len(scored) or scored[i].raw < row.raw):  # equal ones go together
            threshold = row.raw
    return threshold


def train_judge(spark: SparkSession, trees: int = 10, precision: float = 0.99) -> str:
    """SQL condition that tells from the features of a candidate ``c`` whether it is personal data.

    Boosted trees are fitted on three quarters of the examples; the threshold of
    each kind is the lowest at which the rest of its examples reach ``precision``.
    """
    rows = spark.createDataFrame(examples(), "kind string, before string, own string, label double").coalesce(1)
    rows = rows.withColumn("checked", F.col("kind") == "card").select(
        "kind", "label", (F.monotonically_increasing_id() % 4 == 0).alias("held_out"),
        *[F.expr(sql.format(c="")).cast("double").alias(name) for name, sql in FEATURES.items()])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).persist()
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=3).fit(rows.where(~F.col("held_out")))
    scored = model.transform(rows.where("held_out")).select(
        "kind", "label", vector_to_array("rawPrediction")[1].alias("raw")).orderBy(F.desc("raw")).collect()
    rows.unpersist()
    bounds = " ".join(f"when '{kind}' then {lowest_score([r for r in scored if r.kind == kind], precision) - 1e-9}"
                      for kind in sorted({r.kind for r in scored}))
    terms = []
    for block, weight in zip(re.split(r"\n\s*Tree \d+ \(weight [^)]*\):\n", model.toDebugString)[1:],
                             model.treeWeights, strict=True):
        terms.append(f"{weight} * {tree_sql(block.splitlines())[0]}")
    return f"({' + '.join(terms)}) >= case c.kind {bounds} end"


def find_personal_data(docs: DataFrame, text_column: str = "text", strict_column: str = "strict_spans",
                       all_column: str = "personal_spans") -> DataFrame:
    """Add the personal data of every whole text as arrays of ``kind, start, end``.

    ``strict_spans`` has what the strict patterns find: email and IP addresses,
    payment cards and international phone numbers.  ``personal_spans`` adds the
    candidates that the trees select.  Both are ordered by kind as listed, then
    start; positions are code points, the end exclusive.  Null and empty texts
    have none.  Columns of these names are replaced; rows stay as they are.
    """
    text = text_or_empty(text_column)
    strict = F.concat(*[of_kind(kind, keep_valid(kind, all_matches(text, pattern)))
                        for kind, pattern in PATTERNS.items()])
    proposed = F.concat(*[proposals(kind, all_matches(text, pattern)) for kind, pattern in GENERATORS],
                        proposals("card", card_candidates(text)))
    kept = [docs[c] for c in docs.columns if c not in (strict_column, all_column)]
    # generators compute the spans once, whatever uses them later
    found = docs.select(*kept, F.inline(F.array(F.struct(strict.alias(strict_column), proposed.alias("__proposed")))))
    features = ", ".join(f"'{name}', {sql.format(c='c.')}" for name, sql in FEATURES.items())
    found = found.withColumn("__proposed", outside(F.col("__proposed"), F.col(strict_column)))
    judged = (f"filter(transform(__proposed, c -> named_struct("
              f"'kind', c.kind, 'start', c.start, 'end', c.end, {features})), c -> {train_judge(docs.sparkSession)})")
    rank = F.array(*map(F.lit, KINDS))
    placed = lambda s: F.struct(F.array_position(rank, s["kind"]), s["start"], s["end"], s["kind"].alias("kind"))
    bare = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    added = F.transform(F.expr(judged), bare).cast(SPANS)
    every = F.transform(F.array_sort(F.transform(F.concat(strict_column, added), placed)), bare).cast(SPANS)
    return found.withColumn(all_column, every).drop("__proposed")


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the personal data in every whole text by its kind, as in ``<EMAIL>``.

    Spans that overlap become one, named for the first.  Texts without personal
    data, null ones included, stay exactly as they are.
    """
    found = find_personal_data(docs, text_column, "__strict", "__spans")
    by_start = F.array_sort(F.transform("__spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                      s["kind"].alias("kind"))))

    def merge(known: Column) -> Column:
        spans, ends = known["spans"], known["ends"]  # ends: the farthest so far
        firsts = F.filter(F.sequence(F.lit(0), F.size(spans) - 1),
                          lambda i: (i == 0) | (F.get(spans, i)["start"] >= F.get(ends, i - 1)))
        return let(firsts, lambda own: F.transform(own, lambda i, k: F.struct(
            F.get(spans, i)["start"].alias("start"),
            F.get(ends, F.coalesce(F.get(own, k + 1), F.size(spans)) - 1).alias("end"),
            F.get(spans, i)["kind"].alias("kind"))))

    def rebuild(known: Column) -> Column:
        spans, blocks = known["spans"], known["blocks"]

        def piece(s: Column, i: Column) -> Column:
            after = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
            return F.concat(part(blocks, after, s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))

        last = F.get(spans, F.size(spans) - 1)["end"]
        return F.concat(F.array_join(F.transform(spans, piece), ""), part(blocks, last, F.length(text)))

    text = F.col(text_column).cast("string")
    merged = let(by_start, lambda spans: let(F.struct(
        spans.alias("spans"), running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("ends")), merge))
    clean = F.when(F.size("__spans") > 0, let(F.struct(merged.alias("spans"), blocks_of(text).alias("blocks")), rebuild)) \
        .otherwise(text)
    return found.withColumn(text_column, clean).select(*docs.columns)
