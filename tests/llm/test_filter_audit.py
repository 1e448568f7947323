"""The filter audit against a plain recount of all documents, over files that arrive bit by bit."""

import random
import re
from itertools import permutations

import pytest

from thermowatch.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, n int"
LABELS = "doc_id long, quality int, toxic int"


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(letter for letter, fails in [
        ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)), ("D", re.search("[#$%&*|]", text))] if fails)


def recount(docs, labels):
    """Rows as the audit returns them, by applying every order to every document."""
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    first = {}
    for i, text, *_ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    found = {}
    totals = {}
    for i, text, lang, *_ in docs:
        fails = failed(text or "") + ("E" if i is not None and first[text or ""] < i else "")
        good, toxic = marks.get(i, (False, False))
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                row = found.setdefault((lang or "", "".join(order), step), [0] * 6)
                hit = letter in fails
                removed = hit and not gone
                for at, yes in enumerate([not hit and not gone, removed, hit and gone, fails == letter,
                                          removed and good, removed and toxic]):
                    row[at] += bool(yes)
                totals[lang or "", letter] = totals.get((lang or "", letter), 0) + removed
                gone |= hit
    return {key: (*row, totals[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def invented(seed, count):
    """Documents made up for the test: some long, shouting, repetitive or with symbols, many repeated."""
    draw = random.Random(seed)
    texts = [None, "", " \t\n", "a\x1cb", "É" * 50 + "A", "x" * 300_000]
    for i in range(25):
        size, range_ = draw.choice([(5, 50), (199, 900), (200, 900), (260, 60), (400, 5000)])
        text = " ".join(f"{draw.choice(['w', 'w', 'W'])}{draw.randrange(range_)}" for _ in range(size))
        texts.append(text + draw.choice(["", "", " #", "|"]))
    ids = draw.sample(range(-50, 5000), count)
    return [(i, draw.choice(texts), draw.choice(["en", "de", None]), "extra", 7) for i in ids]


def test_new_files_change_earlier_verdicts(spark, scratch):
    docs = invented(1, 300) + [(None, "", "en", "extra", 7), (None, "a#", None, "extra", 7)]
    docs.append(next(d for d in docs if d[1] and len(d[1]) > 500))  # a repeated row
    labels = [(d[0], i % 2, int(i % 5 == 0) or None) for i, d in enumerate(docs[:200])]
    marks = spark.createDataFrame(labels, LABELS)
    table = f"{scratch}/documents.parquet"
    late = sorted(docs, key=lambda d: -(d[0] or 0))  # small ids come last, so that verdicts must be taken back
    for done in (180, len(docs)):
        part = late[:180] if done == 180 else late[180:]
        spark.createDataFrame(part, DOCS).repartition(5).write.mode("append").parquet(table)
        found = filter_audit.audit_filters(spark, table, marks, f"{scratch}/run", files=2).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == recount(late[:done], labels)


def test_many_equal_rows_are_joined_before_they_meet(spark):
    rows = spark.range(1000).selectExpr("'k' key", "id doc_id", "'en' part", "0 mask", "false good", "false toxic")
    joined = list(filter_audit._combine(iter([rows.toPandas()])))[0]
    assert joined[["doc_id", "n", "lowest"]].sort_values("doc_id").values.tolist() == [[0, 1, True], [1, 999, False]]


@pytest.mark.parametrize("name", ["documents", "labels"])
def test_empty_tables(spark, scratch, name):
    docs = [] if name == "documents" else [(1, "a", "en", "extra", 7)]
    path = f"{scratch}/one.parquet"
    spark.createDataFrame(docs, DOCS).write.parquet(path)
    found = filter_audit.audit_filters(spark, path, spark.createDataFrame([], LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == recount(docs, [])
