"""The filter audit against running all filters in all orders, on texts made up here."""

import itertools
import random
import re

from graphloom.llm import filter_audit

SIGNS = set("#$%&*|")


def texts():
    rng = random.Random(3)
    long = " ".join(f"w{k}" for k in range(100))
    found = [None, "", " \t\n", long, long, " " + long, long + " A" * 60, "a " * 100, "#", "é ü", "A\x0bB\x0cC", "x" * 50_000]
    for _ in range(60):
        words = [rng.choice(["a", "B", "CC", "d|", f"w{rng.randrange(300)}"]) for _ in range(rng.choice([0, 3, 99, 100, 101, 130]))]
        found.append(rng.choice([" ", "\n", "  "]).join(words))
    return found + found[20:40]


def by_force(rows, marks):
    """rows: (doc_id, text, part) in ascending order of ids."""
    failed, seen = [], set()
    for _, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(SIGNS & set(text)),
            "E": text in seen,
        }
        seen.add(text)
        failed.append({f for f, bad in fails.items() if bad})
    want = {}
    for part in {p or "" for *_, p in rows}:
        own = [(fails, *marks.get(key, (0, 0))) for (key, _, p), fails in zip(rows, failed) if (p or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                earlier = len([r for r in own if f in r[0]]) - len(gone)
                left = [r for r in left if f not in r[0]]
                total[f] += len(gone)
                alone = sum(r[0] == {f} for r in own)
                lost = [sum(r[k] == 1 for r in gone) for k in (1, 2)]
                want[part, "".join(order), step] = [len(left), len(gone), earlier, alone, *lost]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])
    return want


def test_all_orders_equal_running_them(spark):
    rng = random.Random(5)
    rows = [(k, text, rng.choice(["en", "de", "", None])) for k, text in enumerate(texts())]
    marks = {k: (rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, len(rows), 2)}
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, lang string, mask int, n int").repartition(3)
    labels = spark.createDataFrame([(k, *m) for k, m in marks.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(docs, labels).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == by_force(rows, marks)
    assert len(found) == 3 * 600


def test_rows_without_ids_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string"
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (1, "a", "x"), (1, "a", "x")], schema)
    first = filter_audit.filter_interactions(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    # One row without an id is the first of the four; the others are copies.
    assert (first["removed"], first["good_lost"], first["toxic_lost"]) == (3, 2, 2)
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0
