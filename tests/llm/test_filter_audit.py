"""The filter audit against removing made-up documents one filter after another."""

import itertools
import re
from collections import Counter, defaultdict

from cartwheel.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(250))
# made-up documents: null, empty, repeated and very long texts, null and repeated identifiers
DOCS = [(1, LONG, "en"), (2, LONG, "de"), (3, LONG, "en"), (3, LONG, "en"), (4, None, "en"), (5, "", None), (6, " \t\n", ""),
        (None, LONG, "en"), (7, "same " * 60_000, "en"), (8, "Same same " * 150, "de"), (9, LONG.upper(), "en"),
        (10, LONG + " $", "en"), (11, "A B | C", "de"), (12, "é é " + LONG, None), (None, "", "de")]
LABELS = [(1, 1, 0), (2, 1, 0), (2, 0, None), (3, 1, 1), (5, None, 1), (9, 1, 0), (99, 1, 1), (None, 1, 1)]


def _failed(i, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(letter for letter, fails in [
        ("A", len(words) < 200), ("B", 2 * len(set(words)) < len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)), ("D", re.search(r"[#$%&*|]", text)),
        ("E", i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in DOCS))] if fails)


def test_every_order_equals_filtering_step_by_step(spark):
    docs = spark.createDataFrame([(*d, 1, "clash") for d in DOCS], "doc_id long, text string, lang string, id int, part string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = {(r["part"], r["filter_order"], r["step"]): r.asDict() for r in filter_audit.audit_filter_orders(
        filter_audit.failed_filters(docs.repartition(4), labels)).collect()}
    rows = [(part or "", _failed(i, text), any(l[0] == i and l[1] == 1 for l in LABELS if i is not None),
             any(l[0] == i and l[2] == 1 for l in LABELS if i is not None)) for i, text, part in DOCS]
    shapley, seen = Counter(), 0
    for order, part in itertools.product(map("".join, itertools.permutations("ABCDE")), {r[0] for r in rows}):
        left = [r for r in rows if r[0] == part]
        for step, letter in enumerate(order, 1):
            out = [r for r in left if letter in r[1]]
            before, left = left, [r for r in left if letter not in r[1]]
            row, seen = found[part, order, step], seen + 1
            failing = [r for r in rows if r[0] == part and letter in r[1]]
            assert (row["kept"], row["removed"], row["redundant"]) == (len(left), len(out), len(failing) - len(out))
            assert row["unique_fails"] == sum(r[1] == letter for r in failing)
            assert (row["good_lost"], row["toxic_lost"]) == (sum(r[2] for r in out), sum(r[3] for r in out))
            shapley[part, letter] += len(out)
    assert seen == len(found)
    assert all(r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]] for r in found.values())


def test_matrix_numbers_words_across_shards(spark):
    texts = ["b a b", None, "a c", "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "i long, text string").repartition(3)
    cells = defaultdict(dict)
    for shard in filter_audit.term_matrix(docs, ["i"]).collect():
        for k, row in enumerate(shard["rows"]):
            span = slice(*shard["starts"][k:k + 2])
            cells[row["i"]] = dict(zip(shard["terms"][span], shard["counts"][span]))
    (b,), = [set(cells[3])]
    (a,) = set(cells[0]) - {b}
    assert cells[0] == {a: 1, b: 2} and cells[1] == {} and cells[2][a] == 1 and len(cells[2]) == 2


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filter_orders(filter_audit.failed_filters(docs, labels)).collect() == []
