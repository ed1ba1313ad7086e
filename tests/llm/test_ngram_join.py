"""The similarity join against comparing all made-up texts with each other."""

import itertools
import random

import pytest

from cartwheel.llm import near, ngram_join


def _groups(docs, width, percent):
    sets, component = [], {i: i for i, _ in docs if i is not None}
    for i, text in docs:
        words = (text or "").lower().split()
        sets.append((i, {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()))
    changed = True
    links = [(i, j) for (i, a), (j, b) in itertools.combinations(sets, 2)
             if a and b and None not in (i, j) and 100 * len(a & b) >= percent * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            least = min(component[i], component[j])
            changed |= component[i] != least or component[j] != least
            component[i] = component[j] = least
    return component


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of 1 to 60 words, each with copies that differ in a few words."""
    rng, out = random.Random(3), [None, "", " \n ", "one", "ONE", "x " * 50_000]
    for size in [3, 6, 9, 13, 14, 17, 18, 22, 24, 30, 60, 60]:
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        for changes in (0, 1, 1, 1, 2, 2, 3, 5):
            copy = base.copy()
            for _ in range(changes):
                place = rng.choice([0, len(copy) - 1, rng.randrange(len(copy))])
                copy[place:place + 1] = rng.choice([[], [f"new{rng.randrange(10**6)}"], [copy[place], "added"]])
                copy = copy or ["gone"]
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("percent, width, small", [(85, 4, None), (85, 1, None), (80, 1, 20), (60, 2, 0)])
def test_groups_equal_brute_force(spark, texts, monkeypatch, percent, width, small):
    if small is not None:
        monkeypatch.setattr(ngram_join, "choose_boundary", lambda sizes, percent: small)
    docs = [*enumerate(texts), (3, "one"), (None, texts[20])]
    table = spark.createDataFrame([(*d, 1, "clash") for d in docs], "doc_id long, text string, key int, mark string")
    found = ngram_join.join_similar_texts(table.repartition(5), width=width, percent=percent).collect()
    expected = _groups(docs, width, percent)
    assert len(found) == len(docs) and len(set(expected.values())) < len(texts)
    assert {r["doc_id"]: r["component_id"] for r in found} == {**expected, None: None}


def test_boundary_follows_the_cost():
    assert ngram_join.choose_boundary({}, 85) == 0
    assert ngram_join.choose_boundary({13: 100}, 85) == 13
    assert ngram_join.choose_boundary({13: 1, 30: 100}, 85) == 13
    assert ngram_join.subset_sizes(13, 85) == [12, 13] and ngram_join.list_length(100, 85) == 16


def test_repeated_identifiers_keep_all_their_links(spark, texts):
    first, second = texts[-1], " ".join(f"other{i}" for i in range(80))
    docs = spark.createDataFrame([(1, first), (2, first + " end"), (2, second), (5, second + " end"), (7, "alone")],
                                 "doc_id long, text string")
    for found in (near.find_near_duplicates(docs, width=2), ngram_join.join_similar_texts(docs)):
        assert {(r["doc_id"], r["component_id"]) for r in found.collect()} == {(1, 1), (2, 1), (5, 1), (7, 7)}
    stay = near.drop_near_duplicates(docs, width=2).collect()
    assert sorted(map(tuple, stay)) == [(1, first), (2, second), (7, "alone")]


def test_no_texts(spark):
    assert ngram_join.join_similar_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
