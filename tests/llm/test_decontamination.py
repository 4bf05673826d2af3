"""Benchmark matches against a brute-force search over made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from clickrec.llm.decontamination import benchmark_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(CAPITALS))


def brute_force(texts: list, items: list, window: int) -> dict:
    passages: dict = {}
    for item, text in items:
        own = words(text)
        width = min(window, len(own))
        for at in range(len(own) - width + 1 if own else 0):
            passages.setdefault(tuple(own[at:at + width]), set()).add(str(item) if item is not None else "")
    result = {}
    for key, text in texts:
        own, hit, found = words(text), set(), set()
        for width in {len(p) for p in passages}:
            for at in range(len(own) - width + 1):
                if tuple(own[at:at + width]) in passages:
                    hit.update(range(at, at + width))
                    found |= passages[tuple(own[at:at + width])]
        result[key] = (len(own), len(hit), sorted(found))
    return result


@pytest.mark.parametrize("window", [10, 3])
def test_matches_equal_brute_force(spark, window):
    pick = random.Random(window)
    vocabulary = "the of a sun moon École İstanbul x1 rain leaf it's end".split()

    def some(n: int) -> str:
        return " ".join(pick.choice(vocabulary) for _ in range(n))

    items = [(i, some(pick.randint(1, 25))) for i in range(30)]
    items += [(3, some(12)), (None, some(11)), (40, None), (41, ""), (42, "?!"), (43, items[0][1])]
    texts = [(i, f"{some(pick.randint(0, 30))}\n{pick.choice(items)[1]} {some(9)}".upper()
              if i % 2 else some(40)) for i in range(200)]
    texts += [(500, None), (501, ""), (502, items[5][1]), (503, some(3000))]
    docs = spark.createDataFrame([(*t, 1, 2) for t in texts], "doc_id long, text string, key int, item int")
    found = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"),
                              window=window).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == brute_force(texts, items, window)
    assert all(r.row.key == 1 for r in found)


def test_near_match_survives_an_added_and_a_changed_word(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    near = item.replace("beta gamma", "beta big gamma").replace("delta", "other")
    apart = item.replace(" ", " far away from the next one it stands here ")
    docs = spark.createDataFrame([(1, item), (2, near), (3, apart), (4, "delta delta")], "doc_id long, text string")
    found = {r.doc_id: (r["items"], r.near_items) for r in benchmark_matches(
        docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()}
    assert found == {1: (["7"], ["7"]), 2: ([], ["7"]), 3: ([], []), 4: ([], [])}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three"), (1, "one two three"), (None, "four")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "two"), (1, "two")], "item_id long, text string")
    found = benchmark_matches(docs, items).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in found] == [(1, 0, []), (3, 1, ["1"]), (3, 1, ["1"])]
    assert benchmark_matches(docs.where("false"), items).count() == 0
    assert benchmark_matches(docs, items.where("false")).agg(F.sum("n_hit")).first()[0] == 0
