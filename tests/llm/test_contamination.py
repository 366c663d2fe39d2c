"""Benchmark passages in documents against a plain search. All texts are made up for the tests."""

import random

from cairn.llm.contamination import SPAN, overlaps


def words(seed, n):
    letters = random.Random(seed)
    return ["".join(letters.choice("abcdefghij") for _ in range(6)) for _ in range(n)]


def test_items_of_every_length_are_found(spark):
    items = {n: words(n, n) for n in range(5, 30)}
    docs = {n: words(1000 + n, 40) + item + words(2000 + n, n % 3) for n, item in items.items()}
    # The same passages with their middle word changed.
    changed = {100 + n: [*item[:n // 2], "other", *item[n // 2 + 1:]] for n, item in items.items()}
    rows = [(i, " ".join(text), "x") for i, text in {**docs, **changed}.items()]
    found = overlaps(spark.createDataFrame(rows, "doc_id long, text string, items string"),
                     spark.createDataFrame([(i, " ".join(text)) for i, text in items.items()], "item_id long, text string"))
    by_doc = {r["doc_id"]: r["items"] for r in found.collect()}
    assert {i: n for i, n in by_doc.items() if i < 100} == {n: [n] for n in items if n >= SPAN}
    # Short items must agree in all words, longer ones in eleven of thirteen.
    assert {i: n for i, n in by_doc.items() if i >= 100} == {100 + n: [n] for n in items if n >= 12}
