"""Removal of repeated lines against a plain version. All texts are made up for the tests."""

import random

from cairn.llm.line_chunks import remove_repeated_chunks


def plain_version(texts):
    """Texts by id, with every repeated pair of neighbouring lines cut except at its first place."""
    lines = {i: text.split("\n") for i, text in texts.items()}
    places = {}
    for i in sorted(lines):
        filled = [n for n, line in enumerate(lines[i]) if line.strip()]
        for a, b in zip(filled, filled[1:]):
            places.setdefault((lines[i][a], lines[i][b]), []).append((i, a, b))
    cut, held = set(), set()
    for (doc, start, end), *others in places.values():
        if others:
            held |= {(doc, n) for n in range(start, end + 1)}
            cut |= {(i, n) for i, a, b in others if i != doc or a > end for n in range(a, b + 1)}
    return {i: "\n".join(line for n, line in enumerate(lines[i]) if (i, n) not in cut - held) for i in lines}


def cleaned(spark, texts):
    df = spark.createDataFrame([(i, text, 7) for i, text in texts.items()], "doc_id long, text string, line_dedup int")
    out = remove_repeated_chunks(df.repartition(3))
    assert out.columns == ["doc_id", "text", "line_dedup"]
    return {r["doc_id"]: r["text"] for r in out.collect()}


def test_no_passage_loses_its_last_copy(spark):
    assert cleaned(spark, {1: "b\nc", 2: "a\nb\nc", 3: "a\nb"}) == {1: "b\nc", 2: "a\nb", 3: ""}


def test_random_texts_equal_the_plain_version(spark):
    chosen = random.Random(8)
    texts = {i: "\n".join(chosen.choice(["a", "b", "c", "d", "e", "f", "g", "", " "]) for _ in range(chosen.randint(1, 9))) for i in range(150)}
    found = cleaned(spark, texts)
    assert found == plain_version(texts)

    def pairs(all_texts):
        kept = [[line for line in text.split("\n") if line.strip()] for text in all_texts.values()]
        return {pair for lines in kept for pair in zip(lines, lines[1:])}
    assert pairs(texts) <= pairs(found)
