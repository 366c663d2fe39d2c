"""Fill-in-the-middle texts against a plain string version. All texts are made up for the tests."""

import hashlib
import re

import pytest

from cairn.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = ["", None, " ", "\n\t ", "one", " one", "one ", "ä ß\n\nx  y \u00a0z", "has <P> inside", "<M>", "a <b> <p>",
         "same words again", "same words again", "漢字 かな\x0b end\x0c", "long text " * 30_000]


def expected(key, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted(d % (n + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if draws[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    # Every text meets many keys, so that all forms occur.
    return [(key, TEXTS[key % len(TEXTS)]) for key in range(-20, 400)]


def test_texts_equal_the_string_version_and_are_restored(spark, rows):
    # The extra columns have the names of results.
    df = spark.createDataFrame([(*row, "x", 1, "y") for row in rows], "doc_id long, text string, form string, n int, output string")
    arranged = fim.fill_in_middle(df.repartition(3))
    found = {r["doc_id"]: r for r in arranged.collect()}
    assert {r["form"] for r in found.values()} == {"plain", "psm", "spm"}
    for key, text in rows:
        r = found[key]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(key, text)
        assert r["output_sha256"] == hashlib.sha256(r["output"].encode()).hexdigest()
    restored = {r["doc_id"]: r for r in fim.restore(arranged).collect()}
    for key, text in rows:
        assert restored[key]["restored"] == (text or "")
        assert restored[key]["restored_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_null_keys_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    same = fim.fill_in_middle(spark.createDataFrame([(None, "a b c")] * 2 + [(3, "a b c")] * 2, schema)).collect()
    assert len(same) == 4
    assert len({tuple(r) for r in same}) == 2
    assert fim.restore(fim.fill_in_middle(spark.createDataFrame([], schema))).count() == 0


def test_cutting_and_arranging_copy_no_text():
    text = memoryview(b"prefix middle suffix")
    table = fim.PieceTable.of(text).cut(6, 13)
    assert [bytes(view) for view in table.views()] == [b"prefix", b" middle", b" suffix"]
    arranged = table.arranged("spm")
    assert all(view.obj is text.obj for view in list(arranged.views())[1::2])
    assert arranged.restored("spm") == table
    assert fim.read_arranged(memoryview(bytes(arranged)), "spm").sha256() == fim.PieceTable.of(text).sha256()
