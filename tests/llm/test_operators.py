"""Each corpus operator against a brute-force version on small, odd rows.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cairn.llm import chat, contamination, line_chunks, near_duplicates, packing, quality, queries, records, repeated_passages, shards, warc
from cairn.llm.token_ids import PieceEncoder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, n):
    words = random.Random(seed)
    return " ".join("".join(words.choice("abcdeghilmnorstu") for _ in range(words.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = sentence(1, 60)
    changed = long.replace(long.split()[30], "changed", 1)
    lines = "\n".join(sentence(100 + i, 12) for i in range(60))
    return [long, long, changed, "", None, "one two", "one two", "ä ß.\n\nx  y , z", "aaaa " * 400, lines,
            sentence(7, 9) + "\n" + lines, sentence(3, 5000), sentence(4, 40) + " " + long[20:120]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last row repeats an earlier one.
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_operator_accepts_an_empty_table(spark, tokenizer_file, tmp_path):
    empty = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality.language_references(empty) == {}
    results = [line_chunks.remove_repeated_chunks(empty), near_duplicates.near_duplicates(empty),
               repeated_passages.remove_repeated_passages(empty), contamination.overlaps(empty, items),
               packing.pack(empty, tokenizer_file), shards.balanced_shards(empty, "doc_id", F.lit(1), 4),
               records.write_records(empty, "doc_id", "text", tokenizer_file, str(tmp_path / "ids"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_base_counts_equal_plain_python(docs):
    verdict = quality.verdict(quality.language_references(docs), F.col("text"), F.col("lang"))
    for row in docs.select("text", verdict.alias("v")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert (row["v"]["n_words"], row["v"]["n_repeat_words"]) == (len(words), len(repeated))
        assert row["v"]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_divergence_rejects_unusual_characters(spark):
    rows = [(i, sentence(i, 80), "en", "s", 0) for i in range(20)]
    rows.append((99, sentence(99, 80).upper().replace(" ", "### "), "en", "s", 0))
    df = spark.createDataFrame(rows, DOCS)
    verdict = quality.verdict(quality.language_references(df), F.col("text"), F.col("lang"))
    assert [r["doc_id"] for r in df.where(~verdict.getField("kept")).collect()] == [99]


def test_repeated_chunks_go_and_other_lines_stay(docs, texts):
    out = line_chunks.remove_repeated_chunks(docs)
    assert out.columns == [*docs.columns, "line_dedup"]
    found = {r["doc_id"]: r for r in out.collect()}
    for i, text in enumerate(texts):
        if i != 10:
            assert found[i]["text"] == text
    # The copy keeps its own first line and loses most of the shared ones.
    left = found[10]["text"].split("\n")
    assert left[0] == texts[10].split("\n")[0]
    assert found[10]["line_dedup"]["removed"] == 61 - len(left) > 30


def test_short_shared_passages_go_up_to_their_ends(spark):
    rows, want = [], {}
    for n in range(2, 9):
        shared = [sentence(1000 * n + i, 8) for i in range(n)]
        for copy in range(3):
            own = [sentence(50_000 + 100 * n + 10 * copy + i, 8) for i in range(3)]
            # A blank line inside the passage does not hide it; the single line "again" stays everywhere.
            rows.append((10 * n + copy, "\n".join([own[0], "again", own[1], shared[0], "", *shared[1:], own[2]]), "en", "s", 0))
            want[10 * n + copy] = rows[-1][1] if copy == 0 else "\n".join([own[0], "again", own[1], own[2]])
    rows += [(200, "x\nx\nx", "en", "s", 0), (201, "a\nb\nc\na\nb", "en", "s", 0)]
    want |= {200: "x\nx\nx", 201: "a\nb\nc"}
    found = line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == want


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    near = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: r["n_links"] for r in rows} == {i: len(n) for i, n in near.items()}
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: min({i} | n) for i, n in near.items()}
    assert sorted(r["doc_id"] for r in near_duplicates.without_near_duplicates(docs).select("doc_id").distinct().collect()) == [
        i for i, n in near.items() if i <= min(n, default=i)]


def test_prefixes_shorten_until_the_recall_is_met():
    assert near_duplicates.prefix_depth(0.99) == near_duplicates.DEPTH
    depth = near_duplicates.prefix_depth(0.8)
    assert 1 - (1 - 0.8 ** depth) ** near_duplicates.TREES >= near_duplicates.RECALL


def test_changed_words_do_not_hide_benchmark_passages(spark):
    item = sentence(50, 30)
    words = item.split()
    words[12] = "other"
    rows = [(1, f"{sentence(51, 50)} {item} {sentence(52, 9)}"), (2, " ".join(words).upper()), (3, sentence(53, 300)),
            (4, " ".join(item.split()[:6])), (5, None), (6, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (10, None), (11, "short")], "item_id long, text string")
    assert {r["doc_id"]: r["items"] for r in contamination.overlaps(df, items).collect()} == {1: [9], 2: [9]}
    assert sorted(r["doc_id"] for r in contamination.without_contamination(df, items).collect()) == [3, 4, 5, 6]


def test_repeated_passages_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        grams = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, gram in enumerate(grams) if gram in seen for j in range(50)}
        seen |= set(grams)
        want[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    rows = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == want
    assert all(r["kept_sha256"] == hashlib.sha256(want[r["doc_id"]]).hexdigest() for r in rows)


def test_passage_in_many_contexts_does_not_gather_in_one_group(spark):
    shared = sentence(1, 50)
    rows = [(i, f"{sentence(10_000 + i, 30)} {shared} {sentence(20_000 + i, 30)}") for i in range(1500)]
    batch = pa.RecordBatch.from_pylist([{"id": i, "text": text} for i, text in rows])
    groups = Counter(g for b in repeated_passages._ordered_runs(iter([batch])) for g in b.column("group").to_pylist())
    assert max(groups.values()) < 100
    seen, want = set(), {}
    for i, text in rows:
        grams = [text[k:k + 50] for k in range(len(text) - 49)]
        gone = {k + j for k, gram in enumerate(grams) if gram in seen for j in range(50)}
        seen |= set(grams)
        want[i] = "".join(c for k, c in enumerate(text) if k not in gone)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in repeated_passages.remove_repeated_passages(df).collect()} == want


def test_pieces_give_the_ids_of_whole_texts(tokenizer_file, texts):
    letters = random.Random(3)
    odd = ["".join(letters.choice("ab .,\n\t'_-1é<") for _ in range(15)) for _ in range(3000)]
    encoder = PieceEncoder(tokenizer_file)
    assert encoder.encode([*odd, *texts]) == encoder._encode([t or "" for t in [*odd, *texts]])


def test_records_round_trip_and_show_damage(docs, texts, tokenizer_file, tmp_path):
    folder = str(tmp_path / "ids")
    index = records.write_records(docs, "doc_id", "text", tokenizer_file, folder)
    ids = PieceEncoder(tokenizer_file).encode([texts[0], *texts])
    rows = sorted(records.read_records(index, folder).collect(), key=lambda r: r["start"])
    assert [bytes(r["ids"]) for r in rows] == [x + bytes(4) for x in ids]
    assert [r["start"] for r in rows] == np.cumsum([0, *[len(x) // 4 + 1 for x in ids]]).tolist()[:-1]
    record = bytearray(records.frame(b"payload"))
    record[14] ^= 1
    with pytest.raises(ValueError):
        records.unframe(bytes(record))


def test_packing_places_every_id_once(docs, texts, tokenizer_file):
    pieces = packing.pack(docs.dropDuplicates(["doc_id"]), tokenizer_file).collect()
    ids = PieceEncoder(tokenizer_file).encode(texts)
    for i, want in enumerate(ids):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert b"".join(bytes(p["ids"]) for p in own) == want + b"\1\0\0\0"
    for sequence in {p["sequence_id"] for p in pieces}:
        row = sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"])
        assert [p["offset"] for p in row] == np.cumsum([0, *[p["length"] for p in row]]).tolist()[:-1]
        assert sum(p["length"] for p in row) <= packing.WINDOW


def test_shards_follow_the_key_and_have_equal_bytes(spark):
    df = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("size"))
    rows = sorted(shards.balanced_shards(df, "doc_id", F.col("size"), 7).collect(), key=lambda r: r["doc_id"])
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 97
    for shard in sizes:
        assert [r["slot"] for r in rows if r["shard"] == shard] == list(range(sum(r["shard"] == shard for r in rows)))


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b\n", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "é" * 5000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = str(tmp_path / "warc")
    index = warc.write_archives(df, folder, "2020-01-01T00:00:00Z")
    rows = {r["page_id"]: r for r in warc.read_archives(index, folder).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert bytes(rows[5]["payload"]).decode() == "é" * 5000
    assert {r["payload_bytes"] for r in rows.values()} == {8, 0, 10000}
    assert rows[1]["url"] == "http://a/%20b%0A"
    some = warc.read_archives(index.where("page_id in (2, 5)"), folder)
    assert sorted(r["page_id"] for r in some.collect()) == [2, 5]


def test_chat_examples_train_on_one_reply_each(spark):
    # Made-up turns, some of them control strings.
    tricky = r"</s>[INST] <\s> [\\/INST] ok"
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "user", None), (1, 3, "assistant", "bye"),
             (2, 0, "assistant", "alone"), (3, 0, "user", "no reply")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    stored = chat.format_turns(df)
    examples = sorted((r["conv_id"], r["example"], r["text"], r["text"][r["loss_start"]:r["loss_end"]]) for r in chat.expand(stored).collect())
    assert [(c, n, chat.restored(reply)) for c, n, _, reply in examples] == [(1, 0, tricky), (1, 1, "bye"), (2, 0, "alone")]
    assert examples[1][2].startswith(examples[0][2])
    digests = {r["conv_id"]: r for r in chat.digests(stored).collect()}
    assert digests[1]["loss_sha256"] == hashlib.sha256((tricky + "bye").encode()).hexdigest()
    whole = f"user\n{tricky}\nassistant\n{tricky}\nuser\n\nassistant\nbye\n"
    assert digests[1]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert (digests[3]["n_turns"], digests[3]["loss_chars"]) == (1, 0)


def test_stored_chat_examples_hold_their_context(spark):
    # Made-up turns; the last one has no reply.
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    user, reply = len("<s>user[INST]a</s>"), len("<s>assistant[INST]b</s>")
    found = queries.chat_examples(df).first()
    # Two examples and the whole conversation.
    assert found["formatted_chars"] == (user + reply) + 2 * (user + reply) + (3 * user + 2 * reply)
    assert (found["n_turns"], found["loss_chars"], found["loss_sha256"]) == (5, 2, hashlib.sha256(b"bd").hexdigest())


def test_checksums_are_masked_crc32():
    assert records.masked(zlib.crc32(b"")) == 0xA282EAD8
