"""Chat training examples: one per assistant turn, with all earlier turns as context.

Every turn is written as ``<s>role[INST]text</s>``. Control strings inside
roles and texts get a backslash after their first character, and those that
already have backslashes there get one more, so the original text can always
be restored.

An assistant turn makes an example of its own: its context is the formatted
conversation before it, and only its text is trained on. ``format_turns``
formats each turn once, and ``expand`` builds the examples from them.

Defined results: turns are ordered by number, then role and text; null roles
and texts are empty; repeated rows are turns of their own; a null id is one
conversation; an empty table gives no examples.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, TEXT, END = "<s>", "[INST]", "</s>"
# The same expression serves Spark and Python.
_CONTROL = r"(/?s>|/?INST\])"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without any control string; see :func:`restored`."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def restored(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return re.sub(r"([<\[])\\(\\*)" + _CONTROL, r"\1\2\3", text)


def format_turns(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """``(key, place, formatted, start, loss_start, loss_end)`` for every turn.

    ``start`` counts the characters of the conversation before the turn.
    ``loss_start`` and ``loss_end`` bound the trained text within
    ``formatted``; they are null for turns that are context only.
    """
    head = F.concat(F.lit(BEGIN), escaped(F.col("role")), F.lit(TEXT))
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    trained = F.col("role") == TRAINED_ROLE
    return (conversations.select(F.col(key).alias("id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
            .withColumn("formatted", F.concat(head, escaped(F.col("text")), F.lit(END)))
            .select(F.col("id").alias(key), (F.row_number().over(order) - 1).alias("place"), "formatted",
                    (F.sum(F.length("formatted")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("formatted")).alias("start"),
                    F.when(trained, F.length(head)).alias("loss_start"),
                    F.when(trained, F.length("formatted") - len(END)).alias("loss_end")))


def _in_order(turns: DataFrame, key: str) -> DataFrame:
    return turns.withColumnRenamed(key, "id").repartition("id").sortWithinPartitions("id", "place")


def expand(turns: DataFrame, key: str = "conv_id", rest: bool = False) -> DataFrame:
    """``(key, example, text, loss_start, loss_end)``: every example in full.

    Examples repeat their context, so the output grows with the square of a
    conversation's length. With ``rest``, a conversation that does not end
    with a reply has one more row, which is context only.
    """
    def row_of(*values: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, values, strict=True))], schema=schema)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, context, number, open_end = object(), "", 0, False
        for batch in batches:
            for row in batch.to_pylist():
                if row["id"] != now:
                    if rest and open_end:
                        yield row_of(now, number, context, None, None)
                    now, context, number = row["id"], "", 0
                before, context = len(context), context + row["formatted"]
                open_end = row["loss_start"] is None
                if not open_end:
                    yield row_of(now, number, context, before + row["loss_start"], before + row["loss_end"])
                    number += 1
        if rest and open_end:
            yield row_of(now, number, context, None, None)
    schema = pa.schema({"id": pa.int64(), "example": pa.int64(), "text": pa.string(), "loss_start": pa.int64(), "loss_end": pa.int64()})
    return (_in_order(turns, key).mapInArrow(examples, "id long, example long, text string, loss_start long, loss_end long")
            .withColumnRenamed("id", key))


def example_digests(examples: DataFrame, key: str = "conv_id") -> DataFrame:
    """Sizes and checksums of each conversation, restored from its examples.

    ``examples`` come from :func:`expand` with ``rest``. The last one of a
    conversation holds all turns. ``formatted_chars`` counts the text of all
    examples.
    """
    turn = re.compile(re.escape(BEGIN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
    schema = pa.schema({"id": pa.int64(), "example": pa.int64(), "chars": pa.int64(), "n_turns": pa.int64(),
                        "turns_sha256": pa.string(), "trained": pa.string()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place in range(batch.num_rows):
                # One example at a time becomes a Python string.
                row = batch.slice(place, 1).to_pylist()[0]
                text, everything, n_turns = row["text"], hashlib.sha256(), 0
                for found in turn.finditer(text):
                    everything.update("{}\n{}\n".format(*map(restored, found.groups())).encode())
                    n_turns += 1
                trained = None if row["loss_start"] is None else restored(text[row["loss_start"]:row["loss_end"]])
                rows.append({"id": row["id"], "example": row["example"], "chars": len(text), "n_turns": n_turns,
                             "turns_sha256": everything.hexdigest(), "trained": trained})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    replies = F.sort_array(F.collect_list(F.when(F.col("trained").isNotNull(), F.struct("example", "trained"))))
    return (examples.withColumnRenamed(key, "id").select("id", "example", "text", "loss_start", "loss_end")
            .mapInArrow(read, "id long, example long, chars long, n_turns long, turns_sha256 string, trained string")
            .groupBy("id").agg(F.max_by("n_turns", "example").alias("n_turns"), F.max_by("turns_sha256", "example").alias("turns_sha256"),
                               F.array_join(F.transform(replies, lambda r: r["trained"]), "").alias("loss"),
                               F.sum("chars").alias("formatted_chars"))
            .select(F.col("id").alias(key), "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))


def digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """:func:`example_digests` of the examples that ``turns`` make."""
    return example_digests(expand(turns, key, rest=True), key)
