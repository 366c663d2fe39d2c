"""Token ids as length-delimited binary records with a separate offset index.

A record is framed as

    length    8 bytes, little-endian, unsigned
    check     4 bytes, masked CRC-32 of the length bytes
    ids       ``length`` bytes: little-endian unsigned token ids, of 16 bits
              if all ids of the vocabulary fit, else of 32
    check     4 bytes, masked CRC-32 of the ids

A mask (rotate right by 15 bits, add a constant) keeps a checksum of bytes
that hold checksums themselves from being trivial. Files hold the records in
ascending key order, each task writing one range of keys. The index table
has each record's file, offset and length, so shuffled readers can fetch any
record alone.

Defined results: null and empty texts give a record with the end id alone;
equal keys keep the order in which they are read, nulls first; an empty
table gives an index without rows.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm import files
from cairn.llm.token_ids import ID, encoder

HEADER, CHECK = struct.Struct("<QI"), struct.Struct("<I")
MASK_DELTA = 0xA282EAD8
# Neighbouring records are read in one request up to this many bytes.
READ_BYTES = 8 << 20
TEXTS_AT_ONCE = 256


def masked(crc: int) -> int:
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around ``payload``."""
    length = struct.pack("<Q", len(payload))
    return length + CHECK.pack(masked(zlib.crc32(length))) + payload + CHECK.pack(masked(zlib.crc32(payload)))


def unframe(record: bytes | memoryview) -> memoryview:
    """The payload of one record; raises ``ValueError`` if a checksum differs."""
    record = memoryview(record)
    length, check = HEADER.unpack_from(record)
    payload = record[HEADER.size:HEADER.size + length]
    if (masked(zlib.crc32(record[:8])) != check or len(payload) != length
            or masked(zlib.crc32(payload)) != CHECK.unpack_from(record, HEADER.size + length)[0]):
        raise ValueError("damaged record")
    return payload


def write_records(df: DataFrame, key: str, text: str, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode every text and write it to ``folder``; returns the stored index.

    Index columns: ``key``, ``part`` and ``number`` (global order), ``file``,
    ``offset``, ``length`` (of the whole record), ``n_tokens`` and ``id_bytes``.
    """
    end = np.array([end_id], ID).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        part, number, offset = TaskContext.get().partitionId(), 0, 0
        width = encoder(tokenizer_file).stored_type()
        for batch in batches:
            if out is None:
                file, out = files.writer(folder, f"part-{part:05d}", ".rec")
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(first, TEXTS_AT_ONCE)
                payloads = [np.frombuffer(ids + end, ID).astype(width).tobytes() for ids in encoder(tokenizer_file).encode(some.column("text").to_pylist())]
                records = [frame(p) for p in payloads]
                out.write(b"".join(records))
                lengths = np.array([len(r) for r in records])
                starts = offset + np.cumsum(lengths) - lengths
                n = len(records)
                yield pa.RecordBatch.from_arrays(
                    [some.column("key"), pa.array([part] * n, pa.int32()), pa.array(range(number, number + n), pa.int64()),
                     pa.array([file] * n), pa.array(starts), pa.array(lengths),
                     pa.array([len(p) // width.itemsize for p in payloads], pa.int64()), pa.array([width.itemsize] * n, pa.int32())],
                    names=["key", "part", "number", "file", "offset", "length", "n_tokens", "id_bytes"])
                number, offset = number + n, offset + int(lengths.sum())
        if out is not None:
            out.close()

    spark = df.sparkSession
    (df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("place"))
     .repartitionByRange("key", "place").sortWithinPartitions("key", "place").select("key", "text")
     .mapInArrow(write, "key long, part int, number long, file string, offset long, length long, n_tokens long, id_bytes int")
     .write.parquet(f"{folder}/index"))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a folder, with ``start``: the ids of all records before each one."""
    index = spark.read.parquet(f"{folder}/index")
    # One row per file for the running total.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    inside = Window.partitionBy("part").orderBy("number")
    return (index.join(parts, "part")
            .withColumn("start", F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).drop("before"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``(key, start, n_tokens, ids)`` of the indexed records, ``ids`` as little-endian 32-bit values.

    Any subset or order of the index may be given; each task sorts its
    records and reads neighbours together.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, offsets, lengths, widths = (batch.column(c).to_pylist() for c in ("file", "offset", "length", "id_bytes"))
            first = 0
            while first < len(names):
                last, start = first, offsets[first]
                while (last < len(names) and names[last] == names[first] and offsets[last] + lengths[last] - start <= max(READ_BYTES, lengths[first])
                       and (last == first or offsets[last] == offsets[last - 1] + lengths[last - 1])):
                    last += 1
                with files.reader(folder, names[first]) as file:
                    file.seek(start)
                    data = memoryview(file.read(offsets[last - 1] + lengths[last - 1] - start))
                ids = [np.frombuffer(unframe(data[offsets[i] - start:offsets[i] - start + lengths[i]]), f"<u{widths[i]}").astype(ID).tobytes()
                       for i in range(first, last)]
                some = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([some.column("key"), some.column("start"),
                                                  pa.array([len(x) // ID.itemsize for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                                                 names=["key", "start", "n_tokens", "ids"])
                first = last
    return (index.select("key", "start", "file", "offset", "length", "id_bytes").sortWithinPartitions("file", "offset")
            .mapInArrow(read, "key long, start long, n_tokens long, ids binary"))
