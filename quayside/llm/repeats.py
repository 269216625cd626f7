"""Exact removal of byte strings that occur earlier in the corpus.

Every string of ``length`` bytes gets a bucket by its content, refined as in a suffix
array built by bucket pointers: a bucket of strings equal in their first bytes is split by
the buckets of strings at a later offset, and each new bucket number is used again for the
next refinement. Bucket numbers are 64-bit hashes of what they stand for, so all tasks
agree on them without sorting the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.rows import blocks
from quayside.workspace import materialize

#: Bytes of the first buckets.
GRAM = 40
#: Bytes of text worked on at once, and the longest piece of one text in it.
WORK_BYTES = 1 << 20
PLACE_BITS = 22


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bucket numbers of strings from those of two parts that cover them."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


def _refine(numbers: np.ndarray, width: int, length: int) -> np.ndarray:
    """Buckets of ``length`` bytes from buckets of ``width`` bytes, at least half as long."""
    step = length - width
    return _join(numbers[:-step], numbers[step:]) if len(numbers) > step else numbers[:0]


def buckets(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string of ``length`` bytes in ``data``: its bucket, and its least q-gram's place and bucket."""
    numbers, width, grams = _join(data.astype(np.uint64), np.uint64(1)), 1, None
    while width < length:
        if width * 2 >= GRAM > width:
            grams = _refine(numbers, width, GRAM)
        numbers, width = _refine(numbers, width, min(2 * width, length)), min(2 * width, length)
    # bucket and place in one number: of equal q-grams the first is the least
    places = np.uint64((1 << PLACE_BITS) - 1)
    least, reach, wanted = grams & ~places | np.arange(len(grams), dtype=np.uint64), 1, length - GRAM + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    place = (least & places).astype(np.int64)
    return numbers, place, grams[place]


def _starts(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, start, bucket, and least q-gram's place and bucket of all strings, piece by piece."""
    held: list[tuple[int, int, bytes]] = []
    size = 0

    def work() -> tuple[np.ndarray, ...]:
        data = np.frombuffer(b"".join(piece for *_, piece in held), dtype=np.uint8)
        numbers, place, least = buckets(data, length)
        sizes = np.array([len(piece) for *_, piece in held])
        first = np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        at = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        text = np.repeat([t for t, *_ in held], counts)
        start = at - np.repeat(first - np.array([s for _, s, _ in held]), counts)
        return text, start, numbers[at].view(np.int64), place[at], least[at].view(np.int64)

    for number, text in enumerate(texts):
        for start in range(0, max(0, len(text) - length + 1), WORK_BYTES):
            held.append((number, start, text[start:start + WORK_BYTES + length - 1]))
            size += len(held[-1][2])
            if size >= WORK_BYTES:  # at most twice that, so places fit their bits
                yield work()
                held, size = [], 0
    if held:
        yield work()


def _rows(batch: pa.RecordBatch, length: int, runs: pa.ListArray | None = None) -> pa.RecordBatch | None:
    """Runs of strings as rows; ``runs`` gives those to take apart into single strings.

    A run has the strings that begin at neighbouring bytes and share their least q-gram,
    so its first and last string cover it, and none of its strings are equal. Of equal runs
    in the batch only the first needs to be compared with other batches.
    """
    texts = [x or b"" for x in batch.column(2).cast(pa.binary()).to_pylist()]
    order = pc.sort_indices(pa.table({"id": batch.column(0), "print": batch.column(1)}),
                            sort_keys=[("id", "ascending"), ("print", "ascending")]).to_numpy()
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    if runs is not None:
        asked = np.repeat(np.arange(len(runs)), pc.list_value_length(runs).to_numpy()) << 32
        asked += runs.flatten().field("start").to_numpy()
        sizes = runs.flatten().field("n").to_numpy()
    found = []
    for text, start, number, at, least in _starts(texts, length):
        if runs is None:
            first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
            n = np.diff(np.append(first, len(at)))
            content = _join(_join(number[first].view(np.uint64), number[first + n - 1].view(np.uint64)), n.astype(np.uint64))
            found.append((text[first], start[first], n, least[first], content.view(np.int64)))
        else:
            keys = text << 32 | start  # ascending
            edge = np.zeros(len(keys) + 1, dtype=np.int64)
            np.add.at(edge, np.searchsorted(keys, asked), 1)
            np.add.at(edge, np.searchsorted(keys, asked + sizes), -1)
            chosen = np.cumsum(edge[:-1]) > 0
            found.append((text[chosen], start[chosen], np.ones(chosen.sum(), dtype=np.int64), number[chosen], np.zeros(chosen.sum(), dtype=np.int64)))
    if not found:
        return None
    text, start, n, bucket, content = (np.concatenate(x) for x in zip(*found))
    by = np.lexsort((start, place[text], content, bucket))
    text, start, n, bucket, content = (x[by] for x in (text, start, n, bucket, content))
    again = np.concatenate([[False], (bucket[1:] == bucket[:-1]) & (content[1:] == content[:-1])])
    # known copies need no company: neighbours become one row, and rows are dealt out evenly
    copy = np.flatnonzero(again)
    copy = copy[np.lexsort((start[copy], text[copy]))]
    if len(copy):
        new = np.concatenate([[True], (text[copy][1:] != text[copy][:-1]) |
                              (start[copy][1:] > (start[copy] + n[copy])[:-1])])
        n[copy[new]] = np.add.reduceat(n[copy], np.flatnonzero(new))
        bucket[copy] = _join(bucket[copy].view(np.uint64), np.arange(len(copy), dtype=np.uint64)).view(np.int64)
        keep = ~again
        keep[copy[new]] = True
        text, start, n, bucket, content, again = (x[keep] for x in (text, start, n, bucket, content, again))
    which = pa.array(text)
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(which), batch.column(1).take(which), pa.array(start.astype(np.int32)),
         pa.array(n.astype(np.int32)), pa.array(bucket), pa.array(content), pa.array(again)],
        names=["id", "print", "start", "n", "bucket", "content", "copy"])


def _compare(rows: DataFrame) -> DataFrame:
    """Mark rows whose content begins earlier elsewhere (``copy``) and those to take apart (``mixed``)."""
    bucket = Window.partitionBy("bucket")
    place = Window.partitionBy("bucket", "content").orderBy(F.col("id").asc_nulls_last(), "print", "start")
    return (rows.withColumn("copy", F.col("copy") | (F.rank().over(place) > 1))
            .withColumn("mixed", ~F.col("copy") & (F.min("content").over(bucket) != F.max("content").over(bucket)))
            .where("copy OR mixed").select("id", "print", "start", "n", "copy"))


def _with_runs(docs: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """``docs`` with the list ``runs`` (start, n) of each."""
    lists = runs.groupBy(F.col("id").alias("_id"), F.col("print").alias("_print")).agg(
        F.collect_list(F.struct("start", "n")).alias("runs"))
    return docs.join(lists, docs.id.eqNullSafe(lists._id) & (docs.print == lists._print), how).drop("_id", "_print")


def remove_repeats(df: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte inside a string of ``length`` bytes that also begins earlier.

    Earlier is in a document with a smaller ``key``, or before in the same one; null keys
    come last, and documents of equal key follow a hash of their text. Rows equal in both
    count as one document. Matches end with a document and are judged on the texts as given.

    Returns a row per document: ``key``, ``n_bytes``, ``removed`` (spans of start and end,
    in bytes) and ``kept``, the bytes left. A null text is empty.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} bytes or more")
    docs = df.select(F.col(key).alias("id"), F.hash(text).alias("print"), F.col(text).alias("text"))
    schema = T.StructType([*docs.schema.fields[:2], *[T.StructField(n, t) for n, t in (
        ("start", T.IntegerType()), ("n", T.IntegerType()), ("bucket", T.LongType()), ("content", T.LongType()),
        ("copy", T.BooleanType()))]])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            if found := _rows(batch, length):
                yield found

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            if found := _rows(batch, length, batch.column(3)):
                yield found

    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    out = T.StructType([T.StructField(key, docs.schema["id"].dataType), T.StructField("n_bytes", T.LongType()),
                        T.StructField("removed", span), T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = [x or b"" for x in batch.column(2).cast(pa.binary()).to_pylist()]
            spans, kept = [], []
            for data, copies in zip(texts, batch.column(3).to_pylist()):
                here, parts, at = [], [], 0
                for start, end in sorted((r["start"], r["start"] + r["n"] - 1 + length) for r in copies or ()):
                    if here and start <= here[-1]["end"]:
                        here[-1]["end"] = max(end, here[-1]["end"])
                    else:
                        here.append({"start": start, "end": end})
                for s in here:
                    parts.append(data[at:s["start"]])
                    at = s["end"]
                spans.append(here)
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], type=pa.int64()),
                 pa.array(spans, type=pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(kept, type=pa.binary())], names=out.names)

    first = materialize(_compare(docs.mapInArrow(runs, schema)))
    apart = _with_runs(docs, first.where("NOT copy"), "inner").mapInArrow(strings, schema)
    copies = first.where("copy").unionByName(_compare(apart).where("copy"))
    return _with_runs(docs, copies, "left").mapInArrow(cut, out)
