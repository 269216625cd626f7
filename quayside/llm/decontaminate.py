"""Benchmark decontamination: n-gram seeds, then local alignment of words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quayside.llm.rows import blocks, texts_of, words_of

MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5


class Items:
    """A block of test items with an index of their word n-grams, the seeds.

    They are so short that any passage whose alignment reaches ``least`` of a full copy's
    score holds one.
    """

    def __init__(self, rows: list[tuple[object, str]], least: float):
        self.ids = [i for i, _ in rows]
        self.least = least
        self.vocabulary: dict[bytes, int] = {}
        self.words = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(t)],
                               dtype=np.int64) for _, t in rows]
        grams = [self.grams(w, self.width(i)) for i, w in enumerate(self.words)]
        self.keys = np.unique(np.concatenate([*grams, np.zeros(0, dtype=np.int64)]))
        self.where: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, found in enumerate(grams):
            for position, gram in enumerate(np.searchsorted(self.keys, found).tolist()):
                self.where[gram].append((item, position))

    def most_edits(self, item: int) -> float:
        """How many places a copy can be edited in and still score enough; each costs a gap at least."""
        return (1 - self.least) * len(self.words[item]) * MATCH / -GAP

    def width(self, item: int) -> int:
        """Words of an item's seeds: its longest unedited run has so many, wherever the edits are."""
        size = len(self.words[item])
        return int(np.ceil(size / (1 + self.most_edits(item)) - 1e-9))

    def grams(self, words: np.ndarray, width: int) -> np.ndarray:
        """A number for each run of ``width`` words; -1 if one of them is in no item."""
        n = len(words) - width + 1
        if n < 1 or not width:
            return np.zeros(0, dtype=np.int64)
        key = np.full(n, width, dtype=np.uint64)
        known = np.ones(n, dtype=bool)
        for i in range(width):
            part = words[i:i + n]
            known &= part > 0
            key = key * np.uint64(0x9E3779B97F4A7C15) + part.astype(np.uint64)
        return np.where(known, (key >> np.uint64(1)).astype(np.int64), -1)

    def numbers(self, text: str) -> np.ndarray:
        found = words_of(text)
        return np.fromiter(map(self.vocabulary.get, found, repeat(0)), dtype=np.int64, count=len(found))

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``words`` where an item's n-gram begins, and its number in ``keys``."""
        at, key = [], []
        for width in sorted({self.width(i) for i in range(len(self.ids))} - {0}):
            grams = self.grams(words, width)
            place = np.flatnonzero(grams >= 0)
            number = np.minimum(np.searchsorted(self.keys, grams[place]), len(self.keys) - 1)
            same = self.keys[number] == grams[place]
            at.append(place[same])
            key.append(number[same])
        if not at:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        return np.concatenate(at), np.concatenate(key)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman over words: the best local score and the passage words it spans.

    Gaps cost the same for each word, so a row is a running maximum and needs no loop.
    """
    n = len(passage)
    steps = GAP * np.arange(1, n + 1)
    score = np.zeros(n + 1)
    begin = np.arange(n + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = score[:-1] + np.where(passage == word, MATCH, MISMATCH)
        above = score[1:] + GAP
        here = np.maximum(diagonal, above)
        start = np.where(diagonal >= above, begin[:-1], begin[1:])
        fresh = here <= 0
        here[fresh], start[fresh] = 0.0, np.arange(1, n + 1)[fresh]
        level = here - steps
        peak = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == peak, np.arange(n), 0))
        score = np.concatenate([[0.0], peak + steps])
        begin = np.concatenate([[0], start[source]])
        k = int(score.argmax())
        if score[k] > best[0]:
            best = (float(score[k]), int(begin[k]), k)
    return best


def _compare(items: Items, text: str) -> list[tuple[int, float, int, int]]:
    """Items that a text holds: number, similarity, first word and end of the passage."""
    words = items.numbers(text)
    at, grams = items.hits(words)
    starts: dict[int, set[int]] = defaultdict(set)
    for p, g in zip(at.tolist(), grams.tolist()):
        for item, position in items.where.get(g, ()):
            starts[item].add(p - position)
    found = []
    for item, places in starts.items():
        size = len(items.words[item])
        slack = 1 + int(items.most_edits(item))  # inserted words
        best = (0.0, 0, 0)
        end = -1
        for place in sorted(places):  # neighbouring starts share a passage
            if place <= end:
                continue
            end = place + slack
            first = max(0, place - slack)
            passage = words[first:place + size + 2 * slack]
            if np.isin(passage, items.words[item]).sum() < items.least * size:  # too few words can match
                continue
            score, a, b = align(items.words[item], passage)
            if score > best[0]:
                best = (score, first + a, first + b)
        if best[0] >= items.least * size * MATCH:
            found.append((item, best[0] / (size * MATCH), best[1], best[2]))
    return found


def _parts(rows: Iterator, size: int) -> Iterator[list[tuple[object, str]]]:
    """Rows (item, text) in lists of at most ``size`` characters of text, or one row."""
    part: list[tuple[object, str]] = []
    held = 0
    for item, text in rows:
        if part and held + len(text) > size:
            yield part
            part, held = [], 0
        part.append((item, text))
        held += len(text)
    if part:
        yield part


def find_leaks(df: DataFrame, benchmark: DataFrame, least: float = 0.8, fewest: int = 8, block: int = 4_000_000,
               key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Passages of documents that align with a test item.

    Where a document shares a run of two or three words with an item, the passage around it
    is aligned with the item word by word (Smith-Waterman), and reported if the score reaches
    ``least`` of a full copy's. No such passage is without a shared run of that length.

    The items are taken in blocks of ``block`` characters, each sent to all tasks, so that
    what a task holds does not grow with their number. The documents are read once for
    each block.

    Returns a row per document and item: ``key``, ``item``, ``similarity`` (0 to 1),
    ``first_word`` and ``end_word`` of the passage. Items of fewer than ``fewest`` words
    match nothing, as any text may have them by chance, and neither do null and empty documents; repeated items and documents each get their rows.
    """
    spark = df.sparkSession
    docs = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    asked = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    item_type = asked.schema["item"].dataType
    schema = T.StructType([T.StructField(key, docs.schema["id"].dataType), T.StructField(item, item_type),
                           T.StructField("similarity", T.DoubleType()), T.StructField("first_word", T.IntegerType()),
                           T.StructField("end_word", T.IntegerType())])
    found = []
    long = (row for row in asked.toLocalIterator() if len(words_of(row.text)) >= fewest)
    for part in _parts(long, block):
        items = Items(part, least)
        if not len(items.keys):
            continue
        index = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, "text"):
                hits = [(i, *hit) for i, t in enumerate(texts_of(batch, "text"))
                        for hit in _compare(index.value, t)]
                if hits:
                    which, number, *rest = zip(*hits)
                    columns = [[index.value.ids[n] for n in number], *rest]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(which)),
                         *[pa.array(c, type=to_arrow_type(f.dataType)) for c, f in zip(columns, schema.fields[1:])]],
                        names=schema.names)

        found.append(docs.mapInArrow(search, schema))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def without_leaks(df: DataFrame, leaks: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents in which no test item was found; a document with a null key stays."""
    return df.join(leaks.select(key).distinct(), key, "left_anti").select(df.columns)
