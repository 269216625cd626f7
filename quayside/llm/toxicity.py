"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Whole texts are compared, on all words that the examples have. A word weighs by its inverse document
frequency over the corpus, times the chi-square of its examples' labels. So a few telling words, short ones
too, outweigh the many that all texts share, and no word needs to be left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quayside.llm.rows import blocks, numbered, texts_of, words_of

#: Examples in a block of the index, and blocks read before the others are ruled out by what was found.
BLOCK, FIRST = 32, 4
#: Share of the examples from which on a word has a column of the matrix, and texts multiplied with it together.
COMMON, TOGETHER = 0.05, 128


class Vocabulary:
    """Numbers the words of the examples; other words cannot match any."""

    def __init__(self, words: list[bytes]):
        self.number = {w: i for i, w in enumerate(words)}

    def count(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's known words, by number, and how often it has them."""
        distinct, word, sizes = numbered(words_of(t) for t in texts)
        known = np.array([self.number.get(w, -1) for w in distinct.to_pylist()], dtype=np.int64)
        for words in np.split(known[word], np.cumsum(sizes)[:-1]):
            yield np.unique(words[words >= 0], return_counts=True)


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end, one span after another."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class NearestExamples:
    """An inverted index of labelled examples in blocks, with the greatest weight of each word in each block.

    A text's greatest possible cosine with a block is known from those weights. The most promising blocks
    are read first, and of the others only those that could still hold one of the nearest examples. Words
    that many examples have are columns of a matrix instead, where their lists would be no shorter.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, ids: list, weight: np.ndarray,
                 nearest: int):
        self.weight, self.nearest = weight, nearest
        weighed = [self.weigh(*v) for v in vectors]
        # examples with the same heaviest word lie together, so that blocks differ
        order = np.array(sorted(range(len(ids)), key=lambda i: (weighed[i][0][weighed[i][1].argmax()] if len(weighed[i][0]) else -1, i)),
                         dtype=np.int64)
        self.vectors, self.labels, self.ids = [weighed[i] for i in order], labels[order].astype(float), [ids[i] for i in order]
        example = np.repeat(np.arange(len(order)), [len(v[0]) for v in self.vectors])
        word, value = (np.concatenate([v[i] for v in self.vectors] or [np.zeros(0)]) for i in (0, 1))
        word = word.astype(np.int64)
        common = np.flatnonzero(np.bincount(word, minlength=len(weight)) > COMMON * len(order))
        self.column = np.full(len(weight), -1)
        self.column[common] = np.arange(len(common))
        listed = self.column[word] < 0
        self.matrix = np.zeros((len(order), len(common)))
        self.matrix[example[~listed], self.column[word[~listed]]] = value[~listed]
        example, word, value = example[listed], word[listed], value[listed]
        by_word = np.lexsort((example, word))
        self.example, self.value, word = example[by_word], value[by_word], word[by_word]
        blocks_of = -(-len(order) // BLOCK)
        cell = word * blocks_of + self.example // BLOCK
        self.start = np.flatnonzero(np.diff(cell, prepend=-1))
        self.end = np.append(self.start[1:], len(cell))[:len(self.start)]
        self.most = np.maximum.reduceat(self.value, self.start) if len(cell) else self.value
        self.block = cell[self.start] % blocks_of
        #: for each word, its first cell; a cell holds the word's examples in one block
        self.first = np.searchsorted(cell[self.start] // blocks_of, np.arange(len(weight) + 1))
        self.slope, self.offset, self.prior = 1.0, 0.0, 0.0

    def weigh(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The TF-IDF vector of a text, of length 1."""
        raw = np.log1p(counts) * self.weight[words]
        return words, raw / max(np.linalg.norm(raw), 1e-300)

    def shared(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """For each text (rows) and example (columns), the part of their cosine that lies in common words."""
        rows = np.zeros((len(vectors), self.matrix.shape[1]))
        for row, (words, values) in zip(rows, vectors):
            column = self.column[words]
            row[column[column >= 0]] = values[column >= 0]
        return rows @ self.matrix.T

    def search(self, words: np.ndarray, values: np.ndarray, scores: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the nearest examples that share a word; ties go to the first row. ``scores`` is the
        text's row of ``shared``."""
        column = self.column[words]
        words, values = words[column < 0], values[column < 0]
        cells = spans(self.first[words], self.first[words + 1])
        value = np.repeat(values, self.first[words + 1] - self.first[words])
        bounds = np.maximum.reduceat(scores, np.arange(0, len(scores), BLOCK))
        bounds = bounds + np.bincount(self.block[cells], value * self.most[cells], minlength=len(bounds))
        unread = bounds > 0
        least = np.sort(bounds)[-FIRST:][0]  # then the score of the last of the nearest, less any rounding
        while unread.any():
            read = unread & (bounds >= least)
            inside = read[self.block[cells]]
            at = spans(self.start[cells[inside]], self.end[cells[inside]])
            weight = np.repeat(value[inside], self.end[cells[inside]] - self.start[cells[inside]])
            scores = scores + np.bincount(self.example[at], weight * self.value[at], minlength=len(scores))
            if skip >= 0:
                scores[skip] = 0
            least = np.partition(scores, -self.nearest)[-self.nearest] - 1e-9 if len(scores) > self.nearest else 0
            unread &= ~read & (bounds >= least)
        found = np.flatnonzero((scores > 0) & (scores >= min(least, scores.max(initial=0))))
        best = found[np.lexsort((found, -np.round(scores[found], 12)))[:self.nearest]]
        return best, scores[best]

    def vote(self, rows: np.ndarray, scores: np.ndarray) -> float:
        """Share of label 1 among the neighbours, nearer ones counting more, and one vote for the prior."""
        weight = scores ** 2
        return float((weight @ self.labels[rows] + self.prior) / (weight.sum() + 1))

    def calibrate(self, rate: float) -> None:
        """Fit a logistic curve from votes to labels on the examples themselves, each without its own vote.

        ``rate`` is the share of label 1 outside the sample, which may hold the labels in other shares.
        """
        self.prior = rate
        parts = (self.vectors[i:i + TOGETHER] for i in range(0, len(self.vectors), TOGETHER))
        shared = (row for part in parts for row in self.shared(part))
        votes = np.array([self.vote(*self.search(*v, s, skip=i)) for i, (v, s) in enumerate(zip(self.vectors, shared))])
        share = self.labels.mean()
        weight = np.where(self.labels == 1, rate / share, (1 - rate) / (1 - share))
        x = np.stack([votes, np.ones(len(votes))], axis=1)
        at = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ at))
            step = x.T @ (weight * (p - self.labels)) + 1e-2 * at
            at = at - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), step)
        self.slope, self.offset = max(float(at[0]), 1e-3), float(at[1])

    def score(self, texts: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, list]]:
        """Each text's chance of label 1, and the ids of its nearest examples."""
        texts = iter(texts)
        while vectors := [self.weigh(*t) for t in islice(texts, TOGETHER)]:
            for vector, shared in zip(vectors, self.shared(vectors)):
                rows, scores = self.search(*vector, shared)
                yield 1 / (1 + np.exp(-(self.slope * self.vote(rows, scores) + self.offset))), [self.ids[r] for r in rows]


def chi_squares(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, words: int) -> np.ndarray:
    """How far each word's share of examples with label 1 is from that of all examples."""
    having = [np.bincount(np.concatenate([np.zeros(0, np.int64)] + [v[0] for v, at in zip(vectors, labels) if at == one]),
                          minlength=words) for one in (1, 0)]
    ones, others = int(labels.sum()), int(len(labels) - labels.sum())
    a, b = having
    return (a * (others - b) - b * (ones - a)) ** 2.0 * len(labels) / np.maximum(
        1.0 * ones * others * (a + b) * (ones - a + others - b), 1)


def document_frequencies(df: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """In how many texts of ``df`` each word is, and the number of texts. One number per word reaches the driver."""
    size = len(vocabulary.number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in blocks(batches, "text"):
            for words, _ in vocabulary.count(texts_of(batch, "text")):
                total[words] += 1
            total[size] += batch.num_rows
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], names=["word", "n"])

    out = np.zeros(size + 1, np.int64)
    for row in df.select("text").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[row.word] = row.n
    return out[:-1], int(out[-1])


def score_toxicity(df: DataFrame, labels: DataFrame, sample: int = 2_000, nearest: int = 15, key: str = "doc_id",
                   text: str = "text", label: str = "toxic", toxic_from: float = 0.7) -> DataFrame:
    """Score every text by the labels of its nearest examples.

    ``labels`` has ``key`` and ``label`` (0 or 1) of some texts in ``df``. At most ``sample`` of each label, chosen
    by a hash of their key, become examples. Their keys are chosen first, so that only their texts move.

    Returns ``key``, ``score`` (0 to 1), ``predicted`` (1 from ``toxic_from`` on) and ``evidence``, the keys of
    the nearest examples. Repeated rows get equal results. A text that shares no word with an example, as a
    null or empty one, has no evidence. Where one label has no examples, every score is the share of label 1.
    """
    spark = df.sparkSession
    docs = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
    rates = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    rate = rates.get(1, 0) / max(1, sum(rates.values()))
    chosen = [tuple(r) for one in (0, 1) for r in
              known.where(F.col("label") == one).distinct().orderBy(F.xxhash64("id"), "id").limit(sample).collect()]
    keys = F.broadcast(spark.createDataFrame(chosen, known.schema))
    rows = sorted(docs.join(keys, "id").distinct().collect(), key=lambda r: (r["id"], r["text"] or ""))
    of = np.array([r["label"] for r in rows], dtype=np.int64)
    both = len(set(of.tolist())) == 2

    texts = [r["text"] or "" for r in rows]
    vocabulary = Vocabulary(sorted({w for t in texts for w in words_of(t)}) if both else [])
    parts = (texts[i:i + TOGETHER] for i in range(0, len(texts) if both else 0, TOGETHER))
    vectors = [v for part in parts for v in vocabulary.count(part)]
    having, total = document_frequencies(docs, vocabulary) if both else (np.zeros(0), 0)
    weight = np.log((total + 1) / (having + 1)) * chi_squares(vectors, of, len(having)) if both else having
    index = NearestExamples(vectors, of, [r["id"] for r in rows], weight, nearest) if both else None
    if both:
        index.calibrate(rate)
    shared = spark.sparkContext.broadcast((vocabulary, index))
    id_type = df.schema[key].dataType
    schema = T.StructType([T.StructField(key, id_type), T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType()), T.StructField("evidence", T.ArrayType(id_type))])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, index = shared.value
        for batch in blocks(batches, "text"):
            found = (list(index.score(vocabulary.count(texts_of(batch, "text")))) if index
                     else [(rate, [])] * batch.num_rows)
            scores = np.array([s for s, _ in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= toxic_from).astype(np.int32)),
                 pa.array([e for _, e in found], type=to_arrow_type(schema["evidence"].dataType))], names=schema.names)

    return docs.mapInArrow(vote, schema)
