"""Draw documents that resemble a target, by importance resampling over hashed word runs.

Every run of one to ``longest`` words is a feature and falls into one of ``buckets`` by its
CRC-32. A bucket's gain is the logarithm of how much more often the target has it than the
documents do; a document's weight is the sum of its features' gains. Adding Gumbel noise to
the weights and keeping the greatest sums draws documents without replacement, each with a
chance in proportion to exp(weight).

The CRCs of a block's distinct features are computed together: features of one length form a
matrix of bytes, and all its rows advance by one column at a time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.rows import PLAIN, blocks, numbered, stored, texts_of, with_columns_from_text
from quayside.operators.ordering import with_serial

#: Features of more bytes are rare and seldom share a length, so each is hashed by itself.
LONGEST_ROW = 256
#: Weights and noise are whole thousandths, so that their sums don't depend on the order of adding.
SCALE = 1000


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def crc32s(values: pa.BinaryArray) -> np.ndarray:
    """The CRC-32 of every value."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    lengths = np.diff(offsets)
    out = np.zeros(len(values), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if not len(members) or lengths[members[0]] > LONGEST_ROW:
            out[members] = [zlib.crc32(values[i].as_buffer()) for i in members.tolist()]
            continue
        matrix = data[offsets[members, None] + np.arange(lengths[members[0]])]
        crc = np.full(len(members), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ crc >> 8
        out[members] = ~crc
    return out


def words_in(text: str) -> list[bytes]:
    """Words consist of ASCII letters and digits and of all signs beyond ASCII; only ASCII letters lose their case."""
    return text.encode().translate(PLAIN).split()


def runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of one to ``longest`` words, repeats included."""
    return words + [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]


def bucket_counts(df: DataFrame, buckets: int, longest: int, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends one row for each
    bucket at most, and one number for each bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in blocks(batches, text):
            distinct, number, _ = numbered(runs(words_in(t), longest) for t in texts_of(batch, text))
            times = np.bincount(number, minlength=len(distinct))
            np.add.at(total, crc32s(distinct) % buckets, times)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    sums = df.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():
        out[row.bucket] = row.n
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, from its counts with one added to each."""
    all_documents, all_target = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array([math.floor(SCALE * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``n_words``, ``n_features`` and ``weight``."""
    def compute(texts: list[str]) -> dict[str, np.ndarray]:
        words = [words_in(t) for t in texts]
        distinct, number, sizes = numbered(runs(w, longest) for w in words)
        weight = np.zeros(len(texts), np.int64)
        np.add.at(weight, np.repeat(np.arange(len(texts)), sizes), gain[crc32s(distinct) % len(gain)][number])
        return {"n_words": [len(w) for w in words], "n_features": sizes, "weight": weight}

    kinds = dict.fromkeys(["n_words", "n_features", "weight"], T.LongType())
    return with_columns_from_text(docs, text, kinds, compute)


def ranked(docs: DataFrame, target: DataFrame, share: int = 10, seed: int = 2024, longest: int = 1,
           buckets: int = 10_000, least_words: int = 20, key: str = "doc_id") -> DataFrame:
    """Weigh all documents against the texts of ``target`` and draw ``share`` percent of them.

    Returns ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` (the weight with its noise) and
    ``rank``: 1, 2, 3 ... from the greatest score down, equal scores by key, and null for a document that
    isn't drawn. Only documents of at least ``least_words`` words are drawn, and counted for the share.
    The noise depends on ``seed`` and the key alone, so a second run draws the same documents.

    A null text has no words and the weight 0. Repeated rows are ranked one by one. An empty ``docs``
    gives no rows; with an empty ``target`` the weights favour rare features.
    """
    texts = docs.select(key, "text")
    gain = gains(bucket_counts(texts, buckets, longest), bucket_counts(target, buckets, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(-SCALE * F.log(-F.log(chance)))
    scored = stored(weigh(texts, gain, longest).select(key, "n_words", "n_features", "weight",
                                                       (F.col("weight") + noise).alias("score")), "weights")
    fits = F.col("n_words") >= least_words
    drawn = scored.where(fits).count() * share // 100
    in_order = with_serial(scored, [(~fits).cast("int"), F.desc("score"), key], name="rank")
    return in_order.withColumn("rank", F.when(fits & (F.col("rank") <= drawn), F.col("rank")))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents that ``ranked`` draws, with all their columns. Rows with a null key are left out."""
    drawn = ranked(docs, target, key=key, **options).where("rank IS NOT NULL")
    return docs.join(drawn.select(key).distinct(), key, "left_semi").select(docs.columns)
