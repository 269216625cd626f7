"""Passages that repeat across documents: near-duplicate paragraphs, and exact copies inside other paragraphs.

Paragraphs are banded by MinHash, those that collide are compared, and links make clusters. A passage put
into another paragraph is found by its sentences, which are the same in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.components import connected_components
from quayside.llm.rows import blocks, lists, stored, texts_of, words_of
from quayside.workspace import materialize

SENTENCE = regex.compile(r"(?<=[.!?])\s+")
#: Sentences of fewer words are joined to the next one: they say little, and would be half of all pieces.
SHORT = 8
#: MinHashes in a band, and in the bands that tell apart the paragraphs of a band with several clusters.
ROWS, FINE_ROWS = 4, 8
#: Each seed draws other fine bands, for the paragraphs that are still in several clusters.
FINE_SEEDS = (11, 12, 13)


def bands_for(similarity: float, rows: int, recall: float = 0.99) -> int:
    """The fewest bands of ``rows`` MinHashes in one of which a pair that similar collides with chance ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows))) if similarity < 1 else 1


def band_keys(shingles: np.ndarray, counts: np.ndarray, bands: int, rows: int, seed: int = 7) -> np.ndarray:
    """The keys of every set's bands, each over ``rows`` MinHashes; ``counts`` says how many hashes each set has."""
    keys = np.zeros((len(counts), bands), dtype=np.uint64)
    if not len(counts):
        return keys
    keys += np.arange(bands, dtype=np.uint64)
    seeds = np.random.default_rng(seed).integers(1, 1 << 63, size=(rows, bands, 2), dtype=np.uint64) | np.uint64(1)
    starts = np.cumsum(counts) - counts
    for row in seeds:
        mixed = (shingles * a + b for a, b in row)
        keys = (keys ^ np.stack([np.minimum.reduceat(x ^ x >> np.uint64(32), starts) for x in mixed], axis=1)) \
            * np.uint64(0x9E3779B97F4A7C15)
        keys = keys ^ keys >> np.uint64(29)
    return keys


def pieces(paragraph: str) -> list[list[bytes]]:
    """A paragraph's sentences as word lists, short ones joined to the next.

    So a passage copied into another paragraph is cut alike in both, from its first longer sentence on.
    """
    out: list[list[bytes]] = []
    for words in map(words_of, SENTENCE.split(paragraph)):
        if out and len(out[-1]) < SHORT:
            out[-1].extend(words)
        elif words:
            out.append(words)
    return out


def shingles(words: list[bytes], shingle: int) -> set[bytes]:
    """The distinct runs of ``shingle`` words; fewer words are one run."""
    if len(words) <= shingle:
        return {b" ".join(words)}
    return set(map(b" ".join, zip(*(words[k:] for k in range(shingle)))))


def may_have_near_copies(words: list[bytes], shingle: int, similarity: float) -> bool:
    """Whether a piece of other words can be that similar.

    Different sets of shingles that similar share at least similarity / (1 - similarity)
    of them, and equal sets from different texts need a word that comes twice, or
    shingles of one word.
    """
    shared = similarity / (1 - similarity) - 1e-9 if similarity < 1 else np.inf
    return shingle == 1 or len(words) - shingle + 1 >= shared or len(set(words)) < len(words)


def _verified(pairs: DataFrame, wordings: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The pairs (a, b) of pieces whose shingle sets are that similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for one, two in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                one, two = (shingles(x.split(), shingle) for x in (one, two))
                common = len(one & two)
                near.append(common >= similarity * (len(one) + len(two) - common))
            yield batch.select(["a", "b"]).filter(pa.array(near, type=pa.bool_()))

    one, two = (wordings.select(F.col("piece").alias(c), F.col("wording").alias(f"_{c}")) for c in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "_a", "_b").mapInArrow(compare, "a long, b long")


def repeated_passages(df: DataFrame, shingle: int = 5, similarity: float = 0.8, fewest: int = 25, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Passages of documents that repeat, exactly or nearly, what another document has.

    Paragraphs (lines) of at least ``fewest`` words with a Jaccard similarity of ``similarity`` over their
    ``shingle``-word shingles are linked, links make clusters, and of each cluster the paragraph in the document
    with the smallest key stays. So does the first of equal sentences. Neighbouring repeats make one passage,
    which counts from ``fewest`` words on.

    Returns a row per passage to remove: ``key``, ``first_word``, ``end_word`` (words in
    lower case without punctuation, from 0), ``kept_id`` (the smallest document that keeps
    a copy of its first piece) and ``copies`` (pieces in that cluster). Null and empty
    texts and null keys have none; repeats inside a document are left, as are rows of equal key.
    """
    bands = bands_for(similarity, ROWS)
    id_type = df.schema[key].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("first", T.IntegerType()),
                           T.StructField("words", T.IntegerType()), T.StructField("piece", T.LongType()),
                           T.StructField("bands", T.ArrayType(T.LongType()))])

    def near(paragraph: list[bytes]) -> bool:
        return len(paragraph) >= fewest and may_have_near_copies(paragraph, shingle, similarity)

    def signed(hashes: list[int]) -> pa.Array:
        return pa.array(np.array(hashes, dtype=np.uint64).view(np.int64))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            which, first, size, piece, grams, counts, filled, seen = [], [], [], [], [], [], [], set()

            def add(i: int, at: int, words: list[bytes], banded: bool) -> None:
                name = xxhash.xxh64_intdigest(b" ".join(words))
                which.append(i)
                first.append(at)
                size.append(len(words))
                piece.append(name)
                filled.append(banded and name not in seen)  # once a block is enough
                if filled[-1]:
                    seen.add(name)
                    found = shingles(words, shingle)
                    grams.extend(map(xxhash.xxh64_intdigest, found))
                    counts.append(len(found))

            for i, t in enumerate(texts_of(batch, "text")):
                at = 0
                for sentences in map(pieces, t.split("\n")):
                    paragraph = [w for s in sentences for w in s]
                    banded = near(paragraph)
                    if banded:
                        add(i, at, paragraph, True)
                    for words in sentences if len(sentences) > 1 or not banded else []:
                        add(i, at, words, False)
                        at += len(words)
                    at += len(paragraph) if banded and len(sentences) == 1 else 0
            if not which:
                continue
            keys = band_keys(np.array(grams, dtype=np.uint64), np.array(counts, dtype=np.int64), bands, ROWS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(which)), pa.array(first, type=pa.int32()), pa.array(size, type=pa.int32()),
                 signed(piece), lists(keys.view(np.int64).ravel(), np.array(filled) * bands)], names=schema.names)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            found = {b" ".join(words) for t in texts_of(batch, "text") for line in t.split("\n")
                     if near(words := [w for s in pieces(line) for w in s])}
            yield pa.RecordBatch.from_arrays([signed([xxhash.xxh64_intdigest(x) for x in found]),
                                              pa.array(list(found), type=pa.binary())], names=["piece", "wording"])

    def refine(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
        fine = bands_for(similarity, FINE_ROWS)
        for batch in batches:
            sets = [shingles(x.split(), shingle) for x in batch.column(2).to_pylist()]
            hashes = np.array([xxhash.xxh64_intdigest(x) for found in sets for x in found], dtype=np.uint64)
            keys = band_keys(hashes, np.array([len(found) for found in sets], dtype=np.int64), fine, FINE_ROWS, seed)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists(
                keys.view(np.int64).ravel(), np.full(len(sets), fine))], names=["node", "component", "bands"])

    docs = df.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    places = stored(docs.mapInArrow(cut, schema), "passage-places")

    # equal pieces are one node of the graph; bands with one node link nothing
    entries = places.select("piece", F.explode("bands").alias("band"))
    met = entries.groupBy("band").agg(F.min("piece").alias("a"), F.max("piece").alias("b")).where("a <> b").select("band", "a")
    met = stored(entries.join(met, "band").select("band", "a", F.col("piece").alias("b")).distinct(), "passage-bands")
    asked = met.select(F.col("b").alias("piece")).distinct()
    wordings = stored(docs.select("text").mapInArrow(spell, "piece long, wording binary").join(asked, "piece", "left_semi")
                      .dropDuplicates(["piece"]), "passage-wordings")
    # first each paragraph with its band's first one
    links = materialize(_verified(met.where("a <> b").select("a", "b").distinct(), wordings, shingle, similarity))
    groups = connected_components(links)
    met = met.select("band", F.col("b").alias("node"))
    for seed in FINE_SEEDS:
        # where a band has several clusters, their paragraphs meet again in finer bands: those that share one are
        # mostly similar, so comparing each with the band's first one links them without comparing all pairs
        placed = met.join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
        mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        unsettled = placed.join(mixed.select("band"), "band").select(F.col("node").alias("piece"), "component").distinct()
        fine = stored(wordings.join(unsettled, "piece").select("piece", "component", "wording").mapInArrow(
            lambda b, seed=seed: refine(b, seed), "node long, component long, bands array<long>").select(
            "node", "component", F.explode("bands").alias("band")), "passage-fine-bands")
        first = fine.groupBy("band").agg(F.min(F.struct("node", "component")).alias("first"))
        pairs = fine.join(first, "band").where("component <> first.component").select(
            F.col("first.node").alias("a"), F.col("node").alias("b")).distinct()
        more = materialize(_verified(pairs, wordings, shingle, similarity))
        if more.isEmpty():
            break
        links = links.unionByName(more)
        groups = connected_components(links)

    counted = places.groupBy("piece").agg(F.min("id").alias("id"), F.max("id").alias("last"), F.count("*").alias("n"))
    members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    clusters = counted.join(members.withColumnRenamed("node", "piece"), "piece", "left").where(
        "component IS NOT NULL OR id <> last").withColumn("component", F.coalesce("component", "piece"))
    kept = clusters.groupBy("component").agg(F.min("id").alias("kept_id"), F.max("last").alias("last"),
                                             F.sum("n").alias("copies")).where("kept_id <> last").drop("last")
    repeated = places.drop("bands").join(clusters.select("piece", "component").join(kept, "component"), "piece").where("id <> kept_id")
    # pieces that touch or overlap make one run
    order = Window.partitionBy("id").orderBy("first", "words")
    repeated = repeated.withColumn("end", F.col("first") + F.col("words"))
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    repeated = repeated.withColumn("apart", F.coalesce(F.col("first") > reached, F.lit(True)))
    runs = repeated.withColumn("run", F.count_if("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("id", "run").agg(F.min("first").alias("first_word"), F.max("end").alias("end_word"),
                                          F.min_by(F.struct("kept_id", "copies"), F.struct("first", "words")).alias("at"))
            .where(F.col("end_word") - F.col("first_word") >= fewest)
            .select(F.col("id").alias(key), "first_word", "end_word", "at.kept_id", "at.copies"))
