"""Audit how the words of each source differ from those of other sources and of the language.

A language keeps the terms found in at least ``least_docs`` of its documents. Each of its sources
has a smoothed share of every kept term, in whole billionths; the divergence of two shares p and q
is (p - q)^2 / (p + q), cut to a whole number, so all sums are exact.

The terms that mark a source most are found without scoring them all. A term can't be among the
first k if k others are at least as frequent in the source, at most as frequent in the language, and
earlier in the alphabet. Each task keeps its terms that fewer than k others beat in this way (a
skyband), the skybands are merged, and only what is left is scored and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.rows import blocks, numbered, stored, texts_of

#: ASCII letters in lower case; all other ASCII signs as spaces.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: Terms compared with a skyband at once.
CHUNK = 1024
#: Shares are in parts of 10^9; their two factors keep each product within 64 bits up to 9 * 10^13 words.
BILLION = (100_000, 10_000)
COUNTS = "lang string, source string, term string, n long, docs long"
BAND = "lang string, source string, term string, n long, lang_n long"


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms))."""
    whole, rest = np.divmod((counts + 2) * BILLION[0], total + 2 * terms)
    return 1 + whole * BILLION[1] + rest * BILLION[1] // (total + 2 * terms)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of each term, and documents with it, for each language and source."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            distinct, number, sizes = numbered(t.encode().translate(LETTERS).split() for t in texts_of(batch, "text"))
            if not len(distinct):
                continue
            lang, source = (batch.column(batch.schema.get_field_index(c)).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            in_doc, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(distinct) + number, return_counts=True)
            doc, term = np.divmod(in_doc, len(distinct))
            pairs, place = np.unique(group[doc] * len(distinct) + term, return_inverse=True)
            group, term = np.divmod(pairs, len(distinct))
            n = np.zeros(len(pairs), np.int64)
            np.add.at(n, place, times)
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(group // len(source.dictionary))),
                 source.dictionary.take(pa.array(group % len(source.dictionary))),
                 distinct.take(pa.array(term)).cast(pa.string()), pa.array(n), pa.array(np.bincount(place))],
                names=["lang", "source", "term", "n", "docs"])

    found = docs.select("lang", "source", "text").mapInArrow(count, COUNTS)
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def beaten_by_fewer(n: np.ndarray, lang_n: np.ndarray, term: np.ndarray, k: int) -> np.ndarray:
    """Places of the rows that fewer than ``k`` others beat: no smaller ``n``, no greater ``lang_n``, no later ``term``.

    Rows that beat a row come before it in the order below, and if k rows beat it, then so do k of those
    that stay: a row is compared with the skyband so far only.
    """
    order = np.lexsort((term, lang_n, -n))
    lang_n, term = lang_n[order], term[order]
    kept = np.zeros(0, np.int64)
    for start in range(0, len(order), CHUNK):
        rows = np.arange(start, min(start + CHUNK, len(order)))
        beaten = ((lang_n[kept] <= lang_n[rows, None]) & (term[kept] <= term[rows, None])).sum(axis=1)
        rows, beaten = rows[beaten < k], beaten[beaten < k]
        alive = np.zeros(len(rows), bool)
        for i, row in enumerate(rows):
            before = rows[:i][alive[:i]]
            alive[i] = beaten[i] + ((lang_n[before] <= lang_n[row]) & (term[before] <= term[row])).sum() < k
        kept = np.concatenate([kept, rows[alive]])
    return order[kept]


def skybands(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The skyband of each language and source over all rows of a task, held as one small table for each."""
    bands: dict[tuple[str, str], pa.Table] = {}
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for key in table.select(["lang", "source"]).group_by(["lang", "source"]).aggregate([]).to_pylist():
            mine = table.filter(pc.and_(pc.equal(table["lang"], key["lang"]), pc.equal(table["source"], key["source"])))
            name = (key["lang"], key["source"])
            rows = pa.concat_tables([bands[name], mine]) if name in bands else mine
            rank = np.empty(len(rows), np.int64)
            rank[pc.sort_indices(rows["term"]).to_numpy()] = np.arange(len(rows))
            bands[name] = rows.take(pa.array(beaten_by_fewer(rows["n"].to_numpy(), rows["lang_n"].to_numpy(), rank, k)))
    for rows in bands.values():
        yield from rows.combine_chunks().to_batches()


class Totals:
    """The sources of a language with their words, and the language's words and terms, all of kept terms only."""

    def __init__(self, sources: dict[str, int], words: int, terms: int):
        self.sources, self.words, self.terms = pa.array(sources, pa.string()), words, terms
        self.source_words = np.array(list(sources.values()), np.int64)
        self.of = sources


def totals_of(groups: DataFrame, kept: DataFrame) -> dict[str, Totals]:
    """One small entry for each language and source; the audit returns the square of their number."""
    words = kept.select("lang", F.explode("entries").alias("e")).groupBy("lang", F.col("e.source").alias("source")).agg(
        F.sum("e.n").alias("n"))
    sources: dict[str, dict[str, int]] = {}
    for row in groups.join(words, ["lang", "source"], "left").orderBy("lang", "source").collect():
        sources.setdefault(row.lang, {})[row.source] = row.n or 0
    sums = {r.lang: r for r in kept.groupBy("lang").agg(F.sum("lang_n").alias("n"), F.count("*").alias("terms")).collect()}
    return {lang: Totals(of, sums[lang].n if lang in sums else 0, sums[lang].terms if lang in sums else 0)
            for lang, of in sources.items()}


def pair_sums(batches: Iterator[pa.RecordBatch], totals: dict[str, Totals], cells: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Sums of the divergence between all sources of a language over the terms of one task. At most
    ``cells`` shares are held at once, beside one sum for each pair."""
    sums = {}
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            own = totals[lang]
            entries = batch.filter(pc.equal(langs, lang)).column("entries")
            pairs = sums.setdefault(lang, np.zeros((len(own.sources), len(own.sources)), np.int64))
            step = max(1, cells // len(own.sources))
            for start in range(0, len(entries), step):
                part = entries.slice(start, step)
                source = pc.index_in(part.flatten().field("source"), value_set=own.sources).to_numpy()
                counts = np.zeros((len(part), len(own.sources)), np.int64)
                counts[pc.list_parent_indices(part).to_numpy(), source] = part.flatten().field("n").to_numpy()
                p = shares(counts, own.source_words, own.terms)
                for i in range(len(own.sources) - 1):
                    pairs[i, i + 1:] += divergence(p[:, i:i + 1], p[:, i + 1:]).sum(axis=0)
    for lang, pairs in sums.items():
        sources, pairs = totals[lang].sources, pairs + pairs.T
        for i, source in enumerate(sources.to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(sources)), pa.array([source] * len(sources)), sources,
                                              pa.array(pairs[i])], names=["lang", "source", "item", "value"])


def rank_terms(batches: Iterator[pa.RecordBatch], totals: dict[str, Totals], k: int) -> Iterator[pa.RecordBatch]:
    """The first ``k`` terms that a source has more often than its language, by divergence."""
    for band in skybands(batches, k):
        lang, source = band.column("lang")[0].as_py(), band.column("source")[0].as_py()
        own = totals[lang]
        p = shares(band.column("n").to_numpy(), own.of[source], own.terms)
        q = shares(band.column("lang_n").to_numpy(), own.words, own.terms)
        rows = pa.Table.from_batches([band.select(["lang", "source", "term"])]).append_column(
            "value", pa.array(divergence(p, q))).filter(pa.array(p > q))
        rows = rows.sort_by([("value", "descending"), ("term", "ascending")]).slice(0, k)
        yield from rows.append_column("rank", pa.array(np.arange(1, len(rows) + 1))).combine_chunks().to_batches()


def divergence_audit(docs: DataFrame, k: int = 10, least_docs: int = 10) -> DataFrame:
    """Compare the words of each (``lang``, ``source``) with the other sources of its language and with the language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, equal values by item).
    Rows of part ``pair`` name every other source and the divergence summed over all kept terms; rows
    of part ``term`` name up to ``k`` terms that the source has more often than its language, with theirs.

    Terms are runs of ASCII letters, without their case, and signs beyond ASCII. A null language, source or
    text counts as an empty one, and a source whose texts have no kept term is compared like any other.
    Repeated rows count each time. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = count_terms(docs).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("entries"))
    kept = stored(terms.where(F.col("docs") >= least_docs).drop("docs"), "terms")
    groups = docs.select("lang", "source").distinct()
    totals = totals_of(groups, kept)

    # every pair is there, also in a language that keeps no term
    sources = groups.groupBy("lang").agg(F.collect_list("source").alias("others"))
    none = (sources.select("lang", "others", F.explode("others").alias("source"))
            .select("lang", "source", F.explode("others").alias("item"), F.lit(0).cast("long").alias("value")))
    pairs = (kept.select("lang", "entries").mapInArrow(lambda b: pair_sums(b, totals), none.schema).unionByName(none)
             .where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))))

    rows = kept.select("lang", F.explode("entries").alias("e"), "term", "lang_n").select(
        "lang", "e.source", "term", "e.n", "lang_n")
    bands = rows.mapInArrow(lambda b: skybands(b, k), BAND).repartition("lang", "source")
    marks = bands.mapInArrow(lambda b: rank_terms(b, totals, k), "lang string, source string, item string, value long, rank long")
    columns = ["lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank")]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(
        marks.withColumn("part", F.lit("term")).select(*columns))
