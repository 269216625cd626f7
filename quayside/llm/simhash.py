"""Near-duplicate documents by SimHash fingerprints and a byte-position index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.components import connected_components
from quayside.llm.rows import with_columns_from_text
from quayside.workspace import materialize

BYTES = 8
#: Members of one index entry up to which each is compared with the rest; beyond it, the
#: fingerprints within the allowed distance are looked up in a table instead.
DENSE = 4096


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, 0 for a text without words.

    Letters A-Z count as lower case, words end at ASCII white space, a repeated shingle
    counts each time, and a text of fewer words is one shingle. A bit is set when it is
    set in over half of the shingles' XXH64 hashes (seed 42).
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    grams = words if shingle == 1 else map(b" ".join, zip(*(words[i:i + n] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), dtype=np.uint64, count=n)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def with_fingerprint(df: DataFrame, shingle: int, text: str = "text", name: str = "simhash") -> DataFrame:
    """``df`` with each text's fingerprint as a (signed) long."""
    def compute(texts: list[str]) -> dict[str, object]:
        found = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
        return {name: pa.array(found.view(np.int64))}

    return with_columns_from_text(df, text, {name: T.LongType()}, compute)


def _neighbours(bits: int, distance: int) -> np.ndarray:
    """All non-zero masks of up to ``distance`` of the lowest ``bits`` bits."""
    return np.array([sum(1 << b for b in c) for d in range(1, distance + 1) for c in combinations(range(bits), d)],
                    dtype=np.int64)


def _spanning(values: np.ndarray, distance: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect distinct ``values`` exactly as all pairs within ``distance`` bits would.

    A search from value to value takes each only once, so there are fewer links than values.
    """
    left, right = [], []
    n = len(values)
    dense = n <= DENSE
    if dense:
        rest = np.arange(n)
    else:
        order = np.argsort(values)
        ordered, taken, masks = values[order], np.zeros(n, dtype=bool), _neighbours(bits, distance)
    seeds = iter(range(n))
    todo: list[int] = []
    while True:
        if not todo:
            if dense:
                if len(rest) < 2:
                    break
                todo, rest = [int(rest[0])], rest[1:]
            else:
                seed = next((i for i in seeds if not taken[i]), None)
                if seed is None:
                    break
                taken[seed] = True
                todo = [seed]
        at = todo.pop()
        if dense:
            near = np.bitwise_count(values[rest] ^ values[at]) <= distance
            found, rest = rest[near], rest[~near]
        else:
            wanted = values[at] ^ masks
            place = np.minimum(np.searchsorted(ordered, wanted), n - 1)
            found = order[place[ordered[place] == wanted]]
            found = found[~taken[found]]
            taken[found] = True
        left.append(np.full(len(found), at))
        right.append(found)
        todo.extend(found.tolist())
    if not left:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(left), np.concatenate(right)


def links(fingerprints: DataFrame, distance: int, name: str = "simhash") -> DataFrame:
    """Links (a, b) that connect distinct fingerprints as all pairs within ``distance`` bits would.

    Two fingerprints within ``distance`` bits share at least ``8 - distance`` of their
    bytes, each at its position. So the index has an entry for every choice of that many
    positions with their bytes: a pair meets in an entry exactly if its tally of shared
    positional bytes reaches that minimum, and is then verified on the bits left. An entry
    can hold no more than 2 ** (8 * distance) distinct fingerprints, and is read as a
    sorted run of a partition; per member it yields at most one link.
    """
    if not 1 <= distance <= 3:
        raise ValueError("distance must be 1, 2 or 3 bits")
    schema = T.StructType([T.StructField("entry", T.LongType()), T.StructField("rest", T.LongType())])
    choices = list(combinations(range(BYTES), BYTES - distance))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 20_000):
                found = batch.column(0).slice(start, 20_000).to_numpy(zero_copy_only=False).astype(np.int64)
                data = found.view(np.uint8).reshape(-1, BYTES)
                for number, chosen in enumerate(choices):
                    left_out = [b for b in range(BYTES) if b not in chosen]
                    entry = np.zeros((len(found), BYTES), dtype=np.uint8)
                    entry[:, :len(chosen)] = data[:, chosen]
                    entry[:, BYTES - 1] = number
                    rest = np.zeros((len(found), BYTES), dtype=np.uint8)
                    rest[:, :distance] = data[:, left_out]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(entry.view(np.int64).ravel()), pa.array(rest.view(np.int64).ravel())],
                        names=schema.names)

    def whole(entry: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """The fingerprints again from entry and rest."""
        out = np.zeros((len(entry), BYTES), dtype=np.uint8)
        entry, rest = (np.ascontiguousarray(x).view(np.uint8).reshape(-1, BYTES) for x in (entry, rest))
        for number in np.unique(entry[:, BYTES - 1]):
            rows, chosen = entry[:, BYTES - 1] == number, choices[number]
            out[np.ix_(rows, chosen)] = entry[rows, :len(chosen)]
            out[np.ix_(rows, [b for b in range(BYTES) if b not in chosen])] = rest[rows, :distance]
        return out.view(np.int64).ravel()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_entry = held_rest = np.zeros(0, dtype=np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                entry, rest = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                held_entry, held_rest = np.concatenate([held_entry, entry]), np.concatenate([held_rest, rest])
                if not len(held_entry):
                    continue
                ready = int(np.searchsorted(held_entry, held_entry[-1]))  # the last entry may go on
            else:
                ready = len(held_entry)
            entry, rest = held_entry[:ready], held_rest[:ready]
            held_entry, held_rest = held_entry[ready:], held_rest[ready:]
            if not ready:
                continue
            starts = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
            sizes = np.diff(np.append(starts, ready))
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(rest[pairs] ^ rest[pairs + 1]) <= distance]
            left, right = [pairs], [pairs + 1]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                a, b = _spanning(rest[start:start + size], distance, 8 * distance)
                left.append(start + a)
                right.append(start + b)
            a, b = np.concatenate(left), np.concatenate(right)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(whole(entry[x], rest[x])) for x in (a, b)], names=["a", "b"])

    index = fingerprints.select(name).distinct().mapInArrow(post, schema)
    return index.repartition("entry").sortWithinPartitions("entry").mapInArrow(verify, "a long, b long").distinct()


def near_duplicates(df: DataFrame, shingle: int, distance: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns a row per document: ``key``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key of its group. Null and empty texts have fingerprint
    zero, which links like any other. Rows with a null key are kept, and join a group, but
    never name one; where a group has no other rows, its ``component_id`` is null.
    """
    prints = materialize(with_fingerprint(df.select(F.col(key).alias("id"), F.col(text).alias("text")), shingle)
                         .select("id", "simhash"))
    groups = connected_components(links(prints, distance))
    first = prints.groupBy("simhash").agg(F.min("id").alias("first"))
    named = first.join(groups, first.simhash == groups.node, "left").select(
        "simhash", "first", F.coalesce("component", "simhash").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("simhash", "component_id")
    return prints.join(named, "simhash").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
