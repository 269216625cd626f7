"""Row-wise text work in Arrow batches cut to a bounded number of text bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quayside.workspace import scratch_path

#: Text bytes worked on at once in one Python worker; one longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: ASCII letters in lower case, other ASCII signs than letters and digits as spaces.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold at most ``limit`` bytes, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        sizes = np.array(column.cast(pa.binary()).to_numpy(zero_copy_only=False), dtype=object)
        ends = np.cumsum([len(x) if x is not None else 0 for x in sizes])
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, text: str) -> list[str]:
    """The texts of a batch; a null is an empty text."""
    return [x or "" for x in batch.column(batch.schema.get_field_index(text)).to_pylist()]


def words_of(text: str) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return text.lower().encode().translate(PLAIN).split()


def numbered(words: Iterable[list[bytes]]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of several lists, the number of each word in them, and the length of each list."""
    words = list(words)
    coded = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.fromiter(map(len, words), np.int64, len(words))


def with_columns_from_text(df: DataFrame, text: str, fields: Mapping[str, T.DataType],
                           compute: Callable[[list[str]], Mapping[str, object]]) -> DataFrame:
    """``df`` with the columns ``fields`` that ``compute`` derives from a list of texts.

    A computed column takes the place of an input column of the same name. Rows keep
    their other columns, nulls included; no row moves between tasks.
    """
    kept = [f for f in df.schema.fields if f.name not in fields]
    read = [f.name for f in kept] + ([text] if text in fields else [])
    schema = T.StructType(kept + [T.StructField(n, t) for n, t in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            found = compute(texts_of(batch, text))
            arrays = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            for name, kind in fields.items():
                x = found[name]
                arrays.append(x if isinstance(x, pa.Array) else pa.array(x, type=to_arrow_type(kind)))
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.select(*[f"`{n}`" for n in read]).mapInArrow(run, schema)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One list per entry of ``counts``, cut from ``values`` in order."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again: smaller than a checkpoint, and of known size."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
