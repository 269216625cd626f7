"""Identify a text's language by compression.

Each language is known by a dictionary of sample text. A text is compressed with every dictionary, and
the language whose dictionary leaves the fewest bytes wins: its letters, endings and words were in the
sample already. A win by a narrow margin is no identification.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.rows import with_columns_from_text

#: Samples of a language's dictionary, and signs of each: the bound of what is learnt from.
SAMPLES, SAMPLE_SIGNS = 200, 500
#: Longer texts are compressed in pieces of so many bytes, or the dictionary would count for their start only.
PIECE = 2048
LEVEL = 6
#: Bytes saved over the next language that make a win e times as likely.
NAT_BYTES = 2.0
UNDETERMINED = "und"
#: Digits, punctuation and markup say nothing of a language.
NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_of(text: str) -> bytes:
    return NO_LETTERS.sub(" ", text.lower()).encode()


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary for each language in ``labelled``, the most frequent language first.

    Samples are cut from anywhere in the texts. They are chosen by a hash of the text, so copies of one text
    give one sample, and a second run chooses the same. Only ``SAMPLES`` of each language reach the driver.
    Rows without a language or a letter are not learnt from.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    # a first choice leaves some times the samples needed; all rows of a language that has few
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 20 * SAMPLES / n))])
    few = rows.withColumn("h", F.xxhash64("text")).where(F.pmod("h", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    start = F.pmod(F.xxhash64("h"), F.greatest(F.length("text") - SAMPLE_SIGNS, F.lit(0)) + 1) + 1
    samples = few.select("lang", "h", F.substr("text", start.cast("int"), F.lit(SAMPLE_SIGNS)).alias("sample")).distinct()
    chosen = samples.withColumn("i", F.row_number().over(Window.partitionBy("lang").orderBy("h", "sample"))).where(
        F.col("i") <= SAMPLES).orderBy("lang", "i").collect()
    return {lang: letters_of(" ".join(r.sample for r in chosen if r.lang == lang))
            for lang in sorted(sizes, key=lambda x: (-sizes[x], x))}


def compressed_sizes(texts: list[str], dictionaries: Mapping[str, bytes]) -> np.ndarray:
    """Bytes that each text takes (rows) with each dictionary (columns)."""
    pieces, owner = [], []
    for i, text in enumerate(texts):
        data = letters_of(text)
        pieces += [data[at:at + PIECE] for at in range(0, len(data), PIECE)]
        owner += [i] * -(-len(data) // PIECE)
    out = np.zeros((len(texts), len(dictionaries)), np.int64)
    for column, sample in enumerate(dictionaries.values()):
        known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False).compress
        np.add.at(out[:, column], owner, [len(compress(p)) for p in pieces])
    return out


def identify_languages(docs: DataFrame, dictionaries: Mapping[str, bytes], least: float = 0.9,
                       text: str = "text") -> DataFrame:
    """``docs`` with ``likeliest_lang``, its ``lang_score`` and ``lang_found``.

    The score (0 to 1) is the likeliest language's share when every ``NAT_BYTES`` bytes saved make a language
    e times as likely. ``lang_found`` is that language if the score is at least ``least``, else null: the
    margin is too narrow. Of equally good languages the one that comes first in ``dictionaries`` is likeliest.
    A null or empty text, one without a letter, and every text when no language was learnt is ``und`` with
    score 0. Repeated rows get equal results.
    """
    names = list(dictionaries)

    def compute(texts: list[str]) -> dict[str, list]:
        spoken = [i for i, t in enumerate(texts) if names and any(map(str.isalpha, t))]
        likeliest, score = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if spoken:
            sizes = compressed_sizes([texts[i] for i in spoken], dictionaries)
            best = sizes.argmin(axis=1)
            shares = 1 / np.exp((sizes.min(axis=1, keepdims=True) - sizes) / NAT_BYTES).sum(axis=1)
            for i, b, s in zip(spoken, best.tolist(), shares.tolist()):
                likeliest[i], score[i] = names[b], s
        found = [name if s >= least else None for name, s in zip(likeliest, score)]
        return {"likeliest_lang": likeliest, "lang_score": score, "lang_found": found}

    return with_columns_from_text(docs, text, {"likeliest_lang": T.StringType(), "lang_score": T.DoubleType(),
                                               "lang_found": T.StringType()}, compute)
