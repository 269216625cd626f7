"""The operators with production parameters over the tables in a folder.

Each job takes ``(spark, root)`` and covers every row of ``<root>/documents.parquet``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bpe import encode_texts
from quayside.llm.decontaminate import find_leaks
from quayside.llm.divergence import divergence_audit
from quayside.llm.languages import fit_languages, identify_languages
from quayside.llm.licences import find_licences
from quayside.llm.lm import score_texts
from quayside.llm.passages import repeated_passages
from quayside.llm.pii import replace_personal_data
from quayside.llm.quality import fit_quality, judge_quality
from quayside.llm.repeats import remove_repeats
from quayside.llm.resample import ranked
from quayside.llm.simhash import near_duplicates
from quayside.llm.toxicity import score_toxicity
from quayside.sources.tables import read_table

#: Words in a shingle and differing bits up to which two fingerprints are linked.
SIMHASH = {"shingle": 3, "distance": 3}
#: One word in a feature, 10,000 buckets, and a tenth of the documents of at least 20 words is drawn.
RESAMPLING = {"longest": 1, "buckets": 10_000, "share": 10, "least_words": 20, "seed": 2024}
TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on, from the session's ``spark.quayside.surrogateKey``.

    Without that setting, each call draws a new one: nobody can trace the surrogates, but they differ from
    those of other runs.
    """
    return spark.conf.get("spark.quayside.surrogateKey", None) or secrets.token_hex(32)


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    return near_duplicates(read_table(spark, root, "documents"), **SIMHASH)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of each document's token ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = encode_texts(docs, tokenizer_file(), decoded="decoded")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document's passages that copy or paraphrase a test item."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality counts, and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    trees = fit_quality(docs, read_table(spark, root, "labels"))
    return judge_quality(docs, trees).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words", "base_failed", "kept", "poor")


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets, and the entities found."""
    return replace_personal_data(read_table(spark, root, "documents"), surrogate_key(spark))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, learnt from two thirds of the labelled ones; the rest is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(~held_out)
    return score_toxicity(docs, labels).select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    cut = remove_repeats(read_table(spark, root, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log10 probability, learnt from nine tenths of them; the rest is held out."""
    docs = read_table(spark, root, "documents")
    held_out = "crc32(CAST(doc_id AS STRING)) % 10 = 0"
    return score_texts(docs, training=f"NOT {held_out}").withColumn("held_out", F.expr(held_out)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def near_duplicate_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that repeat, exactly or nearly, what a document with a smaller id has."""
    return repeated_passages(read_table(spark, root, "documents"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents, with their family."""
    return find_licences(read_table(spark, root, "documents"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the words of each source differ from its language's other sources, and the ten words that mark it most."""
    return divergence_audit(read_table(spark, root, "documents"), k=10, least_docs=10)


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learnt from two thirds of the labelled ones; the rest is held out.

    ``lang_pred`` is the likeliest language also where ``certain`` is false, that is, where it won narrowly.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    dictionaries = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out.alias("held_out"), F.col("likeliest_lang").alias("lang_pred"),
        F.col("lang_score").alias("score"), F.col("lang_found").isNotNull().alias("certain"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's weight for resembling the benchmark's words, and the order in which a tenth of them is drawn."""
    return ranked(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), **RESAMPLING).select(
        "doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
