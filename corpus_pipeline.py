"""Turn raw documents into clean, tokenized training text.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, root)``, works on all
documents that the step before kept, and returns the documents for the next; ``root``
holds the other tables (labels and benchmark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import jobs
from quayside.llm.bpe import encode_texts
from quayside.llm.decontaminate import find_leaks, without_leaks
from quayside.llm.pii import replace_personal_data
from quayside.llm.quality import fit_quality, judge_quality
from quayside.llm.simhash import near_duplicates
from quayside.sources.tables import read_table
from quayside.workspace import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trees = fit_quality(docs, read_table(spark, root, "labels"))
    return judge_quality(docs, trees).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one that names the group."""
    groups = near_duplicates(docs, **jobs.SIMHASH)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a test item."""
    return without_leaks(docs, find_leaks(docs, read_table(spark, root, "benchmark")))


def replace_private(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give personal data and secrets surrogates; ``n_chars`` follows the new text."""
    new = replace_personal_data(docs, jobs.surrogate_key(spark))
    return new.withColumn("n_chars", F.when(F.size("entities") > 0, F.length("text")).otherwise(F.col("n_chars"))
                          .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each text's token ids; the text is what they decode to."""
    return encode_texts(docs, jobs.tokenizer_file(), decoded="text")


STAGES = [("quality_rules", keep_good), ("near_duplicates", drop_near_duplicates),
          ("decontamination", drop_benchmark_leaks), ("personal_data", replace_private), ("tokens", tokenize)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``, each writing its result to the shared folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
