"""File readers: delimited text, JSON Lines and file manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.time import LOCAL_TIME_FORMAT


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, null_text: str = "None",
                   time_format: str = LOCAL_TIME_FORMAT) -> DataFrame:
    """Headerless CSV with a declared positional schema, no inference pass.

    Leading spaces are ignored (a padded integer would otherwise become null), the
    ``null_text`` token is null, and wall-clock text is read without a zone.
    """
    return (spark.read.schema(schema)
            .option("ignoreLeadingWhiteSpace", True)
            .option("nullValue", null_text)
            .option("escape", '"')
            .option("timestampNTZFormat", time_format)
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with names from the header and types from a pass over the data."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("ignoreLeadingWhiteSpace", True).csv(path))


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV with names from the header and every column a string."""
    return spark.read.option("header", True).csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines; the nested schema is inferred from all records when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def schema_report(df: DataFrame) -> list[tuple[int, str, str, bool]]:
    """(ordinal, dotted path, type, nullable) of every leaf field, nested ones included."""
    out: list[tuple[int, str, str, bool]] = []

    def walk(dtype, prefix: str, nullable: bool):
        from pyspark.sql.types import ArrayType
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(f.dataType, f"{prefix}.{f.name}" if prefix else f.name, f.nullable)
        elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
            walk(dtype.elementType, f"{prefix}[]", dtype.containsNull)
        else:
            out.append((len(out) + 1, prefix, dtype.simpleString(), nullable))

    walk(df.schema, "", True)
    return out


def list_manifest(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """(path, modified, length) of the files matching ``glob`` under ``folder``,
    recursively, without reading their content."""
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True)
            .load(folder)
            .select(F.col("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
                    F.col("length")))


def newest_path(manifest: DataFrame) -> str:
    """Path of the most recently modified file of a manifest (ties: greatest path).
    Raises when the manifest is empty."""
    pick = manifest.agg(F.max_by("path", F.struct("modified", "path")).alias("p")).first()
    if pick is None or pick.p is None:
        raise FileNotFoundError("no file to load: the manifest is empty")
    return pick.p


def load_newest_csv(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """The newest CSV file under ``folder`` with header names and every column as text."""
    return read_csv_strings(spark, newest_path(list_manifest(spark, folder, glob)))
