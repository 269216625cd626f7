"""Text expressions: CSV field rendering, number text, labels and Unicode folding.

Everything except ``nfc_key`` is a built-in Spark expression, so it stays inside
whole-stage code generation. Spark has no Unicode normalisation function, so
``nfc_key`` is an Arrow-batched pandas UDF; callers apply it to distinct values after
aggregation, which keeps the Python work tiny.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters that force a CSV field to be wrapped in double quotes.
CSV_SPECIAL = '[,"\r\n]'


def csv_field(c: Column) -> Column:
    """Render a string as one CSV field: verbatim, quoted only when it holds a comma,
    double quote, CR or LF (inner quotes doubled); null becomes the empty field."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(c.rlike(CSV_SPECIAL), quoted).otherwise(c)


def double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double in plain notation, always with a
    digit after the point (``3.0``, ``-12.25``, ``10000000.0``); null stays null.

    Spark's double-to-string cast already gives the shortest round-trip digits but
    switches to scientific notation outside [1e-3, 1e7); such text is re-expanded by
    moving the decimal point, with no rounding.
    """
    s = c.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(mantissa, "[-.]", "")
    n = F.length(digits)
    # Java writes one digit before the point in scientific form
    point = exponent + 1
    whole = F.concat(digits, F.repeat(F.lit("0"), F.greatest(point - n, F.lit(0))), F.lit(".0"))
    split = F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1, n - point))
    fraction = F.concat(F.lit("0."), F.repeat(F.lit("0"), F.greatest(-point, F.lit(0))),
                        F.regexp_replace(digits, "0+$", ""))
    plain = F.when(point >= n, whole).when(point > 0, split).otherwise(fraction)
    return F.when(s.contains("E"), F.concat(sign, plain)).otherwise(s)



def nfc_fold(s: str | None) -> str | None:
    """NFC composition, edge white space removed, lower case."""
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


def plain_fold(s: str | None) -> str | None:
    """Accents removed (combining marks of the decomposed text), edge white space removed, lower case."""
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).strip().lower()


def _series_udf(fn):
    """Arrow-batched UDF applying a str -> str function to every non-null value,
    created on first use (a UDF needs an active session)."""
    holder = {}

    def column(c: Column) -> Column:
        if "udf" not in holder:
            @F.pandas_udf(StringType())
            def apply(s: pd.Series) -> pd.Series:
                return s.map(fn, na_action="ignore")
            holder["udf"] = apply
        return holder["udf"](c)
    return column


nfc_key = _series_udf(nfc_fold)
plain_key = _series_udf(plain_fold)


def json_record(*names: str) -> Column:
    """Compact JSON object of the named columns, keys in order, nulls written as null,
    non-ASCII characters kept as they are."""
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def render(template: str, *columns: Column) -> Column:
    """``format_string`` with every argument rendered as text (null renders as ``null``)."""
    return F.format_string(template, *[F.coalesce(c.cast("string"), F.lit("null")) for c in columns])
