"""JSON payload expressions.

Payloads are parsed with ``from_json`` against a partial schema that names only the
fields a job reads; unknown keys are skipped by the parser and a key that is missing,
JSON null or of the wrong type gives null in its column only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Fields of a forecast service reply that the forecast jobs read.
FORECAST_REPLY_SCHEMA = (
    "location STRUCT<name: STRING, lat: DOUBLE, lon: DOUBLE, tz_id: STRING, localtime: STRING>, "
    "current STRUCT<temp_c: DOUBLE, humidity: INT>, "
    "forecast STRUCT<forecastday: ARRAY<STRUCT<date: STRING, date_epoch: BIGINT, "
    "day: STRUCT<maxtemp_c: DOUBLE, mintemp_c: DOUBLE, avghumidity: INT, condition: STRUCT<text: STRING>>>>>"
)


def is_json_object(body: Column) -> Column:
    """True when the text is one complete JSON object; false for null, empty, cut-off or
    non-object text, and for an object that other text follows."""
    # the parser of a single value stops at its end; in an array anything after it shows
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.json_object_keys(body).isNotNull() & F.coalesce(alone, F.lit(False))


def parse_payload(body: Column, schema: StructType | str = FORECAST_REPLY_SCHEMA) -> Column:
    """Parsed struct of a JSON object body, null when the body is not a JSON object."""
    return F.when(is_json_object(body), F.from_json(body, schema))


def element_field(array: Column, index: int, field: str) -> Column:
    """A field of one array element; null when the array is null, empty or too short."""
    return F.get(array, F.lit(index)).getField(field)
