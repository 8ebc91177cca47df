"""Reading stored JSON payloads (feeds and API responses) with ``from_json``.

Every JSON leaf is parsed as text and then read by the typed read rules, so a number and
a quoted number give the same value and a bad value is null rather than a failed record.
A body that is not JSON, lacks the array, or has it of another type yields a null array
and so no rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

READING_FIELDS = ("temperature", "temperature_min", "temperature_max", "precipitation",
                  "winddirection", "windspeed", "pressure")

S = T.StringType()

DAILY_WEATHER_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType(
        [T.StructField("date", S)] + [T.StructField(f, S) for f in READING_FIELDS]))),
])

STATION_FIELDS = ("station_id", "name", "short_name", "external_id", "has_kiosk",
                  "rental_methods", "capacity", "region_id", "station_type", "lat", "lon")

STATION_INFO_SCHEMA = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("stations", T.ArrayType(T.StructType(
            [T.StructField(f, T.ArrayType(S) if f == "rental_methods" else S) for f in STATION_FIELDS]))),
    ])),
])

NEARBY_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([T.StructField("id", S)]))),
])

CATALOGUE_SCHEMA = T.StructType([
    T.StructField("data", T.MapType(S, T.StructType([
        T.StructField("feeds", T.ArrayType(T.StructType(
            [T.StructField("name", S), T.StructField("url", S)]))),
    ]))),
])

# Only the shape of ``data`` matters when classifying a response.
DATA_ARRAY_SCHEMA = T.StructType([T.StructField("data", T.ArrayType(S))])


STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(body: Column | str, schema: T.StructType) -> Column:
    """``from_json`` of a payload body with ``schema``; unreadable parts become null.

    Only valid JSON counts. The parser stops where the first value ends, so the body is read as a
    member of an object whose last member shows that nothing else followed it. It is also read as
    one of two items of a list, as a body could bring members of its own along, but not items too.
    """
    b = F.col(body) if isinstance(body, str) else body
    whole = T.StructType([T.StructField("payload", schema), T.StructField("nothing_after_payload", S)])
    parsed = F.from_json(F.concat(F.lit('{"payload":'), b, F.lit(',"nothing_after_payload":"yes"}')), whole, STRICT_JSON)
    items = F.from_json(F.concat(F.lit("["), b, F.lit(',"end"]')), T.ArrayType(S), STRICT_JSON)
    alone = (parsed["nothing_after_payload"] == "yes") & (F.size(items) == 2) & (F.get(items, F.lit(1)) == "end")
    return F.when(alone, parsed["payload"])


def data_array_size(body: Column | str) -> Column:
    """Size of the top-level ``data`` array, null when absent, not an array or not JSON.

    The null case is explicit because ``size(null)`` is -1 when ANSI mode is off.
    """
    data = parse(body, DATA_ARRAY_SCHEMA)["data"]
    return F.when(data.isNotNull(), F.size(data))
