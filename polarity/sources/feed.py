"""Messages of the post topic: parsing, quarantine and schema inference.

A message has the columns a Kafka source gives (``key, value, topic,
partition, offset, timestamp, timestampType``); ``value`` is the UTF-8 JSON
of one post.  Parsing is JVM-side: the value is checked as UTF-8, parsed once
into a ``VARIANT`` and every field of ``FEED_FIELDS`` is read with a type
check, so a field of the wrong JSON type becomes null instead of spoiling the
row, and unknown fields are ignored.

A message is valid when the value is not null, is one JSON object and its
``id`` is a JSON integer or a quoted decimal integer within 64 bits.  Other
messages go to the quarantine with a reason (``null_value``, ``malformed`` or
``bad_id``); each message lands on exactly one side.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The columns of a message as a Kafka source delivers them.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Fields read from a post: (output column, JSON path, JSON type, Spark type).
FEED_FIELDS = [
    ("user_id", "$.user.id", "BIGINT", "bigint"),
    ("screen_name", "$.user.screen_name", "STRING", "string"),
    ("lang", "$.lang", "STRING", "string"),
    ("tweets", "$.tweets", "STRING", "string"),
    ("source", "$.source", "STRING", "string"),
    ("retweet_count", "$.retweet_count", "BIGINT", "bigint"),
]

# The typed rows of valid messages.
POST_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("tweet_id", LongType()),
    StructField("created_at", TimestampType()),
    StructField("user_id", LongType()),
    StructField("screen_name", StringType()),
    StructField("lang", StringType()),
    StructField("tweets", StringType()),
    StructField("source", StringType()),
    StructField("retweet_count", LongType()),
    StructField("broker_time", TimestampType()),
])

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "reason", "raw"]
MESSAGE_KEYS = ["topic", "partition", "offset"]
DECIMAL_INTEGER = r"\A-?[0-9]+\z"
# A full date, alone or with a time and zone; Spark would read a time alone as today.
ISO_TIME = r"\A\d{4}-\d{2}-\d{2}([T ].*)?\z"
# Milliseconds of the years 1 to 9999, the range of a timestamp.
FIRST_MILLIS, LAST_MILLIS = -62135596800000, 253402300799999


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _typed(v: Column, path: str, json_type: str, spark_type: str) -> Column:
    """The field at ``path`` when it has ``json_type``, else null."""
    return F.when(_json_type(v, path) == json_type, F.try_variant_get(v, path, spark_type))


def _tweet_id(v: Column) -> Column:
    kind = _json_type(v, "$.id")
    as_text = F.try_variant_get(v, "$.id", "string")
    from_text = F.when(as_text.rlike(DECIMAL_INTEGER), as_text.try_cast("bigint"))
    return (F.when(kind == "BIGINT", F.try_variant_get(v, "$.id", "bigint"))
            .when(kind == "STRING", from_text))


def _created_at(v: Column) -> Column:
    kind = _json_type(v, "$.created_at")
    text = F.try_variant_get(v, "$.created_at", "string")
    millis = F.try_variant_get(v, "$.created_at", "bigint")
    number = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    return (F.when((kind == "STRING") & text.rlike(ISO_TIME), text.try_cast("timestamp"))
            .when(number & millis.between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(millis)))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every message with its typed post fields, ``reason`` (null when valid) and ``raw``.

    Narrow and stateless, so it serves batch tables and streams alike.
    """
    text = F.col("value").cast("string")
    utf8 = F.is_valid_utf8(text)
    parsed = messages.select(
        *MESSAGE_KEYS,
        F.col("timestamp").alias("broker_time"),
        F.col("value").isNull().alias("__null"),
        F.when(utf8, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))).alias("__all"),
        F.make_valid_utf8(text).alias("raw"),
        text.rlike(r"\}[ \t\n\r]*\z").alias("__closed"),
    )
    # Inside brackets a second value shows as a second element or an error.  The
    # parser stops after the closing bracket, so what ends the text is checked apart.
    parsed = parsed.withColumn("__v", F.try_variant_get("__all", "$[0]", "variant"))
    v = F.col("__v")
    single = F.try_variant_get("__all", "$[1]", "variant").isNull()
    is_object = F.schema_of_variant(v).startswith("OBJECT<") & F.col("__closed") & single
    fields = [_typed(v, path, jt, st).alias(name) for name, path, jt, st in FEED_FIELDS]
    with_fields = parsed.select(
        *MESSAGE_KEYS, "broker_time", "raw", "__null",
        F.coalesce(is_object, F.lit(False)).alias("__object"),
        _tweet_id(v).alias("tweet_id"),
        _created_at(v).alias("created_at"),
        *fields,
    )
    reason = (F.when(F.col("__null"), F.lit("null_value"))
              .when(~F.col("__object"), F.lit("malformed"))
              .when(F.col("tweet_id").isNull(), F.lit("bad_id")))
    return with_fields.withColumn("reason", reason).drop("__null", "__object")


def valid_messages(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid messages, in ``POST_SCHEMA`` column order."""
    return parsed.where(F.col("reason").isNull()).select(*POST_SCHEMA.fieldNames())


def quarantined_messages(parsed: DataFrame) -> DataFrame:
    """The invalid messages: keys, reason and the value as UTF-8 text."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


class Fields(dict):
    """The kinds of an object's fields by name."""


def merge_kinds(a: object, b: object) -> object:
    """The kind that holds values of both: numbers widen, and whatever else differs is text.

    A kind is None (only nulls), the name of a Spark type, ``Fields`` or a list with the kind of an array's elements.
    """
    if a is None or a == b:
        return b
    if b is None:
        return a
    if isinstance(a, Fields) and isinstance(b, Fields):
        return Fields({name: merge_kinds(a.get(name), b.get(name)) for name in a | b})
    if isinstance(a, list) and isinstance(b, list):
        return [merge_kinds(a[0], b[0])]
    return "double" if {str(a), str(b)} == {"bigint", "double"} else "string"


def kind_of(value: object) -> object:
    """The kind of a parsed JSON value."""
    if isinstance(value, list):
        return [reduce(merge_kinds, map(kind_of, value), None)]
    return {str: "string", bool: "boolean", int: "bigint", float: "double"}.get(type(value), value)


def value_fields(value: bytes) -> Fields:
    """The fields of a message's value; one that is not a single JSON object has a ``_corrupt_record``."""
    def fields(pairs: list[tuple[str, object]]) -> Fields:
        return reduce(merge_kinds, (Fields({name: kind_of(v)}) for name, v in pairs), Fields())

    try:
        # Numbers are only told apart, not read, so their size does not matter.
        found = json.loads(value.decode(errors="replace"), object_pairs_hook=fields, parse_int=lambda _: 0, parse_float=lambda _: 0.0)
    except (ValueError, RecursionError):
        found = None
    return found if isinstance(found, Fields) else Fields(_corrupt_record="string")


def kind_name(kind: object) -> str:
    """A kind in lower-case DDL, fields in the order of their names."""
    if isinstance(kind, dict):
        return f"struct<{','.join(f'{name}:{kind_name(kind[name])}' for name in sorted(kind))}>"
    return f"array<{kind_name(kind[0])}>" if isinstance(kind, list) else kind or "string"


def infer_value_schema(messages: DataFrame) -> DataFrame:
    """The schema of the non-null values, each read as one JSON record.

    One row per top-level field: ``position`` (0-based, by name), ``name`` and
    ``type`` in lower-case DDL.  If a value is not a JSON object, a field
    ``_corrupt_record`` joins them.  Each task merges the fields of its messages, so
    the driver receives one schema per task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Fields()
        for batch in batches:
            found = reduce(merge_kinds, (value_fields(v.as_py()) for v in batch.column(0)), found)
        yield pa.RecordBatch.from_arrays([pa.array([json.dumps(found)])], ["fields"])

    parts = messages.where(F.col("value").isNotNull()).select("value").mapInArrow(run, "fields string").collect()
    fields = reduce(merge_kinds, (json.loads(r.fields, object_pairs_hook=Fields) for r in parts), Fields())
    rows = [(i, name, kind_name(fields[name])) for i, name in enumerate(sorted(fields))]
    return messages.sparkSession.createDataFrame(rows, "position int, name string, type string")
