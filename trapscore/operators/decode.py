"""Reading, validating and decoding raw scoring records.

A record is valid when its value is UTF-8 text that begins with one JSON
object (leading white space allowed, text after the object ignored) whose keys
are all among the 15 event field names, with these value rules:

* ``image_count``: a JSON integer within int range, a JSON fraction truncated
  toward zero, or a string holding such an integer; absent or null gives 0.
* ``probability``: a JSON number, or a string holding a JSON number or ``NaN``
  (``""`` gives 0.0); absent or null gives 0.0.
* every other field: a string, a number (its JSON text) or null.

Arrays, objects or booleans in fields, bare ``NaN``, single quotes, the literal
``null``, empty or missing values and invalid UTF-8 make a record invalid.

Everything runs in the JVM: ``from_json`` with strict options parses each
field into a ``variant`` so that its JSON type can be checked, and
``json_object_keys`` lists the top-level keys, repeats included, for the
unknown-field check. A repeated key takes its last value. Variants neither keep a
number's digits as sent nor accept a nested object that repeats a key; both are rare
and get an expression of their own.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapscore.functions.columns import hour_of, utc_day
from trapscore.operators.records import distinct_records
from trapscore.schemas import ENVELOPE_COLUMNS, EVENT_FIELDS, RECORD_COLUMNS

_CORRUPT = "_corrupt"
_STRING_SCHEMA = "struct<" + ", ".join(f"`{f}`: string" for f in [*EVENT_FIELDS, _CORRUPT]) + ">"
_VARIANT_SCHEMA = ("struct<" + ", ".join(f"`{f}`: variant" for f in EVENT_FIELDS)
                   + f", `{_CORRUPT}`: string>")

# Strict JSON: no single quotes, no bare NaN or Infinity, no comments.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Text of a JSON number and of a JSON integer.
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_JSON_INTEGER = r"^-?(0|[1-9][0-9]*)$"

# A JSON string, and the members of a flat object that lie before another one.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_MEMBERS = rf'^\s*\{{(?:\s*{_JSON_STRING}\s*:\s*(?:{_JSON_STRING}|[^",\s}}]++)\s*,)*\s*'

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1

# Reasons a record is rejected, in the order they are tested.
REASON_NULL_LITERAL = "null_literal"
REASON_NOT_JSON = "not_json"
REASON_UNKNOWN_FIELD = "unknown_field"
REASON_BAD_TYPE = "bad_type"


def record_view(raw: DataFrame) -> DataFrame:
    """Raw records with the key bytes as UTF-8 text and the payload untouched.

    Copies in the dump are not removed here; jobs that aggregate remove them
    later on narrower columns, which is cheaper than shuffling payloads.
    """
    return raw.select(F.col("record_key").cast("string").alias("record_key"),
                      "record_value", "record_ts", "source_topic", "source_partition",
                      "source_offset")


def read_events(raw: DataFrame) -> DataFrame:
    """Records of a topic dump as the envelope plus the untouched payload.

    One row per (topic, partition, offset): copies in the dump collapse. The
    key bytes become UTF-8 text; the value is not parsed here.
    """
    return distinct_records(record_view(raw))


def is_null_literal(value: str | Column = "record_value") -> Column:
    """The payload is the JSON text ``null``, optionally padded with white space."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.regexp_like(v.cast("string"), F.lit(r"^\s*null\s*$")), F.lit(False))


def drop_null_events(records: DataFrame) -> DataFrame:
    """Discard records whose payload is the JSON literal null; keep all others."""
    return records.filter(~is_null_literal("record_value"))


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _field_columns(name: str) -> list[Column]:
    """The JSON type, text and numeric value of one parsed field, computed once."""
    v = F.col(f"_parsed.`{name}`")
    cols = [F.schema_of_variant(v).alias(f"_k_{name}"),
            F.variant_get(v, "$", "string").alias(f"_s_{name}")]
    if name in ("image_count", "probability"):
        cols.append(F.try_variant_get(v, "$", "double").alias(f"_d_{name}"))
    return cols


def _image_count(kind: Column, text: Column, number: Column) -> tuple[Column, Column]:
    """(valid, value) of ``image_count``."""
    absent = kind.isNull() | (kind == "VOID")
    number_ok = _is_number(kind) & number.between(_INT_MIN, _INT_MAX)
    text_ok = ((kind == "STRING") & F.regexp_like(text, F.lit(_JSON_INTEGER))
               & text.try_cast("bigint").between(_INT_MIN, _INT_MAX))
    valid = absent | number_ok | text_ok
    value = (F.when(absent, F.lit(0))
              .when(number_ok, F.when(number < 0, F.ceil(number)).otherwise(F.floor(number)).try_cast("int"))
              .when(text_ok, text.try_cast("int")))
    return valid, value


def _probability(kind: Column, text: Column, number: Column) -> tuple[Column, Column]:
    """(valid, value) of ``probability``."""
    absent = kind.isNull() | (kind == "VOID")
    number_ok = _is_number(kind)
    is_text = kind == "STRING"
    text_value = (F.when(text == "", F.lit(0.0))
                   .when(text == "NaN", F.lit(float("nan")))
                   .when(F.regexp_like(text, F.lit(_JSON_NUMBER)), text.try_cast("double")))
    valid = absent | number_ok | (is_text & text_value.isNotNull())
    value = F.when(absent, F.lit(0.0)).when(number_ok, number).when(is_text, text_value)
    return valid, value


def _number_text(name: str, text: Column) -> Column:
    """A number of a flat object as it was sent; ``text`` if its key is written with escapes."""
    sent = F.regexp_extract("_text", rf'{_MEMBERS}"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(sent != "", sent).otherwise(text)


def _text_field(kind: Column, text: Column) -> tuple[Column, Column]:
    """(valid, value) of a string field: strings, numbers as their text, null."""
    valid = kind.isNull() | kind.isin("VOID", "STRING") | _is_number(kind)
    value = F.when(kind == "VOID", F.lit(None).cast("string")).otherwise(text)
    return valid, value


def classify_records(records: DataFrame) -> DataFrame:
    """Parse each record's payload and add ``valid``, ``reason`` and ``_event``.

    ``records`` has the read_events columns. ``reason`` is null for valid
    records and otherwise the first failing rule: ``null_literal``,
    ``not_json``, ``unknown_field`` or ``bad_type``. ``_event`` is the typed
    event struct (meaningful for valid records). Each field's JSON type and
    text are computed once, in one projection, and every rule reads them.
    """
    raw_text = F.col("record_value").cast("string")
    text = F.when(F.is_valid_utf8(raw_text), raw_text)
    parsed = F.from_json(text, _VARIANT_SCHEMA, _JSON_OPTIONS)
    df = records.withColumn("_text", text).withColumn("_parsed", parsed)
    typed = F.col("_parsed").isNotNull() & F.col(f"_parsed.{_CORRUPT}").isNull()
    per_field = [c for name in EVENT_FIELDS for c in _field_columns(name)]
    df = df.select("*", typed.alias("_typed"), *per_field).drop("_parsed")
    as_strings = F.from_json("_text", _STRING_SCHEMA, _JSON_OPTIONS)
    is_object = F.col("_text").isNotNull() & F.when(F.col("_typed"), F.lit(True)).otherwise(
        as_strings.isNotNull() & as_strings[_CORRUPT].isNull())
    keys = F.when(is_object, F.json_object_keys(F.col("_text")))
    df = df.select("*", (is_object & keys.isNotNull()).alias("_is_object"), keys.alias("_keys"))
    known = F.array(*[F.lit(f) for f in EVENT_FIELDS])
    unknown = F.filter(F.col("_keys"), lambda k: ~F.array_contains(known, k))

    checks, values = [], []
    for name in EVENT_FIELDS:
        kind, txt = F.col(f"_k_{name}"), F.col(f"_s_{name}")
        if name == "image_count":
            ok, val = _image_count(kind, txt, F.col(f"_d_{name}"))
        elif name == "probability":
            ok, val = _probability(kind, txt, F.col(f"_d_{name}"))
        else:
            ok, val = _text_field(kind, F.when(_is_number(kind), _number_text(name, txt)).otherwise(txt))
        checks.append(F.coalesce(ok, F.lit(False)))
        values.append(val.alias(name))
    types_ok = reduce(and_, checks, F.col("_typed"))

    reason = (F.when(is_null_literal("record_value"), F.lit(REASON_NULL_LITERAL))
               .when(~F.col("_is_object"), F.lit(REASON_NOT_JSON))
               .when(F.size(unknown) > 0, F.lit(REASON_UNKNOWN_FIELD))
               .when(~types_ok, F.lit(REASON_BAD_TYPE)))
    helpers = [c for c in df.columns if c.startswith(("_k_", "_s_", "_d_")) or c in ("_typed", "_text")]
    return (df.select(*[c for c in df.columns if c not in helpers],
                      reason.alias("reason"), F.struct(*values).alias("_event"),
                      unknown.alias("_unknown_fields"))
              .withColumn("valid", F.col("reason").isNull())
              .withColumn("invalid", F.col("reason").isNotNull()))


def keep_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column ``flag`` is true, without re-parsing payloads.

    A plain filter on a column derived from ``from_json`` is pushed below the
    projection that computes it, and the parse would then run twice (once in
    the filter, once in the projection). Selecting the rows through a
    generator keeps the parse in one projection underneath.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), lambda r: F.coalesce(r[flag], F.lit(False)))))


def events_of(classified: DataFrame) -> DataFrame:
    """Envelope and typed fields of classified records (filter on ``valid`` first)."""
    return classified.select(*ENVELOPE_COLUMNS, *[F.col(f"_event.`{f}`").alias(f) for f in EVENT_FIELDS])


def valid_events(classified: DataFrame) -> DataFrame:
    """Typed events of the valid classified records.

    The rows are narrowed to the event columns and the flag before the
    generator step, so only what the event needs is copied.
    """
    narrow = classified.select(*ENVELOPE_COLUMNS,
                               *[F.col(f"_event.`{f}`").alias(f) for f in EVENT_FIELDS], "valid")
    return keep_where(narrow, "valid").drop("valid")


def decode_events(records: DataFrame) -> DataFrame:
    """Typed events of the valid records: envelope plus the 15 fields."""
    return valid_events(classify_records(records))


def quarantine_records(records: DataFrame) -> DataFrame:
    """Invalid records with the original bytes and a reason."""
    narrow = classify_records(records).select(*RECORD_COLUMNS, "reason", "invalid")
    return keep_where(narrow, "invalid").select(*RECORD_COLUMNS, "reason")


def validate_events_fail(records: DataFrame) -> DataFrame:
    """Typed events, or a failed job when any record is invalid.

    The check is an expression inside the filter, so it runs in the tasks and
    no output is committed when it fires; it names the offending record.
    """
    classified = classify_records(records)
    message = F.concat(F.lit("invalid scoring record ("), F.col("reason"),
                       F.lit(") at source_partition="), F.col("source_partition").cast("string"),
                       F.lit(", source_offset="), F.col("source_offset").cast("string"))
    guarded = classified.filter(F.when(F.col("valid"), F.lit(True))
                                 .otherwise(F.raise_error(message).cast("boolean")))
    return events_of(guarded)


def reject_report(records: DataFrame) -> DataFrame:
    """Daily counts of rejected records per reason; copies in ``records`` count once."""
    narrow = classify_records(records).select("source_topic", "source_partition", "source_offset",
                                              "record_ts", "reason", "invalid")
    q = distinct_records(keep_where(narrow, "invalid"), ["record_ts", "reason"])
    return (q.groupBy(utc_day("record_ts").alias("day"), "reason")
             .agg(F.count(F.lit(1)).alias("records"),
                  F.count_distinct("source_partition").alias("partitions")))


def unknown_field_report(records: DataFrame) -> DataFrame:
    """Top-level payload keys outside the event schema, with counts and first/last sighting."""
    narrow = classify_records(records).select("source_topic", "source_partition", "source_offset",
                                              "record_ts", "_unknown_fields", "_is_object")
    c = distinct_records(keep_where(narrow, "_is_object"), ["record_ts", "_unknown_fields"])
    fields = c.select("record_ts", F.explode(F.array_distinct("_unknown_fields")).alias("field_name"))
    return (fields.groupBy("field_name")
                  .agg(F.count(F.lit(1)).alias("records"),
                       F.min("record_ts").alias("first_seen"),
                       F.max("record_ts").alias("last_seen")))


def audit_counts(records: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per partition and hour: records read, null, invalid, decoded and alerted.

    One pass over the classified records; every record is counted before any
    filter, so records_read = null_records + invalid_records + decoded_events.
    """
    from trapscore.operators.alerts import check_threshold
    check_threshold(threshold)
    flags = classify_records(records).select(
        "source_topic", "source_partition", "source_offset", "record_ts", "reason", "valid",
        F.col("_event.probability").alias("probability"))
    c = distinct_records(flags)
    is_null = F.col("reason") == REASON_NULL_LITERAL
    alert = F.col("valid") & (F.col("probability") < F.lit(threshold))
    return (c.groupBy("source_partition", hour_of("record_ts").alias("hour"))
             .agg(F.count(F.lit(1)).alias("records_read"),
                  F.count_if(F.coalesce(is_null, F.lit(False))).alias("null_records"),
                  F.count_if(~F.col("valid") & ~F.coalesce(is_null, F.lit(False))).alias("invalid_records"),
                  F.count_if("valid").alias("decoded_events"),
                  F.count_if(F.coalesce(alert, F.lit(False))).alias("alerts")))


# DuckDB statements of the record readers (tables as views by name).
READ_EVENTS_SQL = """
SELECT DISTINCT CAST(record_key AS VARCHAR) AS record_key, record_value,
       make_timestamp(epoch_us(record_ts)) AS record_ts, source_topic, source_partition, source_offset
FROM score_records
"""

DROP_NULL_EVENTS_SQL = """
SELECT DISTINCT CAST(record_key AS VARCHAR) AS record_key, record_value,
       make_timestamp(epoch_us(record_ts)) AS record_ts, source_topic, source_partition, source_offset
FROM score_records
WHERE record_value IS NULL OR NOT regexp_full_match(CAST(record_value AS VARCHAR), '\\s*null\\s*')
"""
