"""Record-level operators on raw log values: blank removal, JSON validation and classification, merging.

Each function takes a DataFrame with a ``value`` column (any other columns ride along) and returns a
DataFrame; they work the same on batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog import session
from vigilog.functions import json as J
from vigilog.functions import text as T

PARSED = "_parsed"


def filter_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows where ``condition`` holds, evaluating it above the projection that computed it.

    ``DataFrame.where`` is pushed below the projection that parses the value and so repeats the parse for
    every row. Exploding a one-element array is the same filter, but Catalyst does not move it, so each value
    is parsed once and the whole chain stays in one code-generated stage.
    """
    return df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_keep")).drop("_keep")


def drop_blank(df: DataFrame, value: str = "value") -> DataFrame:
    """Drop rows whose value is null, empty or only white space (Unicode white space and U+001C-U+001F)."""
    return df.where(T.has_visible_char(F.col(value)))


def drop_blank_unicode(df: DataFrame, value: str = "value") -> DataFrame:
    """Drop rows whose value is null, empty or only white space, as the activity consumer tests it."""
    return df.where(T.has_visible_char_unicode(F.col(value)))


def with_lenient_parse(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_parsed``: the first JSON value of ``value`` (text after it ignored), NULL when malformed."""
    session.configure(df.sparkSession)
    return df.withColumn(PARSED, J.parse_lenient(F.col(value)))


def with_strict_parse(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_parsed``: ``value`` parsed as exactly one JSON value (NaN allowed), NULL when rejected.

    The array read is a column of its own, so the value is read once although the result uses it twice.
    """
    session.configure(df.sparkSession)
    as_array, whole = J.strict_parts(F.col(value))
    parts = df.withColumns({"_strict_array": as_array, "_strict_whole": whole})
    return parts.withColumn(PARSED, J.strict_value(F.col("_strict_array"), F.col("_strict_whole"))).drop(
        "_strict_array", "_strict_whole")


def json_kind(value: Column, parsed: Column) -> Column:
    """``object``, ``non_object`` (other valid JSON) or ``malformed``."""
    return (
        F.when(parsed.isNull(), F.lit("malformed"))
        .when(J.starts_object(value), F.lit("object"))
        .otherwise(F.lit("non_object"))
    )


def classify_json(df: DataFrame, value: str = "value") -> DataFrame:
    """Non-blank rows with ``kind``: a JSON object, other valid JSON, or malformed text.

    The first complete JSON value decides (text after it is ignored, a repeated key keeps its last value);
    bare ``NaN`` and truncated text are malformed.
    """
    parsed = with_lenient_parse(drop_blank(df, value), value)
    return parsed.withColumn("kind", json_kind(F.col(value), F.col(PARSED))).drop(PARSED)


def auth_objects(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose value is one JSON object by the lenient rules, with the parse in ``_parsed``."""
    parsed = with_lenient_parse(df, value)
    return filter_parsed(parsed, J.is_object(F.col(value), F.col(PARSED)))


def valid_json(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose value is non-blank and parses strictly as one JSON value of any kind; ``value`` unchanged.

    Repeated keys are allowed (the last wins), as are ``NaN``, ``Infinity`` and ``-Infinity``; trailing
    text, truncated text and blank values are dropped. The parse is kept in ``_parsed``.
    """
    parsed = with_strict_parse(drop_blank_unicode(df, value), value)
    return filter_parsed(parsed, F.col(PARSED).isNotNull())


def merge_fields(parsed: Column, fields: dict[str, Column]) -> Column:
    """JSON text of the object ``parsed`` with ``fields`` added, or overwriting keys of the same name.

    Every other key keeps its value, nested values and explicit nulls included. Field values are cast to
    VARIANT, so any Spark scalar works.
    """
    as_map = F.try_variant_get(parsed, "$", "map<string,variant>")
    names = list(fields)
    kept = F.map_filter(as_map, lambda k, _v: ~k.isin(*names))
    added = F.create_map(*[c for name in names for c in (F.lit(name), fields[name].cast("variant"))])
    return F.to_json(F.map_concat(kept, added))


def append_fields(value: Column, fields: dict[str, Column]) -> Column:
    """The text ``value`` of one JSON object with ``fields`` added before its closing brace, on one line.

    What the object held stays as it was written, ``NaN`` and the spelling of numbers included. None of the new
    keys may exist in it.
    """
    added = F.to_json(F.struct(*[c.alias(name) for name, c in fields.items()]), {"ignoreNullFields": "false"})
    # White space other than blanks only occurs between the tokens of valid JSON.
    line = F.rtrim(F.translate(value, "\r\n\t", "   "))
    members = F.substring(line, F.lit(1), F.length(line) - 1)
    comma = F.when(members.rlike("^ *\\{ *$"), F.lit("")).otherwise(F.lit(","))
    return F.concat(members, comma, F.substring(added, 2, 1 << 30))


def missing_keys(parsed: Column, keys: list[str]) -> Column:
    """How many of ``keys`` the object ``parsed`` lacks (an explicit null counts as present)."""
    total = F.lit(0)
    for key in keys:
        total = total + F.when(J.field(parsed, key).isNull(), F.lit(1)).otherwise(F.lit(0))
    return total.cast("int")
