"""Reading open-schema JSON log values with Column expressions.

Two producer families write the logs, and their consumers parse them with different rules:

* the risk enrichment reads values like a Java tree parser: the first complete JSON value counts and text after
  it is ignored, a repeated key keeps its last value, and bare ``NaN`` is malformed (:func:`parse_lenient`);
* the activity enrichment reads values like Python's ``json.loads``: the whole value must be one JSON value with
  only white space after it, a repeated key keeps its last value, and ``NaN``, ``Infinity`` and ``-Infinity``
  are numbers (:func:`parse_strict`).

Both return a VARIANT column (SQL NULL when the value is rejected), so unknown keys survive, an absent key
(SQL NULL) stays distinct from an explicit JSON null, and fields are read by path without a fixed schema.
Repeated keys need ``spark.sql.variant.allowDuplicateKeys`` (see :mod:`vigilog.session`).

The field readers below reproduce the lenient conversions of the Java tree parser (``asText``, ``asInt``,
``asDouble``) and the way Python prints values, on top of :func:`field`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's insignificant white space: space, tab, line feed, carriage return.
_JSON_WS = "[ \\t\\n\\r]*"

# Options that make Spark's JSON reader follow RFC 8259 plus Python's non-finite numbers.
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
# The same, keeping malformed input in a column instead of parsing fields (a validation-only read).
_CHECK_OPTIONS = {**_STRICT_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}


def parse_lenient(value: Column) -> Column:
    """Parse the first JSON value of ``value``; text after it is ignored. NULL when malformed."""
    return F.try_parse_json(value)


def strict_parts(value: Column) -> tuple[Column, Column]:
    """The two reads behind :func:`parse_strict`: the value as a one-element array, and whether it is whole
    as an object member (see there)."""
    as_array = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<variant>", _STRICT_OPTIONS)
    check = F.from_json(F.concat(F.lit('{"k":'), value, F.lit("}")), "struct<_unused: int, _malformed: string>",
                        _CHECK_OPTIONS)
    return as_array, check["_malformed"].isNull()


def strict_value(as_array: Column, whole: Column) -> Column:
    """The parsed value from the parts of :func:`strict_parts`; NULL when rejected."""
    return F.when((F.size(as_array) == 1) & whole, F.get(as_array, 0))


def parse_strict(value: Column) -> Column:
    """Parse ``value`` as exactly one JSON value followed only by white space. NULL when rejected.

    Spark's JSON reader stops after the first complete value, so trailing text is detected by reading the value
    twice, inside ``[ ... ]`` and inside ``{"k": ... }``. Text after the value makes the first read fail unless
    it starts with ``]`` and the second unless it starts with ``}``; it cannot start with both, so the value is
    whole exactly when the array holds one element and the object reads. The second read only validates (its
    schema has no field ``k``, so the value's tokens are skipped, not converted).
    """
    return strict_value(*strict_parts(value))


def starts_object(value: Column) -> Column:
    """True when the first character after JSON white space is ``{``."""
    return F.coalesce(value.rlike("^" + _JSON_WS + "\\{"), F.lit(False))


def is_object(value: Column, parsed: Column) -> Column:
    """True when ``parsed`` (the parse of ``value``) is a JSON object; never NULL."""
    return parsed.isNotNull() & starts_object(value)


def json_path(key: str) -> str:
    """A JSON path selecting top-level ``key``; keys are case-sensitive and may hold any character."""
    return '$["' + key.replace("\\", "\\\\").replace('"', '\\"') + '"]'


def field(parsed: Column, key: str) -> Column:
    """The VARIANT value of top-level ``key``: SQL NULL when absent, a variant null when explicitly null."""
    return F.try_variant_get(parsed, json_path(key), "variant")


# Kind of a VARIANT value by the leading word of its schema text.
_KINDS = {
    "VOID": "null", "STRING": "string", "BOOLEAN": "boolean",
    "BIGINT": "integer", "INT": "integer", "SMALLINT": "integer", "TINYINT": "integer",
    "DECIMAL": "fraction", "DOUBLE": "fraction", "FLOAT": "fraction",
    "OBJECT": "object", "ARRAY": "array",
}


def kind(v: Column) -> Column:
    """Kind of a VARIANT value: absent, null, string, boolean, integer, fraction, object or array.

    ``fraction`` is any number written with a fraction or an exponent (a double to a Java tree parser).
    """
    names = F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair])
    schema = F.schema_of_variant(v)
    word = F.substring_index(F.substring_index(schema, "<", 1), "(", 1)
    # Integers beyond the bigint range are stored as DECIMAL(p,0) with p of 19 or more.
    wide_integer = (word == "DECIMAL") & schema.rlike("^DECIMAL\\((19|[23][0-9]),0\\)$")
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(wide_integer, F.lit("integer"))
        .otherwise(F.coalesce(F.try_element_at(names, word), F.lit("other")))
    )


class Field:
    """A VARIANT field value ``v``, its :func:`kind` ``k``, its text ``s`` and its numeric views.

    ``s`` is the string itself for strings, the JSON text for arrays and objects, ``true``/``false`` and the
    number's text for numbers. ``d`` is the value as a double (numbers only) and ``n`` as a bigint (integers
    that fit), both NULL otherwise, so no text is ever cast speculatively.
    """

    def __init__(self, v: Column, k: Column, s: Column, d: Column, n: Column):
        self.v, self.k, self.s, self.d, self.n = v, k, s, d, n

    @staticmethod
    def casts(v: Column, k: Column) -> tuple[Column, Column, Column]:
        """``(s, d, n)`` for the value ``v`` of kind ``k``."""
        s = F.try_variant_get(v, "$", "string")
        d = F.when(k.isin("integer", "fraction"), F.try_variant_get(v, "$", "double"))
        n = F.when(k == "integer", F.try_variant_get(v, "$", "bigint"))
        return s, d, n

    @staticmethod
    def of(v, k: Column | None = None) -> "Field":
        """A view of ``v`` (a Column, or already a Field)."""
        if isinstance(v, Field):
            return v
        k = kind(v) if k is None else k
        return Field(v, k, *Field.casts(v, k))


def java_trim(s: Column) -> Column:
    """Java ``String.trim``: strip characters up to U+0020 from both ends."""
    return F.regexp_replace(s, "^[\\x00-\\x20]+|[\\x00-\\x20]+$", "")


def java_text(v: Column, default: str, k: Column | None = None) -> Column:
    """Text of a VARIANT value as a Java tree parser's ``asText`` gives it, ``default`` when absent or null.

    Strings as they are; integers in decimal; fractions as Java prints a double (``2.5``, ``100.0``,
    ``1.0E7``); booleans ``true``/``false``; arrays and objects give the empty string.
    """
    f = Field.of(v, k)
    k = f.k
    return (
        F.when(k.isin("absent", "null"), F.lit(default))
        .when(k.isin("string", "boolean"), f.s)
        .when(k == "integer", f.s)
        .when(k == "fraction", f.d.cast("string"))
        .when(k.isin("object", "array"), F.lit(""))
        .otherwise(F.coalesce(f.s, F.lit(default)))
    )


def _wrap_int32(n: Column, text: Column) -> Column:
    """Keep the low 32 bits of an integer, as a Java narrowing conversion does.

    ``n`` is the integer as a bigint (NULL when it does not fit); larger integers are taken from ``text``.
    """
    low = n.bitwiseAND(F.lit(0xFFFFFFFF))
    wide = F.pmod(text.try_cast("decimal(38,0)"), F.lit(4294967296)).cast("bigint")
    m = F.coalesce(low, wide)
    return F.when(m >= 2147483648, m - 4294967296).otherwise(m).cast("int")


def _saturate_int32(d: Column) -> Column:
    """Java's double-to-int conversion: truncate toward zero, clamp to the int range, NaN gives 0."""
    return (
        F.when(F.isnan(d), F.lit(0))
        .when(d >= 2147483647.0, F.lit(2147483647))
        .when(d <= -2147483648.0, F.lit(-2147483648))
        .otherwise(d.cast("int"))
    )



def _java_double_text(t: Column) -> Column:
    """A trimmed text as a double; NULL unless Java reads it as one (``Infinity`` and ``NaN`` in just this spelling)."""
    return F.when(~t.rlike("(?i)^[+-]?(inf(inity)?|nan)$") | t.rlike("^[+-]?(Infinity|NaN)$"), t.try_cast("double"))


def java_int(v: Column, k: Column | None = None) -> Column:
    """A VARIANT value as a Java tree parser's ``asInt(0)`` reads it; never NULL.

    Integers wrap to 32 bits; fractions are truncated toward zero; booleans give 1 or 0; numeric text is parsed
    (``"3.9"`` gives 3, ``"1e1"`` gives 10); anything else, absent or null gives 0.
    """
    f = Field.of(v, k)
    k = f.k
    # Text: digits (optionally signed) parse as an int, 0 when too large; other numeric text is a double.
    t = java_trim(f.s)
    digits = (k == "string") & t.rlike("^[+-]?[0-9]+$")
    as_int = F.when(t.startswith("+"), F.substring(t, 2, 1 << 30)).otherwise(t).try_cast("int")
    as_double = F.when(k == "fraction", f.d).when(k == "string", _java_double_text(t))
    return F.coalesce(
        F.when(k == "integer", _wrap_int32(f.n, f.s))
        .when(k == "boolean", F.when(f.s == "true", F.lit(1)).otherwise(F.lit(0)))
        .when(digits, as_int)
        .when(k.isin("fraction", "string"), _saturate_int32(as_double)),
        F.lit(0),
    )


def java_double(v: Column, k: Column | None = None) -> Column:
    """A VARIANT value as a Java tree parser's ``asDouble(0)`` reads it; NULL only when absent.

    Numbers as doubles; numeric text parsed (``"1e7"``); ``true`` gives 1; anything else gives 0.
    """
    f = Field.of(v, k)
    k = f.k
    return (
        F.when(k == "absent", F.lit(None).cast("double"))
        .when(k.isin("integer", "fraction"), f.d)
        .when(k == "boolean", F.when(f.s == "true", F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(k == "string", F.coalesce(_java_double_text(java_trim(f.s)), F.lit(0.0)))
        .otherwise(F.lit(0.0))
    )


def python_text(v: Column, absent: str | None, k: Column | None, value: Column, key: str) -> Column:
    """A VARIANT value as Python's ``str()`` prints it after ``json.loads``; ``absent`` when the key is absent.

    Strings as they are, ``None`` for null, ``True``/``False``, integers in decimal, floats in Python's
    shortest form (``2.5``, ``1e+16``), lists and dicts by :func:`python_container_text`
    from ``key`` of the whole JSON text ``value``.
    """
    f = Field.of(v, k)
    k = f.k
    return (
        F.when(k == "absent", F.lit(absent).cast("string"))
        .when(k == "null", F.lit("None"))
        .when(k == "string", f.s)
        .when(k == "boolean", F.when(f.s == "true", F.lit("True")).otherwise(F.lit("False")))
        .when(k == "integer", f.s)
        .when(k == "fraction", python_float_text(f.d))
        .otherwise(python_container_text(value, key))
    )


def python_float_text(d: Column) -> Column:
    """Python's ``repr`` of a float, from Spark's (Java's) shortest double text.

    Both print the shortest digits that round-trip; they differ in where the exponent form starts (Python:
    below 1e-4 and from 1e16; Java: below 1e-3 and from 1e7) and in its spelling (``1e+16``, ``1.0E16``).
    """
    java = d.cast("string")
    size = F.abs(d)
    plain = F.regexp_replace(d.cast("decimal(38,20)").cast("string"), "(\\.[0-9]*?)0+$", "$1")
    plain = F.regexp_replace(plain, "\\.$", ".0")
    sci = F.regexp_replace(F.regexp_replace(java, "\\.0E", "E"), "E(-?)([0-9])$", "E$1" + "0$2")
    sci = F.regexp_replace(F.regexp_replace(sci, "E-", "e-"), "E", "e+")
    return (
        F.when(F.isnan(d), F.lit("nan"))
        .when(size == float("inf"), F.when(d > 0, F.lit("inf")).otherwise(F.lit("-inf")))
        .when(~java.contains("E"), java)
        .when((size >= 1e-4) & (size < 1e16), plain)
        .otherwise(sci)
    )


# The tokens of a JSON text: strings, punctuation, and runs of anything else (numbers and literals).
_TOKENS = r'("(?:[^"\\]|\\.)*"|[,:\[\]{}]|[^",:\[\]{}\s]+)'
_PYTHON_TOKENS = {",": ", ", ":": ": ", "true": "True", "false": "False", "null": "None"}


def python_container_text(value: Column, key: str) -> Column:
    """Python's ``str()`` of the last list or dict under ``key`` of the JSON object ``value``.

    Going through the tokens of ``value``, a colon after the key in the outermost object begins the member, and the bracket
    that leads back there ends it. Control characters other than tabs and line ends stay as they are, and so do keys that
    a nested dict repeats.
    """
    tokens = F.regexp_extract_all(value, F.lit(_TOKENS), F.lit(1))

    def step(at: Column, token: Column) -> Column:
        depth = at["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        begins = F.when((depth == 1) & (token == ":"), _string_text(at["token"]) == key).otherwise(False)
        ends = (depth == 1) & token.isin("}", "]") & (at["last"] < at["first"])
        return F.struct((at["place"] + 1).alias("place"), depth.alias("depth"), token.alias("token"),
                        F.when(begins, at["place"] + 1).otherwise(at["first"]).alias("first"),
                        F.when(ends, at["place"]).otherwise(at["last"]).alias("last"))

    start = F.struct(F.lit(1).alias("place"), F.lit(0).alias("depth"), F.lit("").alias("token"), F.lit(0).alias("first"), F.lit(0).alias("last"))
    member = F.aggregate(tokens, start, step, lambda at: F.slice(tokens, F.greatest(at["first"], F.lit(1)), at["last"] - at["first"] + 1))
    return F.array_join(F.transform(member, _python_token), "")


def _string_text(token: Column) -> Column:
    """The text of a JSON string with its quotes."""
    return F.get_json_object(F.concat(F.lit('{"s":'), token, F.lit("}")), "$.s")


def _python_token(token: Column) -> Column:
    text = _string_text(token)
    for char, escape in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        text = F.replace(text, F.lit(char), F.lit(escape))
    quoted = F.when(text.contains("'") & ~text.contains('"'), F.concat(F.lit('"'), text, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("\\'")), F.lit("'")))
    printed = F.when(token.startswith('"'), quoted)
    for json_token, python_token in _PYTHON_TOKENS.items():
        printed = printed.when(token == json_token, F.lit(python_token))
    return printed.when(token.rlike(r"^(-?[0-9]+|[\[\]{}])$"), token).otherwise(python_float_text(token.try_cast("double")))


def python_falsy(v: Column, k: Column | None = None) -> Column:
    """True when Python treats the value as false: null, "", 0, 0.0, false, {} and []; absent keys too."""
    f = Field.of(v, k)
    k = f.k
    return (
        F.when(k.isin("absent", "null"), F.lit(True))
        .when(k == "string", f.s == "")
        .when(k.isin("integer", "fraction"), f.d == 0.0)
        .when(k == "boolean", f.s == "false")
        .when(k.isin("object", "array"), f.s.isin("{}", "[]"))
        .otherwise(F.lit(False))
    )


def read_fields(df, parsed: Column, readers: dict):
    """Add one column per entry of ``readers``: ``{out: (key, reader)}`` with ``reader(field, kind)``
    building a Column from the key's :class:`Field` (and its kind).

    Field values, kinds and casts are computed once, in projections of their own, so readers refer to them
    instead of repeating the variant lookups (this also keeps the generated code small).
    """
    keys = sorted({key for key, _ in readers.values()})
    slot = {key: f"_f{i}" for i, key in enumerate(keys)}
    with_values = df.withColumns({slot[key]: field(parsed, key) for key in keys})
    with_kinds = with_values.withColumns({slot[key] + "k": kind(F.col(slot[key])) for key in keys})
    casts = {}
    for key in keys:
        s_, d_, n_ = Field.casts(F.col(slot[key]), F.col(slot[key] + "k"))
        casts.update({slot[key] + "s": s_, slot[key] + "d": d_, slot[key] + "n": n_})
    with_casts = with_kinds.withColumns(casts)
    views = {key: Field(*[F.col(slot[key] + x) for x in ("", "k", "s", "d", "n")]) for key in keys}
    out = with_casts.withColumns({
        name: reader(views[key], views[key].k) for name, (key, reader) in readers.items()
    })
    helpers = [slot[key] + x for key in keys for x in ("", "k", "s", "d", "n")]
    return out.drop(*helpers)
