"""Strict, lenient-by-field JSON decoding on the JVM.

Spark's ``from_json`` already nulls a single field whose JSON type does not
fit the schema (a quoted price, a volume with a fraction). Three gaps remain,
and these helpers close them without leaving built-in expressions:

* ``from_json`` accepts trailing text after an object and turns arrays,
  scalars and ``null`` into an all-NULL struct; :func:`is_json_object` tells a
  single complete JSON object apart from everything else.
* A string field receives the raw text of a number, boolean or nested value;
  :func:`strict_string` keeps only real JSON strings.
* A double field accepts the quoted words NaN and Infinity; :func:`strict_double`
  drops them.

:func:`decode_into` is the DataFrame-level decoder used by the jobs: one
parse per row, fields emitted as columns. :func:`decode_object` is the same
rule set as a single column expression, for use inside higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON text that a non-string value turns into when read into a string field:
# a number literal, true, false, or the raw text of an object or array.
_NON_STRING_TEXT = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|[\[{].*)$"

# Options for every decode: no NaN/Infinity words, standard JSON only.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def as_text(col: Column | str) -> Column:
    """Binary payload decoded as UTF-8 text (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON object.

    NULL, empty, truncated, plain text, arrays, scalars and an object followed
    by more text all give False, as does text that is not standard JSON.
    """
    starts = text.rlike(r"^[\t\n\r ]*\{")
    ends = text.rlike(r"\}[\t\n\r ]*$")
    return F.coalesce(starts & ends & is_one_value(text), F.lit(False))


def is_one_value(text: Column) -> Column:
    """True when ``text`` is one JSON value to its end.

    A bracket too many would close the wrapping array early, so a second
    element is put behind the text: it is only counted if the array is still open.
    The text is read with the decoder's own options, so both accept the same.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), T.ArrayType(T.StringType()), JSON_OPTIONS)
    return F.size(elements) == 2


def _field_variant_type(text: Column, field: str) -> Column:
    path = "$." + field
    return F.call_function(
        "schema_of_variant",
        F.call_function("variant_get", F.call_function("try_parse_json", text), F.lit(path)))


def strict_string(decoded: Column, text: Column, field: str) -> Column:
    """A string field, NULL unless the JSON value is a string.

    The variant check runs only for values whose text looks like a non-string
    JSON value, so the common path costs nothing extra.
    """
    suspicious = decoded.rlike(_NON_STRING_TEXT)
    return F.when(decoded.isNull(), F.lit(None).cast("string")).when(
        ~suspicious, decoded).when(
        _field_variant_type(text, field) == F.lit("STRING"), decoded)


def strict_double(decoded: Column) -> Column:
    """A double field without NaN or infinities (which come from quoted words or
    from numbers beyond the double range)."""
    return F.when(
        decoded.isNull() | F.isnan(decoded)
        | (decoded == F.lit(float("inf"))) | (decoded == F.lit(float("-inf"))),
        F.lit(None).cast("double")).otherwise(decoded)


def decode_object(text: Column, schema: T.StructType) -> Column:
    """Decode ``text`` against ``schema``; all fields NULL unless it is one JSON object.

    String fields keep only JSON strings, double fields only JSON numbers,
    integer fields only integral JSON numbers. Unknown keys are ignored.
    """
    parsed = F.from_json(text, schema, JSON_OPTIONS)
    ok = is_json_object(text)
    fields = []
    for f in schema.fields:
        value = parsed.getField(f.name)
        if isinstance(f.dataType, T.StringType):
            value = strict_string(value, text, f.name)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            value = strict_double(value)
        fields.append(F.when(ok, value).otherwise(F.lit(None).cast(f.dataType)).alias(f.name))
    return F.struct(*fields)


def decode_into(df: DataFrame, text: Column, schema: T.StructType, prefix: str = "",
                flag: str | None = None) -> DataFrame:
    """Add the decoded fields of ``text`` as top-level columns ``prefix + field``.

    Same rules as :func:`decode_object`, with one parse per row: the text is
    wrapped in ``[`` and ``]`` and read as an array of the schema, so a single
    complete object is exactly an array of one non-null element, while
    truncated text, trailing text, scalars and several objects are not. The
    fields are emitted by a one-row generator, which keeps later filters on
    decoded fields from being pushed below the parse and re-parsing the text.
    ``flag`` names an optional boolean column telling whether the text was
    one JSON object.
    """
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    staged = df.select("*", text.alias("__json_text"),
                       F.from_json(wrapped, T.ArrayType(schema), JSON_OPTIONS).alias("__json_arr"))
    arr, txt = F.col("__json_arr"), F.col("__json_text")
    ok = F.coalesce((F.size(arr) == 1) & arr[0].isNotNull() & txt.rlike(r"\}[\t\n\r ]*$")
                    & (~txt.rlike(r"\}[\t\n\r ]*\]") | is_one_value(txt)),
                    F.lit(False))
    # A column of its own, so that the fields do not each work it out again.
    staged = staged.withColumn("__json_ok", ok)
    ok, parsed = F.col("__json_ok"), arr[0]
    fields = []
    for f in schema.fields:
        value = parsed.getField(f.name)
        if isinstance(f.dataType, T.StringType):
            value = strict_string(value, txt, f.name)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            value = strict_double(value)
        fields.append(F.when(ok, value).otherwise(F.lit(None).cast(f.dataType))
                      .alias(prefix + f.name))
    if flag:
        fields.append(ok.alias(flag))
    row = F.inline(F.array(F.struct(*fields)))
    return staged.select(*[F.col(c) for c in df.columns], row)
