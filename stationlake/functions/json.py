"""Column expressions over a feature's ``properties`` JSON text.

The text is parsed once into a Variant; every property is then read with a
case-sensitive path. Reading a Variant keeps the JSON type of each value,
which the ingest rules need: a bare ``0`` is a falsy number while the
quoted ``"0"`` is a kept string. Where many properties of every feature are
read, :func:`with_values` parses the text once for all of them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A whole decimal number written as text: optional sign, digits, optional
# point and digits, optional exponent, nothing else.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A whole integer written as text.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A number with an exponent, or with more digits than a decimal holds.
LONG_NUMBER = r"[eE]|^-?[0-9.]{41}"
# An object after any white space that JSON allows.
OBJECT_START = r"^[ \t\r\n]*\{"
# Variant type names of JSON numbers.
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse_properties(props: Column | str) -> Column:
    """Variant of the properties text when it is a JSON object, else NULL.

    Cut-off or otherwise unparseable text, arrays and scalars give NULL. The
    parser stops after the first value and would not notice anything that
    follows it, so the text is parsed as the only element of a list, and also
    as the only value of an object: text that closes the list itself does not
    close the object.
    """
    props = F.col(props) if isinstance(props, str) else props
    one = F.try_parse_json(F.concat(F.lit("["), props, F.lit("]")))
    alone = F.try_variant_get(one, "$[1]", "variant").isNull()
    closed = F.try_parse_json(F.concat(F.lit('{"v":'), props, F.lit("}"))).isNotNull()
    return F.when(props.rlike(OBJECT_START) & alone & closed, F.try_variant_get(one, "$[0]", "variant"))


def prop(v: Column, key: str) -> Column:
    """The Variant value under ``key``; SQL NULL when the key is absent.

    A JSON ``null`` gives a Variant null, which :func:`vtype` reports as
    ``VOID``. Keys are matched exactly, case included.
    """
    return F.try_variant_get(v, f"$['{key}']", "variant")


def vtype(x: Column) -> Column:
    """Type name of a scalar Variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN or VOID."""
    return F.schema_of_variant(x)


def vstring(x: Column) -> Column:
    """A scalar Variant as text: strings unquoted, numbers in decimal."""
    return F.try_variant_get(x, "$", "string")


def is_number(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL(")


def is_falsy(x: Column, t: Column | None = None, s: Column | None = None, keep_zero: bool = False) -> Column:
    """The feed producer's falsy rule.

    Absent keys, ``null``, ``""``, ``false`` and any numeric zero
    (``0``, ``0.0``, ``-0.0``, ``0e0``) are falsy. ``keep_zero`` treats a
    numeric zero as a real measurement instead. Quoted text such as ``"0"``
    or ``"false"`` is never falsy.
    """
    t = vtype(x) if t is None else t
    s = vstring(x) if s is None else s
    falsy = (
        x.isNull()
        | (t == "VOID")
        | ((t == "STRING") & (s == ""))
        | ((t == "BOOLEAN") & (s == "false"))
    )
    if not keep_zero:
        falsy = falsy | (is_number(t) & (s.try_cast("double") == 0))
    return falsy


def number_text(x: Column, t: Column | None = None, s: Column | None = None) -> Column:
    """Decimal text of a JSON number or of a string holding a whole decimal number; else NULL."""
    t = vtype(x) if t is None else t
    s = vstring(x) if s is None else s
    return F.when(is_number(t), s).when((t == "STRING") & s.rlike(DECIMAL_TEXT), s)


def measurement(x: Column, t: Column | None = None, s: Column | None = None, keep_zero: bool = False) -> Column:
    """A numeric measurement after the falsy rule, as the nearest 32-bit float.

    Falsy values and values that are not numbers give NULL (validation
    reports the latter). The value is cast from its decimal text, so the
    float is the one nearest the written decimal.
    """
    t = vtype(x) if t is None else t
    s = vstring(x) if s is None else s
    return F.when(~is_falsy(x, t, s, keep_zero), number_text(x, t, s).try_cast("float"))


def cast_failed(x: Column, t: Column | None = None, s: Column | None = None) -> Column:
    """True when a kept (non-falsy) value cannot be read as a number."""
    t = vtype(x) if t is None else t
    s = vstring(x) if s is None else s
    return ~is_falsy(x, t, s) & number_text(x, t, s).isNull()


def direction(x: Column, t: Column | None = None, s: Column | None = None, keep_zero: bool = False) -> Column:
    """Wind direction text after the falsy rule.

    Strings are kept exactly; numbers become their shortest decimal text
    (225 gives '225'); anything else gives NULL.
    """
    t = vtype(x) if t is None else t
    s = vstring(x) if s is None else s
    txt = F.when(t == "STRING", s).when(is_number(t), plain_number(s))
    return F.when(~is_falsy(x, t, s, keep_zero), txt)


def plain_number(s: Column) -> Column:
    """A number's text without exponent, trailing zeros or a negative zero; exponents too large to write out stay."""
    s = F.when(s.rlike(LONG_NUMBER), s.try_cast("double").cast("string")).otherwise(s)
    plain = F.regexp_replace(s.try_cast("decimal(38,18)").cast("string"), r"\.0+\z|(\.[0-9]*[1-9])0+\z", "$1")
    lost = (plain == "0") & (s.try_cast("double") != 0)
    return F.when(s.try_cast("double") == 0, "0").when(plain.isNull() | lost, s).otherwise(plain)


def direction_invalid(x: Column, t: Column | None = None, s: Column | None = None) -> Column:
    """A kept direction that is neither text nor a number (such as ``true``)."""
    t = vtype(x) if t is None else t
    s = vstring(x) if s is None else s
    return ~is_falsy(x, t, s) & ~((t == "STRING") | is_number(t))


def integer(x: Column, t: Column | None = None, s: Column | None = None) -> Column:
    """A JSON integer or a quoted integer as INT; NULL for anything else.

    Station attributes are exempt from the falsy rule, so ``0`` stays 0.
    """
    t = vtype(x) if t is None else t
    s = vstring(x) if s is None else s
    ok = (t == "BIGINT") | ((t == "STRING") & s.rlike(INTEGER_TEXT))
    return F.when(ok, s.try_cast("int"))


def integer_invalid(x: Column, t: Column | None = None, s: Column | None = None) -> Column:
    """Present, not null, and not an integer or quoted integer."""
    t = vtype(x) if t is None else t
    return x.isNotNull() & (t != "VOID") & integer(x, t, s).isNull()


def text(x: Column, t: Column | None = None, s: Column | None = None) -> Column:
    """A string property exactly as sent; numbers and booleans as their text; null or absent gives NULL."""
    t = vtype(x) if t is None else t
    s = vstring(x) if s is None else s
    return F.when(t == "STRING", s).when(is_number(t) | (t == "BOOLEAN"), s)


def json_text(props: Column, v: Column, key: str) -> Column:
    """The JSON text of a property's value as sent, without added spaces.

    ``100007`` gives '100007', ``"100007"`` gives '"100007"', ``null``
    gives 'null'. Numbers keep their written form (such as ``-0.0``) where
    the raw text agrees with the parsed value; a repeated key takes its
    last value.
    """
    x = prop(v, key)
    t = vtype(x)
    raw = F.get_json_object(props, f"$['{key}']")
    same_number = raw.try_cast("double") == F.try_variant_get(x, "$", "double")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(t == "VOID", F.lit("null"))
        .when(is_number(t) & same_number, raw)
        .otherwise(F.to_json(x))
    )


def with_properties(df, keys, props_col: str = "properties", prefix: str = "_"):
    """Add the parsed object and, for each key, its value, type and text.

    Columns: ``{prefix}v``; per key ``{prefix}x_{key}``, ``{prefix}t_{key}``
    and ``{prefix}s_{key}``. Each is computed once per row, in separate
    projections, so the derived rules reuse them instead of re-reading the
    object.
    """
    v = f"{prefix}v"
    df = df.withColumn(v, parse_properties(F.col(props_col)))
    df = df.select("*", *[prop(F.col(v), k).alias(f"{prefix}x_{k}") for k in keys])
    df = df.select(
        "*",
        *[vtype(F.col(f"{prefix}x_{k}")).alias(f"{prefix}t_{k}") for k in keys],
        *[vstring(F.col(f"{prefix}x_{k}")).alias(f"{prefix}s_{k}") for k in keys],
    )
    return df


class WrittenNumber(str):
    """A number with a fraction or an exponent, as it is written."""


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON number")


_DECODER = json.JSONDecoder(parse_float=WrittenNumber, parse_constant=_no_number)
_TYPES = {str: "STRING", int: "BIGINT", WrittenNumber: "DOUBLE", bool: "BOOLEAN", type(None): "VOID", dict: "OBJECT", list: "ARRAY"}
_ABSENT = object()
_DECIMAL_TEXT = re.compile(DECIMAL_TEXT.removesuffix(r"\z"))


def _object(text: str | None) -> dict | None:
    """The object that a properties text holds; None for cut-off text, other values and NULL."""
    try:
        found = _DECODER.decode(text) if text else None
    except (ValueError, RecursionError):
        return None
    return found if type(found) is dict else None


def _text(value: object) -> str | None:
    if type(value) is WrittenNumber:
        return value if value.strip("-0.") else "0.0"
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value) if isinstance(value, int) else None


def _strings(values: list[str | None]) -> pa.Array:
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:  # half of a surrogate pair
        return pa.array([v if v is None else v.encode("utf-8", "replace").decode() for v in values], pa.string())


def _number(value: object, keep_zero: bool) -> tuple[str | None, bool]:
    """A measurement's number as text, by the rules of :func:`measurement`, and whether :func:`cast_failed`."""
    if value is None or value is False or value == "":
        return None, False
    if type(value) is str:
        kept = _DECIMAL_TEXT.fullmatch(value) is not None
        return value if kept else None, not kept
    if value is True or isinstance(value, (dict, list)):
        return None, True
    text = _text(value)
    return (text if keep_zero or text.strip("-0.") and float(text) else None), False


def with_values(
    df: DataFrame, keys: list[str], measured: list[str] = [], keep_zero: bool = False, props_col: str = "properties"
) -> DataFrame:
    """Add what the properties text holds under many keys, parsing it once.

    ``_ok`` tells whether it is a JSON object. Each of ``keys`` gets its value's
    type, ``_t_{key}``, NULL where the key is absent, and its text,
    ``_s_{key}``. Types are named as :func:`vtype` names them, save that every
    number written with a fraction or an exponent is a DOUBLE. Each of
    ``measured`` gets the number it holds after the falsy rule as text,
    ``_n_{key}``, and ``_failed`` tells whether a kept value of theirs is none.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            objects = [_object(t) for t in batch.column(props_col).to_pylist()]
            found = [o or {} for o in objects]
            columns = [*batch.columns, pa.array([o is not None for o in objects], pa.bool_())]
            for key in keys:
                values = [o.get(key, _ABSENT) for o in found]
                columns.append(pa.array([_TYPES.get(type(v)) for v in values], pa.string()))
                columns.append(_strings([_text(v) for v in values]))
            failed = [False] * len(found)
            for key in measured:
                numbers: list[str | None] = []
                for i, o in enumerate(found):
                    value = o.get(key)
                    # Most values are such numbers, and other than zero.
                    if type(value) is WrittenNumber and float(value):
                        numbers.append(value)
                    else:
                        number, no_number = _number(value, keep_zero)
                        numbers.append(number)
                        failed[i] |= no_number
                columns.append(pa.array(numbers, pa.string()))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(failed, pa.bool_())], schema.names)

    texts = [f"_{part}_{key}" for key in keys for part in "ts"] + [f"_n_{key}" for key in measured]
    added = [T.StructField("_ok", T.BooleanType()), *(T.StructField(c, T.StringType()) for c in texts)]
    schema = T.StructType([*df.schema.fields, *added, T.StructField("_failed", T.BooleanType())])
    return df.mapInArrow(read, schema)


def values_of(key: str) -> tuple[Column, Column, Column]:
    """The columns :func:`with_values` added for ``key``, as the rules above take them: value, type, text.

    The rules only ask of the value whether it is there, which its type tells.
    """
    t = F.col(f"_t_{key}")
    return t, t, F.col(f"_s_{key}")


def cols_of(key: str, prefix: str = "_") -> tuple[Column, Column, Column]:
    """The (value, type, text) columns :func:`with_properties` added for ``key``."""
    return F.col(f"{prefix}x_{key}"), F.col(f"{prefix}t_{key}"), F.col(f"{prefix}s_{key}")
