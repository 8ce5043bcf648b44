"""Lenient reading of JSON record values.

Topic values are JSON text written by several producers.  They are parsed once
into a ``VARIANT`` column and fields are read from it with ``try_variant_get``,
so that wrongly typed fields become nulls instead of failing the job.  Parsing
relies on the session setting that lets the last of repeated keys win (see
``paystream.session``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# VARIANT kinds (as reported by ``kind``) that hold a JSON number.
NUMBER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT"]


def parse(text: Column | str) -> Column:
    """The value as a VARIANT; null for null, empty, single-quoted or otherwise
    malformed text.  Text after the first complete JSON value is ignored."""
    return F.try_parse_json(_c(text))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(v: Column, path: str) -> Column:
    """Sub-value at a JSON path, as a VARIANT (null when absent)."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Upper-case JSON kind of a VARIANT: OBJECT, ARRAY, STRING, BIGINT,
    DECIMAL, DOUBLE, BOOLEAN, VOID (JSON null), ... ; null when absent."""
    return F.upper(F.regexp_extract(F.schema_of_variant(v), r"^([A-Za-z]+)", 1))


def as_string(v: Column) -> Column:
    """Scalar as text (numbers and booleans as their JSON text); null for JSON null."""
    return F.try_variant_get(v, "$", "string")


#: Decimal text with an optional sign, exponent and surrounding spaces.
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def as_double(v: Column) -> Column:
    """Number, numeric string (surrounding spaces allowed) or boolean as a
    double; null for anything else."""
    return F.try_variant_get(v, "$", "double")


def as_finite(v: Column) -> Column:
    """Number or plain decimal text as a double; null for text such as ``NaN``, ``Infinity`` or ``12d``."""
    return finite(F.when((kind(v) != "STRING") | as_string(v).rlike(PLAIN_NUMBER), as_double(v)))


def finite(number: Column) -> Column:
    """A double, or null when it is infinite or not a number."""
    return F.when(F.abs(number) < float("inf"), number)


def lenient_amount(v: Column) -> Column:
    """Amount as the alert detector reads it: JSON number, numeric string,
    true as 1 and false as 0; anything else or absent is 0.0."""
    return F.coalesce(as_double(field(v, "$.amount")), F.lit(0.0))


def lenient_type(v: Column) -> Column:
    """Transaction type as the alert detector reads it: strings as they are,
    numbers and booleans as their text, objects and arrays as '', null or
    absent as 'unknown'."""
    t = field(v, "$.type")
    k = kind(t)
    return (F.when(k.isin("OBJECT", "ARRAY"), F.lit(""))
            .otherwise(F.coalesce(as_string(t), F.lit("unknown"))))


def text_field(v: Column, path: str) -> Column:
    """A field as text when it is a JSON string, number or boolean; null otherwise."""
    f = field(v, path)
    return F.when(~kind(f).isin("OBJECT", "ARRAY"), as_string(f))


def strict_string(v: Column, path: str) -> Column:
    """A field only when it is a JSON string (other kinds give null)."""
    f = field(v, path)
    return F.when(kind(f) == "STRING", as_string(f))


def last_alias(body: Column, v: Column, aliases: list[str]) -> Column:
    """The VARIANT of whichever alias comes last among the top-level keys of the body."""
    if len(aliases) == 1:
        return field(v, f"$.{aliases[0]}")
    keys = F.reverse(F.json_object_keys(body))
    last = F.get(F.filter(keys, lambda k: k.isin(*aliases)), F.lit(0))
    return F.coalesce(*[F.when(last == a, field(v, f"$.{a}")) for a in aliases])


def fenced(df: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Select ``keep`` plus ``fields`` computed once per row.

    The fields leave through a one-row generator (``inline`` of a one-element
    array), which the optimizer does not push filters through; a later filter
    on a field therefore reads the computed value instead of re-inlining its
    expression (for example a JSON parse) below the filter."""
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in fields.items()]))))
