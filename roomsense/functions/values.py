"""Column expressions for typed access to JSON values.

A payload is parsed once into a VARIANT; each field of interest is extracted
once into its own column (:func:`with_fields`), and its JSON type once more
into another.  Coercion rules then read those columns.  Keeping the steps in
separate projections stops the optimizer from inlining one parse per use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number written as text: optional minus, digits, optionally a
# point followed by digits; no spaces, exponent or sign other than '-'.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# A whole number written as text: optional minus then digits.
PLAIN_INTEGER = r"^-?[0-9]+\z"

_INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_json_with_end(text: Column) -> Column:
    """Parse text into a two-element VARIANT array: its value and a hash of it.

    The parser stops at the end of the first value, so text after a value would go
    unnoticed; the hash is found in second place only if nothing else follows.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def parsed_value(pair: Column, text: Column) -> Column:
    """The value of :func:`parse_json_with_end`; null for invalid JSON or text after it."""
    complete = F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(complete, F.try_variant_get(pair, "$[0]", "variant"))


def object_keys(text: Column) -> Column:
    """Keys of the outermost JSON object in text order; null unless an object."""
    return F.json_object_keys(text)


def with_fields(df: DataFrame, text_col: str, names: Sequence[str], prefix: str = "_j") -> DataFrame:
    """Parse ``text_col`` once and add, per field name, its VARIANT value
    (``{prefix}_v_{name}``) and JSON type (``{prefix}_t_{name}``), plus the
    whole document (``{prefix}_doc``) and its keys (``{prefix}_keys``)."""
    text = F.col(text_col)
    df = df.select("*", parse_json_with_end(text).alias(f"{prefix}_pair"), object_keys(text).alias(f"{prefix}_keys"))
    df = df.select("*", parsed_value(F.col(f"{prefix}_pair"), text).alias(f"{prefix}_doc")).drop(f"{prefix}_pair")
    doc = F.col(f"{prefix}_doc")
    df = df.select("*", *[F.try_variant_get(doc, f"$.{n}", "variant").alias(f"{prefix}_v_{n}") for n in names])
    return df.select("*", *[F.schema_of_variant(F.col(f"{prefix}_v_{n}")).alias(f"{prefix}_t_{n}")
                            for n in names])


class Fields:
    """Accessors for the columns added by :func:`with_fields`."""

    def __init__(self, prefix: str = "_j"):
        self.prefix = prefix

    @property
    def doc(self) -> Column:
        return F.col(f"{self.prefix}_doc")

    @property
    def keys(self) -> Column:
        return F.col(f"{self.prefix}_keys")

    def value(self, name: str) -> Column:
        return F.col(f"{self.prefix}_v_{name}")

    def type(self, name: str) -> Column:
        """JSON type: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID (JSON
        null), OBJECT<...>, ARRAY<...>; null when the field is absent."""
        return F.col(f"{self.prefix}_t_{name}")

    def present(self, name: str) -> Column:
        t = self.type(name)
        return t.isNotNull() & (t != "VOID")

    def string(self, name: str) -> Column:
        return F.try_variant_get(self.value(name), "$", "string")

    def boolean(self, name: str) -> Column:
        return F.try_variant_get(self.value(name), "$", "boolean")

    def number(self, name: str) -> tuple[Column, Column]:
        """(is_numeric, double) for a number or a plain-decimal string."""
        t = self.type(name)
        text = self.string(name)
        is_num = is_number_type(t)
        is_text_num = (t == "STRING") & is_plain_decimal(text)
        value = F.when(is_num, F.try_variant_get(self.value(name), "$", "double")) \
            .when(is_text_num, text.try_cast("double"))
        return is_num | is_text_num, value

    def _double(self, name: str) -> Column:
        """The field as double when it is a number or a plain-decimal string."""
        t = self.type(name)
        text = self.string(name)
        return F.when(is_number_type(t), F.try_variant_get(self.value(name), "$", "double")) \
            .when((t == "STRING") & is_plain_decimal(text), text.try_cast("double"))

    def _integral(self, name: str) -> Column:
        """The field as bigint when it is a JSON integer or a digit string."""
        t = self.type(name)
        text = self.string(name)
        return F.when(is_integral_type(t), F.try_variant_get(self.value(name), "$", "bigint")) \
            .when((t == "STRING") & is_plain_integer(text), text.try_cast("bigint"))

    def truncated(self, name: str) -> Column:
        """A number or plain-decimal string truncated toward zero, as bigint."""
        return F.coalesce(self._integral(name), self._double(name).try_cast("bigint"))

    def whole(self, name: str) -> tuple[Column, Column]:
        """(is_whole_number, bigint) for an integer, a number with zero
        fraction, or a plain-decimal string with a whole value."""
        dbl = self._double(name)
        from_double = F.when(dbl == F.floor(dbl), dbl.try_cast("bigint"))
        value = F.coalesce(self._integral(name), from_double)
        return value.isNotNull(), value

    def integer(self, name: str) -> Column:
        """A JSON integer (not a fraction or exponent form) as bigint, else null."""
        return F.when(is_integral_type(self.type(name)),
                      F.try_variant_get(self.value(name), "$", "bigint"))


def is_number_type(t: Column) -> Column:
    return t.isin(*_INTEGRAL_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_integral_type(t: Column) -> Column:
    return t.isin(*_INTEGRAL_TYPES)


def is_plain_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def is_plain_integer(text: Column) -> Column:
    return F.coalesce(text.rlike(PLAIN_INTEGER), F.lit(False))


def fence(df: DataFrame) -> DataFrame:
    """Keep later filters from being pushed into the decoding projections.

    Catalyst pushes a filter through deterministic projections by inlining
    their expressions; a filter on a decoded column would then re-parse the
    payload once per use, below any repartitioning.  Filters are not
    pushed below a generator over its own output, so each row is passed
    through ``inline`` of a one-element array, which costs one struct per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
