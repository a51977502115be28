"""Record layouts for the partner's pipe-delimited files, which have no header or quoting."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    replace,
    rtrim,
    split,
    when,
)

SEPARATOR = "|"


@dataclass(frozen=True)
class Number:
    """An integer field from 0 to ``largest``, written in ASCII digits."""

    name: str
    largest: int

    def parse(self, text: Column) -> Column:
        return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))

    def fits(self, value: Column) -> Column:
        return value.between(0, self.largest)


@dataclass(frozen=True)
class Text:
    """A string field of at most ``longest`` characters, excluding trailing spaces."""

    name: str
    longest: int

    def parse(self, text: Column) -> Column:
        return when(text != "", rtrim(text))

    def fits(self, value: Column) -> Column:
        return length(rtrim(value)) <= self.longest


@dataclass(frozen=True)
class Cents:
    """An amount parsed as cents: up to ``digits`` ASCII digits, a point and two decimal places."""

    name: str
    digits: int

    def parse(self, text: Column) -> Column:
        is_valid_amount = text.rlike(rf"\A[0-9]{{1,{self.digits}}}\.[0-9]{{2}}\z")
        return when(is_valid_amount, replace(text, lit(".")).try_cast("bigint"))

    def fits(self, value: Column) -> Column:
        return value.isNotNull()


Field = Number | Text | Cents

# Field definitions for service delta and debt files, with their range and length constraints.
ACCOUNT_FIELDS = (
    Number("cod_sistema", 255),
    Number("cod_cliente", 2_147_483_647),
    Text("cod_cuenta", 10),
)
DELTA_LAYOUT = (*ACCOUNT_FIELDS, Text("cod_servicio", 12), Number("cod_estado", 255))
DEBT_LAYOUT = (*ACCOUNT_FIELDS, Cents("amount_cents", 9), Text("movimiento", 2**31 - 1))


def parse_lines(
    lines: DataFrame, layout: Sequence[Field], padded: bool = False
) -> DataFrame:
    """Parse ``line`` into one typed column per field and add a ``malformed`` flag.

    Empty fields become null. A line is malformed if it has the wrong number of fields or any field
    fails validation; all its fields are then null. If ``padded`` is set, numeric fields may also
    have trailing spaces, and fields containing only spaces are treated as empty.
    """
    raw_fields = {field: get("_texts", index) for index, field in enumerate(layout)}
    if padded:
        raw_fields = {field: rtrim(text) for field, text in raw_fields.items()}
    parsed = lines.withColumn(
        "_texts", split("line", re.escape(SEPARATOR))
    ).withColumns({field.name: field.parse(text) for field, text in raw_fields.items()})
    is_valid = array_size("_texts") == len(layout)
    for field, text in raw_fields.items():
        is_valid &= (text == "") | field.fits(col(field.name))
    return (
        parsed.withColumn("malformed", ~coalesce(is_valid, lit(False)))
        .withColumns({f.name: when(~col("malformed"), col(f.name)) for f in layout})
        .drop("_texts")
    )


def join_fields(*values: Column) -> Column:
    """Concatenate values into a pipe-delimited line. Nulls become empty fields."""
    fields = (coalesce(value.cast("string"), lit("")) for value in values)
    return concat_ws(SEPARATOR, *fields)
