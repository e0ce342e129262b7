"""Logical row sizes, independent of file layout and compression."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyhouse.functions.text import quote_identifier

# Logical sizes in bytes of fixed-width values (numbers, dates, timestamps), booleans and length prefixes.
_FIXED_BYTES = 8
_BOOLEAN_BYTES = 1
_PREFIX_BYTES = 2


def row_size_bytes(schema: StructType) -> Column:
    """Return the logical size in bytes of a row with the given ``schema``. Nulls count as zero bytes."""
    return _balanced_sum(
        [
            _value_size_bytes(col(quote_identifier(field.name)), field.dataType)
            for field in schema
        ]
    )


def _value_size_bytes(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            size = octet_length(value) + _PREFIX_BYTES
        case BooleanType():
            size = lit(_BOOLEAN_BYTES)
        case StructType():
            size = _balanced_sum(
                [
                    _value_size_bytes(value[field.name], field.dataType)
                    for field in data_type
                ]
            )
        case ArrayType():
            element_sizes = transform(
                value, lambda element: _value_size_bytes(element, data_type.elementType)
            )
            size = aggregate(element_sizes, lit(0).cast("long"), lambda acc, x: acc + x)
        case MapType():
            size = _value_size_bytes(map_keys(value), ArrayType(data_type.keyType))
            size += _value_size_bytes(map_values(value), ArrayType(data_type.valueType))
        case _:
            size = lit(_FIXED_BYTES)
    return when(value.isNotNull(), size).otherwise(0).cast("long")


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum ``terms`` as a balanced tree, since chaining hundreds of additions would overflow the analyzer's stack."""
    if len(terms) <= 1:
        return terms[0] if terms else lit(0)
    middle = len(terms) // 2
    return _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
