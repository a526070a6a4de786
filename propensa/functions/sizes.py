"""In-memory row size estimation from data types and value lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    lit,
    map_keys,
    map_values,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Spark gives each value a slot of at most this size and stores variable-length data separately.
_SLOT_BYTES = 8
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size of each row in bytes without serializing any values."""
    return _SLOT_BYTES + sum(
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            data_bytes = octet_length(value)
        case StructType():
            data_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType():
            data_bytes = _estimate_array_bytes(value, data_type.elementType)
        case MapType():
            key_bytes = _estimate_array_bytes(map_keys(value), data_type.keyType)
            data_bytes = key_bytes + _estimate_array_bytes(
                map_values(value), data_type.valueType
            )
        case _:
            data_bytes = 0
    return zeroifnull(lit(data_bytes)).cast("long") + _SLOT_BYTES


def _estimate_array_bytes(array_col: Column, element_type: DataType) -> Column:
    if not isinstance(element_type, _VARIABLE_LENGTH_TYPES):
        return array_size(array_col).cast("long") * _SLOT_BYTES
    zero = lit(0).cast("long")
    return aggregate(
        array_col, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
    )
