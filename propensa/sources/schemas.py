"""Schemas for external inputs and for tables passed between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from propensa.columns import CODE_FIELDS, DIALOG_SCORES, ROUND_SCORES, TARGETS


class InvalidInputError(ValueError):
    """Raised when a table does not have the expected schema or content."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_EVENT_FIELDS = {"client_id": StringType(), "event_time": TimestampNTZType()}

RAW_SCHEMAS = {
    "target": _build_schema(
        client_id=StringType(),
        mon=StringType(),
        **dict.fromkeys(TARGETS, IntegerType()),
    ),
    "trx": _build_schema(
        **_EVENT_FIELDS,
        amount=DoubleType(),
        **dict.fromkeys(CODE_FIELDS, IntegerType()),
    ),
    "geo": _build_schema(**_EVENT_FIELDS, geohash_4=LongType(), geohash_5=LongType()),
    "dial": _build_schema(**_EVENT_FIELDS, embedding=ArrayType(FloatType())),
}

DIALOG_SCORE_SCHEMA = _build_schema(
    population=StringType(),
    **_EVENT_FIELDS,
    **dict.fromkeys(DIALOG_SCORES, DoubleType()),
)
ROUND_SCORE_SCHEMA = _build_schema(
    id=StringType(),
    round=IntegerType(),
    split=StringType(),
    **dict.fromkeys(ROUND_SCORES, DoubleType()),
)
PREDICTION_SCHEMA = _build_schema(
    client_id=StringType(), **dict.fromkeys(TARGETS, DoubleType())
)


def validate_schema(actual: StructType, expected: StructType, path: str) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise InvalidInputError(
            f"{path} does not match its schema: {'; '.join(mismatches)}"
        )


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with an explicit schema, after validating the on-disk schema against it.

    Without validation, Spark would silently fill a missing column with nulls.
    """
    validate_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)
