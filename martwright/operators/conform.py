"""Schema conformance: type conversion and per-column validation against a declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.aggregates import total
from martwright.functions.casts import (
    CONVERSION_OUTCOMES,
    ConversionResult,
    convert_text,
)
from martwright.functions.labels import concat_matching_names
from martwright.operators.reshape import report
from martwright.sources.schemas import get_varchar_lengths


def find_overlength_columns(schema: StructType) -> Column:
    """Return the comma-separated names of the columns in each row that exceed their declared length."""
    return concat_matching_names(
        (name, F.length(name) > max_length)
        for name, max_length in get_varchar_lengths(schema).items()
    )


def faulty_columns(schema: StructType) -> Column:
    """Return the comma-separated names of the string columns in each row that lose data in conversion."""
    return concat_matching_names(
        (name, conversion.is_fault)
        for name, conversion in _build_conversions(schema).items()
    )


def convert_rows(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the schema's types. Invalid values become null and overlength strings are truncated."""
    return raw_df.withColumns(
        {
            name: conversion.value
            for name, conversion in _build_conversions(schema).items()
        }
    )


def count_conversion_outcomes(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Count conversion outcomes per column in a single scan."""
    outcomes = [
        conversion.outcome.alias(name)
        for name, conversion in _build_conversions(schema).items()
    ]
    counts_df = raw_df.groupBy(*outcomes).agg(F.count("*").alias("_rows"))

    def count_outcome(name: str, outcome: str) -> Column:
        return total(F.when(F.col(name) == outcome, F.col("_rows")))

    report_rows = (
        {"column_name": name}
        | {outcome: count_outcome(name, outcome) for outcome in CONVERSION_OUTCOMES}
        for name in schema.names
    )
    return report(counts_df, report_rows)


def _build_conversions(schema: StructType) -> dict[str, ConversionResult]:
    return {
        field.name: convert_text(F.col(field.name), field.dataType) for field in schema
    }
