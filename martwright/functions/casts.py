"""Cast values to their declared types and report any data loss."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, VarcharType

from martwright.functions.labels import first_matching_label

CONVERSION_OUTCOMES = (
    "intact",
    "missing",
    "malformed",
    "overflowed",
    "rounded",
    "too_long",
)

# Formats that warehouses use when exporting dates, amounts and flags as text.
ISO_DATE_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)
US_DATE_PATTERN = r"([0-9]{2})/([0-9]{2})/((?!0000)[0-9]{4})"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
TRUE_PATTERN = r"(?i:true|t|1)"
FALSE_PATTERN = r"(?i:false|f|0)"


class ConversionResult(NamedTuple):
    """A converted value, a flag for data loss beyond rounding, and an outcome from `CONVERSION_OUTCOMES`."""

    value: Column
    is_fault: Column
    outcome: Column


def cast_to_declared_type(
    value: Column, data_type: DataType, lenient: bool = False
) -> Column:
    """Cast to a declared type. Unlike Spark's cast, this truncates VARCHAR values to the declared length.

    A value that cannot be converted fails the job, or becomes null if `lenient`.
    """
    if isinstance(data_type, VarcharType):
        return F.substring(value.cast("string"), 1, data_type.length)
    return value.try_cast(data_type) if lenient else value.cast(data_type)


def convert_text(text: Column, data_type: DataType) -> ConversionResult:
    """Convert exported text to a varchar, date, decimal or boolean type without failing on invalid values.

    Only the formats above are accepted. Spark's cast would also accept '2024-03' or '1e3'.
    """
    if isinstance(data_type, VarcharType):
        too_long = F.length(text) > data_type.length
        outcome = first_matching_label(
            [("missing", text.isNull()), ("too_long", too_long)], "intact"
        )
        return ConversionResult(
            cast_to_declared_type(text, data_type), too_long, outcome
        )

    text = F.trim(text)
    match data_type:
        case DateType():
            iso_date = F.when(
                _is_full_match(text, ISO_DATE_PATTERN), F.substring(text, 1, 10)
            )
            value = iso_date.when(
                _is_full_match(text, US_DATE_PATTERN),
                F.regexp_replace(text, US_DATE_PATTERN, "$3-$1-$2"),
            ).try_cast(data_type)
            loss_checks = [("malformed", value.isNull())]
        case BooleanType():
            value = F.when(_is_full_match(text, TRUE_PATTERN), True).when(
                _is_full_match(text, FALSE_PATTERN), False
            )
            loss_checks = [("malformed", value.isNull())]
        case DecimalType(scale=scale):
            value = F.when(
                _is_full_match(text, DECIMAL_PATTERN), text.try_cast(data_type)
            )
            loss_checks = [
                ("malformed", ~_is_full_match(text, DECIMAL_PATTERN)),
                ("overflowed", value.isNull()),
                ("rounded", text.rlike(rf"\.[0-9]{{{scale}}}0*[1-9]")),
            ]
        case _:
            raise ValueError(f"no text form is defined for {data_type.simpleString()}")
    missing = text.isNull() | (text == "")
    return ConversionResult(
        value,
        ~missing & value.isNull(),
        first_matching_label([("missing", missing), *loss_checks], "intact"),
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
