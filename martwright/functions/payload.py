"""Parse the JSON payloads of clickstream events. Malformed payloads produce nulls, never errors.

Spark's JSON parser stops after the first value and ignores trailing content. To detect this, a payload is parsed
as the first element of a pair whose second element holds a sentinel: the payload's hash, under the key "seal".
The sentinel parses back correctly only if the payload was exactly one value.

The parser also reformats numbers and rejects very long ones, which `ExactJson` works around. One limitation
remains: a payload nested about 1,000 levels deep is treated as invalid.
"""

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON paths of an event's string attributes and its monetary amount.
TEXT_PATHS = {
    "device_os": "device.os",
    "app_version": "device.app_version",
    "page_url": "page.url",
    "experiment_bucket": "experiment.bucket",
}
VALUE_PATH = "commerce.value"
VALUE_DIGITS, VALUE_PLACES = 18, 2

# Captures all text since the previous match, then the next number outside a string. Stops at a misplaced number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+(?:[,\]}]|\z))"
)
# Matches an object member with a plain string value. A match can start at an opening quote instead of a closing
# one only in text that is invalid JSON regardless of the value.
_STRING_MEMBER_PATTERN = r'": ?"[\w/][^"\\\x00-\x1f]*+"'

_PLAIN_DECIMAL_PATTERN = r"\A-?\d{1,18}(\.\d{1,18})?\z"
_NUMERIC_PATTERN = r"\A\s*([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\s*\z"


class ExactJson:
    """A parsed payload that preserves number literals as strings, prefixed with a marker containing its hash.

    `document` is the VARIANT, or null if the payload is invalid. The methods accept any of its nodes.
    """

    def __init__(self, text: Column):
        self._mark = F.concat(F.hex(F.xxhash64(text)), F.lit("#"))
        wrapped = F.regexp_replace(
            text,
            F.lit(_NEXT_NUMBER_PATTERN),
            F.concat(F.lit('$1"'), self._mark, F.lit('$2"')),
        )
        self.document = parse_json(wrapped, F.xxhash64(text))

    def text(self, node: Column) -> Column:
        """Return the value of a string node, null for a null node, or compact JSON for any other type."""
        wrapped_number = F.concat(F.lit('"?'), self._mark, F.lit('([^"]+)"?'))
        return F.regexp_replace(node.cast("string"), wrapped_number, "$1")

    def number(self, node: Column) -> Column:
        """Return the original literal of a number node, or null for any other type."""
        text = node.cast("string")
        return F.when(text.startswith(self._mark), F.replace(text, self._mark))

    def string(self, node: Column) -> Column:
        """Return the value of a string node, or null for any other type."""
        text = node.cast("string")
        return F.when(
            F.to_json(node).startswith('"') & ~text.startswith(self._mark), text
        )


def parse_json(text: Column, sentinel: Column | None = None) -> Column:
    """Parse the text as a VARIANT, returning null unless the entire text is exactly one JSON value."""
    sentinel = F.xxhash64(text) if sentinel is None else sentinel
    envelope = F.try_parse_json(_sealed(text, sentinel))
    return F.when(
        _has_valid_sentinel(envelope, sentinel),
        F.variant_get(envelope, "$.pair[0]", "variant"),
    )


def is_json_object(text: Column) -> Column:
    """Check whether the entire text is a single JSON object. Return false for null."""
    sentinel = F.xxhash64(text)
    attempts = (
        F.try_parse_json(_sealed(candidate, sentinel))
        for candidate in (text, _replace_numbers_with_zero(text))
    )
    return _has_valid_sentinel(F.coalesce(*attempts), sentinel) & text.rlike(r"\A\s*\{")


def mask_json_values(text: Column) -> Column:
    """Mask plain strings and numbers, preserving keys, value types and JSON validity."""
    return _replace_numbers_with_zero(
        F.regexp_replace(text, _STRING_MEMBER_PATTERN, '":""')
    )


def flatten_payload(
    events: DataFrame, attributes: Collection[str] = tuple(TEXT_PATHS)
) -> DataFrame:
    """Replace `event_payload` with `payload_valid`, the requested string attributes and `commerce_value`.

    String values are returned as is; other values become compact JSON with original number literals and ordered keys.
    `ExactJson` doubles the cost, so it is skipped when it cannot affect the result: the payload parses directly,
    its attributes are strings or null, and its amount is not a double.
    """
    text = F.col("event_payload")
    is_plain = F.col("_is_plain")
    paths = {name: TEXT_PATHS[name] for name in attributes} | {"amount": VALUE_PATH}
    exact_json = ExactJson(text)
    nodes = {
        f"_node_{name}": F.variant_get("_sealed", f"$.pair[0].{path}", "variant")
        for name, path in paths.items()
    }

    def get_node_type(name: str) -> Column:
        return F.coalesce(F.schema_of_variant(f"_node_{name}"), F.lit("VOID"))

    def extract_value(name: str) -> Column:
        exact_node = F.try_variant_get("_exact", f"$.{paths[name]}", "variant")
        return F.when(is_plain, F.col(f"_node_{name}").cast("string")).otherwise(
            exact_json.text(exact_node)
        )

    lossless_checks = [
        get_node_type("amount") != "DOUBLE",
        *(get_node_type(name).isin("STRING", "VOID") for name in attributes),
    ]
    return (
        events.withColumn("_sealed", F.try_parse_json(_sealed(text, F.xxhash64(text))))
        .withColumns(nodes)
        .withColumn(
            "_is_plain",
            reduce(
                and_,
                lossless_checks,
                _has_valid_sentinel(F.col("_sealed"), F.xxhash64(text)),
            ),
        )
        .withColumn("_exact", F.when(~is_plain, exact_json.document))
        .withColumn("_amount", extract_value("amount"))
        .select(
            *events.drop("event_payload").columns,
            (is_plain | F.col("_exact").isNotNull()).alias("payload_valid"),
            *(extract_value(name).alias(name) for name in attributes),
            _parse_money(F.col("_amount")).alias("commerce_value"),
        )
    )


def _parse_money(amount: Column) -> Column:
    """Parse a numeric string of any length or exponent, rounding to cents. Return null if invalid or on overflow."""
    # The lambda keeps the rare case out of the generated method, which would otherwise be too large to JIT-compile.
    normalized = F.transform(F.array(amount), _normalize_numeric_text)[0]
    numeric = F.when(amount.rlike(_PLAIN_DECIMAL_PATTERN), amount).when(
        amount.rlike(_NUMERIC_PATTERN), normalized
    )
    return numeric.try_cast(f"decimal({VALUE_DIGITS},{VALUE_PLACES})")


def _normalize_numeric_text(amount: Column) -> Column:
    """Limit the digits and exponent without changing the value rounded to cents. Casting 1e-99999999 would hang."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(amount, _NUMERIC_PATTERN, group) for group in range(1, 5)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    magnitude = (
        F.length(digits)
        - F.length(fraction)
        + F.coalesce(exponent.try_cast("double"), F.lit(0))
    )
    clamped = (
        F.greatest(F.least(magnitude, F.lit(VALUE_DIGITS)), F.lit(-VALUE_PLACES - 1))
        .cast("int")
        .cast("string")
    )
    return F.concat(
        sign, F.lit("0."), F.rpad(digits, VALUE_DIGITS + 1, "0"), F.lit("e"), clamped
    )


def _replace_numbers_with_zero(text: Column) -> Column:
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, "$1 0")


def _sealed(text: Column, sentinel: Column) -> Column:
    return F.concat(
        F.lit('{"pair":['),
        text,
        F.lit(',{"seal":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )


def _has_valid_sentinel(envelope: Column, sentinel: Column) -> Column:
    return F.try_variant_get(envelope, "$.pair[1].seal", "bigint").eqNullSafe(sentinel)
