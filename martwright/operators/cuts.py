"""Range bucketing using a bounded list of cut points sampled by an earlier job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def pack_cut_points(cut_points: Column) -> Column:
    """Serialize an array of cut points of any type to a (JSON text, size) struct to collect for `with_bucket_index`."""
    return F.struct(
        F.to_json(cut_points, _MICROSECOND_TIMESTAMP_OPTIONS).alias("text"),
        F.size(cut_points).alias("size"),
    )


def with_bucket_index(
    df: DataFrame, name: str, value: Column, packed_cut_points: tuple[str, int]
) -> DataFrame:
    """Add a bucket index column: the number of cut points less than `value`, or 0 if `value` is null.

    The binary search is unrolled into one projection per step so that Spark can use code generation.
    A loop in a higher-order function would be interpreted, which is several times slower.
    """
    json_text, size = packed_cut_points
    df = df.withColumns({"_sought": value, name: F.lit(0)})
    cut_points = F.sort_array(
        F.from_json(
            F.lit(json_text),
            ArrayType(df.schema["_sought"].dataType),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
    )
    index, target = F.col(name), F.col("_sought")
    for bit in reversed(range(size.bit_length())):
        stride = 1 << bit
        df = df.withColumn(
            name,
            index
            + F.when(
                target > F.get(cut_points, index + (stride - 1)), stride
            ).otherwise(0),
        )
    return df.drop("_sought")
