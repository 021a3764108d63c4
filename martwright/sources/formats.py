"""Columnar file formats and compression codecs."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from martwright.sources.files import HadoopFileSystem

FORMATS = ("parquet", "orc")
CODECS = ("snappy", "gzip", "none")


class WrittenCopy(NamedTuple):
    """The result of `write_copy`, including the rows read back from `path` and the size of the data files."""

    file_format: str
    codec: str
    path: str
    rows: DataFrame
    size_bytes: int


def write_copy(df: DataFrame, folder: str, file_format: str, codec: str) -> WrittenCopy:
    """Write `df` to a unique path under `folder`. Fails if the round trip changes column names or types."""
    if file_format not in FORMATS or codec not in CODECS:
        raise ValueError(f"choose a format from {FORMATS} and a codec from {CODECS}")
    spark = df.sparkSession
    path = f"{folder}/{file_format}-{codec}-{uuid4().hex}"
    # ORC's equivalent of the gzip codec is named zlib.
    df.write.save(
        path,
        format=file_format,
        compression="zlib" if (file_format, codec) == ("orc", "gzip") else codec,
    )
    written_df = spark.read.load(path, format=file_format)
    if written_df.dtypes != df.dtypes:
        raise TypeError(f"{file_format} turned {df.dtypes} into {written_df.dtypes}")
    return WrittenCopy(
        file_format, codec, path, written_df, HadoopFileSystem(spark, path).size(path)
    )
