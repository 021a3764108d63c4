"""Size-limited stratified sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import deterministic_uniform
from martwright.sources.scratch import materialize

MAX_LABELS = 256


def sample_per_label(df: DataFrame, label_column: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct (label, text) pairs, with a roughly equal quota per label.

    Rows with a null label or text are dropped. The sample is determined by text content, regardless of row order.
    """
    examples = df.select(
        F.col(label_column).cast("string").alias("label"), "text"
    ).dropna()
    label_counts = dict(
        examples.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_column} has more than {MAX_LABELS} values")
    inverse_rate_entries = [
        F.lit(item)
        for label, count in label_counts.items()
        for item in (label, count * len(label_counts) / max_rows)
    ]
    sampling_key = deterministic_uniform("text") * (
        F.create_map(*inverse_rate_entries)[F.col("label")] if label_counts else 1.0
    )
    return materialize(
        examples.filter(sampling_key < 1)
        .distinct()
        .orderBy(sampling_key, "label")
        .limit(max_rows)
    )


def get_distinct_labels(sample: DataFrame) -> list[str]:
    return sorted(row.label for row in sample.select("label").distinct().collect())
