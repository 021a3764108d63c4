"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.windows import SlicedWindow, last_non_null


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Timestamp ties on the right are resolved by the highest `tiebreak`. Null keys and timestamps never
    match, and every left row is returned exactly once. Both sides are unioned and the right rows are
    forward-filled, so the join costs a sort rather than a pairwise comparison within each key.
    """
    value_columns = [name for name in right.columns if name not in keys]
    facts_df = right.dropna(subset=[*keys, right_time]).select(
        *keys, F.col(right_time).alias("_time"), F.struct(*value_columns).alias("_fact")
    )
    combined_df = left.withColumn("_time", F.col(left_time)).unionByName(
        facts_df, allowMissingColumns=True
    )
    is_left = F.col("_fact").isNull()
    window = SlicedWindow(
        combined_df,
        keys,
        ["_time", is_left, *(F.col("_fact")[name] for name in tiebreak)],
    )
    return (
        window.add(window.rows, _latest=last_non_null("_fact"))
        .filter(is_left)
        .select(
            *left.columns,
            *(F.col("_latest")[name].alias(name) for name in value_columns)
        )
    )
