"""Key matching, table deletes, deduplication and incremental summary refreshes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import prepare_for_skew_join
from martwright.sources.table import Table


@dataclass(frozen=True)
class MatchSpec:
    """A semi/anti join spec: a row matches if a `probe` row satisfies all `conditions`. The probe has one row per key."""

    probe: DataFrame
    conditions: list[Column]

    def matching(self, df: DataFrame) -> DataFrame:
        return df.join(prepare_for_skew_join(self.probe), self.conditions, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return df.join(prepare_for_skew_join(self.probe), self.conditions, "left_anti")

    def partitions(self, table: Table) -> list[str | None]:
        """Return the partitions that contain a matching row. Only the join columns are read."""
        return (
            [] if table.is_empty else table.partitions_of(self.matching(table.read()))
        )


def build_key_conditions(
    keys: Sequence[str], null_safe: bool
) -> tuple[list[Column], list[Column]]:
    """Return the key columns aliased for the probe side, and the corresponding join conditions."""
    key_pairs = [(F.col(key), F.col(f"_batch_{key}")) for key in keys]
    conditions = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    return [F.col(key).alias(f"_batch_{key}") for key in keys], conditions


def build_key_match(
    batch_df: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> MatchSpec:
    """Match rows whose key appears in `batch_df`. As in SQL, null keys never match unless `null_safe` is set."""
    probe_keys, conditions = build_key_conditions(keys, null_safe)
    return MatchSpec(batch_df.select(*probe_keys).distinct(), conditions)


def delete_where(table: Table, condition: Column) -> None:
    """Delete rows where `condition` is true. Rows where it is null are kept.

    The delete is atomic and rewrites only the affected partitions.
    """
    if partitions := table.partitions_where(condition):
        table.replace_partitions(
            partitions, table.scan(partitions).filter(~condition.eqNullSafe(True))
        )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `order_by` per key, breaking ties on the other columns. Nulls sort lowest."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def refresh_groups(
    summary_df: DataFrame,
    base_df: DataFrame,
    groups_df: DataFrame,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Incrementally refresh a summary of `base_df` by recomputing only the given groups.

    `groups_df` contains the summary's key columns. Groups with no remaining rows are dropped. `restated` is
    true for recomputed groups and false for those carried over.
    """
    match_spec = build_key_match(groups_df, groups_df.columns, null_safe=True)
    recomputed_df = (
        match_spec.matching(base_df)
        .groupBy(*groups_df.columns)
        .agg(*agg_exprs)
        .withColumn("restated", F.lit(True))
    )
    return (
        match_spec.others(summary_df)
        .withColumn("restated", F.lit(False))
        .unionByName(recomputed_df)
    )
