"""Data profiling: column statistics, data quality rule failures, hot keys and JSON paths."""

from collections.abc import Mapping
from functools import reduce
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.aggregates import total
from martwright.functions.labels import first_matching_label
from martwright.functions.payload import mask_json_values, parse_json
from martwright.operators.reshape import report
from martwright.sources.scratch import materialize

SKETCH_MAX_ITEMS = 4096
# Maximum count error for a frequent-items sketch of this size, as a fraction of all rows.
SKETCH_ERROR = 3.5 / SKETCH_MAX_ITEMS
SKETCH_MERGE_GROUPS = 256

JSON_INITIAL_PASS_DEPTHS = (3, 8)
JSON_LATER_PASS_DEPTH = 32
# Leading characters that identify each JSON value type; anything else is a number.
JSON_TYPES = {"object": "{", "array": "[", "string": '"', "boolean": "tf", "null": "n"}


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts, plus min and max as strings, for every column.

    One grouping set per column computes value frequencies in a single scan and shuffle. All statistics
    are then derived from those frequencies.
    """
    counts_df = df.groupingSets([[name] for name in df.columns], *df.columns).agg(
        F.count("*").alias("_copies")
    )
    row_count = F.call_function("div", total("_copies"), F.lit(len(df.columns)))

    def build_column_stats(name: str) -> dict[str, Column | str]:
        return {
            "column_name": name,
            "row_count": row_count,
            "null_count": row_count
            - total(F.when(F.col(name).isNotNull(), F.col("_copies"))),
            "distinct_count": F.count(name),
            "min_value": F.min(name).cast("string"),
            "max_value": F.max(name).cast("string"),
        }

    return report(counts_df, map(build_column_stats, df.columns))


def count_rule_failures(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the rows that fail each rule in a single scan. `rules` maps rule names to SQL failure predicates."""
    row_specs = (
        {
            "rule_name": name,
            "failed_rows": F.count_if(F.expr(predicate)),
            "checked_rows": F.count("*"),
        }
        for name, predicate in rules.items()
    )
    return report(df, row_specs)


def estimate_frequent_values(
    df: DataFrame, column: str, min_fraction: float
) -> DataFrame:
    """Return the values, including null, that may occur in at least `min_fraction` of rows, with estimated counts.

    Only fixed-size frequent-items sketches are shuffled, never the raw keys. They are merged in two stages.
    """
    sketches_df = df.groupBy(F.spark_partition_id() % SKETCH_MERGE_GROUPS).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col(column), F.lit(SKETCH_MAX_ITEMS)
        ).alias("_sketch"),
        F.count("*").alias("_rows"),
    )
    threshold = min_fraction - SKETCH_ERROR
    if threshold < SKETCH_ERROR:
        raise ValueError(
            f"shares below {2 * SKETCH_ERROR:.4f} cannot be told from the sketch's error"
        )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(_sketch, {SKETCH_MAX_ITEMS}), {int(2 / threshold)})"
    )
    # Grouping by a constant returns no rows for an empty table, where Spark would fail to combine the sketches.
    return (
        sketches_df.groupBy(F.lit(True))
        .agg(top_k.alias("_values"), F.sum("_rows").alias("table_rows"))
        .select(F.inline("_values").alias("key_value", "estimated_rows"), "table_rows")
        .filter(F.col("estimated_rows") >= F.col("table_rows") * threshold)
    )


def profile_json_paths(df: DataFrame, json_col: str, time: str) -> DataFrame:
    """Count rows by path and value type in a JSON column, with first-seen and last-seen timestamps.

    Objects are flattened to any depth; arrays are treated as leaves. Rows that differ only in their scalar
    values are grouped and parsed once. The first pass flattens a few levels, and only objects with deeper
    nesting go on to later passes, which flatten more levels at a time.
    """
    shapes_df = df.groupBy(mask_json_values(F.col(json_col)).alias("_outline")).agg(
        F.struct(
            F.count("*").alias("rows"),
            F.min(time).alias("first"),
            F.max(time).alias("last"),
        ).alias("_seen")
    )
    shape = F.col("_outline")
    nodes_df = shapes_df.select(
        F.md5(shape).alias("_outline_id"),
        "_seen",
        F.lit("$").alias("json_path"),
        parse_json(shape).alias("_node"),
    )
    pass_dfs = []
    pass_depths = chain(JSON_INITIAL_PASS_DEPTHS, repeat(JSON_LATER_PASS_DEPTH))
    while not pass_dfs or not nodes_df.isEmpty():
        for _ in range(next(pass_depths)):
            nodes_df = _explode_json_objects(nodes_df)
        typed_df = nodes_df.withColumn(
            "value_type", _infer_json_type(F.to_json("_node"))
        )
        pass_dfs.append(
            materialize(
                typed_df.withColumn(
                    "_node", F.when(F.col("value_type") == "object", F.col("_node"))
                )
            )
        )
        nodes_df = pass_dfs[-1].filter("value_type = 'object'")

    # Deduplicate, because a key containing a dot can produce the same path twice in one payload.
    leaves_df = (
        reduce(DataFrame.unionByName, pass_dfs)
        .filter("value_type <> 'object'")
        .drop("_node")
        .distinct()
    )
    return leaves_df.groupBy("json_path", "value_type").agg(
        F.sum("_seen.rows").alias("event_count"),
        F.min("_seen.first").alias("first_seen_ts"),
        F.max("_seen.last").alias("last_seen_ts"),
    )


def _explode_json_objects(nodes_df: DataFrame) -> DataFrame:
    """Explode each object one level, into one row per member. Other values are unchanged."""
    members = F.col("_node").try_cast("map<string, variant>")
    return (
        nodes_df.select("*", F.explode_outer(members).alias("_key", "_member"))
        .filter(F.col("_key").isNotNull() | members.isNull())
        .withColumns(
            {
                "json_path": F.concat_ws(".", "json_path", "_key"),
                "_node": F.coalesce("_member", "_node"),
            }
        )
        .drop("_key", "_member")
    )


def _infer_json_type(json_text: Column) -> Column:
    first_char = F.substring(json_text, 1, 1)
    type_conditions = (
        (name, first_char.isin(*characters)) for name, characters in JSON_TYPES.items()
    )
    return first_matching_label(
        [("invalid", json_text.isNull()), *type_conditions], "number"
    )
