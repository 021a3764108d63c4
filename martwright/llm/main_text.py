"""Main content extraction from web pages with shallow text features (Kohlschuetter, Fankhauser and Nejdl, 2010).

A decision tree classifies each text block by the word count and link density of the block and its two neighbors.
These features alone cannot distinguish a short paragraph from an ad, or a long one from a user comment, so the tree
also uses features of the enclosing markup. It is evaluated as a Spark expression and requires no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from martwright.llm.columns import bind, with_struct_fields
from martwright.llm.html_blocks import BLOCK_ARROW_TYPE, page_blocks
from martwright.llm.tasks import apply_text_udf
from martwright.sources.scratch import materialize, create_scratch_folder

NEIGHBOUR_OFFSETS = {"previous": -1, "next": 1}
SHALLOW_FEATURES = ("words", "link_density")
FEATURES = (
    *BLOCK_ARROW_TYPE.names[1:],
    *(f"{side}_{name}" for side in NEIGHBOUR_OFFSETS for name in SHALLOW_FEATURES),
)
MAX_DEPTH = 8

EXAMPLES_FILE = "labelled_pages.html"
EXAMPLE_SEPARATOR = "<!-- next page -->"
MAIN_TEXT_MARKER = "¶"


@dataclass(frozen=True)
class BlockDecisionTree:
    """A fitted decision tree, stored as Spark ML node rows keyed by node ID."""

    nodes: Mapping[int, Row]

    def is_main(self, block: Column, node_id: int = 0) -> Column:
        node = self.nodes[node_id]
        if node.leftChild < 0:
            return F.lit(node.prediction == 1)
        goes_left = (
            block[FEATURES[node.split.featureIndex]]
            <= node.split.leftCategoriesOrThreshold[0]
        )
        return F.when(goes_left, self.is_main(block, node.leftChild)).otherwise(
            self.is_main(block, node.rightChild)
        )


def extract_main_text(pages_df: DataFrame, tree: BlockDecisionTree) -> DataFrame:
    """Extract the main content from the full `html`, adding or replacing `text` and its length, `n_chars`.

    `text` has one main block per line, in document order. It is empty if the page is null, empty or has no main
    blocks. Malformed HTML never raises: unclosed elements are closed with their parent, and unmatched end tags only
    end the current block. Rows are processed independently.
    """
    main_blocks = F.filter(
        _build_blocks_column(pages_df.sparkSession), lambda block: tree.is_main(block)
    )
    text_df = with_struct_fields(
        pages_df,
        F.struct(F.array_join(main_blocks["text"], "\n").alias("text")),
        ["text"],
    )
    return text_df.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_block_features(pages_df: DataFrame) -> DataFrame:
    """Return one row (page_id, text, `FEATURES`) per block, ready to be labelled for `fit_block_tree`."""
    return pages_df.select(
        "page_id", F.inline(_build_blocks_column(pages_df.sparkSession))
    )


def load_labelled_examples(spark: SparkSession) -> DataFrame:
    """Load the blocks of the bundled hand-labelled pages, with an `is_main` label column."""
    pages = (
        files(__package__)
        .joinpath(EXAMPLES_FILE)
        .read_text(encoding="utf-8")
        .split(EXAMPLE_SEPARATOR)
    )
    pages_df = spark.createDataFrame(
        pa.table({"page_id": range(len(pages)), "html": pages})
    ).coalesce(1)
    return extract_block_features(pages_df).withColumn(
        "is_main", F.col("text").startswith(MAIN_TEXT_MARKER)
    )


def fit_block_tree(
    blocks_df: DataFrame, max_depth: int = MAX_DEPTH
) -> BlockDecisionTree:
    """Fit a decision tree that predicts `is_main` from `FEATURES`. Rows with a null label or feature are dropped."""
    valid_df = blocks_df.dropna(subset=["is_main", *FEATURES])
    train_df = materialize(
        valid_df.select(
            F.col("is_main").cast("double").alias("label"),
            F.array(*FEATURES).alias("features"),
        )
    )
    if train_df.isEmpty():
        raise ValueError("there are no labelled blocks to learn from")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=3, maxBins=64, seed=0
    )
    path = f"{create_scratch_folder(blocks_df.sparkSession)}/tree"
    classifier.fit(train_df.withColumn("features", array_to_vector("features"))).save(
        path
    )
    return BlockDecisionTree(
        {
            node.id: node
            for node in blocks_df.sparkSession.read.parquet(f"{path}/data").collect()
        }
    )


def _build_blocks_column(spark: SparkSession) -> Column:
    """Build an array column of the blocks in `html` with all `FEATURES`. Neighbor features are 0 at page boundaries."""

    def segment_pages(pages: pa.Array) -> pa.Array:
        decoded = (
            (html or b"").decode(errors="replace")
            for html in pages.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(list(map(page_blocks, decoded)), pa.list_(BLOCK_ARROW_TYPE))

    def add_neighbor_features(blocks: Column) -> Column:
        def enrich_block(block: Column, index: Column) -> Column:
            neighbor_features = (
                F.coalesce(F.get(blocks, index + offset)[name], F.lit(0.0)).alias(
                    f"{side}_{name}"
                )
                for side, offset in NEIGHBOUR_OFFSETS.items()
                for name in SHALLOW_FEATURES
            )
            return F.struct(
                *(block[name].alias(name) for name in BLOCK_ARROW_TYPE.names),
                *neighbor_features,
            )

        return F.transform(blocks, enrich_block)

    feature_ddl = ", ".join(f"{name}: double" for name in BLOCK_ARROW_TYPE.names[1:])
    return bind(
        apply_text_udf(
            spark, segment_pages, f"array<struct<text: string, {feature_ddl}>>", "html"
        ),
        add_neighbor_features,
    )
