"""Group exact and near-duplicate documents.

1. Documents with identical shingle sets are linked to the one with the smallest id, which represents them in
   later stages.
2. The remaining documents are bucketed by tensored MinHash, and each bucket's most typical member is its pivot.
   Each document is compared with the few pivots it collides with most often, so a group of n near duplicates
   takes about 3n comparisons.
3. If a bucket still spans multiple groups, edges between them may have been missed. Exact prefix and bitmap
   filters select candidate pairs across those groups, which are then verified too.

Buckets are never capped or collected into a single task, and documents already in the same group are never paired.
Only id tables with a known row count are broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.columns import deterministic_uniform, get_unique_column_name
from martwright.llm.components import (
    at_root,
    connected_components,
    compose_root_mappings,
)
from martwright.llm.minhash import (
    BITMAP_WORDS,
    SIGNATURE_SCHEMA,
    JaccardSimilarity,
    TensoredBands,
)
from martwright.llm.tasks import apply_arrow_udf, apply_text_udf
from martwright.operators.joins import (
    prepare_for_skew_join,
    broadcast_if_small,
    hint_sort_merge_join,
)
from martwright.sources.scratch import materialize

PIVOTS_TRIED = 3
CELL_DOCUMENTS = 4096


def near_duplicate_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Group documents by `text` similarity, returning (doc_id, n_shingles, component_id, kept) per integer `doc_id`.

    `component_id` is the smallest id in the connected component of similar documents, and `kept` flags the document
    with that id. Every edge is verified on the full shingle sets; `TensoredBands.miss_probability` gives the
    probability of missing one.

    Null and empty texts form singleton groups. Rows that share an id are treated as one document, with the edges of
    all its texts and the largest shingle count. Rows with a null id cannot be assigned to a group and are omitted.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text").dropna(subset="doc_id")
    signature = apply_text_udf(
        spark,
        lambda batch: bands.signatures(similarity.hashed_sets(batch)),
        SIGNATURE_SCHEMA,
    )
    signatures = materialize(
        texts.select("doc_id", signature.alias("signature")).select(
            "doc_id", "signature.*"
        )
    )

    non_empty = signatures.filter(F.col("n_shingles") > 0)
    exact_duplicates = materialize(_copies(non_empty))
    representatives = non_empty.join(
        broadcast_if_small(exact_duplicates), ["doc_id", "digest"], "left_anti"
    )
    pairs = materialize(_pivot_pairs(representatives))
    candidate_ids = materialize(
        pairs.select(F.explode(F.array("one", "other")).alias("doc_id")).distinct()
    )
    texts = materialize(
        texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi").distinct()
    )
    edges = _confirmed(pairs.filter("is_tried"), texts, similarity)
    roots = connected_components(
        edges.union(exact_duplicates.select("original", "doc_id"))
    )

    unresolved = texts.join(
        broadcast_if_small(materialize(_find_unresolved_members(pairs, roots))),
        "doc_id",
    )
    missed_edges = _confirmed(
        materialize(_find_candidate_pairs(unresolved, similarity)), texts, similarity
    )
    roots = compose_root_mappings(
        roots,
        connected_components(
            at_root(at_root(missed_edges, "one", roots), "other", roots)
        ),
    )

    shingle_counts = signatures.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    groups = at_root(
        shingle_counts.withColumn("component_id", F.col("doc_id")),
        "component_id",
        roots,
    )
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Keep the first row of each group, unchanged, ordering by id and then text. Rows with a null id are all kept."""
    groups = near_duplicate_groups(documents, similarity, bands)
    dropped_ids = groups.filter(~F.col("kept")).select("doc_id")
    duplicate_ids = (
        documents.groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select("doc_id")
        .dropna()
    )
    flagged_ids = dropped_ids.withColumn("stays", F.lit(False)).union(
        duplicate_ids.withColumn("stays", F.lit(True))
    )
    flagged_ids = materialize(
        flagged_ids.groupBy("doc_id").agg(F.min("stays").alias("stays"))
    )

    # Only rows with a duplicate id are shuffled for ranking.
    row_number_column = get_unique_column_name(documents, "place")
    deduplicated = (
        documents.join(
            broadcast_if_small(flagged_ids.filter("stays")), "doc_id", "left_semi"
        )
        .withColumn(
            row_number_column,
            F.row_number().over(
                Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
            ),
        )
        .filter(F.col(row_number_column) == 1)
        .drop(row_number_column)
    )
    return (
        documents.join(broadcast_if_small(flagged_ids), "doc_id", "left_anti")
        .union(deduplicated)
        .to(documents.schema)
    )


def _copies(signatures: DataFrame) -> DataFrame:
    """Return (doc_id, digest, original) for documents with the same shingle set as a document with a smaller id."""
    digests = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicate_digests = digests.filter(F.col("original") != F.col("last"))
    matched = signatures.join(
        hint_sort_merge_join(prepare_for_skew_join(duplicate_digests)), "digest"
    )
    return matched.filter(F.col("doc_id") != F.col("original")).select(
        "doc_id", "digest", "original"
    )


def _pivot_pairs(signatures: DataFrame) -> DataFrame:
    """Return distinct pairs of a bucket's pivot (`one`) and another member (`other`), flagging those to verify first.

    Bucket keys are built only from half keys shared by multiple documents, since unique ones cannot collide. The
    pivot is the member with the most frequent half keys, which in a group of edited copies is the least edited.
    """
    half_keys = signatures.select("doc_id", F.explode("half_keys").alias("half"))
    shared_keys = (
        half_keys.groupBy("half")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    by_document = half_keys.join(
        hint_sort_merge_join(prepare_for_skew_join(shared_keys)), "half"
    ).groupBy("doc_id")
    document_keys = by_document.agg(
        F.collect_set("half").alias("halves"), F.sum("holders").alias("weight")
    )

    def filter_by_parity(parity: int) -> Column:
        return F.filter("halves", lambda half_key: half_key.bitwiseAND(1) == parity)

    weight = (F.col("weight") + deterministic_uniform("doc_id")).alias("weight")
    members = (
        materialize(
            document_keys.select(
                "doc_id",
                weight,
                filter_by_parity(0).alias("lefts"),
                filter_by_parity(1).alias("rights"),
            )
        )
        .withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select("doc_id", "weight", F.xxhash64("left", "right").alias("bucket"))
    )
    buckets = members.groupBy("bucket").agg(
        F.max_by("doc_id", "weight").alias("one"), F.count("*").alias("size")
    )
    collisions = members.join(
        hint_sort_merge_join(prepare_for_skew_join(buckets.filter(F.col("size") > 1))),
        "bucket",
    )
    collision_counts = (
        collisions.filter(F.col("doc_id") != F.col("one"))
        .groupBy("one", F.col("doc_id").alias("other"))
        .count()
    )
    pivot_rank = F.row_number().over(
        Window.partitionBy("other").orderBy(F.desc("count"), "one")
    )
    return collision_counts.select(
        "one", "other", (pivot_rank <= PIVOTS_TRIED).alias("is_tried")
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the pairs that meet the similarity threshold.

    The pivot's text is joined last so that Spark can detect the skew from partition sizes in bytes.
    """
    with_other_text = pairs.join(
        hint_sort_merge_join(texts.toDF("other", "other_text")), "other"
    )
    text_pairs = with_other_text.join(
        hint_sort_merge_join(texts.toDF("one", "text")), "one"
    )
    is_similar = apply_arrow_udf(
        pairs.sparkSession, similarity.holds, "boolean", "text", "other_text"
    )
    return text_pairs.filter(is_similar).select("one", "other")


def _find_unresolved_members(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return (doc_id, root) for the members of each pivot whose members span multiple groups.

    The pivot itself counts as a member unless it has already been compared with all of them.
    """
    unverified_pivots = pairs.filter(~F.col("is_tried")).select("one", "one").distinct()
    members = at_root(
        pairs.select("one", "other")
        .union(unverified_pivots)
        .withColumn("root", F.col("other")),
        "root",
        roots,
    )
    pivots = members.groupBy("one").agg(
        (F.min("root") != F.max("root")).alias("is_mixed")
    )
    unresolved = members.join(
        hint_sort_merge_join(prepare_for_skew_join(pivots.filter("is_mixed"))), "one"
    )
    return unresolved.select(F.col("other").alias("doc_id"), "root").distinct()


def _find_candidate_pairs(
    documents: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return candidate pairs (one, other) with different roots, with no false negatives.

    Documents are joined on their prefix shingles. The filters are part of the join condition, so rejected pairs are
    never materialised. Filtering is quadratic only for clusters of texts just below the similarity threshold.
    """
    documents = documents.withColumn("variant", F.xxhash64("text"))
    bitmap = apply_text_udf(
        documents.sparkSession, similarity.parity_bitmaps, "array<bigint>"
    )
    # Use separate columns: with an array, the join's generated code would be too large for the JVM to compile.
    bitmap_columns = {f"bits_{i}": bitmap[i] for i in range(BITMAP_WORDS)}
    bitmaps = documents.withColumns(bitmap_columns).select(
        "doc_id", "variant", *bitmap_columns
    )
    prefixes = materialize(_build_prefix_index(documents, similarity))
    entries = materialize(
        _assign_join_cells(prefixes).join(
            hint_sort_merge_join(bitmaps), ["doc_id", "variant"]
        )
    )

    index_side = entries.filter("reach >= size").alias("a")
    probe_side = entries.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.col("cells_to_visit") - 1))
    ).alias("b")
    hamming_distance_sql = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in bitmap_columns
    )
    return (
        probe_side.join(hint_sort_merge_join(index_side), ["shingle", "cell"])
        .filter(
            "a.root != b.root AND (a.size < b.size OR a.size = b.size AND a.doc_id < b.doc_id)"
        )
        .filter("a.size <= b.reach AND b.size <= a.reach")
        .filter(
            f"{100 + similarity.percent} * ({hamming_distance_sql}) <= {100 - similarity.percent} * (a.size + b.size)"
        )
        .select(F.col("a.doc_id").alias("one"), F.col("b.doc_id").alias("other"))
        .distinct()
    )


def _assign_join_cells(prefixes: DataFrame) -> DataFrame:
    """Salt the join key by splitting each shingle's documents into bounded cells that separate tasks can process.

    The shingle's largest group is assigned the last cells, which its own members do not need to probe.
    """
    indexed_size = F.when(F.col("reach") >= F.col("size"), F.col("size"))
    group_stats = prefixes.groupBy("shingle", "root").agg(
        F.count("*").alias("members"), F.min(indexed_size).alias("least")
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        F.max(F.struct("members", "root"))["root"].alias("largest"),
        F.ceil(F.max("members") / CELL_DOCUMENTS).alias("its_cells"),
        F.ceil((F.sum("members") - F.max("members")) / CELL_DOCUMENTS).alias(
            "other_cells"
        ),
        F.min("least").alias("least"),
    )
    cross_group_prefixes = prefixes.join(
        hint_sort_merge_join(
            prepare_for_skew_join(shingle_stats.filter("other_cells > 0"))
        ),
        "shingle",
    )
    return cross_group_prefixes.filter("least <= reach").selectExpr(
        *prefixes.columns,
        "if(root = largest, other_cells + pmod(hash(doc_id), its_cells), pmod(hash(doc_id), other_cells)) AS cell",
        "if(root = largest, other_cells, other_cells + its_cells) AS cells_to_visit",
    )


def _build_prefix_index(
    documents: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return (shingle, doc_id, variant, root, size, reach) for each prefix shingle.

    A prefix shingle is one that could be the rarest shared by two similar texts. Their overlap is then limited to
    that shingle and the more frequent ones, and `reach` is the largest set size for which that overlap meets the
    threshold (Xiao et al., 2008). Shingles that occur in only one group are ignored, so documents that share just
    a passage produce no rows.
    """
    shingle_hashes = apply_text_udf(
        documents.sparkSession, similarity.hashed_lists, "array<bigint>"
    )
    shingle_sets = documents.select(
        "doc_id", "root", "variant", shingle_hashes.alias("shingles")
    )
    postings = shingle_sets.withColumn(
        "size", F.size("shingles").cast("bigint")
    ).withColumn("shingle", F.explode_outer("shingles"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), (F.min("root") != F.max("root")).alias("mixed")
    )
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        F.desc("holders"), "shingle"
    )
    return (
        postings.join(
            hint_sort_merge_join(prepare_for_skew_join(shingle_stats.filter("mixed"))),
            "shingle",
        )
        .withColumn("overlap", F.row_number().over(frequency_window).cast("bigint"))
        .filter(100 * F.col("overlap") >= similarity.percent * F.col("size"))
        .withColumn(
            "reach",
            F.expr(
                f"overlap * {100 + similarity.percent} div {similarity.percent} - size"
            ),
        )
        .select("shingle", "doc_id", "variant", "root", "size", "reach")
    )
