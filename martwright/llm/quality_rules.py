"""Quality rules with adaptive thresholds per language and source, using only native Spark expressions.

Typical values vary by group: German has longer words than English, and forums use more symbols than newspapers. A
document therefore fails a rule when its value is far outside its own group's interquartile range (IQR). Unlike a
percentile cutoff, these Tukey fences reject nothing from a group that has no outliers.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import bind, with_struct_fields
from martwright.llm.quantiles import estimate_quantiles, sketch
from martwright.sources.scratch import materialize

GROUP_KEYS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_stutters",
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 100


class QualityRule(NamedTuple):
    """A rule that bounds the ratio of two counts. `min_spread` is the minimum IQR, used when most values are equal."""

    name: str
    count: str
    per: str
    min_spread: float
    has_floor: bool = False

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.6, has_floor=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("capitals", "n_capitals", "word_chars", 0.08),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.09),
    QualityRule("stutters", "n_stutters", "n_words", 0.08),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Evaluate the rules for each (doc_id, text, lang, source) row, using thresholds computed from all rows.

    Returns doc_id, lang, source, the `COUNT_COLUMNS`, base_failed, failed_rules and kept. In any group, a document
    fails the base rule if it has fewer than 20 words or over 30% of them are in repeated 8-word windows. Null and
    empty texts have counts of 0 and also fail. A null language or source forms its own group. Duplicate rows are
    counted and evaluated separately. Values equal to a threshold pass. Other columns are ignored.
    """
    text_counts = materialize(
        with_text_counts(documents.select("doc_id", *GROUP_KEYS, "text")).drop("text")
    )
    sketches = materialize(build_rule_sketches(text_counts, rules))
    return apply_thresholds(
        text_counts,
        materialize(
            compute_adaptive_thresholds(
                sketches, rules, iqr_multiplier, min_group_documents
            )
        ),
        rules,
    )


def with_text_counts(documents: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`, computed over each document's full text.

    Words are split on ASCII whitespace, blank lines are ignored, and `n_stutters` counts words equal to the
    preceding word.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def build_counts_struct(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(lines),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1))),
        )
        return F.struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts_struct = bind(
        all_words,
        lambda words: bind(
            non_blank_lines, lambda lines: build_counts_struct(words, lines)
        ),
    )
    return with_struct_fields(documents, counts_struct, COUNT_COLUMNS)


def build_rule_sketches(
    text_counts: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per language, source and rule. Sketches from multiple batches can be merged by union."""
    values = F.array(
        *(
            F.struct(F.lit(rule.name).alias("rule"), rule.value().alias("value"))
            for rule in rules
        )
    )
    return sketch(
        text_counts.select(*GROUP_KEYS, F.inline(values)),
        [*GROUP_KEYS, "rule"],
        "value",
    )


def compute_adaptive_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return (lang, source, fences), where `fences` maps each rule to its (low, high) thresholds.

    Groups smaller than `min_group_documents` fall back to the quartiles of their language, then of the whole corpus.
    """
    groups = sketches.select(*GROUP_KEYS, "rule").distinct()

    def estimate_quartiles_at_depth(depth: int) -> DataFrame:
        keys = [*GROUP_KEYS[:depth], "rule"]
        estimates = estimate_quantiles(sketches, keys, {"lower": 0.25, "upper": 0.75})
        eligible = estimates.filter(F.col("n") >= (min_group_documents if depth else 0))
        quartiles = F.struct(F.lit(depth).alias("depth"), "lower", "upper").alias(
            "quartiles"
        )
        return groups.join(
            eligible.select(F.struct(*keys).alias("key"), quartiles),
            F.struct(*keys) == F.col("key"),
        )

    candidates = reduce(
        DataFrame.union,
        (
            estimate_quartiles_at_depth(depth).drop("key")
            for depth in range(len(GROUP_KEYS) + 1)
        ),
    )
    most_specific = candidates.groupBy(*GROUP_KEYS, "rule").agg(
        F.max("quartiles").alias("quartiles")
    )
    q1 = F.col("quartiles.lower")
    q3 = F.col("quartiles.upper")
    min_spreads = F.create_map(
        *(F.lit(item) for rule in rules for item in (rule.name, float(rule.min_spread)))
    )
    margin = iqr_multiplier * F.greatest(q3 - q1, min_spreads[F.col("rule")])
    rule_bounds = F.struct(
        "rule", F.struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))
    )
    return most_specific.groupBy(*GROUP_KEYS).agg(
        F.map_from_entries(F.collect_list(rule_bounds)).alias("fences")
    )


def apply_thresholds(
    text_counts: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Join documents to their group's thresholds and add the rule results.

    Only the base rule applies to groups without thresholds. Spark broadcasts materialised thresholds if they are
    small, and otherwise splits the skewed partition of a large source.
    """

    def get_name_if_failed(rule: QualityRule) -> Column:
        bounds = F.col("fences")[rule.name]
        too_low = (rule.value() < bounds["low"]) & F.lit(rule.has_floor)
        return F.when(too_low | (rule.value() > bounds["high"]), rule.name)

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    group_thresholds = thresholds.select(F.struct(*GROUP_KEYS).alias("group"), "fences")
    return (
        text_counts.select("doc_id", *COUNT_COLUMNS, *GROUP_KEYS)
        .join(group_thresholds, F.struct(*GROUP_KEYS) == F.col("group"), "left")
        .withColumns(
            {
                "base_failed": base_failed,
                "failed_rules": F.array_compact(
                    F.array(*map(get_name_if_failed, rules))
                ),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("group", "fences")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting keeps this O(n log n) for any length.

    Only windows with a duplicate hash are built as strings and compared.
    """

    def build_window_struct(start: Column) -> Column:
        window = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda total, length: total + length)

    def count_from_hashes(hashes: Column) -> Column:
        # Pack the hash (high bits) and start index (low bits) into a bigint, which sorts much faster than a struct.
        packed = F.transform(
            hashes, lambda value, start: F.shiftleft(value.cast("bigint"), 32) + start
        )
        candidates = _find_duplicate_entries(
            packed, lambda entry: F.shiftright(entry, 32)
        )
        windows = F.transform(
            candidates,
            lambda entry: build_window_struct(
                F.pmod(entry, F.lit(1 << 32)).cast("int")
            ),
        )
        starts = F.sort_array(
            _find_duplicate_entries(windows, lambda entry: entry["window"])["start"]
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            bind(starts, count_covered_words),
        ).otherwise(0)

    return F.when(
        F.size(words) > REPEAT_WINDOW, bind(_window_hashes(words), count_from_hashes)
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Return a 32-bit hash of each sliding window. Each pass combines two hashes, up to doubling the window width."""

    def combine_hashes(hashes: Column, step: int) -> Column:
        left, right = (
            F.slice(hashes, start, F.size(hashes) - step) for start in (1, 1 + step)
        )
        return F.zip_with(
            left,
            right,
            lambda left_hash, right_hash: left_hash.bitwiseXOR(
                F.shiftleft(right_hash, step)
            ),
        )

    hashes, width = F.transform(words, lambda word: F.hash(word)), 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes, width = bind(hashes, partial(combine_hashes, step=step)), width + step
    return hashes


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort primarily by their key."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, i - 1))) | (
                key(entry) == key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, has_duplicate_key)

    return bind(F.sort_array(entries), filter_adjacent_duplicates)
