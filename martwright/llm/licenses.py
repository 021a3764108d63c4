"""License detection by sentence matching (German, Manabe and Inoue, 2010), using only native Spark expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import bind, with_struct_fields
from martwright.llm.license_rules import (
    CATEGORIES,
    LICENSE_FIELD_MARKER,
    LEGAL_STEMS_PATTERN,
    PROPRIETARY,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "UNKNOWN"
LICENSE_COLUMNS = ("sentence_ids", "licenses", "license", "license_category")

# License texts are hard-wrapped and often commented out, so split on punctuation or a line without words.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.)\s|\n[^\p{L}\p{N}\n]*+\n"
_FIELD_LABEL_PATTERN = r"(?m)^[^\p{L}\p{N}\v]*+license[\"* ]*+[:=]"
_LEGAL_TERM_PATTERN = f"(?i){LEGAL_STEMS_PATTERN}"


def scan_licenses(
    documents_df: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Detect the licenses declared in each row's `text`, adding or replacing these columns:

        sentence_ids      IDs of the license-related sentences, in order; UNKNOWN for unrecognized ones
        licenses          the distinct licenses matched by a rule, in order of appearance
        license           the most restrictive license (the first on ties), or null if none matched
        license_category  its category; with no match, 'unknown' if `sentence_ids` is non-empty, otherwise 'none'

    "All rights reserved" also appears in many open-source license headers, so it counts only if no other license
    matches. A license named both with and without a version is listed only in its versioned form. Null and empty
    texts have no licenses. Rows are processed independently, without a shuffle.
    """
    sentence_ids = extract_sentence_ids(F.col("text"), patterns)
    return with_struct_fields(
        documents_df,
        bind(sentence_ids, lambda ids: _summarize_licenses(ids, rules)),
        LICENSE_COLUMNS,
    )


def normalised(sentence: Column) -> Column:
    """Normalize a sentence to lowercase words and numbers joined by single spaces, with standardized spelling.

    All punctuation is removed except decimal points within numbers.
    """
    standardized = F.replace(
        F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens")),
        F.lit("©"),
        F.lit("copyright "),
    )
    with_marker = F.regexp_replace(
        F.translate(standardized, "é", "e"),
        _FIELD_LABEL_PATTERN,
        f"{LICENSE_FIELD_MARKER} ",
    )
    with_or_later = F.regexp_replace(with_marker, r"(?<=\d)\+", " or later")
    return F.array_join(
        F.regexp_extract_all(with_or_later, F.lit(r"[a-z0-9]++(?:(?<=\d)\.\d++)?"), 0),
        " ",
    )


def extract_sentence_ids(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return the IDs of the license-related sentences in `text`, such as MIT_GRANT or GPL_NOTICE-3.

    A sentence that matches several patterns yields an ID for each.
    """

    def match_sentence(sentence: Column) -> Column:
        def match_pattern(order: int, name: str, pattern: str) -> Column:
            whole_word_pattern = f"\\b(?:{pattern})\\b()"
            pos = F.regexp_instr(sentence, F.lit(whole_word_pattern))
            version = F.regexp_replace(
                F.regexp_extract(sentence, whole_word_pattern, 1), "^(?=.)", "-"
            )
            match = F.struct(
                pos.alias("at"),
                F.lit(order).alias("order"),
                F.concat(F.lit(name), version).alias("id"),
            )
            return F.when(sentence.rlike(whole_word_pattern), match)

        matches = F.array(
            *(
                match_pattern(order, *entry)
                for order, entry in enumerate(patterns.items())
            )
        )
        matched_ids = F.sort_array(F.array_compact(matches))["id"]
        return bind(
            matched_ids,
            lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit(UNKNOWN))),
        )

    candidates = F.filter(
        F.split(F.coalesce(text, F.lit("")), _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(_LEGAL_TERM_PATTERN),
    )
    return F.flatten(F.transform(F.transform(candidates, normalised), match_sentence))


def _summarize_licenses(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    def resolve_matches(matches: Column) -> Column:
        non_proprietary = F.filter(
            matches, lambda match: match["rank"] != CATEGORIES.index(PROPRIETARY)
        )
        return bind(
            F.when(F.size(non_proprietary) > 0, non_proprietary).otherwise(matches),
            build_summary,
        )

    def build_summary(matches: Column) -> Column:
        strictest = F.get(
            F.filter(
                matches, lambda match: match["rank"] == F.array_max(matches["rank"])
            ),
            0,
        )
        default_category = F.when(F.size(sentence_ids) > 0, "unknown").otherwise("none")
        category = F.coalesce(
            F.get(F.lit(list(CATEGORIES)), strictest["rank"]), default_category
        )
        values = (sentence_ids, matches["license"], strictest["license"], category)
        return F.struct(
            *(value.alias(name) for name, value in zip(LICENSE_COLUMNS, values))
        )

    return bind(_match_rules(sentence_ids, rules), resolve_matches)


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return an array of (rank, license) structs for the matching rules.

    Each rule replaces its sequence of sentence IDs with a token that encodes the rank and license, e.g. <1MIT>.
    """
    sequence = F.array_join(sentence_ids, " ")
    for rule in rules:
        rule_pattern = " ".join(f"{name}((?:-[\\d.]+)?)" for name in rule.sentences)
        replacement = f"<{CATEGORIES.index(rule.category)}{rule.license.format('$1')}>"
        sequence = F.regexp_replace(
            sequence, f"(?<!\\S){rule_pattern}(?!\\S)", replacement
        )
    with_minor_versions = F.regexp_replace(sequence, r"(-[1-9])(?=>|-or-later)", "$1.0")

    def parse_token(token: Column) -> Column:
        rank = F.substring(token, 1, 1).cast("int")
        name = F.substr(token, F.lit(2))
        return F.struct(rank.alias("rank"), name.alias("license"))

    def keep_most_specific(tokens: Column) -> Column:
        families = F.transform(
            tokens, lambda token: F.regexp_extract(token, r"(.+)-\d\.\d", 1)
        )
        return F.array_except(tokens, families)

    tokens = F.regexp_extract_all(with_minor_versions, F.lit("<([^>]+)>"), 1)
    return F.transform(bind(tokens, keep_most_specific), parse_token)
