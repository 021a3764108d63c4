"""A naive Bayes classifier over hashed word features that estimates each text's domain probabilities."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.sampling import get_distinct_labels, sample_per_label
from martwright.llm.tasks import apply_text_udf
from martwright.llm.words import PUNCTUATION_TABLE, Words, to_list_array, sum_segments

MAX_TRAINING_ROWS = 8_000
NUM_FEATURES = 1 << 16
SMOOTHING = 0.5
UNLABELLED = "unlabelled"


def _hash_features(words: Words) -> np.ndarray:
    return (words.hashes % NUM_FEATURES).astype(np.int32)


@dataclass(frozen=True)
class DomainModel:
    """The domains in alphabetical order, with the log-likelihood of every hashed word in each domain."""

    domains: list[str]
    log_likelihoods: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and posteriors of each full text. A text without words gets a uniform distribution."""
        words = Words.of(texts, PUNCTUATION_TABLE)
        features = _hash_features(words)
        logits = np.column_stack(
            [sum_segments(row[features], words.offsets) for row in self.log_likelihoods]
        )
        # Words are not independent, so divide by sqrt(word count). This avoids overconfidence on mixed-domain texts.
        logits /= np.sqrt(np.maximum(words.counts, 1))[:, None]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return words.counts, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_domain_model(
    labelled_df: DataFrame, label_column: str, max_rows: int = MAX_TRAINING_ROWS
) -> DomainModel:
    """Train a model to predict `label_column` from `text`, on a sample of at most `max_rows` labelled rows.

    If there are no labelled rows, the model has the single domain 'unlabelled'.
    """
    sample_df = sample_per_label(labelled_df, label_column, max_rows)
    domains = get_distinct_labels(sample_df) or [UNLABELLED]

    def extract_features(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, PUNCTUATION_TABLE)
        return to_list_array(_hash_features(words), words.counts)

    domain = (F.array_position(F.lit(domains), F.col("label")) - 1).alias("domain")
    feature = F.explode_outer(
        apply_text_udf(labelled_df.sparkSession, extract_features, "array<int>")
    ).alias("feature")
    count_table = (
        sample_df.select(domain, feature)
        .groupBy("domain", "feature")
        .count()
        .toArrow()
        .drop_null()
    )
    counts = np.zeros((len(domains), NUM_FEATURES))
    counts[count_table["domain"].to_numpy(), count_table["feature"].to_numpy()] = (
        count_table["count"].to_numpy()
    )
    # Scale all domains to the same word count so that smoothing does not penalize small domains.
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    counts = counts / totals * totals.mean() + SMOOTHING
    return DomainModel(domains, np.log(counts / counts.sum(axis=1, keepdims=True)))
