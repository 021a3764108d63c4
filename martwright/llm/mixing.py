"""Resample a corpus to target domain weights when documents can belong to multiple domains.

A document with t tokens and domain posteriors p contributes rate * t * p to the expected token counts per domain.
Sampling rates are fitted by accelerated projected gradient descent (Beck and Teboulle, 2009), minimising the
squared error between these counts and their targets, with each term divided by the domain's available tokens.

Each step updates a document's rate by the dot product of its posteriors and a small correction vector. Rates are
therefore never stored: tasks recompute them from the step history and return only the per-domain totals.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import deterministic_uniform, with_struct_fields
from martwright.llm.domains import DomainModel
from martwright.llm.tasks import Batches, map_arrow_partitions, apply_text_udf
from martwright.llm.words import list_array_to_matrix, matrix_to_list_array
from martwright.sources.scratch import materialize

logger = logging.getLogger(__name__)

SMOOTHING_EXPONENT = 0.5
MAX_SAMPLING_RATE = 4.0
TOLERANCE = 1e-3
MAX_STEPS = 60

_RATE_COLUMNS = ("n_tokens", "posteriors", "rate")


@dataclass(frozen=True)
class DescentHistory:
    """Gradient descent steps from a shared initial rate, each stored as (momentum, per-domain correction)."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), self.start)
        for momentum, correction in self.steps:
            lookahead = rates + momentum * (rates - prev_rates)
            prev_rates = rates
            rates = np.clip(lookahead - posteriors @ correction, 0, self.max_rate)
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available, target and expected token counts for each domain."""

    model: DomainModel
    tokens: str | None
    descent: DescentHistory
    available: np.ndarray
    targets: np.ndarray
    expected: np.ndarray


def fit_mixture(
    documents: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    tokens: str | None = None,
    max_rate: float = MAX_SAMPLING_RATE,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] on all documents to split `total_tokens` across domains by `weights`.

    `total_tokens` defaults to the corpus total. `weights` defaults to the square root of each domain's share, which
    upweights small domains. Domains missing from `weights` get weight 0. Word counts are used as token counts unless
    `tokens` names a count column, where null and negative values are treated as 0. If the targets are infeasible,
    logs a warning and returns the closest fit within the rate bounds.
    """
    if weights is not None:
        _validate_weights(weights, model)
    baseline = DescentHistory(1.0, max_rate)
    memberships = materialize(
        _compute_sampling_rates(documents, model, baseline, tokens).select(
            "n_tokens", "posteriors"
        )
    )
    available = _compute_expected_domain_tokens(
        memberships, baseline, len(model.domains)
    )
    if not available.any():
        return Mixture(model, tokens, baseline, available, available, available)

    domain_weights = (
        available**SMOOTHING_EXPONENT
        if weights is None
        else np.array([weights.get(name, 0) for name in model.domains])
    )
    targets = (
        domain_weights
        / domain_weights.sum()
        * (available.sum() if total_tokens is None else total_tokens)
    )
    allowed_error = tolerance * np.maximum(targets, tolerance * targets.sum())
    # Normalising by the available tokens bounds the curvature by 1, so a step size of 1 converges.
    scale = np.maximum(available, 1)

    descent = DescentHistory(min(targets.sum() / available.sum(), max_rate), max_rate)
    totals = prev_totals = descent.start * available
    steps_since_restart = 0
    while len(descent.steps) < max_steps and np.any(
        np.abs(totals - targets) > allowed_error
    ):
        momentum = steps_since_restart / (steps_since_restart + 3)
        correction = (totals + momentum * (totals - prev_totals) - targets) / scale
        descent = replace(descent, steps=(*descent.steps, (momentum, correction)))
        prev_totals = totals
        totals = _compute_expected_domain_tokens(memberships, descent, len(targets))
        has_improved = np.sum((totals - targets) ** 2 / scale) < np.sum(
            (prev_totals - targets) ** 2 / scale
        )
        has_plateaued = np.all(np.abs(totals - prev_totals) <= allowed_error / 100)
        if has_plateaued and not momentum:
            break
        steps_since_restart = (
            steps_since_restart + 1 if has_improved and not has_plateaued else 0
        )
    if np.any(np.abs(totals - targets) > allowed_error):
        logger.warning(
            "The domains %s get %s tokens instead of %s",
            model.domains,
            totals.round(),
            targets.round(),
        )
    return Mixture(model, tokens, descent, available, targets, totals)


def with_sampling_rates(
    documents: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add or replace the n_tokens, posteriors, domain, rate and copies columns.

    `domain` is the most probable domain, with ties going to the first. `copies` is the stochastically rounded rate.
    The random value depends only on the seed and `doc_id` (or the text if the id is null), so duplicate rows get
    the same result. Null and empty texts have no tokens and get the rate for a uniform posterior.
    """
    top_domain_index = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    random_value = deterministic_uniform(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    return (
        _compute_sampling_rates(
            documents, mixture.model, mixture.descent, mixture.tokens
        )
        .withColumn(
            "domain", F.element_at(F.lit(mixture.model.domains), top_domain_index)
        )
        .withColumn("copies", F.floor(F.col("rate") + random_value).cast("int"))
    )


def resample_corpus(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Repeat each row, unchanged, by the number of copies that `with_sampling_rates` assigns to it."""
    required_columns = dict.fromkeys(["doc_id", "text", mixture.tokens or "text"])
    packed = documents.select(
        *required_columns, F.struct(documents.drop("text")["*"]).alias("_others")
    )
    resampled = with_sampling_rates(packed, mixture, seed).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
    )
    return resampled.select("text", "_others.*").to(documents.schema)


def _validate_weights(weights: Mapping[str, float], model: DomainModel) -> None:
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be above 0"
        )
    if unknown_domains := sorted(weights.keys() - set(model.domains)):
        raise ValueError(f"no labelled text has the domains {unknown_domains}")


def _compute_sampling_rates(
    documents: DataFrame,
    model: DomainModel,
    descent: DescentHistory,
    tokens: str | None,
) -> DataFrame:
    """Add n_tokens, posteriors and rate in a single UDF, so each task needs only one Python worker."""
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def compute_batch_rates(texts: pa.Array) -> pa.Array:
        n_words, posteriors = broadcast_model.value.classify(texts)
        rates = descent.rates(posteriors).round(9)
        return pa.StructArray.from_arrays(
            [n_words, matrix_to_list_array(posteriors), rates], _RATE_COLUMNS
        )

    rate_struct = apply_text_udf(
        spark,
        compute_batch_rates,
        "n_tokens bigint, posteriors array<double>, rate double",
    )
    if tokens:
        rate_struct = rate_struct.withField(
            "n_tokens", F.greatest(F.col(tokens).cast("bigint"), F.lit(0))
        )
    return with_struct_fields(documents, rate_struct, _RATE_COLUMNS)


def _compute_expected_domain_tokens(
    memberships: DataFrame, descent: DescentHistory, n_domains: int
) -> np.ndarray:
    """Compute expected tokens per domain at the current rates in one pass, with one vector of partial sums per task."""

    def aggregate_partition(batches: Batches) -> Batches:
        totals = np.zeros(n_domains)
        for batch in batches:
            posteriors = list_array_to_matrix(batch["posteriors"], n_domains)
            totals += (
                descent.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch({"domain": np.arange(n_domains), "tokens": totals})

    partial_totals = map_arrow_partitions(
        memberships, aggregate_partition, "domain bigint, tokens double"
    )
    totals = dict(partial_totals.groupBy("domain").sum("tokens").collect())
    return np.array([totals.get(domain, 0.0) for domain in range(n_domains)])
