"""Score URLs by the likelihood ratio of character Markov models of rejected and accepted URLs.

Each model predicts a character from up to three preceding ones. Witten-Bell smoothing interpolates
the n-gram orders per context, so longer contexts are weighted by how often they were observed and
rare ones are ignored. URLs are normalised to a 40-symbol alphabet, so a model holds at most 40^4
values (10 MB) regardless of training set size. It can be broadcast, so scoring needs no shuffle.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    exp,
    explode_outer,
    lit,
    pmod,
    regexp_replace,
    translate,
    xxhash64,
)

from pointstream.llm.documents import ascii_lower
from pointstream.plans.checkpoints import scratch_table

MAX_ORDER = 4
MIN_CONTEXT_COUNT = 3
HOLDOUT_MODULUS = 5

# Digits map to 0 and unlisted characters to *. ^ pads the start and $ marks the end.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_?=&%#:*^$"
_BYTE_TO_CODE = bytes(max(ALPHABET.find(chr(byte)), 0) for byte in range(256))

# Resolution of the calibration histogram, in bins per unit of log ratio.
_BINS_PER_NAT = 1_000


@dataclass(frozen=True)
class UrlModel:
    """URL classifier. ``ratios`` holds log P(rejected model) - log P(accepted model) per n-gram."""

    order: int
    ratios: Broadcast = field(repr=False)
    slope: float = 1.0
    intercept: float = 0.0

    def log_ratio(self, url: Column) -> Column:
        """Return the mean log-likelihood ratio per character, or null for a null or empty URL."""
        order, ratios = self.order, self.ratios

        @arrow_udf("double")
        def mean_log_ratio(normalized_urls: pa.Array) -> pa.Array:
            ngram_ids, url_indices = _encode_ngrams(normalized_urls, order)
            n_ngrams = np.bincount(url_indices, minlength=len(normalized_urls))
            totals = np.bincount(
                url_indices, ratios.value[ngram_ids], minlength=len(normalized_urls)
            )
            return pa.array(
                totals / np.maximum(n_ngrams, 1), pa.float64(), mask=n_ngrams <= 1
            )

        return mean_log_ratio(_normalize_url(url, order))

    def risk(self, log_ratio: Column) -> Column:
        """Return the calibrated probability that a URL with this log ratio is rejected."""
        return 1 / (1 + exp(-(self.slope * log_ratio + self.intercept)))


def fit_url_model(
    examples: DataFrame,
    order: int = MAX_ORDER,
    min_context_count: int = MIN_CONTEXT_COUNT,
) -> UrlModel:
    """Train a model on ``url, rejected`` rows, dropping duplicates, nulls and empty URLs.

    One fifth of the URLs, selected by hash, is held out from the n-gram counts and used to
    calibrate the ratio with logistic regression. A class with no examples gets a uniform model,
    and with no examples at all every risk is 0.5.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}, got {order}")
    valid_examples = examples.select("url", "rejected").filter(
        "url != '' AND rejected IS NOT NULL"
    )
    is_holdout = pmod(xxhash64("url"), lit(HOLDOUT_MODULUS)) == 0
    with scratch_table(valid_examples.distinct(), "url-examples") as urls:
        accepted_log_probs, rejected_log_probs = (
            _log_probabilities(counts, min_context_count)
            for counts in _count_ngrams(urls.filter(~is_holdout), order)
        )
        log_ratios = (
            (rejected_log_probs - accepted_log_probs).astype(np.float32).ravel()
        )
        model = UrlModel(
            order, examples.sparkSession.sparkContext.broadcast(log_ratios)
        )
        scored = urls.filter(is_holdout).withColumn(
            "score", model.log_ratio(col("url"))
        )
        score_bin = (F.round(col("score") * _BINS_PER_NAT) / _BINS_PER_NAT).alias(
            "score"
        )
        histogram = scored.groupBy(score_bin, "rejected").count().collect()
    slope, intercept = _calibrate(np.array(sorted(histogram), float).reshape(-1, 3))
    return UrlModel(order, model.ratios, slope, intercept)


def _normalize_url(url: Column, order: int) -> Column:
    """Strip the scheme, map the URL to the model's alphabet, and add start and end markers."""
    stripped = regexp_replace(ascii_lower(coalesce(url, lit(""))), "^[a-z]+://", "")
    normalized = regexp_replace(
        translate(stripped, "123456789", "0" * 9), "[^a-z0./_?=&%#:-]", "*"
    )
    return concat(lit("^" * (order - 1)), normalized, lit("$"))


def _encode_ngrams(
    normalized_urls: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer id of every n-gram of length ``order``, and the index of its URL."""
    symbols = np.frombuffer(
        "".join(normalized_urls.to_pylist()).encode().translate(_BYTE_TO_CODE), np.uint8
    )
    url_indices = np.repeat(
        np.arange(len(normalized_urls)), pc.binary_length(normalized_urls).to_numpy()
    )
    end_positions = np.flatnonzero(symbols != ALPHABET.index("^"))
    ngram_ids = np.zeros(len(end_positions), np.int32)
    for lag in reversed(range(order)):
        ngram_ids = ngram_ids * len(ALPHABET) + symbols[end_positions - lag]
    return ngram_ids, url_indices[end_positions]


def _count_ngrams(examples: DataFrame, order: int) -> np.ndarray:
    """Count the occurrences of each n-gram in accepted and in rejected URLs."""

    @arrow_udf("array<int>")
    def extract_ngram_ids(normalized_urls: pa.Array) -> pa.Array:
        ngram_ids, url_indices = _encode_ngrams(normalized_urls, order)
        offsets = np.searchsorted(
            url_indices, np.arange(len(normalized_urls) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ngram_ids)

    ngram_col = explode_outer(
        extract_ngram_ids(_normalize_url(col("url"), order))
    ).alias("gram")
    labelled_ngrams = examples.select(col("rejected").cast("int"), ngram_col)
    totals = labelled_ngrams.groupBy("rejected", "gram").count().toArrow()
    counts = np.zeros((2, len(ALPHABET) ** order))
    counts[totals["rejected"].to_numpy(), totals["gram"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    return counts.reshape(2, *[len(ALPHABET)] * order)


def _log_probabilities(counts: np.ndarray, min_context_count: int) -> np.ndarray:
    """Return Witten-Bell log probabilities; contexts with more distinct successors back off more."""
    probabilities = np.full(len(ALPHABET), 1 / len(ALPHABET))
    for n_dropped_axes in reversed(range(counts.ndim)):
        ngram_counts = counts.sum(axis=tuple(range(n_dropped_axes)))
        total = ngram_counts.sum(axis=-1, keepdims=True)
        n_distinct = (ngram_counts > 0).sum(axis=-1, keepdims=True)
        interpolated = (ngram_counts + n_distinct * probabilities) / np.maximum(
            total + n_distinct, 1
        )
        probabilities = np.where(
            total >= max(min_context_count, 1), interpolated, probabilities
        )
    return np.log(probabilities)


def _calibrate(histogram: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to ``score, rejected, count`` rows. Soft targets keep the slope finite."""
    scores, rejected, weights = histogram.T
    positives = weights @ rejected
    negatives = weights @ (1 - rejected)
    targets = np.where(
        rejected > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.column_stack([scores, np.ones_like(scores)])

    def loss(params: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ params) - targets * (features @ params)
        )

    params = np.array([1.0, 0.0])
    for _ in range(50):
        risks = np.exp(-np.logaddexp(0, -features @ params))
        hessian = (
            features.T * weights * risks * (1 - risks)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (risks - targets)))
        params = min(
            [params, *(params - step / 2**halvings for halvings in range(12))], key=loss
        )
    return float(params[0]), float(params[1])
