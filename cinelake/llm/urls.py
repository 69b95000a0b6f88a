"""URL filtering in Spark SQL: explicit rules, with a fallback to logistic regression on hashed character n-grams."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.columns import constant_array, let, null_to_empty
from cinelake.storage import materialize

NGRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An 'allow' or 'block' rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket, followed by the bias."""

    weights: tuple[float, ...]

    def block_probability(self, url: Column | str) -> Column:
        """Return the predicted probability that the URL should be blocked."""
        return 1 / (
            1
            + F.exp(-_margin(_build_features(url, len(self.weights) - 1), self.weights))
        )


def extract_host(url: Column | str) -> Column:
    """Extract the host from the first '://' up to '/', '?' or '#', lowercasing A-Z; empty without '://'."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to '?' or '#'; empty without '://'."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, url_col: str = "url"
) -> DataFrame:
    """Add host, path, rule, verdict and block_probability, overwriting existing columns with those names.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, rule
    is null and the URL is blocked when its predicted probability exceeds 0.5. A null URL or one without
    '://' has an empty host and path. URLs are not truncated, and rows are classified independently
    without a shuffle.
    """
    host = extract_host(url_col)
    path = extract_path(url_col)
    probability = model.block_probability(url_col)
    rule_name = verdict = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        rule_name = rule_name.when(rule.fits(host, path), rule.host + rule.path)
        verdict = verdict.when(rule.fits(host, path), rule.verdict)
    verdict = verdict.when(probability > 0.5, "block").otherwise("allow")
    new_columns = {
        "host": host,
        "path": path,
        "rule": rule_name,
        "verdict": verdict,
        "block_probability": probability,
    }
    return pages.withColumns(new_columns)


def train(
    labelled_urls: DataFrame,
    max_examples: int = 4000,
    buckets: int = 1 << 14,
    l2_penalty: float = 1e-4,
    max_iterations: int = 20,
) -> UrlModel:
    """Fit an L2-regularized logistic regression model to (url, blocked) rows.

    Drops null labels and samples at most `max_examples` distinct rows by hash. Each iteration runs
    one Spark aggregation that returns the gradient, one value per bucket. With no training
    examples all weights are 0, so the model allows every URL.
    """
    valid_examples = (
        labelled_urls.select("url", F.col("blocked").cast("double").alias("label"))
        .dropna(subset="label")
        .distinct()
    )
    sample = valid_examples.orderBy(F.xxhash64("url"), "label").limit(max_examples)
    examples = materialize(
        sample.select("label", _build_features("url", buckets).alias("features")),
        "urls",
    ).coalesce(1)
    n_examples = max(examples.count(), 1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = _loss_and_gradient(examples, weights)
        return (
            loss / n_examples + l2_penalty * (weights @ weights) / 2,
            gradient / n_examples + l2_penalty * weights,
        )

    return UrlModel(
        tuple(
            _minimize_lbfgs(objective, np.zeros(buckets + 1), max_iterations).tolist()
        )
    )


def _build_features(url: Column | str, buckets: int) -> Column:
    """Build sparse (bucket, value) features: host and path n-grams, L2-normalized separately, plus the bias."""
    bias = F.array(F.struct(F.lit(buckets).alias("bucket"), F.lit(1.0).alias("value")))
    return F.concat(
        _hashed_ngrams(extract_host(url), "host", buckets),
        _hashed_ngrams(extract_path(url), "path", buckets),
        bias,
    )


def _hashed_ngrams(text: Column, namespace: str, buckets: int) -> Column:
    def hash_ngrams_of_length(chars: Column, length: int) -> Column:
        start_chars = F.slice(
            chars, 1, F.greatest(F.size(chars) - length + 1, F.lit(0))
        )
        return F.transform(
            start_chars,
            lambda _, i: F.hash(
                F.lit(namespace), *(chars[i + n] for n in range(length))
            ),
        )

    def to_normalized_features(hashes: Column) -> Column:
        value = (1 / F.sqrt(F.size(hashes))).alias("value")
        return F.transform(
            hashes,
            lambda ngram_hash: F.struct(
                F.pmod(ngram_hash, F.lit(buckets)).alias("bucket"), value
            ),
        )

    padded_chars = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
    ngram_hashes = let(
        padded_chars,
        lambda chars: F.concat(
            *(hash_ngrams_of_length(chars, n) for n in NGRAM_LENGTHS)
        ),
    )
    return let(F.array_distinct(ngram_hashes), to_normalized_features)


def _margin(features: Column, weights: Sequence[float]) -> Column:
    weight_array = constant_array(
        [round(weight, 6) or 0 for weight in weights], "double"
    )
    return F.aggregate(
        features,
        F.lit(0.0),
        lambda acc, feature: acc + weight_array[feature["bucket"]] * feature["value"],
    )


def _loss_and_gradient(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the total log loss and its gradient. The bias bucket covers every example, so it holds the total loss."""
    margin, label = F.col("margin"), F.col("label")
    loss = (
        F.log1p(F.exp(-F.abs(margin))) + F.greatest(margin, F.lit(0.0)) - label * margin
    )
    bucket_sums = (
        examples.withColumn("margin", _margin(F.col("features"), weights.tolist()))
        .select(
            loss.alias("loss"),
            (1 / (1 + F.exp(-margin)) - label).alias("error"),
            "features",
        )
        .select("loss", "error", F.inline("features"))
        .groupBy("bucket")
        .agg(F.sum("loss"), F.sum(F.col("error") * F.col("value")))
    )
    totals = np.zeros((2, len(weights)))
    for bucket, *values in bucket_sums.collect():
        totals[:, bucket] = values
    return totals[0, -1], totals[1]


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimize with L-BFGS and backtracking, halving any step that does not decrease the objective."""
    history, step_size = deque(maxlen=8), 1.0
    value, gradient = objective(point)
    for _ in range(max_iterations - 1):
        if np.linalg.norm(gradient) < 1e-4:
            break
        step = -step_size * _newton_direction(gradient, history)
        next_value, next_gradient = objective(point + step)
        if next_value >= value:
            step_size /= 2
            continue
        history.append((step, next_gradient - gradient))
        point = point + step
        value = next_value
        gradient = next_gradient
        step_size = 1.0
    return point


def _newton_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Approximate the inverse Hessian times the gradient by two-loop recursion over (step, gradient delta) pairs."""
    direction, alphas = gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction = direction - alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        direction = direction * (
            step @ gradient_delta / (gradient_delta @ gradient_delta)
        )
    for step, gradient_delta in history:
        direction = direction + step * (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction
