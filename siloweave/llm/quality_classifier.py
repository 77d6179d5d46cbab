"""A document quality classifier that combines a text model with host and path priors.

A logistic regression scores each text as a log-likelihood ratio of good to bad (the evidence).
This updates a hierarchical prior: the quality of the document's path is shrunk towards that of its
host, which is shrunk towards the corpus mean. The shrinkage strength at each level is estimated
from the corpus (empirical Bayes), so sites affect the score only to the extent that they differ.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    try_parse_url,
    xxhash64,
)

from siloweave.llm.documents import fill_missing_doc_ids, exclude_documents, text_bytes
from siloweave.llm.quality_rules import measure
from siloweave.llm.tasks import make_scalar_udf
from siloweave.operators.joins import lookup_join, materialize_if_large
from siloweave.storage import materialize

MAX_TRAINING_ROWS = 10_000
TRIGRAM_BITS = 8
L2_PENALTY = 0.02
# Scale up the few shape features so that the L2 penalty affects them less than the trigrams.
SHAPE_SCALE = 4
# Bounds on prior strength: the parent level's pseudo-count, in documents.
STRENGTH_RANGE = (1.0, 1e6)
# Clip the site prior so that the text can always affect the score.
PRIOR_RANGE = (0.001, 0.999)


@dataclass(frozen=True)
class TextModel:
    """Logistic regression weights, and the log odds of a good document in the training set."""

    weights: np.ndarray
    centre: np.ndarray
    prior_log_odds: float

    def evidence(self, text: bytes) -> float:
        """Return the text's contribution to the log odds that the document is good."""
        return float((_extract_features(text) - self.centre) @ self.weights)


def fit_text_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> TextModel:
    """Train the text model on the documents in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_training_rows`` labelled documents are sampled by id hash. Null labels are ignored
    and duplicates are averaged. With no labels, the model gives zero evidence for every text.
    """
    matched_labels = _average_labels(labels).join(docs, "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_training_rows)
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn(
            "features", make_scalar_udf(_extract_features, "array<float>")(text_bytes())
        )
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    targets = examples["label"].to_numpy()
    flat_features = examples["features"].combine_chunks().flatten().to_numpy()
    features = flat_features.reshape(len(targets), len(_extract_features(b""))).astype(
        np.float64
    )
    feature_means = features.sum(axis=0) / max(len(targets), 1)
    feature_means[0] = 0
    prior_log_odds = math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    return TextModel(
        _fit_weights(features - feature_means, targets, prior_log_odds),
        feature_means,
        prior_log_odds,
    )


def score_quality(
    docs: DataFrame,
    model: TextModel,
    host: Column,
    path: Column,
    labels: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, four quality probabilities and a ``kept`` flag for each row.

    ``text_quality`` uses only the text, ``host_quality`` and ``path_quality`` use the site's other
    documents (leave-one-out), and ``quality`` combines them. ``kept`` is ``quality >= threshold``,
    so ties are kept. A document in ``labels`` contributes its label, instead of its text score, to
    the site priors of other documents.

    Null hosts, paths and texts are treated as empty strings. Long texts are not truncated.
    Duplicate rows and rows with null ids each produce their own output row.
    """
    scored = docs.select(
        "doc_id",
        coalesce(host, lit("")).alias("host"),
        coalesce(path, lit("")).alias("path"),
        make_scalar_udf(model.evidence, "double")(text_bytes()).alias("evidence"),
    ).withColumn("text_quality", _sigmoid(col("evidence") + model.prior_log_odds))
    if labels is None:
        scored = scored.withColumn("good", col("text_quality"))
    else:
        scored = scored.join(_average_labels(labels), "doc_id", "left")
        scored = scored.withColumn("good", coalesce("label", "text_quality")).drop(
            "label"
        )
    scored = materialize(scored, "evidence")

    path_stats = scored.groupBy("host", "path").agg(
        expr("double(count(*)) AS path_docs"),
        expr("sum(good) AS path_good"),
        expr("sum(good * good) AS squares"),
    )
    path_stats = materialize(path_stats, "paths")
    host_stats = path_stats.groupBy("host").agg(
        expr("sum(path_docs) AS host_docs"),
        expr("sum(path_good) AS host_good"),
        expr("sum(squares) AS squares"),
        expr("count(*) AS paths"),
        expr("sum(path_good * path_good / path_docs) AS path_squares"),
        expr("sum(path_docs * path_docs) AS path_pairs"),
    )
    corpus_mean, host_strength, path_strength = _estimate_hyperparameters(host_stats)
    site_stats = lookup_join(
        path_stats, host_stats.select("host", "host_docs", "host_good"), ["host"]
    )

    def smoothed_mean(level: str, parent_mean: Column, strength: float) -> Column:
        others_sum = col(f"{level}_good") - col("good")
        others_count = col(f"{level}_docs") - 1
        return (others_sum + strength * parent_mean) / (others_count + strength)

    prior = least(greatest("path_quality", lit(PRIOR_RANGE[0])), lit(PRIOR_RANGE[1]))
    return (
        lookup_join(scored, materialize_if_large(site_stats), ["host", "path"])
        .withColumn(
            "host_quality", smoothed_mean("host", lit(corpus_mean), host_strength)
        )
        .withColumn(
            "path_quality", smoothed_mean("path", col("host_quality"), path_strength)
        )
        .withColumn("quality", _sigmoid(col("evidence") + log(prior / (1 - prior))))
        .withColumn("kept", col("quality") >= threshold)
        .select(
            "doc_id", "text_quality", "host_quality", "path_quality", "quality", "kept"
        )
    )


def drop_low_quality(
    docs: DataFrame,
    model: TextModel,
    host: Column,
    path: Column,
    labels: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the documents that ``score_quality`` keeps, with all their columns.

    Rows without an id are identified by their text. Rows that share an id are kept if any passes.
    """
    scores = score_quality(
        fill_missing_doc_ids(docs), model, host, path, labels, threshold
    )
    keep_flags = scores.groupBy("doc_id").agg(bool_or("kept").alias("kept"))
    return exclude_documents(docs, keep_flags.filter("NOT kept"))


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host and first path segment, or nulls if it is malformed."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return lower(host), regexp_extract(path, "^/([^/]*)", 1)


def _average_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", "quality").dropna()
    return valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))


def _sigmoid(log_odds: Column) -> Column:
    # Round so that floating-point summation order does not affect ties at the threshold.
    return F.round(1 / (1 + exp(-log_odds)), 9)


def _estimate_hyperparameters(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths (document pseudo-counts).

    A nested ANOVA gives the variance between hosts, between the paths of a host and within paths.
    Each prior's strength is the variance below its level divided by the variance at its level.
    """
    terms = {
        "n": "host_docs",
        "good": "host_good",
        "hosts": "1",
        "paths": "paths",
        "squares": "squares",
        "path_squares": "path_squares",
        "host_squares": "host_good * host_good / host_docs",
        "path_pairs": "path_pairs",
        "host_pairs": "host_docs * host_docs",
        "path_sizes": "path_pairs / host_docs",
    }
    total = host_stats.selectExpr(
        *(f"sum({term}) AS {name}" for name, term in terms.items())
    ).first()
    if not total.n:
        return 0.5, STRENGTH_RANGE[1], STRENGTH_RANGE[1]

    def variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares, 0) / dof if dof > 1e-6 else 0.0

    def prior_strength(noise: float, signal: float) -> float:
        is_estimable = signal > 1e-12 and total.n > total.paths
        return float(
            np.clip(noise / signal if is_estimable else math.inf, *STRENGTH_RANGE)
        )

    within_paths = variance(total.squares - total.path_squares, total.n - total.paths)
    between_paths = variance(
        total.path_squares
        - total.host_squares
        - (total.paths - total.hosts) * within_paths,
        total.n - total.path_sizes,
    )
    lower_level_squares = (total.hosts - 1) * within_paths
    lower_level_squares += (
        total.path_sizes - total.path_pairs / total.n
    ) * between_paths
    between_hosts = variance(
        total.host_squares - total.good**2 / total.n - lower_level_squares,
        total.n - total.host_pairs / total.n,
    )
    corpus_mean = (total.good + 1) / (total.n + 2)
    return (
        corpus_mean,
        prior_strength(within_paths + between_paths, between_hosts),
        prior_strength(within_paths, between_paths),
    )


def _extract_features(text: bytes) -> np.ndarray:
    """Return an intercept, text length and shape features, and hashed byte trigram frequencies."""
    stats = measure(text)
    word_ratios = np.divide(
        [1, stats.n_distinct_words, stats.n_repeat_words], stats.n_words + 1
    )
    dup_line_ratio = stats.n_dup_lines / (stats.n_lines + 1)
    char_counts = [
        stats.n_letters,
        stats.n_capitals,
        stats.n_symbols,
        stats.n_exclamations,
    ]
    shape_features = SHAPE_SCALE * np.sqrt(
        [*word_ratios, dup_line_ratio, *np.divide(char_counts, stats.word_chars + 1)]
    )

    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    buckets = trigrams * np.uint32(0x9E3779B1) >> (
        32 - TRIGRAM_BITS
    )  # Fibonacci hashing
    trigram_features = np.sqrt(
        np.bincount(buckets, minlength=2**TRIGRAM_BITS) / (len(buckets) + 1)
    )
    return np.concatenate(
        [[1, math.log1p(stats.n_words) / 10], shape_features, trigram_features],
        dtype=np.float32,
    )


def _fit_weights(
    features: np.ndarray, targets: np.ndarray, offset: float
) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights + offset
        return (
            np.logaddexp(0, log_odds).sum()
            - targets @ log_odds
            + L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = (1 + np.tanh((features @ weights + offset) / 2)) / 2
        gradient = features.T @ (predicted - targets) + L2_PENALTY * weights
        hessian = (features.T * (predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
