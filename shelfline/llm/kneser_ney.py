"""Two interpolated Kneser-Ney bigram models with a shared backoff distribution.

For class ``c``, with discount ``D``::

    P_c(w | h) = max(count_c(h w) - D, 0) / count_c(h)  +  backoff_c(h) * P_c(w)
    P_c(w)     = max(contexts_c(w) - D, 0) / total_c    +  backoff_c    * P(w)
    P(w)       ~ contexts_0(w) + contexts_1(w) + 1

Only discriminative n-grams get an explicit term. All other counts go into the backoff weight, so
a rare n-gram is equally likely under both classes instead of adding noise. As in revised Kneser
pruning (Siivola, Hirsimäki and Virpioja 2007), ``contexts(w)`` counts each retained bigram
once and each pruned bigram once per occurrence.

Counts and models are DataFrames with one column per class, so they scale to any vocabulary size.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.corpus import measured, stored
from shelfline.operators.joins import attach

CLASSES = ["ordinary", "toxic"]
BIGRAM = ["token", "next"]
#: Sentinel tokens for end of text and for out-of-vocabulary tokens.
END, UNSEEN = 0, -1

_BROADCAST_TOKENS = 500_000
# Quantization step. Sums of its multiples are exact, so they do not depend on row order.
_GRAIN = 2.0**-30


class ClassModels(NamedTuple):
    """Additive terms of a text's log-likelihood under each class.

    Each token contributes ``unseen`` plus its term from ``frequent`` or ``rare``. ``frequent`` is
    small enough to broadcast. Each discriminative bigram contributes its term from ``bigrams``.
    """

    unseen: dict[str, float]
    frequent: DataFrame
    rare: DataFrame
    bigrams: DataFrame


def fit_class_models(
    tokens: DataFrame, bigrams: DataFrame, discount: float
) -> ClassModels:
    """Fit the models from per-class counts of all tokens and of the discriminative bigrams.

    ``tokens`` must have ``token`` and ``is_telling`` columns and a row for :data:`UNSEEN`.
    """
    log_probs = stored(
        _compute_token_log_probs(tokens, bigrams, discount), "token-logs"
    )
    unseen = (
        log_probs.filter(F.col("token") == UNSEEN).select("unigram.*").first().asDict()
    )

    def token_term(label: str) -> Column:
        return _quantize(
            F.col("unigram")[label] + F.col("backoff")[label] - unseen[label]
        )

    def bigram_term(label: str) -> Column:
        discounted_prob = _apply_discount(F.col(label), discount) / F.greatest(
            F.col("counts")[label], F.lit(1)
        )
        return _quantize(
            F.log1p(
                discounted_prob
                / F.exp(F.col("backoff")[label] + F.col("unigram")[label])
            )
        )

    bigram_df = attach(bigrams, log_probs.drop("unigram"), ["token"])
    bigram_df = attach(
        bigram_df, log_probs.select(F.col("token").alias("next"), "unigram"), ["next"]
    )
    # The last token has no successor, so the END bigram cancels its backoff weight.
    end_terms = log_probs.filter("backoff.ordinary != 0 OR backoff.toxic != 0").select(
        "token",
        F.lit(END),
        *_per_class(lambda label: _quantize(-F.col("backoff")[label])),
    )
    bigram_df = stored(
        bigram_df.select(*BIGRAM, *_per_class(bigram_term)).union(end_terms),
        "bigram-terms",
    )
    is_frequent = _fits_broadcast(log_probs)
    token_dfs = (
        log_probs.filter(condition).select("token", *_per_class(token_term))
        for condition in (is_frequent, ~is_frequent)
    )
    return ClassModels(unseen, *token_dfs, measured(bigram_df))


def compute_log_likelihoods(
    places: DataFrame, key: list[str], models: ClassModels
) -> DataFrame:
    """Return the mean log probability of the (token, next) rows for each ``key`` and class."""

    def add_terms(
        df: DataFrame, terms: DataFrame, join_keys: list[str], join_fn: Callable
    ) -> DataFrame:
        terms = terms.select(*join_keys, F.struct(*CLASSES).alias("terms"))
        matched_terms = F.col("terms")
        occurrences = F.col("n")
        sums = {
            label: F.col(label) + F.zeroifnull(matched_terms[label] * occurrences)
            for label in CLASSES
        }
        return join_fn(df.drop("terms"), terms, join_keys, "left").withColumns(sums)

    scores = places.withColumns({"n": F.lit(1), **dict.fromkeys(CLASSES, F.lit(0.0))})
    scores = add_terms(scores, models.bigrams, BIGRAM, DataFrame.join)
    scores = add_terms(scores, F.broadcast(models.frequent), ["token"], DataFrame.join)
    # Pre-aggregate each text's frequent tokens so that only its remaining tokens are shuffled.
    scores = scores.groupBy(
        *key, F.when(F.isnull("terms"), F.col("token")).alias("token")
    ).agg(F.sum("n").alias("n"), *_per_class(F.sum))
    means = _per_class(lambda label: F.sum(label) / F.sum("n") + models.unseen[label])
    return add_terms(scores, models.rare, ["token"], attach).groupBy(*key).agg(*means)


def _compute_token_log_probs(
    tokens: DataFrame, bigrams: DataFrame, discount: float
) -> DataFrame:
    """Compute the count, log probability and log backoff weight for each token and class."""

    def class_struct(alias: str, value: Callable[[str], Column]) -> Column:
        return F.struct(*_per_class(value)).alias(alias)

    repeat_counts = bigrams.groupBy(F.col("next").alias("token")).agg(
        class_struct("repeats", lambda label: F.sum(_apply_discount(F.col(label), 1)))
    )
    successor_counts = bigrams.groupBy("token").agg(
        class_struct(
            "followed", lambda label: F.sum(_apply_discount(F.col(label), discount))
        )
    )
    token_stats = tokens.join(repeat_counts, "token", "left").join(
        successor_counts, "token", "left"
    )
    contexts = {
        label: F.col(label) - F.zeroifnull(F.col("repeats")[label]) for label in CLASSES
    }
    shared_count = sum(contexts.values()) + 1

    def discounted_count(label: str) -> Column:
        return F.when(
            F.col("is_telling"), _apply_discount(contexts[label], discount)
        ).otherwise(0)

    totals, discounted_totals, shared_total = token_stats.agg(
        class_struct(
            "totals", lambda label: F.greatest(F.sum(contexts[label]), F.lit(1))
        ),
        class_struct("owned", lambda label: F.sum(discounted_count(label))),
        F.sum(shared_count),
    ).first()

    def log_unigram(label: str) -> Column:
        backoff_mass = 1 - discounted_totals[label] / totals[label]
        return F.log(
            discounted_count(label) / totals[label]
            + backoff_mass * shared_count / shared_total
        )

    def log_backoff(label: str) -> Column:
        return F.log1p(
            -F.zeroifnull(F.col("followed")[label]) / F.greatest(label, F.lit(1))
        )

    log_columns = class_struct("unigram", log_unigram), class_struct(
        "backoff", log_backoff
    )
    return token_stats.select("token", class_struct("counts", F.col), *log_columns)


def _fits_broadcast(log_probs: DataFrame) -> Column:
    """Return a predicate that selects the most frequent tokens, within the broadcast limit."""
    magnitude = F.floor(F.log2(1 + sum(F.col("counts")[label] for label in CLASSES)))
    capacity = _BROADCAST_TOKENS
    for bucket, n_tokens in sorted(
        log_probs.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (capacity := capacity - n_tokens) < 0:
            return magnitude > bucket
    return F.lit(True)


def _per_class(value: Callable[[str], Column]) -> list[Column]:
    return [value(label).alias(label) for label in CLASSES]


def _apply_discount(count: Column, discount: float) -> Column:
    return F.greatest(count - discount, F.lit(0))


def _quantize(term: Column) -> Column:
    return F.rint(term / _GRAIN) * _GRAIN
