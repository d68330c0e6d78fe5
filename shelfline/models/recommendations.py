"""Product recommendations for reviewers, using item-based collaborative filtering."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import descending_sort_key
from shelfline.models.training import EvaluationResult
from shelfline.operators.joins import attach
from shelfline.operators.ranking import get_top_n_per_group
from shelfline.operators.running import with_row_number
from shelfline.reviews.neighbours import find_nearest_neighbours
from shelfline.sources.parquet import store
from shelfline.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

_INTERACTION_COLUMNS = ["reviewer_id", "product_id"]


def recommend(
    interactions: DataFrame,
    reviewers: DataFrame,
    size: int = 10,
    n_neighbours: int = 20,
) -> DataFrame:
    """Return the top ``size`` products that each of ``reviewers`` has not yet reviewed.

    Uses item-based nearest neighbours: each reviewed product adds its overlap to the scores of its
    ``n_neighbours`` most similar products. Short lists are padded with popular products, which get
    negative scores.
    """
    history = checkpoint_dataframe(
        attach(interactions, reviewers, ["reviewer_id"], "left_semi").select(
            *_INTERACTION_COLUMNS
        )
    )
    votes = attach(
        history, find_nearest_neighbours(interactions, n_neighbours), ["product_id"]
    ).select(
        "reviewer_id",
        F.col("other_id").alias("product_id"),
        F.col("overlap").alias("vote"),
    )
    scored = (
        votes.unionByName(
            _get_popular_fallbacks(interactions, history, size),
            allowMissingColumns=True,
        )
        .groupBy(*_INTERACTION_COLUMNS)
        .agg(
            F.coalesce(F.round(F.sum("vote"), 9), F.max("filler_score")).alias("score")
        )
        .join(history, _INTERACTION_COLUMNS, "left_anti")
    )
    ranked = get_top_n_per_group(
        scored, ["reviewer_id"], [F.desc("score"), "product_id"], size
    )
    return ranked.select("reviewer_id", "place", "product_id", "score")


def _get_popular_fallbacks(
    interactions: DataFrame, history: DataFrame, size: int
) -> DataFrame:
    """Return the ``size`` most popular products for each reviewer, plus one per product reviewed."""
    popular = with_row_number(
        interactions.groupBy("product_id").count(),
        [],
        [descending_sort_key("count"), "product_id"],
        "rank",
    )
    row_number = F.col("number")
    ranks = F.sequence(
        F.when(row_number == 1, 1).otherwise(row_number + size), row_number + size
    )
    candidate_ranks = with_row_number(
        history, ["reviewer_id"], ["product_id"], "number"
    ).select("reviewer_id", F.explode(ranks).alias("rank"))
    score = (-1 / F.col("count")).alias("filler_score")
    return attach(candidate_ranks, popular, ["rank"]).select(
        *_INTERACTION_COLUMNS, score
    )


def select_holdout_interactions(
    interactions: DataFrame, min_interactions: int = 3
) -> DataFrame:
    """Deterministically sample one interaction per active reviewer for leave-one-out evaluation."""
    interaction_hash = F.crc32(F.concat(*_INTERACTION_COLUMNS).cast("binary"))
    return (
        interactions.groupBy("reviewer_id")
        .agg(
            F.count("*").alias("links"),
            F.max(F.struct(interaction_hash, "product_id")).alias("drawn"),
        )
        .filter(F.col("links") >= min_interactions)
        .select("reviewer_id", "drawn.product_id")
    )


def recommend_to_active_reviewers(
    interactions: DataFrame, output_path: str, size: int = 10, n_neighbours: int = 20
) -> EvaluationResult:
    """Overwrite ``output_path`` with recommendations and report the holdout hit rate.

    The rows chosen by :func:`select_holdout_interactions` are excluded from training.
    """
    interactions = checkpoint_dataframe(interactions)
    holdout_df = checkpoint_dataframe(select_holdout_interactions(interactions))
    train_df = checkpoint_dataframe(
        interactions.join(holdout_df, _INTERACTION_COLUMNS, "left_anti")
    )
    recommendations = store(
        recommend(train_df, holdout_df.select("reviewer_id"), size, n_neighbours),
        output_path,
    )
    hit_rate = F.avg(F.col("place").isNotNull().cast("int")).alias("hidden_found")
    metrics = (
        holdout_df.join(recommendations, _INTERACTION_COLUMNS, "left")
        .agg(hit_rate)
        .first()
        .asDict()
    )
    log.info("recommendations written to %s: %s", output_path, metrics)
    return EvaluationResult(recommendations, metrics)
