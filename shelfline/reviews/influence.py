"""PageRank of products in the shared-reviewer graph."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import attach
from shelfline.workspace import checkpoint_dataframe, materialize_to_parquet

log = logging.getLogger(__name__)


def compute_pagerank(
    links: DataFrame, reset_prob: float = 0.15, tolerance: float = 0.004
) -> DataFrame:
    """Compute each product's PageRank, normalised to a mean of 1.

    The random walk jumps to a random product with probability ``reset_prob``; otherwise it picks
    one of the product's reviewers and then one of that reviewer's products. Scores propagate along
    the product-reviewer links, so no product pairs are generated.

    Every score converges to within a relative error of ``tolerance``. The scores are a
    non-negative linear function of the reset vector, so the bound holds once no absolute residual
    exceeds ``tolerance * reset_prob``.
    """
    if not 0 < reset_prob < 1 or tolerance <= 0:
        raise ValueError("jump must lie between 0 and 1, and tolerance must be above 0")
    reviewer_degrees = links.groupBy("reviewer_id").agg(F.count("*").alias("products"))
    links = materialize_to_parquet(
        attach(links, reviewer_degrees, ["reviewer_id"]), "links"
    )
    # A reviewer of a single product is a self-loop, which needs no join.
    shared_links = links.filter(F.col("products") > 1).drop("products")
    scores = checkpoint_dataframe(
        links.groupBy("product_id")
        .agg(
            F.count("*").alias("reviewer_count"),
            F.count_if(F.col("products") == 1).alias("loops"),
        )
        .withColumns({"influence": F.lit(1.0), "step": F.lit(0.0)})
    )
    for iteration, (momentum, gain) in enumerate(
        _iter_chebyshev_weights(reset_prob), start=1
    ):
        updated_scores = scores.withColumn(
            "influence", F.col("influence") + F.col("step")
        )
        residual = reset_prob + (1 - reset_prob) * F.col("inflow") - F.col("influence")
        scores = checkpoint_dataframe(
            _with_inflow(updated_scores, shared_links)
            .withColumn("step", momentum * F.col("step") + gain * residual)
            .withColumn("error", F.abs(residual) / reset_prob)
        )
        if scores.filter(F.col("error") > tolerance).isEmpty():
            log.info("influence settled after %d passes", iteration)
            break
    return scores.select("product_id", "reviewer_count", "influence")


def _with_inflow(scores: DataFrame, shared_links: DataFrame) -> DataFrame:
    """Add ``inflow``, the total contribution a product receives in one step of the random walk."""
    contribution = F.col("influence") / F.col("reviewer_count")
    reviewer_contributions = (
        attach(
            shared_links,
            scores.select("product_id", contribution.alias("share")),
            ["product_id"],
        )
        .groupBy("reviewer_id")
        .agg(F.avg("share").alias("inflow"))
    )
    state_columns = ["reviewer_count", "loops", "influence", "step"]
    return (
        attach(shared_links, reviewer_contributions, ["reviewer_id"])
        .unionByName(
            scores.withColumn("inflow", contribution * F.col("loops")),
            allowMissingColumns=True,
        )
        .groupBy("product_id")
        .agg(
            F.sum("inflow").alias("inflow"),
            *(F.max(name).alias(name) for name in state_columns)
        )
    )


def _iter_chebyshev_weights(reset_prob: float) -> Iterator[tuple[float, float]]:
    """Yield the weights of the previous step and of the residual for each Chebyshev iteration.

    The walk is reversible and has no negative eigenvalues, so the eigenvalues of the system lie
    between ``reset_prob`` and 1. With a reset probability of 0.15, each iteration then scales the
    error by 0.44 instead of 0.85.
    """
    centre = (1 + reset_prob) / 2
    radius = (1 - reset_prob) / 2
    ratio = radius / centre
    yield 0.0, 1 / centre
    while True:
        previous_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield ratio * previous_ratio, 2 * ratio / radius
