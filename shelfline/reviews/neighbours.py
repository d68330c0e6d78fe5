"""Exact nearest neighbours of each product by shared reviewers, robust to reviewer skew.

Pairing all of a reviewer's products is quadratic, so it is done only for light reviewers, those
with at most ``pair_limit`` products. For heavy reviewers, products are grouped into blocks, each
keyed by a set of reviewers that its products have in common (the ``crowd`` column). If two products
share exactly that set, every other product in the block shares at least as many reviewers, and ties
go to the smaller id. Only a block's smallest ids can therefore reach the top N on that set.
Products that share more reviewers co-occur again when the block is refined by another reviewer, and
refinement continues until a block is small enough to self-join. For the same reason, among products
with identical heavy reviewers only the smallest few ids are searched.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import attach
from shelfline.operators.ranking import get_top_n_per_group
from shelfline.settings import get_shuffle_partitions
from shelfline.workspace import checkpoint_dataframe, materialize_to_parquet

_PAIR = ["product_id", "other_id"]
# Caps the broadcast size. Any product past this limit has under 1/10,000 of all links.
_MAX_POPULAR = 10_000


def find_nearest_neighbours(
    links: DataFrame, size: int = 5, pair_limit: int = 100, list_limit: int = 1000
) -> DataFrame:
    """Find each product's top ``size`` neighbours by shared reviewer count, breaking ties by id.

    ``links`` are distinct pairs of ``product_id`` and ``reviewer_id``. ``overlap`` is the Jaccard
    index of the two sets of reviewers. The two limits affect only performance, never the result.
    """
    links = checkpoint_dataframe(_with_group_size(links, "reviewer_id"))
    products = _index_products(links)

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        shared_count = F.sum("counted") + F.max("listed")
        pairs = candidates.groupBy(*_PAIR).agg(shared_count.alias("shared_reviewers"))
        top_pairs = get_top_n_per_group(
            pairs, ["product_id"], [F.desc("shared_reviewers"), "other_id"], size
        )
        # The top N rows have no hot key, so this join can reuse the ranking's shuffle.
        return top_pairs.join(
            products.toDF("own", "own_reviewers", "product_id"), "product_id"
        )

    candidates = _generate_candidate_pairs(
        links, products, size, pair_limit, list_limit
    )
    neighbours = reduce(
        DataFrame.union,
        map(rank_candidates, _split_candidate_pairs(candidates, products, list_limit)),
    )
    neighbours = attach(
        neighbours, products.toDF("other", "other_reviewers", "other_id"), ["other_id"]
    )
    neighbours = neighbours.withColumns(
        {"product_id": F.col("own"), "other_id": F.col("other")}
    )
    shared_reviewers = F.col("shared_reviewers")
    jaccard = shared_reviewers / (
        F.col("own_reviewers") + F.col("other_reviewers") - shared_reviewers
    )
    return neighbours.select(
        "product_id", "place", "other_id", shared_reviewers, jaccard.alias("overlap")
    )


def _index_products(links: DataFrame) -> DataFrame:
    """Return each ``product_id`` with its ``reviewers`` count and a surrogate key, ``number``.

    The key sorts like the id. Pairs far outnumber links, so they use it instead of the longer id.
    """
    products = (
        links.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").alias("reviewers"))
        .orderBy("product_id")
        .withColumn("number", F.monotonically_increasing_id())
    )
    return materialize_to_parquet(products, "products")


def _split_candidate_pairs(
    candidates: DataFrame, products: DataFrame, list_limit: int
) -> Iterator[DataFrame]:
    """Split candidate pairs into subsets with disjoint ``product_id`` values to isolate hot keys.

    Pairs are repartitioned by product, so one shuffle serves both aggregation and ranking. The
    most reviewed products would skew that shuffle, so their rows are left to be shuffled by pair.
    """
    hot_products = products.filter(F.col("reviewers") > list_limit)
    if not hot_products.isEmpty():
        hot_products = hot_products.orderBy(F.desc("reviewers"), "number").limit(
            _MAX_POPULAR
        )
        hot_products = F.broadcast(
            checkpoint_dataframe(
                hot_products.select(F.col("number").alias("product_id"))
            )
        )
        yield attach(candidates, hot_products, ["product_id"], "left_semi")
        candidates = attach(candidates, hot_products, ["product_id"], "left_anti")
    # Double the partition count because each task holds both partial and final aggregates.
    yield candidates.repartition(
        2 * get_shuffle_partitions(candidates.sparkSession), "product_id"
    )


def _with_group_size(rows: DataFrame, key: str) -> DataFrame:
    return attach(rows, rows.groupBy(key).agg(F.count("*").alias("size")), [key])


def _meet(
    left: DataFrame, right: DataFrame, key: str, counted: bool, once: bool = False
) -> DataFrame:
    """Join ``left`` and ``right`` on ``key`` to generate product pairs, excluding self-pairs.

    A pair's shared reviewer count is its number of ``counted`` rows plus ``listed``, the size of
    the intersection of its heavy reviewer lists. With ``once``, a pair is emitted only for the
    first reviewer in that intersection.
    """
    # Rename the columns on both sides so that a self-join shuffles its input only once.
    left_products = left.select(key, "product_id", "busy_list").toDF(
        "key", "own_id", "own_list"
    )
    right_products = right.select(key, "product_id", "busy_list").toDF(
        "key", "other_id", "other_list"
    )
    shared_reviewers = F.array_intersect("own_list", "other_list")
    shared_count = F.zeroifnull(F.array_size(shared_reviewers))
    return (
        attach(left_products, right_products, ["key"])
        .withColumnRenamed("own_id", "product_id")
        .filter(F.col("product_id") != F.col("other_id"))
        .filter(F.col("key") == F.get(shared_reviewers, 0) if once else F.lit(True))
        .select(
            *_PAIR, F.lit(int(counted)).alias("counted"), shared_count.alias("listed")
        )
    )


def _generate_candidate_pairs(
    links: DataFrame, products: DataFrame, size: int, pair_limit: int, list_limit: int
) -> DataFrame:
    """Generate candidates covering every possible top N pair and all of its shared reviewers.

    Each product's heavy reviewers are stored in ``busy_list``. A product with more than
    ``list_limit`` of them has no list, and is paired with all their products instead. From here
    on, ``product_id`` holds the surrogate key from ``products``.
    """
    is_light = F.col("size").between(2, pair_limit)
    is_heavy = F.col("size") > pair_limit
    reviewer_lists = _build_heavy_reviewer_lists(links.filter(is_heavy), list_limit)
    products = attach(
        products.drop("reviewers"), reviewer_lists, ["product_id"], "left"
    )
    links = attach(links.filter(F.col("size") > 1), products, ["product_id"])
    links = checkpoint_dataframe(
        links.withColumn("product_id", F.col("number")).drop("number")
    )
    light_links = links.filter(is_light)
    heavy_links = links.filter(is_heavy)
    if heavy_links.isEmpty():
        return _meet(light_links, light_links, "reviewer_id", counted=True)

    with_list = heavy_links.filter(F.isnotnull("busy_list"))
    without_list = heavy_links.filter(F.isnull("busy_list"))
    join_inputs = [
        (light_links, light_links),
        (without_list, heavy_links),
        (with_list, without_list),
    ]
    candidates = [
        _meet(left, right, "reviewer_id", counted=True) for left, right in join_inputs
    ]
    return reduce(
        DataFrame.union,
        [*candidates, _get_top_heavy_reviewer_pairs(with_list, size, pair_limit)],
    )


def _build_heavy_reviewer_lists(heavy_links: DataFrame, list_limit: int) -> DataFrame:
    """Collect each product's sorted heavy reviewers, skipping products above ``list_limit``."""
    over_limit = (
        heavy_links.groupBy("product_id").count().filter(F.col("count") > list_limit)
    )
    return (
        attach(heavy_links, over_limit, ["product_id"], "left_anti")
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list("reviewer_id")).alias("busy_list"))
    )


def _get_top_heavy_reviewer_pairs(
    heavy_links: DataFrame, size: int, pair_limit: int
) -> DataFrame:
    """Return each product's top ``size`` pairs by number of shared heavy reviewers.

    Among products with identical reviewer lists, only the first ``size + 1`` ids are searched.
    The rest reuse the neighbours of the last searched id.
    """
    reviewer_lists = heavy_links.filter(F.col("reviewer_id") == F.get("busy_list", 0))
    reviewer_lists = reviewer_lists.select("product_id", "busy_list")
    first_ids = checkpoint_dataframe(
        get_top_n_per_group(reviewer_lists, ["busy_list"], ["product_id"], size + 1)
    )
    search_links = _with_group_size(
        first_ids.select(
            *reviewer_lists.columns, F.explode("busy_list").alias("reviewer_id")
        ),
        "reviewer_id",
    )
    pairing_costs = search_links.groupBy("product_id").agg(
        F.sum("size").alias("pairing_cost")
    )
    search_links = checkpoint_dataframe(
        attach(search_links, pairing_costs, ["product_id"])
    )

    empty_pairs = _meet(
        search_links.limit(0), search_links, "reviewer_id", counted=False
    )
    candidates = reduce(
        DataFrame.union,
        _iter_heavy_reviewer_candidates(search_links, size, pair_limit),
        empty_pairs,
    ).distinct()
    top_pairs = checkpoint_dataframe(
        get_top_n_per_group(
            candidates, ["product_id"], [F.desc("listed"), "other_id"], size
        ).drop("place")
    )
    representative_pairs = first_ids.filter(F.col("place") == size + 1).join(
        top_pairs, "product_id"
    )
    propagated_pairs = attach(
        reviewer_lists,
        representative_pairs.withColumnRenamed("product_id", "model_id"),
        ["busy_list"],
    )
    return top_pairs.union(
        propagated_pairs.filter("product_id > model_id").select(*top_pairs.columns)
    )


def _iter_heavy_reviewer_candidates(
    heavy_links: DataFrame, size: int, pair_limit: int
) -> Iterator[DataFrame]:
    """Yield candidates that include every pair ranking in the top N on heavy reviewers alone."""
    block_members = heavy_links.withColumn("crowd", F.array("reviewer_id")).drop(
        "reviewer_id"
    )
    is_small = F.col("size") <= pair_limit
    while not block_members.isEmpty():
        # A product can be in exponentially many blocks. Once its next step would cost more than
        # a direct join to all its reviewers' products, use that join and prune it from the search.
        step_cost = F.sum(
            F.when(is_small, F.col("size")).otherwise(F.size("busy_list"))
        )
        fallback_ids = checkpoint_dataframe(
            block_members.groupBy("product_id", "pairing_cost")
            .agg(step_cost.alias("step_cost"))
            .filter(F.col("step_cost") > F.col("pairing_cost"))
            .select("product_id")
        )
        if not fallback_ids.isEmpty():
            fallback_links = attach(
                heavy_links, fallback_ids, ["product_id"], "left_semi"
            )
            other_links = attach(heavy_links, fallback_ids, ["product_id"], "left_anti")
            yield _meet(
                fallback_links, heavy_links, "reviewer_id", counted=False, once=True
            )
            yield _meet(
                other_links, fallback_links, "reviewer_id", counted=False, once=True
            )
            block_members = attach(
                block_members, fallback_ids, ["product_id"], "left_anti"
            )

        small_blocks = block_members.filter(is_small)
        large_blocks = block_members.filter(~is_small)
        first_ids = get_top_n_per_group(
            large_blocks, ["crowd"], ["product_id"], size + 1
        ).drop("place")
        yield _meet(
            block_members, small_blocks.unionByName(first_ids), "crowd", counted=False
        )

        refined_members = (
            large_blocks.withColumnRenamed("size", "former_size")
            .withColumn("next_reviewer", F.explode("busy_list"))
            .filter(F.col("next_reviewer") > F.element_at("crowd", -1))
            .withColumn("crowd", F.array_append("crowd", F.col("next_reviewer")))
        )
        # Skip reviewers shared by the whole block, since they do not split it.
        sub_blocks = (
            refined_members.groupBy("crowd", "former_size")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size").between(2, F.col("former_size") - 1))
        )
        next_members = attach(
            refined_members.drop("busy_list"), sub_blocks, ["crowd", "former_size"]
        )
        reviewer_lists = heavy_links.filter(
            F.col("reviewer_id") == F.get("busy_list", 0)
        )
        next_members = attach(
            next_members,
            reviewer_lists.select("product_id", "busy_list"),
            ["product_id"],
        )
        block_members = materialize_to_parquet(
            next_members.select(*block_members.columns), "crowds"
        )
