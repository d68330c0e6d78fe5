"""Cluster near-duplicates with a chosen-path similarity join (Christiani, Pagh and Sivertsen 2018).

Each tree partitions documents by a MinHash value of their shingle sets, then splits large nodes on
further values selected by the node's path. The collision probability of two sets equals their
Jaccard similarity, so near-duplicates tend to stay in the same node while other documents separate.
Small nodes are compared exhaustively, first on signatures and then on full sets. Multiple
independent trees are used to reach the target recall.

Only connected components are needed, not all pairs, so the cost stays linear even for a huge
cluster. Identical sets are deduplicated before building the trees. Large nodes are first compared
in random blocks; after that, a pair is compared only if it is not already connected.

Shared boilerplate creates large nodes of otherwise unrelated documents. Near-duplicates share a
root MinHash in many trees, and a pair that shares a small node is compared there. Only sets in many
large nodes can therefore still have an undiscovered match, so only those are partitioned further.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm import arrays, corpus, minhash
from shelfline.llm.corpus import KEY_COLUMNS, measured, stored
from shelfline.llm.links import components
from shelfline.operators.joins import attach
from shelfline.operators.unique import get_first_per_key

_SKETCH = "n_shingles long, digest long, roots array<long>, signature binary"
_MEMBER = [*KEY_COLUMNS, "label", "n_shingles", "signature"]
_BLOCKED_NODES = 3


class ChosenPathConfig(NamedTuple):
    """Similarity threshold and tree parameters for near-duplicate detection.

    ``recall`` is the probability of finding a pair exactly at the ``similarity`` threshold that
    stays in large nodes down to ``max_depth``. Recall is higher for all other matching pairs.
    Spark splits a node until it fits in one task (at most ``task_size`` signatures), and that task
    continues splitting it locally.
    """

    similarity: float = 0.75
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_size: int = 512
    max_depth: int = 16
    task_size: int = 50_000

    def branches(self, depth: int) -> int:
        """Return the branching factor at ``depth``; its geometric mean tends to 1 / similarity."""
        path_counts = [
            2 ** math.ceil(-math.log2(self.similarity) * level)
            for level in (depth - 1, depth)
        ]
        return path_counts[1] // path_counts[0]

    def trees(self) -> int:
        """Return the number of trees needed to reach ``recall``."""
        miss_prob = 1 - self.similarity * self.survival()
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    def survival(self) -> float:
        """Return the probability that a pair at the threshold shares a leaf, given a shared root."""
        survival_prob = 1.0
        for depth in range(self.max_depth - 1, 0, -1):
            survival_prob = 1 - (1 - self.similarity * survival_prob) ** self.branches(
                depth
            )
        return survival_prob

    def shared_roots(self) -> int:
        """Return the highest threshold on a pair's shared roots that still meets ``recall``."""
        n_trees = self.trees()
        collision_prob = self.similarity
        cumulative_recall = 0.0
        for n_roots in range(n_trees, 1, -1):
            outcome_log_prob = n_roots * math.log(collision_prob) + (
                n_trees - n_roots
            ) * math.log1p(-collision_prob)
            binomial_prob = math.exp(
                math.log(math.comb(n_trees, n_roots)) + outcome_log_prob
            )
            cumulative_recall += binomial_prob * (1 - (1 - self.survival()) ** n_roots)
            if cumulative_recall >= self.recall:
                return n_roots
        return 1


def group_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster documents whose word shingle sets meet the Jaccard similarity threshold.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with too few words becomes a
    single shingle. Adds or replaces ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in
    the connected component) and ``kept`` (whether ``component_id`` equals ``doc_id``).

    Null texts and texts without words match nothing; long texts are not truncated. Rows with the
    same id get the same component and ``kept`` value, regardless of their text. Rows with a null
    id are kept and have no component.
    """
    sketch_fn = partial(minhash.sketch, size=config.shingle_words, trees=config.trees())
    sketches = corpus.select_keyed_texts(docs).withColumns(
        corpus.compute_arrow_columns(sketch_fn, _SKETCH, F.col("text"))
    )
    sketches = stored(sketches.drop("text"), "sketches")

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    valid_sketches = valid_sketches.withColumn(
        "check", F.xxhash64("n_shingles", "roots")
    )
    dedup_keys = ["digest", "check"]
    unique_sets = stored(
        get_first_per_key(
            valid_sketches, dedup_keys, KEY_COLUMNS, last_id=F.max("doc_id")
        ),
        "sets",
    )
    duplicated_sets = unique_sets.filter("doc_id < last_id").select(
        *dedup_keys, F.col("doc_id").alias("other")
    )
    exact_edges = attach(valid_sketches, duplicated_sets, dedup_keys).select(
        "doc_id", "other"
    )

    similarity_edges = _find_similarity_edges(
        unique_sets, corpus.select_texts_with_id(docs), config
    )
    clusters = components(reduce(DataFrame.union, similarity_edges, exact_edges))
    results = (
        sketches.select(*KEY_COLUMNS, "n_shingles")
        .distinct()
        .join(clusters, "doc_id", "left")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        component = F.coalesce(result["component_id"], result["doc_id"])
        return {
            "n_shingles": result["n_shingles"],
            "component_id": component,
            "kept": component.eqNullSafe(result["doc_id"]),
        }

    return corpus.join_doc_results(docs, results, build_output_columns)


def _find_similarity_edges(
    unique_sets: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> list[DataFrame]:
    """Return verified edges that connect all similar sets sharing a leaf in any tree."""
    members = stored(_assign_root_nodes(unique_sets, config), "nodes")
    large_nodes = members.filter("is_large")
    # A set's few largest nodes are enough to connect it to its cluster; the rest are handled below.
    leaves = members.filter(~F.col("is_large") | (F.col("place") <= _BLOCKED_NODES))
    block = F.pmod(
        F.xxhash64("node", "variant"), F.ceil(F.col("size") / config.leaf_size)
    )
    leaves = leaves.select("variant", F.xxhash64("node", block).alias("node"))
    member_sketches = unique_sets.withColumn("label", F.col("doc_id")).select(*_MEMBER)
    leaves = leaves.join(member_sketches, "variant").withColumn(
        "depth", F.lit(config.max_depth)
    )
    edges = _compare_leaf_members(leaves, texts, config)
    if large_nodes.isEmpty():
        return [edges]

    labeled = member_sketches.join(components(edges), "doc_id", "left")
    labeled = labeled.withColumn("label", F.coalesce("component_id", "label"))
    frontier = large_nodes.join(labeled, "variant").select("node", *_MEMBER)
    remaining = _descend(
        frontier, corpus.plan_shards(large_nodes, config.task_size)[1], config
    )
    return [edges, _compare_leaf_members(remaining, texts, config)]


def _assign_root_nodes(unique_sets: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Assign each set to root nodes that may hold a match, ranked largest first in ``place``."""
    nodes = F.transform("roots", lambda root_hash, tree: F.xxhash64(tree, root_hash))
    assignments = unique_sets.select("variant", F.explode(nodes).alias("node"))
    node_sizes = (
        assignments.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
    )
    node_sizes = node_sizes.withColumn("is_large", F.col("size") > config.leaf_size)

    rank_window = Window.partitionBy("variant").orderBy(F.desc("size"), "node")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_large = F.count_if("is_large").over(full_window)
    n_shared = F.count("*").over(full_window)
    n_usable = F.when(F.col("is_large"), n_large).otherwise(n_shared)
    return (
        attach(assignments, node_sizes, ["node"])
        .withColumns({"place": F.row_number().over(rank_window), "usable": n_usable})
        .filter(F.col("usable") >= config.shared_roots())
        .drop("usable")
    )


def _descend(
    frontier: DataFrame, rows_per_task: int, config: ChosenPathConfig
) -> DataFrame:
    """Split nodes larger than ``rows_per_task`` and return the resulting nodes with their depth.

    Splitting stops when a node is fully connected or has few members outside its largest component.
    """
    terminal_nodes, task_nodes = [], []
    for depth in range(1, config.max_depth + 1):
        node_stats = (
            frontier.groupBy("node", "label")
            .count()
            .groupBy("node")
            .agg(
                F.sum("count").alias("size"),
                F.max(F.struct("count", "label")).alias("main"),
            )
            .filter("size > main.count")
        )
        nodes = stored(attach(frontier, node_stats, ["node"]), "frontier")
        is_terminal = (F.expr("size - main.count") <= config.leaf_size) | (
            depth == config.max_depth
        )
        fits_task = F.col("size") <= rows_per_task
        terminal_nodes.append(nodes.filter(is_terminal))
        task_nodes.append(
            nodes.filter(~is_terminal & fits_task).select(
                "node", *_MEMBER, F.lit(depth)
            )
        )
        if (oversized_nodes := nodes.filter(~is_terminal & ~fits_task)).isEmpty():
            break
        children = F.array(*map(_child_node, range(config.branches(depth))))
        frontier = oversized_nodes.select(F.explode(children).alias("node"), *_MEMBER)
    leaves = _build_leaf_blocks(
        reduce(DataFrame.union, terminal_nodes), config.leaf_size
    )
    return reduce(
        DataFrame.union, task_nodes, leaves.withColumn("depth", F.lit(config.max_depth))
    )


def _child_node(branch: int) -> Column:
    """Return a member's child node id, using the MinHash value its node selects for ``branch``."""
    hash_idx = F.pmod(F.hash("node", F.lit(branch)), F.lit(minhash.SIGNATURE_LENGTH))
    return F.xxhash64(
        "node", F.lit(branch), F.substring("signature", 2 * hash_idx + 1, 2)
    )


def _build_leaf_blocks(terminal_nodes: DataFrame, leaf_size: int) -> DataFrame:
    """Build leaves that pair each member outside its node's largest component with all others.

    The leaves form a grid with one row per block of outside members and one column per block of
    all members. Nodes dominated by the same large component share a grid, which avoids reading
    that component once per tree.
    """
    grid = F.when(F.col("main.count") > leaf_size, F.col("main.label")).otherwise(
        F.col("node")
    )
    is_outside = F.expr("label != main.label").alias("outside")
    members = stored(
        terminal_nodes.select(grid.alias("grid"), is_outside, *_MEMBER).distinct(),
        "grids",
    )
    shapes = members.groupBy("grid").agg(
        F.ceil(F.count_if("outside") / leaf_size).alias("rows"),
        F.ceil(F.count("*") / leaf_size).alias("columns"),
    )

    def cells_along(axis: str) -> Column:
        def cell_id(index: Column) -> Column:
            coordinates = {
                name: F.pmod("variant", name) for name in ("rows", "columns")
            }
            return F.xxhash64("grid", *{**coordinates, axis: index}.values())

        return F.transform(F.sequence(F.lit(0), F.col(axis) - 1), cell_id)

    cells = F.when(
        F.col("outside"), F.array_union(cells_along("rows"), cells_along("columns"))
    )
    cells = cells.otherwise(cells_along("rows"))
    return attach(members, shapes, ["grid"]).select(
        F.explode(cells).alias("node"), *_MEMBER
    )


def _compare_leaf_members(
    nodes: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Compare all pairs within each leaf. Leaves repeated across trees are compared only once."""
    path = F.when(F.col("depth") < config.max_depth, F.col("node"))
    node_members = (
        nodes.groupBy("node", "depth")
        .agg(F.sort_array(F.collect_list(F.struct(*_MEMBER))).alias("members"))
        .select("members", "depth", path.alias("path"))
        .filter(F.size("members") > 1)
        .distinct()
    )
    branches = [config.branches(depth) for depth in range(1, config.max_depth)]
    screen = partial(
        _screen_candidates,
        similarity=config.similarity,
        branches=branches,
        leaf_size=config.leaf_size,
    )
    candidates = node_members.mapInArrow(
        screen, "doc_id long, variant long, group long"
    )
    candidates = stored(
        candidates.groupBy(*KEY_COLUMNS).agg(F.collect_set("group").alias("groups")),
        "plausible",
    )
    groups = (
        attach(texts, measured(candidates), KEY_COLUMNS)
        .select("doc_id", "text", F.explode("groups").alias("group"))
        .groupBy("group")
        .agg(F.collect_set(F.struct("doc_id", "text")).alias("members"))
    )
    verify = partial(
        _verify_candidates, size=config.shingle_words, similarity=config.similarity
    )
    return stored(groups.mapInArrow(verify, "doc_id long, other long"), "links")


def _flatten_members(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    bounds = arrays.sizes_to_bounds(pc.list_value_length(batch["members"]).to_numpy())
    return pa.RecordBatch.from_struct_array(batch["members"].flatten()), bounds


def _screen_candidates(
    batches: Iterator[pa.RecordBatch],
    similarity: float,
    branches: list[int],
    leaf_size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield members of groups that need exact comparison. A group's id is a hash of its members."""
    for batch in batches:
        members, bounds = _flatten_members(batch)
        signatures = (
            arrays.flatten_bytes(members["signature"])[0]
            .view("<u2")
            .reshape(-1, minhash.SIGNATURE_LENGTH)
        )
        labels = members["label"].to_numpy()
        sizes = members["n_shingles"].to_numpy()
        groups = []
        for (start, end), node in zip(
            pairwise(bounds), batch.drop_columns("members").to_pylist()
        ):
            rows = np.arange(start, end)
            leaves = [rows]
            if remaining_branches := branches[node["depth"] - 1 :]:
                local_indices = minhash.iter_leaves(
                    signatures[rows],
                    labels[rows],
                    node["path"],
                    remaining_branches,
                    leaf_size,
                )
                leaves = map(rows.take, local_indices)
            for leaf in leaves:
                local_indices = minhash.iter_candidate_groups(
                    signatures[leaf], labels[leaf], sizes[leaf], similarity
                )
                groups += map(leaf.take, local_indices)
        if groups:
            candidates = members.select(KEY_COLUMNS).take(np.concatenate(groups))
            group_bounds = arrays.sizes_to_bounds([len(group) for group in groups])
            group_ids = arrays.digests(
                candidates["variant"].to_numpy(), group_bounds[:-1], group_bounds[1:]
            )
            yield candidates.append_column(
                "group", np.repeat(group_ids.view(np.int64), np.diff(group_bounds))
            )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], size: int, similarity: float
) -> Iterator[pa.RecordBatch]:
    """Cluster each candidate group by exact Jaccard similarity.

    Yields an edge from each member to the first member of its cluster.
    """
    for members, bounds in map(_flatten_members, batches):
        ids = members["doc_id"].to_numpy()
        texts = members["text"]
        group_bytes = np.diff(
            arrays.sizes_to_bounds(pc.binary_length(texts).to_numpy())[bounds]
        )
        representative_ids = []
        for chunk in arrays.chunk_slices(group_bytes):
            group_bounds = bounds[chunk.start : chunk.stop + 1]
            shingles, set_bounds = minhash.build_shingle_sets(
                texts[group_bounds[0] : group_bounds[-1]], size
            )
            for start, end in pairwise(group_bounds):
                offsets = set_bounds[
                    start - group_bounds[0] : end - group_bounds[0] + 1
                ]
                labels = minhash.cluster_similar_sets(
                    shingles[offsets[0] : offsets[-1]], offsets - offsets[0], similarity
                )
                representative_ids.append(ids[start + labels])
        yield pa.record_batch(
            {"doc_id": ids, "other": np.concatenate(representative_ids)}
        )
