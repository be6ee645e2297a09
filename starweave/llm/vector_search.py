"""Exact top-k search by inner product with two cover trees.

The top level of the trees is spread over the cluster: every vector joins the group of
its nearest centre.  A query searches its own group first.  Its kth score there tells
which other groups, by their centre and radius, can hold a better vector; it is sent
to those alone.  Within a task, a tree of queries meets a tree of vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave import session

LEAF_POINTS = 128
GROUP_VECTORS = 2048  # that a group has on average, unless that takes more than MAX_GROUPS
MAX_GROUPS = 4096  # their centres are sent to every task
QUERY_BLOCK = 4096  # rows that one task searches for, and in
VECTOR_BLOCK = 8192


class Node:
    """Points within `radius` of `center`; a leaf has no children."""

    def __init__(self, points: np.ndarray, vectors: np.ndarray, center: int):
        self.points, self.center = points, vectors[center]
        self.norm = float(np.linalg.norm(self.center))
        self.radius = float(np.sqrt(((vectors[points] - self.center) ** 2).sum(axis=1).max()))
        self.children: list[Node] = []


def cover_tree(vectors: np.ndarray, leaf_points: int = LEAF_POINTS) -> Node:
    """A tree whose every node covers its points from a centre, at half its parent's radius.

    Where that takes so many centres that they wouldn't save comparisons, points
    lie about equally far apart, and the node is divided among a few of them.
    """
    root = Node(np.arange(len(vectors)), vectors, 0)
    open_nodes = [root]
    while open_nodes:
        node = open_nodes.pop()
        if len(node.points) <= leaf_points or not node.radius:
            continue
        most = 2 * (len(node.points) // leaf_points + 1)
        centers = [int(node.points[0])]
        nearest = np.full(len(node.points), np.inf)
        owner = np.zeros(len(node.points), "i8")
        while True:
            distance = np.sqrt(((vectors[node.points] - vectors[centers[-1]]) ** 2).sum(axis=1))
            closer = distance < nearest
            nearest[closer], owner[closer] = distance[closer], len(centers) - 1
            far = int(nearest.argmax())
            if nearest[far] <= node.radius / 2 or len(centers) == most:
                break
            centers.append(int(node.points[far]))
        if len(centers) > 1:
            node.children = [Node(node.points[owner == i], vectors, c)
                             for i, c in enumerate(centers)]
            open_nodes += node.children
    return root


class Search:
    """The k highest inner products of each query; equal ones by lower id.

    `queries` has row, id, vector and least, a score below which nothing is needed;
    `vectors` has row, id and vector.  A query's own row is no candidate.
    """

    def __init__(self, queries: pd.DataFrame, vectors: pd.DataFrame, k: int):
        self.query_rows, self.query_ids = queries["row"].to_numpy(), queries["id"].to_numpy()
        self.rows, self.ids = vectors["row"].to_numpy(), vectors["id"].to_numpy()
        self.queries, self.vectors = (np.stack(f["vector"]).astype("f8") for f in (queries, vectors))
        self.least = queries["least"].to_numpy("f8")
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo("i8").max)

    def needed(self, rows: np.ndarray) -> np.ndarray:
        """The score that a further vector must have to matter to each query."""
        return np.maximum(self.scores[rows, -1], self.least[rows])

    def run(self) -> pd.DataFrame:
        pairs = [(cover_tree(self.queries), cover_tree(self.vectors))]
        while pairs:
            group, node = pairs.pop()
            if self.bound(group, node) < self.needed(group.points).min():
                continue
            if not group.children and not node.children:
                self.compare(group.points, node.points)
            elif node.children and (not group.children or node.radius >= group.radius):
                # The last pair comes next, so the most promising one goes last.
                pairs += [(group, c) for c in sorted(node.children,
                                                     key=lambda c: self.bound(group, c))]
            else:
                pairs += [(child, node) for child in group.children]
        rows, ranks = np.nonzero(np.isfinite(self.scores))
        return pd.DataFrame({"query": self.query_rows[rows], "query_id": self.query_ids[rows],
                             "vec_id": self.found[rows, ranks],
                             "score": self.scores[rows, ranks].astype("i8")})

    @staticmethod
    def bound(group: Node, node: Node) -> float:
        """No inner product between the two nodes' points is higher."""
        return (float(group.center @ node.center) + group.radius * node.norm
                + node.radius * group.norm + group.radius * node.radius) * (1 + 1e-9) + 1

    def compare(self, rows: np.ndarray, points: np.ndarray) -> None:
        scores = self.queries[rows] @ self.vectors[points].T
        scores[self.query_rows[rows][:, None] == self.rows[points]] = -np.inf
        able = (scores >= self.needed(rows)[:, None]).any(axis=0)
        k = self.scores.shape[1]
        scores = np.hstack([self.scores[rows], scores[:, able]])
        ids = np.hstack([self.found[rows],
                         np.broadcast_to(self.ids[points[able]], (len(rows), able.sum()))])
        best = np.lexsort((ids, -scores), axis=-1)[:, :k]
        self.scores[rows] = np.take_along_axis(scores, best, axis=1)
        self.found[rows] = np.take_along_axis(ids, best, axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def by_length(vectors: pd.Series, score: Callable[[int, np.ndarray, np.ndarray], None]) -> None:
    """Call `score` with each length of vector, the places that have it and their vectors."""
    lengths = vectors.map(len).to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        score(int(length), at, np.stack(vectors.iloc[at]).astype("f8"))


def nearest_group(vector: Column, centers: dict[int, np.ndarray]) -> Column:
    """The number of the nearest centre and the distance from it; -1 where no centre is as long."""
    @F.pandas_udf("group int, distance double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        group, distance = np.full(len(vectors), -1, "i4"), np.zeros(len(vectors))

        def score(length: int, at: np.ndarray, points: np.ndarray) -> None:
            if length in centers:
                own = centers[length]
                squares = (own**2).sum(axis=1) - 2 * points @ own.T + (points**2).sum(axis=1)[:, None]
                group[at] = squares.argmin(axis=1)
                distance[at] = np.sqrt(np.maximum(squares.min(axis=1), 0))

        by_length(vectors, score)
        return pd.DataFrame({"group": group, "distance": distance})

    return nearest(vector)


def groups_to_search(vector: Column, own: Column, least: Column, centers: dict[int, np.ndarray],
                     radii: dict[int, np.ndarray]) -> Column:
    """Groups, a query's own aside, that may hold a vector with an inner product of `least` or more."""
    @F.pandas_udf("array<int>")
    def able(vectors: pd.Series, groups: pd.Series, scores: pd.Series) -> pd.Series:
        found = pd.Series([[]] * len(vectors), dtype=object)

        def score(length: int, at: np.ndarray, points: np.ndarray) -> None:
            if length in centers:
                norms = np.sqrt((points**2).sum(axis=1))[:, None]
                bound = (points @ centers[length].T + norms * radii[length]) + 1e-9 * norms * (
                    np.sqrt((centers[length]**2).sum(axis=1)) + np.maximum(radii[length], 0)) + 1
                fits = bound >= scores.to_numpy("f8")[at, None]
                fits &= radii[length] >= 0
                fits[np.arange(len(at)), groups.to_numpy()[at]] = False
                for place, row in zip(at, fits):
                    found.iat[place] = np.flatnonzero(row).tolist()

        by_length(vectors, score)
        return found

    return able(vector, own, least)


def search_groups(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k best vectors of each query in each group that it is sent to.

    Large groups, and large sets of queries for a group, are dealt over several tasks.
    """
    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []}, dtype="i8")
        return Search(left, right, k).run()

    def shares(frame: DataFrame, most: int, name: str) -> DataFrame:
        return frame.groupBy("size", "group").agg(F.ceil(F.count(F.lit(1)) / most).alias(name))

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        return (frame.join(tasks, ["size", "group"])
                .withColumn(own, F.pmod(F.xxhash64("row"), own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))

    tasks = shares(queries, QUERY_BLOCK, "query_block").join(
        shares(vectors, VECTOR_BLOCK, "vector_block"), ["size", "group"])
    keys = ["size", "group", "query_block", "vector_block"]
    return (dealt(queries, "query_block", "vector_block").groupBy(*keys)
            .cogroup(dealt(vectors, "vector_block", "query_block").groupBy(*keys))
            .applyInPandas(search, "query long, query_id long, vec_id long, score long"))


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each row that is a query, itself aside.

    `vectors` has columns id (long) and vector (array of whole numbers whose inner
    products stay below 2^53).  Only vectors of equal length are compared, and rows with
    a NULL id or vector take no part.  Returns query_id, rank from 1, vec_id and score,
    ties by lower vec_id.  Rows are told apart even where they share an id: each is a query
    with a list of its own, and a candidate for the other.
    """
    spark = vectors.sparkSession
    path = session.scratch_path(spark, "vector-groups")
    rows = (vectors.select("id", "vector", F.size("vector").alias("size"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .where("id IS NOT NULL AND vector IS NOT NULL"))
    groups = min(MAX_GROUPS, -(-rows.count() // GROUP_VECTORS))
    chosen: dict[int, set] = {}
    for row in rows.select("vector", "id").orderBy(F.xxhash64("id"), "id").limit(groups).collect():
        chosen.setdefault(len(row.vector), set()).add(tuple(row.vector))
    centers = {length: np.array(sorted(some), "f8").reshape(len(some), length) for length, some in chosen.items()}

    (rows.withColumn("near", nearest_group(F.col("vector"), centers)).select("*", "near.*").drop("near")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/rows"))
    stored = spark.read.parquet(f"{path}/rows")
    radii = {length: np.full(len(own), -1.0) for length, own in centers.items()}  # -1: an empty group
    for row in stored.where(F.col("group") >= 0).groupBy("size", "group").agg(F.max("distance").alias("r")).collect():
        radii[row.size][row.group] = row.r

    # Read anew, as Spark can't tell the two sides of a cogroup apart if they share columns.
    candidates = spark.read.parquet(f"{path}/rows").select("row", "id", "vector", "size", "group")
    queries = stored.where("is_query").select("row", "id", "vector", "size", "group")
    search_groups(queries.withColumn("least", F.lit(float("-inf"))), candidates, k).write.parquet(f"{path}/own")
    own = spark.read.parquet(f"{path}/own")
    kth = (own.groupBy(F.col("query").alias("row")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
           .where(F.col("n") >= k).select("row", F.col("least").cast("double")))
    further = (queries.join(kth, "row", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
               .withColumn("group", F.explode(groups_to_search(F.col("vector"), F.col("group"), F.col("least"),
                                                               centers, radii))))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (own.union(search_groups(further, candidates, k))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
