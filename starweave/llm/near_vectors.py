"""Groups of near-duplicate vectors by cosine, found with navigable graphs.

Centres learned from a sample deal every vector to the shards of its nearest centres,
so shards overlap.  Each shard builds a graph; the edge lists that a vector has in
several shards are united, and every vector then searches the graphs of its shards for
all vectors in range.  A sample of vectors is compared with all others to audit how
many links were found; too few, and the search is repeated with more overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.components import connected_components, stored
from starweave.llm.vector_graph import build, in_range
from starweave.llm.vector_search import usable

SHARD_ROWS = 4096  # vectors per centre; a shard of over twice as many is divided
SAMPLE_ROWS = 16_384  # vectors that the centres are learned from
VECTORS_PER_CENTER = 8  # of the sample, at least
OVERLAPS = (2, 8, 32)  # shards that a vector belongs to: the next number if too few links are found
BEAM_PER_SHARD = 24  # so walks get wider, too
AUDITED = 256  # vectors that are compared with all others
LEAST_RECALL = 0.95
SLACK = 1e-4  # searches run in single precision; found pairs are checked in double


def of_length_one(vectors: pd.Series | list) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.stack([np.asarray(v, "f8") for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def sampled(vectors: DataFrame, rows: int, seed: int) -> list:
    """At most `rows` vectors with their ids, those with the lowest hashes."""
    return (vectors.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(rows)
            .select("id", "vector").collect())


def learn_centers(rows: list, count: int, steps: int = 8) -> np.ndarray:
    """At most `count` centres of vectors of one length, by k-means on the sphere."""
    vectors = of_length_one(rows)
    centers = vectors[:max(1, min(count, len(vectors) // VECTORS_PER_CENTER))]
    for _ in range(steps):
        owner = (vectors @ centers.T).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, owner, vectors)
        length = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centers = np.where(length > 0, sums / np.where(length > 0, length, 1), centers)
    return centers


def nearest_shards(vector: Column, centers: dict[int, np.ndarray], overlap: int) -> Column:
    """The numbers of each vector's nearest centres; without centres of its length, 0."""
    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        found = pd.Series([[0]] * len(vectors), dtype=object)
        sizes = vectors.map(len)
        for size in set(sizes) & set(centers):
            at = np.flatnonzero(sizes == size)
            order = np.argsort(-of_length_one(vectors.iloc[at]) @ centers[size].T, axis=1)
            for row, shards in zip(at, order[:, :overlap]):
                found.iat[row] = shards.tolist()
        return found

    return nearest(vector)


def shard_graph(members: pd.DataFrame) -> pd.DataFrame:
    """The edges of every vector of a shard, by id."""
    members = members.sort_values("id", ignore_index=True)
    ids = members["id"].to_numpy()
    edges = build(of_length_one(members["vector"]).astype("f4"))
    return pd.DataFrame({"id": ids, "edges": [ids[e[e < len(ids)]] for e in edges]})


def search_shard(least: float, beam: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Finds the members of a shard within a cosine of `least` of each query, as links a < b."""
    def search(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or members.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        members = members.sort_values("id", ignore_index=True)
        ids, asking = members["id"].to_numpy(), queries["id"].to_numpy()
        edges = np.full((len(ids), members["edges"].map(len).max()), len(ids))
        for row, ends in enumerate(members["edges"]):
            at = np.searchsorted(ids, ends)
            known = ids[np.minimum(at, len(ids) - 1)] == ends
            edges[row, :known.sum()] = at[known]
        vectors, rows = of_length_one(members["vector"]), of_length_one(queries["vector"])
        query, found = in_range(vectors.astype("f4"), edges, rows.astype("f4"), least - SLACK,
                                beam)
        true = np.concatenate([np.einsum("ij,ij->i", rows[query[i:i + 65_536]], vectors[found[i:i + 65_536]])
                               >= least for i in range(0, len(query), 65_536)] or [np.empty(0, bool)])
        a, b = asking[query[true]], ids[found[true]]
        links = pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})
        return links[links["a"] != links["b"]].drop_duplicates()

    return search


def find_links(vectors: DataFrame, centers: dict[int, np.ndarray], overlap: int,
               least: float) -> DataFrame:
    """Links (a, b) between different vectors, found in the shards of their nearest centres."""
    dealt = vectors.select("id", "vector", F.size("vector").alias("size"),
                           F.explode(nearest_shards(F.col("vector"), centers, overlap)).alias("shard"))
    shard = ["size", "shard"]
    parts = dealt.groupBy(*shard).agg(F.ceil(F.count(F.lit(1)) / (2 * SHARD_ROWS)).cast("int").alias("parts"))
    dealt = stored(dealt.join(parts, shard)
                   .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")))
    graphs = (dealt.groupBy(*shard, "part").applyInPandas(shard_graph, "id long, edges array<long>")
              .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")))

    def all_parts(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias(name)

    # A divided shard has its queries divided alike, and each part of them meets each graph.
    members = dealt.join(graphs, "id").select(*shard, "part", all_parts("asking"), "id", "vector", "edges")
    key = [*shard, "part", "asking"]
    queries = (dealt.select(*shard, all_parts("part"), F.col("part").alias("asking"), "id", "vector")
               .toDF(*key, "id", "vector"))
    return stored(queries.groupBy(*key).cogroup(members.groupBy(*key))
                  .applyInPandas(search_shard(least, BEAM_PER_SHARD * overlap), "a long, b long").distinct())


def audit(vectors: DataFrame, links: DataFrame, least: float) -> float:
    """The share of a sample's true links that were found, by comparing it with all vectors."""
    rows = sampled(vectors, AUDITED, seed=1)
    by_size = {size: [r for r in rows if len(r.vector) == size] for size in {len(r.vector) for r in rows}}
    asked = {size: ([r.id for r in some], of_length_one([r.vector for r in some]))
             for size, some in by_size.items()}

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, some in batch.groupby(batch["vector"].map(len)):
                ids, queries = asked.get(size, ([], None))
                if ids:
                    close = (of_length_one(some["vector"]) @ queries.T >= least).sum(axis=0)
                    yield pd.DataFrame({"id": ids, "n": close}, dtype="int64")

    true = vectors.select("vector").mapInPandas(count, "id long, n long").agg(F.sum("n")).first()[0]
    ends = links.select(F.explode(F.array("a", "b")).alias("id"))
    found = ends.where(F.col("id").isin([r.id for r in rows])).count()
    # Every sampled vector also finds itself.
    return found / (true - len(rows)) if true and true > len(rows) else 1.0


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                 least: float = 0.9) -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    Vectors with a cosine of at least `least` are linked.  n_links counts the other
    vectors that one is linked with, copies included; component_id is the smallest id
    that links reach; kept marks the vector of that id.  Vectors that are missing,
    zero or hold missing or infinite components, those without an id and those of
    different lengths link with nothing.  Rows that repeat an id count separately.  Raises if
    the audit still misses too many links with the most overlap.
    """
    one = F.col(vector)
    whole = F.when(usable(one) & F.exists(one, lambda x: x != 0) & F.col(id_column).isNotNull(),
                   F.transform(one, lambda x: x.cast("double")))
    rows = vectors.select(F.col(id_column).alias("row_id"), whole.alias("vector"))
    # Copies of a vector are searched once, under their smallest id.
    distinct = stored(rows.where("vector IS NOT NULL").groupBy("vector")
                      .agg(F.min("row_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    sample = sampled(distinct, SAMPLE_ROWS, seed=0)
    count = -(-distinct.count() // SHARD_ROWS)
    centers = {size: learn_centers([r.vector for r in sample if len(r.vector) == size], count)
               for size in {len(r.vector) for r in sample}}
    for overlap in OVERLAPS:
        links = find_links(distinct, centers, overlap, least)
        recall = audit(distinct, links, least)
        if recall >= LEAST_RECALL:
            break
    else:
        raise RuntimeError(f"only {recall:.0%} of the audited links were found")

    ends = links.union(links.select("b", "a")).toDF("id", "other")
    copies = distinct.select(F.col("id").alias("other"), "copies")
    linked = ends.join(copies, "other").groupBy("id").agg(F.sum("copies").alias("linked"))
    groups = connected_components(links).withColumnRenamed("node", "id")
    found = (distinct.join(linked, "id", "left").join(groups, "id", "left")
             .select("vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(found, "vector", "left")
            .select(F.col("row_id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "row_id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))
