"""Nearest vectors by inner product, from one small-world graph per shard.

Vectors are dealt to shards by their hash. A shard's graph is built once and
written as flat arrays. Queries then stream past each graph, every shard gives
its best, and the results are merged.

Equal vectors share a node. A node keeps as many of their smallest ids as a
result can hold, which is all that can ever be returned.

Vectors that are null, empty, all zero or hold a null, NaN or infinite
component take no part, neither as queries nor as results. Repeated rows are
rows of their own, but a query never finds its own id.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from forecastflow.llm.small_world import SmallWorld
from forecastflow.llm.storage import stored

SHARD_ROWS = 10_000
SEARCH_WIDTH = 128      # nodes that a search keeps in view
EXACT = 12              # further nodes whose exact score is taken, since the graph rounds to single precision


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_graphs(vectors: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(shard, graph): a searchable file of every shard of ``vectors`` (vec_id, embedding)."""
    copies = W.partitionBy("embedding").orderBy("vec_id")
    kept = stored(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1), "vectors")
    n_shards = kept.where("copy = 1").count() // shard_rows + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(key=[v.tobytes() for v in rows["embedding"]]).sort_values(["key", "copy"])
        first = np.flatnonzero(rows["copy"].to_numpy() == 1)
        world = SmallWorld.of(np.stack(rows["embedding"].iloc[first].to_list()))
        arrays = {"ids": rows["vec_id"].to_numpy(), "first": np.append(first, len(rows)), "points": world.points}
        for depth, (nodes, neighbours) in enumerate(world.layers):
            arrays |= {f"nodes{depth}": nodes, f"neighbours{depth}": neighbours}
        file = io.BytesIO()
        np.savez(file, **arrays)
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "graph": [file.getvalue()]})

    sharded = kept.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(n_shards)).cast("int"))
    return stored(sharded.groupBy("shard").applyInPandas(build, "shard int, graph binary"), "vector-graphs")


def search_graph(graph: dict, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """Query ids, found ids and exact scores of the ``k`` best in one shard."""
    depth = sum(name.startswith("nodes") for name in graph)
    world = SmallWorld(graph["points"], [(graph[f"nodes{i}"], graph[f"neighbours{i}"]) for i in range(depth)])
    nodes = world.search(queries, SEARCH_WIDTH)[:, :k + 1 + EXACT]
    row, place = np.nonzero(nodes >= 0)
    nodes = nodes[row, place]
    scores = (queries[row].astype(np.float64) * world.points[nodes, :-1]).sum(axis=1)
    sizes = graph["first"][nodes + 1] - graph["first"][nodes]
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row, scores = np.repeat(row, sizes), np.repeat(scores, sizes)
    found = graph["ids"][np.repeat(graph["first"][nodes], sizes) + inside]
    other = found != query_ids[row]
    row, scores, found = row[other], scores[other], found[other]
    order = np.lexsort((found, -scores, row))
    row, scores, found = row[order], scores[order], found[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return [query_ids[row[best]], found[best], scores[best]]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of ``vectors`` for every row of ``queries``.

    Both have the columns vec_id (long) and embedding (array of float).
    """
    graphs = build_graphs(vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding"), k, shard_rows)
    shards = graphs.select("shard")
    asked = queries.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    # Every shard sees the graph first, then all queries in turn.
    stream = graphs.select("shard", F.lit(None).cast("long").alias("vec_id"), F.lit(None).cast("array<float>").alias("embedding"), "graph").unionByName(
        asked.join(F.broadcast(shards.agg(F.collect_list("shard").alias("shards")))).select(
            F.explode("shards").alias("shard"), "vec_id", "embedding", F.lit(None).cast("binary").alias("graph")))

    def search(batches):
        graph = None
        for batch in batches:
            files = np.flatnonzero(batch["graph"].is_valid().to_numpy(zero_copy_only=False))
            for start, end in zip([0, *files], [*files, len(batch)]):
                if start < end and batch["graph"][int(start)].is_valid:
                    graph, start = dict(np.load(io.BytesIO(batch["graph"][int(start)].as_py()))), start + 1
                part = batch.slice(start, end - start)
                for at in range(0, len(part), 256):
                    block = part.slice(at, 256)
                    vectors = block["embedding"].flatten().to_numpy().reshape(len(block), -1)
                    yield pa.RecordBatch.from_arrays(
                        list(map(pa.array, search_graph(graph, block["vec_id"].to_numpy(), vectors, k))), names=["query_id", "vec_id", "score"])

    found = stream.repartition("shard").sortWithinPartitions("shard", F.col("graph").isNull()).mapInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, to judge how well embeddings group their items."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
