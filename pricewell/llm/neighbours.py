"""Approximate nearest neighbours through learned partitions.

The neighbour graph of a bounded sample is cut into parts of equal size with
few edges between them. A small classifier learns which part a vector belongs
to. It gives every vector of the table its part, and sends each query to the
most probable ones, where exact cosines rank all vectors. How many it visits
follows from the sample: few in data with clear clusters, most parts in data
that spreads evenly in all directions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.columns import read_table
from pricewell.operators.ranking import top_k_per_group

#: Vectors that the partition is learned from, at most.
SAMPLE = 8192
PARTS = 16
#: Share of the sample's neighbours that must lie in the parts a query visits.
COVERAGE = 0.95
#: Vectors of a part that one task ranks at once, on average.
BLOCK = 16384
_SLACK = 1e-9


def neighbour_graph(vectors: np.ndarray, k: int = 10) -> np.ndarray:
    """The ``k`` most similar other rows of each row of unit ``vectors``."""
    near = []
    for a in range(0, len(vectors), 1024):
        cosines = vectors[a : a + 1024] @ vectors.T
        cosines[np.arange(len(cosines)), a + np.arange(len(cosines))] = -2
        near.append(np.argpartition(-cosines, k, axis=1)[:, :k])
    return np.concatenate(near)


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 60) -> np.ndarray:
    """Cut the graph into ``parts`` (a power of two) of equal size with few edges between them.

    Each cut smooths random values along the edges until they vary slowly over
    the graph, and halves the nodes at the median.
    """
    random, part = np.random.default_rng(5), np.zeros(len(graph), dtype=np.int64)
    for _ in range(parts.bit_length() - 1):
        value = random.normal(size=len(graph))
        inside = part[graph] == part[:, None]
        degree = np.maximum(inside.sum(1), 1)
        for _ in range(rounds):
            pulled = np.where(inside, value[graph], 0)
            pushed = np.bincount(graph[inside], weights=np.repeat(value, graph.shape[1])[inside.ravel()], minlength=len(graph))
            value = value + (pulled.sum(1) + pushed) / (2 * degree)
            for p in range(part.max() + 1):
                own = part == p
                value[own] -= value[own].mean()
                value[own] /= max(value[own].std(), 1e-12)
        upper = np.zeros(len(graph), dtype=np.int64)
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            upper[own[np.argsort(value[own], kind="stable")][len(own) // 2 :]] = 1
        part = 2 * part + upper
    return part


class Router:
    """A classifier with one hidden layer from unit vectors to parts."""

    def __init__(self, vectors: np.ndarray, parts: np.ndarray, count: int, hidden: int = 64, steps: int = 1500):
        random = np.random.default_rng(3)
        self.weights = [
            random.normal(0, vectors.shape[1] ** -0.5, (vectors.shape[1], hidden)) * 3, np.zeros(hidden),
            random.normal(0, hidden**-0.5, (hidden, count)), np.zeros(count),
        ]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        for step in range(1, steps + 1):
            rows = random.integers(0, len(vectors), 256)
            inner = np.tanh(vectors[rows] @ self.weights[0] + self.weights[1])
            error = self._softmax(inner @ self.weights[2] + self.weights[3])
            error[np.arange(len(rows)), parts[rows]] -= 1
            error /= len(rows)
            back = (error @ self.weights[2].T) * (1 - inner**2)
            for i, slope in enumerate((vectors[rows].T @ back, back.sum(0), inner.T @ error, error.sum(0))):
                first, second = moments[i]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                pace = 0.01 * (1 - step / (steps + 1)) / (1 - 0.9**step)
                self.weights[i] = self.weights[i] - pace * first / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(1, keepdims=True))
        return x / x.sum(1, keepdims=True)

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, the most probable first."""
        inner = np.tanh(vectors @ self.weights[0] + self.weights[1])
        return np.argsort(-(inner @ self.weights[2] + self.weights[3]), axis=1, kind="stable")

    def probes(self, vectors: np.ndarray, graph: np.ndarray, coverage: float) -> int:
        """How many parts to visit so that they hold ``coverage`` of the neighbours in ``graph``."""
        ranked = self.rank(vectors)
        turn = np.take_along_axis(np.argsort(ranked, axis=1), ranked[:, 0][graph], axis=1)
        found = np.cumsum(np.bincount(turn.ravel(), minlength=ranked.shape[1])) / turn.size
        return int(np.searchsorted(found, coverage)) + 1


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling first keeps the squares of very large or small values finite.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) with one row per id: no null, zero or non-finite vectors, and one length, the most common.

    Rows without an id take no part. Of different vectors with one id, the smallest stays.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    )
    length = rows.agg(F.mode(F.size("vector"), deterministic=True).alias("n")).first()["n"] or 0
    return rows.where(F.size("vector") == length).groupBy("id").agg(F.min("vector").alias("vector"))


def nearest_neighbours(df: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id_col, score): the ``k`` best found for every row where ``is_query`` (of ``id``) holds.

    ``score`` is the cosine in double precision; ties go to the smaller id.
    See ``usable_vectors`` for the vectors that take part.
    """
    vectors = usable_vectors(df, id_col, vector_col)
    count = vectors.count()
    share = int(min(1.0, SAMPLE / max(count, 1)) * (1 << 30))
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share).select("vector").limit(2 * SAMPLE).toArrow()
    # Small tables are one part, which is searched whole.
    parts = PARTS if sample.num_rows >= 64 * PARTS else 1
    router, probes = None, 1
    if parts > 1:
        units = _unit(_matrix(sample.column("vector")))
        graph = neighbour_graph(units)
        router = Router(units, balanced_parts(graph, parts), parts)
        probes = min(parts, router.probes(units, graph, COVERAGE))
    blocks = -(-count // (BLOCK * parts)) or 1
    # So many groups of queries as keep a group below a block, too.
    groups = -(-probes * count // (BLOCK * parts * parts)) if blocks > parts else 1

    def route(batches, most: int):
        for batch in batches:
            near = np.zeros((batch.num_rows, 1), np.int64)
            if router is not None and batch.num_rows:
                near = router.rank(_unit(_matrix(batch.column("vector"))))[:, :most]
            at = pa.array(np.repeat(np.arange(batch.num_rows), near.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(near.ravel().astype(np.int32)), batch.column("id").take(at), batch.column("vector").take(at)],
                names=["part", "id", "vector"],
            )

    def rank(key: tuple, queries: pa.Table, table: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and table.num_rows:
            ids, rows = table.column("id").to_numpy(), _matrix(table.column("vector"))
            asked, wanted = queries.column("id").to_numpy(), _matrix(queries.column("vector"))
            units, sought = _unit(rows), _unit(wanted)
            for a in range(0, len(asked), 128):
                rough = sought[a : a + 128] @ units.T
                rough[asked[a : a + 128, None] == ids] = -2
                least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for i in range(len(rough)):
                    near = np.flatnonzero(rough[i] >= max(least[i] - _SLACK, -1.5))
                    # The order of additions is the same for all rows, so equal vectors tie.
                    exact = (units[near] * sought[a + i]).sum(1)
                    for j in np.lexsort((ids[near], -exact))[:k]:
                        found.append((int(asked[a + i]), int(ids[near[j]]), float(exact[j])))
        columns = list(zip(*found)) if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "id", "score"])

    def numbers(n: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))

    kind = "part int, id long, vector array<double>"
    block, group = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id"), F.lit(groups))
    indexed = vectors.mapInArrow(lambda b: route(b, 1), kind).select(
        "*", block.alias("block"), F.explode(numbers(groups)).alias("group")
    )
    asked = vectors.where(is_query).mapInArrow(lambda b: route(b, probes), kind).select(
        "*", group.alias("group"), F.explode(numbers(blocks)).alias("block")
    )
    keys = ("part", "block", "group")
    ranked = asked.groupBy(*keys).cogroup(indexed.groupBy(*keys)).applyInArrow(rank, "query_id long, id long, score double")
    best = top_k_per_group(ranked, ["query_id"], [F.col("score").desc(), F.col("id")], k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("id") % 50 == 0)
