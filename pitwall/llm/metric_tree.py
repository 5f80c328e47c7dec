"""Exact top-k inner products by best-first search of M-trees, one tree a shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.vectors import finite, for_each_shard, in_shards

PAGE_ROWS = 256
SHARD_ROWS = 16_000
QUERY_ROWS = 2_000
#: Share of the largest length by which a bound must be worse before it rules a row out, as distances are rounded.
SLACK = 1e-9
NONE = np.iinfo(np.int64).min


class MetricTree:
    """Pages of routing points with covering radii and distances to their parent, over integer vectors.

    One more component, the root of what a vector's squared length lacks to the largest, turns the largest inner
    product into the smallest distance: d(q, x)^2 = |q|^2 + largest - 2 q.x for a query whose extra component is 0.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = (vectors * vectors).sum(axis=1)
        self.largest = int(lengths.max())
        self._points = np.column_stack([vectors, np.sqrt((self.largest - lengths).astype(np.float64))]).astype(np.float64)
        self._random = np.random.default_rng(0)
        self.pages: list[dict] = []
        self.root = self._page(np.arange(len(vectors)), 0)

    def _page(self, rows: np.ndarray, pivot: int) -> int:
        """Make the page for these rows below a routing point; return its number."""
        if len(rows) <= PAGE_ROWS:
            self.pages.append({"rows": rows, "to_parent": self._distances(rows, pivot)})
            return len(self.pages) - 1
        pivots = self._random.choice(rows, min(PAGE_ROWS, -(-2 * len(rows) // PAGE_ROWS)), replace=False)
        # All points have the same length, so the nearest routing point is that with the largest inner product.
        nearest = (self._points[rows] @ self._points[pivots].T).argmax(axis=1)
        parts = [(p, rows[nearest == i]) for i, p in enumerate(pivots) if (nearest == i).any()]
        if max(len(part) for _, part in parts) > 0.9 * len(rows):  # mostly equal points: cut by number
            parts = [(part[0], part) for part in np.array_split(rows, len(pivots))]
        routes = np.array([p for p, _ in parts])
        self.pages.append({
            "rows": routes,
            "to_parent": self._distances(routes, pivot),
            "radii": np.array([self._distances(part, p).max() for p, part in parts]),
            "pages": np.array([self._page(part, p) for p, part in parts]),
        })
        return len(self.pages) - 1

    def _distances(self, rows: np.ndarray, pivot: int) -> np.ndarray:
        return np.linalg.norm(self._points[rows] - self._points[pivot], axis=1)

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's k best rows whose id is not its ``own``: highest score, then smallest id.

        Every query goes through the pages in its own best-first order; queries that open the same page in the same
        round share one matrix product. Missing answers have the score ``NONE``.
        """
        squares = (queries * queries).sum(axis=1)
        exact = np.float64 if max(self.largest, int(squares.max())) < 2**52 else np.int64
        vectors, queries = self.vectors.astype(exact), queries.astype(exact)
        base = (squares + self.largest).astype(np.float64)
        slack = SLACK * np.sqrt(base)
        scores, found = np.full((len(queries), k), NONE), np.full((len(queries), k), NONE)
        farthest = np.full(len(queries), np.inf)
        waiting = np.full((len(queries), len(self.pages)), np.inf)  # least distance to any row of a page not yet opened
        to_pivot = np.zeros_like(waiting)
        waiting[:, self.root], to_pivot[:, self.root] = 0, np.sqrt(np.maximum(base - 2 * (queries @ vectors[0]), 0))
        active = np.arange(len(queries))
        while len(active):
            numbers = waiting[active].argmin(axis=1)
            least = waiting[active, numbers]
            going = (least <= farthest[active]) & (least < np.inf)
            active, numbers = active[going], numbers[going]
            waiting[active, numbers] = np.inf
            order = np.argsort(numbers, kind="stable")
            cuts = np.flatnonzero(np.diff(numbers[order])) + 1
            for group in np.split(order, cuts) if len(order) else []:
                who, number = active[group], numbers[group[0]]
                page, reach = self.pages[number], farthest[who]
                # The distance to the parent rules rows out before theirs is computed.
                apart = np.abs(to_pivot[who, number][:, None] - page["to_parent"])
                needed = np.flatnonzero((apart - page.get("radii", 0.0) <= reach[:, None]).any(axis=0))
                rows = page["rows"][needed]
                products = queries[who] @ vectors[rows].T
                if "pages" in page:
                    distances = np.sqrt(np.maximum(base[who][:, None] - 2 * products, 0))
                    below = np.ix_(who, page["pages"][needed])
                    to_pivot[below], waiting[below] = distances, np.maximum(distances - page["radii"][needed], 0)
                    continue
                able = (products >= scores[who, -1][:, None]) & (own[who][:, None] != ids[rows])
                better = np.flatnonzero(able.any(axis=1))
                if len(better):
                    at, column = np.nonzero(able[better])
                    who = who[better]
                    scores[who], found[who] = best_of_each(
                        np.concatenate([np.repeat(np.arange(len(who)), k), at]),
                        np.concatenate([scores[who].ravel(), products[better][at, column].astype(np.int64)]),
                        np.concatenate([found[who].ravel(), ids[rows[column]]]), k)
                    full = who[scores[who, -1] != NONE]
                    farthest[full] = np.sqrt(np.maximum(base[full] - 2.0 * scores[full, -1], 0)) + slack[full]
        return scores, found


def best_of_each(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best scores and their ids of each group, numbered from 0, each of at least k entries."""
    order = np.lexsort((ids, ~scores, group))
    starts = np.searchsorted(group[order], np.arange(group.max() + 1))
    best = order[starts[:, None] + np.arange(k)]
    return scores[best], ids[best]


def top_inner_products(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k highest inner products of every query with all other vectors.

    Both tables have ``vec_id`` and ``vector``, an array of integers. Ties go to the smaller id; a vector is no answer to
    the query with its own id. Null ids and vectors take no part, and only vectors of equal length are compared.
    Fewer than k answers are given where there are fewer vectors. Rows with equal ids count as one vector with several
    values: an id is answered once for each query id, with the highest score of their values. Vectors with null components take no part either.
    Components below 2**24 keep all sums exact.
    """
    sized = lambda rows: rows.where("vec_id is not null and forall(vector, x -> x is not null)").select("vec_id", "vector", F.size("vector").alias("size"))
    stored = in_shards(sized(vectors), ["size"], "vec_id", shard_rows)
    shards = stored.groupBy("size").agg(F.max("shards").alias("shards"))
    asked = in_shards(sized(queries), ["size"], "vec_id", QUERY_ROWS).withColumnsRenamed(
        {"vec_id": "query_id", "vector": "query", "shard": "block", "shards": "blocks"})
    blocks = asked.groupBy("size").agg(F.max("blocks").alias("blocks"))
    stored = stored.join(blocks, "size").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked = for_each_shard(asked.join(shards, "size"), "shard")

    def search(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tree = MetricTree(np.stack(rows["vector"].to_numpy()).astype(np.int64))
        own, ids = block["query_id"].to_numpy(), rows["vec_id"].to_numpy()
        # So many rows have k different ids, however often an id is repeated.
        enough = (k - 1) * int(np.unique(ids, return_counts=True)[1].max()) + 1
        scores, found = tree.search(np.stack(block["query"].to_numpy()).astype(np.int64), own, ids, enough)
        given = scores != NONE
        return pd.DataFrame({"query_id": np.repeat(own, given.sum(axis=1)), "vec_id": found[given], "score": scores[given]})

    keys = ["size", "shard", "block"]
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: str, scale: int = 256):
    """Each component as floor(scale * x), null for vectors that are null or not finite."""
    return F.when(finite(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
