"""Near-duplicate embeddings: small-world graphs in shards find links, exact cosines confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components, merge_labels
from pitwall.llm.small_world import BATCH, build_graph, search_graph
from pitwall.llm.vectors import finite, in_shards
from pitwall.session import materialize

SHARD_ROWS = 16_000
FIRST_BEAM = 64
#: A wider search takes longer than comparing a query with the whole shard.
WIDEST_BEAM = 256
AUDIT_ROWS = 512
AUDIT_RECALL = 0.99
#: Single-precision similarities of the graph may be off by so much; cosines are checked in double precision.
ROUNDING = 1e-5
#: Vectors whose links are counted at a time.
COUNTED_ROWS = 64


def unit(rows: pd.Series) -> np.ndarray:
    vectors = np.array(rows.tolist(), np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fitting_beam(vectors: np.ndarray, layers: list[np.ndarray], threshold: float) -> int:
    """The beam that finds 99 % of the known links of two samples; the number of stored rows if none does.

    One sample is stored vectors with their links to others. The other is made of vectors just within the threshold of
    a stored one, as those of other shards may be, so links are known even where no two stored vectors are linked.
    """
    rows = np.arange(0, len(vectors), max(1, len(vectors) // AUDIT_ROWS))
    own = vectors[rows]
    aside = np.random.default_rng(0).normal(size=own.shape)
    aside -= (aside * own).sum(axis=1, keepdims=True) * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), np.finfo(np.float64).tiny)
    cosine = min(1.0, threshold + ROUNDING)
    samples = []
    for queries in (own, cosine * own + np.sqrt(1 - cosine**2) * aside):
        known = queries @ vectors.T >= threshold
        if queries is own:
            known[np.arange(len(rows)), rows] = False
        samples.append((queries.astype(np.float32), known))
    single, beam = vectors.astype(np.float32), FIRST_BEAM
    while beam <= min(WIDEST_BEAM, len(vectors) - 1):
        for queries, known in samples:
            ids, near = search_graph(single, layers, queries, beam)
            counted = ~(near >= threshold - ROUNDING).all(axis=1)
            found = np.take_along_axis(known, ids, 1) & (ids >= 0)
            if found[counted].sum() < AUDIT_RECALL * known[counted].sum():
                break
        else:
            return beam
        beam *= 4
    return len(vectors)


def close_rows(stored: tuple[np.ndarray, list[np.ndarray], int], queries: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """Whether each query has a cosine of at least ``threshold`` with each stored row, in blocks with their first query.

    ``stored`` is a shard's vectors, graph and beam. A query whose beam is full of links may have more; it is compared
    with the whole shard, and so are all queries if the beam is as wide as the shard.
    """
    vectors, layers, beam = stored
    single, asked = vectors.astype(np.float32), queries.astype(np.float32)
    for start in range(0, len(queries), BATCH):
        part = queries[start:start + BATCH]
        close, full = np.zeros((len(part), len(vectors)), bool), np.ones(len(part), bool)
        if beam < len(vectors):
            ids, near = search_graph(single, layers, asked[start:start + BATCH], beam)
            likely = near >= threshold - ROUNDING
            full = likely.all(axis=1)
            query, place = np.nonzero(likely & ~full[:, None])
            row = ids[query, place]
            close[query, row] = np.einsum("ed,ed->e", part[query], vectors[row]) >= threshold
        if full.any():
            close[full] = part[full] @ vectors.T >= threshold
        yield start, close


def links_between(left: tuple, right: tuple, threshold: float) -> np.ndarray:
    """Links of each vector of ``left`` to those of ``right`` as packed bits; each is found if either end finds it."""
    links = np.zeros((len(left[0]), -(-len(right[0]) // 8)), np.uint8)

    def add_columns(start: int, close: np.ndarray) -> None:
        bits = np.packbits(close.T, axis=1)
        links[:, start // 8:start // 8 + bits.shape[1]] |= bits

    for start, close in close_rows(right, left[0], threshold):
        links[start:start + len(close)] |= np.packbits(close, axis=1)
        if left is right:
            add_columns(start, close)
    if left is not right:
        for start, close in close_rows(left, right[0], threshold):
            add_columns(start, close)
    return links


def embedding_groups(spark: SparkSession, embeddings: DataFrame, threshold: float = 0.98, shard_rows: int = SHARD_ROWS,
                     vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id)`` for each vector.

    Vectors with equal labels and a cosine of at least ``threshold`` are linked. Null labels and vectors that are null,
    empty, zero or not finite link with nothing, nor do vectors of different lengths. ``component_id`` is the smallest
    id that links reach. Exact copies are searched once. Rows with equal ids count as one vector with several values.
    """
    rows = embeddings.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite("vector") & F.exists("vector", lambda x: x != 0))
    classes = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = materialize(classes.withColumn("size", F.size("vector")), spark, "distinct-vectors")
    group = ["label", "size"]
    sharded = materialize(in_shards(classes, group, "first", shard_rows), spark, "vector-shards")

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("place").reset_index(drop=True)
        vectors = unit(part["vector"])
        layers = build_graph(vectors.astype(np.float32))
        part["links"] = [[layer[i].tolist() for layer in layers if i < len(layer)] for i in range(len(part))]
        return part.assign(place=np.arange(len(part)), beam=fitting_beam(vectors, layers, threshold))

    ordered = sharded.withColumn("place", F.xxhash64(F.lit(1), "first"))
    built = ordered.withColumn("links", F.lit(None).cast("array<array<int>>")).withColumn("beam", F.lit(None).cast("int")).schema
    graphs = materialize(ordered.groupBy(*group, "shard").applyInPandas(build, built), spark, "vector-graphs")

    def graph(part: pd.DataFrame) -> tuple[np.ndarray, list[np.ndarray], int]:
        depth = max(map(len, part["links"]))
        layers = [np.array([np.asarray(x[k]) for x in part["links"] if len(x) > k], np.int64) for k in range(depth)]
        return unit(part["vector"]), layers, int(part["beam"].iloc[0])

    def search(key: tuple, low: pd.DataFrame, high: pd.DataFrame) -> pd.DataFrame:
        within = key[-2] == key[-1]
        if not len(low) or not len(high):
            return pd.DataFrame({"first": [], "found": [], "linked_to": []}, dtype="int64")
        low = low.sort_values("place")
        high = low if within else high.sort_values("place")
        left = graph(low)
        links = links_between(left, left if within else graph(high), threshold)
        nodes, place = np.unique(np.concatenate([low["first"], high["first"]]), return_inverse=True)
        low_node, high_node = place[: len(low)], place[len(low):]
        low_copies, high_copies = low["copies"].to_numpy(), high["copies"].to_numpy()
        found, labels = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for start in range(0, len(low), COUNTED_ROWS):
            i, j = np.nonzero(np.unpackbits(links[start:start + COUNTED_ROWS], axis=1, count=len(high)))
            other = low_node[start + i] != high_node[j]
            i, j = start + i[other], j[other]
            np.add.at(found, low_node[i], high_copies[j])
            if not within:
                np.add.at(found, high_node[j], low_copies[i])
            merge_labels(labels, low_node[i], high_node[j])
        return pd.DataFrame({"first": nodes, "found": found, "linked_to": nodes[labels]})[(found > 0) | (labels != np.arange(len(nodes)))]

    # Every two shards meet once, and each shard meets itself.
    lows = graphs.withColumn("low", F.col("shard")).withColumn("high", F.explode(F.sequence("shard", F.col("shards") - 1)))
    highs = graphs.withColumn("high", F.col("shard")).withColumn("low", F.explode(F.sequence(F.lit(0), "shard")))
    keys = [*group, "low", "high"]
    found = materialize(
        lows.groupBy(*keys).cogroup(highs.groupBy(*keys)).applyInPandas(search, "first long, found long, linked_to long"),
        spark, "vector-links")
    roots = connected_components(spark, found.select(F.col("first").alias("a"), F.col("linked_to").alias("b")))
    grouped = classes.join(roots.toDF("first", "root"), "first", "left").withColumn("root", F.coalesce("root", "first"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    links = found.groupBy("first").agg(F.sum("found").alias("found"))
    summary = grouped.join(smallest, "root").join(links, "first", "left").select(
        "label", "vector", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(summary, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
