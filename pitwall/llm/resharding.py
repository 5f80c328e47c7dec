"""Move a corpus to new shards with the fewest bytes moved, by a minimum-cost flow between old and new shards."""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.running_totals import shuffled_order, with_running_total
from pitwall.session import materialize

SEED = 5
ROW_BYTES = 16
FILE_BYTES = 256_000_000


def cheapest_moves(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from old shard i to new shard j; staying (i = j) is free and moving costs one a byte.

    Both lists must have one sum. Solved by successive shortest paths; the network has one node a shard, however
    large the shards are.
    """
    source, sink, first_new = len(sizes) + len(capacities), len(sizes) + len(capacities) + 1, len(sizes)
    room: dict[int, dict[int, int]] = {n: {} for n in range(sink + 1)}
    cost: dict[tuple[int, int], int] = {}

    def connect(a: int, b: int, most: int, price: int) -> None:
        room[a][b], room[b][a], cost[a, b], cost[b, a] = most, 0, price, -price

    for i, size in enumerate(sizes):
        connect(source, i, size, 0)
        for j in range(len(capacities)):
            connect(i, first_new + j, size, int(i != j))
    for j, capacity in enumerate(capacities):
        connect(first_new + j, sink, capacity, 0)
    while True:
        price, came, queue = {source: 0}, {}, deque([source])
        while queue:
            a = queue.popleft()
            for b, left in room[a].items():
                if left and price[a] + cost[a, b] < price.get(b, len(room)):
                    price[b], came[b] = price[a] + cost[a, b], a
                    queue.append(b)
        if sink not in came:
            break
        path = [sink]
        while path[-1] != source:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        amount = min(room[a][b] for a, b in steps)
        for a, b in steps:
            room[a][b] -= amount
            room[b][a] += amount
    return {(i, j): room[first_new + j][i] for i in range(len(sizes)) for j in range(len(capacities)) if room[first_new + j][i]}


def reshard(spark: SparkSession, docs: DataFrame, old_shard: Column, shards: int, path: str,
            doc_id: str = "doc_id", text: str = "text", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Spread ``docs`` evenly by bytes over shards 0 to ``shards`` - 1 and return them as stored, with ``shard``.

    ``old_shard`` names the shard that holds a row today; its names are numbered in sorted order, null as one of its
    own. Each old shard is cut, in a seeded shuffle of its rows, where the cheapest flow says, and a row goes with the
    block that it starts in. Old shards that stay whole as they are keep their rows in place; the others are written to
    ``path``, a new folder, by shard. A row has the bytes of its text and 16 more; null texts have none. Rows that are
    equal in id stay together within an old shard. A column named ``shard`` in the input is replaced.
    """
    named = docs.drop("shard").withColumn("_old", F.coalesce(old_shard.cast("string"), F.lit("")))
    named = named.withColumn("_order", shuffled_order(SEED, doc_id))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
    rows = materialize(named.select("_old", "_order", size.alias("size")), spark, "row-sizes")
    old = [(r["_old"], r["size"]) for r in rows.groupBy("_old").agg(F.sum("size").alias("size")).orderBy("_old").collect()]
    total = sum(size for _, size in old)
    moves = cheapest_moves([size for _, size in old], [total // shards + (j < total % shards) for j in range(shards)])

    blocks, whole = [], []
    for i, (name, size_now) in enumerate(old):
        targets = sorted((j != i, j, amount) for (a, j), amount in moves.items() if a == i)
        if targets == [(False, i, size_now)] and sum(j == i for _, j in moves) == 1:
            whole.append(name)
        start = 0
        for _, j, amount in targets:
            blocks.append((name, start, start + amount, j))
            start += amount
    # One row for each flow between two shards: fewer than old and new shards together.
    plan = F.broadcast(spark.createDataFrame(blocks, "_old string, start long, end long, shard int"))
    begins = with_running_total(rows, ["_old"], "_order", "size", "running").withColumn("begins", F.col("running") - F.col("size"))
    cuts = begins.join(plan, "_old").where("begins >= start and begins < end").groupBy("_old", "shard").agg(F.min("_order").alias("start"))
    cuts = cuts.groupBy("_old").agg(F.sort_array(F.collect_list(F.struct("start", "shard"))).alias("cuts"))

    upto = F.filter("cuts", lambda c: c.start <= F.col("_order"))
    placed = named.join(F.broadcast(cuts), "_old").withColumn("shard", F.element_at(upto, -1).getField("shard"))
    files = F.pmod(F.col("_order.mixed"), F.lit(max(1, total // shards // file_bytes)))
    columns = [c for c in docs.columns if c != "shard"]
    moved = placed.where(~F.col("_old").isin(whole)) if whole else placed
    moved.repartition("shard", files).select(*columns, "shard").write.partitionBy("shard").parquet(path)
    stored = spark.read.schema(moved.select(*columns, "shard").schema).parquet(path)
    return stored.unionByName(placed.where(F.col("_old").isin(whole)).select(*columns, "shard")) if whole else stored


def with_slots(rows: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a seeded shuffle."""
    numbered = rows.withColumn("_one", F.lit(1)).withColumn("_order", shuffled_order(SEED, doc_id))
    numbered = with_running_total(numbered, ["shard"], "_order", "_one", "slot")
    return numbered.withColumn("slot", F.col("slot") - 1).drop("_one", "_order")
