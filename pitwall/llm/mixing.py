"""Mix sources to target weights: budgets flow down a tree of groups, then each source gives a prefix of its epochs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.running_totals import shuffled_order, with_running_total
from pitwall.session import materialize

LEVELS = ("domain", "lang", "source")
UNNAMED = "(none)"


def estimated_tokens(text: Column | str, bytes_per_token: int = 4) -> Column:
    """Tokens of a text by its bytes; a null or empty text has none."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / bytes_per_token).cast("long")


def text_form(text: Column | str) -> Column:
    """A document's domain by its form: ``table`` for lines of cells, else ``prose``."""
    return F.when(F.instr(text, " | ") > 0, "table").otherwise("prose")


def weight_of(level: str, weights: dict[str, dict[str, float]]) -> Column:
    """The given weight of a group at this level; groups without one weigh 1."""
    out = F.lit(1.0)
    for name, weight in weights.get(level, {}).items():
        out = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(supply: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], share: float) -> DataFrame:
    """Tokens that each leaf should give, from ``supply(*levels, available)``, for ``share`` of all that is available.

    A group's budget is dealt to its children by weight. A child that has less than its part gives all it has; the
    rest goes to its siblings by weight, and only what the whole group lacks goes to the group's own siblings, as no
    group is dealt more than its leaves hold. Columns: the levels and ``budget``.
    """
    nodes = supply.agg(F.sum(F.col("available") * share).alias("budget"))
    for depth in range(1, len(levels) + 1):
        above, here = levels[:depth - 1], levels[:depth]
        children = supply.groupBy(*here).agg(F.sum("available").alias("most")).withColumn("weight", weight_of(here[-1], weights))
        children = children.join(nodes, above) if above else children.crossJoin(nodes)
        siblings = Window.partitionBy(*above)
        sooner = siblings.orderBy(F.col("most") / F.col("weight"), here[-1])
        rest = lambda c: F.sum(c).over(sooner.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        spent = F.coalesce(F.sum("most").over(sooner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        level = children.withColumn("rate", (F.col("budget") - spent) / rest("weight"))
        nodes = level.withColumn("rate", F.max("rate").over(siblings)).select(
            *here, F.least(F.col("most").cast("double"), F.col("rate") * F.col("weight")).alias("budget"))
    return nodes


def mix_sources(spark: SparkSession, docs: DataFrame, share: float, weights: dict[str, dict[str, float]] | None = None,
                epochs: int = 4, seed: int = 17, tokens: Column | None = None, levels: dict[str, Column] | None = None,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Choose documents so that the corpus follows target weights: ``(doc_id, *levels, tokens, copies)``.

    ``levels`` are the tree's columns from the root down; null groups are named ``(none)``. ``weights`` are by level and
    group. The mix has ``share`` of what all sources could give in ``epochs`` passes. A source within its budget gives
    whole passes and then the longest prefix of one more seeded shuffle that fits; ``copies`` says how often a
    document is used, and unused ones are left out. Rows with equal ids are used or left out together, apart from those
    that carry the budget's end. Documents without tokens are used with their neighbours in the shuffle.
    """
    levels = levels or {"domain": text_form(text), "lang": F.col("lang"), "source": F.col("source")}
    names = list(levels)
    rows = docs.select(F.col(doc_id).alias("doc_id"), *(F.coalesce(c.cast("string"), F.lit(UNNAMED)).alias(n) for n, c in levels.items()),
                       (estimated_tokens(text) if tokens is None else tokens).alias("tokens"))
    rows = materialize(rows, spark, "mix-rows").withColumn("order", shuffled_order(seed, "doc_id"))
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("total"))
    budgets = leaf_budgets(leaves.withColumn("available", F.col("total") * epochs), names, weights or {}, share)
    passes = F.when(F.col("total") > 0, F.floor(F.col("budget") / F.col("total") + 1e-9)).otherwise(0)
    plan = leaves.join(budgets, names).withColumn("passes", passes.cast("int")).withColumn(
        "left_over", F.col("budget") - F.col("passes") * F.col("total"))
    return (
        with_running_total(rows, names, "order", "tokens", "running").join(plan.select(*names, "passes", "left_over"), names)
        .withColumn("copies", F.col("passes") + (F.col("running") <= F.col("left_over")).cast("int"))
        .where("copies > 0").select("doc_id", *names, "tokens", "copies")
    )
