"""Connected components over a membership relation, without forming pairs.

Members are linked when they share a group (drivers sharing a team-season).
Rather than joining members pairwise, which grows with the square of a
group's size, labels flow through the bipartite member-group graph: a group
takes the smallest label of its members, a member the smallest label of its
groups. Each round then follows every label to its own label (pointer
jumping), which shortens long chains quickly. Rounds repeat until no label
changes, so the result is the exact fixed point whatever the number of rounds.
Each round's labels are written to the shared checkpoint folder and read
back, which keeps the plan short, computes each round once and keeps the
optimizer's size estimates true to the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize


def connected_components(members: DataFrame, memberships: DataFrame, member: str, groups: list) -> DataFrame:
    """``member, component``: the smallest member id reachable through shared groups.

    ``members`` lists every member (one column ``member``); ``memberships``
    holds ``member`` plus the ``groups`` columns. Members without groups are
    their own component.
    """
    spark = members.sparkSession
    # Materialize the inputs once so each round reads them instead of recomputing them.
    edges = materialize(memberships.select(member, *groups).distinct(), spark, "components-edges")
    labels = materialize(members.select(member).distinct().withColumn("label", F.col(member)), spark,
                         "components-labels")
    while True:
        group_label = (edges.join(labels, member)
                       .groupBy(*groups).agg(F.min("label").alias("group_label")))
        offered = (edges.join(group_label, groups)
                   .groupBy(member).agg(F.min("group_label").alias("offered")))
        stepped = (labels.join(offered, member, "left")
                   .select(member, F.least("label", F.coalesce("offered", "label")).alias("label")))
        parent = stepped.select(F.col(member).alias("label"), F.col("label").alias("parent_label"))
        jumped = (stepped.join(parent, "label", "left")
                  .select(member, F.least("label", F.coalesce("parent_label", "label")).alias("label")))
        jumped = materialize(jumped, spark, "components-labels")
        changed = (jumped.join(labels.withColumnRenamed("label", "previous"), member)
                   .filter(F.col("label") != F.col("previous")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
