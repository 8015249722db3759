"""Connected components of an undirected graph given as an edge table.

Min-label propagation with pointer jumping: every vertex takes the smallest id
among itself and its neighbours as its label, then the smallest of their labels,
and jumps to its label's label, until no label changes.  Labels are checkpointed
to the shared folder every round, so a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``vertices`` has a non-null column ``id``; ``edges`` has ``src`` and
    ``dst`` (both directions are implied).  Returns ``id, component``.  Raises
    if labels still change after ``max_rounds`` rather than return a partial
    answer.
    """
    checkpoint_root(vertices.sparkSession)
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .where("src <> dst").distinct().checkpoint()
    # The first round needs no join: every vertex sees its neighbours' own ids.
    labels = both.groupBy(F.col("src").alias("id")).agg(F.least("src", F.min("dst")).alias("label"))
    changed = True
    for _ in range(max_rounds):
        if not changed:
            found = labels.select("id", F.col("label").alias("component"))
            return vertices.select("id").distinct().join(found, "id", "left") \
                .select("id", F.coalesce("component", "id").alias("component"))
        from_neighbours = both.join(labels.select(F.col("id").alias("src"), "label"), "src") \
            .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("nbr"))
        stepped = labels.select("id", F.col("label").alias("old")).join(from_neighbours, "id") \
            .select("id", "old", F.least("old", "nbr").alias("label"))
        # Few labels are left near the end, so each is looked up once and not once per vertex.
        jump = labels.join(stepped.select(F.col("label").alias("id")).distinct(), "id") \
            .select(F.col("id").alias("label"), F.col("label").alias("hop"))
        labels = stepped.join(jump, "label", "left") \
            .select("id", "old", F.least("label", "hop").alias("label")).checkpoint()
        changed = not labels.where("label <> old").isEmpty()
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
