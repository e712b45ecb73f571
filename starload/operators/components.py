"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of an undirected graph (``src``, ``dst``) with the least vertex of its component.

    In every round each vertex takes the least label among itself and its
    neighbours, then the label of that label, so labels travel ever further and
    a chain of n vertices takes about log n rounds. It ends when nothing
    changes. Edges and labels are stored tables in the shared checkpoint folder:
    a round reads the last one instead of replaying the loop. Edges with a null
    end are ignored.
    """
    edges = edges.select("src", "dst").where("src is not null and dst is not null")
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = stored(both, "edges")
    labels = stored(both.groupBy(F.col("src").alias("vertex")).agg(F.min(F.least("src", "dst")).alias("label")), "labels")
    while True:
        offers = both.join(labels, F.col("dst") == F.col("vertex")).groupBy("src").agg(F.min("label").alias("offer"))
        nearer = labels.join(offers, F.col("vertex") == F.col("src")).select(
            "vertex", F.col("label").alias("old"), F.least("label", "offer").alias("label")
        )
        further = labels.select(F.col("vertex").alias("via"), F.col("label").alias("beyond"))
        moved = nearer.join(further, F.col("label") == F.col("via")).select(
            "vertex", "old", F.least("label", "beyond").alias("label")
        )
        moved = stored(moved, "labels")
        labels = moved.select("vertex", "label")
        if moved.where("label < old").isEmpty():
            return labels
