"""Connected components of a graph whose links are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every end of ``links`` (a, b); a component is named by its smallest id.

    Each round hooks every id to its smallest neighbour, follows these hooks to
    their roots and contracts the links to the roots, which at least halves the
    number of roots that still have links.
    """
    links = links.select("a", "b").where("a != b").distinct()
    found = None
    while not (links := materialize(links)).isEmpty():
        both = links.union(links.select("b", "a"))
        roots = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "id"))
        while True:
            up = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
            roots = materialize(roots.join(up, "root").select("id", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
            if roots.where("moved").isEmpty():
                break
            roots = roots.drop("moved")
        roots = roots.drop("moved")
        if found is None:
            found = roots
        else:
            up = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
            found = materialize(found.join(up, "root", "left").select("id", F.coalesce("next", "root").alias("root")))
        a = roots.select(F.col("id").alias("a"), F.col("root").alias("to_a"))
        b = roots.select(F.col("id").alias("b"), F.col("root").alias("to_b"))
        links = links.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a != b").distinct()
    if found is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.withColumnRenamed("root", "component")
