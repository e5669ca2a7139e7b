"""Connected components of a graph given by its links, as joins on written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.shared import written


def _roots(links: DataFrame) -> DataFrame:
    """Hang every node under its smallest neighbour, if that is smaller, and follow these steps to their end."""
    parents = written(links.groupBy("high").agg(F.min("low").alias("root")), "component-roots")
    while True:
        above = parents.select(F.col("high").alias("root"), F.col("root").alias("above"))
        jumped = written(parents.join(above, "root", "left").select("high", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")), "component-roots")
        parents = jumped.select("high", "root")
        if jumped.where("moved").isEmpty():
            return parents


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has two id columns, ``a`` and ``b``, in any order and with repeats. Returns ``id``
    and ``component`` for every node that is not the smallest of its component; all others are
    their own. Each round merges neighbours, so few rounds are needed even for long chains.
    """
    links = written(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct(), "component-links")
    rounds = []
    while not links.isEmpty():
        roots = _roots(links)
        rounds.append(roots)
        low = links.join(roots, "high").select(F.col("root").alias("a"), "low")
        ends = low.join(roots.select(F.col("high").alias("low"), F.col("root").alias("b")), "low", "left").select("a", F.coalesce("b", "low").alias("b"))
        links = written(ends.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "component-links")
    if not rounds:
        return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("high").alias("root"), F.col("root").alias("final"))
        found = found.union(rounds.pop().join(later, "root", "left").select("high", F.coalesce("final", "root").alias("root")))
    return written(found.select(F.col("high").alias("id"), F.col("root").alias("component")), "components")
