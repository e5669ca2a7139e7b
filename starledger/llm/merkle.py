"""A Merkle manifest of a table: one digest that stands for all rows, and a proof for each row.

Every group of rows (a source, say) is a tree whose nodes have up to three children, and the
groups' roots are the leaves of one more tree. Of its levels only every fourth is written, as
aligned subtrees of up to 81 nodes. To extract proofs, the nodes between two written levels are
computed again within each subtree, their digests go into the proofs, and they are dropped.

Rows are numbered within their group by a range sort and sums over its partitions, so a group of
very many rows is spread over tasks, and no step holds more than a subtree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.shared import documents, written

ARITY = 3
#: Levels from one written level to the next.
STEP = 4
SPAN = ARITY ** STEP


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 (lower-case hex) of a row: ``-`` for each null, else the value's UTF-8 byte count, a colon and the value."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * ARITY + 1, F.lit(ARITY)), ""), 256))


def _levels(nodes: Column, n: Column) -> Column:
    """The nodes of a subtree and those of the ``n`` levels above them, as an array of arrays."""
    steps = F.slice(F.array(*map(F.lit, range(STEP))), F.lit(1), n)
    return F.aggregate(steps, F.array(nodes), lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))


def _siblings(levels: Column, place: Column) -> Column:
    """For the node at ``place`` of the lowest level: digests left and right of its path, level by level."""
    def beside(nodes: Column, level: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(float(ARITY)), level)).cast("int")
        start = own - own % ARITY
        return F.struct(F.array_join(F.slice(nodes, start + 1, own - start), "").alias("left"),
                        F.array_join(F.slice(nodes, own + 2, start + ARITY - 1 - own), "").alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _height(n: Column) -> Column:
    """Levels above ``n`` leaves until one node is left."""
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(39)), lambda h: F.pow(F.lit(float(ARITY)), h) < n))


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows (``tree``, ``node`` and others) with their ``place`` in their tree, from 0, and the tree's ``height``."""
    part = F.shiftright("spot", 33)
    ordered = rows.repartitionByRange("tree", *order, "node").sortWithinPartitions("tree", *order, "node")
    rows = written(ordered.withColumn("spot", F.monotonically_increasing_id()), "manifest-rows").withColumn("part", part)
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("tree", "part").agg(F.min("spot").alias("first"), F.count("*").alias("n"))
    runs = runs.withColumn("shift", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
    runs = runs.withColumn("height", _height(F.sum("n").over(Window.partitionBy("tree")))).select("tree", "part", "shift", "height")
    return rows.join(written(runs, "manifest-runs"), ["tree", "part"]).withColumn("place", F.col("spot") + F.col("shift")).drop("part", "spot", "shift")


def _build(rows: DataFrame, order: Sequence[str]) -> tuple[list[DataFrame], DataFrame]:
    """Written subtrees of every fourth level, from the leaves up, and the root of each ``tree``."""
    nodes, stored, roots = _numbered(rows, order), [], []
    while True:
        kept = F.struct("place", *(c for c in nodes.columns if c not in ("tree", "height", "place")))
        level = nodes.groupBy("tree", "height", F.floor(F.col("place") / SPAN).alias("above")).agg(F.array_sort(F.collect_list(kept)).alias("nodes"))
        level = written(level, "manifest-level")
        stored.append(level)
        above = F.element_at(F.element_at(_levels(F.col("nodes.node"), F.least("height", F.lit(STEP))), -1), 1)
        tops = written(level.select("tree", (F.col("height") - STEP).alias("height"), F.col("above").alias("place"), above.alias("node")), "manifest-nodes")
        roots.append(tops.where("height <= 0").select("tree", "node"))
        nodes = tops.where("height > 0")
        if nodes.isEmpty():
            break
    all_roots = roots[0]
    for some in roots[1:]:
        all_roots = all_roots.union(some)
    return stored, all_roots


def _prove(stored: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest nodes with their ``proof``, from ``roots``: each tree with the ``proof`` of its root and columns to hand down."""
    handed = [c for c in roots.columns if c not in ("tree", "proof")]
    paths = None
    for level in reversed(stored):
        # A tree whose root lies within this level starts here; all others go on from the level above.
        above = roots.join(level.where(F.col("height") <= STEP).select("tree"), "tree", "left_semi").withColumn("above", F.lit(0).cast("long"))
        above = above if paths is None else above.unionByName(paths.select(*above.columns[:-1], F.col("place").alias("above")))
        rows = level.join(above, ["tree", "above"])
        rows = rows.withColumn("levels", _levels(F.col("nodes.node"), F.greatest(F.lit(0), F.least("height", F.lit(STEP)))))
        proved = F.transform("nodes", lambda node, k: F.struct(node.alias("node"), F.concat(_siblings(F.col("levels"), k), F.col("proof")).alias("proof")))
        paths = rows.select("tree", *handed, F.explode(proved).alias("at")).select("tree", *handed, "at.node.*", "at.proof")
        if level is not stored[0]:
            paths = written(paths, "manifest-paths")
    return paths


def manifest(rows: DataFrame, digest: Column, group: str, order: str, keep: dict[str, Column] | None = None) -> DataFrame:
    """Digests and proofs of all rows.

    ``digest`` is a row's leaf, for example ``row_digest``. Rows are grouped by the text column
    ``group`` (null first, then by UTF-8 bytes) and sorted by ``order`` (null first), rows equal in it by their leaf.
    Returns one row per input row, repeated ones too: ``order``, ``leaf``, ``subroot`` (of its group),
    ``root`` and ``proof``, an array with the joined digests ``left`` and ``right`` of the row's path on
    each level, from its leaf to the root. ``keep`` names further columns to return. Other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group)), F.lit("0"))
    kept = {f"kept_{k}": column.alias(f"kept_{k}") for k, column in enumerate((keep or {}).values())}
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("id"), digest.alias("node"), *kept.values())
    subtrees, subroots = _build(leaves, ["id"])
    tops, root = _build(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"), ["group"])
    start = root.select("tree", F.col("node").alias("root"), F.expr("CAST(array() AS array<struct<left: string, right: string>>)").alias("proof"))
    proved = written(_prove(tops, start).select(F.col("group").alias("tree"), F.col("node").alias("subroot"), "root", "proof"), "manifest-subroots")
    return _prove(subtrees, proved).select(F.col("id").alias(order), F.col("node").alias("leaf"), "subroot", "root", "proof",
                                           *(F.col(c).alias(name) for c, name in zip(kept, keep or {})))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; that of the manifest if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents, grouped by source, tried on rows of which every second by a hash of its id lost its line feeds."""
    docs = documents(spark, folder)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, row_digest([*fields, F.translate("text", "\n", "")]))
    proofs = manifest(docs, row_digest([*fields, F.col("text")]), "source", "doc_id", {"changed": changed})
    siblings = F.array_join(F.transform("proof", lambda beside: F.concat(beside["left"], beside["right"])), "")
    proofs = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
