"""Exact near-duplicate join of embeddings by cosine, as a range join in a metric space.

Angles between vectors obey the triangle inequality, which decides everything before vectors
are compared. A bounded sample gives pivots that lie apart. Vectors within half the range of a
pivot form its ball: all of them link with each other, so they are counted, not compared. The
others go to the cell of their nearest pivot. A vector also visits each ball and cell that may
hold a partner; of two cells, only one side visits the other. Large balls and cells are split,
and every part compares its members and visitors on its own, in bounded blocks.

The work falls with the data's intrinsic dimension: where most vectors are about equally far from
every pivot, the inequality excludes little and cells meet nearly all others. Parts therefore grow with
the table, as far as memory allows, so that a vector is copied to a few of them however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.components import components
from starledger.llm.shared import tidy, written

#: Allowance for rounding in angles, in radians.
SLACK = 1e-6
BLOCK = 512
#: Members that a block is compared with at once.
TILE = 4096
#: Parts wanted at most, and the rows up to which parts grow for that.
PARTS, LARGEST = 8, 250_000


def _angles(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(x @ y.T, -1, 1))


def _unit_rows(column: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as rows of length 1, short lists filled with zeros."""
    out, lengths = np.zeros((len(column), size)), np.diff(column.offsets.to_numpy())
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


class Layout:
    """Pivots, and the parts into which their balls and cells are split.

    Ball k belongs to pivot k; cells follow the balls and belong to the first ``n_cells`` pivots.
    """

    def __init__(self, pivots: np.ndarray, n_cells: int, reach: float):
        self.pivots, self.n_cells, self.reach = pivots, n_cells, reach

    def home(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ball or cell of each vector, and the angle to its pivot."""
        angle = _angles(x, self.pivots)
        ball, cell = angle.argmin(1), angle[:, :self.n_cells].argmin(1)
        row = np.arange(len(x))
        inside = angle[row, ball] <= self.reach / 2 - SLACK
        return np.where(inside, ball, len(self.pivots) + cell), np.where(inside, angle[row, ball], angle[row, cell])

    def split(self, sizes: dict[int, int], rows: int) -> None:
        held = np.array([sizes.get(k, 0) for k in range(len(self.pivots) + self.n_cells)])
        parts = np.where(held > 0, np.maximum(1, np.rint(held / rows)), 0).astype(np.int64)
        self.parts, self.start = parts, np.cumsum(parts) - parts
        self.area = np.repeat(np.arange(len(parts)), parts)
        self.pivot = np.where(self.area < len(self.pivots), self.area, self.area - len(self.pivots))
        self.is_ball = self.area < len(self.pivots)

    def visits(self, x: np.ndarray, home: np.ndarray, own: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows and the parts that they visit, with angles to the parts' pivots.

        ``home`` is the ball or cell, ``own`` the part and ``near`` the angle to the own pivot.
        """
        angle = _angles(x, self.pivots)[:, self.pivot]
        in_cell = (home >= len(self.pivots))[:, None]
        part = np.arange(len(self.area))
        to_ball = self.is_ball & (angle <= 1.5 * self.reach + SLACK) & (in_cell | (home[:, None] < self.area))
        turn = (own[:, None] < part) == ((own[:, None] + part) % 2 == 0)
        to_cell = ~self.is_ball & in_cell & turn & (own[:, None] != part) & (angle - near[:, None] <= 2 * self.reach + SLACK)
        rows, parts = np.nonzero(to_ball | to_cell)
        return rows, parts, angle[rows, parts]


class Part:
    """Members of one part, ordered by angle to the pivot: counts their links and joins them to groups."""

    def __init__(self, ids: pa.Array, angles: np.ndarray, vectors: np.ndarray, is_ball: bool, reach: float):
        self.ids, self.angles, self.vectors, self.is_ball, self.reach = ids, angles, vectors, is_ball, reach
        self.limit = np.cos(reach)
        self.rough = vectors.astype(np.float32)
        self.links, self.group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if not is_ball:
            for start in range(0, len(ids), BLOCK):
                for i, j in self._near(angles[start:start + BLOCK], vectors[start:start + BLOCK], start):
                    later = j > i + start
                    i, j = i[later] + start, j[later]
                    self.links += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
                    self._join(i, j)

    def _near(self, angles: np.ndarray, vectors: np.ndarray, start: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Linked pairs of given vectors and members from ``start`` on; the triangle inequality bounds the members to compare.

        Single precision finds the rows and members that may link, double precision decides.
        """
        low = max(start, int(np.searchsorted(self.angles, angles.min() - self.reach - SLACK)))
        high = int(np.searchsorted(self.angles, angles.max() + self.reach + SLACK, side="right"))
        rough, lowest = vectors.astype(np.float32), np.float32(self.limit - 1e-6 * (1 + vectors.shape[1]))
        for at in range(low, high, TILE):
            maybe = rough @ self.rough[at:min(at + TILE, high)].T >= lowest
            if maybe.any():
                rows, members = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0)) + at
                i, j = np.nonzero(vectors[rows] @ self.vectors[members].T >= self.limit)
                yield rows[i], members[j]

    def _join(self, i: np.ndarray, j: np.ndarray) -> None:
        a, b = self.group[i], self.group[j]
        for x, y in np.unique(np.stack([a, b], 1)[a != b], axis=0):
            while self.group[x] != x:
                x = self.group[x]
            while self.group[y] != y:
                y = self.group[y]
            self.group[max(x, y)] = min(x, y)
        while not np.array_equal(up := self.group[self.group], self.group):
            self.group = up

    def visit(self, ids: pa.Array, angles: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        """Links of visitors, each with one linked member."""
        sure = int(np.searchsorted(self.angles, self.reach - SLACK - angles.max())) if self.is_ball else 0
        count, first = np.full(len(ids), sure), np.full(len(ids), -1)
        self.links[:sure] += len(ids)
        for i, j in self._near(angles, vectors, sure):
            count += np.bincount(i, minlength=len(ids))
            self.links += np.bincount(j, minlength=len(self.ids))
            new = first[i] < 0
            first[i[new][::-1]] = j[new][::-1]
            if not self.is_ball:
                self._join(j, first[i])
        linked = np.flatnonzero(count)
        return _links(ids.take(pa.array(linked)), count[linked], self.ids.take(pa.array(np.where(sure > 0, 0, first[linked]))))

    def members(self) -> pa.RecordBatch:
        linked = np.flatnonzero(self.links)
        return _links(self.ids.take(pa.array(linked)), self.links[linked], self.ids.take(pa.array(self.group[linked])))


def _links(ids: pa.Array, n: np.ndarray, other: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, pa.array(n.astype(np.int64)), other], ["id", "n", "other"])


def _compare(rows: DataFrame, layout: Layout, size: int) -> DataFrame:
    """Links found in every part: how many each vector has there, and one vector of its group."""
    is_ball, reach = layout.is_ball, layout.reach

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, part = None, [], None

        def gathered() -> Part:
            own = pa.Table.from_batches(waiting).combine_chunks()
            ids, angles, vectors = (own.column(k).combine_chunks() for k in ("id", "angle", "vector"))
            return Part(ids, angles.to_numpy(), _unit_rows(vectors, size), bool(is_ball[at]), reach)

        for batch in batches:
            where, visitor = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((where[1:] != where[:-1]) | (visitor[1:] != visitor[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(where)]):
                if a == b:
                    continue
                if where[a] != at:
                    if at is not None:
                        yield (part or gathered()).members()
                    at, waiting, part = where[a], [], None
                if not visitor[a]:
                    waiting.append(batch.slice(a, b - a))
                    continue
                part = part or gathered()
                for k in range(a, b, BLOCK):
                    some = batch.slice(k, min(BLOCK, b - k))
                    yield part.visit(some.column(2), some.column(3).to_numpy(), _unit_rows(some.column(4), size))
        if at is not None:
            yield (part or gathered()).members()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(tidy(compare), f"id {kind}, n long, other {kind}")


def part_size(n: int, least: int) -> int:
    """Members of a part: ``least``, or so many more that ``n`` vectors make few parts."""
    return max(least, min(n // PARTS, LARGEST))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
                 part_rows: int = 4096, max_pivots: int = 1024) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least ``cosine`` (above 0).

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether that is its own).
    Vectors that are null, empty, all zero or hold a null or non-finite number link with
    nothing; a shorter vector counts as filled with zeros. Pivots come from a sample of about
    ``max_pivots`` vectors; a part holds about ``part_rows`` members, more in a large table. Ids should
    be unique. Other columns are ignored.
    """
    spark, reach = vectors.sparkSession, float(np.arccos(cosine))
    kind = vectors.schema[id_col].dataType.simpleString()
    numbers = F.col(vector_col).cast("array<double>")
    # Single precision numbers are stored and sent as they are, in half the space.
    number = "float" if vectors.schema[vector_col].dataType.elementType.typeName() == "float" else "double"
    own = F.col(vector_col).cast(f"array<{number}>")
    usable = F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x)) & F.exists(numbers, lambda x: x != 0), F.lit(False))
    rows = vectors.where(usable).select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("draw"), own.alias("vector"))
    n, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return vectors.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"), F.lit(True).alias("kept"))
    part_rows = part_size(n, part_rows)
    chosen = rows.where(F.pmod("draw", F.lit(1 << 40)) <= (1 << 40) * min(1.0, max_pivots / n)).orderBy("draw", "id").select("vector").collect()
    pivots = np.zeros((0, size))
    for vector in _unit_rows(pa.array([r["vector"] for r in chosen] or [[1.0]], pa.list_(pa.float64())), size):
        if not len(pivots) or (pivots @ vector).max() < np.cos(reach / 2):
            pivots = np.vstack([pivots, vector])
    layout = Layout(pivots, min(len(pivots), -(-n // part_rows)), reach)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                x = _unit_rows(batch.column(2), size)
                home, angle = layout.home(x)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(home), pa.array(angle), batch.column(2)],
                                                 ["id", "draw", "home", "angle", "vector"])

    settled = written(rows.mapInArrow(tidy(settle), f"id {kind}, draw long, home long, angle double, vector array<{number}>"), "vector-homes")
    balls = settled.groupBy("home").agg(F.count("*").alias("n"), F.min("id").alias("other"))
    layout.split({r["home"]: r["n"] for r in balls.collect()}, part_rows)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                home, near = batch.column(2).to_numpy(), batch.column(3).to_numpy()
                own = layout.start[home] + batch.column(1).to_numpy() % layout.parts[home]
                row, part, angle = layout.visits(_unit_rows(batch.column(4), size), home, own, near)
                row = np.concatenate([np.arange(batch.num_rows), row])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([own, part])), pa.array(np.arange(len(row)) >= batch.num_rows), batch.column(0).take(pa.array(row)),
                    pa.array(np.concatenate([near, angle])), batch.column(4).take(pa.array(row))], ["part", "visitor", "id", "angle", "vector"])

    sent = settled.mapInArrow(tidy(send), f"part long, visitor boolean, id {kind}, angle double, vector array<{number}>")
    parts = sent.repartition(1 + 4 * (n // part_rows), "part").sortWithinPartitions("part", "visitor", "angle")
    in_balls = settled.select("id", "home").where(F.col("home") < len(pivots)).join(F.broadcast(balls), "home").select("id", (F.col("n") - 1).alias("n"), "other")
    links = written(_compare(parts, layout, size).union(in_balls), "vector-links")
    totals = links.groupBy("id").agg(F.sum("n").alias("n"))
    found = components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    return (
        vectors.select(F.col(id_col).alias("id")).join(totals, "id", "left").join(found, "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
                F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))
    )


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings, at a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
