"""Near-duplicate vectors by an exact join in metric space.

Two vectors are near when the angle between them is at most r.  Angles obey the
triangle inequality, so a join can be cut into cells without losing a pair:

1. Equal vectors of one label form a class, which goes on as one vector.
2. Some classes serve as pivots; each class lives in the cell of its nearest
   pivot.  One whose angle to its own pivot is a can be near a member of another
   cell only if its angle to that pivot is at most a + 2r, and at most r plus
   the largest angle of a member.  Where both hold, it also visits that cell.
   For each two cells, only the members of one visit the other.
3. Each cell is joined on its own.  A large one is dealt into blocks that meet
   each other in the same way.  A task holds the members of one block, and the
   others stream past.  It returns the number of near vectors and one link into
   each local group, never the pairs.
4. Connected components of the links are the groups.

If vectors spread evenly over many dimensions, as random ones do, no cell can be
ruled out, and the work grows with the square of a label's classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelhouse.llm.components import connected_components
from keelhouse.llm.tables import list_array
from keelhouse.storage import stored

PIVOTS = 4096  # about how many pivots there are at most; every task holds them
_CHUNK = 1024  # vectors that are compared with a block at once


def _unit(part: pa.RecordBatch, column: str, rows: np.ndarray) -> np.ndarray:
    """The vectors of `rows`, which have one width, with length 1."""
    own = part.column(column).take(pa.array(rows))
    x = own.flatten().to_numpy().reshape(len(rows), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _floats(rows: list[np.ndarray]) -> pa.Array:
    """An Arrow array of lists of doubles."""
    lists = list_array([r.view(np.int64) for r in rows])
    return pa.ListArray.from_arrays(lists.offsets, lists.values.view(pa.float64()))


def _by_place(part: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """The row numbers of each place in a batch."""
    codes = part["place"].dictionary_encode()
    at = codes.indices.to_numpy()
    order = np.argsort(at, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(at[order])) + 1):
        if len(rows):
            yield codes.dictionary[int(at[rows[0]])].as_py(), rows


def _settle(pivots: dict[str, tuple[np.ndarray, np.ndarray]]):
    """Find the nearest pivot of each class (cell -1 where its place has none)."""

    def settle(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            cells, angles, units = np.full(len(part), -1, np.int64), np.zeros(len(part)), [np.empty(0)] * len(part)
            for place, rows in _by_place(part):
                unit = _unit(part, "x", rows)
                for row, u in zip(rows, unit, strict=True):
                    units[row] = u
                if place in pivots:
                    numbers, known = pivots[place]
                    cosines = unit @ known.T
                    nearest = cosines.argmax(axis=1)
                    cells[rows] = numbers[nearest]
                    angles[rows] = np.arccos(np.clip(cosines[np.arange(len(rows)), nearest], -1, 1))
            columns = [part["place"], pa.array(cells), part["node"], part["copies"], pa.array(angles), _floats(units)]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "cell", "node", "copies", "angle", "unit"])

    return settle


def _visits_first(a, b):
    """For each two different numbers, true for one of (a, b) and (b, a)."""
    return (a < b) == ((a + b) % 2 == 1)


def _visit(pivots: dict[str, tuple[np.ndarray, np.ndarray]], radius: np.ndarray, reach: float):
    """The other cells where each class may have near vectors."""

    def visit(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            from_rows, cells = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            home, own = part["cell"].to_numpy(), part["angle"].to_numpy()
            for place, rows in _by_place(part):
                if place in pivots:
                    numbers, known = pivots[place]
                    angles = np.arccos(np.clip(_unit(part, "unit", rows) @ known.T, -1, 1))
                    able = np.minimum(own[rows][:, None] + 2 * reach, radius[numbers] + reach) + 1e-7 >= angles
                    row, to = np.nonzero(able & (numbers != home[rows][:, None]) & _visits_first(home[rows][:, None], numbers))
                    from_rows.append(rows[row])
                    cells.append(numbers[to])
            chosen = part.select(["place", "node", "copies", "unit"]).take(pa.array(np.concatenate(from_rows)))
            columns = [chosen["place"], pa.array(np.concatenate(cells)), *chosen.columns[1:]]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "cell", "node", "copies", "unit"])

    return visit


class _Block:
    """Members of one block and what they have met so far."""

    def __init__(self, threshold: float, width: int) -> None:
        self.threshold = threshold
        self.units, self.nodes = np.empty((0, width)), np.empty(0, np.int64)
        self.copies, self.links, self.root = (np.empty(0, np.int64) for _ in range(3))

    def _root(self, member: int) -> int:
        while self.root[member] != member:
            self.root[member] = member = self.root[self.root[member]]
        return member

    def meet(self, units: np.ndarray, nodes: np.ndarray, copies: np.ndarray, stay: bool) -> tuple[np.ndarray, np.ndarray]:
        """Compare vectors with all members, which they join if they `stay`.

        Returns the near vectors of each and a near member (-1: none); for
        those that stay, `members` tells both at the end.
        """
        before = len(self.nodes)
        if stay:
            self.units, self.nodes, self.copies = np.vstack([self.units, units]), np.append(self.nodes, nodes), np.append(self.copies, copies)
            self.links, self.root = np.append(self.links, np.zeros_like(nodes)), np.append(self.root, np.arange(before, len(self.nodes)))
        near = units @ self.units.T >= self.threshold
        if stay:
            near[np.arange(len(nodes)), before + np.arange(len(nodes))] = False
        row, member = np.nonzero(near)
        links = np.bincount(row, self.copies[member], minlength=len(nodes)).astype(np.int64)
        older = member < before if stay else np.ones(len(member), bool)
        self.links += np.bincount(member[older], copies[row[older]], minlength=len(self.nodes)).astype(np.int64)
        first = np.full(len(nodes), -1)
        first[row[::-1]] = member[::-1]
        if stay:
            self.links[before:] += links
        also = np.arange(before, len(self.nodes))[row] if stay else first[row]
        roots = np.array([self._root(m) for m in range(len(self.nodes))]) if len(row) else self.root
        apart = roots[also] != roots[member]
        for a, b in np.unique(np.stack([roots[also][apart], roots[member][apart]]), axis=1).T:
            a, b = self._root(int(a)), self._root(int(b))
            self.root[max(a, b)] = min(a, b)
        return links, np.where(first >= 0, self.nodes[first], -1) if len(self.nodes) else first

    def members(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.nodes, self.links, self.nodes[[self._root(m) for m in range(len(self.nodes))]]


def _join(threshold: float):
    """Join blocks, whose rows come sorted, members first."""

    def join(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(nodes: np.ndarray, links: np.ndarray, peers: np.ndarray) -> pa.RecordBatch:
            some = np.flatnonzero(links)
            return pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (nodes, links, peers)], names=["node", "links", "peer"])

        key, block = None, None
        for part in parts:
            names, visitor = [part[c].to_numpy() for c in ("cell_id", "block")], part["visitor"].to_numpy(zero_copy_only=False)
            changes = np.flatnonzero(np.diff(names[0]) | np.diff(names[1]) | np.diff(visitor)) + 1
            for run in np.split(np.arange(len(part)), changes):
                for at in range(0, len(run), _CHUNK):
                    rows = run[at : at + _CHUNK]
                    units = part["unit"].take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)
                    nodes, copies = part["node"].to_numpy()[rows], part["copies"].to_numpy()[rows]
                    now = tuple(int(n[rows[0]]) for n in names)
                    if now != key:
                        if block is not None:
                            yield found(*block.members())
                        key, block = now, _Block(threshold, units.shape[1])
                    stays = not visitor[rows[0]]
                    links, peers = block.meet(units, nodes, copies, stays)
                    if not stays:
                        yield found(nodes, links, peers)
        if block is not None:
            yield found(*block.members())

    return join


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, cell_rows: int = 4096, vector: str = "embedding") -> DataFrame:
    """Group the vectors of each label (vec_id: long, label and `vector`: an
    array) whose cosine is at least `threshold` (above 0), directly or by a chain.

    Returns a row per input row: vec_id, n_links (other rows that are near),
    component_id (smallest vec_id of the group) and kept (vec_id =
    component_id).  A vector that is null, empty, zero or holds a null or
    non-finite component is alone, and so is one without a label; vectors of
    different width are never near.  Rows that repeat a vector are near each
    other.  A row without vec_id can link others but names no group.
    """
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    place = F.when(F.coalesce(usable, F.lit(False)), F.concat_ws(":", F.size(vector).cast("string"), F.col("label").cast("string")))
    rows = vectors.select("vec_id", F.when(F.col("label").isNotNull(), place).alias("place"), x.alias("x"))
    alone = rows.where("place is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    rows = rows.where("place is not null")
    classes = rows.groupBy("place", "x").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")

    share = min(1 / cell_rows, PIVOTS / max(1, classes.count()))
    draw = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) / (1 << 40)
    chosen: dict[str, list] = {}
    for number, row in enumerate(classes.where(draw < share).select("place", "x").collect()):
        chosen.setdefault(row["place"], []).append((number, row["x"]))
    pivots = {}
    for name, own in chosen.items():
        known = pa.RecordBatch.from_pydict({"x": [p for _, p in own]})
        pivots[name] = (np.array([n for n, _ in own]), _unit(known, "x", np.arange(len(own))))

    found = "place string, cell bigint, node bigint, copies bigint"
    homes = classes.select("place", "x", "node", "copies").mapInArrow(_settle(pivots), f"{found}, angle double, unit array<double>")
    homes = stored(homes, "homes")
    cells = homes.groupBy("place", "cell").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("blocks"), F.max("angle").alias("radius"))
    cells = stored(cells.withColumn("cell_id", F.monotonically_increasing_id()), "cells")
    radius = np.zeros(sum(map(len, chosen.values())))
    for row in cells.where("cell >= 0").select("cell", "radius").collect():
        radius[row["cell"]] = row["radius"]
    visits = homes.mapInArrow(_visit(pivots, radius, math.acos(threshold)), f"{found}, unit array<double>")

    own_block = F.when(F.col("visitor"), F.lit(-1)).otherwise(F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = F.filter(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda b: (F.col("own") < 0) | (b == F.col("own")) | _visits_first(F.col("own"), b),
    )
    everyone = homes.drop("angle").withColumn("visitor", F.lit(False)).unionByName(visits.withColumn("visitor", F.lit(True)))
    dealt = (
        everyone.join(cells.drop("radius"), ["place", "cell"])
        .withColumn("own", own_block)
        .select("cell_id", "own", "node", "copies", "unit", F.explode(met).alias("block"))
        .withColumn("visitor", F.col("block") != F.col("own"))
    )
    dealt = dealt.repartition("cell_id", "block").sortWithinPartitions("cell_id", "block", "visitor")
    joined = stored(dealt.mapInArrow(_join(threshold), "node bigint, links bigint, peer bigint"), "near")

    roots = connected_components(joined.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    grouped = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = grouped.join(grouped.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    near = named.join(joined.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    total = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    grouped_rows = rows.join(near.select("place", "x", total, "component_id"), ["place", "x"]).select("vec_id", "n_links", "component_id")
    return grouped_rows.union(alone).withColumn("kept", F.expr("vec_id <=> component_id"))
