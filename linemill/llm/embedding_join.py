"""Links between vectors of one label by their cosine, found exactly and without all pairs.

Vectors of length one whose cosine is at least ``least`` lie within ``2 - 2 * least`` of each other,
as a squared distance.  Rotated and cut into blocks of dimensions, they can't be farther apart than
a block's share of that in all blocks.  So:

1. each block is joined by itself: vectors within its share are candidates,
2. candidates of all blocks together form families, which no link leaves,
3. within each family, cosines of the whole vectors decide in double precision.

Blocks travel as 16-bit numbers, whole vectors only to their family.  Pairs exist only inside a task;
what leaves it is a number of links and a representative per vector.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.ngram_join import connected
from linemill.llm.storage import stored

BLOCKS = 4
#: Leading coordinates of a block that deal it into cells, and a cell's width in the block's reaches.
CELL_AXES = 2
CELL_WIDTH = 6.0
#: Vectors of a cell or family that one task takes; larger ones are compared part by part.
PART_ROWS = 8_000

_SCALE = 32_767
_TILE = 512


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision, however large or small they are."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation, which spreads what tells vectors apart over all dimensions."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def reach(least: float, block_dims: int, dims: int) -> float:
    """How far apart linked vectors may be in the block that is kindest to them: its share of the
    squared distance is that of its dimensions.  A little is added for rounding."""
    return float(np.sqrt((2 - 2 * least) * block_dims / dims) + np.sqrt(block_dims) / _SCALE + 1e-6)


class Groups:
    """Nodes that edges connect, without keeping the edges."""

    def __init__(self, count: int) -> None:
        self.label = np.arange(count)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low = np.minimum(self.label[a], self.label[b])
            lower = self.label.copy()
            for side in (a, b):
                np.minimum.at(lower, self.label[side], low)
            lower = lower[lower]
            if (lower == self.label).all():
                return
            self.label = lower

    def join_near(self, rows: np.ndarray, near: np.ndarray) -> None:
        """Join each of the rows with the columns that it is near."""
        at, columns = np.nonzero(near)
        first = near.argmax(axis=0)
        pairs = np.unique(at * len(rows) + first[columns])
        hit = np.unique(columns)
        self.join(rows[first[hit]], hit)
        self.join(rows[pairs // len(rows)], rows[pairs % len(rows)])


def _block_rows(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The blocks of each vector: a row in its own cell, and one in each other cell within reach."""
    for batch in batches:
        sizes = batch["vector"].value_lengths().to_numpy()
        for dims in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == dims)
            values = batch["vector"].take(pa.array(rows)).flatten().to_numpy().reshape(-1, dims)
            turned = unit_vectors(values) @ rotation(dims)
            for number, axes in enumerate(np.array_split(np.arange(dims), min(BLOCKS, dims))):
                block = turned[:, axes]
                points = np.rint(block * _SCALE).astype(np.int16)
                # The middle of a cell lies where most vectors do.
                place = block[:, :CELL_AXES] / (CELL_WIDTH * reach(least, len(axes), dims)) + 0.5
                cells, edge = np.floor(place).astype(np.int64), 1 / CELL_WIDTH
                within = place - cells
                for step in np.ndindex(*[3] * place.shape[1]):
                    move = np.array(step) - 1
                    there = np.where(move < 0, within <= edge, (move == 0) | (within >= 1 - edge)).all(axis=1)
                    n, moved = int(there.sum()), cells[there] + move
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["label"].take(pa.array(rows[there])),
                            pa.array(np.full(n, dims)),
                            pa.array(np.full(n, number)),
                            pa.array(moved[:, 0]),
                            pa.array(moved[:, -1]),
                            batch["id"].take(pa.array(rows[there])),
                            pa.array(np.full(n, not move.any())),
                            pa.array([p.tobytes() for p in points[there]], pa.binary()),
                        ],
                        names=["label", "dims", "block", "x", "y", "id", "home", "point"],
                    )


def _near_in_block(cell: pa.Table, least: float) -> pa.Table:
    """Connect the vectors of a cell that are within reach of each other in this block."""
    ids, home, side = (cell[name].to_numpy() for name in ("id", "home", "side"))
    points = np.frombuffer(b"".join(cell["point"].to_pylist()), np.int16).reshape(len(ids), -1) / np.float32(_SCALE)
    limit = reach(least, points.shape[1], cell["dims"][0].as_py()) ** 2 + 1e-6
    norms = (points**2).sum(axis=1)
    groups = Groups(len(ids))
    own = np.flatnonzero(home)
    for at in range(0, len(own), _TILE):
        rows = own[at : at + _TILE]
        near = norms[rows, None] + norms - 2 * (points[rows] @ points.T) <= limit
        groups.join_near(rows, near & ((side[rows, None] == 0) | (side[rows, None] != side)))
    apart = groups.label != np.arange(len(ids))
    return pa.table({"a": ids[apart], "b": ids[groups.label[apart]]})


def _links(family: pa.Table, least: float) -> pa.Table:
    """Number of links of each vector of a family, and the smallest node that they connect it with."""
    ids, copies, side = (family[name].to_numpy() for name in ("id", "copies", "side"))
    vectors = family["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    label = family["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    links = np.zeros(len(ids), np.int64)
    groups = Groups(len(ids))
    for kind in np.unique(np.stack([label, sizes]), axis=1).T:
        alike = np.flatnonzero((label == kind[0]) & (sizes == kind[1]))
        units = unit_vectors(vectors.take(pa.array(alike)).flatten().to_numpy().reshape(len(alike), -1))
        for at in range(0, len(alike), _TILE):
            rows = alike[at : at + _TILE]
            near = units[at : at + _TILE] @ units.T >= least
            near &= (side[rows, None] == 0) | (side[rows, None] != side[alike])
            near[np.arange(len(rows)), at + np.arange(len(rows))] = False
            links[rows] += near @ copies[alike]
            whole = np.zeros((len(rows), len(ids)), bool)
            whole[:, alike] = near
            groups.join_near(rows, whole)
    return pa.table({"p": family["p"], "q": family["q"], "links": links, "id": ids, "to": ids[groups.label]})


def _in_parts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cut groups of more than ``PART_ROWS`` rows into parts, and give every pair of parts a task.

    ``low`` and ``high`` name the pair.  ``side`` is 0 where a part meets itself, else it tells the two
    apart, so that no two rows meet twice.
    """
    large = stored(
        rows.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > PART_ROWS), "large-groups"
    )
    parts = F.coalesce(F.ceil(F.col("_n") / PART_ROWS), F.lit(1))
    own, other = F.col("_own"), F.col("_other")
    return (
        rows.join(large, list(keys), "left")
        .withColumn("_own", F.pmod(F.xxhash64("id"), parts))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
        .withColumn("low", F.least(own, other))
        .withColumn("high", F.greatest(own, other))
        .withColumn("side", F.when(own == other, 0).when(own < other, 1).otherwise(2))
        .drop("_n", "_own", "_other")
    )


def link_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    least: float = 0.98,
) -> DataFrame:
    """Links between vectors of the same label whose cosine is ``least`` or more, in groups.

    Returns a row per vector: its id (an integer), ``n_links``, the number of other vectors that it
    links with, ``component_id``, the smallest id that links connect it with, its own included, and
    ``kept``, whether that is its own.  Rows without id or label link with nothing, and neither do
    vectors that are null, empty or zero or have a null or non-finite component, or that differ in
    length.  Rows that share an id count as links of their own but are one node.  Other columns play
    no part.
    """
    id_, vector = F.col("id"), F.col("vector")
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    finite = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = id_.isNotNull() & F.col("label").isNotNull() & finite & F.exists(vector, lambda v: v != 0)
    # Equal vectors are one class.  What can't link has a key of its own.
    keyed = rows.withColumn("_usable", F.coalesce(usable, F.lit(False))).select(
        "*", F.xxhash64("label", "vector").alias("p"), F.xxhash64(F.lit(1), "label", "vector").alias("q")
    )
    classes = stored(
        keyed.where("_usable")
        .groupBy("p", "q")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.any_value("label").alias("label"),
            F.any_value("vector").alias("vector"),
        ),
        "classes",
    )
    kind = rows.schema["label"].dataType.simpleString()
    blocks = classes.select("id", "label", "vector").mapInArrow(
        lambda batches: _block_rows(batches, least),
        f"label {kind}, dims long, block long, x long, y long, id long, home boolean, point binary",
    )
    cell = ["label", "dims", "block", "x", "y"]
    near = _in_parts(blocks, cell).groupBy(*cell, "low", "high").applyInArrow(
        lambda table: _near_in_block(table, least), "a long, b long"
    )
    families = connected(near)
    members = classes.join(families.withColumnRenamed("label", "family"), "id")
    linked = stored(
        _in_parts(members, ["family"])
        .groupBy("family", "low", "high")
        .applyInArrow(lambda table: _links(table, least), "p long, q long, links long, id long, to long"),
        "links",
    )
    groups = connected(linked.where("id <> to").select(F.col("id").alias("a"), F.col("to").alias("b")))
    known = (
        classes.select("p", "q", "id", "copies")
        .join(linked.groupBy("p", "q").agg(F.sum("links").alias("links")), ["p", "q"], "left")
        .join(groups.withColumnRenamed("label", "component"), "id", "left")
        .select(
            "p",
            "q",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    lone = ~F.col("_usable")
    return (
        keyed.select(
            "id", F.when(lone, F.xxhash64("id")).otherwise(F.col("p")).alias("p"), F.when(~lone, F.col("q")).alias("q")
        )
        .join(known, ["p", "q"], "left")
        .select(
            id_.alias(id_col),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.coalesce("component", "id") == id_, F.lit(False)).alias("kept"),
        )
    )
