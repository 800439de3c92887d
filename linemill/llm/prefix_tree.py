"""The tree of turns that conversations have in common from their start.

Conversations are dealt into shards by their first turns.  Each shard numbers its distinct turns
densely and packs its part of the tree into a double array: the child of state ``s`` by turn ``c``
is ``t = BASE[s] + c`` if ``CHECK[t] = s``.  Walking it gives every node's figures.

A node that lies above the shards' starts is found in several of them.  Only such nodes are put
together afterwards: the root, and the start of openings that very many conversations share.
Conversations with the same turns throughout are one path with a weight.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.arrays import words
from linemill.llm.storage import stored

#: Shards are cut so that each has about so many turns.
SHARD_TURNS = 200_000

_NODES = (
    "key binary, line array<binary>, above binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, words long, ends string"
)


class DoubleArray:
    """A tree of states with children by label, packed into the arrays BASE and CHECK.

    State 0 is the root.  Children are added level by level; ``child`` follows many edges at once.
    """

    def __init__(self) -> None:
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1, np.int64)
        self.check[0] = -2  # the root's own place, which is no one's child
        self.top = 1  # no place from here on is taken
        self.gap = 1  # no place before here is free

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _place(self, parent: int, labels: np.ndarray) -> None:
        """Give a state the first base that leaves all its children free places, or one at the end."""
        free = self.gap + np.flatnonzero(self.check[self.gap : self.top] == -1)[:32]
        for start in (*free.tolist(), self.top):
            places = labels + (start - labels[0])
            self._reserve(int(places[-1]) + 1)
            if (self.check[places] == -1).all():
                break
        self.base[parent] = start - labels[0]
        self.check[places] = parent
        self.top = max(self.top, int(places[-1]) + 1)

    def add(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Add edges, all children of a state at once; sorted by parent, then label, none twice."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        stops = np.append(starts[1:], len(parents))
        for a, b in zip(starts[stops - starts > 1], stops[stops - starts > 1]):
            self._place(int(parents[a]), labels[a:b])
        single = starts[stops - starts == 1]
        self._reserve(self.top + len(single))
        places = self.gap + np.flatnonzero(self.check[self.gap : self.top + len(single)] == -1)[: len(single)]
        self.base[parents[single]] = places - labels[single]
        self.check[places] = parents[single]
        if len(single):
            self.gap = int(places[-1]) + 1
            self.top = max(self.top, self.gap)

    def child(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The child of each state by each label, or -1."""
        places = self.base[states] + labels
        inside = (places > 0) & (places < len(self.check))
        return np.where(inside & (self.check[np.where(inside, places, 0)] == states), places, -1)


def pack_turns(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[DoubleArray, np.ndarray]:
    """Double array over sequences of turns, and the dense number of each turn.

    ``turns`` holds all sequences in a row, equal turns as equal numbers.  Turns are numbered in the
    order in which the tree first has them, so that siblings mostly have neighbouring numbers.
    """
    tree = DoubleArray()
    dense = np.full(int(turns.max(initial=-1)) + 1, -1, np.int64)
    given = 0
    state = np.zeros(len(starts), np.int64)
    for depth in range(int(lengths.max(initial=0))):
        active = np.flatnonzero(lengths > depth)
        own = turns[starts[active] + depth]
        edges = np.unique(np.stack([state[active], own]), axis=1)
        fresh = edges[1][dense[edges[1]] < 0]
        found, first = np.unique(fresh, return_index=True)
        dense[found[np.argsort(first)]] = given + np.arange(len(found))
        given += len(found)
        labels = dense[edges[1]]
        order = np.lexsort((labels, edges[0]))
        tree.add(edges[0][order], labels[order])
        state[active] = tree.child(state[active], dense[own])
    return tree, dense[turns]


def _lines(turns: bytes, depth: int) -> list[bytes]:
    """Keys of the nodes on a path of ``depth`` turns of 16 bytes, the root's first."""
    seen = hashlib.blake2b(digest_size=16)
    keys = [seen.digest()]
    for at in range(depth):
        seen.update(turns[16 * at : 16 * at + 16])
        keys.append(seen.copy().digest())
    return keys


def shard_nodes(shard: pa.Table) -> pa.Table:
    """All nodes of one shard.

    Nodes that other shards may have too come with their key, those of their ancestors, and the sums
    over only those subtrees below them that are this shard's own.
    """
    turns = shard["turns"].combine_chunks()
    flat = turns.flatten()
    hashes = np.stack([flat.field(name).to_numpy() for name in ("a", "b")], axis=1).reshape(-1, 2)
    n_words = flat.field("n").to_numpy()
    lengths = turns.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    first, copies, cut = (shard[name].to_numpy() for name in ("conv_id", "copies", "cut"))
    pairs = hashes.view([("a", np.int64), ("b", np.int64)]).reshape(-1)
    tree, labels = pack_turns(np.unique(pairs, return_inverse=True)[1].reshape(-1), starts, lengths)

    size = len(tree.check)
    n_convs, n_children, n_leaves, saved, length = (np.zeros(size, np.int64) for _ in range(5))
    smallest = np.full(size, np.iinfo(np.int64).max)
    depths, last, through = (np.full(size, -1, np.int64) for _ in range(3))
    shared = np.zeros(size, bool)
    state = np.zeros(len(starts), np.int64)
    levels = []
    for depth in range(int(lengths.max(initial=0)) + 1):
        active = np.flatnonzero(lengths >= depth)
        if depth:
            place = starts[active] + depth - 1
            state[active] = tree.child(state[active], labels[place])
            length[state[active]] = n_words[place]
        at = state[active]
        np.add.at(n_convs, at, copies[active])
        np.minimum.at(smallest, at, first[active])
        depths[at], through[at] = depth, active
        np.logical_or.at(shared, at, cut[active] > depth)
        levels.append(np.unique(at))
    last[state] = np.arange(len(state))

    for nodes in reversed(levels):
        own = nodes[~shared[nodes]]
        n_leaves[own] += n_children[own] == 0
        saved[own] += (n_convs[own] - 1) * length[own]
        own = own[own != 0]
        for total, value in ((n_children, 1), (n_leaves, n_leaves[own]), (saved, saved[own])):
            np.add.at(total, tree.check[own], value)

    nodes = np.concatenate(levels)
    parent = np.where(nodes == 0, 0, tree.check[nodes])
    keys: list[list[bytes] | None] = [None] * len(nodes)
    above: list[bytes | None] = [None] * len(nodes)
    for i in np.flatnonzero(shared[nodes] | shared[parent]).tolist():
        start = starts[through[nodes[i]]]
        depth = int(depths[nodes[i]])
        line = _lines(hashes[start : start + depth].tobytes(), depth)
        keys[i] = line if shared[nodes[i]] else None
        above[i] = line[-2] if depth else None
    ends = shard["ends"].take(pa.array(np.maximum(last[nodes], 0)))
    return pa.table(
        {
            "key": pa.array([k and k[-1] for k in keys], pa.binary()),
            "line": pa.array(keys, pa.list_(pa.binary())),
            "above": pa.array(above, pa.binary()),
            "depth": depths[nodes],
            "conv_id": smallest[nodes],
            "parent_conv_id": pa.array(smallest[parent], mask=shared[parent] | (nodes == 0)),
            "n_convs": n_convs[nodes],
            "n_children": n_children[nodes],
            "n_leaves": n_leaves[nodes],
            "saved_tokens": saved[nodes],
            "words": length[nodes],
            "ends": pa.array(np.where(last[nodes] >= 0, ends.to_numpy(zero_copy_only=False), None), pa.string()),
        }
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by path and id: each path's number of ids, the smallest, and a digest of all.

    Ids pass by one batch at a time, however many a path has.
    """
    path, n, first, seen = None, 0, 0, hashlib.sha256()

    def closed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = list(zip(*rows)) or [()] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["p", "q", "copies", "conv_id", "ends"]
        )

    for batch in batches:
        p, q, ids = (column.to_numpy() for column in batch.columns)
        bounds = np.flatnonzero(np.append(True, (p[1:] != p[:-1]) | (q[1:] != q[:-1]))) if len(ids) else []
        done = []
        for a, b in zip(bounds, np.append(bounds[1:], len(ids))):
            if (p[a], q[a]) != path:
                if path:
                    done.append((*path, n, first, seen.hexdigest()))
                path, n, first, seen = (p[a], q[a]), 0, ids[a], hashlib.sha256()
            seen.update(((b"," if n else b"") + ",".join(map(str, ids[a:b].tolist())).encode()))
            n += b - a
        yield closed(done)
    if path:
        yield closed([(*path, n, first, seen.hexdigest())])


def _paths(conversations: DataFrame, id_col: str, turns_col: str) -> DataFrame:
    """Distinct sequences of turns: ``(conv_id, copies, ends, turns, size)``, texts as hashes."""

    def hashed(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.struct(
            F.xxhash64(role, text).alias("a"),
            F.xxhash64(F.lit(1), role, text).alias("b"),
            F.size(words(text)).cast("bigint").alias("n"),
        )

    turns = F.coalesce(F.transform(turns_col, hashed), F.array().cast("array<struct<a:bigint,b:bigint,n:bigint>>"))
    sequences = stored(
        conversations.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("bigint").alias("conv_id"), turns.alias("turns"))
        .select("*", F.xxhash64("turns").alias("p"), F.xxhash64(F.lit(1), "turns").alias("q")),
        "sequences",
    )
    members = (
        sequences.select("p", "q", "conv_id")
        .repartition("p", "q")
        .sortWithinPartitions("p", "q", "conv_id")
        .mapInArrow(_digests, "p long, q long, copies long, conv_id long, ends string")
    )
    distinct = sequences.groupBy("p", "q").agg(F.any_value("turns").alias("turns"))
    return distinct.join(members, ["p", "q"]).select(
        "conv_id", "copies", "ends", "turns", F.size("turns").alias("size"), F.lit(1).alias("cut")
    )


def _sharded(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Give paths a shard: those with the same first ``cut`` turns share one.

    Where an opening has more turns below it than a shard should hold, ``cut`` doubles.
    """
    opening = F.xxhash64(F.slice("turns", F.lit(1), F.col("cut")))
    paths = stored(paths.withColumn("opening", opening), "paths")
    while True:
        large = (
            paths.groupBy("opening", "cut")
            .agg(F.sum("size").alias("_turns"), F.count("*").alias("_paths"))
            .where((F.col("_turns") > shard_turns) & (F.col("_paths") > 1))
            .select("opening", "cut", F.lit(True).alias("_large"))
        )
        if large.isEmpty():
            break
        deeper = paths.join(large, ["opening", "cut"], "left").withColumn(
            "cut", F.when(F.col("_large"), F.col("cut") * 2).otherwise(F.col("cut"))
        )
        paths = stored(deeper.drop("_large").withColumn("opening", opening), "paths")
    shards = (paths.agg(F.sum("size")).first()[0] or 0) // shard_turns + 1
    return paths.withColumn("shard", F.pmod("opening", F.lit(shards)))


def _merged(found: DataFrame) -> DataFrame:
    """Nodes that several shards have, with the sums over their whole subtrees."""
    nodes = stored(
        found.where("key is not null")
        .groupBy("key")
        .agg(
            F.any_value("line").alias("line"),
            F.any_value("above").alias("above"),
            F.any_value("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
            F.max("words").alias("words"),
            F.max("ends").alias("ends"),
        ),
        "upper",
    )
    below = nodes.where("above is not null").groupBy(F.col("above").alias("key")).agg(F.count("*").alias("_upper"))
    counted = nodes.join(below, "key", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("_upper", F.lit(0))
    )
    sums = (
        counted.select(
            F.explode("line").alias("key"),
            (F.col("n_leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("n_leaves"),
            (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        )
        .groupBy("key")
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )
    return stored(counted.drop("n_leaves", "saved_tokens", "line", "_upper").join(sums, "key"), "upper-nodes")


def shared_prefixes(
    conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", shard_turns: int = SHARD_TURNS
) -> DataFrame:
    """Every distinct start of the conversations, as a node of the tree of turns.

    ``conversations`` has a row per conversation: its id, an integer, and its turns in order as an
    array of ``(role, text)``.  Null roles and texts count as empty ones, a null array as no turns.
    Rows without id are left out.  Rows that share an id count as conversations of their own.  An
    empty table has no nodes, not even the root.

    Returns, per node: ``conv_id``, the smallest of the conversations that start so; ``depth``, the
    number of turns; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes
    of its subtree; ``saved_tokens``, the words that needn't be read again over that subtree if each
    node is read once; and ``ends_sha256`` over the ids of those that end here.
    """
    shards = _sharded(_paths(conversations, id_col, turns_col), shard_turns)
    found = stored(
        shards.select("shard", "conv_id", "copies", "ends", "turns", "cut").groupBy("shard").applyInArrow(shard_nodes, _NODES),
        "nodes",
    )
    upper = _merged(found)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    parents = upper.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    own = found.where("key is null")
    nodes = (
        own.where("above is null")
        .select(columns)
        .unionByName(own.where("above is not null").drop("parent_conv_id").join(parents, "above").select(columns))
        .unionByName(upper.join(parents, "above", "left").select(columns))
    )
    return nodes.withColumn("ends_sha256", F.coalesce("ends", F.sha2(F.lit(""), 256))).drop("ends")
