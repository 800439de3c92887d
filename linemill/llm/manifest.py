"""A Merkle tree over a data set, which proves that a document belongs to it unchanged.

Every group of documents (a source, say) is a tree of its own: the leaves in order of their ids,
16 neighbours to a node.  The groups' roots are the leaves of the last tree.

No document is sorted to find its place.  Ids are set as bits in the 64-bit words of a bitmap, of
which only the non-empty ones are kept, and a directory holds how many ids come before each word.
The rank of an id is that number plus the bits below its own.  A node's place says which slot of
which parent it fills, so each level is one grouped aggregate over 16 slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.arrays import let
from linemill.llm.storage import stored
from linemill.operators.ordering import global_row_number

#: Nodes that share a parent, as a power of two.
SLOT_BITS = 4
SLOTS = 1 << SLOT_BITS
#: Words of the bitmap are counted in ranges of at most so many, as a power of two, then the ranges.
RANGE_BITS = 20

_PATH = "array<struct<before:string,after:string>>"


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 over the values of a row, each led by its length in bytes; a null is a dash.

    Different rows have different inputs, whatever their texts hold.
    """

    def value(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(value(c) for c in columns)), 256)


def _tree(group: str) -> Column:
    """A group's name as a key that isn't null and sorts before all others if the group is null."""
    return F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))


def _word(id_col: str) -> Column:
    return F.shiftright(F.col(id_col).cast("bigint"), 6)


def _shifted(number: int, id_col: str) -> Column:
    """``number`` moved up to the id's bit in its word."""
    return F.expr(f"shiftleft({number}L, cast(`{id_col}` & 63 as int))")


def id_index(ids: DataFrame) -> DataFrame:
    """Bitmap of the ids (``tree``, ``id``) with its directory.

    Returns ``(tree, word, bits, before, total)``: the non-empty words, the number of the tree's ids
    in earlier words, and that of all its ids.  Repeated ids count once.
    """
    words = ids.groupBy("tree", _word("id").alias("word")).agg(F.bit_or(_shifted(1, "id")).alias("bits"))
    counted = words.withColumn("n", F.bit_count("bits").cast("bigint")).withColumn(
        "range", F.shiftright("word", RANGE_BITS)
    )
    ranges = counted.groupBy("tree", "range").agg(F.sum("n").alias("n")).withColumn(
        "part", F.shiftright("range", RANGE_BITS)
    )
    parts = ranges.groupBy("tree", "part").agg(F.sum("n").alias("n"))

    def earlier(within: Sequence[str], order: str) -> Column:
        """Ids that come before a row, within a span of at most ``2**RANGE_BITS`` rows."""
        before = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(before), F.lit(0))

    parts = parts.select(
        "tree",
        "part",
        earlier(["tree"], "part").alias("_part_start"),
        F.sum("n").over(Window.partitionBy("tree")).alias("total"),
    )
    ranges = ranges.withColumn("_within", earlier(["tree", "part"], "range")).join(parts, ["tree", "part"])
    return (
        counted.withColumn("_within_range", earlier(["tree", "range"], "word"))
        .join(
            ranges.select("tree", "range", "total", (F.col("_part_start") + F.col("_within")).alias("_range_start")),
            ["tree", "range"],
        )
        .select("tree", "word", "bits", (F.col("_range_start") + F.col("_within_range")).alias("before"), "total")
    )


def ranked(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` (``tree``, ``id`` and others) with ``at``, the rank of the id in its tree from 0, and
    the tree's ``total``; both are null if the index doesn't have the id."""
    below = F.col("bits").bitwiseAND(F.bitwise_not(_shifted(-1, "id")))
    return (
        rows.withColumn("word", _word("id"))
        .join(index, ["tree", "word"], "left")
        .withColumn("_listed", F.col("bits").bitwiseAND(_shifted(1, "id")) != 0)
        .withColumn("at", F.when(F.col("_listed"), F.col("before") + F.bit_count(below)))
        .withColumn("total", F.when(F.col("_listed"), F.col("total")))
        .drop("word", "bits", "before", "_listed")
    )


def _runs(nodes: DataFrame) -> DataFrame:
    """Nodes ``(tree, total, at, hash)`` by parent: ``(tree, total, at, hashes)``.

    Of several nodes in one place, the smallest counts.
    """
    slot = F.col("at").bitwiseAND(F.lit(SLOTS - 1))
    names = [f"_{k}" for k in range(SLOTS)]
    filled = [F.min(F.when(slot == k, F.col("hash"))).alias(name) for k, name in enumerate(names)]
    return (
        nodes.groupBy("tree", "total", F.shiftright("at", SLOT_BITS).alias("run"))
        .agg(*filled)
        .select("tree", "total", F.col("run").alias("at"), F.array_compact(F.array(*names)).alias("hashes"))
    )


def _parent_hash(hashes: str) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of the trees over the leaves ``nodes``, each as its runs; the leaves' come first.

    Level ``k`` holds the trees of more than ``SLOTS**k`` leaves, and level 0 all trees.
    """
    levels = [stored(_runs(nodes), "leaves")]
    most = levels[0].agg(F.max("total")).first()[0] or 0
    reach = SLOTS
    while reach < most:
        above = levels[-1].where(F.col("total") > reach).select(
            "tree", "total", "at", _parent_hash("hashes").alias("hash")
        )
        levels.append(stored(_runs(above), "nodes"))
        reach *= SLOTS
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``(tree, hash)``: the root of each tree; that of a lone leaf is the leaf."""
    tops = None
    for k, runs in enumerate(levels):
        top = runs.where(F.col("total") <= SLOTS ** (k + 1)).select(
            "tree",
            F.when(F.col("total") == 1, F.col("hashes")[0]).otherwise(_parent_hash("hashes")).alias("hash"),
        )
        tops = top if tops is None else tops.unionByName(top)
    return tops


def _step(hashes: Column, slot: Column, total: Column) -> Column:
    """What stands beside one node of a run, as a path of one step, or of none for a lone leaf."""
    beside = F.struct(
        F.array_join(F.slice(hashes, F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice(hashes, slot + 2, F.lit(SLOTS)), "").alias("after"),
    )
    return F.when(total > 1, F.array(beside)).otherwise(F.array().cast(_PATH))


def _members(runs: DataFrame) -> DataFrame:
    """Every node of the runs as ``(tree, at, path)`` and what else the runs carry."""
    own = [c for c in runs.columns if c not in ("at", "hashes", "total", "path")]
    slot = F.col("_slot")
    return runs.select("*", F.posexplode("hashes").alias("_slot", "_hash")).select(
        *own,
        (F.col("at") * SLOTS + slot).alias("at"),
        F.concat(_step(F.col("hashes"), slot, F.col("total")), "path").alias("path"),
    )


def _with_paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The runs of leaves, each with the path from its parent up and the columns of ``roots``.

    ``roots`` holds ``tree``, ``path`` (what follows above the tree) and others.  Paths are passed
    down from run to run, so neighbours share them until the end.
    """
    found = None
    for k in reversed(range(len(levels))):
        reach = SLOTS ** (k + 1)
        runs = levels[k].where(F.col("total") <= reach).join(roots, "tree")
        if found is not None:
            lower = levels[k].where(F.col("total") > reach).join(_members(found), ["tree", "at"])
            runs = runs.unionByName(lower)
        found = runs
    return found


@dataclass(frozen=True)
class Manifest:
    """The tree over a data set, as tables in the checkpoint folder."""

    columns: tuple[str, ...]
    id_col: str
    group_col: str
    #: Bitmap and directory of the ids.
    index: DataFrame
    #: Runs of leaves with the rest of their paths, their group's root and the root of all.
    runs: DataFrame


def build_manifest(
    docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source"
) -> Manifest:
    """The Merkle tree over the rows of ``docs``; ``columns`` are what a row's hash covers, in order.

    Documents without id aren't part of it.  Rows that share group and id are one leaf: if they
    differ, the one with the smallest hash.  A null group is a group and comes first.
    """
    listed = docs.where(F.col(id_col).isNotNull())
    key = [_tree(group_col).alias("tree"), F.col(id_col).cast("bigint").alias("id")]
    index = stored(id_index(listed.select(*key)), "index")
    leaves = ranked(listed.select(*key, row_hash(*columns).alias("hash")), index)
    levels = _levels(leaves)

    groups = stored(
        global_row_number(_roots(levels), ["tree"]).withColumnsRenamed({"tree": "name", "hash": "group_root"}), "groups"
    )
    nodes = groups.select(
        F.lit("").alias("tree"),
        F.lit(groups.count()).cast("bigint").alias("total"),
        (F.col("pos") - 1).alias("at"),
        F.col("group_root").alias("hash"),
    )
    upper = _levels(nodes)
    root = _roots(upper).select("tree", F.col("hash").alias("root"), F.array().cast(_PATH).alias("path"))
    paths = _members(_with_paths(upper, root)).select((F.col("at") + 1).alias("pos"), "path", "root")
    roots = stored(
        groups.join(paths, "pos").select(F.col("name").alias("tree"), "group_root", "root", "path"), "roots"
    )
    return Manifest(tuple(columns), id_col, group_col, index, stored(_with_paths(levels, roots), "runs"))


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Hold documents as they are now against a manifest: a row for each row of ``docs``.

    Returns the id, ``leaf`` (the hash that the manifest has for it), ``group_root``, ``root``,
    ``proof_sha256`` (hash over all nodes beside the way up), ``folded_root`` (what the way up gives
    from the document as it is now) and ``verified``, whether that is the root.  Documents that the
    manifest doesn't list have nulls there and aren't verified.
    """
    rows = docs.select(
        F.col(manifest.id_col),
        _tree(manifest.group_col).alias("tree"),
        F.col(manifest.id_col).cast("bigint").alias("id"),
        row_hash(*manifest.columns).alias("_found"),
    )
    placed = (
        ranked(rows, manifest.index)
        .drop("total")
        .withColumn("_slot", F.col("at").bitwiseAND(F.lit(SLOTS - 1)).cast("int"))
        # Unlisted documents get places of their own, where no run is.
        .withColumn("at", F.coalesce(F.shiftright("at", SLOT_BITS), -1 - F.abs(F.xxhash64("id") / 2).cast("bigint")))
    )
    path = F.concat(_step(F.col("hashes"), F.col("_slot"), F.col("total")), "path")

    def climb(steps: Column) -> Column:
        beside = F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), "")
        folded = F.aggregate(
            steps, F.col("_found"), lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256)
        )
        return F.struct(F.sha2(beside, 256).alias("proof"), folded.alias("folded"))

    return (
        placed.join(manifest.runs, ["tree", "at"], "left")
        .withColumn("_way", F.when(F.col("root").isNotNull(), let(path, climb)))
        .select(
            manifest.id_col,
            F.get("hashes", "_slot").alias("leaf"),
            "group_root",
            "root",
            F.col("_way.proof").alias("proof_sha256"),
            F.col("_way.folded").alias("folded_root"),
            F.coalesce(F.col("_way.folded") == F.col("root"), F.lit(False)).alias("verified"),
        )
    )
