"""Jobs over the child-parent edge list ``<child> <parent>``.

Edges come from ``records.parse_edges``: token 1 is the child, token 2 the parent, and
lines with fewer than two tokens are set aside.  Names compare exactly; ``''`` is an
ordinary name and a header line is an ordinary edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import graph
from linemill.operators.families import child_families, family_sizes, sibling_pairs
from linemill.operators.lineage import chain_counts, cycle_groups, lineage, linked_pairs, root_reach
from linemill.operators.quality import repeats_per_file
from linemill.operators.records import accepted, require_well_formed, write_quarantine
from linemill.operators.records import parse_edges as parse
from linemill.session import scratch_path
from linemill.sources.outputs import job_folder, store, store_reject_counts
from linemill.sources.sinks import write_kv
from linemill.sources.tables import read_table

TABLE = "family_edges"


def edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE, "src_file", "byte_offset", "line")


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed edge lines as ``(src_file, byte_offset, child, parent)``."""
    return accepted(parse(edge_lines(spark, data_dir))).select("src_file", "byte_offset", "child", "parent")


def parse_edges(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed edges.  Lines with fewer than two tokens are stored with their provenance and
    reason in ``quarantine_dir`` (default: a fresh folder under the checkpoint folder)."""
    write_quarantine(parse(edge_lines(spark, data_dir)), quarantine_dir or scratch_path(spark, "edges_quarantine"))
    return edges(spark, data_dir)


def grandparents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Every grandchild-grandparent path of exactly two hops, one row per pair of lines.

    Stores the paths in ``out_dir/paths``, writes ``grandchild TAB grandparent`` ordered
    by both columns to ``out_dir/text`` and the count of rejected lines to
    ``out_dir/rejected`` (a grouped pass of its own: the self-join reads the edges twice).

    With ``strict``, a malformed line stops the job before it writes anything.
    """
    if strict:
        require_well_formed(parse(edge_lines(spark, data_dir)))
    out = job_folder(spark, "grandparents", out_dir)
    paths = store(graph.two_hop_paths(edges(spark, data_dir)), f"{out}/paths")
    store_reject_counts(parse(edge_lines(spark, data_dir)), f"{out}/rejected")
    write_kv(paths, f"{out}/text", ["grandchild", "grandparent"])
    return paths


def distinct_grandparents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct grandchild-grandparent pairs with their path count and distinct middles."""
    return graph.two_hop_summary(edges(spark, data_dir))


def great_grandparents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every three-hop path, one row per triple of edge lines."""
    return graph.three_hop_paths(edges(spark, data_dir))


def ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitive closure of the parent relation with the fewest hops to each ancestor.

    The result may be much larger than its input and comes straight from the join that makes it.
    """
    pairs = linked_pairs(spark, lineage(spark, edges(spark, data_dir)))
    return pairs.select("person", "ancestor", F.col("value").cast("int").alias("hops"))


def root_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name: generations up to the nearest parentless ancestor, and roots reachable."""
    return root_reach(spark, edges(spark, data_dir))


def cycle_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names on a directed cycle, with the shortest cycle length and the smallest name of
    their strongly connected group (names they reach and that reach them)."""
    return cycle_groups(spark, edges(spark, data_dir))


def family_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected connected groups: per name, the group's smallest name and its size."""
    labels = graph.connected_components(spark, edges(spark, data_dir))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return graph.salted_join(labels, sizes, "component", "name").select("name", "component", "size")


def siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of distinct children sharing at least one parent, with the count.

    The result is by definition every pair of children of each parent.  It comes straight from
    the join that makes the pairs, in tasks of bounded size.
    """
    families = store(child_families(edges(spark, data_dir)), scratch_path(spark, "families"))
    return sibling_pairs(families)


def family_units(spark: SparkSession, data_dir: str, families_path: str | None = None) -> DataFrame:
    """Children by their exact set of parents, with the number of half siblings outside it.

    Stores the family of every child at ``families_path`` (default: a fresh folder under the
    checkpoint folder).  ``families.siblings_of`` and ``cousins_of`` list people's relatives from it.
    """
    found = store(child_families(edges(spark, data_dir)), families_path or scratch_path(spark, "families"))
    return family_sizes(found).select(
        F.array_join("parents", " ").alias("parents"),
        F.size("parents").alias("parent_count"),
        "children",
        "half_siblings",
    )


def cousins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs sharing no parent whose parents include a sibling pair, with the number of
    distinct (parent of a, parent of b) sibling pairs."""
    e = graph.distinct_edges(edges(spark, data_dir))
    sib = siblings(spark, data_dir).select("a", "b")
    both_ways = sib.select(F.col("a").alias("p"), F.col("b").alias("q")).unionByName(
        sib.select(F.col("b").alias("p"), F.col("a").alias("q"))
    )
    of_p = e.select(F.col("child").alias("a"), F.col("parent").alias("p"))
    of_q = e.select(F.col("child").alias("b"), F.col("parent").alias("q"))
    links = (
        of_p.join(both_ways, "p")
        .join(of_q, "q")
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    return links.join(sib, ["a", "b"], "left_anti").select("a", "b", "links")


def ancestor_paths_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of different parent chains from each person to each ancestor; more than one means
    that lines of the family meet.  Edges on a cycle are left out."""
    return chain_counts(spark, edges(spark, data_dir))


def related_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children whose parents share an ancestor or descend from one another.

    One row per child and pair of related parents: how many names their lines share, and the
    closest of them with the sum of the hops from both.
    """
    e = graph.distinct_edges(edges(spark, data_dir))
    couples = store(
        e.select("child", F.col("parent").alias("parent_a"))
        .join(e.select("child", F.col("parent").alias("parent_b")), "child")
        .where("parent_a < parent_b"),
        scratch_path(spark, "couples"),
    )
    # A person's own name belongs to their line, at no hops even if a cycle leads back to it.
    oneself = graph.names_of(e).select(F.col("name").alias("person"), F.col("name").alias("ancestor"), F.lit(0).alias("hops"))
    lines = graph.ancestor_closure(spark, e).where("person <> ancestor").unionByName(oneself)
    a = lines.select(F.col("person").alias("parent_a"), "ancestor", F.col("hops").alias("_hops_a"))
    b = lines.select(F.col("person").alias("parent_b"), "ancestor", F.col("hops").alias("_hops_b"))
    related = (
        couples.select("parent_a", "parent_b")
        .distinct()
        .join(a, "parent_a")
        .join(b, ["parent_b", "ancestor"])
        .groupBy("parent_a", "parent_b")
        .agg(
            F.count(F.lit(1)).alias("shared"),
            F.min(F.struct((F.col("_hops_a") + F.col("_hops_b")).alias("hops"), "ancestor")).alias("_best"),
        )
    )
    return couples.join(related, ["parent_a", "parent_b"]).select(
        "child", "parent_a", "parent_b", "shared", F.col("_best.hops").alias("hops"), F.col("_best.ancestor").alias("closest")
    )


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name: edge lines and distinct names as parent (children) and as child (parents)."""
    e = edges(spark, data_dir)
    as_parent = e.groupBy(F.col("parent").alias("name")).agg(
        F.count(F.lit(1)).alias("child_lines"), F.count_distinct("child").alias("children")
    )
    as_child = e.groupBy(F.col("child").alias("name")).agg(
        F.count(F.lit(1)).alias("parent_lines"), F.count_distinct("parent").alias("parents")
    )
    return as_parent.join(as_child, "name", "full").select(
        "name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("child_lines", "children", "parent_lines", "parents")],
    )


def edge_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge file: lines, malformed, extra fields, empty names, self-loops and repeats."""
    parsed = parse(edge_lines(spark, data_dir))
    ok = F.col("reason").isNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    per_file = parsed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(~ok).alias("malformed"),
        count_if(F.col("fields") > 2).alias("extra_fields"),
        count_if(ok & ((F.col("child") == "") | (F.col("parent") == ""))).alias("empty_name"),
        count_if(ok & (F.col("child") == F.col("parent"))).alias("self_loops"),
    )
    repeats = repeats_per_file(parsed.filter(ok), ["child", "parent"])
    return per_file.join(repeats, "src_file", "left").select(
        "src_file", "lines", "malformed", "extra_fields", "empty_name", "self_loops",
        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"),
    )
