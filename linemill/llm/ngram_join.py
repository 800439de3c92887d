"""Similarity join of documents on the Jaccard likeness of their word n-grams.

Two sets that are alike enough share a token among the first few of each, under whatever order of
all tokens.  Candidates must pass that test under several orders before their sets are compared:

1. a random order picks a short prefix of each set, a little longer than need be,
2. within it, the order by rarity picks the tokens to join on, so that passages which many
   documents quote hardly ever bring two of them together,
3. another random order is tested just before the exact comparison.

Near copies have most of these tokens in common, but are paired at one of them only.

Equal sets are one class throughout.  Groups of near copies are first held against their likeliest
original; pairs that have it in common aren't formed again, as only groups are asked for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.storage import stored
from linemill.llm.worker_memory import release, small_batches

#: Share of its length by which the first order's prefix is longer, so that the next can choose.
SLACK = 0.5
SKETCH_WORDS = 4
#: Orders under which two sets may agree on the token that brings them together.
MEETINGS = 4

_GAP = re.compile(r"[\x20\x09-\x0D]")
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def _mixed(hashed: np.ndarray) -> np.ndarray:
    hashed = (hashed ^ (hashed >> np.uint64(31))) * _MIX
    return hashed ^ (hashed >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in a row, A-Z in lower case, and each text's first word."""
    parts = [t.encode(errors="replace") for t in texts]
    data = np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)
    ends = np.cumsum([len(p) + 1 for p in parts])
    data = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    stops = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data)))])
    back = _powers(pow(_BASE, -1, 1 << 64), len(data))
    hashed = (sums[stops] - sums[starts]) * back[starts]
    return _mixed(hashed), np.searchsorted(starts, np.concatenate([[0], ends]))


def _cut(text: str, max_chars: int) -> Iterator[str]:
    """A text in parts of about that size, cut only at white space."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + max_chars)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def shingle_sets(texts: Sequence[str], size: int, max_chars: int = 500_000) -> Iterator[np.ndarray]:
    """Set of hashed runs of ``size`` words of each text, ascending.

    A text of fewer words is one run; one without words has an empty set.
    """
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held < max_chars and i + 1 < len(texts):
            continue
        if start < i and len(text) > max_chars:
            yield from shingle_sets(texts[start:i], size, max_chars)
            start = i
        if len(text) > max_chars:
            words = np.concatenate([_word_hashes([part])[0] for part in _cut(text, max_chars)])
            firsts = np.array([0, len(words)])
        else:
            words, firsts = _word_hashes(texts[start : i + 1])
        start, held = i + 1, 0
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            runs = runs * np.uint64(_BASE) + words[k : k + len(runs)]
        runs = _mixed(runs)
        for a, b in zip(firsts, firsts[1:]):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                short = np.full(1, b - a, np.uint64)
                for k in range(a, b):
                    short = short * np.uint64(_BASE) + words[k : k + 1]
                yield _mixed(short)
            else:
                yield words[:0]


def prefix_size(n: int, percent: int) -> int:
    """Tokens of a set of ``n`` of which a set that is alike enough has one among its own first."""
    return n - (percent * n + 99) // 100 + 1


def spare_tokens(n: int, percent: int) -> int:
    """How much longer the first order's prefix is.  It never falls as sets grow."""
    return min(int(SLACK * prefix_size(n, percent)), (percent * n + 99) // 100 - 1)


def joined_tokens(n: int, percent: int) -> tuple[int, int]:
    """Length of the first order's prefix, and how many of its rarest tokens to join on.

    The prefixes of two sets that are alike enough share one token more than the smaller set's
    spare ones.  So each may leave out as many as its smallest possible partner has to spare.
    """
    longer = prefix_size(n, percent) + spare_tokens(n, percent)
    return longer, longer - spare_tokens((percent * n + 99) // 100, percent)


def _described(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """A row for each text: its set's size, digest and sketch, and the tokens to choose from."""
    release()
    for batch in small_batches(batches, "text"):
        n, keep, digest, sketch, tokens = [], [], [], [], []
        for own in shingle_sets([t or "" for t in batch["text"].to_pylist()], size):
            longer, joined = joined_tokens(len(own), percent) if len(own) else (0, 0)
            n.append(len(own))
            keep.append(joined)
            digest.append((_mixed(own).sum(), _mixed(own * _SECOND).sum()))
            odd = np.bincount((own >> np.uint64(56)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
            sketch.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            tokens.append(own[:longer].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch["id"],
                pa.array(n, pa.int64()),
                pa.array(keep, pa.int32()),
                *(pa.array(np.array(d, np.uint64).view(np.int64)) for d in zip(*digest)),
                *(pa.array(np.array(s)) for s in zip(*sketch)),
                pa.array(tokens, pa.list_(pa.int64())),
            ],
            names=["id", "n", "keep", "d1", "d2", *(f"s{k}" for k in range(SKETCH_WORDS)), "tokens"],
        )


def _least_common(a: Column, b: Column, percent: int) -> Column:
    """Common tokens that sets of these sizes need."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and sketches of two sets leave room for enough common tokens.

    A sketch holds, for each of 256 parts of all tokens, whether the set has an odd number there.
    Every part in which two sketches differ holds a token that only one set has.
    """
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum(F.bit_count(F.col(f"{a}.s{k}").bitwiseXOR(F.col(f"{b}.s{k}"))) for k in range(SKETCH_WORDS))
    return (
        (100 * F.least(na, nb) >= percent * F.greatest(na, nb))
        & (apart <= na + nb - 2 * _least_common(na, nb, percent))
    )


def _firsts(tokens: Column) -> list[Column]:
    """The first of a set's tokens under each of several random orders."""
    def ranked(k: int) -> Column:
        return F.transform(tokens, lambda t: F.named_struct(F.lit("rank"), F.xxhash64(t, F.lit(k)), F.lit("token"), t))

    return [F.array_min(ranked(k))["token"].alias(f"m{k}") for k in range(MEETINGS)]


def _meet_here(a: str, b: str) -> Column:
    """Whether two sets with this token in common are paired at it.

    They are paired at the first one under the first order in which both begin alike.  If there is no
    such order, they are paired at every common token.
    """
    alike = [F.when(F.col(f"{a}.m{k}") == F.col(f"{b}.m{k}"), F.col(f"{a}.m{k}")) for k in range(MEETINGS)]
    return F.coalesce(*alike, F.col(f"{a}.token")) == F.col(f"{a}.token")


def connected(edges: DataFrame) -> DataFrame:
    """Smallest node that each node (``id``) of an edge list (``a``, ``b``) is connected with.

    Every round gives each node the smallest label among its neighbours', then that node's own
    label, so the number of rounds grows with the logarithm of the longest chain.
    """
    both = stored(
        edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges"
    )
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels, both["b"] == labels["id"])
            .groupBy("a")
            .agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("step")
        )
        ahead = labels.select(F.col("id").alias("_at"), F.col("label").alias("_ahead"))
        new = stored(
            lower.join(ahead, F.col("step") == F.col("_at")).select(
                "id", "old", F.least("step", "_ahead").alias("label")
            ),
            "labels",
        )
        if new.where("old <> label").isEmpty():
            return new.select("id", "label")
        labels = new.select("id", "label")


def _verified(
    pairs: DataFrame, docs: DataFrame, size: int, percent: int, max_broadcast_rows: int
) -> DataFrame:
    """Pairs whose sets share enough tokens, read again from the texts of their documents."""
    pairs = stored(pairs, "candidates")
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "needed")
    few = needed.count() <= max_broadcast_rows

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in small_batches(batches, "text"):
            found = list(shingle_sets([t or "" for t in batch["text"].to_pylist()], size))
            first = [np.sort(own * _SECOND)[: prefix_size(len(own), percent)] for own in found]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array([x.view(np.int64) for x in c], pa.list_(pa.int64())) for c in (found, first))],
                names=["id", "tokens", "first"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    known = stored(
        docs.join(F.broadcast(needed) if few else needed, "id")
        .select("id", "text")
        .mapInArrow(sets, f"id {kind}, tokens array<long>, first array<long>"),
        "sets",
    )
    a, b = known.alias("x"), known.alias("y")
    na, nb = F.size("x.tokens"), F.size("y.tokens")
    common = F.size(F.array_intersect("x.tokens", "y.tokens"))
    return (
        pairs.join(a, F.col("a") == F.col("x.id"))
        .join(b, F.col("b") == F.col("y.id"))
        .where(F.arrays_overlap("x.first", "y.first"))
        .where(100 * common >= percent * (na + nb - common))
        .select("a", "b")
    )


def link_similar(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    percent: int = 80,
    max_broadcast_rows: int = 200_000,
) -> DataFrame:
    """Groups of documents whose sets of word runs are alike, directly or through others.

    Two documents link if their sets of runs of ``size`` words (A-Z in lower case) have at least
    ``percent`` % of their joint tokens in common.  Returns a row per document: the id,
    ``n_shingles``, and ``component_id``, the smallest id that it is connected with, its own
    included.  Null, empty and blank texts have no tokens and link with nothing.  Rows without id
    have no ``component_id``; rows that share an id are one node.  Other columns play no part.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketch = [f"s{k}" for k in range(SKETCH_WORDS)]
    described = stored(
        texts.mapInArrow(
            lambda batches: _described(batches, size, percent),
            f"id {kind}, n long, keep int, d1 long, d2 long, {', '.join(s + ' long' for s in sketch)}, tokens array<long>",
        ),
        "described",
    )
    classes = stored(
        described.where("n > 0 and id is not null")
        .groupBy("d1", "d2")
        .agg(F.min("id").alias("id"), *(F.any_value(c).alias(c) for c in ("n", "keep", *sketch, "tokens"))),
        "classes",
    )

    posted = classes.select("id", F.explode("tokens").alias("token"))
    shared = posted.groupBy("token").agg(F.count("*").alias("times")).where("times > 1")
    alone = F.size("tokens") - F.size("common")
    firsts = _firsts(F.col("joined"))
    index = stored(
        posted.join(shared.hint("merge"), "token")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("times", "token"))).alias("common"))
        .join(classes.hint("merge"), "id")
        .withColumn("alone", alone)
        .where("alone < keep")
        .withColumn("joined", F.expr("slice(common.token, 1, greatest(keep - alone, 0))"))
        .select("id", "n", *sketch, "alone", *firsts, "joined")
        .select("id", "n", *sketch, "alone", *(f"m{k}" for k in range(MEETINGS)), F.explode("joined").alias("token")),
        "index",
    )

    likeliest = index.groupBy("token").agg(
        F.min(F.struct("alone", "id", "n", *sketch)).alias("hub"), F.count("*").alias("times")
    ).where("times > 1").select("token", "hub.*")
    to_hub = (
        index.alias("x")
        .join(likeliest.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.id") != F.col("y.id")) & _may_link("x", "y", percent))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .distinct()
    )
    hub_links = stored(_verified(to_hub, texts, size, percent, max_broadcast_rows), "links")
    hubs = hub_links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("hub"))
    placed = stored(
        index.join(hubs, "id", "left").withColumn("hub", F.coalesce("hub", "id")), "placed"
    )
    pairs = (
        placed.alias("x")
        .join(
            placed.alias("y"),
            (F.col("x.token") == F.col("y.token"))
            & (F.col("x.id") < F.col("y.id"))
            & (F.col("x.hub") != F.col("y.hub"))
            & _meet_here("x", "y")
            & _may_link("x", "y", percent),
        )
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .distinct()
    )
    links = _verified(pairs, texts, size, percent, max_broadcast_rows).union(hub_links)
    groups = connected(links).withColumnRenamed("id", "class")
    named = (
        classes.select("d1", "d2", F.col("id").alias("class"))
        .join(groups, "class", "left")
        .select("d1", "d2", F.coalesce("label", "class").alias("component"))
    )
    return (
        described.select("id", "n", "d1", "d2")
        .join(named, ["d1", "d2"], "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
    )
