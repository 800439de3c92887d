"""Document fingerprints from improbable features, comparable without the texts.

Every window of 64 bytes has an entropy, and how rarely that entropy occurs in the corpus ranks
the window.  A window that is the rarest one of enough neighbouring stretches becomes a feature.
Windows with the same bytes count together, so that a text which repeats every few bytes has
features too: the more, the longer it goes on.
A text's features fill a chain of Bloom filters, 160 to a filter.  Two fingerprints are as like
as their filters' common bits, less those that chance would give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.worker_memory import release, small_slices

WINDOW = 64
#: Neighbouring windows among which the rarest one is looked for.
STRETCH = 64
#: Stretches that a window must win, less for short texts.
LEAST_WINS = 16
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
LEVELS = 1000
#: Bytes of a long text that are looked at together.
SPAN = 1 << 18

_SHORTEST = WINDOW + STRETCH - 1
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MOST_RANK = LEVELS + 1
_SCALE = 1 << 20
_COUNTS = np.arange(WINDOW + 1)
_SUMS = np.rint(_SCALE * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(np.int64)
_STEPS = np.append(np.diff(_SUMS), 0).astype(np.int32)


def joined_bytes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of texts in a row, each filled up with zeros to the shortest usable size, and
    the bounds of each text."""
    parts = [t.encode(errors="replace").ljust(_SHORTEST, b"\0") for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return np.frombuffer(b"".join(parts), np.uint8), bounds


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Entropy of each window of bytes, as a level from 0 to 1000.

    A window differs from the one before by a byte that leaves and one that enters, so its sum of
    ``n log n`` over byte counts ``n`` follows from how often these two occur within reach.
    """
    before = np.zeros(len(data), np.uint8)
    after = np.zeros(len(data), np.uint8)
    for gap in range(1, WINDOW):
        same = (data[gap:] == data[:-gap]).view(np.uint8)
        before[gap:] += same
        after[:-gap] += same
    first = _SUMS[np.bincount(data[:WINDOW], minlength=256)].sum()
    change = _STEPS[before[WINDOW:]] - _STEPS[after[: len(data) - WINDOW]]
    sums = np.concatenate([[first], first + np.cumsum(change, dtype=np.int64)])
    most = np.log2(WINDOW)
    return np.rint(LEVELS * (most - sums / (_SCALE * WINDOW)) / most).astype(np.int64).clip(0, LEVELS)


def _pieces(texts: Sequence[str], max_chars: int = 250_000) -> Iterator[Sequence[str]]:
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= max_chars:
            yield texts[start : i + 1]
            start, held = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def entropy_ranks(docs: DataFrame, text_col: str = "text", least_level: int = 300) -> np.ndarray:
    """Rank of each entropy level by how rarely the windows of all texts have it, rarest first.

    Levels below ``least_level`` are repetitions, which say little, and rank behind all others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for texts in small_slices(batch[0]):
                for part in _pieces(texts):
                    data, _ = joined_bytes(part)
                    for at in range(0, len(data) - WINDOW + 1, SPAN):
                        levels = window_entropies(data[at : at + SPAN + WINDOW - 1])
                        total += np.bincount(levels, minlength=LEVELS + 1)
        yield pa.RecordBatch.from_pydict({"level": np.arange(LEVELS + 1), "n": total})

    rows = (
        docs.select(F.col(text_col).cast("string"))
        .mapInArrow(count, "level long, n long")
        .groupBy("level")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    seen = np.zeros(LEVELS + 1, np.int64)
    for row in rows:
        seen[row["level"]] = row["n"]
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.lexsort((np.arange(LEVELS + 1), seen))] = np.arange(LEVELS + 1)
    ranks[:least_level] = LEVELS
    return ranks


def _span_winners(data: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The window that wins each stretch, by its position."""
    ranked = ranks[window_entropies(data)]
    lowest = (ranked << 32) | np.arange(len(ranked))  # ties go to the first window
    width = 1
    while width < STRETCH:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    return lowest & 0xFFFFFFFF


def stretch_winners(
    data: np.ndarray, ranks: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the windows that win a stretch, the text of each, and how many it wins.

    The data are read in spans that overlap by a stretch, so memory doesn't grow with a text.
    """
    found = []
    for at in range(0, len(data) - _SHORTEST + 1, SPAN):
        winners = at + _span_winners(data[at : at + SPAN + _SHORTEST - 1], ranks)
        starts = np.arange(at, at + len(winners))
        owner = np.searchsorted(bounds, starts, side="right") - 1
        whole = starts + _SHORTEST <= bounds[owner + 1]
        winners, owner = winners[whole], owner[whole]
        first = np.flatnonzero(np.append(True, winners[1:] != winners[:-1])[: len(winners)])
        found.append((winners[first], owner[first], np.diff(np.append(first, len(winners)))))
    winners, owner, wins = (np.concatenate(columns) for columns in zip(*found))
    # A window can win on both sides of a span's end.
    first = np.flatnonzero(np.append(True, winners[1:] != winners[:-1]))
    return winners[first], owner[first], np.add.reduceat(wins, first)


def window_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hash of the window at each of the positions."""
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    hashed = np.zeros(len(places), np.uint64)
    for at in range(0, WINDOW, 8):
        hashed = (hashed ^ words[places + at]) * _MIX
        hashed ^= hashed >> np.uint64(32)
    return hashed


def select_features(data: np.ndarray, ranks: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the features of all texts in order, and the text of each.

    A window becomes a feature once its places in the text have won enough stretches together, and
    a further one for every ``STRETCH`` more.  If no window of a text wins enough, the most that
    one of them wins is enough.
    """
    places, text, wins = stretch_winners(data, ranks, bounds)
    hashed = window_hashes(data, places)
    order = np.lexsort((hashed, text))
    same = (hashed[order][1:] == hashed[order][:-1]) & (text[order][1:] == text[order][:-1])
    group = np.cumsum(np.append(False, ~same))
    total = np.cumsum(wins[order])
    before = (total - wins[order])[np.flatnonzero(np.append(True, ~same))]
    won = np.empty_like(wins)
    won[order] = total - before[group]
    most = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(most, text, won)
    least = np.minimum(np.clip((np.diff(bounds) - _SHORTEST) // STRETCH, 1, LEAST_WINS), most)[text]
    number = (won - least) // STRETCH
    chosen = number > (won - wins - least) // STRETCH
    again = number[chosen].astype(np.uint64) * _MIX
    return hashed[chosen] ^ again ^ (again >> np.uint64(32)), text[chosen]


def digests(texts: Sequence[str], ranks: np.ndarray) -> list[np.ndarray]:
    """Bloom filters of each text, as rows of bytes; none for an empty text."""
    out: list[np.ndarray] = []
    for part in _pieces(texts):
        data, bounds = joined_bytes(part)
        hashed, text = select_features(data, ranks, bounds)
        found = np.bincount(text, minlength=len(part))
        starts = np.cumsum(found) - found
        chain = -(-found // FEATURES_PER_FILTER)
        offsets = np.cumsum(chain) - chain
        row = offsets[text] + (np.arange(len(text)) - starts[text]) // FEATURES_PER_FILTER
        bits = np.zeros((int(chain.sum()), FILTER_BITS), bool)
        for k in range(BITS_PER_FEATURE):
            bits[row, (hashed >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
        filters = np.packbits(bits, axis=1)
        out += [
            filters[o : o + n] if t else filters[:0] for t, o, n in zip(part, offsets, chain)
        ]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 for fingerprints that share no more than chance gives, 1 for equal ones.

    Each filter of the shorter chain is held against its best match in the other one.  Two empty
    fingerprints are equal; an empty one is like no other.
    """
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return float(len(a) == len(b))
    in_a, in_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    best = []
    for own, n in zip(a, in_a):
        common = np.bitwise_count(b & own).sum(axis=1, dtype=np.int64)
        chance = n * in_b / FILTER_BITS
        best.append(((common - chance) / (np.minimum(n, in_b) - chance)).max())
    return float(np.clip(np.mean(best), 0.0, 1.0))


def add_fingerprint(
    docs: DataFrame, ranks: np.ndarray, text_col: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a column with the fingerprint of each text, its filters in base 64.

    Equal texts have equal fingerprints, repeated rows too; null and empty texts have an empty one.
    An empty table stays empty.  Other columns pass through; a column that already has the name is
    replaced.
    """

    @F.arrow_udf("string")
    def digest(column: pa.Array) -> pa.Array:
        release()
        found = (filters for texts in small_slices(column) for filters in digests(texts, ranks))
        return pa.array([base64.b64encode(f.tobytes()).decode() for f in found], pa.string())

    return docs.withColumn(name, digest.asNondeterministic()(F.col(text_col).cast("string")))


def _filters(fingerprint: str | None) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint or ""), np.uint8)
    return raw.reshape(-1, FILTER_BITS // 8)


def add_likeness(docs: DataFrame, left: str, right: str, name: str) -> DataFrame:
    """Add the likeness (0 to 1) of two columns of fingerprints; null counts as empty.

    Repeated rows are each compared, an empty table stays empty, and a column that already has the
    name is replaced.
    """

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist())
        return pa.array([likeness(_filters(x), _filters(y)) for x, y in pairs], pa.float64())

    return docs.withColumn(name, compare(F.col(left), F.col(right)))
