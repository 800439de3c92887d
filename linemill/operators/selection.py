"""Exact order statistics of a 32-bit integer column without sorting the data.

Radix selection: the values are offset to unsigned and their upper 16 bits are counted (at
most 65,536 groups, aggregated map-side).  The running counts tell which of these prefixes
holds the wanted position and the rank left inside it; a second pass counts the lower 16 bits
among values with that prefix.  At most 65,536 small counts per wanted position reach the
driver in each pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OFFSET = 2**31


def values_at_positions(df: DataFrame, col: str, positions: Sequence[int]) -> list[int]:
    """The values at 1-based ``positions`` of ``col`` sorted ascending (duplicates kept)."""
    unsigned = df.select((F.col(col).cast("bigint") + F.lit(_OFFSET)).alias("_u"))
    # state per wanted position: (known prefix, bits fixed so far, rank within prefix)
    states = [(0, 0, int(p)) for p in positions]
    for shift in (16, 0):
        prefixes = sorted({(pre, bits) for pre, bits, _ in states})
        conds = [
            (F.shiftright("_u", shift + 16) == F.lit(pre)) if bits else F.lit(True)
            for pre, bits in prefixes
        ]
        cond = conds[0]
        for c in conds[1:]:
            cond = cond | c
        counts = (
            unsigned.filter(cond)
            .groupBy(
                F.shiftright("_u", shift + 16).alias("_pre"),
                F.shiftright("_u", shift).bitwiseAND(F.lit(0xFFFF)).alias("_half"),
            )
            .agg(F.count(F.lit(1)).alias("_n"))
            .collect()
        )
        table: dict[int, list[tuple[int, int]]] = {}
        for r in counts:
            table.setdefault(r["_pre"], []).append((r["_half"], r["_n"]))
        nxt = []
        for pre, bits, rank in states:
            seen = 0
            for half, n in sorted(table.get(pre, [])):
                if seen + n >= rank:
                    nxt.append(((pre << 16) | half, bits + 16, rank - seen))
                    break
                seen += n
            else:
                raise ValueError(f"position beyond the data: {rank}")
        states = nxt
    return [pre - _OFFSET for pre, _, _ in states]
