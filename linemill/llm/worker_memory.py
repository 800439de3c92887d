"""What a Python worker keeps in memory.

Spark hands a worker from task to task and from stage to stage.  Whatever an operator has stored in
it for speed would stay beside the work of all that follow.  So there is one memo at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")

_held: dict[str, object] = {}


def memo(key: str, make: Callable[[], T]) -> T:
    """The memo of that name, made if it isn't the one held; any other is given up first."""
    if key not in _held:
        release()
        _held[key] = make()
    return _held[key]


def release() -> None:
    """Give up the memo of earlier work, for operators that have none of their own."""
    _held.clear()
    pa.default_memory_pool().release_unused()


def small_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of a text column, at least a row each."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(1, batch[column].nbytes)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        if not batch.num_rows:
            yield batch


def small_slices(column: pa.Array, max_bytes: int = 4_000_000) -> Iterator[list[str]]:
    """The texts of a column, nulls as empty ones, in lists of about ``max_bytes``."""
    rows = max(1, int(len(column) * max_bytes / max(1, column.nbytes)))
    for at in range(0, len(column), rows):
        yield [text or "" for text in column.slice(at, rows).to_pylist()]
