"""Where the test data lies.

The folder holding the data sets ``sf0.001``, ``sf0.01`` and ``sf0.1`` (and the small
``odd`` set of nulls, repeats and repeated keys, when present) comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_sets() -> list[str]:
    """The small data sets the reference-SQL tests run on."""
    names = ["sf0.001"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        names.append("odd")
    return names
