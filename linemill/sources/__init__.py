"""Reading inputs and writing text outputs."""
from linemill.sources.tables import read_table, union_inputs
from linemill.sources.text_files import read_lines, read_lines_with_offsets, read_whole_files

__all__ = [
    "read_lines",
    "read_lines_with_offsets",
    "read_table",
    "read_whole_files",
    "union_inputs",
]
