"""Column expressions shared by the operators. All are built-in Spark SQL expressions."""

from linemill.functions.numbers import is_int_token, parse_int32
from linemill.functions.text import (
    LINE_PIECE_PATTERN,
    WHITESPACE_WORD_PATTERN,
    base_name,
    folder_of,
    space_split,
    strip_bom,
    strip_terminator,
    whitespace_words,
)

__all__ = [
    "LINE_PIECE_PATTERN",
    "WHITESPACE_WORD_PATTERN",
    "base_name",
    "folder_of",
    "is_int_token",
    "parse_int32",
    "space_split",
    "strip_bom",
    "strip_terminator",
    "whitespace_words",
]
