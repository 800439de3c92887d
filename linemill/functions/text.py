"""Tokenizers and line helpers as Spark column expressions.

Two tokenizers are in use and they differ on purpose:

* ``whitespace_words`` splits on runs of space, tab, LF, CR and form feed only -- the
  classic string tokenizer.  Vertical tab and no-break space are ordinary characters,
  so ``\\S+`` would be wrong.  Empty words never occur.
* ``space_split`` splits at every single space, keeps leading and inner empty tokens
  and drops trailing ones; an empty string gives ``['']`` and a string of only spaces
  gives ``[]``.  Spark's ``split`` keeps trailing empties, so the string is right-trimmed
  of spaces first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words for the whitespace tokenizer: space, tab, LF, CR, FF.
WHITESPACE_WORD_PATTERN = r"[^ \t\n\r\f]+"

# One line of a body together with its terminator (CRLF, lone CR or LF), or a final
# line without one.  A terminator at the very end adds no empty line.
LINE_PIECE_PATTERN = r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+"

BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_words(c: Column | str) -> Column:
    """Array of maximal runs of characters other than space, tab, LF, CR and FF."""
    return F.regexp_extract_all(_col(c), F.lit(WHITESPACE_WORD_PATTERN), 0)


def space_split(c: Column | str) -> Column:
    """Split at single spaces with trailing empty tokens dropped.

    ``''`` gives ``['']``, a string of only spaces gives ``[]``, ``' a  b '`` gives
    ``['', 'a', '', 'b']``.
    """
    s = _col(c)
    trimmed = F.rtrim(s)
    return (
        F.when(s == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def strip_bom(c: Column | str) -> Column:
    """Remove one byte-order mark at the very start of a string."""
    return F.regexp_replace(_col(c), r"\A\x{FEFF}", "")


def strip_terminator(c: Column | str) -> Column:
    """Remove the line terminator (CRLF, CR or LF) at the end of a line piece."""
    return F.regexp_replace(_col(c), r"(?:\r\n|\r|\n)\z", "")


def base_name(c: Column | str) -> Column:
    """Part of a path after the last '/'."""
    return F.substring_index(_col(c), "/", -1)


def folder_of(c: Column | str) -> Column:
    """Part of a path up to (not including) its last '/', or '' when it has none."""
    p = _col(c)
    return F.when(F.instr(p, "/") > 0, F.regexp_extract(p, r"\A(.*)/[^/]*\z", 1)).otherwise(
        F.lit("")
    )


def first_folder(c: Column | str) -> Column:
    """Part of a path before its first '/'."""
    return F.substring_index(_col(c), "/", 1)
