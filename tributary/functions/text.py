"""Tokenizers and line renderers for text jobs.

Two tokenizers are provided:

* ``words``: lower-case the text (Unicode, locale-independent) and split on
  every run of characters that are not ASCII letters, digits or underscore,
  dropping empty pieces.  Accented and CJK letters therefore separate words.
* ``whitespace_tokens``: split on each single ASCII whitespace character.  An
  empty line gives one empty token; otherwise the trailing whitespace run is
  removed first, so a blank line gives no tokens while leading and inner empty
  tokens are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# space, tab, line feed, vertical tab, form feed, carriage return
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"
NON_WORD_RUN = r"[^a-z0-9_]+"


def words(line: Column) -> Column:
    """Array of lower-case ``[a-z0-9_]+`` words of the line."""
    return F.filter(F.split(F.lower(line), NON_WORD_RUN, -1), lambda w: w != "")


def whitespace_tokens(line: Column) -> Column:
    """Array of tokens split at each single whitespace character."""
    stripped = F.regexp_replace(line, ASCII_WHITESPACE + r"+\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ASCII_WHITESPACE, -1))
    )


def split_keep_inner(text: Column, separator: str) -> Column:
    """Split on each ``separator`` and drop trailing empty pieces.

    Empty pieces before the last non-empty one are kept; an empty text gives a
    single empty piece and a text of separators only gives none.
    """
    pattern = _quote(separator)
    stripped = F.regexp_replace(text, f"(?:{pattern})+\\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def _quote(literal: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in literal)
