"""Tokenising and string measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text) -> Column:
    """Words of a text: the pieces between single spaces U+0020, empty pieces kept.

    'a  b' gives ['a', '', 'b'] and '' gives ['']; tabs, CR, newlines and
    no-break spaces stay inside words, and nothing is case-folded or normalised.
    """
    col = text if isinstance(text, Column) else F.col(text)
    return F.split(col, " ", -1)


def code_point_length(word) -> Column:
    """Length in Unicode code points (a decomposed accent counts separately)."""
    col = word if isinstance(word, Column) else F.col(word)
    return F.char_length(col)
