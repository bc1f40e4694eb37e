"""Text cleaning for subtitle keyword extraction, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in a word: ASCII letters, digits and underscore.
NON_WORD = r"[^A-Za-z0-9_]"
ALL_DIGITS = r"\A[0-9]+\z"


def space_tokens(line: Column) -> Column:
    """Tokens of a line split at every single space, after removing trailing spaces.

    Consecutive or leading spaces give empty tokens; an empty or all-space
    line gives no tokens (NULL array, which explodes to nothing).
    """
    trimmed = F.rtrim(line)
    return F.when(trimmed != F.lit(""), F.split(trimmed, " ", -1))


def clean_token(token: Column) -> Column:
    """Delete everything outside ASCII ``[A-Za-z0-9_]`` and lower-case the rest."""
    return F.lower(F.regexp_replace(token, NON_WORD, ""))


def is_number(word: Column) -> Column:
    """True for a word made only of the digits 0-9."""
    return word.rlike(ALL_DIGITS)
