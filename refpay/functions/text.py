"""Text normalisation used to match people across systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (Java regex, UNICODE_CHARACTER_CLASS).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_email(c: Column) -> Column:
    """Comparable email: trimmed, then lower-cased by Unicode rules.

    Inner spaces, dots and plus tags are kept, an empty result stays empty and
    NULL stays NULL; applying it twice changes nothing.
    """
    return F.lower(trim_space(c))


def non_empty(c: Column) -> Column:
    """NULL when the text is empty."""
    return F.nullif(c, F.lit(""))
