"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it: ASCII controls, the information
# separators, NEL and every space separator (the non-breaking space too).
# The class reads the same in Java regex and RE2.
WHITE_SPACE = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_fraction(c: Column | str) -> Column:
    """Drop one trailing ``.0`` from a code that was read as a number.

    ``'30102.0'`` becomes ``'30102'``; ``'.05'`` and NULL stay as they are.
    The pattern is anchored at the end of the text.
    """
    return F.regexp_replace(_col(c), r"\.0$", "")


def file_stem(path: Column | str) -> Column:
    """File name without folders and without the text after its last dot."""
    name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def normal_form(c: Column | str) -> Column:
    """Case-folded text with every run of white space turned into one blank.

    Unicode lower case; any white-space character, the non-breaking space
    included, counts as a blank; blanks at both ends are removed.  An empty
    result means the value was blank.
    """
    spaced = F.regexp_replace(F.lower(_col(c)), WHITE_SPACE + "+", " ")
    return F.trim(spaced)
