"""Text cleaning as column expressions.

Landed values are padded with spaces or tabs and use empty text for "no
value". Cleaning trims Unicode white space at both ends (Spark's ``trim``
only removes spaces) and turns the empty result into NULL. Zero and other
non-empty text are kept as they are, case included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode counts as white space, tabs and line ends included.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _trimmed(col: Column) -> Column:
    """True where text begins and ends with a visible ASCII character, so that there is nothing to trim.

    Nearly all landed text is like that, and comparing its ends costs far less
    than looking each of them up among the kinds of white space.
    """
    first, last = col, F.substring(col, -1, 1)
    return (first >= "!") & (first < "\x7f") & (last >= "!") & (last < "\x7f")


def strip_text(col: Column) -> Column:
    """Trim white space of any kind from both ends; NULL stays NULL."""
    return F.when(_trimmed(col), col).otherwise(F.btrim(col, F.lit(_SPACE)))


def clean_text(col: Column) -> Column:
    """Trimmed text, with empty or all-blank text turned into NULL."""
    return F.when(_trimmed(col), col).otherwise(F.nullif(F.btrim(col, F.lit(_SPACE)), F.lit("")))
