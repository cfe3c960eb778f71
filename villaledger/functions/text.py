"""Native string helpers with the exact semantics the field rules need.

Spark's ``trim`` removes only spaces, and its casts accept text such as
``'2d'``; these helpers strip all Unicode white space and check the shape of
a number before casting, so a malformed cell is a null, never a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIGINT_MAX_DIGITS = 19


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove Unicode white space at both ends (like Python's ``str.strip``)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def line(c: str | Column, i: int) -> Column:
    """Item ``i`` of the text split on newline; null when it does not exist."""
    return F.get(F.split(_col(c), "\n"), F.lit(i))


def _digits(c: Column, sql_type: str) -> Column:
    # try_cast keeps the bigint range check; the regex rejects signs, spaces
    # and non-ASCII digits that a cast would accept.
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast(sql_type.lower()))


def digits_to_int(c: str | Column) -> Column:
    return _digits(_col(c), "INT")


def decimal_to_double(c: str | Column) -> Column:
    """Plain decimal text (``12``, ``4.5``) as a double; ``4,5`` or ``2d`` give null."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), c.try_cast("double"))


def price_amount(c: str | Column) -> Column:
    """Join every run of ``[0-9.]`` in the text and read it as a bigint.

    Commas vanish and separate numbers fuse (``'2,000 / 25'`` gives 200025);
    any dot, an empty result or an overflow gives null.
    """
    joined = F.array_join(F.regexp_extract_all(_col(c), F.lit(r"[0-9.]+"), 0), "")
    return _digits(joined, "BIGINT")


def capitalize_words(c: str | Column) -> Column:
    """Upper-case the first character of every space-separated word and
    lower-case the rest, keeping repeated spaces (Python's ``capitalize`` per word)."""
    words = F.split(_col(c), " ", -1)
    return F.array_join(
        F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))),
        " ",
    )
