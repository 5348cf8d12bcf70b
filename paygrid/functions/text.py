"""Text helpers: catalog-style name keys, blank handling, display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c) -> Column:
    """Comparison key for names, usernames and catalog entries: the source
    system compares text case-insensitively and ignores trailing blanks.
    Leading blanks and inner spacing stay significant."""
    return F.lower(F.rtrim(_col(c)))


def blank_to_null(c) -> Column:
    """Null for null, empty or blank-only text, the text otherwise."""
    col = _col(c)
    return F.when(F.rtrim(col) == "", F.lit(None).cast("string")).otherwise(col)


def like_contains(text, fragment: str) -> Column:
    """Case-insensitive 'contains' where '%' and '_' in ``fragment`` act as
    LIKE wildcards and every other character, accents included, is literal."""
    escaped = fragment.replace("\\", "\\\\")
    return _col(text).ilike(f"%{escaped}%")


def money_text(amount, symbol: str = "¢") -> Column:
    """Money as display text: currency sign, two decimals, no grouping."""
    return F.concat(F.lit(symbol), F.round(_col(amount), 2).cast("decimal(38,2)").cast("string"))


def rate_text(rate) -> Column:
    """A stored rate fraction with four decimals and a percent sign."""
    return F.concat(F.round(_col(rate), 4).cast("decimal(38,4)").cast("string"), F.lit("%"))
