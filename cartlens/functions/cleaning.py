"""Cell cleaning as Spark column expressions (JVM-side, no Python per row).

A raw cell is stripped of surrounding Unicode white space, dropped when it is a
placeholder, and a basket keeps only the first spelling of each name compared
ignoring case, in the original order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# Lower-cased cell values that stand for "no product".
EMPTY_TOKENS = ("", "nan", "none", "null", "-", "n/a")

# Exact field values that CSV exports use for a missing cell.
NA_VALUES = ("NA", "#N/A", "<NA>")


def strip_cell(cell: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(cell, F.lit(WHITE_SPACE))


def _is_product(cell: Column, empty_tokens=EMPTY_TOKENS) -> Column:
    """Whether a stripped cell names a product."""
    return cell.isNotNull() & ~F.lower(cell).isin(*[F.lit(t) for t in empty_tokens])


def has_items(cells: str = "cells", empty_tokens=EMPTY_TOKENS) -> Column:
    """Whether anything is left of a ``cells`` array once it is cleaned; looks no further than the first product."""
    return F.coalesce(F.exists(cells, lambda x: F.coalesce(_is_product(strip_cell(x), empty_tokens), F.lit(False))), F.lit(False))


def with_clean_items(df: DataFrame, cells: str = "cells", out: str = "items",
                     empty_tokens=EMPTY_TOKENS) -> DataFrame:
    """Add ``out``: the cleaned items of the ``cells`` array, in cell order.

    Nulls and placeholders go, each cell is stripped of surrounding Unicode white
    space, and only the first cell of each case-insensitive name survives, with
    its own spelling. A null array gives an empty one. The stripped and
    lower-cased arrays are separate projections that the next one uses several
    times, so each is computed once per row rather than once per element.
    """
    staged = df.withColumn("_kept", F.filter(
        F.transform(F.coalesce(F.col(cells), F.array().cast("array<string>")), strip_cell),
        lambda x: _is_product(x, empty_tokens)))
    staged = staged.withColumn("_low", F.transform("_kept", F.lower))
    first = F.filter("_kept", lambda x, i: F.array_position(F.col("_low"), F.lower(x)) == i + 1)
    no_repeats = F.size(F.array_distinct("_low")) == F.size("_low")
    return staged.withColumn(out, F.when(no_repeats, F.col("_kept")).otherwise(first)).drop("_kept", "_low")


def lower_set(items: Column) -> Column:
    """Stripped, lower-cased, sorted and distinct form of a name array."""
    cleaned = F.filter(F.transform(items, lambda x: F.lower(strip_cell(x))),
                       lambda x: x.isNotNull() & (x != F.lit("")))
    return F.array_sort(F.array_distinct(cleaned))
