"""Sets of names as one text cell, as column expressions.

The names stand in ascending order, joined by ', '. A name that contains ', ' or begins with a double
quote stands in double quotes, with its own double quotes doubled; every other name stands as it is.
So any set reads back unchanged, and a cell without such names can be split on ', ' alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "

# One name after a separator: quoted up to its closing quote, or everything before the next separator.
# Cells are matched with a separator put before them, so every match consumes one; nothing backtracks.
_NAME = r'(?s), ("[^"]*+(?:""[^"]*+)*+"(?=, |\z)|(?:(?!, ).)*+)'


def join_names(names: Column) -> Column:
    """The distinct names of an array as one cell."""
    def quoted(name: Column) -> Column:
        doubled = F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(F.contains(name, F.lit(SEPARATOR)) | name.startswith('"'), doubled).otherwise(name)

    return F.array_join(F.transform(F.array_sort(F.array_distinct(names)), quoted), SEPARATOR)


def split_names(cell: Column) -> Column:
    """The sorted names of a cell written by ``join_names``; null stays null."""
    def plain(name: Column) -> Column:
        inner = F.substring(name, F.lit(2), F.length(name) - 2)
        is_quoted = name.startswith('"') & name.endswith('"') & (F.length(name) >= 2)
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(name)

    names = F.regexp_extract_all(F.concat(F.lit(SEPARATOR), cell), F.lit(_NAME), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(names, plain)))
