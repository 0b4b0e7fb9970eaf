"""The till feed: raw basket messages into the clean basket table.

Repeated messages of one basket are identical in every column, so one message per
basket_id is kept first: copies collapse before the shuffle, so a basket sent many
times costs no more than one sent once. That single exchange lays the rows out by
basket_id. They are cleaned by a per-row projection and stay in that layout for
every later step on baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.cleaning import with_clean_items

BASKET_COLUMNS = ["basket_id", "store_code", "checkout_at", "items", "n_items"]


def clean_feed(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned baskets: one row per basket_id whose cleaned items are non-empty.

    Columns: basket_id, store_code, checkout_at, items (cleaned names in cell
    order), n_items, and those named by ``extra``. Relies on the feed's promise that messages with the same
    basket_id are copies.
    """
    once = rows.select("basket_id", "store_code", "checkout_at", *extra, "cells").dropDuplicates(["basket_id"])
    cleaned = with_clean_items(once).drop("cells")
    # This aggregate needs no further shuffle. Emptiness is tested on its output so
    # that the filter stays above it: a filter on ``items`` itself would be pushed
    # down with the whole cleaning expression inlined.
    merged = cleaned.groupBy("basket_id", "store_code", "checkout_at", *extra, "items") \
        .agg(F.max(F.size("items")).cast("int").alias("n_items"))
    return merged.where(F.col("n_items") > 0).select(*BASKET_COLUMNS, *extra)


# DuckDB SQL for the cleaned baskets of ``clean_feed``, used as a common table
# expression by the SQL statements that test the Spark jobs.
WHITE_SPACE_SQL_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
CLEAN_BASKETS_SQL = f"""
    SELECT basket_id, any_value(store_code) AS store_code, any_value(checkout_at) AS checkout_at,
           any_value(items) AS items, len(any_value(items))::INTEGER AS n_items
    FROM (
      SELECT basket_id, store_code, checkout_at,
             list_filter(kept, lambda x, i: list_position(list_transform(kept, lambda y: lower(y)), lower(x)) = i) AS items
      FROM (
        SELECT basket_id, store_code, checkout_at,
               list_filter(list_transform(coalesce(cells, []::VARCHAR[]),
                                          lambda x: regexp_replace(x, '^{WHITE_SPACE_SQL_CLASS}+|{WHITE_SPACE_SQL_CLASS}+$', '', 'g')),
                           lambda x: x IS NOT NULL AND lower(x) NOT IN ('', 'nan', 'none', 'null', '-', 'n/a')) AS kept
        FROM basket_rows
      )
    )
    WHERE len(items) > 0
    GROUP BY basket_id
"""
