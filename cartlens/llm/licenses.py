"""Find license notices in texts by diagonal voting.

Every pair of neighbouring words in a text is joined with the word pairs of the notice
templates. A hit at word p of the text and word q of a template votes for the diagonal p - q;
an intact notice puts all its votes on one diagonal, and a notice with a few inserted or
missing words spreads them over neighbouring diagonals. A span counts when a few neighbouring
diagonals together hold enough different word pairs of the template; they then stand in its order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Label and text of the notices looked for.
TEMPLATES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "subject to the terms of the mozilla public license"),
]
#: Phrases of two or three words that are reported wherever they stand word for word.
BASE_LABELS = ("cc-by", "gpl", "reserved")
MIN_COVERAGE = 0.75
_MAX_SHIFT = 4  # most inserted or missing words in a notice


def words(text: Column) -> Column:
    """Runs of digits, letters a-z and non-ASCII characters of the lower-cased text; null: none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def count_words(text: Column) -> Column:
    """Size of ``words`` without building them."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")


def _word_pairs(rows: DataFrame) -> DataFrame:
    """One row per pair of neighbouring words in ``_words``: its place and its hash."""
    pairs = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1)))
    return rows.withColumn("_pairs", pairs).select(
        *(c for c in rows.columns if c != "_words"),
        F.posexplode(F.slice("_pairs", 1, F.greatest(F.size("_pairs") - 1, F.lit(0)))).alias("_at", "_pair"))


def license_spans(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per notice found: doc_id, text_hash, label, notice, start, end, coverage and exact.

    Templates have up to 64 words. ``start`` and ``end`` are word numbers from 0, end exclusive; ``coverage`` is the share of the
    template's word pairs found; ``exact`` lists the starts of word-for-word places in the span.
    Null and empty texts give no rows. Rows that repeat doc_id and text count once; join the
    result back on doc_id and text_hash.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(templates or TEMPLATES)],
                                    "notice int, label string, _text string")
    # Two templates may hold the same pair; the table has one row per word of the fixed template list.
    grams = (_word_pairs(notices.withColumn("_words", words(F.col("_text"))).drop("_text"))
             .withColumnRenamed("_at", "_in_notice")
             .withColumn("_total", F.count(F.lit(1)).over(Window.partitionBy("notice"))))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("_words"))
    key = ["doc_id", "text_hash", "notice", "label", "_total"]
    diagonals = (_word_pairs(keyed).join(F.broadcast(grams), "_pair")
                 .groupBy(*key, (F.col("_at") - F.col("_in_notice")).alias("_diagonal"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, _in_notice)")).alias("_pairs")))

    along = Window.partitionBy(*key).orderBy("_diagonal")
    shift = F.least(F.lit(_MAX_SHIFT), F.shiftright(F.col("_total"), 2))
    # Each template pair counts once, however often it is repeated nearby.
    near, last = F.col("_pairs"), F.col("_diagonal")
    for i in range(1, _MAX_SHIFT + 1):
        reach = along.rangeBetween(0, i)
        near = F.when(shift == i, F.bit_or("_pairs").over(reach)).otherwise(near)
        last = F.when(shift == i, F.max("_diagonal").over(reach)).otherwise(last)
    diagonals = (diagonals.withColumn("_last", last).withColumn("coverage", F.bit_count(near) / F.col("_total")).where(F.col("coverage") >= min_coverage))
    apart = F.col("_diagonal") - F.lag("_diagonal").over(along) > shift
    full = F.bit_count("_pairs") == F.col("_total")
    return (diagonals.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("_span", F.sum("_apart").over(along))
            .groupBy(*key, "_span")
            .agg(F.min("_diagonal").cast("long").alias("start"),
                 (F.max("_last") + F.first("_total") + 1).cast("long").alias("end"),
                 F.max("coverage").alias("coverage"),
                 F.array_sort(F.collect_list(F.when(full, F.col("_diagonal").cast("long")))).alias("exact"))
            .select("doc_id", "text_hash", "label", "notice", F.greatest("start", F.lit(0)).alias("start"), "end",
                    "coverage", "exact"))
