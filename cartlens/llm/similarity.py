"""Group documents whose word shingles overlap, by a vertically partitioned similarity join.

All shingles stand in one global order, rare ones first. Two sets of high Jaccard similarity share
a shingle near the front of both, so only these fronts are joined to find candidate pairs. The
order is cut into fragments; a pair's overlap is counted in every fragment by itself and summed,
so long documents and documents with many partners are spread over tasks.

Groups of similar documents are never expanded into all pairs. First every document is compared
with one document that shares a front shingle; this joins most of each group. Then only pairs from
different components are compared, which is enough to know every component exactly. Where many
documents share a front shingle, they are described by how they differ from one of them, the hub. Two
documents without a common difference are both at least as near to the hub as to each other, so
only those that share one of their rarest differences are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.components import components
from cartlens.llm.tables import broadcast_if_small, discard, saved, summed_counts
from cartlens.llm.text_arrays import block_words, blocks, shingles

FRAGMENTS = 8
CROWD = 32  # documents with one front shingle that are still compared directly
_BIN_BITS = 20
_REST = np.uint64((1 << (64 - _BIN_BITS)) - 1)
_SHIFT = np.uint64(64 - _BIN_BITS)
_SIGN = np.uint64(1 << 63)


def shingle_order(docs: DataFrame, n: int) -> np.ndarray:
    """Rank of each of 2**20 hash bins by the number of shingles that all documents have in it."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(1 << _BIN_BITS, dtype=np.int64)
        for _, block in blocks(batch.column("text").to_pylist()):
            hashes, _ = shingles(*block_words(block), n)
            total += np.bincount((hashes >> _SHIFT).astype(np.int64), minlength=1 << _BIN_BITS)
        return total

    counts = summed_counts(docs.select("text"), count, 1 << _BIN_BITS)
    ranks = np.empty(1 << _BIN_BITS, dtype=np.uint32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(1 << _BIN_BITS, dtype=np.uint32)
    return ranks


def _ordered_sets(texts: list[str | None], n: int, ranks: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, in the global order; signed, so Spark sorts them alike."""
    for _, block in blocks(texts):
        hashes, bounds = shingles(*block_words(block), n)
        codes = (ranks[(hashes >> _SHIFT).astype(np.int64)].astype(np.uint64) << _SHIFT) | (hashes & _REST)
        codes = (codes ^ _SIGN).view(np.int64)
        for i in range(len(block)):
            yield np.unique(codes[bounds[i]:bounds[i + 1]])


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *arrays])))


def _front(size: int, percent: int) -> int:
    """Shingles of a set that must be looked at: any partner shares one of them."""
    return size - -(-size * percent // 100) + 1 if size else 0


def document_sets(docs: DataFrame, n: int, percent: int, ranks) -> DataFrame:
    """One row per document: its set's size, a checksum, its first shingles and the last of those."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, fronts, lasts = [], [], [], []
            for codes in _ordered_sets(batch.column("text").to_pylist(), n, ranks.value):
                sizes.append(len(codes))
                mixed = codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                sums.append(int((mixed ^ (mixed >> np.uint64(29))).sum(dtype=np.uint64).view(np.int64)))
                fronts.append(codes[:_front(len(codes), percent)])
                lasts.append(int(fronts[-1][-1]) if len(codes) else None)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "size": pa.array(sizes, pa.int64()),
                                              "checksum": pa.array(sums, pa.int64()), "last": pa.array(lasts, pa.int64()),
                                              "front": _lists(fronts)})

    return docs.mapInArrow(build, "doc_id long, size long, checksum long, last long, front array<bigint>")


def _fragments(docs: DataFrame, n: int, ranks) -> DataFrame:
    """The sets of ``docs``, cut at fixed places of the global order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Frequent bins fill the end of the order, so the fragments get narrower towards it.
        bins = ((1 - 0.5 ** np.arange(1, FRAGMENTS)) * (1 << _BIN_BITS)).astype(np.uint64)
        places = ((bins << _SHIFT) ^ _SIGN).view(np.int64)
        for batch in batches:
            ids, numbers, parts = [], [], []
            for doc_id, codes in zip(batch.column("doc_id").to_pylist(),
                                     _ordered_sets(batch.column("text").to_pylist(), n, ranks.value)):
                for i, part in enumerate(np.split(codes, np.searchsorted(codes, places))):
                    ids.append(doc_id)
                    numbers.append(i)
                    parts.append(part)
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "fragment": pa.array(numbers, pa.int32()),
                                              "codes": _lists(parts)})

    return docs.mapInArrow(cut, "doc_id long, fragment int, codes array<bigint>")


def _side_by_side(pairs: DataFrame, docs: DataFrame, n: int, ranks) -> tuple[DataFrame, list[DataFrame]]:
    """The saved ``pairs`` (a, b and more) with the codes of both sets, one row per fragment; and the tables this reads."""
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "join-candidates")
    parts = saved(_fragments(docs.join(broadcast_if_small(ids, row_bytes=16), "doc_id", "left_semi"), n, ranks), "join-fragments")
    left = parts.select(F.col("doc_id").alias("a"), "fragment", F.col("codes").alias("codes_a"))
    right = parts.select(F.col("doc_id").alias("b"), "fragment", F.col("codes").alias("codes_b"))
    return left.join(broadcast_if_small(pairs, row_bytes=48), "a").join(right, ["b", "fragment"]), [ids, parts]


def _linked(pairs: DataFrame, docs: DataFrame, n: int, percent: int, ranks) -> DataFrame:
    """Those of the saved ``pairs`` (a, b, size_a, size_b) whose summed overlap reaches the similarity, as a saved table."""
    both, read = _side_by_side(pairs, docs, n, ranks)
    overlaps = (both.select("a", "b", "size_a", "size_b", F.size(F.array_intersect("codes_a", "codes_b")).alias("partial")))
    shared = F.sum("partial")
    links = (overlaps.groupBy("a", "b", "size_a", "size_b").agg(shared.alias("shared"))
             .where(100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared")))
             .select("a", "b"))
    links = saved(links, "join-links")
    discard(*read)
    return links


def _crowded_pairs(rows: DataFrame, docs: DataFrame, n: int, percent: int, ranks) -> tuple[DataFrame, DataFrame]:
    """``(links, pairs)``, both saved, among documents that share a crowded front shingle: links to its hub, and pairs left to compare.

    ``rows`` are front shingles (code, doc_id, size, component). A set follows from the hub's and the
    difference to it, so sets that differ by d shingles have differences that differ by d, too. They then
    share one of the first d + 1, in any order; in that of rising frequency few others do.
    """
    hubs = rows.groupBy("code").agg(F.min(F.struct("doc_id", "size")).alias("hub"))
    near = saved(rows.join(hubs, "code").where(F.col("doc_id") != F.col("hub.doc_id"))
                 .select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), "component",
                         F.col("hub.doc_id").alias("b"), F.col("hub.size").alias("size_b")).distinct(), "join-hubs")
    apart = F.concat(F.array_except("codes_a", "codes_b"), F.array_except("codes_b", "codes_a"))
    both, read = _side_by_side(near, docs, n, ranks)
    differences = saved(both.select("a", "b", "size_a", "size_b", "component", apart.alias("apart")), "join-differences")
    discard(near, *read)
    links = (differences.groupBy("a", "b", "size_a", "size_b").agg(F.sum(F.size("apart")).alias("n"))
             .where((100 + percent) * F.col("n") <= (100 - percent) * (F.col("size_a") + F.col("size_b"))).select("a", "b"))
    links = saved(links, "join-links")
    apart = differences.select("a", "b", "size_a", "component", F.explode("apart").alias("code"))
    often = apart.groupBy("b", "code").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("b", "a").orderBy("n", "code")) - 1
    firsts = saved(apart.join(often, ["b", "code"]).withColumn("at", place)
                   .withColumn("behind", F.count(F.lit(1)).over(Window.partitionBy("b", "a")) - F.col("at"))
                   .where((percent * F.col("at") <= (100 - percent) * F.col("size_a")) & (F.col("n") > 1))
                   .select("b", "code", "a", "size_a", "at", "behind", "component"), "join-first-differences")
    x = firsts.toDF("hub", "code", "a", "size_a", "at_a", "behind_a", "component_a")
    y = firsts.toDF("hub", "code", "b", "size_b", "at_b", "behind_b", "component_b")
    # Nothing before the first common difference is common, and from there on at most all of one side.
    least = F.col("at_a") + F.col("at_b") + F.abs(F.col("behind_a") - F.col("behind_b"))
    close = (100 + percent) * least <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
    pairs = x.join(y, ["hub", "code"]).where((F.col("component_a") < F.col("component_b")) & close)
    pairs = saved(pairs.select("a", "b", "size_a", "size_b").distinct(), "join-pairs")
    discard(differences, firsts)
    return links, pairs


def _may_reach(shared: Column, percent: int, at_a: str = "at_a", at_b: str = "at_b") -> Column:
    """Whether sets with at most ``shared`` common shingles up to places at_a and at_b can still overlap enough."""
    most = shared + F.least(F.col("size_a") - F.col(at_a), F.col("size_b") - F.col(at_b)) - 1
    return (100 + percent) * most >= percent * (F.col("size_a") + F.col("size_b"))


def _promising(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, size_a, size_b) that their fronts do not rule out.

    ``meetings`` has a row for every front shingle that a pair shares, with its place in both sets. Up to
    the end of the front that ends first, all common shingles are known, so the overlap is at most
    their number plus what the set has behind its front.
    """
    pairs = (meetings.groupBy("a", "b", "size_a", "size_b")
             .agg(F.count(F.lit(1)).alias("n"), F.max("at_a").alias("at_a"), F.max("at_b").alias("at_b"),
                  F.min("at_a").alias("first_a"), F.min("at_b").alias("first_b"))
             .where(_may_reach(F.col("n"), percent) & _may_reach(F.lit(1), percent, "first_a", "first_b")))
    last = sets.where("size > 0").select("doc_id", "last").groupBy("doc_id").agg(F.max("last").alias("last"))
    pairs = pairs.join(last.toDF("a", "last_a"), "a").join(last.toDF("b", "last_b"), "b")
    behind = F.when(F.col("last_a") <= F.col("last_b"), F.col("size_a")).otherwise(F.col("size_b"))
    most = F.col("n") + F.floor(behind * F.lit(percent) / 100 + 1)
    return (pairs.where((100 + percent) * most >= percent * (F.col("size_a") + F.col("size_b")))
            .select("a", "b", "size_a", "size_b"))


def similar_groups(docs: DataFrame, n: int = 5, min_similarity: float = 0.8) -> DataFrame:
    """Rows of (doc_id, n_shingles, component_id), one per row of ``docs``.

    Two documents are linked when the Jaccard similarity of their distinct n-word shingles is at
    least ``min_similarity`` (in whole percent); the component is the smallest doc_id reachable by
    links. Words are split at white space with A-Z in lower case. A text of fewer than n words is
    one shingle; null and wordless texts have none and are linked with nothing. Rows without doc_id
    keep a null component and link nothing; rows that repeat a doc_id are one document.
    """
    percent = math.ceil(round(100 * min_similarity, 6))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ranks = docs.sparkSession.sparkContext.broadcast(shingle_order(docs, n))
    sets = saved(document_sets(docs, n, percent, ranks), "join-sets")

    # Equal sets are linked at once and represented by their smallest document.
    known = sets.where("doc_id is not null and size > 0").select("doc_id", "size", "checksum")
    classes = known.groupBy("size", "checksum").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n"))
    same = saved(known.join(classes.where("n > 1"), ["size", "checksum"]).where("doc_id <> b")
                 .select(F.col("doc_id").alias("a"), "b"), "equal-sets")
    copies = broadcast_if_small(same.select(F.col("a").alias("doc_id")), row_bytes=16)
    fronts = (sets.where("doc_id is not null").join(copies, "doc_id", "left_anti")
              .select("doc_id", "size", F.posexplode("front").alias("at", "code")))
    # Most shingles stand in one document only; counting them where their rows meet takes one exchange.
    fronts = saved(fronts.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("code"))).where("n > 1").drop("n"), "join-fronts")
    meet = lambda rows: saved(_promising(rows, sets, percent), "join-pairs")

    # Compare every document with the one that shares most of its front among those that stand first there.
    hubs = fronts.groupBy("code").agg(F.min(F.struct("at", "doc_id", "size")).alias("hub"))
    near = (fronts.join(hubs, "code").where(F.col("doc_id") != F.col("hub.doc_id"))
            .select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), F.col("at").alias("at_a"),
                    F.col("hub.doc_id").alias("b"), F.col("hub.size").alias("size_b"), F.col("hub.at").alias("at_b")))
    best = (near.groupBy("a", "b").agg(F.count(F.lit(1)).alias("votes"))
            .groupBy("a").agg(F.max(F.struct("votes", -F.col("b"), "b"))["b"].alias("b")))
    pairs = meet(near.join(best, ["a", "b"]))
    links = _linked(pairs, docs, n, percent, ranks)
    discard(pairs)

    # What can still join two components: pairs across them that share a front shingle.
    groups = saved(components(links), "join-groups")
    everywhere = saved(fronts.join(broadcast_if_small(groups, row_bytes=32).withColumnRenamed("id", "doc_id"), "doc_id", "left")
                       .withColumn("component", F.coalesce("component", "doc_id")), "join-mixed")
    discard(fronts, groups)
    crossed = saved(everywhere.groupBy("code").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
                    .where("low < high").select("code", "n"), "join-crossed")
    mixed = saved(everywhere.join(crossed, "code").select("code", "doc_id", "size", "at", "component", "n"), "join-mixed")
    discard(everywhere, crossed)
    few = mixed.where(F.col("n") <= CROWD).drop("n")
    x = few.toDF("code", "a", "size_a", "at_a", "component_a")
    y = few.toDF("code", "b", "size_b", "at_b", "component_b")
    # A place can have at most all places before it in common too. Similar pairs pass this at every
    # shingle they share, so their rows are still counted in full.
    before = F.least("at_a", "at_b")
    across = x.join(y, "code").where((F.col("component_a") < F.col("component_b")) & _may_reach(before + 1, percent))
    to_hubs, crowded = _crowded_pairs(mixed.where(F.col("n") > CROWD), docs, n, percent, ranks)
    met = meet(across.drop("component_a", "component_b"))
    discard(mixed)
    pairs = saved(met.unionAll(crowded).distinct(), "join-pairs")
    discard(met, crowded)
    more = _linked(pairs, docs, n, percent, ranks)
    edges = saved(same.unionAll(links).unionAll(more).unionAll(to_hubs), "join-links")
    discard(pairs, same, links, more, to_hubs)
    groups = saved(components(edges), "join-groups")
    found = saved(sets.select("doc_id", "size").join(groups, F.col("doc_id") == F.col("id"), "left")
                  .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")), "similar-groups")
    discard(sets, edges, groups)
    return found


def one_of_each_group(docs: DataFrame, n: int = 5, min_similarity: float = 0.8) -> DataFrame:
    """``docs`` with only the document of smallest id from each group of similar ones."""
    copies = saved(similar_groups(docs, n, min_similarity).where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(broadcast_if_small(copies, row_bytes=16), "doc_id", "left_anti").select(*docs.columns)
