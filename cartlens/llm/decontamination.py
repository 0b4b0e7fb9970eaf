"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item inside a long document has a tiny resemblance to it, so the search asks for
containment. Items are grouped by size, and each keeps its smallest shingle hashes: as many as
items of that size class may miss, plus one. Any document that contains enough of the item then
holds at least one of these hashes, so looking up the document's shingles among them finds every
match. Candidates are verified with the item's whole shingle set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.tables import broadcast_if_small, saved
from cartlens.llm.text_arrays import MARKS, block_words, blocks, shingles, text_shingles

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
_BLOCK_BYTES = 32 << 20  # shingle hashes of the items that are sent to the tasks at once
_LINKS = "doc_id long, item_id long, n_words int, shared long, item_shingles long, containment double"


def sketch_size(n_shingles: int, min_containment: float) -> int:
    """Hashes to keep for an item: the most that its size class (up to the next power of two) may miss, plus 1."""
    largest = 1 << max(0, n_shingles - 1).bit_length()
    return min(n_shingles, int((1 - min_containment) * largest + 1e-9) + 1)


def item_shingles(items: DataFrame, n: int) -> DataFrame:
    """The distinct shingle hashes of every item; an item of fewer than n words is one shingle of all its words."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sizes = [len(a) for a in text_shingles(texts, 1, MARKS)]
            sets = [np.unique(a if k >= n else next(text_shingles([t], max(k, 1), MARKS))).tobytes()
                    for t, k, a in zip(texts, sizes, text_shingles(texts, n, MARKS))]
            yield pa.RecordBatch.from_pydict({"item_id": batch.column("item_id"),
                                              "n_words": pa.array([min(n, k) for k in sizes], pa.int32()),
                                              "hashes": pa.array(sets, pa.binary())})

    return (items.selectExpr("cast(item_id as bigint) item_id", "text")
            .mapInArrow(shingle, "item_id long, n_words int, hashes binary").where("n_words > 0"))


def _search(docs: DataFrame, items: list, n: int, min_containment: float) -> DataFrame:
    """Match one block of items against all documents."""
    sets = [np.frombuffer(row["hashes"], dtype=np.uint64) for row in items]
    kept = [s[:sketch_size(len(s), min_containment)] for s in sets]
    keys, owners = np.concatenate(kept), np.repeat(np.arange(len(kept)), [len(k) for k in kept])
    order = np.argsort(keys, kind="stable")
    sent = docs.sparkSession.sparkContext.broadcast(
        (keys[order], owners[order], sets, np.array([row["item_id"] if row["item_id"] is not None else -1 for row in items]),
         [row["item_id"] is None for row in items]))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners, sets, ids, missing = sent.value
        for batch in batches:
            doc_ids, out = batch.column("doc_id").to_pylist(), []
            for first, block in blocks(batch.column("text").to_pylist()):
                hashes, bounds = shingles(*block_words(block, MARKS), n)
                low, high = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, side="right")
                hits = np.flatnonzero(high > low)
                rows = np.searchsorted(bounds, hits, side="right") - 1
                pairs = {(row, owner) for row, i in zip(rows.tolist(), hits) for owner in owners[low[i]:high[i]].tolist()}
                for row, owner in sorted(pairs):
                    shared = int(np.isin(sets[owner], hashes[bounds[row]:bounds[row + 1]]).sum())
                    if shared >= min_containment * len(sets[owner]) - 1e-9:
                        out.append((doc_ids[first + row], None if missing[owner] else int(ids[owner]), n, shared,
                                    len(sets[owner]), shared / len(sets[owner])))
            columns = list(zip(*out)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.float64()]
            names = ["doc_id", "item_id", "n_words", "shared", "item_shingles", "containment"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(match, _LINKS)


def contained_items(docs: DataFrame, items: DataFrame, n: int = SHINGLE_WORDS,
                    min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per document and item whose shingles it holds to at least ``min_containment``.

    Words ignore case and punctuation. Items of fewer than n words are matched as a whole; null
    and wordless items and texts match nothing. Repeated rows give repeated links. Items are sent
    to the tasks in blocks of a fixed number of bytes, each block matched with every document.
    """
    table = saved(item_shingles(items, n), "benchmark-shingles")
    size = table.groupBy("n_words").agg(F.sum(F.length("hashes") + 64).alias("bytes")).orderBy("n_words").collect()
    found = None
    for words, total in size:
        parts = -(-total // _BLOCK_BYTES)
        for part in range(parts):
            rows = table.where((F.col("n_words") == words)
                               & (F.pmod(F.xxhash64("hashes"), F.lit(parts)) == part)).collect()
            if rows:
                links = _search(docs, rows, words, min_containment)
                found = links if found is None else found.unionAll(links)
    return found if found is not None else docs.sparkSession.createDataFrame([], _LINKS)


def without_contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = saved(contained_items(docs, items).select("doc_id").distinct(), "leaked-documents")
    return docs.join(broadcast_if_small(leaked, row_bytes=16), "doc_id", "left_anti").select(*docs.columns)
