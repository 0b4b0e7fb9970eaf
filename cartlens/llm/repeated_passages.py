"""Remove passages that also stand earlier in the corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts earlier: in a document of
smaller id, or further ahead in the same one. Comparing every position with every other would not
scale, so positions meet through seeds: of the 24-byte strings inside any ``length`` bytes the one with the
smallest hash is a seed, and equal strings have equal seeds. Where the bytes around a seed are the
same as around an earlier one, all of them are copies. Each task sorts out such copies among its own
texts first, so a passage that stands everywhere brings few rows to the exchange. The remaining, partly
different surroundings go through a run-length suffix index, one seed in one task. Seeds with very many
different surroundings would overfill a task; there every string of ``length`` bytes is looked up by
its own hash, which spreads over all tasks. Whole texts that repeat another are found before all this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.repeats_index import SEPARATOR, later_copies
from cartlens.llm.tables import broadcast_if_small, saved
from cartlens.llm.text_arrays import blocks, prefix_sums, slice_hashes

LENGTH = 100
_SEED = 24
_PIECE = 1 << 16
_INDEX_BYTES = 1 << 16  # indexed together; the index takes over a hundred times as much memory
_INDEX_ROWS = 1 << 13  # surroundings of one seed that are indexed in one task


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The minimum or maximum of every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def seeds(block: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of a block of texts: number of the text, place in it, hash, and hash of the bytes around."""
    data = np.frombuffer(b"\xff".join([*block, b""]), dtype=np.uint8)
    ends = np.cumsum([len(raw) + 1 for raw in block]) - 1
    begins = ends - [len(raw) for raw in block]
    found, width = [np.empty(0, dtype=np.int64)], length - _SEED + 1
    for start in range(0, max(len(data) - length + 1, 0), _PIECE):
        piece = data[start:start + _PIECE + length - 1]
        at = np.arange(len(piece) - _SEED + 1)
        hashes = slice_hashes(prefix_sums(piece), at, at + _SEED)
        least = _sliding(hashes, width, np.minimum)
        bounds = np.concatenate([[0], np.cumsum(piece == SEPARATOR)])
        least[bounds[length:] > bounds[:-length]] = 0  # strings across two texts have no seed
        none = np.zeros(width - 1, dtype=np.uint64)
        highest = _sliding(np.concatenate([none, least, none]), width, np.maximum)
        found.append(start + np.flatnonzero(highest == hashes))
    places = np.unique(np.concatenate(found))
    text = np.searchsorted(ends, places)
    low, high = np.maximum(places + _SEED - length, begins[text]), np.minimum(places + length, ends[text])
    sums = prefix_sums(data)
    around = slice_hashes(sums, low, high) + (places - low).astype(np.uint64)
    return text, places - begins[text], slice_hashes(sums, places, places + _SEED).view(np.int64), around.view(np.int64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _spans(ids: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts and bounds of the bytes around copied seeds; those that touch are merged."""
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    start, end = np.maximum(places + _SEED - length, 0), places + length
    first = np.append(True, (ids[1:] != ids[:-1]) | (start[1:] > end[:-1]))[:len(ids)]
    return ids[first], start[first], end[np.append(first[1:], True)[:len(ids)]]


def _distinct(rows: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Whether each column differs from the one before it; a text that comes twice brings equal ones."""
    return np.append(True, np.logical_or.reduce([row[1:] != row[:-1] for row in rows]))[:len(rows[0])]


def _table(seed, around, ids, start, end) -> pa.RecordBatch:
    """Rows of a seed at ``start``, or with an ``end`` of a copied span."""
    columns = [pa.array(c, pa.int64(), from_pandas=True) if c is not None else pa.nulls(len(ids), pa.int64())
               for c in (seed, around, ids, start, end)]
    return pa.RecordBatch.from_arrays(columns, ["seed", "around", "doc_id", "start", "end"])


_ROWS = "seed long, around long, doc_id long, start long, end long"


def _seed_rows(docs: DataFrame, length: int) -> DataFrame:
    """The seeds of all texts; those with an earlier copy in the same batch are already copied spans."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = np.array(batch.column("doc_id"), dtype=np.int64), []
            for first, block in blocks(text.as_py() for text in batch.column("text")):
                text, places, hashes, around = seeds(block, length)
                found.append((hashes, around, ids[first + text], places))
            if found:
                rows = [np.concatenate(c) for c in zip(*found)]
                found.clear()  # a batch has millions of seeds, so no second copy of them is kept
                order = np.lexsort((rows[3], rows[2], rows[1]))
                for i, row in enumerate(rows):
                    rows[i] = row[order]
                fresh, first = _distinct(rows[1:]), _distinct(rows[1:2])
                again = fresh & ~first
                yield _table(*(row[first] for row in rows), None)
                yield _table(None, None, *_spans(rows[2][again], rows[3][again], length))

    return docs.mapInArrow(build, _ROWS)


def _sorted_out(rows: DataFrame, length: int) -> DataFrame:
    """Copied spans, and one place for each of the different surroundings that a seed has.

    Seeds that stand once, or always between the same bytes, leave no place.
    """

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), dtype=np.int64)  # the last surroundings so far, whose seed may go on
        shared = False  # whether its seed had others before
        for batch in batches:
            known = np.array(batch.column("end").is_valid())
            if known.any():
                yield batch.filter(pa.array(known))
            new = np.stack([np.array(batch.column(c).filter(pa.array(~known)), dtype=np.int64)
                            for c in ("seed", "around", "doc_id", "start")])
            rows = np.concatenate([held, new], axis=1)
            if not new.shape[1]:
                continue
            rows = rows[:, _distinct(rows)]
            first = _distinct(rows[:2])
            copies = rows[:, ~first]
            yield _table(None, None, *_spans(copies[2], copies[3], length))
            rows = rows[:, first]
            same = rows[0, 1:] == rows[0, :-1]
            several = np.append(shared, same) | np.append(same, False)
            yield _table(rows[0, :-1][several[:-1]], None, *rows[2:, :-1][:, several[:-1]], None)
            held, shared = rows[:, -1:], bool(several[-1])
        if shared:
            yield _table(held[0], None, held[2], held[3], None)

    return (rows.repartition(F.coalesce("seed", F.xxhash64("doc_id", "start")))
            .sortWithinPartitions("seed", "around", "doc_id", "start").mapInArrow(sort_out, _ROWS).drop("around"))


def _surroundings(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes around the given seeds."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "text", "seeds"))
            for doc_id, text, found in zip(*columns):
                raw = _bytes(text)
                places = [s["place"] for s in found]
                yield pa.RecordBatch.from_pydict({
                    "seed": pa.array([s["seed"] for s in found], pa.int64()),
                    "doc_id": pa.array([doc_id] * len(found), pa.int64()), "place": pa.array(places, pa.int64()),
                    "bytes": pa.array([raw[max(p + _SEED - length, 0):p + length] for p in places], pa.binary())})

    by_doc = saved(places.groupBy("doc_id").agg(F.collect_list(F.struct("seed", "place")).alias("seeds")), "repeat-places")
    return (docs.join(by_doc, "doc_id").select("doc_id", "text", "seeds")
            .mapInArrow(cut, "seed long, doc_id long, place long, bytes binary"))


def _shared_reach(seed: np.ndarray, side: np.ndarray) -> np.ndarray:
    """How many of a row's first bytes in ``side`` also begin another row of the same seed."""
    rows = np.concatenate([seed.astype(">i8").view(np.uint8).reshape(-1, 8), side], axis=1)
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel())
    same = np.logical_and.accumulate(rows[order[1:]] == rows[order[:-1]], axis=1).sum(axis=1) - 8
    reach = np.zeros(len(rows), dtype=np.int64)
    reach[order] = np.maximum(np.append(same, 0), np.append(0, same))
    return np.maximum(reach, 0)


def _copied_spans(rows: list[tuple], length: int) -> pa.RecordBatch:
    """Index the bytes around some seeds and return the spans that also start earlier among them."""
    seed, ids, places, texts = zip(*rows)
    seed, ids, places = np.array(seed), np.array(ids), np.array(places)
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join([*texts, b"\xff"]), dtype=np.uint8)
    most = length - _SEED
    begins = np.cumsum(sizes) - sizes
    at = begins + np.minimum(places, most)  # of the seed
    behind = at + _SEED
    steps = np.arange(most)
    left = np.where(at[:, None] - steps > begins[:, None], data[np.maximum(at[:, None] - 1 - steps, 0)], SEPARATOR)
    right = behind[:, None] + steps
    right = np.where(right < (begins + sizes)[:, None], data[np.minimum(right, len(data) - 1)], SEPARATOR)
    # Bytes that no other row of the seed shares cannot be part of a copy.
    before = np.minimum(_shared_reach(seed, left), at - begins)
    after = np.minimum(_shared_reach(seed, right), begins + sizes - behind)
    keep = before + _SEED + after >= length
    ids, sizes = ids[keep], (before + _SEED + after + 1)[keep]
    low, start = (places - before)[keep], (at - before)[keep]
    first = np.cumsum(sizes) - sizes
    inside = np.arange(sizes.sum()) - np.repeat(first, sizes)
    last = inside == np.repeat(sizes - 1, sizes)
    data = np.where(last, SEPARATOR, data[np.minimum(np.repeat(start, sizes) + inside, len(data) - 1)]).astype(np.uint8)
    number = np.unique(ids, return_inverse=True)[1]
    keys = (np.repeat(number, sizes) << 40) + np.repeat(low, sizes) + inside
    late = later_copies(data, keys, length) & (inside + length < np.repeat(sizes, sizes))
    begin = np.flatnonzero(late & ~np.append(False, late[:-1]))
    end = np.flatnonzero(late & ~np.append(late[1:], False))
    row = np.searchsorted(first, begin, side="right") - 1
    shift = low[row] - first[row]
    return pa.RecordBatch.from_arrays([pa.array(ids[row], pa.int64()), pa.array(shift + begin, pa.int64()),
                                       pa.array(shift + end + length, pa.int64())], ["doc_id", "start", "end"])


def _index_copies(surroundings: DataFrame, length: int) -> DataFrame:
    """Spans of later copies among the surroundings of equal seeds."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > _INDEX_BYTES and row[0] != held[-1][0]:  # rows of a seed stay together
                    yield _copied_spans(held, length)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield _copied_spans(held, length)

    return (surroundings.repartition("seed").sortWithinPartitions("seed")
            .mapInArrow(index, "doc_id long, start long, end long"))


def _string_rows(surroundings: DataFrame, length: int) -> DataFrame:
    """Hash and start of every string of ``length`` bytes in the surroundings whose seed is theirs."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("bytes").to_pylist()
            seed, ids, places = (np.array(batch.column(c), dtype=np.int64) for c in ("seed", "doc_id", "place"))
            sizes = np.array([len(t) for t in texts], dtype=np.int64)
            counts = np.maximum(sizes - length + 1, 0)
            if not counts.sum():
                continue
            sums = prefix_sums(np.frombuffer(b"".join(texts), dtype=np.uint8))
            row = np.repeat(np.arange(len(texts)), counts)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = (np.cumsum(sizes) - sizes)[row] + inside
            grams = np.arange(len(sums) - _SEED)
            least = _sliding(slice_hashes(sums, grams, grams + _SEED), length - _SEED + 1, np.minimum)
            own = least[at].view(np.int64) == seed[row]
            row, inside, at = row[own], inside[own], at[own]
            start = np.maximum(places[row] + _SEED - length, 0) + inside
            yield pa.RecordBatch.from_arrays(
                [pa.array(slice_hashes(sums, at, at + length).view(np.int64)), pa.array(ids[row]), pa.array(places[row]), pa.array(start)],
                ["string", "doc_id", "place", "start"])

    return surroundings.mapInArrow(build, "string long, doc_id long, place long, start long")


def _hashed_copies(surroundings: DataFrame, length: int) -> DataFrame:
    """Spans of later copies among the saved surroundings, found string by string."""
    rows = _string_rows(surroundings, length)
    firsts = saved(rows.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select("string", "first"), "repeat-strings")
    # All strings of a place hold its seed, so together they cover one span.
    return (rows.join(firsts, "string").where(F.struct("doc_id", "start") != F.col("first"))
            .groupBy("doc_id", "place").agg(F.min("start").alias("start"), (F.max("start") + length).alias("end"))
            .select("doc_id", "start", "end"))


def _text_copies(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Saved tables of the texts (doc_id, end) that repeat one of smaller id, and of doc_ids with several texts."""
    text = F.struct(F.xxhash64("text"), F.xxhash64("text", F.lit(1)))
    texts = saved(docs.select("doc_id", text.alias("hash"), F.octet_length("text").cast("long").alias("end")), "repeat-texts")
    unclear = saved(texts.groupBy("doc_id").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b").select("doc_id"), "repeat-ids")
    texts = texts.where(F.col("end") >= length).join(broadcast_if_small(unclear, row_bytes=16), "doc_id", "left_anti")
    firsts = saved(texts.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .where("first < last").select("hash", "first"), "repeat-first-texts")
    copies = texts.join(broadcast_if_small(firsts), "hash").where("doc_id <> first").select("doc_id", "end").distinct()
    return saved(copies, "repeat-whole-texts"), unclear


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans (doc_id, start, end) of bytes to remove; they may overlap and pass the text's end."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    copies, unclear = _text_copies(docs, length)
    left_out = broadcast_if_small(saved(copies.select("doc_id").unionAll(unclear), "repeat-left-out"), row_bytes=16)
    docs = docs.join(left_out, "doc_id", "left_anti")
    rows = saved(_sorted_out(_seed_rows(docs, length), length), "repeat-seeds")
    spans = copies.select("doc_id", F.lit(0).cast("long").alias("start"), "end").unionAll(rows.where("end is not null").drop("seed"))
    places = rows.where("end is null").select("seed", "doc_id", F.col("start").alias("place"))
    crowds = saved(places.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > _INDEX_ROWS).select("seed"), "repeat-crowds")
    crowded = broadcast_if_small(crowds, row_bytes=16)
    spans = spans.unionAll(_index_copies(_surroundings(docs, places.join(crowded, "seed", "left_anti"), length), length))
    if crowds.isEmpty():
        return spans
    around = saved(_surroundings(docs, places.join(crowded, "seed", "left_semi"), length), "repeat-surroundings")
    return spans.unionAll(_hashed_copies(around, length))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the columns kept (binary), n_bytes, n_removed and n_spans; columns of these names are replaced.

    Null texts count as empty. Rows that repeat doc_id and text are one document and all keep the same
    bytes; rows without doc_id, and different texts with one doc_id, are kept whole and do not count as
    earlier text.
    """
    spans = repeated_spans(docs, length)
    # Neighbouring spans are merged, so a document brings few of them.
    along = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    merged = (spans.withColumn("_new", (F.col("start") > F.coalesce(reach, F.lit(-1))).cast("int"))
              .withColumn("_run", F.sum("_new").over(along))
              .groupBy("doc_id", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans")))
    merged = saved(merged, "repeat-spans").withColumnRenamed("doc_id", "_doc")
    kept = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
                raw, parts, at, removed = _bytes(text), [], 0, 0
                for start, end in sorted((s["start"], min(s["end"], len(raw))) for s in spans or ()):
                    parts.append(raw[at:start])
                    removed, at = removed + end - start, end
                out.append((b"".join([*parts, raw[at:]]), len(raw), removed, len(spans or ())))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                [*kept, "kept", "n_bytes", "n_removed", "n_spans"])

    schema = docs.select(kept).schema.add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    joined = docs.join(broadcast_if_small(merged, row_bytes=128), F.col("doc_id") == F.col("_doc"), "left")
    return joined.select(*kept, "_spans").mapInArrow(cut, schema)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; documents of which nothing is left go.

    A character of which a cut leaves only some bytes is left out as well.
    """
    columns = docs.columns
    # Other columns get neutral names on the way, so that none is mistaken for a result.
    docs = docs.toDF(*(c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(columns)))
    rows = remove_repeats(docs, length).where((F.length("kept") > 0) | (F.col("n_removed") == 0))
    # A cut can split a character; its remaining bytes become U+FFFD, which only then is taken out.
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return rows.withColumn("text", F.when(F.col("n_removed") > 0, text).otherwise(F.col("text"))).select(*docs.columns).toDF(*columns)
