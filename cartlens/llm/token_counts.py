"""Count byte-pair tokens without producing their ids.

A word starts as a linked list of bytes. A heap holds the ranks of its neighbouring pairs; the
lowest-ranked pair is merged again and again, and the count is the number of bytes minus the
number of merges. Counts of recent words are remembered, since most words recur.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

MAX_TOKENS = 1024
_REMEMBERED = 200_000
_LONG_TEXT = 1 << 20
#: How byte-level vocabularies split text before merging.
_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?![^\p{White_Space}])|\p{White_Space}+")


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(other)) for b in range(256)]


def merge_ranks(vocabulary: str) -> tuple[dict[tuple[str, str], int], list[str]]:
    """Merge ranks and special strings of a byte-level BPE file's JSON text."""
    spec = json.loads(vocabulary)
    steps = spec["pre_tokenizer"]
    special = spec["added_tokens"]
    if (spec["normalizer"] or spec["model"]["type"] != "BPE" or steps["type"] != "ByteLevel"
            or steps["add_prefix_space"] or not steps["use_regex"] or spec["model"].get("ignore_merges")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special)):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
    pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"])
    return {pair: rank for rank, pair in enumerate(pairs)}, [t["content"] for t in special]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left when no neighbouring pair has a rank."""
    size = left = len(symbols)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    while heap:
        _, i, first, second = heappop(heap)
        j = after[i]
        if symbols[i] != first or j >= size or symbols[j] != second:
            continue  # an earlier merge took one of the two
        symbols[i], symbols[j] = first + second, ""
        left -= 1
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            if (pair := (symbols[i], symbols[k])) in ranks:
                heappush(heap, (ranks[pair], i, *pair))
        if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
            heappush(heap, (ranks[pair], h, *pair))
    return left


class WordCounts(dict):
    """Token count by word, worked out on first use; forgotten when full."""

    def __init__(self, ranks: dict[tuple[str, str], int]):
        super().__init__()
        self.ranks, self.letters = ranks, byte_letters()

    def __missing__(self, word: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        count = merged_length([self.letters[b] for b in word.encode("utf-8", "surrogatepass")], self.ranks)
        if len(word) < 64:
            self[word] = count
        return count


def text_counter(ranks: dict[tuple[str, str], int], special: list[str]):
    """A function from text to its number of tokens; a special string inside the text is one token."""
    words, split = WordCounts(ranks), regex.compile(_SPLIT)
    marks = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def plain(text: str) -> int:
        if len(text) < _LONG_TEXT:
            return sum(map(words.__getitem__, split.findall(text)))
        found = (m[0] for m in split.finditer(text))
        return sum(sum(map(words.__getitem__, part)) for part in iter(lambda: list(islice(found, 10_000)), []))

    def count(text: str) -> int:
        if marks is None or not marks.search(text):
            return plain(text)
        parts = marks.split(text)
        return len(parts) - 1 + sum(map(plain, parts))

    return count


def count_tokens(docs: DataFrame, vocabulary_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Rows of (doc_id, n_bytes, n_tokens, over_limit), one per row of ``docs``.

    Null and empty texts have 0 bytes and 0 tokens. The vocabulary file is read once, where the
    job is started, and sent to the tasks; its size does not depend on the documents.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = text_counter(*merge_ranks(vocabulary.value))
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            counts = [tokens(text) for text in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array([len(text.encode("utf-8", "surrogatepass")) for text in texts], pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()),
                "over_limit": pa.array([n > max_tokens for n in counts], pa.bool_())})

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
