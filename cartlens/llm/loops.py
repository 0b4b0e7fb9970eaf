"""Find and collapse stretches of text that repeat the same words over and over."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cartlens.llm.periods import periodic_runs
from cartlens.llm.text_arrays import blocks

_RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _word_numbers(texts: list[list[bytes]]) -> np.ndarray:
    """One number per word of all texts; two are equal when they are the same word of the same text."""
    numbers, before = [], 0
    for words in texts:
        last = dict(zip(words, range(before, before + len(words))))
        numbers.append(np.fromiter(map(last.__getitem__, words), dtype=np.int64, count=len(words)))
        before += len(words)
    return np.concatenate(numbers)


def collapse_loops(docs: DataFrame, min_length: int = 6, min_exponent: int = 4, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` with runs and collapsed, one row per row.

    ``runs`` lists every periodic run (start, length and period in words, sorted by start and period) of
    at least ``min_length`` words and ``min_exponent`` periods. ``collapsed`` is the text with one period
    of each run, its words joined by single spaces. Words are split at white space and compared exactly.
    Null and wordless texts have no runs and collapse to the empty text.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, left = [], []
            for _, block in blocks(batch.column("text").to_pylist()):
                texts = [raw.split() for raw in block]
                bounds = np.cumsum([0, *map(len, texts)])
                runs = periodic_runs(_word_numbers(texts), min_length, min_exponent)
                change = np.zeros(bounds[-1] + 1, dtype=np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(change) == 0
                split = np.searchsorted(runs[:, 0], bounds)
                for i, words in enumerate(texts):
                    own = runs[split[i]:split[i + 1]] - [bounds[i], 0, 0]
                    found.append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
                    left.append(b" ".join(compress(words, kept[bounds[i]:bounds[i + 1]]) if len(own) else words))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(found, schema), pa.array([t.decode("utf-8", "replace") for t in left], pa.string())],
                [*keep, "runs", "collapsed"])

    schema = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    out = docs.select(*keep).schema.add("runs", _RUNS).add("collapsed", "string")
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(collapse, out)
