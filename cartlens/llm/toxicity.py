"""Toxicity scores from averaged subword embeddings and a linear softmax.

A passage is any word with the next one. It is represented by the average of the embeddings of its
words' character n-grams (word bounds included), so a misspelt insult shares most vectors with the
insult itself. Embeddings and softmax weights are trained together on document labels: in every
round a document is represented by its most toxic passage, which is what a label of a long text is
about. A text scores as its most toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text_arrays import FOLD, WHITE, blocks, mix

BUCKET_BITS = 17
GRAM_SIZES = (3, 4)
DIMENSIONS = 8
TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 2500  # most labelled texts of each class that the model is fitted on
THRESHOLD = 0.3
UNSEEN = 0.7


def passages(block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets of a block in word order; where each passage begins in them, its size, and the text it is from."""
    data = FOLD[np.frombuffer(b"\n" + b"\n".join(block) + b"\n\n\n", dtype=np.uint8)]
    white = WHITE[data]
    data = np.where(white, np.uint8(32), data).astype(np.uint64)
    limits = np.cumsum([0, *(len(raw) + 1 for raw in block)])
    begins = white[:-1] & ~white[1:]  # at the white space before a word
    word = np.cumsum(begins)
    before = np.concatenate([[0], word])[limits[:-1]]  # words before each text
    text = np.repeat(np.arange(len(block)), np.diff(limits))
    grams, places = [], []
    for n in GRAM_SIZES:
        size = limits[-1]
        inner = np.zeros(size, dtype=bool)
        packed = np.full(size, n, dtype=np.uint64)
        for j in range(n):
            packed = (packed << np.uint64(8)) | data[j:j + size]
            if 0 < j < n - 1:
                inner |= white[j:j + size]
        at = np.flatnonzero(~inner)
        grams.append((mix(packed[at]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        places.append(at)
    grams, places = np.concatenate(grams), np.concatenate(places)
    owner = text[places]
    key = owner.astype(np.int64) << 32 | np.maximum(word[places] - before[owner] - 1, 0)
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    owner = owner[order][starts]
    ends = np.append(starts[1:], len(order))
    joined = np.append(owner[1:] == owner[:-1], False)[:len(owner)]  # with the next word
    ends = np.where(joined, np.append(ends[1:], 0)[:len(ends)], ends)
    alone = ~joined & np.append(False, joined[:-1])[:len(joined)]  # a last word is already in a passage
    return grams[order], starts[~alone], (ends - starts)[~alone], owner[~alone]


def _means(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The mean of every passage's values; passages overlap."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (sums[starts + sizes] - sums[starts]) / sizes


@dataclass
class ToxicityModel:
    weights: np.ndarray  # each bucket's part in the toxic minus the clean logit
    bias: float

    def scores(self, block: list[bytes]) -> np.ndarray:
        out = np.full(len(block), -np.inf)
        grams, starts, sizes, owner = passages(block)
        if len(starts):
            np.maximum.at(out, owner, _means(self.weights[grams], starts, sizes) + self.bias)
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def train(texts: list[str], labels: list[int], rounds: int = 60, rate: float = 0.02, seed: int = 3) -> ToxicityModel:
    """Fit embeddings and softmax by Adam on whole rounds over all texts."""
    parts, size, bounds = [], 0, [(0, 0)]  # where each block's n-grams and passages begin
    for first, block in blocks(texts):
        grams, starts, sizes, owner = passages(block)
        parts.append((grams, starts + size, sizes, owner + first))
        size += len(grams)
        bounds.append((size, bounds[-1][1] + len(starts)))
    y = np.array(labels)
    if not parts or len(set(labels)) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, dtype=np.float32), 20.0 if labels and labels[0] else -20.0)
    grams, starts, sizes, owner = (np.concatenate(p) for p in zip(*parts))
    del parts
    spans = [(slice(g, h), slice(p, q), g) for (g, p), (h, q) in zip(bounds, bounds[1:])]
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.001, (1 << BUCKET_BITS, DIMENSIONS)), rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    with_text = np.flatnonzero(np.diff(owner, prepend=-1))
    for step in range(1, rounds + 1):
        embedding, softmax, bias = params
        toxic = (embedding @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
        # Block by block: the sums behind the means take several times the room of the n-grams.
        near = np.concatenate([_means(toxic[grams[g]], starts[p] - begin, sizes[p]) for g, p, begin in spans])
        # The highest passage of every text.
        top = np.maximum.reduceat(near, with_text)
        best = np.flatnonzero(near == np.repeat(top, np.diff(np.append(with_text, len(near)))))
        best = best[np.diff(owner[best], prepend=-1) > 0]
        count = sizes[best]
        ends = np.cumsum(count)
        ids = grams[np.repeat(starts[best] - ends + count, count) + np.arange(ends[-1])]
        bags = np.add.reduceat(embedding[ids], ends - count) / count[:, None]
        logits = bags @ softmax + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = p / p.sum(axis=1, keepdims=True)
        error[np.arange(len(best)), y[owner[best]]] -= 1
        error /= len(best)
        back = np.repeat(error @ softmax.T / count[:, None], count, axis=0)
        slope = np.stack([np.bincount(ids, back[:, d], 1 << BUCKET_BITS) for d in range(DIMENSIONS)], axis=1)
        for param, grad, (mean, square) in zip(params, (slope, bags.T @ error, error.sum(axis=0)), moments):
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad ** 2 - square)
            param -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    embedding, softmax, bias = params
    weights = (embedding @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
    # N-grams that no training text has count nearly like the average one; a misspelt insult has some of them.
    seen = sum(np.bincount(grams[g], minlength=len(weights)) for g, *_ in spans)
    weights[seen == 0] = UNSEEN * (weights * seen).sum() / seen.sum()
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE,
                 clean_sample: int = CLEAN_SAMPLE) -> ToxicityModel:
    """Train on at most ``toxic_sample`` and ``clean_sample`` documents, chosen by a hash of their ids.

    ``labels`` holds (doc_id, toxic); rows with nulls are skipped.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [r for value, most in ((0, clean_sample), (1, toxic_sample))
              for r in known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()]
    if not chosen:
        return train([], [])
    sample = docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of (doc_id, score, predicted), one per row of ``docs``; texts without words score about 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.scores(block) for _, block in blocks(batch.column("text").to_pylist())]
            scores = np.concatenate([np.empty(0), *found])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64()),
                                              "predicted": pa.array((scores >= threshold).astype(np.int32), pa.int32())})

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        score, "doc_id long, score double, predicted int")
