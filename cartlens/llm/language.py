"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams (one to three letters, with word bounds),
weighted by square-rooted frequency and inverse document frequency and scaled to length 1. Every
language has a few centroids, found by spherical k-means over labelled texts. The nearest centroid
by cosine gives the language. Some labelled texts are kept from the centroids and show how near texts
of a known language come at each length; a text that stays farther away is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text_arrays import mix

DIMENSIONS = 1 << 13
CENTROIDS = 3
SAMPLE_PER_LANGUAGE = 500  # labelled texts that the centroids are fitted on
MAX_DISTANCE = 0.95  # for any length
_HELD_OUT = 5  # every fifth sampled text is kept from the centroids
_LENGTHS = [5 << i for i in range(11)]  # characters at which the held-out texts are measured
UNKNOWN = "und"
_CHUNK = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Maps a code point to itself if it is a letter, else to 0."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), dtype=np.uint32, count=0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of one- to three-letter n-grams; None for a text without letters."""
    total, found = np.zeros(DIMENSIONS), False
    text = text or ""
    for i in range(0, len(text), _CHUNK):  # n-grams across chunk bounds are left out
        points = np.frombuffer(text[i:i + _CHUNK].lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letters = np.concatenate([[0], _letters()[points], [0]]).astype(np.uint64)
        letters = letters[np.append(True, (letters[1:] > 0) | (letters[:-1] > 0))]  # one gap between words
        found = found or bool(letters.any())
        for n in (1, 2, 3):
            if len(letters) >= n:
                gram = np.full(len(letters) - n + 1, n, dtype=np.uint64)
                for j in range(n):
                    gram = (gram << np.uint64(21)) ^ (gram >> np.uint64(43)) ^ letters[j:len(letters) - n + 1 + j]
                total += np.bincount(mix(gram) >> np.uint64(51), minlength=DIMENSIONS)
    return total if found else None


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray  # one row per centroid
    owners: np.ndarray  # its language
    sizes: np.ndarray  # numbers of n-grams, rising
    least: np.ndarray  # lowest cosine that a text of a known language has at each size

    def is_far(self, counts: np.ndarray, score: float) -> bool:
        """Whether a text of so many n-grams is farther from the centroids than texts of known languages."""
        return len(self.sizes) > 0 and score < np.interp(np.log(counts.sum()), np.log(self.sizes), self.least)

    def nearest(self, counts: np.ndarray) -> tuple[str, float]:
        vector = np.sqrt(counts) * self.idf
        near = self.centroids @ (vector / max(np.linalg.norm(vector), 1e-12)).astype(np.float32)
        best = int(near.argmax())
        return self.languages[self.owners[best]], float(np.clip(near[best], 0, 1))


def _cluster(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Spherical k-means."""
    centroids = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(15):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[nearest == j].sum(axis=0) if (nearest == j).any() else centroids[j]
                              for j in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


def _measure(model: LanguageModel, beginnings: list[list[np.ndarray]]) -> LanguageModel:
    """Set the lowest cosines from the n-grams of held-out texts, cut at each length."""
    sizes, least = [], []
    for grams in beginnings:
        if grams:
            sizes.append(float(np.median([_dense(g).sum() for g in grams])))
            # A few labels are wrong, and other texts may lie a little farther out.
            least.append(0.9 * float(np.quantile([model.nearest(_dense(g))[1] for g in grams], 0.005)))
    order = np.argsort(sizes, kind="stable")
    model.sizes, model.least = np.array(sizes)[order], np.array(least)[order]
    return model


_SPARSE = np.dtype([("bucket", np.uint16), ("count", np.uint32)])


def _sparse(counts: np.ndarray) -> bytes:
    used = np.flatnonzero(counts)
    out = np.empty(len(used), dtype=_SPARSE)
    out["bucket"], out["count"] = used, counts[used]
    return out.tobytes()


def _dense(raw: bytes) -> np.ndarray:
    rows = np.frombuffer(raw, dtype=_SPARSE)
    out = np.zeros(DIMENSIONS, dtype=np.float32)
    out[rows["bucket"]] = rows["count"]
    return out


def _sample(rows: DataFrame) -> DataFrame:
    """N-gram counts of sampled texts (lang, _draw, text) that have letters; every fifth is cut at all lengths instead."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for lang, draw, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "_draw", "text"))):
                if (whole := gram_counts(text)) is not None and draw % _HELD_OUT:
                    out.append((lang, draw, 0, _sparse(whole)))
                elif whole is not None:
                    parts = ((i, gram_counts(text[:n])) for i, n in enumerate(_LENGTHS, 1) if len(text) >= n)
                    out += [(lang, draw, i, _sparse(g)) for i, g in parts if g is not None]
            columns = list(zip(*out)) or [()] * 4
            types = (pa.string(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "draw", "cut", "grams"])

    return rows.select("lang", "_draw", "text").mapInArrow(count, "lang string, draw long, cut int, grams binary")


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, k: int = CENTROIDS,
                  seed: int = 7) -> LanguageModel:
    """Fit centroids on rows of (doc_id, text, lang).

    About ``per_language`` texts of each language are used, chosen by a hash of doc_id and text; only
    their n-gram counts, at most 48 kB each, leave the tasks. Rows without a label or without letters are
    skipped. Without any other row the model knows no language, and every text is ``und``.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros(DIMENSIONS), np.empty((0, DIMENSIONS), np.float32), np.empty(0, int), np.empty(0), np.empty(0))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in counts.items()
                                        for x in (lang, int(min(1.0, per_language / n) * (1 << 30)) + 1))), F.col("lang"))
    rows = _sample(labelled.withColumn("_draw", draw).where(F.col("_draw") < share)).collect()
    by_language: dict[str, list[bytes]] = {}
    beginnings: list[list[bytes]] = [[] for _ in _LENGTHS]
    for lang, _, cut, grams in sorted(rows):
        (beginnings[cut - 1] if cut else by_language.setdefault(lang, [])).append(grams)
    if not by_language:  # so few texts that all were held out
        by_language = {lang: [grams] for lang, _, _, grams in sorted(rows)}
    seen = np.zeros(DIMENSIONS)
    for grams in by_language.values():
        for g in grams:
            seen[np.frombuffer(g, dtype=_SPARSE)["bucket"]] += 1
    idf = np.log((1 + sum(map(len, by_language.values()))) / (1 + seen)) + 1
    rng, centroids, owners = np.random.default_rng(seed), [], []
    for i, grams in enumerate(by_language.values()):
        vectors = np.stack([_dense(g) for g in grams])
        np.sqrt(vectors, out=vectors)
        vectors *= idf.astype(np.float32)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        centroids.append(_cluster(vectors, k, rng))
        owners += [i] * len(centroids[-1])
    model = LanguageModel(list(by_language), idf, np.concatenate(centroids).astype(np.float32), np.array(owners),
                          np.empty(0), np.empty(0))
    return _measure(model, beginnings)


def _judge(texts: list[str | None], model: LanguageModel, max_distance: float) -> list[tuple[str, float, bool]]:
    """Language, score and whether it is rejected, for every text."""
    found = []
    for g in map(gram_counts, texts):
        lang, score = (UNKNOWN, 0.0) if g is None or not model.languages else model.nearest(g)
        far = bool(model.languages) and g is not None and (1 - score > max_distance or model.is_far(g, score))
        found.append((lang, score, g is None or bool(far)))
    return found


def identify_languages(docs: DataFrame, model: LanguageModel, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Rows of (doc_id, lang_pred, score, rejected), one per row of ``docs``.

    ``score`` is the cosine with the nearest centroid. A null text or one without letters is
    ``und`` with score 0 and is rejected, as is a text farther than ``max_distance`` (1 - score) or
    farther than labelled texts of its length. A model without languages finds ``und`` and rejects
    no text with letters.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*_judge(batch.column("text").to_pylist(), sent.value, max_distance))) or [()] * 3
            types = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(found, types))],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    schema = docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return docs.select("doc_id", "text").mapInArrow(identify, schema)


def in_known_languages(docs: DataFrame, model: LanguageModel, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` that ``identify_languages`` does not reject, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _judge(batch.column("text").to_pylist(), sent.value, max_distance)
            yield batch.filter(pa.array([not rejected for *_, rejected in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
