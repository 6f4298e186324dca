"""A text-quality score from compression.

Two zstandard dictionaries are trained, one on good and one on bad labelled texts, of which all
pieces are used.  A dictionary holds DICTIONARY_BYTES of what repeats most among them.  A text
that compresses better with the good dictionary resembles good text.  The difference of the
two compressed sizes per byte of text, passed through a logistic curve fitted on other
labelled rows, is the score: the probability that the text is good.

A short text says little, so the difference is averaged with that of a typical text; null
and empty texts score as a typical text does.  Without labels of both kinds every text
scores 0.5.  Very long texts are compressed whole, piece by piece, so that the dictionary
helps each piece alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1024  # a text is compressed in pieces of this size
LEVEL = 5
DICTIONARY_BYTES = 1 << 19
TYPICAL_BYTES = 300  # each text counts as if it had so many more bytes of typical text


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    typical: float = 0.0  # size difference per byte of labelled text
    slope: float = 0.0
    offset: float = 0.0


@lru_cache(maxsize=4)
def _compressors(good: bytes, bad: bytes) -> tuple[zstandard.ZstdCompressor, ...]:
    made = []
    for content in (good, bad):
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False))
    return tuple(made)


def size_difference(text: str | None, model: QualityModel) -> tuple[int, int]:
    """(size with the bad dictionary - size with the good one, bytes of the text)."""
    data = (text or "").encode()
    if not data or not model.good or not model.bad:
        return 0, len(data)
    with_good, with_bad = _compressors(model.good, model.bad)
    pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    return sum(len(with_bad.compress(p)) - len(with_good.compress(p)) for p in pieces), len(data)


def _per_byte(texts: list[str | None], model: QualityModel) -> np.ndarray:
    sizes = np.array([size_difference(t, model) for t in texts], dtype=float).reshape(-1, 2)
    return (sizes[:, 0] + TYPICAL_BYTES * model.typical) / (sizes[:, 1] + TYPICAL_BYTES)


def score_texts(texts: list[str | None], model: QualityModel) -> np.ndarray:
    x = _per_byte(texts, model)
    return 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -35, 35)))


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton's method."""
    scale = x.std() or 1.0
    columns = np.stack([x / scale, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ beta, -35, 35)))
        gradient = columns.T @ (y - p) - ridge * beta
        curve = (columns * (p * (1 - p) + 1e-9)[:, None]).T @ columns + ridge * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def dictionary(texts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """All of the texts if they are short enough, else what is most common in them."""
    if sum(map(len, texts)) + len(texts) <= size:
        return b"\n".join(texts)
    pieces = [t[i:i + PIECE_BYTES] for t in texts for i in range(0, len(t), PIECE_BYTES)]
    return zstandard.train_dictionary(size, pieces, k=256, d=8, steps=1, level=LEVEL).as_bytes()


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
        label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
        max_labelled: int = 6000) -> QualityModel:
    """Learn from at most `max_labelled` labelled rows (those whose ids hash lowest) with their
    whole texts.  `learn_from` restricts the labels by their id column.  Half of the rows train
    the dictionaries, half fit the curve."""
    known = labels.where(F.col(label_col).isin(0, 1))
    if learn_from is not None:
        known = known.where(learn_from)
    order = F.xxhash64(id_col)
    chosen = (known.groupBy(id_col).agg(F.max(label_col).alias("label"))
              .orderBy(order, id_col).limit(max_labelled))
    rows = (docs.where(F.length(text_col) > 0)
            .select(id_col, F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), id_col)
            .orderBy(order, id_col, "text").limit(max_labelled).select("text", "label").collect())
    good = [r["text"].encode() for r in rows[::2] if r["label"] == 1]
    bad = [r["text"].encode() for r in rows[::2] if r["label"] == 0]
    if not good or not bad:
        return QualityModel(b"", b"")

    model = QualityModel(dictionary(good), dictionary(bad))
    rest = rows[1::2]
    if len({r["label"] for r in rest}) < 2:
        return model
    sizes = np.array([size_difference(r["text"], model) for r in rest], dtype=float).sum(axis=0)
    model = replace(model, typical=float(sizes[0] / sizes[1]))
    x = _per_byte([r["text"] for r in rest], model)
    slope, offset = _fit_curve(x, np.array([float(r["label"]) for r in rest]))
    return replace(model, slope=slope, offset=offset)


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(batch.column(1).to_pylist(), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scored, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of `docs` that score at least `least`."""
    place = docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column(place).to_pylist(), model) >= least))

    return docs.mapInArrow(kept, docs.schema)
