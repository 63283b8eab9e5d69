"""Scores text quality with attention over passages, learned from labelled documents.

A text is a bag of passages of equal length. Each passage is encoded by how
often each kind of character follows each other kind, and how often a word
follows itself. A gate learns from document labels alone how much each passage
counts; the weighted sum of the encoded passages gives the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from retailforge.llm.samples import in_sample
from retailforge.llm.tokens import split_words, text_slices

PASSAGE_BYTES = 512
#: Kinds of bytes: each common mark is its own; letters, digits and the rest are grouped.
MARKS = " \n.,!?$%&*#|-'\""
KINDS = len(MARKS) + 6
FEATURES = KINDS * KINDS + KINDS + 2

_KIND = np.full(256, len(MARKS) + 5, dtype=np.int64)
_KIND[128:] = len(MARKS) + 3
for _at, _group in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "", "\t\r\x0b\x0c")):
    _KIND[[ord(c) for c in _group]] = len(MARKS) + _at
for _at, _mark in enumerate(MARKS):
    _KIND[ord(_mark)] = _at


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of the texts of a slice, and each text's first passage.

    An empty text has one passage, of zeros.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(counts)])
    total = int(first[-1])
    text = np.repeat(np.arange(len(sizes)), sizes)
    passage = first[text] + (np.arange(len(data)) - offsets[text]) // PASSAGE_BYTES
    kind = _KIND[data]
    same = passage[1:] == passage[:-1]
    pairs = passage[1:][same] * (KINDS * KINDS) + kind[:-1][same] * KINDS + kind[1:][same]
    length = np.bincount(passage, minlength=total).astype(np.float32)
    scale = 1 / np.maximum(length, 1)[:, None]
    out = np.empty((total, FEATURES), dtype=np.float32)
    out[:, :KINDS * KINDS] = np.sqrt(np.bincount(pairs, minlength=total * KINDS * KINDS).reshape(total, -1) * scale)
    out[:, KINDS * KINDS:-2] = np.sqrt(np.bincount(passage * KINDS + kind, minlength=total * KINDS).reshape(total, -1) * scale)
    words = split_words(data, offsets)
    again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    told = [np.bincount(passage[words.places[at]], minlength=total) for at in (again, slice(None))]
    out[:, -2] = np.sqrt(told[0] / np.maximum(told[1], 1))
    out[:, -1] = np.log1p(length) / 6
    return out, first


class AttentionModel:
    """Gated attention over encoded passages, and a logistic score of their weighted sum."""

    SHAPES = {"encode": (FEATURES, 24), "encode_bias": (24,), "look": (24, 12), "gate": (24, 12), "attend": (12,),
              "score": (24,), "score_bias": (1,)}

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.values = {k: (rng.normal(size=s) / np.sqrt(s[0]) if len(s) > 1 else np.zeros(s)).astype(np.float32)
                       for k, s in self.SHAPES.items()}
        self.values["score"] = (rng.normal(size=24) / 5).astype(np.float32)
        self.values["attend"] = (rng.normal(size=12) / 5).astype(np.float32)
        self.center, self.spread = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)

    def _forward(self, passages: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        v, starts = self.values, first[:-1]
        text = np.repeat(np.arange(len(starts)), np.diff(first))
        x = (passages - self.center) / self.spread
        h = np.tanh(x @ v["encode"] + v["encode_bias"])
        look, gate = np.tanh(h @ v["look"]), 1 / (1 + np.exp(-(h @ v["gate"])))
        raw = (look * gate) @ v["attend"]
        weight = np.exp(raw - np.maximum.reduceat(raw, starts)[text])
        weight /= np.add.reduceat(weight, starts)[text]
        z = np.add.reduceat(h * weight[:, None], starts)
        logit = np.clip(z @ v["score"] + v["score_bias"], -30, 30)
        return {"text": text, "x": x, "h": h, "look": look, "gate": gate, "weight": weight, "z": z, "p": 1 / (1 + np.exp(-logit))}

    def predict(self, passages: np.ndarray, first: np.ndarray) -> np.ndarray:
        """A score from 0 to 1 for each text."""
        return self._forward(passages, first)["p"] if len(first) > 1 else np.zeros(0, np.float32)

    def _gradients(self, f: dict[str, np.ndarray], labels: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        v = self.values
        d_logit = (f["p"] - labels) / len(labels)
        d_z = d_logit[:, None] * v["score"]
        at = d_z[f["text"]]
        d_weight = (at * f["h"]).sum(1)
        mean = np.add.reduceat(f["weight"] * d_weight, starts)[f["text"]]
        d_raw = (f["weight"] * (d_weight - mean))[:, None]
        d_look = d_raw * v["attend"] * f["gate"] * (1 - f["look"] ** 2)
        d_gate = d_raw * v["attend"] * f["look"] * f["gate"] * (1 - f["gate"])
        d_h = at * f["weight"][:, None] + d_look @ v["look"].T + d_gate @ v["gate"].T
        d_h *= 1 - f["h"] ** 2
        return {"encode": f["x"].T @ d_h, "encode_bias": d_h.sum(0), "look": f["h"].T @ d_look, "gate": f["h"].T @ d_gate,
                "attend": ((f["look"] * f["gate"]) * d_raw).sum(0), "score": f["z"].T @ d_logit,
                "score_bias": d_logit.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 25, batch: int = 64, rate: float = 3e-3,
            decay: float = 1e-3, seed: int = 0) -> AttentionModel:
        """Learn from one array of passages and one label (0 or 1) per text, with Adam."""
        total = sum(map(len, bags))
        self.center = sum(b.sum(0, dtype=np.float64) for b in bags).astype(np.float32) / total
        self.spread = np.sqrt(sum(((b - self.center) ** 2).sum(0, dtype=np.float64) for b in bags) / total).astype(np.float32) + 0.02
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.values["score_bias"][:] = np.log(share / (1 - share))
        rng, step = np.random.default_rng(seed), 0
        moments = {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in self.values.items()}
        for epoch in range(epochs):
            order = rng.permutation(len(bags))
            for chosen in np.array_split(order, -(-len(order) // batch)):
                first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in chosen])])
                forward = self._forward(np.concatenate([bags[i] for i in chosen]), first)
                step += 1
                for k, g in self._gradients(forward, labels[chosen].astype(np.float32), first[:-1]).items():
                    m, s = moments[k]
                    g = g + decay * self.values[k] * (self.values[k].ndim > 1)
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    self.values[k] -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
        return self


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            passages, first = encode_passages(data, offsets)
            bags = [passages[a:b].astype(np.float16).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.record_batch({"label": batch.column(0).slice(row, end - row), "bag": pa.array(bags, pa.binary())})


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", max_examples: int = 6_000, seed: int = 0) -> AttentionModel | None:
    """Learn from about ``max_examples`` labelled documents, chosen by a hash of their ids.

    Each is read whole. A NULL label or id is no example. Returns None if
    there are no examples.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id is not null and label is not null")
    chosen = known.where(in_sample(F.col("id"), max_examples, known.count(), seed))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(_encode, "label int, bag binary").collect()
    if not found:
        return None
    found.sort(key=lambda r: (r[0], r[1]))  # the same model whatever order the rows come in
    bags = [np.frombuffer(r[1], dtype=np.float16).reshape(-1, FEATURES).astype(np.float32) for r in found]
    return AttentionModel(seed).fit(bags, np.array([r[0] for r in found], dtype=np.float32), seed=seed)


def _score(model) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.value.predict(*encode_passages(data, offsets)) for *_, data, offsets in text_slices(batch.column(0))]
            scores = np.concatenate(parts).astype(np.float64) if parts else np.zeros(0)
            yield pa.record_batch([*batch.columns[1:], pa.array(scores)], names=[*batch.schema.names[1:], "score"])

    return score


def score_quality(docs: DataFrame, model: AttentionModel | None, text_column: str = "text",
                  keep: Sequence[str] | None = None) -> DataFrame:
    """The ``keep`` columns (all by default) and ``score``, from 0 to 1; higher is better.

    One row per row of ``docs``; a column already called ``score`` is
    replaced. A NULL text is scored as an empty one. Without a model every
    score is 0.5.
    """
    columns = [f"`{c}`" for c in (docs.columns if keep is None else keep) if c != "score"]
    if model is None:
        return docs.select(*columns, F.lit(0.5).alias("score"))
    kept = docs.select(*columns)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*kept.schema.fields, StructField("score", DoubleType())])
    return docs.select(F.col(text_column).alias("_text"), *columns).mapInArrow(_score(sent), schema)
