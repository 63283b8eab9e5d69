"""Finds near copies among embeddings with inverted lists and product quantisation.

Vectors are put into lists by their nearest coarse centre. What is left of a
vector after its centre is cut into subspaces and stored as one code each. A
query looks at the lists of its nearest centres, adds up distances from small
tables, and compares exactly, in double precision, whatever those distances
cannot rule out. The error of each code is stored, so within a list nothing
is lost to the codes.

Lists are cut into blocks of bounded size, and a block returns counts and the
edges of a spanning forest instead of pairs. So a third of all vectors may
lie in one dense spot.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailforge.operators.graphs import checkpoint, components

SUBSPACES, CODES = 8, 64
#: Vectors of a list, and queries to it, that meet in one task.
BLOCK = 2_000


def _nearest(rows: np.ndarray, centers: np.ndarray, count: int = 1) -> np.ndarray:
    """The ``count`` nearest centres of each row, nearest first."""
    away = (centers ** 2).sum(1) - 2 * rows @ centers.T
    if count == 1:
        return away.argmin(1)[:, None]
    near = np.argpartition(away, count - 1, axis=1)[:, :count]
    return np.take_along_axis(near, np.take_along_axis(away, near, 1).argsort(1, kind="stable"), 1)


def _centers(rows: np.ndarray, count: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Means of groups of rows (Lloyd's method)."""
    count = min(count, len(rows))
    centers = rows[np.random.default_rng(seed).choice(len(rows), count, replace=False)]
    for _ in range(rounds):
        group = _nearest(rows, centers)[:, 0]
        sizes = np.bincount(group, minlength=count)
        order = np.argsort(group, kind="stable")
        full = np.flatnonzero(sizes)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])[full]
        centers = centers.copy()
        centers[full] = np.add.reduceat(rows[order], starts) / sizes[full, None]
    return centers


@dataclass
class Quantiser:
    """Coarse centres, and for each subspace the centres of what they leave."""

    coarse: np.ndarray
    fine: list[np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int) -> Quantiser:
        coarse = _centers(rows, lists)
        rest = rows - coarse[_nearest(rows, coarse)[:, 0]]
        return cls(coarse, [_centers(part, CODES) for part in np.array_split(rest, min(SUBSPACES, rows.shape[1]), axis=1)])

    def parts(self, rest: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rest, len(self.fine), axis=1)

    def encode(self, rows: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A code per subspace, and how far the coded vector lies from the real one."""
        parts = self.parts(rows - self.coarse[lists])
        codes = np.stack([_nearest(p, f)[:, 0] for p, f in zip(parts, self.fine, strict=True)], 1)
        error = sum(((p - f[codes[:, at]]) ** 2).sum(1) for at, (p, f) in enumerate(zip(parts, self.fine, strict=True)))
        return codes.astype(np.uint8), np.sqrt(error)

    def distances(self, queries: np.ndarray, codes: np.ndarray, at: int) -> np.ndarray:
        """From each query to each coded vector of list ``at``, by adding up table entries."""
        total = np.zeros((len(queries), len(codes)))
        for place, (part, fine) in enumerate(zip(self.parts(queries - self.coarse[at]), self.fine, strict=True)):
            table = (part ** 2).sum(1)[:, None] + (fine ** 2).sum(1) - 2 * part @ fine.T
            total += table[:, codes[:, place]]
        return np.sqrt(np.maximum(total, 0))


def _rows(column: pa.Array) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    flat = np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)
    flat /= np.abs(flat).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _place(sent, probes: int) -> Callable:
    def place(batches):
        quantiser = sent.value
        for batch in batches:
            if batch.num_rows:
                near = _nearest(_rows(batch.column(2)), quantiser.coarse, min(probes, len(quantiser.coarse)))
                yield pa.record_batch({
                    "id": batch.column(0), "copies": batch.column(1), "vector": batch.column(2),
                    "list": near[:, 0].astype(np.int32), "probes": pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))})

    return place


def _forest(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest member of each node's component, for links between nodes 0 to count - 1."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(sent, cosine: float) -> Callable:
    reach = np.sqrt(2 - 2 * cosine) + 1e-6

    def compare(table: pa.Table) -> pa.Table:
        quantiser, table = sent.value, table.combine_chunks()
        asks = np.asarray(table["asks"]).astype(bool)
        ids, copies = np.asarray(table["id"]), np.asarray(table["copies"])
        out = {"id": np.zeros(0, np.int64), "links": np.zeros(0, np.int64), "root": np.zeros(0, np.int64)}
        if asks.any() and not asks.all():
            rows, at = _rows(table["vector"].chunk(0)), int(table["list"][0].as_py())
            queries, known = np.flatnonzero(asks), np.flatnonzero(~asks)
            codes, error = quantiser.encode(rows[known], np.full(len(known), at))
            q, k = np.nonzero(quantiser.distances(rows[queries], codes, at) <= reach + error)
            q, k = queries[q], known[k]
            other = ids[q] != ids[k]
            q, k = q[other], k[other]
            near = np.concatenate([(rows[q[i:i + 100_000]] * rows[k[i:i + 100_000]]).sum(1) >= cosine
                                   for i in range(0, len(q), 100_000)] or [np.zeros(0, bool)])
            q, k = q[near], k[near]
            nodes, place = np.unique(np.concatenate([ids[q], ids[k]]), return_inverse=True)
            a, b = place[:len(q)], place[len(q):]
            links = np.bincount(a, weights=copies[k], minlength=len(nodes)).astype(np.int64)
            out = {"id": nodes, "links": links, "root": nodes[_forest(a, b, len(nodes))]}
        return pa.table(out)

    return compare


def link_near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                      cosine: float = 0.95, probes: int = 24, max_sample: int = 40_000) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returns (id_column, n_links, component_id, kept), one row per row of
    ``vectors``: how many others a vector is linked with directly, the
    smallest id that links lead to, and whether that is its own. Vectors that
    are NULL, zero, hold a NULL or a value that isn't finite, or differ in
    length from most link with nothing. Equal vectors are compared once and
    counted each. Ids should be unique integers. Other columns are not read.

    The centres are fitted to about ``max_sample`` vectors, chosen by hash;
    all vectors are indexed and all are queries. No pair below ``cosine`` is
    linked; pairs whose lists are no ``probes`` nearest ones are missed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"))
    sizes = rows.where("vector is not null").groupBy(F.size("vector").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), "size").first()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = (F.size("vector") == (usual[0] if usual else 0)) & finite & F.exists("vector", lambda x: x != 0)
    same = ["h1", "h2"]
    rows = rows.select("id", "vector", F.coalesce(sound & F.col("id").isNotNull(), F.lit(False)).alias("sound"),
                       F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"))
    classes = checkpoint(rows.where("sound").groupBy(*same).agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.min_by("vector", "id").alias("vector")))
    count = classes.count()
    alone = F.col("id")
    if not count:
        return rows.select(alone.alias(id_column), F.lit(0).cast("bigint").alias("n_links"), alone.alias("component_id"),
                           F.lit(True).alias("kept"))

    lists = int(min(2 * count ** 0.5, max_sample / 20)) + 1
    chosen = classes.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= int(min(1.0, max_sample / count) * 1_000_000))
    sample = _rows(chosen.orderBy("id").select("vector").toArrow().combine_chunks()["vector"].chunk(0))
    sent = spark.sparkContext.broadcast(Quantiser.fit(sample, lists))
    kind = classes.schema["vector"].dataType.simpleString()
    placed = checkpoint(classes.select("id", "copies", "vector").mapInArrow(
        _place(sent, probes), f"id bigint, copies bigint, vector {kind}, list int, probes array<int>"))

    asked = placed.select("id", "copies", "vector", F.explode("probes").alias("list"))
    parts = lambda n: F.ceil(F.count("*") / n).cast("int")
    blocks = F.broadcast(placed.groupBy("list").agg(parts(BLOCK).alias("blocks"))
                         .join(asked.groupBy("list").agg(parts(2 * BLOCK).alias("shares")), "list"))  # a row per list
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    known = placed.join(blocks, "list").withColumn("block", part("blocks")).withColumn("share", every("shares"))
    asked = asked.join(blocks, "list").withColumn("share", part("shares")).withColumn("block", every("blocks"))
    columns = ["id", "copies", "vector", "list", "block", "share"]
    met = known.select(*columns, F.lit(False).alias("asks")).union(asked.select(*columns, F.lit(True).alias("asks")))
    found = checkpoint(met.groupBy("list", "block", "share").applyInArrow(
        _compare(sent, cosine), "id bigint, links bigint, root bigint"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = components(found.where("id != root").select("id", "root"), "id", "root")
    heads = (classes.select(*same, F.col("id").alias("head"), "copies").join(links.withColumnRenamed("id", "head"), "head", "left")
             .join(labels.withColumnRenamed("id", "head"), "head", "left"))
    joined = rows.select("id", "sound", *same).join(heads.withColumn("sound", F.lit(True)), ["sound", *same], "left")
    component = F.coalesce("component_id", "head", "id")
    return joined.select(alone.alias(id_column), (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == alone, F.lit(True)).alias("kept"))
