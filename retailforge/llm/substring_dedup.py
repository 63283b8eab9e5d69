"""Removes passages that an earlier document already holds, word for word.

Two scans of the texts, both in ``repeated_passages``:

1. Each partition counts, in a count-min sketch, one anchor per window: the
   smallest hash among the half-window word runs inside it. Equal windows
   have equal anchors, so the anchor of a window that two documents hold is
   counted at least twice, and a sketch of anchors needs a tenth of the room
   of one of windows. The partition sketches are merged piece by piece, and
   only their bits "counted twice or more" are broadcast. The sketch grows
   with the texts up to ``MOST_BITS``.
2. Windows whose estimate is two or more are grouped exactly, by 128 bits of
   hash. A task first settles its own repeats, so a passage that a third of
   all documents share sends one row per task.

A sketch that is too small for the corpus lets more windows through to the
exact step; it never loses one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailforge.llm.tokens import Words, mix, split_words, text_slices

SKETCH_ROWS = 2
PIECE_BITS = 20
#: The largest sketch has two rows of 2**30 cells, a bit each: 256 MB in every worker.
MOST_BITS = 30
#: Entries that a task holds before it hands them on.
HELD = 1 << 21


def sketch_bits(text_bytes: int, window: int) -> int:
    """Sketch width for texts of so many bytes: at least four cells for each anchor, as far as ``MOST_BITS`` allows.

    A word takes about six bytes, and a new anchor comes about every quarter of a window.
    """
    anchors = 4 * text_bytes // (6 * window)
    return min(MOST_BITS, max(PIECE_BITS, (4 * anchors).bit_length()))


def _anchors(words: Words, starts: np.ndarray, window: int) -> np.ndarray:
    """The smallest hash among the half-window runs of words inside each window."""
    part = (window + 1) // 2
    low = np.full(len(words.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    at = words.starts(part)
    low[at] = words.runs(at, at + part)
    covered, wanted = 1, window - part + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        low = np.minimum(low[:len(low) - step], low[step:])
        covered += step
    return low[starts]


def _cells(anchors: np.ndarray, width_bits: int) -> list[np.ndarray]:
    return [(mix(anchors, row + 1) >> np.uint64(64 - width_bits)).astype(np.int64) + (row << width_bits)
            for row in range(SKETCH_ROWS)]


def _count_anchors(window: int, width_bits: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def pieces() -> pa.RecordBatch:
            cells, counts = np.unique(np.concatenate(held), return_counts=True)
            cells = np.repeat(cells, np.minimum(counts, 2))
            piece, first = np.unique(cells >> PIECE_BITS, return_index=True)
            offsets = (cells & ((1 << PIECE_BITS) - 1)).astype(np.uint32)
            return pa.record_batch({"piece": pa.array(piece, pa.int32()),
                                    "cells": pa.array([x.tobytes() for x in np.split(offsets, first[1:])], pa.binary())})

        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words = split_words(data, offsets)
                starts = words.starts(window)
                anchors, rows = _anchors(words, starts, window), words.rows[starts]
                new = np.ones(len(starts), dtype=bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
                held += _cells(anchors[new], width_bits)
                if sum(map(len, held)) > HELD:
                    yield pieces()
                    held.clear()
        if sum(map(len, held)):
            yield pieces()

    return count


def _merge_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = counts.setdefault(piece, np.zeros(1 << PIECE_BITS, dtype=np.uint8))
            found, times = np.unique(np.frombuffer(cells.as_buffer(), dtype=np.uint32), return_counts=True)
            own[found] = np.minimum(own[found] + np.minimum(times, 2), 2)
    if counts:
        yield pa.record_batch({"piece": pa.array(list(counts), pa.int32()),
                               "bits": pa.array([np.packbits(x >= 2).tobytes() for x in counts.values()], pa.binary())})


def _repeated_windows(window: int, width_bits: int, sketch) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(sketch.value, dtype=np.uint8)
        held: list[tuple[np.ndarray, ...]] = []

        def settled() -> pa.RecordBatch:
            """Windows of their smallest document here stay open; in any other one they are repeats already."""
            first, second, ids, at = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.lexsort((ids, second, first))
            first, second, ids, at = first[order], second[order], ids[order], at[order]
            new = np.ones(len(first), dtype=bool)
            new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
            repeat = ids != ids[new][np.cumsum(new) - 1]
            # A settled row needs no partner, so it goes to a group of its own.
            first = np.where(repeat, mix(mix(ids.astype(np.uint64)) + at.astype(np.uint64)), first)
            return pa.record_batch({"first": first.view(np.int64), "second": second.view(np.int64), "id": ids,
                                    "at": at.astype(np.int32), "repeat": repeat})

        for batch in batches:
            known = np.asarray(batch.column(0).is_valid())
            ids = np.asarray(batch.column(0).fill_null(0)).astype(np.int64)
            for row, end, data, offsets in text_slices(batch.column(1)):
                words = split_words(data, offsets)
                starts = words.starts(window)
                seen = known[row:end][words.rows[starts]]
                for cells in _cells(_anchors(words, starts, window), width_bits):
                    seen &= (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
                starts = starts[seen]
                rows = words.rows[starts]
                held.append((words.runs(starts, starts + window), words.runs(starts, starts + window, seed=1),
                             ids[row:end][rows], starts - words.first[rows]))
            if sum(len(x[0]) for x in held) > HELD:
                yield settled()
                held.clear()
        if sum(len(x[0]) for x in held):
            yield settled()

    return find


def repeated_passages(docs: DataFrame, window: int = 50, width_bits: int | None = None) -> DataFrame:
    """Where a window of ``window`` words starts that also stands in a document with a smaller id.

    ``docs`` has two columns, an integer id and a text. Returns (id, starts):
    one row per document with such windows, with the word positions at which
    they start. ``width_bits`` sets the sketch to two rows of 2**width_bits
    cells, broadcast as one bit each; by default it follows from the bytes of
    text (:func:`sketch_bits`). Documents without an id neither own nor lose a
    passage.
    """
    if width_bits is None:
        width_bits = sketch_bits(docs.toDF("id", "text").agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0, window)
    if not PIECE_BITS <= width_bits <= 31:
        raise ValueError(f"width_bits must lie between {PIECE_BITS} and 31")
    spark = docs.sparkSession
    docs = docs.toDF("id", "text").select(F.col("id").cast("bigint"), "text")
    counted = docs.select("text").mapInArrow(_count_anchors(window, width_bits), "piece int, cells binary")
    pieces = counted.repartition("piece").mapInArrow(_merge_pieces, "piece int, bits binary").collect()
    bits = bytearray(SKETCH_ROWS << (width_bits - 3))
    for piece, own in pieces:
        bits[piece << (PIECE_BITS - 3):(piece + 1) << (PIECE_BITS - 3)] = own
    sketch = spark.sparkContext.broadcast(bytes(bits))
    windows = docs.mapInArrow(_repeated_windows(window, width_bits, sketch),
                              "first bigint, second bigint, id bigint, at int, repeat boolean")
    owner = F.min("id").over(Window.partitionBy("first", "second"))
    return (windows.withColumn("owner", owner).where("repeat or owner < id")
            .groupBy("id").agg(F.collect_list("at").alias("starts")))


def _without_repeats(window: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, dtype=np.int32)
                    at = starts.values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, np.minimum(at + window, len(words)), -1)
                    words = list(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch({"id": batch.column(0), "n_words": pa.array(total, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})

    return cut


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = 50, width_bits: int | None = None) -> DataFrame:
    """Drop every word covered by a window that a document with a smaller id also holds.

    Words are runs of anything but ASCII white space, compared as written.
    Windows are judged on the texts given, not on what is left of them.
    Returns (id_column, n_words, n_removed, kept_text), one row per row of
    ``docs``, with the kept words joined by single spaces. A NULL or empty
    text has no words; a text shorter than the window loses none; a passage
    repeated only inside one document stays. Rows that share an id count as
    one document and should hold the same text. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    found = repeated_passages(texts, window, width_bits)
    joined = texts.join(found, "id", "left").select("id", "text", "starts")
    cut = joined.mapInArrow(_without_repeats(window), "id bigint, n_words bigint, n_removed bigint, kept_text string")
    return cut.withColumnRenamed("id", id_column)
