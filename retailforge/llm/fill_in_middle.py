"""Turns texts into fill-in-the-middle examples, cut between lines.

Each text is cut into chunks where a rolling hash of its bytes says so, so
equal passages give equal chunks wherever they stand. A worker summarises each
distinct chunk once: its line ends, its characters and whether it holds a
marker. Adding up the summaries tells which chunk holds a cut, and only that
chunk is read again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailforge.llm.tokens import text_slices

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = MARKERS = b"<P>", b"<S>", b"<M>"
#: Chunks have about 2**CHUNK_BITS bytes, and all but a text's last one at least LEAST_CHUNK.
CHUNK_BITS, LEAST_CHUNK = 9, 64
#: Chunks up to LONGEST_KEPT bytes are remembered, as long as they take no more than KEPT_BYTES together.
LONGEST_KEPT, KEPT_BYTES = 1 << 14, 32 << 20

_GEAR = np.random.default_rng(65_537).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places after which the hash of the last 16 bytes asks for a cut."""
    rolled = _GEAR[data]
    for span in (1, 2, 4, 8):
        wider = rolled.copy()
        wider[span:] += rolled[:-span] << np.uint32(span)
        rolled = wider
    return np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + 1


def _cut(ends: np.ndarray, start: int, end: int) -> list[int]:
    """Edges of the chunks of the text ``start:end``."""
    edges = [start]
    for at in ends[np.searchsorted(ends, start, "right"):np.searchsorted(ends, end)].tolist():
        if at - edges[-1] >= LEAST_CHUNK:
            edges.append(at)
    if end > start:
        edges.append(end)
    return edges


def _characters(data: bytes) -> int:
    """Characters that begin in ``data``, which may start or end inside one."""
    return len(data) if data.isascii() else int(np.count_nonzero(np.frombuffer(data, dtype=np.int8) >= -64))


class Summaries:
    """What a worker knows of the chunks it has seen; the chunk itself is the key, so equal hashes can't mix them up."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, int, bool]] = {}
        self.size = 0

    def get(self, chunk: bytes) -> tuple[int, int, bool]:
        """Line ends and characters of the chunk, and whether it holds a marker."""
        if (found := self.known.get(chunk)) is None:
            found = chunk.count(b"\n"), _characters(chunk), any(marker in chunk for marker in MARKERS)
            if len(chunk) <= LONGEST_KEPT:
                if self.size > KEPT_BYTES:
                    self.known.clear()
                    self.size = 0
                self.known[chunk] = found
                self.size += len(chunk)
        return found


class Lines:
    """The lines of one text, found through its chunks."""

    def __init__(self, data: bytes, edges: list[int], summaries: Summaries):
        self.data, self.edges = data, edges
        found = [summaries.get(data[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
        self.line_ends = list(accumulate((x[0] for x in found), initial=0))
        self.characters = list(accumulate((x[1] for x in found), initial=0))
        # A marker may also lie across the edge of two chunks.
        self.marked = any(x[2] for x in found) or any(
            marker in data[max(0, at - 2):at + 2] for at in edges[1:-1] for marker in MARKERS)
        self.count = self.line_ends[-1] + (bool(data) and data[-1:] != b"\n")

    def place(self, line: int) -> tuple[int, int]:
        """The byte and the character at which the line begins, or the text ends."""
        if line == 0:
            return 0, 0
        if line == self.count:
            return len(self.data), self.characters[-1]
        chunk = bisect_left(self.line_ends, line) - 1
        start = self.edges[chunk]
        inside = np.frombuffer(self.data, np.uint8, self.edges[chunk + 1] - start, start)
        end = start + int(np.flatnonzero(inside == 10)[line - self.line_ends[chunk] - 1]) + 1
        return end, self.characters[chunk] + _characters(self.data[start:end])


def _arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries = Summaries()
    for batch in batches:
        draws = [batch.column(i).to_pylist() for i in (2, 3, 4, 5)]
        for row, end, data, offsets in text_slices(batch.column(1)):
            ends, whole, out = chunk_ends(data), data.tobytes(), []
            for at, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True), row):
                text = whole[a:b]
                lines = Lines(text, [x - a for x in _cut(ends, a, b)], summaries)
                first, second, chosen, swapped = (draw[at] for draw in draws)
                if not text or lines.marked or not chosen:
                    out.append((lines.count, "plain", None, None, text))
                    continue
                cuts = sorted((first % (lines.count + 1), second % (lines.count + 1)))
                (low, low_chars), (high, high_chars) = map(lines.place, cuts)
                prefix, middle, suffix = text[:low], text[low:high], text[high:]
                parts = (SUFFIX, suffix, PREFIX, prefix) if swapped else (PREFIX, prefix, SUFFIX, suffix)
                out.append((lines.count, "spm" if swapped else "psm", low_chars, high_chars - low_chars, b"".join((*parts, MIDDLE, middle))))
            n, form, before, between, output = zip(*out, strict=True)
            yield pa.record_batch({
                "id": batch.column(0).slice(row, end - row), "n": pa.array(n, pa.int64()), "form": pa.array(form, pa.string()),
                "prefix_chars": pa.array(before, pa.int64()), "middle_chars": pa.array(between, pa.int64()),
                "output": pa.array(output, pa.binary()).cast(pa.string())})


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 7,
                   percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Cut each text between lines into prefix, middle and suffix, and put the middle last.

    Returns (id_column, n, form, prefix_chars, middle_chars, output), one row
    per row of ``docs``; ``n`` is the number of lines. About ``percent`` of the
    texts are cut; of these, ``suffix_first_percent`` have form ``spm``, with
    the suffix before the prefix, and the rest ``psm``. Empty and NULL texts
    and those that hold a marker stay as they are, with form ``plain``. Cuts
    and forms depend on the seed, the id and the number of lines alone, so
    rows that share an id and a text give equal output; a NULL id counts as an
    empty one. Other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = [F.conv(F.substring("digest", at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), digest.alias("digest"))
    drawn = texts.select("id", "text", draw[0].alias("first"), draw[1].alias("second"), (draw[2] % 100 < percent).alias("chosen"),
                         (draw[3] % 100 < suffix_first_percent).alias("swapped"))
    kind = texts.schema["id"].dataType.simpleString()
    return drawn.mapInArrow(_arrange, f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
                            ).withColumnRenamed("id", id_column)


def restore_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
