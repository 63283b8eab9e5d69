"""Finds benchmark passages in training texts with one Aho-Corasick automaton over words.

The benchmark is normalised, numbered word by word and put into an automaton.
Each text is normalised the same way and scanned once, without a shuffle;
matches are then mapped back to places in the original. A benchmark beyond
``PART_BYTES`` is cut into parts with an automaton each, so that a worker's
memory is bounded, and what the parts find is merged per text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from uuid import uuid4

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructType

from retailforge.llm.tokens import mix
from retailforge.operators.graphs import checkpoint

#: Words are runs of digits, ASCII letters and anything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Benchmark text in one automaton. Every worker process holds one.
PART_BYTES = 64 << 20
#: Words of a longer item that the automaton looks for at a time.
KEY_WORDS = 5
#: The automaton's value for them.
KEY = -1

_built: tuple[str, _Passages] | None = None


def normalise(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case."""
    return (text or "").encode().translate(_NORMAL).split()


def _code(number: int) -> str:
    """Two characters for a word's number. The first is never a second one, and no state of the automaton gets too many ways on."""
    return chr(256 + (number >> 8)) + chr(number & 255)


def _numbers(coded: str) -> np.ndarray:
    """One number for each word of a text that was written in codes."""
    return np.frombuffer(coded.encode("utf-32-le", "surrogatepass"), dtype=np.uint64)


class _Passages:
    """Every run of ``window`` words of an item, or all its words if fewer, with its items.

    The automaton holds shorter items whole. Of longer ones it holds ``KEY_WORDS``
    words at steps so small that every window has one such key; the windows
    around a key that occurs are then looked up among all windows.
    """

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        self.window, self.key = window, min(KEY_WORDS, window)
        self.step = window - self.key + 1
        self.codes: dict[bytes, str] = {}
        self.automaton = ahocorasick.Automaton()
        self.short: list[tuple[int, set, bool]] = []  # words, items, and whether it is a key too
        short, long = [], []
        for item, text in items:
            words = [self.codes.get(word) or self.codes.setdefault(word, _code(len(self.codes) + 1)) for word in normalise(text)]
            if words:
                (long if len(words) >= window else short).append((item, "".join(words)))
        for _, run in long:
            for at in range(0, len(run) // 2 - self.key + 1, self.step):
                self.automaton.add_word(run[2 * at:2 * (at + self.key)], KEY)
        for item, run in short:
            at = self.automaton.get(run, None)
            if at is None or at == KEY:
                self.automaton.add_word(run, len(self.short))
                self.short.append((len(run) // 2, {item}, at == KEY))
            else:
                self.short[at][1].add(item)
        self.automaton.make_automaton()
        self._list_windows(long)

    def _list_windows(self, long: list[tuple[object, str]]) -> None:
        """Sort all windows by hash, each with its item and the place of its words."""
        self.items = [item for item, _ in long]
        self.words = _numbers("".join([run for _, run in long]))
        lengths = np.array([len(run) // 2 for _, run in long], dtype=np.int64)
        owners = np.repeat(np.arange(len(long), dtype=np.int32), lengths)
        places = np.flatnonzero(np.arange(len(self.words)) <= np.repeat(np.cumsum(lengths) - self.window, lengths))
        hashes, owners = self._hashes(self.words, places), owners[places]
        order = np.lexsort((owners, hashes))
        hashes, owners, places = hashes[order], owners[order], places[order]
        new = np.ones(len(order), dtype=bool)  # an item may hold a window twice
        new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        self.hashes, self.owners, self.places = hashes[new], owners[new], places[new]

    def _hashes(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), dtype=np.uint64)
        for at in range(self.window):
            hashes = mix(hashes ^ words[starts + at])
        return hashes

    def _around(self, coded: str, keys: list[int]) -> tuple[np.ndarray, set]:
        """First words of the windows that hold one of the keys found, and their items."""
        words = _numbers(coded)
        near = np.zeros(len(words) + self.step, dtype=np.int32)
        np.add.at(near, np.maximum(np.array(keys) - self.step + 1, 0), 1)
        np.add.at(near, np.array(keys) + 1, -1)
        starts = np.flatnonzero(np.cumsum(near)[:max(0, len(words) - self.window + 1)])
        hashes = self._hashes(words, starts)
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        starts, low, high = (x[low < high] for x in (starts, low, high))
        run = np.arange(self.window)
        same = (words[starts[:, None] + run] == self.words[self.places[low][:, None] + run]).all(axis=1)
        slices = {*zip(low[same].tolist(), high[same].tolist(), strict=True)}
        owners = np.unique(np.concatenate([self.owners[a:b] for a, b in slices])) if slices else ()
        return starts[same], {self.items[i] for i in owners}

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """First and end word of each match, and the items found."""
        if not self.codes or not words:
            return [], set()
        code, unknown = self.codes.get, _code(0)
        coded = "".join([code(word, unknown) for word in words])
        runs, items, keys = [], set(), []
        for last, at in self.automaton.iter(coded):
            end = (last + 1) // 2
            if at != KEY:
                size, ids, is_key = self.short[at]
                runs.append((end - size, end))
                items |= ids
            if at == KEY or is_key:
                keys.append(end - self.key)
        if keys:
            starts, found = self._around(coded, keys)
            runs += zip(starts.tolist(), (starts + self.window).tolist(), strict=True)
            items |= found
        return runs, items - {None}


class _Part:
    """A part of the benchmark that was sent to the executors."""

    def __init__(self, broadcast, window: int):
        self.broadcast, self.window, self.key = broadcast, window, uuid4().hex

    def passages(self) -> _Passages:
        """Its automaton, built once for each worker process in a row of tasks."""
        global _built
        if _built is None or _built[0] != self.key:
            _built = None  # makes room first
            _built = self.key, _Passages(self.broadcast.value, self.window)
        return _built[1]


def _parts(items: Iterator[tuple[object, str | None]], window: int) -> Iterator[list[tuple[object, str]]]:
    """The items in lists of at most about ``PART_BYTES`` of text; a longer item is cut into overlapping pieces."""
    part, size = [], 0
    for item, text in items:
        pieces = [text or ""]
        if len(pieces[0]) > PART_BYTES:
            words = normalise(text)
            step = max(window, len(words) * PART_BYTES // len(text.encode()))
            pieces = [b" ".join(words[at:at + step + window - 1]).decode() for at in range(0, max(1, len(words) - window + 1), step)]
        for piece in pieces:
            if part and size + len(piece.encode()) > PART_BYTES:
                yield part
                part, size = [], 0
            part.append((item, piece))
            size += len(piece.encode())
    yield part


def _describe(text: str | None, words: list[bytes], runs: list[tuple[int, int]]) -> tuple[int, list[dict]]:
    """How many words the runs cover, and where these lie in the text."""
    if not runs:
        return 0, []
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts, ends = np.array(runs).T
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    hit = np.cumsum(edges)[:-1] > 0
    turns = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    places = [m.span() for m in WORD.finditer(text)]
    return int(hit.sum()), [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(turns[::2], turns[1::2], strict=True)]


def _scan(part: _Part | None, item_type: pa.DataType) -> Callable:
    """Results for each text from one part, or from runs and items already found, in columns 1 and 2."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    first = 1 if part else 3

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = part.passages() if part else None
        for batch in batches:
            totals, hits, items, spans = [], [], [], []
            for at, value in enumerate(batch.column(0)):
                text = value.as_py()
                words = normalise(text)
                if passages:
                    runs, found = passages.find(words)
                else:
                    flat = [x for runs in batch.column(1)[at].as_py() or () for x in runs]
                    runs = list(zip(flat[::2], flat[1::2], strict=True))
                    found = {x for ids in batch.column(2)[at].as_py() or () for x in ids}
                n_hit, places = _describe(text, words, runs)
                totals.append(len(words))
                hits.append(n_hit)
                items.append(sorted(found))
                spans.append(places)
            found = {"n_words": pa.array(totals, pa.int64()), "n_hit": pa.array(hits, pa.int64()),
                     "items": pa.array(items, pa.list_(item_type)), "spans": pa.array(spans, pa.list_(span))}
            yield pa.record_batch([*batch.columns[first:], *found.values()], names=[*batch.schema.names[first:], *found])

    return scan


def _search(part: _Part, item_type: pa.DataType) -> Callable:
    """Runs and items found in each text that has any."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = part.passages()
        for batch in batches:
            found = [(row.as_py(), *passages.find(normalise(text.as_py()))) for text, row in zip(*batch.columns, strict=True)]
            found = [(row, _joined(runs), list(items)) for row, runs, items in found if runs]
            rows, runs, items = zip(*found, strict=True) if found else ((), (), ())
            yield pa.record_batch({"_row": pa.array(rows, pa.int64()), "_runs": pa.array(runs, pa.list_(pa.int32())),
                                   "_items": pa.array(items, pa.list_(item_type))})

    return search


def _joined(runs: list[tuple[int, int]]) -> list[int]:
    """First and end word, in turn, of the runs after those that touch are made one."""
    flat: list[int] = []
    for start, end in sorted(runs):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += start, end
    return flat


def _merged(docs: DataFrame, parts: list[_Part], kind: DataType) -> DataFrame:
    """``docs`` (its text first) with the runs and items that all parts find, as lists of lists."""
    rows = checkpoint(docs.withColumn("_row", F.monotonically_increasing_id()))
    schema = StructType().add("_row", "long").add("_runs", ArrayType(IntegerType())).add("_items", ArrayType(kind))
    found = reduce(DataFrame.union, [rows.select("_text", "_row").mapInArrow(_search(part, to_arrow_type(kind)), schema) for part in parts])
    found = found.groupBy("_row").agg(F.collect_list("_runs").alias("_runs"), F.collect_list("_items").alias("_items"))
    return rows.join(found, "_row", "left").select("_text", "_runs", "_items", *(f"`{c}`" for c in docs.columns[1:]))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text", window: int = 13,
                            keep: Sequence[str] | None = None) -> DataFrame:
    """Words of each document that lie in a run of ``window`` words of a benchmark item.

    Both sides are compared as words of letters and digits, A-Z in lower
    case. An item of fewer words is one window; an item without words has
    none. Returns, for each row of ``docs``, the ``keep`` columns (all by
    default), n_words, n_hit, ``items``, which lists the items found without
    repeats, and ``spans``, the hit passages as character positions in the
    original text; columns already called so are replaced. A NULL or empty
    text has no words. An item whose id is NULL marks words but is not listed.

    The benchmark goes to every executor in parts of ``PART_BYTES``. With more
    than one, ``docs`` is written to the checkpoint folder and scanned once
    for each part.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = items.collect() if size <= PART_BYTES else items.toLocalIterator()
    parts = [_Part(spark.sparkContext.broadcast(part), window) for part in _parts(map(tuple, rows), window)]
    kind = items.schema["item"].dataType
    columns = [f"`{c}`" for c in (docs.columns if keep is None else keep) if c not in ("n_words", "n_hit", "items", "spans")]
    results = StructType().add("n_words", "long").add("n_hit", "long").add("items", ArrayType(kind)).add(
        "spans", ArrayType(StructType().add("start", "integer").add("end", "integer")))
    schema = StructType([*docs.select(*columns).schema.fields, *results.fields])
    texts = docs.select(F.col(text_column).alias("_text"), *columns)
    if len(parts) == 1:
        return texts.mapInArrow(_scan(parts[0], to_arrow_type(kind)), schema)
    return _merged(texts, parts, kind).mapInArrow(_scan(None, to_arrow_type(kind)), schema)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
