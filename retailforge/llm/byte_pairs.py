"""Encodes texts with a byte-pair vocabulary, and decodes token ids again.

Merges come from a segment tree over the ranks of adjacent pairs: its root
yields the leftmost pair of the lowest rank, and a merge updates three leaves,
so a run of n letters costs n * log(n) steps. Short words that a worker process
has not seen yet are merged together, and then looked up.

The vocabulary is a file of the ``tokenizers`` library whose model is byte-level
BPE. Its own normaliser and word splitter are applied to words outside the Latin
alphabet; Latin ones follow the same rules here, which is much faster.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

#: The word pattern and the normaliser that a vocabulary must have. White space only separates words, so each can be encoded on its own.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
#: The letters and digits up to U+017F, and the word pattern for lower-case text of these characters.
LETTERS, DIGITS = "a-zA-ZªµºÀ-ÖØ-öø-\u017F", "0-9²³¹¼-¾"
LATIN_WORD = re.compile(rf"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{DIGITS}]|[^\t-\r \x85\xA0{LETTERS}{DIGITS}]+")
#: What is left to the library: characters beyond the Latin ones, and what could start a special token.
BEYOND = re.compile(r"[^\x00-\u017F]|<\|")
#: The same with all that lies between the ASCII white space around it.
BEYOND_CHUNK = regex.compile(r"(?<![^ \t-\r])((?:[\x00-\x08\x0E-\x1F!-;=-\u017F]|<(?!\|))*+(?:[^\x00-\u017F]|<\|)[^ \t-\r]*+)")
#: Words of up to so many bytes are merged together and remembered; there are so many of these at most.
SHORT, MOST_KEPT = 65, 400_000
#: Characters of text that are encoded together, unless one text has more.
TEXT_CHARS = 1 << 20
#: Rows that are decoded together.
DECODED_ROWS = 500

#: Above every rank.
NONE = 1 << 30
_loaded: tuple[str, BytePairs | dict[int, str]] | None = None


def _byte_names() -> list[str]:
    """One visible character per byte: itself if it has a shape in Latin-1, else the next one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in shown else next(spare)) for byte in range(256)]


BYTE_NAMES = _byte_names()
BYTES = {name: byte for byte, name in enumerate(BYTE_NAMES)}


class BytePairs:
    """A byte-pair vocabulary, ready to encode and decode."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        rules = [rule["type"] for rule in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if rules != NORMALIZERS or splits[0].get("pattern") != {"Regex": WORD} or spec["decoder"] or model["type"] != "BPE":
            raise ValueError("only byte-level BPE of lower-case words without white space is supported")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        #: Ids of single bytes within a word and at its end.
        self.inner, self.last = (np.array([vocab[name + end] for name in BYTE_NAMES]) for end in ("", suffix))
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        #: The token that each rank's pair becomes; and all pairs in order, with their ranks.
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.pairs = np.array(sorted(self.ranks))
        self.pair_ranks = np.array([self.ranks[pair] for pair in self.pairs.tolist()])
        library = Tokenizer.from_str(source)
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")" if special else "(?!)")
        self.own = {name: (at,) for name, at in special.items()}
        self.known = dict(self.own)

    def _rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        pair = first << 32 | second
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (first >= 0) & (second >= 0), self.pair_ranks[at], NONE)

    def merge_together(self, words: list[bytes], size: int) -> list[tuple[int, ...]]:
        """Token ids of words of 2 to ``size`` + 1 bytes, where ``size`` is a power of 2.

        Does what ``merge`` does, one merge of every word at a time. Each
        tree has two more leaves, which stand for what is beside the word.
        """
        length = np.fromiter(map(len, words), dtype=np.int64)
        rows = np.arange(len(words))
        data = np.frombuffer(b"".join(word.ljust(size + 2, b"\0") for word in words), dtype=np.uint8).reshape(len(words), -1)
        ids = np.where(np.arange(size + 2) < length[:, None], self.inner[data], -1)
        ids[rows, length - 1] = self.last[data[rows, length - 1]]
        tree = np.full((len(words), 2 * size + 2), NONE)
        tree[:, size:2 * size] = self._rank(ids[:, :size], ids[:, 1:size + 1])
        at = size // 2
        while at:
            tree[:, at:2 * at] = np.minimum(tree[:, 2 * at:4 * at:2], tree[:, 2 * at + 1:4 * at:2])
            at //= 2
        after = np.tile(np.minimum(np.arange(1, size + 3), size + 1), (len(words), 1))
        before = np.tile(np.array([size + 1, *range(size + 1)]), (len(words), 1))
        while len(rows := rows[tree[rows, 1] != NONE]):
            least = tree[rows, 1]
            at = np.ones(len(rows), dtype=np.int64)
            for _ in range(size.bit_length() - 1):
                at *= 2
                at += tree[rows, at] != least
            left = at - size
            right, first = after[rows, left], before[rows, left]
            beyond = after[rows, right]
            made = self.merged[least]
            ids[rows, left], ids[rows, right], after[rows, left], before[rows, beyond] = made, -1, beyond, left
            tree[rows, size + right] = NONE
            tree[rows, at] = self._rank(made, ids[rows, beyond])
            tree[rows, size + first] = self._rank(ids[rows, first], made)
            for leaf in (at, np.where(right < size, size + right, at), np.where(first < size, size + first, at)):
                for _ in range(size.bit_length() - 1):
                    leaf = leaf >> 1
                    tree[rows, leaf] = np.minimum(tree[rows, 2 * leaf], tree[rows, 2 * leaf + 1])
        left = ids >= 0
        flat, ends = ids[left].tolist(), np.cumsum(left.sum(axis=1)).tolist()
        return [tuple(flat[a:b]) for a, b in zip([0, *ends], ends, strict=False)]

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        rank, merged = self.ranks.get, self.merged
        ids = self.inner[list(word)].tolist()
        ids[-1] = int(self.last[word[-1]])
        n = len(ids)
        if n == 1:
            return ids
        # Leaf i holds the rank of the pair that starts with symbol i, and each node the least rank below it.
        size = 1 << (n - 2).bit_length()
        tree = [NONE] * size + [rank(a << 32 | b, NONE) for a, b in pairwise(ids)] + [NONE] * (size - n + 1)
        for at in range(size - 1, 0, -1):
            a, b = tree[2 * at], tree[2 * at + 1]
            tree[at] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while (least := tree[1]) != NONE:
            at = 1
            while at < size:
                at *= 2
                if tree[at] != least:
                    at += 1
            left = at - size
            right = after[left]
            beyond, first = after[right], before[left]
            ids[left], ids[right], after[left], before[beyond] = int(merged[least]), -1, beyond, left
            tree[at] = rank(ids[left] << 32 | ids[beyond], NONE) if beyond < n else NONE
            changed = [at]
            if beyond < n:
                tree[size + right] = NONE
                changed.append(size + right)
            if first >= 0:
                tree[size + first] = rank(ids[first] << 32 | ids[left], NONE)
                changed.append(size + first)
            for at in changed:
                at >>= 1
                while at:
                    a, b = tree[2 * at], tree[2 * at + 1]
                    if b < a:
                        a = b
                    if tree[at] == a:
                        break
                    tree[at] = a
                    at >>= 1
        return [i for i in ids if i >= 0]

    def _words(self, text: str) -> list[str]:
        """The normalised words and the special tokens of a text."""
        if not BEYOND.search(text):
            return LATIN_WORD.findall(text.lower())
        out: list[str] = []
        for at, part in enumerate(BEYOND_CHUNK.split(text)):
            if at % 2 == 0:
                out += LATIN_WORD.findall(part.lower())
                continue
            for piece in self.special.split(part):
                if piece in self.own:
                    out.append(piece)
                elif piece:
                    out += [bytes(map(BYTES.__getitem__, name)).decode() for name, _ in self.split(self.normalise(piece))]
        return out

    def _learn(self, words: set[str]) -> None:
        """Encode words that are not yet known."""
        if len(self.known) + len(words) > MOST_KEPT:
            self.known = dict(self.own)
        sizes = defaultdict(list)
        for word in words:
            data = word.encode()
            sizes[1 << max(0, len(data) - 2).bit_length() if 1 < len(data) <= SHORT else 0].append((word, data))
        for size, found in sizes.items():
            names, data = zip(*found, strict=True)
            self.known.update(zip(names, self.merge_together(data, size) if size else map(tuple, map(self.merge, data)), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self._words(text) for text in texts]
        if new := set().union(*split) - self.known.keys():
            self._learn(set().union(*split) if len(self.known) + len(new) > MOST_KEPT else new)
        return [np.fromiter(chain.from_iterable(map(self.known.__getitem__, words)), dtype=np.int32) for words in split]


def token_names(source: str) -> dict[int, str]:
    """The name of every token of a vocabulary, special ones included."""
    spec = json.loads(source)
    return {at: name for name, at in spec["model"]["vocab"].items()} | {token["id"]: token["content"] for token in spec["added_tokens"]}


def join_names(names: dict[int, str], ids: list[int]) -> str:
    """The tokens' names with a space between them; ids without a name are left out."""
    try:
        return " ".join(map(names.__getitem__, ids))
    except KeyError:
        return " ".join(names[i] for i in ids if i in names)


class _Sent:
    """A vocabulary that was sent to the executors; a worker process reads it once for each use."""

    def __init__(self, df: DataFrame, path: str, read: Callable):
        self.source, self.key = df.sparkSession.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")), uuid4().hex
        self.read = read

    def get(self):
        global _loaded
        if _loaded is None or _loaded[0] != self.key:
            _loaded = None  # makes room first
            _loaded = self.key, self.read(self.source.value)
        return _loaded[1]


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text: (id_column, ids), one row per row of ``docs``.

    ``vocabulary`` is the path of a ``tokenizers`` file on the driver. The ids
    are those that the library gives without added special tokens, padding or
    truncation; the names of special tokens in a text become these tokens. A
    NULL or empty text has none. Ids may repeat or be NULL. Other columns are
    not read.
    """
    sent = _Sent(docs, vocabulary, BytePairs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = sent.get()
        for batch in batches:
            start, texts, size = 0, [], 0
            for row, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= TEXT_CHARS or row == batch.num_rows:
                    found = pairs.encode(texts)
                    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                    yield pa.record_batch([batch.column(0).slice(start, row - start), pa.ListArray.from_arrays(ends, np.concatenate(found))],
                                          names=[id_column, "ids"])
                    start, texts, size = row, [], 0

    texts = docs.select(id_column, F.col(text_column).alias("text"))
    return texts.mapInArrow(encode, f"`{id_column}` {texts.schema[0].dataType.simpleString()}, ids array<int>")


def decode_ids(tokens: DataFrame, vocabulary: str, ids_column: str = "ids", output: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for, as the ``tokenizers`` library decodes them.

    Special tokens stay. Without ids (NULL or none) the text is empty. A
    column named ``output`` is replaced; all others stay as they are.
    """
    sent = _Sent(tokens, vocabulary, token_names)
    tokens = tokens.drop(output) if output != ids_column else tokens
    at = tokens.columns.index(ids_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sent.get()
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                texts = [join_names(names, ids.values.to_pylist() if ids.is_valid else []) for ids in part.column(at)]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, output])

    return tokens.mapInArrow(decode, StructType([*tokens.schema.fields, StructField(output, StringType())]))
