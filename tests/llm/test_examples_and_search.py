"""Byte-pair encoding, fill-in-the-middle examples and ranked search against plain versions, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailforge.llm import byte_pairs, fill_in_middle, ranked_search

SCHEMA = "doc_id bigint, text string, ids string, n bigint, rank string"


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: shared passages, odd characters, special tokens, markers, none at all, and a very long one."""
    rng = random.Random(11)

    def prose(n: int) -> str:
        return "".join(rng.choice(("alpha ", "Beta's ", "gamma, ", "délta ", "ΣΑΣ\n", "x1\t", "東京", "é ", "zeta.\n")) for _ in range(n))

    shared = prose(300)
    odd = ["", None, " ", "\n", "\n\n", "no line end", "one\n", "a <|endoftext|>b<|startoftext|>", "a\x1cb\x85c\xa0d", "holds <P> itself\n", "<S",
           "İSTANBUL ŉ ǅ", "x" * 5_000, "ab\n" * 40_000, "🙂\n👩‍👩‍👧 end"]
    return dict(enumerate([*odd, shared, prose(20) + shared, shared + prose(20), *(prose(rng.randrange(1, 400)) for _ in range(60)), prose(60_000)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns bear names that results use.
    return spark.createDataFrame([(i, t, "k", 1, "r") for i, t in texts.items()], SCHEMA).repartition(3)


def test_token_ids_are_those_of_the_library(docs, texts, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids, row["doc_id"]
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_the_leftmost_pair_of_the_lowest_rank_is_merged_first(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        source = file.read()
    pairs, names = byte_pairs.BytePairs(source), byte_pairs.token_names(source)
    vocab = {name: at for at, name in names.items()}
    rng = random.Random(2)
    for _ in range(300):
        word = "".join(rng.choice("aabehilnrst") for _ in range(rng.randrange(1, 40)))
        symbols = [*word[:-1], word[-1] + "</w>"]
        while True:
            ranks = [pairs.ranks.get(vocab[a] << 32 | vocab[b], byte_pairs.NONE) for a, b in zip(symbols, symbols[1:], strict=False)]
            if min(ranks, default=byte_pairs.NONE) == byte_pairs.NONE:
                break
            at = ranks.index(min(ranks))
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        assert [names[i] for i in pairs.merge(word.encode())] == symbols
        if len(word) > 1:
            assert [names[i] for i in pairs.merge_together([word.encode()], 64)[0]] == symbols


def _example(number: int, text: str, seed: int) -> tuple:
    """The documented form of an example, from the whole text at once."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{number}".encode()).hexdigest()
    first, second, _, form = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    low, high = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(lines[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if form % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("seed", [7, 8])
def test_fill_in_the_middle(docs, texts, seed):
    made = fill_in_middle.fill_in_middle(docs, seed=seed)
    rows = made.withColumn("restored", fill_in_middle.restore_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    assert {row["form"] for row in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert tuple(row)[1:6] == _example(row["doc_id"], text, seed)
        assert row["restored"] == text


def test_markers_are_found_across_chunks():
    rng = random.Random(4)
    body = bytes(rng.choice(b"abcdefgh \n") for _ in range(6_000))
    edges = fill_in_middle._cut(fill_in_middle.chunk_ends(np.frombuffer(body, np.uint8)), 0, len(body))
    assert len(edges) > 4
    for at in edges[1:-1]:
        for shift in (1, 2):
            marked = body[:at - shift] + b"<S>" + body[at - shift + 3:]
            assert fill_in_middle.Lines(marked, edges, fill_in_middle.Summaries()).marked


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranked(texts: dict[int, str | None], queries: dict[int, str | None], k: int) -> set[tuple]:
    counts = {i: Counter(_words(t)) for i, t in texts.items()}
    counts = {i: c for i, c in counts.items() if c}
    n, length = len(counts), sum(c.total() for c in counts.values())
    df = Counter(word for c in counts.values() for word in c)
    out = set()
    for query, text in queries.items():
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in set(_words(text)) if c[w])
            if score:
                scores.append((-score, i))
        out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("small_blocks", [False, True])
def test_ranked_search(spark, monkeypatch, small_blocks):
    """Every rank and score equals a plain search, with many ties and with blocks of any size."""
    if small_blocks:
        monkeypatch.setattr(ranked_search, "DOCUMENT_BLOCK", 3_000)
        monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 300)
    rng = random.Random(6)
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3_000)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    texts = {i: prose(rng.randrange(1, 60)) for i in range(900)}
    texts |= {i: texts[i % 7] for i in range(900, 1_000)} | {1_000: None, 1_001: "", 1_002: "?!", 1_003: prose(30_000), 1_004: "Ébène W1 w1"}
    queries = {i: prose(rng.randrange(1, 30)) for i in range(90)} | {90: None, 91: "", 92: "unknown", 93: "ébène Ébène, W1"}
    docs = spark.createDataFrame([(i, t, "k", 1, "r") for i, t in texts.items()], SCHEMA).repartition(3)
    asked = spark.createDataFrame(list(queries.items()), "item_id bigint, text string")
    found = ranked_search.rank_documents(docs, asked, k=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(row) for row in found.collect()} == _ranked(texts, queries, 20)


def test_empty_tables(spark, docs, vocabulary):
    none = docs.limit(0)
    asked = spark.createDataFrame([(1, "alpha")], "item_id bigint, text string")
    assert byte_pairs.encode_texts(none, vocabulary).count() == 0
    assert fill_in_middle.fill_in_middle(none).count() == 0
    assert ranked_search.rank_documents(none, asked).count() == 0
    assert ranked_search.rank_documents(docs, asked.limit(0)).count() == 0
