"""Queries over whole tables and the corpus pipeline, against plain versions, on small tables made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retailforge.llm import mixing, queries

WORDS = [f"{a}{b}" for a in ("river", "Stone", "café", "lamp", "to", "grey") for b in ("", "s", "ing", "7")]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables, and their rows: clean and poor texts, near copies, benchmark passages, and none at all."""
    rng = random.Random(11)
    prose = lambda n: " ".join(rng.choice(WORDS) + rng.choice(("", "", "", ",", ".")) for _ in range(n))
    items = {f"q{i}": prose(30) for i in range(6)} | {"short": "unique words here", "none": "...", "null": None}
    texts: dict[int, str | None] = {i: prose(rng.randrange(60, 160)) for i in range(240)}
    texts |= {i: " ".join(f"$${w}##" for w in prose(80).split()) for i in range(240, 320)}
    texts |= {320: texts[3], 321: f"{texts[4]} more", 322: f"{prose(40)}\n{items['q1']} {prose(30)}", 323: re.sub("[a-z]", lambda m: m[0].upper(), items["q2"]), 324: None, 325: "",
              326: f"{prose(900)} unique WORDS, here"}
    rows = [(i, text, ("en", "fr", "de", None)[i % 4], f"src{i % 5}", "o", i) for i, text in texts.items()]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, own string, shared int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 240)) for i in range(320)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, items


def test_benchmark_verdicts(spark, tables):
    folder, texts, items = tables
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item, text in items.items():
        own = words(text)
        for at in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[at:at + 13])].add(item)
    want = {}
    for i, text in texts.items():
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if ids := windows.get(tuple(own[at:at + size])):
                    hit.update(range(at, at + size))
                    found |= ids
        want[i] = (len(own), len(hit), len(found), _digest(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(own))
    assert {r[0]: tuple(r)[1:] for r in queries.benchmark_passages_found(spark, folder).collect()} == want
    assert want[322][4] and want[323][4] and want[326][1:3] == (3, 1) and not want[326][4]


def test_shards_have_near_equal_bytes(spark, tables):
    folder, texts, _ = tables
    rows = queries.documents_in_shards(spark, folder).collect()
    slots, loads, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 1, crc32(data), "bytes", None)
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
        homes[data].add(r["shard"])
    assert len(rows) == len(texts) and set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(home) == 1 for home in homes.values())
    assert max(loads.values()) - min(loads.values()) <= max(len(d) for d in homes) + 1  # no order of placing pieces leaves more with this rule


def test_quality_is_judged_on_documents_never_learned_from(spark, tables):
    folder, texts, _ = tables
    rows = {r["doc_id"]: r for r in queries.document_quality(spark, folder).collect()}
    held = {i for i in texts if crc32(str(i).encode()) % 5 == 0}
    assert {i for i, r in rows.items() if r["held_out"]} == held and len(rows) == len(texts)
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in rows.values())
    judged = [i for i in held if i < 320]
    assert sum(rows[i]["predicted"] == (i < 240) for i in judged) >= 0.95 * len(judged)


def test_the_largest_mix_meets_the_top_weights(spark):
    supply = {("a", "x"): 30, ("a", "y"): 10, ("b", "x"): 300, ("c", "x"): 0}
    weights = {("a",): 1, ("b",): 3, ("a", "x"): 1, ("a", "y"): 1}
    assert mixing.largest_mix(supply, weights) == 160
    assert mixing.leaf_budgets(supply, weights, 160) == {("a", "x"): 30, ("a", "y"): 10, ("b", "x"): 120, ("c", "x"): 0}
    assert mixing.largest_mix({}, {}) == 0 and mixing.largest_mix({(): 7}, {}) == 7
    docs = spark.createDataFrame([(i, "a" if i < 30 else "b", "" if i == 5 else "one two") for i in range(330)], "doc_id long, source string, text string")
    mixed = mixing.mix_sources(docs, {"source": F.col("source")}, {("a",): 1, ("b",): 3}, None, mixing.count_words(F.col("text")), F.col("doc_id")).collect()
    assert Counter(r["source"] for r in mixed) == {"a": 30, "b": 87}  # 58 tokens, with the empty document, and three times as many


def test_each_stage_does_its_work(spark, tables):
    folder, texts, _ = tables
    given = spark.read.parquet(f"{folder}/documents.parquet")
    stages, docs, left = dict(corpus_pipeline.STAGES), given, []
    for name, stage in list(stages.items())[:4]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), given.schema)
        assert docs.columns == given.columns
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    good, single, clean, mixed = left
    assert len(good & set(range(240))) >= 235 and len(good & set(range(240, 320))) <= 4
    assert good - single == {320, 321} & good
    assert single - clean == {322, 323} & single
    assert mixed <= clean and len(mixed) > len(clean) / 2
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == mixed and {"shard", "slot", *given.columns} == set(rows[0].asDict())
