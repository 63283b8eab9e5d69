"""Text operators against plain versions, on small rows that the tests make up."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retailforge.llm import decontamination, line_dedup, minhash_dedup, mixing, quality, sharding, substring_dedup

SCHEMA = "doc_id bigint, text string, kept string, score string"
SPACE = r"[^\x20\x09-\x0D]+"


def _words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(("alpha", "Beta", "gamma,", "délta", "omega.", "x1", "zeta")) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: shared passages, exact and near copies, odd white space, none at all, and one very long."""
    rng = random.Random(5)
    passage, base = _words(rng, 70), _words(rng, 120)
    edited = base.split()
    edited[60] = "changed"
    out = {1: _words(rng, 80), 2: f"{_words(rng, 20)}\n{passage}\t {_words(rng, 9)}", 3: f"{passage} {passage}", 4: base, 5: base,
           6: " ".join(edited), 7: "", 8: None, 9: "short text", 10: "Short  TEXT", 11: " \n ", 12: f"{_words(rng, 3)} {passage}",
           13: _words(rng, 30_000), 14: "A line of its own\nno\n a LINE of its own \nno\n\n", 15: "a line of its own\nnew line here\nno"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns bear names that results use.
    return spark.createDataFrame([(i, t, "k", "s") for i, t in texts.items()], SCHEMA).repartition(3)


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_repeated_passages(docs, texts):
    words = {i: re.findall(SPACE, t or "") for i, t in texts.items()}
    owner: dict = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            owner.setdefault(tuple(words[i][at:at + 50]), i)
    removed = 0
    for row in substring_dedup.remove_repeated_passages(docs).collect():
        own = words[row["doc_id"]]
        keep = [True] * len(own)
        for at in range(len(own) - 49):
            if owner[tuple(own[at:at + 50])] < row["doc_id"]:
                keep[at:at + 50] = [False] * 50
        want = [w for w, k in zip(own, keep, strict=True) if k]
        removed += len(own) - len(want)
        assert (row["n_words"], row["n_removed"], row["kept_text"]) == (len(own), len(own) - len(want), " ".join(want))
    assert removed > 200


def test_a_saturated_sketch_loses_nothing(docs):
    rows = lambda **options: {tuple(r) for r in substring_dedup.remove_repeated_passages(docs, window=12, **options).collect()}
    assert rows(width_bits=20) == rows() == rows(width_bits=24)
    assert [substring_dedup.sketch_bits(n, 50) for n in (0, 10 ** 9, 10 ** 14)] == [20, 26, 30]


def test_repeated_lines(docs, texts):
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    owner: dict = {}
    for i in sorted(texts):
        for line in (texts[i] or "").split("\n"):
            owner.setdefault(key(line), i)
    for row in line_dedup.drop_repeated_lines(docs, batches=5).collect():
        lines = (texts[row["doc_id"]] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == row["doc_id"]]
        assert (row["n_lines"], row["n_dropped"], row["kept_text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_near_copies(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(SPACE, _lower(text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: tuple(r)[1:] for r in minhash_dedup.group_near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert group[6] == 4 and group[10] == 9


def test_a_large_group_of_near_copies_is_whole(spark):
    rng = random.Random(9)
    base, rows = _words(rng, 150).split(), []
    for i in range(120):  # each differs from the base in two places, and more from each other
        own = list(base)
        for at in rng.sample(range(150), 2):
            own[at] = f"changed{i}"
        rows.append((i + 1, " ".join(own)))
    rows.append((500, " ".join(base)))
    groups = minhash_dedup.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in groups} == {1}


def test_texts_beside_a_group_larger_than_a_block(spark):
    """Brute force gives the same groups for 1,100 near copies, texts that only one of these links with, and texts just too different."""
    rng = random.Random(10)
    base = _words(rng, 60).split()

    def changed(*places: int, mark: str) -> str:
        return " ".join(f"{word}{mark}" if at in places else word for at, word in enumerate(base))

    texts = [" ".join(base)] + [changed(5 + i % 50, mark=f"n{i}") for i in range(1_100)]
    texts += [texts[i].replace(base[1], "other", 1).replace(base[58], f"last{i}") for i in range(1, 60)]
    texts += [changed(10, 20 + i % 7, 40, mark=f"m{i}") for i in range(100)] + [changed(10, 21, 40, mark=f"m{i % 5}") + f" end{i}" for i in range(20)]
    rng.shuffle(texts)
    words = [_lower(text).split() for text in texts]
    sets = [{tuple(own[k:k + 5]) for k in range(len(own) - 4)} for own in words]
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            if group[a] != group[b] and 4 * (common := len(one & sets[b])) >= 3 * (len(one) + len(sets[b]) - common):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert len(set(group)) > 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in minhash_dedup.group_near_copies(docs).collect()} == dict(enumerate(group))


def test_a_large_bucket_returns_few_rows():
    rng = random.Random(8)
    shared = _words(rng, 200)
    texts = [f"{shared} {_words(rng, 40)}" for _ in range(120)]  # similar at about 0.70, so not linked
    texts += [f"{text} more" for text in texts[:5]]
    column, n = pa.array(texts), len(texts)
    sketch = pa.Table.from_batches(minhash_dedup._sketch(5)([pa.record_batch({"id": pa.array(range(n)), "text": column})]))
    sets = pa.Table.from_batches(minhash_dedup._sets(5)([pa.record_batch({"id": pa.array(range(n)), "text": column})]))
    table = pa.table({"id": range(n), "label": range(n), "members": [1] * n, "n": sketch["n"], "registers": sketch["registers"], "band": [7] * n,
                      "block": pa.array([0] * n, pa.int32()), "low": pa.array([0] * n, pa.int32()), "high": pa.array([0] * n, pa.int32())})
    assert 100 < minhash_dedup._close(0.75, ["id"])(table).num_rows <= n
    links = minhash_dedup._joining_links(0.75)(table.append_column("shingles", sets["shingles"]))
    assert sorted(zip(*links.to_pydict().values(), strict=True)) == [(i, 120 + i) for i in range(5)]


def test_line_runs_are_joined_as_they_lie(spark):
    """The anti-join of a batch with a run shuffles the batch alone."""
    runs = line_dedup.LineRuns(spark)
    batch = spark.range(5_000).selectExpr("id % 700 as h1", "id % 7 as h2", "id")
    runs.add(batch)
    kept = batch.groupBy("h1", "h2").agg(F.min("id").alias("owner")).join(spark.table(runs.runs[0]).hint("merge"), ["h1", "h2"], "left_anti")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert kept.count() == 0
    runs.unlist()


def test_benchmark_passages_and_their_places(spark, docs):
    item = "The quick brown fox, number 7, jumps over one lazy dog and runs away home"
    text = "Intro: é THE QUICK (brown) fox number 7 jumps over one lazy dog and runs off. End"
    own = spark.createDataFrame([(1, text, "a"), (2, None, "b"), (3, "nothing here", "c")], "doc_id long, text string, items string")
    items = spark.createDataFrame([("q1", item), ("q2", None), ("q3", "..."), ("q4", "Nothing"), (None, "here")], "item_id string, text string")
    rows = {r["doc_id"]: r for r in decontamination.find_benchmark_passages(own, items).collect()}
    assert rows[1]["n_hit"] == 13 and rows[1]["items"] == ["q1"]
    assert [text[s["start"]:s["end"]] for s in rows[1]["spans"]] == ["THE QUICK (brown) fox number 7 jumps over one lazy dog and runs"]
    assert (rows[2]["n_words"], rows[2]["n_hit"], rows[2]["items"]) == (0, 0, [])
    assert (rows[3]["n_hit"], rows[3]["items"]) == (2, ["q4"])


def test_benchmark_windows_equal_brute_force():
    rng = random.Random(8)
    for window in (1, 4, 5, 6, 13) * 40:
        pool = "a b c d e f g h".split()[:rng.choice([1, 2, 8])]
        line = lambda *sizes: " ".join(rng.choices(pool, k=rng.choice(sizes)))
        items = [(rng.choice([None, 1, 2, 3]), line(0, 1, 4, 5, 12, 13, 14, 40)) for _ in range(rng.randrange(6))]
        words = decontamination.normalise(f"{line(0, 9, 30)} z {items[0][1] if items else ''} {line(3)}")
        runs, found = set(), set()
        for item, text in items:
            own = decontamination.normalise(text)
            size = min(window, len(own))
            for at in range(len(words) - size + 1 if own else 0):
                if any(own[i:i + size] == words[at:at + size] for i in range(len(own) - size + 1)):
                    runs.add((at, at + size))
                    found.add(item)
        got = decontamination._Passages(items, window).find(words)
        assert (set(got[0]), got[1]) == (runs, found - {None})


def test_a_large_benchmark_is_scanned_in_parts(spark, monkeypatch):
    rng = random.Random(3)
    items = [(i, _words(rng, 30)) for i in range(20)] + [(20, _words(rng, 400)), (21, None)]
    own = [(i, f"Start {text} end") for i, text in items if text] + [(50, f"{items[2][1]} {items[19][1]}"), (50, "none"), (51, None)]
    own = spark.createDataFrame(own, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(str, decontamination.find_benchmark_passages(own, items).collect()))
    monkeypatch.setattr(decontamination, "PART_BYTES", 1_000)
    parts = decontamination.find_benchmark_passages(own, items).collect()
    assert sorted(map(str, parts)) == whole
    assert [(r["n_words"] - r["n_hit"], r["items"]) for r in parts if r["doc_id"] == 20] == [(2, [20])]  # all but "Start" and "end"


def test_shards_are_balanced_and_keep_groups_together(docs, texts):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    rows = sharding.balance_shards(docs.where("doc_id != 13"), size, F.col("text"), F.col("doc_id"), shards=3).collect()
    slots, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        groups[r["text"]].add(r["shard"])
    assert len(rows) == len(texts) - 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in groups.values())
    assert sharding.longest_first([7, 5, 4, 3, 3], 2) == [0, 1, 1, 0, 1]


def test_shortages_go_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 1000}
    got = mixing.leaf_budgets(supply, {("a",): 1, ("b",): 1}, 100)
    assert got == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert sum(mixing.leaf_budgets(supply, {}, 400).values()) == 400


def test_mix_takes_whole_epochs_and_then_a_prefix(spark):
    rows = spark.createDataFrame([(i, "a" if i < 20 else None, "one two") for i in range(220)], "doc_id long, source string, text string")
    mixed = mixing.mix_sources(rows, {"source": F.col("source")}, {}, share=0.5, tokens=mixing.count_words(F.col("text")),
                               order=F.col("doc_id"), max_epochs=3).collect()
    times = defaultdict(int)
    for r in mixed:
        times[r["source"]] += 1
    assert times == {"a": 55, None: 55}
    assert len({(r["doc_id"], r["epoch"]) for r in mixed}) == 110


def test_quality_is_learned_from_bags(spark):
    rng = random.Random(3)
    rows = [(i, _words(rng, 150) if i % 2 else " ".join(f"{w}$$$" for w in _words(rng, 150).split())) for i in range(300)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows if i < 200], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(200, 300)) >= 98
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 302
    assert quality.fit_quality(docs, labels.limit(0)) is None


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert minhash_dedup.group_near_copies(none).count() == 0
    assert decontamination.find_benchmark_passages(none, items).count() == 0
    assert quality.score_quality(none, quality.AttentionModel()).count() == 0
    assert sharding.balance_shards(none, F.lit(1), F.col("text"), F.col("doc_id")).count() == 0
    assert mixing.mix_sources(none, {"kept": F.col("kept")}, {}, 0.5, mixing.count_words(F.col("text")), F.col("doc_id")).count() == 0
