"""Selects documents so that their sources meet target weights.

Weights stand on a tree, such as domain, language and source. The token
budget is handed down by weight; what a branch cannot fill goes to its
siblings by their weights, and only what they cannot take either reaches the
branches beside their parent. Each leaf then takes documents in a seeded
order until its budget is reached, in several epochs if it has too few.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailforge.operators.graphs import checkpoint

#: Leaves are planned on Spark's driver, one row each.
MAX_LEAVES = 200_000
#: Parts of a leaf's order; only one of them is sorted, to find where the budget ends.
ORDER_BITS = 12
MISSING = "(none)"

Path = tuple[str, ...]


def share_out(budget: float, wanted: Sequence[float], room: Sequence[float]) -> list[float]:
    """Split a budget by weight among takers with limited room; leftovers go to the rest by weight."""
    given, left, weight = [0.0] * len(wanted), budget, sum(wanted)
    for at in sorted(range(len(wanted)), key=lambda i: room[i] / wanted[i] if wanted[i] else float("inf")):
        given[at] = min(room[at], left * wanted[at] / weight) if weight > 0 and wanted[at] else 0.0
        left, weight = left - given[at], weight - wanted[at]
    return given


def leaf_budgets(supply: Mapping[Path, float], weights: Mapping[Path, float], budget: float) -> dict[Path, float]:
    """Tokens to take from each leaf. A path without a weight of its own has weight 1 among its siblings."""
    if () in supply:
        return {(): min(budget, supply[()])}
    branches: dict[str, dict[Path, float]] = {}
    for path, tokens in supply.items():
        branches.setdefault(path[0], {})[path[1:]] = tokens
    names = sorted(branches)
    given = share_out(budget, [weights.get((n,), 1.0) for n in names], [sum(branches[n].values()) for n in names])
    return {(name, *rest): tokens for name, part in zip(names, given, strict=True)
            for rest, tokens in leaf_budgets(branches[name], {p[1:]: w for p, w in weights.items() if p[:1] == (name,) and p[1:]}, part).items()}


def largest_mix(supply: Mapping[Path, float], weights: Mapping[Path, float]) -> float:
    """The most tokens for which no top branch runs short. Shortages below go to siblings, as always."""
    tokens = Counter()
    for path, n in supply.items():
        tokens[path[:1]] += n
    wanted = {branch: weights.get(branch, 1.0) for branch, n in tokens.items() if n}
    return sum(wanted.values()) * min((tokens[branch] / weight for branch, weight in wanted.items() if weight), default=0.0)


def count_words(text: Column) -> Column:
    """Words between ASCII white space, as a measure of tokens; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[Path, float], share: float | None,
                tokens: Column, order: Column, max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """Take ``share`` of all tokens, mixed by the weights of a tree of sources.

    Without a ``share``, as many are taken as the top branches can give by
    their weights without repeats.

    ``levels`` names the levels of the tree from the top and gives each
    document's branch; NULL is the branch "(none)". ``weights`` maps paths,
    such as ("web", "en"), to their weight among siblings (1 if not given).
    Returns the chosen documents with all their columns and ``epoch`` (from 0;
    a column of that name is replaced). A leaf takes whole epochs while its
    budget covers them, then the shortest run of documents, in an order set
    by ``order`` and ``seed``, that reaches the rest. So a leaf exceeds its
    budget by less than one document. Rows that repeat are separate documents.
    """
    spark, depth = docs.sparkSession, list(levels)
    path = F.array(*(F.coalesce(level.cast("string"), F.lit(MISSING)) for level in levels.values()))
    place = F.xxhash64(order, F.lit(seed))
    part = F.shiftrightunsigned(place, 64 - ORDER_BITS)
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "epoch"]
    rows = docs.select(*columns, path.alias("_path"), F.coalesce(tokens, F.lit(0)).cast("bigint").alias("_tokens"),
                       place.alias("_place"), part.alias("_part"))
    parts = checkpoint(rows.groupBy("_path", "_part").agg(F.sum("_tokens").alias("n")))
    leaves = parts.groupBy("_path").agg(F.sum("n")).limit(MAX_LEAVES + 1).collect()
    if len(leaves) > MAX_LEAVES:
        raise ValueError(f"the tree {depth} has over {MAX_LEAVES} leaves; mix by coarser levels")
    supply = {tuple(r[0]): r[1] for r in leaves}
    budget = largest_mix(supply, weights) if share is None else share * sum(supply.values())
    budgets = leaf_budgets({p: n * max_epochs for p, n in supply.items()}, weights, budget) if supply else {}
    # A leaf that is to give all it has gives its empty documents too, whatever the rounding.
    whole = {p: min(max_epochs, int(b * (1 + 1e-9) // supply[p])) if supply[p] else 0 for p, b in budgets.items()}
    plan = spark.createDataFrame(pa.table({
        "_path": pa.array([list(p) for p in budgets], pa.list_(pa.string())),
        "_whole": pa.array(list(whole.values()), pa.int32()),
        "_rest": pa.array([b - whole[p] * supply[p] for p, b in budgets.items()], pa.float64())}))
    upto = Window.partitionBy("_path").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = (parts.withColumn("_before", F.coalesce(F.sum("n").over(upto), F.lit(0))).join(F.broadcast(plan), "_path")
            .where("_before < _rest").groupBy("_path").agg(F.max("_part").alias("_last"), F.max("_before").alias("_before")))
    plan = checkpoint(plan.join(ends, "_path", "left"))  # one row for each leaf
    rows = rows.join(F.broadcast(plan), "_path")
    epochs = rows.where("_whole > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_whole") - 1)))
    before = Window.partitionBy("_path").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.where("_part < _last").withColumn("epoch", F.col("_whole"))
    edge = (rows.where("_part = _last")
            .withColumn("_sum", F.col("_before") + F.coalesce(F.sum("_tokens").over(before), F.lit(0)))
            .where("_sum < _rest").withColumn("epoch", F.col("_whole")))
    return (epochs.select(*columns, "epoch").union(inside.select(*columns, "epoch")).union(edge.select(*columns, "epoch")))
