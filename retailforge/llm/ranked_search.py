"""Finds the documents that match each query best by weighted words, exactly.

Documents become vectors over the queries' words. Blocks of documents meet
blocks of queries, and within such a pair both sides form a tree: a node holds
the largest value of each word among what lies below it. The product of two
nodes bounds every score between them, so a pair of nodes is passed over when it
can't reach the weakest of the best scores that its queries have so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailforge.operators.graphs import checkpoint
from retailforge.llm.tokens import split_words, text_slices

#: Words are runs of digits, ASCII letters (A-Z as a-z) and anything beyond ASCII; other bytes become spaces.
_WORD_BYTES = np.array([c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                        for c in range(256)], dtype=np.uint8)
#: Places of the filter that leaves out words no query has. It is the only thing sent to all tasks.
FILTER_PLACES = 1 << 20
#: Words of the documents, and of the queries, that one block holds, unless one row has more.
DOCUMENT_BLOCK, QUERY_BLOCK = 500_000, 20_000
#: Values in the table of document vectors that a task fills at a time.
CELLS = 1 << 22
#: How many queries, and how many documents, a node of each level holds; the last level has single ones.
QUERY_NODES, DOCUMENT_NODES = (64, 8, 1), (128, 16, 1)


def _vectors(places: np.ndarray | None) -> Callable:
    """(id, text) to (id, n, terms, counts): all words counted, and each distinct one that passes the filter."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                words = split_words(_WORD_BYTES[data], offsets)
                rows, terms = words.rows, words.hashes
                if places is not None:
                    wanted = places[terms % np.uint64(FILTER_PLACES)]
                    rows, terms = rows[wanted], terms[wanted]
                order = np.lexsort((terms, rows))
                rows, terms = rows[order], terms[order]
                new = np.ones(len(terms), dtype=bool)
                new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
                starts = np.flatnonzero(new)
                cuts = np.searchsorted(rows[starts], np.arange(end - row + 1)).astype(np.int32)
                yield pa.record_batch({
                    "id": batch.column(0).slice(row, end - row), "n": words.counts.astype(np.int64),
                    "terms": pa.ListArray.from_arrays(cuts, terms[starts].view(np.int64)),
                    "counts": pa.ListArray.from_arrays(cuts, np.diff(starts, append=len(terms)).astype(np.int64))})

    return vectors


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of every entry of a column of lists."""
    column = column.combine_chunks()
    lengths = np.diff(np.asarray(column.offsets))
    return np.repeat(np.arange(len(column)), lengths), np.asarray(column.flatten())


def _by_main_term(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """An order of the rows that puts those next to each other whose largest value has the same term."""
    main = np.full(count, -1, dtype=np.int64)
    order = np.lexsort((values, rows))
    main[rows[order]] = terms[order]  # the last one written is the largest
    return np.argsort(main, kind="stable")


def _levels(vectors: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each level, the largest value of each term in every node."""
    levels = [vectors]
    for size, below in zip(sizes[-2::-1], sizes[:0:-1], strict=True):
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), size // below), axis=0))
    return levels[::-1]


class _Best:
    """The best documents of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.weakest = k, np.ones(queries)
        self.found = [(np.zeros(0), np.zeros(0, dtype=np.int64))] * queries

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = (np.concatenate(x) for x in zip(self.found[query], (scores, ids), strict=True))
        best = np.lexsort((ids, -scores))[:self.k]
        self.found[query] = scores[best], ids[best]
        if len(best) == self.k:
            self.weakest[query] = scores[best[-1]]


def _meet(queries: list[np.ndarray], documents: list[np.ndarray], ids: np.ndarray, best: _Best) -> None:
    """Go down both trees at once, where a pair of nodes can still matter."""
    open_pairs = [(0, node, np.arange(len(documents[0]))) for node in range(len(queries[0]))]
    while open_pairs:
        level, node, others = open_pairs.pop()
        width = QUERY_NODES[level]
        terms = np.flatnonzero(queries[level][node])
        bounds = documents[level][others[:, None], terms] @ queries[level][node, terms]
        likely = bounds >= best.weakest[node * width:(node + 1) * width].min()
        others = others[likely]
        if not len(others):
            continue
        if width == 1:
            best.add(node, bounds[likely], ids[others])
            continue
        split = DOCUMENT_NODES[level] // DOCUMENT_NODES[level + 1]
        below = (others[:, None] * split + np.arange(split)).ravel()
        below = below[below < len(documents[level + 1])]
        split = width // QUERY_NODES[level + 1]
        open_pairs += [(level + 1, child, below) for child in range(node * split, min((node + 1) * split, len(queries[level + 1])))]


def _search(k: int) -> Callable:
    def search(documents: pa.Table, queries: pa.Table) -> pa.Table:
        """The ``k`` best documents of the block for each query of the block."""
        if not documents.num_rows or not queries.num_rows:
            return pa.table({"query": queries["query"].slice(0, 0), "score": pa.array([], pa.int64()), "id": pa.array([], pa.int64())})
        asks, terms = _flat(queries["terms"])
        weights = _flat(queries["weights"])[1]
        vocabulary, terms = np.unique(terms, return_inverse=True)
        order = _by_main_term(asks, terms, weights, queries.num_rows)
        table = np.zeros((queries.num_rows, len(vocabulary)))
        table[np.argsort(order)[asks], terms] = weights
        query_levels, best = _levels(table, QUERY_NODES), _Best(queries.num_rows, k)

        rows, words = _flat(documents["terms"])
        counts = _flat(documents["counts"])[1]
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        known = vocabulary[at] == words
        rows, at, counts = rows[known], at[known], counts[known]
        values = 1_000_000_000 * counts // (1000 * counts + 20 * np.asarray(documents["damping"])[rows])
        places = np.argsort(_by_main_term(rows, at, values * table.max(axis=0)[at].astype(np.int64), documents.num_rows))
        ids = np.empty(documents.num_rows, dtype=np.int64)
        ids[places] = np.asarray(documents["id"])
        order_of_values = np.argsort(places[rows], kind="stable")
        rows, at, values = places[rows][order_of_values], at[order_of_values], values[order_of_values]
        size = max(DOCUMENT_NODES[0], CELLS // len(vocabulary))
        for start in range(0, len(ids), size):
            part = slice(*np.searchsorted(rows, (start, start + size)))
            table = np.zeros((min(size, len(ids) - start), len(vocabulary)))
            table[rows[part] - start, at[part]] = values[part]
            _meet(query_levels, _levels(table, DOCUMENT_NODES), ids[start:start + size], best)
        lengths = [len(scores) for scores, _ in best.found]
        return pa.table({"query": queries["query"].take(pa.array(np.repeat(order, lengths))),
                         "score": np.concatenate([scores for scores, _ in best.found]).astype(np.int64),
                         "id": np.concatenate([found for _, found in best.found])})

    return search


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
                   query_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: (query_column, rank, id_column, score).

    Words are runs of ASCII letters (A-Z as a-z), digits and characters
    beyond ASCII. With N documents that have words, df of them holding a word,
    its weight is floor(1000 * ln((2 * N + 2) / (2 * df + 1))). A document
    that holds it tf times adds weight * (10**9 * tf div (1000 * tf + 20 * m)),
    where m is 50 + 50 * n * N div L for a document of n words out of L in
    all. Each distinct word of a query counts once. Equal scores go by
    ascending id, which must be an integer; documents without an id are left
    out. Queries that share an id are one query, and queries without words get
    no rows. Other columns are not read.

    Words are compared by 64-bit hashes. Scores are exact for queries of up
    to 400,000 distinct words.
    """
    kind = queries.schema[query_column].dataType.simpleString()
    asked = (queries.select(F.col(query_column).alias("id"), F.col(query_text_column).alias("text"))
             .mapInArrow(_vectors(None), f"id {kind}, n bigint, terms array<bigint>, counts array<bigint>")
             .select(F.col("id").alias("query"), F.explode("terms").alias("term")).distinct())
    asked = checkpoint(asked)
    # Hashes are unsigned where the filter is applied; their lowest bits are the same.
    wanted = asked.select(F.col("term").bitwiseAND(FILTER_PLACES - 1).cast("int").alias("place")).distinct()
    places = np.zeros(FILTER_PLACES, dtype=bool)
    places[np.asarray(wanted.toArrow()["place"])] = True

    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    vectors = checkpoint(texts.mapInArrow(_vectors(places), "id bigint, n bigint, terms array<bigint>, counts array<bigint>").where("n > 0"))
    totals = vectors.agg(F.count("*").alias("documents"), F.sum("n").alias("words"), F.sum(F.size("terms")).alias("entries")).first()
    count, length = totals["documents"], totals["words"] or 1

    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * count + 2) / (2 * F.col("df") + 1))).cast("bigint")
    weighted = (asked.join(held, "term").groupBy("query")
                .agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("words"))
                .select("query", F.col("words.term").alias("terms"), F.col("words.weight").alias("weights")))
    weighted = checkpoint(weighted)
    query_blocks = 1 + (weighted.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_BLOCK
    document_blocks = 1 + (totals["entries"] or 0) // DOCUMENT_BLOCK

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    damping = 50 + F.expr(f"(50 * n * {count}) div {length}")
    left = vectors.select("id", damping.alias("damping"), "terms", "counts", F.pmod(F.xxhash64("id"), F.lit(document_blocks)).cast("int").alias("d"),
                          every(query_blocks).alias("q"))
    right = weighted.select("query", "terms", "weights", F.pmod(F.xxhash64("query"), F.lit(query_blocks)).cast("int").alias("q"),
                            every(document_blocks).alias("d"))
    found = (left.groupBy("d", "q").cogroup(right.groupBy("d", "q"))
             .applyInArrow(_search(k), f"query {kind}, score bigint, id bigint"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("query").alias(query_column), "rank", F.col("id").alias(id_column), "score"))
