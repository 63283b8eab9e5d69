"""Finds near copies of texts from compressed MinHash registers.

Each text is reduced to its distinct five-word shingles. For every one of 252
hash functions, a register keeps the smallest value as 6 bits of leading
zeros and 10 bits of mantissa. (One function per register, instead of one
function dealt over all registers, leaves no register of a short text empty.)

1. Texts with equal shingle sets form a class; one of them stands for it.
2. Bands of six registers put classes into buckets. In each bucket, every
   member is paired with the most connected one only, so a bucket costs as
   many pairs as it has members.
3. A pair stays if its Jaccard similarity, estimated from the registers and
   corrected for registers that agree by chance, could reach the threshold.
   Then the full sets decide.
4. Members of one bucket that are not yet connected are compared as well, so
   no link found by the bands is lost. Small buckets give pairs. In large
   ones, a group larger than a block is not compared with itself: the other
   texts are held against its full sets, block by block, once for all bands.
   What is left is cut into blocks. Each pair of blocks compares the full sets
   of the texts that could link, and returns no more links than join them.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailforge.operators.graphs import checkpoint, components
from retailforge.llm.tokens import mix, split_words, text_slices

BANDS, BAND_ROWS = 42, 6
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
#: Standard errors by which an estimate may fall short of the threshold.
SLACK = 4.0
#: Members of a bucket that is compared pair by pair, and of a block of a larger one.
SMALL, BLOCK = 16, 1_000
#: Shingles that the members of a block have together, unless one text has more.
BLOCK_SHINGLES = 1_000_000

_FACTORS = np.random.default_rng(7_919).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every distinct shingle, sorted; a shorter text is one shingle."""
    words = split_words(data, offsets, fold_case=True)
    starts = words.starts(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    text = np.concatenate([words.rows[starts], short])
    shingles = np.concatenate([words.runs(starts, starts + size), words.runs(words.first[short], words.first[short + 1])])
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return text[new], shingles[new]


def compress(least: np.ndarray) -> np.ndarray:
    """The number of leading zeros of each 64-bit value, and the bits after its first one."""
    bits = np.frexp(least.astype(np.float64))[1].astype(np.uint64)
    zeros = np.uint64(64) - np.minimum(bits, np.uint64(64))
    mantissa = (least << np.minimum(zeros + np.uint64(1), np.uint64(63))) >> np.uint64(64 - MANTISSA_BITS)
    return ((np.minimum(zeros, np.uint64(63)) << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers (one row per pair) and set sizes.

    Registers of unrelated sets agree when both minima fall into one cell. A
    cell at x is about 0.72 * x / 2**MANTISSA_BITS wide, and minima of n and
    m values are exponential, which gives the chance below.
    """
    chance = 0.72 / (1 << MANTISSA_BITS) * n * m / np.maximum(n + m, 1.0) ** 2
    agreed = np.count_nonzero(a == b, axis=1) / REGISTERS
    return (agreed - chance) / (1 - chance)


def _sketch(size: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                text, shingles = shingle_sets(data, offsets, size)
                count = np.bincount(text, minlength=end - row)
                full = np.flatnonzero(count)
                registers = np.zeros((end - row, REGISTERS), dtype=np.uint16)
                prints = np.zeros((2, end - row), dtype=np.uint64)
                if len(full):
                    starts = np.searchsorted(text, full)
                    for at, factor in enumerate(_FACTORS):
                        registers[full, at] = compress(np.minimum.reduceat(shingles * factor, starts))
                    for at in (0, 1):
                        prints[at, full] = np.add.reduceat(mix(shingles, at + 1), starts)
                rows = registers.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
                for at in range(BAND_ROWS):
                    bands = mix(bands ^ (rows[:, :, at] << np.uint64(16)))
                yield pa.record_batch({
                    "id": batch.column(0).slice(row, end - row), "n": count.astype(np.int64),
                    "f1": prints[0].view(np.int64), "f2": prints[1].view(np.int64),
                    "registers": pa.array([r.tobytes() for r in registers], pa.binary()),
                    "bands": pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.reshape(-1).view(np.int64))})

    return sketch


def _sets(size: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                text, shingles = shingle_sets(data, offsets, size)
                cuts = np.searchsorted(text, np.arange(end - row + 1))
                yield pa.record_batch({"id": batch.column(0).slice(row, end - row), "shingles": pa.array(
                    [shingles[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})

    return sets


def _could_link(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the sizes and registers of two sets allow the similarity."""
    least = similarity - SLACK * (similarity * (1 - similarity) / REGISTERS) ** 0.5
    return (estimate(a, b, n, m) >= least) & (np.minimum(n, m) >= similarity * np.maximum(n, m))


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)


def _likely(similarity: float) -> Callable:
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n, m = (np.asarray(batch.column(i)).astype(np.float64) for i in (4, 5))
                chosen = _could_link(_registers(batch.column(2)), _registers(batch.column(3)), n, m, similarity)
                yield batch.select([0, 1]).filter(pa.array(chosen))

    return likely


def _confirmed(similarity: float) -> Callable:
    percent = round(100 * similarity)

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), dtype=np.uint64), np.frombuffer(b.as_buffer(), dtype=np.uint64)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                chosen.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(chosen, pa.bool_()))

    return confirmed


def _close(similarity: float, columns: list[str]) -> Callable:
    def close(table: pa.Table) -> pa.Table:
        """The given columns of the texts of two blocks that could link with one of another group."""
        labels, n, block, low, high = (np.asarray(table[c]) for c in ("label", "n", "block", "low", "high"))
        registers, n = _registers(table["registers"]), n.astype(np.float64)
        right, found = np.flatnonzero(block == high[0]), np.zeros(len(n), dtype=bool)
        for at in np.flatnonzero(block == low[0]):
            other = right[np.searchsorted(right, at, "right"):] if low[0] == high[0] else right
            other = other[(np.minimum(n[other], n[at]) >= similarity * np.maximum(n[other], n[at])) & (labels[other] != labels[at])]
            other = other[_could_link(registers[at], registers[other], n[at], n[other], similarity)]
            found[other] = True
            found[at] |= len(other) > 0
        return table.filter(pa.array(found)).select(columns)

    return close


def _joining_links(similarity: float) -> Callable:
    percent = round(100 * similarity)

    def joining(table: pa.Table) -> pa.Table:
        """Links between texts of two blocks, only as many as join those that were apart."""
        ids, block, low, high = (np.asarray(table[c]) for c in ("id", "block", "low", "high"))
        group = np.unique(np.asarray(table["label"]), return_inverse=True)[1]
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["shingles"]]
        sizes = np.array([len(x) for x in sets])
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        codes = np.split(codes, np.cumsum(sizes)[:-1])
        right, found = np.flatnonzero(block == high[0]), []
        if len(right):
            shingles, starts = np.concatenate([codes[i] for i in right]), np.cumsum(sizes[right]) - sizes[right]
            own = np.zeros(len(values), dtype=bool)
            for at in np.flatnonzero(block == low[0]):
                if (group[right] == group[at]).all():
                    continue
                own[codes[at]] = True
                common = np.add.reduceat(own[shingles], starts, dtype=np.int64)
                own[codes[at]] = False
                linked = right[100 * common >= percent * (sizes[at] + sizes[right] - common)]
                while len(linked := linked[group[linked] != group[at]]):
                    found.append((ids[at], ids[linked[0]]))
                    group[group == group[linked[0]]] = group[at]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return joining


def _joined_groups(similarity: float) -> Callable:
    percent = round(100 * similarity)

    def joined(table: pa.Table) -> pa.Table:
        """Guests that link with a member of this block of a group, with the group's label."""
        guest = np.asarray(table["block"]) == 1
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["shingles"]]
        sizes, members, found = np.array([len(x) for x in sets]), np.flatnonzero(~guest), []
        if len(members):
            values, codes = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True)
            starts, own = np.cumsum(sizes[members]) - sizes[members], np.zeros(len(values), dtype=bool)
            for at in np.flatnonzero(guest):
                place = np.minimum(np.searchsorted(values, sets[at]), len(values) - 1)
                place = place[values[place] == sets[at]]
                # No member can share more shingles than the whole block does.
                if 100 * len(place) < percent * sizes[at]:
                    continue
                own[place] = True
                common = np.add.reduceat(own[codes], starts, dtype=np.int64)
                own[place] = False
                if (100 * common >= percent * (sizes[at] + sizes[members] - common)).any():
                    found.append(table["id"][int(at)].as_py())
        return pa.table({"a": pa.array(found, pa.int64()), "b": pa.array([table["host"][0].as_py()] * len(found), pa.int64())})

    return joined


def _parts(size: int):
    """Blocks that a group of rows is cut into."""
    return F.ceil(F.count("*") / size).cast("int").alias("parts")


def _every_part(parts: str = "parts"):
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def _block(parts: str = "parts"):
    return F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")


def _beside(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Pairs (a, b) with the given columns of both ids."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns)), side)
    return pairs.select("a", "b", *(f"{side}_{c}" for c in columns for side in ("a", "b")))


def _settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, and let Spark remove the shuffle files of finished steps now.

    It does so when the driver collects garbage, which may be long after the
    many small steps here have filled the disks.
    """
    df = checkpoint(df)
    gc.collect()
    df.sparkSession.sparkContext._jvm.java.lang.System.gc()
    return df


def group_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      similarity: float = 0.75, shingle_words: int = 5) -> DataFrame:
    """Group texts whose sets of word shingles have a Jaccard similarity of at least ``similarity``.

    Words lie between ASCII white space, with A-Z in lower case; a text with
    fewer words than a shingle is one shingle. Returns (id_column,
    n_shingles, component_id, kept), one row per row of ``docs``:
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the row with that id. A NULL text and one without words link with
    nothing. At the threshold itself, bands miss about 3 links in 10,000, and
    fewer above it. Ids should be unique integers; rows that share one are
    judged as one document. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    sketches = _settle(texts.mapInArrow(
        _sketch(shingle_words), "id bigint, n bigint, f1 bigint, f2 bigint, registers binary, bands array<bigint>"))
    same = ["n", "f1", "f2"]
    classes = sketches.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("head"))
    heads = sketches.select("id", *same, "bands").join(classes, same).where("id = head")
    bands = heads.select("id", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = _settle(bands.join(sizes, "band"))

    involved = shared.select("id").distinct()
    sets = _settle(texts.join(involved, "id", "left_semi").mapInArrow(_sets(shingle_words), "id bigint, shingles binary")
                      .dropDuplicates(["id"]))
    registers = _settle(sketches.join(involved, "id", "left_semi").select("id", "n", "registers").dropDuplicates(["id"]))

    def links(pairs: DataFrame) -> DataFrame:
        likely = _beside(pairs, registers, "registers", "n").mapInArrow(_likely(similarity), "a bigint, b bigint")
        return _settle(_beside(likely, sets, "shingles").mapInArrow(_confirmed(similarity), "a bigint, b bigint"))

    ranks = shared.groupBy("id").agg(F.sum("size").alias("rank"))
    centers = (shared.join(ranks, "id").groupBy("band")
               .agg(F.max(F.struct("rank", (-F.col("id")).alias("id"))).alias("top")).select("band", (-F.col("top.id")).alias("center")))
    to_center = shared.join(centers, "band").where("id != center")
    first = links(to_center.select(F.least("id", "center").alias("a"), F.greatest("id", "center").alias("b")).distinct())
    labels = components(first)
    groups = labels.groupBy("component_id").agg(F.count("*").alias("members"))
    members = (shared.select("band", "id", "size").join(labels.join(groups, "component_id"), "id", "left")
               .select("band", "id", "size", F.coalesce("component_id", "id").alias("label"), F.coalesce("members", F.lit(1)).alias("members")))
    # Buckets that hold the same members tell the same; those of one group tell nothing.
    split = (members.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count("*").alias("n"),
                                         F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("print"))
             .where("least < most").groupBy("n", "print").agg(F.min("band").alias("band")))
    members = _settle(members.join(split.select("band"), "band"))

    small, large = members.where(F.col("size") <= SMALL), members.where(F.col("size") > SMALL)
    other = small.select("band", F.col("id").alias("other"), F.col("label").alias("other_label"))
    apart = (small.join(other, "band").where("label < other_label")
             .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())

    # A group larger than a block stays where it is: the others of its buckets are its guests.
    hosts = large.where(F.col("members") > BLOCK).select("band", F.col("label").alias("host"), F.col("members").alias("host_members")).distinct()
    guests = _settle(large.join(hosts, "band").where("label != host and (members < host_members or members = host_members and label > host)")
                        .select("id", "host").distinct())
    sized = large.where(F.col("members") <= BLOCK).join(registers, "id")
    parts = (sized.groupBy("band").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("parts"),
                                       F.min("label").alias("least"), F.max("label").alias("most")).where("least < most").select("band", "parts"))
    blocks = (sized.join(parts, "band").withColumn("block", _block()).withColumn("other", _every_part())
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    close = blocks.groupBy("band", "low", "high").applyInArrow(
        _close(similarity, ["id", "band", "low", "high", "block", "label"]), "id bigint, band bigint, low int, high int, block int, label bigint")
    joining = close.join(sets, "id").groupBy("band", "low", "high").applyInArrow(_joining_links(similarity), "a bigint, b bigint")
    hosted = guests.select("host").distinct().join(labels.withColumnRenamed("component_id", "host"), "host")
    parts = (hosted.groupBy("host").agg(_parts(BLOCK))
             .join(guests.groupBy("host").agg(_parts(BLOCK).alias("guest_parts")), "host"))
    # Members are block 0 and guests block 1 of each pair of parts; only those that could link bring their sets.
    met = (hosted.join(parts, "host").select("host", "id", _block().alias("part"), _every_part("guest_parts").alias("guest_part"),
                                             F.lit(0).alias("block"), F.col("host").alias("label"))
           .union(guests.join(parts, "host").select("host", "id", _every_part().alias("part"), _block("guest_parts").alias("guest_part"),
                                                    F.lit(1).alias("block"), F.bitwise_not("host").alias("label"))))
    pair = ["host", "part", "guest_part"]
    near = (met.withColumns({"low": F.lit(0), "high": F.lit(1)}).join(registers, "id").groupBy(*pair)
            .applyInArrow(_close(similarity, ["id", *pair, "block"]), "id bigint, host bigint, part int, guest_part int, block int"))
    joined = near.join(sets, "id").groupBy(*pair).applyInArrow(_joined_groups(similarity), "a bigint, b bigint")
    labels = components(_settle(first.union(links(apart)).union(joining).union(joined)))

    found = (sketches.select("id", *same).join(classes, same, "left")
             .join(labels.withColumnRenamed("id", "head"), "head", "left"))
    component = F.coalesce("component_id", "head", "id")
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
