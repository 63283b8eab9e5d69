"""Allows or blocks web addresses by rules, and by boosted trees where no rule fits.

The addresses that rules decide are the labelled examples. Trees learn from
their spelling alone: lengths, depth, digits, entropy, parameters, and how
often addresses with the same ending were blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailforge.llm.samples import in_sample

#: Endings and first folders are counted in so many groups each, by hash, so the counts stay small.
GROUPS = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("url_length", "host_length", "path_length", "depth", "host_parts", "digit_share", "sign_share", "entropy",
            "parameters", "secure", "fragment", "suffix_blocked", "section_blocked")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _entropy(text: Column) -> Column:
    """Bits per character; 0 for an empty text."""
    size = F.char_length(text)
    times = F.transform(F.array_distinct(F.split(text, "")), lambda c: size - F.char_length(F.replace(text, c, F.lit(""))))
    bits = F.aggregate(times, F.lit(0.0), lambda total, n: total + F.when(n > 0, n * F.log2(n / size)).otherwise(0.0))
    return F.when(size > 0, -bits / size).otherwise(0.0)


def _group(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(GROUPS)).cast("int")


def _spelling(rows: DataFrame) -> DataFrame:
    url, host, path = F.coalesce("_url", F.lit("")), F.col("_host"), F.col("_path")
    size = F.greatest(F.char_length(url), F.lit(1))
    share = lambda pattern: F.coalesce(F.regexp_count(url, F.lit(pattern)), F.lit(0)) / size
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return rows.select(
        "*", F.char_length(url).alias("url_length"), F.char_length(host).alias("host_length"),
        F.char_length(path).alias("path_length"), F.regexp_count(path, F.lit("/[^/]")).alias("depth"),
        F.size(F.split(host, r"\.")).alias("host_parts"), share("[0-9]").alias("digit_share"),
        share("[-_%~=&]").alias("sign_share"), _entropy(url).alias("entropy"),
        F.regexp_count(query, F.lit("[^&]+")).alias("parameters"), url.startswith("https:").cast("int").alias("secure"),
        url.contains("#").cast("int").alias("fragment"), _group(F.substring_index(host, ".", -1)).alias("_suffix"),
        _group(F.regexp_extract(path, "^/([^/]*)/", 1)).alias("_section"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url_column: str = "url", keep: tuple[str, ...] = ("page_id",),
               max_examples: int = 20_000, trees: int = 12, depth: int = 4) -> DataFrame:
    """The host, path, rule and verdict of each address, with the ``keep`` columns.

    The longest fitting rule decides. Trees judge the rest; they are fitted to
    about ``max_examples`` of the addresses that a rule decides, chosen by
    hash. How often an ending was blocked is counted over all of those. If rules allow, or block, all of those, that is the verdict for the
    rest too; without any, they are allowed. A NULL address, or one without
    ``://``, has an empty host and path. ``keep`` must not name a result column.
    """
    url = F.col(url_column)
    rows = pages.select(F.struct(*keep).alias("_keep"), url.alias("_url"), url_host(url).alias("_host"), url_path(url).alias("_path"))
    ranked = sorted(rules, key=lambda rule: (-len(rule.text), rule.text))
    first = lambda value: F.coalesce(*(F.when(r.fits(F.col("_host"), F.col("_path")), value(r)) for r in ranked), F.lit(None).cast("string"))
    rows = rows.withColumn("_rule", first(lambda r: F.lit(r.text))).withColumn("_given", first(lambda r: F.lit(r.verdict)))
    known = rows.where("_given is not null")
    counts = dict(known.groupBy("_given").count().collect())
    result = lambda df, other: df.select("_keep.*", F.col("_host").alias("host"), F.col("_path").alias("path"),
                                         F.col("_rule").alias("rule"), F.coalesce("_given", other).alias("verdict"))
    if len(counts) < 2:
        return result(rows, F.lit(next(iter(counts), "allow")))
    known = known.withColumn("label", (F.col("_given") == "block").cast("double"))
    examples = _spelling(known.where(in_sample(F.col("_url"), max_examples, sum(counts.values()))))
    usual = counts.get("block", 0) / sum(counts.values())
    blocked = lambda by, name: F.broadcast(_spelling(known).groupBy(by).agg(((F.sum("label") + 5 * usual) / (F.count("*") + 5)).alias(name)))
    suffixes, sections = blocked("_suffix", "suffix_blocked"), blocked("_section", "section_blocked")
    filled = lambda df: df.join(suffixes, "_suffix", "left").join(sections, "_section", "left").fillna(usual, ["suffix_blocked", "section_blocked"])
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    train = assembler.transform(filled(examples)).select("label", "_features").coalesce(4)
    model = GBTClassifier(featuresCol="_features", predictionCol="_block", maxIter=trees,
                          maxDepth=depth, seed=1, maxBins=64).fit(train)
    scored = model.transform(assembler.transform(filled(_spelling(rows))))
    return result(scored, F.when(F.col("_block") == 1, "block").otherwise("allow"))
