"""Each operator applied to its whole table: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge.llm import (
    byte_pairs,
    decontamination,
    embedding_dedup,
    fill_in_middle,
    html_text,
    line_dedup,
    minhash_dedup,
    mixing,
    quality,
    ranked_search,
    sharding,
    substring_dedup,
    url_filter,
)
from retailforge.operators.graphs import checkpoint
from retailforge.llm.url_filter import Rule


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat a passage of an earlier one, and a digest of the rest."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_passages_found(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages, of how many items, and the verdict."""
    found = decontamination.find_benchmark_passages(_table(spark, folder, "documents"),
                                                    _table(spark, folder, "benchmark"), keep=["doc_id"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"),
                        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines an earlier one already holds, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def text_bytes() -> Column:
    """Bytes that a document takes in a shard: its text and a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it; shards have near equal bytes and equal texts share one."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = checkpoint(_table(spark, folder, "documents").select(
        "doc_id", text_bytes().alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("digest")))
    placed = sharding.balance_shards(docs, size=F.col("size"), group=F.col("digest"), order=F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


#: Weights of the training mix. The largest crawl, src0, is a domain of its own.
MIX_WEIGHTS = {("crawl",): 1, ("curated",): 3,
               **{(domain, lang): weight for domain in ("crawl", "curated")
                  for lang, weight in {"en": 4, "fr": 2, "de": 2, "es": 2}.items()}}


def mix_documents(docs: DataFrame, share: float | None, max_epochs: int) -> DataFrame:
    """A share of all tokens, or the largest one, mixed from domains, languages and sources by ``MIX_WEIGHTS``."""
    domain = F.when(F.col("source") == "src0", "crawl").otherwise("curated")
    levels = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix_sources(docs, levels, MIX_WEIGHTS, share, tokens=mixing.count_words(F.col("text")),
                              order=F.col("doc_id"), max_epochs=max_epochs)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents chosen for a training mix of half of all tokens, and the epoch that each copy belongs to."""
    mixed = mix_documents(_table(spark, folder, "documents"), share=0.5, max_epochs=2)
    return mixed.select("doc_id", "lang", "source", mixing.count_words(F.col("text")).alias("n_tokens"), "epoch")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract_main_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


URL_RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the rule that says so."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


#: Documents below this quality score are rejected.
LEAST_QUALITY = 0.3


def is_held_out() -> Column:
    """One document in five is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, folder: str) -> quality.AttentionModel | None:
    labels = _table(docs.sparkSession, folder, "labels")
    return quality.fit_quality(docs, labels.where(~is_held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model fitted to four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    scores = quality.score_quality(docs, quality_model(docs, folder), keep=["doc_id"])
    return scores.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    return minhash_dedup.group_near_copies(_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many others each embedding nearly equals, and the group that these links form."""
    return embedding_dedup.link_near_vectors(_table(spark, folder, "embeddings"))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens each document has, and digests of their ids and of the text that these decode to.

    ``vocabulary`` defaults to the word vocabulary in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = byte_pairs.decode_ids(byte_pairs.encode_texts(_table(spark, folder, "documents"), path), path)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The fill-in-the-middle form of every document, with digests of the example and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    restored = fill_in_middle.restore_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
