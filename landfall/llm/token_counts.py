"""Token counts from a cache keyed by content and tokenizer digests."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import bound_batches, written
from landfall.llm.tokenizer_files import TokenizerFile

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens bigint"
BATCH_CHARS = 4_000_000


def text_slices(texts: Iterable[str], most: int = BATCH_CHARS) -> Iterator[list[str]]:
    """The texts in order, in runs of at most ``most`` characters; a longer text stands alone."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def encode_counts(misses: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """``n_tokens`` of each ``text``, beside its ``content`` digest."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = tokenizer.load()
        for batch in batches:
            counts: list[int] = []
            for texts in text_slices(batch["text"]):
                if tokenizer.library == "sentencepiece":
                    counts += map(len, model.encode(texts, num_threads=1))
                else:
                    counts += map(len, model.encode_batch_fast(texts, add_special_tokens=False))
            yield pd.DataFrame({"content": batch["content"], "tokenizer": tokenizer.digest, "n_tokens": counts})

    return misses.select("content", "text").mapInPandas(run, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache: str) -> DataFrame:
    """Tokens of every whole text, encoding only contents the cache lacks.

    Texts are normalised to what the tokenizer sees: NULL is the empty text
    and nothing else changes, so equal digests always mean equal counts.
    ``cache`` is the path of a Parquet table of counts that grows by the
    distinct misses of each call and may serve several tokenizers.  Repeated
    texts are encoded once, repeated rows keep their rows, and an empty table
    gives an empty result.  Returns ``doc_id``, ``n_bytes`` and ``n_tokens``;
    other columns of ``docs`` are ignored.
    """
    bound_batches(docs.sparkSession)
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text")).withColumn("content", F.unhex(F.md5("text")))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == tokenizer.digest)
    misses = docs.dropDuplicates(["content"]).join(known, "content", "left_anti")
    encode_counts(misses, tokenizer).write.mode("append").parquet(cache)

    # Two runs that fill one cache at once may both store a count.
    spark.catalog.refreshByPath(cache)
    counts = (
        spark.read.schema(CACHE_SCHEMA).parquet(cache)
        .where(F.col("tokenizer") == tokenizer.digest)
        .groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    )
    # Joined from a table, not from the grouping, so that Spark can split a text with very many copies.
    counts = written(counts, "counts")
    keys = docs.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    return keys.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
