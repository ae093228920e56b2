"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, root)`` and works on all documents that the
stage before it kept; ``root`` is the folder of the raw tables, where the
classifiers find their labels.  All stages but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import line_dedup, packing, quality_classifier, simhash, toxicity
from landfall.llm.queries import table
from landfall.llm.storage import written
from landfall.llm.tokenizer_files import default_file, read_tokenizer

# Share of a text in passages seen before from which it counts as a near copy.
NEAR_COPY = 0.8


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.train_quality_model(docs, table(spark, root, "labels"))
    return docs.where(quality_classifier.quality_score(model, F.col("text")) >= quality_classifier.KEEP_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents scoring under the toxicity limit."""
    model = toxicity.train_toxicity_model(docs, table(spark, root, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text"))["score"] < toxicity.REJECT_SCORE)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines their source repeats widely or passages seen before.

    A document goes if nothing but blank lines is left of it by that, or if it is
    mostly passages seen before, as near copies are; one that was empty before stays.
    """
    cleaned = line_dedup.drop_boilerplate(docs, copied_share=NEAR_COPY).where("n_dropped = 0 OR text rlike '[^ \\t\\r\\n]'")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select([F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document of least ``doc_id`` of each group of near duplicates.

    Rows are told apart by a number of their own, so repeated rows leave one
    and texts that share a ``doc_id`` by mistake are judged each for itself.
    """
    numbered = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(numbered.select(F.col("__row").alias("doc_id"), "text"))
    ids = numbered.select("__row", "doc_id").join(groups.selectExpr("doc_id AS __row", "component_id"), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).getField("__row")
    kept = written(ids.groupBy("component_id").agg(first.alias("__row")).select("__row"), "kept")
    return numbered.join(kept, "__row", "left_semi").select([F.col(f"`{c}`") for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 2048 tokens."""
    tokenizer = read_tokenizer(spark, default_file("word_bpe_49k.json"))
    return packing.pack_documents(docs, tokenizer)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written and read again."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
