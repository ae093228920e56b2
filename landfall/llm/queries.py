"""The operators applied to whole tables with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (
    line_dedup,
    merkle,
    metric_join,
    packing,
    piece_scan,
    quality_classifier,
    quality_rules,
    simhash,
    token_alignment,
    token_counts,
    toxicity,
    vector_search,
)
from landfall.llm.storage import new_folder
from landfall.llm.tokenizer_files import default_file, read_tokenizer
from landfall.llm.training import fold

CONTEXT_TOKENS = 4096


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context.

    Each run fills a new cache; ``token_counts.count_tokens`` takes a lasting one.
    """
    tokenizer = read_tokenizer(spark, default_file("piece_bpe_32k.model"))
    counts = token_counts.count_tokens(table(spark, root, "documents"), tokenizer, new_folder(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines its source repeats widely."""
    return line_dedup.drop_boilerplate(table(spark, root, "documents").select("doc_id", "source", "text")).select("doc_id", "text", "n_dropped")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash in hex and the group of near duplicates it is in."""
    groups = simhash.near_duplicates(table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces with their place in 2048-token sequences."""
    tokenizer = read_tokenizer(spark, default_file("word_bpe_49k.json"))
    return packing.pack_documents(table(spark, root, "documents"), tokenizer, ids_as="crc32(ids) AS ids_crc32").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, verdict and offending spans."""
    docs = table(spark, root, "documents")
    model = toxicity.train_toxicity_model(docs, table(spark, root, "labels"))
    scored = docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("found"))
    held = fold("doc_id", toxicity.FOLDS) == toxicity.HELD_FOLD
    verdict = (F.col("found.score") >= toxicity.REJECT_SCORE).cast("int")
    return scored.select("doc_id", held.alias("held_out"), "found.score", verdict.alias("predicted"), "found.span_starts", "found.span_ends")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score and verdict."""
    docs = table(spark, root, "documents")
    model = quality_classifier.train_quality_model(docs, table(spark, root, "labels"))
    scored = docs.select("doc_id", quality_classifier.quality_score(model, F.col("text")).alias("score"))
    held = fold("doc_id", quality_classifier.FOLDS) == quality_classifier.HELD_FOLD
    verdict = (F.col("score") >= quality_classifier.KEEP_SCORE).cast("int")
    return scored.select("doc_id", held.alias("held_out"), "score", verdict.alias("predicted"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's rule counts and whether the rules keep it."""
    docs = table(spark, root, "documents")
    model = quality_rules.train_rule_model(docs, table(spark, root, "labels"))
    return docs.select("doc_id", quality_rules.quality_rules(model, F.col("text")).alias("found")).select("doc_id", "found.*")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth id, among all rows."""
    vectors = vector_search.usable_vectors(table(spark, root, "embeddings"))
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's piece ids by chunk, and the text they decode to."""
    tokenizer = read_tokenizer(spark, default_file("piece_bpe_32k.model"))
    return piece_scan.decode_chunks(piece_scan.encode_documents(table(spark, root, "documents"), tokenizer), tokenizer)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's leaf and proof in the manifest of the table.

    As a trial of the proofs, documents whose id has an even CRC-32 are checked
    as if their line breaks had been lost on the way.
    """
    values = ["doc_id", "source", "lang", "n_chars", "text"]
    leaves = table(spark, root, "documents").selectExpr("doc_id", "source", "lang", "n_chars", "text", f"{merkle.leaf_digest(values)} AS leaf")
    altered = merkle.leaf_digest([*values[:-1], "replace(text, '\\n', '')"])
    lost = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 2 = 0 AND contains(text, '\\n')"
    leaves = leaves.selectExpr("doc_id", "source", "leaf", f"CASE WHEN {lost} THEN {altered} ELSE leaf END AS received")
    proofs = merkle.manifest(leaves, "source", "doc_id")
    checked = proofs.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("proof_sha256"), merkle.folded_root("received").alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's links to others of nearly its direction, and their group."""
    return metric_join.same_direction(table(spark, root, "embeddings"))


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level tokenizer's tokens of every document meet a sentencepiece model's."""
    a, b = (read_tokenizer(spark, default_file(name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_documents(table(spark, root, "documents"), a, b)
