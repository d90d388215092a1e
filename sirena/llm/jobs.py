"""The operators applied to the tables of a data folder.

Each job takes ``(spark, tables_dir)`` and returns its whole result.
Tokenizer files come from the folder that ``$TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirena.llm import (
    byte_bpe,
    collocations,
    jaccard,
    line_dedup,
    nearest,
    packing,
    passages,
    quality,
    secrets,
    token_counts,
    toxicity,
    vector_dedup,
)
from sirena.llm.storage import read_table, tokenizer_file


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1, window=2048
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the bytes that those ids decode to."""
    encode, decode = byte_bpe.codec_columns(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long lines that five or more documents share."""
    kept = line_dedup.drop_shared_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 13 words and more that an earlier one holds."""
    kept = passages.drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def closest_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose two or three words belong together most closely."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group under a Jaccard similarity of 0.9 of three-word sequences."""
    found = jaccard.similar_documents(read_table(spark, tables_dir, "documents"), n=3, num=90, den=100)
    return found.select(F.col("doc").alias("doc_id"), F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials: of known patterns, and of formats learned from those."""
    docs = read_table(spark, tables_dir, "documents")
    spans = secrets.secret_spans(docs, secrets.learn_formats(docs))
    found = docs.select("doc_id", spans("text").alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s.kind != "format")
    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels; the others remain for evaluation."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train_classifier(docs, labels.where(~held_out))
    scored = toxicity.score_documents(docs.select("doc_id", "text", "lang"), model)
    return scored.select("row.doc_id", "score", F.col("toxic").alias("over_language_threshold")).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "over_language_threshold",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, from its text and from the source and language it belongs to."""
    scored = quality.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.withColumn("keep", F.col("score") >= 0.5)


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth, by inner product."""
    return nearest.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def similar_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's group of near-duplicates of its label, of which the first is kept."""
    found = vector_dedup.similar_vectors(read_table(spark, tables_dir, "embeddings"), least=0.98)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
