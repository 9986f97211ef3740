"""The text operators applied to a folder of Parquet tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotespark.llm import bpe, language, language_model, lexical_search, line_rules, mixing, near_duplicates, neighbours, packing, quality, repeated_passages, url_rules
from quotespark.llm.training import crc_mod

# Hosts with their subdomains, from the path on that the rule names.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page by the rules for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, folder, "pages"), rules)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix in which the sources weigh 5, 2, 1 in turn."""
    return mixing.mix_sources(read(spark, folder, "documents")).drop("repeats")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; token count and digests of the ids and of the decoded text."""
    decoded = bpe.decode(bpe.encode(read(spark, folder, "documents")))
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def graded(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Ids of the rated ones of ``docs`` with their ``grade``: 0 for toxic, 1 for low quality, 2 for neither."""
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = labels.groupBy("doc_id").agg(F.min(rating).alias("grade"))
    return rated.join(docs.select("doc_id"), "doc_id", "left_semi")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to train on."""
    docs = read(spark, folder, "documents")
    return quality.grade(docs, quality.fit(graded(docs, read(spark, folder, "labels")), grades=3, texts=docs))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents")
    held_out = crc_mod("doc_id", 5) == 0
    model = language.fit(docs.filter(~held_out))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether its lines are mostly content."""
    rated = read(spark, folder, "labels").groupBy("doc_id").agg(F.min("quality").alias("good"))
    docs = read(spark, folder, "documents")
    model = line_rules.fit(rated.join(docs.select("doc_id"), "doc_id", "left_semi"), texts=docs)
    judged = line_rules.judge(docs, model)
    return judged.select("doc_id", *line_rules.COUNTS, "base_failed", "kept", "content_share")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a language model learned from six sevenths of them."""
    docs = read(spark, folder, "documents")
    held_out = crc_mod("doc_id", 7) == 2
    model = language_model.fit(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model["tokens"]).cast("long").alias("train_tokens"), "base_score", "score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 % equal sets of four-word shingles."""
    return near_duplicates.group_near_duplicates(read(spark, folder, "documents"), width=4, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that stand in an earlier one are removed."""
    cleaned = repeated_passages.remove_repeated_passages(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in as few training sequences of 4096 tokens as can be found."""
    pieces = packing.tokenize(read(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack(pieces.drop("ids")).select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match the terms of each benchmark item best."""
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), 50)
