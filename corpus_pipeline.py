"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before kept and returns them with
the same columns; the last returns their token ids. Documents are told apart
by ``doc_id``; one without it leaves at the first stage, and of several rows
with the same one the second stage keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotespark.llm import bpe, mixing, near_duplicates, quality, queries, repeated_passages
from quotespark.session import run_dir

# Bytes from which on a repeated passage is cut; ordinary sentences that two documents share by chance are shorter.
PASSAGE_BYTES = 100


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learned from the rated ones, holds for toxic or of low quality."""
    model = quality.fit(queries.graded(docs, queries.read(spark, folder, "labels")), grades=3, texts=docs)
    # The whole row stands in for the id, so that no join has to find it again.
    rows = docs.filter("doc_id IS NOT NULL").select(F.struct(*docs.columns).alias("row"), "text")
    return quality.grade(rows, model, id_col="row").filter("selected").select("row.*")


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Of rows that repeat a ``doc_id``, keep the one that sorts last as JSON; only those rows are shuffled whole."""
    row = F.struct(*docs.columns)
    repeated = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():  # the usual case, which needs no join that shuffles the texts
        return docs
    kept = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max_by(row, F.to_json(row)).alias("row")).select("row.*")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(kept)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row for each id, and of each group of near-duplicates the document with the smallest id."""
    docs = one_row_per_id(docs)
    groups = near_duplicates.group_near_duplicates(docs, width=5, percent=80)
    return docs.join(groups.filter("doc_id = component_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in an earlier document. Characters cut in half go; so do documents of which nothing is left."""
    cleaned = repeated_passages.remove_repeated_passages(docs, length=PASSAGE_BYTES).filter("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(
        F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    cleaned = cleaned.select("doc_id", text.alias("text")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.drop("text", "n_chars").join(cleaned, "doc_id").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for; most once, some not at all."""
    mix = mixing.mix_sources(docs).filter("repeats > 0").select("doc_id", "repeats")
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    return rows.join(mix, "doc_id").select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Send ``<folder>/documents.parquet`` through all stages; what each keeps is written to the shared folder."""
    docs, out = queries.read(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
