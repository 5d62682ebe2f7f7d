"""Jobs over the tables of a folder: ``documents``, ``labels``, ``benchmark``
and ``embeddings`` as ``<root>/<table>.parquet``.

Tokenizer files come from ``tokenizers``, by default the folder that the
environment variable TOKENIZER_DIR names. The key of the pseudonyms comes from
PSEUDONYM_KEY; without it, a public one serves for trials.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.llm import decontaminate, line_dedup, packing, pii, quality, repeated_windows, resampling, simhash, token_counts, token_files, top_products, toxicity
from nftlens.session import checkpoint_dir
from nftlens.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def crc32(data: str):
    """CRC-32 of a binary column, unsigned."""
    return F.crc32(F.col(data)).cast("long")


def pseudonymised_documents(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with pseudonyms in place of personal numbers, dates and addresses."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pii.pseudonymise(docs, key or os.environ.get("PSEUDONYM_KEY", "trial"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality.judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier one."""
    return line_dedup.line_dedup_report(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Which tokens of which document lie where in sequences of up to 4096."""
    rows = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
    return rows.withColumn("ids_crc32", crc32("ids")).drop("ids")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicate_classes(read_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    found = decontaminate.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def held_out(doc_id):
    """A quarter of the documents is kept from training, to test on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.fit(docs, labels.where(~held_out("doc_id")))
    return docs.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), toxicity.toxicity("text", model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def token_archive(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as compressed token files; place, length and checksum
    of every document as read back from them."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return token_files.read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 200-byte passages that repeat."""
    rows = repeated_windows.without_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight for reading like the benchmark, and its rank if it is among the tenth drawn."""
    rows = resampling.draw(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return top_products.top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
