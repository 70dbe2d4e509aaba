"""The training-data operators applied to the tables of an input folder.

Every function takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (byte_bpe, hard_negatives, language_model, packing, pseudonyms, quality, quality_classifier, repeats,
               resampling, simhash, token_files, urls, vector_search)
from .staging import fresh_folder

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}
FILE_BYTES = 32_000_000
PSEUDONYM_KEY = "spark.tagloom.pseudonymKey"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents as binary files and read their index back.

    doc_id, start (ids of all documents before it), n_tokens and ids_crc32; id 2 ends each document.
    """
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(documents, path, tokenizer_path("byte_bpe_50k.json"), end_id=2,
                                  files=size // FILE_BYTES + 1)
    return token_files.token_file_index(spark, path)


def sequence_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences of at most 2,048 tokens as can be found."""
    return packing.pack_documents(table(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"),
                                  end_id=0, capacity=2048)


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents: fingerprints of 4-word shingles that differ in at most 4 bits link."""
    found = simhash.near_duplicates(table(spark, source_dir, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words, symbols and repeats, and say whether the quality rules keep it."""
    return quality.judge(table(spark, source_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with the personal data in their texts replaced by pseudonyms, and how many values were.

    ``spark.tagloom.pseudonymKey`` holds the key; without it the pseudonyms are the same for everybody.
    """
    key = spark.conf.get(PSEUDONYM_KEY, "tagloom")
    return pseudonyms.pseudonymise(table(spark, source_dir, "documents"), key, count_as="n_replaced")


def repeated_text_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every byte under a 200-byte string that occurs again, and describe what stays of each document."""
    return repeats.without_repeats(table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a language model learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score(table(spark, source_dir, "documents"), held_out)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by the URL rules, or by what a classifier learned from the pages they decide."""
    return urls.judge(table(spark, source_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in whole 256ths."""
    vectors = table(spark, source_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.when(
            F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double"))
            .otherwise(F.floor(x.cast("double") * 256).cast("double"))).alias("vector"))
    found = vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5)
    return found.withColumn("score", F.col("score").cast("long"))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents with byte-level BPE, decode the ids again and give the digests of both."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(table(spark, source_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for quality with a classifier learned from four fifths of the labelled ones."""
    labels = table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return quality_classifier.score(table(spark, source_dir, "documents"), labels, held_out)


def benchmark_like_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw the twentieth of all documents that resembles the benchmark texts most, and rank it."""
    return resampling.importance_sample(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def mined_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, scored in whole 256ths.

    Every seventh vector counts under the next label, so that labels and directions differ in places.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")),
                                                      F.floor(x.cast("double") * 256)))
    vectors = table(spark, source_dir, "embeddings").select("vec_id", label.alias("label"), whole.alias("vector"))
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)
