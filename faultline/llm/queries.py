"""The operators applied to a folder of corpus tables.

Each function takes (spark, folder), where the folder holds ``documents``,
``embeddings``, ``benchmark`` and ``labels`` as Parquet, and returns one row
per document or vector unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.byte_bpe import decode_tokens, encode_texts
from faultline.llm.decontamination import find_benchmark_passages
from faultline.llm.language_id import identify_languages
from faultline.llm.minhash import near_duplicates
from faultline.llm.packing import pack_sequences
from faultline.llm.secret_scan import scan_secrets
from faultline.llm.suffix_repeats import remove_repeated_strings
from faultline.llm.token_alignment import align_tokenizers
from faultline.llm.token_files import new_token_folder, read_token_files, token_counter, write_token_files
from faultline.llm.toxicity import classify_toxicity
from faultline.llm.vector_join import near_duplicate_vectors
from faultline.llm.word_repeats import remove_repeated_passages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(_table(spark, folder, "documents"), width=3, percent=85).drop("row_digest")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    return identify_languages(_table(spark, folder, "documents"), ~held_out) \
        .withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score", "bits", "accepted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; a document is a repository, its source the owner."""
    return scan_secrets(_table(spark, folder, "documents"), "doc_id", "text", "doc_id", "source") \
        .drop("row_digest", "places")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in ten-word windows of benchmark items."""
    return find_benchmark_passages(_table(spark, folder, "documents"),
                                   _table(spark, folder, "benchmark")).drop("row_digest")


def document_token_files(spark: SparkSession, folder: str,
                         tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document, written to binary files and read back."""
    docs = _table(spark, folder, "documents")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(docs, tokenizer, new_token_folder(docs))
    return read_token_files(files).select(F.col("id").alias("doc_id"), "start", "n_tokens",
                                          F.crc32("tokens").alias("ids_crc32"))


def with_packing_columns(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``tokens`` (token ids with the end id) and ``copies`` (a digest equal for equal wordings).

    Documents without text have no tokens.
    """
    count = token_counter(docs.sparkSession, tokenizer or _tokenizer_path(None, "word_bpe_49k.json"))
    return docs.select("doc_id", "source", F.when(F.col("text") != "", count("text") + 1).alias("tokens"),
                       F.xxhash64(F.regexp_replace(F.lower("text"), r"(?U)\W+", " ")).alias("copies"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Sequences of 2,048 tokens, never with two documents of one source or wording."""
    return pack_sequences(with_packing_columns(_table(spark, folder, "documents"), tokenizer),
                          "tokens", "source", "copies")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity of every document, the second informed by the first."""
    found = classify_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"),
                              ["quality", "toxic"])
    return found.withColumn("toxic", F.col("p_toxic") >= 0.5)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 50 words and more that stand in earlier ones."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the strings of 100 bytes and more that start earlier in the corpus."""
    return remove_repeated_strings(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _tokenizer_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_byte_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document, and the text that they decode to."""
    ranks = _tokenizer_path(tokenizers, "byte_bpe_50k.tiktoken")
    found = decode_tokens(encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return found.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer lie over every document."""
    found = align_tokenizers(_table(spark, folder, "documents"), _tokenizer_path(tokenizers, "byte_bpe_50k.json"),
                             _tokenizer_path(tokenizers, "piece_bpe_32k.model"))
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))) \
        .drop("groups")
