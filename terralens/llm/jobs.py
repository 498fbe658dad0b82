"""The operators applied to whole tables: functions of ``(spark, data_dir)``.

``data_dir`` holds the tables as ``<table>.parquet``: ``documents`` (doc_id,
text, ...), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralens.llm import (
    decontaminate,
    embeddings,
    lines,
    ngrams,
    passages,
    pieces,
    quality,
    sharding,
    simhash,
    tokenfiles,
    warc,
)
from terralens.llm.staging import staged, staging_path
from terralens.sources.tables import read_table


def _fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.LineModel:
    """The quality model of ``docs``, from the labels of two folds of three."""
    return quality.fit_quality(docs, read_table(spark, data_dir, "labels").filter(_fold("doc_id", 3) != 1))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: whether it was held out of training, its score, and 1 for a score from 0.5 on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all vectors of cosine 0.95 or more."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when lines that other documents hold are dropped, and the SHA-256 of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.deduplicate_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def sampled_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the text.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; it defaults to the folder
    in the environment variable TOKENIZER_DIR.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_samples(docs, piece_model(tokenizer_dir)).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "lossless", "piece_ids")


def piece_model(tokenizer_dir: str | None = None) -> str:
    """Path of the SentencePiece model in a tokenizer folder."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it stands."""
    return decontaminate.find_benchmark_items(read_table(spark, data_dir, "documents"),
                                              read_table(spark, data_dir, "benchmark"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.crc32(text).alias("text_crc32"))
    return sharding.shard_documents(docs, shards=40, overhead=16, carry=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that lose a passage which occurred before: the cuts and the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of four-word shingles, linked at four or fewer differing bits."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, max_distance=4)
    return groups.withColumn("fingerprint", simhash.fingerprint_hex(F.col("fingerprint")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under word pairs counted in nine folds of ten."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scores = ngrams.score_texts(docs, docs.filter(_fold("doc_id", 10) != 0))
    return scores.withColumn("held_out", _fold("doc_id", 10) == 0).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder, read them back, and describe every page's payload.

    Length and digest are those of the payloads as read; a revisit has those of
    the response it refers to.
    """
    pages = read_table(spark, data_dir, "pages")
    path = staging_path(pages, "archives")
    warc.write_pages(pages, path)
    payload = F.struct(F.octet_length("payload").cast("long").alias("payload_bytes"),
                       warc.payload_digest(F.col("payload")).alias("payload_digest"))
    records = staged(warc.read_archives(spark, path).select(
        _page_id("record_id").alias("page_id"), F.when(F.col("payload").isNotNull(), payload).alias("payload"), "record_type",
        _page_id("refers_to").alias("refers_to")), "archive-records")
    responses, revisits = (records.filter(F.col("record_type") == kind) for kind in ("response", "revisit"))
    originals = responses.groupBy(F.col("page_id").alias("refers_to")).agg(F.max("payload").alias("payload"))
    described = responses.unionByName(revisits.drop("payload").join(originals, "refers_to", "left"))
    return described.select("page_id", "payload.*", "record_type", "refers_to")


def _page_id(header: str) -> Column:
    return F.regexp_extract(header, r"(-?\d+)>$", 1).cast("long")


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files in the shared folder, and read every document back.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the folder in
    the environment variable TOKENIZER_DIR.
    """
    docs = read_table(spark, data_dir, "documents")
    path = staging_path(docs, "token-ids")
    tokenfiles.write_token_files(
        docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenfiles.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
