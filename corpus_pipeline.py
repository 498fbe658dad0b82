"""From raw documents to training pieces, one stage after the other.

Every stage works on all that the stage before it kept, which is written to
the shared folder in between. Run it with ``run(spark, data_dir)``; the folder
holds ``documents``, ``labels`` and ``benchmark`` as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralens.llm import decontaminate, jobs, lines, pieces, quality, simhash
from terralens.llm.staging import staged
from terralens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the line model scores 0.5 or more; a null or empty text is scored as one empty line."""
    scored = quality.score_quality(docs, jobs.quality_model(spark, docs, data_dir))
    return scored.filter("quality_score >= 0.5").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document holds; ``n_chars`` follows the text."""
    out = lines.deduplicate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return out.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each SimHash group, however its copies are tied.

    Null, empty and blank texts are one group. Repeated rows of the id that stays all stay.
    """
    groups = simhash.near_duplicates(docs, shingle=4, max_distance=4)
    copies = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sampled pieces of every document, and whether they decode to its text (both null for a null text)."""
    return pieces.encode_samples(docs, jobs.piece_model()).select("doc_id", "piece_ids", "lossless")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one gives."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = _written(stage(spark, docs, data_dir), name)
    return docs


def _written(docs: DataFrame, name: str) -> DataFrame:
    return staged(docs, name.lower().replace(" ", "-"))


def corpus_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and characters of every source that each filtering stage kept and lost, to notice a changed source.

    One row per source and stage, in which the source still had documents:
    ``source``, ``stage_no`` (from 1), ``stage``, ``kept`` and ``lost``
    documents, ``kept_chars`` and ``lost_chars``. Documents without a source
    form a group of their own. The last stage drops nothing and has no rows.
    """
    def sizes(docs: DataFrame, prefix: str) -> DataFrame:
        length = F.coalesce(F.length("text"), F.lit(0))
        return docs.groupBy(F.col("source").alias(f"{prefix}source")).agg(
            F.count("*").alias(f"{prefix}docs"), F.sum(length).alias(f"{prefix}chars"))

    docs = read_table(spark, data_dir, "documents")
    before, report = sizes(docs, "_"), None
    for number, (name, stage) in enumerate(STAGES[:-1], 1):
        docs = _written(stage(spark, docs, data_dir), name)
        after = sizes(docs, "")
        kept, chars = F.coalesce("docs", F.lit(0)), F.coalesce("chars", F.lit(0))
        rows = before.join(after, F.col("_source").eqNullSafe(F.col("source")), "left").select(
            F.col("_source").alias("source"), F.lit(number).alias("stage_no"), F.lit(name).alias("stage"), kept.alias("kept"),
            (F.col("_docs") - kept).alias("lost"), chars.alias("kept_chars"), (F.col("_chars") - chars).alias("lost_chars"))
        report = rows if report is None else report.unionByName(rows)
        before = sizes(docs, "_")
    return report
