"""From raw documents to token ids: quality rules, exact and near duplicates, source mixture, encoding.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents. All but the last keep
the columns of the documents. Rows with a missing id go through like others;
rows that share an id are taken as versions of one document by the stages that
look documents up by id: they stay, go and repeat together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import byte_bpe, exact_dedup, jaccard_join, mixing, quality, queries
from eventlens.llm.storage import materialise
from eventlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good_documents(docs, queries.quality_ratios(spark, docs, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, that with the smallest id."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    copies = jaccard_join.near_duplicate_components(docs).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(materialise(copies, "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture passes over them, at least once each."""
    passes = materialise(mixing.mix_sources(docs).filter("pass > 1").groupBy("doc_id").agg(
        F.max("pass").alias("_passes")), "mixture-passes")
    rows = docs.alias("d").join(passes.alias("p"), F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")), "left")
    return rows.select("d.*", F.explode(F.sequence(F.lit(1), F.coalesce("_passes", F.lit(1)))).alias("_pass")).drop("_pass")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_texts(docs.select("doc_id", "source", "lang", "text"), queries.ranks_path()).select(
        "doc_id", "source", "lang", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix),
    ("byte-level encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
