"""The corpus operators applied to the tables of a folder: one function ``(spark, folder)`` each."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (byte_bpe, exact_dedup, html_text, jaccard_join, lm_scoring, mixing, pseudonyms, quality,
                           sharding, suffix_dedup, token_alignment)
from eventlens.llm.storage import materialise
from eventlens.sources.tables import read_table

#: Shards that ``document_shards`` places documents on.
SHARDS = tuple(f"shard-{k:04d}" for k in range(512))
#: Key of ``private_data_pseudonyms`` when the environment names none; for trials only.
TRIAL_KEY = "trial"


def ranks_path() -> str:
    """Rank file of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that labellers found good."""
    return read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")


def quality_ratios(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Log-ratios of n-gram shares in good documents and in ``docs``, written down once for all their readers."""
    return materialise(quality.log_ratios(docs, trusted_documents(spark, folder)), "quality-ratios")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the training mixture with pass, source weight and position."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the one that stays of its equal texts: that with the largest id."""
    return exact_dedup.label_exact_copies(read_table(spark, folder, "documents"), keep="largest")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its masked pseudo-likelihood under a network trained on the documents."""
    docs = read_table(spark, folder, "documents")
    return lm_scoring.score(docs, lm_scoring.train(docs))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document what is left without passages of 400 bytes that occur elsewhere."""
    return suffix_dedup.removal_digests(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_texts(read_table(spark, folder, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its number of tokens and hashes of the ids and of the text decoded from them."""
    return byte_bpe.encoding_digests(read_table(spark, folder, "documents"), ranks_path())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its slot of the lookup table and its shard."""
    return sharding.place_on_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "source", "slot", "shard")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the size of its shingle set and the component that near-duplicate links put it in."""
    return jaccard_join.near_duplicate_components(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its statistics, score and verdict."""
    docs = read_table(spark, folder, "documents")
    return quality.judge_documents(docs, quality_ratios(spark, docs, folder))


def private_data_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms under the key in PSEUDONYM_KEY."""
    if "PSEUDONYM_KEY" not in os.environ:
        warnings.warn("PSEUDONYM_KEY is not set: anyone can undo these pseudonyms, which use the public trial key")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, os.environ.get("PSEUDONYM_KEY", TRIAL_KEY))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how the tokens of the byte-level and of the piece vocabulary line up."""
    files = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_documents(
        read_table(spark, folder, "documents").select("doc_id", "text"), os.path.join(files, "byte_bpe_50k.json"),
        os.path.join(files, "piece_bpe_32k.model"),
        of_groups=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))).withColumnRenamed(
        "groups", "groups_sha256")
