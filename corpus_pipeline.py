"""From raw documents to packed training tokens, in five stages.

Each stage takes the documents that the one before kept. All but the last
return the columns of ``documents``. ``run`` writes each stage's result under
the session's shared folder before the next one reads it, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_pairs, mixing, near_duplicates, quality_model, reports, secrets
from marketlens.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds poor."""
    return quality_model.quality_scores(docs).where("good").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one of the smallest id, of each group of near copies."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts, encoded ones too."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, labelled or recognised, and thin out poor ones to their target share of the tokens; others stay."""
    labelled = reports.labelled_domains(reports.table(spark, sf_dir, "labels"))
    rates = mixing.mixture_rates(docs, labelled, reports.TARGET_WEIGHTS | {"toxic": 0.0}, max_rate=1.0)
    # Where toxic texts are few, a share of 0 alone would not take each of them out.
    toxic = labelled.where("domain = 'toxic'").select("doc_id").unionByName(rates.where(F.col("domains")["toxic"] >= 0.5).select("doc_id"))
    return mixing.draw(docs, rates).join(toxic, "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's tokens, packed as token files store them."""
    ranks = byte_pairs.read_ranks(spark, reports.rank_file())
    return byte_pairs.encode(docs.select("doc_id", "source", "text"), ranks).drop("text")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("secrets", hide_secrets),
    ("mixture", mix_domains),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``sf_dir``."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = reports.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
