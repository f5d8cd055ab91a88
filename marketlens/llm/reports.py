"""The corpus operators applied to a folder of tables, each as a function of ``(spark, root)``.

``root`` holds ``documents``, ``labels``, ``embeddings``, ``pages`` and
``conversations`` as Parquet. Each function reads its whole table. Results are
compact: digests and counts stand for long values, which the operators
themselves return in full.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    byte_pairs, conversations, fill_in_middle, languages, merkle, mixing, near_duplicates, neighbours, ngram_join, quality_model, quality_rules, secrets, url_filters,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Shares of the tokens that a training mixture should have.
TARGET_WEIGHTS = {"clean": 0.95, "junk": 0.03, "toxic": 0.02}

URL_RULES = (
    url_filters.Rule("allow", "com"),
    url_filters.Rule("block", "example.com", "/en/"),
    url_filters.Rule("allow", "www.example.com", "/en/"),
    url_filters.Rule("block", "net", "/es/"),
    url_filters.Rule("block", "net", "/fr/"),
)

#: Pages whose paragraphs hold fewer words have too little text to learn from.
MIN_PAGE_WORDS = 60


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def labelled_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: ``toxic``, else ``junk`` if of low quality, else ``clean``."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").otherwise("clean").alias("domain"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """For each document its number of tokens, and digests of the token ids and of the text decoded from them."""
    ranks = byte_pairs.read_ranks(spark, rank_file())
    encoded = byte_pairs.encode(table(spark, root, "documents").select("doc_id", "text"), ranks)
    decoded = byte_pairs.decode(encoded.drop("text"), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """For each document the number of credentials of each kind in plain text, and the spans of all, encoded ones included."""
    found = secrets.secret_findings(table(spark, root, "documents").select("doc_id", "text"))
    plain = F.filter("findings", lambda f: f.layer == "text")

    def listed(findings):
        return F.concat_ws(",", F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)))

    def count(kind: str):
        return F.size(F.filter(plain, lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.KINDS),
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"), "n_partly_read")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, by runs of four words."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), words=4)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def training_conversations(spark: SparkSession, root: str) -> DataFrame:
    """All maximal conversations as training text."""
    return conversations.format_conversations(table(spark, root, "conversations"))


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document for a mixture of ``TARGET_WEIGHTS``."""
    return mixing.mixture_rates(table(spark, root, "documents"), labelled_domains(table(spark, root, "labels")), TARGET_WEIGHTS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of each document, learned without labels."""
    return quality_model.quality_scores(table(spark, root, "documents").select("doc_id", "text")).drop("text")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of those that name one."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    known = languages.learn_languages(docs.where(~held_out))
    return languages.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), known).drop("text")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document, and whether fixed rules and the outlier score keep it."""
    return quality_rules.quality_verdicts(table(spark, root, "documents"), table(spark, root, "labels"))


def thin_addresses(pages: DataFrame) -> DataFrame:
    """The ``host`` and ``path`` of addresses all of whose pages hold fewer than ``MIN_PAGE_WORDS`` words in paragraphs."""
    paragraphs = F.array_join(F.regexp_extract_all("html", F.lit("(?s)<p[ >].*?</p>"), 0), " ")
    n_words = F.regexp_count(F.regexp_replace(paragraphs, "<[^>]*>", " "), F.lit(r"\S+"))
    return (pages.groupBy(url_filters.host_of(F.col("url")).alias("host"), url_filters.path_of(F.col("url")).alias("path"))
            .agg(F.max(F.coalesce(n_words, F.lit(0))).alias("most")).where(F.col("most") < MIN_PAGE_WORDS).select("host", "path"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to use each page, by ``URL_RULES`` and else by the list of addresses that have little text to offer."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return url_filters.judge_urls(pages.drop("html"), thin_addresses(pages), URL_RULES).drop("url")


def fill_in_middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    moved = fill_in_middle.fill_in_middle(table(spark, root, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def manifest_audit(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle manifest of the documents, checked against a copy in which every third text, by a hash of its id, is in lower case."""
    docs = table(spark, root, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    received = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text"))
    found = merkle.merkle_manifest(docs.withColumn("received", merkle.row_digest(*others, received)), merkle.row_digest(*others, F.col("text")), carry=["received"])
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step.before, step.after)), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        merkle.folded_root(F.col("received"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The groups of documents that share 85 percent of their runs of four words."""
    return ngram_join.similar_documents(table(spark, root, "documents"), words=4, percent=85)
