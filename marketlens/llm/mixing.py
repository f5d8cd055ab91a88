"""Mixing documents so that domains reach target shares of the tokens.

Documents belong to domains by degrees: a classifier, fitted on labelled
documents, gives each one a probability for each domain. The rate of a document
says how often it should be used. Rates minimise the squared distance of each
domain's expected tokens from its target, and stay as near to 1 as that allows.

They are fitted by gradient steps, scaled by the curvature, with rates projected
to the allowed range. A rate follows from the document's probabilities and one
number for each domain, so a step is one sum over all documents, and nothing but
these numbers is carried on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from marketlens.llm.logistic import fit_logistic, sigmoid
from marketlens.llm.sampling import bounded_sample
from marketlens.llm.text_arrays import LOWER, blocks, hashed, mixed, words
from marketlens.llm.text_statistics import SYMBOL
from marketlens.session import shared_dir

WORD_BUCKETS = 1 << 16

#: Bytes that part words here: all of ASCII but letters and digits.
GAPS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


@dataclass
class BlockWords:
    """The word buckets of a block's texts, the text each is from, and for each text its shape and number of words."""

    buckets: np.ndarray
    owner: np.ndarray
    shape: np.ndarray
    n_words: np.ndarray


def word_buckets(texts: pa.Array) -> Iterator[BlockWords]:
    """Hashed words, and a text's shares of symbols, exclamation marks, capitals and different words."""
    for block in blocks(texts):
        found = words(block, GAPS)
        n = np.diff(found.of_text)
        owner = np.repeat(np.arange(block.n_texts), n)
        h = hashed(LOWER[block.data], found.starts, found.ends)
        different = np.bincount(owner[np.unique(mixed(h + owner.astype(np.uint64)), return_index=True)[1]], minlength=block.n_texts)

        def share(flags: np.ndarray, of: np.ndarray, offsets: np.ndarray = block.offsets) -> np.ndarray:
            total = np.append(0, np.cumsum(flags))
            return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(of, 1)

        shape = np.column_stack([
            np.minimum(share(SYMBOL[block.data], n), 3), np.minimum(share(block.data == ord("!"), n), 3),
            share((block.data >= 65) & (block.data <= 90), np.diff(block.offsets)), different / np.maximum(n, 1)])
        yield BlockWords((h % np.uint64(WORD_BUCKETS)).astype(np.int64), owner, shape, n)


@dataclass
class DomainModel:
    """One logistic scorer for each domain over the words that tell domains apart, and the text's shape."""

    domains: list[str]
    feature: np.ndarray
    weights: np.ndarray

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The domain probabilities of each text, and its number of words."""
        n_features = int(self.feature.max()) + 1
        probabilities, counts = [np.zeros((0, len(self.domains)))], [np.zeros(0, np.int64)]
        for part in word_buckets(texts):
            feature = self.feature[part.buckets]
            x = np.zeros((len(part.n_words), n_features), np.float32)
            x[part.owner[feature >= 0], feature[feature >= 0]] = 1
            p = sigmoid(np.column_stack([x, part.shape, np.ones(len(x))]) @ self.weights)
            probabilities.append(p / p.sum(axis=1, keepdims=True))
            counts.append(part.n_words)
        return np.concatenate(probabilities), np.concatenate(counts)


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], *, id_col: str, text_col: str,
                sample_rows: int = 10_000, words_per_domain: int = 150) -> DomainModel:
    """Fit on about ``sample_rows`` labelled documents; ``labelled`` has ``id_col`` and ``domain``."""
    rows = bounded_sample(labelled.where(F.col("domain").isin(domains)).select(id_col, "domain").dropDuplicates([id_col]), id_col, sample_rows)
    texts = docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(rows, id_col)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, shapes = [], []
            for part in word_buckets(batch["text"]):
                ends = np.searchsorted(part.owner, np.arange(len(part.n_words) + 1))
                buckets += [np.unique(part.buckets[a:b]).astype("<i4").tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                shapes += [row.tobytes() for row in part.shape]
            yield pa.RecordBatch.from_arrays([batch["domain"], pa.array(buckets, pa.binary()), pa.array(shapes, pa.binary())], ["domain", "buckets", "shape"])

    sample = texts.mapInArrow(collect, "domain string, buckets binary, shape binary").toPandas()
    feature = np.full(WORD_BUCKETS, -1)
    if not len(sample):
        return DomainModel(domains, np.append(feature[:-1], 0), np.zeros((6, len(domains))))
    lists = [np.frombuffer(b, "<i4") for b in sample["buckets"]]
    row, bucket = np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate(lists)
    is_domain = np.column_stack([sample["domain"] == d for d in domains]).astype(float)
    chosen = set()
    share = np.bincount(bucket, minlength=WORD_BUCKETS) / len(lists)
    for j in range(len(domains)):
        n = max(is_domain[:, j].sum(), 1)
        own = np.bincount(bucket, is_domain[row, j], WORD_BUCKETS) / n
        chosen |= set(np.argsort(-(own - share) * np.sqrt(n / np.maximum(share * (1 - share), 1 / len(lists))))[:words_per_domain].tolist())
    feature[sorted(chosen)] = np.arange(len(chosen))
    x = np.zeros((len(lists), len(chosen)))
    x[row[feature[bucket] >= 0], feature[bucket[feature[bucket] >= 0]]] = 1
    x = np.column_stack([x, np.frombuffer(b"".join(sample["shape"])).reshape(len(lists), -1)])
    return DomainModel(domains, feature, np.column_stack([fit_logistic(x, is_domain[:, j]) for j in range(len(domains))]))


def mixture_rates(
    docs: DataFrame, labelled: DataFrame, target_weights: dict[str, float], *, id_col: str = "doc_id", text_col: str = "text",
    total_tokens: float | None = None, max_rate: float | None = None, sample_rows: int = 10_000, max_steps: int = 25, tolerance: float = 1e-4,
) -> DataFrame:
    """How often to use each document so that domains reach their target shares.

    ``labelled`` gives the ``domain`` of some documents; ``target_weights`` the
    share of each domain, of ``total_tokens`` (default: all tokens of ``docs``,
    or what ``max_rate`` lets the domain of the largest share reach, if less). Tokens are words of letters and digits here. Returns ``id_col``,
    ``n_tokens``, ``domains`` (a map from domain to probability) and ``rate``,
    at least 0 and at most ``max_rate`` if given.

    The classifier is fitted on about ``sample_rows`` labelled documents; rates
    take all documents into account. Null and empty texts have no tokens and
    some rate. Without labelled documents all domains are equally likely.
    Repeated rows get a rate each. Unreachable targets are approached as far as
    rates allow.
    """
    shared_dir(docs.sparkSession)
    domains = sorted(target_weights)
    model = fit_domains(docs, labelled, domains, id_col=id_col, text_col=text_col, sample_rows=sample_rows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p, n = model.posteriors(batch["text"])
            offsets = np.arange(len(p) + 1, dtype=np.int32) * len(domains)
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(n), pa.ListArray.from_arrays(pa.array(offsets), pa.array(p.ravel()))], [id_col, "n_tokens", "p"])

    schema = StructType([docs.schema[id_col]]).add("n_tokens", "long").add("p", ArrayType(DoubleType()))
    judged = docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(judge, schema).checkpoint()

    k = range(len(domains))
    supply = np.array([x or 0.0 for x in judged.agg(*(F.sum(F.col("p")[i] * F.col("n_tokens")) for i in k)).first()])
    shares = np.array([target_weights[d] for d in domains]) / sum(target_weights.values())
    total = supply.sum() if total_tokens is None else float(total_tokens)
    if total_tokens is None and max_rate is not None:
        total = min(total, float(max_rate * supply[shares.argmax()] / shares.max()))

    def rates(pull: np.ndarray) -> tuple[Column, Column]:
        """The projected rates, and whether each was free to move."""
        free = F.lit(1.0) - sum((F.col("p")[i] * float(pull[i]) for i in k), F.lit(0.0))
        rate = F.greatest(free, F.lit(0.0)) if max_rate is None else F.least(F.greatest(free, F.lit(0.0)), F.lit(float(max_rate)))
        return rate, free == rate

    # ``pull`` is what each domain's distance from its target takes off a rate.
    slack = 1e-4 * max(supply.sum(), 1.0)
    pull, step, least = np.zeros(len(domains)), np.zeros(len(domains)), np.inf
    for _ in range(max_steps if supply.sum() else 0):
        rate, moves = rates(pull + step)
        row = judged.select("p", "n_tokens", rate.alias("rate"), moves.cast("double").alias("moves")).agg(
            *(F.sum(F.col("p")[i] * F.col("n_tokens") * F.col("rate")) for i in k),
            *(F.sum(F.col("p")[i] * F.col("p")[j] * F.col("n_tokens") * F.col("moves")) for i in k for j in k)).first()
        gradient = np.array(row[: len(domains)]) - total * shares - slack * (pull + step)
        if (distance := np.abs(gradient).max()) >= least:
            step = step / 2
            continue
        pull, least = pull + step, distance
        if distance < tolerance * total:
            break
        step = np.linalg.solve(np.array(row[len(domains) :]).reshape(len(domains), -1) + slack * np.eye(len(domains)), gradient)
    rate = rates(pull)[0]
    return judged.select(id_col, "n_tokens", F.map_from_arrays(F.lit(domains), "p").alias("domains"), rate.alias("rate"))


def draw(docs: DataFrame, rates: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that rates of up to 1 keep, by a hash of the id; a rate of 1 always keeps, 0 never."""
    chance = F.pmod(F.xxhash64(id_col, F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    return docs.join(rates.where(chance >= F.col("rate")).select(id_col), id_col, "left_anti").select(docs.columns)
