"""Small tables of documents for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    """``texts`` with ids in their order, and a column that no operator needs."""
    return spark.createDataFrame([(first_id + i, text, "web") for i, text in enumerate(texts)], "doc_id long, text string, source string")


def prose(rng: random.Random, n: int, syllables: str = "ta ri no me lu so ka vi") -> str:
    """``n`` made-up words."""
    parts = syllables.split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(n))
