"""Jobs that keep state give the same tables however the feed is cut into batches, and whichever batch is replayed."""

from __future__ import annotations

import random

import pytest

from marketlens.streaming import product_history
from tests.builders import change, frame, wire

# Around the batch that stores all keys anew.
BATCHES = (0, 48, 49, 50, 51, 52)


def _apply(spark, rows: list[dict], write, one_by_one: bool) -> None:
    if not one_by_one:
        write(frame(spark, "change_message", rows), 0)
        return
    for batch_id, row in zip(BATCHES, rows, strict=True):
        for _ in range(2):  # the second is a replay
            write(frame(spark, "change_message", [row, rows[0]]), batch_id)


@pytest.mark.parametrize("one_by_one", [False, True])
def test_product_history(spark, scratch_dir, one_by_one):
    def put(n: int, name: str | None, op: str = "u"):
        image = {"product_id": 1, "name": name, "price": wire("2.50")}
        return change("product", n, op, *((None, image) if op == "d" else (image,)), broker=f"2024-01-0{n + 1} 00:00:00")

    rows = [put(0, "a", "c"), put(1, "a"), put(2, "b"), put(3, None, "d"), put(4, "b"), put(5, None)]
    _apply(spark, rows, lambda df, n: product_history.write_history_batch(df, n, f"{scratch_dir}/products"), one_by_one)
    found = sorted((r.version, r.name, r.valid_from.day, r.valid_to and r.valid_to.day)
                   for r in product_history.read_history(spark, f"{scratch_dir}/products").collect())
    assert found == [(1, "a", 1, 3), (2, "b", 3, 4), (3, "b", 5, 6), (4, None, 6, None)]


def _shuffled(n, seed):
    order = list(range(n))
    random.Random(seed).shuffle(order)
    return order
