"""Small hand-built inputs for operator tests."""

from __future__ import annotations

import base64
import datetime as dt
import json
from decimal import Decimal

from marketlens.sources import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A naive UTC datetime from ``YYYY-MM-DD HH:MM:SS``."""
    return dt.datetime.fromisoformat(text)


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame with the declared schema of store table ``name``."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def wire(value: str | Decimal | None) -> str | None:
    """Encode money the way change capture does: base64 of the big-endian
    two's-complement unscaled integer at scale 2."""
    if value is None:
        return None
    unscaled = int(Decimal(value).scaleb(2))
    length = max(1, (unscaled.bit_length() + 8) // 8)
    return base64.b64encode(unscaled.to_bytes(length, "big", signed=True)).decode()


def epoch_ms(text: str) -> int:
    return int(ts(text).replace(tzinfo=UTC).timestamp() * 1000)


def change(topic: str, offset: int, op: str | None, after: dict | None = None, before: dict | None = None,
           table: str | None = None, ts_ms: int = 1704067200000, partition: int = 0,
           value: str | bytes | None = "json", broker: str = "2024-01-01 00:00:00") -> dict:
    """One change-capture transport row; ``value="json"`` builds the envelope."""
    if value == "json":
        payload = {"before": before, "after": after, "op": op, "ts_ms": ts_ms,
                   "source": {"table": table} if table else {}}
        value = json.dumps({"payload": payload})
    if isinstance(value, str):
        value = value.encode()
    return {"key": b"{}", "value": value, "topic": topic, "partition": partition, "offset": offset,
            "timestamp": ts(broker)}


def event(offset: int, fields: dict | None, topic: str = "transactions", partition: int = 0,
          broker: str = "2024-01-01 00:00:00", raw: str | None = None) -> dict:
    """One flat-event transport row."""
    value = raw if raw is not None else json.dumps(fields)
    return {"key": b"1", "value": value.encode(), "topic": topic, "partition": partition, "offset": offset,
            "timestamp": ts(broker)}
