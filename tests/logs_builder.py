"""Builds small log tables on disk for tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

EPOCH = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
ENVELOPE = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.string()), ("value", pa.string()),
    ("headers", pa.list_(pa.struct([("key", pa.string()), ("value", pa.binary())]))),
])
TOPICS = {"order_log": "ORDER", "contact_log": "CUSTOMER", "address_log": "CUSTOMER-ADDRESS",
          "item_log": "ITEM"}


def write_logs(folder: str, records: dict[str, list[tuple]]) -> str:
    """records: log name -> [(partition, offset, seconds after EPOCH, key, value)]."""
    os.makedirs(folder, exist_ok=True)
    for log, topic in TOPICS.items():
        rows = [{"topic": topic, "partition": p, "offset": o,
                 "timestamp": EPOCH + dt.timedelta(seconds=s), "key": k, "value": v,
                 "headers": None} for p, o, s, k, v in records.get(log, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema=ENVELOPE),
                       os.path.join(folder, f"{log}.parquet"))
    return folder
