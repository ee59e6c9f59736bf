"""Builds small typed fleet tables from plain rows."""

from __future__ import annotations

import datetime as dt

from fleetlens import schemas


def ts(text: str) -> dt.datetime:
    """A wall-clock time from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of ``name``'s declared schema; missing columns are null."""
    schema = schemas.RAW_SCHEMAS.get(name) or {"alerts": schemas.ALERTS, "hourly_rollup": schemas.HOURLY_ROLLUP}[name]
    cols = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def registry(spark, ids=(1, 2, 3)):
    return table(spark, "servers", [
        {"server_id": i, "ip_address": f"10.0.0.{i}", "log_format": "JSON", "location": f"rack {i}"}
        for i in ids])
