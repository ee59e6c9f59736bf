"""Row validation and key enforcement for deliveries of fleet logs.

Every raw row is normalised (timestamps rounded half up to whole seconds,
addresses trimmed and lower-cased, methods upper-cased, levels mapped to their
stored spelling) and checked against the table's rules.  A row gets the list of
every rule it breaks; a row with an empty list is *valid*.  Valid rows that
share a key keep one row (the earliest rounded time, then the remaining columns
ascending, nulls first); the other copies are rejected as ``duplicate_key``.
Keys already stored are rejected as ``duplicate_key`` too, so a rerun of the
same delivery adds nothing.

Spark plan shape: the checks are one projection (inside whole-stage codegen);
the registry test is a join against the accepted registry, broadcast only after
its size is checked; key enforcement is a single ``groupBy(key)`` whose partial
aggregation collapses repeats before the shuffle, so a key that holds a large
share of the rows is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions import text, timeops
from fleetlens.schemas import LogTable

# Reasons a row can be rejected for, in reporting order.
REASONS = ("unknown_server", "null_value", "too_long", "out_of_range", "bad_level", "duplicate_key")

# Registry limits: address, log format and location lengths in characters.
SERVER_TEXT_LIMITS = {"ip_address": 45, "log_format": 50, "location": 100}

# Per-table text limits in characters, checked after normalisation.
TEXT_LIMITS = {
    "app_logs": {"client_ip": 45, "http_method": 10, "end_point": 255},
    "security_logs": {"client_ip": 45, "end_point": 255},
    "production_logs": {"message": 500},
}

# Inclusive numeric ranges; a value outside is ``out_of_range``.  None is unbounded.
VALUE_RANGES = {
    "sessions": {"cost": (0, None)},
    "metrics": {
        "temperature_c": (-50, 150),
        "cpu_utilization_pct": (0, 100),
        "disk_space_usage_mb": (0, None),
        "memory_space_usage_mb": (0, None),
    },
    "app_logs": {"status_code": (100, 599)},
    "production_logs": {"status_code": (100, 599)},
}


@dataclass
class Split:
    """Outcome of validating one delivery of one table."""

    accepted: DataFrame
    rejected: DataFrame
    cached: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        """Drop the intermediates that ``split_log(..., persist=True)`` kept for reuse."""
        for df in self.cached:
            df.unpersist()


# --------------------------------------------------------------------------- registry


def normalize_servers(servers: DataFrame) -> DataFrame:
    """Trim and lower-case the address; everything else is kept as given."""
    return servers.select(
        "server_id",
        text.normalize_ip(F.col("ip_address")).alias("ip_address"),
        "log_format",
        "location",
        "last_seen",
    )


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Distinct reasons, in ``REASONS`` order, of the checks whose condition holds."""
    by_reason: dict[str, Column] = {}
    for reason, broken in checks:
        cond = F.coalesce(broken, F.lit(False))
        by_reason[reason] = by_reason[reason] | cond if reason in by_reason else cond
    items = [F.when(by_reason[r], F.lit(r)) for r in REASONS if r in by_reason]
    none = F.array().cast("array<string>")
    if not items:
        return none
    # Most rows break no rule; for them no list is put together and searched for nulls.
    return F.when(reduce(or_, by_reason.values()), F.array_compact(F.array(*items))).otherwise(none)


def check_servers(servers: DataFrame) -> DataFrame:
    """Normalised registry rows with the list of rules each breaks (key rule excluded)."""
    norm = normalize_servers(servers)
    checks: list[tuple[str, Column]] = [
        ("null_value", F.col(c).isNull()) for c in ("server_id", "ip_address", "log_format", "location")
    ]
    checks += [("too_long", F.length(c) > F.lit(n)) for c, n in SERVER_TEXT_LIMITS.items()]
    return norm.withColumn("reasons", _reasons(checks))


def split_servers(servers: DataFrame, existing: DataFrame | None = None) -> Split:
    """Accept servers passing every rule whose address and id are not taken.

    Of candidates with the same ``server_id``, the smallest address (then the
    other columns in order) stays; of those with the same normalised address,
    the smallest ``server_id``.  Ids or addresses already in ``existing`` are rejected as
    ``duplicate_key``.  Accepted plus rejected rows equal the input.
    """
    checked = check_servers(servers)
    valid = checked.where(F.size("reasons") == 0)
    if existing is not None:
        ex = normalize_servers(existing)
        taken_id = ex.select("server_id").distinct().withColumn("_id_taken", F.lit(True))
        taken_ip = ex.select("ip_address").distinct().withColumn("_ip_taken", F.lit(True))
        valid = (valid.join(taken_id, "server_id", "left").join(taken_ip, "ip_address", "left"))
        clash = F.col("_id_taken").isNotNull() | F.col("_ip_taken").isNotNull()
    else:
        clash = F.lit(False)
    valid = valid.withColumn("_clash", clash)
    cols = [f.name for f in schemas.SERVERS.fields]
    same_id = Window.partitionBy("server_id").orderBy("ip_address", *[c for c in cols if c not in ("server_id", "ip_address")])
    ranked = valid.where(~F.col("_clash")).withColumn("_again", F.row_number().over(same_id) > 1)
    # Repeated ids rank behind all others of their address, so they never displace one.
    same_address = Window.partitionBy("ip_address").orderBy("_again", "server_id")
    ranked = ranked.withColumn("_rank", F.row_number().over(same_address) + F.col("_again").cast("int"))
    accepted = ranked.where(F.col("_rank") == 1).select(*cols)
    losers = ranked.where(F.col("_rank") > 1).select(*cols).unionByName(
        valid.where(F.col("_clash")).select(*cols))
    dups = losers.withColumn("reasons", F.array(F.lit("duplicate_key")))
    rejected = checked.where(F.size("reasons") > 0).unionByName(dups)
    return Split(accepted, rejected)


def accept_servers(servers: DataFrame) -> DataFrame:
    return split_servers(servers).accepted


# --------------------------------------------------------------------------- log tables


def normalize_log(df: DataFrame, table: LogTable) -> DataFrame:
    """Round the table's times and normalise its text columns, keeping the row as delivered aside."""
    out = []
    for name in table.columns:
        c = F.col(name)
        if name == table.time_col or name in table.extra_time_cols:
            c = timeops.round_to_second(c)
        elif name == "client_ip":
            c = text.normalize_ip(c)
        elif name == "http_method":
            c = text.normalize_method(c)
        elif name == "security_level":
            c = text.normalize_level(c)
        out.append(c.alias(name))
    return df.select(*out, F.struct(*table.columns).alias("_delivered"))


def log_checks(table: LogTable) -> list[tuple[str, Column]]:
    """(reason, condition-that-breaks-it) pairs over normalised columns."""
    checks: list[tuple[str, Column]] = []
    for name in table.columns:
        if name in table.nullable:
            continue
        source = "_delivered.security_level" if name == "security_level" else name
        checks.append(("null_value", F.col(source).isNull()))
    for name, limit in TEXT_LIMITS.get(table.name, {}).items():
        checks.append(("too_long", F.length(name) > F.lit(limit)))
    for name, (lo, hi) in VALUE_RANGES.get(table.name, {}).items():
        c = F.col(name)
        broken = F.lit(False)
        if lo is not None:
            broken = broken | (c < F.lit(lo))
        if hi is not None:
            broken = broken | (c > F.lit(hi))
        checks.append(("out_of_range", broken))
    if "security_level" in table.columns:
        checks.append(("bad_level", F.col("_delivered.security_level").isNotNull() & F.col("security_level").isNull()))
    return checks


def registry_ids(registry: DataFrame) -> DataFrame:
    """Distinct registered server ids, marked for the unknown-server test."""
    return registry.select("server_id").distinct().withColumn("_registered", F.lit(True))


def check_log_rows(raw: DataFrame, table: LogTable, registry: DataFrame) -> DataFrame:
    """Normalised rows of ``raw`` with ``reasons``, every rule each row breaks, and ``_delivered``, the row as it came.

    ``registry`` is the accepted server registry; a row naming a server outside
    it is ``unknown_server``.
    """
    norm = normalize_log(raw, table)
    ids = registry_ids(registry)
    joined = norm.join(ids, "server_id", "left")
    checks = [("unknown_server", F.col("server_id").isNotNull() & F.col("_registered").isNull())]
    checks += log_checks(table)
    return joined.select(*table.columns, _reasons(checks).alias("reasons"), "_delivered")


def as_delivered(checked: DataFrame, table: LogTable) -> DataFrame:
    """The rows' values as they came, with their reasons, so that they can be repaired and checked again."""
    return checked.select(*[F.col(f"_delivered.{c}").alias(c) for c in table.columns], "reasons")


def _order_struct(table: LogTable) -> Column:
    """Preference order among valid rows of one key: time first, then the rest ascending."""
    rest = [c for c in table.columns if c not in table.key and c != table.time_col]
    return F.struct(*[F.col(c) for c in [table.time_col, *rest]])


def _unpack(df: DataFrame, table: LogTable, packed: str, *others: str) -> DataFrame:
    return df.select(*[
        (F.col(c) if c in table.key else F.col(f"{packed}.{c}")).alias(c) for c in table.columns
    ], *others)


def keep_first(valid: DataFrame, table: LogTable) -> DataFrame:
    """One row per key: the earliest time, ties by the other columns ascending, nulls first."""
    agg = valid.groupBy(*table.key).agg(F.min(_order_struct(table)).alias("_kept"))
    return _unpack(agg, table, "_kept")


def accept_log(raw: DataFrame, table: LogTable, registry: DataFrame,
               stored_keys: DataFrame | None = None) -> DataFrame:
    """Accepted rows only: valid, one per key, and not already stored."""
    checked = check_log_rows(raw, table, registry)
    valid = checked.where(F.size("reasons") == 0).select(*table.columns)
    kept = keep_first(valid, table)
    if stored_keys is not None:
        kept = kept.join(stored_keys.select(*table.key), table.key, "left_anti")
    return kept


def split_log(raw: DataFrame, table: LogTable, registry: DataFrame,
              stored_keys: DataFrame | None = None, persist: bool = False) -> Split:
    """Accepted rows and rejected rows (one per rejected input row, as delivered, with ``reasons``).

    Keys are counted first, and only the few that repeat go on: their exact
    repeats are counted as versions, then each key keeps its preferred version;
    every other copy is a ``duplicate_key`` reject, as is a kept row whose key is
    in ``stored_keys``.

    ``persist=True`` keeps the repeated keys and their rows (memory, spilling to disk),
    which writing both outputs needs several times.  All other rows are checked again for each
    output: a cached delivery is many times larger than its files, and filling the cache takes
    longer than another pass.  Call ``release()`` after the writes.
    """
    checked = check_log_rows(raw, table, registry)
    valid = checked.where(F.size("reasons") == 0)
    # Keys are compared as delivered, so counting them reads no other column and checks no row.
    repeated = raw.dropna(subset=table.key).groupBy(*table.key).count().where("count > 1").select(*table.key)
    if persist:
        # Once counted, their size is known, and few enough keys are broadcast.
        repeated = repeated.persist(StorageLevel.MEMORY_AND_DISK)
        repeated.count()
    again = check_log_rows(raw.join(repeated, table.key, "left_semi"), table, registry).where(F.size("reasons") == 0)
    if persist:
        # Both outputs need these rows several times; each time would be a pass over the whole delivery.
        again = again.persist(StorageLevel.MEMORY_AND_DISK)
    versions = (again.groupBy(*table.columns, "_delivered")
                .agg(F.count(F.lit(1)).alias("_copies")))
    preferred = F.struct(_order_struct(table).alias("values"), "_delivered")
    first = versions.groupBy(*table.key).agg(F.min(preferred).alias("_kept"))
    extra = F.col("_copies") - (preferred == F.col("_kept")).cast("long")
    duplicate = F.array(F.lit("duplicate_key")).alias("reasons")
    copies = (versions.join(first, table.key).where(extra > 0)
              .select("*", F.explode(F.sequence(F.lit(1), extra.cast("int")))).select("_delivered", duplicate))
    kept = valid.join(repeated, table.key, "left_anti").select(*table.columns, "_delivered").unionByName(
        _unpack(first.select(*table.key, F.col("_kept.values").alias("values"), "_kept._delivered"), table, "values", "_delivered"))
    rejected = checked.where(F.size("reasons") > 0).select("_delivered", "reasons").unionByName(copies)
    if stored_keys is not None:
        keys = stored_keys.select(*table.key)
        rejected = rejected.unionByName(kept.join(keys, table.key, "left_semi").select("_delivered", duplicate))
        kept = kept.join(keys, table.key, "left_anti")
    return Split(kept.select(*table.columns), as_delivered(rejected, table), (again, repeated) if persist else ())


def rejection_counts(raw: DataFrame, table: LogTable, registry: DataFrame) -> DataFrame:
    """``(table_name, reason, rejected_rows)`` for one table against an empty store.

    A row breaking several rules counts under each; ``duplicate_key`` counts
    the valid rows beyond the one kept per key.  Only aggregates move through
    the shuffles.
    """
    checked = check_log_rows(raw, table, registry)
    rule_counts = (checked.where(F.size("reasons") > 0)
                   .select(F.explode("reasons").alias("reason"))
                   .groupBy("reason").agg(F.count(F.lit(1)).alias("rejected_rows")))
    per_key = (checked.where(F.size("reasons") == 0)
               .groupBy(*table.key).agg(F.count(F.lit(1)).alias("_n")))
    dup_counts = (per_key.where(F.col("_n") > 1)
                  .agg(F.sum(F.col("_n") - 1).alias("rejected_rows"))
                  .where(F.col("rejected_rows").isNotNull())
                  .select(F.lit("duplicate_key").alias("reason"), "rejected_rows"))
    return (rule_counts.unionByName(dup_counts)
            .select(F.lit(table.name).alias("table_name"), "reason",
                    F.col("rejected_rows").cast("long").alias("rejected_rows")))


# --------------------------------------------------------------------------- reference SQL
#
# The same acceptance rules written in DuckDB SQL over the raw tables (registered
# as views under their own names).  Each ``ACCEPTED_*_SQL`` is one common table
# expression; ``ACCEPTED_SQL_PRELUDE`` opens the WITH clause with the registry.
# ``tws(x)`` strips surrounding white space; half-up rounding to whole seconds
# is done on microseconds since the epoch.

ACCEPTED_SQL_PRELUDE = r"""
WITH accepted_servers AS (
  SELECT server_id, ip_address, log_format, location, last_seen FROM (
    SELECT *, row_number() OVER (PARTITION BY ip_address ORDER BY server_id) AS rn FROM (
      SELECT server_id, lower(regexp_replace(ip_address, '^\s+|\s+$', '', 'g')) AS ip_address,
             log_format, location, last_seen
      FROM servers) s
    WHERE server_id IS NOT NULL AND ip_address IS NOT NULL AND log_format IS NOT NULL
      AND location IS NOT NULL AND length(ip_address) <= 45 AND length(log_format) <= 50
      AND length(location) <= 100) r
  WHERE rn = 1)
"""

ACCEPTED_SESSIONS_SQL = r"""
, accepted_sessions AS (
  SELECT server_id, log_id, startup, shutdown, cost FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id, log_id
                                 ORDER BY startup NULLS FIRST, shutdown NULLS FIRST, cost NULLS FIRST) AS rn
    FROM (SELECT server_id, log_id,
                 make_timestamp(((epoch_us(startup) + 500000) // 1000000) * 1000000) AS startup,
                 make_timestamp(((epoch_us(shutdown) + 500000) // 1000000) * 1000000) AS shutdown, cost
          FROM sessions) n
    WHERE server_id IN (SELECT server_id FROM accepted_servers)
      AND server_id IS NOT NULL AND log_id IS NOT NULL AND startup IS NOT NULL
      AND (cost IS NULL OR cost >= 0)) r
  WHERE rn = 1)
"""

ACCEPTED_METRICS_SQL = r"""
, accepted_metrics AS (
  SELECT server_id, metric_id, log_id, metric_timestamp, temperature_c, disk_space_usage_mb,
         memory_space_usage_mb, cpu_utilization_pct FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id, metric_id
                                 ORDER BY metric_timestamp, log_id, temperature_c, disk_space_usage_mb,
                                          memory_space_usage_mb, cpu_utilization_pct) AS rn
    FROM (SELECT server_id, metric_id, log_id,
                 make_timestamp(((epoch_us(metric_timestamp) + 500000) // 1000000) * 1000000) AS metric_timestamp,
                 temperature_c, disk_space_usage_mb, memory_space_usage_mb, cpu_utilization_pct
          FROM metrics) n
    WHERE server_id IN (SELECT server_id FROM accepted_servers)
      AND metric_id IS NOT NULL AND log_id IS NOT NULL AND metric_timestamp IS NOT NULL
      AND temperature_c BETWEEN -50 AND 150 AND cpu_utilization_pct BETWEEN 0 AND 100
      AND disk_space_usage_mb >= 0 AND memory_space_usage_mb >= 0) r
  WHERE rn = 1)
"""

ACCEPTED_APP_LOGS_SQL = r"""
, accepted_app_logs AS (
  SELECT server_id, app_log_id, log_id, app_timestamp, client_ip, http_method, event_type_id,
         end_point, status_code FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id, app_log_id
                                 ORDER BY app_timestamp, log_id, client_ip, http_method, event_type_id,
                                          end_point, status_code) AS rn
    FROM (SELECT server_id, app_log_id, log_id,
                 make_timestamp(((epoch_us(app_timestamp) + 500000) // 1000000) * 1000000) AS app_timestamp,
                 lower(regexp_replace(client_ip, '^\s+|\s+$', '', 'g')) AS client_ip,
                 upper(regexp_replace(http_method, '^\s+|\s+$', '', 'g')) AS http_method,
                 event_type_id, end_point, status_code
          FROM app_logs) n
    WHERE server_id IN (SELECT server_id FROM accepted_servers)
      AND app_log_id IS NOT NULL AND log_id IS NOT NULL AND app_timestamp IS NOT NULL
      AND client_ip IS NOT NULL AND http_method IS NOT NULL AND event_type_id IS NOT NULL
      AND end_point IS NOT NULL AND status_code IS NOT NULL
      AND length(client_ip) <= 45 AND length(http_method) <= 10 AND length(end_point) <= 255
      AND status_code BETWEEN 100 AND 599) r
  WHERE rn = 1)
"""

ACCEPTED_SECURITY_LOGS_SQL = r"""
, accepted_security_logs AS (
  SELECT server_id, sec_log_id, log_id, sec_timestamp, client_ip, security_level, event_type_id,
         end_point FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id, sec_log_id
                                 ORDER BY sec_timestamp, log_id, client_ip, security_level, event_type_id,
                                          end_point) AS rn
    FROM (SELECT server_id, sec_log_id, log_id,
                 make_timestamp(((epoch_us(sec_timestamp) + 500000) // 1000000) * 1000000) AS sec_timestamp,
                 lower(regexp_replace(client_ip, '^\s+|\s+$', '', 'g')) AS client_ip,
                 CASE lower(regexp_replace(security_level, '^\s+|\s+$', '', 'g'))
                   WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High'
                   WHEN 'suspicious' THEN 'Suspicious' WHEN 'blocked' THEN 'Blocked' END AS security_level,
                 event_type_id, end_point
          FROM security_logs) n
    WHERE server_id IN (SELECT server_id FROM accepted_servers)
      AND sec_log_id IS NOT NULL AND log_id IS NOT NULL AND sec_timestamp IS NOT NULL
      AND client_ip IS NOT NULL AND security_level IS NOT NULL AND event_type_id IS NOT NULL
      AND end_point IS NOT NULL AND length(client_ip) <= 45 AND length(end_point) <= 255) r
  WHERE rn = 1)
"""

ACCEPTED_PRODUCTION_LOGS_SQL = r"""
, accepted_production_logs AS (
  SELECT server_id, prod_log_id, log_id, prod_timestamp, developer_id, process_id, status_code,
         message FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id, prod_log_id
                                 ORDER BY prod_timestamp, log_id, developer_id, process_id, status_code,
                                          message) AS rn
    FROM (SELECT server_id, prod_log_id, log_id,
                 make_timestamp(((epoch_us(prod_timestamp) + 500000) // 1000000) * 1000000) AS prod_timestamp,
                 developer_id, process_id, status_code, message
          FROM production_logs) n
    WHERE server_id IN (SELECT server_id FROM accepted_servers)
      AND prod_log_id IS NOT NULL AND log_id IS NOT NULL AND prod_timestamp IS NOT NULL
      AND developer_id IS NOT NULL AND process_id IS NOT NULL AND status_code IS NOT NULL
      AND message IS NOT NULL AND length(message) <= 500 AND status_code BETWEEN 100 AND 599) r
  WHERE rn = 1)
"""

_ACCEPTED_SQL = {
    "sessions": ACCEPTED_SESSIONS_SQL,
    "metrics": ACCEPTED_METRICS_SQL,
    "app_logs": ACCEPTED_APP_LOGS_SQL,
    "security_logs": ACCEPTED_SECURITY_LOGS_SQL,
    "production_logs": ACCEPTED_PRODUCTION_LOGS_SQL,
}


def accepted_sql(*names: str) -> str:
    """The accepted-table expressions for ``names``, to follow ``ACCEPTED_SQL_PRELUDE``."""
    return "".join(_ACCEPTED_SQL[n] for n in names)


def with_accepted(*names: str) -> str:
    """``WITH`` clause defining ``accepted_servers`` and ``accepted_<name>`` for each name."""
    return ACCEPTED_SQL_PRELUDE + accepted_sql(*names)


# Rows each rule rejects, per log table, against an empty store.  A row breaking
# several rules counts under each; duplicate_key counts the valid rows beyond the
# one accepted per key.  Per table: (columns that may be null, normalised text
# columns with their length limit, inclusive ranges, whether it has a level).
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_NORMALISED_SQL = {"client_ip": "lower(" + _TRIM + ")", "http_method": "upper(" + _TRIM + ")"}
_REJECTION_RULES = {
    "sessions": (("shutdown", "cost"), {}, {"cost": (0, None)}, False),
    "metrics": ((), {}, {"temperature_c": (-50, 150), "cpu_utilization_pct": (0, 100),
                         "disk_space_usage_mb": (0, None), "memory_space_usage_mb": (0, None)}, False),
    "app_logs": ((), {"client_ip": 45, "http_method": 10, "end_point": 255}, {"status_code": (100, 599)}, False),
    "security_logs": ((), {"client_ip": 45, "end_point": 255}, {}, True),
    "production_logs": ((), {"message": 500}, {"status_code": (100, 599)}, False),
}


def _rejection_sql_for(name: str) -> str:
    nullable, limits, ranges, has_level = _REJECTION_RULES[name]
    cols = [f.name for f in schemas.RAW_SCHEMAS[name].fields]
    nulls = " OR ".join(f"{c} IS NULL" for c in cols if c not in nullable)
    longs = " OR ".join(
        f"coalesce(length({_NORMALISED_SQL.get(c, '{c}').format(c=c)}) > {n}, false)" for c, n in limits.items()
    ) or "false"
    bounds = []
    for c, (lo, hi) in ranges.items():
        if lo is not None:
            bounds.append(f"coalesce({c} < {lo}, false)")
        if hi is not None:
            bounds.append(f"coalesce({c} > {hi}, false)")
    level = ("security_level IS NOT NULL AND lower(" + _TRIM.format(c="security_level")
             + ") NOT IN ('low', 'medium', 'high', 'suspicious', 'blocked')") if has_level else "false"
    return f"""
, flags_{name} AS (
  SELECT coalesce(server_id NOT IN (SELECT server_id FROM accepted_servers), false) AS unknown_server,
         ({nulls}) AS null_value, ({longs}) AS too_long, ({" OR ".join(bounds) or "false"}) AS out_of_range,
         ({level}) AS bad_level
  FROM {name})
, counts_{name} AS (
  SELECT '{name}' AS table_name, 'unknown_server' AS reason, count(*) FILTER (WHERE unknown_server) AS n
  FROM flags_{name}
  UNION ALL SELECT '{name}', 'null_value', count(*) FILTER (WHERE null_value) FROM flags_{name}
  UNION ALL SELECT '{name}', 'too_long', count(*) FILTER (WHERE too_long) FROM flags_{name}
  UNION ALL SELECT '{name}', 'out_of_range', count(*) FILTER (WHERE out_of_range) FROM flags_{name}
  UNION ALL SELECT '{name}', 'bad_level', count(*) FILTER (WHERE bad_level) FROM flags_{name}
  UNION ALL SELECT '{name}', 'duplicate_key',
         (SELECT count(*) FROM flags_{name}
          WHERE NOT (unknown_server OR null_value OR too_long OR out_of_range OR bad_level))
         - (SELECT count(*) FROM accepted_{name}))
"""


REJECTION_SUMMARY_SQL = (
    with_accepted(*_ACCEPTED_SQL)
    + "".join(_rejection_sql_for(n) for n in _ACCEPTED_SQL)
    + "SELECT table_name, reason, n AS rejected_rows FROM ("
    + " UNION ALL ".join(f"SELECT * FROM counts_{n}" for n in _ACCEPTED_SQL)
    + ") WHERE n > 0\n"
)
