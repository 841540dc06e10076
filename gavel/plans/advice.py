"""Batch reports over vehicle listings and the lists in force.

These are the batch forms of what the advice stream does per micro-batch, for
auditing and monitoring: the same parsing, the same newest-snapshot lookup and
the same join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import advice as adv
from gavel.operators import snapshots as sn
from gavel.plans.history import _history
from gavel.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vehicle_msgs")


def vehicles_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing message decoded and parsed to vehicle id and category."""
    return adv.parse_vehicles(_messages(spark, tables_dir))


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.latest_snapshot(_history(spark, tables_dir))


def vehicle_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing joined with the newest snapshot's list for its category."""
    return adv.vehicle_advice(vehicles_parsed(spark, tables_dir), _latest(spark, tables_dir))


def advice_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outgoing JSON advice messages."""
    return adv.advice_messages(vehicle_advice(spark, tables_dir))


def unadvised_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that get no advice, with the reason."""
    vehicles = adv.parse_vehicles(_messages(spark, tables_dir), with_status=True)
    return adv.unadvised(vehicles, _latest(spark, tables_dir))


def invitations_exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing and invited trader, with the trader's list position."""
    return adv.invitations(vehicles_parsed(spark, tables_dir), _latest(spark, tables_dir))


def trader_invitation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trader: invitations, listings and categories under the lists in force."""
    return adv.invitation_counts(vehicles_parsed(spark, tables_dir), _latest(spark, tables_dir))


def advice_counts_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing volume and advice per parsed category."""
    return adv.advice_counts_by_category(vehicles_parsed(spark, tables_dir), _latest(spark, tables_dir))


def vehicle_message_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once."""
    return adv.message_resends(_messages(spark, tables_dir))


def advice_as_of_message_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing with the snapshot rows in force at its message time."""
    vehicles = adv.parse_vehicles(_messages(spark, tables_dir), keep=("kafka_partition", "msg_offset", "msg_ts"))
    return adv.as_of_advice(vehicles, _history(spark, tables_dir)).select(
        "kafka_partition", "msg_offset", "vehicle_id", "category", "processed_timestamp", "category_top_traders"
    )


def advice_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message partition: advised listings and the age of the lists that advised them."""
    vehicles = adv.parse_vehicles(_messages(spark, tables_dir), keep=("kafka_partition", "msg_offset", "msg_ts"))
    return adv.advice_staleness(adv.as_of_advice(vehicles, _history(spark, tables_dir)))


# Reference SQL (DuckDB dialect) over the ``vehicle_msgs`` and ``ranked_traders``
# views. The payload is decoded from UTF-8 and must be one JSON object.

_TEXT = "decode(value)"
_OBJECT = f"coalesce(json_type(CASE WHEN json_valid({_TEXT}) THEN {_TEXT} END) = 'OBJECT', false)"


def _vfield(key: str) -> str:
    return f"json_extract_string(CASE WHEN {_OBJECT} THEN {_TEXT} END, '$.\"{key}\"')"


VEHICLES_PARSED_SQL = f"""
SELECT kafka_partition, msg_offset, {_vfield('vehicle_id')} AS vehicle_id, {_vfield('category')} AS category
FROM vehicle_msgs
"""

_LATEST = """(SELECT category, category_top_traders FROM ranked_traders
  WHERE processed_timestamp = (SELECT max(processed_timestamp) FROM ranked_traders))"""

VEHICLE_ADVICE_SQL = f"""
SELECT v.vehicle_id, l.category_top_traders
FROM ({VEHICLES_PARSED_SQL}) v JOIN {_LATEST} l ON v.category = l.category
"""

ADVICE_MESSAGES_SQL = f"""
SELECT CASE WHEN vehicle_id IS NULL
            THEN CAST(json_object('category_top_traders', category_top_traders) AS VARCHAR)
            ELSE CAST(json_object('vehicle_id', vehicle_id, 'category_top_traders', category_top_traders) AS VARCHAR)
       END AS value
FROM ({VEHICLE_ADVICE_SQL})
"""

UNADVISED_MESSAGES_SQL = f"""
SELECT kafka_partition, msg_offset, {_vfield('vehicle_id')} AS vehicle_id, {_vfield('category')} AS category,
       CASE WHEN NOT {_OBJECT} THEN 'unparsed' WHEN category IS NULL THEN 'no_category'
            ELSE 'unranked_category' END AS reason
FROM vehicle_msgs
WHERE category IS NULL OR category NOT IN (SELECT category FROM {_LATEST})
"""

INVITATIONS_EXPLODED_SQL = f"""
SELECT kafka_partition, msg_offset, vehicle_id, category,
       CAST(generate_subscripts(items, 1) AS INTEGER) AS position, unnest(items) AS trader_id
FROM (SELECT v.kafka_partition, v.msg_offset, v.vehicle_id, v.category,
             CASE WHEN l.category_top_traders = '[]' THEN []
                  ELSE string_split(l.category_top_traders[2:-2], ', ') END AS items
      FROM ({VEHICLES_PARSED_SQL}) v JOIN {_LATEST} l ON v.category = l.category)
"""

TRADER_INVITATION_COUNTS_SQL = f"""
SELECT trader_id, count(*) AS invitations, count(DISTINCT (kafka_partition, msg_offset)) AS listings,
       count(DISTINCT category) AS categories
FROM ({INVITATIONS_EXPLODED_SQL}) GROUP BY trader_id
"""

ADVICE_COUNTS_BY_CATEGORY_SQL = f"""
SELECT v.category, count(*) AS messages,
       count(*) FILTER (WHERE coalesce(l.n, 0) > 0) AS advised_messages,
       CAST(sum(coalesce(l.n, 0)) AS BIGINT) AS advice_rows
FROM ({VEHICLES_PARSED_SQL}) v
LEFT JOIN (SELECT category, count(*) AS n FROM {_LATEST} GROUP BY category) l ON v.category = l.category
GROUP BY v.category
"""

VEHICLE_MESSAGE_RESENDS_SQL = """
SELECT decode(value) AS value, count(*) AS copies, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
       count(DISTINCT kafka_partition) AS partitions
FROM vehicle_msgs WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

ADVICE_AS_OF_MESSAGE_TIME_SQL = f"""
WITH v AS (SELECT kafka_partition, msg_offset, msg_ts, {_vfield('vehicle_id')} AS vehicle_id,
                  {_vfield('category')} AS category FROM vehicle_msgs),
s AS (SELECT v.kafka_partition, v.msg_offset, v.vehicle_id, v.category,
             (SELECT max(processed_timestamp) FROM ranked_traders r WHERE r.processed_timestamp <= v.msg_ts) AS ts
      FROM v)
SELECT s.kafka_partition, s.msg_offset, s.vehicle_id, s.category, r.processed_timestamp, r.category_top_traders
FROM s JOIN ranked_traders r ON r.processed_timestamp = s.ts AND r.category = s.category
"""

ADVICE_STALENESS_SQL = f"""
WITH v AS (SELECT kafka_partition, msg_offset, msg_ts, {_vfield('category')} AS category FROM vehicle_msgs),
s AS (SELECT v.*, (SELECT max(processed_timestamp) FROM ranked_traders r WHERE r.processed_timestamp <= v.msg_ts) AS ts
      FROM v),
m AS (SELECT DISTINCT s.kafka_partition, s.msg_offset,
             epoch_us(s.msg_ts) // 1000000 - epoch_us(s.ts) // 1000000 AS lag
      FROM s JOIN ranked_traders r ON r.processed_timestamp = s.ts AND r.category = s.category)
SELECT kafka_partition, count(*) AS advised_messages, max(lag) AS max_lag_seconds,
       CAST(sum(lag) AS BIGINT) AS total_lag_seconds
FROM m GROUP BY kafka_partition
"""
