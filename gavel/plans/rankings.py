"""Ranking reports over the stored bid and trader tables.

Each function takes the session and the folder holding the tables
(``bids``, ``traders`` and, for the spelling check, ``vehicle_msgs``) and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import advice as adv
from gavel.operators import cleaning as cl
from gavel.operators import ranking as rk
from gavel.sources.tables import read_table

TOP_N = rk.DEFAULT_TOP_N

# The runs that a backfill makes up for: every twelve hours, in epoch seconds.
FIRST_RUN = 1704110400  # 2024-01-01 12:00 UTC
LAST_RUN = 1719792000  # 2024-07-01 00:00 UTC
RUN_EVERY = 12 * 3600


def _bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bids").select("bidding_timestamp", "trader_id", "vehicle_id")


def _traders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traders").select("trader_id", "name", "specialised_categories")


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.distinct_bids_from_raw(_bids(spark, tables_dir))


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.bridge_from_raw(_traders(spark, tables_dir))


def bids_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, typed bids with weight 1; repeats kept."""
    return cl.valid_bids(_bids(spark, tables_dir))


def bids_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bids failing validation, with the first broken rule."""
    return cl.rejected_bids(_bids(spark, tables_dir))


def bids_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct valid bid."""
    return _distinct(spark, tables_dir)


def bid_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trader and weight of every distinct valid bid."""
    return cl.bid_values(_distinct(spark, tables_dir))


def duplicate_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid bids present more than once, with their copies."""
    return cl.duplicate_bids(cl.valid_bids(_bids(spark, tables_dir)))


def traders_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trader records passing validation; columns unchanged."""
    return cl.valid_traders(_traders(spark, tables_dir))


def trader_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct category of each valid trader record."""
    return cl.trader_categories(cl.valid_traders(_traders(spark, tables_dir)))


def trader_categories_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct trader-category bridge."""
    return _pairs(spark, tables_dir)


def trader_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trader id of every bridge row."""
    return cl.trader_ids(_pairs(spark, tables_dir))


def bids_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct bid fanned out to every category of its trader."""
    return rk.bids_by_category(_distinct(spark, tables_dir), _pairs(spark, tables_dir))


def category_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bridge pair of a trader with bids, scored by the trader's distinct bids."""
    return rk.category_scores(_distinct(spark, tables_dir), _pairs(spark, tables_dir))


def traders_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scored pairs ranked within their category, without a cut."""
    return rk.rank_all_within_category(category_scores(spark, tables_dir))


def top_category_traders(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The top ``n`` traders per category (the flagship ranking)."""
    return rk.top_category_traders(_bids(spark, tables_dir), _traders(spark, tables_dir), n)


def category_lists(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """One rendered list of the top ``n`` per category."""
    return rk.category_lists(top_category_traders(spark, tables_dir, n))


def trader_bid_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trader with bids: distinct bids and bridge categories."""
    return rk.trader_bid_totals(_distinct(spark, tables_dir), _pairs(spark, tables_dir))


def top_traders_overall(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The top ``n`` traders across all categories."""
    return rk.top_traders_overall(_distinct(spark, tables_dir), _pairs(spark, tables_dir), n)


def ties_at_cut(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Categories where the top-``n`` cut splits a tie, with the tied traders kept."""
    return rk.ties_at_cut(rk.rank_top_n(category_scores(spark, tables_dir), n + 1), n)


def rank_without_top_trader(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The top ``n`` per category after withdrawing the busiest trader's records."""
    return rk.rank_without_busiest(category_scores(spark, tables_dir), n)


def bid_activity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid bids per trader and UTC day, with the trader's running total, to explain scores and spot bursts."""
    return rk.bid_activity_by_day(_distinct(spark, tables_dir))


def top_traders_by_vehicle_category(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The top ``n`` traders per category by their bids on vehicles of that category."""
    vehicles = read_table(spark, tables_dir, "auctioned_vehicles")
    scores = rk.vehicle_category_scores(_distinct(spark, tables_dir), _pairs(spark, tables_dir), vehicles)
    return rk.rank_top_n(scores, n)


def ranking_backfill(
    spark: SparkSession, tables_dir: str, first_run: int = FIRST_RUN, last_run: int = LAST_RUN, every: int = RUN_EVERY
) -> DataFrame:
    """The snapshots that regular runs over the bid history would have published."""
    return rk.rankings_over_time(_distinct(spark, tables_dir), _pairs(spark, tables_dir), first_run, last_run, every)


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: traders, traders with bids, total and best score."""
    return rk.category_summary(_distinct(spark, tables_dir), _pairs(spark, tables_dir))


def bids_unknown_trader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bids of traders without a bridge row."""
    return rk.bids_unknown_trader(_distinct(spark, tables_dir), _pairs(spark, tables_dir))


def traders_without_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge traders without a distinct bid."""
    return rk.traders_without_bids(_distinct(spark, tables_dir), _pairs(spark, tables_dir))


def trader_category_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bridge trader: sorted categories and valid record count."""
    valid = cl.valid_traders(_traders(spark, tables_dir))
    return rk.trader_category_sets(valid, cl.distinct_trader_categories(cl.trader_categories(valid)))


def spelling_variants(trader_pairs: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Category spellings that differ only in case or surrounding spaces, per side.

    ``normal_form`` trims ASCII spaces at both ends and lower-cases. Only normal
    forms with two or more distinct spellings over both sides are kept.
    """
    spellings = (
        trader_pairs.groupBy(F.col("category").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .withColumn("side", F.lit("trader"))
        .unionByName(
            vehicles.where(F.col("category").isNotNull())
            .groupBy(F.col("category").alias("spelling"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .withColumn("side", F.lit("vehicle"))
        )
        .withColumn("normal_form", F.lower(F.trim(F.col("spelling"), F.lit(" "))))
    )
    split_forms = (
        spellings.groupBy("normal_form")
        .agg(F.countDistinct("spelling").alias("_spellings"))
        .where(F.col("_spellings") >= 2)
        .select("normal_form")
    )
    return spellings.join(split_forms, "normal_form", "left_semi").select(
        "normal_form", "side", "spelling", "occurrences"
    )


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category spellings split by case or spaces, across trader records and listings."""
    vehicles = adv.parse_vehicles(read_table(spark, tables_dir, "vehicle_msgs"))
    return spelling_variants(_pairs(spark, tables_dir), vehicles)


# Reference SQL (DuckDB dialect) stating what each report returns, over the
# tables registered as views under their own names. The ranking joins bids to
# categories before counting, as a check independent of the aggregate-first plan.

VALID_BIDS_SQL = """
SELECT CAST(bidding_timestamp AS BIGINT) AS bid_ts, trader_id, vehicle_id, CAST(1 AS INTEGER) AS bid_value
FROM bids
WHERE length(bidding_timestamp) = 10 AND regexp_full_match(bidding_timestamp, '[+-]?[0-9]+')
  AND length(trader_id) = 36 AND length(vehicle_id) = 36
"""

REJECTED_BIDS_SQL = """
SELECT bidding_timestamp, trader_id, vehicle_id,
       CASE WHEN bidding_timestamp IS NULL OR length(bidding_timestamp) <> 10
                 OR NOT regexp_full_match(bidding_timestamp, '[+-]?[0-9]+') THEN 'timestamp'
            WHEN trader_id IS NULL OR length(trader_id) <> 36 THEN 'trader_id'
            WHEN vehicle_id IS NULL OR length(vehicle_id) <> 36 THEN 'vehicle_id' END AS reason
FROM bids
WHERE reason IS NOT NULL
"""

DISTINCT_BIDS_SQL = f"SELECT DISTINCT * FROM ({VALID_BIDS_SQL})"

VALID_TRADERS_SQL = """
SELECT trader_id, name, specialised_categories FROM traders
WHERE length(trader_id) = 36 AND length(specialised_categories) > 0
"""

TRADER_CATEGORIES_SQL = f"""
SELECT trader_id, unnest(list_distinct(string_split(rtrim(specialised_categories, '/'), '/'))) AS category
FROM ({VALID_TRADERS_SQL})
WHERE rtrim(specialised_categories, '/') <> ''
"""

BRIDGE_SQL = f"SELECT DISTINCT trader_id, category FROM ({TRADER_CATEGORIES_SQL})"

_WITH = f"WITH valid AS ({VALID_BIDS_SQL}), bids_d AS ({DISTINCT_BIDS_SQL}), pairs AS ({BRIDGE_SQL})\n"

BID_VALUES_SQL = _WITH + "SELECT trader_id, bid_value FROM bids_d"

DUPLICATE_BIDS_SQL = _WITH + """
SELECT bid_ts, trader_id, vehicle_id, count(*) AS copies FROM valid
GROUP BY bid_ts, trader_id, vehicle_id HAVING count(*) > 1
"""

TRADER_IDS_SQL = _WITH + "SELECT trader_id FROM pairs"

BIDS_BY_CATEGORY_SQL = _WITH + """
SELECT b.trader_id, p.category, b.bid_value FROM bids_d b JOIN pairs p ON b.trader_id = p.trader_id
"""

CATEGORY_SCORES_SQL = _WITH + """
SELECT b.trader_id, p.category, CAST(count(*) AS BIGINT) AS category_value
FROM bids_d b JOIN pairs p ON b.trader_id = p.trader_id
GROUP BY b.trader_id, p.category
"""

TRADERS_RANKED_SQL = f"""
SELECT trader_id, category, category_value,
       CAST(row_number() OVER (PARTITION BY category ORDER BY category_value DESC, trader_id DESC) AS INTEGER)
         AS trader_rank
FROM ({CATEGORY_SCORES_SQL})
"""

TOP_CATEGORY_TRADERS_SQL = f"SELECT * FROM ({TRADERS_RANKED_SQL}) WHERE trader_rank <= 20"

CATEGORY_LISTS_SQL = f"""
SELECT category, '[' || string_agg(trader_id, ', ' ORDER BY trader_rank) || ']' AS category_top_traders
FROM ({TOP_CATEGORY_TRADERS_SQL}) GROUP BY category
"""

TRADER_BID_TOTALS_SQL = _WITH + """
SELECT b.trader_id, b.bid_count, CAST(coalesce(p.n, 0) AS BIGINT) AS category_count
FROM (SELECT trader_id, count(*) AS bid_count FROM bids_d GROUP BY trader_id) b
LEFT JOIN (SELECT trader_id, count(*) AS n FROM pairs GROUP BY trader_id) p ON b.trader_id = p.trader_id
"""

TOP_TRADERS_OVERALL_SQL = _WITH + """
SELECT trader_id, bid_count,
       CAST(row_number() OVER (ORDER BY bid_count DESC, trader_id DESC) AS INTEGER) AS overall_rank
FROM (SELECT trader_id, count(*) AS bid_count FROM bids_d
      WHERE trader_id IN (SELECT trader_id FROM pairs) GROUP BY trader_id)
QUALIFY overall_rank <= 20
"""

TIES_AT_CUT_SQL = f"""
WITH r AS ({TRADERS_RANKED_SQL}),
cut AS (SELECT a.category, a.category_value AS tied_value FROM r a JOIN r b
        ON a.category = b.category AND a.trader_rank = 20 AND b.trader_rank = 21
        AND a.category_value = b.category_value)
SELECT r.category, cut.tied_value, r.trader_id, r.trader_rank
FROM r JOIN cut ON r.category = cut.category
WHERE r.trader_rank <= 20 AND r.category_value = cut.tied_value
"""

RANK_WITHOUT_TOP_TRADER_SQL = f"""
WITH bids_d AS ({DISTINCT_BIDS_SQL}), pairs_all AS ({BRIDGE_SQL}),
x AS (SELECT trader_id FROM bids_d WHERE trader_id IN (SELECT trader_id FROM pairs_all)
      GROUP BY trader_id ORDER BY count(*) DESC, trader_id DESC LIMIT 1),
pairs AS (SELECT * FROM pairs_all WHERE trader_id NOT IN (SELECT trader_id FROM x)),
scores AS (SELECT b.trader_id, p.category, CAST(count(*) AS BIGINT) AS category_value
           FROM bids_d b JOIN pairs p ON b.trader_id = p.trader_id GROUP BY b.trader_id, p.category)
SELECT trader_id, category, category_value,
       CAST(row_number() OVER (PARTITION BY category ORDER BY category_value DESC, trader_id DESC) AS INTEGER)
         AS trader_rank
FROM scores QUALIFY trader_rank <= 20
"""

CATEGORY_SUMMARY_SQL = _WITH + """
SELECT p.category, count(*) AS trader_count, count(b.bid_count) AS scored_count,
       CAST(coalesce(sum(b.bid_count), 0) AS BIGINT) AS score_total, max(b.bid_count) AS top_value
FROM pairs p LEFT JOIN (SELECT trader_id, count(*) AS bid_count FROM bids_d GROUP BY trader_id) b
  ON p.trader_id = b.trader_id
GROUP BY p.category
"""

BIDS_UNKNOWN_TRADER_SQL = _WITH + """
SELECT * FROM bids_d WHERE trader_id NOT IN (SELECT trader_id FROM pairs)
"""

TRADERS_WITHOUT_BIDS_SQL = _WITH + """
SELECT trader_id, count(*) AS category_count FROM pairs
WHERE trader_id NOT IN (SELECT trader_id FROM bids_d) GROUP BY trader_id
"""

TRADER_CATEGORY_SETS_SQL = f"""
WITH pairs AS ({BRIDGE_SQL})
SELECT p.trader_id, list_sort(list(p.category)) AS categories, r.record_count
FROM pairs p JOIN (SELECT trader_id, count(*) AS record_count FROM ({VALID_TRADERS_SQL}) GROUP BY trader_id) r
  ON p.trader_id = r.trader_id
GROUP BY p.trader_id, r.record_count
"""

CATEGORY_SPELLING_VARIANTS_SQL = f"""
WITH pairs AS ({BRIDGE_SQL}),
v AS (SELECT json_extract_string(CASE WHEN coalesce(json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT', false)
                  THEN decode(value) END, '$."category"') AS category FROM vehicle_msgs),
s AS (SELECT category AS spelling, 'trader' AS side, count(*) AS occurrences FROM pairs GROUP BY category
      UNION ALL
      SELECT category, 'vehicle', count(*) FROM v WHERE category IS NOT NULL GROUP BY category),
f AS (SELECT lower(trim(spelling, ' ')) AS normal_form, * FROM s)
SELECT normal_form, side, spelling, occurrences FROM f
WHERE normal_form IN (SELECT normal_form FROM f GROUP BY normal_form HAVING count(DISTINCT spelling) >= 2)
"""

RANKING_BACKFILL_SQL = f"""
WITH runs AS (SELECT unnest(range({FIRST_RUN}, {LAST_RUN} + 1, {RUN_EVERY})) AS run),
s AS (SELECT run, trader_id, count(*) AS bids FROM ({DISTINCT_BIDS_SQL}) b JOIN runs ON b.bid_ts < run GROUP BY ALL),
k AS (SELECT run, category, s.trader_id,
             row_number() OVER (PARTITION BY run, category ORDER BY bids DESC, s.trader_id DESC) AS place
      FROM s JOIN ({BRIDGE_SQL}) p ON p.trader_id = s.trader_id)
SELECT category, '[' || string_agg(trader_id, ', ' ORDER BY place) || ']' AS category_top_traders,
       to_timestamp(run) AS processed_timestamp
FROM k WHERE place <= 20 GROUP BY run, category
"""

BID_ACTIVITY_BY_DAY_SQL = f"""
WITH d AS (SELECT trader_id, DATE '1970-01-01' + CAST(floor(bid_ts / 86400) AS INTEGER) AS bid_day, count(*) AS bid_count
           FROM ({DISTINCT_BIDS_SQL}) GROUP BY ALL)
SELECT trader_id, bid_day, bid_count,
       CAST(sum(bid_count) OVER (PARTITION BY trader_id ORDER BY bid_day) AS BIGINT) AS running_total
FROM d
"""

TOP_TRADERS_BY_VEHICLE_CATEGORY_SQL = f"""
WITH v AS (SELECT DISTINCT vehicle_id, category FROM auctioned_vehicles WHERE category IS NOT NULL),
s AS (SELECT b.trader_id, v.category, count(*) AS category_value
      FROM ({DISTINCT_BIDS_SQL}) b JOIN v ON v.vehicle_id = b.vehicle_id
      JOIN ({BRIDGE_SQL}) p ON p.trader_id = b.trader_id AND p.category = v.category GROUP BY ALL)
SELECT trader_id, category, category_value,
       CAST(row_number() OVER (PARTITION BY category ORDER BY category_value DESC, trader_id DESC) AS INTEGER) AS trader_rank
FROM s QUALIFY trader_rank <= 20
"""
