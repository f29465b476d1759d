"""Named queries: feed manifest, completeness, lateness and file reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import feed
from tillroll.plans import common
from tillroll.sources.lines import read_raw_lines


def feed_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered shop files with parsed shop and hour; bad names marked invalid."""
    return feed.feed_manifest(common.deliveries(spark, tables_dir))


def feed_hourly_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable files per hour and whether every roster shop delivered."""
    return feed.feed_hourly_batches(common.deliveries(spark, tables_dir),
                                    common.shops(spark, tables_dir))


def missing_shop_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster shop-hours in the feed's span with no usable file."""
    return feed.missing_shop_hours(common.deliveries(spark, tables_dir),
                                   common.shops(spark, tables_dir))


def shop_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of missing shop-hours and the revenue to expect from each."""
    return feed.shop_outages(common.deliveries(spark, tables_dir), common.shops(spark, tables_dir),
                             common.lines(spark, tables_dir))


def delivery_lag_by_shop_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each shop's files arrive, per month."""
    return feed.delivery_lag_by_shop_month(common.deliveries(spark, tables_dir))


def shop_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last delivered hour per roster shop, hours and days covered."""
    return feed.shop_activity_span(common.deliveries(spark, tables_dir),
                                   common.shops(spark, tables_dir))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals of shop files more than 24 hours after their hour ended."""
    return feed.late_deliveries(common.deliveries(spark, tables_dir))


def redelivered_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths that arrived more than once."""
    return feed.redelivered_paths(common.deliveries(spark, tables_dir))


def orphan_partial_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial .tmp copies and whether a complete final file followed."""
    return feed.orphan_partial_copies(common.deliveries(spark, tables_dir))


def file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV files matched against the lines stored for them."""
    return feed.file_reconciliation(common.deliveries(spark, tables_dir),
                                    read_raw_lines(spark, tables_dir))


# DuckDB SQL stating what the queries above return.
_PARSED = r"""
n AS (SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM src),
m AS (SELECT *, string_split(replace(file_name, '.csv', ''), '-') AS parts FROM n
      WHERE regexp_matches(file_name, '^Shop-.*-.*\.csv$')),
q AS (SELECT *,
        CASE WHEN regexp_matches(parts[2], '^[0-9]+$') THEN TRY_CAST(parts[2] AS INTEGER) END AS shop0,
        CASE WHEN regexp_matches(parts[3], '^[0-9]{8}$') AND regexp_matches(parts[4], '^[0-9]{1,2}$')
                  AND TRY_CAST(parts[4] AS INTEGER) <= 23
             THEN try_strptime(parts[3], '%Y%m%d') + to_hours(TRY_CAST(parts[4] AS INTEGER)) END AS ts0
      FROM m),
parsed AS (SELECT *, CASE WHEN shop0 IS NOT NULL AND ts0 IS NOT NULL THEN shop0 END AS shop,
                     CASE WHEN shop0 IS NOT NULL AND ts0 IS NOT NULL THEN ts0 END AS hour_ts,
                     coalesce(shop0 IS NOT NULL AND ts0 IS NOT NULL, false) AS is_valid FROM q)"""

_PATH_FACTS = f"""src AS (SELECT path, arg_max(length, delivery_id) AS latest_length,
                   arg_min(arrived_at, delivery_id) AS first_arrived_at FROM deliveries GROUP BY path),
{_PARSED}"""

_USABLE = f"""{_PATH_FACTS},
usable AS (SELECT * FROM parsed WHERE is_valid AND latest_length > 0)"""

FEED_MANIFEST_SQL = f"""WITH src AS (SELECT DISTINCT path FROM deliveries), {_PARSED}
SELECT path, file_name, shop, hour_ts, is_valid FROM parsed"""

FEED_HOURLY_BATCHES_SQL = f"""WITH {_USABLE}
SELECT hour_ts, count(*) AS n_files, count(DISTINCT shop) AS n_shops_seen,
       (SELECT count(*) FROM shops) AS expected,
       count(DISTINCT CASE WHEN shop IN (SELECT shop_id FROM shops) THEN shop END)
         = (SELECT count(*) FROM shops) AS is_complete
FROM usable GROUP BY hour_ts"""

MISSING_SHOP_HOURS_SQL = f"""WITH {_USABLE},
hours AS (SELECT unnest(generate_series((SELECT min(hour_ts) FROM usable),
                                        (SELECT max(hour_ts) FROM usable), INTERVAL 1 HOUR)) AS hour_ts)
SELECT s.shop_id, h.hour_ts FROM shops s CROSS JOIN hours h
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.shop = s.shop_id AND u.hour_ts = h.hour_ts)"""

DELIVERY_LAG_BY_SHOP_MONTH_SQL = f"""WITH {_PATH_FACTS},
l AS (SELECT shop, strftime(hour_ts, '%Y%m') AS month,
             (epoch_us(first_arrived_at) - epoch_us(hour_ts + INTERVAL 1 HOUR)) / 3.6e9 AS lag
      FROM parsed WHERE is_valid)
SELECT shop, month, count(*) AS n_files, avg(lag) AS mean_lag_hours, max(lag) AS max_lag_hours,
       count(*) FILTER (WHERE lag > 24) AS n_late
FROM l GROUP BY shop, month"""

SHOP_ACTIVITY_SPAN_SQL = f"""WITH {_USABLE}
SELECT s.shop_id, min(u.hour_ts) AS first_hour, max(u.hour_ts) AS last_hour,
       count(DISTINCT u.hour_ts) AS n_hours, count(DISTINCT u.hour_ts::DATE) AS n_days
FROM shops s LEFT JOIN usable u ON u.shop = s.shop_id GROUP BY s.shop_id"""

LATE_DELIVERIES_SQL = f"""WITH src AS (SELECT * FROM deliveries), {_PARSED}
SELECT delivery_id, path, shop, hour_ts, arrived_at, lag_hours FROM (
  SELECT *, (epoch_us(arrived_at) - epoch_us(hour_ts + INTERVAL 1 HOUR)) / 3.6e9 AS lag_hours
  FROM parsed WHERE is_valid) WHERE lag_hours > 24"""

REDELIVERED_PATHS_SQL = """
SELECT path, count(*) AS n_arrivals, min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived,
       min(length) = max(length) AS same_length, min(modified_at) = max(modified_at) AS same_modified
FROM deliveries GROUP BY path HAVING count(*) >= 2"""

ORPHAN_PARTIAL_COPIES_SQL = """
WITH p AS (SELECT delivery_id, path, length, arrived_at, substr(path, 1, length(path) - 4) AS final
           FROM deliveries WHERE suffix(path, '.tmp')),
j AS (SELECT p.delivery_id, p.path, p.length, f.arrived_at AS farr, f.length AS flen, f.delivery_id AS fid
      FROM p LEFT JOIN deliveries f ON f.path = p.final AND f.arrived_at >= p.arrived_at),
g AS (SELECT delivery_id, path, length, min(farr) AS final_arrived,
             arg_min(flen, (farr, fid)) AS final_len FROM j GROUP BY ALL)
SELECT delivery_id, path, length, final_arrived,
       CASE WHEN final_arrived IS NULL THEN 'orphan' WHEN final_len < length THEN 'short'
            ELSE 'replaced' END AS status FROM g"""

FILE_RECONCILIATION_SQL = """
WITH d AS (SELECT path, arg_max(length, delivery_id) AS length FROM deliveries
           WHERE suffix(path, '.csv') GROUP BY path),
c AS (SELECT input_file, count(*) AS n FROM order_lines GROUP BY input_file),
j AS (SELECT coalesce(d.path, c.input_file) AS path, d.path AS dpath, d.length, coalesce(c.n, 0) AS n_lines
      FROM d FULL OUTER JOIN c ON d.path = c.input_file)
SELECT path, length, n_lines,
       CASE WHEN dpath IS NULL THEN 'undelivered' WHEN length = 0 THEN 'empty'
            WHEN n_lines = 0 AND length = 53 THEN 'header_only' WHEN n_lines = 0 THEN 'no_lines'
            ELSE 'loaded' END AS status FROM j"""

SHOP_OUTAGES_SQL = f"""WITH {common.ENRICHED_LINES_CTE}, {_USABLE},
missing AS ({MISSING_SHOP_HOURS_SQL}),
usual AS (SELECT u.shop, hour(u.hour_ts) AS h, sum(l.RevenueExact) AS r
          FROM usable u JOIN lines l ON l.input_file = u.path GROUP BY ALL),
dates AS (SELECT shop, count(DISTINCT hour_ts::DATE) AS n FROM usable GROUP BY shop),
runs AS (SELECT *, hour_ts - to_hours(row_number() OVER (PARTITION BY shop_id ORDER BY hour_ts)) AS run FROM missing)
SELECT shop_id, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour, count(*) AS n_hours,
       coalesce(sum(r)::DOUBLE / any_value(n), 0) AS expected_revenue
FROM runs LEFT JOIN usual ON shop_id = shop AND hour(hour_ts) = h LEFT JOIN dates d ON shop_id = d.shop
GROUP BY shop_id, run"""
