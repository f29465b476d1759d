"""Feed monitoring over the landing directory's arrival log (``deliveries``).

The log has one row per arrival of a file: re-deliveries of the same path,
partial ``.tmp`` copies, empty and header-only files and stray names all
appear. These operators turn it into a manifest of shop files and answer
completeness and lateness questions.

Per-path facts (latest length, first arrival) come from one aggregate keyed by
path; per-hour and per-shop facts from aggregates over that. The roster of
shops is joined only after the log has been reduced to distinct
(shop, hour) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.cells import exact_revenue
from tillroll.functions.names import (base_name, is_shop_file, lag_hours,
                                      parse_shop_file_name)
from tillroll.session import shared_dir

LATE_AFTER_HOURS = 24


def path_facts(deliveries: DataFrame) -> DataFrame:
    """One row per path: latest length (highest delivery_id) and first arrival."""
    return deliveries.groupBy("path").agg(
        F.max_by("length", "delivery_id").alias("latest_length"),
        F.min_by("arrived_at", "delivery_id").alias("first_arrived_at"),
        F.count("*").alias("n_arrivals"))


def with_parsed_names(df: DataFrame) -> DataFrame:
    """Rows whose ``path`` names a shop file, with the name and what it tells."""
    named = df.withColumn("file_name", base_name("path"))
    return named.where(is_shop_file(F.col("file_name"))).withColumns(
        parse_shop_file_name(F.col("file_name")))


def feed_manifest(deliveries: DataFrame, ordered: bool = True) -> DataFrame:
    """Distinct delivered shop files with parsed shop and hour, invalid names marked."""
    manifest = with_parsed_names(deliveries.select("path").distinct()).select(
        "path", "file_name", "shop", "hour_ts", "is_valid")
    if ordered:
        manifest = manifest.orderBy(F.col("hour_ts").asc_nulls_last(),
                                    F.col("shop").asc_nulls_last(), "path")
    return manifest


def usable_files(deliveries: DataFrame) -> DataFrame:
    """Valid shop files whose latest delivery is not empty (header-only counts)."""
    return (with_parsed_names(path_facts(deliveries))
            .where(F.col("is_valid") & (F.col("latest_length") > 0))
            .select("path", "file_name", "shop", "hour_ts", "latest_length",
                    "first_arrived_at"))


def _roster_ids(shops: DataFrame) -> DataFrame:
    return shops.select(F.col("shop_id").alias("_roster_id")).distinct()


def feed_hourly_batches(deliveries: DataFrame, shops: DataFrame) -> DataFrame:
    """Files per hour and whether every roster shop delivered in that hour."""
    files = usable_files(deliveries)
    roster = _roster_ids(shops)
    tagged = files.join(roster, files.shop == roster._roster_id, "left")
    expected = shops.select(F.count("*")).scalar()
    per_hour = tagged.groupBy("hour_ts").agg(
        F.count("*").alias("n_files"),
        F.count_distinct("shop").alias("n_shops_seen"),
        F.count_distinct("_roster_id").alias("_roster_seen"))
    return per_hour.select(
        "hour_ts", "n_files", "n_shops_seen", expected.alias("expected"),
        (F.col("_roster_seen") == expected).alias("is_complete"))


def missing_runs(files: DataFrame, shops: DataFrame) -> DataFrame:
    """Unbroken runs of hours of the feed's span with no usable file of a roster shop.

    ``files`` are the feed's usable files. Returns ``shop_id``, ``gap_start`` and
    ``gap_end``, both missing. Built from the gaps between each shop's delivered hours
    (a window over one row per delivered shop-hour), so the work is proportional to the
    hours delivered plus the hours missing, never to a full shop x hour grid.
    """
    span = files.select(F.min("hour_ts").alias("s"), F.max("hour_ts").alias("e"))
    start, end = span.select("s").scalar(), span.select("e").scalar()
    one_hour = F.expr("INTERVAL 1 HOUR")
    roster = _roster_ids(shops)
    present = (files.select("shop", "hour_ts").distinct()
               .join(roster, F.col("shop") == roster._roster_id, "inner")
               .select(F.col("_roster_id").alias("shop_id"), "hour_ts"))
    w = Window.partitionBy("shop_id").orderBy("hour_ts")
    prev = F.lag("hour_ts").over(w)
    nxt = F.lead("hour_ts").over(w)
    gaps = present.select(
        "shop_id",
        F.coalesce(prev + one_hour, start).alias("gap_start"),
        (F.col("hour_ts") - one_hour).alias("gap_end"),
        F.when(nxt.isNull(), F.col("hour_ts") + one_hour).alias("tail_start"))
    inner_gaps = gaps.select("shop_id", "gap_start", "gap_end")
    tails = gaps.where(F.col("tail_start").isNotNull()).select(
        "shop_id", F.col("tail_start").alias("gap_start"), end.alias("gap_end"))
    silent = (roster.join(present.select("shop_id").distinct(),
                          roster._roster_id == F.col("shop_id"), "left_anti")
              .select(F.col("_roster_id").alias("shop_id"), start.alias("gap_start"),
                      end.alias("gap_end")))
    all_gaps = inner_gaps.unionByName(tails).unionByName(silent)
    return (all_gaps.where(F.col("gap_start") <= F.col("gap_end"))
            .withColumn("shop_id", F.col("shop_id").cast("long")))


def _hours():
    return F.explode(F.sequence("gap_start", "gap_end", F.expr("INTERVAL 1 HOUR")))


def missing_shop_hours(deliveries: DataFrame, shops: DataFrame) -> DataFrame:
    """Every (roster shop, hour) of the feed's span with no usable file."""
    return missing_runs(usable_files(deliveries), shops).select("shop_id", _hours().alias("hour_ts"))


def shop_outages(deliveries: DataFrame, shops: DataFrame, lines: DataFrame) -> DataFrame:
    """Each unbroken run of missing hours of a shop, with the revenue to expect from it.

    A missing hour is worth what the shop's files for that hour of day hold, divided
    by the number of dates on which it delivered anything: quiet hours lower it, days
    days without files do not. A shop that never delivered is expected to sell nothing.

    Names are parsed once for each file: the usable files are checkpointed, as several
    branches read them, and joined null-safely, because Spark carries what it knows of
    one side of a plain equality to the other and would check the names on every line.
    """
    shared_dir(lines.sparkSession)   # makes sure a checkpoint folder is set
    files = usable_files(deliveries).select("path", "shop", "hour_ts").checkpoint()
    per_file = lines.groupBy("input_file").agg(F.sum(exact_revenue()).alias("_rev"))
    usual = (files.join(per_file, F.col("path").eqNullSafe(F.col("input_file"))).groupBy("shop", F.hour("hour_ts").alias("_hour"))
             .agg(F.sum("_rev").alias("_rev")))
    dates = files.groupBy("shop").agg(F.count_distinct(F.to_date("hour_ts")).alias("_dates"))
    missing = (missing_runs(files, shops).withColumn("_ts", _hours())
               .withColumn("_hour", F.hour("_ts")).withColumnRenamed("shop_id", "shop"))
    runs = (missing.join(usual, ["shop", "_hour"], "left").groupBy("shop", "gap_start", "gap_end")
            .agg(F.count("*").alias("n_hours"), F.sum("_rev").alias("_rev")).join(dates, "shop", "left"))
    expected = F.col("_rev").cast("double") / F.col("_dates")
    return runs.select(F.col("shop").alias("shop_id"), F.col("gap_start").alias("first_hour"),
                       F.col("gap_end").alias("last_hour"), "n_hours",
                       F.coalesce(expected, F.lit(0.0)).alias("expected_revenue"))




def delivery_lag_by_shop_month(deliveries: DataFrame) -> DataFrame:
    """Mean and worst lag of each shop's files per month, and how many were late."""
    first = with_parsed_names(path_facts(deliveries)).where("is_valid")
    lag = lag_hours(F.col("first_arrived_at"), F.col("hour_ts"))
    return (first.withColumn("_lag", lag)
            .groupBy("shop", F.date_format("hour_ts", "yyyyMM").alias("month"))
            .agg(F.count("*").alias("n_files"), F.avg("_lag").alias("mean_lag_hours"),
                 F.max("_lag").alias("max_lag_hours"),
                 F.count(F.when(F.col("_lag") > LATE_AFTER_HOURS, True)).alias("n_late")))


def shop_activity_span(deliveries: DataFrame, shops: DataFrame) -> DataFrame:
    """First and last delivered hour of every roster shop, with hours and days covered."""
    per_shop = usable_files(deliveries).groupBy("shop").agg(
        F.min("hour_ts").alias("first_hour"), F.max("hour_ts").alias("last_hour"),
        F.count_distinct("hour_ts").alias("n_hours"),
        F.count_distinct(F.to_date("hour_ts")).alias("n_days"))
    roster = shops.select("shop_id")
    joined = roster.join(per_shop, roster.shop_id == per_shop.shop, "left")
    return joined.select("shop_id", "first_hour", "last_hour",
                         F.coalesce("n_hours", F.lit(0)).alias("n_hours"),
                         F.coalesce("n_days", F.lit(0)).alias("n_days"))


def late_deliveries(deliveries: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Every arrival of a valid shop file more than a day after its hour ended.

    Row-local (no aggregation), so the same function serves batch and stream.
    """
    parsed = with_parsed_names(deliveries).where("is_valid")
    return (parsed.withColumn("lag_hours", lag_hours(F.col("arrived_at"), F.col("hour_ts")))
            .where(F.col("lag_hours") > late_after_hours)
            .select("delivery_id", "path", "shop", "hour_ts", "arrived_at", "lag_hours"))


def redelivered_paths(deliveries: DataFrame) -> DataFrame:
    """Paths that arrived more than once, with first/last arrival and changes."""
    return (deliveries.groupBy("path")
            .agg(F.count("*").alias("n_arrivals"),
                 F.min("arrived_at").alias("first_arrived"),
                 F.max("arrived_at").alias("last_arrived"),
                 (F.min("length") == F.max("length")).alias("same_length"),
                 (F.min("modified_at") == F.max("modified_at")).alias("same_modified"))
            .where(F.col("n_arrivals") >= 2))


def orphan_partial_copies(deliveries: DataFrame) -> DataFrame:
    """Partial ``.tmp`` arrivals and whether their final file followed, complete.

    The final file's arrivals are joined by path (an equi-join), then the
    earliest arrival at or after the partial copy is kept.
    """
    partial = (deliveries.where(F.col("path").endswith(".tmp"))
               .select("delivery_id", "path", "length", "arrived_at",
                       F.expr("substring(path, 1, length(path) - 4)").alias("_final")))
    finals = deliveries.select(F.col("path").alias("_fpath"),
                               F.col("arrived_at").alias("_farr"),
                               F.col("length").alias("_flen"),
                               F.col("delivery_id").alias("_fid"))
    joined = partial.join(finals, (partial._final == finals._fpath)
                          & (finals._farr >= partial.arrived_at), "left")
    first = joined.groupBy("delivery_id", "path", "length").agg(
        F.min("_farr").alias("final_arrived"),
        F.min_by("_flen", F.struct("_farr", "_fid")).alias("_final_len"))
    status = (F.when(F.col("final_arrived").isNull(), "orphan")
              .when(F.col("_final_len") < F.col("length"), "short")
              .otherwise("replaced"))
    return first.select("delivery_id", "path", "length", "final_arrived", status.alias("status"))


def file_reconciliation(deliveries: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Classify every delivered CSV and every stored file against its lines."""
    delivered = (deliveries.where(F.col("path").endswith(".csv"))
                 .groupBy("path").agg(F.max_by("length", "delivery_id").alias("length")))
    counts = raw_lines.groupBy(F.col("input_file").alias("_file")).agg(
        F.count("*").alias("_n"))
    joined = delivered.join(counts, delivered.path == counts._file, "full_outer")
    n_lines = F.coalesce("_n", F.lit(0))
    status = (F.when(F.col("path").isNull(), "undelivered")
              .when(F.col("length") == 0, "empty")
              .when((n_lines == 0) & (F.col("length") == 53), "header_only")
              .when(n_lines == 0, "no_lines")
              .otherwise("loaded"))
    return joined.select(F.coalesce("path", "_file").alias("path"), "length",
                         n_lines.alias("n_lines"), status.alias("status"))
