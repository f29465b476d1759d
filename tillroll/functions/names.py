"""File-name parsing for the landing directory.

Shop files are named ``Shop-<k>-<yyyyMMdd>-<hh>.csv``: the shop number,
possibly zero-padded, the day and the hour (one or two digits) the file
covers. Retry copies add a suffix (``...-07-retry.csv``); refund files carry no
shop number at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.cells import _as_col
from tillroll.functions.order_id import wall_clock_hour

# Listing filter: the glob Shop-*-*.csv as a regular expression.
SHOP_FILE_PATTERN = r"(?s)^Shop-.*-.*\.csv\z"


def base_name(path="input_file") -> Column:
    """The part of a path after the last '/'."""
    return F.substring_index(_as_col(path), "/", -1)


def shop_id_from_name(path="input_file") -> Column:
    """Digits k of the first ``Shop-k-`` in the file name, as text; '' if none."""
    return F.regexp_extract(base_name(path), r"Shop-([0-9]+)-", 1)


def is_shop_file(name: Column) -> Column:
    """True when the file name matches ``Shop-*-*.csv`` (case-sensitive)."""
    return name.rlike(SHOP_FILE_PATTERN)


def parse_shop_file_name(name: Column) -> dict[str, Column]:
    """Shop number and covered hour parsed from a shop file name.

    Every '.csv' is removed and the rest split on '-'. Part 2 must be decimal
    digits, parts 3 and 4 a real date ``yyyyMMdd`` and an hour of one or two
    digits 0-23; further parts are ignored. Names that do not match
    ``Shop-*-*.csv`` are never valid. Returns ``shop`` (int),
    ``hour_ts`` (timestamp_ntz) and ``is_valid``; shop and hour are null for
    names that do not parse.
    """
    parts = F.split(F.replace(name, F.lit(".csv"), F.lit("")), "-")
    shop_txt = F.try_element_at(parts, F.lit(2))
    date_txt = F.try_element_at(parts, F.lit(3))
    hour_txt = F.try_element_at(parts, F.lit(4))
    shop = F.when(shop_txt.rlike(r"^[0-9]+\z"), shop_txt.try_cast("int"))
    hour_ts = F.when(hour_txt.rlike(r"^[0-9]{1,2}\z"), wall_clock_hour(date_txt, hour_txt))
    valid = is_shop_file(name) & shop.isNotNull() & hour_ts.isNotNull()
    return {
        "shop": F.when(valid, shop),
        "hour_ts": F.when(valid, hour_ts),
        "is_valid": F.coalesce(valid, F.lit(False)),
    }


def hour_end_epoch_seconds(hour_ts: Column) -> Column:
    """Seconds since the epoch at the end of a zone-less hour read as UTC."""
    day_seconds = F.unix_date(hour_ts.cast("date")).cast("long") * 86400
    return day_seconds + F.hour(hour_ts).cast("long") * 3600 + 3600


def lag_hours(arrived_at: Column, hour_ts: Column) -> Column:
    """Hours (as a fraction) from the end of ``hour_ts`` (UTC) to ``arrived_at``."""
    return (F.unix_micros(arrived_at) - hour_end_epoch_seconds(hour_ts) * 1_000_000) / 3.6e9
