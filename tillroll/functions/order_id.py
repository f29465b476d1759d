"""Decoding of order ids.

An order id is the hour the order was opened (``yyyyMMddHH``), the shop number
(at least three digits, longer for shops 1000 and up) and a three-digit
sequence. ``2021010107002013`` is 2021-01-01 07:00, shop 2, sequence 13.
Test orders such as ``TEST-01234567`` do not decode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import _as_col


def _decodable(oid: Column) -> Column:
    return oid.rlike(r"^[0-9]{16,}\z")


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30).otherwise(31))


def wall_clock_hour(date_text: Column, hour_text: Column) -> Column:
    """``yyyyMMdd`` text plus an hour of day as a zone-less timestamp.

    Null unless the date is a real calendar date and the hour is 0-23. The
    date is checked with integer arithmetic (month 1-12, day within the
    month's length, leap years included) rather than a date-format parser,
    which is several times cheaper per row, and the timestamp is the date
    plus an hour interval, so it does not depend on the session time zone.
    """
    digits = date_text.rlike(r"^[0-9]{8}\z")
    return _hour_from_parts(digits, F.substring(date_text, 1, 4).try_cast("int"),
                            F.substring(date_text, 5, 2).try_cast("int"),
                            F.substring(date_text, 7, 2).try_cast("int"),
                            hour_text.try_cast("int"))


def _hour_from_parts(ok: Column, year: Column, month: Column, day: Column,
                     hour: Column) -> Column:
    valid = (ok & (year >= 1) & month.between(1, 12) & (day >= 1)
             & (day <= _days_in_month(year, month)) & hour.between(0, 23))
    return F.when(valid, F.make_date(year, month, day).cast("timestamp_ntz")
                  + F.make_dt_interval(F.lit(0), hour))


def order_ts(oid="OrderID") -> Column:
    """The hour an order was opened, as timestamp_ntz; null if not decodable."""
    c = _as_col(oid)
    return F.when(_decodable(c),
                  wall_clock_hour(F.substring(c, 1, 8), F.substring(c, 9, 2)))


def order_shop(oid="OrderID") -> Column:
    """The shop number encoded in the id (leading zeros dropped)."""
    c = _as_col(oid)
    middle = c.substr(F.lit(11), F.length(c) - 13)
    return F.when(_decodable(c), middle.try_cast("int"))


def order_seq(oid="OrderID") -> Column:
    """The three-digit sequence at the end of the id."""
    c = _as_col(oid)
    return F.when(_decodable(c), F.substring(c, -3, 3).try_cast("int"))


def decode_columns(oid="OrderID") -> dict[str, Column]:
    """The three decoded parts, for ``withColumns``."""
    return {"order_ts": order_ts(oid), "order_shop": order_shop(oid),
            "order_seq": order_seq(oid)}


def with_decoded(df: DataFrame, oid: str = "OrderID") -> DataFrame:
    """Add ``order_ts``, ``order_shop`` and ``order_seq`` decoded from ``oid``.

    Same values as ``decode_columns``, computed in two projections so the id
    is matched once and each date part is read once per row.
    """
    c = F.col(oid)
    # The parts are not guarded by the match: a filter on order_ts is pushed
    # below these projections with the parts inlined, and unguarded parts keep
    # that pushed filter to a single pattern match per row.
    parts = df.withColumns({
        "_ok": _decodable(c),
        "_y": F.substring(c, 1, 4).try_cast("int"),
        "_m": F.substring(c, 5, 2).try_cast("int"),
        "_d": F.substring(c, 7, 2).try_cast("int"),
        "_h": F.substring(c, 9, 2).try_cast("int"),
    })
    decoded = parts.withColumns({
        "order_ts": _hour_from_parts(F.col("_ok"), F.col("_y"), F.col("_m"), F.col("_d"),
                                     F.col("_h")),
        "order_shop": F.when(F.col("_ok"), c.substr(F.lit(11), F.length(c) - 13).try_cast("int")),
        "order_seq": F.when(F.col("_ok"), F.substring(c, -3, 3).try_cast("int")),
    })
    return decoded.drop("_ok", "_y", "_m", "_d", "_h")
