"""The report job: pick a report from command-line arguments and publish it.

Modes (arguments after the mode):

* ``a K``     -- top K products by units sold, all time
* ``b K D``   -- top K products by units sold in month D (``YYYY-MM`` or ``YYYYMM``)
* ``c YEAR``  -- net revenue per product in one year
* ``d D``     -- net revenue per shop in month D

Arguments are validated before any data is read. The result is printed (first
20 rows, untruncated) and written as one ordered CSV with header to
``<results_root>/<output_dir>``, replacing what was there. The result is cached
so printing and writing do not recompute it.

Run as ``python -m tillroll.plans.report_job LANDING_DIR RESULTS_ROOT MODE ARGS...``.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame

from tillroll.operators import reports
from tillroll.sources.results import write_result_csv

ARG_COUNT = {"a": 2, "b": 3, "c": 2, "d": 2}

USAGE = """usage: MODE ARGS
  a K        top K products by units sold
  b K D      top K products by units sold in month D (YYYY-MM or YYYYMM)
  c YEAR     net revenue per product in YEAR
  d D        net revenue per shop in month D"""


@dataclass(frozen=True)
class ReportRequest:
    """A checked argument list: status 'ok', 'usage' or 'invalid'."""
    mode: str | None
    status: str
    output_dir: str | None = None
    k: int | None = None
    month: str | None = None
    year: str | None = None


def check_request(argv: list[str]) -> ReportRequest:
    """Validate a report job's arguments (mode first) without touching data."""
    argv = list(argv or [])
    mode = argv[0] if argv else None
    if mode not in ARG_COUNT or len(argv) != ARG_COUNT[mode]:
        return ReportRequest(mode, "usage")
    try:
        if mode == "a":
            k = reports.parse_k(argv[1])
            return ReportRequest(mode, "ok", f"top_k_products_{argv[1]}", k=k)
        if mode == "b":
            k = reports.parse_k(argv[1])
            ym = reports.normalize_month(argv[2], require_digits=True)
            return ReportRequest(mode, "ok", f"top_k_products_month_{ym}", k=k, month=ym)
        if mode == "c":
            year = argv[1]
            if not (year.isdigit() and year.isascii()):
                raise ValueError(f"year must be digits, got {year!r}")
            return ReportRequest(mode, "ok", f"revenue_per_product_{year}", year=year)
        ym = reports.normalize_month(argv[1], require_digits=True)
        return ReportRequest(mode, "ok", f"revenue_per_shop_{ym}", month=ym)
    except ValueError:
        return ReportRequest(mode, "invalid")


def build_report(lines: DataFrame, request: ReportRequest) -> DataFrame:
    """The report DataFrame for a checked, valid request."""
    if request.mode == "a":
        return reports.top_products(lines, request.k)
    if request.mode == "b":
        return reports.top_products_in_month(lines, request.k, request.month)
    if request.mode == "c":
        return reports.product_revenue_in_year(lines, request.year)
    return reports.shop_revenue_in_month(lines, request.month)


def run_report(load_lines: Callable[[], DataFrame], argv: list[str], results_root: str,
               output_dir: str | None = None, show: bool = True) -> DataFrame:
    """Validate, build, print and write one report; return the (cached) result.

    ``load_lines`` is called only after the arguments are valid. ``output_dir``
    overrides the default directory name (mode ``b`` leaves K out of it, so
    runs with different K share a directory unless one is given).
    """
    request = check_request(argv)
    if request.status != "ok":
        raise ValueError(f"bad report arguments {argv!r}\n{USAGE}")
    result = build_report(load_lines(), request).cache()
    if show:
        result.show(20, truncate=False)
    write_result_csv(result, f"{results_root.rstrip('/')}/{output_dir or request.output_dir}")
    return result


def main(args: list[str] | None = None) -> int:
    """Command-line entry: LANDING_DIR RESULTS_ROOT MODE ARGS..."""
    args = list(sys.argv[1:] if args is None else args)
    if len(args) < 3 or check_request(args[2:]).status != "ok":
        print(USAGE, file=sys.stderr)
        return 1
    from tillroll.operators.lines import enrich_lines
    from tillroll.session import build_session
    from tillroll.sources.lines import read_landed_csv

    landing, results_root, argv = args[0], args[1], args[2:]
    spark = build_session(app_name="tillroll-report")
    run_report(lambda: enrich_lines(read_landed_csv(spark, landing)), argv, results_root)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
