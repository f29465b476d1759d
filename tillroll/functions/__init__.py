"""Column expressions shared by batch and streaming jobs."""

from tillroll.functions.cells import (exact_gross, exact_revenue, integer_cell,
                                      number_cell, sum_exact)
from tillroll.functions.names import (base_name, is_shop_file, lag_hours,
                                      parse_shop_file_name, shop_id_from_name)
from tillroll.functions.order_id import (decode_columns, order_seq, order_shop,
                                         order_ts, wall_clock_hour)

__all__ = [
    "exact_gross", "exact_revenue", "integer_cell", "number_cell",
    "sum_exact", "base_name", "is_shop_file", "lag_hours", "parse_shop_file_name",
    "shop_id_from_name", "decode_columns", "order_seq", "order_shop", "order_ts",
    "wall_clock_hour",
]
