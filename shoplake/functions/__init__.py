"""Column expressions shared by the operators: batch ids, text, money, bands, keys."""

from shoplake.functions.batch import batch_number, is_valid_batch_id
from shoplake.functions.bands import age_group, discount_band, inventory_risk, sentiment_label
from shoplake.functions.keys import review_id, sales_line_id, utc_timestamp_text, utc_date
from shoplake.functions.money import (
    discount_pct,
    exact_sum,
    gross_margin_proxy,
    net_unit_price,
    round2,
    safe_ratio,
)
from shoplake.functions.text import (
    blank_to_default,
    category_label,
    full_name,
    optional_column,
    parse_iso_instant,
    parse_ymd_date,
    title_case,
)

__all__ = [
    "age_group",
    "batch_number",
    "blank_to_default",
    "category_label",
    "discount_band",
    "discount_pct",
    "exact_sum",
    "full_name",
    "gross_margin_proxy",
    "inventory_risk",
    "is_valid_batch_id",
    "net_unit_price",
    "optional_column",
    "parse_iso_instant",
    "parse_ymd_date",
    "review_id",
    "round2",
    "safe_ratio",
    "sales_line_id",
    "sentiment_label",
    "title_case",
    "utc_date",
    "utc_timestamp_text",
]
