"""Reusable column expressions built only from Spark's built-in functions."""

from shelfcast.functions.columns import (
    event_key, nan_to_null, norm_text, round_half_up, safe_div, split_list,
)
