"""Column expressions shared by the loader and the analytics."""

from actlake.functions.localtime import (
    DEFAULT_ZONE,
    local_calendar,
    local_date,
    local_hour,
    local_month_text,
    utc_to_local,
)
from actlake.functions.text import brand_key, is_valid_period

__all__ = [
    "DEFAULT_ZONE",
    "brand_key",
    "is_valid_period",
    "local_calendar",
    "local_date",
    "local_hour",
    "local_month_text",
    "utc_to_local",
]
