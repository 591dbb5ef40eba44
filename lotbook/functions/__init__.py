"""Column expressions shared by the jobs."""

from lotbook.functions.dates import (
    serial_to_date, report_date, week_start, utc_date, utc_day_range, week_bounds, month_start,
)
from lotbook.functions.text import recipient_key, address_key
