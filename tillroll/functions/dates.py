"""Date and time column functions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice times are month-first text such as 6/7/2023 9:05 or
# 06/07/2023 09:05:33: month, day, hour and minute may be one or two digits,
# the year has four digits and seconds are optional.
INVOICE_DATE_PATTERN = "M/d/yyyy H:m[:s]"
_INVOICE_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?$"


def parse_invoice_ts(c: Column | str) -> Column:
    """Invoice time text -> timestamp; any other layout or an impossible date gives null."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(_INVOICE_DATE_TEXT), F.try_to_timestamp(text, F.lit(INVOICE_DATE_PATTERN)))


def parse_invoice_date(c: Column | str) -> Column:
    """Invoice time text -> calendar date, dropping the time of day."""
    return F.to_date(parse_invoice_ts(c))


def as_of_date(as_of: str | _dt.date | None = None) -> Column:
    """The reference day as a date column; today when no day is given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date")


def lookback_start(now: Column | str, minutes: int = 5) -> Column:
    """A timestamp minus a number of minutes."""
    now_col = F.col(now) if isinstance(now, str) else now
    return now_col - F.make_dt_interval(mins=F.lit(minutes))
