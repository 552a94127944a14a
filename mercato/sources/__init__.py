"""Readers for the raw extracts and the landed REST responses."""

from mercato.sources.raw import EXTRACTS, read_csv_extract, read_extract
from mercato.sources.api import (api_responses, currency_rate_rows, holiday_rows,
                                 weather_rows)

__all__ = ["EXTRACTS", "read_csv_extract", "read_extract", "api_responses",
           "currency_rate_rows", "holiday_rows", "weather_rows"]
