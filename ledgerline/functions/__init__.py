"""Column expressions used by the reports."""

from ledgerline.functions.display import format_date, format_key, format_line, trim_decimal
from ledgerline.functions.money import discounted_price
from ledgerline.functions.requests import encode_request, with_decoded_request

__all__ = [
    "discounted_price",
    "encode_request",
    "format_date",
    "format_key",
    "format_line",
    "trim_decimal",
    "with_decoded_request",
]
