"""Column expressions shared by the cleaning jobs."""

from palletrec.functions.text import (
    clean_name,
    clean_text,
    digits_number,
    digits_text,
    key_part,
    pad_left,
    plain_number,
    reference_bill,
    reference_location,
    strip_order_prefix,
    whole_number_text,
)
from palletrec.functions.dates import parse_mixed_date, serial_to_date

__all__ = [
    "clean_name",
    "clean_text",
    "digits_number",
    "digits_text",
    "key_part",
    "pad_left",
    "parse_mixed_date",
    "plain_number",
    "reference_bill",
    "reference_location",
    "serial_to_date",
    "strip_order_prefix",
    "whole_number_text",
]
