"""Column expressions (built-in Spark functions only) shared by the operators."""

from fundwise.functions.parse import (
    amount_out_of_range,
    iso_timestamp,
    null_sentinel,
    parse_amount,
    truncate_text,
)

__all__ = ["amount_out_of_range", "iso_timestamp", "null_sentinel", "parse_amount", "truncate_text"]
