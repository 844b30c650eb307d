"""Column expressions shared by the operators."""

from staffcast.functions.keys import (
    calendar_parts,
    parse_date_key,
    parse_store_id,
    truncate_toward_zero,
)

__all__ = ["calendar_parts", "parse_date_key", "parse_store_id", "truncate_toward_zero"]
