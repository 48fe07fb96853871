"""Column expressions shared by the operators."""

from ferry.functions.backoff import backoff_interval
from ferry.functions.keyset import after_cursor, at_or_before_cursor, quoted, typed_lit
from ferry.functions.text import error_pattern, is_canonical_key, loose_key

__all__ = [
    "after_cursor",
    "at_or_before_cursor",
    "backoff_interval",
    "error_pattern",
    "is_canonical_key",
    "loose_key",
    "quoted",
    "typed_lit",
]
