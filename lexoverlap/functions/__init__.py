"""Column expressions shared by operators and jobs."""

from lexoverlap.functions.text import (
    DELIMITERS,
    TOKEN_PATTERN,
    has_token,
    token_count,
    tokens,
)
from lexoverlap.functions.time import utc_day, utc_hour

__all__ = [
    "DELIMITERS",
    "TOKEN_PATTERN",
    "has_token",
    "token_count",
    "tokens",
    "utc_day",
    "utc_hour",
]
