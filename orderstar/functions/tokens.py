"""Whole-cell missing-value tokens."""

from __future__ import annotations

from orderstar.functions.sqltext import in_list
from orderstar.schemas import NULL_TOKENS


def null_token_sql(x: str, tokens: list[str] | None = None) -> str:
    """Null when the whole cell equals a token (case-sensitive, untrimmed)."""
    tokens = NULL_TOKENS if tokens is None else tokens
    return f"CASE WHEN {x} IN {in_list(tokens)} THEN NULL ELSE {x} END"
