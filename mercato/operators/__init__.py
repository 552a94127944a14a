"""Reusable DataFrame operators."""

from mercato.operators.dedup import first_per_key
from mercato.operators.keys import with_rank_key
from mercato.operators.shares import add_share, top_n

__all__ = ["first_per_key", "with_rank_key", "add_share", "top_n"]
