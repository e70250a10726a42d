"""Reusable DataFrame operators."""
from cadenza.operators.ranking import bounded, rank_all, top_k, top_per_group

__all__ = ["bounded", "rank_all", "top_k", "top_per_group"]
