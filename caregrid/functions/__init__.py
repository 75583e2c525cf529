"""Reusable column expressions."""

from caregrid.functions import columns, ranking

__all__ = ["columns", "ranking"]
