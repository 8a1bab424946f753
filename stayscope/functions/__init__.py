"""Column expressions shared by the warehouse, marts and reports."""

from stayscope.functions.money import price_value, mean_money
from stayscope.functions.dates import night, is_valid_day

__all__ = ["price_value", "mean_money", "night", "is_valid_day"]
