"""Column expressions shared by the operators: rounding, money, calendar and lookups."""

from scoopline.functions.rounding import round_half_even
from scoopline.functions.money import money, money_mean, money_sum

__all__ = ["round_half_even", "money", "money_mean", "money_sum"]
