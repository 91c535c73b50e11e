"""Column expressions shared by the operators."""

from tillroll.functions.batch import batch_id_from_path
from tillroll.functions.numbers import money_sum, ratio_half_up, round_half_up
from tillroll.functions.text import full_match, strip_controls, strip_number_text

__all__ = [
    "batch_id_from_path",
    "full_match",
    "money_sum",
    "ratio_half_up",
    "round_half_up",
    "strip_controls",
    "strip_number_text",
]
