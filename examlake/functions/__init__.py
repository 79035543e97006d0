"""Column expressions: parsing of delivered text, score arithmetic, decoding."""

from .decoding import decode, decode_income, decode_internet, decode_school, label_ordinal
from .parsing import (
    null_tokens_to_null,
    number_or_null,
    parse_as,
    parse_double,
    parse_integral,
    parse_text,
)
from .scores import (
    flag_selected,
    mean_difference,
    overall_mean,
    round_half_even,
    row_mean,
    score_bin,
)

__all__ = [
    "decode",
    "decode_income",
    "decode_internet",
    "decode_school",
    "flag_selected",
    "label_ordinal",
    "mean_difference",
    "null_tokens_to_null",
    "number_or_null",
    "overall_mean",
    "parse_as",
    "parse_double",
    "parse_integral",
    "parse_text",
    "round_half_even",
    "row_mean",
    "score_bin",
]
