"""Column-level helpers: missing values and scalar expressions."""

from podium.functions.expressions import (
    add_columns,
    case_indicator,
    concat_label,
    count_where,
    ratio,
    round_half_up,
)
from podium.functions.missing import (
    MISSING_TOKENS,
    is_missing,
    normalize_missing,
    normalized_column,
)

__all__ = [
    "MISSING_TOKENS",
    "add_columns",
    "case_indicator",
    "concat_label",
    "count_where",
    "is_missing",
    "normalize_missing",
    "normalized_column",
    "ratio",
    "round_half_up",
]
