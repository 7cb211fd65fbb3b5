"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from panelcraft.functions.periods import (
    month_label,
    month_of,
    quarter_label,
    quarter_of,
    quarter_of_month,
    quarter_ordinal,
    year_of,
)
from panelcraft.functions.values import (
    clean_name,
    label_key,
    normalized_code,
    plain_number,
    safe_ratio,
    sign_case,
)

__all__ = [
    "clean_name",
    "label_key",
    "month_label",
    "month_of",
    "normalized_code",
    "plain_number",
    "quarter_label",
    "quarter_of",
    "quarter_of_month",
    "quarter_ordinal",
    "safe_ratio",
    "sign_case",
    "year_of",
]
