"""Column-level helpers shared by every layer."""

from starload.functions.names import normalize_name, normalized_name_expr
from starload.functions.keys import member_encoding, surrogate_key
from starload.functions.money import exact_sum
from starload.functions.json import json_kind, envelope_problem

__all__ = [
    "normalize_name",
    "normalized_name_expr",
    "member_encoding",
    "surrogate_key",
    "exact_sum",
    "json_kind",
    "envelope_problem",
]
