"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from fleetgraph.functions.columns import (
    code_list,
    enum_value,
    has_letter,
    haversine_miles,
    is_enum,
)

__all__ = ["code_list", "enum_value", "has_letter", "haversine_miles", "is_enum"]
