"""Column expressions shared by the operators: path parts and strict number parsing.

All are built from Spark's own functions, so they stay inside whole-stage code
generation and never call Python per row.
"""

from rnalake.functions.parsing import parse_bigint, parse_digits, parse_int
from rnalake.functions.paths import file_name, parent_name, path_suffixes

__all__ = ["file_name", "parent_name", "path_suffixes", "parse_bigint", "parse_digits",
           "parse_int"]
