"""Column expressions used by the builders.

Every rule exists as Spark SQL text (``*_sql`` functions, composable into
one ``selectExpr``) and as a ``Column`` over a named column.  All of them are
native Spark expressions that run inside whole-stage code generation; none
evaluates Python per row.
"""

from landfall.functions.dates import (
    lenient_date,
    lenient_date_sql,
    sas_date,
    sas_date_from_days_sql,
    sas_date_sql,
)
from landfall.functions.numbers import (
    to_code,
    to_code_sql,
    to_float,
    to_float_sql,
    to_int,
    to_int_sql,
)
from landfall.functions.sqlexpr import ident, literal, raw_literal
from landfall.functions.text import (
    blank_to_null,
    blank_to_null_sql,
    delete_apostrophes_sql,
    split_first_comma_sql,
    split_last_comma_sql,
    strip_space,
    strip_space_sql,
    unquote,
    unquote_sql,
)

__all__ = [
    "ident",
    "literal",
    "raw_literal",
    "to_int",
    "to_int_sql",
    "to_code",
    "to_code_sql",
    "to_float",
    "to_float_sql",
    "sas_date",
    "sas_date_sql",
    "sas_date_from_days_sql",
    "lenient_date",
    "lenient_date_sql",
    "strip_space",
    "strip_space_sql",
    "delete_apostrophes_sql",
    "unquote",
    "unquote_sql",
    "blank_to_null",
    "blank_to_null_sql",
    "split_first_comma_sql",
    "split_last_comma_sql",
]
