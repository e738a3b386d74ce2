"""Blank detection and strict type parsing for string cells read from flat files.

Both use regular expressions, because Spark's cast is too lenient (it accepts ``1d``, ``0x1p3`` and ``nan``) and
its ``trim`` does not strip tabs or non-breaking spaces.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.quoting import identifier

# Possessive quantifiers prevent backtracking, which keeps matching linear in the length of the cell.
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_NUMBER_PATTERN = rf"\A{_WHITESPACE_PATTERN}([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+){_WHITESPACE_PATTERN}\z"
# Fast path for the common format, which needs no trimming and cannot overflow a double.
_PLAIN_NUMBER_PATTERN = r"\A-?+[0-9]{1,20}+(?:\.[0-9]++)?+\z"


def is_non_blank_sql(expr: str) -> str:
    """Return the SQL equivalent of :func:`is_non_blank` for a string expression."""
    return rf"coalesce({expr} RLIKE r'\P{{IsWhite_Space}}', false)"


def to_number_sql(expr: str) -> str:
    """Return the SQL equivalent of :func:`to_number` for a string expression."""
    parsed = f"double(regexp_extract({expr}, r'{_NUMBER_PATTERN}', 1))"
    return f"""CASE WHEN {expr} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN double({expr})
                    WHEN {expr} RLIKE r'{_NUMBER_PATTERN}' THEN if(abs({parsed}) < double('inf'), {parsed}, NULL) END"""


def cell_array_sql(col_names: Sequence[str]) -> str:
    """Return SQL that combines the given columns into an array of strings."""
    return f"array({', '.join(f'string({identifier(col_name)})' for col_name in col_names)})"


def is_non_blank(col_name: str) -> Column:
    """Return true unless the value is null, empty or only Unicode whitespace. The result is never null."""
    return F.expr(is_non_blank_sql(f"string({identifier(col_name)})"))


def blank_to_null(col_name: str) -> Column:
    """Replace blank values with null, leaving other values unchanged."""
    return F.when(is_non_blank(col_name), F.col(identifier(col_name)))


def to_number(col_name: str) -> Column:
    """Parse a finite number in decimal or scientific notation as a double, returning null for anything else."""
    return F.expr(to_number_sql(f"string({identifier(col_name)})"))


def to_binary_label(col_name: str) -> Column:
    """Parse any numeric representation of 0 or 1 as an integer, returning null for anything else."""
    position = F.array_position(F.expr("array(0D, 1D)"), to_number(col_name))
    return F.get(F.expr("array(NULL, 0, 1)"), position.cast("int"))


def to_date(col_name: str) -> Column:
    """Parse a valid date in strict yyyy-mm-dd format, returning null for anything else."""
    string_col = F.col(identifier(col_name)).cast("string")
    return F.when(
        string_col.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        string_col.try_cast("date"),
    )
