"""Quoting and escaping of identifiers and literals in Spark SQL expressions."""

from datetime import date, datetime


def identifier(name: str) -> str:
    """Quote a column name. Names read from files may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | float | date | datetime | None) -> str:
    """Format a value as a SQL string, double, date, ``TIMESTAMP_NTZ`` or ``NULL`` literal."""
    if value is None:
        return "NULL"
    if isinstance(value, float | int):
        return f"double('{float(value)!r}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
