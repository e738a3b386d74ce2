"""Deterministic rounding of reported statistics."""

_GUARD_DIGITS = 6


def round_half_even_sql(expr: str, decimals: int) -> str:
    """Return SQL that rounds a double expression half to even.

    Floating-point error depends on the order in which tasks sum their values. Rounding with guard digits first
    removes that error, so an exact tie, such as 3/32 at four decimal places, always rounds the same way.
    """
    return f"bround(bround({expr}, {decimals + _GUARD_DIGITS}), {decimals})"
