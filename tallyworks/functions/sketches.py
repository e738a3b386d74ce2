"""SQL expressions for mergeable, deterministic approximate distinct counts."""

# 2^14 registers take at most 16 KB and give a standard error of about 0.8%.
_LOG2_REGISTERS = 14


def hll_sketch_sql(expr: str) -> str:
    """Return SQL that aggregates the non-null values of an integer or string expression into a HyperLogLog sketch."""
    return f"hll_sketch_agg({expr}, {_LOG2_REGISTERS})"


def hll_estimate_sql(sketch: str) -> str:
    """Return SQL that estimates the distinct count from a sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself discards
    that state, so the result is independent of row order, duplicates and partitioning.
    """
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
