"""SQL expressions for equal-width binning, with zero-based bin indices."""


def left_closed_bin_sql(value: str, low: str, high: str, num_bins: int) -> str:
    """Return SQL for a left-closed histogram bin index. The last bin also includes the maximum.

    If ``low`` equals ``high``, all values map to bin 0, including nulls.
    """
    index = f"floor(try_divide({value} - {low}, ({high} - {low}) / {num_bins:d}))"
    return f"CASE WHEN {low} = {high} THEN 0 WHEN {value} IS NOT NULL THEN int(least({index}, {num_bins - 1:d})) END"


def right_closed_bin_sql(value: str, low: str, high: str, num_bins: int) -> str:
    """Return SQL for a right-closed feature bin index. The first bin also includes the minimum.

    Edge comparisons avoid division, so decimals are binned exactly. A zero-width range maps to the middle bin.
    """
    edge_checks = (
        f"int(({value} - {low}) * {num_bins:d} > ({high} - {low}) * {i})"
        for i in range(1, num_bins + 1)
    )
    return f"if({value} = {low} AND {value} = {high}, {(num_bins - 1) // 2:d}, {' + '.join(edge_checks)})"
