"""Chi-square tests of independence on contingency tables with any number of rows.

Pearson's statistic is computed as ``n * (sum(observed^2 / (row total * column total)) - 1)``. Empty cells add nothing
to that sum, so the dense table is never built, and each column's terms are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions import distributions
from tallyworks.functions.cells import is_non_blank_sql, to_number_sql
from tallyworks.functions.quoting import sql_literal
from tallyworks.functions.rounding import round_half_even_sql

_STATISTICS = ("chi2", "df", "p_value", "significant", "cramers_v")
# In a 2x2 table, |observed - expected| is the same for every cell and can be derived from Pearson's statistic.
# Yates' correction, which reduces that deviation by 0.5, therefore needs no second pass.
_YATES_CHI2_SQL = (
    "pow(greatest(sqrt(pearson / inverse_expected) - 0.5, 0), 2) * inverse_expected"
)
# Sentinel for a non-blank, non-numeric cell in a count file, which makes the table invalid.
_INVALID_COUNT = -1


def chi_square_test(
    observations: DataFrame,
    row_variable: str,
    column_variable: str,
    by: Sequence[str] = (),
    alpha: float = 0.05,
    corrected: bool = False,
) -> DataFrame:
    """Test two variables for independence within each group, given one input row per observation.

    Pass the higher-cardinality variable as ``row_variable``. ``corrected`` applies Yates' continuity correction to
    2x2 tables and uses the exact p-value instead of the Wilson-Hilferty approximation. A table with a
    single row or column has a statistic of 0 and a p-value of 1.
    """
    row_window = Window.partitionBy(*by, row_variable)
    cells = aggregate(
        observations, [*by, row_variable, column_variable], observed="count(*)"
    ).select(
        *by,
        F.col(column_variable).alias("column_key"),
        "observed",
        F.sum("observed").over(row_window).alias("row_total"),
        (F.row_number().over(row_window.orderBy(column_variable)) == 1).alias(
            "starts_row"
        ),
    )
    return _compute_chi_square(cells, by, alpha, corrected).select(
        *by, "n", *_STATISTICS
    )


def chi_square_test_from_counts(
    lines: DataFrame, header: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Run a chi-square test on a precomputed contingency table, given as one string array ``cells`` per row.

    Blank cells are skipped and counts are truncated to integers. An invalid table reports its shape, its total (null
    if a cell is negative or non-numeric) and an ``error`` instead of statistics. An empty table takes its column
    count from ``header``.
    """
    count_sql = f"if({is_non_blank_sql('cell')}, coalesce(try_cast({to_number_sql('cell')} AS bigint), {_INVALID_COUNT}), NULL)"
    # ``posexplode_outer`` keeps Spark from inferring a filter that would parse every line twice.
    cells = (
        lines.selectExpr(
            f"array_compact(transform(cells, cell -> {count_sql})) AS counts"
        )
        .selectExpr(
            "counts",
            "aggregate(counts, 0L, (total, count) -> total + count) AS row_total",
        )
        .selectExpr("row_total", "posexplode_outer(counts) AS (column_key, observed)")
        .filter("observed IS NOT NULL")
        .selectExpr("*", "column_key = 0 AS starts_row")
    )
    table_stats = _compute_chi_square(cells, [], alpha, corrected=False).selectExpr(
        "*",
        """CASE WHEN n_rows < 2 OR n_columns < 2 THEN 'The table needs at least two rows and two columns'
                WHEN cells < n_rows * n_columns THEN 'The lines differ in their number of counts'
                WHEN least_count < 0 THEN 'A cell is negative or not a number'
                WHEN n = 0 THEN 'All counts are zero' END AS error""",
    )
    return table_stats.selectExpr(
        "n_rows",
        f"if(n_rows = 0, {len(header)}, n_columns) AS n_columns",
        "if(least_count < 0, NULL, n) AS total",
        *(f"if(error IS NULL, {name}, NULL) AS {name}" for name in _STATISTICS),
        "error",
    )


def _compute_chi_square(
    cells: DataFrame, by: Sequence[str], alpha: float, corrected: bool
) -> DataFrame:
    column_stats = aggregate(
        cells,
        [*by, "column_key"],
        column_total="sum(observed)",
        concentration="sum(try_divide(pow(observed, 2), row_total))",
        rows_started="count_if(starts_row)",
        inverse_rows="sum(if(starts_row, try_divide(1, row_total), 0))",
        cells="count(*)",
        least_count="min(observed)",
    )
    table_stats = aggregate(
        column_stats,
        by,
        n="coalesce(sum(column_total), 0)",
        n_rows="coalesce(sum(rows_started), 0)",
        n_columns="count(*)",
        pearson="greatest(sum(column_total) * (sum(try_divide(concentration, column_total)) - 1), 0)",
        inverse_expected="sum(column_total) * sum(inverse_rows) * sum(try_divide(1, column_total))",
        cells="sum(cells)",
        least_count="min(least_count)",
    ).selectExpr(
        "*",
        "greatest(n_rows - 1, 0) * greatest(n_columns - 1, 0) AS df",
        f"CASE WHEN df = 0 THEN 0D WHEN df = 1 AND {corrected} THEN {_YATES_CHI2_SQL} ELSE pearson END AS statistic",
    )
    p_value_fn = (
        distributions.chi_square_p_value
        if corrected
        else distributions.approximate_chi_square_p_value
    )
    p_value = F.coalesce(
        p_value_fn(F.col("statistic"), F.expr("nullif(df, 0)")), F.lit(1.0)
    )
    cramers_v_sql = (
        "coalesce(sqrt(try_divide(statistic, n * (least(n_rows, n_columns) - 1D))), 0)"
    )
    return table_stats.withColumn("p", p_value).selectExpr(
        "*",
        f"{round_half_even_sql('statistic', 4)} AS chi2",
        f"{round_half_even_sql('p', 6)} AS p_value",
        f"p < {sql_literal(alpha)} AS significant",
        f"{round_half_even_sql(cramers_v_sql, 4)} AS cramers_v",
    )
