"""Column profiling for flat files: completeness, distribution, frequent values and data quality flags.

Exact profiles are computed from value counts, so even a value that accounts for a third of the table is
reduced to a single row after the first shuffle.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, create_literal_df
from tallyworks.functions.binning import left_closed_bin_sql
from tallyworks.functions.cells import cell_array_sql, to_number_sql
from tallyworks.functions.quoting import identifier
from tallyworks.functions.ratios import rate
from tallyworks.functions.sketches import hll_estimate_sql, hll_sketch_sql
from tallyworks.operators.cell_types import (
    IS_NUMERIC_SQL,
    column_positions,
    get_data_columns,
    unpivot_cells,
    numeric_columns,
    parse_cells,
)
from tallyworks.operators.ordering import exact_quantiles
from tallyworks.scratch import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
# Data quality flags, in output order. Conditions are evaluated against the rounded percentages.
QUALITY_FLAGS = {
    "HIGH_NULL_RATE": "null_pct > 50",
    "HAS_NULLS": "null_pct > 0 AND null_pct <= 50",
    "POTENTIALLY_UNIQUE_KEY": "unique_values = total_rows AND total_rows > 1",
    "CONSTANT_VALUE": "unique_values = 1 AND total_rows > 1",
    "HIGH_OUTLIER_RATE": "outlier_pct > 5",
}


def count_numeric_values(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each number per column. Non-numeric cells are grouped into blank and non-blank rows."""
    cells = parse_cells(unpivot_cells(records, columns))
    return materialize(
        aggregate(cells, ["column_name", "number", "filled"], occurrences="count(*)")
    )


def numeric_totals(counts: DataFrame) -> DataFrame:
    """Compute each numeric column's count, range, sum and mean from value counts (see :func:`count_numeric_values`)."""
    totals = aggregate(
        counts,
        ["column_name"],
        non_blank="sum(if(filled, occurrences, 0))",
        numbers="sum(if(number IS NULL, 0, occurrences))",
        minimum="min(number)",
        maximum="max(number)",
        total="sum(number * occurrences)",
    )
    return totals.filter(IS_NUMERIC_SQL).selectExpr(
        "column_name",
        "numbers AS n",
        "minimum",
        "maximum",
        "total",
        "if(minimum = maximum, minimum, total / numbers) AS mean",
    )


def numeric_distribution(counts: DataFrame) -> DataFrame:
    """Compute range, mean, sample standard deviation, exact quartiles, outlier count and skewness per numeric column.

    Outliers lie more than 1.5 * IQR outside the quartiles, which are rounded to four decimals to match the report.
    """
    quartiles = exact_quantiles(counts, ["column_name"], QUARTILES).selectExpr(
        "*",
        "bround(q75, 4) - bround(q25, 4) AS spread",
        "bround(q25, 4) - 1.5D * spread AS lower_fence",
        "bround(q75, 4) + 1.5D * spread AS upper_fence",
    )
    column_stats = numeric_totals(counts).join(quartiles, "column_name")
    return aggregate(
        counts.filter("number IS NOT NULL").join(
            F.broadcast(column_stats), "column_name"
        ),
        ["column_name", "n", "minimum", "maximum", "mean", *QUARTILES],
        std_dev="sqrt(sum(occurrences * pow(number - mean, 2)) / greatest(n - 1, 1))",
        outlier_count="sum(if(number < lower_fence OR number > upper_fence, occurrences, 0))",
        skewness=_skewness_sql(),
    ).select(
        "column_name",
        "n",
        "minimum",
        "maximum",
        "mean",
        "std_dev",
        *QUARTILES,
        "outlier_count",
        "skewness",
    )


def numeric_profile(records: DataFrame) -> DataFrame:
    """Return the :func:`numeric_distribution` of each numeric column in a table, excluding skewness."""
    return numeric_distribution(count_numeric_values(records, records.columns)).drop(
        "skewness"
    )


def column_skewness(records: DataFrame) -> DataFrame:
    """Compute each numeric column's third standardised moment; null if it is constant or has under three values."""
    counts = count_numeric_values(records, records.columns)
    with_totals = counts.filter("number IS NOT NULL").join(
        F.broadcast(numeric_totals(counts)), "column_name"
    )
    column_stats = aggregate(
        with_totals,
        ["column_name", "n", "minimum", "maximum"],
        skewness=_skewness_sql(),
    )
    return column_stats.select("column_name", "n", "skewness")


def correlation_matrix(records: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric columns over the ``n`` records where both are numbers.

    The result is null for five records or fewer, and 0 if either column is constant across them. Partial
    aggregation reduces each task's records to a few sums per column pair before the shuffle.
    """
    names = sorted(numeric_columns(records, records.columns))
    pair_rows = (
        {"a": a, "b": b, "column_a": names[a], "column_b": names[b]}
        for a, b in combinations(range(len(names)), 2)
    )
    pairs = create_literal_df(
        records.sparkSession,
        pair_rows,
        "a int, b int, column_a string, column_b string",
    )
    numbers_expr = f"transform({cell_array_sql(names)}, cell -> {to_number_sql('string(cell)')}) AS numbers"
    value_pairs = (
        records.selectExpr(numbers_expr)
        .selectExpr("numbers", "posexplode_outer(numbers) AS (a, x)")
        .filter("x IS NOT NULL")
        .selectExpr("a", "x", "posexplode_outer(numbers) AS (b, y)")
        .filter("a < b AND y IS NOT NULL")
    )
    correlations = aggregate(
        value_pairs,
        ["a", "b"],
        n="count(*)",
        correlation="""CASE WHEN count(*) <= 5 THEN NULL WHEN min(x) = max(x) OR min(y) = max(y) THEN 0
                            ELSE try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) END""",
    )
    return pairs.join(correlations, ["a", "b"], "left").drop("a", "b").fillna(0, ["n"])


def count_cell_values(
    records: DataFrame, position_column: str | None = None
) -> DataFrame:
    """Count occurrences of each distinct cell per column, with its parsed value and ``first_seen`` position.

    ``position_column`` defines the record order and is excluded from profiling.
    """
    position_expr = (
        f"{identifier(position_column) if position_column else '0'} AS _position"
    )
    cells = unpivot_cells(
        records, get_data_columns(records, [position_column]), [position_expr]
    )
    counts = aggregate(
        cells,
        ["column_name", "cell"],
        occurrences="count(*)",
        first_seen="min(_position)",
    )
    return materialize(parse_cells(counts))


def text_profile(
    records: DataFrame, position_column: str | None = None, top: int = 5
) -> DataFrame:
    """Return the ``top`` most frequent values of each text column, with the column's length statistics."""
    counts = count_cell_values(records, position_column)
    text_stats = _compute_completeness(counts).filter(f"NOT ({IS_NUMERIC_SQL})")
    return _get_top_values(counts, top).join(
        text_stats.select("column_name", "min_length", "max_length", "avg_length"),
        "column_name",
    )


def profile_columns(
    records: DataFrame, position_column: str | None = None, top: int = 5
) -> DataFrame:
    """Build the full profile: one row per column, with a ``numeric`` or ``text`` struct and an array of ``flags``."""
    counts = count_cell_values(records, position_column)
    rounded_stats = ", ".join(
        f"bround({name}, 4) AS {name}"
        for name in ("mean", "std_dev", *QUARTILES, "skewness")
    )
    numeric_stats = numeric_distribution(counts).select(
        "column_name",
        rate("outlier_count", "n", 2).alias("outlier_pct"),
        F.expr(
            f"struct(n, minimum, maximum, {rounded_stats}, outlier_count) AS numeric"
        ),
    )
    top_values_expr = "sort_array(collect_list(struct(rank, value, occurrences)))"
    top_values = aggregate(
        _get_top_values(counts, top), ["column_name"], top_values=top_values_expr
    )
    column_stats = (
        column_positions(records, get_data_columns(records, [position_column]))
        .join(_compute_completeness(counts), "column_name", "left")
        .fillna(0, ["total_rows", "null_count", "unique_values"])
        .join(numeric_stats, "column_name", "left")
        .join(top_values, "column_name", "left")
    )
    text_expr = "struct(min_length, max_length, bround(avg_length, 1) AS avg_length, top_values)"
    flag_exprs = ", ".join(
        f"if({condition}, '{flag}', NULL)" for flag, condition in QUALITY_FLAGS.items()
    )
    return column_stats.select(
        "column_name",
        "position",
        F.expr("if(numeric IS NULL, 'text', 'numeric') AS data_type"),
        "total_rows",
        "null_count",
        "unique_values",
        rate("null_count", "total_rows", 2).alias("null_pct"),
        rate("unique_values", "total_rows", 2).alias("cardinality_pct"),
        "outlier_pct",
        "numeric",
        F.expr(f"if(numeric IS NULL, {text_expr}, NULL) AS text"),
    ).selectExpr("*", f"array_compact(array({flag_exprs})) AS flags")


def summarize_profile(profile: DataFrame) -> DataFrame:
    """Return a single row with the row count, column count and number of flagged columns."""
    return aggregate(
        profile,
        [],
        row_count="max(total_rows)",
        column_count="count(*)",
        flagged_columns="count_if(size(flags) > 0)",
    )


def approximate_profile(records: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute exact counts plus approximate cardinality and quartiles in one scan that shuffles only sketches."""
    sketches = aggregate(
        parse_cells(unpivot_cells(records, records.columns)),
        ["column_name"],
        non_blank="count_if(filled)",
        numbers="count(number)",
        approx_unique=hll_estimate_sql(hll_sketch_sql("if(filled, cell, NULL)")),
        quartiles=f"percentile_approx(number, array{tuple(QUARTILES.values())}, {round(1 / rank_error)})",
    )
    return (
        column_positions(records, records.columns)
        .join(sketches, "column_name", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            "non_blank",
            "numbers",
            "approx_unique",
            *(
                f"if({IS_NUMERIC_SQL}, quartiles[{index}], NULL) AS {name}"
                for index, name in enumerate(QUARTILES)
            ),
        )
    )


def equal_width_bins(records: DataFrame, bins: int = 10) -> DataFrame:
    """Build an equal-width histogram of each numeric column. Non-numeric cells are counted in the null bin."""
    counts = count_numeric_values(records, records.columns)
    column_bounds = numeric_totals(counts).select("column_name", "minimum", "maximum")
    binned = counts.join(F.broadcast(column_bounds), "column_name").selectExpr(
        "column_name",
        f"{left_closed_bin_sql('number', 'minimum', 'maximum', bins)} AS bin",
        f"minimum + bin * ((maximum - minimum) / {bins:d}) AS lower_edge",
        "occurrences",
    )
    return aggregate(
        binned, ["column_name", "bin", "lower_edge"], records="sum(occurrences)"
    )


def _skewness_sql() -> str:
    """Build skewness SQL. Deviations are scaled by the range to avoid overflow and recentred to fix rounding error."""
    deviation = "try_divide(number - mean, maximum - minimum)"
    m1, m2, m3 = (
        f"(sum(occurrences * pow({deviation}, {power})) / n)" for power in (1, 2, 3)
    )
    third_moment = f"{m3} - 3 * {m1} * {m2} + 2 * pow({m1}, 3)"
    variance = f"{m2} - pow({m1}, 2)"
    return f"if(n < 3, NULL, try_divide({third_moment}, pow({variance}, 1.5)))"


def _compute_completeness(counts: DataFrame) -> DataFrame:
    return aggregate(
        counts.selectExpr("*", "if(filled, length(cell), NULL) AS length"),
        ["column_name"],
        total_rows="sum(occurrences)",
        null_count="sum(if(filled, 0, occurrences))",
        non_blank="sum(if(filled, occurrences, 0))",
        numbers="sum(if(number IS NULL, 0, occurrences))",
        unique_values="count_if(filled)",
        min_length="min(length)",
        max_length="max(length)",
        avg_length="try_divide(sum(length * occurrences), sum(if(filled, occurrences, 0)))",
    )


def _get_top_values(counts: DataFrame, top: int) -> DataFrame:
    """Return each column's most frequent values. Spark pushes the rank limit below the shuffle, avoiding skew."""
    rank_expr = "row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, first_seen, cell) AS rank"
    ranked = counts.filter("filled").selectExpr(
        "column_name", rank_expr, "cell AS value", "occurrences"
    )
    return ranked.filter(f"rank <= {top:d}")
