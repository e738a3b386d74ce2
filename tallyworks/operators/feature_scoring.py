"""Score the columns of a flat file by their relevance to a target column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions.binning import left_closed_bin_sql
from tallyworks.functions.cells import is_non_blank, to_number
from tallyworks.functions.quoting import identifier, sql_literal
from tallyworks.functions.rounding import round_half_even_sql
from tallyworks.operators.cell_types import (
    IS_NUMERIC_SQL,
    column_positions,
    get_data_columns,
    infer_types,
    unpivot_cells,
    parse_cells,
)
from tallyworks.scratch import materialize

WEIGHTS = {
    "completeness": 0.15,
    "spread": 0.20,
    "correlation": 0.35,
    "information": 0.30,
}
METHODS = ("all", "correlation", "information")
_BINS = 10

# Numeric columns are scored by their coefficient of variation. Text columns score low if they are nearly constant
# or nearly unique (like an identifier); otherwise the score increases with the ratio of distinct values.
_SPREAD_SCORE_SQL = """
    CASE WHEN is_numeric THEN least(1D, coalesce(deviation, 0) / if(mean = 0, 1, abs(mean)))
         WHEN non_blank = 0 OR unique_values * 100 < non_blank THEN 0.1D
         WHEN non_blank > 50 AND unique_values * 100 > non_blank * 95 THEN 0.1D
         ELSE least(1D, unique_values / non_blank * 5) END"""
# Detect constant columns with min = max, since floating-point error can leave them a tiny non-zero variance.
_CORRELATION_SQL = """
    CASE WHEN count(x) <= 5 THEN NULL WHEN min(x) = max(x) OR min(y) = max(y) THEN 0D
         ELSE nanvl(abs(try_divide(covar_samp(x, y), stddev_samp(x) * stddev_samp(y))), NULL) END"""


def mutual_information(df: DataFrame, target: str) -> DataFrame:
    """Compute each feature's entropy and its mutual information with a categorical target, in bits.

    Numeric columns are first discretized into ten equal-width bins. ``score`` is the mutual information normalized
    by the target's entropy.
    """
    feature_cols = _get_feature_columns(df, target)
    cells = unpivot_cells(
        df, feature_cols, [f"{_raw_text_sql(identifier(target))} AS _target"]
    )
    scores = _compute_mutual_information(
        cells.withColumn("n", F.lit(1)), infer_types(df, feature_cols)
    )
    metrics = ("feature_entropy", "target_entropy", "information", "score")
    return scores.selectExpr(
        "column_name AS feature",
        *(f"{round_half_even_sql(name, 4)} AS {name}" for name in metrics),
    )


def rank_features(
    df: DataFrame, target: str, method: str = "all", top_n: int | None = None
) -> DataFrame:
    """Rank features by a weighted mean of their completeness, spread, correlation and information scores.

    A score that does not apply to a column, or that ``method`` excludes, is null and has no weight. ``top_n`` limits
    the result to the highest-ranked features. Raises ``ValueError`` if ``df`` is empty or lacks the target column.
    """
    if method not in METHODS:
        raise ValueError(f"Unknown method {method!r}; choose from {', '.join(METHODS)}")
    feature_cols = _get_feature_columns(df, target)
    moments = materialize(_compute_column_moments(df, target))
    target_stats = moments.filter(F.col("column_name") == target).first()
    if target_stats is None:
        raise ValueError("There are no records to score")

    target_label_sql = _raw_text_sql(identifier(target))
    if target_stats.is_numeric:
        target_label_sql = _bin_label_sql(
            "_number",
            sql_literal(target_stats.minimum),
            sql_literal(target_stats.maximum),
        )
    cells = unpivot_cells(
        df.withColumn("_number", to_number(target)),
        feature_cols,
        [f"{target_label_sql} AS _target"],
    )
    pair_counts = materialize(aggregate(cells, cells.columns, n="count(*)"))
    distinct_counts = aggregate(
        pair_counts.filter(is_non_blank("cell")),
        ["column_name"],
        unique_values="count(DISTINCT cell)",
    )

    feature_stats = moments.join(column_positions(df, feature_cols), "column_name")
    feature_stats = feature_stats.join(distinct_counts, "column_name", "left").fillna(
        {"unique_values": 0}
    )
    if method != "correlation":
        feature_stats = feature_stats.join(
            _compute_mutual_information(pair_counts, moments).select(
                "column_name", "score"
            ),
            "column_name",
        )
    use_correlation = method != "information" and target_stats.is_numeric
    component_scores = feature_stats.selectExpr(
        "column_name AS feature",
        "position",
        "if(is_numeric, 'numeric', 'categorical') AS data_type",
        f"{round_half_even_sql('1 - non_blank / total_rows', 4)} AS null_rate",
        "unique_values",
        f"{round_half_even_sql('non_blank / total_rows', 4)} AS completeness",
        f"{round_half_even_sql(_SPREAD_SCORE_SQL, 4)} AS spread",
        f"if(is_numeric AND {use_correlation}, {round_half_even_sql('correlation', 4)}, NULL) AS correlation",
        f"{'double(NULL)' if method == 'correlation' else round_half_even_sql('score', 4)} AS information",
    )
    weighted_sum_sql = " + ".join(
        f"coalesce({name} * {weight}D, 0)" for name, weight in WEIGHTS.items()
    )
    total_weight_sql = " + ".join(
        f"if({name} IS NULL, 0, {weight}D)" for name, weight in WEIGHTS.items()
    )
    score_sql = round_half_even_sql(f"({weighted_sum_sql}) / ({total_weight_sql})", 4)
    ranking = component_scores.selectExpr("*", f"{score_sql} AS score").selectExpr(
        "* EXCEPT (position)",
        "row_number() OVER (ORDER BY score DESC, position) AS rank",
    )
    return ranking if top_n is None else ranking.filter(f"rank <= {top_n:d}")


def _get_feature_columns(df: DataFrame, target: str) -> list[str]:
    if target not in df.columns:
        raise ValueError(f"There is no target column {target!r}")
    if len(df.columns) == 1:
        raise ValueError("There are no columns besides the target")
    return get_data_columns(df, [target])


def _compute_column_moments(df: DataFrame, target: str) -> DataFrame:
    """Compute summary statistics per column, including the target, whose blanks count as non-numeric values."""
    cells = unpivot_cells(
        df.withColumn("_target", to_number(target)), df.columns, ["_target"]
    )
    pairs = parse_cells(cells).selectExpr(
        "*",
        "if(_target IS NULL, NULL, number) AS x",
        "if(number IS NULL, NULL, _target) AS y",
    )
    moments = aggregate(
        pairs.withColumn("filled", F.col("filled") | (F.col("column_name") == target)),
        ["column_name"],
        total_rows="count(*)",
        non_blank="count_if(filled)",
        numbers="count(number)",
        minimum="min(number)",
        maximum="max(number)",
        mean="avg(number)",
        deviation="stddev_samp(number)",
        correlation=_CORRELATION_SQL,
    )
    return moments.selectExpr("*", f"{IS_NUMERIC_SQL} AS is_numeric")


def _raw_text_sql(value_sql: str) -> str:
    return f"coalesce(string({value_sql}), '')"


def _bin_label_sql(value_sql: str, min_sql: str, max_sql: str) -> str:
    return f"string({left_closed_bin_sql(value_sql, min_sql, max_sql, _BINS)})"


def _compute_mutual_information(cells: DataFrame, column_types: DataFrame) -> DataFrame:
    """Compute H(feature) + H(target) - H(feature, target) from ``(cell, _target)`` pairs with counts ``n``.

    Each entropy is a sum over counts, so the marginals come from grouping sets. This avoids a join or window that
    would shuffle all of a category's rows to one partition.
    """
    numeric_bounds = column_types.filter("is_numeric").select(
        "column_name", "is_numeric", "minimum", "maximum"
    )
    discretized = (
        cells.join(F.broadcast(numeric_bounds), "column_name", "left")
        .withColumn("number", F.when(F.col("is_numeric"), to_number("cell")))
        .withColumn(
            "cell",
            F.expr(
                f"if(is_numeric, {_bin_label_sql('number', 'minimum', 'maximum')}, {_raw_text_sql('cell')})"
            ),
        )
    )
    joint_counts = aggregate(
        discretized, ["column_name", "cell", "_target"], n="sum(n)"
    )
    counts = joint_counts.groupingSets(
        [
            ("column_name", "cell", "_target"),
            ("column_name", "cell"),
            ("column_name", "_target"),
        ],
        "column_name",
        "cell",
        "_target",
    ).agg(F.sum("n").alias("n"), F.grouping_id().alias("margin"))
    entropies = aggregate(
        counts,
        ["column_name"],
        joint_entropy=_entropy_sql("margin = 0"),
        feature_entropy=_entropy_sql("margin = 1"),
        target_entropy=_entropy_sql("margin = 2"),
    )
    return entropies.selectExpr(
        "*",
        "greatest(feature_entropy + target_entropy - joint_entropy, 0) AS information",
        "if(target_entropy = 0, 0, least(information / target_entropy, 1)) AS score",
    )


def _entropy_sql(condition: str) -> str:
    n = f"if({condition}, n, NULL)"
    return f"if(count({n}) = 1, 0D, greatest(log2(sum({n})) - sum({n} * log2({n})) / sum({n}), 0))"
