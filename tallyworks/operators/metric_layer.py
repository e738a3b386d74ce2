"""Evaluate KPIs that each define their own source, filters, periods and dimensions.

KPIs with the same source, periods and dimensions share one scan and one aggregation. Filters set non-matching values
to null instead of dropping rows, so a segment with no matching rows still appears in the result.
"""

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyworks.frames import aggregate, create_literal_df, union_all
from tallyworks.functions.cells import to_number_sql, to_date
from tallyworks.functions.periods import period_start
from tallyworks.functions.quoting import identifier
from tallyworks.operators.joins import detect_hot_keys, null_safe_join, salted_join
from tallyworks.operators.mergeable import Aggregation, apply_aggregation
from tallyworks.operators.ordering import exact_quantiles
from tallyworks.scratch import materialize, store
from tallyworks.sources.metric_definitions import (
    COMPARISON_OPERATORS,
    DefinitionError,
    Filter,
    Measure,
    Metric,
)

_AGGREGATES = {
    "sum": "coalesce(sum({}), 0)",
    "mean": "double(sum({0})) / nullif(count({0}), 0)",
    "average": "double(sum({0})) / nullif(count({0}), 0)",
    "min": "min({})",
    "max": "max({})",
    "count": "count({})",
    "count_distinct": "count(DISTINCT {})",
}
_NUMERIC_AGGREGATES = ("sum", "mean", "average", "min", "max", "median")
_COMPARISON_OPERATORS = dict(
    zip(
        COMPARISON_OPERATORS,
        (operator.eq, operator.ne, operator.lt, operator.le, operator.gt, operator.ge),
    )
)
_TEMPORAL_TYPES = DateType | TimestampNTZType | TimestampType
_SEGMENT_COLUMNS = ["period_start", "dimension", "segment"]
_RESULT_SCHEMA = "kpi string, period_start date, dimension string, segment string, actual double, target double, status string"


@dataclass(frozen=True)
class MetricLayer:
    """The tables, dimensions and aggregations available to metric definitions.

    Attributes:
        tables: Source tables by name.
        accounts: One row per ``account_key``. Its columns are available as dimensions to every source with that key.
        account_key: The join key between the source tables and ``accounts``.
        custom: Additional aggregations by name.
    """

    tables: Mapping[str, DataFrame]
    accounts: DataFrame
    account_key: str = "user_id"
    custom: Mapping[str, Aggregation] = field(default_factory=dict)

    def evaluate(
        self, metrics: Sequence[Metric]
    ) -> tuple[DataFrame, list[DefinitionError]]:
        """Return rows of ``kpi, period_start, dimension, segment, actual, target, status`` and any definition errors.

        Source rows are deduplicated, and rows without a date are excluded. The dimension ``all`` holds the totals, and
        targets apply only to those. Null values and unmatched accounts form the null segment of their dimension. Empty
        sums and ratios with a zero denominator are 0. Periods are timestamps only if at least one KPI is hourly.
        """
        metric_groups, errors = defaultdict(list), []
        for metric in metrics:
            try:
                self._require_fit(metric)
            except ValueError as error:
                errors.append(DefinitionError(metric.name, str(error)))
            else:
                metric_groups[
                    metric.source, metric.time, metric.granularity, metric.dimensions
                ].append(metric)
        result_dfs = [
            self._evaluate_together(group) for group in metric_groups.values()
        ]
        return (
            union_all(
                result_dfs
                or [create_literal_df(self.accounts.sparkSession, [], _RESULT_SCHEMA)]
            ),
            errors,
        )

    def _require_fit(self, metric: Metric) -> None:
        if metric.source not in self.tables:
            raise ValueError(f"There is no table called {metric.source}")
        schema = self.tables[metric.source].schema
        _resolve_time_column(schema, metric.time)
        for measure in metric.measures:
            if measure.aggregation not in (*_AGGREGATES, "median", *self.custom):
                raise ValueError(
                    f"There is no aggregation called {measure.aggregation}"
                )
            _build_measure_column(schema, measure)
        for dimension in metric.dimensions:
            if not self._is_of_account(dimension, schema):
                _resolve_column(schema, dimension)

    def _is_of_account(self, dimension: str, schema: StructType) -> bool:
        return (
            dimension not in schema.names
            and dimension in self.accounts.columns
            and self.account_key in schema.names
        )

    def _evaluate_together(self, metrics: Sequence[Metric]) -> DataFrame:
        unique_measures = dict.fromkeys(
            measure for metric in metrics for measure in metric.measures
        )
        aliases = {
            measure: f"measure_{index}" for index, measure in enumerate(unique_measures)
        }
        agg_exprs = {
            alias: _AGGREGATES[m.aggregation].format(alias)
            for m, alias in aliases.items()
            if self._is_plain(m)
        }
        segmented_df = self._segmented(metrics[0], aliases)
        if len(agg_exprs) < len(aliases):
            segmented_df = store(segmented_df, "metric-rows")
        aggregated_df = aggregate(
            segmented_df, _SEGMENT_COLUMNS, rows="count(*)", **agg_exprs
        )
        for measure, alias in aliases.items():
            if alias not in agg_exprs:
                aggregated_df = null_safe_join(
                    aggregated_df,
                    self._in_own_pass(segmented_df, measure, alias),
                    _SEGMENT_COLUMNS,
                    "left",
                )
        metric_structs = [
            _build_metric_struct(
                metric, [F.col(aliases[m]).cast("double") for m in metric.measures]
            )
            for metric in metrics
        ]
        exploded_df = aggregated_df.select(
            *_SEGMENT_COLUMNS, F.inline(F.array(*metric_structs))
        )
        return exploded_df.select(
            "kpi", *_SEGMENT_COLUMNS, "actual", "target", "status"
        )

    def _is_plain(self, measure: Measure) -> bool:
        return (
            measure.aggregation in _AGGREGATES
            and measure.aggregation not in self.custom
        )

    def _in_own_pass(self, df: DataFrame, measure: Measure, alias: str) -> DataFrame:
        if measure.aggregation in self.custom:
            result_df = apply_aggregation(
                df, _SEGMENT_COLUMNS, alias, self.custom[measure.aggregation]
            )
            return result_df.select(*_SEGMENT_COLUMNS, F.col("value").alias(alias))
        counts_df = aggregate(
            df,
            [*_SEGMENT_COLUMNS, F.col(alias).cast("double").alias("number")],
            occurrences="count(*)",
        )
        return exact_quantiles(materialize(counts_df), _SEGMENT_COLUMNS, {alias: 0.5})

    def _segmented(
        self, metric: Metric, measure_aliases: Mapping[Measure, str]
    ) -> DataFrame:
        """Explode each distinct dated row into one row for the total and one per dimension, with its measure values."""
        source_df = self.tables[metric.source]
        join_key = self.account_key
        schema = source_df.schema
        event_time = _resolve_time_column(source_df.schema, metric.time)
        dim_aliases = {
            dimension: f"segment_{index}"
            for index, dimension in enumerate(metric.dimensions)
        }
        account_dims = [
            dimension
            for dimension in dim_aliases
            if self._is_of_account(dimension, schema)
        ]
        # Deduplicate with ``groupBy`` because ``distinct`` does not support map columns.
        deduplicated_df = (
            source_df.filter(event_time.isNotNull())
            .groupBy(*map(identifier, source_df.columns))
            .agg(F.lit(0))
        )
        df = deduplicated_df.select(
            event_time.alias("moment"),
            *(
                F.expr(_resolve_column(schema, name)[0]).alias(alias)
                for name, alias in dim_aliases.items()
                if name not in account_dims
            ),
            *(
                _build_measure_column(schema, measure).alias(alias)
                for measure, alias in measure_aliases.items()
            ),
            *(
                [join_key, F.hash(*_get_atomic_columns(schema)).alias("spread")]
                if account_dims
                else []
            ),
        )
        if account_dims:
            account_cols = (
                F.col(identifier(name)).alias(dim_aliases[name])
                for name in account_dims
            )
            accounts_df = self.accounts.select(
                F.col(join_key).try_cast(schema[join_key].dataType).alias(join_key),
                *account_cols,
            )
            df = salted_join(
                df,
                accounts_df,
                join_key,
                detect_hot_keys(source_df, join_key),
                spread_by="spread",
                how="left",
            )
        values = {"all": F.lit(None)} | {
            dimension: F.col(alias) for dimension, alias in dim_aliases.items()
        }
        segments = [
            F.struct(F.lit(n).alias("dimension"), v.cast("string").alias("segment"))
            for n, v in values.items()
        ]
        period = period_start("moment", metric.granularity).alias("period_start")
        return df.select(
            period, F.inline(F.array(*segments)), *measure_aliases.values()
        )


def _build_metric_struct(metric: Metric, values: Sequence[Column]) -> Column:
    actual = values[0]
    target = F.lit(None).cast("double")
    status = F.lit("NO_TARGET")
    if len(values) == 2:
        actual = F.coalesce(
            F.try_divide(values[0] * metric.scale, values[1]), F.lit(0.0)
        )
    if target_spec := metric.target:
        meets_threshold = operator.ge if target_spec.higher_is_better else operator.le
        target = F.when(F.col("dimension") == "all", target_spec.value)
        status = F.when(target.isNull(), status).when(actual.isNull(), "NO_DATA")
        status = status.when(meets_threshold(actual, target_spec.value), "GREEN").when(
            meets_threshold(actual, target_spec.tolerable), "YELLOW"
        )
        status = status.otherwise("RED")
    fields = {
        "kpi": F.lit(metric.name),
        "actual": actual,
        "target": target,
        "status": status,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _resolve_column(schema: StructType, name: str) -> tuple[str, DataType]:
    """Return the SQL reference and data type of an atomic column. Supports dot notation for nested struct fields."""
    path = [name] if name in schema.names else name.split(".")
    data_type = schema
    for field_name in path:
        if not isinstance(data_type, StructType) or field_name not in data_type.names:
            raise ValueError(f"There is no column called {name}")
        data_type = data_type[field_name].dataType
    if not isinstance(data_type, AtomicType):
        raise ValueError(f"The column {name} does not hold plain values")
    return ".".join(map(identifier, path)), data_type


def _get_atomic_columns(schema: StructType) -> list[str]:
    return [
        identifier(column.name)
        for column in schema
        if isinstance(column.dataType, AtomicType)
    ]


def _resolve_time_column(schema: StructType, name: str) -> Column:
    sql, data_type = _resolve_column(schema, name)
    if isinstance(data_type, _TEMPORAL_TYPES):
        return F.expr(sql)
    if isinstance(data_type, StringType) and name in schema.names:
        return to_date(name)
    raise ValueError(f"The column {name} holds no dates")


def _resolve_numeric_column(schema: StructType, name: str) -> Column:
    """Return a numeric column, widening integers to decimal for exact sums and parsing strings as in flat files."""
    sql, data_type = _resolve_column(schema, name)
    if isinstance(data_type, NumericType):
        return F.expr(sql).cast(
            "decimal(20, 0)" if isinstance(data_type, IntegralType) else data_type
        )
    if isinstance(data_type, StringType):
        return F.expr(to_number_sql(sql))
    raise ValueError(f"The column {name} holds no numbers")


def _build_measure_column(schema: StructType, measure: Measure) -> Column:
    if measure.column is None:
        value = F.lit(1)
    elif measure.aggregation in _NUMERIC_AGGREGATES:
        value = _resolve_numeric_column(schema, measure.column)
    else:
        value = F.expr(_resolve_column(schema, measure.column)[0])
    return F.when(
        reduce(
            operator.and_,
            (
                _build_filter_condition(schema, predicate)
                for predicate in measure.filters
            ),
            F.lit(True),
        ),
        value,
    )


def _build_filter_condition(schema: StructType, predicate: Filter) -> Column:
    column = F.expr(_resolve_column(schema, predicate.column)[0])
    if predicate.op in _COMPARISON_OPERATORS:
        return _COMPARISON_OPERATORS[predicate.op](
            *_coerce_comparison_operands(schema, predicate.column, predicate.values[0])
        )
    if predicate.op == "in":
        matches = (
            operator.eq(*_coerce_comparison_operands(schema, predicate.column, value))
            for value in predicate.values
        )
        return reduce(operator.or_, matches, F.lit(False))
    return column.isNull() if predicate.op == "is_null" else column.isNotNull()


def _coerce_comparison_operands(
    schema: StructType, name: str, value: Any
) -> tuple[Column, Column]:
    """Coerce a column and a literal to compatible types so that comparing them cannot fail on any row."""
    sql, data_type = _resolve_column(schema, name)
    if not isinstance(value, str | bool):
        return _resolve_numeric_column(schema, name), F.lit(
            value if isinstance(value, int) and abs(value) < 2**63 else float(value)
        )
    if isinstance(data_type, StringType if isinstance(value, str) else BooleanType):
        return F.expr(sql), F.lit(value)
    if isinstance(value, str) and isinstance(data_type, _TEMPORAL_TYPES):
        return F.expr(sql), F.lit(datetime.fromisoformat(value).isoformat()).cast(
            data_type
        )
    raise ValueError(f"The column {name} cannot be compared with {value!r}")
