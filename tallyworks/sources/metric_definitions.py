"""Parser for metric layer definitions: a JSON array of KPIs, each with its own source, filters and dimensions.

::

    {"name": "refund_rate", "data_source": "purchases", "time": "ordered_at", "granularity": "weekly",
     "aggregation": "rate",
     "numerator": {"aggregation": "count", "filters": [{"column": "amount", "op": "<", "value": 0}]},
     "denominator": {"aggregation": "count"},
     "dimensions": ["signup_source"], "target": 2, "warning_threshold": 3, "higher_is_better": false}

Definitions contain no raw SQL, so a bad definition cannot cause a failure while the others are being computed.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import Any, NamedTuple

from tallyworks.functions.periods import GRAINS

# Multiplier applied to the ratio of two measures.
RATIO_SCALES = {"ratio": 1, "rate": 100}
COMPARISON_OPERATORS = ("=", "!=", "<", "<=", ">", ">=")
NULL_OPERATORS = ("is_null", "is_not_null")
_DEFAULT_THRESHOLD_FRACTIONS = {"warning": Decimal("0.9"), "critical": Decimal("0.8")}
_NUMERIC_TYPES = (int, Decimal)
_REQUIRED = object()


class DefinitionError(NamedTuple):
    """A validation error that prevents a KPI from being computed."""

    kpi: str
    error: str


@dataclass(frozen=True)
class Filter:
    """A column predicate using ``COMPARISON_OPERATORS``, ``NULL_OPERATORS``, or ``in`` with a list of values."""

    column: str
    op: str
    values: tuple


@dataclass(frozen=True)
class Measure:
    """An aggregation of a column over the rows that pass all filters. ``count`` without a column counts rows."""

    aggregation: str
    column: str | None
    filters: tuple[Filter, ...]


@dataclass(frozen=True)
class Target:
    """Inclusive KPI status thresholds: ``value`` for green and ``tolerable`` for yellow."""

    value: float
    tolerable: float
    higher_is_better: bool


@dataclass(frozen=True)
class Metric:
    """A measure, or ``scale`` times the ratio of two, computed per ``time`` period, overall and by each dimension."""

    name: str
    source: str
    time: str
    granularity: str
    dimensions: tuple[str, ...]
    measures: tuple[Measure, ...]
    scale: int
    target: Target | None


def parse_metrics(text: str) -> tuple[list[Metric], list[DefinitionError]]:
    """Parse JSON definitions and return the valid metrics along with an error for each invalid entry.

    For duplicate names, only the first entry is used. Raises ``ValueError`` if ``text`` is not a JSON array.
    """
    entries = json.loads(text.encode(), parse_float=Decimal)
    if not isinstance(entries, list):
        raise ValueError("The KPI definitions must be a JSON list")
    metrics, errors, seen_names = [], [], set()
    for position, entry in enumerate(entries, 1):
        name = f"entry {position}"
        try:
            name = _get_field(entry, "name", str)
            if name in seen_names:
                raise ValueError("The name is used by an earlier KPI")
            seen_names.add(name)
            metrics.append(_parse_metric(name, entry))
        except ValueError as error:
            errors.append(DefinitionError(name, str(error)))
    return metrics, errors


def _parse_metric(name: str, entry: Mapping[str, Any]) -> Metric:
    aggregation = _get_field(entry, "aggregation", str)
    granularity = _get_field(entry, "granularity", str, default="monthly")
    if granularity not in GRAINS:
        raise ValueError(f"There is no granularity called {granularity}")
    dimensions = _get_field(entry, "dimensions", list, default=[])
    if not all(
        isinstance(dimension, str) and dimension != "all" for dimension in dimensions
    ):
        raise ValueError("The dimensions must be names of columns")
    if aggregation in RATIO_SCALES:
        measures = tuple(
            _parse_measure(_get_field(entry, operand, dict), _parse_filters(entry))
            for operand in ("numerator", "denominator")
        )
    else:
        measures = (_parse_measure(entry),)
    source = _get_field(entry, "data_source", str)
    time_col = _get_field(entry, "time", str)
    scale = RATIO_SCALES.get(aggregation, 1)
    return Metric(
        name,
        source,
        time_col,
        granularity,
        tuple(sorted(set(dimensions))),
        measures,
        scale,
        _parse_target(entry),
    )


def _parse_measure(
    entry: Mapping[str, Any], shared_filters: tuple[Filter, ...] = ()
) -> Measure:
    aggregation = _get_field(entry, "aggregation", str)
    column = _get_field(
        entry, "column", str, default=None if aggregation == "count" else _REQUIRED
    )
    return Measure(aggregation, column, shared_filters + _parse_filters(entry))


def _parse_filters(entry: Mapping[str, Any]) -> tuple[Filter, ...]:
    filters = []
    for filter_spec in _get_field(entry, "filters", list, default=[]):
        op = _get_field(filter_spec, "op", str, default="=")
        if op in COMPARISON_OPERATORS:
            values = [_get_field(filter_spec, "value", str, bool, *_NUMERIC_TYPES)]
        elif op == "in":
            values = [
                _get_field({"value": value}, "value", str, bool, *_NUMERIC_TYPES)
                for value in _get_field(filter_spec, "value", list)
            ]
        elif op in NULL_OPERATORS:
            values = []
        else:
            raise ValueError(f"There is no test called {op}")
        filters.append(
            Filter(_get_field(filter_spec, "column", str), op, tuple(values))
        )
    return tuple(filters)


def _parse_target(entry: Mapping[str, Any]) -> Target | None:
    """Parse the target and thresholds, given as absolute values or as fractions that relax the target.

    As with flat-file KPIs, yellow ends at the critical threshold if higher is better, otherwise at the warning one.
    """
    target = _get_field(entry, "target", *_NUMERIC_TYPES, default=None)
    higher_is_better = _get_field(entry, "higher_is_better", bool, default=True)
    if target is None:
        return None
    thresholds, configured_values = [], [target]
    for level, default_fraction in _DEFAULT_THRESHOLD_FRACTIONS.items():
        threshold, fraction = (
            _get_field(entry, f"{level}_{suffix}", *_NUMERIC_TYPES, default=None)
            for suffix in ("threshold", "pct")
        )
        if fraction is not None and not 0 < fraction <= 1:
            raise ValueError(f"The {level}_pct must be above 0 and at most 1")
        factor = Decimal(fraction or default_fraction)
        derived_threshold = (
            target * factor if higher_is_better == (target >= 0) else target / factor
        )
        thresholds.append(derived_threshold if threshold is None else threshold)
        if fraction or threshold is not None:
            configured_values.append(thresholds[-1])
    if configured_values != sorted(configured_values, reverse=higher_is_better):
        raise ValueError(
            "The target, the warning threshold and the critical threshold are out of order"
        )
    return Target(
        float(target),
        float(min(thresholds) if higher_is_better else thresholds[0]),
        higher_is_better,
    )


def _get_field(
    entry: Any, name: str, *allowed_types: type, default: Any = _REQUIRED
) -> Any:
    value = entry.get(name) if isinstance(entry, dict) else None
    if value is None and default is _REQUIRED:
        raise ValueError(f"The field {name} is missing")
    if value is not None and type(value) not in allowed_types:
        raise ValueError(f"The field {name} cannot be read")
    return default if value is None else value
