"""Table operators: filters, joins, grouped aggregates, sorts and unions."""

from climaspark.operators.aggregates import (
    group_approx_count_distinct,
    group_count,
    group_count_distinct,
    group_extremes,
    group_max,
    group_mean,
    group_min,
    period_totals,
    weighted_mean,
)
from climaspark.operators.filters import (
    filter_band,
    filter_history,
    filter_period,
    filter_threshold,
    project_readings,
)
from climaspark.operators.joins import (
    align_station_days,
    attach_coordinates,
    bounded_broadcast,
    exclude_stations,
    join_station_days,
    join_stations,
    pair_with_targets,
    restrict_to_stations,
    row_count_at_most,
    station_ids,
)
from climaspark.operators.ordering import sort_results, sort_spec, union_all

__all__ = [
    "align_station_days",
    "attach_coordinates",
    "bounded_broadcast",
    "exclude_stations",
    "filter_band",
    "filter_history",
    "filter_period",
    "filter_threshold",
    "group_approx_count_distinct",
    "group_count",
    "group_count_distinct",
    "group_extremes",
    "group_max",
    "group_mean",
    "group_min",
    "join_station_days",
    "join_stations",
    "pair_with_targets",
    "period_totals",
    "project_readings",
    "restrict_to_stations",
    "row_count_at_most",
    "sort_results",
    "sort_spec",
    "station_ids",
    "union_all",
    "weighted_mean",
]
