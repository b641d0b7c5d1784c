"""DataFrame operators shared by the forecast jobs: reshaping, de-duplication, merging, series."""

from ferroflow.operators.combine import (
    by_workbook,
    join_with_default,
    join_within,
    lookup_table,
    map_to_group,
    merge_by_priority,
    ordered,
)
from ferroflow.operators.dedup import collapse_copies, first_copies, first_copies_in_place, latest_per_key
from ferroflow.operators.marks import key_marks, with_mark
from ferroflow.operators.reshape import (
    pivot_years,
    read_cells,
    read_years,
    unpivot_positions,
    unpivot_years,
    year_cells,
    year_columns,
)
from ferroflow.operators.series import change, distinct_years, growth, previous, ratio, route_by_threshold

__all__ = [
    "by_workbook",
    "change",
    "distinct_years",
    "collapse_copies",
    "first_copies",
    "first_copies_in_place",
    "growth",
    "join_with_default",
    "join_within",
    "key_marks",
    "latest_per_key",
    "lookup_table",
    "map_to_group",
    "merge_by_priority",
    "ordered",
    "pivot_years",
    "previous",
    "ratio",
    "read_cells",
    "read_years",
    "route_by_threshold",
    "unpivot_positions",
    "unpivot_years",
    "with_mark",
    "year_cells",
    "year_columns",
]
