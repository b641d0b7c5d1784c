"""Column-level functions: cell parsers and label rules, all built from Spark built-ins."""

from ferroflow.functions.cells import (
    as_number,
    cell_kind,
    cell_value,
    correlation_problem,
    grouped_problem,
    is_token,
    null_tokens,
    parse_correlation,
    parse_grouped,
    parse_measure,
    parse_percent,
    parse_share,
    percent_problem,
    share_to_ratio,
    strict,
    trim_spaces,
)
from ferroflow.functions.labels import (
    country_of,
    extract_code,
    indicator_junk_rule,
    keeps_country,
    keeps_indicator_label,
    keeps_parameter_label,
    label_prefix,
    matches_keywords,
    sector_of,
)

__all__ = [
    "as_number",
    "cell_kind",
    "cell_value",
    "correlation_problem",
    "country_of",
    "extract_code",
    "grouped_problem",
    "indicator_junk_rule",
    "is_token",
    "keeps_country",
    "keeps_indicator_label",
    "keeps_parameter_label",
    "label_prefix",
    "matches_keywords",
    "null_tokens",
    "parse_correlation",
    "parse_grouped",
    "parse_measure",
    "parse_percent",
    "parse_share",
    "percent_problem",
    "sector_of",
    "share_to_ratio",
    "strict",
    "trim_spaces",
]
