"""Column expressions over sheet labels: country and sector prefixes, industry codes, junk rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferroflow.config import CODE_PATTERN, COUNTRY_JUNK, DEC, INDICATOR_JUNK_LABELS, PARAMETER_JUNK_LABELS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_prefix(c, sep: str) -> Column:
    """Text before the first ``sep``, trimmed of spaces: ``China : mainland`` gives ``China``."""
    return F.trim(F.substring_index(_col(c), sep, 1))


def country_of(location) -> Column:
    return label_prefix(location, ":")


def sector_of(sector) -> Column:
    return label_prefix(sector, ",")


def extract_code(c) -> Column:
    """First number inside an industry-code label (``C24.10`` gives 24.1); NULL when there is none."""
    return F.regexp_substr(_col(c), F.lit(CODE_PATTERN)).try_cast(DEC)


def indicator_junk_rule(location) -> Column:
    """Name of the first junk rule a raw indicator-sheet location breaks, or NULL when it is kept.

    Rules in order: null, empty, pipes (starts with ``||``), id_marker (``ID#``), rule_line
    (``=====``), hash (``#``), listed (a known filler label) and after_cleaning (the country cut
    out of the label is empty or ``Total - World``).
    """
    loc = _col(location)
    return (
        F.when(loc.isNull(), F.lit("null"))
        .when(loc == "", F.lit("empty"))
        .when(loc.startswith("||"), F.lit("pipes"))
        .when(loc.contains("ID#"), F.lit("id_marker"))
        .when(loc.contains("====="), F.lit("rule_line"))
        .when(loc.contains("#"), F.lit("hash"))
        .when(loc.isin(*INDICATOR_JUNK_LABELS), F.lit("listed"))
        .when(country_of(loc).isin(*COUNTRY_JUNK), F.lit("after_cleaning"))
    )


def keeps_indicator_label(location) -> Column:
    """Raw-label filter of indicator sheets, written as plain predicates so Parquet can use them."""
    loc = _col(location)
    return (
        loc.isNotNull()
        & (loc != "")
        & ~loc.startswith("||")
        & ~loc.contains("#")
        & ~loc.contains("=====")
        & ~loc.isin(*INDICATOR_JUNK_LABELS)
    )


def keeps_country(country) -> Column:
    return ~_col(country).isin(*COUNTRY_JUNK)


def keeps_parameter_label(location) -> Column:
    """Raw-label filter of parameter sheets and of furnace-share rows."""
    loc = _col(location)
    return loc.isNotNull() & ~loc.isin(*PARAMETER_JUNK_LABELS)


def matches_keywords(c, keywords) -> Column:
    """Case-insensitive substring match on any keyword; ``Seafood`` matches ``eaf`` on purpose."""
    low = F.lower(_col(c))
    cond = F.lit(False)
    for word in keywords:
        cond = cond | low.contains(word.lower())
    return cond
