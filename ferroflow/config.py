"""Fixed rules of the steel forecast: tokens, junk labels, thresholds and lookup lists.

Every value a pipeline needs lives here, so a data team can read the business rules in one place
and pass changed copies of ``Settings`` to the jobs instead of editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Spark types used throughout: quantities, fractions and wide intermediates.
DEC = "decimal(18,6)"
FRAC = "decimal(18,8)"
SUM_DEC = "decimal(28,6)"

# Year columns of an indicator sheet, 1995 to 2033, named y1995 ... y2033.
SHEET_FIRST_YEAR = 1995
SHEET_LAST_YEAR = 2033
SHEET_YEARS = tuple(range(SHEET_FIRST_YEAR, SHEET_LAST_YEAR + 1))

# The six label columns that precede the year columns of an indicator sheet, in order.
SHEET_LABELS = ("location", "indicator", "sector", "nace_code", "source", "contact_email")

# Names given to the seven positional columns of a parameter sheet, in order.
PARAMETER_COLUMNS = ("location", "indicator_used", "best_correlation", "slope", "intercept", "cagr", "swip")

# A plain decimal number, optionally signed, with an optional exponent. "\z" anchors at the very
# end of the text (a bare "$" would also accept a trailing newline in Java regexes).
NUMBER_RE = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
NUMBER_PATTERN = rf"^{NUMBER_RE}\z"
# Digits with at most one point, few enough to fit a quantity: nearly all cells, read without the steps for other forms.
PLAIN_PATTERN = r"^-?[0-9]{1,12}(\.[0-9]*)?\z"
# A number whose digits are all zero, whatever its exponent.
ZERO_PATTERN = r"^[+-]?(0+\.?0*|\.0+)([eE][+-]?\d+)?\z"
# Two numbers joined by a dash, such as "10-20": a range typed into a single cell.
RANGE_PATTERN = rf"^{NUMBER_RE}-{NUMBER_RE}\z"
# First number inside an industry-code label such as "C24.10".
CODE_PATTERN = r"\d+\.?\d*"

# Spreadsheet error and placeholder tokens that mean "no value" in parameter and ratio cells.
BASE_TOKENS = ("#REF!", "#NAME?", "#ERROR!", "", "NULL", "n/a", "#N/A")
# Indicator cells additionally use these placeholders.
WIDE_TOKENS = BASE_TOKENS + ("NA", "-", "|")
# Characters deleted from an indicator cell before it is read as a number.
MEASURE_STRIP = " ,$%"

# A separator row of 43 pipes found in exported sheets.
PIPE_RULE = "|" * 43
# Whole-label junk in indicator sheets.
INDICATOR_JUNK_LABELS = ("Total - World", "WSA and file calculation match", "Manufacturing")
# Whole-label junk in parameter sheets and in the furnace-share extraction.
PARAMETER_JUNK_LABELS = ("", "Total - World", "WSA and file calculation match", PIPE_RULE)
# Labels dropped after the country has been cut out of the location.
COUNTRY_JUNK = ("", "Total - World")

# Indicator names that hold electric-arc-furnace shares, matched case-insensitively as substrings.
EAF_KEYWORDS = ("eaf", "arc furnace")

# Method and routing labels written into the outputs.
MODEL_ROUTE = "OE_INDICATOR"
FALLBACK_ROUTE = "SWIP"
MODEL_METHOD = "OE_MODEL"
FALLBACK_METHOD = "SWIP"
MANUAL_TIER = "manual_override"
MODELED_TIER = "modeled"
FALLBACK_TIER = "swip_fallback"
DEMAND_METHOD = "calculated"

# Country to region list of the dashboard; countries not listed map to "Other".
REGIONS = {
    "Asia": (
        "China", "India", "Japan", "South Korea", "Vietnam", "Thailand", "Malaysia", "Indonesia",
        "Philippines", "Singapore", "Taiwan",
    ),
    "Europe": (
        "Germany", "France", "Italy", "Spain", "UK", "Netherlands", "Belgium", "Poland", "Sweden",
        "Czech Republic", "Austria", "Switzerland", "Norway", "Denmark", "Finland", "Portugal", "Greece",
        "Ireland", "Hungary", "Romania", "Ukraine", "Russia", "Turkey",
    ),
    "North America": ("USA", "Canada", "Mexico"),
    "South America": ("Brazil", "Argentina", "Chile", "Colombia", "Peru"),
    "Middle East & Africa": (
        "Saudi Arabia", "Iran", "UAE", "Qatar", "Kuwait", "Iraq", "Egypt", "Algeria", "South Africa",
        "Kenya", "Morocco", "Tunisia", "Nigeria", "Ethiopia", "Ghana",
    ),
    "Oceania": ("Australia", "New Zealand"),
    "C.I.S.": ("Kazakhstan", "Azerbaijan", "Uzbekistan", "Belarus", "Armenia", "Georgia", "Moldova"),
}
OTHER_REGION = "Other"


@dataclass(frozen=True)
class Settings:
    """Tunable parameters of the forecast jobs, with the defaults analysts work with."""

    horizon: tuple[int, int] = (2003, 2033)
    correlation_threshold: Decimal = Decimal("0.7")
    fallback_year: int = 2023
    fallback_value: Decimal = Decimal("1000")
    # Raw material per tonne of crude steel: iron ore and coking coal per BOF tonne, scrap per EAF tonne.
    iron_ore_per_bof: Decimal = Decimal("1.6")
    coking_coal_per_bof: Decimal = Decimal("0.8")
    scrap_per_eaf: Decimal = Decimal("1.1")
    eaf_keywords: tuple[str, ...] = EAF_KEYWORDS
    regions: dict = field(default_factory=lambda: REGIONS)

    @property
    def horizon_years(self) -> tuple[int, ...]:
        return tuple(range(self.horizon[0], self.horizon[1] + 1))


DEFAULT = Settings()
