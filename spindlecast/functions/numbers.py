"""Missing-value handling, number parsing and unit conversion."""

from spindlecast.functions.sql import text
from spindlecast.signals import MS_PER_HOUR

_DECIMAL_PATTERN = text(
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)


def is_finite(value: str) -> str:
    """Build a predicate that is false for null, infinities and NaN, which Spark sorts above infinity."""
    return f"((abs({value}) < double('inf')) IS TRUE)"


def finite_or_zero(value: str) -> str:
    """Replace null, NaN and infinities with 0, so an unreported duration counts as zero."""
    return f"if(abs({value}) < double('inf'), {value}, 0D)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, the library's only representation of a missing value."""
    return f"nanvl({value}, double(NULL))"


def parse_decimal(value: str) -> str:
    """Parse a finite, optionally space-padded decimal, or return null. A plain cast would accept '1d' and 'NaN'."""
    parsed = f"try_cast({value} AS double)"
    return f"CASE WHEN trim({value}) RLIKE {_DECIMAL_PATTERN} AND {is_finite(parsed)} THEN {parsed} END"


def ms_to_hours(milliseconds: str) -> str:
    """Convert telemetry milliseconds to hours, the unit used in all tables."""
    return f"double({milliseconds}) / {MS_PER_HOUR}D"
