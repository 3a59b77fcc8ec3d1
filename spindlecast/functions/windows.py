"""Window expressions over daily series. Lags and frames count observed rows, not calendar days.

Inputs always have one row per series and day, so window partition size is bounded by the number of days regardless of
how much raw telemetry a plant or machine sends.
"""

from spindlecast.signals import Keys


def _partition_clause(keys: Keys) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


def over_series(keys: Keys) -> str:
    """Return an unordered window over the whole series."""
    return f"OVER ({_partition_clause(keys)})"


def over_days(keys: Keys) -> str:
    """Return a window over the series ordered by day."""
    return f"OVER ({_partition_clause(keys)} ORDER BY day)"


def over_last_rows(window_size: int, keys: Keys, back: int = 0) -> str:
    """Return a window of `window_size` rows ending `back` rows before the current row."""
    return f"OVER ({_partition_clause(keys)} ORDER BY day ROWS BETWEEN {window_size + back - 1} PRECEDING AND {back} PRECEDING)"


def lagged(value: str, offset: int, keys: Keys) -> str:
    """Lag `value` by `offset` rows."""
    return f"lag({value}, {offset}) {over_days(keys)}" if offset else value


def is_window_complete(value: str, window_size: int, keys: Keys, back: int = 0) -> str:
    """Check that the `over_last_rows` frame is full and has no nulls: its first row exists and follows the latest null.

    A running maximum costs one update per row, whereas a sliding count would rescan the frame for every row.
    """
    cumulative_window = f"OVER ({_partition_clause(keys)} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND {back} PRECEDING)"
    return f"{lagged('day', window_size + back - 1, keys)} > max(if({value} IS NULL, day, DATE '0000-01-01')) {cumulative_window}"


def rolling(
    agg_func: str, value: str, window_size: int, keys: Keys, back: int = 0
) -> str:
    """Aggregate over the `over_last_rows` frame. Yields null if the frame is incomplete or contains nulls."""
    return f"if({is_window_complete(value, window_size, keys, back)}, {agg_func}({value}) {over_last_rows(window_size, keys, back)}, NULL)"
