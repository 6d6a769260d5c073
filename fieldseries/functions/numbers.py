"""Numeric SQL expressions. By convention, numeric values in this library are either finite or null."""

# Sentinel that tower loggers write for a missing measurement.
MISSING_SENTINEL = -9999

_DECIMAL = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def double(value: float) -> str:
    """Format a Python float as a full-precision double literal; SQL would parse a bare ``0.05`` as a decimal."""
    return f"double('{float(value)!r}')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def coerce_numeric(text: str) -> str:
    """Parse a decimal with optional sign, exponent and surrounding spaces; return null for anything else.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    return f"IF({text} RLIKE r'{_DECIMAL}', {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def null_sentinels(value: str, sentinel: float = MISSING_SENTINEL) -> str:
    """Replace the logger's missing-value sentinel with null."""
    return f"nullif({value}, {double(sentinel)})"


def floor_div(value: str, divisor: int) -> str:
    """Divide and round towards negative infinity, returning an integer."""
    return f"int(floor(({value}) / {divisor}))"
