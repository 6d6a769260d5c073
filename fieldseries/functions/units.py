"""Unit conversions and spectral indices."""

from fieldseries.functions.numbers import double, finite_or_null

ZERO_CELSIUS_K = 273.15
# Scale factor of the thermal product, in kelvin per raw count.
THERMAL_SCALE = 0.02


def fraction_to_percent(fraction: str) -> str:
    """Convert volumetric soil moisture from a fraction to a percentage."""
    return f"({fraction}) * 100"


def metres_to_mm(metres: str) -> str:
    """Convert precipitation from metres to millimetres."""
    return f"({metres}) * 1000"


def kelvin_to_celsius(kelvin: str) -> str:
    """Convert a temperature from kelvin to degrees Celsius."""
    return f"({kelvin}) - {double(ZERO_CELSIUS_K)}"


def thermal_counts_to_celsius(counts: str) -> str:
    """Convert the thermal product's raw counts to degrees Celsius."""
    return kelvin_to_celsius(f"({counts}) * {double(THERMAL_SCALE)}")


def normalised_difference(band_a: str, band_b: str) -> str:
    """Compute ``(band_a - band_b) / (band_a + band_b)``, or null if either band is not finite or the sum is 0."""
    return finite_or_null(f"try_divide({band_a} - {band_b}, {band_a} + {band_b})")


def ndvi(near_infrared: str = "b8", red: str = "b4") -> str:
    """Compute the normalised difference vegetation index."""
    return normalised_difference(near_infrared, red)


def ndwi(near_infrared: str = "b8a", shortwave_infrared: str = "b11") -> str:
    """Compute the normalised difference water index of vegetation (Gao, 1996)."""
    return normalised_difference(near_infrared, shortwave_infrared)
