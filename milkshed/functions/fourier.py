"""Low-frequency Fourier terms used as date features by the production model."""

from milkshed.functions.arrays import after
from milkshed.functions.sql import let

# Feature name -> (trigonometric function, cycle length in steps, harmonic).
FOURIER_TERMS = {
    "sin_365_k1": ("sin", 365, 1),
    "cos_365_k1": ("cos", 365, 1),
    "sin_365_k2": ("sin", 365, 2),
    "cos_365_k2": ("cos", 365, 2),
    "sin_365_k3": ("sin", 365, 3),
    "cos_365_k3": ("cos", 365, 3),
    "sin_182_k1": ("sin", 182.5, 1),
    "cos_182_k1": ("cos", 182.5, 1),
    "sin_182_k3": ("sin", 182.5, 3),
    "cos_182_k3": ("cos", 182.5, 3),
    "cos_91_k2": ("cos", 91.25, 2),
    "cos_91_k3": ("cos", 91.25, 3),
}


def fourier_terms(period: str, step_days: str) -> dict[str, str]:
    """Return a date's Fourier terms, with time in ``step_days``-day steps since the Unix epoch."""
    return {
        name: f"{func}(2 * pi() * {harmonic} / {cycle_length}D * (unix_date({period}) / {step_days}))"
        for name, (func, cycle_length, harmonic) in FOURIER_TERMS.items()
    }


def distinct_fourier_terms(period: str, step_days: str) -> str:
    """Return the Fourier terms as an array, deduplicated by function and frequency."""
    distinct_terms = {}
    for expr, (func, cycle_length, harmonic) in zip(
        fourier_terms(period, step_days).values(), FOURIER_TERMS.values()
    ):
        distinct_terms.setdefault((func, cycle_length / harmonic), expr)
    return f"array({', '.join(distinct_terms.values())})"


def median_step_days(periods: str) -> str:
    """Return the median gap in days between consecutive sorted dates; null for fewer than two."""
    gaps = f"sort_array(transform({after(periods, 1)}, (_p, _i) -> datediff(_p, {periods}[_i])))"
    low = "get(_gaps, int((size(_gaps) - 1) div 2))"
    high = "get(_gaps, int(size(_gaps) div 2))"
    return let("_gaps", gaps, f"({low} + {high}) / 2")
