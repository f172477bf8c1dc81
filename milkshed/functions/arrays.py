"""Statistics of one series held as an ``array<double>``.

Most helpers mention their argument more than once, so pass a column or a bound variable.
"""

from milkshed.functions.sql import let


def total(values: str) -> str:
    return f"aggregate({values}, 0D, (_sum, _x) -> _sum + _x)"


def mean(values: str) -> str:
    """Return the mean, or null for an empty array."""
    return f"try_divide({total(values)}, size({values}))"


def sum_of_squares(values: str) -> str:
    return f"aggregate({values}, 0D, (_sum, _x) -> _sum + _x * _x)"


def centred(values: str) -> str:
    return let("_mean", mean(values), f"transform({values}, _x -> _x - _mean)")


def variance(values: str) -> str:
    return f"try_divide({sum_of_squares(centred(values))}, size({values}))"


def is_constant(values: str) -> str:
    return f"(array_min({values}) = array_max({values}))"


def after(values: str, count: str | int) -> str:
    """Drop the first ``count`` elements."""
    return f"slice({values}, {count} + 1, size({values}))"


def differences(values: str, lag: int = 1) -> str:
    return f"transform({after(values, lag)}, (_x, _t) -> _x - {values}[_t])"


def lagged_product(values: str, lag: str) -> str:
    """Return the sum of ``values[t] * values[t - lag]`` over ``t``."""
    return total(f"transform({after(values, lag)}, (_x, _t) -> _x * {values}[_t])")


def autocovariances(deviations: str, max_lag: str | int) -> str:
    """Return the autocovariances for lags 0 to ``max_lag``, normalised by the full length."""
    product = lagged_product(deviations, "_lag")
    return f"transform(sequence(0, {max_lag}), _lag -> {product} / size({deviations}))"


def partial_autocorrelations(acf: str) -> str:
    """Compute the PACF by Durbin-Levinson recursion. Like ``acf``, the result starts at lag 0."""
    predicted_acf = total(
        f"transform(_fit.phi, (_phi, _j) -> _phi * {acf}[_order - 1 - _j])"
    )
    updated_phi = (
        "transform(_fit.phi, (_phi, _j) -> _phi - _last * _fit.phi[_order - 2 - _j])"
    )
    next_state = f"""named_struct(
        'phi', array_append({updated_phi}, _last),
        'pacf', array_append(_fit.pacf, _last),
        'noise', _fit.noise * (1 - _last * _last))"""
    step = let(
        "_last", f"try_divide({acf}[_order] - {predicted_acf}, _fit.noise)", next_state
    )
    return f"""aggregate(
        sequence(1, size({acf}) - 1),
        named_struct('phi', cast(array() AS array<double>), 'pacf', array(1D), 'noise', 1D),
        (_fit, _order) -> {step},
        _fit -> _fit.pacf)"""


def solve_linear(augmented: str) -> str:
    """Solve a small positive-definite system (rows of [A | b]) by Gauss-Jordan elimination."""
    return f"""aggregate(
        sequence(0, size({augmented}) - 1),
        {augmented},
        (_rows, _p) -> transform(_rows, (_row, _i) -> zip_with(_row, _rows[_p],
            (_a, _b) -> IF(_i = _p, _b / _rows[_p][_p], _a - _row[_p] * _b / _rows[_p][_p]))),
        _rows -> transform(_rows, _row -> element_at(_row, -1)))"""
