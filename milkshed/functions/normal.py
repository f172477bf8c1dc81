"""SQL expressions for the standard normal distribution, which Spark has no built-ins for."""

from milkshed.functions.sql import polynomial

Z_95 = 1.96

# Numerator and denominator of the tail probability, constant term first (Hart 1968, algorithm 5666).
TAIL_COEFFICIENTS = (
    (
        220.206867912376,
        221.213596169931,
        112.079291497871,
        33.912866078383,
        6.37396220353165,
        0.700383064443688,
        0.0352624965998911,
    ),
    (
        440.413735824752,
        793.826512519948,
        637.333633378831,
        296.564248779674,
        86.7807322029461,
        16.064177579207,
        1.75566716318264,
        0.0883883476483184,
    ),
)
# Same layout for the quantile's central and outer ranges (Wichura 1988, algorithm AS 241).
CENTRAL_QUANTILE_COEFFICIENTS = (
    (
        3.3871328727963666,
        133.14166789178438,
        1971.5909503065514,
        13731.693765509461,
        45921.953931549871,
        67265.770927008701,
        33430.575583588128,
        2509.0809287301227,
    ),
    (
        1.0,
        42.313330701600911,
        687.18700749205791,
        5394.1960214247511,
        21213.794301586596,
        39307.895800092711,
        28729.085735721943,
        5226.4952788528546,
    ),
)
OUTER_QUANTILE_COEFFICIENTS = (
    (
        1.4234371107496836,
        4.6303378461565453,
        5.7694972214606914,
        3.6478483247632046,
        1.2704582524523684,
        0.24178072517745061,
        0.022723844989269185,
        7.7454501427834141e-4,
    ),
    (
        1.0,
        2.0531916266377588,
        1.6763848301838038,
        0.68976733498510000,
        0.14810397642748007,
        0.015198666563616457,
        5.4759380849953449e-4,
        1.0507500716444168e-9,
    ),
)


def density(z: str) -> str:
    return f"(exp(-0.5D * ({z}) * ({z})) / sqrt(2 * pi()))"


def tail_probability(z: str) -> str:
    """Return the one-sided tail probability beyond ``abs(z)``."""
    clipped_abs_z = f"IF(abs({z}) > 40, 40D, abs({z}))"
    return f"(exp(-0.5D * ({z}) * ({z})) * {_ratio(clipped_abs_z, TAIL_COEFFICIENTS)})"


def cdf(z: str) -> str:
    return f"abs(IF(({z}) > 0, 1D, 0D) - {tail_probability(z)})"


def quantile(p: str) -> str:
    """Return the inverse CDF, to full precision when ``p`` is at least 1e-11 from 0 and 1."""
    offset = f"(({p}) - 0.5D)"
    central = f"{offset} * {_ratio(f'0.180625D - {offset} * {offset}', CENTRAL_QUANTILE_COEFFICIENTS)}"
    outer = _ratio(
        f"sqrt(-ln(least({p}, 1 - ({p})))) - 1.6D", OUTER_QUANTILE_COEFFICIENTS
    )
    return f"IF(abs({offset}) <= 0.425D, {central}, sign({offset}) * {outer})"


def _ratio(x: str, coefficients: tuple[tuple[float, ...], tuple[float, ...]]) -> str:
    numerator, denominator = coefficients
    return f"{polynomial(x, numerator)} / {polynomial(x, denominator)}"
