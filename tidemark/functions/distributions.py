"""Normal and chi-square distribution functions as native expressions, since Spark SQL provides neither.

Input columns are passed by name.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.sql import literal_sql

# Each pair holds the numerator and denominator coefficients, highest power first.

# Normal tail, accurate to about 1e-15 (Hart 1968, as given by West 2005).
_TAIL_COEFFS = (
    (
        3.52624965998911e-2,
        0.700383064443688,
        6.37396220353165,
        33.912866078383,
        112.079291497871,
        221.213596169931,
        220.206867912376,
    ),
    (
        8.83883476483184e-2,
        1.75566716318264,
        16.064177579207,
        86.7807322029461,
        296.564248779674,
        637.333633378831,
        793.826512519948,
        440.413735824752,
    ),
)
# Normal quantile in the centre, the tails and the far tails (Wichura 1988, algorithm AS 241).
_QUANTILE_CENTRE_COEFFS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_QUANTILE_TAIL_COEFFS = (
    (
        7.7454501427834140764e-4,
        2.27238449892691845833e-2,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        1.51986665636164571966e-2,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_QUANTILE_FAR_TAIL_COEFFS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        1.2426609473880784386e-3,
        2.6532189526576123093e-2,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        1.48753612908506148525e-2,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)


def _rational_function_sql(x: str, coefficients: Sequence[Sequence[float]]) -> str:
    numerator, denominator = (
        reduce(lambda acc, c: f"({acc} * {x} + {c})", map(literal_sql, cs))
        for cs in coefficients
    )
    return f"{numerator} / {denominator}"


def _normal_tail_sql(z: str) -> str:
    """Build SQL for the probability that a standard normal variable exceeds ``|z|``."""
    x = f"abs({z})"
    return f"if({x} > 40, 0, exp(-0.5D * {x} * {x}) * {_rational_function_sql(x, _TAIL_COEFFS)})"


def normal_cdf(z: str) -> Column:
    return expr(f"0.5D + signum({z}) * (0.5D - {_normal_tail_sql(z)})")


def with_normal_quantile(rows: DataFrame, p: str, name: str) -> DataFrame:
    """Add a column with the standard normal quantile (inverse CDF) of ``p``, for ``0 < p < 1``.

    The polynomial argument is computed in a temporary column. Inlining it in every term would make
    the generated method too large for the JVM to compile.
    """
    q = f"({p} - 0.5D)"
    tail_distance = f"sqrt(-ln(least({p}, 1 - {p})))"

    def select_by_region(centre: str, tail: str, far_tail: str) -> Column:
        return expr(
            f"CASE WHEN abs({q}) <= 0.425D THEN {centre} WHEN {tail_distance} <= 5 THEN {tail} ELSE {far_tail} END"
        )

    polynomial_arg = select_by_region(
        f"0.180625D - {q} * {q}", f"{tail_distance} - 1.6D", f"{tail_distance} - 5"
    )
    quantile = select_by_region(
        f"{q} * {_rational_function_sql('_r', _QUANTILE_CENTRE_COEFFS)}",
        f"signum({q}) * {_rational_function_sql('_r', _QUANTILE_TAIL_COEFFS)}",
        f"signum({q}) * {_rational_function_sql('_r', _QUANTILE_FAR_TAIL_COEFFS)}",
    )
    return rows.withColumn("_r", polynomial_arg).withColumn(name, quantile).drop("_r")


def chi_square_tail(statistic: str, degrees_of_freedom: str) -> Column:
    """Return the chi-square upper tail probability for integer degrees of freedom, or null if they aren't positive.

    Evaluates a finite Poisson-like series, plus a normal tail term for odd degrees of freedom. Terms
    are computed in log space to avoid underflow when the degrees of freedom are large.
    """
    series = f"""aggregate(
        slice(sequence(1, k), 1, k div 2),
        named_struct(
            'log_term', k % 2 * (ln(x / 2) / 2 - {literal_sql(math.lgamma(1.5))}) - x / 2,
            'total', if(k % 2 = 1, 2 * {_normal_tail_sql("sqrt(x)")}, 0)),
        (s, step) -> named_struct(
            'log_term', s.log_term + ln(x / (2 * step + k % 2)),
            'total', s.total + exp(s.log_term)),
        s -> least(s.total, 1))"""
    # Bind both inputs as lambda arguments so each is evaluated once, even if the optimizer inlines them.
    tail = f"CASE WHEN k > 0 AND x > 0 THEN {series} WHEN k > 0 AND x <= 0 THEN 1 END"
    return expr(
        f"zip_with(array({statistic}), array({degrees_of_freedom}), (x, k) -> {tail})[0]"
    )
