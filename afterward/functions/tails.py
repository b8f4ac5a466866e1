"""P-values computed with the Apache Commons Math special functions bundled with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# P-values below this threshold are close to underflow and are reported as 0.
MIN_P_VALUE = 1e-300


def f_test_p_value(statistic: Column, denominator_dof: Column) -> Column:
    """Return the upper-tail probability of the F distribution with one numerator degree of freedom."""
    beta_x = F.try_divide(denominator_dof, denominator_dof + statistic)
    return _call_special_function(
        "Beta", "regularizedBeta", beta_x, denominator_dof / 2, F.lit(0.5)
    )


def t_test_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value under Student's t distribution."""
    return f_test_p_value(statistic * statistic, dof)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution, or 1 if ``dof`` is 0."""
    return F.when(dof == 0, 1.0).otherwise(
        _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
    )


def z_test_p_value(z: Column) -> Column:
    """Return twice the upper-tail probability of the standard normal distribution, capped at 1."""
    return F.when(z <= 0, 1.0).otherwise(
        _call_special_function("Erf", "erfc", z / math.sqrt(2))
    )


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    call = F.java_method(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method_name),
        *double_args,
    )
    p_value = F.when(sum(double_args).isNotNull(), call.cast("double"))
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
