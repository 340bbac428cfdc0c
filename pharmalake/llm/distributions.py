"""Exact quantiles of discrete distributions, as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
    when,
)


def _discrete_quantile(
    q: Column,
    max_count: Column,
    initial_log_pmf: Column,
    pmf_ratio: Callable[[Column], Column],
) -> Column:
    """Count the values from 0 to `max_count` whose cumulative probability is at most `q`.

    The probability mass function (PMF) is tracked in log space, as its first terms underflow for means above 700.
    """

    def make_state(log_pmf: Column, cdf: Column, quantile: Column) -> Column:
        return struct(
            log_pmf.alias("log_mass"),
            cdf.alias("cumulative"),
            quantile.cast("long").alias("passed"),
        )

    def update_state(acc: Column, k: Column) -> Column:
        cdf = acc.cumulative + exp(acc.log_mass)
        quantile = acc.passed + (cdf <= q).cast("long")
        return make_state(acc.log_mass + log(pmf_ratio(k)), cdf, quantile)

    initial_state = make_state(initial_log_pmf, lit(0.0), lit(0))
    return aggregate(
        sequence(lit(0), max_count), initial_state, update_state, lambda acc: acc.passed
    )


def poisson_quantile(q: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds `q`, or 0 if the mean is not positive."""
    max_count = ceil(mean + 10 * sqrt(mean) + 10)
    return when(
        mean > 0, _discrete_quantile(q, max_count, -mean, lambda k: mean / (k + 1))
    ).otherwise(0)


def binomial_quantile(q: float, trials: Column, success_prob: float) -> Column:
    """Return the smallest number of successes whose cumulative probability exceeds `q`. Requires `q < 0.5`."""
    odds = success_prob / (1 - success_prob)
    initial_log_pmf = trials * log1p(lit(-success_prob))
    return _discrete_quantile(
        lit(q),
        ceil(trials * success_prob),
        initial_log_pmf,
        lambda k: odds * (trials - k) / (k + 1),
    )
