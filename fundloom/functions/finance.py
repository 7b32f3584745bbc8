"""Solve for the annual growth factor (1 + XIRR) of a series of payments, given their final value."""

import math

MIN_GROWTH_FACTOR = 0.01
MAX_GROWTH_FACTOR = 100

# Each Newton step on a convex function reduces the product of its value and derivative to a quarter
# or less, so this limit is enough for double precision. Convergence usually takes three or four steps.
_MAX_STEPS = 80
_TOLERANCE = 1e-13


def growth_factor(payments: str, value: str) -> str:
    """Solve `sum(amount * g ^ years) = value` for `g`, returning null if there is no root in [0.01, 100].

    `payments` is an array of structs with positive `amount` and non-negative `years`, not all zero.
    The logarithm of the sum is convex and increasing in `ln g`, so Newton's method converges from
    any initial guess above the root. By Jensen's inequality, treating all payments as one lump sum
    at their amount-weighted mean age gives such a guess.
    """

    def weighted_sum(term: str) -> str:
        return f"aggregate({payments}, 0D, (so_far, paid) -> so_far + paid.amount * {term})"

    guess = f"try_divide(ln({value} / {weighted_sum('1')}) * {weighted_sum('1')}, {weighted_sum('paid.years')})"
    initial_state = (
        f"struct(least({guess}, {math.log(MAX_GROWTH_FACTOR)}D) AS rate, 1D AS step)"
    )

    # Subtract the largest exponent (log-sum-exp trick) so that very old payments cannot overflow.
    max_exponent = "greatest(at.rate * span.oldest, at.rate * span.newest)"
    compounded = f"paid.amount * exp(at.rate * paid.years - {max_exponent})"
    add_payment = f"struct(sums.worth + {compounded} AS worth, sums.slope + {compounded} * paid.years AS slope)"
    step = f"coalesce(try_divide((ln(sums.worth / {value}) + {max_exponent}) * sums.worth, sums.slope), 0D)"
    newton_update = (
        f"aggregate({payments}, struct(0D AS worth, 0D AS slope), (sums, paid) -> {add_payment}, "
        f"sums -> struct(at.rate - {step} AS rate, {step} AS step))"
    )
    solution = (
        f"aggregate(sequence(1, {_MAX_STEPS}), {initial_state}, "
        f"(at, attempt) -> if(at.step < {_TOLERANCE}, at, {newton_update}), at -> exp(at.rate))"
    )
    age_range = f"struct(array_max({payments}.years) AS oldest, array_min({payments}.years) AS newest)"
    lower, upper = (
        weighted_sum(f"pow({factor}D, paid.years)")
        for factor in (MIN_GROWTH_FACTOR, MAX_GROWTH_FACTOR)
    )
    has_root = f"{value} >= {lower} AND {value} <= {upper}"
    return f"CASE WHEN {has_root} THEN transform(array({age_range}), span -> {solution})[0] END"
