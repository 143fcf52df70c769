"""Spark SQL expressions for arithmetic on series stored as arrays, evaluated in the JVM.

Each function takes and returns SQL strings, since nested lambdas are much faster to build that way than as Columns.
"""

from collections.abc import Callable, Sequence

# Residual variance below these fractions of a variable's total variance is treated as rounding error.
COLLINEARITY_TOLERANCE = 1e-10
EXACT_FIT_TOLERANCE = 1e-14


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`. Spark would otherwise recompute it per lambda call."""
    return f"transform(array({value}), {name} -> {body})[0]"


def total(values: str, term: str = "item") -> str:
    """Sum the expression `term` over an array, with each element bound to `item`."""
    return f"aggregate({values}, 0d, (running, item) -> running + {term})"


def value_range(values: str) -> str:
    """Return the difference between an array's maximum and minimum."""
    return f"(array_max({values}) - array_min({values}))"


def median(values: str) -> str:
    """Return the median of a non-empty array, averaging the two middle values if its length is even."""
    return let(
        "v", f"sort_array({values})", "(v[(size(v) - 1) div 2] + v[size(v) div 2]) / 2"
    )


def mean(values: str) -> str:
    """Return the mean of the named array. The result is exact for a constant array."""
    return f"if({value_range(values)} > 0, {total(values)} / size({values}), array_min({values}))"


def demean(values: str) -> str:
    """Subtract the mean from each element of the named array."""
    return let("level", mean(values), f"transform({values}, item -> item - level)")


def fill_nulls_with_mean(values: str) -> str:
    """Replace nulls in the named array with the mean of its non-null values."""
    non_null_mean = let("known", f"array_compact({values})", mean("known"))
    return let(
        "level", non_null_mean, f"transform({values}, item -> coalesce(item, level))"
    )


def _map_sliding_window(values: str, max_offset: int, term: str) -> str:
    """Evaluate `term` over each complete sliding window v[t] .. v[t + max_offset]."""
    return let(
        "v",
        values,
        f"transform(slice(v, 1, greatest(size(v) - {max_offset}, 0)), (item, t) -> {term})",
    )


def differences(values: str, lag: int = 1) -> str:
    """Return the series differenced at the given lag."""
    return _map_sliding_window(values, lag, f"v[t + {lag}] - item")


def centred_moving_average(values: str, width: int) -> str:
    """Return the centred moving average, omitting width // 2 positions at each end.

    An even width uses one extra value and gives both endpoints half weight. Window sums are built from
    partial sums, so a width of 52 costs 4 + 13 additions per value.
    """
    block_size = max(
        size for size in range(1, int(width**0.5) + 1) if width % size == 0
    )
    terms = [f"v[t + {i}]" for i in range(block_size)]
    if width % 2 == 0:
        terms[0] = f"(item + v[t + {block_size}]) / 2"
    block_sums = _map_sliding_window(values, block_size - width % 2, " + ".join(terms))
    return _map_sliding_window(
        block_sums,
        width - block_size,
        f"({' + '.join(f'v[t + {i}]' for i in range(0, width, block_size))}) / {width}",
    )


def seasonal_means(values: str, period: int) -> str:
    """Return the mean at each position in the seasonal cycle. The array must cover at least one full period."""
    indices = f"sequence(season, size(v) - 1, {period})"
    season_mean = f"{total(indices, 'v[item]')} / size({indices})"
    return let(
        "v", values, f"transform(sequence(0, {period - 1}), season -> {season_mean})"
    )


def lower_triangle(names: Sequence[str], entry_sql: Callable[[str, str], str]) -> str:
    """Build the lower triangle of a symmetric matrix by calling `entry_sql` for each pair of names."""
    rows = (
        ", ".join(entry_sql(a, b) for b in names[: i + 1]) for i, a in enumerate(names)
    )
    return f"array({', '.join(f'array({row})' for row in rows)})"


def cross_products(columns: str) -> str:
    """Return the lower triangle of the Gram matrix for the named array of equal-length, non-empty vectors."""
    dot_product = total("sequence(0, size(a) - 1)", "a[item] * b[item]")
    return f"transform({columns}, (a, i) -> transform(slice({columns}, 1, i + 1), b -> {dot_product}))"


def solve_normal_equations(moments: str) -> str:
    """Solve the normal equations from the lower triangle of the moment matrix (regressors first, target last).

    The sweep operator is applied to each regressor in order, skipping any that is linearly dependent on earlier
    ones, so constant and collinear columns do not cause a failure. The result is a struct. The last row of its
    triangular matrix `swept` starts with the coefficients, and the other rows hold the negated inverse of the
    regressors' moment matrix; both are 0 for a skipped regressor. `unexplained[i]` is the target's residual
    moment after fitting the first i regressors.
    """

    def entry_sql(i: str, j: str) -> str:
        return f"state.swept[greatest({i}, {j})][least({i}, {j})]"

    updated_matrix = f"""transform(state.swept, (cells, i) -> transform(cells, (cell, j) -> CASE
        WHEN i = k AND j = k THEN -scale
        WHEN i = k OR j = k THEN cell * scale + 0d
        ELSE cell - {entry_sql('i', 'k')} * scale * {entry_sql('j', 'k')} END))"""
    residual = "element_at(element_at(next, -1), -1)"
    unexplained = f"state.unexplained || array(if({residual} > {EXACT_FIT_TOLERANCE} * state.unexplained[0], {residual}, 0d))"
    inverse_pivot = f"if(state.swept[k][k] > {COLLINEARITY_TOLERANCE} * given[k][k], 1 / state.swept[k][k], 0d)"
    step = let(
        "next",
        let("scale", inverse_pivot, updated_matrix),
        f"named_struct('swept', next, 'unexplained', {unexplained})",
    )
    initial_state = "named_struct('swept', given, 'unexplained', slice(element_at(given, -1), -1, 1))"
    regressor_indices = "slice(sequence(0, size(given)), 1, size(given) - 1)"
    return let(
        "given",
        moments,
        f"aggregate({regressor_indices}, {initial_state}, (state, k) -> {step})",
    )


def partial_autocorrelations(acf: str) -> str:
    """Compute partial autocorrelations from the ACF at lags 1, 2, ... using the Durbin-Levinson recursion."""
    numerator = total("sequence(0, lag - 1)", "state.weights[item] * r[lag - 1 - item]")
    next_state = """named_struct(
        'weights', transform(state.weights || array(0d), (w, j) -> if(j = 0, w, w - partial * state.weights[lag - j])),
        'partials', state.partials || array(partial),
        'variance', state.variance * (1 - partial * partial))"""
    step = let("partial", f"try_divide({numerator}, state.variance)", next_state)
    initial_state = "named_struct('weights', array(1d), 'partials', array_repeat(0d, 0), 'variance', 1d)"
    return let(
        "r",
        acf,
        f"aggregate(sequence(1, size(r)), {initial_state}, (state, lag) -> {step}).partials",
    )


def kpss_statistic(values: str, tolerance: float) -> str:
    """Return the KPSS statistic for level stationarity (Kwiatkowski, Phillips, Schmidt and Shin, 1992).

    Nulls are ignored. The statistic is 0 if there are no values or their range is at most `tolerance`.
    """
    max_lag = "int(3 * sqrt(size(e)) / 13)"
    lag_products = "aggregate(sequence(item, size(e) - 1), 0d, (so_far, t) -> so_far + e[t] * e[t - item])"
    long_run_sum = total(
        f"sequence(0, {max_lag})",
        f"if(item = 0, 1d, 2 - 2 * item / ({max_lag} + 1)) * {lag_products}",
    )
    squared_cumsums = "aggregate(e, array(0d, 0d), (s, x) -> array(s[0] + x, s[1] + (s[0] + x) * (s[0] + x)))[1]"
    statistic = let(
        "e", demean("known"), f"try_divide({squared_cumsums}, size(e) * {long_run_sum})"
    )
    return let(
        "known",
        f"array_compact({values})",
        f"if({value_range('known')} > {tolerance}d, {statistic}, 0d)",
    )
