"""Ordinary least squares per series in Spark SQL: aggregate the moments, then apply `solve_normal_equations`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    size,
    struct,
)

from panelcast.functions import arrays
from panelcast.functions.frames import with_column_evaluated_once
from panelcast.functions.numbers import CONSTANT_TOLERANCE
from panelcast.layout import NOISE_COLUMN, Layout
from panelcast.operators.packing import pack_series, unpack_weeks

# The 95% critical value of the chi-squared distribution with one degree of freedom.
CHI_SQUARED_CRITICAL_1DF = 3.84


def with_residuals(packed: DataFrame, layout: Layout) -> DataFrame:
    """Add the `residuals` array of each packed series' regression with an intercept. Residuals are 0 at gaps."""
    n_regressors = len(layout.regressors)
    centered_sql = f"transform(series_x || array(series_y), c -> {arrays.demean('c')})"
    effects = "".join(
        f" - _slopes[{i}] * _columns[{i}][t]" for i in range(n_regressors)
    )
    solved = with_column_evaluated_once(packed, "_columns", expr(centered_sql))
    solved = with_column_evaluated_once(
        solved,
        "_slopes",
        expr(arrays.solve_normal_equations(arrays.cross_products("_columns"))).swept[
            n_regressors
        ],
    )
    residuals = expr(f"transform(_columns[{n_regressors}], (y, t) -> y{effects})")
    return with_column_evaluated_once(solved, "residuals", residuals).drop(
        "_columns", "_slopes"
    )


def drop_exact_fits(packed: DataFrame, layout: Layout) -> DataFrame:
    """Apply `with_residuals` and drop series whose residuals are all within rounding error of 0."""
    return with_residuals(packed, layout).filter(
        f"exists(residuals, r -> abs(r) > {CONSTANT_TOLERANCE}d)"
    )


def compute_fitted_values(panel: DataFrame, layout: Layout) -> DataFrame:
    """Return each row's `fitted` value and `residual` from a per-series regression."""
    packed = with_residuals(pack_series(panel, layout), layout)
    fitted = "(series_y[t] - residuals[t])"
    return unpack_weeks(
        packed, layout, f"{fitted} AS fitted", f"series_y[t] - {fitted} AS residual"
    )


def fit_ols_by_group(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Regress the last of `variables` on the others and an intercept, per group. Rows must be complete.

    Returns the row count `n`, the variables' `means`, the `swept` covariances, the `unexplained` variances,
    and any `extra_aggs`. Only partial moments are shuffled, so groups can be of any size.
    """
    quoted_cols = [f"`{name}`" for name in variables]
    constant_flags = {name: f"min({name}) = max({name})" for name in quoted_cols}
    means = ", ".join(
        f"if({constant_flags[name]}, min({name}), avg({name}))" for name in quoted_cols
    )
    covariances = arrays.lower_triangle(
        quoted_cols,
        lambda a, b: f"if({constant_flags[a]} OR {constant_flags[b]}, 0d, covar_pop({a}, {b}))",
    )
    moments = df.groupBy(*keys).agg(
        expr("count(*) AS n"),
        expr(f"array({means}) AS means"),
        expr(f"{covariances} AS moments"),
        *extra_aggs,
    )
    return moments.select(
        "*", inline(array(expr(arrays.solve_normal_equations("moments"))))
    )


def estimate_coefficients(panel: DataFrame, layout: Layout) -> DataFrame:
    """Return each series' `estimate` and classical `std_error` per `term`; both are null for terms dropped from the fit."""
    n_regressors = len(layout.regressors)
    indices = range(n_regressors)
    included = [f"swept[{i}][{i}] != 0" for i in indices]
    residual_dof = "n - 1" + "".join(
        f" - int({is_included})" for is_included in included
    )
    intercept = f"means[{n_regressors}]" + "".join(
        f" - swept[{n_regressors}][{i}] * means[{i}]" for i in indices
    )
    leverage = [
        f" - means[{i}] * means[{j}] * swept[{max(i, j)}][{min(i, j)}]"
        for i in indices
        for j in indices
    ]

    def build_term(
        name: str, is_included: str, estimate: str, variance_factor: str
    ) -> Column:
        return struct(
            lit(name).alias("term"),
            expr(f"if({is_included}, {estimate}, NULL) AS estimate"),
            expr(
                f"if({is_included}, sqrt(scale * ({variance_factor})), NULL) AS std_error"
            ),
        )

    terms = [build_term("intercept", "true", intercept, "1" + "".join(leverage))]
    terms += [
        build_term(
            layout.regressors[i],
            included[i],
            f"swept[{n_regressors}][{i}]",
            f"-swept[{i}][{i}]",
        )
        for i in indices
    ]
    fits = fit_ols_by_group(panel, layout.keys, [*layout.regressors, layout.target])
    scale = expr(f"try_divide(unexplained[{n_regressors}], {residual_dof})")
    return fits.withColumn("scale", scale).select(*layout.keys, inline(array(*terms)))


def measure_noise_effect(
    panel: DataFrame, layout: Layout, min_rows: int = 10
) -> DataFrame:
    """Compare R-squared with and without the noise regressor, and flag a significant gain as `suspect`.

    `shared_weeks` counts rows whose noise value is duplicated within the series, as happens for filled weeks.
    """
    other_regressors = [name for name in layout.regressors if name != NOISE_COLUMN]
    n_occurrences = count("*").over(Window.partitionBy(*layout.keys, NOISE_COLUMN))
    with_counts = panel.repartition(*layout.keys).withColumn("_repeats", n_occurrences)
    shared_weeks = expr("int(count_if(_repeats > 1)) AS shared_weeks")
    fits = fit_ols_by_group(
        with_counts,
        layout.keys,
        [*other_regressors, NOISE_COLUMN, layout.target],
        shared_weeks,
    )
    r2_without, r2_with = (
        expr(f"1 - unexplained[{len(other_regressors) + offset}] / unexplained[0]")
        for offset in (0, 1)
    )
    gain = (r2_with - r2_without) * (col("n") - len(other_regressors) - 2)
    return fits.filter(f"unexplained[0] > 0 AND n >= {min_rows}").select(
        *layout.keys,
        "shared_weeks",
        r2_without.alias("r2_without"),
        r2_with.alias("r2_with"),
        (gain > greatest(CHI_SQUARED_CRITICAL_1DF * (1 - r2_with), lit(1e-6))).alias(
            "suspect"
        ),
    )


def score_ar_orders(
    panel: DataFrame, layout: Layout, max_order: int = 5, min_rows: int = 20
) -> DataFrame:
    """Return `rss` and `aicc` per series and autoregressive order `p` up to `max_order`, flagging the best as `chosen`.

    All orders are fitted on the same rows in one `solve_normal_equations` call. The first difference is regressed
    on the previous level and lagged differences, which is equivalent to regressing on lagged levels but is
    numerically stable for trending series. Series with an exact fit at any order have no finite AICc and are excluded.
    """
    lagged_diffs = [
        f"slice(moves, {max_order - lag}, n)" for lag in (*range(1, max_order), 0)
    ]
    variables = f"array(slice(series_y, {max_order}, n), {', '.join(lagged_diffs)})"
    outcomes = f"slice(series_y, {max_order + 1}, n)"
    total_sum_squares = arrays.let(
        "c", outcomes, arrays.total(arrays.demean("c"), "item * item")
    )
    unexplained = (
        f"{arrays.solve_normal_equations(arrays.cross_products('columns'))}.unexplained"
    )
    rss_by_order = arrays.let(
        "ss",
        total_sum_squares,
        f"transform({unexplained}, (v, p) -> if(p = 0, ss, least(v, ss)))",
    )
    aicc = "n * (ln(2 * pi() * rss / n) + 1) + 2 * (p + 2) + try_divide(2 * (p + 2) * (p + 3), n - p - 3)"

    packed = pack_series(panel, layout.with_regressors()).filter(
        size("series_y") >= max(min_rows, max_order + 1)
    )
    packed = packed.withColumns(
        {
            "n": size("series_y") - max_order,
            "moves": expr(arrays.differences("series_y")),
        }
    )
    packed = with_column_evaluated_once(
        packed, "columns", expr(f"transform({variables}, c -> {arrays.demean('c')})")
    )
    return (
        with_column_evaluated_once(packed, "sums", expr(rss_by_order))
        .filter("array_min(sums) >= 1e-4")
        .selectExpr("*", f"transform(sums, (rss, p) -> {aicc}) AS scores")
        .selectExpr(
            "*",
            "array_position(scores, array_min(scores)) - 1 AS best",
            "posexplode(sums) AS (p, rss)",
        )
        .select(
            *layout.keys,
            "p",
            "rss",
            expr("scores[p] AS aicc"),
            expr("p = best AS chosen"),
        )
    )
