"""Null imputation and column scaling using table-wide statistics.

Each call computes its statistics eagerly in one single-row aggregate and embeds them in the plan as
literals. The input is therefore scanned twice, so materialize it first if it is expensive.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minmax_scale(
    df: DataFrame, columns: Sequence[str], from_zero: bool = False
) -> DataFrame:
    """Rescale each column to [0, 1]. A constant column becomes 0, and nulls stay null.

    `from_zero` fixes the lower bound at 0, for sparse counts whose zero rows are omitted.
    """
    min_exprs = {c: "0" if from_zero else f"min(`{c}`)" for c in columns}
    bounds = df.selectExpr(
        *(f"struct({min_expr}, max(`{c}`))" for c, min_expr in min_exprs.items())
    ).first()
    return _replace(
        df,
        {c: _rescale_expr(f"`{c}`", *min_max) for c, min_max in zip(columns, bounds)},
    )


def fill_with_mean(
    df: DataFrame,
    factors: Mapping[str, float],
    weights: Mapping[str, str] | None = None,
) -> DataFrame:
    """Impute nulls in each column with the mean of its non-null values times its factor.

    `weights` optionally maps a column to a SQL expression for each row's weight in that mean.
    """

    def build_fill_expr(column: str) -> str:
        weight = f"nvl2(`{column}`, double({(weights or {}).get(column, 1)}), NULL)"
        return f"{_double_literal(factors[column])} * try_divide(sum(`{column}` * {weight}), sum({weight}))"

    fill_values = df.selectExpr(*map(build_fill_expr, factors)).first()
    return _replace(
        df, {c: _fill_null_expr(c, value) for c, value in zip(factors, fill_values)}
    )


def fit_scaling(df: DataFrame, columns: Sequence[str], fill_factor: float) -> DataFrame:
    """Fit parameters for `apply_scaling`: `feature`, `fill`, `low` and `high`, one row per column.

    The fill value is `fill_factor` times the mean, and the bounds are those of the imputed column.
    """
    param_structs = []
    for c in columns:
        value = F.col(c).cast("double")
        fill_value = F.avg(value) * fill_factor
        applied_fill = F.when(F.count_if(value.isNull()) > 0, fill_value)
        param_structs.append(
            F.struct(
                F.lit(c).alias("feature"),
                fill_value.alias("fill"),
                F.least(F.min(value), applied_fill).alias("low"),
                F.greatest(F.max(value), applied_fill).alias("high"),
            )
        )
    return df.agg(F.array(*param_structs).alias("rows")).select(F.inline("rows"))


def apply_scaling(df: DataFrame, parameters: DataFrame) -> DataFrame:
    """Impute and scale the fitted columns without clipping. Columns fitted on no data become 0."""
    scaled_exprs = {
        p.feature: f"coalesce({_rescale_expr(_fill_null_expr(p.feature, p.fill), p.low, p.high)}, 0)"
        for p in parameters.collect()
    }
    return _replace(df, scaled_exprs)


def _double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{value}')"


def _fill_null_expr(column: str, fill_value: float | None) -> str:
    return f"coalesce(`{column}`, {_double_literal(fill_value)})"


def _rescale_expr(value: str, low: float | None, high: float | None) -> str:
    return f"({value} - {_double_literal(low)}) / {_double_literal(1 if high in (low, None) else high - low)}"


def _replace(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"{expressions.get(c, f'`{c}`')} AS `{c}`" for c in df.columns)
    )
