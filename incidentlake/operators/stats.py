"""Statistical building blocks expressed as native aggregates.

Global statistics (quantiles, extremes, baselines) are computed as one-row
aggregates and attached with ``with_scalars``: a broadcast of a single row,
so no fact-sized data moves and no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once a row, however many later filters and columns read it.

    Spark moves filters below a projection and writes out there what they read, so
    text would be parsed again for every mention of it.  It keeps them above a
    generator, here of one row.
    """
    return df.select(*[c for c in df.columns if c != name], F.explode(F.array(value)).alias(name))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast)."""
    return df.crossJoin(F.broadcast(one_row))


def unpivot(df: DataFrame, ids: list[str], columns: list[str], name: str = "column_name",
            value: str = "value") -> DataFrame:
    """Long form of ``columns``: one row per id and column (values cast to double)."""
    return df.select(*ids, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])))


def sample_skewness(n: Column, g1: Column) -> Column:
    """Bias-corrected sample skewness G1 from Spark's population skewness g1."""
    nd = n.cast("double")
    return F.when(n >= 3, g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))


def sample_kurtosis(n: Column, g2: Column) -> Column:
    """Bias-corrected excess kurtosis G2 from Spark's population excess kurtosis g2."""
    nd = n.cast("double")
    return F.when(n >= 4, ((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))


def pearson(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Correlation from centred sums; null for fewer than 2 rows or a constant side."""
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def least_squares(x: str, y: str) -> dict[str, Column]:
    """Aggregates for the least-squares line of y on x (slope, r2 null on constant y)."""
    return {
        "slope": F.regr_slope(F.col(y), F.col(x)),
        "r2": F.when(F.regr_syy(F.col(y), F.col(x)) > 0, F.regr_r2(F.col(y), F.col(x))),
    }
