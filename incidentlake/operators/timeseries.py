"""Time-series operators for many keyed monthly series at once.

Classical decomposition is pure window arithmetic.  Model fitting (trend with
changepoints plus yearly Fourier seasonality, ridge-penalised least squares)
and the augmented Dickey-Fuller test run per series in ``applyInPandas``:
one group is one series, whose length is bounded by the number of months
observed, never by incident volume.  The per-series code is self-contained so
executors need only NumPy and pandas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORECAST_SCHEMA = ("series string, origin date, ds date, horizon int, yhat double, yhat_lower double, yhat_upper double, "
                   "is_future boolean")


def decompose(series: DataFrame, value: str = "total_cases", period_col: str = "period", keys=()) -> DataFrame:
    """Additive decomposition: centred 2x12 moving-average trend, zero-sum monthly season, residual."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(period_col) if keys else Window.orderBy(period_col)
    y = F.col("observed")
    full = F.sum(y).over(w.rowsBetween(-6, 6))
    lag6, lead6 = F.lag(y, 6).over(w), F.lead(y, 6).over(w)
    trend = F.when(lag6.isNotNull() & lead6.isNotNull(), (full - 0.5 * lag6 - 0.5 * lead6) / 12)
    df = series.select(*keys, period_col, F.col(value).alias("observed")).withColumn("trend", trend)
    df = df.withColumn("_m", F.month(period_col)).withColumn("_det", F.col("observed") - F.col("trend"))
    month_means = df.groupBy(*keys, "_m").agg(F.avg("_det").alias("_mm"))
    centre = month_means.groupBy(*keys).agg(F.avg("_mm").alias("_c")) if keys else month_means.agg(F.avg("_mm").alias("_c"))
    season = (month_means.join(centre, keys) if keys else month_means.crossJoin(F.broadcast(centre))) \
        .select(*keys, "_m", (F.col("_mm") - F.col("_c")).alias("seasonal"))
    out = df.join(F.broadcast(season) if not keys else season, keys + ["_m"], "left")
    return out.select(*keys, period_col, "observed", "trend", "seasonal",
                      (F.col("observed") - F.col("trend") - F.col("seasonal")).alias("residual"))


def forecaster(horizon: int = 12, mode: str = "multiplicative", n_changepoints: int = 10, fourier_order: int = 3,
               trend_prior: float = 0.05, season_prior: float = 10.0, interval: float = 0.8, holdout: int = 0):
    """Build the per-series fitting function for ``applyInPandas``.

    The model is y ~ intercept + slope*t + sum of changepoint hinges + yearly
    Fourier terms, fitted by least squares with ridge penalties 1/prior on the
    hinge and Fourier coefficients (loose analogues of trend and season
    priors).  ``multiplicative`` fits log(1 + y).

    The interval is calibrated on the past: the model is refitted as of up to
    eight earlier months, half a year apart, and its errors there set how far
    off the forecast may be.  It is never narrower than the spread of the
    residuals asks.  With ``holdout > 0`` the last ``holdout`` months take no
    part in any fit and are returned as scored rows (is_future false).

    Columns ``mode``, ``trend_prior`` and ``season_prior`` of a series override
    the arguments, and ``end`` moves the last known month past the series' own.
    """
    from statistics import NormalDist
    z = NormalDist().inv_cdf(0.5 + interval / 2)
    defaults = {"mode": mode, "trend_prior": trend_prior, "season_prior": season_prior}
    columns = ["series", "origin", "ds", "horizon", "yhat", "yhat_lower", "yhat_upper", "is_future"]

    def fit_one(pdf):
        import numpy as np
        import pandas as pd
        pdf = pdf.sort_values("ds")
        setting = {k: pdf[k].iloc[0] if k in pdf else v for k, v in defaults.items()}
        number = lambda dates: (lambda d: d.dt.year * 12 + d.dt.month - 1)(pd.to_datetime(dates)).to_numpy()
        month, y = number(pdf["ds"]), pdf["y"].astype(float).to_numpy()
        known = len(y) - holdout
        if known < 3:
            return pd.DataFrame(columns=columns)
        logs = setting["mode"] == "multiplicative"
        target = np.log1p(np.maximum(y, 0)) if logs else y
        penalty = np.concatenate(([0, 0], np.full(n_changepoints, 1 / setting["trend_prior"]), np.full(2 * fourier_order, 1 / setting["season_prior"])))

        def design(at, n):
            t = (at - month[0]) / max(month[n - 1] - month[0], 1)
            bends = np.linspace(0, 0.8, n_changepoints + 2)[1:-1]
            waves = 2 * np.pi * np.arange(1, fourier_order + 1) * (at[:, None] % 12 + 1) / 12
            return np.column_stack((np.ones_like(t), t, np.maximum(t[:, None] - bends, 0), np.sin(waves), np.cos(waves)))

        def predict(n, at):
            """The target at some months, from the first n months of the series."""
            x = design(month[:n], n)
            return design(at, n) @ np.linalg.solve(x.T @ x + np.diag(penalty + 1e-9), x.T @ target[:n])

        fitted = predict(known, month[:known])
        spread = z * float(np.sqrt(np.sum((target[:known] - fitted) ** 2) / max(known - 1, 1)))
        last = number(pdf["end"].iloc[:1])[0] if "end" in pdf else month[known - 1]
        ahead = month[known:] if holdout else last + np.arange(1, horizon + 1)

        steps, errors = [np.zeros(0)], [np.zeros(0)]
        for n in range(known - 6, max(known - 49, 35), -6):
            later = slice(n, min(n + 24, known))
            steps.append(month[later] - month[n - 1])
            errors.append(np.abs(target[later] - predict(n, month[later])))
        steps, errors = np.concatenate(steps), np.concatenate(errors)
        near, far = (np.quantile(e, interval) if len(e) else 0.0 for e in (errors[steps <= 12], errors))
        width = np.maximum(np.where(ahead - month[known - 1] <= 12, near, max(near, far)), spread)

        def rows(at, centre, width, future):
            bounds = [np.maximum(np.expm1(v) if logs else v, 0.0) for v in (centre, centre - width, centre + width)]
            date = lambda m: pd.to_datetime({"year": m // 12, "month": m % 12 + 1, "day": 1}).dt.date
            return pd.DataFrame({"series": str(pdf["series"].iloc[0]), "origin": date(np.full(len(at), last)), "ds": date(at), "horizon": at - last,
                                 "yhat": bounds[0], "yhat_lower": bounds[1], "yhat_upper": bounds[2], "is_future": future})

        out = rows(ahead, predict(known, ahead), width, not holdout)
        return out if holdout else pd.concat((out, rows(month[:known], fitted, spread, False)))

    return fit_one


def fit_forecasts(series: DataFrame, by=("series",), **kwargs) -> DataFrame:
    """Forecast rows (future and in-sample) for every series of (series, ds, y)."""
    return series.groupBy(*by).applyInPandas(forecaster(**kwargs), FORECAST_SCHEMA)


# MacKinnon (2010) response-surface coefficients for the Dickey-Fuller test with a constant:
# critical value = b_inf + b1 / n + b2 / n^2, at the 1%, 5% and 10% levels.
ADF_CRITICAL_CONSTANT = {"1%": (-3.43035, -6.5393, -16.786), "5%": (-2.86154, -2.8903, -4.234),
                         "10%": (-2.56677, -1.5384, -2.809)}


def adf_tester(max_lag: int | None = None, min_months: int = 36):
    """Per-series augmented Dickey-Fuller test (constant, lag by AIC on a common sample).

    Constant series and those under ``min_months`` months get a null decision.
    """
    crit = ADF_CRITICAL_CONSTANT

    def test_one(pdf):
        import numpy as np
        import pandas as pd
        pdf = pdf.sort_values("ds")
        key = str(pdf["series"].iloc[0])
        y = pdf["y"].astype(float).to_numpy()
        n = len(y)
        cols = ["series", "n_obs", "lags", "statistic", "crit_1", "crit_5", "crit_10", "stationary"]
        if n < max(min_months, 10) or np.allclose(y, y[0]):
            return pd.DataFrame([(key, n, None, None, None, None, None, None)], columns=cols)
        maxlag = max_lag if max_lag is not None else int(np.ceil(12 * (n / 100.0) ** 0.25))
        maxlag = max(0, min(maxlag, n // 2 - 2))
        dy = np.diff(y)
        def design(p, start):
            rows = range(start, len(dy))
            X = [np.ones(len(rows)), y[start:len(dy)]]
            for j in range(1, p + 1):
                X.append(dy[start - j:len(dy) - j])
            return np.column_stack(X), dy[start:]
        best = None
        for p in range(maxlag + 1):
            X, t = design(p, maxlag)
            beta, *_ = np.linalg.lstsq(X, t, rcond=None)
            rss = float(np.sum((t - X @ beta) ** 2))
            aic = len(t) * np.log(rss / len(t)) + 2 * X.shape[1]
            if best is None or aic < best[0]:
                best = (aic, p)
        p = best[1]
        X, t = design(p, p)
        beta, *_ = np.linalg.lstsq(X, t, rcond=None)
        resid = t - X @ beta
        dof = len(t) - X.shape[1]
        s2 = float(resid @ resid) / max(dof, 1)
        cov = s2 * np.linalg.pinv(X.T @ X)
        stat = float(beta[1] / np.sqrt(cov[1, 1])) if cov[1, 1] > 0 else float("nan")
        m = len(t)
        cv = {k: b0 + b1 / m + b2 / m ** 2 for k, (b0, b1, b2) in crit.items()}
        return pd.DataFrame([(key, m, p, stat, cv["1%"], cv["5%"], cv["10%"], bool(stat < cv["5%"]))], columns=cols)

    return test_one


ADF_SCHEMA = ("series string, n_obs long, lags int, statistic double, crit_1 double, crit_5 double, "
              "crit_10 double, stationary boolean")


def adf(series: DataFrame, max_lag: int | None = None) -> DataFrame:
    return series.groupBy("series").applyInPandas(adf_tester(max_lag), ADF_SCHEMA)


def interval_anomalies(actual: DataFrame, bands: DataFrame) -> DataFrame:
    """HIGH/LOW/NORMAL against a forecast interval, with the excess as a percentage of the crossed bound."""
    j = actual.join(bands, actual["period"] == bands["ds"])
    status = F.when(F.col("actual") > F.col("yhat_upper"), "HIGH").when(F.col("actual") < F.col("yhat_lower"), "LOW") \
        .otherwise("NORMAL")
    excess = (F.when((status == "HIGH") & (F.col("yhat_upper") != 0),
                     (F.col("actual") - F.col("yhat_upper")) / F.col("yhat_upper") * 100)
              .when((status == "LOW") & (F.col("yhat_lower") != 0),
                    (F.col("yhat_lower") - F.col("actual")) / F.col("yhat_lower") * 100))
    return j.select("period", "actual", "yhat_lower", "yhat_upper", status.alias("status"), excess.alias("excess_pct"))


def summarize_forecast(fc: DataFrame, band: float = 5.0) -> DataFrame:
    agg = fc.agg(F.avg("yhat").alias("mean_yhat"), F.sum("yhat").alias("total_yhat"),
                 F.min(F.struct((-F.col("yhat")).alias("n"), F.col("ds"))).alias("_peak"),
                 F.min(F.struct(F.col("yhat"), F.col("ds"))).alias("_trough"),
                 F.min_by("yhat", "ds").alias("_first"), F.max_by("yhat", "ds").alias("_last"))
    change = F.when(F.col("_first") != 0, (F.col("_last") - F.col("_first")) / F.col("_first") * 100)
    out = agg.select("mean_yhat", "total_yhat", F.col("_peak.ds").alias("peak_ds"), F.col("_trough.ds").alias("trough_ds"),
                     change.alias("change_pct"))
    return out.withColumn("direction", F.when(F.col("change_pct") > band, "RISING")
                          .when(F.col("change_pct") < -band, "FALLING").otherwise("STABLE"))

