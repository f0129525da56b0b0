"""Per-series model fits as one cogrouped Spark stage.

Each group is one series (a row per period: a few hundred for weekly data,
about 36,500 for a century of days) beside its handful of candidates, so
periods are shuffled once and not copied per candidate.  Groups are
hash-partitioned explicitly before the fits: these are slow while the rows are few, and
adaptive execution would otherwise pack many groups into one task by bytes.

A failed fit becomes a status row (never an exception that fails the job), so
one degenerate series cannot stop the others.
"""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingcast.config import REGRESSORS
from ratingcast.models import additive, arima
from ratingcast.operators.evaluate import OrderSpec

ORDER_COLUMNS = ("p", "d", "q", "sp", "sd", "sq", "s")
SPEC_COLUMNS = ("candidate_id", "model", "family", *ORDER_COLUMNS, "regressors")
ADDITIVE = "additive"
ADDITIVE_MODEL = "additive trend and seasonality - volumen y canales"

_SHIPPED_FLAG = "spark.ratingcast.shippedPackage"


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors (once per application)."""
    sc = spark.sparkContext
    if sc.getConf().get(_SHIPPED_FLAG, None) or spark.conf.get(_SHIPPED_FLAG, None):
        return
    pkg = Path(__file__).resolve().parents[1]
    out = Path(tempfile.mkdtemp(prefix="ratingcast-pkg-")) / "ratingcast.zip"
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in pkg.rglob("*.py"):
            zf.write(f, Path("ratingcast") / f.relative_to(pkg))
    sc.addPyFile(str(out))
    spark.conf.set(_SHIPPED_FLAG, "true")


def _fit_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.sparkContext.defaultParallelism) * 4)


def _predict(spec: dict, known: pd.DataFrame, ahead: pd.DataFrame, frequency: str,
             one_step: bool) -> np.ndarray:
    """Fit one candidate on the known periods of a series and predict the periods ahead."""
    y = known["score_filled"].to_numpy(dtype=float)
    x, x_ahead = (rows[list(spec["regressors"])].to_numpy(dtype=float) for rows in (known, ahead))
    if spec["family"] == ADDITIVE:
        return additive.predict(additive.fit(known["period"], y, x, frequency), ahead["period"], x_ahead)
    fitted = arima.fit(y, x, OrderSpec(*[int(spec[c]) for c in ORDER_COLUMNS]))
    actual = ahead["score_filled"].to_numpy(dtype=float) if one_step else None
    return arima.predict(fitted, x_ahead, len(ahead), actual)


def fit_and_predict(rows: DataFrame, candidates: DataFrame, keys: Sequence[str], frequency: str,
                    one_step: bool = False) -> DataFrame:
    """Fit every candidate of every series on its rows without a ``step`` and predict the others.

    Returns keys, candidate_id, model, family, step, period, actual, raw, status.  A candidate that
    cannot be fitted has one row without a step, whose status names the failure.
    """
    ship_package(rows.sparkSession)

    def fit_series(key: tuple, periods: pd.DataFrame, specs: pd.DataFrame) -> pd.DataFrame:
        periods = periods.sort_values("period")
        known, ahead = periods[periods["step"].isna()], periods[periods["step"].notna()]
        results = []
        for spec in specs.sort_values("candidate_id").to_dict("records"):
            names = dict(zip(keys, key)) | {c: spec[c] for c in ("candidate_id", "model", "family")}
            try:
                raw = _predict(spec, known, ahead, frequency, one_step)
                if not np.isfinite(raw).all():
                    raise arima.FitError("predictions without a finite value")
                result = pd.DataFrame({"step": ahead["step"].astype("Int32"), "period": ahead["period"],
                                       "actual": ahead["score_filled"].astype(float), "raw": raw, "status": "ok", **names})
            except (ValueError, ArithmeticError) as error:
                result = pd.DataFrame({"step": pd.array([None], dtype="Int32"), "period": [None],
                                       "actual": [np.nan], "raw": [np.nan], "status": [f"failed: {error}"], **names})
            results.append(result)
        return pd.concat(results) if results else pd.DataFrame()

    schema = StructType([rows.schema[k] for k in keys]) \
        .add("candidate_id", "integer").add("model", "string").add("family", "string").add("step", "integer") \
        .add("period", rows.schema["period"].dataType).add("actual", "double").add("raw", "double") \
        .add("status", "string")
    n = _fit_partitions(rows.sparkSession)
    series = rows.select(*keys, "period", F.col("step").cast("int").alias("step"), "score_filled",
                         *[F.col(c).cast("double").alias(c) for c in REGRESSORS])
    # Both sides stem from the same series, so one gets key columns of its own.
    specs = candidates.select(*[F.col(k).alias(k) for k in keys], *SPEC_COLUMNS)
    return series.repartition(n, *keys).groupBy(*keys).cogroup(
        specs.repartition(n, *keys).groupBy(*keys)).applyInPandas(fit_series, schema)


def holdout_predictions(split: DataFrame, candidates: DataFrame, keys: Sequence[str],
                        one_step: bool = False, frequency: str = "weekly") -> DataFrame:
    """Fit each candidate on its series' training rows and predict the test block.

    ``one_step`` predicts each test period one step ahead instead, absorbing
    the actual value before the next (parameters stay frozen).
    """
    rows = split.withColumn("step", F.when(F.col("split") == "test", F.col("t") + 1))
    return fit_and_predict(rows, candidates, keys, frequency, one_step).drop("step")


def refit_forecast(series: DataFrame, spec: DataFrame, future: DataFrame,
                   keys: Sequence[str], frequency: str = "weekly") -> DataFrame:
    """Refit each series' chosen specification on its full history; forecast the future frame."""
    columns = [*keys, "period", "step", "score_filled", *REGRESSORS]
    rows = series.withColumn("step", F.lit(None).cast("int")).select(*columns).unionByName(
        future.withColumn("score_filled", F.lit(None).cast("double")).select(*columns))
    return fit_and_predict(rows, spec, keys, frequency).drop("actual")


def additive_candidates(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One additive-model candidate per series, numbered after its seasonal ARIMA candidates."""
    nxt = candidates.groupBy(*keys).agg((F.max("candidate_id") + 1).alias("candidate_id"))
    return nxt.select(*keys, F.col("candidate_id").cast("int"), F.lit(ADDITIVE_MODEL).alias("model"),
                      F.lit(ADDITIVE).alias("family"),
                      *[F.lit(0).alias(c) for c in ORDER_COLUMNS],
                      F.array(*[F.lit(c) for c in REGRESSORS]).alias("regressors"))


def key_or_constant(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Use the series keys, or a constant key for a single series."""
    if keys:
        return df, list(keys)
    return df.withColumn("series", F.lit("all")), ["series"]
