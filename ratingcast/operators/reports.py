"""Plain-text run reports, one per series, built as Spark string expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingcast.operators.forecast import ForecastRun
from ratingcast.operators.profile import null_safe_join


def _num(c: str, fmt: str = "%.2f") -> Column:
    return F.coalesce(F.format_string(fmt, F.col(c)), F.lit("n/a"))


def leaderboard_text(board: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series: its leaderboard as text lines ordered by rank (a handful per series)."""
    line = F.format_string("  %d. %s  MAE=%.4f  MSE=%.4f  RMSE=%.4f  R2=%.4f", F.col("rank"),
                           F.col("model"), F.col("mae"), F.col("mse"), F.col("rmse"),
                           F.col("r2"))
    lines = board.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("rank", line.alias(
        "text")))).alias("_l"))
    return lines.select(*keys, F.array_join(F.transform("_l", lambda x: x["text"]), "\n")
                        .alias("leaderboard_text"))


def store_reports(profile: DataFrame, run: ForecastRun, keys: Sequence[str], frequency: str,
                  horizon: int, generated_at: str | None = None, columns: Sequence[str] = ()) -> DataFrame:
    """One report row per series with the profile header, the winner, trend and leaderboard.

    ``columns`` are those of the data set, which the report lists.

    ``generated_at`` is passed in so a report is reproducible; by default the
    query's current timestamp is used.
    """
    when = F.lit(generated_at) if generated_at else F.date_format(
        F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")
    j = null_safe_join(profile, run.summary, keys, "left")
    j = null_safe_join(j, leaderboard_text(run.leaderboard, keys), keys, "left")
    key_text = F.concat_ws(", ", *[F.format_string(f"{k}=%s", F.col(k).cast("string"))
                                   for k in keys])
    has_model = F.col("status") == "ok"
    model_block = F.when(
        has_model,
        F.concat_ws("\n",
                    F.concat(F.lit("Frequency: "), F.lit(frequency)),
                    F.concat(F.lit("Horizon: "), F.lit(str(horizon))),
                    F.concat(F.lit("Best model: "), F.col("model")),
                    F.concat(F.lit("Trend: "), F.col("trend")),
                    F.concat(F.lit("Last filled score: "), _num("last_score")),
                    F.concat(F.lit("Final forecast: "), _num("final_forecast")),
                    F.lit("Leaderboard (holdout, ascending RMSE):"),
                    F.col("leaderboard_text")),
    ).otherwise(F.concat(F.lit("No model could be trained (status: "),
                         F.coalesce(F.col("status"), F.lit("no_series")), F.lit(").")))
    report = F.concat_ws(
        "\n",
        F.lit("RATING REPORT"),
        F.concat(F.lit("Series: "), key_text),
        F.concat(F.lit("Generated: "), when),
        F.concat(F.lit("Rows loaded: "), F.col("rows_loaded").cast("string")),
        *([F.lit(f"Columns: {', '.join(columns)}")] if columns else []),
        F.concat(F.lit("Mean score: "), _num("mean_score")),
        F.concat(F.lit("Distinct timestamps: "), F.col("distinct_timestamps").cast("string")),
        F.concat(F.lit("Clean rows: "), F.col("clean_rows").cast("string")),
        F.concat(F.lit("Excluded rows: "), F.col("excluded_rows").cast("string")),
        model_block)
    return j.select(*keys, F.coalesce(F.col("status"), F.lit("no_series")).alias("status"),
                    report.alias("report"))


def write_reports(reports: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write each report as text, one folder per series key."""
    reports.select(*keys, "report").write.mode("overwrite").partitionBy(*keys).text(path)
