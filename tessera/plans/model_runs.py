"""Reports over the append-only log of model evaluation runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.dedupe import distinct_rows
from tessera.operators.ranking import top_n_per_group
from tessera.session import fresh_dir
from tessera.sources import metrics_log
from tessera.sources.tables import read_table

METRIC_NAMES = ["rmse", "mae", "r2", "mse", "mape", "count"]
RUN_KEY = ["run_id", "created_at_utc", "model"]


def _run_instant(col: str = "created_at_utc"):
    return F.try_to_timestamp(F.col(col))


def latest_by_model(log: DataFrame) -> DataFrame:
    """The latest run of each model with its six metrics in one row.

    Latest is the greatest ``created_at_utc`` read as an instant, ties going to
    the greatest run_id. Metrics are pivoted over a fixed list of names, so
    the pivot needs no extra pass to discover them.
    """
    rows = distinct_rows(log)
    runs = rows.select(*RUN_KEY).distinct().withColumn("_at", _run_instant())
    latest = top_n_per_group(
        runs, ["model"], [F.col("_at").desc_nulls_last(), F.col("run_id").desc_nulls_last()], 1
    ).drop("_at")
    metrics = (
        rows.join(latest, RUN_KEY, "left_semi")
        .groupBy(*RUN_KEY)
        .pivot("metric", METRIC_NAMES)
        .agg(F.first("value"))
    )
    return latest.join(metrics, RUN_KEY, "left").select(
        "model", "run_id", "created_at_utc", *[F.col(m).cast("double").alias(m) for m in METRIC_NAMES]
    ).orderBy("model")


def _valid(x):
    return x.isNotNull() & ~F.isnan(x)


def leaderboard(log: DataFrame) -> DataFrame:
    """Models ranked by their best logged RMSE, with run counts and mean R2."""
    rows = distinct_rows(log).withColumn("_at", _run_instant())
    runs = rows.groupBy("model").agg(
        F.count_distinct(F.struct("run_id", "created_at_utc")).cast("long").alias("runs")
    )
    rmse = rows.where((F.col("metric") == "rmse") & _valid(F.col("value")))
    best = top_n_per_group(
        rmse,
        ["model"],
        [F.col("value").asc(), F.col("_at").desc_nulls_last(), F.col("run_id").desc_nulls_last()],
        1,
    ).select("model", F.col("value").alias("best_rmse"), F.col("run_id").alias("best_run_id"))
    r2 = (
        rows.where((F.col("metric") == "r2") & _valid(F.col("value")))
        .groupBy(*RUN_KEY)
        .agg(F.avg("value").alias("_r2"))
        .groupBy("model")
        .agg(F.avg("_r2").alias("mean_r2"))
    )
    board = runs.join(best, "model", "left").join(r2, "model", "left")
    return board.select(
        "model",
        "runs",
        "best_rmse",
        "best_run_id",
        "mean_r2",
        F.dense_rank().over(Window.orderBy(F.col("best_rmse").asc_nulls_last())).cast("int").alias("rank"),
    ).orderBy("rank", "model")


def metrics_latest_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest evaluation run of each model in one row."""
    return latest_by_model(read_table(spark, tables_dir, "metrics_log"))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models ranked by best logged RMSE."""
    return leaderboard(read_table(spark, tables_dir, "metrics_log"))


# The run appended by the log-append job: a ridge model evaluated at a fixed
# time, with mape missing.
APPEND_EXAMPLE_MODEL = "Linear Regression"
APPEND_EXAMPLE_METRICS = {
    "rmse": 50000.0,
    "mae": 36000.0,
    "r2": 0.85,
    "mse": 2500000000.0,
    "mape": None,
    "count": 12345.0,
}
APPEND_EXAMPLE_TIME = dt.datetime(2025, 1, 2, 3, 4, 5, 678901, tzinfo=dt.timezone.utc)


def metrics_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the log so far into a headed CSV log, append one run, return the whole log."""
    log_path = f"{fresh_dir(spark, 'metrics-log')}/metrics_log"
    metrics_log.append_rows(read_table(spark, tables_dir, "metrics_log"), log_path)
    metrics_log.save_metrics(spark, APPEND_EXAMPLE_METRICS, log_path, APPEND_EXAMPLE_MODEL, APPEND_EXAMPLE_TIME)
    return metrics_log.read_log(spark, log_path)


# ---------------------------------------------------------------------------
# The same reports stated in plain DuckDB SQL, for testing against another engine.

_RUNS_CTE = """
rows AS (SELECT DISTINCT * FROM metrics_log),
runs AS (SELECT DISTINCT run_id, created_at_utc, model, TRY_CAST(created_at_utc AS TIMESTAMPTZ) AS run_at FROM rows)
"""

METRICS_LATEST_BY_MODEL_SQL = f"""
WITH {_RUNS_CTE},
latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY model ORDER BY run_at DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
    FROM runs) WHERE rn = 1
)
SELECT l.model, l.run_id, l.created_at_utc,
""" + ",\n".join(
    f"  (SELECT FIRST(r.value) FROM rows r WHERE r.run_id = l.run_id AND r.created_at_utc = l.created_at_utc "
    f"AND r.model = l.model AND r.metric = '{m}') AS {m}"
    for m in METRIC_NAMES
) + """
FROM latest l ORDER BY l.model
"""

MODEL_LEADERBOARD_SQL = f"""
WITH {_RUNS_CTE},
counts AS (SELECT model, CAST(COUNT(*) AS BIGINT) AS runs FROM (SELECT DISTINCT model, run_id, created_at_utc FROM rows) GROUP BY model),
rmse AS (
  SELECT r.model, r.value, r.run_id, TRY_CAST(r.created_at_utc AS TIMESTAMPTZ) AS run_at FROM rows r
  WHERE r.metric = 'rmse' AND r.value IS NOT NULL AND NOT isnan(r.value)
),
best AS (
  SELECT model, value AS best_rmse, run_id AS best_run_id FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY model ORDER BY value ASC, run_at DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
    FROM rmse) WHERE rn = 1
),
r2 AS (
  SELECT model, AVG(v) AS mean_r2 FROM (
    SELECT model, run_id, created_at_utc, AVG(value) AS v FROM rows
    WHERE metric = 'r2' AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL) GROUP BY model
),
board AS (
  SELECT c.model, c.runs, b.best_rmse, b.best_run_id, r2.mean_r2
  FROM counts c LEFT JOIN best b ON c.model = b.model LEFT JOIN r2 ON c.model = r2.model
)
SELECT *, CAST(DENSE_RANK() OVER (ORDER BY best_rmse ASC NULLS LAST) AS INTEGER) AS rank
FROM board ORDER BY rank, model
"""

METRICS_LOG_APPEND_SQL = """
SELECT run_id, created_at_utc, model, metric, value FROM metrics_log
UNION ALL
SELECT * FROM (VALUES
  ('20250102T030405Z', '2025-01-02T03:04:05.678901+00:00', 'Linear Regression', 'rmse', 50000.0::DOUBLE),
  ('20250102T030405Z', '2025-01-02T03:04:05.678901+00:00', 'Linear Regression', 'mae', 36000.0::DOUBLE),
  ('20250102T030405Z', '2025-01-02T03:04:05.678901+00:00', 'Linear Regression', 'r2', 0.85::DOUBLE),
  ('20250102T030405Z', '2025-01-02T03:04:05.678901+00:00', 'Linear Regression', 'mse', 2500000000.0::DOUBLE),
  ('20250102T030405Z', '2025-01-02T03:04:05.678901+00:00', 'Linear Regression', 'mape', NULL::DOUBLE),
  ('20250102T030405Z', '2025-01-02T03:04:05.678901+00:00', 'Linear Regression', 'count', 12345.0::DOUBLE)
) AS appended(run_id, created_at_utc, model, metric, value)
"""
