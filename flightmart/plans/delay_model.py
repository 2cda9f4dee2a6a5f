"""Departure-delay model trained on past schedule facts.

Features are only what is known before departure: departure airport, arrival
airport, airline and the hour and weekday of the scheduled departure. The
model is a *cell median* model, the estimator that minimises mean absolute
error within each cell: for a grouping of those features it stores, per cell,
the median delay (``percentile_approx``, a mergeable summary, so one hot cell
costs no more than a small one) and its share of late departures. Both are
drawn towards the global value, the more so the fewer flights the cell has.

Candidate groupings, the global median included, are compared on a
validation slice of the training facts; the best one is refitted on all
training facts. Facts whose ``flight_key`` is divisible by 5 are held out and
scored at the end; the held-out error is recorded next to that of predicting
the training median. Every step is a grouped aggregate or a join against the
cell table, whose size is bounded by the feature domains.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions import utc_now
from flightmart.plans.reports import ON_TIME_MINUTES, schedule_rows
from flightmart.sources import Warehouse

MODEL_NAME = "cell-median"
MODEL_VERSION = 1
HOLDOUT_MODULUS = 5
PRIOR_WEIGHT = 20.0
QUANTILE_ACCURACY = 10_000

# Candidate feature groupings, from none (the global median) to pairs.
GROUPINGS: dict[str, list[str]] = {
    "global": [],
    "airline": ["airline_key"],
    "departure": ["departure_airport_key"],
    "arrival": ["arrival_airport_key"],
    "route": ["departure_airport_key", "arrival_airport_key"],
    "hour": ["dep_hour"],
    "weekday_hour": ["dep_weekday", "dep_hour"],
    "airline_hour": ["airline_key", "dep_hour"],
}


def model_id(grouping: str) -> str:
    return f"{MODEL_NAME}-v{MODEL_VERSION}-{grouping}"


def delay_features(fact: DataFrame) -> DataFrame:
    """Schedule facts with their pre-departure features and, where known, the label."""
    t = F.col("scheduled_departure")
    return schedule_rows(fact).select(
        "flight_key", "departure_airport_key", "arrival_airport_key", "airline_key",
        F.hour(t).alias("dep_hour"), F.weekday(t).alias("dep_weekday"),
        F.col("departure_delay_min").cast("double").alias("label"),
        (F.col("departure_delay_min") > ON_TIME_MINUTES).cast("double").alias("is_late"))


def fit_cells(train: DataFrame, cols: list[str]) -> DataFrame:
    """Per cell: median delay, late departures and support."""
    return train.groupBy(*cols).agg(
        F.percentile_approx("label", 0.5, QUANTILE_ACCURACY).alias("cell_median"),
        F.sum("is_late").alias("cell_late"), F.count(F.lit(1)).alias("cell_n"))


def apply_cells(rows: DataFrame, cells: DataFrame, cols: list[str], median: float | None, late_rate: float | None) -> DataFrame:
    """Rows with ``delay_hat`` and ``p_late`` from their cell, or the global values; nulls if there are none."""
    usual, usual_rate = F.lit(median).cast("double"), F.lit(late_rate).cast("double")
    if cols:
        side = cells.select(*[F.col(c).alias(f"_c_{c}") for c in cols],
                                              "cell_median", "cell_late", "cell_n")
        cond = None
        for c in cols:
            part = F.col(c).eqNullSafe(F.col(f"_c_{c}"))
            cond = part if cond is None else cond & part
        rows = rows.join(side, cond, "left").drop(*[f"_c_{c}" for c in cols])
    else:
        rows = rows.withColumns({"cell_median": F.lit(None).cast("double"), "cell_late": F.lit(None).cast("double"),
                                 "cell_n": F.lit(None).cast("long")})
    n = F.coalesce(F.col("cell_n"), F.lit(0)).cast("double")
    p = (F.coalesce(F.col("cell_late"), F.lit(0.0)) + F.lit(PRIOR_WEIGHT) * usual_rate) / (n + F.lit(PRIOR_WEIGHT))
    own = F.coalesce(F.col("cell_median"), usual)
    return rows.withColumns({"delay_hat": usual + (own - usual) * n / (n + F.lit(PRIOR_WEIGHT)),
                             "p_late": p}).drop("cell_median", "cell_late", "cell_n")


def _globals(train: DataFrame) -> tuple[float | None, float | None]:
    """Median delay and share of late departures; None without any delay to learn from."""
    row = train.agg(F.percentile_approx("label", 0.5, QUANTILE_ACCURACY), F.avg("is_late")).first()
    return tuple(None if value is None else float(value) for value in row)


def _mae(scored: DataFrame) -> float | None:
    return scored.agg(F.avg(F.abs(F.round("delay_hat") - F.col("label")))).first()[0]


def _auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve of ``p_late`` for ``is_late``, from rank sums (ties averaged)."""
    ranked = scored.groupBy("p_late").agg(F.count(F.lit(1)).alias("n"), F.sum("is_late").alias("pos"))
    w = Window.orderBy("p_late").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranked.withColumn("below", F.coalesce(F.sum("n").over(w), F.lit(0)))
    stats = ranked.agg(F.sum(F.col("pos") * (F.col("below") + (F.col("n") + 1) / 2)).alias("rank_sum"),
                       F.sum("pos").alias("n_pos"), F.sum("n").alias("n_all")).first()
    n_pos, n_all = stats["n_pos"] or 0, stats["n_all"] or 0
    n_neg = n_all - n_pos
    if n_pos == 0 or n_neg == 0:
        return None
    return float((stats["rank_sum"] - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg))


def choose_grouping(train: DataFrame) -> str:
    """The grouping with the lowest validation error (a hash slice of the training facts)."""
    validation = F.abs(F.xxhash64("flight_key")) % 4 == 0
    fit, val = train.where(~validation), train.where(validation)
    median, late_rate = _globals(fit)
    best, best_err = "global", None
    for name, cols in GROUPINGS.items():
        err = _mae(apply_cells(val, fit_cells(fit, cols), cols, median, late_rate))
        if err is not None and (best_err is None or err < best_err - 1e-9):
            best, best_err = name, err
    return best


def predict_departure_delay(wh: Warehouse, model_dir: str) -> DataFrame:
    """Train, store the model, report held-out error, and write predictions into ``fact_flights``.

    Returns one prediction row per schedule fact. Without any known delay there
    is nothing to learn, and predictions and probabilities are null.
    """
    fact = wh.read("fact_flights")
    feats = delay_features(fact).checkpoint(eager=True)
    labelled = feats.where(F.col("label").isNotNull())
    held_out = (F.col("flight_key") % HOLDOUT_MODULUS) == 0
    train, test = labelled.where(~held_out).checkpoint(eager=True), labelled.where(held_out)

    grouping = choose_grouping(train)
    cols = GROUPINGS[grouping]
    median, late_rate = _globals(train)
    cells = fit_cells(train, cols).checkpoint(eager=True)
    name = model_id(grouping)
    cells.withColumns({"global_median": F.lit(median).cast("double"), "global_late_rate": F.lit(late_rate).cast("double")}) \
        .write.mode("errorifexists").parquet(f"{model_dir}/{name}/trained-{time.time_ns()}")

    scored_test = apply_cells(test, cells, cols, median, late_rate)
    metrics = wh.spark.createDataFrame(
        [(name, train.count(), test.count(), _mae(scored_test),
          _mae(test.withColumn("delay_hat", F.lit(median).cast("double"))), _auc(scored_test))],
        "model string, n_train bigint, n_test bigint, mae double, baseline_mae double, auc double",
    ).withColumn("trained_at", utc_now())
    wh.append("model_metrics", metrics, f"{name}-{wh.version('model_metrics')}")

    scored = apply_cells(feats, cells, cols, median, late_rate).select(
        "flight_key",
        F.round("delay_hat").cast("int").alias("predicted_delay_min"),
        F.round("p_late", 2).cast("decimal(5,2)").alias("prediction_probability"),
        F.lit(name).alias("prediction_model"),
        utc_now().alias("prediction_timestamp")).checkpoint(eager=True)

    predicted = ["predicted_delay_min", "prediction_probability", "prediction_model", "prediction_timestamp"]
    wh.rewrite("fact_flights", fact.drop(*predicted).join(scored, "flight_key", "left"))
    return scored
