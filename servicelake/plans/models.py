"""Learned estimates over the fact, trained on earlier years and scored on later requests.

Both models are tables of grouped statistics learned with Spark aggregates, so
training is one shuffle per table however large the fact grows, and scoring is
a lookup join.

* ``resolution_time_model`` predicts resolution days with the median of a
  request's cell (type, owning department, intake channel), backing off to the
  type median and then the overall median. Per type, the finer cells are used
  only when they cut the type median's error on the last training year, held out, by 5%.
* ``duplicate_flag_model`` scores the source's duplicate flag with the smoothed
  flag rate of the request's cell (type, gap in calendar days to the previous
  request of the same type at the same address).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from servicelake.operators.repeats import repeat_flags
from servicelake.plans.warehouse import Warehouse
from servicelake.session import scratch_path, write_table

SPLIT = "2025-01-01 00:00:00"
HOLDOUT_FROM = "2024-01-01 00:00:00"
MIN_CELL = 20          # a cell needs this many training rows to give its own median
PRIOR_WEIGHT = 20.0    # pseudo-rows of the type rate added to each flag-rate cell
CELL = ["sr_type", "owner_department", "origin"]
MIN_GAIN = 0.05        # finer cells must cut the held-out error of a type by this share


def _split() -> Column:
    return F.lit(SPLIT).cast("timestamp_ntz")


def resolution_rows(wh: Warehouse) -> DataFrame:
    types = wh.dim_service_type.select("service_type_key", F.col("sr_type"), F.col("owner_department"))
    return (wh.fact.where(F.col("closed_date").isNotNull() & (F.col("resolution_time_hours") >= 0))
            .join(types, "service_type_key", "left")
            .select("sr_number", "created_date", "origin", "sr_type", "owner_department",
                    F.col("resolution_time_days").alias("y")))


def _medians(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    cell = train.groupBy(*CELL).agg(F.median("y").alias("cell_m"), F.count(F.lit(1)).alias("cell_n"))
    by_type = train.groupBy("sr_type").agg(F.median("y").alias("type_m"))
    overall = train.agg(F.median("y").alias("all_m"))
    return cell, by_type, overall


def lookup(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join a grouped statistics table on ``keys``, NULL matching NULL."""
    t = table.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in table.columns if c not in keys])
    cond = None
    for k in keys:
        m = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = m if cond is None else cond & m
    return rows.join(t, cond, "left").drop(*[f"_k_{k}" for k in keys])


def _score(rows: DataFrame, cell: DataFrame, by_type: DataFrame, overall: DataFrame) -> DataFrame:
    c = F.when(F.col("cell_n") >= MIN_CELL, F.col("cell_m"))
    return (lookup(lookup(rows, cell, CELL), by_type, ["sr_type"])
            .join(F.broadcast(overall), how="cross")
            .withColumn("cell_pred", F.coalesce(c, F.col("type_m"), F.col("all_m")))
            .withColumn("type_pred", F.coalesce(F.col("type_m"), F.col("all_m"))))


def resolution_time_model_of(wh: Warehouse) -> DataFrame:
    rows = write_table(resolution_rows(wh), scratch_path(wh.spark, "resolution-rows"))  # every median and score reads them
    train = rows.where(F.col("created_date") < _split())
    scored = rows.where(F.col("created_date") >= _split())
    fit = train.where(F.col("created_date") < F.lit(HOLDOUT_FROM).cast("timestamp_ntz"))
    held = train.where(F.col("created_date") >= F.lit(HOLDOUT_FROM).cast("timestamp_ntz"))
    v = _score(held, *_medians(fit))
    choice = v.groupBy("sr_type").agg(
        (F.avg(F.abs(F.col("y") - F.col("cell_pred")))
         < F.lit(1.0 - MIN_GAIN) * F.avg(F.abs(F.col("y") - F.col("type_pred"))))
        .alias("use_cell"))
    s = lookup(_score(scored, *_medians(train)), choice, ["sr_type"])
    pred = F.when(F.coalesce(F.col("use_cell"), F.lit(False)), F.col("cell_pred")).otherwise(F.col("type_pred"))
    return s.select("sr_number", F.col("y").alias("actual_days"), pred.alias("predicted_days"))


def resolution_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolution_time_model_of(Warehouse.from_dir(spark, data_dir))


def resolution_baseline_mae(wh: Warehouse) -> DataFrame:
    """MAE on scored rows of predicting the training median of the row's type (overall for unseen types)."""
    rows = resolution_rows(wh)
    train = rows.where(F.col("created_date") < _split())
    scored = _score(rows.where(F.col("created_date") >= _split()), *_medians(train))
    return scored.agg(F.avg(F.abs(F.col("y") - F.col("type_pred"))).alias("baseline_mae"))


# ------------------------------------------------------------------ duplicate flag

GAP_BUCKETS = [0, 1, 2, 3, 7, 30]


def duplicate_features(wh: Warehouse) -> DataFrame:
    """Fact rows with the label and the gap to the previous request of the same type and address."""
    types = wh.dim_service_type.select("service_type_key", "sr_type")
    fact = wh.fact.join(types, "service_type_key", "left").select(
        "sr_number", "sr_type", "street_address", "created_date", F.col("is_duplicate").alias("label"))
    fact = write_table(fact, scratch_path(wh.spark, "flagged-requests"))  # read again for the gaps
    addressed = fact.where(F.col("sr_type").isNotNull() & F.col("street_address").isNotNull())
    flagged = repeat_flags(addressed, ["sr_type", "street_address"], "created_date", "sr_number", with_previous=True)
    gaps = flagged.select("sr_number", F.datediff(F.to_date("created_date"), F.to_date("previous_ts")).alias("gap"))
    rows = fact.join(gaps, "sr_number", "left")
    gap = F.col("gap")
    bucket = F.when(gap.isNull(), F.lit(-1))
    for b in GAP_BUCKETS:
        bucket = bucket.when(gap <= b, F.lit(b))
    bucket = bucket.otherwise(F.lit(999))
    return rows.withColumn("gap_bucket", bucket)


def duplicate_flag_model_of(wh: Warehouse) -> DataFrame:
    rows = write_table(duplicate_features(wh), scratch_path(wh.spark, "duplicate-features"))  # every rate and score reads them
    train = rows.where(F.col("created_date") < _split())
    scored = rows.where(F.col("created_date") >= _split())
    y = F.col("label").cast("double")
    overall = train.agg(F.avg(y).alias("p_all"))
    by_type = train.groupBy("sr_type").agg(F.sum(y).alias("t_pos"), F.count(F.lit(1)).alias("t_n"))
    cell = train.groupBy("sr_type", "gap_bucket").agg(F.sum(y).alias("c_pos"), F.count(F.lit(1)).alias("c_n"))
    s = lookup(lookup(scored, cell, ["sr_type", "gap_bucket"]), by_type, ["sr_type"]).join(
        F.broadcast(overall), how="cross")
    p_type = (F.coalesce(F.col("t_pos"), F.lit(0.0)) + PRIOR_WEIGHT * F.col("p_all")) / \
        (F.coalesce(F.col("t_n"), F.lit(0)) + PRIOR_WEIGHT)
    p_cell = (F.coalesce(F.col("c_pos"), F.lit(0.0)) + PRIOR_WEIGHT * p_type) / \
        (F.coalesce(F.col("c_n"), F.lit(0)) + PRIOR_WEIGHT)
    return s.select("sr_number", "label", F.coalesce(p_cell, F.lit(0.0)).alias("score"))


def duplicate_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_flag_model_of(Warehouse.from_dir(spark, data_dir))


def roc_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``label`` (ties count one half), via rank sums."""
    ranked = scored.groupBy("score").agg(F.count_if(F.col("label")).alias("pos"),
                                          F.count_if(~F.col("label")).alias("neg"))
    from pyspark.sql import Window

    w = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    row = (ranked.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
           .agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("u"),
                F.sum("pos").alias("p"), F.sum("neg").alias("n")).first())
    return float(row["u"]) / (row["p"] * row["n"]) if row["p"] and row["n"] else float("nan")
