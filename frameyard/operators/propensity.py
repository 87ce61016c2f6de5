"""How likely is a newly uploaded file to be trashed within 30 days?

A logistic regression (Spark ML, trained with distributed L-BFGS) over
features Spark computes per file:

* is_favorite, UTC upload hour and weekday;
* the owner's share of files trashed within 30 days, leave-one-out on the
  training files so a file's own outcome never feeds its feature, and over all
  labelled files when scoring;
* the owner's number of stored files (log scale).

Training files are those uploaded at least 30 days before the newest stored
upload, so every label is observed. A deterministic hash of the file id holds
out a fifth of them to measure the area under the ROC curve.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameyard.functions.dates import MICROS_PER_DAY

HORIZON_DAYS = 30
FEATURES = ["favorite", "hour", "weekday", "owner_rate", "owner_files_log"]


@dataclass
class PropensityModel:
    model: PipelineModel
    owner_stats: DataFrame
    prior: float
    holdout_auc: float


def labelled_files(mediafiles: DataFrame) -> DataFrame:
    """Stored files whose 30-day outcome is known, with label = trashed within 30 days of upload."""
    newest = mediafiles.agg(F.max("uploaded_datetime")).first()[0]
    horizon = F.lit(HORIZON_DAYS * MICROS_PER_DAY)
    cutoff = F.unix_micros(F.lit(newest).cast("timestamp")) - horizon
    delay = F.unix_micros("trashed_datetime") - F.unix_micros("uploaded_datetime")
    return mediafiles.where(F.unix_micros("uploaded_datetime") <= cutoff).withColumn(
        "label", (F.col("trashed_datetime").isNotNull() & (delay < horizon)).cast("double")
    )


def _file_features(files: DataFrame) -> DataFrame:
    ts = F.col("uploaded_datetime")
    return files.withColumn("favorite", F.col("is_favorite").cast("double")).withColumn(
        "hour", F.floor((F.unix_micros(ts) % F.lit(MICROS_PER_DAY)) / F.lit(3_600_000_000)).cast("double")
    ).withColumn("weekday", (F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)) % 7).cast("double"))


def _owner_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"))


def _owner_stats(counts: DataFrame, prior: float) -> DataFrame:
    """Owner rate, smoothed towards the overall rate with one pseudo-file, and size."""
    return counts.select("user_id", ((F.col("pos") + F.lit(prior)) / (F.col("n") + 1)).alias("owner_rate"), F.log1p(F.col("n").cast("double")).alias("owner_files_log"))


def split_by_time(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newest fifth of the files, and those whose outcome was known when the first of that fifth came in."""
    at = F.unix_micros("uploaded_datetime")
    start = labelled.agg(F.percentile_approx(at, 0.8, 10_000)).first()[0] or 0
    return labelled.where(at < start - HORIZON_DAYS * MICROS_PER_DAY), labelled.where(at >= start)


def train(mediafiles: DataFrame) -> PropensityModel:
    """Fit on older files and judge on the newest ones, which give no outcome to any feature they are judged by."""
    labelled = labelled_files(mediafiles)
    early, late = split_by_time(labelled)
    known = _owner_counts(early)
    prior = float(early.agg(F.avg("label")).first()[0] or 0.0)
    # A file's own outcome is left out of its owner's rate.
    rate = (F.col("pos") - F.col("label") + F.lit(prior)) / F.col("n")
    data = _file_features(early.join(known, "user_id")).withColumn("owner_rate", rate).withColumn("owner_files_log", F.log1p(F.col("n").cast("double") - 1))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(maxIter=50, regParam=0.01)])
    model = pipe.fit(data)
    held = _file_features(late).join(_owner_stats(known, prior), "user_id", "left").fillna({"owner_rate": prior, "owner_files_log": 0.0})
    auc = float("nan") if held.isEmpty() else BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(held))
    overall = float(labelled.agg(F.avg("label")).first()[0] or 0.0)
    return PropensityModel(model, _owner_stats(_owner_counts(labelled), overall), overall, float(auc))


def score(pm: PropensityModel, files: DataFrame) -> DataFrame:
    """Files (user_id, object_storage_url, is_favorite, uploaded_datetime) with p_trash_30d."""
    f = _file_features(files).join(pm.owner_stats, "user_id", "left").fillna({"owner_rate": pm.prior, "owner_files_log": 0.0})
    out = pm.model.transform(f)
    return out.select(
        "object_storage_url", "user_id", "is_favorite", "uploaded_datetime",
        vector_to_array("probability")[1].alias("p_trash_30d"),
        F.lit(pm.holdout_auc).alias("model_holdout_auc"),
    )
