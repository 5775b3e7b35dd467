"""Risk models for appointment no-shows and claim denials."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.clinical import COLLECTED_STATUSES
from somnolake.functions.dates import days_between
from somnolake.operators.frames import literal_frame, union_all
from somnolake.storage.folders import shared_folder

# Longer lead times are usually date entry errors and would dominate the fit.
MAX_LEAD_DAYS = 120


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression of `outcome` on `features`, both expressions over staged rows.

    String features are hashed as categories, so the model size is fixed and unseen values are
    handled safely. `shrinkage` is the precision of a normal prior on each coefficient: it
    regularizes rare categories towards the mean and has less effect as the training set grows.
    """

    outcome: Callable[[], Column]
    features: Callable[[], dict[str, Column]]
    shrinkage: float

    def train(self, df: DataFrame, path: str) -> None:
        """Fit on the rows with a known outcome and save the model to a new `path`.

        Rows with the same label and features are aggregated into one weighted sample, so solver
        iterations do not rescan the table. A pseudo-count of 0.5 per class keeps the fit defined
        on any input.
        """
        spark = df.sparkSession
        features = self._named_features()
        samples = (
            df.withColumns({**features, "label": self.outcome().cast("double")})
            .filter(F.isnotnull("label"))
            .groupBy("label", *features)
            .agg(F.count("*").cast("double").alias("weight"))
        )
        prior = literal_frame(
            spark, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
        )
        with shared_folder(spark).work_folder() as work_folder:
            samples = work_folder.keep(
                union_all([samples, prior]).hint("rebalance", *features)
            )
            reg_param = self.shrinkage / samples.agg(F.sum("weight")).first()[0]
            stages = [
                FeatureHasher(
                    inputCols=list(features), outputCol="features", numFeatures=1 << 14
                ),
                LogisticRegression(
                    weightCol="weight", regParam=reg_param, standardization=False
                ),
            ]
            Pipeline(stages=stages).fit(samples).save(path)

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add a `risk` probability column using the model saved at `path`."""
        scored = PipelineModel.load(path).transform(
            df.withColumns(self._named_features())
        )
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("risk")
        )

    def _named_features(self) -> dict[str, Column]:
        return {f"feature_{name}": value for name, value in self.features().items()}


def _is_no_show() -> Column:
    status = F.col("status")
    return F.when(status.isin("completed", "no_show"), status == "no_show")


def _booking_features() -> dict[str, Column]:
    lead_days = F.zeroifnull(
        days_between(F.col("created_at"), F.col("appointment_date"))
    )
    return {
        "lead_weeks": F.least(F.greatest(lead_days, F.lit(0)), F.lit(MAX_LEAD_DAYS))
        / 7,
        "weekday": F.dayofweek("appointment_date").cast("string"),
        "type": F.col("appointment_type"),
        "clinic": F.col("clinic_id"),
    }


def _is_denied() -> Column:
    status = F.col("billing_status")
    return F.when(status.isin(*COLLECTED_STATUSES, "denied"), status == "denied")


def _billing_features() -> dict[str, Column]:
    return {"insurer": F.col("insurance_provider"), "service": F.col("service_code")}


# No-show rates vary little by clinic and weekday; denial rates vary widely by insurer and service.
NO_SHOW = RiskModel(_is_no_show, _booking_features, shrinkage=25.0)
CLAIM_DENIAL = RiskModel(_is_denied, _billing_features, shrinkage=2.0)
