"""Two least-squares regressions, each solved in closed form from a single aggregation."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.clinical import is_completed, is_plausible
from somnolake.functions.dates import date_literal, month_number

# The two oxygen scores are treated as collinear below this fraction of unexplained variance.
COLLINEARITY_TOLERANCE = 1e-12


class AhiFit(NamedTuple):
    """Linear model of the apnea-hypopnea index (AHI) on ODI and SpO2 nadir."""

    intercept: float
    per_odi: float
    per_spo2: float

    def estimate(self) -> Column:
        """Return the predicted AHI of a study, floored at 0."""
        linear_term = self.per_odi * F.col("odi_score") + self.per_spo2 * F.col(
            "spo2_nadir"
        )
        return F.greatest(linear_term + self.intercept, F.lit(0.0))


def fit_ahi(studies: DataFrame) -> AhiFit | None:
    """Fit AHI on studies that have all three scores; return None if there is no unique solution."""
    moments = studies.agg(
        F.avg("odi_score").alias("odi"),
        F.avg("spo2_nadir").alias("spo2"),
        F.avg("ahi_score").alias("ahi"),
        F.var_pop("odi_score").alias("odi_odi"),
        F.var_pop("spo2_nadir").alias("spo2_spo2"),
        F.covar_pop("odi_score", "spo2_nadir").alias("odi_spo2"),
        F.covar_pop("odi_score", "ahi_score").alias("odi_ahi"),
        F.covar_pop("spo2_nadir", "ahi_score").alias("spo2_ahi"),
        (_varies("odi_score") & _varies("spo2_nadir")).alias("both_vary"),
    ).first()
    if not moments.both_vary:
        return None
    covariances = [
        [moments.odi_odi, moments.odi_spo2],
        [moments.odi_spo2, moments.spo2_spo2],
    ]
    if (
        np.linalg.det(covariances)
        <= COLLINEARITY_TOLERANCE * moments.odi_odi * moments.spo2_spo2
    ):
        return None
    odi_coef, spo2_coef = np.linalg.solve(
        covariances, [moments.odi_ahi, moments.spo2_ahi]
    ).tolist()
    return AhiFit(
        moments.ahi - odi_coef * moments.odi - spo2_coef * moments.spo2,
        odi_coef,
        spo2_coef,
    )


def estimate_missing_ahi(studies: DataFrame) -> DataFrame:
    """Estimate AHI for completed staged studies with plausible oxygen scores and a null AHI."""
    valid_studies = studies.filter(
        is_completed() & is_plausible("odi_score", "spo2_nadir")
    )
    model = fit_ahi(valid_studies.filter(is_plausible("ahi_score")))
    estimate = model.estimate() if model else F.lit(None).cast("double")
    return valid_studies.filter(F.isnull("ahi_score")).select(
        "study_id", "odi_score", "spo2_nadir", estimate.alias("estimated_ahi")
    )


def forecast_demand(
    appointments: DataFrame,
    clinics: DataFrame,
    first_month: date,
    history_months: int,
    months_ahead: int,
) -> DataFrame:
    """Forecast monthly appointments for each listed clinic with a linear trend, floored at 0.

    Month indices are centred on the midpoint of the history, so the fit needs only each clinic's
    appointment count and sum of month indices. Months without appointments contribute to neither.
    """
    if history_months < 2 or months_ahead < 1:
        raise ValueError(
            "a forecast needs at least two months of history and one ahead"
        )
    start = date_literal(first_month.replace(day=1))
    midpoint = (history_months - 1) / 2
    sum_of_squares = sum((month - midpoint) ** 2 for month in range(history_months))

    month = month_number("appointment_date") - month_number(start)
    trends = (
        appointments.filter(F.col("appointment_date") >= start)
        .filter(F.col("appointment_date") < F.add_months(start, history_months))
        .groupBy("clinic_id")
        .agg(
            (F.count("*") / history_months).alias("level"),
            (F.sum(month - midpoint) / sum_of_squares).alias("slope"),
        )
    )
    future_month = F.explode(
        F.sequence(F.lit(history_months), F.lit(history_months + months_ahead - 1))
    )
    forecast = F.col("level") + F.col("slope") * (F.col("month") - midpoint)
    return (
        clinics.select("clinic_id")
        .dropna()
        .distinct()
        .join(trends, "clinic_id", "left")
        .withColumn("month", future_month)
        .select(
            "clinic_id",
            F.add_months(start, "month").alias("month_date"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_appointments"),
        )
    )


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)
