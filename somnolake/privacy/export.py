"""Masked per-clinic exports, each containing only that clinic's patients, facts and mart rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.plans.schemas import MART, model_columns
from somnolake.plans.star import Star
from somnolake.privacy.roles import MASK_TEXT, apply_role_policy
from somnolake.storage.folders import Folder
from somnolake.storage.tables import current_version, new_version

EXPORTS = "exports"
EXPORT_ROLE = "CLINIC_ROLE"
EXPORTED_MODELS = ("dim_patients", "fct_appointments", "fct_sleep_studies", MART)

# Ids that don't match could collide or be invalid as folder names, so their surrogate key is used.
SAFE_FOLDER_NAME_PATTERN = r"\A[A-Z][A-Z0-9_-]{0,29}\z"


def export_by_clinic(star: Star, root: Folder) -> Folder:
    """Write and return a new version of `root`, partitioned as `clinic=<id>/model=<name>`.

    Patients are partitioned by home clinic and facts by their own clinic; rows with no known clinic
    are dropped. The export replaces the previous one only once it is complete.
    """
    clinic_folders = _clinic_folders(star["dim_clinics"]).select("clinic_sk", "clinic")
    with new_version(root) as export_dir:
        for model in EXPORTED_MODELS:
            masked_df = apply_role_policy(
                EXPORT_ROLE, model, star.unweighted(star[model])
            )
            (
                masked_df.join(clinic_folders, "clinic_sk")
                .select(*model_columns(model), "clinic", F.lit(model).alias("model"))
                .hint("rebalance", "clinic")
                .write.partitionBy("clinic", "model")
                .parquet(export_dir.path, mode="append")
            )
    return current_version(root)


def build_export_manifest(export_dir: Folder, dim_clinics: DataFrame) -> DataFrame:
    """Count the total and masked rows in an export's files for each clinic and model."""
    schema = "email_hash string, phone_hash string, date_of_birth date, clinic string, model string"
    is_masked = (
        (F.col("email_hash") == MASK_TEXT)
        & (F.col("phone_hash") == MASK_TEXT)
        & F.isnull("date_of_birth")
    )
    counts = (
        export_dir.spark.read.schema(schema)
        .parquet(export_dir.path)
        .groupBy("clinic", "model")
        .agg(
            F.count("*").alias("row_count"), F.count_if(is_masked).alias("masked_rows")
        )
    )
    return (
        _clinic_folders(dim_clinics)
        .withColumn("model", F.explode(F.lit(list(EXPORTED_MODELS))))
        .join(counts, ["clinic", "model"], "left")
        .select("clinic_id", "model", "row_count", "masked_rows")
        .fillna(0)
    )


def _clinic_folders(dim_clinics: DataFrame) -> DataFrame:
    return dim_clinics.select(
        "clinic_id", "clinic_sk", _folder_name().alias("clinic")
    ).distinct()


def _folder_name() -> Column:
    clinic_id = F.col("clinic_id")
    return F.when(clinic_id.rlike(SAFE_FOLDER_NAME_PATTERN), clinic_id).otherwise(
        F.col("clinic_sk")
    )
