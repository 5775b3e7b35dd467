"""Identity resolution that links patient ids by shared birth date and contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.text import extract_digits
from somnolake.operators.components import connected_components
from somnolake.operators.skew import HotKeys, salted_join
from somnolake.storage.folders import Folder, run_with_work_folder

# An email or phone shared by more ids than this is a placeholder, such as the front desk's.
PLACEHOLDER_ID_THRESHOLD = 50


def extract_contacts(patients: DataFrame) -> DataFrame:
    """Return the distinct valid emails and phone numbers of staged patients, with birth dates."""
    email, phone = F.col("email"), F.col("phone")
    valid_contacts = F.array(
        F.when(email.contains("@"), email),
        F.when(phone.rlike("[1-9]"), extract_digits(phone)),
    )
    return (
        patients.select(
            "patient_id", "date_of_birth", F.explode(valid_contacts).alias("contact")
        )
        .filter(F.isnotnull("contact"))
        .distinct()
    )


def resolve_identities(
    patients: DataFrame, max_ids_per_contact: int = PLACEHOLDER_ID_THRESHOLD
) -> DataFrame:
    """Map each staged patient id to a `person_id`, the minimum id in its connected component.

    Ids are linked when they share a birth date and contact. Placeholder contacts are removed first
    to bound the ids per contact, and each id is linked only to the minimum id in its group. No
    contact details or birth dates are left in scratch space.
    """

    def find_components(work_folder: Folder) -> DataFrame:
        return connected_components(
            _build_contact_links(patients, max_ids_per_contact, work_folder),
            work_folder.keep,
        )

    clusters = run_with_work_folder(
        patients.sparkSession, find_components
    ).withColumnRenamed("node", "patient_id")
    return (
        patients.select("patient_id")
        .distinct()
        .join(clusters, "patient_id", "left")
        .select(
            "patient_id",
            F.coalesce("component", "patient_id").alias("person_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def _build_contact_links(
    patients: DataFrame, max_ids_per_contact: int, work_folder: Folder
) -> DataFrame:
    contacts = work_folder.keep(extract_contacts(patients))
    id_counts = contacts.groupBy("contact").agg(
        F.count_distinct("patient_id").alias("ids")
    )
    shared_contacts = work_folder.keep(
        id_counts.filter(F.col("ids").between(2, max_ids_per_contact)).select("contact")
    )

    min_patient_id = F.min("patient_id").over(
        Window.partitionBy("contact", "date_of_birth")
    )
    contacts_with_dob = contacts.filter(F.isnotnull("date_of_birth"))
    return salted_join(
        contacts_with_dob,
        shared_contacts,
        HotKeys.find(contacts_with_dob, "contact"),
        "semi",
    ).select(F.col("patient_id").alias("a"), min_patient_id.alias("b"))
