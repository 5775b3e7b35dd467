"""Classify clinical notes by type from their text, using naive Bayes for single-pass training."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.clinical import NOTE_TYPES
from somnolake.functions.text import upper_case
from somnolake.operators.frames import literal_frame

NUM_HASH_FEATURES = 1 << 16
SMOOTHING = 0.1


def has_valid_type() -> Column:
    """Return whether a staged note's type is in `NOTE_TYPES`. The result is never null."""
    return F.coalesce(F.col("note_type").isin(*NOTE_TYPES), F.lit(False))


def train(notes: DataFrame, model_path: str) -> bool:
    """Train on staged notes with a valid type and save the model to a new `model_path`.

    Returns False without saving if there are no such notes.
    """
    label = F.array_position(F.lit(list(NOTE_TYPES)), F.col("note_type")) - 1
    training_df = notes.filter(has_valid_type()).select(
        label.alias("label"), _words().alias("words")
    )
    if training_df.isEmpty():
        return False
    # Add an empty note of each type to keep the model's class indices aligned with NOTE_TYPES.
    placeholder_rows = [(index, []) for index in range(len(NOTE_TYPES))]
    placeholder_df = literal_frame(
        notes.sparkSession, placeholder_rows, "label bigint, words array<string>"
    )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    Pipeline(stages=stages).fit(training_df.unionByName(placeholder_df)).save(
        model_path
    )
    return True


def predict_note_types(notes: DataFrame, model_path: str) -> DataFrame:
    """Add a `suggested_type` column using the model saved at `model_path`."""
    predictions = PipelineModel.load(model_path).transform(
        notes.withColumn("words", _words())
    )
    suggested_type = F.get(F.lit(list(NOTE_TYPES)), F.col("prediction").cast("int"))
    return predictions.select(*notes.columns, suggested_type.alias("suggested_type"))


def _words() -> Column:
    """Tokenize the note into words. Uppercasing normalizes more variants than lowercasing."""
    return F.regexp_extract_all(
        upper_case(F.coalesce("content", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
