"""Marketing contacts: normalising, de-duplicating and labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.binning import BANK_AGE_SPLITS, bin_by_splits
from ..functions.strings import norm_text

# Subscription answers mapped to the favourable-outcome label.
SUBSCRIPTION_TO_LABEL = {"yes": 1, "no": 0}


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def normalise_strings(df: DataFrame) -> DataFrame:
    """Trim and lower-case every string column; nulls stay null."""
    strings = set(_string_columns(df))
    return df.select(*[norm_text(c).alias(c) if c in strings else F.col(c) for c in df.columns])


def clean_bank_contacts(contacts: DataFrame) -> DataFrame:
    """One labelled row per contact: strings normalised, ``y`` replaced by a 0/1 label.

    Rows sharing a contact_id are copies; one is kept. Contacts whose answer
    is missing or neither yes nor no are dropped.
    """
    norm = normalise_strings(contacts)
    labelled = norm.where(F.col("y").isin(*SUBSCRIPTION_TO_LABEL))
    out = labelled.withColumn(
        "label", F.when(F.col("y") == "yes", F.lit(1)).otherwise(F.lit(0)).cast("int"))
    cols = [c for c in contacts.columns if c != "y"] + ["label"]
    # Copies are identical, and stay so after normalising: a hash-aggregated distinct.
    return out.select(*cols).distinct()


def write_clean_bank_contacts(spark: SparkSession, contacts: DataFrame, path: str) -> dict:
    """Write the cleaned contacts and report how many contacts lacked a usable label."""
    clean_bank_contacts(contacts).write.mode("overwrite").parquet(path)
    answers = normalise_strings(contacts.select("contact_id", "y"))
    stats = answers.agg(
        F.count_distinct("contact_id").alias("contacts"),
        F.count_distinct(F.when(~F.coalesce(F.col("y").isin(*SUBSCRIPTION_TO_LABEL), F.lit(False)),
                                F.col("contact_id"))).alias("dropped_unlabelled"),
    ).first()
    written = spark.read.parquet(path).count()
    return {"path": path, "contacts": stats["contacts"], "rows_written": written,
            "dropped_unlabelled": stats["dropped_unlabelled"]}


def contact_age_bins(contacts: DataFrame) -> DataFrame:
    """Contact age binned with the marketing split points, per distinct contact."""
    return contacts.select("contact_id", "age").distinct().select(
        "contact_id", "age", bin_by_splits("age", BANK_AGE_SPLITS).alias("age_bin"))
