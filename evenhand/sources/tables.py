"""Reading the stored tables of a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Column order of the application export, as the partners deliver it.
APPLICATION_COLUMNS = (
    "app_id", "version", "updated_at", "partner_id", "checking_status", "duration_months",
    "credit_history", "purpose", "credit_amount", "savings", "employment_since",
    "installment_rate", "status_sex", "other_debtors", "residence_since", "property", "age",
    "other_installment_plans", "housing", "existing_credits", "job", "people_liable",
    "telephone", "foreign_worker", "classification", "remarks",
)

DECISION_COLUMNS = (
    "decision_id", "app_id", "partner_id", "model_id", "channel", "decided_at", "ingested_at",
    "score", "decision", "outcome", "status_sex", "age", "foreign_worker",
)

BANK_COLUMNS = (
    "contact_id", "contacted_at", "age", "job", "marital", "education", "in_default", "balance",
    "housing", "loan", "contact", "day", "month", "duration", "campaign", "pdays", "previous",
    "poutcome", "y",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one stored table; selecting columns here prunes the Parquet scan."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
