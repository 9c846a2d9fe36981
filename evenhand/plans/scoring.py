"""Preparing and scoring new data with a fitted preparation and classifier that were saved before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encoding import CHECKING_ORDER, MONTH_ORDER, SAVINGS_ORDER
from ..functions.strings import norm_code, parse_decimal_string
from ..operators import learn
from ..operators.boosting import Forest
from ..operators.preparation import Preparation, fit_preparation
from ..session import cut_lineage, work_path
from ..sources.applications import current_applications, labelled_applications
from ..sources.bank import clean_bank_contacts, normalise_strings
from ..sources.credit_lines import CREDIT_LINE_FIELDS, parse_credit_lines, valid_credit_records
from ..sources.tables import read_table
from .modeling import CREDIT_PREFIXED

CREDIT_ATTRIBUTES = tuple(name for name, _, _ in CREDIT_LINE_FIELDS if name != "classification")
CODED = tuple(name for name, _, codes in CREDIT_LINE_FIELDS if codes)


def inferred_preparation(spark: SparkSession, base: str) -> DataFrame:
    """The features of every marketing contact, by a preparation fitted on the labelled ones and read back.

    No column is listed by hand: roles are inferred, and only the month's order and the sensitive column are given.
    """
    contacts = read_table(spark, base, "bank_contacts")
    path = work_path(spark, "preparation", "contacts")
    fit_preparation(clean_bank_contacts(contacts), "contact_id", "marital", ["contacted_at", "label"],
                    {"month": MONTH_ORDER}).save(spark, path)
    preparation = Preparation.load(spark, path)
    return preparation.long(preparation.usable(normalise_strings(contacts).drop("y").distinct()))


def credit_training_rows(applications: DataFrame) -> DataFrame:
    """Labelled current applications with the attributes of a batch line; 1 is good risk."""
    needed = ["app_id", "version", "updated_at", "classification", *CREDIT_ATTRIBUTES]
    rows = labelled_applications(current_applications(applications.select(*needed)), keep_all_columns=True)
    values = [norm_code(c).alias(c) if c in CODED else F.col(c) for c in CREDIT_ATTRIBUTES if c != "credit_amount"]
    return rows.select("app_id", *values, parse_decimal_string("credit_amount").alias("credit_amount"),
                       (F.col("classification") == 1).cast("int").alias("label"))


def save_credit_scorer(spark: SparkSession, applications: DataFrame, path: str, unparsed: str = "text") -> None:
    """Fit preparation and boosted trees on the labelled applications, and write both below ``path``.

    A coded column whose values are not all numbers behind their prefix stays text, or is an error with
    ``unparsed="fail"``.
    """
    rows = cut_lineage(credit_training_rows(applications))
    preparation = fit_preparation(rows, "app_id", "status_sex", ["label"],
                                  {"checking_status": CHECKING_ORDER, "savings": SAVINGS_ORDER}, CREDIT_PREFIXED,
                                  max_null_pct=20.0, unparsed=unparsed)
    preparation.save(spark, f"{path}/preparation")
    vectors = preparation.vectors(rows, "app_id", "label").withColumnRenamed("x", "features")
    learn.train_boosted(vectors, "app_id", "credit").save(spark, f"{path}/trees")


def score_records(spark: SparkSession, records: DataFrame, path: str, *keep: str) -> DataFrame:
    """``keep``, ``score`` (probability of good risk) and ``prediction`` of records, by what ``path`` holds."""
    preparation, trees = Preparation.load(spark, f"{path}/preparation"), Forest.load(spark, f"{path}/trees")
    vectors = preparation.vectors(records, *keep).withColumnRenamed("x", "features")
    return learn.predict_scores(trees, vectors).select(*keep, "score", "prediction")


def score_credit_batches(spark: SparkSession, base: str) -> DataFrame:
    """The probability of good risk of every valid line of the credit batches, by a scorer saved before."""
    path = work_path(spark, "credit_scorer")
    save_credit_scorer(spark, read_table(spark, base, "loan_applications"), path)
    records = valid_credit_records(parse_credit_lines(read_table(spark, base, "credit_lines")))
    return score_records(spark, records.drop("label"), path, "line_id", "batch_name")
