"""Parsing raw credit batch files: blank-separated lines of 20 attributes and a class.

Every line is checked with built-in expressions; valid lines become typed
records with a 0/1 label and the others go, with a reason, to a quarantine
table. Nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# The 21 fields of a batch line in file order: (column, kind, allowed codes).
# Code families of the credit questionnaire.
CREDIT_LINE_FIELDS = (
    ("checking_status", "code", ("A11", "A12", "A13", "A14")),
    ("duration_months", "int", None),
    ("credit_history", "code", ("A30", "A31", "A32", "A33", "A34")),
    ("purpose", "code", ("A40", "A41", "A42", "A43", "A44", "A45", "A46", "A48", "A49", "A410")),
    ("credit_amount", "bigint", None),
    ("savings", "code", ("A61", "A62", "A63", "A64", "A65")),
    ("employment_since", "code", ("A71", "A72", "A73", "A74", "A75")),
    ("installment_rate", "int", None),
    ("status_sex", "code", ("A91", "A92", "A93", "A94")),
    ("other_debtors", "code", ("A101", "A102", "A103")),
    ("residence_since", "int", None),
    ("property", "code", ("A121", "A122", "A123", "A124")),
    ("age", "int", None),
    ("other_installment_plans", "code", ("A141", "A142", "A143")),
    ("housing", "code", ("A151", "A152", "A153")),
    ("existing_credits", "int", None),
    ("job", "code", ("A171", "A172", "A173", "A174")),
    ("people_liable", "int", None),
    ("telephone", "code", ("A191", "A192")),
    ("foreign_worker", "code", ("A201", "A202")),
    ("classification", "int", None),
)
FIELD_COUNT = len(CREDIT_LINE_FIELDS)
AGE_RANGE = (18, 100)
CLASS_VALUES = (1, 2)
PLAIN_INTEGER = r"^-?[0-9]+\z"

PARSED_COLUMNS = (["line_id", "batch_name", "line_no"]
                  + [f[0] for f in CREDIT_LINE_FIELDS if f[0] != "classification"] + ["label"])


def _field(i: int) -> Column:
    return F.try_element_at(F.col("_fields"), F.lit(i + 1))


def parse_credit_lines(lines: DataFrame) -> DataFrame:
    """All lines with the parsed attributes and ``reason`` (null for a valid line)."""
    trimmed = F.regexp_replace(F.col("line"), r"^[ \t]+|[ \t]+$", "")
    df = lines.withColumn("_text", trimmed).withColumn(
        "_fields", F.when(F.col("_text") == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.col("_text"), r"[ \t]+")))

    values: dict[str, Column] = {}
    checks: list[tuple[Column, Column]] = [
        (F.col("_text") == "", F.lit("empty line")),
        (F.col("_text").startswith("#"), F.lit("comment line")),
        (F.size("_fields") != FIELD_COUNT,
         F.concat(F.lit("expected 21 fields, found "), F.size("_fields").cast("string"))),
    ]
    for i, (name, kind, codes) in enumerate(CREDIT_LINE_FIELDS):
        raw = _field(i)
        if kind == "code":
            value = F.upper(raw)
            values[name] = value
            checks.append((~F.coalesce(value.isin(*codes), F.lit(False)),
                           F.lit(f"unknown {name} code")))
        else:
            value = F.when(raw.rlike(PLAIN_INTEGER), raw.try_cast(kind))
            values[name] = value
            checks.append((value.isNull(), F.lit(f"{name} is not an integer")))
    checks.append(((values["age"] < AGE_RANGE[0]) | (values["age"] > AGE_RANGE[1]),
                   F.lit("age out of range")))
    checks.append((~values["classification"].isin(*CLASS_VALUES), F.lit("class is not 1 or 2")))

    reason = F.when(checks[0][0], checks[0][1])
    for cond, why in checks[1:]:
        reason = reason.when(cond, why)
    label = F.when(values["classification"] == 1, F.lit(1)).otherwise(F.lit(0)).cast("int")
    return df.select(
        "line_id", "batch_name", "line_no", "line",
        *[values[c].alias(c) for c in PARSED_COLUMNS if c in values],
        label.alias("label"), reason.alias("reason"))


def valid_credit_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "batch_name", "line_no", "line", "reason")


def write_credit_batches(spark: SparkSession, lines: DataFrame, records_path: str,
                         quarantine_path: str) -> dict:
    """Parse once, write the valid records and the quarantine, and count both."""
    parsed = parse_credit_lines(lines)
    staged = parsed.persist()
    try:
        valid_credit_records(staged).write.mode("overwrite").parquet(records_path)
        quarantined_lines(staged).write.mode("overwrite").parquet(quarantine_path)
    finally:
        staged.unpersist()
    return {"records": spark.read.parquet(records_path).count(),
            "quarantined": spark.read.parquet(quarantine_path).count()}
