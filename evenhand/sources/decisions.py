"""Automated credit decisions: de-duplication and the rows fairness audits read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.binning import CREDIT_AGE_SPLITS, bin_by_splits
from ..functions.strings import norm_code

MICROS_PER_DAY = 86_400_000_000


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "MM")


def distinct_decisions(decisions: DataFrame) -> DataFrame:
    """One row per decision_id; re-delivered rows are exact copies.

    Because copies are identical, a plain ``distinct`` over the selected
    columns is used: it is a hash aggregate with map-side de-duplication,
    where keeping one row per key would need a sort-based ``first``.
    """
    return decisions.distinct()


def decision_age_bins(decisions: DataFrame) -> DataFrame:
    """Applicant age binned with the credit split points, per distinct decision."""
    return distinct_decisions(decisions.select("decision_id", "age")).select(
        "decision_id", "age", bin_by_splits("age", CREDIT_AGE_SPLITS).alias("age_bin"))


# Stored columns each audit-row column is computed from.
AUDIT_SOURCES = {
    "decision_id": "decision_id", "app_id": "app_id", "partner_id": "partner_id",
    "model_id": "model_id", "month": "decided_at", "label": "outcome", "prediction": "decision",
    "score": "score", "status_sex": "status_sex", "age_bin": "age", "foreign_worker": "foreign_worker",
}
# Columns that callers get only by name.
EXTRA_SOURCES = {"channel": "channel", "decided_at": "decided_at"}


def decision_audit_rows(decisions: DataFrame, applications: DataFrame | None = None,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Labelled decision rows: outcome as label, decision as prediction.

    Groups are normalised codes and the binned age. When ``applications`` is
    given, ``has_application`` tells whether any application row has the
    decision's app_id (an equi-join on app_id against the distinct ids; AQE
    splits the partitions of hot applications).

    ``columns`` names the audit columns a caller needs. Copies are whole-row
    equal, so de-duplicating on decision_id and just the stored columns those
    need gives the same rows, and the de-duplication shuffle carries only
    them instead of every stored column.
    """
    wanted = list(AUDIT_SOURCES) if columns is None else list(columns)
    sources = AUDIT_SOURCES | EXTRA_SOURCES
    unknown = [c for c in wanted if c not in sources]
    if unknown:
        raise ValueError(f"unknown audit columns: {unknown}")
    stored = ["decision_id", "outcome", *[sources[c] for c in wanted]]
    base = distinct_decisions(decisions.select(*dict.fromkeys(stored))).where(F.col("outcome").isNotNull())
    exprs = {
        "decision_id": F.col("decision_id"),
        "app_id": F.col("app_id"),
        "partner_id": F.col("partner_id"),
        "model_id": F.col("model_id"),
        "month": utc_month("decided_at"),
        "label": F.col("outcome").cast("int"),
        "prediction": F.col("decision").cast("int"),
        "score": F.col("score"),
        "status_sex": norm_code("status_sex"),
        "age_bin": bin_by_splits("age", CREDIT_AGE_SPLITS),
        "foreign_worker": norm_code("foreign_worker"),
        "channel": F.col("channel"),
        "decided_at": F.col("decided_at"),
    }
    rows = base.select(*[exprs[c].alias(c) for c in wanted])
    if applications is None:
        return rows
    if "app_id" not in wanted:
        raise ValueError("has_application needs the app_id column")
    known = applications.select("app_id").distinct().withColumn("has_application", F.lit(True))
    return (rows.join(known, "app_id", "left")
            .withColumn("has_application", F.coalesce("has_application", F.lit(False)))
            .select(*wanted, "has_application"))
