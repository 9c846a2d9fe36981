"""Credit applications: current versions, labels, and an idempotent upsert.

Partners export one row per version of an application; later versions are
corrections and re-deliveries are exact copies. The current row of an
application is the one with the greatest version, then the latest update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encoding import replace_values
from ..functions.strings import norm_code
from .versioned import BUCKET_COLUMN, TableVersion, newest_version, publish, read_version, write_part

# Credit risk classes: 1 is good risk (favourable), 2 is bad risk.
CLASSIFICATION_TO_LABEL = {1: 1, 2: 0}


def current_rows(df: DataFrame, key: str = "app_id",
                 order: tuple[str, ...] = ("version", "updated_at")) -> DataFrame:
    """One row per key: the greatest ``order`` tuple wins.

    Written as an aggregate with ``max_by`` rather than a window, so every
    map task pre-aggregates its rows and a key holding a large share of the
    input is collapsed before the shuffle. Ties on the order tuple are copies,
    so the choice among them does not matter.
    """
    cols = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*cols), F.struct(*order)).alias("_best")
    out = df.groupBy(key).agg(best)
    return out.select(key, *[F.col(f"_best.{c}").alias(c) for c in cols]).select(*df.columns)


def current_applications(applications: DataFrame) -> DataFrame:
    """The current version of every application, all columns unchanged."""
    return current_rows(applications, "app_id", ("version", "updated_at"))


def labelled_applications(current: DataFrame, keep_all_columns: bool = False) -> DataFrame:
    """Current applications that carry a risk label and a status/sex value.

    ``status_sex`` is trimmed and upper-cased. With ``keep_all_columns`` the
    other application columns are kept for later preparation steps.
    """
    status = norm_code("status_sex")
    kept = current.where(F.col("classification").isNotNull() & status.isNotNull() & (status != ""))
    kept = kept.withColumn("status_sex", status)
    if keep_all_columns:
        return kept
    return kept.select("app_id", "version", "classification", "status_sex")


def application_labels(current: DataFrame) -> DataFrame:
    """Favourable-outcome label: class 1 -> 1, class 2 -> 0, other values kept."""
    return current.select(
        "app_id", "classification",
        replace_values("classification", CLASSIFICATION_TO_LABEL).cast("int").alias("label"),
    )


def _bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def upsert_current(spark: SparkSession, batch: DataFrame, target: str, key: str = "app_id",
                   order: tuple[str, ...] = ("version", "updated_at"), buckets: int = 64) -> None:
    """Merge a batch of versions into a current-row table keyed by ``key``.

    Rows are stored by a hash bucket of the key. Only the buckets the batch
    touches are read, merged and written anew, so the cost follows the batch,
    not the table. The merge keeps the greatest order tuple per key, which is
    associative, commutative and idempotent: batches may arrive in any order
    and a rerun changes nothing. The merged buckets replace the old ones all
    at once (see ``versioned``): a job stopped at any step leaves the table as
    it was, and running the same batch again completes it. ``buckets`` is
    fixed when the table is made; another number later raises ValueError.
    """
    target = target.rstrip("/")
    table = newest_version(spark, target)
    if table.number and table.buckets != buckets:
        raise ValueError(f"{target} has {table.buckets} buckets, not {buckets}")
    combined = batch
    if table.parts:
        touched = {r[0] for r in _bucketed(batch.select(key), key, buckets).select(BUCKET_COLUMN).distinct().collect()}
        combined = read_version(spark, target, table, touched).select(*batch.columns).unionByName(batch)
    written = write_part(spark, _bucketed(current_rows(combined, key, order), key, buckets), target)
    publish(spark, target, TableVersion(table.number + 1, buckets, batch.schema, table.parts | written))


def read_current(spark: SparkSession, target: str, columns: list[str] | None = None) -> DataFrame:
    """The rows of an upserted table as of its newest version."""
    target = target.rstrip("/")
    df = read_version(spark, target, newest_version(spark, target))
    return df.select(*columns) if columns else df
