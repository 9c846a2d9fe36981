"""Jobs over the marketing contacts: cleaning, profiling, encoding, scaling,
outlier scores and one-sided outlier removal.

Each job reads the stored ``bank_contacts`` table of a data folder. The
``*_SQL`` constants state the exact results in plain SQL; the tests compare.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import encode as enc
from ..operators import fairness as fair
from ..operators import profile as prof
from ..operators.anomaly.lof import local_outlier_factor
from ..operators.quantiles import interpolated_quantile
from ..session import cut_lineage, work_path
from ..sources import bank
from ..sources.snapshot import snapshot_stage
from ..sources.tables import read_table

NOMINAL_COLUMNS = ("job", "marital", "education", "in_default", "housing", "loan", "contact", "poutcome")
SCALED_COLUMNS = ("balance", "duration")
LOF_FEATURES = ("age", "balance", "duration", "campaign", "pdays", "previous")
LOF_NEIGHBOURS = 10
LOF_CONTAMINATION = 0.05
SIDES = ("privileged", "unprivileged", "all")

_log = logging.getLogger(__name__)


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return bank.clean_bank_contacts(read_table(spark, base, "bank_contacts"))


def bank_contacts_clean(spark: SparkSession, base: str) -> DataFrame:
    """Write the cleaned, labelled contacts and return the written table."""
    path = work_path(spark, "bank_contacts_clean")
    report = bank.write_clean_bank_contacts(spark, read_table(spark, base, "bank_contacts"), path)
    _log.info("bank_contacts_clean wrote %s rows to %s; %s contacts dropped for a missing or unknown label",
              report["rows_written"], path, report["dropped_unlabelled"])
    return spark.read.parquet(path)


def contact_age_bins(spark: SparkSession, base: str) -> DataFrame:
    """Contact age binned at 28, 38, 48, 58, 68 and 78."""
    return bank.contact_age_bins(read_table(spark, base, "bank_contacts"))


def column_roles(spark: SparkSession, base: str) -> DataFrame:
    """Type class, distinct count, categorical flag and role of every marketing column."""
    raw = read_table(spark, base, "bank_contacts")
    return prof.column_roles(raw, label="y", ordered=["month"], exclude=["contact_id", "contacted_at"])


def dummy_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Baseline one-hot map of the nominal attributes, every level of the whole table kept."""
    clean = _clean(spark, base)
    levels = enc.level_table(clean, NOMINAL_COLUMNS, drop_binary_first=False, keep_empty=True)
    return enc.with_dummy_map(clean, levels, NOMINAL_COLUMNS).select("contact_id", "features")


def minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    """Balance and duration scaled to the unit range with bounds fitted on the table."""
    clean = _clean(spark, base)
    bounds = enc.fit_minmax(clean, SCALED_COLUMNS)
    return clean.select("contact_id", *[enc.minmax_column(c, bounds[c]).alias(f"{c}_scaled")
                                        for c in SCALED_COLUMNS])


def stage_column_manifest(spark: SparkSession, base: str, run_tag: str | None = None) -> DataFrame:
    """Snapshot the cleaned contacts under a run tag with their sorted column manifest."""
    tag = run_tag or work_path(spark, "runs").rsplit("/", 1)[-1]
    root = work_path(spark, "stages", unique=False)
    written = snapshot_stage(spark, _clean(spark, base), root, tag, "clean")
    return spark.read.parquet(written["manifest"])


def _lof_rows(spark: SparkSession, base: str) -> DataFrame:
    clean = _clean(spark, base)
    rows = clean.where(F.greatest(*[F.col(c).isNull() for c in LOF_FEATURES]) == F.lit(False))
    rows = rows.select("contact_id", *LOF_FEATURES)
    bounds = enc.fit_minmax(rows, LOF_FEATURES)
    return rows.select("contact_id", *[enc.minmax_column(c, bounds[c]).alias(c) for c in LOF_FEATURES])


def lof_scores(spark: SparkSession, base: str, k: int = LOF_NEIGHBOURS) -> DataFrame:
    """Local outlier factor of each contact over its scaled numeric attributes."""
    return local_outlier_factor(_lof_rows(spark, base), "contact_id", LOF_FEATURES, k)


def lof_outlier_flags(spark: SparkSession, base: str,
                      contamination: float = LOF_CONTAMINATION) -> DataFrame:
    """Contacts whose LOF lies strictly above the interpolated (1 - share) quantile."""
    lof = cut_lineage(lof_scores(spark, base))
    cut = interpolated_quantile(lof, "lof", 1.0 - contamination)
    return lof.select("contact_id", "lof", F.lit(cut).cast("double").alias("cut"),
                      (F.col("lof") > F.lit(cut)).alias("is_outlier"))


def side_outlier_removal(spark: SparkSession, base: str, side: str = "unprivileged") -> DataFrame:
    """Drop flagged contacts of one side of the marital groups (or of all groups)."""
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}")
    clean = _clean(spark, base)
    priv = fair.privileged_groups(fair.selection_rates(clean, ["marital"], prediction="label"))
    priv = priv.select(F.col("group_value").alias("marital"), "privileged")
    flags = lof_outlier_flags(spark, base).select("contact_id", "is_outlier")
    rows = clean.select("contact_id", "marital").join(priv, "marital", "left").join(flags, "contact_id", "left")
    flagged = F.coalesce(F.col("is_outlier"), F.lit(False))
    if side == "all":
        on_side = F.lit(True)
    else:
        on_side = F.coalesce(F.col("privileged") == F.lit(side == "privileged"), F.lit(False))
    return rows.where(~(flagged & on_side)).select("contact_id", "marital", "privileged")


_STRINGS = ("job", "marital", "education", "in_default", "housing", "loan", "contact", "month", "poutcome")
_NUMBERS = ("age", "balance", "day", "duration", "campaign", "pdays", "previous")

CLEAN_CTE = """
WITH norm AS (
  SELECT contact_id, contacted_at, age, lower(trim(job)) AS job, lower(trim(marital)) AS marital,
         lower(trim(education)) AS education, lower(trim(in_default)) AS in_default, balance,
         lower(trim(housing)) AS housing, lower(trim(loan)) AS loan, lower(trim(contact)) AS contact, day,
         lower(trim(month)) AS month, duration, campaign, pdays, previous, lower(trim(poutcome)) AS poutcome,
         lower(trim(y)) AS y
  FROM (SELECT DISTINCT * FROM bank_contacts)),
clean AS (
  SELECT * EXCLUDE (y), CAST(CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM norm WHERE y IN ('yes', 'no'))
"""

BANK_CONTACTS_CLEAN_SQL = CLEAN_CTE + "SELECT * FROM clean"

CONTACT_AGE_BINS_SQL = """
SELECT DISTINCT contact_id, age,
       CAST((age >= 28)::INT + (age >= 38)::INT + (age >= 48)::INT + (age >= 58)::INT + (age >= 68)::INT
            + (age >= 78)::INT AS INTEGER) AS age_bin
FROM bank_contacts
"""


def _role_sql(c: str, kind: str) -> str:
    dc = f"(count(DISTINCT {c}) + CAST(count(*) FILTER (WHERE {c} IS NULL) > 0 AS INTEGER))::BIGINT"
    if kind == "string":
        tc = (f"CASE WHEN coalesce(bool_and(regexp_full_match(replace({c}, ',', ''), "
              f"'-?([0-9]+\\.?[0-9]*|\\.[0-9]+)')), true) THEN 'numeric' ELSE 'string' END")
    else:
        tc = "'numeric'"
    return f"SELECT '{c}' AS column_name, {tc} AS type_class, {dc} AS distinct_count FROM bank_contacts"


COLUMN_ROLES_SQL = "WITH base AS (\n" + "\nUNION ALL\n".join(
    [_role_sql(c, "number") for c in _NUMBERS] + [_role_sql(c, "string") for c in _STRINGS + ("y",)]) + """
), cat AS (
  SELECT *, CASE WHEN type_class = 'numeric' THEN distinct_count <= 15 ELSE distinct_count <= 25 END AS categorical
  FROM base)
SELECT column_name, type_class, distinct_count, categorical,
       CASE WHEN column_name = 'y' THEN 'label'
            WHEN categorical AND (type_class = 'numeric' OR column_name = 'month') THEN 'ordinal'
            WHEN categorical THEN 'nominal'
            WHEN type_class = 'numeric' THEN 'continuous'
            ELSE 'unusable' END AS role
FROM cat
"""

DUMMY_ENCODING_SQL = CLEAN_CTE + """
, lv AS (
""" + "\nUNION\n".join(
    f"  SELECT '{c}' AS col, {c} AS level FROM clean WHERE {c} IS NOT NULL" for c in NOMINAL_COLUMNS) + """
), cells AS (
  SELECT c.contact_id, lv.col || '_' || lv.level AS k,
         CAST(CASE lv.col """ + " ".join(f"WHEN '{c}' THEN c.{c} = lv.level" for c in NOMINAL_COLUMNS) + """
              END AS INTEGER) AS v
  FROM clean c, lv)
SELECT contact_id, map_from_entries(list({'key': k, 'value': coalesce(v, 0)})) AS features
FROM cells GROUP BY contact_id
"""

MINMAX_SCALE_SQL = CLEAN_CTE + """
, b AS (SELECT min(balance) AS bmin, max(balance) AS bmax, min(duration) AS dmin, max(duration) AS dmax FROM clean)
SELECT contact_id,
       (balance - bmin)::DOUBLE / CASE WHEN bmax = bmin THEN 1 ELSE bmax - bmin END AS balance_scaled,
       (duration - dmin)::DOUBLE / CASE WHEN dmax = dmin THEN 1 ELSE dmax - dmin END AS duration_scaled
FROM clean, b
"""

_LOF_CORE = CLEAN_CTE + """
, pts AS (SELECT contact_id, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in LOF_FEATURES) + """
          FROM clean WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in LOF_FEATURES) + """),
mm AS (SELECT """ + ", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in LOF_FEATURES) + """ FROM pts),
sc AS (SELECT contact_id, """ + ", ".join(
    f"({c} - {c}_lo) / CASE WHEN {c}_hi = {c}_lo THEN 1 ELSE {c}_hi - {c}_lo END AS {c}" for c in LOF_FEATURES) + """
       FROM pts, mm),
pairs AS (SELECT p.contact_id AS pid, o.contact_id AS oid,
                 sqrt(""" + " + ".join(f"(p.{c} - o.{c}) * (p.{c} - o.{c})" for c in LOF_FEATURES) + """) AS d
          FROM sc p JOIN sc o ON p.contact_id <> o.contact_id),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY d, oid) AS r FROM pairs) WHERE r <= 10),
kd AS (SELECT pid, max(d) AS kdist FROM nb GROUP BY pid),
lr AS (SELECT nb.pid, 1 / (avg(greatest(kd.kdist, nb.d)) + 1e-10) AS lrd FROM nb JOIN kd ON kd.pid = nb.oid
       GROUP BY nb.pid),
lof AS (SELECT nb.pid AS contact_id, kd.kdist, me.lrd, avg(o.lrd) / me.lrd AS lof
        FROM nb JOIN lr o ON o.pid = nb.oid JOIN lr me ON me.pid = nb.pid JOIN kd ON kd.pid = nb.pid
        GROUP BY nb.pid, kd.kdist, me.lrd)
"""

LOF_SCORES_SQL = _LOF_CORE + "SELECT * FROM lof"

LOF_OUTLIER_FLAGS_SQL = _LOF_CORE + """
, cut AS (SELECT quantile_cont(lof, 0.95) AS cut FROM lof)
SELECT contact_id, lof, cut, lof > cut AS is_outlier FROM lof, cut
"""

SIDE_OUTLIER_REMOVAL_SQL = _LOF_CORE + """
, cut AS (SELECT quantile_cont(lof, 0.95) AS cut FROM lof),
flags AS (SELECT contact_id, lof > cut AS is_outlier FROM lof, cut),
rates AS (SELECT marital, avg(label::DOUBLE) AS r FROM clean WHERE marital IS NOT NULL GROUP BY marital),
priv AS (SELECT marital, r > avg(r) OVER () AS privileged FROM rates)
SELECT c.contact_id, c.marital, p.privileged
FROM clean c LEFT JOIN priv p ON p.marital = c.marital LEFT JOIN flags f ON f.contact_id = c.contact_id
WHERE NOT (coalesce(f.is_outlier, false) AND coalesce(p.privileged = false, false))
"""

