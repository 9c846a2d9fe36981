"""Preparing credit applications for modelling: current rows, profiles, parsing,
encoding, imputation, splits and folds.

Each job reads the stored ``loan_applications`` table of a data folder. The
``*_SQL`` constants state the exact results in plain SQL; the tests compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encoding import CHECKING_ORDER, SAVINGS_ORDER, ordinal_position
from ..functions.strings import norm_code, parse_decimal_string, strip_prefix
from ..operators import encode as enc
from ..operators import impute as imp
from ..operators import profile as prof
from ..operators import split as spl
from ..session import work_path
from ..sources import applications as apps
from ..sources.tables import APPLICATION_COLUMNS, read_table

# Code prefixes stripped before reading coded attributes as numbers.
CODE_PREFIXES = {
    "credit_history": "A3",
    "employment_since": "A7",
    "other_debtors": "A10",
    "property": "A12",
    "other_installment_plans": "A14",
    "housing": "A15",
    "job": "A17",
    "credit_amount": "",
}
NOMINAL_COLUMNS = ("purpose", "telephone", "foreign_worker", "status_sex")
INDICATOR_COLUMNS = ("duration_months", "credit_history", "credit_amount", "savings",
                     "employment_since", "age")
NEVER_DROPPED = ("app_id", "classification", "status_sex")
DEFAULT_MAX_NULL_PCT = 0.2


def _current(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Current applications with the named columns (all if none is named); the scan reads no others."""
    rows = read_table(spark, base, "loan_applications")
    if columns:
        rows = rows.select(*dict.fromkeys(("app_id", "version", "updated_at", *columns)))
    return apps.current_applications(rows)


def _labelled(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return apps.labelled_applications(_current(spark, base, "classification", "status_sex", *columns),
                                      keep_all_columns=True)


def current_applications(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Upsert every application version into a keyed table and read the current rows back.

    ``target`` names a lasting table that later batches are merged into too; by default each run makes a new one.
    """
    target = target or work_path(spark, "current_applications")
    apps.upsert_current(spark, read_table(spark, base, "loan_applications"), target)
    return apps.read_current(spark, target, list(APPLICATION_COLUMNS))


def labelled_applications(spark: SparkSession, base: str) -> DataFrame:
    """Current applications with a risk label and a status/sex value."""
    return apps.labelled_applications(_current(spark, base, "classification", "status_sex"))


def application_labels(spark: SparkSession, base: str) -> DataFrame:
    """Risk class mapped to the favourable-outcome label (1 good, 0 bad)."""
    return apps.application_labels(_current(spark, base, "classification"))


def numeric_string_profile(spark: SparkSession, base: str) -> DataFrame:
    """Whether every value of each text column is an integer or a decimal string."""
    return prof.numeric_string_profile(read_table(spark, base, "loan_applications"))


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Null count and percentage of every application column, copies included."""
    return prof.null_profile(read_table(spark, base, "loan_applications"))


def sparse_columns(spark: SparkSession, base: str,
                   max_null_pct: float = DEFAULT_MAX_NULL_PCT) -> DataFrame:
    """Columns whose null percentage reaches ``max_null_pct`` (a percentage), fixed at fit."""
    return prof.sparse_columns(_current(spark, base), NEVER_DROPPED, max_null_pct)


def affix_number_parse(spark: SparkSession, base: str) -> DataFrame:
    """Coded or typed fields read as numbers, and whether each column parses completely."""
    cur = _current(spark, base, *CODE_PREFIXES)
    cols = list(CODE_PREFIXES)
    wide = cur.select("app_id", *[F.struct(
        F.col(c).alias("raw_value"),
        parse_decimal_string(strip_prefix(c, p)).alias("number")).alias(c)
        for c, p in CODE_PREFIXES.items()])
    long = wide.unpivot(["app_id"], cols, "column_name", "_v").select(
        "app_id", "column_name", "_v.raw_value", "_v.number")
    ok = long.groupBy("column_name").agg(
        F.coalesce(F.bool_and(F.when(F.col("raw_value").isNotNull(), F.col("number").isNotNull())),
                   F.lit(True)).alias("column_ok"))
    return long.join(ok, "column_name", "left").select(
        "app_id", "column_name", "raw_value", "number", "column_ok")


def ordinal_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Checking and savings codes as positions in their declared orders (-1 if unknown)."""
    cur = _current(spark, base, "checking_status", "savings")
    return cur.select("app_id",
                      ordinal_position(norm_code("checking_status"), CHECKING_ORDER).alias("checking_code"),
                      ordinal_position(norm_code("savings"), SAVINGS_ORDER).alias("savings_code"))


def onehot_levels(spark: SparkSession, base: str) -> DataFrame:
    """Sorted one-hot levels of the nominal attributes; binary columns keep only the second."""
    return enc.level_table(_current(spark, base, *NOMINAL_COLUMNS), NOMINAL_COLUMNS, normalise=norm_code)


def onehot_decode(spark: SparkSession, base: str) -> DataFrame:
    """Indicators for purpose and telephone, decoded back to the group value."""
    cur = _current(spark, base, "purpose", "telephone")
    levels = enc.collect_levels(enc.level_table(cur, ["purpose", "telephone"], normalise=norm_code))
    hot = cur.select("app_id", *enc.onehot_columns(levels, normalise=norm_code))
    return hot.select("app_id",
                      enc.decode_onehot("purpose", levels.get("purpose", [])).alias("purpose_decoded"),
                      enc.decode_onehot("telephone", levels.get("telephone", [])).alias("telephone_decoded"))


def group_mean_impute(spark: SparkSession, base: str) -> DataFrame:
    """Missing durations filled with the (status/sex, class) group mean, else the overall mean."""
    rows = _labelled(spark, base, "duration_months").select(
        "app_id", "status_sex", "classification", F.col("duration_months").cast("double").alias("duration"))
    out = imp.impute_by_group(rows, ["status_sex", "classification"], "duration", "mean",
                              out="duration_filled", indicator="_imp")
    return out.select("app_id", "duration_filled", (F.col("_imp") == 1).alias("imputed"))


def group_median_impute(spark: SparkSession, base: str) -> DataFrame:
    """Missing or unreadable amounts filled with the group median, else the overall median."""
    rows = _labelled(spark, base, "credit_amount").select(
        "app_id", "status_sex", "classification", parse_decimal_string("credit_amount").alias("amount"))
    out = imp.impute_by_group(rows, ["status_sex", "classification"], "amount", "median",
                              out="amount_filled")
    return out.select("app_id", "amount_filled")


def approx_group_median(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median amount per (status/sex, class) group, for inputs too large for exact ones."""
    rows = _labelled(spark, base, "credit_amount").select(
        "status_sex", "classification", parse_decimal_string("credit_amount").alias("amount"))
    return rows.groupBy("status_sex", "classification").agg(
        F.count("amount").alias("n"),
        F.percentile_approx("amount", 0.5, accuracy).alias("median_approx"))


def group_mode_impute(spark: SparkSession, base: str) -> DataFrame:
    """Missing savings codes filled with the group's most frequent code, else the overall one."""
    rows = _labelled(spark, base, "savings").select(
        "app_id", "status_sex", "classification", norm_code("savings").alias("savings"))
    out = imp.impute_by_group(rows, ["status_sex", "classification"], "savings", "mode",
                              out="savings_filled")
    return out.select("app_id", "savings_filled")


def global_fallback_impute(spark: SparkSession, base: str) -> DataFrame:
    """Missing ages filled by (partner, purpose) group mean, else the overall mean, with the source."""
    rows = _current(spark, base, "partner_id", "purpose", "age").select(
        "app_id", "partner_id", norm_code("purpose").alias("purpose"), F.col("age").cast("double").alias("age"))
    out = imp.impute_by_group(rows, ["partner_id", "purpose"], "age", "mean",
                              out="age_filled", source="source")
    return out.select("app_id", "age_filled", "source")


def impute_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Per current application, which of six attributes were missing (always all six columns)."""
    return imp.missing_indicators(_current(spark, base, *INDICATOR_COLUMNS), INDICATOR_COLUMNS, ["app_id"])


def train_test_split(spark: SparkSession, base: str, test_size: float = 0.2,
                     seed: int = spl.SPLIT_SEED) -> DataFrame:
    """Labelled applications split with exact stratum quotas, and the stratification used."""
    lab = apps.labelled_applications(_current(spark, base, "classification", "status_sex"))
    out = spl.stratified_split(lab, "app_id", "classification", "status_sex", test_size, seed)
    return out.select("app_id", "split", "stratify_mode")


def stratified_folds(spark: SparkSession, base: str, k: int = 5, repeats: int = 2,
                     seed: int = spl.FOLD_SEED) -> DataFrame:
    """Repeated label-stratified fold numbers of the labelled applications."""
    lab = apps.labelled_applications(_current(spark, base, "classification", "status_sex"))
    return spl.stratified_folds(lab, "app_id", "classification", k, repeats, seed).select(
        "app_id", "repeat", "fold")


CURRENT_CTE = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY version DESC, updated_at DESC) AS rn
    FROM loan_applications) WHERE rn = 1),
lab AS (
  SELECT * REPLACE (upper(trim(status_sex)) AS status_sex) FROM cur
  WHERE classification IS NOT NULL AND status_sex IS NOT NULL AND trim(status_sex) <> '')
"""

CURRENT_APPLICATIONS_SQL = CURRENT_CTE + "SELECT * FROM cur"

LABELLED_APPLICATIONS_SQL = CURRENT_CTE + "SELECT app_id, version, classification, status_sex FROM lab"

APPLICATION_LABELS_SQL = CURRENT_CTE + """
SELECT app_id, classification,
       CAST(CASE classification WHEN 1 THEN 1 WHEN 2 THEN 0 ELSE classification END AS INTEGER) AS label
FROM cur
"""

_TEXT_COLUMNS = ("checking_status", "credit_history", "purpose", "credit_amount", "savings",
                 "employment_since", "status_sex", "other_debtors", "property",
                 "other_installment_plans", "housing", "job", "telephone", "foreign_worker", "remarks")

NUMERIC_STRING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       coalesce(bool_and(regexp_full_match(replace({c}, ',', ''), '-?[0-9]+')), true) AS all_int,
       coalesce(bool_and(regexp_full_match(replace({c}, ',', ''), '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)')), true) AS all_float,
       count({c})::BIGINT AS non_null
FROM loan_applications""" for c in _TEXT_COLUMNS)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE {c} IS NULL) * 100.0 / count(*) AS null_pct
FROM loan_applications""" for c in APPLICATION_COLUMNS)

SPARSE_COLUMNS_SQL = CURRENT_CTE + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) * 100.0 / count(*) AS null_pct,
       count(*) FILTER (WHERE {c} IS NULL) * 100.0 / count(*) >= 0.2 AS dropped
FROM cur""" for c in APPLICATION_COLUMNS if c not in NEVER_DROPPED)

AFFIX_NUMBER_PARSE_SQL = CURRENT_CTE + """
, long AS (
""" + "\nUNION ALL\n".join(
    f"""  SELECT app_id, '{c}' AS column_name, {c} AS raw_value,
         replace(CASE WHEN {c} LIKE '{p}%' THEN substr({c}, {len(p) + 1}) ELSE {c} END, ',', '') AS t
  FROM cur""" for c, p in CODE_PREFIXES.items()) + """
), parsed AS (
  SELECT app_id, column_name, raw_value,
         CASE WHEN regexp_full_match(t, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(t AS DOUBLE) END AS number
  FROM long)
SELECT app_id, column_name, raw_value, number,
       coalesce(bool_and(number IS NOT NULL) FILTER (WHERE raw_value IS NOT NULL)
                OVER (PARTITION BY column_name), true) AS column_ok
FROM parsed
"""

ORDINAL_ENCODING_SQL = CURRENT_CTE + """
SELECT app_id,
       CAST(CASE WHEN checking_status IS NULL THEN NULL
            ELSE coalesce(list_position(['A14', 'A11', 'A12', 'A13'], upper(trim(checking_status))), 0) - 1 END AS INTEGER) AS checking_code,
       CAST(CASE WHEN savings IS NULL THEN NULL
            ELSE coalesce(list_position(['A65', 'A61', 'A62', 'A63', 'A64'], upper(trim(savings))), 0) - 1 END AS INTEGER) AS savings_code
FROM cur
"""

_LEVELS_CTE = """
, lv AS (
""" + "\nUNION\n".join(
    f"  SELECT '{c}' AS column_name, upper(trim({c})) AS level FROM cur" for c in NOMINAL_COLUMNS) + """
), lv2 AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS pos,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM lv WHERE level IS NOT NULL AND level <> ''),
kept AS (
  SELECT column_name, level, column_name || '_' || level AS output_name,
         CAST(CASE WHEN n = 2 THEN pos - 1 ELSE pos END AS INTEGER) AS position
  FROM lv2 WHERE NOT (n = 2 AND pos = 0))
"""

ONEHOT_LEVELS_SQL = CURRENT_CTE + _LEVELS_CTE + "SELECT * FROM kept"

ONEHOT_DECODE_SQL = CURRENT_CTE + _LEVELS_CTE + """
SELECT app_id,
       coalesce((SELECT max_by(level, position) FROM kept k
                 WHERE k.column_name = 'purpose' AND k.level = upper(trim(cur.purpose))), '') AS purpose_decoded,
       coalesce((SELECT max_by(level, position) FROM kept k
                 WHERE k.column_name = 'telephone' AND k.level = upper(trim(cur.telephone))), '') AS telephone_decoded
FROM cur
"""

GROUP_MEAN_IMPUTE_SQL = CURRENT_CTE + """
, g AS (SELECT status_sex, classification, avg(duration_months) AS m FROM lab GROUP BY ALL)
SELECT app_id, coalesce(duration_months::DOUBLE, g.m, (SELECT avg(duration_months) FROM lab)) AS duration_filled,
       duration_months IS NULL AS imputed
FROM lab LEFT JOIN g USING (status_sex, classification)
"""

_AMOUNT = ("CASE WHEN regexp_full_match(replace(credit_amount, ',', ''), '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
           "THEN CAST(replace(credit_amount, ',', '') AS DOUBLE) END")

GROUP_MEDIAN_IMPUTE_SQL = CURRENT_CTE + f"""
, a AS (SELECT app_id, status_sex, classification, {_AMOUNT} AS amount FROM lab),
g AS (SELECT status_sex, classification, quantile_cont(amount, 0.5) AS m FROM a GROUP BY ALL)
SELECT app_id, coalesce(amount, g.m, (SELECT quantile_cont(amount, 0.5) FROM a)) AS amount_filled
FROM a LEFT JOIN g USING (status_sex, classification)
"""

GROUP_MODE_IMPUTE_SQL = CURRENT_CTE + """
, a AS (SELECT app_id, status_sex, classification, upper(trim(savings)) AS savings FROM lab),
c AS (SELECT status_sex, classification, savings, count(*) AS n FROM a WHERE savings IS NOT NULL GROUP BY ALL),
g AS (SELECT status_sex, classification, arg_min(savings, (-n, savings)) AS m FROM c GROUP BY ALL),
c_all AS (SELECT savings, count(*) AS n FROM a WHERE savings IS NOT NULL GROUP BY ALL)
SELECT app_id, coalesce(a.savings, g.m, (SELECT arg_min(savings, (-n, savings)) FROM c_all)) AS savings_filled
FROM a LEFT JOIN g USING (status_sex, classification)
"""

GLOBAL_FALLBACK_IMPUTE_SQL = CURRENT_CTE + """
, a AS (SELECT app_id, partner_id, upper(trim(purpose)) AS purpose, age::DOUBLE AS age FROM cur),
g AS (SELECT partner_id, purpose, avg(age) AS m FROM a WHERE purpose IS NOT NULL GROUP BY ALL)
SELECT app_id, coalesce(a.age, g.m, (SELECT avg(age) FROM a)) AS age_filled,
       CASE WHEN a.age IS NOT NULL THEN 'value' WHEN g.m IS NOT NULL THEN 'group'
            WHEN (SELECT avg(age) FROM a) IS NOT NULL THEN 'global' END AS source
FROM a LEFT JOIN g ON a.partner_id = g.partner_id AND a.purpose = g.purpose
"""

IMPUTE_INDICATORS_SQL = CURRENT_CTE + "SELECT app_id, " + ", ".join(
    f"({c} IS NULL)::INTEGER AS {c}_imp" for c in INDICATOR_COLUMNS) + " FROM cur"

TRAIN_TEST_SPLIT_SQL = CURRENT_CTE + """
, smallest_full AS (SELECT min(c) AS m FROM (SELECT count(*) AS c FROM lab GROUP BY classification, status_sex)),
smallest_label AS (SELECT min(c) AS m FROM (SELECT count(*) AS c FROM lab GROUP BY classification)),
mode AS (SELECT CASE WHEN (SELECT m FROM smallest_full) >= 2 THEN 'full'
                     WHEN (SELECT m FROM smallest_label) >= 2 THEN 'label' ELSE 'none' END AS m),
st AS (SELECT app_id, CASE WHEN mode.m IN ('full', 'label') THEN classification END AS k1,
              CASE WHEN mode.m = 'full' THEN status_sex END AS k2, mode.m AS m
       FROM lab, mode),
cnt AS (SELECT k1, k2, count(*) AS n_s FROM st GROUP BY k1, k2),
tot AS (SELECT sum(n_s) AS n, CAST(ceil(0.2 * sum(n_s)) AS BIGINT) AS t FROM cnt),
q AS (SELECT k1, k2, n_s, (t * n_s) // n AS fl, (t * n_s) % n AS rem, t FROM cnt, tot),
q2 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, k1 ASC NULLS FIRST, k2 ASC NULLS FIRST) AS r,
              t - sum(fl) OVER () AS lft FROM q),
quota AS (SELECT k1, k2, fl + CAST(r <= lft AS BIGINT) AS quota FROM q2),
rk AS (SELECT st.*, row_number() OVER (PARTITION BY k1, k2 ORDER BY md5('111:' || CAST(app_id AS VARCHAR)), app_id) AS rnk
       FROM st)
SELECT app_id, CASE WHEN rnk <= quota THEN 'test' ELSE 'train' END AS split, m AS stratify_mode
FROM rk JOIN quota ON rk.k1 IS NOT DISTINCT FROM quota.k1 AND rk.k2 IS NOT DISTINCT FROM quota.k2
"""

STRATIFIED_FOLDS_SQL = CURRENT_CTE + """
, r AS (SELECT app_id, classification, CAST(rep AS INTEGER) AS repeat FROM lab, range(2) t(rep)),
rk AS (SELECT *, row_number() OVER (PARTITION BY repeat, classification
                                    ORDER BY md5('42:' || CAST(repeat AS VARCHAR) || ':' || CAST(app_id AS VARCHAR)), app_id) AS rnk
       FROM r)
SELECT app_id, repeat, CAST((rnk - 1) % 5 AS INTEGER) AS fold FROM rk
"""
