"""Application preparation jobs against their SQL, plus properties of splits, folds and upserts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from evenhand.plans import applications as ap
from evenhand.sources import applications as apps
from evenhand.sources.tables import APPLICATION_COLUMNS, read_table
from evenhand.sources.versioned import newest_version, publish

from .conftest import assert_same_result, data_dir, spark_rows

CASES = [
    (ap.current_applications, ap.CURRENT_APPLICATIONS_SQL),
    (ap.labelled_applications, ap.LABELLED_APPLICATIONS_SQL),
    (ap.application_labels, ap.APPLICATION_LABELS_SQL),
    (ap.numeric_string_profile, ap.NUMERIC_STRING_PROFILE_SQL),
    (ap.null_profile, ap.NULL_PROFILE_SQL),
    (ap.sparse_columns, ap.SPARSE_COLUMNS_SQL),
    (ap.affix_number_parse, ap.AFFIX_NUMBER_PARSE_SQL),
    (ap.ordinal_encoding, ap.ORDINAL_ENCODING_SQL),
    (ap.onehot_levels, ap.ONEHOT_LEVELS_SQL),
    (ap.onehot_decode, ap.ONEHOT_DECODE_SQL),
    (ap.group_mean_impute, ap.GROUP_MEAN_IMPUTE_SQL),
    (ap.group_median_impute, ap.GROUP_MEDIAN_IMPUTE_SQL),
    (ap.group_mode_impute, ap.GROUP_MODE_IMPUTE_SQL),
    (ap.global_fallback_impute, ap.GLOBAL_FALLBACK_IMPUTE_SQL),
    (ap.impute_indicators, ap.IMPUTE_INDICATORS_SQL),
    (ap.train_test_split, ap.TRAIN_TEST_SPLIT_SQL),
    (ap.stratified_folds, ap.STRATIFIED_FOLDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_application_job_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_result(job(spark, base), base, sql)


def test_upsert_in_any_batch_order_and_rerun(spark):
    rows = read_table(spark, data_dir("odd"), "loan_applications")
    expected = spark_rows(apps.current_applications(rows).select(*APPLICATION_COLUMNS))
    batches = rows.randomSplit([1.0, 1.0, 1.0], seed=7)
    for order in ([0, 1, 2], [2, 0, 1]):
        target = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "current")
        for i in order:
            apps.upsert_current(spark, batches[i], target, buckets=8)
        apps.upsert_current(spark, batches[order[-1]], target, buckets=8)  # a rerun changes nothing
        got = spark_rows(apps.read_current(spark, target, list(APPLICATION_COLUMNS)))
        assert got == expected


@pytest.mark.parametrize("step", ["write_part", "publish"])
def test_stopped_upsert_loses_nothing(spark, monkeypatch, step):
    rows = read_table(spark, data_dir("odd"), "loan_applications")
    first, second = rows.where("app_id % 2 = 0 or version = 1"), rows
    target = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "current")
    apps.upsert_current(spark, first, target, buckets=8)
    before = spark_rows(apps.read_current(spark, target))
    original = getattr(apps, step)

    def stop(*args):
        if step == "write_part":
            original(*args)  # the part is complete, but no version names it
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(apps, step, stop)
        with pytest.raises(KeyboardInterrupt):
            apps.upsert_current(spark, second, target, buckets=8)
    assert spark_rows(apps.read_current(spark, target)) == before == spark_rows(apps.current_applications(first))
    apps.upsert_current(spark, second, target, buckets=8)
    assert spark_rows(apps.read_current(spark, target)) == spark_rows(apps.current_applications(rows))


def test_upsert_of_empty_and_small_batches(spark):
    rows = read_table(spark, data_dir("odd"), "loan_applications")
    target = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "current")
    apps.upsert_current(spark, rows.limit(0), target, buckets=8)
    assert apps.read_current(spark, target).count() == 0
    apps.upsert_current(spark, rows, target, buckets=8)
    table = newest_version(spark, target)
    one = rows.where(F.col("app_id") == rows.agg(F.min("app_id")).first()[0])
    apps.upsert_current(spark, one, target, buckets=8)
    later = newest_version(spark, target)
    assert sum(later.parts[b] != table.parts[b] for b in later.parts) == 1  # only the touched bucket is written anew
    with pytest.raises(ValueError):
        apps.upsert_current(spark, rows, target, buckets=4)
    with pytest.raises(RuntimeError):
        publish(spark, target, later)


def test_split_quotas_and_determinism(spark):
    base = data_dir("sf0.01")
    a = ap.train_test_split(spark, base)
    b = ap.train_test_split(spark, base)
    assert spark_rows(a) == spark_rows(b)
    n = a.count()
    test = a.where(F.col("split") == "test").count()
    assert test == -(-n * 2 // 10)


def test_folds_balanced(spark):
    folds = ap.stratified_folds(spark, data_dir("sf0.01"))
    lab = apps.labelled_applications(apps.current_applications(
        read_table(spark, data_dir("sf0.01"), "loan_applications")))
    sizes = (folds.join(lab, "app_id").groupBy("repeat", "classification", "fold").count()
             .groupBy("repeat", "classification").agg(F.max("count").alias("hi"), F.min("count").alias("lo"))
             .collect())
    assert sizes and all(r["hi"] - r["lo"] <= 1 for r in sizes)
    per_row = folds.groupBy("app_id").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(per_row) == (2, 2)


def test_label_job_scans_only_its_columns(spark, capsys):
    ap.application_labels(spark, data_dir("sf0.001")).explain("formatted")
    schemas = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert schemas
    for schema in schemas:
        assert "classification" in schema
        assert "remarks" not in schema and "purpose" not in schema
