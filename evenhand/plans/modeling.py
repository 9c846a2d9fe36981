"""Model preparation, training, scoring and outlier scores on the credit and marketing tables.

The credit rows are the labelled current applications; the marketing rows are
the cleaned contacts. Both are split with exact stratum quotas, prepared with
statistics fitted on the training rows only, and scored on held-out rows.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.binning import BANK_AGE_SPLITS, CREDIT_AGE_SPLITS, bin_by_splits
from ..functions.encoding import CHECKING_ORDER, MONTH_ORDER, SAVINGS_ORDER
from ..functions.strings import norm_code, parse_decimal_string
from ..operators import encode as enc
from ..operators import learn
from ..operators import metrics as met
from ..operators import split as spl
from ..operators.anomaly.iforest import isolation_forest
from ..operators.anomaly.ocsvm import one_class_svm
from ..operators.anomaly.rcforest import random_cut_forest
from ..operators.anomaly.robust_cov import robust_covariance
from ..operators.prepare import Preparer, PrepSpec, feature_name
from ..session import cut_lineage
from ..sources import applications as apps
from ..sources import bank
from ..sources.tables import read_table

# Coded credit attributes whose code, without its family prefix, is an ordered number.
CREDIT_PREFIXED = {"credit_history": "A3", "employment_since": "A7", "other_debtors": "A10",
                   "property": "A12", "other_installment_plans": "A14", "housing": "A15", "job": "A17"}
CREDIT_CODES = ("checking_status", "credit_history", "purpose", "savings", "employment_since", "status_sex",
                "other_debtors", "property", "other_installment_plans", "housing", "job", "telephone",
                "foreign_worker")

CREDIT_SPEC = PrepSpec(
    key="app_id", label="label", sensitive=["status_sex", "age"],
    continuous=["duration_months", "credit_amount"],
    ordinal={"checking_status": list(CHECKING_ORDER), "savings": list(SAVINGS_ORDER),
             **{c: None for c in CREDIT_PREFIXED},
             "installment_rate": None, "residence_since": None, "existing_credits": None,
             "people_liable": None, "age": None},
    nominal=["purpose", "telephone", "foreign_worker", "status_sex"],
    bins={"age": list(CREDIT_AGE_SPLITS)},
    affixes={**{c: (p, "") for c, p in CREDIT_PREFIXED.items()}, "credit_amount": ("", "")},
    max_null_pct=20.0,
)

BANK_NOMINAL = ["job", "marital", "education", "in_default", "housing", "loan", "contact", "poutcome"]
BANK_SPEC = PrepSpec(
    key="contact_id", label="label", sensitive=["age", "marital"],
    continuous=["balance", "duration", "day", "campaign", "pdays", "previous"],
    ordinal={"month": list(MONTH_ORDER), "age": None},
    nominal=BANK_NOMINAL,
    bins={"age": list(BANK_AGE_SPLITS)},
    max_null_pct=20.0,
)

# The baseline model dummy-encodes the categorical columns and uses numbers as they are.
DATASETS = {
    "credit": {"spec": CREDIT_SPEC, "group": "status_sex", "preset": "credit",
               "baseline_categorical": list(CREDIT_CODES),
               "baseline_numeric": ["duration_months", "installment_rate", "residence_since", "age",
                                    "existing_credits", "people_liable"]},
    "bank": {"spec": BANK_SPEC, "group": "marital", "preset": "bank",
             "baseline_categorical": BANK_NOMINAL + ["month"],
             "baseline_numeric": ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]},
}
# Missing numbers in the baseline (which does no imputing) are given this value.
MISSING_NUMBER = -1.0


def credit_model_rows(spark: SparkSession, base: str) -> DataFrame:
    """Labelled current applications with normalised codes and a 0/1 favourable label."""
    spec = CREDIT_SPEC
    columns = dict.fromkeys([spec.key, "version", "updated_at", "classification", *spec.sensitive, *spec.continuous,
                             *spec.ordinal, *spec.nominal])
    cur = apps.current_applications(read_table(spark, base, "loan_applications").select(*columns))
    lab = apps.labelled_applications(cur, keep_all_columns=True)
    lab = lab.select(*[norm_code(c).alias(c) if c in CREDIT_CODES else F.col(c) for c in lab.columns])
    label = F.when(F.col("classification") == 1, 1).when(F.col("classification") == 2, 0)
    return lab.withColumn("label", label.cast("int")).where(F.col("label").isNotNull())


def bank_model_rows(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned, labelled marketing contacts."""
    return bank.clean_bank_contacts(read_table(spark, base, "bank_contacts"))


def model_rows(spark: SparkSession, base: str, dataset: str) -> DataFrame:
    return credit_model_rows(spark, base) if dataset == "credit" else bank_model_rows(spark, base)


def split_rows(rows: DataFrame, spec: PrepSpec, group: str, seed: int = spl.SPLIT_SEED) -> DataFrame:
    """Train/test split stratified by label and the (binned) sensitive attribute."""
    staged = rows
    stratum = group
    if group in spec.bins:
        stratum = f"_strat_{group}"
        staged = rows.withColumn(stratum, bin_by_splits(group, spec.bins[group]))
    out = spl.stratified_split(staged, spec.key, spec.label, stratum, seed=seed)
    return out.drop(stratum) if stratum != group else out


def prepared_split(spark: SparkSession, base: str, dataset: str, group: str | None = None):
    """(model, train, test): preparation fitted on the training rows, applied to both."""
    info = DATASETS[dataset]
    spec, group = info["spec"], group or info["group"]
    rows = cut_lineage(split_rows(model_rows(spark, base, dataset), spec, group))
    train_rows = rows.where(F.col("split") == "train")
    test_rows = rows.where(F.col("split") == "test")
    model = Preparer(spec, group).fit(train_rows)
    return model, model.transform(train_rows, use_label=True), model.transform(test_rows)


def preprocess_fit_apply(spark: SparkSession, base: str) -> DataFrame:
    """Credit rows prepared with statistics of the training rows, train and test side by side."""
    model, train, test = prepared_split(spark, base, "credit")
    names = model.feature_names
    cols = ["app_id", "label", "group_status_sex", "group_age", *names]
    return (train.select(F.lit("train").alias("split"), *cols)
            .unionByName(test.select(F.lit("test").alias("split"), *cols)))


def feature_assembly(spark: SparkSession, base: str) -> DataFrame:
    """All labelled credit rows as one named, sorted feature table with its assembled vector."""
    rows = credit_model_rows(spark, base)
    model = Preparer(CREDIT_SPEC, "status_sex").fit(rows)
    return model.transform(rows, use_label=True)


def _test_metrics(pred: DataFrame, dataset: str, extra: dict) -> DataFrame:
    counts = met.confusion_counts(pred)
    f1 = met.macro_f1_from_counts(counts)
    rates = met.rates_from_counts(counts)
    auc = met.score_auc(met.roc_points(pred))
    row_rates, row_f1, row_auc = rates.first(), f1.first(), auc.first()
    values = {"dataset": dataset, **extra, "accuracy": row_rates["accuracy"], "tpr": row_rates["tpr"],
              "fpr": row_rates["fpr"], "f1_macro": row_f1["macro_f1"], "auc": row_auc["auc"]}
    return pred.sparkSession.createDataFrame([values])


def train_boosted(spark: SparkSession, base: str) -> DataFrame:
    """Boosted trees with each dataset's preset; held-out accuracy, rates, macro F1 and AUC."""
    results = None
    for dataset, info in DATASETS.items():
        model, train, test = prepared_split(spark, base, dataset)
        trees = learn.train_boosted(train, info["spec"].key, info["preset"])
        pred = learn.predict_scores(trees, test)
        summary = _test_metrics(pred, dataset, {"trees": len(trees.roots), "train_rows": train.count(),
                                                "test_rows": test.count()})
        results = summary if results is None else results.unionByName(summary)
    return results


def train_early_stopping(spark: SparkSession, base: str) -> DataFrame:
    """Credit boosted trees stopped after 100 rounds without a better validation AUC; trees used and test metrics."""
    model, train, test = prepared_split(spark, base, "credit")
    trees = learn.train_early_stopping(train, "app_id")
    pred = learn.predict_scores(trees, test)
    return _test_metrics(pred, "credit", {"trees": len(trees.roots), "max_trees": learn.EARLY_STOPPING_ROUNDS})


def predict_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every current application scored by a model trained on labelled rows, unlabelled ones too."""
    cur = apps.current_applications(read_table(spark, base, "loan_applications"))
    everything = cur.select(*[norm_code(c).alias(c) if c in CREDIT_CODES else F.col(c) for c in cur.columns])
    everything = everything.withColumn(
        "label", F.when(F.col("classification") == 1, 1).when(F.col("classification") == 2, 0).cast("int"))
    model, train, _ = prepared_split(spark, base, "credit")
    trees = learn.train_boosted(train, "app_id", "credit")
    scored = learn.predict_scores(trees, model.transform(everything))
    return scored.select("app_id", "prediction", "score", F.col("label").isNotNull().alias("labelled"))


def baseline_model(spark: SparkSession, base: str) -> DataFrame:
    """Unmitigated baseline per dataset: every level dummy-encoded, no imputing, binning or scaling.

    Levels are taken from the whole table before the split; held-out rows are scored.
    """
    results = None
    for dataset, info in DATASETS.items():
        spec = info["spec"]
        rows = model_rows(spark, base, dataset)
        if dataset == "credit":
            rows = rows.withColumn("credit_amount_number", parse_decimal_string("credit_amount"))
        numbers = info["baseline_numeric"] + (["credit_amount_number"] if dataset == "credit" else [])
        levels = enc.collect_levels(enc.level_table(rows, info["baseline_categorical"], drop_binary_first=False))
        dummies = [F.coalesce((F.col(c) == F.lit(lv)).cast("double"), F.lit(0.0)).alias(feature_name(c, lv))
                   for c, lvs in levels.items() for lv in lvs]
        nums = [F.coalesce(F.col(c).cast("double"), F.lit(MISSING_NUMBER)).alias(f"num_{c}") for c in numbers]
        encoded = rows.select(spec.key, "label", *spec.sensitive, *nums, *dummies)
        split = split_rows(encoded, spec, info["group"])
        feats = [f"num_{c}" for c in numbers] + [feature_name(c, lv) for c, lvs in levels.items() for lv in lvs]
        assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(split)
        trees = learn.train_boosted(assembled.where(F.col("split") == "train"), spec.key, info["preset"])
        pred = learn.predict_scores(trees, assembled.where(F.col("split") == "test"))
        out = pred.select(F.lit(dataset).alias("dataset"), F.col(spec.key).cast("long").alias("row_id"),
                          "label", "prediction", "score")
        results = out if results is None else results.unionByName(out)
    return results


def _detector_points(spark: SparkSession, base: str) -> DataFrame:
    """Prepared credit training rows as detector input: no label and no sensitive features."""
    model, train, _ = prepared_split(spark, base, "credit")
    hidden = [c for c in model.feature_names if c.startswith("status_sex_") or c == "age"]
    kept = [c for c in model.feature_names if c not in hidden]
    return train.select("app_id", F.array(*[F.col(c) for c in kept]).alias("x"))


def isolation_forest_scores(spark: SparkSession, base: str) -> DataFrame:
    """Isolation forest strangeness of every credit training row (200 trees, 10 features each)."""
    return isolation_forest(_detector_points(spark, base), "app_id")


def one_class_svm_scores(spark: SparkSession, base: str, nu: float = 0.35) -> DataFrame:
    """Distance outside an RBF one-class boundary for gamma 0.0001, 0.01 and 1."""
    points = _detector_points(spark, base)
    out = None
    for gamma in (0.0001, 0.01, 1.0):
        scored = one_class_svm(points, "app_id", gamma=gamma, nu=nu).withColumn("gamma", F.lit(gamma))
        out = scored if out is None else out.unionByName(scored)
    return out.select("app_id", "gamma", "anomaly_score")


def robust_covariance_scores(spark: SparkSession, base: str) -> DataFrame:
    """Squared Mahalanobis distance of every credit training row under an MCD estimate."""
    return robust_covariance(_detector_points(spark, base), "app_id")


def random_cut_forest_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean collusive displacement over forests of 200 and 400 trees of at most 512 rows."""
    points = _detector_points(spark, base)
    out = None
    for trees in (200, 400):
        scored = random_cut_forest(points, "app_id", num_trees=trees, tree_size=512).withColumn(
            "num_trees", F.lit(trees))
        out = scored if out is None else out.unionByName(scored)
    return out.select("app_id", "num_trees", "anomaly_score")

