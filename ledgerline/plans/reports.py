"""Reports over a tables folder holding ``applications``, ``load_log``,
``object_listing`` and ``code_labels`` as Parquet.

Each function takes a session and the tables folder and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ledger as L
from ..operators import listing as S
from ..operators import records as R
from ..operators import reports as Q
from ..operators.cleanse import cleanse_credit as cleanse_rows
from ..operators.bands import rising_bands
from ..operators.cleanse import quarantine_dropped
from ..operators.history import CONTENT_COLUMNS
from ..sources.tables import read_placed, read_table, scratch_dir, table_path


def applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "applications")


def cleansed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleansed landed records."""
    return cleanse_rows(applications(spark, tables_dir))


def current_cleansed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed current records.

    All columns are read: they decide which of two versions received at the same
    time is the current one, so every report picks the same.
    """
    return cleanse_rows(R.dedupe_records(applications(spark, tables_dir)))


def dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dedupe_records(applications(spark, tables_dir))


def decode_with_code_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.decode_with_code_labels(
        cleansed(spark, tables_dir), read_table(spark, tables_dir, "code_labels")
    )


def code_label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.code_label_coverage(
        applications(spark, tables_dir), read_table(spark, tables_dir, "code_labels")
    )


def monthly_credit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.monthly_credit_totals(cleansed(spark, tables_dir))


def purpose_version_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.purpose_version_summary(cleansed(spark, tables_dir))


def month_by_file_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.month_by_file_month_pivot(cleansed(spark, tables_dir))


def customer_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.customer_exposure(current_cleansed(spark, tables_dir))


def top_customers_by_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.top_customers(customer_exposure(spark, tables_dir), 20)


def bad_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.bad_rate_by_segment(cleansed(spark, tables_dir))


def age_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.age_band_summary(cleansed(spark, tables_dir))


def daily_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.daily_load_summary(applications(spark, tables_dir))


def cumulative_rows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.cumulative_rows_by_day(applications(spark, tables_dir))


def customer_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.customer_first_last_seen(applications(spark, tables_dir))


def amount_quantiles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.amount_quantiles_by_month(cleansed(spark, tables_dir))


def distinct_customers_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.distinct_customers_per_day(applications(spark, tables_dir))


def sample_by_month(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    records = read_placed(spark, table_path(tables_dir, "applications"), "__place")
    return Q.sample_by_month(cleanse_rows(records), 0.01, seed, "__place")


def load_amount_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, the mean cleansed amount against the seven landing days before it."""
    return Q.load_amount_drift(cleansed(spark, tables_dir))


def quarantine_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_dropped(applications(spark, tables_dir))


def drop_reasons_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.drop_reasons_per_load(applications(spark, tables_dir))


def sentinel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sentinel_profile(applications(spark, tables_dir))


def amount_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.amount_parse_audit(applications(spark, tables_dir))


def float_precision_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.float_precision_loss(applications(spark, tables_dir))


def code_shape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.code_shape_audit(applications(spark, tables_dir))


def invalid_day_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.invalid_day_codes(cleansed(spark, tables_dir))


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.duplicate_record_report(applications(spark, tables_dir))


def repeated_rows_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.repeated_rows_per_load(applications(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.late_arrivals(applications(spark, tables_dir))


def risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad-risk probability for held-out and unlabelled current records."""
    from ..operators.model import CATEGORICAL_FEATURES, NUMERIC_FEATURES, train_and_score

    columns = ["Record_id", "Risk", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES]
    current = current_cleansed(spark, tables_dir).select(columns)
    # Every fitting stage reads the records again, so they are de-duplicated once and kept.
    work = scratch_dir(spark, "risk_model")
    current.write.parquet(f"{work}/records")
    return train_and_score(spark.read.parquet(f"{work}/records"), f"{work}/model")


def risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bands of credit amounts whose bad rate only rises, over the current cleansed records with a label."""
    rows = applications(spark, tables_dir).select("Record_id", "Load_id", *CONTENT_COLUMNS, "Received_at")
    current = cleanse_rows(R.latest_per_key(rows, "Record_id", [F.col("Load_id"), F.col("Received_at")]))
    labelled = current.where(F.col("Risk").isin(1, 2)).withColumn("bad", F.col("Risk") == 2)
    return rising_bands(labelled, "Credit_amount", "bad").select(
        "band",
        F.col("low").alias("amount_from"),
        F.col("high").alias("amount_to"),
        F.col("rows").alias("records"),
        F.col("marked").alias("bad_records"),
        (F.col("marked") / F.col("rows")).alias("bad_rate"),
    )


def preview_cleansed(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` cleansed rows by record id, load id and receipt time."""
    order = [
        F.col("Record_id").asc(),
        F.col("Load_id").asc(),
        F.col("Received_at").asc_nulls_last(),
    ]
    return cleansed(spark, tables_dir).orderBy(*order).limit(n)


# Ledger reports.


def load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_log")


def next_load_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.next_load_id(load_log(spark, tables_dir))


def current_ledger_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.current_ledger_entry(load_log(spark, tables_dir))


def reset_ledger_entry(
    spark: SparkSession, tables_dir: str, loadid: int | None = None
) -> DataFrame:
    """Reset one load's counts; without ``loadid``, the oldest (smallest) load."""
    ledger = load_log(spark, tables_dir)
    if loadid is None:
        loadid = ledger.agg(F.min("loadid")).first()[0]
    return L.reset_ledger_entry(ledger, loadid if loadid is not None else -1).select(
        *L.STORED_COLUMNS
    )


def ledger_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ledger_current_state(load_log(spark, tables_dir))


def ledger_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ledger_anomalies(load_log(spark, tables_dir))


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ledger_reconciliation(load_log(spark, tables_dir), applications(spark, tables_dir))


def incomplete_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.incomplete_loads(load_log(spark, tables_dir))


def unlogged_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.unlogged_loads(applications(spark, tables_dir), load_log(spark, tables_dir))


def loadid_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.loadid_gaps(load_log(spark, tables_dir))


# Storage listing reports.


def object_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "object_listing")


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.file_manifest(object_listing(spark, tables_dir))


def latest_ledger_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_ledger_file(object_listing(spark, tables_dir))


def stray_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stray_objects(object_listing(spark, tables_dir))


def ledger_files_vs_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.ledger_files_vs_rows(object_listing(spark, tables_dir), load_log(spark, tables_dir))
