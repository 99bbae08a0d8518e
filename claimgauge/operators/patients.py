"""Enrich claims with patient and employer attributes: status, age band and address region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, lower, when

from claimgauge.functions.classify import address_code, age_band, age_years
from claimgauge.rules import Rules
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.tables import Sources


def with_age(patients: DataFrame, settings: Settings) -> DataFrame:
    """Add ``age_years`` and ``age_band`` as of the run date."""
    patients_with_age = patients.withColumn(
        "age_years", age_years("birth_date", settings.run_date)
    )
    return patients_with_age.withColumn(
        "age_band", age_band(col("age_years"), settings.rules)
    )


def classify_addresses(df: DataFrame, rules: Rules, output_col: str) -> DataFrame:
    """Replace ``address`` with its region code in ``output_col``, which is null only for a null address."""
    code = when(isnotnull("address"), address_code("address", rules))
    return (
        df.withColumn("address", lower("address"))
        .withColumn(output_col, code)
        .drop("address")
    )


def patient_slices(sources: Sources, settings: Settings) -> DataFrame:
    """Return the patient attributes used to enrich claims."""
    patients = classify_addresses(
        with_age(sources.patients, settings), settings.rules, "patient_code"
    )
    return patients.select("patient_id", "priority", "age_band", "patient_code")


def with_patient(claims: DataFrame, sources: Sources, settings: Settings) -> DataFrame:
    """Add ``priority``, ``age_band`` and ``address_code`` to rows with a patient and a company id.

    Falls back to the employer's address if the patient has none. Each address is classified once, before
    the join, so that only its region code is shuffled rather than the full text.
    """
    rules = settings.rules
    companies = classify_addresses(sources.companies, rules, "company_code")
    code = coalesce("patient_code", "company_code", lit(rules.region_groups[-1].code))
    return (
        claims.join(patient_slices(sources, settings), "patient_id", "left")
        .join(companies, "company_id", "left")
        .withColumn("address_code", code)
        .drop("patient_code", "company_code")
    )


def patient_age_bands(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each patient's age and two slice dimensions: status and age band as of the run date."""
    patients = with_age(Sources(spark, source_dir).patients, settings)
    return patients.select("patient_id", "priority", "age_years", "age_band")


def address_region(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the address region for each distinct patient and employer combination in the claims.

    Matching is by case-insensitive substring, so it can give false positives: 'Томск' matches 'омск'.
    """
    sources = Sources(spark, source_dir)
    insured_ids = sources.claims.select("patient_id", "company_id").distinct()
    enriched = with_patient(insured_ids, sources, settings)
    return enriched.select(
        "patient_id", "company_id", col("address_code").alias("region")
    )
