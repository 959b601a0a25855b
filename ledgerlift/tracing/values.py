"""Debug views of each derived or converted value in the published tables, alongside its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlift.functions import accounting
from ledgerlift.functions.dates import truncate_to_day
from ledgerlift.operators.conform import WAREHOUSE_TYPES, conform
from ledgerlift.operators.enrich import with_lines
from ledgerlift.plans.batches import with_published_names
from ledgerlift.sources.tables import Source


def get_labelled_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each line's raw values under their published column names, with its agenda label."""
    published_columns = (
        "Kod",
        "SText",
        "VCislo",
        "Mnozstvi",
        "Prenes",
        "KcJedn",
        "Sleva",
        "Kc",
    )
    return Source(spark, source_dir).lines.select(
        "db_id",
        col("id").alias("line_id"),
        accounting.agenda_label().alias("Agenda"),
        *(col(name.lower()).alias(name) for name in published_columns),
    )


def get_conformed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ``get_labelled_lines`` cast to the warehouse types, which are determined by column name."""
    return conform(get_labelled_lines(spark, source_dir))


def get_line_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the warehouse key of each line."""
    lines = Source(spark, source_dir).lines
    return lines.select(
        "db_id", "agenda", "id", accounting.line_key().alias("line_key")
    )


def get_invoice_type_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each invoice's type code and label."""
    invoices = Source(spark, source_dir).headers.where(
        col("agenda") == accounting.INVOICES
    )
    return invoices.select(
        "db_id", "id", "reltpfak", accounting.invoice_type().alias("label")
    )


def truncate_document_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's timestamp, both raw and truncated to the day."""
    headers = Source(spark, source_dir).headers
    return headers.select(
        "db_id", "agenda", "id", "datum", truncate_to_day("datum").alias("day")
    )


def resolve_cost_centres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the line-level, header-level and resolved cost centre for each line."""
    source = Source(spark, source_dir)
    cost_centre = accounting.line_or_header_value("refstr", "header_refstr").alias(
        "chosen_refstr"
    )
    lines = with_lines(source.headers, source.lines)
    return lines.select("db_id", "agenda", "id", "refstr", "header_refstr", cost_centre)


def resolve_line_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the line-level, header-level and resolved account for each line."""
    source = Source(spark, source_dir)
    account = accounting.line_account().alias("account")
    lines = with_lines(source.headers, source.lines)
    return lines.select("db_id", "agenda", "id", "aucet", "header_aucet", account)


def resolve_company_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each partner's VAT id, source names and published company name."""
    partners = Source(spark, source_dir).partners.withColumn(
        "company", accounting.company_name()
    )
    return partners.select("db_id", "id", "dic", "firma", "firma2", "company")


def trace_date_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each fetched row's raw date string and parsed timestamp."""
    return _select_raw_and_converted(Source(spark, source_dir), "Datum")


def trace_number_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each fetched row's quantities and amounts, both raw and as doubles."""
    return _select_raw_and_converted(
        Source(spark, source_dir), "Mnozstvi", "Pocet", "Cena", "Kc"
    )


def trace_text_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each fetched row's decimals, integers, flags, dates and timestamps, both raw and as strings."""
    columns = ("Sleva", "RelStorn", "Vyrizeno", "DatDod", "DatSave")
    return _select_raw_and_converted(Source(spark, source_dir), *columns)


def trace_guid_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each fetched row's binary GUID, both as hex in stored byte order and as published."""
    guids = _select_raw_and_converted(Source(spark, source_dir), "GUID")
    return guids.withColumn("raw_guid", F.hex("raw_guid"))


def _select_raw_and_converted(source: Source, *column_names: str) -> DataFrame:
    fetched = with_published_names(source.fetched_rows)
    raw_cols = [col(name).alias(f"raw_{name.lower()}") for name in column_names]
    converted_cols = [
        WAREHOUSE_TYPES.convert(fetched.schema[name]) for name in column_names
    ]
    return fetched.select("row_id", *raw_cols, *converted_cols)
