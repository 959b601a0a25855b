"""Resolve each company to one id across a tenant's yearly databases, so backfills aggregate correctly."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, translate

from ledgerlift.operators.components import connected_components
from ledgerlift.operators.joins import join_summary
from ledgerlift.sources.registry import read_databases, join_database_metadata
from ledgerlift.sources.tables import Source


def resolve_partner_identities(partners: DataFrame) -> DataFrame:
    """Group each tenant's partner rows that are transitively linked by id or VAT id.

    VAT ids are compared ignoring spaces and ASCII case. Each id is linked only to the lowest id with
    the same VAT id, so the edge count for a widely shared VAT id is linear rather than quadratic.
    """
    vat_id = translate("dic", ascii_lowercase + " ", ascii_uppercase).alias("vat_id")
    partner_vat_ids = partners.select("tenant", "id", vat_id).where("vat_id <> ''")
    shared_vat_ids = (
        partner_vat_ids.groupBy("tenant", "vat_id")
        .agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
        .where("lowest < highest")
    )
    edges = join_summary(partner_vat_ids, shared_vat_ids, ["tenant", "vat_id"])
    labels = connected_components(
        edges.selectExpr("tenant AS graph", "id AS a", "lowest AS b")
    )

    labelled = partners.join(
        labels.selectExpr("graph AS tenant", "node AS id", "label"),
        ["tenant", "id"],
        "left",
    ).selectExpr("tenant", "db_id", "id AS partner_id", "coalesce(label, id) AS label")
    groups = labelled.groupBy("tenant", "label").agg(
        F.min("partner_id").alias("group_id"),
        count_distinct("partner_id").alias("group_ids"),
        count("*").alias("group_rows"),
    )
    return join_summary(labelled, groups, ["tenant", "label"]).drop("label")


def partner_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every partner row in the registered databases with its company's lowest partner id."""
    source = Source(spark, source_dir)
    return resolve_partner_identities(
        join_database_metadata(source.partners, read_databases(source))
    )
