"""Find inconsistencies in customer contact data, which the export duplicates on every order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.components import connected_components
from tillstone.operators.constraints import audit_functional_dependency
from tillstone.operators.joins import lookup_join
from tillstone.runtime.scratch import materialize
from tillstone.sources.tables import read_table


def email_phone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails that appear in multiple export rows and flag those with conflicting phone numbers."""
    audit = audit_functional_dependency(
        read_table(spark, data_dir, "orders_raw"), "customer_email", "customer_phone"
    )
    return audit.selectExpr(
        "customer_email",
        "row_count",
        "value_count AS phone_count",
        "value_count > 1 AS conflicting",
    )


def customer_identity_groups(
    spark: SparkSession, data_dir: str, *, max_emails_per_phone: int = 20
) -> DataFrame:
    """Group the export's emails that are linked by shared phone numbers, directly or transitively."""
    return resolve_identities(
        read_table(spark, data_dir, "orders_raw"), max_emails_per_phone
    )


def resolve_identities(orders: DataFrame, max_emails_per_phone: int) -> DataFrame:
    """Return each `email` with its `group_email` (the smallest email in its group) and `group_size`.

    Emails are trimmed and lowercased, and non-digits are stripped from phone numbers. A number shared by
    more than `max_emails_per_phone` emails is treated as a placeholder and excluded from matching.
    """
    normalized = orders.selectExpr(
        "lower(trim(customer_email)) AS email",
        "regexp_replace(customer_phone, '[^0-9]', '') AS phone",
    )
    contacts = materialize(normalized.filter("email != ''").distinct())
    phone_stats = (
        contacts.filter("phone != ''")
        .groupBy("phone")
        .agg(F.expr("count(*) AS emails"), F.expr("min(email) AS first_email"))
    )
    shared_phones = phone_stats.filter(F.col("emails").between(2, max_emails_per_phone))
    edges = (
        lookup_join(contacts, shared_phones, "phone")
        .filter("email != first_email")
        .select("email", "first_email")
    )
    members = connected_components(edges).withColumnRenamed("node", "email")
    groups = members.groupBy("component").agg(
        F.expr("min(email) AS group_email"), F.expr("count(*) AS group_size")
    )
    email_groups = (
        contacts.select("email")
        .distinct()
        .join(lookup_join(members, groups, "component"), "email", "left")
    )
    return email_groups.selectExpr(
        "email",
        "coalesce(group_email, email) AS group_email",
        "coalesce(group_size, 1) AS group_size",
    )
