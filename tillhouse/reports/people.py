"""Identity resolution for employee ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sinks.scratch import materialize

# Match keys that link two ids, each with the SQL expression that normalizes it for comparison.
CONTACT_MATCH_KEYS = {
    "email": "lower(trim(email))",
    "phone": "regexp_replace(phone_number, '[^0-9]', '')",
    "guid": "v2_employee_guid",
}


def resolve_identity_groups(employees: DataFrame) -> DataFrame:
    """Map each employee id to the smallest id it is transitively linked to by shared match keys.

    Ids that share a match key are linked to the smallest of them rather than pairwise, so a
    store phone number that appears on thousands of records adds only one edge per record.
    """
    stack_args = ", ".join(
        f"'{kind}', {expression}" for kind, expression in CONTACT_MATCH_KEYS.items()
    )
    unpivoted = employees.filter("employee_id IS NOT NULL").selectExpr(
        "employee_id",
        f"stack({len(CONTACT_MATCH_KEYS)}, {stack_args}) AS (kind, value)",
    )
    contacts = materialize(unpivoted.distinct())
    non_empty_contacts = contacts.filter("value != ''")
    min_ids = non_empty_contacts.groupBy("kind", "value").agg(
        F.min("employee_id").alias("holder")
    )
    edges = lookup(non_empty_contacts, min_ids, ["kind", "value"]).select(
        "employee_id", "holder"
    )

    components = connected_components(edges).toDF("employee_id", "person_id")
    group_sizes = components.groupBy("person_id").agg(
        (count("*") + 1).alias("group_size")
    )
    identities = (
        contacts.select("employee_id")
        .distinct()
        .join(components, "employee_id", "left")
        .withColumn("person_id", coalesce("person_id", "employee_id"))
    )
    return lookup(identities, group_sizes, ["person_id"], "left").selectExpr(
        "employee_id", "person_id", "coalesce(group_size, 1) AS group_size"
    )
