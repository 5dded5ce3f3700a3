"""Identity resolution for candidate ids that share an email address or a phone number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    length,
    lit,
    lower,
    trim,
    when,
)

from hirehouse.functions.columns import all_not_null
from hirehouse.functions.contacts import MIN_PHONE_DIGITS
from hirehouse.functions.text import extract_digits
from hirehouse.operators.frames import distinct_values, lookup, union_all
from hirehouse.operators.graphs import connected_components

# A contact shared by more candidates than this is treated as an agency mailbox or switchboard, not a personal one.
MAX_CANDIDATES_PER_CONTACT = 20

CONTACT_KEY = ("kind", "contact")


def extract_contacts(
    candidates: DataFrame, email: Column, phone: Column, *extra_columns: Column
) -> DataFrame:
    """Return each candidate's distinct contacts, one per row, with ``kind`` indicating email or phone."""
    contacts_by_kind = create_map(lit("email"), email, lit("phone"), phone)
    contacts = candidates.select(
        "candidate_id", *extra_columns, explode(contacts_by_kind).alias(*CONTACT_KEY)
    )
    return contacts.filter(all_not_null("candidate_id", "contact")).distinct()


def resolve_identities(candidates: DataFrame) -> DataFrame:
    """Map each candidate id to the smallest id and the size of its connected component, linked by shared contacts."""
    email = lower(trim("email"))
    phone = extract_digits(col("phone"))
    contacts = extract_contacts(
        candidates,
        when(email.contains("@"), email),
        when(length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    shared_contacts = (
        contacts.groupBy(*CONTACT_KEY)
        .agg(F.min("candidate_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders").between(2, MAX_CANDIDATES_PER_CONTACT))
    )
    edges = lookup(contacts, shared_contacts, CONTACT_KEY, "inner").select(
        "candidate_id", "first_holder"
    )
    components = connected_components(edges).toDF("candidate_id", "person_id")
    component_sizes = components.groupBy("person_id").agg(
        (count("*") + 1).alias("group_size")
    )
    linked_candidates = union_all(
        [
            lookup(components, component_sizes, ["person_id"]),
            component_sizes.withColumn("candidate_id", col("person_id")),
        ]
    )
    all_candidate_ids = distinct_values(candidates, "candidate_id")
    return all_candidate_ids.join(linked_candidates, "candidate_id", "left").selectExpr(
        "candidate_id",
        "coalesce(person_id, candidate_id) AS person_id",
        "coalesce(group_size, 1) AS group_size",
    )
