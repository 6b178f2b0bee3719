"""Group patient ids that are probably the same person.

Two ids are linked when rows share a mobile number (its last nine digits,
when it has at least nine) or the same trimmed, lower-cased first name and
surname with the same birth date.  Clusters are the connected components of
those links, labelled by their smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.operators.clusters import connected_components

# Digits of a mobile number that identify it, ignoring country and trunk prefixes.
MOBILE_KEY_DIGITS = 9


def identity_links(details: DataFrame) -> DataFrame:
    """(id, link) memberships from silver details: one row per id and linking key."""
    ids = details.where(F.col("Patient_ID").isNotNull())
    digits = F.regexp_replace(F.col("Mobile_Phone"), "[^0-9]", "")
    mobile = F.when(
        F.length(digits) >= MOBILE_KEY_DIGITS,
        F.concat(F.lit("m:"), F.substring(digits, -MOBILE_KEY_DIGITS, MOBILE_KEY_DIGITS)),
    )
    first = F.lower(F.trim(F.col("Patient_Name.First_Name")))
    last = F.lower(F.trim(F.col("Patient_Name.Surname")))
    person = F.when(
        (F.length(first) > 0) & (F.length(last) > 0) & F.col("DOB").isNotNull(),
        F.to_json(F.struct(first.alias("f"), last.alias("s"), F.col("DOB").alias("d"))),
    )
    links = ids.select(
        F.col("Patient_ID").alias("id"),
        F.explode(F.array(mobile, F.concat(F.lit("p:"), person))).alias("link"),
    )
    return links.where(F.col("link").isNotNull())


def patient_identity_clusters(spark: SparkSession, details: DataFrame) -> DataFrame:
    """patient_id, cluster_id (smallest id in the component) and cluster_size, singletons included."""
    nodes = details.where(F.col("Patient_ID").isNotNull()).select(F.col("Patient_ID").alias("id"))
    labels = connected_components(spark, identity_links(details), nodes)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("id").cast("int").alias("patient_id"),
        F.col("component").cast("int").alias("cluster_id"),
        F.col("cluster_size").cast("long").alias("cluster_size"),
    )
