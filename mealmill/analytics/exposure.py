"""Audits of PII leakage and re-identification risk in the masked warehouse table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.functions import privacy

# The k-anonymity threshold: customers in a smaller anonymity set count as exposed.
MIN_ANONYMITY_SET_SIZE = 5


def pii_leak_conditions() -> dict[str, Column]:
    """Return the conditions that detect PII in a stored row, keyed by check name."""
    return {
        "name_leaks": privacy.is_leaking_name(F.col("customer_name")),
        "phone_leaks": privacy.is_leaking_phone(F.col("phone")),
        "address_leaks": privacy.is_leaking_city(F.col("city")),
    }


def masking_audit(orders: DataFrame) -> DataFrame:
    """Count the rows in each load whose name, phone or city still looks like PII."""
    checks = pii_leak_conditions()
    return (
        orders.withColumns(checks)
        .groupBy("loaded_at")
        .agg(
            F.count("*").alias("total_rows"),
            *[F.count_if(name).alias(name) for name in checks],
            F.count_if(reduce(or_, map(F.col, checks))).alias("leaking_rows"),
        )
    )


def reidentification_risk(
    orders: DataFrame, min_set_size: int = MIN_ANONYMITY_SET_SIZE
) -> DataFrame:
    """Count the customers in each city who are at risk of re-identification by masked name.

    Masking keeps the given name and city, which are quasi-identifiers that a neighbour would know.
    A customer's anonymity set is the phone tokens sharing both, as in k-anonymity (Sweeney, 2002).
    A token counts as one profile per name and city combination it ordered with. City values that
    are actually addresses are grouped under null so that the report does not leak them.
    """
    set_size = F.col("crowd")

    def count_profiles_where(condition: Column) -> Column:
        return F.sum(F.when(condition, set_size).otherwise(0))

    return (
        orders.groupBy("city", "customer_name")
        .agg(F.count_distinct("phone").alias("crowd"))
        .groupBy(
            F.when(~privacy.is_leaking_city(F.col("city")), F.col("city")).alias("city")
        )
        .agg(
            F.sum(set_size).alias("profiles"),
            count_profiles_where(set_size == 1).alias("unique_profiles"),
            count_profiles_where(set_size < min_set_size).alias("exposed_profiles"),
        )
        .withColumn("exposed_share", F.try_divide("exposed_profiles", "profiles"))
    )
