"""Customers registered more than once, found through shared emails and similar names at one address.

Equal emails, and equal names at one address, link each customer to the smallest id
that has them, so a value shared by very many customers costs one link each.
Similar names are found without comparing all names of an address: if at most ``d`` edits
part two names, and one is cut into ``d + 1`` pieces, a piece stands unchanged in the
other, moved by at most ``d`` places.  Names are joined on such pieces, and only those
that meet are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mrrkit.operators.components import connected_components

#: Two names are similar if this many times their edits is at most the length of the longer one.
EDIT_SHARE = 5


@F.pandas_udf(StringType())
def _plain(texts: pd.Series) -> pd.Series:
    """Lower-cased, in composed form, with single blanks inside and none at the ends; NULL if nothing is left."""
    return texts.map(lambda t: " ".join(unicodedata.normalize("NFC", t.lower()).split()) or None, na_action="ignore")


def _stars(rows: DataFrame, by: list[str]) -> DataFrame:
    """Link every customer to the smallest id with the same values."""
    first = rows.groupBy(*by).agg(F.min("customer_id").alias("other"), F.max("customer_id").alias("last"))
    return rows.join(first.where("other < last").drop("last"), by).select("customer_id", "other").distinct()


def _pieces(name: str) -> Column:
    """The name cut into one piece more than the edits that a name at most a quarter longer may have."""
    # A longer name has at most length / EDIT_SHARE edits, and so at most length / (EDIT_SHARE - 1) of the shorter one.
    cuts = f"(length({name}) div {EDIT_SHARE - 1} + 1)"
    return F.expr(f"""transform(sequence(0, {cuts} - 1), i -> struct(
        length({name}) AS size, i AS piece,
        substring({name}, i * length({name}) div {cuts} + 1,
            (i + 1) * length({name}) div {cuts} - i * length({name}) div {cuts}) AS text))""")


def _windows(name: str) -> Column:
    """Every place in the name where a piece of an equally long or shorter similar name may stand."""
    edits = f"(length({name}) div {EDIT_SHARE})"
    cuts = f"(size div {EDIT_SHARE - 1} + 1)"
    start, end = f"(i * size div {cuts})", f"((i + 1) * size div {cuts})"
    return F.expr(f"""array_distinct(flatten(transform(sequence(length({name}) - {edits}, length({name})), size ->
        flatten(transform(sequence(0, {cuts} - 1), i ->
            transform(sequence(-{edits}, {edits}), shift -> struct(
                size, i AS piece,
                CASE WHEN {start} + shift >= 0 AND {end} + shift <= length({name})
                     THEN substring({name}, {start} + shift + 1, {end} - {start}) END AS text)))))))""")


def similar_names(people: DataFrame) -> DataFrame:
    """(customer_id, other) for people (customer_id, address, name) with similar, unequal names at one address."""
    shared = people.groupBy("address").agg(F.min("name").alias("least"), F.max("name").alias("most"))
    several = people.join(shared.where("least < most").select("address"), "address")
    # A written-out name stands for all customers who have it at the address.
    names = several.groupBy("address", "name").agg(F.min("customer_id").alias("customer_id"))
    shorter = names.select("address", F.col("name").alias("other_name"), F.col("customer_id").alias("other"),
                           F.explode(_pieces("name")).alias("at"))
    longer = names.select("address", "name", "customer_id", F.explode(_windows("name")).alias("at"))
    met = shorter.join(longer.where("at.text IS NOT NULL"), ["address", "at"]).where("name != other_name").select(
        "customer_id", "other", "name", "other_name").distinct()
    return met.where(
        EDIT_SHARE * F.levenshtein("name", "other_name") <= F.greatest(F.length("name"), F.length("other_name"))
    ).select("customer_id", "other")


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """(customer_id, group_id, group_size) for every customer id, over all its delivered versions.

    ``customers`` is staged.  Blank or NULL emails and addresses link nothing; a NULL name is a blank one.
    Rows without an id take no part.
    """
    versions = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", _plain("email").alias("email"), _plain("address").alias("address"),
        F.coalesce(_plain("customer_name"), F.lit("")).alias("name"))
    emails = versions.where(F.col("email").isNotNull()).select("customer_id", "email").distinct()
    people = versions.where(F.col("address").isNotNull()).select("customer_id", "address", "name").distinct()
    links = _stars(emails, ["email"]).unionByName(_stars(people, ["address", "name"])).unionByName(similar_names(people))
    groups = connected_components(links, "customer_id", "other").select(
        F.col("node").alias("customer_id"), F.col("component").alias("found"))
    named = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().join(
        groups, "customer_id", "left").select("customer_id", F.coalesce("found", "customer_id").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return named.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


CUSTOMER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE versions AS (
    SELECT DISTINCT customer_id,
        nullif(trim(regexp_replace(nfc_normalize(lower(customer_email)), '\\s+', ' ', 'g')), '') AS email,
        nullif(trim(regexp_replace(nfc_normalize(lower(customer_address)), '\\s+', ' ', 'g')), '') AS address,
        trim(regexp_replace(nfc_normalize(lower(coalesce(customer_name, ''))), '\\s+', ' ', 'g')) AS name
    FROM customers WHERE customer_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM versions a JOIN versions b ON a.email = b.email
    UNION
    SELECT DISTINCT a.customer_id, b.customer_id FROM versions a JOIN versions b ON a.address = b.address
        AND {EDIT_SHARE} * levenshtein(a.name, b.name) <= greatest(length(a.name), length(b.name))),
reached AS (
    SELECT DISTINCT customer_id AS a, customer_id AS b FROM versions
    UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
named AS (SELECT a AS customer_id, min(b) AS group_id FROM reached GROUP BY a)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM named
"""
