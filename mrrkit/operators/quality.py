"""Declared data checks, re-aimed as DataFrame operators.

Each check kind returns the offending rows (empty means pass):

* not-null: rows where a column is NULL;
* unique: repeated non-NULL values with their count;
* accepted values: distinct non-NULL values outside a domain, with counts;
* relationships: child rows whose non-NULL key has no parent;
* unique combination: key tuples that repeat (NULLs group together).

Checks never change or drop data.  Checks on one relation share one scan:
all not-null columns of a table are tested in a single pass that explodes
the names of the NULL columns, and all unique columns of a table in one
aggregation keyed by (column, value).  Aggregations are partial before their
shuffle, so a hot value cannot overload one task.  Given a number of ``parts``,
the ids of large tables are dealt over so many partitions instead: nearly all
differ, so summing them first saves nothing, and a repeated one is only counted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrkit.operators.partitions import deal

# The declared checks, as relation -> columns.  Relation names are the staged
# views plus the derived relations enrich_subscriptions, movement_events,
# billed_ledger and collected_ledger.
NOT_NULL_CHECKS: dict[str, list[str]] = {
    "customers": ["customer_id", "customer_name", "email", "payment_method"],
    "products": ["product_id", "product_name", "product_description"],
    "plans": ["plan_id", "product_id", "plan_name", "plan_price", "billing_type"],
    "subscriptions": ["subscription_id", "customer_id", "plan_id", "start_date", "status"],
    "invoices": ["invoice_id", "subscription_id", "invoice_date", "amount_due", "invoice_status"],
    "line_items": [
        "line_item_id", "invoice_id", "balance_adjustment", "adjustment_description", "line_type",
    ],
    "payments": [
        "payment_id", "invoice_id", "payment_date", "amount_paid", "payment_method",
        "payment_status",
    ],
    "discounts": [
        "discount_id", "discount_code", "discount_type", "discount_value",
        "discount_valid_from", "discount_valid_to", "is_recurring",
    ],
    "subscription_discounts": [
        "subscription_discount_id", "subscription_id", "discount_id", "applied_date",
    ],
    "enrich_subscriptions": ["subscription_id"],
    "movement_events": ["movement_amount"],
}

UNIQUE_CHECKS: dict[str, list[str]] = {
    "customers": ["customer_id", "email"],
    "products": ["product_id"],
    "plans": ["plan_id"],
    "subscriptions": ["subscription_id"],
    "line_items": ["line_item_id"],
    "payments": ["payment_id"],
    "discounts": ["discount_id", "discount_code"],
    "subscription_discounts": ["subscription_discount_id"],
    "enrich_subscriptions": ["subscription_id"],
}

# Accepted values per (relation, column); the product names are the three
# products of the catalog.
ACCEPTED_VALUES: dict[tuple[str, str], list[str]] = {
    ("customers", "payment_method"): ["Credit", "Debit", "Paypal"],
    ("payments", "payment_method"): ["Credit", "Debit", "Paypal", "N/A"],
    ("payments", "payment_status"): ["success", "pending", "failed"],
    ("plans", "plan_name"): ["Free", "Pro", "Premium"],
    ("plans", "billing_type"): ["monthly", "yearly"],
    ("subscriptions", "status"): ["active", "cancelled", "upgraded", "downgraded"],
    ("products", "product_name"): ["Ledgerline", "Formcraft", "Teamdeck"],
}

# (child relation, child column, parent relation, parent column)
RELATIONSHIPS: list[tuple[str, str, str, str]] = [
    ("plans", "product_id", "products", "product_id"),
    ("subscriptions", "customer_id", "customers", "customer_id"),
    ("invoices", "subscription_id", "subscriptions", "subscription_id"),
    ("line_items", "invoice_id", "invoices", "invoice_id"),
    ("payments", "invoice_id", "invoices", "invoice_id"),
    ("discounts", "product_id", "products", "product_id"),
    ("discounts", "plan_id", "plans", "plan_id"),
    ("enrich_subscriptions", "subscription_id", "subscriptions", "subscription_id"),
    ("enrich_subscriptions", "plan_id", "plans", "plan_id"),
    ("collected_ledger", "subscription_id", "enrich_subscriptions", "subscription_id"),
]

#: Relations that are short lists, so few values refer to them, each very often.
CATALOGS = ("products", "plans", "discounts")

UNIQUE_COMBINATIONS: list[tuple[str, list[str]]] = [
    ("billed_ledger", ["subscription_id", "billing_month"]),
    ("collected_ledger", ["subscription_id", "billing_month"]),
    ("movement_events", ["subscription_id", "movement_type"]),
]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each repeated non-NULL value of ``column`` with its number of rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Each distinct non-NULL value outside ``values`` with its number of rows."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, key: str, parts: int | None = None
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``key`` of the parent."""
    keys = deal(parent.select(F.col(key).alias("__parent_key")), parts, "__parent_key").distinct()
    return deal(child.where(F.col(column).isNotNull()), parts, column).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each repeated key tuple with its number of rows; NULLs group together."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


# ---------------------------------------------------------------------------
# All declared checks over a set of relations.


def null_violations(relations: Mapping[str, DataFrame]) -> DataFrame:
    """One row per not-null check and offending row: table, column, first column's value."""
    parts = []
    for table, columns in NOT_NULL_CHECKS.items():
        df = relations[table]
        key = df.columns[0]
        null_names = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
            lambda x: x.isNotNull(),
        )
        parts.append(
            df.where(F.size(null_names) > 0).select(
                F.lit(table).alias("table_name"),
                F.explode(null_names).alias("column_name"),
                F.col(key).cast("bigint").alias("row_key"),
            )
        )
    return _union(parts)


def _as_text(df: DataFrame, column: str) -> F.Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        return F.date_format(column, "yyyy-MM-dd")
    return F.col(column).cast("string")


def duplicate_key_values(relations: Mapping[str, DataFrame], parts: int | None = None) -> DataFrame:
    """One row per unique check and non-NULL value found in more than one row."""
    found = []
    for table, columns in UNIQUE_CHECKS.items():
        df = relations[table]
        pairs = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value"))
                    for c in columns
                ]
            )
        ).alias("kv")
        values = df.select(pairs).select("kv.column_name", "kv.value").where(F.col("value").isNotNull())
        found.append(
            deal(values, None if table in CATALOGS else parts, "column_name", "value")
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), "column_name", "value", "occurrences")
        )
    return _union(found)


def accepted_value_violations(
    relations: Mapping[str, DataFrame],
    accepted: Mapping[tuple[str, str], list[str]] = ACCEPTED_VALUES,
) -> DataFrame:
    """One row per accepted-values check and distinct value outside its domain."""
    parts = []
    for (table, column), values in accepted.items():
        parts.append(
            check_accepted_values(relations[table], column, values).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value"),
                "occurrences",
            )
        )
    return _union(parts)


def orphan_references(relations: Mapping[str, DataFrame], parts: int | None = None) -> DataFrame:
    """One row per relationship check and child row pointing at no parent."""
    found = []
    for child, column, parent, key in RELATIONSHIPS:
        found.append(
            check_relationship(
                relations[child], column, relations[parent], key, None if parent in CATALOGS else parts
            ).select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(parent).alias("parent_table"),
                F.col(column).cast("bigint").alias("key_value"),
            )
        )
    return _union(found)


def grain_violations(relations: Mapping[str, DataFrame], parts: int | None = None) -> DataFrame:
    """One row per combination check and key tuple found in more than one row."""
    found = []
    for table, (first, second) in UNIQUE_COMBINATIONS:
        df = relations[table]
        found.append(
            check_unique_combination(deal(df.select(first, second), parts, first, second), [first, second]).select(
                F.lit(table).alias("table_name"),
                F.col(first).cast("bigint").alias("subscription_id"),
                _as_text(df, second).alias("second_key"),
                "occurrences",
            )
        )
    return _union(found)


def declared_checks(
    spark: SparkSession, accepted: Mapping[tuple[str, str], list[str]] = ACCEPTED_VALUES
) -> DataFrame:
    """The declared checks (77 by default) as rows (table_name, check_type, column_names)."""
    rows = []
    for table, columns in NOT_NULL_CHECKS.items():
        rows += [(table, "not_null", c) for c in columns]
    for table, columns in UNIQUE_CHECKS.items():
        rows += [(table, "unique", c) for c in columns]
    rows += [(t, "accepted_values", c) for (t, c) in accepted]
    rows += [(child, "relationships", col) for child, col, _, _ in RELATIONSHIPS]
    rows += [(t, "unique_combination", ",".join(cols)) for t, cols in UNIQUE_COMBINATIONS]
    schema = "table_name string, check_type string, column_names string"
    return spark.createDataFrame(rows, schema)


_CHECK_ROW = "table_name string, check_type string, column_names string, value string"


def _value_check_rows(
    table: str, df: DataFrame, accepted: Mapping[tuple[str, str], list[str]],
    kinds: tuple[str, ...] = ("not_null", "unique", "accepted_values"),
) -> DataFrame | None:
    """(table, check, column, value) rows for every not-null, unique and accepted check of the given kinds.

    Not-null checks emit one row per NULL cell (value ''); unique checks one
    row per non-NULL value; accepted-values checks one row per value outside
    the domain.
    """
    # Built as one SQL expression per relation: one call into the JVM rather
    # than several per check.
    items = []
    for c in NOT_NULL_CHECKS.get(table, []):
        items.append(("not_null", c, f"CASE WHEN `{c}` IS NULL THEN '' END"))
    for c in UNIQUE_CHECKS.get(table, []):
        items.append(("unique", c, f"CAST(`{c}` AS STRING)"))
    for (t, c), values in accepted.items():
        if t == table:
            domain = ", ".join(_sql_string(v) for v in values)
            items.append(("accepted_values", c,
                          f"CASE WHEN `{c}` NOT IN ({domain}) THEN CAST(`{c}` AS STRING) END"))
    items = [item for item in items if item[0] in kinds]
    if not items:
        return None
    cells = ", ".join(
        f"named_struct('table_name', {_sql_string(table)}, 'check_type', '{kind}', "
        f"'column_names', '{c}', 'value', {value})"
        for kind, c, value in items
    )
    return (
        df.selectExpr(f"inline(array({cells}))")
        .where(F.col("value").isNotNull())
    )


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quality_report(
    spark: SparkSession,
    relations: Mapping[str, DataFrame],
    accepted: Mapping[tuple[str, str], list[str]] = ACCEPTED_VALUES,
    parts: int | None = None,
) -> DataFrame:
    """One row per declared check with its failure count and pass/fail status.

    ``accepted`` maps (relation, column) to its domain; pass another mapping
    to check other catalogs (other product names, say).  A row of a relation with
    a column ``ledger_rows`` stands for that many equal keys, so the ledgers
    need not be built row by row.

    Only counts are needed here, so whole families of checks share one
    shuffle instead of one per check:

    * not-null, unique and accepted-values checks of every relation are
      stacked as (table, check, column, value) rows and counted in one
      aggregation;
    * the grain checks are one aggregation over the stacked key tuples;
    * the relationship checks are one aggregation over the stacked child
      keys (reduced to row counts per key) and parent keys: a child key
      whose group has no parent row is an orphan.  A child whose grain is
      also checked reuses that aggregation, so each ledger is computed once.

    With ``parts``, unique values and keys are dealt over so many partitions.
    """
    def counted_values(number: int | None, *kinds: str) -> DataFrame:
        stacked = [rows for table in relations
                   if (rows := _value_check_rows(table, relations[table], accepted, kinds)) is not None]
        return deal(_union(stacked), number, "value").groupBy("table_name", "check_type", "column_names", "value").agg(
            F.count(F.lit(1)).alias("n"))

    if parts is None:
        per_value = counted_values(None, "not_null", "unique", "accepted_values")
    else:
        per_value = counted_values(None, "not_null", "accepted_values").unionByName(counted_values(parts, "unique"))
    counted = F.when(F.col("check_type") == "not_null", F.col("n")).when(
        F.col("check_type") == "unique", (F.col("n") > 1).cast("long")
    ).otherwise(F.lit(1))
    value_failures = per_value.groupBy("table_name", "check_type", "column_names").agg(
        F.sum(counted).alias("failures")
    )

    tuples = deal(_union([
        relations[t].select(
            F.lit(t).alias("table_name"), F.col(a).cast("bigint").alias("k1"),
            _as_text(relations[t], b).alias("k2"),
            (F.col("ledger_rows") if "ledger_rows" in relations[t].columns else F.lit(1)).cast("bigint").alias("n"),
        )
        for t, (a, b) in UNIQUE_COMBINATIONS
    ]), parts, "k1", "k2").groupBy("table_name", "k1", "k2").agg(F.sum("n").alias("n"))
    names = {t: ",".join(cols) for t, cols in UNIQUE_COMBINATIONS}
    grain_failures = tuples.groupBy("table_name").agg(
        F.count_if(F.col("n") > 1).alias("failures")
    ).select(
        "table_name", F.lit("unique_combination").alias("check_type"),
        F.create_map(*[x for t, c in names.items() for x in (F.lit(t), F.lit(c))])[
            F.col("table_name")].alias("column_names"),
        "failures",
    )

    grain_first_keys = {t: cols[0] for t, cols in UNIQUE_COMBINATIONS}
    sides = []
    for i, (child, column, parent, key) in enumerate(RELATIONSHIPS):
        if grain_first_keys.get(child) == column:
            child_keys = tuples.where(F.col("table_name") == child).select(
                F.col("k1").alias("key"), "n")
        elif parts is not None and parent not in CATALOGS:
            child_keys = relations[child].select(F.col(column).cast("bigint").alias("key"), F.lit(1).cast("bigint").alias("n"))
        else:
            child_keys = relations[child].groupBy(F.col(column).cast("bigint").alias("key")).agg(
                F.count(F.lit(1)).alias("n"))
        sides.append(child_keys.where(F.col("key").isNotNull()).select(
            F.lit(i).alias("check"), "key", "n", F.lit(False).alias("is_parent")))
        sides.append(relations[parent].select(
            F.lit(i).alias("check"), F.col(key).cast("bigint").alias("key"),
            F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("is_parent")))
    per_key = deal(_union(sides), parts, "key").groupBy("check", "key").agg(
        F.sum("n").alias("n"), F.bool_or("is_parent").alias("has_parent"))
    orphan_counts = per_key.where(~F.col("has_parent")).groupBy("check").agg(
        F.sum("n").alias("failures"))
    check_names = spark.createDataFrame(
        [(i, child, column) for i, (child, column, _, _) in enumerate(RELATIONSHIPS)],
        "check int, table_name string, column_names string",
    )
    relationship_failures = orphan_counts.join(check_names, "check").select(
        "table_name", F.lit("relationships").alias("check_type"), "column_names", "failures")

    keys = ["table_name", "check_type", "column_names"]
    failures = _union([value_failures, grain_failures, relationship_failures])
    return (
        declared_checks(spark, accepted)
        .join(failures, keys, "left")
        .select(*keys, F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"))
        .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the raw tables registered as views).
# One SELECT per declared check, UNION ALL, with NOT EXISTS for relationships.


def _relation_ctes() -> str:
    from mrrkit.operators.ledgers import ledger_ctes
    from mrrkit.operators.movements import movement_ctes
    from mrrkit.operators.staging import STAGED_COLUMNS, staging_sql

    staged = ",\n".join(f"s_{t} AS ({staging_sql(t)})" for t in STAGED_COLUMNS)
    return f"""{ledger_ctes()},
{movement_ctes()},
{staged},
s_enrich_subscriptions AS (SELECT * FROM enriched),
s_movement_events AS (SELECT * FROM events),
s_billed_ledger AS (SELECT * FROM billed),
s_collected_ledger AS (SELECT * FROM collected)"""


def _first_column(table: str) -> str:
    from mrrkit.operators.ledgers import ENRICHED_COLUMNS
    from mrrkit.operators.movements import EVENT_COLUMNS
    from mrrkit.operators.staging import STAGED_COLUMNS

    if table == "enrich_subscriptions":
        return ENRICHED_COLUMNS[0]
    if table == "movement_events":
        return EVENT_COLUMNS[0]
    if table in ("billed_ledger", "collected_ledger"):
        return "subscription_id"
    return STAGED_COLUMNS[table][0][1]


def _null_selects() -> list[str]:
    return [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST({_first_column(t)} AS BIGINT) AS row_key FROM s_{t} WHERE {c} IS NULL"
        for t, cols in NOT_NULL_CHECKS.items()
        for c in cols
    ]


def _unique_selects() -> list[str]:
    return [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
        f"count(*) AS occurrences FROM s_{t} WHERE {c} IS NOT NULL GROUP BY {c} "
        f"HAVING count(*) > 1"
        for t, cols in UNIQUE_CHECKS.items()
        for c in cols
    ]


def _accepted_selects() -> list[str]:
    out = []
    for (t, c), values in ACCEPTED_VALUES.items():
        domain = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
        out.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, "
            f"count(*) AS occurrences FROM s_{t} WHERE {c} IS NOT NULL AND {c} NOT IN ({domain}) "
            f"GROUP BY {c}"
        )
    return out


def _orphan_selects() -> list[str]:
    return [
        f"SELECT '{child}' AS table_name, '{col}' AS column_name, '{parent}' AS parent_table, "
        f"CAST(c.{col} AS BIGINT) AS key_value FROM s_{child} c WHERE c.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM s_{parent} p WHERE p.{key} = c.{col})"
        for child, col, parent, key in RELATIONSHIPS
    ]


def _grain_selects() -> list[str]:
    out = []
    for t, (first, second) in UNIQUE_COMBINATIONS:
        text = f"strftime({second}, '%Y-%m-%d')" if second == "billing_month" else second
        out.append(
            f"SELECT '{t}' AS table_name, CAST({first} AS BIGINT) AS subscription_id, "
            f"{text} AS second_key, count(*) AS occurrences FROM s_{t} "
            f"GROUP BY {first}, {second} HAVING count(*) > 1"
        )
    return out


def _union_of_checks_sql(selects: list[str]) -> str:
    return f"WITH {_relation_ctes()}\n" + "\nUNION ALL\n".join(selects)


NULL_VIOLATIONS_SQL = _union_of_checks_sql(_null_selects())
DUPLICATE_KEY_VALUES_SQL = _union_of_checks_sql(_unique_selects())
ACCEPTED_VALUE_VIOLATIONS_SQL = _union_of_checks_sql(_accepted_selects())
ORPHAN_REFERENCES_SQL = _union_of_checks_sql(_orphan_selects())
GRAIN_VIOLATIONS_SQL = _union_of_checks_sql(_grain_selects())


def _quality_report_sql() -> str:
    declared = []
    for t, cols in NOT_NULL_CHECKS.items():
        declared += [(t, "not_null", c) for c in cols]
    for t, cols in UNIQUE_CHECKS.items():
        declared += [(t, "unique", c) for c in cols]
    declared += [(t, "accepted_values", c) for (t, c) in ACCEPTED_VALUES]
    declared += [(child, "relationships", col) for child, col, _, _ in RELATIONSHIPS]
    declared += [(t, "unique_combination", ",".join(cols)) for t, cols in UNIQUE_COMBINATIONS]
    values = ",\n    ".join(f"('{t}', '{k}', '{c}')" for t, k, c in declared)
    combos = {t: ",".join(cols) for t, cols in UNIQUE_COMBINATIONS}
    combo_case = " ".join(f"WHEN '{t}' THEN '{c}'" for t, c in combos.items())
    return f"""WITH {_relation_ctes()},
nv AS ({" UNION ALL ".join(_null_selects())}),
dk AS ({" UNION ALL ".join(_unique_selects())}),
av AS ({" UNION ALL ".join(_accepted_selects())}),
orf AS ({" UNION ALL ".join(_orphan_selects())}),
gv AS ({" UNION ALL ".join(_grain_selects())}),
fails AS (
    SELECT table_name, 'not_null' AS check_type, column_name AS column_names, count(*) AS n
    FROM nv GROUP BY 1, 3
    UNION ALL SELECT table_name, 'unique', column_name, count(*) FROM dk GROUP BY 1, 3
    UNION ALL SELECT table_name, 'accepted_values', column_name, count(*) FROM av GROUP BY 1, 3
    UNION ALL SELECT table_name, 'relationships', column_name, count(*) FROM orf GROUP BY 1, 3
    UNION ALL SELECT table_name, 'unique_combination', CASE table_name {combo_case} END, count(*)
    FROM gv GROUP BY 1, 3
),
declared(table_name, check_type, column_names) AS (VALUES
    {values}
)
SELECT d.table_name, d.check_type, d.column_names, CAST(coalesce(f.n, 0) AS BIGINT) AS failures,
       CASE WHEN coalesce(f.n, 0) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM declared d LEFT JOIN fails f
  ON f.table_name = d.table_name AND f.check_type = d.check_type
 AND f.column_names = d.column_names"""


DATA_QUALITY_REPORT_SQL = _quality_report_sql()
