"""Constraint checks for the fleet tables, run as queries.

The fleet database is a loosely checked dump: declared NOT NULL, length, precision,
foreign-key and uniqueness rules may be broken. Parquet has no constraints, so each rule
is a query for the offending rows, and ``constraint_report`` counts them all.

Row-level rules (NOT NULL, length, precision) are evaluated together in a single scan per
table: each row produces the list of rules it breaks, which is exploded, so a table is
read once however many rules it has.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Primary key of each fleet table.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "units": "unit_id",
    "warranties": "warranty_id",
    "consumables": "consumable_id",
    "consumable_orders": "order_id",
    "proposals": "proposal_id",
}

# Declared NOT NULL columns besides the primary keys.
NOT_NULL = {
    "customers": ["company_name"],
    "units": ["serial_number"],
    "warranties": ["start_date", "end_date"],
    "consumables": ["item_name"],
}

# Declared VARCHAR lengths, in characters.
MAX_LENGTH = {
    "customers": {"company_name": 120, "industry": 60, "country": 60, "state": 60,
                  "contact_name": 100, "contact_email": 120},
    "units": {"serial_number": 50, "model_version": 30, "status": 30},
    "warranties": {"warranty_type": 40},
    "consumables": {"item_name": 100, "sku": 50},
    "proposals": {"status": 30},
}

# Declared NUMERIC(precision, scale) amounts.
NUMERIC = {
    "consumables": {"unit_price": (10, 2)},
    "consumable_orders": {"total_cost": (10, 2)},
    "proposals": {"quoted_price": (12, 2)},
}

# Declared references: (child table, column, parent table).
FOREIGN_KEYS = [
    ("units", "customer_id", "customers"),
    ("warranties", "unit_id", "units"),
    ("consumable_orders", "unit_id", "units"),
    ("consumable_orders", "consumable_id", "consumables"),
    ("proposals", "customer_id", "customers"),
]

# Declared UNIQUE columns besides the primary keys.
UNIQUE = {"units": ["serial_number"]}

TABLES = list(PRIMARY_KEYS)


@dataclass(frozen=True)
class RowRule:
    table: str
    column: str
    rule: str          # 'not_null', 'max_length' or 'numeric'
    condition: str     # SQL expression, true on a row that breaks the rule

    @property
    def broken(self) -> Column:
        return F.expr(self.condition)


def row_rules(table: str) -> list[RowRule]:
    """The row-level rules of one table, in a fixed order."""
    rules: list[RowRule] = []
    for col in [PRIMARY_KEYS[table]] + NOT_NULL.get(table, []):
        rules.append(RowRule(table, col, "not_null", f"`{col}` IS NULL"))
    for col, limit in MAX_LENGTH.get(table, {}).items():
        # Spark's char_length counts Unicode code points.
        rules.append(RowRule(table, col, "max_length", f"char_length(`{col}`) > {limit}"))
    for col, (precision, scale) in NUMERIC.get(table, {}).items():
        digits = precision - scale
        rules.append(RowRule(
            table, col, "numeric",
            f"abs(round(CAST(`{col}` AS DECIMAL(38,10)), {scale})) >= CAST({10 ** digits} AS DECIMAL({digits + 1},0))",
        ))
    return rules


def _row_violations(table: str, df: DataFrame, kinds: set[str]) -> DataFrame | None:
    rules = [r for r in row_rules(table) if r.rule in kinds]
    if not rules:
        return None
    pk = PRIMARY_KEYS[table]
    labels = ", ".join(f"CASE WHEN {r.condition} THEN '{r.column}' END" for r in rules)
    return (
        df.selectExpr(f"CAST(`{pk}` AS BIGINT) AS row_id", f"filter(array({labels}), c -> c IS NOT NULL) AS _broken")
        .where("size(_broken) > 0")
        .selectExpr(f"'{table}' AS table_name", "explode(_broken) AS column_name", "row_id")
    )


def _union(frames: list[DataFrame | None]) -> DataFrame:
    frames = [f for f in frames if f is not None]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per NOT NULL rule and row whose value is NULL (empty text is not NULL)."""
    return _union([_row_violations(t, tables[t], {"not_null"}) for t in TABLES])


def bound_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per rule and row whose text is too long or whose amount overflows its type.

    An amount rounded to its declared scale overflows when its absolute value reaches
    10^(precision - scale); extra decimal places round and are no violation.
    """
    return _union([_row_violations(t, tables[t], {"max_length", "numeric"}) for t in TABLES])


def _parent_keys(tables: Mapping[str, DataFrame], parent: str) -> DataFrame:
    pk = PRIMARY_KEYS[parent]
    return tables[parent].select(F.col(pk).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()


def _missing_refs(tables: Mapping[str, DataFrame], child: str, col: str, parent: str) -> DataFrame:
    pk = PRIMARY_KEYS[child]
    refs = tables[child].select(F.col(pk).cast("bigint").alias("row_id"), F.col(col).alias("_ref"))
    return refs.filter(F.col("_ref").isNotNull()).join(
        _parent_keys(tables, parent), F.col("_ref") == F.col("_parent_key"), "left_anti"
    )


def foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (NULL never violates).

    The parent side is reduced to its distinct keys before the anti join; adaptive
    execution broadcasts it when small and splits skewed child partitions otherwise.
    """
    return _union([
        _missing_refs(tables, child, col, parent).select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "row_id",
            F.col("_ref").cast("bigint").alias("missing_id"),
        )
        for child, col, parent in FOREIGN_KEYS
    ])


def _unique_columns() -> list[tuple[str, str]]:
    return [(t, c) for t in TABLES for c in [PRIMARY_KEYS[t]] + UNIQUE.get(t, [])]


def _repeated_values(tables: Mapping[str, DataFrame], table: str, col: str) -> DataFrame:
    return (
        tables[table].filter(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
    )


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values of primary-key and unique columns held by two or more rows (NULLs excluded).

    Text compares exactly; integers are shown in plain decimal digits. Counting is a
    partial aggregation, so a value repeated millions of times costs one row per task.
    """
    return _union([
        _repeated_values(tables, t, c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "key_value", "count"
        )
        for t, c in _unique_columns()
    ])


def constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared rule with its number of violations, zeros included.

    Each table is scanned once. A row yields the row-level rules it breaks, its unique
    values and its references, all tagged with the rule. Grouped by unique column and value,
    they show both repeated values and references without a parent; one more aggregate adds
    up the violations of each rule. Foreign keys count violating child rows; uniqueness
    counts surplus rows (the sum of count - 1 over repeated values).
    """
    of_rows = [r for t in TABLES for r in row_rules(t)]
    rules = [(r.table, r.column, r.rule) for r in of_rows]
    rules += [(child, col, "foreign_key") for child, col, _ in FOREIGN_KEYS]
    rules += [(t, c, "unique") for t, c in _unique_columns()]
    number = {rule: i for i, rule in enumerate(rules)}

    def finding(rule: tuple[str, str, str], unique: tuple[str, str, str] | None, condition: str) -> str:
        """SQL for a struct of the rule, and the unique column and value that it looks at."""
        value = f"CAST(`{rule[1]}` AS STRING)" if unique else "CAST(NULL AS STRING)"
        domain = number[unique] if unique else -1
        return f"CASE WHEN {condition} THEN named_struct('rule', {number[rule]}, 'domain', {domain}, 'value', {value}) END"

    found = []
    for table in TABLES:
        parts = [finding((table, r.column, r.rule), None, r.condition) for r in row_rules(table)]
        parts += [finding((table, c, "unique"), (table, c, "unique"), f"`{c}` IS NOT NULL")
                  for t, c in _unique_columns() if t == table]
        parts += [finding((table, c, "foreign_key"), (parent, PRIMARY_KEYS[parent], "unique"), f"`{c}` IS NOT NULL")
                  for child, c, parent in FOREIGN_KEYS if child == table]
        found.append(tables[table].selectExpr(f"inline(filter(array({', '.join(parts)}), f -> f IS NOT NULL))"))
    # One row per value and rule, then the rules of a value side by side.
    per_value = (
        _union(found).groupBy("domain", "value", "rule").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("domain", "value").agg(
            F.coalesce(F.max(F.when(F.col("rule") == F.col("domain"), F.col("n"))), F.lit(0)).alias("held"),
            F.collect_list(F.struct("rule", "n")).alias("rules"),
        )
        .select("domain", "held", F.inline("rules"))
    )
    surplus = F.when(F.col("domain") < 0, F.col("n")).when(F.col("rule") == F.col("domain"), F.col("n") - 1).when(
        F.col("held") == 0, F.col("n")).otherwise(0)
    counted = per_value.groupBy("rule").agg(F.sum(surplus).alias("violations"))
    listed = ", ".join(f"named_struct('rule', {i}, 'names', array('{t}', '{c}', '{r}'))" for i, (t, c, r) in enumerate(rules))
    every = tables[TABLES[0]].sparkSession.range(1).selectExpr(f"inline(array({listed}))")
    return every.join(counted, "rule", "left").select(
        F.col("names")[0].alias("table_name"), F.col("names")[1].alias("column_name"), F.col("names")[2].alias("rule"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
    )
