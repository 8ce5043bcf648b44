"""Table audits: dangling references, duplicate keys and column rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``child[child_col]`` must name a ``parent[parent_col]``."""
    name: str
    child: DataFrame
    child_col: Column
    child_id: Column
    parent: DataFrame
    parent_col: Column


def audit_foreign_keys(refs: list[Reference]) -> DataFrame:
    """Child rows whose non-null reference matches no parent row.

    Each reference is one anti join (Spark broadcasts the parent keys when
    they are small and shuffles both sides otherwise)."""
    parts = []
    for r in refs:
        child = (r.child.select(r.child_id.cast("bigint").alias("child_id"), r.child_col.alias("_ref"))
                 .filter(F.col("_ref").isNotNull()).distinct())
        parent = r.parent.select(r.parent_col.alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
        parts.append(child.join(parent, "_ref", "left_anti")
                     .select(F.lit(r.name).alias("fk"), "child_id", F.col("_ref").cast("string").alias("missing_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_unique(checks: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Key values held by more than one row, per (table, key columns) check.
    Rows with a null key column never clash."""
    parts = []
    for table, df, keys in checks:
        k = df.select(*keys).dropna(subset=keys)
        dup = k.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                                F.concat_ws("|", *[F.col(c).cast("string") for c in keys]).alias("key_value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_violation(check: str, col: Column) -> Column:
    """Predicate that is true when a value breaks a rule.  Rules:
    ``not_null``, ``max_length_N`` (code points; null passes) and
    ``enum:A,B,C`` (case-sensitive; null passes)."""
    if check == "not_null":
        return col.isNull()
    if check.startswith("max_length_"):
        return col.isNotNull() & (F.char_length(col) > int(check.rsplit("_", 1)[1]))
    if check.startswith("enum:"):
        return col.isNotNull() & ~col.isin(*check[5:].split(","))
    raise ValueError(f"unknown check {check}")


def audit_columns(tables: dict[str, DataFrame], spec: list[tuple[str, str, str]]) -> DataFrame:
    """Violations per (table, column, check), zero counts included.

    One scan per table: every rule of the table is a ``count_if`` in one
    global aggregate, then the single result row is unpivoted."""
    parts = []
    for table, df in tables.items():
        entries = [(c, chk) for t, c, chk in spec if t == table]
        if not entries:
            continue
        aggs = [F.count_if(rule_violation(chk if not chk.startswith("enum") else chk, F.col(c))).alias(f"v{i}")
                for i, (c, chk) in enumerate(entries)]
        row = df.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(chk.split(":")[0]).alias("check"), F.col(f"v{i}").alias("violations"))
            for i, (c, chk) in enumerate(entries)])).alias("e")
        parts.append(row.select(stack).select(F.lit(table).alias("table_name"), "e.column_name", "e.check", "e.violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
