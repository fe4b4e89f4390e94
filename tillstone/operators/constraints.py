"""Integrity constraint checks. Parquet does not enforce constraints, so jobs validate them before publishing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.errors import IntegrityError
from tillstone.functions.sqltext import identifier, literal
from tillstone.operators.joins import lookup_join
from tillstone.operators.relational import union_all
from tillstone.runtime.constants import values_table


@dataclass(frozen=True)
class Check:
    """Requires every row to satisfy a SQL condition. As in SQL, a row passes if the condition is null."""

    table: str
    condition: str

    @property
    def name(self) -> str:
        return f"check {self.condition}"


@dataclass(frozen=True)
class NotNull:
    """Requires all the given columns to be non-null."""

    table: str
    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"not null {', '.join(self.columns)}"

    @property
    def condition(self) -> str:
        return " AND ".join(
            f"{identifier(column)} IS NOT NULL" for column in self.columns
        )


@dataclass(frozen=True)
class Unique:
    """Requires the columns to form a unique key. Rows with a null in any key column are ignored."""

    table: str
    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"unique {', '.join(self.columns)}"


@dataclass(frozen=True)
class ForeignKey:
    """Requires every non-null value of a column to exist in the parent table's column."""

    table: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.column} in {self.parent}.{self.parent_column}"


Constraint = Check | NotNull | Unique | ForeignKey


def violation_counts(
    tables: Mapping[str, DataFrame], constraints: Sequence[Constraint]
) -> DataFrame:
    """Return one row per constraint with its `table_name`, `constraint_name` and number of `bad_rows`.

    Uses one scan per table and one large shuffle, regardless of the number of constraints. For each
    constraint, a row emits a key that it provides (`held`) or requires (`needed`). These counts are
    partially aggregated by key before the shuffle, so hot keys add no extra cost.
    """
    structs_by_table: dict[str, list[str]] = {}
    for rule_id, constraint in enumerate(constraints):
        for table, key, held, needed in _constraint_key_specs(constraint):
            struct_sql = f"struct({rule_id} AS rule, {key} AS key, {held} AS held, {needed} AS needed)"
            structs_by_table.setdefault(table, []).append(struct_sql)
    key_records = union_all(
        tables[table].selectExpr(f"inline(array({', '.join(structs)}))")
        for table, structs in structs_by_table.items()
    )
    per_key = (
        key_records.filter("key IS NOT NULL")
        .groupBy("rule", "key")
        .agg(F.expr("sum(held) AS held"), F.expr("sum(needed) AS needed"))
    )
    per_rule = per_key.groupBy("rule").agg(
        F.expr("sum(held) FILTER (WHERE held > 1) AS repeated"),
        F.expr("sum(needed) FILTER (WHERE held = 0) AS unmet"),
    )
    rules = values_table(
        key_records.sparkSession,
        [
            (rule_id, rule.table, rule.name, isinstance(rule, Unique))
            for rule_id, rule in enumerate(constraints)
        ],
        "rule int, table_name string, constraint_name string, is_unique boolean",
    )
    return rules.join(per_rule, "rule", "left").selectExpr(
        "table_name",
        "constraint_name",
        "coalesce(if(is_unique, repeated, unmet), 0) AS bad_rows",
    )


def enforce_constraints(
    tables: Mapping[str, DataFrame], constraints: Sequence[Constraint]
) -> None:
    """Raise an `IntegrityError` listing all violated constraints, if there are any."""
    violations = violation_counts(tables, constraints).filter("bad_rows > 0").collect()
    if violations:
        raise IntegrityError(
            "; ".join(
                f"{count} rows of {table} break '{name}'"
                for table, name, count in violations
            )
        )


def first_failed_rule_sql(rules: Mapping[str, str]) -> str:
    """Return SQL for the name of the first rule whose failure condition is true, or null if there is none."""
    return f"CASE {' '.join(f'WHEN {condition} THEN {literal(name)}' for name, condition in rules.items())} END"


def find_orphans(tables: Mapping[str, DataFrame], foreign_key: ForeignKey) -> DataFrame:
    """Return the rows that violate a foreign key."""
    children = tables[foreign_key.table].filter(F.col(foreign_key.column).isNotNull())
    parents = tables[foreign_key.parent].select(
        F.col(foreign_key.parent_column).alias(foreign_key.column)
    )
    return lookup_join(children, parents, foreign_key.column, "left_anti").select(
        children.columns
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their `row_count` and number of `distinct_rows`."""
    distinct_rows = (
        df.dropna(subset=list(keys))
        .groupBy(df.columns)
        .agg(F.expr("count(*) AS _copies"))
    )
    counts = distinct_rows.groupBy(*keys).agg(
        F.expr("sum(_copies) AS row_count"), F.expr("count(*) AS distinct_rows")
    )
    return counts.filter("row_count > 1")


def audit_functional_dependency(
    df: DataFrame, determinant: str, dependent: str
) -> DataFrame:
    """Return repeated `determinant` values with their `row_count` and distinct `value_count` of `dependent`.

    A `value_count` above 1 means that the functional dependency is violated.
    """
    counts = df.groupBy(determinant).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(dependent).alias("value_count"),
    )
    return counts.filter("row_count > 1")


def _constraint_key_specs(constraint: Constraint) -> list[tuple[str, str, int, int]]:
    """Return (table, key SQL, held, needed) tuples. A row that fails a check requires a key that no row provides."""
    if isinstance(constraint, Unique):
        return [(constraint.table, _composite_key_sql(constraint.columns), 1, 0)]
    if isinstance(constraint, ForeignKey):
        return [
            (constraint.parent, _composite_key_sql([constraint.parent_column]), 1, 0),
            (constraint.table, _composite_key_sql([constraint.column]), 0, 1),
        ]
    return [(constraint.table, f"if(NOT ({constraint.condition}), '', NULL)", 0, 1)]


def _composite_key_sql(columns: Sequence[str]) -> str:
    """Return SQL that encodes a key as a string, or null if any part is null. Length prefixes prevent collisions."""
    *leading, last = (f"string({identifier(column)})" for column in columns)
    return " || ".join(
        [*(f"length({part}) || ':' || {part}" for part in leading), last]
    )
