"""Data-quality rules and schema contracts.

A rule is a name plus a boolean Column.  A row passes a rule when the Column is
true; null (a missing value in a ruled column) fails.  The same rule set is used
to filter silver rows and to count bad rows in a stored batch, so the two can
never drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    name: str
    check: Column

    def passed(self) -> Column:
        """True when the rule holds; a null outcome counts as a failure."""
        return F.coalesce(self.check, F.lit(False))


def in_range(column: str, lo, hi, name: str | None = None) -> Rule:
    """Inclusive range rule."""
    return Rule(name or column, F.col(column).between(lo, hi))


def above(column: str, bound, inclusive: bool = False, name: str | None = None) -> Rule:
    """Lower-bound rule, strict unless ``inclusive``."""
    c = F.col(column)
    return Rule(name or column, c >= bound if inclusive else c > bound)


def all_pass(rules: list[Rule]) -> Column:
    return reduce(lambda a, b: a & b, [r.passed() for r in rules])


def keep_valid(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keeps rows for which every rule is true."""
    return df.where(reduce(lambda a, b: a & b, [r.check for r in rules]))


def count_invalid_rows(df: DataFrame, rules: list[Rule], by: list[str] | None = None) -> DataFrame:
    """Rows and rows failing any rule, in one pass (optionally per group)."""
    aggs = [F.count(F.lit(1)).alias("total_rows"),
            F.count_if(~all_pass(rules)).alias("invalid_rows")]
    return df.groupBy(*(by or [])).agg(*aggs)


def rule_failure_counts(df: DataFrame, rules: list[Rule], by: list[str]) -> DataFrame:
    """Per group and rule: rows checked and rows failing that rule.

    One aggregation computes every rule's failure count side by side; the
    result is then unpivoted to one row per rule, so the data is read once
    whatever the number of rules.
    """
    aggs = [F.count(F.lit(1)).alias("checked_rows")]
    aggs += [F.count_if(~r.passed()).alias(f"f{i}") for i, r in enumerate(rules)]
    wide = df.groupBy(*by).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(f"f{i}").alias("failed_rows"))
                        for i, r in enumerate(rules)])
    return (wide.select(*by, "checked_rows", F.inline(entries))
            .select(*by, "rule", "checked_rows", "failed_rows"))


class SchemaContractError(ValueError):
    """A table lacks columns its contract requires."""


def missing_columns(df: DataFrame, contract: T.StructType) -> list[str]:
    present = set(df.columns)
    return [f.name for f in contract.fields if f.name not in present]


def check_columns(df: DataFrame, contract: T.StructType) -> None:
    """Raises ``ValueError`` naming every missing column.

    Names are case-sensitive; extra columns and column order are ignored.
    """
    missing = missing_columns(df, contract)
    if missing:
        raise SchemaContractError("missing columns: " + ", ".join(missing))


def wrong_types(df: DataFrame, contract: T.StructType) -> list[tuple[str, str, str]]:
    actual = {f.name: f.dataType for f in df.schema.fields}
    return [(f.name, f.dataType.simpleString(), actual[f.name].simpleString())
            for f in contract.fields if f.name in actual and actual[f.name] != f.dataType]


def check_types(df: DataFrame, contract: T.StructType) -> None:
    """Raises ``TypeError`` at the first column of another type.

    No widening is accepted (bigint is not int); nullability is ignored.
    """
    bad = wrong_types(df, contract)
    if bad:
        name, want, got = bad[0]
        raise TypeError(f"column {name} has type {got}, expected {want}")


def schema_report(spark, df: DataFrame, expected: T.StructType,
                  alternatives: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per expected column: the delivered type (or null), present, and type_ok.

    Names match exactly; a type is accepted only as expected or as one of the
    listed alternatives (no widening).  Extra delivered columns are ignored.
    """
    alternatives = alternatives or {}
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for f in expected.fields:
        got = actual.get(f.name)
        accepted = alternatives.get(f.name, [f.dataType.simpleString()])
        rows.append((f.name, got, got is not None, got is not None and got in accepted))
    return spark.createDataFrame(rows, "column_name string, actual_type string, present boolean, type_ok boolean")


def require_schema(df: DataFrame, expected: T.StructType, columns: list[str],
                   alternatives: dict[str, list[str]] | None = None) -> None:
    """Raises when one of ``columns`` is missing or has a type other than expected."""
    alternatives = alternatives or {}
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wanted = {f.name: f.dataType.simpleString() for f in expected.fields}
    missing = [c for c in columns if c not in actual]
    if missing:
        raise SchemaContractError("missing raw columns: " + ", ".join(missing))
    for c in columns:
        if actual[c] not in alternatives.get(c, [wanted[c]]):
            raise TypeError(f"raw column {c} has type {actual[c]}, expected {wanted[c]}")
