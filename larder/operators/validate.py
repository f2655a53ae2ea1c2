"""Row rules and validation reports.

A rule is a boolean ``Column`` that is never NULL (``coalesce(rule, false)``).
A report evaluates many rules in one aggregate over the table and turns the
single result row into one row per rule, so the data is read once however
many rules there are.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.text import EMAIL_PATTERN, PHONE_PATTERN, full_match


def rule(c: Column) -> Column:
    """A rule that is never NULL: NULL counts as failed."""
    return F.coalesce(c, F.lit(False))


def email_rule(column: str) -> Column:
    """Whole value looks like an email (\\w Unicode); not trimmed; NULL fails."""
    return rule(full_match(F.col(column), EMAIL_PATTERN))


def phone_rule(column: str, pattern: str = PHONE_PATTERN) -> Column:
    """The whole value matches the phone pattern; NULL fails."""
    return rule(full_match(F.col(column), pattern))


def range_rule(column: str, min_value=None, max_value=None) -> Column:
    """Inclusive bounds; NULL fails unless no bound is given."""
    c = F.col(column)
    cond = F.lit(True)
    if min_value is not None:
        cond = cond & (c >= F.lit(min_value))
    if max_value is not None:
        cond = cond & (c <= F.lit(max_value))
    return rule(cond)


def allowed_rule(column: str, allowed: Sequence) -> Column:
    """The value is one of ``allowed`` (exact match); NULL fails."""
    return rule(F.col(column).isin(list(allowed)))


def not_null_rule(columns: Sequence[str]) -> Column:
    """Every listed column is present (not NULL)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def with_key_counts(df: DataFrame, keys: Sequence[str], name: str = "_key_rows") -> DataFrame:
    """Add the number of rows sharing each row's key (NULL keys count together).

    A grouped count joined back: the count is combined map-side, so a hot key
    does not gather its rows in one task the way a window would.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    counts = counts.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], name)
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_key_{i}"))
        cond = c if cond is None else cond & c
    return df.join(counts, cond, "left").drop(*[f"_key_{i}" for i in range(len(keys))])


def unique_rule(name: str = "_key_rows") -> Column:
    """Every copy of a repeated key fails (needs ``with_key_counts``)."""
    return rule(F.col(name) == 1)


def referential_rule(df: DataFrame, column: str, parent: DataFrame, parent_column: str,
                     flag: str = "_ref_ok") -> DataFrame:
    """Flag rows whose key exists in the parent; NULL passes only if the parent has a NULL."""
    keys = parent.select(F.col(parent_column).alias("_pk")).distinct().withColumn("_hit", F.lit(True))
    out = df.join(keys, df[column].eqNullSafe(keys["_pk"]), "left")
    return out.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_pk", "_hit")


def validation_report(df: DataFrame, rules: Mapping[str, Column], level: str | None = None,
                      all_rule: str | None = "all") -> DataFrame:
    """One row per rule: valid_count, invalid_count and pass_rate (0 on an empty
    table), plus a row for rows passing every rule. One aggregate over ``df``."""
    names = list(rules)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(rule(c)).alias(f"_r{i}") for i, c in enumerate(rules.values())]
    if all_rule:
        every = F.lit(True)
        for c in rules.values():
            every = every & rule(c)
        aggs.append(F.count_if(every).alias("_all"))
        names = names + [all_rule]
    one = df.agg(*aggs)
    cols = [f"_r{i}" for i in range(len(rules))] + (["_all"] if all_rule else [])
    items = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(c).alias("valid_count"))
                                for n, c in zip(names, cols)]))
    out = one.select("_rows", items.alias("x")).select(
        F.lit(level).cast("string").alias("level"), "x.rule", "x.valid_count",
        (F.col("_rows") - F.col("x.valid_count")).alias("invalid_count"),
        F.when(F.col("_rows") > 0, F.col("x.valid_count") / F.col("_rows")).otherwise(F.lit(0.0)).alias("pass_rate"))
    return out


def schema_findings(df: DataFrame, required: Sequence[str],
                    expected_types: Mapping[str, str] | None = None) -> list[dict]:
    """Schema check (driver-side, schema only): a missing column is an error, a
    different type a warning."""
    out = []
    fields = {f.name: f.dataType for f in df.schema.fields}
    for c in required:
        if c not in fields:
            out.append({"column": c, "severity": "error", "finding": "missing column"})
    for c, t in (expected_types or {}).items():
        if c in fields and fields[c] != T._parse_datatype_string(t):
            out.append({"column": c, "severity": "warning",
                        "finding": f"type {fields[c].simpleString()} instead of {t}"})
    return out
