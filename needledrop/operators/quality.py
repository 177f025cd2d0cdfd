"""Data-quality checks: declared audit rules, composite keys and spot checks.

Audit rules are answered from counts of column values.  These come from one partial
(map-side) aggregation, and counts of separate parts of a table can be stored and added up.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import columns as C

RULE_COLUMNS = ("table_name", "column_name", "rule", "parent_table", "parent_column")


def audited_columns(rules: list[dict]) -> dict[str, dict[str, bool]]:
    """The columns that ``rules`` look at, by table; true if their values count, false if only nulls do."""
    asked: dict[str, dict[str, bool]] = {}

    def ask(table: str | None, column: str | None, values: bool) -> None:
        if table is not None and column is not None:
            columns = asked.setdefault(table, {})
            columns[column] = columns.get(column, False) or values

    for rule in rules:
        kind = rule.get("rule")
        if kind in ("unique", "not_null", "relationships"):
            ask(rule.get("table_name"), rule.get("column_name"), kind != "not_null")
        if kind == "relationships":
            ask(rule.get("parent_table"), rule.get("parent_column"), True)
    return asked


def value_counts(relations: dict[str, DataFrame], asked: dict[str, dict[str, bool]], by: tuple[str, ...] = ()) -> DataFrame | None:
    """(table_name, column_name, value, n) of the columns in ``asked``, from one pass over each relation.

    Counts of separate sets of rows add up to those of all rows, so they can be kept and
    merged.  With ``by``, they are kept apart by these columns.  None if no column is known."""
    found = []
    for table, columns in asked.items():
        df = relations.get(table)
        known = {c: values for c, values in columns.items() if df is not None and c in df.columns}
        if known:
            cells = [
                F.struct(
                    F.lit(c).alias("column_name"),
                    (F.col(c).cast("string") if values else F.when(F.col(c).isNotNull(), F.lit(""))).alias("value"),
                )
                for c, values in known.items()
            ]
            found.append(df.select(*by, F.lit(table).alias("table_name"), F.inline(F.array(*cells))))
    if not found:
        return None
    rows = functools.reduce(DataFrame.unionByName, found)
    return rows.groupBy(*by, "table_name", "column_name", "value").agg(F.count("*").alias("n"))


def judge_counts(counts: DataFrame | None, columns: dict[str, list[str]], rules: list[dict], spark: SparkSession) -> DataFrame:
    """Violations per rule from the counted values; NULL for unknown tables, columns or rules.

    unique: distinct values in more than one row; not_null: rows without a value;
    relationships: rows whose value the parent column does not have.  ``columns`` names the
    columns of every relation, ``rules`` is the small configuration table as a list."""
    def known(rule: dict) -> bool:
        ends = [("table_name", "column_name")] + [("parent_table", "parent_column")] * (rule.get("rule") == "relationships")
        return rule.get("rule") in ("unique", "not_null", "relationships") and all(
            rule.get(column) in columns.get(rule.get(table), []) for table, column in ends
        )

    declared = spark.createDataFrame(
        [(i, known(rule), *[rule.get(c) for c in RULE_COLUMNS]) for i, rule in enumerate(rules)],
        "rule_id int, known boolean, " + ", ".join(f"{c} string" for c in RULE_COLUMNS),
    )
    if counts is None:
        return declared.select(*RULE_COLUMNS, F.lit(None).cast("bigint").alias("violations"), F.lit(False).alias("passed"))
    totals = counts.groupBy("table_name", "column_name", "value").agg(F.sum("n").alias("n"))
    checked = declared.where("known")
    repeated, missing = F.col("value").isNotNull() & (F.col("n") > 1), F.when(F.col("value").isNull(), F.col("n"))
    single = checked.where("rule != 'relationships'").join(totals, ["table_name", "column_name"]).groupBy("rule_id").agg(
        F.when(F.max("rule") == "unique", F.count_if(repeated)).otherwise(F.sum(missing)).alias("violations")
    )
    links = checked.where("rule = 'relationships'")
    parents = links.select("rule_id", F.col("parent_table").alias("table_name"), F.col("parent_column").alias("column_name"))
    orphans = (
        links.select("rule_id", "table_name", "column_name").join(totals.where("value IS NOT NULL"), ["table_name", "column_name"])
        .join(parents.join(totals, ["table_name", "column_name"]).select("rule_id", "value"), ["rule_id", "value"], "left_anti")
        .groupBy("rule_id").agg(F.sum("n").alias("violations"))
    )
    violations = F.when(F.col("known"), F.coalesce("violations", F.lit(0))).cast("bigint")
    return (
        declared.join(single.unionByName(orphans), "rule_id", "left")
        .select(*RULE_COLUMNS, violations.alias("violations"))
        .withColumn("passed", F.coalesce(F.col("violations") == 0, F.lit(False)))
    )


def audit(relations: dict[str, DataFrame], rules: list[dict], spark: SparkSession) -> DataFrame:
    """Violations per rule over ``relations``, however many rules there are from one count of values."""
    columns = {name: df.columns for name, df in relations.items()}
    return judge_counts(value_counts(relations, audited_columns(rules)), columns, rules, spark)


def key_violations(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Duplicate key values, excess rows beyond the first per key, NULL-key rows.

    Key values group as in SQL (NULLs together); one pass of partial counts."""
    has_null = F.exists(F.array(*[F.col(k).isNull() for k in key]), lambda b: b)
    per_key = df.groupBy(*key).agg(F.count("*").alias("n"), F.max(has_null).alias("null_key"))
    return per_key.agg(
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("excess_rows"),
        F.coalesce(F.sum(F.when(F.col("null_key"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(key)).alias("key_columns"),
        "duplicate_keys",
        "excess_rows",
        "null_keys",
    )


def spot_check(reviews: DataFrame, expectations: DataFrame) -> DataFrame:
    """Presence, paragraph count and case-sensitive snippets per expectation."""
    # Only the bodies that are asked for move to the join.
    asked = expectations.select(F.col("url").alias("review_url"))
    bodies = reviews.join(asked, "review_url", "left_semi").select(F.col("review_url").alias("_url"), "body")
    joined = expectations.join(bodies, expectations["url"] == bodies["_url"], "left")
    found = F.col("_url").isNotNull()
    para_found = F.when(found, C.paragraph_count("body"))
    missing = F.when(found, F.filter("snippets", lambda s: ~F.col("body").contains(s))).otherwise(F.col("snippets"))
    return joined.select(
        "url",
        found.alias("found"),
        para_found.alias("paragraphs_found"),
        (found & (F.col("paragraphs").isNull() | (F.col("paragraphs") == para_found))).alias("paragraphs_ok"),
        missing.alias("missing_snippets"),
    ).withColumn(
        "passed",
        F.col("found") & F.coalesce(F.col("paragraphs_ok"), F.lit(False)) & (F.size("missing_snippets") == 0),
    )
