"""Loads written as MySQL statements, for databases that the cluster can't reach itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.schemas import VALUE_COLUMNS, WAREHOUSE_COLUMNS
from quoteflow.sources.jdbc import quote


def _name(identifier: str) -> str:
    return quote(identifier, "jdbc:mysql:")


def text_literal(c: Column) -> Column:
    """Text in single quotes, with quotes and backslashes doubled, as MySQL reads it by default."""
    escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
    return F.coalesce(F.concat(F.lit("'"), escaped, F.lit("'")), F.lit("NULL"))


def date_literal(c: Column) -> Column:
    return F.coalesce(F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd"), F.lit("'")), F.lit("NULL"))


def double_literal(c: Column) -> Column:
    """A number that reads back as the same double; NULL, NaN and infinities are written NULL.

    The exponent makes MySQL read a double: without one it would read a decimal, which has no
    negative zero.
    """
    text = c.cast("string")
    exact = F.when(F.contains(text, F.lit("E")), text).otherwise(F.concat(text, F.lit("E0")))
    return F.when(F.abs(c) < float("inf"), exact).otherwise("NULL")


def load_script(accepted: DataFrame, replaced_days: DataFrame, table: str = "index_history") -> DataFrame:
    """Per replaced (index_code, batch_date): a DELETE, and an INSERT of its accepted rows.

    ``accepted`` holds warehouse rows whose RECORDED_DATE is one of the replaced days. The INSERT is
    NULL for a day without rows. Running each day's two statements, days in any order, gives what
    the load would leave. A day's rows make one statement, so they are gathered in one place.
    """
    values = [text_literal(F.col("index_code")), date_literal(F.col("RECORDED_DATE")), *(double_literal(F.col(c)) for c in VALUE_COLUMNS)]
    line = F.concat(F.lit("("), F.concat_ws(", ", *values), F.lit(")"))
    # Days without rows come in as rows without a line.
    lines = accepted.select("index_code", F.col("RECORDED_DATE").alias("batch_date"), line.alias("line"))
    days = replaced_days.select("index_code", "batch_date").distinct().withColumn("line", F.lit(None).cast("string"))
    grouped = lines.unionByName(days).groupBy("index_code", "batch_date").agg(F.array_sort(F.collect_list("line")).alias("lines"))
    where = F.concat(F.lit(f"{_name('index_code')} = "), text_literal(F.col("index_code")), F.lit(f" AND {_name('RECORDED_DATE')} = "), date_literal(F.col("batch_date")))
    head = f"INSERT INTO {_name(table)} ({', '.join(_name(c) for c in WAREHOUSE_COLUMNS)}) VALUES\n"
    rows = F.size("lines").cast("long")
    return grouped.select(
        "index_code", "batch_date", rows.alias("rows_inserted"),
        F.concat(F.lit(f"DELETE FROM {_name(table)} WHERE "), where).alias("delete_sql"),
        F.when(rows > 0, F.concat(F.lit(head), F.array_join("lines", ",\n"))).alias("insert_sql"))
