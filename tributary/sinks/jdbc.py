"""Keyed upserts into a JDBC table.

Rows are first reduced to one per key by the caller (for example the last
arrival per user), written to a staging table with Spark's JDBC writer in
batches, and merged into the target with one ``MERGE`` statement, so
replaying a batch leaves the target unchanged.  For databases without
``MERGE``, ``statement="replace"`` issues ``REPLACE INTO`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _execute(spark: SparkSession, url: str, sql: str, properties: dict[str, str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(sql)
        stmt.close()
    finally:
        conn.close()


def merge_sql(
    target: str, staging: str, key: str, columns: list[str], casts: dict[str, str] | None = None
) -> str:
    """``MERGE`` from the staging table, whose columns Spark created quoted."""
    casts = casts or {}

    def src(c: str) -> str:
        ref = f's."{c}"'
        return f"CAST({ref} AS {casts[c]})" if c in casts else ref

    others = [c for c in columns if c != key]
    sets = ", ".join(f"{c} = {src(c)}" for c in others)
    cols = ", ".join(columns)
    vals = ", ".join(src(c) for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON t.{key} = {src(key)} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def replace_sql(target: str, staging: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"REPLACE INTO {target} ({cols}) SELECT {cols} FROM {staging}"


def upsert(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str,
    key: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    statement: str = "merge",
    casts: dict[str, str] | None = None,
) -> None:
    """Upsert ``rows`` (one per ``key``) into ``table``.

    ``casts`` maps columns to the SQL types the target declares; strings are
    staged with the database's default text type (which accepts nulls) and
    cast in the merge.
    """
    properties = dict(properties or {})
    staging = f"{table}_staging"
    rows.write.mode("overwrite").option("batchsize", batch_size).jdbc(url, staging, properties=properties)
    columns = rows.columns
    if statement == "merge":
        sql = merge_sql(table, staging, key, columns, casts)
    else:
        sql = replace_sql(table, staging, columns)
    _execute(spark, url, sql, properties)


def create_table(spark: SparkSession, url: str, ddl: str, properties: dict[str, str] | None = None) -> None:
    _execute(spark, url, ddl, dict(properties or {}))
