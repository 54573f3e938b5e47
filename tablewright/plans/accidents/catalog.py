"""Database catalog profiling: table discovery and join statistics on shared columns."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.operators.joins import union_all
from tablewright.plans.accidents.extract import PREVIEW_ROWS
from tablewright.sources.database import Database, quoted
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import literal_table

JOIN_STATS_SCHEMA = (
    "table_name string, other_table string, link_columns array<string>, n_columns int, "
    "n_rows bigint, n_keys bigint, unmatched_rows bigint, joined_rows bigint"
)
# Pre-aggregate row counts per key so that a hot key does not cause a row explosion in the join.
JOIN_STATS_SQL = """
    SELECT coalesce(sum(own.n), 0) AS n_rows,
        count(*) AS n_keys,
        coalesce(sum(own.n) FILTER (WHERE other.n IS NULL), 0) AS unmatched_rows,
        coalesce(sum(own.n * other.n), 0) AS joined_rows
    FROM (SELECT struct({link}) AS link, count(*) AS n FROM {table} GROUP BY 1) own
    LEFT JOIN (SELECT struct({link}) AS link, count(*) AS n FROM {other} WHERE {filled} GROUP BY 1) other
        ON own.link = other.link
"""


def _profile_join(database: Database, table: str, other_table: str) -> DataFrame:
    shared_columns = sorted(
        set(database.columns[table]) & set(database.columns[other_table])
    )
    join_keys = list(map(quoted, shared_columns)) or ["true"]
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in join_keys)
    sql = JOIN_STATS_SQL.format(
        table=quoted(table),
        other=quoted(other_table),
        link=", ".join(join_keys),
        filled=not_null_filter,
    )
    return database.query(sql).select(
        F.lit(table).alias("table_name"),
        F.lit(other_table).alias("other_table"),
        F.lit(shared_columns).cast("array<string>").alias("link_columns"),
        F.lit(len(database.columns[table])).alias("n_columns"),
        "*",
    )


@job
def catalog_links(
    spark: SparkSession, database: str, out_dir: str | None = None
) -> DataFrame:
    """Compute join statistics for each ordered pair of tables, using all shared columns as the join key.

    Null keys never match, and tables with no shared columns are treated as a cross join. Also writes reports
    with the table names, their columns and a five-row preview of each table.
    """
    store = VersionedStore(spark, out_dir)
    db = Database.discover(spark, database)
    store.report(
        "database_tables",
        [{"table": table, "columns": columns} for table, columns in db.columns.items()],
    )
    for table in db.columns:
        store.report(
            f"{table}_preview",
            db.query(f"SELECT * FROM {quoted(table)} LIMIT {PREVIEW_ROWS}"),
        )
    join_stats = (
        _profile_join(db, table, other_table)
        for table, other_table in permutations(db.columns, 2)
    )
    return union_all([literal_table(spark, [], JOIN_STATS_SCHEMA), *join_stats])


@job
def query_database(spark: SparkSession, database: str, sql: str) -> DataFrame:
    """Run a SQL query that references the database's tables by name."""
    return Database.discover(spark, database).query(sql)
