"""Access a native Spark database, or a schema in a configured JDBC catalog, through the Spark catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import prepare_session


def quoted(name: str) -> str:
    """Quote a table or column name as a Spark SQL identifier."""
    return f"`{name.replace('`', '``')}`"


@dataclass(frozen=True)
class Database:
    """A database with the column names of each of its tables. ``name`` may be catalog-qualified."""

    spark: SparkSession
    name: str
    columns: dict[str, list[str]]

    @classmethod
    def discover(cls, spark: SparkSession, name: str) -> Database:
        """Load table and column names from the catalog, excluding temporary views."""
        prepare_session(spark)
        tables = sorted(
            table.name
            for table in spark.catalog.listTables(name)
            if not table.isTemporary
        )
        columns_by_table = {
            table: spark.catalog.listColumns(f"{name}.{quoted(table)}")
            for table in tables
        }
        return cls(
            spark,
            name,
            {
                table: [column.name for column in columns]
                for table, columns in columns_by_table.items()
            },
        )

    def query(self, sql: str) -> DataFrame:
        """Run a query that uses unqualified table names, without changing the session's current database."""
        ctes = ", ".join(
            f"{name} AS (TABLE {self.name}.{name})"
            for name in map(quoted, self.columns)
        )
        return self.spark.sql(
            f"WITH {ctes} (\n{sql.strip().rstrip(';')}\n)" if ctes else sql
        )
