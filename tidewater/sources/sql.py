"""SQL databases as sources: table discovery, full and incremental scans.

A database is read through a Spark catalog namespace.  A JDBC connection
string (``jdbc:...`` or the ``postgresql://user:password@host/db`` form) is
registered as a ``JDBCTableCatalog``, so ``SHOW TABLES`` discovers its tables
and filters and column lists are pushed into the database's own queries.  A
``catalog:<catalog>.<namespace>`` string reads tables already in a Spark
catalog (Iceberg, Hive or the session catalog) the same way.

Large tables are read in parallel ranges of a column (:meth:`SqlSource.scan_ranges`),
whose bounds come from approximate quantiles, so each read gets a similar share
of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.incremental import split_bounds

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
# Connection-string schemes and the JDBC subprotocol each maps to.
_SCHEMES = {"postgresql": "postgresql", "postgres": "postgresql", "mysql": "mysql", "mariadb": "mariadb",
            "sqlserver": "sqlserver", "mssql": "sqlserver", "oracle": "oracle"}


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    user: str | None
    password: str | None
    schema: str | None


def jdbc_target(connection_string: str) -> JdbcTarget:
    """Split a connection string into a JDBC URL and credentials (kept out of the URL)."""
    if connection_string.startswith("jdbc:"):
        return JdbcTarget(connection_string, None, None, None)
    parsed = urlparse(connection_string)
    scheme = parsed.scheme.split("+")[0]
    if scheme not in _SCHEMES:
        raise ValueError(f"unsupported database scheme {scheme!r}")
    host = parsed.hostname or ""
    port = f":{parsed.port}" if parsed.port else ""
    url = f"jdbc:{_SCHEMES[scheme]}://{host}{port}{parsed.path}"
    return JdbcTarget(url, unquote(parsed.username) if parsed.username else None,
                      unquote(parsed.password) if parsed.password else None, None)


class SqlSource:
    """One database, seen as a catalog namespace."""

    def __init__(self, spark: SparkSession, namespace: str, jdbc: JdbcTarget | None = None):
        self.spark = spark
        self.namespace = namespace
        self.jdbc = jdbc

    @classmethod
    def connect(cls, spark: SparkSession, connection_string: str, schema: str | None = None) -> "SqlSource":
        if connection_string.startswith("catalog:"):
            return cls(spark, connection_string[len("catalog:"):])
        target = jdbc_target(connection_string)
        name = "src_" + hashlib.sha256(target.url.encode()).hexdigest()[:12]
        prefix = f"spark.sql.catalog.{name}"
        spark.conf.set(prefix, _JDBC_CATALOG)
        spark.conf.set(f"{prefix}.url", target.url)
        if target.user is not None:
            spark.conf.set(f"{prefix}.user", target.user)
        if target.password is not None:
            spark.conf.set(f"{prefix}.password", target.password)
        return cls(spark, f"{name}.{schema}" if schema else name, target)

    def _quoted(self, table: str) -> str:
        parts = self.namespace.split(".") + [table]
        return ".".join(f"`{p}`" for p in parts)

    def table_names(self) -> list[str]:
        """Every table the database holds (names as the database reports them)."""
        rows = self.spark.sql(f"SHOW TABLES IN {'.'.join(f'`{p}`' for p in self.namespace.split('.'))}")
        return [r["tableName"] for r in rows.select("tableName").collect()]

    def primary_key(self, table: str) -> list[str]:
        """The table's key columns in key order, empty if it has none.

        JDBC databases report it in their metadata; catalog tables name it in the
        property ``primary_key``, separated by commas.
        """
        if self.jdbc is None:
            rows = self.spark.sql(f"SHOW TBLPROPERTIES {self._quoted(table)}").filter("key = 'primary_key'").collect()
            return [c.strip() for r in rows for c in r["value"].split(",") if c.strip()]
        jvm = self.spark.sparkContext._jvm
        login = jvm.java.util.Properties()
        for name, value in (("user", self.jdbc.user), ("password", self.jdbc.password)):
            if value is not None:
                login.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.jdbc.url, login)
        try:
            schema = self.namespace.split(".", 1)[1] if "." in self.namespace else None
            found, columns = connection.getMetaData().getPrimaryKeys(None, schema, table), {}
            while found.next():
                columns[found.getShort("KEY_SEQ")] = found.getString("COLUMN_NAME")
            return [columns[k] for k in sorted(columns)]
        finally:
            connection.close()

    def scan(self, table: str) -> DataFrame:
        """The whole table, lazily; filters and projections applied later are pushed down."""
        return self.spark.table(self._quoted(table))

    def range_bounds(self, table: str, column: str, reads: int = 16) -> list:
        """Values of ``column`` that divide the table into ``reads`` ranges of similar size; only that column is read."""
        bounds = split_bounds(self.scan(table).select(column), column, reads).orderBy("split").collect()
        return sorted({b["lower"] for b in bounds[1:]})

    def scan_ranges(self, table: str, column: str, bounds: Sequence, part: str | None = None) -> DataFrame:
        """The whole table through one read per range, side by side, each asking the database for its own rows.

        The outer ranges are open and a last read takes the rows without a value,
        so rows that arrived since the bounds were chosen are read once, too.
        ``part`` names a column for the number of the read.
        """
        at, reads = F.col(f"`{column}`"), []
        for low, high in zip([None, *bounds], [*bounds, None]):
            inside = [at >= F.lit(low)] * (low is not None) + [at < F.lit(high)] * (high is not None)
            reads.append(reduce(Column.__and__, inside, at.isNotNull()))
        scans = [self.scan(table).filter(condition) for condition in [*reads, at.isNull()]]
        if part:
            scans = [scan.withColumn(part, F.lit(number)) for number, scan in enumerate(scans)]
        return reduce(DataFrame.unionAll, scans)
