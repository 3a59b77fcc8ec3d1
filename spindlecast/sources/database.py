"""JDBC access to a relational database. Executors read and write the rows; the driver only runs SQL statements."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from spindlecast.errors import SpindlecastError

URL_SETTING = "spark.spindlecast.database.url"


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `options` holds Spark JDBC source options, such as `user` and `password`."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a raw JDBC connection. The JDBC driver jar must be passed to both `--driver-class-path` and `--jars`."""
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection

    def table_names(self) -> set[str]:
        """Return the lowercased names of the tables in the connection's schema."""
        with self._connection() as connection:
            tables = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            names = set()
            while tables.next():
                names.add(tables.getString("TABLE_NAME").lower())
            return names

    def transact(self, statements: Iterable[str]) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows using at most `connections` parallel connections. Task retries may insert duplicates."""
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, table, mode="append", properties=dict(self.options))

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally range-partitioned on the integer column `split_by` for parallel reads."""
        reader = self.spark.read.format("jdbc").options(
            **self.options, url=self.url, preferTimestampNTZ=True
        )
        if split_by:
            lower, upper = self.read(
                f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {table}) b"
            ).first()
            if lower is not None:
                partition_options = {
                    "lowerBound": lower,
                    "upperBound": upper,
                    "numPartitions": self.connections,
                }
                reader = reader.options(partitionColumn=split_by, **partition_options)
        df = reader.load(dbtable=table)
        return df.toDF(*(name.lower() for name in df.columns))


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured by the session's `URL_SETTING`.

    If it is unset, a local-mode session gets a new in-memory Derby database embedded in its JVM. That database is not
    visible to other processes and lasts only as long as the session.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(spark, url)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise SpindlecastError(
            f"set {URL_SETTING} to a JDBC URL that every executor can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(spark, f"jdbc:derby:memory:results-{uuid.uuid4().hex};create=true")
