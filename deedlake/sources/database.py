"""Read and write relational database tables over JDBC."""

import logging
import uuid
from collections.abc import Collection, Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.errors import DeedlakeError
from deedlake.operators.merge import merge
from deedlake.schemas import PERIOD_COLUMNS, TableSpec
from deedlake.sources.scratch import checkpoint_with_count
from deedlake.sources.stored import validate_batch, empty_table

log = logging.getLogger(__name__)

_SQL_TYPES = {"int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def _column_definitions(spec: TableSpec, varchar_length: int) -> str:
    sql_types = {**_SQL_TYPES, "string": f"VARCHAR({varchar_length})"}
    return ", ".join(
        f"{name} {sql_types.get(dtype, dtype.upper())}{' NOT NULL' if name in spec.not_null else ''}"
        for name, dtype in spec.columns.items()
    )


def _execute_in_transaction(connection, *statements: str) -> None:
    """Execute ``statements`` atomically, rolling back on failure."""
    connection.setAutoCommit(False)
    try:
        with closing(connection.createStatement()) as cursor:
            for statement in statements:
                cursor.executeUpdate(statement)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.setAutoCommit(True)


def _has_table(connection, name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    with closing(
        metadata.getTables(None, connection.getSchema(), stored_name, None)
    ) as result_set:
        return result_set.next()


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` are Spark's connection properties, such as ``user``.

    The JDBC driver must be on the classpath of both the Spark driver and the executors.
    ``text_width`` is the VARCHAR length of newly created string columns. Longer values fail the
    load and are never truncated.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    text_width: int = 255

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an empty, embedded in-memory Derby database. No network port is opened."""
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise DeedlakeError(
                "Executors cannot reach an in-process database; pass a Database."
            )
        java_system = getattr(spark._jvm, "java.lang.System")
        java_system.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(
            f"jdbc:derby:memory:deedlake_{uuid.uuid4().hex};create=true",
            max_connections=4,
        )

    def upsert(self, df: DataFrame, spec: TableSpec) -> int:
        """Upsert ``df`` by key, creating the table if needed, and return the input row count.

        The database is the bottleneck, so unchanged rows are filtered out in Spark first.
        """
        df, n_rows, _ = validate_batch(df, spec)
        existing = self.read_periods_of(df, spec).select(*df.columns)
        n_changed = self.replace(df.exceptAll(existing), spec)
        log.info(
            "Published %d row(s) to %s, %d of them changed.",
            n_rows,
            spec.name,
            n_changed,
        )
        return n_rows

    def replace(self, df: DataFrame, spec: TableSpec) -> int:
        """Write ``df``, replacing rows by key, and return its row count. Keys must be unique."""
        df, n_rows = checkpoint_with_count(df)
        with self._connect(df.sparkSession) as connection:
            if not _has_table(connection, spec.name):
                columns = _column_definitions(spec, self.text_width)
                primary_key = ", ".join(spec.keys)
                _execute_in_transaction(
                    connection,
                    f"CREATE TABLE {spec.name} ({columns}, PRIMARY KEY ({primary_key}))",
                    f"CREATE INDEX {spec.name}_period ON {spec.name} (mois, annee)",
                )
            if n_rows:
                self._load(connection, df, spec)
        return n_rows

    def _load(self, connection, df: DataFrame, spec: TableSpec) -> None:
        """Write to a staging table from the executors, then merge it in a single transaction.

        Readers never see a partial load, and rows staged twice by task retries are deduplicated.
        """
        target = spec.name
        staging = f"staging_{uuid.uuid4().hex}"
        columns = ", ".join(spec.columns)
        join_condition = " AND ".join(
            f"{staging}.{key} = {target}.{key}" for key in spec.keys
        )
        column_ddl = _column_definitions(spec, self.text_width)
        _execute_in_transaction(connection, f"CREATE TABLE {staging} ({column_ddl})")
        try:
            writer = df.write.option("numPartitions", self.max_connections)
            writer.jdbc(self.url, staging, "append", dict(self.properties))
            _execute_in_transaction(
                connection,
                f"CREATE INDEX {staging}_key ON {staging} ({', '.join(spec.keys)})",
                f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {join_condition})",
                f"INSERT INTO {target} ({columns}) SELECT DISTINCT {columns} FROM {staging}",
            )
        finally:
            _execute_in_transaction(connection, f"DROP TABLE {staging}")

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read a table in parallel, partitioned by month, and cast it to the schema in ``spec``.

        Returns an empty DataFrame if the table is missing. Filters are pushed down to the database.
        """
        with self._connect(spark) as connection:
            if not _has_table(connection, spec.name):
                return empty_table(spark, spec)
        df = spark.read.option("preferTimestampNTZ", "true").jdbc(
            self.url,
            spec.name,
            column="mois",
            lowerBound=1,
            upperBound=13,
            numPartitions=min(self.max_connections, 12),
            properties={"fetchsize": "10000", **self.properties},
        )
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in spec.columns.items()
            )
        )

    def read_periods_of(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Read the stored rows whose year and month each occur in ``df``."""
        period_values = df.agg(*map(F.collect_set, PERIOD_COLUMNS)).head()
        year_filter, month_filter = (
            F.col(name).isin(values)
            for name, values in zip(PERIOD_COLUMNS, period_values, strict=True)
        )
        return self.read(df.sparkSession, spec).filter(year_filter & month_filter)

    def _connect(self, spark: SparkSession) -> closing:
        jdbc_properties = getattr(spark._jvm, "java.util.Properties")()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        driver_manager = getattr(spark._jvm, "java.sql.DriverManager")
        return closing(driver_manager.getConnection(self.url, jdbc_properties))


@dataclass(frozen=True)
class DatabaseTable:
    """A ``Database`` table with the same upsert and update interface as ``StoredTable``.

    A write reads only the periods in its batch and modifies only rows with the batch's keys.
    """

    spark: SparkSession
    database: Database
    spec: TableSpec

    def read(self) -> DataFrame:
        return self.database.read(self.spark, self.spec)

    def adopt(self, snapshot: DataFrame) -> None:
        """Seed the table from an exported snapshot, leaving existing keys unchanged."""
        self.database.upsert(
            snapshot.join(self.read(), list(self.spec.keys), "left_anti"), self.spec
        )

    def upsert(
        self, batch: DataFrame, update_columns: Collection[str] | None = None
    ) -> int:
        """Insert rows with new keys and set ``update_columns`` on existing rows.

        By default, all non-key columns in the batch are updated.
        """
        return self._merge(batch, update_columns, insert=True)

    def update(self, batch: DataFrame) -> None:
        """Update the batch's columns in rows with matching keys, without inserting new rows."""
        self._merge(batch, None, insert=False)

    def _merge(
        self, batch: DataFrame, update_columns: Collection[str] | None, *, insert: bool
    ) -> int:
        keys = list(self.spec.keys)
        batch, n_rows, _ = validate_batch(batch, self.spec)
        if update_columns is None:
            update_columns = set(batch.columns) - set(keys)
        existing = self.database.read_periods_of(batch, self.spec).join(
            batch, keys, "left_semi"
        )
        self.database.replace(
            merge(existing, batch, keys, update_columns, insert=insert), self.spec
        )
        return n_rows
