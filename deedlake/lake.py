"""Directory layout of the data lake."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deedlake.functions.periods import period_columns
from deedlake.market import Period
from deedlake.schemas import (
    LANDED_TRANSACTION_TABLE,
    MARKET_TABLE,
    PERIOD_COLUMNS,
    TRANSACTION_TABLE,
    ZONE_HISTORY_TABLE,
    ZONE_TABLE,
    TableSpec,
)
from deedlake.sources.database import Database, DatabaseTable
from deedlake.sources.raw_zone import RawZone
from deedlake.sources.scratch import observe_metrics, create_scratch_folder
from deedlake.sources.storage import Folder
from deedlake.sources.stored import StoredTable, partition_overwrite_writer

log = logging.getLogger(__name__)


class Lake:
    """Access to all job outputs under a single root in shared storage.

    ``raw/`` holds landed text files, ``curated/`` the tables, ``reports/`` the text reports,
    ``audit/`` what each run read or rejected, and ``runs/`` and ``streams/`` the progress state.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: Database | None = None,
    ):
        """Open the lake at ``root``, or create a temporary one for the application's lifetime.

        If ``database`` is given, the zone and market tables are stored there, not in ``curated/``.
        """
        self.spark = spark
        self.root = (
            create_scratch_folder(spark, "lake")
            if root is None
            else Folder(spark, root)
        )
        self.database = database
        self.raw = RawZone(self.root / "raw")
        self.zones, self.market = (
            DatabaseTable(spark, database, spec) if database else self.table(spec)
            for spec in (ZONE_TABLE, MARKET_TABLE)
        )

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self.root / "curated", spec)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL query against the current state of the tables.

        The available views are ``prix_m2_arrondissement``, ``stats_marche``, ``zone_history`` and
        ``transactions``. Transactions from the raw zone include ``raw_annee`` and ``raw_dept``.
        """
        for table in (self.zones, self.market, self.table(ZONE_HISTORY_TABLE)):
            table.read().createOrReplaceTempView(table.spec.name)
        renames = {
            name: f"raw_{name}" for name in LANDED_TRANSACTION_TABLE.partition_by
        }
        landed = self.table(LANDED_TRANSACTION_TABLE).read().withColumnsRenamed(renames)
        combined = (
            self.table(TRANSACTION_TABLE)
            .read()
            .unionByName(landed, allowMissingColumns=True)
        )
        combined.createOrReplaceTempView(TRANSACTION_TABLE.name)
        return self.spark.sql(statement)

    def write_report(self, name: str, period: Period, report: DataFrame) -> None:
        """Write a single-row report as a text file, overwriting the period's partition."""
        with_period = report.withColumns(period_columns(period))
        partition_overwrite_writer(with_period, PERIOD_COLUMNS).text(
            (self.root / "reports" / name).path
        )

    def read_report(self, name: str, period: Period) -> str:
        folder = (
            self.root / "reports" / name / f"annee={period.year}/mois={period.month}"
        )
        return self.spark.read.text(folder.path, wholetext=True).head().value

    def write_audit(
        self, name: str, run_id: datetime | str, df: DataFrame
    ) -> DataFrame:
        """Overwrite the run's audit records with ``df``, even if it is empty, and read them back."""
        run_label = (
            f"{run_id:%Y%m%dT%H%M%S}" if isinstance(run_id, datetime) else run_id
        )
        path = (self.root / "audit" / name / f"run={run_label}").path
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def record_sources(
        self, name: str, run_id: datetime | str, sources: DataFrame
    ) -> None:
        """Write an audit record per source. Any ``status`` other than 'ok' is a rejection reason."""
        sources, observation = observe_metrics(
            sources, n_aside="count_if(status <> 'ok')"
        )
        self.write_audit(name, run_id, sources)
        if n_rejected := observation.get["n_aside"]:
            log.warning("Set aside %d source(s); see audit/%s.", n_rejected, name)
