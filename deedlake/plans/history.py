"""SCD Type 2 history of the zone table: each version of a row's metrics and its validity interval."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.functions.literals import timestamp_ntz_literal
from deedlake.lake import Lake
from deedlake.market import DEFAULT_RUN_TIME
from deedlake.operators import zone_records
from deedlake.operators.joins import lookup_join
from deedlake.operators.versions import build_versions
from deedlake.plans.load import quarantine_records
from deedlake.schemas import ZONE_FIGURES, ZONE_HISTORY_TABLE, ZONE_TABLE, TableSpec
from deedlake.session import run_concurrently
from deedlake.sources.inputs import read_table

_KEYS = ZONE_TABLE.keys

# Stores every state, including those that created no new version, because a late-arriving record
# can fall between two identical states.
_STATES_TABLE = TableSpec(
    name="zone_states",
    columns={
        **{key: ZONE_TABLE.columns[key] for key in _KEYS},
        "is_record": "boolean",
        "record_id": "bigint",
        "produced_at": "timestamp_ntz",
        **ZONE_FIGURES,
    },
    keys=(*_KEYS, "is_record", "record_id"),
    partition_by=ZONE_TABLE.partition_by,
)


def update_zone_history(
    lake: Lake, records: DataFrame, initial_rows: DataFrame | None = None
) -> None:
    """Ingest a batch of zone records and rebuild the versions of the affected keys.

    ``initial_rows`` are zone rows that predate all records. Batches may be replayed or arrive
    out of order.
    """
    states = zone_records.conform_records(records).withColumn("is_record", F.lit(True))
    if initial_rows is not None:
        initial_states = initial_rows.withColumns(
            {"is_record": F.lit(False), "record_id": F.lit(0)}
        )
        states = states.unionByName(initial_states, allowMissingColumns=True)
    states_table = lake.table(_STATES_TABLE)
    affected_keys = states.select(*_KEYS).distinct()
    states_table.upsert(
        states.select(*_STATES_TABLE.columns).dropDuplicates(list(_STATES_TABLE.keys))
    )

    affected_states = lookup_join(states_table.read(), affected_keys, _KEYS).selectExpr(
        *_KEYS,
        "struct(is_record, produced_at, record_id) AS turn",
        f"struct({', '.join(ZONE_FIGURES)}) AS value",
    )
    versions = build_versions(affected_states, _KEYS).selectExpr(
        *_KEYS,
        "version",
        "value.*",
        "IF(turn.is_record, turn.record_id, NULL) AS record_id",
        "turn.produced_at AS valid_from",
        "next_turn.produced_at AS valid_to",
    )
    lake.table(ZONE_HISTORY_TABLE).replace_groups(versions, affected_keys)


def read_zones_as_of(lake: Lake, as_of: datetime) -> DataFrame:
    """Return each key's version valid at ``as_of``, omitting keys that had no version yet."""
    has_started = F.isnull("valid_from") | (
        F.col("valid_from") <= timestamp_ntz_literal(as_of)
    )
    not_expired = F.isnull("valid_to") | (
        F.col("valid_to") > timestamp_ntz_literal(as_of)
    )
    return lake.table(ZONE_HISTORY_TABLE).read().filter(has_started & not_expired)


def zone_version_history(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Store and return the history of metrics that upserts overwrite, for auditing past reports."""
    lake = Lake(spark, lake_dir)
    records = read_table(spark, data_dir, "zone_batches")
    run_concurrently(
        spark,
        lambda: update_zone_history(
            lake, records, read_table(spark, data_dir, "zone_snapshots")
        ),
        lambda: quarantine_records(lake, records, run_time),
    )
    return lake.table(ZONE_HISTORY_TABLE).read()
