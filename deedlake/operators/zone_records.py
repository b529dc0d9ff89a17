"""Conform, validate and audit the zone records that runs pass to the load step.

A retry resends a record with the same ``record_id``. Records are applied in order of
``produced_at``, then ``record_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.functions.money import try_cents
from deedlake.operators.ordering import with_running_total
from deedlake.schemas import MONEY, ZONE_FIGURES, ZONE_TABLE

_KEYS = ZONE_TABLE.keys
_AMOUNT_COLUMNS = [name for name, dtype in ZONE_FIGURES.items() if dtype == MONEY]
_ZERO_IF_NULL = ("arrondissement", "annee", "mois", "nb_transactions")

# Stored amounts have ten digits, including cents. NaN is stored as null, so it never overflows.
_LARGEST_AMOUNT = (
    f"greatest({', '.join(f'abs(nanvl({name}, NULL))' for name in _AMOUNT_COLUMNS)}, 0)"
)
_IS_OVERSIZED = f"rint({_LARGEST_AMOUNT} * 100) >= 1e10"
_REJECTION_REASON = f"CASE WHEN code_postal IS NULL THEN 'no_postal_code' WHEN {_IS_OVERSIZED} THEN 'oversized' END"


def conform_records(records: DataFrame) -> DataFrame:
    """Return valid records with the zone table's types and defaults. Duplicates are kept."""
    return records.filter(f"{_REJECTION_REASON} IS NULL").withColumns(
        {
            **{name: F.expr(f"coalesce({name}, 0)") for name in _ZERO_IF_NULL},
            **{name: try_cents(name) for name in _AMOUNT_COLUMNS},
        }
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return invalid records unchanged, with a rejection ``reason``. Duplicates are kept."""
    return records.selectExpr("*", f"{_REJECTION_REASON} AS reason").filter(
        "reason IS NOT NULL"
    )


def get_earliest_and_latest(records: DataFrame) -> DataFrame:
    """Return each key's ``earliest`` and ``latest`` valid record.

    Both are structs that sort in load order.
    """
    order_columns = "produced_at, record_id"
    return (
        conform_records(records)
        .groupBy(*_KEYS)
        .agg(
            F.expr(f"min(struct({order_columns}, arrondissement)) AS earliest"),
            F.expr(
                f"max(struct({order_columns}, {', '.join(ZONE_FIGURES)})) AS latest"
            ),
        )
    )


def to_zone_rows(
    earliest_and_latest: DataFrame, district_expr: str = "earliest.arrondissement"
) -> DataFrame:
    """Build zone rows from the output of ``get_earliest_and_latest``.

    Metrics come from the latest record and, by default, the district from the earliest.
    """
    return earliest_and_latest.selectExpr(
        *_KEYS,
        f"{district_expr} AS arrondissement",
        *(f"latest.{name}" for name in ZONE_FIGURES),
        "latest.produced_at AS updated_at",
    )


def collapse_upserts(records: DataFrame) -> DataFrame:
    """Return one zone row per key, equivalent to upserting each valid record in order."""
    return to_zone_rows(get_earliest_and_latest(records))


def count_constraint_violations(records: DataFrame) -> DataFrame:
    """Count violations of the zone table's key and precision constraints per run."""
    has_null = " OR ".join(f"{name} IS NULL" for name in ZONE_TABLE.not_null)
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in _KEYS)
    per_record = records.groupBy(
        "run_id",
        *_KEYS,
        "record_id",
        F.expr(f"{has_null} AS has_null"),
        F.expr(f"{_IS_OVERSIZED} AS is_oversized"),
    ).agg(F.expr("count(*) - 1 AS n_resent"))
    per_key = per_record.groupBy("run_id", *_KEYS).agg(
        F.expr("count(*) AS n_sharing"),
        F.expr("sum(n_resent) AS n_resent"),
        F.expr("count_if(has_null) AS n_null_keys"),
        F.expr("count_if(is_oversized) AS n_oversized"),
    )
    return (
        per_key.groupBy("run_id")
        .agg(
            F.expr("sum(n_sharing) AS n_records"),
            F.expr("sum(n_resent) AS n_resent"),
            F.expr("sum(n_null_keys) AS n_null_keys"),
            F.expr(f"count_if(n_sharing > 1 AND {keys_not_null}) AS n_repeated_keys"),
            F.expr("sum(n_oversized) AS n_oversized"),
        )
        .selectExpr("*", "n_null_keys + n_repeated_keys + n_oversized = 0 AS is_clean")
    )


def compute_load_stats(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each run's rejected, inserted and updated records, and the table rows after it ends.

    A record is an insert if it is the first valid one for a key not yet in the table. The table's
    row count at any point is therefore its existing count plus a running total of those inserts.
    """
    inserts = (
        conform_records(records)
        .groupBy(*_KEYS)
        .agg(F.expr("min(struct(produced_at, record_id, run_id)) AS earliest"))
        .join(zones, list(_KEYS), "left_anti")
        .selectExpr("earliest.*", "1 AS added")
    )
    distinct_records = records.selectExpr(
        "produced_at", "record_id", "run_id", f"{_REJECTION_REASON} IS NULL AS loadable"
    ).distinct()
    run_stats = (
        distinct_records.unionByName(inserts, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.expr("max(struct(produced_at, record_id)) AS latest"),
            F.expr("count_if(NOT loadable) AS n_rejected"),
            F.expr("count_if(loadable) AS n_processed"),
            F.expr("count(added) AS n_inserted"),
        )
        .selectExpr(
            "latest.*",
            "run_id",
            "n_rejected",
            "n_processed",
            "n_inserted",
            "0 AS added",
        )
    )
    timeline = run_stats.unionByName(inserts, allowMissingColumns=True)
    return (
        with_running_total(
            timeline, ["produced_at", "record_id"], "added", "added_so_far"
        )
        .filter("added = 0")
        .selectExpr(
            "run_id",
            "n_rejected",
            "n_processed",
            "n_inserted",
            "n_processed - n_inserted AS n_updated",
            f"{zones.count()}L + added_so_far AS table_rows",
        )
    )
