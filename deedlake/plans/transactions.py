"""Load the typed transaction table from source batches or the raw zone, and query it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deedlake.lake import Lake
from deedlake.market import DEFAULT_RUN_TIME
from deedlake.operators.sales import cast_to_transactions
from deedlake.plans.load import seed_market_table, seed_zone_table
from deedlake.plans.upkeep import mirror_raw_files
from deedlake.schemas import LANDED_TRANSACTION_TABLE, TRANSACTION_TABLE
from deedlake.session import run_concurrently
from deedlake.sources.inputs import read_lines, read_raw_files
from deedlake.sources.raw_zone import PARTITION_COLUMNS

# Pre-aggregate lines by price (to the cent), then derive the median from the cumulative count. This
# bounds each town's window partition by its price range, regardless of its line count.
TOWN_PRICES_SQL = """
    WITH prices AS (
        SELECT nvl(t.code_postal, '') AS code_postal,
               nvl(nom_commune, '') AS nom_commune,
               nvl(type_local, '') AS type_local,
               nvl(annee_mutation, 0) AS annee_mutation,
               prix_m2,
               count(*) AS n_lines,
               count(prix_m2) AS n_priced,
               count_if(prix_m2 > z.prix_m2_median) AS n_above_zone,
               count_if(prix_m2 > m.prix_m2_median_paris) AS n_above_paris
        FROM transactions t
        LEFT JOIN prix_m2_arrondissement z
            ON z.code_postal = t.code_postal AND z.annee = annee_mutation AND z.mois = mois_mutation
        LEFT JOIN stats_marche m ON m.annee = annee_mutation AND m.mois = mois_mutation
        GROUP BY ALL
    ),
    ranked AS (
        SELECT *, sum(n_priced) OVER by_price AS n_through, sum(n_priced) OVER town AS n_all
        FROM prices
        WINDOW town AS (PARTITION BY code_postal, nom_commune, type_local, annee_mutation),
            by_price AS (
                PARTITION BY code_postal, nom_commune, type_local, annee_mutation ORDER BY prix_m2
            )
    )
    SELECT code_postal, nom_commune, type_local, annee_mutation,
           sum(n_lines) AS n_lines,
           sum(n_priced) AS n_priced,
           double(min(prix_m2) FILTER (WHERE 2 * n_through >= n_all)
                  + min(prix_m2) FILTER (WHERE 2 * n_through > n_all)) / 2 AS median_prix_m2,
           sum(n_above_zone) AS n_above_zone,
           sum(n_above_paris) AS n_above_paris
    FROM ranked
    GROUP BY ALL
"""


def load_raw_transactions(lake: Lake, files: DataFrame, run_time: datetime) -> None:
    """Load all lines of the valid data files as transactions, overwriting their partitions."""

    def cast_lines(lines: DataFrame) -> DataFrame:
        return cast_to_transactions(lines, keep=PARTITION_COLUMNS)

    mirror_raw_files(lake, files, LANDED_TRANSACTION_TABLE, run_time, cast_lines)


def load_typed_transactions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge a batch of source lines into the typed transaction table on ``line_id``.

    The input is roughly sorted by date, so the initial load writes few files per task without a
    shuffle.
    """
    table = Lake(spark, lake_dir).table(TRANSACTION_TABLE)
    lines = read_lines(spark, data_dir)
    table.replace_groups(
        cast_to_transactions(lines), lines.select("line_id"), rebalance=False
    )
    return table.read()


def raw_zone_to_sql(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load raw zone transactions and compare prices with stored medians by town, type and year."""
    lake = Lake(spark, lake_dir)
    run_concurrently(
        spark,
        lambda: load_raw_transactions(lake, read_raw_files(spark, data_dir), run_time),
        lambda: seed_zone_table(lake, data_dir),
        lambda: seed_market_table(lake, data_dir),
    )
    return lake.sql(TOWN_PRICES_SQL)
