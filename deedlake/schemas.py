"""Column names and types of the source extract and of the stored tables.

The French names are preserved because they match the published format and analysts' queries.
"""

from collections.abc import Mapping
from dataclasses import dataclass

SOURCE_COLUMNS = (
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "adresse_numero",
    "adresse_nom_voie",
    "code_postal",
    "nom_commune",
    "code_departement",
    "code_commune",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "longitude",
    "latitude",
)

# The source columns required to analyse a file.
REQUIRED_COLUMNS = (
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "code_postal",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
)

# The exact header name that a published extract must use for its partition column.
DEPARTMENT_HEADER = "Code departement"

MONEY = "decimal(10,2)"
PERIOD_COLUMNS = ("annee", "mois")

ZONE_FIGURES = {
    "prix_m2_moyen": MONEY,
    "prix_m2_median": MONEY,
    "prix_m2_min": MONEY,
    "prix_m2_max": MONEY,
    "nb_transactions": "bigint",
    "surface_moyenne": MONEY,
}

MARKET_FIGURES = (
    "nb_transactions_total",
    "prix_m2_median_paris",
    "prix_m2_moyen_paris",
    "arrdt_plus_cher",
    "arrdt_moins_cher",
    "surface_mediane",
)

TREND_COLUMNS = {
    "arrdt_plus_hausse": "int",
    "arrdt_plus_baisse": "int",
    "variation_max_pct": MONEY,
    "variation_min_pct": MONEY,
    "tendance_moyenne_pct": MONEY,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a name-to-type mapping as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """Schema, unique key and partitioning of a stored table."""

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...]
    partition_by: tuple[str, ...]
    also_not_null: tuple[str, ...] = ()

    @property
    def not_null(self) -> tuple[str, ...]:
        return self.keys + self.also_not_null

    @property
    def values(self) -> tuple[str, ...]:
        """The non-key columns."""
        return tuple(name for name in self.columns if name not in self.keys)


# A month of metrics is a few megabytes at most, so the curated tables are partitioned by year.
ZONE_TABLE = TableSpec(
    name="prix_m2_arrondissement",
    columns={
        "code_postal": "string",
        "arrondissement": "int",
        "annee": "int",
        "mois": "int",
        **ZONE_FIGURES,
        "updated_at": "timestamp_ntz",
    },
    keys=("code_postal", *PERIOD_COLUMNS),
    partition_by=("annee",),
    also_not_null=("arrondissement",),
)

MARKET_TABLE = TableSpec(
    name="stats_marche",
    columns={
        "annee": "int",
        "mois": "int",
        "nb_transactions_total": "bigint",
        "prix_m2_median_paris": MONEY,
        "prix_m2_moyen_paris": MONEY,
        "arrdt_plus_cher": "int",
        "arrdt_moins_cher": "int",
        **TREND_COLUMNS,
        "surface_mediane": MONEY,
        "date_calcul": "timestamp_ntz",
    },
    keys=PERIOD_COLUMNS,
    partition_by=("annee",),
)

TRANSACTION_TABLE = TableSpec(
    name="transactions",
    columns={
        "line_id": "bigint",
        **dict.fromkeys(SOURCE_COLUMNS, "string"),
        "date_mutation": "date",
        "valeur_fonciere": "decimal(15,2)",
        "surface_reelle_bati": MONEY,
        "nombre_pieces_principales": "int",
        "longitude": "decimal(10,6)",
        "latitude": "decimal(10,6)",
        "prix_m2": MONEY,
        "annee_mutation": "int",
        "mois_mutation": "int",
        "created_at": "timestamp_ntz",
    },
    keys=("line_id",),
    partition_by=("annee_mutation",),
)

# Transactions loaded from the raw zone have no ID, so they are stored by source partition.
LANDED_TRANSACTION_TABLE = TableSpec(
    name="landed_transactions",
    columns={**TRANSACTION_TABLE.columns, "annee": "int", "dept": "string"},
    keys=(),
    partition_by=("annee", "dept"),
)

ZONE_HISTORY_TABLE = TableSpec(
    name="zone_history",
    columns={
        **{key: ZONE_TABLE.columns[key] for key in ZONE_TABLE.keys},
        "version": "int",
        **ZONE_FIGURES,
        "record_id": "bigint",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    keys=(*ZONE_TABLE.keys, "version"),
    partition_by=("annee",),
)

COMPACT_TABLE = TableSpec(
    name="compact_lines",
    columns={
        "annee": "int",
        "dept": "string",
        **dict.fromkeys(SOURCE_COLUMNS, "string"),
    },
    keys=(),
    partition_by=("annee", "dept"),
)

BACKFILL_TABLE = TableSpec(
    name="month_end_snapshots",
    columns={
        "code_postal": "string",
        "arrondissement": "int",
        "annee": "int",
        "mois": "int",
        **ZONE_FIGURES,
    },
    keys=("code_postal", *PERIOD_COLUMNS),
    partition_by=PERIOD_COLUMNS,
)

SALE_MONTH_TABLE = TableSpec(
    name="sale_month_figures",
    columns={"code_postal": "string", "annee": "int", "mois": "int", **ZONE_FIGURES},
    keys=("code_postal", *PERIOD_COLUMNS),
    partition_by=("annee",),
)
