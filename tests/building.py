"""Builders for small test inputs. All sales, addresses and URLs in the tests are synthetic."""

import csv
import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from deedlake.schemas import SOURCE_COLUMNS
from deedlake.sources.inputs import INPUT_SCHEMAS

RUN_TIME = datetime(2026, 1, 15, 6, 0)

# Maps each normalised column name to its raw name in a published header.
HEADER = {name: name.replace("_", " ").capitalize() for name in SOURCE_COLUMNS}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def line(line_id: int = 0, **changes) -> dict:
    """Build a source line for a Paris sale at 10,000 euros per m², overridden by ``changes``."""
    return {
        "line_id": line_id,
        "date_mutation": "05/01/2025",
        "nature_mutation": "Vente",
        "valeur_fonciere": "500000,00",
        "adresse_numero": "1",
        "adresse_nom_voie": "RUE DES ESSAIS",
        "code_postal": "75001",
        "nom_commune": "Exempleville",
        "code_departement": "75",
        "code_commune": "101",
        "type_local": "Appartement",
        "surface_reelle_bati": "50",
        "nombre_pieces_principales": "2",
        "longitude": "2.340000",
        "latitude": "48.860000",
        "created_at": datetime(2025, 2, 3, 4, 5),
        **changes,
    }


def make_sale(postal_code: str | None, price: str, area: str, **changes) -> dict:
    return line(
        code_postal=postal_code,
        valeur_fonciere=price,
        surface_reelle_bati=area,
        **changes,
    )


def make_zone_row(
    postal_code: str, year: int, month: int, median: str | None, **changes
) -> dict:
    """Build a row of the zone table."""
    return {
        "code_postal": postal_code,
        "arrondissement": int(postal_code[-2:]),
        "annee": year,
        "mois": month,
        "prix_m2_median": None if median is None else Decimal(median),
        **changes,
    }


def make_zone_record(record_id: int, day: int, median: float | None, **changes) -> dict:
    """Build a zone record for January 2026, produced on the given ``day`` of that month."""
    metadata = {
        "record_id": record_id,
        "run_id": 1,
        "produced_at": datetime(2026, 1, day),
    }
    return {
        **make_zone_row("75001", 2026, 1, None),
        **metadata,
        "prix_m2_median": median,
        **changes,
    }


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {c: _ARROW_TYPES[dtype] for c, dtype in INPUT_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the schema of input table ``name``. Missing values are null."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_catalogs_df(spark, **payloads):
    return make_df(
        spark, "catalogs", [{"dataset": d, "payload": p} for d, p in payloads.items()]
    )


def make_archives_df(spark, **contents):
    return make_df(
        spark, "archives", [{"url": url, "content": c} for url, c in contents.items()]
    )


def make_catalog_payload(*entries: tuple[str, str]) -> str:
    return json.dumps(
        {"resources": [{"title": title, "url": url} for title, url in entries]}
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_delimited_text(
    lines: Iterable[Mapping],
    header: Mapping[str, str] = HEADER,
    sep: str = "|",
    line_sep: str = "\n",
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=sep, lineterminator=line_sep)
    writer.writerow(header.values())
    writer.writerows([row.get(name) for name in header] for row in lines)
    return buffer.getvalue()


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def drop_header_columns(header: Mapping[str, str], *names: str) -> dict[str, str]:
    return {name: raw_name for name, raw_name in header.items() if name not in names}


def with_line_ids(lines: Sequence[Mapping]) -> list[dict]:
    return [{**row, "line_id": line_id} for line_id, row in enumerate(lines, 1)]


# Seven valid Paris sales, followed by lines that each fail one filter.
WORKED_EXAMPLE = with_line_ids(
    [
        make_sale("75001", "500000,00", "50"),
        make_sale("75001", "360000,00", "30"),
        make_sale("75001", "153000,00", "9"),
        make_sale("75016", "5500000,00", "500"),
        make_sale("75116.0", "637000,00", "45,5"),
        make_sale("75019", "320000,00", "40"),
        make_sale("75019", "320010,00", "40"),
        make_sale("75001", "900000,00", "90", type_local="Maison"),
        make_sale("75001", "400000,00", "40", nature_mutation="Echange"),
        make_sale("75001", "100000,00", "8,99"),
        make_sale("75001", "6000000,00", "501"),
        make_sale("75001", "10000,00", "20"),
        make_sale("75001", "450 000,00", "40"),
        make_sale("75001", "nan", "40"),
        make_sale("75021", "400000,00", "40"),
        make_sale(None, "400000,00", "40"),
        make_sale("92100", "400000,00", "50", code_departement="92"),
        make_sale("69001", "250000,00", "50", code_departement="69"),
    ]
)
