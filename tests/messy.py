"""Generate a small synthetic dataset with edge cases and deliberately malformed records."""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from deedlake.schemas import SOURCE_COLUMNS
from tests.building import (
    HEADER,
    make_delimited_text,
    line,
    with_line_ids,
    drop_header_columns,
    write_tables,
    make_zip,
    make_zone_row,
)

POSTAL_CODES = [
    "75001",
    "75002",
    "75015",
    "75015",
    "75015",
    "75016",
    "75116",
    "92100",
    "01000",
    "97110",
]
STREETS = [
    "RUE DES ESSAIS",
    "rue  des essais ",
    "RUE DES ESSAI",
    "RUE DES ESSAYS",
    "RUE DE ESSAI",
]
STREETS += [
    "ALLÉE FICTIVE",
    "Alle\u0301e Fictive",
    "ALLEE FICTIVES",
    "A",
    "B",
    "AB",
    "서울",
]

# Coordinates cover both sides of the prime meridian and the antimeridian, and the North Pole.
COORDINATES = [
    (2.3, 48.85),
    (2.3, 48.85),
    (-0.001, -0.001),
    (179.998, 10),
    (-179.998, 10),
    (5, 89.998),
]

LONG_STREET = "RUE " + "É" * 300
UNPARSEABLE_NUMBERS = ["450 000,00", "nan", "inf", "12d", "1e999"]
EDGE_CASE_TEXTS = {
    "date_mutation": [
        "31/02/2023",
        "2023-05-01",
        "1/5/2023",
        "29/02/2024",
        "01/01/2020 ",
        "",
    ],
    "nature_mutation": ["vente", "Vente ", "Vente sur plan", "Echange"],
    "valeur_fonciere": [*UNPARSEABLE_NUMBERS, "3.5e+05", "10000", " 99999,5 "],
    "adresse_numero": ["1 bis", "01", ""],
    "adresse_nom_voie": [
        'RUE "X"',
        "RUE A|B",
        "RUE C\\",
        '"',
        " ",
        "#1, RUE D",
        LONG_STREET,
    ],
    "code_postal": [
        "75116.0",
        "F-75001",
        "1011",
        "75021",
        "750011",
        "75 ",
        "７５００１",
    ],
    "nom_commune": [" N/A ", "null", "L'Exemple"],
    "code_departement": ["75 ", "2A", "92", "75"],
    "code_commune": ["007"],
    "type_local": ["appartement", "Maison", "Maison", "Local commercial", "Dépendance"],
    "surface_reelle_bati": [
        "45 m²",
        "9",
        "500",
        "8,99",
        "500,01",
        "0",
        "-30",
        "45,125",
        ".5e2",
    ],
    "nombre_pieces_principales": ["T3", "2.0", "2,5", "0", "7", "1e10", "-1"],
    "longitude": ["0", "181", "x", "2,3000004"],
    "latitude": ["0", "-91", ""],
}


def lines(rng: random.Random, count: int) -> list[dict]:
    """Generate skewed mutation rows: about a third duplicate one row, and others also repeat."""
    rows = [line(code_postal="75015")]
    while len(rows) < count:
        if rng.random() < 0.4:
            rows.append({**(rows[0] if rng.random() < 0.8 else rng.choice(rows))})
            continue
        postal_code, (lon, lat) = rng.choice(POSTAL_CODES), rng.choice(COORDINATES)
        sale_date = date(2021, 1, 1) + timedelta(rng.randrange(1826))
        area = rng.choice([20, 30, 45.5, 60, 100])
        delay = timedelta(rng.choice([-2, 9, 90, 91, 400]))
        ingested_at = datetime(sale_date.year, sale_date.month, sale_date.day) + delay
        row = line(
            date_mutation=f"{sale_date:%d/%m/%Y}",
            valeur_fonciere=f"{round(area * rng.lognormvariate(9, 0.5), -1):.0f},00",
            adresse_numero=str(rng.randint(1, 2)),
            adresse_nom_voie=rng.choice(STREETS),
            code_postal=postal_code,
            code_departement=postal_code[:2],
            surface_reelle_bati=str(area).replace(".", ","),
            nombre_pieces_principales=str(rng.randint(1, 6)),
            longitude=f"{lon + rng.randint(-20, 20) / 10_000:.6f}",
            latitude=f"{lat + rng.randint(-20, 20) / 10_000:.6f}",
            created_at=None if rng.random() < 0.03 else ingested_at,
        )
        for column in SOURCE_COLUMNS:
            if rng.random() < 0.08:
                row[column] = rng.choice([None, *EDGE_CASE_TEXTS[column]])
        rows.append(row)
    rng.shuffle(rows)
    return with_line_ids(rows)


def generate_text_file(
    rng: random.Random, source_rows: list[dict], separators: str
) -> str:
    column_labels = {
        **HEADER,
        "surface_reelle_bati": " Surface réelle bâti ",
        "note": "Réf.  d'acte",
    }
    header = dict(rng.sample(sorted(column_labels.items()), len(column_labels)))
    header = rng.choice(
        [header] * 6
        + [
            drop_header_columns(header, "longitude", "note"),
            drop_header_columns(header, "type_local", "code_postal"),
        ]
        + [
            {**header, "copy": "CODE POSTAL"},
            {**header, "code_departement": "Code département"},
        ]
    )
    sep = rng.choice(separators)
    line_ending = rng.choice(["\n", "\r\n"])
    text = make_delimited_text(
        rng.choices(source_rows, k=rng.choice([0, 2, 30, 30, 60])),
        header,
        sep,
        line_ending,
    )
    trailing_text = rng.choice(
        [
            "",
            f"{line_ending}{sep * 3}{line_ending}",
            f"a{sep}" * 40,
            text.partition(line_ending)[0],
        ]
    )
    return rng.choice(["", "\ufeff", line_ending]) + text + trailing_text


def generate_archives(rng: random.Random, source_rows: list[dict]) -> list[dict]:
    readable_archives = [
        make_zip(
            {
                "notes.pdf": "-",
                "A.TXT": generate_text_file(rng, source_rows, "|"),
                "b.txt": "-",
            }
        )
        for _ in range(40)
    ]
    invalid_archives = [
        None,
        b"",
        b"<html>",
        readable_archives[0][:200],
        make_zip({"a.csv": "-"}),
        make_zip({"a.txt": ""}),
    ]
    return [
        {"url": f"https://files.example/{index}.zip", "content": content}
        for index, content in enumerate(readable_archives + invalid_archives)
    ]


def generate_catalogs(rng: random.Random) -> list[dict]:
    titles = ["Ventes 2024", "Ventes 2025", "Ventes 2025", "Ventes 2026", "2020-2023"]
    titles += ["Ventes 2025 S1", "Lot 4711", "Notice", None]
    urls = [f"https://files.example/{index}.zip" for index in range(50)] + ["", None]
    resource_lists = [
        [
            {"title": rng.choice(titles), "url": rng.choice(urls)}
            for _ in range(rng.randint(1, 12))
        ]
        for _ in range(25)
    ]
    payloads = [
        json.dumps({"resources": resources, "slug": "x"})
        for resources in resource_lists
    ]
    payloads += [
        None,
        "",
        "{}",
        '{"resources": []}',
        '{"resources": [{}, null]}',
        payloads[0][:-4],
    ]
    return [
        {"dataset": f"set-{n}", "payload": payload}
        for n, payload in enumerate(payloads)
    ]


def raw_files(rng: random.Random, source_rows: list[dict]) -> list[dict]:
    partition_dirs = ["annee=2024/dept=01", "annee=2023/dept=92"]
    partition_dirs += ["annee=2025/dept=75", "annee=2025/dept=92"]
    partition_dirs += [
        "annee=2026/dept=75",
        "annee=2026/dept=92",
        "annee=2026/other",
        "annee=26/dept=75",
    ]
    file_names = ["a.csv", "b c.csv", "_d.csv", "e.csv", "f.csv.tmp"]
    files = {
        f"raw/{partition_dir}/{file_name}": generate_text_file(
            rng, source_rows, "||,,;"
        )
        for partition_dir in partition_dirs
        for file_name in file_names
    }
    files["raw/annee=2023/dept=75/empty.csv"] = ""
    files["raw/annee=2023/dept=75/header.csv"] = make_delimited_text([])
    files["raw/annee=2025/dept=75/deeper/g.csv"] = make_delimited_text(source_rows)
    return [{"file_path": path, "content": content} for path, content in files.items()]


def zone_snapshots(rng: random.Random) -> list[dict]:
    periods = [
        (0, 0),
        (2024, 13),
        (2025, 0),
        (2021, 6),
        (2024, 11),
        (2024, 12),
        (2026, 1),
    ]
    periods += [(2025, month) for month in range(1, 13) if month != 7]
    medians = [
        "0",
        None,
        "200",
        "200.01",
        "199.99",
        "8000",
        "8000",
        "9100.55",
        "12345.67",
    ]
    return [
        make_zone_row(
            postal_code,
            *period,
            rng.choice(medians),
            nb_transactions=rng.choice([None, 3]),
        )
        for postal_code in sorted({*POSTAL_CODES, "75003", "75020", "75021"})
        for period in periods
        if rng.random() < 0.85
    ]


def market_snapshots() -> list[dict]:
    return [
        {
            "annee": year,
            "mois": month,
            "prix_m2_median_paris": Decimal(month),
            "arrdt_plus_hausse": 7,
            "variation_max_pct": Decimal("1.25"),
            "date_calcul": (
                datetime(2026, 1, 2) if year == 2024 else datetime(year, month, 1)
            ),
        }
        for year, month in [(2024, 11), (2024, 12), (2025, 8), (2025, 12), (2026, 1)]
    ]


def zone_batches(rng: random.Random) -> list[dict]:
    amounts = [0.125, 2.675, -8000.125, 9000.5, 99999999.99, None, math.nan] * 4
    amounts += [99999999.996, math.inf, -1e300]
    records = [
        {
            "record_id": record_id,
            "run_id": rng.randint(1, 12),
            "produced_at": datetime(2026, 1, rng.randint(1, 5)),
            "code_postal": rng.choice([*POSTAL_CODES, "13001", None]),
            "arrondissement": rng.choice([1, 2, 3, None]),
            "annee": rng.choice([2025, 2026, 2026, None]),
            "mois": rng.choice([1, 7, None]),
            "prix_m2_moyen": rng.choice(amounts),
            "prix_m2_median": rng.choice(amounts),
            "nb_transactions": rng.choice([None, 5]),
        }
        for record_id in range(300)
    ]
    return rng.sample(records * 2, 450)


def write(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    source_rows = lines(rng, 150)
    return write_tables(
        output_dir,
        mutations=lines(rng, 2500),
        catalogs=generate_catalogs(rng),
        archives=generate_archives(rng, source_rows),
        raw_files=raw_files(rng, source_rows),
        zone_snapshots=zone_snapshots(rng),
        market_snapshots=market_snapshots(),
        zone_batches=zone_batches(rng),
        watchlists=[
            {"market": market, "code_postal": postal_code}
            for market, postal_codes in {
                "all": POSTAL_CODES,
                "west": POSTAL_CODES[4:7],
                "void": [None, "7501"],
            }.items()
            for postal_code in postal_codes
        ],
    )
