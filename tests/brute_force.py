"""Brute-force reference implementations of the parsing rules, independent of the library."""

import csv
import io
import json
import math
import re
import statistics
import unicodedata
import zipfile
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import date
from decimal import Decimal
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

from deedlake.schemas import REQUIRED_COLUMNS, SOURCE_COLUMNS

PARIS_CODES = {f"750{district:02d}" for district in range(1, 21)} | {"75116"}


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_by(items: Iterable, key: Callable[..., Hashable]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def strip_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def parse_number(text: str | None) -> float | None:
    text = (text or "").strip(" ").replace(",", ".")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def day(text: str | None) -> date | None:
    match = re.fullmatch("([0-9]{2})/([0-9]{2})/([0-9]{4})", text or "")
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def parsed(row: dict) -> SimpleNamespace:
    line = SimpleNamespace(**{**dict.fromkeys(SOURCE_COLUMNS), **row})
    line.price, line.area = parse_number(line.valeur_fonciere), parse_number(
        line.surface_reelle_bati
    )
    line.code = next(iter(re.findall("[0-9]{5}", line.code_postal or "")), None)
    line.day = day(line.date_mutation)
    line.street = (
        re.sub(" +", " ", strip_accents(line.adresse_nom_voie or "")).strip(" ") or None
    )
    address = (line.code, line.street, line.adresse_numero)
    line.address = None if None in address else address
    lon = parse_number(line.longitude)
    lat = parse_number(line.latitude)
    has_valid_coords = (
        None not in (lon, lat) and abs(lon) <= 180 and abs(lat) <= 90 and (lon or lat)
    )
    line.point = (lon, lat) if has_valid_coords else None
    line.is_sale = (
        (line.type_local, line.nature_mutation) == ("Appartement", "Vente")
        and 9 <= (line.area or 0) <= 500
        and (line.price or 0) > 10_000
        and line.code is not None
    )
    line.prix_m2 = line.price / line.area if line.is_sale else None
    return line


@cache
def lines(data_dir: str) -> list[SimpleNamespace]:
    return [parsed(row) for row in table(data_dir, "mutations")]


def read_sales(data_dir: str) -> list[SimpleNamespace]:
    return [line for line in lines(data_dir) if line.is_sale]


def read_dated_sales(data_dir: str) -> list[SimpleNamespace]:
    return [sale for sale in read_sales(data_dir) if sale.day]


def round_to_cents(value: float) -> Decimal:
    return Decimal(round(value * 100)) / 100


def paris_sales(rows: Iterable[dict]) -> list[SimpleNamespace]:
    return [
        line for line in map(parsed, rows) if line.is_sale and line.code in PARIS_CODES
    ]


def market_figures(sales: list[SimpleNamespace]) -> tuple:
    if not sales:
        return (0, None, None, None, None, None)
    by_district = group_by(sales, lambda sale: int(sale.code[-2:]))
    means = {
        d: statistics.fmean(sale.prix_m2 for sale in by_district[d])
        for d in sorted(by_district)
    }
    return (
        len(sales),
        round_to_cents(statistics.median(sale.prix_m2 for sale in sales)),
        round_to_cents(statistics.fmean(sale.prix_m2 for sale in sales)),
        max(means, key=means.get),
        min(means, key=means.get),
        round_to_cents(statistics.median(sale.area for sale in sales)),
    )


def parse_text_file(text: str, separators: str = "|,") -> SimpleNamespace:
    """Parse text into ``separator``, raw header (``spelt``), normalised ``names`` and ``rows``."""
    candidates = []
    for separator in separators:
        stream = io.StringIO(text.removeprefix("\ufeff"), newline="")
        raw_header, *records = [
            r for r in csv.reader(stream, delimiter=separator) if r
        ] or [[]]
        names = [strip_accents(name.strip()).replace(" ", "_") for name in raw_header]
        file = SimpleNamespace(separator=separator, spelt=raw_header, names=names)
        file.rows = [
            {name: value or None for name, value in zip(names, r)} for r in records
        ]
        file.missing = sorted(set(REQUIRED_COLUMNS) - set(names))
        file.collides = len(set(names)) != len(names)
        file.is_sound = not file.missing and not file.collides
        candidates.append(file)
    return min(candidates, key=lambda file: len(file.missing))


def source_values(row: dict) -> tuple:
    return tuple(row.get(name) for name in SOURCE_COLUMNS)


def inspect_archive(content: bytes | None) -> SimpleNamespace:
    """Return an archive's ``status``, ``member``, ``n_bytes`` and, if valid, parsed ``file``."""
    result = SimpleNamespace(status="unreadable", member=None, n_bytes=None, file=None)
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return result
    archive = zipfile.ZipFile(io.BytesIO(content))
    result.status = "no_text"
    if text_members := [
        name for name in archive.namelist() if name.upper().endswith(".TXT")
    ]:
        data = archive.read(text_members[0])
        file = parse_text_file(data.decode(), "|")
        result.member, result.n_bytes = text_members[0], len(data)
        if len(data) < 1000:
            result.status = "too_small"
        elif "Code departement" not in file.spelt or file.collides:
            result.status = "bad_header"
        else:
            result.status, result.file = "ok", file
    return result


@cache
def archives(data_dir: str) -> dict[str, SimpleNamespace]:
    return {
        row["url"]: inspect_archive(row["content"])
        for row in table(data_dir, "archives")
    }


def read_extracts(data_dir: str) -> dict[str, SimpleNamespace]:
    """Return the parsed file of each valid archive, keyed by URL."""
    return {
        url: archive.file for url, archive in archives(data_dir).items() if archive.file
    }


def parse_candidates(payload: str | None) -> list[tuple[int, str]]:
    """Parse a catalog's candidates into (title year, URL) pairs, preserving their order."""
    try:
        entries = json.loads(payload).get("resources") or []
    except (TypeError, ValueError):
        return []
    candidates = [
        (re.sub("[^0-9]", "", e.get("title") or ""), e.get("url")) for e in entries if e
    ]
    return [
        (int(digits[-4:]), url)
        for digits, url in candidates
        if url and len(digits) >= 4 and int(digits[-4:]) >= 2000
    ]


def read_selected_extracts(data_dir: str, year: int) -> list[SimpleNamespace]:
    urls = set()
    for row in table(data_dir, "catalogs"):
        if candidates := parse_candidates(row["payload"]):
            urls.add(
                max(
                    reversed(candidates), key=lambda entry: (entry[0] == year, entry[0])
                )[1]
            )
    return [file for url, file in read_extracts(data_dir).items() if url in urls]


def read_raw_partitions(data_dir: str) -> dict[tuple[int, str], list[dict]]:
    """Return the rows of all valid data files, grouped by year and department."""
    partitions = defaultdict(list)
    for row in table(data_dir, "raw_files"):
        match = re.fullmatch(
            r"raw/annee=([0-9]{4})/dept=([^/]+)/[^/]+\.csv", row["file_path"]
        )
        file = parse_text_file(row["content"])
        if match and file.is_sound and file.rows:
            partitions[int(match[1]), match[2]] += file.rows
    return dict(partitions)


def connected_components(nodes: Iterable, has_edge: Callable[..., bool]) -> list[set]:
    components: list[set] = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components
