import re
import statistics
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest

from deedlake.cli import main
from deedlake.plans import load
from tests import brute_force
from tests.building import WORKED_EXAMPLE, make_delimited_text

CENT = Decimal("0.01")


def expected_trend(data_dir: str, valid_sales: list) -> tuple:
    medians = {(2025, 12): {}, (2026, 1): {}}
    for row in brute_force.table(data_dir, "zone_snapshots"):
        if row["code_postal"] in brute_force.PARIS_CODES:
            medians.get((row["annee"], row["mois"]), {})[row["code_postal"]] = row[
                "prix_m2_median"
            ]
    for code, sales in brute_force.group_by(
        valid_sales, lambda sale: sale.code
    ).items():
        medians[2026, 1][code] = brute_force.round_to_cents(
            statistics.median(s.prix_m2 for s in sales)
        )

    pct_changes = [
        (
            ((current - previous) / previous * 100).quantize(CENT, ROUND_HALF_UP),
            int(code[-2:]),
        )
        for code, current in medians[2026, 1].items()
        for previous_code, previous in medians[2025, 12].items()
        if code[-2:] == previous_code[-2:] and current is not None and previous
    ]
    max_change = max(pct_changes, key=lambda change: (change[0], -change[1]))
    min_change = min(pct_changes)
    mean_change = statistics.mean(change for change, _ in pct_changes).quantize(
        CENT, ROUND_HALF_EVEN
    )
    return max_change[1], min_change[1], max_change[0], min_change[0], mean_change


def test_cli_refreshes_lake_across_year_boundary(lake, tmp_path, capsys):
    extract_path = tmp_path / "extract.txt"
    lake_args = ["--lake", lake.root.path]
    extract_path.write_text(make_delimited_text(WORKED_EXAMPLE))

    def run_cli(*args: str) -> str:
        assert main([*args, *lake_args]) == 0
        return capsys.readouterr().out

    assert main(["resume", *lake_args]) == 1
    assert "No run has landed" in capsys.readouterr().err

    december_output = run_cli(
        "refresh", "--extract", str(extract_path), "--run-time", "2025-12-15T06:00"
    )
    assert "No trend for 2025-12" in december_output
    january_output = run_cli(
        "refresh", "--extract", str(extract_path), "--run-time", "2026-01-15T06:00"
    )
    assert "           16 |   11000.00 |   14000.00 |      27.27" in january_output
    assert run_cli("resume") == january_output

    year_partitions = sorted(
        path.name for path in Path(lake.raw.folder.path).glob("annee=*")
    )
    assert year_partitions == ["annee=2025", "annee=2026"]
    assert "2026-01-15 06:00:00" in run_cli("status")
    assert "|8  |" in run_cli("sql", "SELECT count(*) AS n FROM prix_m2_arrondissement")
    run_cli("type-raw")
    assert "|34 |" in run_cli("sql", "SELECT count(*) AS n FROM transactions")


def test_cli_runs_job_by_name(spark, messy_dir, tmp_path):
    output_path = str(tmp_path / "funnel")
    assert (
        main(["run", "filter_funnel", "--data", messy_dir, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 7
    assert (
        main(["run", "filter_funnel", "--data", messy_dir, "--lake", output_path]) == 1
    )
