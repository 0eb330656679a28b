"""End-to-end CLI tests, from CSV ingestion to report output. The CSV data is synthetic."""

import pytest

from tests.support.tables import collect_column
from wattledger import cli
from wattledger.sources.versions import VersionedFolder

HEADER = "date,pipeline_id,repo_name,job_name,total_energy_j,total_pipeline_energy_j\n"


@pytest.fixture
def raw(tmp_path):
    site_dir = tmp_path / "raw" / "north"
    site_dir.mkdir(parents=True)
    (site_dir / "master_energy_database.csv").write_text(
        HEADER + "2030-01-05,1,org_a,build,12,12\n"
    )
    return str(site_dir.parent)


def test_ingest_then_report(spark, raw, tmp_path, capsys):
    data_dir = str(tmp_path / "data")
    cli.main(["ingest", raw, data_dir, "--now", "2030-01-06"])
    cli.main(
        [
            "refresh",
            data_dir,
            f"{tmp_path}/dashboards",
            "--now",
            "2030-01-06",
            "--co2",
            "2",
        ]
    )
    cli.main(
        [
            "query",
            "month_deep_dive",
            data_dir,
            "--now",
            "2030-01-06",
            "--output",
            f"{tmp_path}/report",
        ]
    )

    assert "co2_g| 24.0|" in capsys.readouterr().out
    assert set(
        collect_column(VersionedFolder(spark, f"{tmp_path}/report").read(), "energy_j")
    ) == {12}


def test_curation_falls_back_to_data_lake(spark, raw, tmp_path):
    data_dir = f"{tmp_path}/no-store"
    lake_dir = f"{tmp_path}/lake"
    cli.main(["lake", raw, data_dir, lake_dir])
    cli.main(["curate", data_dir, f"{tmp_path}/curated", "--lake", lake_dir])
    assert collect_column(
        VersionedFolder(spark, f"{tmp_path}/curated").read("curated"), "total_energy_j"
    ) == [12]


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "data"])
    assert "daily_energy_by_site" in capsys.readouterr().err


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in cli.named_queries().values())
