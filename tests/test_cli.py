"""Test the command-line interface."""

from __future__ import annotations

import io
import re
from functools import partial
from pathlib import Path
from urllib.response import addinfourl

import pytest

from countyloom import cli
from countyloom.catalog import get_all_jobs
from countyloom.cli import main
from countyloom.sinks.store import Store
from countyloom.sources.http import HttpClient
from tests.made_up import export_url, make_valid_members, zip_bytes
from tests.support import read_csv_folder, read_workbook


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(get_all_jobs())


def test_run_stores_and_prints_report(spark, tiny_dir, tmp_path, capsys):
    main(
        [
            "run",
            "master_preview",
            "--data",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--set",
            "rows=2",
        ]
    )
    assert Store(spark, tmp_path).read("master_preview").count() == 2
    assert "Program_Name" in capsys.readouterr().out


def mock_http_responses(monkeypatch, bodies_by_url):
    """Patch the CLI's HTTP client to return canned responses by URL, without network access."""

    def fake_urlopen(url, timeout):
        return addinfourl(
            io.BytesIO(bodies_by_url[url.partition("?")[0]]), {}, url, 200
        )

    monkeypatch.setattr(cli, "HttpClient", partial(HttpClient, open_url=fake_urlopen))


def test_refresh_builds_workbook_from_page_and_csv(
    spark, tmp_path, monkeypatch, capsys
):
    page_url = "https://one.example/archives"
    archive_url = export_url("2025-06")
    mock_http_responses(
        monkeypatch,
        {
            page_url: f"<a href={archive_url}>".encode(),
            archive_url: zip_bytes(make_valid_members()),
        },
    )
    (tmp_path / "list.csv").write_text("COUNTY,State ID,FIPS\nTOR,21,1001\n")
    command = [
        "refresh",
        "--counties",
        f"{tmp_path}/list.csv",
        "--output",
        f"{tmp_path}/out",
    ]
    main([*command, "--page", page_url])
    (manifest_row,) = Store(spark, tmp_path / "out").read("workbook_manifest").collect()
    assert read_workbook(manifest_row.file_path)[1][1][:5] == (
        1,
        "Tor",
        21,
        "01001",
        "Not Specified",
    )

    (tmp_path / "saved.html").write_text("<p>No exports yet</p>")
    with pytest.raises(SystemExit, match="1"):
        main([*command, "--page", f"{tmp_path}/saved.html"])
    assert "no page lists an export" in capsys.readouterr().err

    for invalid_csv, expected_error in [
        ("StateID\n21", "no column State ID"),
        ("State ID\nx", "no county"),
    ]:
        (tmp_path / "list.csv").write_text(invalid_csv)
        with pytest.raises(SystemExit, match="1"):
            main([*command, "--page", page_url])
        assert expected_error in capsys.readouterr().err
    assert len(read_workbook(manifest_row.file_path)[1]) == 2


def test_search_exports_query_results_to_csv(spark, tmp_path, monkeypatch):
    url = "https://places.example/"
    body = b'{"status": "OK", "results": [{"place_id": "a"}], "result": {"name": "Tor Cafe"}}'
    mock_http_responses(monkeypatch, {url: body})
    # Dummy API key for this test.
    monkeypatch.setenv(cli.API_KEY_VARIABLE, "FAKE")
    endpoints = ["--search-url", url, "--details-url", url]
    main(
        [
            "search",
            "cafes",
            "--best",
            "--param",
            "radius=5",
            *endpoints,
            f"--output={tmp_path}",
        ]
    )
    (folder,) = Store(spark, tmp_path).folders("csv").values()
    assert [record[1] for record in read_csv_folder(folder)[1]] == ["Tor Cafe"]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["master_preview", "--set", "size=2"], "it has: rows"),
        (["master_preview", "--live"], "calls no service"),
    ],
)
def test_invalid_options_print_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "nowhere"])
    assert complaint in capsys.readouterr().err
