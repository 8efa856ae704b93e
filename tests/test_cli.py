"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from shopscout.cli import build_parser, main
from shopscout.jobs import JOBS
from shopscout.sources.outputs import StoredTable
from tests.tables import make_change_event, shop, write_file


@pytest.mark.parametrize(
    "arguments", [["--help"], *([name, "--help"] for name in JOBS)], ids=" ".join
)
def test_help_is_available(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args(arguments)
    assert exc_info.value.code == 0
    assert "usage" in capsys.readouterr().out


def test_job_that_writes_output_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        main(["index_documents_build", "--data-dir", "anywhere"])
    assert "--out-dir" in capsys.readouterr().err


def test_passes_options_to_job_and_writes_result(spark, tiny_dir, tmp_path):
    pagination_args = ["--page-size", "3", "--page", "2"]
    main(
        [
            "seller_listing_pages",
            "--data-dir",
            tiny_dir,
            *pagination_args,
            "--result-dir",
            str(tmp_path),
        ]
    )
    result_df = StoredTable(spark, tmp_path).read()
    assert sorted((row.page, row.pos) for row in result_df.collect()) == [
        (2, 1),
        (2, 2),
        (2, 3),
    ]


@pytest.mark.usefixtures("spark")
def test_streaming_job_reads_from_specified_inbox(empty_dir, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    write_file(
        inbox / "first.parquet",
        "row_changes",
        [make_change_event(1, "shop", "INSERT", shop(7, name="Arrival"))],
    )
    main(
        [
            "shop_replica_stream",
            "--data-dir",
            empty_dir,
            "--out-dir",
            str(tmp_path / "out"),
            "--inbox",
            str(inbox),
        ]
    )
    assert "Arrival" in capsys.readouterr().out
