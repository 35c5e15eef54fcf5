import pytest

from clinlake import cli
from tests.support import collect_rows


def test_every_job_is_listed_with_a_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__
        for name, job in cli.get_available_jobs().items()
    )


def test_cli_options_are_passed_as_job_arguments(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    output = str(tmp_path / "page")
    options = ["--text", "DIA", "--page", "3", "--page-size", "2", "--output", output]
    cli.main(["search_patients_page", awkward_dir, *options])
    assert set(collect_rows(spark.read.parquet(output), "position")) == {(5,), (6,)}
