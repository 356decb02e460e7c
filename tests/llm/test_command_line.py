import pytest

from lotwatch.llm.__main__ import main


def test_job_writes_output_and_fails_on_missing_table(
    spark, tiny_dir, tmp_path, capsys
):
    main(
        ["license-report", "--data-dir", tiny_dir, "--target", str(tmp_path / "report")]
    )
    assert (
        spark.read.parquet(str(tmp_path / "report")).filter("labels != ''").count() > 0
    )
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "license-report",
                "--data-dir",
                str(tmp_path),
                "--target",
                str(tmp_path / "other"),
            ]
        )
    assert "lacks the table documents" in capsys.readouterr().err
