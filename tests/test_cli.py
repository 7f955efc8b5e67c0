import os

from relscope.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "complete_analysis" in names and "quality_score" in names
    assert all(not n.startswith("_") for n in names)


def test_cli_writes_the_result(spark, data_root, tmp_path):
    out = str(tmp_path / "scores")
    main([os.path.join(data_root, "sf0.001"), out, "--job", "quality_score_by_split", "--format", "json"])
    rows = spark.read.json(out).collect()
    assert {r.split for r in rows} == {"train", "test"}


def test_cli_never_replaces_existing_output(data_root, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    out = tmp_path / "taken"
    out.mkdir()
    (out / "keep.txt").write_text("kept")
    with pytest.raises(AnalysisException):
        main([os.path.join(data_root, "sf0.001"), str(out), "--job", "quality_score"])
    assert (out / "keep.txt").read_text() == "kept"
