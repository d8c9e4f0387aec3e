from cartlake.llm import __main__ as command_line
from tests.llm.texts import read_table


def test_cli_runs_job_and_writes_output(spark, small_export, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["document_fingerprints", small_export, str(tmp_path / "result")])
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert output_df.dropna().count() == len(read_table(small_export, "documents"))
    assert len(command_line.JOBS) == 10
