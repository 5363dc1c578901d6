from cardpulse.llm import jobs
from cardpulse.llm.__main__ import main
from tests.support import assert_same_rows


def test_runs_job_by_name_and_saves_output(spark, small_data, tmp_path):
    main(["license_labels", "--input", small_data, "--save", str(tmp_path / "result")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        jobs.license_labels(spark, small_data),
    )
