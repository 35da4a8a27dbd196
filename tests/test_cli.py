"""The command-line runner finds every job and writes a result."""

from tenderscope.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_every_job_is_runnable_by_name():
    jobs = available_jobs()
    for name in ["niche_report", "ktru_monthly_stats", "stream_contract_pages", "qualify_niches_once",
                 "contracts_with_code", "alert_new_notices", "stale_niches"]:
        assert name in jobs
    assert not any(name.startswith("run_") for name in jobs)


def test_runner_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "report")
    main(["niche_report", data_dir("sf0.01"), "--out", out, "--as-of", "2026-03-01T00:00:00+00:00"])
    assert spark.read.parquet(out).count() > 0


def test_session_builder_applies_the_cluster_defaults(spark, tmp_path):
    from tenderscope.session import build_session

    session = build_session("test", checkpoint_dir=str(tmp_path / "ck"))
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.sparkContext.getCheckpointDir()
