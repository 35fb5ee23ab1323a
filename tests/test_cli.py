"""The command-line runner lists every job."""

from __future__ import annotations

import pytest

from cartwright.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main([]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"customer_behavior", "daily_refresh", "stream_cart_ingest"} <= set(listed)


def test_runs_a_job_to_a_file(spark, scratch_dir):
    out = f"{scratch_dir}/cities"
    import os
    from tests.conftest import sf_dir
    assert main(["users_by_city", sf_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert os.path.isdir(out)


def test_a_refresh_and_a_stream_go_on_in_their_target(spark, scratch_dir):
    from cartwright.plans import ingest
    from tests.conftest import sf_dir
    refresh = ["daily_refresh", sf_dir("sf0.001"), "--target", f"{scratch_dir}/refresh", "--loaded-at"]
    assert main([*refresh, "2024-05-01T06:00:00"]) == main([*refresh, "2024-05-02T06:00:00"]) == 0
    stamps = ingest.refreshed_table(spark, f"{scratch_dir}/refresh/", "carts").select("created_at").distinct().collect()
    assert [f"{r.created_at:%m-%d}" for r in stamps] == ["05-01"]
    stream = ["stream_dedup_carts", sf_dir("sf0.001"), "--target", f"{scratch_dir}/stream", "--output"]
    assert main([*stream, f"{scratch_dir}/once"]) == main([*stream, f"{scratch_dir}/twice"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/once").count() == spark.read.parquet(f"{scratch_dir}/twice").count() > 0
    with pytest.raises(SystemExit):
        main(["users_by_city", sf_dir("sf0.001"), "--target", scratch_dir])
