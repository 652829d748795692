"""Restarts of the study on made-up stages."""

import pytest

from frothguard.plans import refinement


def test_rerun_keeps_finished_stages_and_notices_new_input(spark, tmp_path, monkeypatch):
    data, calls, broken = str(tmp_path / "data"), [], [True]
    spark.range(5).write.parquet(f"{data}/t.parquet")

    def first(session, folder):
        calls.append("first")
        return session.read.parquet(f"{folder}/t.parquet")

    def second(session, folder):
        calls.append("second")
        if broken:
            raise RuntimeError("stopped")
        return session.range(2)

    monkeypatch.setattr(refinement, "STAGES", [("first", first), ("second", second)])
    run = lambda: [r.output_rows for r in refinement.study_run(spark, data, str(tmp_path / "runs")).orderBy("position").collect()]
    with pytest.raises(RuntimeError):
        run()
    broken.clear()
    assert run() == [5, 2] and run() == [5, 2]
    assert calls == ["first", "second", "second"]
    spark.range(3).write.mode("append").parquet(f"{data}/t.parquet")
    assert run() == [8, 2]
