"""The batch run: one saved table per analysis, resumable, never half-visible."""

from __future__ import annotations

import datetime as dt
from cadenza.plans.batch import ANALYSES, analysis_batch
from cadenza.sources.store import load_store

AS_OF = dt.date(2022, 1, 1)
SOME = ["top_tracks", "churn_rate", "orphan_references", "risk_profile", "streaming_daily_sales"]


def test_saves_each_result_with_its_row_count(spark, data_dir, scratch):
    out = scratch / "out"
    got = dict(analysis_batch(spark, str(data_dir / "sf0.001"), str(out), AS_OF, only=SOME).collect())
    store = load_store(spark, str(data_dir / "sf0.001"))
    for name in SOME:
        assert got[name] == ANALYSES[name](store, AS_OF).count()
        assert (out / name / "_SUCCESS").exists()
    assert got["top_tracks"] == 5 and got["churn_rate"] == 1 and got["orphan_references"] == 8


def test_rerun_skips_published_and_redoes_missing(spark, data_dir, scratch):
    out = scratch / "out"
    analysis_batch(spark, str(data_dir / "sf0.001"), str(out), AS_OF, only=SOME[:3])
    kept = (out / "top_tracks" / "_SUCCESS").stat().st_mtime_ns
    # A stop mid-write leaves only a hidden staging folder; readers never see it.
    (out / "_staging" / "risk_profile-interrupted").mkdir(parents=True)
    got = dict(analysis_batch(spark, str(data_dir / "sf0.001"), str(out), AS_OF, only=SOME).collect())
    assert (out / "top_tracks" / "_SUCCESS").stat().st_mtime_ns == kept
    assert set(got) == set(SOME)
    assert (out / "risk_profile" / "_SUCCESS").exists()


def test_table_without_its_mark_is_redone(spark, data_dir, scratch):
    out, source = scratch / "out", str(data_dir / "sf0.001")
    analysis_batch(spark, source, str(out), AS_OF, only=["top_tracks"])
    (out / "top_tracks" / "_COMPLETE").unlink()
    for part in (out / "top_tracks").glob("part-*"):
        part.unlink()
    got = dict(analysis_batch(spark, source, str(out), AS_OF, only=["top_tracks"]).collect())
    assert got == {"top_tracks": 5}
    assert (out / "top_tracks" / "_COMPLETE").exists()
    assert len(list((out / "_partial").iterdir())) == 1
