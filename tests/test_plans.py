"""Plan shape: metadata jobs stay in the JVM, and filters and columns reach the scan."""

from clipyard.plans import corpus_reports, training


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metadata_jobs_have_no_python_stage(spark, sf001):
    for job in (corpus_reports.corpus_profile, corpus_reports.word_counts, training.assign_buckets, training.bucket_padding_profile):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan, plan


def test_duration_filter_and_pruning_reach_the_scan(spark, sf001):
    df = corpus_reports.filter_duration(spark, sf001).select("utt_id", "duration")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(duration), GreaterThanOrEqual(duration,0.1), LessThanOrEqual(duration,20.0)]" in plan
    assert "ReadSchema: struct<utt_id:bigint,duration:double>" in plan
