"""Jobs that write their result: the run log, its retention, quarantined rows and rejected specs."""

from __future__ import annotations

from ferry.plans import extract_reports, quality_reports, run_reports
from ferry.plans.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_appending_the_same_cycles_again_adds_nothing(spark, odd_dir, tmp_path):
    first = _rows(run_reports.run_log(spark, odd_dir, str(tmp_path / "log")))
    assert first and _rows(run_reports.run_log(spark, odd_dir, str(tmp_path / "log"))) == first
    assert _rows(run_reports.run_log(spark, odd_dir)) == first


def test_the_pruned_log_is_written(spark, small_dir, tmp_path):
    pruned = run_reports.prune_runs(spark, small_dir, str(tmp_path / "pruned"))
    stored = spark.read.parquet(str(tmp_path / "pruned" / "sync_runs")).select(pruned.columns)
    assert 0 < stored.count() < read_table(spark, small_dir, "sync_runs").count() and _rows(stored) == _rows(pruned)


def test_every_voter_row_is_either_passed_on_or_in_the_side_table(spark, odd_dir, tmp_path):
    clean, bad = quality_reports.validated_voters(spark, odd_dir, str(tmp_path / "side"))
    side = spark.read.parquet(str(tmp_path / "side"))
    assert side.count() == bad.count() > 0 and side.where("reason IS NULL").isEmpty()
    assert _rows(clean.union(side.drop("reason"))) == _rows(read_table(spark, odd_dir, "booth_voter"))


def test_invalid_specs_are_set_aside_with_the_rules_they_break(spark, tmp_path):
    jobs = spark.createDataFrame(
        [("good", 500, 30, None), ("no_rows", 0, 30, None), ("too_eager", 500, 0, -1)],
        "table_name string, batch_size int, poll_interval int, no_data_threshold int").selectExpr(
        "table_name", "'s' source_name", "'t' source_table", "'d' dest_table", "true enabled", "'u' watermark_column",
        "'id' primary_key", "CAST(NULL AS ARRAY<STRING>) columns", "CAST(NULL AS ARRAY<STRING>) filters", "batch_size",
        "poll_interval", "no_data_threshold", "CAST(NULL AS INT) backoff_multiplier", "CAST(NULL AS INT) max_poll_interval")
    jobs.write.parquet(str(tmp_path / "sync_jobs.parquet"))
    loaded = extract_reports.load_job_specs(spark, str(tmp_path), str(tmp_path / "rejected"))
    assert {r.table_name: r.valid for r in loaded.collect()} == {"good": True, "no_rows": False, "too_eager": False}
    rejected = spark.read.parquet(str(tmp_path / "rejected")).collect()
    assert {r.table_name: r.broken_rules for r in rejected} == {
        "no_rows": ["batch_size >= 1"], "too_eager": ["poll_interval >= 1", "no_data_threshold >= 0"]}
