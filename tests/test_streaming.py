"""Tests that streaming matches batch results despite out-of-order data, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from photomill.plans import scores, streams
from photomill.session import configured
from photomill.sources.tables import read_table, read_table_stream, table_path
from photomill.streaming import logs, uploads
from tests.support import odd_rows
from tests.support.tables import to_arrow_table, assert_matches_sql


def append_stream_file(folder, table_name, rows):
    """Append rows to a streaming source table as a new Parquet file."""
    table_dir = Path(table_path(folder, table_name))
    table_dir.mkdir(exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(to_arrow_table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def run_stream_with_restarts(spark, folder, table_name, job):
    """Stream shuffled rows in three micro-batches, restarting for each and replaying the second."""
    rows = getattr(odd_rows, table_name)()
    random.Random(0).shuffle(rows)
    for batch_id in range(3):
        append_stream_file(folder, table_name, rows[batch_id::3])
        result_df = job(
            read_table_stream(spark, str(folder), table_name), f"{folder}/out"
        ).catch_up()
        if batch_id == 1:
            # Simulate a crash between writing the micro-batch's output and committing it.
            for commit_file in ("1", ".1.crc"):
                (folder / "out/progress/commits" / commit_file).unlink()
    return result_df


def test_class_counts_use_utc_days_in_any_time_zone(spark, odd, tmp_path):
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Seoul"}):
        counts_df = run_stream_with_restarts(
            spark, tmp_path, "image_files", uploads.daily_class_counts
        )
        assert_matches_sql(counts_df, streams.DAILY_CLASS_COUNTS_SQL, odd)


def test_upserts_latest_valid_score_and_quarantines_invalid_scores(
    spark, odd, tmp_path
):
    predictions_df = run_stream_with_restarts(
        spark, tmp_path, "eval_scores", logs.current_answers
    )
    assert_matches_sql(
        predictions_df.drop("scored_at"), scores.LATEST_PREDICTIONS_SQL, odd
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_scores").select(
        "eval_score_id"
    )
    valid_sql = scores.VALID_SCORES_TEMPLATE.format(table="eval_scores")
    accepted_sql = f"(FROM {valid_sql} WHERE image_id IS NOT NULL)"
    rejected_sql = f"SELECT eval_score_id FROM eval_scores ANTI JOIN {accepted_sql} USING (eval_score_id)"
    assert_matches_sql(rejected_df, rejected_sql, odd)


def test_deduplicates_across_micro_batches(spark, odd, tmp_path):
    metrics_df = run_stream_with_restarts(
        spark, tmp_path, "sample_scores", logs.epoch_quality
    )
    assert_matches_sql(metrics_df, streams.EPOCH_QUALITY_SQL, odd)


def test_run_status(spark, odd, tmp_path):
    status_df = run_stream_with_restarts(
        spark, tmp_path, "metric_updates", logs.watch_patience
    )
    assert_matches_sql(status_df, streams.RUN_STATUS_SQL, odd)


def test_running_stream_picks_up_new_files(spark, odd, tmp_path):
    rows = odd_rows.eval_scores()
    append_stream_file(tmp_path, "eval_scores", rows[::2])
    stream_df = read_table_stream(spark, str(tmp_path), "eval_scores")
    job = logs.current_answers(stream_df, f"{tmp_path}/out")
    query = job.start()
    try:
        query.processAllAvailable()
        append_stream_file(tmp_path, "eval_scores", rows[1::2])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.read().drop("scored_at"), scores.LATEST_PREDICTIONS_SQL, odd)


def test_late_update_retracts_early_stop(spark, tmp_path):
    def process_updates(*updates):
        common_fields = {"run_id": 1, "metric": "Val_loss"}
        columns = ("update_id", "epoch", "metric_value")
        append_stream_file(
            tmp_path,
            "metric_updates",
            [dict(zip(columns, row), **common_fields) for row in updates],
        )
        stream_df = read_table_stream(spark, str(tmp_path), "metric_updates")
        return (
            logs.watch_patience(stream_df, f"{tmp_path}/out", patience=1)
            .catch_up()
            .collect()
        )

    assert process_updates((1, 1, 3.0), (2, 2, 4.0), (3, 3, 5.0)) == [(1, 3, 3, 1, 3.0)]
    assert process_updates((4, 2, 1.0)) == [(1, 3, None, 2, 2.5)]


@pytest.mark.parametrize(
    ("table", "job"),
    [("sample_scores", logs.epoch_quality), ("metric_updates", logs.watch_patience)],
)
def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, odd, tmp_path, table, job
):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    query = job(read_table_stream(spark, odd, table), str(tmp_path)).start(
        availableNow=True
    )
    assert "RocksDB" not in spark.conf.get(conf_key)
    query.awaitTermination()
    state_operators = query.lastProgress.stateOperators
    assert state_operators and all(
        "rocksdbSstFileSize" in op.customMetrics for op in state_operators
    )
