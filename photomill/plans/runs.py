"""Queries on settings and logged metrics across training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photomill.jobs import logs
from photomill.operators import history, lineage, monitoring
from photomill.session import new_scratch_path
from photomill.sources.tables import read_table

HISTORY_CTES = """
counted AS (
    SELECT DISTINCT * REPLACE (coalesce(n, 1) AS n) FROM metric_updates
    WHERE metric_value IS NOT NULL AND coalesce(n, 1) > 0
),
averages AS (
    SELECT run_id, epoch, metric, count(*) AS n_updates, sum(n)::BIGINT AS total_n,
           if(bool_and(isfinite(metric_value)), sum(metric_value * n), NULL) AS total,
           total / total_n AS average
    FROM counted GROUP BY run_id, epoch, metric
)"""

# Tracks each run's best value and early stopping epoch. Requires a CTE named "watched" with the
# columns run_id, epoch, metric_value, sign and patience.
BEST_TRACKING_CTES = """
judged AS (
    SELECT *, row_number() OVER so_far AS place,
           sign * min(sign * metric_value) OVER so_far AS best_value,
           coalesce(sign * (metric_value - best_value) <= 1e-12, false) AS improved
    FROM watched WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch)
),
tracked AS (
    SELECT *, (place - max(if(improved, place, 0)) OVER so_far)::INT AS stale_epochs
    FROM judged WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch)
),
stops AS (
    SELECT run_id, min(epoch) FILTER (patience > 0 AND stale_epochs > patience) AS stop_epoch
    FROM tracked GROUP BY run_id
)"""

MONITOR_CTES = f"""{HISTORY_CTES},
logged AS (SELECT DISTINCT run_id, epoch FROM averages),
monitors AS (
    SELECT run_id, early_stop AS patience, words[2] AS metric, if(words[1] = 'min', 1, -1) AS sign
    FROM (SELECT *, list_filter(string_split(monitor, ' '), lambda w: w <> '') AS words
          FROM training_runs)
    WHERE len(words) = 2 AND words[1] IN ('min', 'max')
),
watched AS (
    SELECT run_id, epoch, average AS metric_value, sign, patience
    FROM logged JOIN monitors USING (run_id) LEFT JOIN averages USING (run_id, epoch, metric)
    QUALIFY bool_and(n_updates IS NOT NULL) OVER (PARTITION BY run_id ORDER BY epoch)
),{BEST_TRACKING_CTES}"""


def write_history(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert weighted averages per run, epoch and metric, then read back the history table."""
    return logs.upsert_history(
        _read_updates(spark, tables), new_scratch_path(spark, "history")
    )


EPOCH_AVERAGES_SQL = f"WITH {HISTORY_CTES} SELECT * FROM averages"


def running_metric_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each metric's running weighted average after every update within an epoch."""
    return history.compute_running_averages(_read_updates(spark, tables))


RUNNING_AVERAGES_SQL = f"""
WITH {HISTORY_CTES}
SELECT update_id, run_id, epoch, metric, batch_no, (sum(n) OVER so_far)::BIGINT AS running_n,
       if(bool_and(isfinite(metric_value)) OVER so_far,
          sum(metric_value * n) OVER so_far / running_n, NULL) AS running_average
FROM counted WINDOW so_far AS (PARTITION BY run_id, epoch, metric ORDER BY batch_no, update_id)"""


def merge_epoch_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot training and validation metrics by epoch and add the loss gap to show overfitting."""
    epoch_log = history.build_epoch_log(_load_epoch_averages(spark, tables))
    return epoch_log.withColumn("loss_gap", F.col("val_loss") - F.col("train_loss"))


EPOCH_LOG_SQL = f"""
WITH {HISTORY_CTES}
SELECT run_id, epoch,
       max(average) FILTER (metric = 'Train_loss') AS train_loss,
       max(average) FILTER (metric = 'Train_accuracy') AS train_accuracy,
       max(average) FILTER (metric = 'Train_f1_score') AS train_f1_score,
       max(average) FILTER (metric = 'Val_loss') AS val_loss,
       max(average) FILTER (metric = 'Val_accuracy') AS val_accuracy,
       max(average) FILTER (metric = 'Val_f1_score') AS val_f1_score,
       val_loss - train_loss AS loss_gap
FROM averages GROUP BY run_id, epoch"""


def running_best(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's monitored metric by epoch, its running best and whether it improved."""
    output_path = new_scratch_path(spark, "monitoring")
    return logs.track_runs(
        _read_updates(spark, tables), _read_runs(spark, tables), output_path
    )


RUNNING_BEST_SQL = f"""
WITH {MONITOR_CTES}
SELECT run_id, epoch, metric_value, improved, best_value, stale_epochs FROM tracked"""


def monitor_problems(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs whose monitor setting is malformed or refers to a metric they do not log."""
    return monitoring.find_monitor_problems(*_load_epochs_and_runs(spark, tables))


MONITOR_PROBLEMS_SQL = f"""
WITH {MONITOR_CTES}
SELECT run_id, monitor, 'not_logged' AS problem, min(epoch) AS from_epoch
FROM logged SEMI JOIN monitors USING (run_id) ANTI JOIN watched USING (run_id, epoch)
JOIN training_runs USING (run_id) GROUP BY ALL
UNION ALL
SELECT run_id, monitor, 'malformed', NULL FROM training_runs ANTI JOIN monitors USING (run_id)
WHERE trim(monitor, ' ') <> 'off'"""


def early_stop_epoch(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's early stopping epoch and how many logged epochs it would have skipped."""
    return monitoring.summarize_early_stops(*_load_epochs_and_runs(spark, tables))


EARLY_STOPS_SQL = f"""
WITH {MONITOR_CTES}
SELECT run_id, stops.run_id IS NOT NULL AS monitored, stop_epoch, max(epoch) AS last_epoch,
       count(*) FILTER (epoch > stop_epoch)::INT AS spared_epochs
FROM training_runs LEFT JOIN stops USING (run_id) LEFT JOIN logged USING (run_id) GROUP BY ALL"""


def select_checkpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's saved epochs, best checkpoint and best epoch, which may not be saved."""
    return monitoring.summarize_saved_checkpoints(*_load_epochs_and_runs(spark, tables))


SAVED_CHECKPOINTS_SQL = f"""
WITH {MONITOR_CTES},
reached AS (
    SELECT run_id, epoch, improved, save_period >= 1 AND epoch % nullif(save_period, 0) = 0 AS saved
    FROM logged JOIN training_runs USING (run_id)
    LEFT JOIN stops USING (run_id) LEFT JOIN tracked USING (run_id, epoch)
    WHERE stop_epoch IS NULL OR epoch < stop_epoch
)
SELECT run_id, coalesce(list(epoch ORDER BY epoch) FILTER (saved), []) AS saved_epochs,
       max(epoch) FILTER (saved AND improved) AS best_saved_epoch,
       max(epoch) FILTER (improved) AS true_best_epoch
FROM training_runs LEFT JOIN reached USING (run_id) GROUP BY run_id"""


def compare_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Rank runs by best validation F1, overall and among runs with the same configuration."""
    ranked = history.rank_runs(
        _load_epoch_averages(spark, tables), _read_runs(spark, tables)
    )
    return ranked.withColumnsRenamed(
        {"best": "best_f1", "setting_mean": "setting_mean_f1"}
    )


RUN_RANKS_SQL = f"""
WITH {HISTORY_CTES},
best AS (
    SELECT run_id, average AS best_f1, epoch AS best_epoch, round(average, 12) AS level
    FROM averages WHERE metric = 'Val_f1_score' AND average IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY level DESC, epoch) = 1
)
SELECT run_id, arch, loss_name, cutmix, best_f1, best_epoch,
       rank() OVER (ORDER BY level DESC) AS overall_rank,
       rank() OVER (alike ORDER BY level DESC) AS setting_rank,
       avg(best_f1) OVER alike AS setting_mean_f1
FROM best JOIN training_runs USING (run_id)
WINDOW alike AS (PARTITION BY arch, loss_name, cutmix)"""


def resume_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Trace each run's resume lineage and the best validation loss inherited from its ancestors."""
    return lineage.trace_lineage(
        _load_epoch_averages(spark, tables), _read_runs(spark, tables)
    )


LINEAGE_SQL = f"""
WITH RECURSIVE {HISTORY_CTES},
links AS (
    SELECT child.run_id, parent.run_id AS parent_id,
           coalesce(child.optimizer = parent.optimizer, false) AS keeps_optimizer,
           (SELECT min(average) FROM averages WHERE metric = 'Val_loss'
                AND averages.run_id = parent.run_id AND epoch <= child.resumed_epoch) AS handed
    FROM training_runs child LEFT JOIN training_runs parent ON parent.run_id = child.resumed_from
),
chains AS (
    SELECT run_id, run_id AS root_run_id, 0 AS n_ancestors, NULL::DOUBLE AS inherited_best
    FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT links.run_id, root_run_id, n_ancestors + 1, least(inherited_best, handed)
    FROM links JOIN chains ON chains.run_id = parent_id
)
SELECT run_id, root_run_id, n_ancestors, inherited_best, keeps_optimizer
FROM links LEFT JOIN chains USING (run_id)"""


def _read_updates(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "metric_updates")


def _read_runs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "training_runs")


def _load_epoch_averages(spark: SparkSession, tables: str) -> DataFrame:
    return history.epoch_averages(_read_updates(spark, tables))


def _load_epochs_and_runs(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    runs = _read_runs(spark, tables)
    return monitoring.replay_epochs(_load_epoch_averages(spark, tables), runs), runs
