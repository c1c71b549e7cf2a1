"""Tests that replaying runs with windows and joins matches a loop over each run's epochs."""

import math
import random

import pytest

from photomill.plans import runs as plans
from tests.support.tables import collect_by_key, write_tables

N_RUNS = 400


@pytest.fixture(scope="module")
def runs():
    """Generate random settings and loss curves with ties, gaps, long resume chains and cycles."""
    rng = random.Random(3)
    values = [None, math.nan, *[0.25, 0.5, 0.75, 1.0] * 6]
    return {
        run_id: {
            "run_id": run_id,
            "monitor": rng.choice(["min Val_loss", "max Val_loss", "off"]),
            "early_stop": rng.choice([None, 0, 1, 2, 3]),
            "save_period": rng.choice([None, 1, 2, 3]),
            "resumed_from": (
                run_id - 1 if run_id % 100 < 70 else rng.randrange(N_RUNS + 40)
            ),
            "resumed_epoch": rng.choice([None, *range(6)]),
            "curve": {
                epoch: rng.choice(values)
                for epoch in range(1, 13)
                if rng.random() < 0.8
            },
        }
        for run_id in range(N_RUNS)
    }


@pytest.fixture(scope="module")
def folder(runs, tmp_path_factory):
    updates = [
        {"run_id": run_id, "epoch": epoch, "metric": metric, "metric_value": value}
        for run_id, run in runs.items()
        for epoch, loss in run["curve"].items()
        for metric, value in (("Train_loss", 1.0), ("Val_loss", loss))
    ]
    update_rows = [
        {"update_id": update_id, **update} for update_id, update in enumerate(updates)
    ]
    tables = {"training_runs": list(runs.values()), "metric_updates": update_rows}
    return write_tables(tmp_path_factory.mktemp("runs"), **tables)


def simulate_early_stopping(run):
    """Return the stop epoch, the saved epochs and the epochs that improved before stopping."""
    sign = {"min": 1, "max": -1, "off": None}[run["monitor"][:3]]
    best = math.inf
    n_bad_epochs = 0
    saved_epochs = []
    improved_epochs = []
    for epoch, loss in run["curve"].items():
        sign = None if loss is None else sign
        if sign and sign * loss <= best:
            best, n_bad_epochs = sign * loss, 0
            improved_epochs.append(epoch)
        elif sign:
            n_bad_epochs += 1
            if run["early_stop"] and n_bad_epochs > run["early_stop"]:
                return epoch, saved_epochs, improved_epochs
        if run["save_period"] and epoch % run["save_period"] == 0:
            saved_epochs.append(epoch)
    return None, saved_epochs, improved_epochs


def trace_lineage(runs, run):
    """Traverse a run's ancestors and return the root run ID, depth and lowest inherited loss."""
    losses = []
    for depth in range(N_RUNS):
        if (parent := runs.get(run["resumed_from"])) is None:
            return run["run_id"], depth, min(losses, default=None)
        parent_losses = [
            parent["curve"].get(epoch)
            for epoch in range((run["resumed_epoch"] or 0) + 1)
        ]
        losses += [loss for loss in parent_losses if loss and math.isfinite(loss)]
        run = parent
    return None, None, None


def test_early_stopping_and_checkpoints_match_reference(spark, runs, folder):
    stops = collect_by_key(plans.early_stop_epoch(spark, folder), "run_id")
    checkpoints = collect_by_key(plans.select_checkpoints(spark, folder), "run_id")
    for run_id, run in runs.items():
        stop_epoch, saved_epochs, improved_epochs = simulate_early_stopping(run)
        actual = checkpoints[run_id]
        assert (stops[run_id].stop_epoch, actual.saved_epochs) == (
            stop_epoch,
            saved_epochs,
        )
        assert actual.best_saved_epoch == max(
            set(saved_epochs) & set(improved_epochs), default=None
        )
        assert actual.true_best_epoch == max(improved_epochs, default=None)


def test_lineage_matches_reference(spark, runs, folder):
    actual = {
        row.run_id: row[1:4] for row in plans.resume_lineage(spark, folder).collect()
    }
    assert actual == {run_id: trace_lineage(runs, run) for run_id, run in runs.items()}
    assert max(depth or 0 for _, depth, _ in actual.values()) > 64
