"""Follow chains of resumed runs back to their first run."""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from photomill.operators.joins import join_lookup_table
from photomill.session import stored


def trace_lineage(
    averages: DataFrame, runs: DataFrame, metric: str = "Val_loss"
) -> DataFrame:
    """Per run: its chain's root, the steps to it, and the lowest average handed down to it.

    Every run points at an ancestor, and each pass replaces that with the ancestor's own, so a
    chain of n runs takes log2(n) joins. Runs in or below a cycle never reach a root and get nulls.
    """
    links, n_open = _checkpoint_links(
        _build_parent_links(averages.where(F.col("metric") == metric), runs)
    )
    n_before = None
    # While any open run can still reach a root, each pass closes at least one.
    while n_open not in (0, n_before):
        n_before = n_open
        links, n_open = _checkpoint_links(_jump(links))
    found = {
        "root_run_id": "ancestor",
        "n_ancestors": "steps",
        "inherited_best": "best",
    }
    return links.select(
        "run_id",
        *(
            F.when(F.col("at_root"), F.col(column)).alias(name)
            for name, column in found.items()
        ),
        "keeps_optimizer",
    )


def _build_parent_links(averages: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's link to its parent; a root links to itself in no steps."""
    parents = runs.selectExpr(
        "run_id AS resumed_from", "optimizer AS parent_optimizer", "true AS has_parent"
    )
    children = runs.select("run_id", "optimizer", "resumed_from", "resumed_epoch")
    linked = join_lookup_table(children, parents, ["resumed_from"], "left").fillna(
        {"has_parent": False}
    )
    handed = _get_best_at_resume_epochs(averages, runs)
    return join_lookup_table(
        linked, handed, ["resumed_from", "resumed_epoch"], "left"
    ).selectExpr(
        "run_id",
        "if(has_parent, resumed_from, run_id) AS ancestor",
        "int(has_parent) AS steps",
        "if(has_parent, best, NULL) AS best",
        "NOT has_parent AS at_root",
        "nvl(optimizer = parent_optimizer, false) AS keeps_optimizer",
    )


def _get_best_at_resume_epochs(averages: DataFrame, runs: DataFrame) -> DataFrame:
    """A run's lowest average up to each epoch from which it is resumed.

    Restarts are sorted in among the epochs, which avoids pairing each with every epoch.
    """
    restarts = runs.select("resumed_from", "resumed_epoch").dropna().distinct()
    epochs = averages.selectExpr(
        "run_id AS resumed_from", "epoch AS resumed_epoch", "average"
    )
    both = epochs.unionByName(restarts.withColumn("is_restart", F.lit(True)), True)
    best = F.min("average").over(
        Window.partitionBy("resumed_from").orderBy("resumed_epoch")
    )
    return (
        both.withColumn("best", best).where("is_restart").drop("average", "is_restart")
    )


def _jump(links: DataFrame) -> DataFrame:
    onward = links.select(
        F.col("run_id").alias("ancestor"), F.struct("*").alias("next")
    )
    jumped = join_lookup_table(
        links.where("NOT at_root"), onward, ["ancestor"]
    ).selectExpr(
        "run_id",
        "next.ancestor",
        "steps + next.steps AS steps",
        "least(best, next.best) AS best",
        "next.at_root",
        "keeps_optimizer",
    )
    return links.where("at_root").unionByName(jumped)


def _checkpoint_links(links: DataFrame) -> tuple[DataFrame, int]:
    """Cut the lineage, and count on the way how many runs have not reached a root."""
    seen = Observation()
    kept = stored(links.observe(seen, F.count_if(~F.col("at_root")).alias("n_open")))
    return kept, seen.get["n_open"]
