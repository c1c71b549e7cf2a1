"""Tests for the file tree data source: listing, directory pruning and partitioning."""

from bisect import bisect_right
from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import settings

from photomill.session import configured
from photomill.sources import file_tree
from photomill.sources.file_tree import list_files
from tests.support.session import get_explain_output

PATHS = [
    "top.png",
    "a/1.png",
    "a/x/2.png",
    "ab/3.png",
    "b/4.png",
    "b/y/5.png",
    "b/yz/6.png",
]


class FakeS3Client:
    """A stand-in for an S3 client, made up for the test, that answers in small pages."""

    def __init__(self, paths, page_size):
        self.keys = sorted(f"data/{x}" for x in paths)
        self.page_size = page_size
        self.n_sent = 0

    def list_objects_v2(self, **request):
        prefix = request["Prefix"]
        max_keys = request.get("MaxKeys", self.page_size)
        start_after = request.get("ContinuationToken") or request["StartAfter"]
        page = {}
        for key in self.keys[bisect_right(self.keys, start_after) :]:
            name, delimiter, _ = key[len(prefix) :].partition(
                request.get("Delimiter", "\0")
            )
            if key.startswith(prefix) and prefix + name + delimiter > start_after:
                page[prefix + name + delimiter] = delimiter
            if len(page) > max_keys:
                break
        page_keys = list(page)[:max_keys]
        metadata = {"LastModified": datetime.now(UTC), "Size": 1}
        self.n_sent += len(page_keys)
        return {
            "Contents": [{"Key": x, **metadata} for x in page_keys if not page[x]],
            "CommonPrefixes": [{"Prefix": x} for x in page_keys if page[x]],
            "IsTruncated": len(page) > max_keys,
            "NextContinuationToken": page_keys and page_keys[-1],
        }


def touch(root, paths):
    for path in paths:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).touch()
    return str(root)


@pytest.fixture(scope="module")
def mined(tmp_path_factory):
    """Create a tree in which two folders contain symlink loops, so listing them fails."""
    root = tmp_path_factory.mktemp("tree")
    touch(root, [*PATHS, "c/7.png", "b/z/8.png"])
    for folder in ("c", "b/z"):
        (root / folder / "loop").symlink_to("loop")
    return str(root)


@pytest.mark.parametrize(
    ("condition", "numbers"),
    [
        ("tree = 'a'", [1, 2]),
        ("tree IN ('ab', 'a', 'absent', '..')", [1, 2, 3]),
        ("startswith(tree, 'a') AND file_size = 0", [1, 2, 3]),
        ("tree = 'b' AND file_path LIKE 'b/y%'", [5, 6]),
        ("file_path IN ('top.png', 'b/4.png', 'b/y')", [0, 4]),
        ("tree = 'c' AND startswith(file_path, 'b/')", []),
    ],
)
def test_filter_pushdown_prunes_non_matching_folders(spark, mined, condition, numbers):
    rows = list_files(spark, mined).where(condition).collect()
    assert sorted(row.file_path for row in rows) == sorted(
        PATHS[index] for index in numbers
    )


def test_only_folder_argument_prunes_listing_without_pushdown(spark, mined):
    with configured(spark, {file_tree.FILTER_PUSHDOWN_CONF: "false"}):
        assert list_files(spark, mined, "a").where("tree = 'a'").count() == 2
        with pytest.raises(Exception, match="symbolic links"):
            list_files(spark, mined).where("tree = 'a'").collect()


def test_file_sizes_are_fetched_only_when_selected(spark, tmp_path):
    files_df = list_files(spark, touch(tmp_path, PATHS))
    assert "ArrowEvalPython" in get_explain_output(files_df)
    assert "ArrowEvalPython" not in get_explain_output(
        files_df.select("file_path", "tree")
    )
    assert dict(files_df.groupBy("tree").count().collect()) == {
        None: 1,
        "a": 2,
        "ab": 1,
        "b": 3,
    }


def test_large_folder_task_count_is_independent_of_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    names = [f"{index}.png" for index in range(file_tree.LARGE_FOLDER_THRESHOLD + 1)]
    for name in names:
        (tmp_path / name).touch()
    reader_cls = type(spark.read)
    captured = {}
    cores = spark.sparkContext.defaultParallelism
    original_options = reader_cls.options
    monkeypatch.setattr(
        reader_cls,
        "options",
        lambda self, **kwargs: captured.update(kwargs)
        or original_options(self, **kwargs),
    )
    with configured(spark, {"spark.sql.shuffle.partitions": str(3 * cores)}):
        rows = file_tree.list_files(spark, str(tmp_path)).select("file_path").collect()
    assert (
        sorted(path for (path,) in rows) == sorted(names) and captured["tasks"] == cores
    )
