"""End-to-end tests for the command-line jobs on a data folder of edge-case files."""

import csv
import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from photomill.operators import images
from photomill.plans import datasets as dataset_plans
from photomill.sources.tables import read_table
from tests.support.encoders import encode_png
from tests.support.odd_rows import random_image
from tests.support.tables import read_records, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def mean_label(logits, labels):
    return labels.mean()


def read_csv_rows(folder):
    return [
        row for part in sorted(folder.glob("*.csv")) for row in csv.reader(part.open())
    ]


def test_preview_uses_available_images_and_skips_sidecar_folders(spark, tmp_path):
    folders = ["._1_male_A_20", "2_male_A_20"]
    profiles = [
        {"line_no": n, "profile_path": folder} for n, folder in enumerate(folders)
    ]
    paths = [f"train/images/{folder}/normal.jpg" for folder in folders]
    files = [
        {"file_path": path, "file_bytes": encode_png(random_image(0))} for path in paths
    ]
    tables = write_tables(tmp_path, person_profiles=profiles, image_files=files)
    preview_rows = dataset_plans.preview_augmentations(spark, tables).collect()
    assert [row.file_path for row in preview_rows] == [paths[1]] * 3
