"""Small tables of edge cases. All of it, the damaged files included, is made up for the tests."""

import math
from datetime import UTC, datetime, timedelta
from itertools import count, product

import numpy as np

from photomill.functions.paths import PHOTO_STEMS
from photomill.sources.models import NETWORK_SHAPES
from tests.support.encoders import build_onnx_classifier, encode_png

NAN, INF = math.nan, math.inf
START_TIME = datetime(2025, 3, 1, 23, tzinfo=UTC)

PROFILES = [
    ("001_female_A_45", "female", 45),
    ("002_male_A_25", "male", 25),
    ("003-1_male_A_26", "male", 26),
    ("004_female_A_57", "female", 57),
    ("005_female_A_58", "female", 58),
    ("006_male_train_60", "male", 60),
    ('007_male_Ñé 벨마, "x"_061', "male", 19),
    ("_Male__999", "female", 999),
    ("008_female_[a]*?:%20_70", "female", 70),
    ("009_female_A_30\n", "female", 30),
    ("010_male_A_61 ", "male", 61),
    ("011_male_61", "male", 61),
    ("012_male_A_6000", "male", 0),
    ("013_female_A_٦٠", "female", 60),
    ("014_female_A_62", "F", 62),
    ("015_male_A_63", "male", -1),
    ("016_male_A_20", None, None),
    ("017_male_A_64/retakes", "male", 64),
    ("001_female_A_45", "male", 80),
    ("014_female_A_62", "female", 62),
    ("", "male", 33),
    (None, "", 40),
    ("018_male_nofolder_77", "male", 77),
]


def build_all_tables():
    """Return the rows of every standard table, keyed by table name."""
    builders = (
        person_profiles,
        image_files,
        eval_manifest,
        photo_arrays,
        sample_features,
        training_runs,
        sample_scores,
        metric_updates,
        eval_scores,
        model_checkpoints,
    )
    return {builder.__name__: builder() for builder in builders}


def random_image(seed, height=12, width=9, channels=3):
    """Generate an image of random bytes so that any misplaced pixel is detectable."""
    return np.random.default_rng(seed).integers(
        256, size=(height, width, channels), dtype=np.uint8
    )


def person_profiles():
    return [
        {"line_no": 3 * i, "profile_path": path, "gender": gender, "age": age}
        for i, (path, gender, age) in enumerate(PROFILES)
    ][::-1]


def image_files():
    folders = [
        *dict.fromkeys(path for path, _, _ in PROFILES[:-1] if path),
        "099_male_unlisted_65",
    ]
    paths = [
        f"train/images/{folder}/{stem}.jpg"
        for folder in folders
        for stem in PHOTO_STEMS[1::2]
    ]
    names = ["normal.png", "normal (2).jpeg", "normal.v2.jpg"]
    names += ["incorrect_mask.jpeg", "incorrect.jpg"]
    names += [
        "mask4jpg",
        "Mask4.png",
        "mask4.JPG",
        "._mask2.jpg",
        ".mask2.jpg",
        "_mask2.jpg",
    ]
    paths += [f"train/images/006_male_train_60/{name}" for name in names]
    paths += [
        "loose.png",
        "train/loose.png",
        "train/old_images/002_male_A_25/normal.jpg",
    ]
    paths += [
        f"eval/images/{name}" for name in ("a.png", 'b, "c".png', "deep/d.png", "e.txt")
    ]
    files = {
        path: encode_png(random_image(seed), filters=range(5))
        for seed, path in enumerate(paths)
    }
    files["eval/images/grey.png"] = encode_png(random_image(1, channels=1))
    files["eval/images/alpha.png"] = encode_png(random_image(2, channels=4))
    files["eval/images/dot.png"] = encode_png(random_image(3, 1, 1))
    files["eval/images/cut.png"] = encode_png(random_image(4))[:-12]
    files["eval/images/empty.png"] = b""
    files["train/images/001_female_A_45/incorrect_mask.jpg"] = b"\xff\xd8\xff\xe0\x00"
    files["train/images/006_male_train_60/mask2.jpg"] = b"just a note"
    return [
        {
            "file_path": path,
            "modified_at": START_TIME + timedelta(minutes=30 * i),
            "file_size": len(content),
            "file_bytes": content,
        }
        for i, (path, content) in enumerate(files.items())
    ]


def eval_manifest():
    ids = [
        "a.png",
        'b, "c".png',
        "a.png",
        None,
        "",
        "A.png",
        " a.png",
        "gone.png",
        "deep/d.png",
    ]
    ids += [
        "grey.png",
        "alpha.png",
        "dot.png",
        "cut.png",
        "empty.png",
        "e.txt",
        "../../loose.png",
    ]
    return [
        {"line_no": 2 * i, "image_id": name, "ans": 99} for i, name in enumerate(ids)
    ][::-1]


def photo_arrays():
    sizes = [(32, 24)] * 12 + [
        (1, 1),
        (9, 1),
        (1, 7),
        (2, 5),
        (11, 11),
        (24, 32),
        (37, 27),
    ] * 3
    images = [random_image(seed, *size) for seed, size in enumerate(sizes)]
    images += [np.full((32, 24, 3), value, np.uint8) for value in (0, 77, 255)] + [
        images[0]
    ]
    images += [
        random_image(1, channels=1),
        random_image(2, channels=4),
        random_image(3, channels=2),
    ]
    rows = [
        dict(zip(("height", "width", "channels"), img.shape), pixels=img.tobytes())
        for img in images
    ]
    corruptions = [
        {"pixels": None},
        {"pixels": b"\0"},
        {"height": None},
        {"channels": None},
    ]
    corruptions += [{"height": -32, "width": -24}, {"height": 0, "pixels": b""}]
    corruptions += [{"height": 2**31 - 1, "width": 2**31 - 1}]
    rows += [{**rows[0], **corruption} for corruption in corruptions]
    labels = [0, 4, 4, 17, 9, None, 3, -1, 4, 18, 1]
    phases = ["train", "train", "valid", "train", "test"]
    return [
        {
            "photo_id": i**7 - 50,
            "phase": phases[i % 5],
            "class_label": labels[i % 11],
            **row,
        }
        for i, row in enumerate(rows)
    ]


def invalid_vectors(length):
    """Return vectors that are null, have the wrong length, or hold null or non-finite values."""
    non_finite = [[0.5] * (length - 1) + [value] for value in (None, NAN, INF, -INF)]
    return [None, [], [1.0] * 3, [1.0] * (length + 1), *non_finite]


def sample_features():
    """Generate three overlapping classes, with one constant and one duplicate feature."""
    rng = np.random.default_rng(5)
    labels = rng.choice([1, 8, 16], 400).tolist()
    vectors = rng.normal(size=(400, 32)) + np.outer(labels, np.arange(32) % 3) / 40
    vectors[:, 0], vectors[:, 1] = 0.7, vectors[:, 2]
    samples = [
        *zip(labels, vectors.tolist()),
        *((1, vector) for vector in invalid_vectors(32)),
    ]
    samples += [(label, [0.5] * 32) for label in (None, -1, 18)]
    phases = ["train", "train", "valid", "train", "test", "train"]
    return [
        {
            "sample_id": 7 * i - 20,
            "phase": phases[i % 6],
            "class_label": label,
            "features": vector,
        }
        for i, (label, vector) in enumerate(samples)
    ]


def edge_case_logits():
    """Return logits covering ties, signed zeros, extreme values and typical and invalid vectors."""
    edge_cases = [
        [0.0] * 18,
        [-0.0, 0.0] * 9,
        [-1.0] * 16 + [2.5, 2.5],
        [3000.0, -3000.0, 2999.0] * 6,
    ]
    typical = np.random.default_rng(6).normal(0, 3, (9, 18)).tolist()
    return [*edge_cases, *typical, *invalid_vectors(18)]


def sample_scores():
    logits = edge_case_logits()
    labels = [0, 1, 17, 2, 16, None, 7, -1, 0, 18, 5]
    cutmix_params = [
        (3, 0.4),
        (0, 0.0),
        (17, 1.0),
        (None, None),
        (5, None),
        (18, 0.5),
        (2, 1.5),
        (1, NAN),
    ]
    rows = []
    batch_keys = product(
        [1, 2, 3, 4, 99], [1, 4], ["train", "valid"], [0, 0, 0, 0, 0, 1, 1, 1, 2]
    )
    for i, (run_id, epoch, phase, batch_no) in enumerate(batch_keys):
        mix_label, lam = cutmix_params[i % 8] if batch_no == 0 else (None, None)
        rows.append(
            {
                "score_id": i,
                "run_id": run_id,
                "epoch": epoch,
                "phase": phase,
                "batch_no": batch_no,
                "sample_id": i % 13,
                "class_label": labels[i % 11],
                "mix_label": mix_label,
                "lam": lam,
                "logits": logits[i % 21],
                "logged_at": START_TIME,
            }
        )
    return rows + rows[::7] + [rows[1]] * 50


def eval_scores():
    logits = edge_case_logits()
    ids = ["a.png", "A.png", None, "", "gone.png", "a.png", "unlisted.png", "a.png"]
    rows = [
        {
            "eval_score_id": i,
            "image_id": ids[i % 8],
            "run_id": i % 3,
            "logits": logits[i % 21],
            "scored_at": START_TIME + timedelta(hours=i % 5),
        }
        for i in range(90)
    ]
    return rows + rows[::4]


def training_runs():
    columns = (
        "monitor",
        "early_stop",
        "save_period",
        "loss_name",
        "batch_size",
        "cutmix",
    )
    settings = [
        ("min Val_loss", 2, 2, "F1_loss", 4, True),
        ("  max   Val_f1_score ", 1, 1, "CE_loss", 13, True),
        ("min Val_loss", 0, 0, "MSE", 0, None),
        ("min val_loss", 1, 3, "mse", None, None),
        ("min Val_loss", None, None, None, 1, None),
        ("min Val_loss", 1, 1, None, 1, None),
        ("min\tVal_loss", -1, -2, "F1_loss", 1, True),
        ("off", 1, 2, "F1_loss", 1, True),
        (None, 1, 2, "F1_loss", 1, False),
        ("min Val_loss now", 1, 2, "F1_loss", 1, True),
    ]
    # run_id -> (parent, epoch). Covers a chain, a missing parent, a self-loop and a two-run cycle.
    lineage = {2: (1, 2), 3: (2, None), 4: (3, 9), 5: (77, 2)}
    lineage |= {6: (6, 1), 7: (8, 1), 8: (7, 1), 9: (8, 2)}
    lineage |= {run_id: (run_id - 1, run_id % 4) for run_id in range(11, 30)} | {
        10: (4, 0)
    }
    return [
        {
            **dict(zip(columns, settings[(run_id - 1) % 10])),
            **dict(zip(("resumed_from", "resumed_epoch"), lineage.get(run_id, ()))),
            "run_id": run_id,
            "started_at": START_TIME,
            "arch": "small",
            "optimizer": ["AdamW", "AdamW", "AdamW", None, None, "adamw"][run_id % 6],
        }
        for run_id in range(1, 30)
    ]


def metric_updates():
    """Generate metric rows from each run's per-epoch values. None means no validation."""
    curves = {
        1: [0.9, 0.8, 0.8, 0.85, 0.7, 0.75, 0.76, 0.77, 0.6],
        2: [0.1 + 0.2, 0.3, 0.2, 0.1, 0.9],
        3: [NAN, 0.5, INF, 0.6, 0.4],
        4: [0.3, 0.3, 0.3],
        5: [NAN] * 13,
        6: [0.5, 0.6, None, 0.7, 0.1],
        7: [0.2] + [0.9] * 11 + [0.1],
        8: [0.9, -INF],
        77: [0.05, 0.06],
    }
    ids, rows = count(), []

    def log_metric(run_id, epoch, metric, value, batch_no, n):
        key_fields = {
            "run_id": run_id,
            "epoch": epoch,
            "batch_no": batch_no,
            "metric": metric,
        }
        metadata = {"update_id": next(ids), "logged_at": START_TIME}
        rows.append({**metadata, **key_fields, "metric_value": value, "n": n})

    for run_id, curve in curves.items():
        for epoch, value in enumerate(curve, start=1):
            batches = [(2.0, 3), (9.0, 0), (None, 1), (value, None), (1.0, 5)]
            for batch_no, (loss, n) in enumerate(batches):
                log_metric(run_id, epoch, "Train_loss", loss, 5000 * (4 - batch_no), n)
            for metric, n in product(["Val_loss", "Val_f1_score"], [None, 7, -2]):
                log_metric(run_id, epoch, metric, value, 0, n)
    return rows + rows[::5]


def model_checkpoints():
    def build_checkpoint(name, epoch):
        rng = np.random.default_rng(epoch)
        row = {"checkpoint_name": name, "epoch": epoch}
        for (layer, shape), scale in zip(NETWORK_SHAPES.items(), (0.004, 0.2, 0.5)):
            row[f"{layer}_weight"] = rng.normal(0, scale, shape).ravel().tolist()
            row[f"{layer}_bias"] = rng.normal(0, 0.1, shape[0]).tolist()
        return row

    epoch_by_name = {"checkpoint-epoch2": 2, "checkpoint-epoch4": 4, "model_best": 4}
    return [build_checkpoint(name, epoch) for name, epoch in epoch_by_name.items()]


def model_files():
    model_config = {
        "input_height": 8,
        "input_width": 6,
        "crop_top": False,
        "n_features": 3,
    }
    model_bytes = build_onnx_classifier(np.eye(3, 18))
    return [{"model_name": "booth-m", "model_bytes": model_bytes, **model_config}]
