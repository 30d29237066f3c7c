"""Brute-force reference implementations, written independently of the library."""

from __future__ import annotations

import base64
import gzip
import io
import json
import math
import struct
import zipfile
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from hashlib import md5

import numpy as np

from classmill.operators.features import CENSUS_FEATURES


def is_train(record_id: int) -> bool:
    return int(md5(f"122423:{record_id}".encode()).hexdigest()[:8], 16) % 10000 < 7000


def compute_auc_metrics(
    labels: Sequence[int], scores: Sequence[float]
) -> tuple[float, float]:
    """Compute ROC AUC by counting concordant pairs and PR AUC by evaluating every threshold."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = np.sort(scores[labels == 1])
    negatives = np.sort(scores[labels == 0])
    concordant = (
        np.searchsorted(negatives, positives, "left")
        + np.searchsorted(negatives, positives, "right")
    ) / 2
    thresholds = np.unique(scores)[::-1]
    tp, fp = (
        len(class_scores) - np.searchsorted(class_scores, thresholds)
        for class_scores in (positives, negatives)
    )
    precision = tp / (tp + fp)
    return concordant.mean() / len(negatives), np.trapezoid(
        [precision[0], *precision], [0, *tp / len(positives)]
    )


class DesignMatrix:
    """Design matrix of complete, labelled census records, with numeric and one-hot encoded categorical features."""

    def __init__(self, records: Sequence[Mapping], drop_rarest: bool = True) -> None:
        self.records = [
            row
            for row in records
            if None not in row.values() and row["income"] in ("<=50K", ">50K")
        ]
        columns = {
            name: [row[name] for row in self.records]
            for name in CENSUS_FEATURES.numbers
        }
        for name in CENSUS_FEATURES.text:
            counts = Counter(row[name] for row in self.records)
            for value in sorted(counts, key=lambda value: (-counts[value], value))[
                : len(counts) - drop_rarest
            ]:
                columns[f"{name}={value}"] = [
                    row[name] == value for row in self.records
                ]
        self.terms = list(columns)
        self.x = np.array(list(columns.values()), float).T
        self.y = np.array([row["income"] == ">50K" for row in self.records], int)
        self.train = np.array([is_train(row["record_id"]) for row in self.records])

    def holdout_areas(self, probabilities: np.ndarray) -> tuple[float, float]:
        return compute_auc_metrics(self.y[~self.train], probabilities[~self.train])

    def best_logistic(
        self, reg: float = 0.0
    ) -> tuple[dict[str, float], float, np.ndarray]:
        """Fit logistic regression with Newton's method. Return the weights, objective and per-record probabilities."""
        y = self.y[self.train]
        stddevs = self.x[self.train].std(axis=0, ddof=1)
        scale = np.array([1, *(1 / sd if sd else 0 for sd in stddevs)])
        x_all = np.column_stack([np.ones(len(self.x)), self.x]) * scale
        x = x_all[self.train]
        penalty = np.array([0] + [reg] * len(stddevs))
        weights = np.zeros(len(scale))
        for _ in range(40):
            p = 1 / (1 + np.exp(-x @ weights))
            hessian = (x.T * p * (1 - p)) @ x / len(y) + np.diag(penalty + 1e-8)
            weights -= 0.5 * np.linalg.solve(
                hessian, x.T @ (p - y) / len(y) + penalty * weights
            )
        objective = (
            np.logaddexp(0, (1 - 2 * y) * (x @ weights)).mean()
            + penalty @ weights**2 / 2
        )
        return (
            dict(zip(["intercept", *self.terms], weights * scale)),
            objective,
            1 / (1 + np.exp(-x_all @ weights)),
        )

    def greedy_tree(self, max_depth: int) -> np.ndarray:
        """Fit a Gini decision tree with exhaustive split search and return per-record probabilities."""
        probabilities = np.zeros(len(self.y))

        def split_node(node_mask: np.ndarray, remaining_depth: int) -> None:
            x = self.x[node_mask & self.train]
            y = self.y[node_mask & self.train]
            probabilities[node_mask], best_split = y.mean(), (
                y.sum() * (1 - y.mean()) - 1e-9,
                None,
                None,
            )
            for feature in range(x.shape[1] if remaining_depth else 0):
                values, bin_ids = np.unique(x[:, feature], return_inverse=True)
                n_left = np.bincount(bin_ids).cumsum()[:-1]
                pos_left = np.bincount(bin_ids, y).cumsum()[:-1]
                impurity = pos_left * (1 - pos_left / n_left) + (y.sum() - pos_left) * (
                    1 - (y.sum() - pos_left) / (len(y) - n_left)
                )
                if len(n_left) and impurity.min() < best_split[0]:
                    best_split = (impurity.min(), feature, values[impurity.argmin()])
            if best_split[1] is not None:
                left_mask = self.x[:, best_split[1]] <= best_split[2]
                split_node(node_mask & left_mask, remaining_depth - 1)
                split_node(node_mask & ~left_mask, remaining_depth - 1)

        split_node(np.ones(len(self.y), bool), max_depth)
        return probabilities


def strict_json(text: str | None) -> object:
    """Parse ``text`` as strict JSON, returning None if it is invalid."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def score_record(record: object, intercept: float, terms: Sequence[tuple]) -> tuple:
    """Score one JSON array element. Return its margin, or the rejection reason and the invalid feature."""
    if not isinstance(record, dict):
        return None, "not_object", None
    margin = intercept
    weights = {(feature, category): weight for feature, category, weight in terms}
    for name in CENSUS_FEATURES.columns:
        value = record.get(name)
        is_categorical = name in CENSUS_FEATURES.text
        if value is None:
            return None, "missing", name
        if type(value) not in ((str,) if is_categorical else (int, float)):
            return None, "wrong_type", name
        if is_categorical and (name, value) not in weights:
            return None, "unseen_category", name
        margin += (
            weights[name, value] if is_categorical else value * weights[name, None]
        )
    return margin, None, None


def predict_png_byte(
    filter_type: int, row: Sequence[int], prev_row: Sequence[int], i: int, channels: int
) -> int:
    left, upper_left = (
        (row[i - channels], prev_row[i - channels]) if i >= channels else (0, 0)
    )
    if filter_type == 4:
        return min(
            (left, prev_row[i], upper_left),
            key=lambda value: abs(left + prev_row[i] - upper_left - value),
        )
    return (0, left, prev_row[i], (left + prev_row[i]) // 2)[filter_type]


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG byte by byte. Return None if the signature or IEND chunk is missing."""
    if not content or not content.startswith(b"\x89PNG") or content[-8:-4] != b"IEND":
        return None
    chunks, stream = {}, io.BytesIO(content[8:])
    while header := stream.read(8):
        chunks[header[4:]] = (
            chunks.get(header[4:], b"")
            + stream.read(int.from_bytes(header[:4]) + 4)[:-4]
        )
    width, height, _, colour_type = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour_type]
    data = iter(zlib.decompress(chunks[b"IDAT"]))
    rows = [[0] * width * channels]
    for _ in range(height):
        filter_type, row = next(data), []
        for i in range(width * channels):
            row.append(
                (next(data) + predict_png_byte(filter_type, row, rows[-1], i, channels))
                % 256
            )
        rows.append(row)
    image = np.array(rows[1:]).reshape(height, width, channels)
    return (
        np.array(list(chunks[b"PLTE"])).reshape(-1, 3)[image[..., 0]]
        if colour_type == 3
        else image
    )


def decode_request_image(payload: str | None) -> np.ndarray | None:
    try:
        text = strict_json(payload)["imagebase64"].replace("\n", "").replace("\r", "")
        return decode_png(base64.b64decode(text, validate=True))
    except (TypeError, KeyError, AttributeError, ValueError):
        return None


def to_rgb(image: np.ndarray) -> np.ndarray:
    return image[..., [0, 1, 2] if image.shape[2] > 2 else [0, 0, 0]]


def resize_lanczos(image: np.ndarray, size: int = 32) -> np.ndarray:
    for axis in (1, 0):
        lines, scale = [], image.shape[axis] / size
        for i in range(size):
            offsets = [
                (j + 0.5 - (i + 0.5) * scale) / max(scale, 1)
                for j in range(image.shape[axis])
            ]
            weights = [
                np.sinc(t) * np.sinc(t / 3) if abs(t) < 3 else 0 for t in offsets
            ]
            lines.append(np.average(image, axis=axis, weights=weights))
        image = np.clip(np.rint(np.stack(lines, axis)), 0, 255)
    return image


def apply_layers(layers: Sequence[Mapping], image: np.ndarray) -> np.ndarray:
    """Run a forward pass of serialized layers on one image (pixel values 0-255) and return class probabilities."""
    x = image / 255
    for layer in layers:
        if layer["kind"] == "max_pool":
            height, width = x.shape[0] // 2, x.shape[1] // 2
            x = (
                x[: 2 * height, : 2 * width]
                .reshape(height, 2, width, 2, -1)
                .max(axis=(1, 3))
            )
        elif layer["kind"] == "dense":
            x = x.ravel() @ np.reshape(layer["weights"], layer["shape"]) + layer["bias"]
        else:
            x = (
                np.pad(x, ((1, 1), (1, 1), (0, 0)))
                if layer["kind"] == "conv_same"
                else x
            )
            kernel, height, width = (
                np.reshape(layer["weights"], layer["shape"]),
                x.shape[0] - 2,
                x.shape[1] - 2,
            )
            x = (
                sum(
                    x[a : a + height, b : b + width] @ kernel[a, b]
                    for a, b in np.ndindex(3, 3)
                )
                + layer["bias"]
            )
        if layer["activation"] != "none":
            x = (
                np.maximum(x, 0)
                if layer["activation"] == "relu"
                else np.exp(x - np.logaddexp.reduce(x))
            )
    return x


def unzip(content: bytes) -> dict[str, bytes]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            entry.filename: archive.read(entry)
            for entry in archive.infolist()
            if not entry.is_dir()
        }
    except (zipfile.BadZipFile, zlib.error):
        return {}


def read_idx(path: str, content: bytes) -> tuple[int, np.ndarray] | None:
    """Parse a gzipped IDX file into its magic number and array. Return None if it is corrupt."""
    try:
        data = gzip.decompress(content)
        magic, *shape = struct.unpack_from(
            ">4I" if path.endswith("-images.gz") else ">2I", data
        )
        return magic, np.frombuffer(
            data, np.uint8, math.prod(shape), 4 + 4 * len(shape)
        ).reshape(shape)
    except (OSError, EOFError, ValueError, struct.error, zlib.error):
        return None


def pair_digits_with_labels(
    files: Mapping[str, bytes],
) -> dict[tuple[str, str, int], tuple[int, np.ndarray]]:
    """Map ``(folder, split, index)`` to ``(label, image)`` for each valid pair of image and label files."""
    digits = {}
    for path, content in files.items():
        folder, _, name = path.rpartition("/")
        split = name.removesuffix("-images.gz")
        if split in ("train", "test"):
            images, labels = read_idx(path, content), read_idx(
                "", files.get(f"{folder}/{split}-labels.gz", b"")
            )
            if images and labels and len(images[1]) == len(labels[1]):
                digits |= {
                    (folder, split, i): (int(labels[1][i]), image)
                    for i, image in enumerate(images[1])
                }
    return digits
