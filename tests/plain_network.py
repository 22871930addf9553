"""Naive NumPy reference implementation of the CNN, used to compute expected values in tests."""

from __future__ import annotations

import re
import string

import numpy as np

from tests.helpers import read_rows

_SEPARATORS = "[ \t\n" + re.escape(string.punctuation.replace("'", "")) + "]"


def max_pooled_activation(
    vectors: np.ndarray, width: int, kernel: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Return the maximum ReLU activation over all windows of a fully padded sequence."""
    windows = [
        vectors[start : start + width].ravel()
        for start in range(len(vectors) - width + 1)
    ]
    return np.maximum((np.array(windows) @ kernel + bias).max(axis=0), 0)


def predict_with_saved_network(
    model_dir: str, texts: list[str], seq_len: int = 100
) -> list[float]:
    embeddings = {
        row["term"]: row["embedding"] for row in read_rows(model_dir, "cnn_embeddings")
    }
    filters = read_rows(model_dir, "cnn_filters")

    def predict(text: str) -> float:
        words = [
            word
            for word in re.split(_SEPARATORS, text.lower())
            if word and word in embeddings
        ]
        vectors = np.array(
            [embeddings[word] for word in ([""] * seq_len + words)[-seq_len:]]
        )
        return sum(
            f["out_weight"]
            * max_pooled_activation(
                vectors, f["width"], np.array(f["kernel"]), f["bias"]
            )
            for f in filters
        )

    return [float(predict(text)) for text in texts]


def nearest_rating(prediction: float) -> int:
    return round(min(5, max(1, prediction)))
