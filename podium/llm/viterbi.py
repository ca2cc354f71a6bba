"""The best labelling of many sequences at once."""

from __future__ import annotations

import numpy as np


def best_labels(scores: list[np.ndarray], steps: np.ndarray, group: int = 2_000_000) -> list[np.ndarray]:
    """For each array of scores (place x label), the labels with the highest sum of scores and ``steps`` (label x next label).

    Sequences of like length are decoded side by side, at most ``group`` scores together.
    """
    out: list[np.ndarray] = [np.empty(0, int)] * len(scores)
    order = [i for i in np.argsort([len(s) for s in scores], kind="stable") if len(scores[i])]
    at = 0
    while at < len(order):
        most = max(1, min(4096, group // (2 * len(scores[order[at]]) * len(steps))))
        some = [i for i in order[at:at + most] if len(scores[i]) <= 2 * len(scores[order[at]])]
        at += len(some)
        size = np.array([len(scores[i]) for i in some])
        all_scores = np.zeros((size.max(), len(some), len(steps)))
        for g, i in enumerate(some):
            all_scores[: size[g], g] = scores[i]
        best, came = all_scores[0], np.zeros(all_scores.shape, np.int16)
        for t in range(1, len(all_scores)):
            ways = best[:, :, None] + steps
            came[t] = ways.argmax(axis=1)
            best = np.where((t < size)[:, None], ways.max(axis=1) + all_scores[t], best)
        labels, rows, now = np.zeros(all_scores.shape[:2], int), np.arange(len(some)), best.argmax(axis=1)
        for t in range(len(all_scores) - 1, -1, -1):
            labels[t] = now
            now = np.where((t < size) & (t > 0), came[t][rows, now], now)
        for g, i in enumerate(some):
            out[i] = labels[: size[g], g]
    return out
