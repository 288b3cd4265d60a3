"""What the trained classifiers share: bounded samples of labelled texts, and an optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, each: int, seed: int = 1) -> list[tuple[str, object]]:
    """About ``each`` texts of ``docs`` (``doc_id, text``) for every label of ``labels`` (``doc_id, label``).

    Documents are chosen by a hash of their id. At most ``2 * each`` ids for every label are chosen, so they are
    sent to all tasks that read the texts, and only the chosen texts reach the driver. Texts that are null or
    empty and rows without an id or label are left out.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
    counts = {r[0]: r[1] for r in labels.groupBy("label").count().collect()}
    if not counts:
        return []
    most = 2 * each * len(counts)
    share = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, each / n)))])[F.col("label")]
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labels.where(draw < share).select("doc_id", "label").distinct().limit(most)
    rows = docs.select("doc_id", "text").where("text > ''").join(F.broadcast(chosen), "doc_id").limit(most).collect()
    return sorted(((r["text"], r["label"]) for r in rows), key=lambda x: (x[0], str(x[1])))


class Adam:
    """Adam over a dictionary of arrays, changed in place."""

    def __init__(self, values: dict[str, np.ndarray], rate: float):
        self.values, self.rate, self.steps = values, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in values.items()}
        self.square = {k: np.zeros_like(v) for k, v in values.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.values[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)
