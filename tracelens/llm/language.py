"""Language identification by a small bidirectional recurrent network.

A gated recurrent unit reads the bytes of a text forwards, another backwards;
both states together label every position, and a document's probabilities are
the mean over its positions.  The network is trained in numpy by
backpropagation through time on a bounded sample of labelled documents, then
travels to the tasks, which read every text whole, in chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
CHUNK = 128        # bytes that one row of a batch reads
ROWS = 2048        # rows of a batch


class ByteTagger:
    """Bidirectional gated recurrent network over bytes with one label per position.

    ``weights`` holds, for the forward and then the backward reader, the input
    table (3H x 256), the recurrent matrix (3H x H) and the output matrix
    (labels x H); the thirds of 3H are update gate, reset gate and candidate.
    States are kept as H x rows, so that every step works on long, dense lines.
    """

    def __init__(self, n_labels: int, hidden: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = [rng.normal(0, 0.3, shape).astype(np.float32)
                        for shape in ((3 * hidden, 256), (3 * hidden, hidden), (n_labels, hidden)) * 2]

    def read(self, data: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, real: np.ndarray | None = None,
             trace: list | None = None) -> Iterator[np.ndarray]:
        """State after each step over ``data`` (steps x rows).  Where ``real``
        is 0, a text has ended or not begun, and the state stays zero."""
        size, h = self.hidden, np.zeros((self.hidden, data.shape[1]), inputs.dtype)
        half = inputs.dtype.type(0.5)
        for t, step in enumerate(data):
            x, g = inputs.take(step, axis=1, mode="clip"), recurrent @ h
            gates = x[:2 * size]
            gates += g[:2 * size]
            gates *= half
            np.tanh(gates, out=gates)
            gates *= half
            gates += half
            z, r = gates[:size], gates[size:]
            n = x[2 * size:]
            n += r * g[2 * size:]
            np.tanh(n, out=n)
            if trace is not None:
                trace.append((h, z, r, n, g[2 * size:]))
            h = h - n
            h *= z
            h += n
            if real is not None:
                h *= real[t]
            yield h

    def probabilities(self, data: np.ndarray, real: np.ndarray | None = None) -> np.ndarray:
        """Sum over the positions of each row's label probabilities (labels x rows)."""
        a, b, c, d, e, f = self.weights
        ahead = [c @ h for h in self.read(data, a, b, real)]
        total = np.zeros_like(ahead[0])
        back = self.read(data[::-1], d, e, None if real is None else real[::-1])
        for t, h in zip(range(len(data) - 1, -1, -1), back):
            p = np.exp(np.clip(ahead[t] + f @ h, -60, 60))
            p /= p.sum(axis=0)
            total += p if real is None else p * real[t]
        return total

    def train(self, texts: list[bytes], labels: np.ndarray, *, steps: int = 300, rows: int = 128, length: int = 48,
              rate: float = 0.03, seed: int = 0) -> None:
        """Minimise the cross entropy of all positions by Adam on random stretches of the texts."""
        rng = np.random.default_rng(seed)
        texts = [np.frombuffer(t, np.uint8) for t in texts]
        by_label = [np.flatnonzero(labels == k) for k in range(labels.max() + 1)]
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            truth = rng.integers(0, len(by_label), rows)
            picked = [texts[rng.choice(by_label[k])] for k in truth]
            starts = [rng.integers(0, max(1, len(t) - length + 1)) for t in picked]
            data = np.stack([np.resize(t[s:s + length], length) for t, s in zip(picked, starts)]).T.astype(np.intp)
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for w, g, m, v in zip(self.weights, self.gradients(data, truth), mean, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)

    def gradients(self, data: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy, back through all steps of both readers."""
        ways, traces = (slice(None), slice(None, None, -1)), ([], [])
        states = [np.stack(list(self.read(data[way], *self.weights[3 * k:3 * k + 2], None, traces[k])))[way]
                  for k, way in enumerate(ways)]
        error = np.exp(np.clip(self.weights[2] @ states[0] + self.weights[5] @ states[1], -60, 60))
        error /= error.sum(axis=1, keepdims=True)
        error[:, truth, np.arange(len(truth))] -= 1
        error /= data.size
        out = []
        for k, way in enumerate(ways):
            inputs, recurrent, output = self.weights[3 * k:3 * k + 3]
            changes, d_recurrent, later = [], np.zeros_like(recurrent), 0
            for wrong, (h, z, r, n, g) in zip(error[way][::-1], traces[k][::-1]):
                d = later + output.T @ wrong
                d_n = d * (1 - z) * (1 - n * n)
                d_z, d_r = d * (h - n) * z * (1 - z), d_n * g * r * (1 - r)
                changes.append(np.concatenate([d_z, d_r, d_n]))
                d_g = np.concatenate([d_z, d_r, d_n * r])
                d_recurrent += d_g @ h.T
                later = d * z + recurrent.T @ d_g
            change, step = np.concatenate(changes, axis=1), data[way][::-1].ravel()
            d_inputs = np.stack([np.bincount(step, line, 256) for line in change]).astype(inputs.dtype)
            out += [d_inputs, d_recurrent, np.einsum("tlr,thr->lh", error, states[k])]
        return out

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean label probabilities over all bytes of each text (texts x labels)."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        total = np.zeros((len(texts), self.weights[2].shape[0]))
        full = sizes // CHUNK
        owner = np.repeat(np.arange(len(texts)), full)
        whole = np.frombuffer(b"".join(t[:n * CHUNK] for t, n in zip(texts, full.tolist())), np.uint8).reshape(-1, CHUNK)
        for i in range(0, len(whole), ROWS):
            np.add.at(total, owner[i:i + ROWS], self.probabilities(whole[i:i + ROWS].T.astype(np.intp)).T)
        rest = np.flatnonzero(sizes % CHUNK)
        rest = rest[np.argsort(sizes[rest] % CHUNK, kind="stable")]
        for i in range(0, len(rest), ROWS):
            at = rest[i:i + ROWS]
            width = int(sizes[at[-1]] % CHUNK)
            ends = b"".join(texts[j][full[j] * CHUNK:].ljust(width, b"\0") for j in at.tolist())
            real = (np.arange(width)[:, None] < sizes[at] % CHUNK).astype(np.float32)
            data = np.frombuffer(ends, np.uint8).reshape(-1, width).T
            total[at] += self.probabilities(data.astype(np.intp), real).T
        return total / np.maximum(sizes, 1)[:, None]


def training_sample(docs: DataFrame, *, label_col: str, text_col: str, id_col: str,
                    per_label: int, excerpt: int) -> pd.DataFrame:
    """Up to ``per_label`` documents of every label, each an excerpt of at most
    ``excerpt`` characters from a place that its id decides."""
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    sampled = (docs.filter(F.col(text_col).rlike(r"\p{L}") & F.col(label_col).isNotNull())
               .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(text_col).alias("text"),
                       F.length(text_col).alias("n")))
    start = F.pmod(F.xxhash64("id"), F.greatest(F.col("n") - excerpt + 1, F.lit(1))).cast("int")
    return (sampled.select("id", "label", F.substr("text", start + 1, F.lit(excerpt)).alias("text"))
            .withColumn("rank", rank).filter(F.col("rank") <= per_label)
            .orderBy("label", "rank").select("label", "text").toPandas())


def fit(docs: DataFrame, *, label_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
        per_label: int = 300, excerpt: int = 400) -> tuple[list[str], ByteTagger] | None:
    """Labels in code-point order and the trained network, or None without labelled texts."""
    sample = training_sample(docs, label_col=label_col, text_col=text_col, id_col=id_col,
                             per_label=per_label, excerpt=excerpt)
    if sample.empty:
        return None
    labels = sorted(sample["label"].unique())
    tagger = ByteTagger(len(labels))
    tagger.train([t.encode() for t in sample["text"]], sample["label"].map(labels.index).to_numpy())
    return labels, tagger


def predict(text: Column, model: tuple[list[str], ByteTagger] | None) -> Column:
    """Struct of ``label`` and ``score`` for a text column.

    A null text, one without a letter, and every text where there is no model
    gets the label ``und`` and score 0.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("label"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    labels, tagger = model

    @F.pandas_udf("label string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            pooled = tagger.pooled([t or b"" for t in texts])
            yield pd.DataFrame({"label": [labels[k] for k in pooled.argmax(axis=1)],
                                "score": np.clip(pooled.max(axis=1), 0, 1)})

    return F.when(text.rlike(r"\p{L}"), predicted(text.cast("binary"))).otherwise(unknown)
