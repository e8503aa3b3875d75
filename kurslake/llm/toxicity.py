"""Toxicity from a small bidirectional recurrent network over all windows of a text.

Every word enters with a word input (how much more often it occurs in toxic texts) and
two character inputs (the same for its character triples: the largest and the mean), so
unseen spellings of a known word still count. Gated recurrent units read each window of
words in both directions, attention pools their states, and a logistic unit scores the
window. Windows overlap by half and cover the whole text; the largest window score
stands for the document.

Everything is trained with numpy on a bounded labelled sample: each step learns from
every document's currently highest window. Empty and null texts are one empty window.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from kurslake.llm.labelled import calibrate, labelled_sample, probability
from kurslake.llm.texts import text_blocks

WINDOW = 32
STRIDE = 16
HIDDEN = 8
INPUTS = 3
MEMORY_ENTRIES = 400_000
EDGES = ".,;:!?()[]{}<>\"'`*#$%&|-_+=/\\~"


def plain(word: str) -> str:
    """The word without punctuation around it, unless it is nothing else."""
    return word.strip(EDGES) or word


def triples(word: str) -> list[str]:
    marked = f"^{word}$"
    return [marked[i : i + 3] for i in range(len(marked) - 2)]


class _Numbers(dict):
    """A number for every word met, from 1 on, with its inputs computed once."""

    def __init__(self, measure):
        super().__init__()
        self.measure = measure
        self.inputs = array("f", [0.0] * INPUTS)

    def __missing__(self, word: str) -> int:
        self.inputs.extend(self.measure(word))
        number = self[word] = len(self) + 1
        return number


class Evidence:
    """Word and character inputs, learned by counting labelled documents."""

    def __init__(self, words: dict[str, float], grams: dict[str, float]):
        self.words, self.grams = words, grams
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers(self.measure)

    def __getstate__(self):
        return self.words, self.grams

    def __setstate__(self, state):
        self.__init__(*state)

    @classmethod
    def counted(cls, texts: list[str], labels: np.ndarray) -> Evidence:
        def weights(parts_of) -> dict[str, float]:
            counts = Counter(), Counter()
            for text, label in zip(texts, labels):
                counts[int(label)].update(parts_of(text))
            clean, toxic = max(1, int((labels == 0).sum())), max(1, int((labels == 1).sum()))
            return {
                part: math.log((counts[1][part] + 1) / (toxic + 2)) - math.log((counts[0][part] + 1) / (clean + 2))
                for part in counts[0].keys() | counts[1].keys()
                if counts[0][part] + counts[1][part] >= 4
            }

        words_of = lambda text: {plain(word) for word in text.lower().split()}
        return cls(weights(words_of), weights(lambda text: {gram for word in words_of(text) for gram in triples(word)}))

    def measure(self, word: str) -> tuple[float, float, float]:
        key = plain(word)
        weight = self.grams.get
        grams = [weight(gram, 0.0) for gram in triples(key)]
        return self.words.get(key, 0.0), max(grams), sum(grams) / len(grams)

    def inputs(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Inputs of all words end to end, and where each text begins."""
        if len(self.numbers) > MEMORY_ENTRIES:
            self.forget()
        number = self.numbers.__getitem__
        found = [list(map(number, (text or "").lower().split())) for text in texts]
        offsets = np.cumsum([0, *map(len, found)])
        flat = np.fromiter(chain.from_iterable(found), np.int64, offsets[-1])
        return np.array(self.numbers.inputs, np.float32).reshape(-1, INPUTS)[flat], offsets


def window_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window and the text it belongs to; the last window ends with the text."""
    sizes = np.diff(offsets)
    counts = np.maximum(0, -(-(sizes - WINDOW) // STRIDE)) + 1
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    last = np.maximum(0, sizes - WINDOW)[text]
    return offsets[:-1][text] + np.minimum(nth * STRIDE, last), text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedNetwork:
    """Two gated recurrent layers in opposite directions, attention pooling, one output.

    Arrays hold one column per window, so that every gate is one stretch of memory.
    """

    def __init__(self, seed: int = 11, dtype=np.float32):
        rng = np.random.default_rng(seed)
        shape = {"w": (2, 3 * HIDDEN, INPUTS), "u": (2, 3 * HIDDEN, HIDDEN), "b": (2, 3 * HIDDEN, 1), "v": (2 * HIDDEN,), "o": (2 * HIDDEN,), "c": (1,)}
        self.p = {k: (rng.standard_normal(s) * (0.0 if k in "bc" else 0.3)).astype(dtype) for k, s in shape.items()}

    def states(self, x: np.ndarray, way: int, out: np.ndarray, trace: list | None = None) -> None:
        """Write the hidden states (steps, units, windows) of ``x`` (steps, inputs, windows)."""
        w, u, b = self.p["w"][way], self.p["u"][way], self.p["b"][way]
        steps = range(len(x)) if way == 0 else range(len(x) - 1, -1, -1)
        h = np.zeros((HIDDEN, x.shape[2]), x.dtype)
        for t in steps:
            from_x, from_h = w @ x[t], u @ h
            from_x += b
            gates = sigmoid(from_x[: 2 * HIDDEN] + from_h[: 2 * HIDDEN])
            reset, keep = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(from_x[2 * HIDDEN :] + reset * from_h[2 * HIDDEN :])
            if trace is not None:
                trace.append((t, h, reset, keep, new, from_h[2 * HIDDEN :]))
            h = new + keep * (h - new)
            out[t] = h

    def pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = self.p["v"] @ states
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = sum(share * state for share, state in zip(attention, states))
        return self.p["o"] @ pooled + self.p["c"], attention, pooled

    def run(self, x: np.ndarray, traces: tuple[list | None, list | None] = (None, None)) -> np.ndarray:
        states = np.empty((len(x), 2 * HIDDEN, x.shape[2]), x.dtype)
        for way in (0, 1):
            self.states(x, way, states[:, way * HIDDEN : (way + 1) * HIDDEN], traces[way])
        return states

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.pool(self.run(x))[0]

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean logistic loss and its gradient by every parameter."""
        traces: tuple[list, list] = ([], [])
        states = self.run(x, traces)
        logit, attention, pooled = self.pool(states)
        error = (sigmoid(logit) - labels) / len(labels)
        loss = float(np.mean(np.logaddexp(0, logit) - labels * logit))
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["c"][0], g["o"][:] = error.sum(), pooled @ error
        to_pooled = self.p["o"][:, None] * error
        to_attention = (to_pooled * states).sum(axis=1)
        to_scores = attention * (to_attention - (attention * to_attention).sum(axis=0))
        g["v"][:] = (to_scores[:, None] * states).sum(axis=(0, 2))
        to_states = attention[:, None] * to_pooled + to_scores[:, None] * self.p["v"][:, None]
        for way in (0, 1):
            u = self.p["u"][way]
            back = np.zeros((HIDDEN, x.shape[2]), x.dtype)
            for t, before, reset, keep, new, recurrent in reversed(traces[way]):
                dh = back + to_states[t, way * HIDDEN : (way + 1) * HIDDEN]
                d_new = dh * (1 - keep) * (1 - new * new)
                d_keep = dh * (before - new) * keep * (1 - keep)
                d_reset = d_new * recurrent * reset * (1 - reset)
                from_x = np.concatenate([d_reset, d_keep, d_new])
                from_h = np.concatenate([d_reset, d_keep, d_new * reset])
                g["w"][way] += from_x @ x[t].T
                g["b"][way] += from_x.sum(axis=1, keepdims=True)
                g["u"][way] += from_h @ before.T
                back = dh * keep + u.T @ from_h
        return loss, g


class ToxicityModel:
    """Inputs, network and calibration; scores the whole of every text."""

    def __init__(self, evidence: Evidence, network: GatedNetwork):
        self.evidence, self.network = evidence, network
        self.slope, self.intercept = 1.0, 0.0

    def windows(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Inputs of all windows (steps, inputs, windows) and the text of each window."""
        inputs, offsets = self.evidence.inputs(texts)
        nothing = len(inputs)
        columns = np.concatenate([inputs, np.zeros((1, INPUTS), np.float32)]).T.copy()
        starts, text = window_starts(offsets)
        ends = offsets[1:][text]
        x = np.empty((WINDOW, INPUTS, len(text)), np.float32)
        for step in range(WINDOW):
            at = starts + step
            np.take(columns, np.where(at < ends, at, nothing), axis=1, out=x[step])
        return x, text

    def highest(self, texts: list[str | None], chunk: int = 2048) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each text: the largest window log-odds, that window's number, and all window inputs."""
        x, text = self.windows(texts)
        odds = np.concatenate([self.network.log_odds(x[:, :, lo : lo + chunk]) for lo in range(0, len(text), chunk)])
        order = np.lexsort((-odds, text))
        top = order[np.append(True, text[order[1:]] != text[order[:-1]])]
        return odds[top].astype(float), top, x

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return probability(self.slope * self.highest(texts)[0] + self.intercept)


def train(texts: list[str], labels: np.ndarray, share: float, rounds: int = 4, batch: int = 128, rate: float = 0.02) -> ToxicityModel:
    """Fit a model; every round learns from each text's highest window, first by the inputs alone."""
    model = ToxicityModel(Evidence.counted(texts, labels), GatedNetwork())
    x, text = model.windows(texts)
    strength = x[:, 0].max(axis=0) + x[:, 1].max(axis=0)
    order = np.lexsort((-strength, text))
    top = order[np.append(True, text[order[1:]] != text[order[:-1]])]
    p, rng = model.network.p, np.random.default_rng(5)
    mean, square, step = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}, 0
    for _ in range(rounds):
        for _ in range(3):
            shuffled = rng.permutation(len(labels))
            for lo in range(0, len(labels), batch):
                rows = shuffled[lo : lo + batch]
                _, gradient = model.network.gradients(x[:, :, top[rows]], labels[rows].astype(np.float32))
                step += 1
                for k in p:
                    mean[k] += 0.1 * (gradient[k] - mean[k])
                    square[k] += 0.001 * (gradient[k] ** 2 - square[k])
                    p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        odds, top, x = model.highest(texts)
    model.slope, model.intercept = calibrate(np.clip(odds, -8, 8), labels, share)
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows_per_class: int = 1000) -> ToxicityModel | float:
    """Train on a bounded labelled sample; without both classes, the share of toxic labels."""
    sample, share = labelled_sample(documents, labels, "toxic", rows_per_class)
    if sample.label.nunique() < 2:
        return share
    return train(sample.text.tolist(), sample.label.to_numpy(), share)


def score_toxicity(documents: DataFrame, model: ToxicityModel | float) -> DataFrame:
    """All rows and columns of ``documents`` with the probability of toxicity as ``toxicity_score``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*documents.schema.fields, StructField("toxicity_score", DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for block in text_blocks(batches):
            texts = block.column("text").to_pylist()
            scores = np.full(len(texts), fitted) if isinstance(fitted, float) else fitted.scores(texts)
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(scores, pa.float64())], [*block.schema.names, "toxicity_score"])

    return documents.mapInArrow(scored, schema)
