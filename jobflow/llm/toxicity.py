"""Score texts for toxicity with a small recurrent network.

Words enter as a learned vector, which rare words share, joined with the mean of
vectors of their bytes. A gated recurrent network reads each window of a text in both
directions, attention pools its states, and a logistic unit scores the window.
Windows overlap by half, and a text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow.llm.repeats import run_starts
from jobflow.llm.words import PUNCTUATION, look_up, ranges, split_words, text_chunks

WINDOW, STRIDE = 32, 16
WORD_SIZE, BYTE_SIZE, HIDDEN = 12, 4, 8
#: Share of the labelled texts that a word must occur in to get its own vector.
COMMON = 0.01
#: Log odds under which a toxic label counts as an error.
DOUBT = 0.0
#: Steps after which such errors are told apart.
TRUSTED = 30
#: Windows that are scored together.
BATCH = 4096


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Windows:
    """Windows over the words of some texts, as rows into the distinct words. Row
    0 stands for no word; it fills up texts shorter than a window. `rows` has the
    row of each distinct word's vector: 0 for none, 1 for all rare words."""

    def __init__(self, texts: list[bytes], common: np.ndarray):
        words = split_words(texts, fold_case=True, breaks=PUNCTUATION)
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        at, known = look_up(common, distinct)
        self.rows = np.concatenate([[0], np.where(known, at + 2, 1)])
        lengths = words.ends[first] - words.starts[first]
        values = words.raw[ranges(words.starts[first], lengths)]
        folded = np.where((values >= 65) & (values <= 90), values + 32, values)
        self.letters, self.owners, self.lengths = folded, np.repeat(np.arange(len(lengths)), lengths), lengths

        counts = np.diff(words.first)
        number = np.where(counts > WINDOW, -(-(counts - WINDOW) // STRIDE) + 1, 1)
        self.text = np.repeat(np.arange(len(texts)), number)
        step = ranges(np.zeros(len(texts), np.int64), number) * STRIDE
        begin = np.minimum(step, np.maximum(counts - WINDOW, 0)[self.text])
        at = begin[:, None] + np.arange(WINDOW)
        inside = at < counts[self.text][:, None]
        padded = np.append(inverse + 1, 0)
        self.words = np.where(inside, padded[np.where(inside, at + words.first[:-1][self.text][:, None], -1)], 0).astype(np.int32)

    def byte_shares(self, table: np.ndarray) -> np.ndarray:
        """For each distinct word the mean of the table's rows of its bytes."""
        out = np.zeros((len(self.rows), table.shape[1]), np.float32)
        for k in range(table.shape[1]):
            out[1:, k] = np.bincount(self.owners, table[self.letters, k], len(self.lengths)) / self.lengths
        return out


class Network:
    """The weights, their gradients, and Adam's moments."""

    def __init__(self, common: np.ndarray, seed: int = 7):
        self.common = common
        rng = np.random.default_rng(seed)
        size = WORD_SIZE + BYTE_SIZE
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.w = {"word": normal(len(common) + 2, WORD_SIZE, scale=0.1), "byte": normal(256, BYTE_SIZE, scale=0.5)}
        for way in "fb":
            self.w |= {f"x{way}": normal(size, 3 * HIDDEN, scale=size**-0.5), f"h{way}": normal(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5), f"c{way}": np.zeros(3 * HIDDEN, np.float32)}
        self.w |= {"attend": normal(2 * HIDDEN, scale=0.5), "out": normal(2 * HIDDEN, scale=0.5), "bias": np.zeros(1, np.float32)}
        self.moments, self.steps = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}, 0

    def inputs(self, windows: Windows) -> np.ndarray:
        return np.concatenate([self.w["word"][windows.rows], windows.byte_shares(self.w["byte"])], 1)

    def read(self, gates: np.ndarray, words: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States after each word, (time, window, HIDDEN)."""
        weights, h = self.w[f"h{way}"], np.zeros((len(words), HIDDEN), np.float32)
        states = np.zeros((WINDOW, len(words), HIDDEN), np.float32)
        for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
            x, u = gates[words[:, t]], h @ weights
            zr = 1 / (1 + np.exp(-(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])))
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, n, u[:, 2 * HIDDEN :]))
            h = n + z * (h - n)
            states[t] = h
        return states

    def forward(self, inputs: np.ndarray, words: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log odds that each window is toxic."""
        parts = []
        for way in "fb":
            steps = None if keep is None else keep.setdefault(way, [])
            parts.append(self.read(inputs @ self.w[f"x{way}"] + self.w[f"c{way}"], words, way, steps))
        states = np.concatenate(parts, 2)
        share = states @ self.w["attend"]
        share = np.exp(share - share.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        if keep is not None:
            keep |= {"states": states, "share": share, "pooled": pooled}
        return pooled @ self.w["out"] + self.w["bias"][0]

    def learn(self, windows: Windows, chosen: np.ndarray, labels: np.ndarray, weights: np.ndarray, rate: float) -> None:
        """One step of Adam on the weighted cross-entropy of the chosen windows."""
        used, words = np.unique(windows.words[chosen], return_inverse=True)
        words = words.reshape(len(chosen), WINDOW)
        inputs, keep = self.inputs(windows)[used], {}
        slope = ((sigmoid(self.forward(inputs, words, keep)) - labels) * weights / len(labels)).astype(np.float32)
        states, share = keep["states"], keep["share"]
        grad = {"bias": np.array([slope.sum()]), "out": keep["pooled"].T @ slope}
        pooled = slope[:, None] * self.w["out"]
        pull = np.einsum("tbh,bh->tb", states, pooled)
        pull = share * (pull - (share * pull).sum(0))
        grad["attend"] = np.einsum("tb,tbh->h", pull, states)
        above = share[:, :, None] * pooled + pull[:, :, None] * self.w["attend"]
        x = np.zeros_like(inputs)
        for k, way in enumerate("fb"):
            inward, later = self.w[f"h{way}"], np.zeros((len(words), HIDDEN), np.float32)
            gates, recurrent = np.zeros((len(inputs), 3 * HIDDEN), np.float32), np.zeros_like(inward)
            for t, h, z, r, n, u in reversed(keep[way]):
                d = later + above[t, :, k * HIDDEN : (k + 1) * HIDDEN]
                dn = d * (1 - z) * (1 - n * n)
                dz, dr = d * (h - n) * z * (1 - z), dn * u * r * (1 - r)
                inner = np.concatenate([dz, dr, dn * r], 1)
                np.add.at(gates, words[:, t], np.concatenate([dz, dr, dn], 1))
                recurrent += h.T @ inner
                later = d * z + inner @ inward.T
            grad |= {f"h{way}": recurrent, f"x{way}": inputs.T @ gates, f"c{way}": gates.sum(0)}
            x += gates @ self.w[f"x{way}"].T
        grad["word"] = np.zeros_like(self.w["word"])
        np.add.at(grad["word"], windows.rows[used], x[:, :WORD_SIZE])
        grad["byte"] = np.zeros_like(self.w["byte"])
        own = np.zeros((len(windows.rows), BYTE_SIZE), np.float32)
        own[used] = x[:, WORD_SIZE:]
        own = own[1:] / windows.lengths[:, None]
        for k in range(BYTE_SIZE):
            grad["byte"][:, k] = np.bincount(windows.letters, own[windows.owners, k], 256)
        self.steps += 1
        for name, g in grad.items():
            mean, square = self.moments[name]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.w[name] -= (rate * mean / (1 - 0.9**self.steps) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)).astype(np.float32)

    def window_odds(self, windows: Windows) -> np.ndarray:
        inputs = self.inputs(windows)
        return np.concatenate([self.forward(inputs, windows.words[k : k + BATCH]) for k in range(0, len(windows.words), BATCH)])

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic: that of its worst window."""
        windows = Windows(texts, self.common)
        return sigmoid(np.maximum.reduceat(self.window_odds(windows), run_starts(windows.text))).astype(np.float64)


def common_words(texts: list[bytes]) -> np.ndarray:
    """Sorted hashes of the words in at least a share COMMON of the texts."""
    words = split_words(texts, fold_case=True, breaks=PUNCTUATION)
    own = [np.unique(words.hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
    distinct, count = np.unique(np.concatenate(own), return_counts=True)
    return distinct[count >= max(5, COMMON * len(texts))]


def train(texts: list[bytes], labels: np.ndarray, steps: int = 150, batch: int = 128, rate: float = 0.02) -> Network:
    """Fit to labelled texts in about `steps` steps or more. Each round learns from the window of every text that
    scores highest so far, as only some windows of a toxic text are toxic, and
    from one more window of each text that is not. As labels hold errors, toxic
    texts without a window above DOUBT are left out after TRUSTED steps, before the
    network has had time to learn them by heart."""
    common = common_words(texts)
    network, rng = Network(common), np.random.default_rng(1)
    windows = Windows(texts, common)
    first = run_starts(windows.text)
    number = np.diff(np.append(first, len(windows.text)))
    rounds = max(5, steps * batch // (2 * len(texts)))
    for k in range(rounds):
        odds = network.window_odds(windows) if k else rng.random(len(windows.text))
        worst = np.lexsort((odds, windows.text))[first + number - 1]
        clean = np.flatnonzero(labels == 0)
        more = first[clean] + rng.integers(0, number[clean])
        fits = (labels == 0) | (odds[worst] > DOUBT) if network.steps >= TRUSTED else np.ones(len(labels), bool)
        chosen, target = np.concatenate([worst[fits], more]), np.concatenate([labels[fits], np.zeros(len(more))])
        weight = np.where(target == 1, len(target) / max(target.sum(), 1), len(target) / (target == 0).sum()) / 2
        order = rng.permutation(len(chosen))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            network.learn(windows, chosen[some], target[some], weight[some], rate * (1 - k / rounds))
    return network


def labelled_sample(documents: DataFrame, labels: DataFrame, held_out: Column, per_class: int) -> tuple[list[bytes], np.ndarray]:
    """About `per_class` toxic and as many other texts, chosen by a hash of the id."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out).groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return [], np.zeros(0)
    share = F.when(F.col("toxic") == 1, min(1.0, per_class / counts[1])).otherwise(min(1.0, per_class / counts[0]))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect()
    # In one order, so that the same rows always train the same network.
    rows = sorted(rows)
    return [r["text"].encode() for r in rows], np.array([r["toxic"] for r in rows], np.float64)


def fit(documents: DataFrame, labels: DataFrame, held_out: Column, per_class: int = 1000) -> Network | None:
    """A network learned from about `per_class` texts of each label that are not
    held out; None if a label is missing there."""
    texts, marks = labelled_sample(documents, labels, held_out, per_class)
    return train(texts, marks) if 0 < marks.sum() < len(marks) else None


def score_toxicity(documents: DataFrame, network: Network | None) -> DataFrame:
    """The documents with a double column `toxicity` from 0 to 1 in place of any
    column of that name.

    Every window of every whole text is scored; a null text counts as empty and
    an empty one as a window without words. Without a network all scores are 0.
    Only the text is used, so repeated rows score alike.
    """
    documents = documents.drop("toxicity")
    if network is None:
        return documents.withColumn("toxicity", F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            yield batch.append_column("toxicity", pa.array(network.score(texts)))

    return documents.mapInArrow(run, documents.withColumn("toxicity", F.lit(0.0)).schema)


def drop_toxic(documents: DataFrame, labels: DataFrame, at_least: float = 0.5) -> DataFrame:
    """The documents that a network learned from the labels scores under
    `at_least`, unchanged; all of them if it has no labels to learn from."""
    network = fit(documents, labels, F.lit(False))
    if network is None:
        return documents

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            yield batch.filter(pa.array(network.score(texts) < at_least))

    return documents.mapInArrow(run, documents.schema)
