"""Tell the language of a text with character language models.

Each language gets an interpolated Kneser-Ney model over the characters of its
words. The models share sorted arrays of n-gram hashes, with a column of log
probabilities for each language. A text belongs to the language with the lowest
cross-entropy per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow.llm.repeats import run_starts
from jobflow.llm.words import look_up, mix, split_words, text_chunks, window_hashes

#: Characters of context, and the one predicted.
ORDER = 4
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def characters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the lower-cased words, each between single spaces; the
    positions to predict, which are all but the first; and each one's word."""
    text = b" ".join([b"", *words, b""]).decode("utf-8", "replace").lower()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.arange(1, len(codes))
    word = np.cumsum(codes == 32)[:-1] - 1
    return codes, at, word


def gram_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For n = 0 to ORDER, the hash of the n characters from each position on."""
    values = mix(codes.astype(np.uint64) + np.uint64(1))
    return [np.zeros(len(codes) + 1, np.uint64), *(window_hashes(values, n) + np.uint64(n) for n in range(1, ORDER + 1))]


def context_sizes(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Characters back to the space before the word, that space included."""
    spaces = np.flatnonzero(codes == 32)
    return at - spaces[np.searchsorted(spaces, at) - 1]


class CharacterModels:
    """Models of several languages, trained on (language, text) samples."""

    def __init__(self, samples: dict[str, list[bytes]]):
        self.languages = sorted(samples)
        shape = len(self.languages)
        counts = [self.count(samples[x]) for x in self.languages]
        symbols = len(np.unique(np.concatenate([c[1][0] for c in counts])))
        self.floor = np.full(shape, 1 / (symbols + 1))
        self.grams, self.contexts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        self.chance, self.rest = [self.floor[None]], [np.ones((1, shape))]
        for n in range(1, ORDER + 1):
            keys, first = np.unique(np.concatenate([c[n][0] for c in counts]), return_index=True)
            own, back = (np.concatenate([c[n][k] for c in counts])[first] for k in (1, 2))
            contexts = np.unique(own)
            share, rest = np.zeros((len(keys), shape)), np.ones((len(contexts), shape))
            for k, c in enumerate(counts):
                key, context, _, count = c[n]
                ones, twos = (count == 1).sum(), (count == 2).sum()
                discount = ones / (ones + 2 * twos) if ones and twos else 0.5
                where = np.searchsorted(contexts, context)
                total = np.bincount(where, count, len(contexts))
                kinds = np.bincount(where, minlength=len(contexts))
                share[np.searchsorted(keys, key), k] = (count - discount) / total[where]
                seen = total > 0
                rest[seen, k] = discount * kinds[seen] / total[seen]
            lower = self.chance[-1][np.searchsorted(self.grams[-1], back)] if n > 1 else self.floor[None]
            self.grams.append(keys)
            self.contexts.append(contexts)
            self.chance.append(share + rest[np.searchsorted(contexts, own)] * lower)
            self.rest.append(rest)
        self.chance = [np.log(c).astype(np.float32) for c in self.chance]
        self.rest = [np.log(r).astype(np.float32) for r in self.rest]

    @staticmethod
    def count(texts: list[bytes]) -> dict[int, tuple]:
        """By n: hashes of the n-grams, of their contexts and of the grams without
        the first character, and counts. Below ORDER a gram counts once for each
        different character before it, unless it starts its word."""
        words = split_words(texts)
        distinct, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
        codes, at, word = characters([words.word(i) for i in first])
        hashes, size = gram_hashes(codes), context_sizes(codes, at)
        found = {}
        for n in range(ORDER, 0, -1):
            fits = size + 1 >= n
            end = at[fits]
            begin = end - n + 1
            weight = times[word[fits]].astype(np.float64)
            if n < ORDER:
                inner = size[fits] >= n
                wider = np.where(inner, hashes[n + 1][np.maximum(begin - 1, 0)], np.arange(len(begin), dtype=np.uint64))
                one = np.zeros(len(begin))
                one[np.unique(wider, return_index=True)[1]] = 1
                weight = np.where(inner, one, weight)
            keys, first, inverse = np.unique(hashes[n][begin], return_index=True, return_inverse=True)
            begin = begin[first]
            found[n] = keys, hashes[n - 1][begin], hashes[n - 1][begin + 1], np.bincount(inverse, weight)
        keys, context, _, count = found[1]
        found[1] = keys, np.zeros_like(context), np.zeros_like(context), count
        return found

    def word_scores(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word its log probability by language, its characters with the
        space after it, and whether it has a letter."""
        codes, at, word = characters(words)
        hashes, size = gram_hashes(codes), context_sizes(codes, at)
        total = np.zeros((len(at), len(self.languages)), np.float32)
        open_ = np.arange(len(at))
        for n in range(ORDER, 0, -1):
            fits = size[open_] + 1 >= n
            here = open_[fits]
            begin = at[here] - n + 1
            row, known = look_up(self.grams[n], hashes[n][begin])
            total[here[known]] += self.chance[n][row[known]]
            missed = here[~known]
            row, known = look_up(self.contexts[n], hashes[n - 1][begin[~known]] if n > 1 else np.zeros(len(missed), np.uint64))
            total[missed[known]] += self.rest[n][row[known]]
            open_ = np.concatenate([open_[~fits], missed])
        total[open_] += self.chance[0][0]
        starts = run_starts(word)
        return np.add.reduceat(total, starts), np.diff(np.append(starts, len(word))), np.logical_or.reduceat(letters()[codes[at]], starts)

    def text_scores(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the log probability per character by language, and its
        number of characters, 0 if it has no letter."""
        words = split_words(texts)
        if not len(words.hashes):
            return np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        _, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        score, size, letter = self.word_scores([words.word(i) for i in first])
        text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        add = lambda x: np.bincount(text, x[inverse], len(texts))
        sizes = add(size)
        return np.stack([add(score[:, k]) for k in range(score.shape[1])], 1) / np.maximum(sizes, 1)[:, None], sizes * (add(letter) > 0)


def label_languages(models: CharacterModels, sharpness: float, worst: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(models.languages, object)
        for batch, texts in text_chunks(batches):
            score, size = models.text_scores(texts)
            best = score.argmax(1)
            odds = (score - score.max(1, keepdims=True)) * (sharpness * np.minimum(np.sqrt(size), 50))[:, None]
            sure = np.where(size > 0, 1 / np.exp(odds).sum(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.where(size > 0, names[best], UNKNOWN), pa.string()), pa.array(sure), pa.array((size > 0) & (score.max(1) >= worst))],
                names=["doc_id", "held_out", "lang_pred", "score", "accepted"],
            )

    return run


def sample_by_language(labelled: DataFrame, per_language: int) -> dict[str, list[bytes]]:
    """About `per_language` texts of each language, chosen by a hash of the id."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.element_at(F.create_map(*(F.lit(x) for k, v in counts.items() for x in (k, min(1.0, per_language / v)))), F.col("lang"))
    rows = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text").collect()
    found = {}
    for r in rows:
        if r["text"].split():
            found.setdefault(r["lang"], []).append(r["text"].encode())
    return found


def identify_languages(documents: DataFrame, held_out: Column, per_language: int = 400) -> DataFrame:
    """doc_id, held_out, lang_pred, score (0 to 1) and accepted for every row.

    Models learn from about `per_language` texts of each language among the rows
    with a `lang` that are not held out; a prediction uses the text only.
    `accepted` is false for texts that fit their best language worse than nearly
    all learned ones did, such as other languages. A text that is null or has no
    letter is 'und' with score 0; so is everything if no row can be learned from.
    Repeated and null ids do no harm; other columns are ignored.
    """
    rows = documents.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    samples = sample_by_language(rows.where("lang is not null and text is not null and not held_out"), per_language)
    if not samples:
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    models = CharacterModels({k: v[::2] for k, v in samples.items()})
    rest = [t for v in samples.values() for t in v[1::2]] or [t for v in samples.values() for t in v]
    worst = float(np.quantile(models.text_scores(rest)[0].max(1), 0.005)) - 0.1
    schema = "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean"
    return rows.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text").mapInArrow(label_languages(models, 1.0, worst), schema)
