"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word forwards and backwards, byte by byte, and gives every
position a probability per language; a document's language has the highest mean over
its positions. A word's positions depend on the word alone, so each different word runs
through the network once per task and counts as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgregistry.llm.memory import release_unused

UNDETERMINED = "und"
RESULT_SCHEMA = "struct<lang:string,score:double>"
# Documents per language and words in all that the network is fitted on at most.
DOCUMENTS_PER_LANGUAGE = 300
TRAINING_WORDS = 100_000
HIDDEN = 16
STEPS, BATCH, RATE = 1000, 256, 0.01
# Longer runs of letters are read in pieces of this many characters.
PIECE = 24
WORDS_KEPT = 300_000

# Letters alone: digits such as superscripts and Roman numerals are none.
WORD = r"\p{L}{1,%d}" % PIECE
_WORD = regex.compile(WORD)


def words_in(text: str | None) -> list[str]:
    """The lower-case words of a text, long ones in pieces."""
    return _WORD.findall(text.lower()) if text else []


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _sum_by_byte(letters: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows of each byte value."""
    order = np.argsort(letters, kind="stable")
    present, first = np.unique(letters[order], return_index=True)
    sums = np.zeros((256, rows.shape[1]), rows.dtype)
    sums[present] = np.add.reduceat(rows[order], first)
    return sums


@dataclass
class ByteNetwork:
    """Weights per direction ``d``: ``in_d`` (byte to gates), ``rec_d`` (state to gates),
    with update, reset and candidate gates side by side; ``out`` and ``bias`` map both
    states of a position to languages."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def initialise(self, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        for d in "fb":
            self.weights["in_" + d] = rng.normal(0, 0.3, (256, 3 * HIDDEN)).astype(np.float32)
            self.weights["rec_" + d] = rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.2, (2 * HIDDEN, len(self.languages))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(self.languages), np.float32)

    def _read(self, letters: np.ndarray, active: np.ndarray, d: str, trace: list | None) -> np.ndarray:
        """States after each step; words are in order of falling length, ``active`` of
        them still running at each step."""
        given, recurrent = self.weights["in_" + d], self.weights["rec_" + d]
        states = np.zeros((len(active), letters.shape[1], HIDDEN), np.float32)
        state = np.zeros((active[0], HIDDEN), np.float32)
        for t, n in enumerate(active):
            state = state[:n]
            x, h = given[letters[t, :n]], state @ recurrent
            gates = _sigmoid(x[:, :2 * HIDDEN] + h[:, :2 * HIDDEN])
            update, reset, held = gates[:, :HIDDEN], gates[:, HIDDEN:], h[:, 2 * HIDDEN:]
            fresh = np.tanh(x[:, 2 * HIDDEN:] + reset * held)
            if trace is not None:
                trace.append((state, update, reset, held, fresh))
            state = fresh + update * (state - fresh)
            states[t, :n] = state
        return states

    def _run(self, words: list[bytes], traces: tuple[list, list] | None = None):
        """Probabilities per position of words in order of falling length."""
        lengths = np.array([len(w) for w in words])
        steps = np.arange(lengths[0])[:, None]
        inside = steps < lengths
        letters = np.zeros(inside.shape[::-1], np.uint8)
        letters[inside.T] = np.frombuffer(b"".join(words), np.uint8)
        letters, mirror = letters.T, np.where(inside, lengths - 1 - steps, 0)
        backwards = np.take_along_axis(letters, mirror, 0)
        active = inside.sum(axis=1)
        ahead = self._read(letters, active, "f", traces and traces[0])
        behind = self._read(backwards, active, "b", traces and traces[1])
        both = np.concatenate([ahead, np.take_along_axis(behind, mirror[:, :, None], 0)], axis=2)
        scores = both @ self.weights["out"] + self.weights["bias"]
        shares = np.exp(scores - scores.max(axis=2, keepdims=True))
        shares /= shares.sum(axis=2, keepdims=True)
        return shares, both, inside, mirror, letters, backwards, active

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """For each word, the sum of its positions' probabilities."""
        sums = np.zeros((len(words), len(self.languages)))
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        for at in range(0, len(order), 2048):
            part = order[at:at + 2048]
            shares, _, inside, *_ = self._run([words[i] for i in part])
            sums[part] = (shares * inside[:, :, None]).sum(axis=0)
        return sums

    def gradients(self, words: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over positions, back through time."""
        traces: tuple[list, list] = ([], [])
        shares, both, inside, mirror, letters, backwards, active = self._run(words, traces)
        error = shares.copy()
        error[:, np.arange(len(words)), labels] -= 1
        error *= inside[:, :, None] / inside.sum()
        flat = error.reshape(-1, error.shape[2])
        found = {"out": both.reshape(-1, 2 * HIDDEN).T @ flat, "bias": flat.sum(axis=0)}
        back = error @ self.weights["out"].T
        ahead, behind = back[:, :, :HIDDEN], np.zeros_like(back[:, :, HIDDEN:])
        np.put_along_axis(behind, np.where(inside, mirror, np.arange(len(inside))[:, None])[:, :, None],
                          back[:, :, HIDDEN:], 0)
        for d, given, wanted, trace in (("f", letters, ahead, traces[0]), ("b", backwards, behind, traces[1])):
            recurrent = self.weights["rec_" + d]
            between, changes = np.zeros_like(recurrent), np.zeros((*given.shape, 3 * HIDDEN), np.float32)
            carried = np.zeros((len(words), HIDDEN), np.float32)
            for t in range(len(active) - 1, -1, -1):
                n = active[t]
                state, update, reset, held, fresh = trace[t]
                change = wanted[t, :n] + carried[:n]
                new = change * (1 - update) * (1 - fresh ** 2)
                gates = np.concatenate([change * (state - fresh) * update * (1 - update),
                                        new * held * reset * (1 - reset), new * reset], axis=1)
                between += state.T @ gates
                carried[:n] = change * update + gates @ recurrent.T
                gates[:, 2 * HIDDEN:] = new
                changes[t, :n] = gates
            found |= {"in_" + d: _sum_by_byte(given[inside], changes[inside]), "rec_" + d: between}
        return found

    def fit(self, words: list[bytes], labels: np.ndarray, steps: int = STEPS, seed: int = 1) -> None:
        """Adam on random batches with a falling rate."""
        self.initialise(seed)
        rng, mean, square = np.random.default_rng(seed), {}, {}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(words), BATCH)
            chosen = sorted(chosen, key=lambda i: -len(words[i]))
            for name, g in self.gradients([words[i] for i in chosen], labels[chosen]).items():
                mean[name] = 0.9 * mean.get(name, 0) + 0.1 * g
                square[name] = 0.999 * square.get(name, 0) + 0.001 * g ** 2
                scaled = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)
                self.weights[name] = (self.weights[name] - RATE * (1 - 0.95 * step / steps) * scaled).astype(np.float32)


def sample_keys(labelled: DataFrame, text_column: str, lang_column: str, per_language: int) -> DataFrame:
    """The lowest ``per_language`` text hashes of each language (lang, key); copies count once."""
    lowest = Window.partitionBy("lang").orderBy("key")
    return (labelled.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull())
            .select(F.col(lang_column).alias("lang"), F.xxhash64(text_column).alias("key")).distinct()
            .withColumn("rank", F.row_number().over(lowest)).where(F.col("rank") <= per_language).select("lang", "key"))


def train_language_network(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                           per_language: int = DOCUMENTS_PER_LANGUAGE, most_words: int = TRAINING_WORDS) -> ByteNetwork:
    """Fit a network to at most ``per_language`` documents of each language.

    The documents are those with the lowest text hashes, so the sample does not depend on
    partitioning; languages weigh alike. Rows without text or language are ignored. With
    no usable row the network knows no language and every text is undetermined.
    """
    key = F.xxhash64(text_column)
    chosen = sample_keys(labelled, text_column, lang_column, per_language)
    # Equal texts of one language are one sample, and its words are drawn from the whole text.
    texts = (labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"), key.alias("key"))
             .join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"]))
    words = texts.select("lang", "key", F.posexplode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("at", "word"))
    rows = words.orderBy(F.xxhash64("lang", "key", "at"), "lang", "key", "at").limit(most_words).select("lang", "word").toPandas()
    network = ByteNetwork(sorted(rows["lang"].unique()))
    if len(rows):
        labels = rows["lang"].map({x: i for i, x in enumerate(network.languages)}).to_numpy()
        shares = len(labels) / np.bincount(labels)[labels]
        even = np.random.default_rng(0).choice(len(rows), len(rows), p=shares / shares.sum())
        words_bytes = [w.encode() for w in rows["word"]]
        network.fit([words_bytes[i] for i in even], labels[even])
    return network


class _Reader:
    """Pools documents, keeping the sums of words already read."""

    def __init__(self, network: ByteNetwork):
        self.network, self.rows = network, {}
        self.sums = np.zeros((0, len(network.languages)))

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        langs, scores = [], []
        for at in range(0, len(texts), 1000):
            if len(self.rows) > WORDS_KEPT:
                self.rows, self.sums = {}, self.sums[:0]
            documents = [words_in(t.as_py()) for t in texts.slice(at, 1000)]
            fresh = list(dict.fromkeys(w for d in documents for w in d if w not in self.rows))
            if fresh and self.network.languages:
                self.rows |= {w: len(self.rows) + i for i, w in enumerate(fresh)}
                self.sums = np.concatenate([self.sums, self.network.word_sums([w.encode() for w in fresh])])
            for words in documents:
                if not words or not self.network.languages:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                pooled = self.sums[[self.rows[w] for w in words]].sum(axis=0)
                best = int(pooled.argmax())
                langs.append(self.network.languages[best])
                scores.append(float(min(1.0, pooled[best] / pooled.sum())))
        return langs, scores


def language_of(text: Column | str, network: ByteNetwork) -> Column:
    """The language and score of whole texts, as ``struct<lang, score>``.

    Texts that are null or have no letters are ``und`` with score 0. The score is the mean
    probability of the language over the text's positions.
    """
    @F.arrow_udf(RESULT_SCHEMA)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = _Reader(network)  # its memory of words ends with the task
        for texts in batches:
            langs, scores = reader.predict(texts)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
            del texts
            release_unused()

    # Otherwise a filter on the language is moved below it and runs the network once more.
    return identify.asNondeterministic()(text)
