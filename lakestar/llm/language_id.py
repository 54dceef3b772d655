"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a word in both directions and gives every byte a
probability for each language; a document's probabilities are the means over the bytes of its
letters.  It is trained in numpy by backpropagation through time.

Words are the sequences: the state starts anew at each run of letters (at most
``LONGEST_WORD`` of them), so a word that a task has read before needs no second pass and
cost follows the number of different words rather than the length of the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.batches import TextFunction, add_text_columns

UNDETERMINED = "und"
LONGEST_WORD = 32
WORDS = re.compile(r"[^\W\d_]{1,%d}" % LONGEST_WORD)
#: Words whose results a task keeps; beyond it the task starts a new table.
KEPT_WORDS = 400_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Direction:
    """A gated recurrent layer that reads byte sequences of one length from the left."""

    def __init__(self, hidden: int, rng: np.random.Generator):
        self.hidden = hidden
        self.read = (rng.standard_normal((256, 3 * hidden)) * 0.3).astype(np.float32)
        self.carry = (rng.standard_normal((hidden, 3 * hidden)) / np.sqrt(hidden)).astype(np.float32)
        self.bias = np.zeros(3 * hidden, dtype=np.float32)

    def states(self, data: np.ndarray, tape: list | None = None) -> np.ndarray:
        """The state after each byte; ``tape`` gets what the way back needs."""
        size = self.hidden
        inputs = self.read[data] + self.bias
        state = np.zeros((len(data), size), dtype=np.float32)
        out = np.empty((*data.shape, size), dtype=np.float32)
        for at in range(data.shape[1]):
            carried = state @ self.carry
            gates = _sigmoid(inputs[:, at, : 2 * size] + carried[:, : 2 * size])
            keep, reset = gates[:, :size], gates[:, size:]
            fresh = np.tanh(inputs[:, at, 2 * size :] + reset * carried[:, 2 * size :])
            if tape is not None:
                tape.append((state, keep, reset, fresh, carried[:, 2 * size :]))
            state = fresh + keep * (state - fresh)
            out[:, at] = state
        return out

    def gradients(self, data: np.ndarray, tape: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of ``wanted``, the gradient of each state."""
        inputs = np.empty((*data.shape, 3 * self.hidden), dtype=np.float32)
        carry = np.zeros_like(self.carry)
        back = np.zeros_like(wanted[:, 0])
        for at in reversed(range(data.shape[1])):
            state, keep, reset, fresh, carried = tape[at]
            back = back + wanted[:, at]
            d_fresh = back * (1 - keep) * (1 - fresh**2)
            d_keep = back * (state - fresh) * keep * (1 - keep)
            d_reset = d_fresh * carried * reset * (1 - reset)
            inputs[:, at] = np.concatenate([d_keep, d_reset, d_fresh], axis=1)
            d_carried = np.concatenate([d_keep, d_reset, d_fresh * reset], axis=1)
            carry += state.T @ d_carried
            back = back * keep + d_carried @ self.carry.T
        flat = inputs.reshape(-1, inputs.shape[2])
        chosen = np.zeros((len(flat), 256), dtype=np.float32)
        chosen[np.arange(len(flat)), data.ravel()] = 1
        return [chosen.T @ flat, carry, flat.sum(0)]

    def weights(self) -> list[np.ndarray]:
        return [self.read, self.carry, self.bias]


class ByteLanguageModel:
    """Labels every byte of a word with a language."""

    def __init__(self, languages: list[str], hidden: int = 16, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Direction(hidden, rng), Direction(hidden, rng)
        self.out = (rng.standard_normal((2 * hidden, len(languages))) * 0.1).astype(np.float32)
        self.out_bias = np.zeros(len(languages), dtype=np.float32)

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """(words, bytes, languages) for words of one length, given as a matrix of bytes."""
        both = np.concatenate([self.forward.states(data), self.backward.states(data[:, ::-1])[:, ::-1]], axis=2)
        scores = both @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def train(self, words: Iterable[tuple[str, int]], passes: int = 6, rate: float = 0.01, seed: int = 5) -> None:
        """Fit to (word, number of its language) by Adam on batches of words of one length."""
        rng = np.random.default_rng(seed)
        by_length: dict[int, list[tuple[bytes, int]]] = {}
        for word, label in words:
            data = word.encode()
            by_length.setdefault(len(data), []).append((data, label))
        sets = [
            (np.frombuffer(b"".join(w for w, _ in rows), dtype=np.uint8).reshape(len(rows), length), np.array([k for _, k in rows]))
            for length, rows in sorted(by_length.items())
        ]
        weights = [*self.forward.weights(), *self.backward.weights(), self.out, self.out_bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for each in range(passes):
            batches = []
            for data, labels in sets:
                order = rng.permutation(len(labels))
                batches += [(data[part], labels[part]) for part in np.array_split(order, -(-len(order) // 256))]
            for at in rng.permutation(len(batches)):
                step += 1
                speed = rate * (1 - each / passes) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for w, g, m, s in zip(weights, self._gradients(*batches[at]), means, squares, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= speed * m / (np.sqrt(s) + 1e-8)

    def _gradients(self, data: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        there, back = [], []
        both = np.concatenate([self.forward.states(data, there), self.backward.states(data[:, ::-1], back)[:, ::-1]], axis=2)
        scores = both @ self.out + self.out_bias
        error = np.exp(scores - scores.max(axis=2, keepdims=True))
        error /= error.sum(axis=2, keepdims=True)
        error[np.arange(len(labels)), :, labels] -= 1
        error /= data.size
        wanted = error @ self.out.T
        half = self.forward.hidden
        return [
            *self.forward.gradients(data, there, wanted[:, :, :half]),
            *self.backward.gradients(data[:, ::-1], back, wanted[:, ::-1, half:]),
            np.einsum("btk,btl->kl", both, error),
            error.sum((0, 1)),
        ]


def fit_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
    documents: int = 150, characters: int = 2000, words_each: int = 12_000,
) -> ByteLanguageModel | None:
    """Train on rows whose language is known; None if no such row has a letter.

    The sample is bounded: ``documents`` keys of each language, picked by a hash, and from each a
    stretch of ``characters`` at a place that the hash picks too.  Rows that share key and language
    count as one document.  The network learns from ``words_each`` words of a language at most.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    by_hash = Window.partitionBy(lang).orderBy("_order", key)
    picked = (
        known.select(lang, key).distinct().withColumn("_order", F.xxhash64(F.lit("sample"), key))
        .withColumn("_rank", F.row_number().over(by_hash))
        .where(F.col("_rank") <= documents)
    )
    keys = [row[0] for row in picked.select(key).collect()]
    room = F.greatest(F.length(text) - characters, F.lit(0)) + 1
    place = (F.pmod(F.xxhash64(F.lit("place"), key), room.cast("long")) + 1).cast("int")
    rows = (
        known.where(F.col(key).isin(keys))
        .groupBy(lang, key).agg(F.min(F.substring(text, place, F.lit(characters))))
        .collect()
    )
    languages = sorted({row[0] for row in rows})
    words = [
        (word, languages.index(row[0]))
        for row in sorted(rows, key=lambda r: (r[0], str(r[1])))
        for word in WORDS.findall(row[2].lower())
    ]
    if not words:
        return None
    # Every language gets the same number of words, or the network would favour the frequent ones.
    rng = np.random.default_rng(3)
    counts = Counter(label for _, label in words)
    each = min(max(counts.values()), words_each)
    by_language = {k: [w for w in words if w[1] == k] for k in counts}
    words = [rows[i] for rows in by_language.values() for i in rng.integers(len(rows), size=each)]
    model = ByteLanguageModel(languages)
    model.train(words)
    return model


def _identifier(model: ByteLanguageModel | None) -> Callable[[], TextFunction]:
    def start() -> TextFunction:
        number: dict[str, int] = {}
        # For each known word: summed probabilities, labelled bytes by language, and bytes.
        n_lang = len(model.languages) if model else 0
        table = np.zeros((0, 2 * n_lang + 1), dtype=np.float32)

        def learn(words: list[str]) -> None:
            nonlocal table
            first = len(number)
            number.update((word, first + i) for i, word in enumerate(words))
            rows = np.zeros((len(words), 2 * n_lang + 1), dtype=np.float32)
            by_length: dict[int, list[int]] = {}
            data = [word.encode() for word in words]
            for i, word in enumerate(words):
                if any(map(str.isalpha, word)):
                    by_length.setdefault(len(data[i]), []).append(i)
            for length, members in by_length.items():
                for at in range(0, len(members), 4096):
                    part = members[at : at + 4096]
                    matrix = np.frombuffer(b"".join(data[i] for i in part), dtype=np.uint8).reshape(-1, length)
                    each = model.probabilities(matrix)
                    rows[part, :n_lang] = each.sum(1)
                    rows[part, n_lang:-1] = (each.argmax(2)[:, :, None] == np.arange(n_lang)).sum(1)
                    rows[part, -1] = length
            table = np.concatenate([table, rows])

        def identify(texts: list) -> dict:
            nonlocal table
            if model is None:
                return {"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts), "agreement": [0.0] * len(texts)}
            if len(number) > KEPT_WORDS:
                number.clear()
                table = table[:0]
            counts = [Counter(WORDS.findall(text.lower())) if text else {} for text in texts]
            new = dict.fromkeys(word for count in counts for word in count if word not in number)
            if new:
                learn(list(new))
            langs, scores, agreement = [], [], []
            for count in counts:
                at = np.fromiter(map(number.__getitem__, count), dtype=np.int64, count=len(count))
                sums = np.fromiter(count.values(), dtype=np.float64, count=len(count)) @ table[at]
                if not sums[-1]:
                    langs.append(UNDETERMINED), scores.append(0.0), agreement.append(0.0)
                    continue
                best = int(sums[:n_lang].argmax())
                langs.append(model.languages[best])
                scores.append(min(1.0, float(sums[best] / sums[-1])))
                agreement.append(float(sums[n_lang + best] / sums[-1]))
            return {"lang_pred": langs, "score": scores, "agreement": agreement}

        return identify

    return start


def identify_language(df: DataFrame, model: ByteLanguageModel | None, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, ``score`` and ``agreement`` for each whole text.

    ``score`` is the mean probability of the predicted language over all bytes of letters and
    ``agreement`` the share of these bytes whose own label it is.  A null text, one without
    letters, or a missing model gives ``und`` with score 0.
    """
    return add_text_columns(df, text, "lang_pred string, score double, agreement double", _identifier(model))
