"""A log-bilinear language model over classes of tokens, in numpy."""

from __future__ import annotations

import numpy as np

BATCH = 1024  # tokens whose gradients make one step
NOISE = 64  # noise tokens that a batch shares
RATE = 0.05
CONTEXTS_AT_ONCE = 4096


def contexts(tokens: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The last and the second last token before each one, in texts that each close with ``end``.

    Before a text's first token both are ``end``.
    """
    last = np.concatenate([[end], tokens[:-1]])
    second = np.concatenate([[end], last[:-1]])
    return last, np.where(last == end, end, second)


def _sum_rows(index: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of ``index``, and the sum of the rows of each."""
    order = np.argsort(index.astype(np.int16), kind="stable")  # 16-bit keys sort in linear time
    index = index[order]
    starts = np.flatnonzero(np.concatenate([[True], index[1:] != index[:-1]]))
    return index[starts], np.add.reduceat(rows.take(order, 0), starts)


class LogBilinear:
    """Predicts a token's vector from those of the two before it.

    A token's score is its bias and the product of its vector with the predicted
    one, which is linear in the vectors of the context.  Trained by noise-
    contrastive estimation: it learns to tell the next token from tokens drawn
    by frequency, so a step costs the same however many tokens there are.
    ``log_probabilities`` are normalised over all tokens.
    """

    NAMES = ("seen", "mix", "next", "bias")

    def __init__(self, counts: np.ndarray, width: int = 24, seed: int = 1):
        """Starts as the distribution of ``counts`` (at most 32,767 tokens), whatever the context."""
        random, n = np.random.default_rng(seed), len(counts)
        self.noise = (counts + 0.5) / (counts + 0.5).sum()
        self.seen = random.normal(0, 0.1, (n, width)).astype(np.float32)
        self.mix = np.stack([np.eye(width), np.eye(width) / 2]).astype(np.float32)
        self.next = np.zeros((n, width), np.float32)
        self.bias = np.log(self.noise).astype(np.float32)

    def weights(self) -> np.ndarray:
        return np.concatenate([getattr(self, name).ravel() for name in self.NAMES])

    def set_weights(self, flat: np.ndarray) -> None:
        at = 0
        for name in self.NAMES:
            old = getattr(self, name)
            setattr(self, name, flat[at:at + old.size].reshape(old.shape).astype(np.float32))
            at += old.size

    def predict(self, last: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.seen.take(last, 0) @ self.mix[0] + self.seen.take(second, 0) @ self.mix[1]

    def start_learning(self, seed: int = 1) -> None:
        self.random = np.random.default_rng(seed)
        self.slopes = {name: np.full_like(getattr(self, name), 0.1) for name in self.NAMES}
        self.cumulated = np.cumsum(self.noise)
        self.log_noise = np.log(self.noise * NOISE).astype(np.float32)

    def _step(self, name: str, at: np.ndarray | slice, gradient: np.ndarray) -> None:
        """One step up the gradient, smaller where earlier slopes were steep."""
        slope = self.slopes[name][at] + gradient * gradient
        self.slopes[name][at] = slope
        getattr(self, name)[at] += RATE * gradient / np.sqrt(slope)

    def learn(self, tokens: np.ndarray, last: np.ndarray, second: np.ndarray) -> None:
        """One step for each ``BATCH`` tokens."""
        for i in range(0, len(tokens), BATCH):
            word, one, two = tokens[i:i + BATCH], last[i:i + BATCH], second[i:i + BATCH]
            noise = np.minimum(np.searchsorted(self.cumulated, self.random.random(NOISE)), len(self.noise) - 1)
            seen_one, seen_two = self.seen.take(one, 0), self.seen.take(two, 0)
            guess = seen_one @ self.mix[0] + seen_two @ self.mix[1]
            of_word, of_noise = self.next.take(word, 0), self.next.take(noise, 0)
            true = np.einsum("ij,ij->i", guess, of_word) + self.bias[word] - self.log_noise[word]
            false = guess @ of_noise.T + self.bias[noise] - self.log_noise[noise]
            up, down = (1 - np.tanh(true / 2)) / 2, (-1 - np.tanh(false / 2)) / 2
            toward = up[:, None] * of_word + down @ of_noise

            changes = np.vstack([np.column_stack([up[:, None] * guess, up]),
                                 np.column_stack([down.T @ guess, down.sum(0)])])
            rows, change = _sum_rows(np.concatenate([word, noise]), changes)
            seen = np.vstack([toward @ self.mix[0].T, toward @ self.mix[1].T])
            mix = np.stack([seen_one.T @ toward, seen_two.T @ toward])
            self._step("next", rows, change[:, :-1])
            self._step("bias", rows, change[:, -1])
            self._step("seen", *_sum_rows(np.concatenate([one, two]), seen))
            self._step("mix", slice(None), mix)

    def log_totals(self, last: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For each context, the log of the sum over all tokens that its scores are divided by."""
        out = np.empty(len(last))
        for i in range(0, len(last), CONTEXTS_AT_ONCE):
            scores = self.predict(last[i:i + CONTEXTS_AT_ONCE], second[i:i + CONTEXTS_AT_ONCE]) @ self.next.T + self.bias
            most = scores.max(1)
            out[i:i + CONTEXTS_AT_ONCE] = most + np.log(np.exp(scores - most[:, None]).sum(1))
        return out


class Scorer:
    """Log probabilities under a model; each context is normalised once."""

    def __init__(self, model: LogBilinear):
        self.model, self.size = model, len(model.bias)
        self.totals = np.zeros(self.size ** 2, np.float32)  # by context; 0 until it is needed

    def log_probabilities(self, tokens: np.ndarray, last: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The natural log of each token's probability."""
        codes, where = np.unique(last.astype(np.int64) * self.size + second, return_inverse=True)
        new = codes[self.totals[codes] == 0]
        self.totals[new] = self.model.log_totals(new // self.size, new % self.size)
        scores = np.einsum("ij,ij->i", self.model.predict(last, second), self.model.next.take(tokens, 0))
        return scores + self.model.bias[tokens] - self.totals[codes][where]
