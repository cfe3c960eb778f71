"""A bidirectional gated recurrent network over bytes, in numpy.

It reads equally long byte strings as an (n, length) array and gives each
position a probability for every label.  One direction reads forwards, the
other backwards, and a position's label depends on both states there.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    def __init__(self, labels: int, units: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.units = units
        self.weights = {}
        for way in ("ahead", "back"):
            self.weights[way + "/byte"] = draw(256, 3 * units, scale=0.3)  # update, reset, candidate
            self.weights[way + "/gates"] = draw(units, 2 * units, scale=units ** -0.5)
            self.weights[way + "/state"] = draw(units, units, scale=units ** -0.5)
            self.weights[way + "/out"] = draw(units, labels, scale=units ** -0.5)
        self.weights["bias"] = np.zeros(labels, np.float32)

    @classmethod
    def of(cls, weights: dict[str, np.ndarray]) -> ByteTagger:
        units, labels = weights["ahead/out"].shape
        tagger = cls(labels, units)
        tagger.weights = weights
        return tagger

    def _states(self, way: str, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The state after each position, in reading order."""
        w, u = self.weights, self.units
        h, states = np.zeros((len(data), u), np.float32), []
        for x in (data if way == "ahead" else data[:, ::-1]).T:
            a = w[way + "/byte"][x]
            gates = _sigmoid(a[:, :2 * u] + h @ w[way + "/gates"])
            update, reset = gates[:, :u], gates[:, u:]
            inner = h @ w[way + "/state"]
            new = np.tanh(a[:, 2 * u:] + reset * inner)
            if trace is not None:
                trace.append((x, h, update, reset, inner, new))
            h = new + update * (h - new)
            states.append(h)
        return np.stack(states, 1)

    def _probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        w = self.weights
        scores = ahead @ w["ahead/out"] + back[:, ::-1] @ w["back/out"] + w["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def predict(self, data: np.ndarray) -> np.ndarray:
        """Label probabilities (n, length, labels)."""
        return self._probabilities(self._states("ahead", data), self._states("back", data))

    def gradients(self, data: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions, by backpropagation through time."""
        w, u = self.weights, self.units
        traces, states = {"ahead": [], "back": []}, {}
        for way in traces:
            states[way] = self._states(way, data, traces[way])
        error = self._probabilities(states["ahead"], states["back"])
        error[np.arange(len(data)), :, labels] -= 1
        error *= (importance / data.size)[:, None, None].astype(np.float32)
        out = {"bias": error.sum((0, 1))}
        for way, trace in traces.items():
            mine = error if way == "ahead" else error[:, ::-1]
            out[way + "/out"] = np.einsum("nti,ntk->ik", states[way], mine)
            for name in ("byte", "gates", "state"):
                out[f"{way}/{name}"] = np.zeros_like(w[f"{way}/{name}"])
            later = np.zeros((len(data), u), np.float32)
            for t in range(len(trace) - 1, -1, -1):
                x, before, update, reset, inner, new = trace[t]
                d = later + mine[:, t] @ w[way + "/out"].T
                d_new = d * (1 - update) * (1 - new * new)
                d_inner = d_new * reset
                d_gates = np.hstack([d * (before - new) * update * (1 - update), d_new * inner * reset * (1 - reset)])
                out[way + "/gates"] += before.T @ d_gates
                out[way + "/state"] += before.T @ d_inner
                np.add.at(out[way + "/byte"], x, np.hstack([d_gates, d_new]))
                later = d * update + d_gates @ w[way + "/gates"].T + d_inner @ w[way + "/state"].T
        return out

    def fit(self, groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]], passes: int, batch: int = 256,
            rate: float = 0.01, seed: int = 0) -> None:
        """Adam over ``groups`` of (data, labels, importance), each of one length."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        total = passes * sum(-(-len(g[0]) // batch) for g in groups)
        step = 0
        for _ in range(passes):
            parts = [(g, part) for g, (data, _, _) in enumerate(groups)
                     for part in np.array_split(rng.permutation(len(data)), -(-len(data) // batch))]
            for i in rng.permutation(len(parts)):
                g, part = parts[i]
                step += 1
                pace = rate * (1 - step / (total + 1)) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
                for k, d in self.gradients(*(x[part] for x in groups[g])).items():
                    mean[k] += 0.1 * (d - mean[k])
                    square[k] += 0.001 * (d * d - square[k])
                    self.weights[k] -= pace * mean[k] / (np.sqrt(square[k]) + 1e-8)
