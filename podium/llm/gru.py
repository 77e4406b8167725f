"""A small recurrent language model in numpy.

A gated recurrent unit reads token ids; the next token's probability is that of
its class times that within its class, so a step costs two short softmaxes
instead of one over the vocabulary. Documents are laid end to end in parallel
streams, which are processed window by window. The state is carried from window
to window and cleared after each document, so a document is scored whole,
however long it is; gradients stop at the window's start.
"""

from __future__ import annotations

import heapq

import numpy as np

END = 1
UNITS = 16
WINDOW = 16
# Windows for scoring need no gradients and are longer.
SCORE_WINDOW = 64
# Training reads longer documents in stretches of so many tokens, so that one long document doesn't leave few streams.
STRETCH = 1024


def stretches(docs: list[np.ndarray], size: int) -> tuple[list[np.ndarray], set[int]]:
    """docs in parts of at most size new tokens, and which parts begin with the token before them."""
    found, continued = [], set()
    for doc in docs:
        found.append(doc[:size])
        for at in range(size, len(doc), size):
            continued.add(len(found))
            found.append(doc[at - 1 : at + size])
    return found, continued


class Streams:
    """Documents (arrays of ids, each with its end) laid out in rows of nearly equal length.

    The first token of those in continued is only read, not predicted.
    """

    def __init__(self, docs: list[np.ndarray], rows: int, continued: set[int] = frozenset()) -> None:
        lengths = np.array([len(d) for d in docs])
        rows = max(1, min(rows, int(lengths.sum() // max(lengths.max(initial=1), 1)) + 1))
        free = [(0, r) for r in range(rows)]
        place = []
        for i in np.argsort(-lengths, kind="stable"):
            at, row = heapq.heappop(free)
            place.append((i, row, at))
            heapq.heappush(free, (at + int(lengths[i]), row))
        width = max(at for at, _ in free)
        self.targets = np.full((rows, width), END, dtype=np.int32)
        self.doc = np.full((rows, width), -1, dtype=np.int32)
        for i, row, at in place:
            self.targets[row, at : at + lengths[i]] = docs[i]
            self.doc[row, at : at + lengths[i]] = i
        self.inputs = np.concatenate((np.full((rows, 1), END, dtype=np.int32), self.targets[:, :-1]), axis=1)
        for i, row, at in place:
            self.inputs[row, at] = END
            if i in continued:
                self.doc[row, at] = -1

    def windows(self, size: int):
        for at in range(0, self.targets.shape[1], size):
            yield tuple(x[:, at : at + size].T for x in (self.inputs, self.targets, self.doc))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def softmax(x: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each row, and the logarithm of its target's. Overwrites x."""
    np.minimum(x, 80, out=x)  # exp of more overflows
    of_target = x[np.arange(len(x)), target]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], dtype=x.dtype)
    x /= total[:, None]
    return x, of_target - np.log(total)


def loss(shares: np.ndarray, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Gradient of the weighted log probability of each row's target. Overwrites shares."""
    shares *= -weight[:, None]
    shares[np.arange(len(shares)), target] += weight
    return shares


class Model:
    """Weights by name. Token id i belongs to class i // size."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.w = weights
        self.units = weights["state"].shape[0]
        self.size = weights["word_bias"].shape[1]

    @classmethod
    def start(cls, counts: np.ndarray, classes: int, units: int = UNITS, seed: int = 0) -> Model:
        """Small random weights; the biases give each token its share of the counts (classes * size of them)."""
        rng = np.random.default_rng(seed)
        by_class = counts.reshape(classes, -1) + 0.1
        size = by_class.shape[1]

        def small(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape)

        weights = {
            "input": small(len(counts), 3 * units),
            "state": small(units, 3 * units),
            "state_bias": np.zeros(3 * units),
            "class": small(units, classes),
            "class_bias": np.log(by_class.sum(1) / by_class.sum()),
            "word": small(classes, units, size),
            "word_bias": np.log(by_class / by_class.sum(1, keepdims=True)),
        }
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.w.values()])

    def with_flat(self, values: np.ndarray) -> Model:
        ends = np.cumsum([v.size for v in self.w.values()])[:-1]
        parts = np.split(np.asarray(values, dtype=np.float32), ends)
        return Model({k: p.reshape(v.shape).copy() for (k, v), p in zip(self.w.items(), parts)})

    def run(self, inputs: np.ndarray, state: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States after each step (steps, streams, units) and the last one. keep gets what gradients need."""
        u, w = self.units, self.w
        given = w["input"][inputs]
        cleared = (inputs != END)[..., None].astype(np.float32)
        states = np.empty((*inputs.shape, u), dtype=np.float32)
        for t in range(len(inputs)):
            before = state * cleared[t]
            own = before @ w["state"] + w["state_bias"]
            gates = sigmoid(given[t, :, : 2 * u] + own[:, : 2 * u])
            update, reset = gates[:, :u], gates[:, u:]
            new = np.tanh(given[t, :, 2 * u :] + reset * own[:, 2 * u :])
            state = new + update * (before - new)
            states[t] = state
            if keep is not None:
                keep.append((before, own[:, 2 * u :], update, reset, new))
        return states, state

    def log_probability(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None, weight=None) -> np.ndarray:
        """Natural log probability of each target; with grads, also the gradients of the weighted sum."""
        w, h, t = self.w, states.reshape(-1, self.units), targets.ravel()
        cls, word = t // self.size, t % self.size
        shares, out = softmax(h @ w["class"] + w["class_bias"], cls)
        if grads is not None:
            weight = weight.ravel()
            error = loss(shares, cls, weight)
            grads["class"], grads["class_bias"] = h.T @ error, error.sum(0)
            back = error @ w["class"].T
            grads["word"], grads["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
        order = np.argsort(cls.astype(np.int16), kind="stable")
        ends = np.searchsorted(cls[order], np.arange(len(w["word"]) + 1))
        for c in np.flatnonzero(np.diff(ends)):
            at = order[ends[c] : ends[c + 1]]
            own = h[at]
            shares, found = softmax(own @ w["word"][c] + w["word_bias"][c], word[at])
            out[at] += found
            if grads is not None:
                error = loss(shares, word[at], weight[at])
                grads["word"][c], grads["word_bias"][c] = own.T @ error, error.sum(0)
                back[at] += error @ w["word"][c].T
        if grads is not None:
            grads["states"] = back.reshape(states.shape)
        return out.reshape(targets.shape)

    def gradients(self, inputs, targets, weight, state) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weighted log probability over one window, and the state after it."""
        u, w, kept, grads = self.units, self.w, [], {}
        states, last = self.run(inputs, state, kept)
        self.log_probability(states, targets, grads, weight)
        back = grads.pop("states")
        before, own_new, update, reset, new = (np.stack(x) for x in zip(*kept))
        # What a change of the state does to what goes into the three gates, before their weights.
        to_new = (1 - update) * (1 - new * new)
        to_gates = np.concatenate(((before - new) * update * (1 - update), to_new * own_new * reset * (1 - reset), to_new * reset), axis=2)
        cleared = (inputs != END)[..., None].astype(np.float32)
        from_state, own = np.ascontiguousarray(w["state"].T), np.empty_like(to_gates)
        carried = np.zeros_like(state)
        for t in range(len(inputs) - 1, -1, -1):
            back[t] += carried
            np.multiply(to_gates[t].reshape(-1, 3, u), back[t][:, None], out=own[t].reshape(-1, 3, u))
            carried = (back[t] * update[t] + own[t] @ from_state) * cleared[t]
        flat = own.reshape(-1, 3 * u)
        grads["state"], grads["state_bias"] = before.reshape(-1, u).T @ flat, flat.sum(0)
        own[..., 2 * u :] = back * to_new
        ids = inputs.ravel()
        order = np.argsort(ids, kind="stable")
        found, starts = np.unique(ids[order], return_index=True)
        grads["input"] = np.zeros_like(w["input"])
        grads["input"][found] = np.add.reduceat(flat[order], starts, axis=0)
        return grads, last

    def train(self, docs: list[np.ndarray], moments: dict, rate: float, rows: int = 512) -> None:
        """One pass over docs in place, with Adam steps; moments is kept by the caller between calls."""
        parts, continued = stretches(docs, STRETCH)
        streams = Streams(parts, rows, continued)
        state = np.zeros((len(streams.targets), self.units), dtype=np.float32)
        for inputs, targets, doc in streams.windows(WINDOW):
            weight = (doc >= 0).astype(np.float32)
            grads, state = self.gradients(inputs, targets, weight / max(weight.sum(), 1), state)
            moments["steps"] = n = moments.get("steps", 0) + 1
            for k, g in grads.items():
                mean, square = moments.setdefault(k, (np.zeros_like(g), np.zeros_like(g)))
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                step = rate * min(1, n / 20) / (1 - 0.9**n)
                self.w[k] += step * mean / (np.sqrt(square / (1 - 0.99**n)) + 1e-6)

    def score(self, docs: list[np.ndarray], rows: int = 512) -> np.ndarray:
        """log10 probability of each document."""
        streams = Streams(docs, rows)
        state = np.zeros((len(streams.targets), self.units), dtype=np.float32)
        total = np.zeros(len(docs) + 1)
        for inputs, targets, doc in streams.windows(SCORE_WINDOW):
            states, state = self.run(inputs, state)
            found = self.log_probability(states, targets)
            total += np.bincount(doc.ravel() + 1, weights=found.ravel(), minlength=len(total))
        return total[1:] / np.log(10)
