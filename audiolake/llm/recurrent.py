"""A small gated recurrent network over word classes, in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 24
LANES, WINDOW = 128, 16  # truncated backpropagation: texts side by side, steps at a time
RATE = 0.015
SIDE_BY_SIDE = 1024  # texts that are scored together; their states stay in a core's cache


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


class GatedNetwork:
    """Predicts the class of the next token from those before it in the same text.

    The last class ends a text; it is also the input before the first token,
    and clears the state.
    """

    SHAPES = ("inputs", "state", "output", "bias")

    def __init__(self, frequencies: np.ndarray):
        n, rng = len(frequencies), np.random.default_rng(5)
        self.inputs = rng.normal(0, 0.1, (n, 3 * HIDDEN)).astype(np.float32)
        self.state = rng.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)).astype(np.float32)
        self.output = np.zeros((HIDDEN, n), np.float32)
        self.bias = np.log((frequencies + 0.5) / (frequencies + 0.5).sum()).astype(np.float32)

    def weights(self) -> np.ndarray:
        return np.concatenate([getattr(self, k).ravel() for k in self.SHAPES])

    def set_weights(self, flat: np.ndarray) -> None:
        at = 0
        for k in self.SHAPES:
            old = getattr(self, k)
            setattr(self, k, flat[at:at + old.size].reshape(old.shape).astype(np.float32))
            at += old.size

    def _step(self, h: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        x, g = self.inputs.take(tokens, axis=0), h @ self.state
        gates = _sigmoid(x[:, :2 * HIDDEN] + g[:, :2 * HIDDEN])
        r, z, q = gates[:, :HIDDEN], gates[:, HIDDEN:], g[:, 2 * HIDDEN:]
        new = r * q
        new += x[:, 2 * HIDDEN:]
        np.tanh(new, out=new)
        after = h - new
        after *= z
        after += new
        return after, r, z, q, new

    def _log_probability_of(self, h: np.ndarray, targets: np.ndarray) -> np.ndarray:
        logits = h @ self.output
        logits += self.bias
        logits -= logits.max(axis=1, keepdims=True)
        own = logits[np.arange(len(h)), targets]
        return own - np.log(np.exp(logits, out=logits).sum(axis=1))

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log probability of each text's classes, every text read to its end.

        Texts of like length advance side by side and keep their state from
        window to window.
        """
        total = np.zeros(len(texts))
        order = np.argsort([-len(t) for t in texts], kind="stable")
        for at in range(0, len(order), SIDE_BY_SIDE):
            some = order[at:at + SIDE_BY_SIDE]
            total[some] = self._score([texts[i] for i in some])
        return total

    def _score(self, texts: list[np.ndarray]) -> np.ndarray:
        """:meth:`score` for texts in order of length, the longest first."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        # The tokens of all texts at each place, one place after the other.
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        flat = np.concatenate(texts)[np.argsort(place, kind="stable")].astype(np.int64)
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        h = np.zeros((len(texts), HIDDEN), np.float32)
        last = np.full(len(texts), len(self.bias) - 1)
        total, states, held, begin, done = np.zeros(len(texts)), [], 0, 0, 0
        for t, n in enumerate(active.tolist()):
            h = self._step(h[:n], last[:n])[0]
            last = flat[begin:begin + n]
            begin += n
            states.append(h)
            held += n
            if held >= SIDE_BY_SIDE or t == len(active) - 1:
                found = self._log_probability_of(np.concatenate(states), flat[done:begin])
                for s in states:
                    total[:len(s)] += found[:len(s)]
                    found = found[len(s):]
                states, held, done = [], 0, begin
        return total

    def train(self, texts: list[np.ndarray]) -> int:
        """One pass of truncated backpropagation over texts that each end with the last class.

        Every token is predicted; the first ones are repeated to fill the last lane.
        """
        stream = np.concatenate(texts).astype(np.int64) if texts else np.zeros(0, np.int64)
        if not len(stream):
            return 0
        steps = -(-len(stream) // LANES)
        end = len(self.bias) - 1
        filled = np.resize(stream, steps * LANES)
        targets = filled.reshape(LANES, steps).T
        lanes = np.append(end, filled[:-1]).reshape(LANES, steps).T
        mean, square = np.zeros(len(self.weights())), np.zeros(len(self.weights()))
        h = np.zeros((LANES, HIDDEN), np.float32)
        for number, at in enumerate(range(0, steps, WINDOW), 1):
            tape = []
            for tokens in lanes[at:at + WINDOW]:
                h = h * (tokens != end)[:, None]
                tape.append((tokens, h, *self._step(h, tokens)))
                h = tape[-1][2]
            gradient = self._gradient(tape, targets[at:at + WINDOW])
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            step = mean / (1 - 0.9 ** number) / (np.sqrt(square / (1 - 0.99 ** number)) + 1e-8)
            self.set_weights(self.weights() - RATE * step)
        return len(stream)

    def _gradient(self, tape: list[tuple], targets: np.ndarray) -> np.ndarray:
        """How the weights change the mean loss of a window, in the order of :meth:`weights`."""
        states = np.concatenate([x[2] for x in tape])
        error = states @ self.output + self.bias
        error -= error.max(axis=1, keepdims=True)
        np.exp(error, out=error)
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(states)), targets.ravel()] -= 1
        error /= len(states)
        down = (error @ self.output.T).reshape(len(tape), -1, HIDDEN)
        lanes, end = down.shape[1], len(self.bias) - 1
        # What reaches the gates of every step, from the inputs and through the state.
        outside = np.empty((len(tape), lanes, 3 * HIDDEN), np.float32)
        through = np.empty_like(outside)
        weights, back = self.state.T.copy(), np.zeros((lanes, HIDDEN), np.float32)
        for at in range(len(tape) - 1, -1, -1):
            tokens, before, _, r, z, q, new = tape[at]
            grad = back + down[at]
            d_new = grad * (1 - z) * (1 - new * new)
            own = outside[at]
            own[:, :HIDDEN] = d_new * q * r * (1 - r)
            own[:, HIDDEN:2 * HIDDEN] = grad * (before - new) * z * (1 - z)
            own[:, 2 * HIDDEN:] = d_new
            through[at] = own
            through[at, :, 2 * HIDDEN:] *= r
            back = (grad * z + through[at] @ weights) * (tokens != end)[:, None]
        tokens = np.concatenate([x[0] for x in tape])
        order = np.argsort(tokens, kind="stable")
        first = np.flatnonzero(np.diff(tokens[order], prepend=-1))
        inputs = np.zeros_like(self.inputs)
        inputs[tokens[order[first]]] = np.add.reduceat(outside.reshape(-1, 3 * HIDDEN)[order], first)
        state = np.concatenate([x[1] for x in tape]).T @ through.reshape(-1, 3 * HIDDEN)
        return np.concatenate([inputs.ravel(), state.ravel(), (states.T @ error).ravel(), error.sum(axis=0)])
