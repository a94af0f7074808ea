"""A gated recurrent language model in numpy.

The state after each token predicts the next one in two steps: first its class,
then the token among those of its class. Token ids of one class follow each other, so
a class's weights are a slice. Texts run side by side in lanes; a lane holds
one text after another and keeps its state from window to window, so that
likelihoods are those of whole texts. Training looks back only within a window
(truncated backpropagation).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

# The token before and after every text.
END = 0
STATE = 32
CLASSES = 32
CLASS_SIZE = 32
TOKENS = CLASSES * CLASS_SIZE

_SHAPES = {
    "inputs": (TOKENS, STATE),
    "gates_in": (STATE, 3 * STATE),
    "gates_state": (STATE, 3 * STATE),
    "gates_bias": (3 * STATE,),
    "classes": (STATE, CLASSES),
    "classes_bias": (CLASSES,),
    "tokens": (CLASSES, STATE, CLASS_SIZE),
    "tokens_bias": (CLASSES, CLASS_SIZE),
}
_RATE = 0.08
_LARGEST_STEP = 1.0
_LARGEST_LOGIT = 60  # its exponential is far from the end of single precision
_SCORED_AT_ONCE = 16_384


@dataclass
class Lanes:
    """Token ids side by side: ``inputs[t, lane]`` predicts ``targets[t, lane]``.

    ``fresh`` marks the first step of a text. Lanes are sorted from long to short;
    ``active[t]`` of them still run at step ``t``. ``source`` is the place of each
    target in the texts' tokens, -1 past a lane's end.
    """

    inputs: np.ndarray
    targets: np.ndarray
    fresh: np.ndarray
    source: np.ndarray
    active: np.ndarray


def in_lanes(tokens: np.ndarray, first: np.ndarray, most: int) -> Lanes:
    """Whole texts dealt to lanes, the longest first; text ``i`` is ``tokens[first[i]:first[i + 1]]``, never empty.

    There are at most so many lanes, and few enough for one very long text not to leave the others mostly empty.
    """
    sizes = np.diff(first)
    lanes = max(1, min(most, len(sizes), 2 * len(tokens) // int(sizes.max())))
    filled = [(0, lane) for lane in range(lanes)]
    lane_of, start = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        at, lane = heapq.heappop(filled)
        lane_of[i], start[i] = lane, at
        heapq.heappush(filled, (at + int(sizes[i]), lane))
    length = np.array([at for at, _ in sorted(filled, key=lambda x: x[1])])
    rank = np.empty(lanes, np.int64)
    rank[np.argsort(-length, kind="stable")] = np.arange(lanes)
    steps = np.arange(len(tokens)) - np.repeat(first[:-1] - start, sizes)
    lane = np.repeat(rank[lane_of], sizes)
    source = np.full((length.max(), lanes), -1, np.int64)
    source[steps, lane] = np.arange(len(tokens))
    begins = np.zeros(len(tokens), bool)
    begins[first[:-1]] = True
    before = np.where(begins, END, np.concatenate([[END], tokens[:-1]])[: len(tokens)])
    known = source >= 0
    return Lanes(
        np.where(known, before[source], END), np.where(known, tokens[source], END), begins[source] & known, source, known.sum(1)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Log-probabilities along the last axis, in place."""
    logits -= logits.max(-1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(-1, keepdims=True))
    return logits


def _chosen(logits: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """The log-probability of one choice in each row."""
    np.minimum(logits, _LARGEST_LOGIT, out=logits)
    chosen = logits[np.arange(len(choice)), choice]
    return chosen - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype))


def _softmax_errors(logits: np.ndarray, choice: np.ndarray) -> float:
    """The summed loss of one choice in each column; ``logits`` become the mean loss's gradient by them."""
    n = len(choice)
    logits -= logits.max(0)
    chosen = logits[choice, np.arange(n)]
    np.exp(logits, out=logits)
    total = logits.sum(0)
    loss = np.log(total).sum() - chosen.sum()
    total *= n
    logits /= total
    logits[choice, np.arange(n)] -= 1 / n
    return loss


def _sorted_runs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts token or class ids, and where each id's run begins in it."""
    ids = ids.astype(np.int16)  # numpy sorts these by radix
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    return order, np.append(0, np.flatnonzero(ids[1:] != ids[:-1]) + 1)


def _by_class(targets: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The places of each class's tokens."""
    classes = targets // CLASS_SIZE
    order, edges = _sorted_runs(classes)
    return [(int(classes[order[a]]), order[a:b]) for a, b in zip(edges, [*edges[1:], len(order)])]


class GatedModel:
    """The weights, as views of one vector, and for training the sums of their squared gradients."""

    def __init__(self, vector: np.ndarray):
        self.vector = vector
        self._views = self._named(vector)

    @staticmethod
    def _named(vector: np.ndarray) -> dict[str, np.ndarray]:
        views, at = {}, 0
        for name, shape in _SHAPES.items():
            size = int(np.prod(shape))
            views[name] = vector[at : at + size].reshape(shape)
            at += size
        return views

    @classmethod
    def untrained(cls, uses: np.ndarray, seed: int = 0) -> GatedModel:
        """A model that predicts each token by its share of ``uses``, whatever came before."""
        size = sum(int(np.prod(shape)) for shape in _SHAPES.values())
        model = cls(np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32))
        share = np.log(np.resize(np.append(uses, np.zeros(TOKENS - len(uses))), (CLASSES, CLASS_SIZE)) + 0.5)
        model._views["classes_bias"][:] = _softmax(np.log(np.exp(share).sum(1)))
        model._views["tokens_bias"][:] = _softmax(share)
        model._views["gates_bias"][:] = 0
        return model

    def _advanced(self, given: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The states that follow ``before`` after one token each, with the gates, new content and recurrent part they come from.

        ``given`` is what the tokens add to the gates. All but it are ``[feature, lane]``: numpy is several times faster
        where the long axis is last.
        """
        from_state = self._views["gates_state"].T @ before
        both, recurrent = from_state[: 2 * STATE], from_state[2 * STATE :]
        both += given[:, : 2 * STATE].T
        both *= 0.5
        np.tanh(both, out=both)
        both *= 0.5
        both += 0.5
        new = both[STATE:] * recurrent
        new += given[:, 2 * STATE :].T
        np.tanh(new, out=new)
        after = before - new
        after *= both[:STATE]
        after += new
        return after, both, new, recurrent

    def log_likelihoods(self, tokens: np.ndarray, first: np.ndarray, lanes: int = 256) -> np.ndarray:
        """The natural logarithm of each token's probability given all of its text before it."""
        w, found = self._views, np.empty(len(tokens), np.float32)
        laid = in_lanes(tokens, first, lanes)
        gates, kept = w["inputs"] @ w["gates_in"] + w["gates_bias"], (~laid.fresh).astype(np.float32)
        state = np.zeros((STATE, laid.inputs.shape[1]), np.float32)
        at = 0
        while at < len(laid.active) and laid.active[at]:
            active = laid.active[at]
            to = at + max(1, min(_SCORED_AT_ONCE // active, len(laid.active) - at))
            states = np.empty((to - at, active, STATE), np.float32)
            state = state[:, :active]
            for t in range(at, to):
                state = self._advanced(gates.take(laid.inputs[t, :active], 0), state * kept[t, :active])[0]
                states[t - at] = state.T
            source = laid.source[at:to, :active].ravel()
            real = source >= 0
            targets = laid.targets[at:to, :active].ravel()[real]
            found[source[real]] = self._predicted(states.reshape(-1, STATE)[real], targets)
            at = to
        return found

    def _predicted(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        w, (classes, places) = self._views, np.divmod(targets, CLASS_SIZE)
        found = _chosen(states @ w["classes"] + w["classes_bias"], classes)
        for c, rows in _by_class(targets):
            found[rows] += _chosen(states[rows] @ w["tokens"][c] + w["tokens_bias"][c], places[rows])
        return found

    def gradient(self, inputs: np.ndarray, targets: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """The mean loss's gradient over a window of ``[step, lane]`` ids, the state after it, and the loss."""
        w, (steps, lanes), n = self._views, inputs.shape, inputs.size
        vector = np.zeros_like(self.vector)
        g = self._named(vector)
        gates, kept = w["inputs"] @ w["gates_in"] + w["gates_bias"], (~fresh).astype(vector.dtype)
        states = np.empty((steps, lanes, STATE), vector.dtype)
        befores, made, after = [], [], state.T
        for t in range(steps):
            befores.append(after * kept[t])
            after, *parts = self._advanced(gates.take(inputs[t], 0), befores[t])
            made.append(parts)
            states[t] = after.T

        back, loss = self._predictions_gradient(states.reshape(n, STATE), targets.ravel(), g)
        back = back.reshape(steps, lanes, STATE)
        by_input, total = np.empty_like(back), np.zeros((STATE, lanes), vector.dtype)
        into, through = (np.empty((3 * STATE, lanes), vector.dtype) for _ in range(2))
        ones = np.ones(lanes, vector.dtype)
        for t in reversed(range(steps)):
            both, new, recurrent = made[t]
            keep, reset = both[:STATE], both[STATE:]
            total += back[t].T
            changed = 1 - keep
            changed *= total
            np.multiply(changed, keep, out=into[:STATE])
            into[:STATE] *= befores[t] - new
            changed *= 1 - new * new
            into[2 * STATE :] = changed
            changed *= reset
            through[2 * STATE :] = changed
            changed *= recurrent
            np.multiply(changed, 1 - reset, out=into[STATE : 2 * STATE])
            through[: 2 * STATE] = into[: 2 * STATE]
            g["gates_state"] += (through @ befores[t].T).T
            g["gates_in"] += (into @ w["inputs"].take(inputs[t], 0)).T
            g["gates_bias"] += into @ ones
            by_input[t] = into.T @ w["gates_in"].T
            total *= keep
            total += w["gates_state"] @ through
            total *= kept[t]
        order, used = _sorted_runs(inputs.ravel())
        g["inputs"][inputs.ravel()[order[used]]] = np.add.reduceat(by_input.reshape(n, STATE).take(order, 0), used)
        return vector, after.T, loss / n

    def _predictions_gradient(self, states: np.ndarray, targets: np.ndarray, g: dict[str, np.ndarray]) -> tuple[np.ndarray, float]:
        """The mean loss's gradient by the state before each target, and the summed loss; those by weights go to ``g``."""
        w, n = self._views, len(targets)
        classes, places = np.divmod(targets, CLASS_SIZE)
        order, edges = _sorted_runs(classes)
        states, classes, places = states.take(order, 0), classes[order], places[order]
        error = w["classes"].T @ states.T
        error += w["classes_bias"][:, None]
        loss = _softmax_errors(error, classes)
        g["classes"][:], g["classes_bias"][:] = (error @ states).T, error.sum(1)
        back = error.T @ w["classes"].T
        runs = [(classes[a], slice(a, b)) for a, b in zip(edges, [*edges[1:], n])]
        for c, run in runs:
            np.matmul(w["tokens"][c].T, states[run].T, out=error[:, run])
            error[:, run] += w["tokens_bias"][c][:, None]
        loss += _softmax_errors(error, places)
        ones = np.ones(n, error.dtype)
        for c, run in runs:
            g["tokens"][c], g["tokens_bias"][c] = (error[:, run] @ states[run]).T, error[:, run] @ ones[run]
            back[run] += error[:, run].T @ w["tokens"][c].T
        found = np.empty_like(back)
        found[order] = back
        return found, loss

    def train(self, tokens: np.ndarray, first: np.ndarray, squares: np.ndarray, lanes: int = 256, window: int = 16) -> None:
        """One pass over the texts, changing the weights and the sums of squared gradients.

        The texts form one stream, cut into equally long lanes.
        """
        lanes = max(1, min(lanes, len(tokens) // window))
        steps = len(tokens) // lanes
        fresh = np.zeros(len(tokens), bool)
        fresh[first[:-1]] = True
        before = np.where(fresh, END, np.concatenate([[END], tokens[:-1]])[: len(tokens)])
        laid = [x[: steps * lanes].reshape(lanes, steps).T for x in (before, tokens, fresh)]
        state = np.zeros((lanes, STATE), np.float32)
        for at in range(0, steps, window):
            gradient, state, _ = self.gradient(*(x[at : at + window] for x in laid), state)
            gradient *= min(1, _LARGEST_STEP / max(1e-9, float(np.sqrt(gradient @ gradient))))
            squares += gradient * gradient
            size = np.sqrt(squares)
            size += 1e-6
            gradient *= _RATE
            gradient /= size
            self.vector -= gradient
