"""A small gated recurrent language model in numpy.

The output is factored: a softmax over word classes, then one over the words of
the class. Training runs through each document in windows and cuts gradients at
their edges. The state is carried from window to window, in training and in
scoring, so the probability of a document takes in its whole past.

Ids: 0 is the end of a document, the words follow by falling frequency, and one
id stands for every rarer word. Class k has the ids k * CLASS_WORDS and up; the
rare id has a class of its own.
"""

from __future__ import annotations

import numpy as np

CLASSES = 48
CLASS_WORDS = 48
RARE = CLASSES * CLASS_WORDS
START = RARE + 1
UNITS = 16
WINDOW = 24
BATCH_DOCUMENTS = 768
RATE = 0.05
STEP_TOKENS = 4096        # gradients are summed over at least so many tokens before a step
LARGEST_SCORE = np.float32(60)

SHAPES = {
    "input": (START + 1, 3 * UNITS), "state": (UNITS, 3 * UNITS),
    "classes": (UNITS, CLASSES + 1), "class_bias": (CLASSES + 1,),
    "words": (CLASSES, UNITS, CLASS_WORDS), "word_bias": (CLASSES, CLASS_WORDS),
}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def log_softmax(x: np.ndarray) -> np.ndarray:
    """Row-wise log-softmax, in place; scores are held where their exponentials are finite."""
    np.clip(x, -LARGEST_SCORE, LARGEST_SCORE, out=x)
    x -= np.log(np.exp(x) @ np.ones((x.shape[1], 1), dtype=x.dtype))
    return x


class RecurrentModel:
    def __init__(self, vector: np.ndarray):
        """``vector`` holds all parameters, in the order of ``SHAPES``."""
        self.vector = np.array(vector, dtype=np.float32)
        self.parameters = self.named(self.vector)
        self.squares = np.full_like(self.vector, 1e-6)
        self.gradient = np.zeros_like(self.vector)
        self.seen = 0

    @staticmethod
    def named(vector: np.ndarray) -> dict[str, np.ndarray]:
        ends = np.cumsum([int(np.prod(shape)) for shape in SHAPES.values()])
        return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(vector, ends[:-1]))}

    @classmethod
    def untrained(cls, counts: np.ndarray) -> RecurrentModel:
        """A model that gives every id its share of ``counts`` (up to RARE, included) whatever came before."""
        random = np.random.default_rng(0)
        size = sum(int(np.prod(shape)) for shape in SHAPES.values())
        model = cls(random.normal(0, 0.1, size))
        words = np.maximum(counts[:RARE].reshape(CLASSES, CLASS_WORDS), 1e-3)
        model.parameters["word_bias"][:] = np.log(words / words.sum(axis=1, keepdims=True))
        model.parameters["class_bias"][:] = np.log(np.append(words.sum(axis=1), max(counts[RARE], 1e-3)) / counts.sum())
        model.parameters["words"][:] = 0
        model.parameters["classes"][:] = 0
        return model

    def forward(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each of the steps (step, document), and what a backward pass needs."""
        given, weights = self.parameters["input"][inputs], self.parameters["state"]
        states, kept = np.empty((*inputs.shape, UNITS), dtype=np.float32), []
        for step in range(len(inputs)):
            recurrent = state @ weights
            gates = sigmoid(given[step, :, :2 * UNITS] + recurrent[:, :2 * UNITS])
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(given[step, :, 2 * UNITS:] + reset * recurrent[:, 2 * UNITS:])
            kept.append((state, update, reset, new, recurrent[:, 2 * UNITS:]))
            state = states[step] = new + update * (state - new)
        return states, kept

    def outputs(self, states: np.ndarray, targets: np.ndarray, gradient: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probabilities of the targets; with ``gradient``, also the gradient of their negated sum by the states."""
        p, rows = self.parameters, np.arange(len(targets))
        of_class = targets // CLASS_WORDS
        classes = log_softmax(states @ p["classes"] + p["class_bias"])
        result = classes[rows, of_class]
        back = None
        if gradient is not None:
            error = np.exp(classes)
            error[rows, of_class] -= 1
            gradient["classes"] += states.T @ error
            gradient["class_bias"] += error.sum(axis=0)
            back = error @ p["classes"].T
        order = np.argsort(of_class.astype(np.uint8), kind="stable")
        edges = np.searchsorted(of_class[order], np.arange(CLASSES + 1))
        for k in np.flatnonzero(np.diff(edges)).tolist():
            chosen = order[edges[k]:edges[k + 1]]
            inside, own = targets[chosen] - k * CLASS_WORDS, states[chosen]
            words = log_softmax(own @ p["words"][k] + p["word_bias"][k])
            result[chosen] += words[np.arange(len(chosen)), inside]
            if gradient is not None:
                error = np.exp(words)
                error[np.arange(len(chosen)), inside] -= 1
                gradient["words"][k] += own.T @ error
                gradient["word_bias"][k] += error.sum(axis=0)
                back[chosen] += error @ p["words"][k].T
        return result, back

    def backward(self, inputs: np.ndarray, kept: list, by_state: np.ndarray, gradient: dict) -> None:
        """Add the gradient by input and state weights, going back to the start of the window."""
        weights = self.parameters["state"]
        by_input = np.empty((*inputs.shape, 3 * UNITS), dtype=np.float32)
        carried = np.zeros_like(by_state[0])
        for step in reversed(range(len(inputs))):
            state, update, reset, new, recurrent = kept[step]
            carried = carried + by_state[step]
            by_new = carried * (1 - update) * (1 - new * new)
            part = by_input[step]
            part[:, :UNITS] = carried * (state - new) * update * (1 - update)
            part[:, UNITS:2 * UNITS] = by_new * recurrent * reset * (1 - reset)
            part[:, 2 * UNITS:] = by_new
            by_recurrent = part.copy()
            by_recurrent[:, 2 * UNITS:] *= reset
            gradient["state"] += state.T @ by_recurrent
            carried = carried * update + by_recurrent @ weights.T
        ids, flat = inputs.ravel(), by_input.reshape(-1, 3 * UNITS)
        order = np.argsort(ids, kind="stable")
        distinct, first = np.unique(ids[order], return_index=True)
        gradient["input"][distinct] += np.add.reduceat(flat[order], first)

    def run(self, documents: list[np.ndarray], learn: bool = False) -> np.ndarray:
        """Natural log-probability of every document (ids ending in 0), in double precision; learns on the way if told to."""
        lengths = np.array([len(ids) for ids in documents], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(documents))
        gradient = self.named(self.gradient) if learn else None
        for group in np.split(order, range(BATCH_DOCUMENTS, len(order), BATCH_DOCUMENTS)) if len(order) else []:
            flat = np.concatenate([part for i in group for part in ([START], documents[i])] + [np.zeros(WINDOW, dtype=np.int64)])
            ends = np.cumsum(lengths[group] + 1)
            starts, state = ends - lengths[group] - 1, np.zeros((len(group), UNITS), dtype=np.float32)
            for at in range(0, int(lengths[group[0]]), WINDOW):
                active = int(np.searchsorted(-lengths[group], -at))
                steps = np.arange(at, min(at + WINDOW, int(lengths[group[0]])))[:, None]
                places = starts[:active] + steps
                valid = steps < lengths[group[:active]]
                inputs = flat[places]
                states, kept = self.forward(inputs, state[:active])
                logs, back = self.outputs(states[valid], flat[places + 1][valid], gradient)
                by_document = np.zeros(valid.shape)
                by_document[valid] = logs
                totals[group[:active]] += by_document.sum(axis=0)
                state = states[-1]
                if learn:
                    by_state = np.zeros_like(states)
                    by_state[valid] = back
                    self.backward(inputs, kept, by_state, gradient)
                    self.seen += len(logs)
                    if self.seen >= STEP_TOKENS:
                        self.step()
        return totals

    def step(self) -> None:
        """Adagrad: each parameter moves by its mean gradient over the root of its squares so far.

        In a step over fewer than ``STEP_TOKENS`` tokens, a token weighs no more than in a full one.
        """
        self.gradient /= max(self.seen, STEP_TOKENS)
        self.squares += self.gradient * self.gradient
        self.vector -= RATE * self.gradient / np.sqrt(self.squares)
        self.gradient[:] = 0
        self.seen = 0
