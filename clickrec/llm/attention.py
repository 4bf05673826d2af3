"""A small causal self-attention language model over subword ids, in numpy.

The softmax has two levels. On the first the most frequent subwords stand alone
and the others are gathered in groups; on the second the members of the group
compete. Rare subwords share one place in the vocabulary and split its
probability by their counts. Texts are cut into blocks; each block attends to
itself and the block before, so context windows overlap and every token is
scored once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 16
WIDTH = 24


class Subwords:
    """Maps subword ids to places in the model's vocabulary, frequent ids first.

    The last place stands for all rare ids; ``within`` is the log share of an id
    in its place.
    """

    ALONE, GROUPS, GROUP_SIZE = 64, 32, 64

    def __init__(self, ids: np.ndarray, counts: np.ndarray, n_ids: int) -> None:
        frequency = np.full(n_ids, 0.01)
        np.add.at(frequency, ids, counts)
        order = np.argsort(-frequency, kind="stable")
        self.n = self.ALONE + self.GROUPS * self.GROUP_SIZE
        self.of = np.full(n_ids, self.n - 1, np.int32)
        self.of[order[:self.n - 1]] = np.arange(self.n - 1)
        self.totals = np.bincount(self.of, frequency, self.n)
        self.within = np.log(frequency / self.totals[self.of]).astype(np.float32)


def blocks_of(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay class sequences out in rows of BLOCK.

    Returns the targets (-1 where padded), whether a row begins a text, and the
    text of each row.
    """
    rows = np.array([-(-len(t) // BLOCK) for t in texts])
    targets = np.full((rows.sum(), BLOCK), -1, np.int32)
    firsts = np.cumsum(rows) - rows
    for at, text in zip(firsts, texts):
        targets.reshape(-1)[at * BLOCK:at * BLOCK + len(text)] = text
    begins = np.zeros(len(targets), bool)
    begins[firsts] = True
    return targets, begins, np.repeat(np.arange(len(texts)), rows)


def _shares(logits: np.ndarray) -> np.ndarray:
    """Softmax over the last axis, in place."""
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=-1, keepdims=True)
    return logits


class AttentionModel:
    """One attention layer with relative positions and a residual, then the two-level softmax."""

    CAUSAL = np.concatenate([np.ones((BLOCK, BLOCK), bool), np.tri(BLOCK, dtype=bool)], axis=1)

    def __init__(self, words: Subwords, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        self.start, self.alone, self.size = words.n, words.ALONE, words.GROUP_SIZE
        shapes = {"embed": (words.n + 1, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
                  "value": (WIDTH, WIDTH), "near": (BLOCK, 2 * BLOCK),
                  "out": (WIDTH, words.ALONE + words.GROUPS),
                  "member": (words.GROUPS, WIDTH, words.GROUP_SIZE)}
        self.weights = {k: (random.normal(size=s) / np.sqrt(WIDTH)).astype(np.float32)
                        for k, s in shapes.items()}
        self.weights["near"][:] = 0
        members = words.totals[words.ALONE:].reshape(words.GROUPS, words.GROUP_SIZE)
        top = np.concatenate([words.totals[:words.ALONE], members.sum(axis=1)])
        self.weights["bias"] = np.log(top / top.sum()).astype(np.float32)
        self.weights["member_bias"] = np.log(
            members / members.sum(axis=1, keepdims=True)).astype(np.float32)

    def _hidden(self, targets: np.ndarray, begins: np.ndarray) -> tuple:
        w = self.weights
        inputs = np.empty_like(targets)
        inputs[:, 1:] = targets[:, :-1]
        inputs[1:, 0] = targets[:-1, -1]
        inputs[0, 0] = self.start
        inputs[begins, 0] = self.start
        x = w["embed"][inputs]
        q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
        both_k, both_v = (np.concatenate([m[np.arange(len(m)) - 1], m], axis=1) for m in (k, v))
        attention = (q * np.float32(WIDTH ** -0.5)) @ both_k.transpose(0, 2, 1)
        attention += np.where(self.CAUSAL, w["near"], np.float32(-1e9))
        np.exp(attention, out=attention)
        attention[begins, :, :BLOCK] = 0
        attention /= attention.sum(axis=2, keepdims=True)
        hidden = (x + attention @ both_v).reshape(-1, WIDTH)
        return inputs, x, q, both_k, both_v, attention, hidden

    def _groups(self, flat: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """First-level class of each target, and the tokens of each group."""
        group = (flat - self.alone) // self.size
        grouped = np.flatnonzero(flat >= self.alone)
        grouped = grouped[np.argsort(group[grouped], kind="stable")]
        parts = np.split(grouped, np.flatnonzero(np.diff(group[grouped])) + 1)
        return (np.where(flat >= self.alone, self.alone + group, flat),
                [(group[p[0]], p) for p in parts if len(p)])

    def log_chances(self, targets: np.ndarray, begins: np.ndarray, rows: int = 512) -> np.ndarray:
        """Natural log probability of every target, 0 where padded.

        Works through ``rows`` blocks at a time, each time with the block before.
        """
        result = np.zeros(targets.shape, self.weights["bias"].dtype)
        for at in range(0, len(targets), rows):
            before = min(at, 1)
            part = slice(at - before, at + rows)
            hidden = self._hidden(targets[part], begins[part])[-1][before * BLOCK:]
            result[at:at + rows] = self._chosen(hidden, targets[at:at + rows].reshape(-1)
                                                ).reshape(-1, BLOCK)
        return result

    def _chosen(self, hidden: np.ndarray, flat: np.ndarray) -> np.ndarray:
        w = self.weights
        top, groups = self._groups(flat)
        logits = hidden @ w["out"]
        logits += w["bias"]
        chosen = logits[np.arange(len(flat)), top]
        np.exp(logits, out=logits)
        chosen -= np.log(logits.sum(axis=1))
        for g, tokens in groups:
            logits = hidden[tokens] @ w["member"][g]
            logits += w["member_bias"][g]
            member = logits[np.arange(len(tokens)), (flat[tokens] - self.alone) % self.size]
            np.exp(logits, out=logits)
            chosen[tokens] += member - np.log(logits.sum(axis=1))
        return np.where(flat < 0, 0, chosen)

    def gradients(self, targets: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log probability."""
        w = self.weights
        inputs, x, q, both_k, both_v, attention, hidden = self._hidden(targets, begins)
        flat = targets.reshape(-1)
        real, n_real = flat >= 0, max((flat >= 0).sum(), 1)
        top, groups = self._groups(flat)
        error = _shares(hidden @ w["out"] + w["bias"])
        error[np.arange(len(flat))[real], top[real]] -= 1
        error[~real] = 0
        error /= n_real
        to_hidden = error @ w["out"].T
        to_member, to_member_bias = np.zeros_like(w["member"]), np.zeros_like(w["member_bias"])
        for g, tokens in groups:
            wrong = _shares(hidden[tokens] @ w["member"][g] + w["member_bias"][g])
            wrong[np.arange(len(tokens)), (flat[tokens] - self.alone) % self.size] -= 1
            wrong /= n_real
            to_hidden[tokens] += wrong @ w["member"][g].T
            to_member[g], to_member_bias[g] = hidden[tokens].T @ wrong, wrong.sum(axis=0)
        to_hidden = to_hidden.reshape(x.shape)
        to_attention = to_hidden @ both_v.transpose(0, 2, 1)
        to_both_v = attention.transpose(0, 2, 1) @ to_hidden
        to_scores = attention * (to_attention
                                 - (to_attention * attention).sum(axis=2, keepdims=True))
        scale = np.float32(WIDTH ** -0.5)
        to_q, to_both_k = to_scores @ both_k * scale, to_scores.transpose(0, 2, 1) @ q * scale

        def own(both: np.ndarray) -> np.ndarray:
            return both[:, BLOCK:] + np.roll(both[:, :BLOCK], -1, axis=0)

        to_k, to_v = own(to_both_k), own(to_both_v)
        flat_x = x.reshape(-1, WIDTH)
        to_x = (to_hidden + to_q @ w["query"].T + to_k @ w["key"].T + to_v @ w["value"].T)
        to_embed = np.zeros_like(w["embed"])
        np.add.at(to_embed, inputs.reshape(-1), to_x.reshape(-1, WIDTH))
        return {"embed": to_embed, "out": hidden.T @ error, "bias": error.sum(axis=0),
                "member": to_member, "member_bias": to_member_bias,
                "query": flat_x.T @ to_q.reshape(-1, WIDTH), "key": flat_x.T @ to_k.reshape(-1, WIDTH),
                "value": flat_x.T @ to_v.reshape(-1, WIDTH), "near": to_scores.sum(axis=0)}

    def train(self, batches: Iterator[tuple[np.ndarray, np.ndarray]], rate: float) -> int:
        """One pass of Adam over batches of (targets, begins); returns the number of steps."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for step, (targets, begins) in enumerate(batches, 1):
            for k, g in self.gradients(targets, begins).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.02 * (g * g - square[k])
                self.weights[k] -= (rate * mean[k] / (1 - 0.9 ** step)
                                    / (np.sqrt(square[k] / (1 - 0.98 ** step)) + 1e-8))
        return step

    def flat(self) -> np.ndarray:
        return np.concatenate([self.weights[k].ravel() for k in sorted(self.weights)])

    def load(self, flat: np.ndarray) -> None:
        for k in sorted(self.weights):
            size = self.weights[k].size
            self.weights[k] = flat[:size].astype(np.float32).reshape(self.weights[k].shape)
            flat = flat[size:]
