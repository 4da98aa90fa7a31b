"""A bidirectional gated recurrent network with attention pooling, in numpy.

It reads short sequences of input vectors and gives one logit each. Training is
by Adam on the logistic loss, with gradients written out by hand.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def new_network(inputs: int, hidden: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Parameters: per direction the input, recurrent and bias weights of three gates."""
    rng = np.random.default_rng(seed)
    shapes = {"w": (inputs, 3 * hidden), "u": (hidden, 3 * hidden), "c": (3 * hidden,)}
    net = {f"{name}{d}": rng.normal(0, 0.3, shape) if name != "c" else np.zeros(shape)
           for d in "fb" for name, shape in shapes.items()}
    return net | {"attend": rng.normal(0, 0.3, 2 * hidden), "out": rng.normal(0, 0.3, 2 * hidden), "bias": np.zeros(1)}


def _run(projected: np.ndarray, mask: np.ndarray, u: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one direction; ``projected`` holds the inputs' part of the gates."""
    n, steps, size = len(projected), projected.shape[1], len(u)
    state = np.zeros((n, size))
    states = np.empty((n, steps, size))
    for t in range(steps):
        back = state @ u
        gates = sigmoid(projected[:, t, :2 * size] + back[:, :2 * size])
        z, r = gates[:, :size], gates[:, size:]
        new = np.tanh(projected[:, t, 2 * size:] + r * back[:, 2 * size:])
        on = mask[:, t, None]
        if keep is not None:
            keep.append((state, z, r, new, back[:, 2 * size:], on))
        state = np.where(on, (1 - z) * new + z * state, state)
        states[:, t] = state
    return states


def forward(net: dict, x: np.ndarray, mask: np.ndarray, tape: dict | None = None) -> np.ndarray:
    """The logit of each sequence; ``mask`` marks its real steps."""
    ahead, behind = ([], []) if tape is not None else (None, None)
    states = np.concatenate([
        _run(x @ net["wf"] + net["cf"], mask, net["uf"], ahead),
        _run((x @ net["wb"] + net["cb"])[:, ::-1], mask[:, ::-1], net["ub"], behind)[:, ::-1]], axis=2)
    marks = np.where(mask, states @ net["attend"], -1e9)
    weights = np.exp(marks - marks.max(axis=1, keepdims=True))
    weights /= weights.sum(axis=1, keepdims=True)
    pooled = np.einsum("nt,nth->nh", weights, states)
    if tape is not None:
        tape.update(states=states, weights=weights, pooled=pooled, f=ahead, b=behind)
    return pooled @ net["out"] + net["bias"][0]


def _run_back(kept: list, grads: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates' inputs and of ``u``, from those of the states."""
    n, steps, size = grads.shape
    projected, du, carried = np.zeros((n, steps, 3 * size)), np.zeros_like(u), np.zeros((n, size))
    for t in reversed(range(steps)):
        state, z, r, new, back, on = kept[t]
        total = carried + grads[:, t]
        live = total * on
        dnew = live * (1 - z) * (1 - new ** 2)
        dz = live * (state - new) * z * (1 - z)
        dr = dnew * back * r * (1 - r)
        projected[:, t] = np.concatenate([dz, dr, dnew], axis=1)
        dback = np.concatenate([dz, dr, dnew * r], axis=1)
        du += state.T @ dback
        carried = total * ~on + live * z + dback @ u.T
    return projected, du


def gradients(net: dict, x: np.ndarray, mask: np.ndarray, labels: np.ndarray,
              weights: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the weighted mean logistic loss for the parameters and the inputs."""
    tape: dict = {}
    error = (sigmoid(forward(net, x, mask, tape)) - labels) * weights / weights.sum()
    states, share, size = tape["states"], tape["weights"], len(net["uf"])
    grad = {"out": tape["pooled"].T @ error, "bias": np.array([error.sum()])}
    dpooled = error[:, None] * net["out"]
    dshare = np.einsum("nh,nth->nt", dpooled, states)
    dmarks = share * (dshare - (share * dshare).sum(axis=1, keepdims=True))
    grad["attend"] = np.einsum("nt,nth->h", dmarks, states)
    dstates = share[:, :, None] * dpooled[:, None, :] + dmarks[:, :, None] * net["attend"]
    df, grad["uf"] = _run_back(tape["f"], dstates[:, :, :size], net["uf"])
    db, grad["ub"] = _run_back(tape["b"], dstates[:, ::-1, size:], net["ub"])
    db = db[:, ::-1]
    for d, part in (("f", df), ("b", db)):
        grad["w" + d] = np.einsum("nti,ntg->ig", x, part)
        grad["c" + d] = part.sum(axis=(0, 1))
    return grad, df @ net["wf"].T + db @ net["wb"].T


class Adam:
    """Adam steps on a dictionary of arrays, in place."""

    def __init__(self, params: dict[str, np.ndarray], rate: float) -> None:
        self.params, self.rate, self.t = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            scale = self.rate * np.sqrt(1 - 0.999 ** self.t) / (1 - 0.9 ** self.t)
            self.params[k] -= scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)
