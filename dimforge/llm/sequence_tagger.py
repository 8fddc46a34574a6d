"""A character tagger: bidirectional LSTM with a CRF over the tags, in numpy.

All functions work on a batch of windows of one length, so a step of the
recurrence is a few matrix products whatever the number of windows.
"""

from __future__ import annotations

import numpy as np

Model = dict[str, np.ndarray]


def new_model(symbols: int, tags: int, embed: int = 12, hidden: int = 20, seed: int = 7) -> Model:
    rng = np.random.default_rng(seed)
    model = {"embed": rng.normal(0, 0.3, (symbols, embed)), "out": rng.normal(0, 0.2, (2 * hidden, tags)),
             "out_bias": np.zeros(tags), "trans": np.zeros((tags, tags))}
    for way in ("f", "b"):
        model[f"{way}_w"] = rng.normal(0, (embed + hidden) ** -0.5, (embed + hidden, 4 * hidden))
        model[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)   # input, forget, output, cell
    return model


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _lstm(x: np.ndarray, w: np.ndarray, bias: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states (steps, batch, hidden) and what the way back needs."""
    size = w.shape[1] // 4
    h = c = np.zeros((x.shape[1], size), x.dtype)
    states, kept = np.empty((*x.shape[:2], size), x.dtype), []
    for t in range(len(x)):
        joined = np.concatenate([x[t], h], axis=1)
        z = joined @ w + bias
        gates, g = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
        i, f, o = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
        before, c = c, f * c + i * g
        bent = np.tanh(c)
        h = states[t] = o * bent
        if keep:
            kept.append((joined, i, f, o, g, before, bent))
    return states, kept


def _lstm_back(slope: np.ndarray, w: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the inputs, the weights and the bias."""
    size = w.shape[1] // 4
    embed = w.shape[0] - size
    dw, dx = np.zeros_like(w), np.empty((*slope.shape[:2], embed))
    dbias, dh, dc = np.zeros(4 * size), 0.0, 0.0
    for t in range(len(slope) - 1, -1, -1):
        joined, i, f, o, g, before, bent = kept[t]
        dh = slope[t] + dh
        dc = dc + dh * o * (1 - bent ** 2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o),
                             dc * i * (1 - g ** 2)], axis=1)
        dw += joined.T @ dz
        dbias += dz.sum(axis=0)
        back = dz @ w.T
        dx[t], dh, dc = back[:, :embed], back[:, embed:], dc * f
    return dx, dw, dbias


def emissions(model: Model, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Tag scores (steps, batch, tags) of windows of symbols (batch, steps)."""
    x = model["embed"][windows.T]
    ahead, kept_f = _lstm(x, model["f_w"], model["f_bias"], keep)
    back, kept_b = _lstm(x[::-1], model["b_w"], model["b_bias"], keep)
    states = np.concatenate([ahead, back[::-1]], axis=2)
    return states @ model["out"] + model["out_bias"], (states, kept_f, kept_b)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def gradients(model: Model, windows: np.ndarray, tags: np.ndarray) -> tuple[float, Model]:
    """Mean negative log likelihood of the true tag sequences, and its gradients."""
    score, (states, kept_f, kept_b) = emissions(model, windows, keep=True)
    steps, batch, count = score.shape
    trans, true = model["trans"], tags.T
    ahead, behind = np.empty_like(score), np.zeros_like(score)
    ahead[0] = score[0]
    for t in range(1, steps):
        ahead[t] = score[t] + _log_sum(ahead[t - 1][:, :, None] + trans, 1)
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum(trans + (score[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    chance = np.exp(ahead + behind - total[:, None])
    pairs = np.exp(ahead[:-1, :, :, None] + trans + (score[1:] + behind[1:])[:, :, None, :]
                   - total[:, None, None]).sum(axis=(0, 1))
    np.subtract.at(pairs, (true[:-1], true[1:]), 1)
    rows, columns = np.indices(true.shape)
    path = score[rows, columns, true].sum(axis=0) + trans[true[:-1], true[1:]].sum(axis=0)
    chance[rows, columns, true] -= 1
    slope = chance / batch
    wide = slope.reshape(-1, count)
    found = {"trans": pairs / batch, "out_bias": wide.sum(axis=0), "out": states.reshape(len(wide), -1).T @ wide}
    dstates = slope @ model["out"].T
    half = dstates.shape[2] // 2
    dx, found["f_w"], found["f_bias"] = _lstm_back(dstates[:, :, :half], model["f_w"], kept_f)
    dx_back, found["b_w"], found["b_bias"] = _lstm_back(dstates[::-1, :, half:], model["b_w"], kept_b)
    found["embed"] = np.zeros_like(model["embed"])
    np.add.at(found["embed"], windows.T, dx + dx_back[::-1])
    return float((total - path).mean()), found


def fit(windows: np.ndarray, tags: np.ndarray, symbols: int, count: int, steps: int = 400, batch: int = 48,
        rate: float = 0.015, seed: int = 7) -> Model:
    """A model trained by Adam on labelled windows."""
    model, rng = new_model(symbols, count, seed=seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in model.items()}
    spread = {k: np.zeros_like(v) for k, v in model.items()}
    for step in range(1, steps + 1):
        some = rng.integers(0, len(windows), batch)
        _, slopes = gradients(model, windows[some], tags[some])
        size = max(1.0, sum(float((g ** 2).sum()) for g in slopes.values()) ** 0.5 / 5)
        for k, g in slopes.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g / size
            spread[k] = 0.99 * spread[k] + 0.01 * (g / size) ** 2
            model[k] = model[k] - rate * (1 - 0.9 * step / steps) * (mean[k] / (1 - 0.9 ** step)) / (
                np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in model.items()}


def decode(model: Model, windows: np.ndarray, block: int = 2048) -> np.ndarray:
    """The best tag sequence of every window."""
    out = np.zeros(windows.shape, np.int8)
    for start in range(0, len(windows), block):
        score, _ = emissions(model, windows[start:start + block])
        best, came = score[0], []
        for t in range(1, len(score)):
            paths = best[:, :, None] + model["trans"]
            came.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + score[t]
        tag, rows = best.argmax(axis=1), np.arange(score.shape[1])
        for t in range(len(score) - 1, -1, -1):
            out[start:start + block, t] = tag
            if t:
                tag = came[t - 1][rows, tag]
    return out
