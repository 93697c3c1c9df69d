"""Context-tree weighting over the bytes of texts.

A text is its lower-cased words, a space after each, and an end.  Every byte is
eight binary decisions.  For each of them the bytes before it, across words and
back to the text's start, are the context, and a Krichevsky-Trofimov estimator
stands at every depth: without context, for the last one, two, ... ``DEPTH``
bytes and, in longer words, for the whole word so far.  Each node weighs its own
estimate against those of the deeper contexts by how well they fitted the
training data.

A byte with its context is one 64-bit key: the byte before it in the highest
eight bits, those further back below, then a hash of the word's bytes beyond
``DEPTH``, then the byte itself.  All keys that share their two nearest bytes
form a subtree that is weighed alone; the two depths above, which have at most
65 536 nodes, join them.
"""

from __future__ import annotations

import numpy as np

from relink.llm.text import mix64

DEPTH = 6
END_OF_WORD, END_OF_TEXT = 0x20, 0x0A
EXACT = 1 << 20  # steps of a weight's logarithm, so that sums don't depend on their order
_ROOT_2 = np.log(2)
_NEAREST = np.array([(1 << 64) - (1 << 64 - 8 * d) | 0xFF for d in range(DEPTH)], np.uint64)  # keeps d bytes of context
_STEP = np.random.default_rng(29).integers(0, 2**63, (64, 256), dtype=np.uint64).ravel()


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive ``x``."""
    shift = np.log(x) + np.log(x + 1) + np.log(x + 2) + np.log(x + 3)
    y = x + 4
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


_SMALL = 4096
_HALVES, _WHOLES = (log_gamma(np.arange(_SMALL) + more) for more in (0.5, 1.0))


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the probability that the estimator gives to a sequence with so
    many zeros and ones."""
    n = zeros + ones
    many = np.flatnonzero(n >= _SMALL)
    a, b = (zeros, ones) if not len(many) else (np.minimum(x, _SMALL // 2 - 1) for x in (zeros, ones))
    out = _HALVES[a] + _HALVES[b] - _WHOLES[a + b]
    out[many] = log_gamma(zeros[many] + 0.5) + log_gamma(ones[many] + 0.5) - log_gamma(n[many] + 1.0)
    return np.where(n > 0, out - 1.1447298858494002, 0.0)  # log of pi


def byte_keys(data: np.ndarray, words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The key of every byte of ``data``, in which the words and texts that
    begin at these offsets (one more than there are) lie end to end."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    key = np.ndarray(len(data), "<u8", padded, strides=(1,)) << np.uint64(8)
    key &= np.uint64((1 << 64) - (1 << 16))
    key |= data
    size = np.diff(texts)
    for d in range(DEPTH):
        key[texts[:-1][size > d] + d] &= _NEAREST[d]
    size = np.diff(words)
    long = np.flatnonzero(size > DEPTH + 1)
    if len(long):
        size = size[long]
        begin = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(begin, size)
        at = np.repeat(words[long], size) + place
        sums = np.concatenate(([np.uint64(0)], np.cumsum(_STEP[(place & 63) << 8 | data[at]])))
        deep = np.flatnonzero(place > DEPTH)
        further = sums[deep - DEPTH] - sums[deep - place[deep]]
        key[at[deep]] |= mix64(further) >> np.uint64(56) << np.uint64(8)
    return key


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, the sums of their counts, and each given key's place among them."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return keys[new], np.add.reduceat(counts[order], np.flatnonzero(new)), place


def _levels(keys: np.ndarray, counts: np.ndarray, k: int):
    """Decision ``k`` of the ascending ``keys``: their order by node, each one's
    bit, and from the deepest level to that of two bytes each node's first
    child, ones, all, weight of its own estimate and logarithm of its
    probability.  Last come the nodes' two nearest bytes and earlier bits."""
    byte = keys.astype(np.uint8)
    node = (byte.astype(np.uint16) >> (8 - k)).astype(np.uint8)
    order = np.argsort(node, kind="stable")
    context, node, both = keys[order], node[order], counts[order]
    one = byte[order] >> (7 - k) & 1
    ones, below, levels = both * one, None, []
    for _ in range(DEPTH):
        context = context >> np.uint64(8)
        new = np.ones(len(context), bool)
        new[1:] = (context[1:] != context[:-1]) | (node[1:] != node[:-1])
        first = np.flatnonzero(new)
        context, node, ones, both = context[first], node[first], np.add.reduceat(ones, first), np.add.reduceat(both, first)
        own = log_kt(both - ones, ones)
        if below is None:
            weight, below = np.ones(len(own)), own
        else:
            total = np.logaddexp(own, np.add.reduceat(below, first))
            weight, below = np.exp(own - total), total - _ROOT_2
        levels.append((first, ones, both, weight, below))
    return order, one, levels, context.astype(np.int64), node.astype(np.int64) | 1 << k


def near_nodes(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """What the depths above need of the subtrees of ascending ``keys``, summed
    over those with the same nearest byte: the node (that byte and the bits
    decided before), ones, all, and the subtrees' probability as a logarithm
    in steps of ``1 / EXACT``."""
    found = []
    for k in range(8):
        *_, levels, context, node = _levels(keys, counts, k)
        _, ones, both, _, below = levels[-1]
        found.append((context >> 8 << 8 | node, ones, both, np.rint(below * EXACT).astype(np.int64)))
    node, *sums = (np.concatenate(c) for c in zip(*found))
    distinct, place = np.unique(node, return_inverse=True)
    totals = [np.zeros(len(distinct), np.int64) for _ in sums]
    for total, values in zip(totals, sums):
        np.add.at(total, place, values)
    return distinct, *totals


def _mixed(state: tuple[np.ndarray, ...], ones: np.ndarray, both: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each node keeps its share of the weight that the depths above passed on;
    ``state`` is the chance of a one so far, the weight left and the deepest
    estimate that was ever seen."""
    chance, left, last = state
    estimate, share = (ones + 0.5) / (both + 1), np.where(both > 0, left * weight, 0)
    return chance + share * estimate, left - share, np.where(both > 0, estimate, last)


def near_state(node: np.ndarray, ones: np.ndarray, both: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Weigh the depths without context and of one byte, whose sums over all
    subtrees are given, for :func:`byte_costs`."""
    below = below / EXACT
    own = log_kt(both - ones, ones)
    total = np.logaddexp(own, below)
    add = lambda values: np.bincount(node & 255, values, minlength=256)
    all_ones, every, nearer = add(ones), add(both), add(total - _ROOT_2)
    root = log_kt(*(x.astype(np.int64) for x in (every - all_ones, all_ones)))
    state = _mixed((np.zeros(256), np.ones(256), np.full(256, 0.5)), all_ones, every, np.exp(root - np.logaddexp(root, nearer)))
    near = np.tile(np.stack(state), 256)
    near[:, node] = _mixed(tuple(near[:, node]), ones, both, np.exp(own - total))
    return near


def byte_costs(keys: np.ndarray, counts: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Log10 probability of each byte after its context.

    ``keys`` are ascending and distinct, and hold whole subtrees; ``counts``
    says how often training texts have each, where zero only asks."""
    cost = np.zeros(len(keys))
    for k in range(8):
        order, one, levels, context, node = _levels(keys, counts, k)
        state = tuple(near[:, context >> 8 << 8 | node])
        below = [len(keys), *(len(first) for first, *_ in levels)]
        for (first, ones, both, weight, _), children in zip(reversed(levels), below[-2::-1]):
            size = np.diff(np.append(first, children))
            state = [np.repeat(x, size) for x in _mixed(state, ones, both, weight)]
        chance, left, last = state
        chance = chance + left * last
        cost[order] += np.log10(np.where(one == 1, chance, 1 - chance))
    return cost
