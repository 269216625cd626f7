"""Quality rules: boosted trees over document statistics, scored as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.rows import with_columns_from_text

WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees read, and whether a larger value may only speak against a text (1) or for it (-1).
FEATURES = {"length": 0, "word_length": 0, "symbols": 1, "duplicate_lines": 1, "repeated_words": 1,
            "distinct_words": 0, "capitals": 0, "digits": 0, "marks": 0, "long_words": 0}

SYMBOL, SPACE, CAPITAL, DIGIT, MARK, LETTER_START = 1, 2, 4, 8, 16, 32
KINDS = np.zeros(256, dtype=np.uint8)
for _chars, _kind in ((b"#*$%&|<>", SYMBOL), (b" \t\n\r\x0b\x0c", SPACE), (bytes(range(65, 91)), CAPITAL),
                      (b"0123456789", DIGIT), (b"!?;:,.-_=+~^/\\()[]{}'\"@`", MARK)):
    KINDS[np.frombuffer(_chars, dtype=np.uint8)] |= _kind
KINDS[np.r_[0:128, 192:256]] |= LETTER_START  # bytes that begin a code point


def _repeated(words: np.ndarray, window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more, the first included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    key, width = words, 1
    while width < window:  # numbers of equal runs, twice as long each time
        pair = key[:-width] * (len(words) + 1) + key[width:]
        order = np.argsort(pair, kind="stable")
        rank = np.cumsum(np.concatenate([[0], pair[order][1:] != pair[order][:-1]]))
        key = np.empty_like(rank)
        key[order] = rank
        width *= 2
    twice = np.bincount(key)[key] > 1
    if not twice.any():
        return 0
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    edge[:n] += twice
    edge[window:] -= twice
    return int((np.cumsum(edge) > 0).sum())


def statistics(texts: list[str]) -> dict[str, np.ndarray]:
    """The counts in ``COUNTS`` and the features in ``FEATURES`` of each text.

    Words end at ASCII white space. An empty text has zeros throughout.
    """
    out = {name: np.zeros(len(texts)) for name in (*COUNTS, *FEATURES)}
    for i, text in enumerate(texts):
        data = text.encode()
        words = data.split()
        if not words:
            continue
        n = len(words)
        kinds = np.bincount(KINDS[np.frombuffer(data, dtype=np.uint8)], minlength=64)
        number = lambda kind: int(kinds[(np.arange(64) & kind) > 0].sum())
        index: dict[bytes, int] = {}
        ids = np.fromiter([index.setdefault(w, len(index)) for w in words], dtype=np.int64, count=n)
        lines = [x for x in data.split(b"\n") if x and not x.isspace()]
        chars = number(LETTER_START) - number(SPACE)
        counts = (n, chars, number(SYMBOL), len(lines) - len(set(lines)), _repeated(ids))
        features = (np.log(n), chars / n, counts[2] / chars, counts[3] / len(lines), counts[4] / n, len(index) / n,
                    number(CAPITAL) / chars, number(DIGIT) / chars, number(MARK) / chars,
                    sum(len(w) > 25 for w in words) / n)
        for name, value in zip((*COUNTS, *FEATURES), (*counts, *features)):
            out[name][i] = value
    return out


@dataclass
class Trees:
    """Boosted regression trees as flat node arrays; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log-odds that each row of features is of poor quality."""
        at = np.repeat(self.roots[None, :], len(x), axis=0)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return self.start + self.value[at].sum(axis=1)


def fit_trees(x: np.ndarray, poor: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> Trees:
    """Fit boosted trees for logistic loss; +1 or -1 in ``monotone`` fixes a feature's direction.

    A split against its feature's direction is not taken, and the leaf values on either
    side of a split stay on their side of its midpoint, so the whole score keeps the direction.
    """
    if not len(x):
        none = np.zeros(0, dtype=int)
        return Trees(none, none, none, none, none, none, depth, 0.0)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    mean = np.clip(poor.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    margin = np.full(len(x), start)
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots = []

    def grow(rows: np.ndarray, gradient: np.ndarray, weight: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[rows].sum(), weight[rows].sum()
        value = lambda g, h: np.clip(-g / (h + ridge), low, high)
        me = len(nodes)
        nodes.append([0, np.inf, me, me, rate * value(g, h)])
        best = (1e-6, None)
        for f in range(x.shape[1]) if level < depth else ():
            gl = np.cumsum(np.bincount(binned[rows, f], gradient[rows], len(edges[f]) + 1))[:-1]
            hl = np.cumsum(np.bincount(binned[rows, f], weight[rows], len(edges[f]) + 1))[:-1]
            if not len(gl):
                continue
            lv, rv = value(gl, hl), value(g - gl, h - hl)
            loss = lambda g, h, v: g * v + (h + ridge) * v * v / 2
            gain = loss(g, h, value(g, h)) - loss(gl, hl, lv) - loss(g - gl, h - hl, rv)
            gain[(hl < 1) | (h - hl < 1) | (monotone[f] * (rv - lv) < 0)] = 0
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (gain[k], (f, k, (lv[k] + rv[k]) / 2))
        if best[1]:
            f, k, middle = best[1]
            below = binned[rows, f] <= k
            down, up = [(low, high), (low, middle), (middle, high)], [(low, high), (middle, high), (low, middle)]
            nodes[me][:2] = f, edges[f][k]
            nodes[me][2] = grow(rows[below], gradient, weight, level + 1, *down[monotone[f]])
            nodes[me][3] = grow(rows[~below], gradient, weight, level + 1, *up[monotone[f]])
        return me

    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        first = len(nodes)
        roots.append(grow(np.arange(len(x)), p - poor, p * (1 - p), 0, -4.0, 4.0))
        tree = np.array(nodes[first:])
        one = Trees(tree[:, 0].astype(int), tree[:, 1], tree[:, 2].astype(int) - first,
                    tree[:, 3].astype(int) - first, tree[:, 4], np.array([0]), depth, 0.0)
        margin += one.score(x)
    flat = np.array(nodes).reshape(-1, 5)
    return Trees(flat[:, 0].astype(int), flat[:, 1], flat[:, 2].astype(int), flat[:, 3].astype(int), flat[:, 4],
                 np.array(roots, dtype=int), depth, start)


def fit_quality(df: DataFrame, labels: DataFrame, sample: int = 20_000, key: str = "doc_id", text: str = "text",
                label: str = "quality") -> Trees:
    """Fit the trees on at most ``sample`` labelled documents, chosen by a hash of their key.

    ``label`` is 1 for good and 0 for poor texts; rows without a label are not used. With
    no labelled document the trees are empty and call every text good.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("id"),
                                                                                    F.col(label).alias("good"))
              .orderBy(F.xxhash64("id"), "id", "good").limit(sample))
    texts = df.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    kinds = {name: T.DoubleType() for name in FEATURES}
    rows = (with_columns_from_text(texts, "text", kinds, lambda t: {k: v for k, v in statistics(t).items() if k in kinds})
            .select("id", "good", *FEATURES).toPandas())
    rows = rows.sort_values(list(rows.columns))
    if rows["good"].nunique() < 2:
        return fit_trees(np.zeros((0, len(FEATURES))), np.zeros(0), list(FEATURES.values()))
    return fit_trees(rows[list(FEATURES)].to_numpy(), 1.0 - rows["good"].to_numpy(), list(FEATURES.values()))


def judge_quality(df: DataFrame, trees: Trees, text: str = "text", reject: float = 0.5, fewest: int = 20,
                  repeated: int = 30) -> DataFrame:
    """Add the text's counts, ``base_failed``, ``poor`` (0 to 1) and ``kept`` to each document.

    ``base_failed``: fewer than ``fewest`` words, or over ``repeated`` percent of them in
    repeated windows, which null and empty texts are too. A document is kept if it passes
    that and the trees' chance that it is poor is under ``reject``.
    """
    fields = {name: T.LongType() for name in COUNTS} | {
        "base_failed": T.BooleanType(), "poor": T.DoubleType(), "kept": T.BooleanType()}

    def compute(texts: list[str]) -> dict[str, object]:
        found = statistics(texts)
        out: dict[str, object] = {name: found[name].astype(np.int64) for name in COUNTS}
        failed = (out["n_words"] < fewest) | (100 * out["n_repeat_words"] > repeated * out["n_words"])
        x = np.stack([found[name] for name in FEATURES], axis=1)
        poor = 1 / (1 + np.exp(-trees.score(x))) if len(trees.roots) else np.zeros(len(x))
        return out | {"base_failed": failed, "poor": poor, "kept": ~failed & (poor < reject)}

    return with_columns_from_text(df, text, fields, compute)
