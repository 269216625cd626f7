"""Byte-pair encoding and decoding of texts in batched numpy merge rounds."""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quayside.llm.rows import lists, with_columns_from_text

# Unicode's White_Space characters, as the split pattern of byte-level tokenizers means \s.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|"
                      rf"[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A space after white space may belong to the piece before it; after anything else it starts a piece.
UNSAFE = re.compile(r"\s |\x00")
NEVER = np.iinfo(np.int64).max
#: Distinct chunks of text whose ids a task keeps for later batches.
REMEMBERED = 800_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``at`` of ``values`` one after another, and where each ends."""
    taken = sizes[at]
    ends = np.cumsum(taken)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts[at] - (ends - taken), taken) + np.arange(total)], ends


class BytePairCodec:
    """Encodes and decodes with a byte-level BPE vocabulary.

    All merges are kept as one sorted array of pair keys (left id * vocabulary + right
    id), so a round finds the ranks of every adjacent pair by one binary search.
    """

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], special: dict[str, int]):
        letters = _byte_letters()
        self.size = max([*vocab.values(), *special.values()]) + 1
        token = [b""] * self.size
        for text, i in vocab.items():
            token[i] = bytes(letters[c] for c in text)
        for text, i in special.items():
            token[i] = text.encode()
        self.token_bytes = np.frombuffer(b"".join(token), dtype=np.uint8)
        self.token_sizes = np.array([len(t) for t in token], dtype=np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.special = dict(special)
        self.byte_ids = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], dtype=np.int64)
        left = np.array([vocab[a] for a, _ in merges], dtype=np.int64)
        right = np.array([vocab[b] for _, b in merges], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        born = np.full(self.size, -1, dtype=np.int64)
        born[made] = np.arange(len(merges))
        if len(np.unique(made)) < len(made) or np.any(np.maximum(born[left], born[right]) >= np.arange(len(merges))):
            raise ValueError("each merge must make a new token from tokens made before it")
        order = np.argsort(left * self.size + right)
        self.keys, self.ranks, self.made = (left * self.size + right)[order], order, made
        self.split_special = regex.compile("(" + "|".join(regex.escape(s) for s in special) + ")") if special else None
        self._forget()

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Read a tokenizer's JSON file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        return cls(spec["model"]["vocab"], merges, {t["content"]: t["id"] for t in spec["added_tokens"]})

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of ids of each word.

        Every round replaces, in each word that is not finished, all occurrences of its
        lowest-ranked pair. A pair that the new token forms always ranks higher, since
        the token is made by one merge only; so this equals merging one pair at a time.
        """
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ids = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        rank = np.full(len(ids), NEVER)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self._rank(ids[inner], ids[inner + 1])
        done_ids, done_words = [], []
        while len(ids):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = best == NEVER
            if over.any():
                done_ids.append(ids[over])
                done_words.append(word[over])
                ids, word, rank, best = ids[~over], word[~over], rank[~over], best[~over]
                if not len(ids):
                    break
            hit = np.flatnonzero(rank == best)
            # of overlapping hits, as in "aaa", every second one counts
            first = np.concatenate([[True], hit[1:] != hit[:-1] + 1])
            run = np.flatnonzero(first)[np.cumsum(first) - 1]
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            ids[hit] = self.made[rank[hit]]
            keep = np.ones(len(ids), dtype=bool)
            keep[hit + 1] = False
            at = np.cumsum(keep)[hit] - 1
            ids, word, rank = ids[keep], word[keep], rank[keep]
            stale = np.zeros(len(ids), dtype=bool)
            stale[at] = True
            stale[at[at > 0] - 1] = True
            changed = np.flatnonzero(stale)
            rank[changed] = NEVER
            inner = changed[changed + 1 < len(ids)]
            inner = inner[word[inner] == word[inner + 1]]
            rank[inner] = self._rank(ids[inner], ids[inner + 1])
        if not done_ids:
            return np.zeros(0, dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _chunks(self, text: str) -> list[str]:
        """Cut a text where the split pattern always cuts it, so that each chunk can be encoded alone."""
        if self.split_special and self.split_special.search(text):
            parts = self.split_special.split(text)
            return [c for k, part in enumerate(parts) for c in ([part] if k % 2 else SPLIT.findall(part))]
        if UNSAFE.search(text):
            return SPLIT.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks not met before and remember their ids."""
        index: dict[str, int] = {}
        at, counts = [], []
        for chunk in chunks:
            pieces = [chunk] if chunk in self.special else SPLIT.findall(chunk)
            counts.append(len(pieces))
            at.extend([index.setdefault(piece, len(index)) for piece in pieces])
        ids, sizes = self.merge([b"" if w in self.special else w.encode() for w in index])
        for text, i in self.special.items():
            if text in index:
                ids, sizes[index[text]] = np.insert(ids, int(sizes[: index[text]].sum()), i), 1
        at = np.array(at, dtype=np.int64)
        ids, ends = _gather(ids, np.cumsum(sizes) - sizes, sizes, at)
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        self.known_starts = np.concatenate([self.known_starts, len(self.known_ids) + bounds[:-1]])
        self.known_sizes = np.concatenate([self.known_sizes, np.diff(bounds)])
        self.known_ids = np.concatenate([self.known_ids, ids.astype(np.int32)])

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_ids = np.zeros(0, dtype=np.int32)
        self.known_starts = self.known_sizes = np.zeros(0, dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number of ids of each text.

        A special token's text stands for that token. Each distinct chunk is merged once
        and remembered; the memory is emptied when it holds too many.
        """
        if len(self.known) > REMEMBERED:
            self._forget()
        chunks = [self._chunks(text) for text in texts]
        counts = np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks))
        flat = list(chain.from_iterable(chunks))
        fresh = list(set(flat).difference(self.known))
        if fresh:
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
            self._learn(fresh)
        at = np.fromiter(map(self.known.__getitem__, flat), dtype=np.int64, count=len(flat))
        ids, ends = _gather(self.known_ids, self.known_starts, self.known_sizes, at)
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(bounds)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are not UTF-8 become U+FFFD."""
        data, ends = _gather(self.token_bytes, self.token_starts, self.token_sizes, ids)
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        data = data.tobytes()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) and, if ``decoded`` names a column, the text decoded from them.

    A null or empty text has no ids and decodes to the empty text. The vocabulary file
    is read once, where the job is started, and sent to the tasks.
    """
    codec = df.sparkSession.sparkContext.broadcast(BytePairCodec.from_file(tokenizer_file))
    fields: dict[str, T.DataType] = {"token_ids": T.ArrayType(T.IntegerType())}
    if decoded:
        fields[decoded] = T.StringType()

    def compute(texts: list[str]) -> dict[str, object]:
        ids, counts = codec.value.encode(texts)
        out: dict[str, object] = {"token_ids": lists(ids, counts)}
        if decoded:
            out[decoded] = pa.array(codec.value.decode(ids, counts), type=pa.string())
        return out

    return with_columns_from_text(df, text, fields, compute)
