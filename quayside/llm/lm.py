"""Language-model scores: hashed-context bit predictors mixed by gated logistic weights."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.rows import blocks, texts_of
from quayside.workspace import materialize

#: Counters of each predictor; contexts that meet in one are told apart by the mixing only.
SLOT_BITS = 20
#: Contexts: none, one or two words before the next one; within a spelt word, its last letter, its last three, and all
#: of it so far. None sees more than LONGEST symbols.
PREDICTORS = 3
LONGEST = 255
#: The predictor whose experience picks the weights, in so many steps, apart for letters and for words.
GATE, EXPERIENCES = 1, 12
GATES = 2 * EXPERIENCES
#: Log-odds are kept in this many steps for each unit, a byte each, so that a core's cache holds more of them.
ODDS_STEPS = 12
#: Levels of a prediction's log-odds, from -8 to 8, and their chances. The last refinement takes them in coarser steps.
LEVELS, STEPS = 512, 33
CHANCES = 1 / (1 + np.exp(-np.linspace(-8, 8, LEVELS + 1)))
FIRST_LEVELS = np.maximum(np.arange(STEPS) * 16 - 8, 0)
#: Ends a text where bytes are counted; UTF-8 never has this byte.
END = b"\xff"
#: Symbols below this are letters, and then come the mark of a spelt word, a text's end, and common words.
LETTERS = 256
SPELT, TEXT_END, FIRST_WORD = range(LETTERS, LETTERS + 3)
#: Words that have a symbol of their own, at most, and how often they occur, at least. Letters are learnt from the others.
COMMON_WORDS, COMMON_COUNT = 1 << 18, 3
#: Symbols predicted at once, which fit a core's cache, and those before a model has learnt anything.
WORK_SYMBOLS, FIRST_SYMBOLS = 1 << 13, 1 << 10
#: Symbols learnt at most before predictions use them.
FRESH_SYMBOLS = 1 << 20
#: Powers of an odd number and of its inverse: hashes of any run of symbols from one running sum.
BASE = 0x9E3779B97F4A7C15
POWERS, INVERSES = (np.cumprod(np.full(WORK_SYMBOLS + LONGEST + 1, x, dtype=np.uint64)) for x in (BASE, pow(BASE, -1, 1 << 64)))


class ByteCode:
    """A prefix code with short codes for common bytes, so that fewer bits of a text are predicted.

    ``steps`` holds the codes one after another, each bit as twice its node in the code's tree plus its
    value; common nodes have low numbers, and so their counters lie together.
    """

    def __init__(self, counts: np.ndarray):
        shares = counts + counts.sum() / (64 * len(counts)) + 1  # a floor, which also bounds the longest code
        heap = [(n, byte, [byte]) for byte, n in enumerate(shares.tolist())]
        heapq.heapify(heap)
        codes: list[list[int]] = [[] for _ in heap]
        for node in range(len(heap) - 2, -1, -1):
            (n, _, rare), (m, _, other) = heapq.heappop(heap), heapq.heappop(heap)
            for bit, side in enumerate((rare, other)):
                for byte in side:
                    codes[byte].append(2 * node + bit)
            heapq.heappush(heap, (n + m, 2 * len(codes) - node, rare + other))
        self.lengths = np.array([len(c) for c in codes])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.steps = np.array([step for c in codes for step in reversed(c)])

    @classmethod
    def of_words(cls, words: list[bytes], counts: np.ndarray) -> ByteCode:
        """The code for texts with such words; the empty word stands for a text's end."""
        spelt = [w + b" " if w else END for w in words]
        letters = np.frombuffer(b"".join(spelt), dtype=np.uint8)
        return cls(np.bincount(letters, np.repeat(counts, [len(w) for w in spelt]), 256))

    def bits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The place in ``data``, the node and the value of every bit."""
        lengths = self.lengths[data]
        at = np.repeat(np.arange(len(data)), lengths)
        first = self.starts[data] - (np.cumsum(lengths) - lengths)
        steps = self.steps.take(first.take(at) + np.arange(len(at)))
        return at, steps >> 1, steps & 1


class TextCode(ByteCode):
    """A prefix code for words, so that a common word takes few bits. Other words are spelt with a code for letters.

    A text becomes symbols: one for each common word, and for any other word SPELT, its bytes and a space.
    """

    def __init__(self, words: Sequence[bytes] = (), counts: Sequence[int] = ()):
        held = sorted(((-n, w) for w, n in zip(words, counts) if w and n >= COMMON_COUNT))[:COMMON_WORDS]
        self.index = {b"": TEXT_END} | {w: FIRST_WORD + i for i, (_, w) in enumerate(held)}
        number = dict(zip(words, counts))
        spelt = [w for w in words if w not in self.index]
        letters = ByteCode.of_words(spelt, np.array([number[w] for w in spelt], dtype=np.int64))
        whole = ByteCode(np.array([sum(number[w] for w in spelt), number.get(b"", 0), *(-n for n, _ in held)]))
        self.lengths = np.concatenate([letters.lengths, whole.lengths])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.steps = np.concatenate([letters.steps, whole.steps + 2 * LETTERS])

    def symbols(self, words: list[bytes]) -> np.ndarray:
        """The symbols of texts, given as the words of all, each text's followed by an empty one."""
        symbols = np.fromiter(map(self.index.get, words, repeat(SPELT)), dtype=np.int64, count=len(words))
        rare = np.flatnonzero(symbols == SPELT)
        spelt = [words[i] + b" " for i in rare.tolist()]
        lengths = np.ones(len(words), dtype=np.int64)
        lengths[rare] += np.fromiter(map(len, spelt), dtype=np.int64, count=len(spelt))
        letters = np.ones(lengths.sum(), dtype=bool)
        letters[np.cumsum(lengths) - lengths] = False
        symbols = np.repeat(symbols, lengths)
        symbols[letters] = np.frombuffer(b"".join(spelt), dtype=np.uint8)
        return symbols


class Mixer:
    """Predicts texts bit by bit and learns from each run of bytes after predicting it.

    Every context keeps counts of zeros and ones for each node of the texts' code. Their log-odds
    are summed by weights that a gate picks: how often the word before was seen there.
    The mixed prediction is refined by how such predictions turned out before.
    """

    def __init__(self, code: TextCode | None = None) -> None:
        self.code = code or TextCode()
        self.counts = np.zeros((PREDICTORS << SLOT_BITS, 2), dtype=np.float32)
        self.weights = np.full((PREDICTORS, GATES), 0.3)
        self.outcomes = np.zeros((GATES * STEPS, 2))
        self.learned = 0.0

    @staticmethod
    def _contexts(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """First counter of each predictor for every symbol; ``begin`` is where the symbol's text begins."""
        at = np.arange(len(data))
        sums = np.cumsum((data + 1).astype(np.uint64) * POWERS[:len(data)], dtype=np.uint64)
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), sums[:-1]])
        word = np.where((data == 32) | (data > SPELT), at + 1, 0)  # a word begins after a space or a whole word
        word = np.maximum(np.maximum.accumulate(np.concatenate([[0], word[:-1]])), begin)
        before = word[np.maximum(word - 1, begin)]
        spelt = at > word
        starts = [np.maximum(at - 1, word), np.where(spelt, np.maximum(at - 3, word), before),
                  np.where(spelt, word, before[np.maximum(word - 1, begin)])]
        slots = np.empty((PREDICTORS, len(data)), dtype=np.int64)
        for i, start in enumerate(starts):
            start = np.maximum(np.maximum(start, at - LONGEST), begin)
            hashes = (sums - sums[start]) * INVERSES[start]
            hashes ^= hashes >> np.uint64(32)
            hashes *= np.uint64(0x94D049BB133111EB)
            slots[i] = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64) + (i << SLOT_BITS)
        return slots

    def _prepare(self) -> None:
        """Log-odds of all counters, and the gates that experience opens."""
        odds = np.log((self.counts[:, 1] + np.float32(0.2)) / (self.counts[:, 0] + np.float32(0.2)))
        self.odds = np.clip(np.rint(odds * ODDS_STEPS), -127, 127).astype(np.int8)
        seen = self.counts[GATE << SLOT_BITS:(GATE + 1) << SLOT_BITS].sum(axis=1)
        self.gates = np.minimum(np.log2(seen + 1), EXPERIENCES - 1).astype(np.int8)

    def run(self, texts: list[bytes], learn: bool) -> np.ndarray:
        """Log10 probability of each text, end included; with ``learn``, update the model instead."""
        return self.read([w for t in texts for w in (*t.split(), b"")], learn)

    def read(self, words: list[bytes], learn: bool) -> np.ndarray:
        """The same for texts given as the words of all, each text's followed by an empty one."""
        data = self.code.symbols(words)
        ends = np.flatnonzero(data == TEXT_END) + 1
        begins = np.concatenate([[0], ends])
        scores = np.zeros(len(ends))
        fresh = np.zeros(self.counts.size, dtype=np.float32) if learn else None
        start = unused = 0
        if not hasattr(self, "odds"):
            self._prepare()
        logs = self._logs()
        while start < len(data):
            stop = min(len(data), start + (int(min(WORK_SYMBOLS, max(FIRST_SYMBOLS, self.learned))) if learn else WORK_SYMBOLS))
            back = max(0, start - LONGEST)
            text = np.searchsorted(ends, np.arange(back, stop), side="right")
            slots = self._contexts(data[back:stop], np.maximum(begins[text] - back, 0))[:, start - back:]
            if learn:
                self._learn(data[start:stop], slots, fresh)
                self.learned += stop - start
                unused += stop - start
                if stop == len(data) or unused >= min(FRESH_SYMBOLS, self.learned / 2):
                    self.counts += fresh.reshape(-1, 2)
                    fresh[:] = unused = 0
                    self._prepare()
            else:
                bit, gate, level, _, _ = self._mix(data[start:stop], slots)
                chances = logs.take(2 * (gate * (LEVELS + 1) + level) + bit)
                here = text[start - back:]
                firsts = np.flatnonzero(np.diff(here, prepend=-1))
                bits = self.code.lengths[data[start:stop]]
                scores[here[firsts]] += np.add.reduceat(chances, (np.cumsum(bits) - bits)[firsts])
            start = stop
        return scores

    def _mix(self, data: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, ...]:
        """For every bit of the symbols: its value, gate, mixed log-odds as a level, counters and their log-odds."""
        at, node, bit = self.code.bits(data)
        counters = [s.take(at) for s in slots]
        for c in counters:
            c ^= node
        odds = [self.odds.take(c) for c in counters]
        gate = self.gates.take(counters[GATE] - (GATE << SLOT_BITS)) + EXPERIENCES * (node >= LETTERS)
        mixed = np.full(len(bit), LEVELS / 2 + 0.5, dtype=np.float32)
        for weights, o in zip((self.weights * (LEVELS / 16 / ODDS_STEPS)).astype(np.float32), odds):
            mixed += weights.take(gate) * o
        return bit, gate, np.clip(mixed, 0, LEVELS, out=mixed).astype(np.int64), counters, odds

    def _learn(self, data: np.ndarray, slots: np.ndarray, fresh: np.ndarray) -> None:
        """Move weights towards what would have predicted the symbols better, and count their bits in ``fresh``."""
        bit, gate, level, counters, odds = self._mix(data, slots)
        outcome = 2 * (gate * (LEVELS + 1) + level) + bit
        seen = np.bincount(outcome, minlength=2 * GATES * (LEVELS + 1)).reshape(GATES, LEVELS + 1, 2)
        self.outcomes += np.add.reduceat(seen, FIRST_LEVELS, axis=1).reshape(-1, 2)
        wrong = np.stack([-CHANCES, 1 - CHANCES], axis=1).ravel().take(2 * level + bit)
        size = (np.bincount(gate, minlength=GATES) + 100) * ODDS_STEPS
        self.weights += 0.1 * np.stack([np.bincount(gate, o * wrong, GATES) for o in odds]) / size
        one = np.ones(len(bit), dtype=np.float32)
        for c in counters:
            c += c
            c += bit
            np.add.at(fresh, c, one)

    def _logs(self) -> np.ndarray:
        """Log10 probability of both values of a bit for each gate and level."""
        ones, seen = self.outcomes[:, 1].reshape(GATES, STEPS), self.outcomes.sum(axis=1).reshape(GATES, STEPS)
        step = np.searchsorted(FIRST_LEVELS, np.arange(LEVELS + 1), side="right") - 1
        # the mean of the mixed chance and of the outcomes with 20 times that chance
        one = (CHANCES + (ones[:, step] + 20 * CHANCES) / (seen[:, step] + 20)) / 2
        return np.log10(np.stack([1 - one, one], axis=2)).ravel()

    def parts(self) -> Iterator[tuple[int, bytes]]:
        """The model as numbered arrays whose sums over several models make their average."""
        for i, part in enumerate(self.counts.reshape(-1, 1 << 15)):
            yield i, part.tobytes()
        small = [self.weights.ravel() * self.learned, self.outcomes.ravel(), [self.learned]]
        yield -1, np.concatenate(small).tobytes()

    @staticmethod
    def numbers(part: int, data: bytes) -> np.ndarray:
        """The array of a part."""
        return np.frombuffer(data, dtype=np.float32 if part >= 0 else np.float64)

    @classmethod
    def from_parts(cls, parts: dict[int, bytes], code: TextCode | None = None) -> Mixer:
        """A model from such sums, made with ``code``."""
        model = cls(code)
        if parts:
            model.counts = np.concatenate([cls.numbers(i, parts[i]) for i in range(len(parts) - 1)]).reshape(-1, 2)
            small = cls.numbers(-1, parts[-1])
            model.learned = small[-1]
            model.weights = small[:model.weights.size].reshape(model.weights.shape) / max(model.learned, 1.0)
            model.outcomes = small[model.weights.size:-1].reshape(model.outcomes.shape).copy()
        return model


def words_of_text(text: str) -> list[bytes]:
    """Words between ASCII white space, letters A-Z in lower case."""
    return text.encode().lower().split()


def fit_mixer(docs: DataFrame, code: TextCode) -> Mixer:
    """Learn from every ``text`` of ``docs``, which ``code`` turns into bits.

    Every task learns from its own texts; their models are averaged. What they send is of
    fixed size, and is added up part by part. There are as many tasks as can run at once.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Mixer(code)
        for batch in blocks(batches, "text"):
            model.run([t.encode().lower() for t in texts_of(batch, "text")], learn=True)
        if model.learned:
            for number, data in model.parts():
                yield pa.RecordBatch.from_arrays([pa.array([number], type=pa.int32()), pa.array([data], type=pa.binary())],
                                                 names=["part", "data"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[number] = total.get(number, 0) + Mixer.numbers(number, data)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), type=pa.int32()),
                                          pa.array([x.tobytes() for x in total.values()], type=pa.binary())],
                                         names=["part", "data"])

    schema = "part int, data binary"
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    parts = docs.select("text").coalesce(tasks).mapInArrow(learn, schema).repartition("part").mapInArrow(add, schema)
    return Mixer.from_parts({r["part"]: bytes(r["data"]) for r in parts.toLocalIterator()}, code)


class Lexicon:
    """Common words with their base scores."""

    def __init__(self, words: list[bytes], base: np.ndarray):
        self.index = {word: i for i, word in enumerate(words)}
        self.base = np.append(base, 0.0)

    def look_up(self, texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """All tokens, their place in the lexicon (its length: none), their text, and counts of texts."""
        found = [[*words_of_text(t), b""] for t in texts]
        counts = np.array([len(f) for f in found], dtype=np.int64)
        flat = [w for f in found for w in f]
        at = np.fromiter(map(self.index.get, flat, repeat(len(self.index))), dtype=np.int64, count=len(flat))
        return flat, at, np.repeat(np.arange(len(texts)), counts), counts


def score_texts(df: DataFrame, training: str, frequent: float = 1e-6, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model learnt from the rows where the condition ``training`` holds.

    A text is its words in their order and one end. The model reads it from its first byte
    to its end, bit by bit, with contexts that reach over word borders; it learns in the same
    way from every training text. For the base score, words with a share of ``frequent`` or
    more, at most ``1 / frequent`` of them, are sent to all tasks; the others are joined.

    Returns a row per text: ``key``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by word shares alone, each count
    plus 0.1), ``score`` (log10 probability) and ``bits_per_byte``. A null text is empty,
    which leaves its end. A row whose ``training`` is null does not train.
    """
    spark = df.sparkSession
    docs = df.select(F.col(key).alias("id"), F.col(text).alias("text"),
                     F.coalesce(F.expr(training), F.lit(False)).alias("trains"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [Counter(), Counter()]  # of texts that do not train, and that do

        def out() -> pa.RecordBatch:
            rows = [(w, n if trains else 0) for trains in (0, 1) for w, n in held[trains].items()]
            for one in held:
                one.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], type=pa.binary()).cast(pa.string()),
                                               pa.array([n for _, n in rows], type=pa.int64())], names=["word", "n"])

        for batch in blocks(batches, "text"):
            for t, trains in zip(texts_of(batch, "text"), batch.column(2).to_pylist()):
                held[trains].update(words_of_text(t))
                held[trains][b""] += 1
            if sum(map(len, held)) > 400_000:
                yield out()
        yield out()

    words = materialize(docs.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scored = words.withColumn("base", F.log10((F.col("n") + 0.1) / (total + 0.1 * (distinct + 1))))
    common = scored.where(F.col("n") >= max(1.0, frequent * total)).toArrow()
    spellings = common["word"].cast(pa.binary()).to_pylist()
    table = spark.sparkContext.broadcast(Lexicon(spellings, common["base"].to_numpy()))
    code = TextCode(spellings, common["n"].to_pylist())
    model = spark.sparkContext.broadcast(fit_mixer(docs.where("trains"), code))
    head = T.StructType([T.StructField("id", docs.schema["id"].dataType), T.StructField("tokens", T.LongType()),
                         T.StructField("bytes", T.LongType()), T.StructField("known", T.LongType()),
                         T.StructField("base", T.DoubleType()), T.StructField("score", T.DoubleType())])
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("word", T.StringType()),
                           T.StructField("head", head)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, row = table.value, TaskContext.get().partitionId() << 33
        for batch in blocks(batches, "text"):
            texts = texts_of(batch, "text")
            flat, at, text, counts = lexicon.look_up(texts)
            rare = np.flatnonzero(at == len(lexicon.index))
            sums = [np.bincount(text, x, len(texts)) for x in (at < len(lexicon.index), lexicon.base[at])]
            score = model.value.read(flat, learn=False)
            # a text's totals go with a row of their own, whose word has a space and so joins nothing
            rows = np.concatenate([np.arange(len(texts)), text[rare]])
            heads = pa.StructArray.from_arrays(
                [batch.column(0), pa.array(counts), pa.array([len(t.encode()) for t in texts], type=pa.int64()),
                 pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(score)], names=head.names)
            heads = heads.take(pa.array([*range(len(texts)), *repeat(None, len(rare))], type=pa.int64()))
            names = pa.array([*(b" %d" % (row + i) for i in range(len(texts))), *(flat[i] for i in rare)], type=pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(row + rows), names.cast(pa.string()), heads], names=schema.names)
            row += len(texts)

    known = scored.select("word", (F.col("n") > 0).cast("long").alias("known"), "base")
    sums = docs.mapInArrow(look_up, schema).join(known, "word", "left").groupBy("row").agg(
        F.first("head", ignorenulls=True).alias("head"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("known", "base")])
    score = F.col("head.score")
    return sums.select(
        F.col("head.id").alias(key), F.col("head.tokens").alias("n_tokens"), (F.col("head.known") + F.col("known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("head.base") + F.col("base")).alias("base_score"),
        score.alias("score"), (-score / np.log10(2) / (F.col("head.bytes") + 1)).alias("bits_per_byte"))
