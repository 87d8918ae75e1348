"""Score whole documents with a small gated recurrent language model.

All training documents are counted into one vocabulary table.  The most frequent
words get classes of equal size; rarer words fall into classes by their form.  A
gated recurrent network predicts the next word in two factors: its class, then the
word within the class.  For a rare word the second factor is its share of the
class's count, so every word of the corpus, and unseen words, have a probability.

The network learns from every training document, with truncated backpropagation
inside the tasks that read them.  The documents are dealt out to a few rounds.  In a
round each task goes on from the same weights, and the weights they arrive at are
averaged, each by its number of words.

Scoring runs the network over every document from the first word to the last:
texts are worked off in windows, and the state is carried from one window to the
next, so nothing is cut.
"""

from __future__ import annotations

import copy
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.frames import stored

CLASSES = 64
CLASS_WORDS = 64
LISTED_WORDS = 100_000
ROUNDS = 4
TASK_WORDS = 1 << 20
LEAST_UPDATES = 175
HIDDEN = 32
EMBEDDING = 24
WINDOW = 32
LANES = 512
END = ""

_FORMS = 24
_SLICE_ROWS = 2048
_HELD_WORDS = 1 << 18
_BLOCK = 256


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts.slice(at, _SLICE_ROWS) for at in range(0, len(texts), _SLICE_ROWS))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and how many each text has.

    Words are runs of other than ASCII white space, with A-Z in lower case.
    End marks are left out.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    found, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy()
    # White space at either end of a text leaves an empty word there.
    real = pc.not_equal(found, "")
    return found.filter(real), np.add.reduceat(real.to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes, dtype=np.int64)


def word_forms(words: pa.Array) -> np.ndarray:
    """The classes of rare words: by length, non-ASCII letters, and a closing stop or comma."""
    long = np.minimum(pc.binary_length(words).to_numpy() // 4, 5) * 4
    stopped = pc.or_(pc.ends_with(words, "."), pc.ends_with(words, ","))
    foreign = pc.invert(pc.string_is_ascii(words))
    return long + 2 * foreign.to_numpy(zero_copy_only=False) + stopped.to_numpy(zero_copy_only=False)


def form_column(word: str) -> Column:
    """`word_forms` of a string column."""
    long = F.least(F.floor(F.octet_length(word) / 4), F.lit(5)) * 4
    return (long + 2 * (F.octet_length(word) != F.length(word)).cast("int") + F.right(F.col(word), F.lit(1)).isin(".", ",").cast("int")).cast("int")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words over many texts before anything is shuffled."""
    for batch in batches:
        for texts in _slices(batch.column(0)):
            found = pc.value_counts(split_words(texts)[0])
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])
            yield pa.RecordBatch.from_pydict({"word": [END], "n": [len(texts)]})


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of a one-column table; the end mark is the empty word."""
    return texts.mapInArrow(_count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(vocabulary: DataFrame, at_most: int) -> list:
    """The rows of the most frequent words, up to `at_most`; words of about equal count stay or go together.

    Words are first counted by size class, so only the rows wanted leave their tasks.
    """
    size = F.floor(F.log2(F.col("n")) * 16)
    cut, room = None, at_most
    for r in sorted(vocabulary.groupBy(size.alias("size")).count().collect(), key=lambda r: -r["size"]):
        room -= r["count"]
        if room < 0:
            break
        cut = r["size"]
    return [] if cut is None else vocabulary.where(size >= cut).collect()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


@dataclass
class WordTable:
    """What tasks know of the vocabulary: the listed words, and for each its id and count."""

    listed: pa.Array
    places: np.ndarray  # ids
    shares: np.ndarray  # log10(count + 1)
    forms: np.ndarray  # log10 of each form's total

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Every token's id and its number (-1 if it is not listed), each text's number of tokens, and the words not listed.

        The tokens of a text are its words and the end mark.
        """
        words, sizes = split_words(texts)
        number = pc.fill_null(pc.index_in(words, value_set=self.listed), -1).to_numpy()
        ids, unlisted = self.places[number], words.filter(pa.array(number < 0))
        ids[number < 0] = CLASSES * CLASS_WORDS + word_forms(unlisted)
        end, ends = self.listed.index(END).as_py(), np.cumsum(sizes)
        return np.insert(ids, ends, self.places[end]), np.insert(number, ends, end), sizes + 1, unlisted


def _log_shares(logits: np.ndarray, own: np.ndarray, tame: bool, gradient: bool) -> np.ndarray:
    """Log of the softmax of every column at its row `own`; the logits are used up, or become the loss's gradient on them.

    Columns are first lowered to 0 at most, unless they are `tame`.
    """
    if not tame:
        logits -= logits.max(0)
    columns = np.arange(len(own))
    said = logits[own, columns]
    np.exp(logits, out=logits)
    total = logits.sum(0)
    if gradient:
        logits *= np.reciprocal(total)
        logits[own, columns] -= 1
    said -= np.log(total)
    return said


class GatedModel:
    """A gated recurrent unit with a class-factored softmax, in numpy."""

    def __init__(self, counts: np.ndarray, form_counts: np.ndarray):
        rng = np.random.default_rng(0)
        held = np.zeros(CLASSES * CLASS_WORDS)
        held[:len(counts)] = counts
        by_class = held.reshape(CLASSES, CLASS_WORDS)
        shares = np.concatenate([by_class.sum(1), form_counts]) + 0.5
        normal = lambda *shape: (rng.standard_normal(shape) / math.sqrt(shape[-2])).astype(np.float32)
        self.p = {
            "embed": (0.3 * rng.standard_normal((CLASSES * CLASS_WORDS + _FORMS, EMBEDDING))).astype(np.float32),
            "w": normal(EMBEDDING, 3 * HIDDEN),
            "b": np.zeros(3 * HIDDEN, np.float32),
            "u": normal(HIDDEN, 3 * HIDDEN),
            "class_w": np.zeros((HIDDEN, CLASSES + _FORMS), np.float32),
            "class_b": np.log(shares / shares.sum()).astype(np.float32),
            "word_w": np.zeros((CLASSES, HIDDEN, CLASS_WORDS), np.float32),
            # Places of a class that no word fills are impossible.
            "word_b": np.where(by_class > 0, np.log(np.maximum(by_class, 1) / np.maximum(by_class.sum(1, keepdims=True), 1)), -1e4).astype(np.float32),
        }
        self.first = {k: np.zeros_like(v) for k, v in self.p.items()}
        self.second = {k: np.zeros_like(v) for k, v in self.p.items()}
        self.updates = 0

    def state(self) -> np.ndarray:
        """Weights and their moments, end to end."""
        return np.concatenate([v.ravel() for part in (self.p, self.first, self.second) for v in part.values()])

    def resume(self, state: np.ndarray, updates: int) -> None:
        """Go on from a `state` reached after so many updates."""
        at = 0
        for part in (self.p, self.first, self.second):
            for v in part.values():
                v[...] = state[at:at + v.size].reshape(v.shape)
                at += v.size
        self.updates = updates

    def gates(self) -> np.ndarray:
        """All weights of the unit: from state, bias and word to the update gate, the reset gate, and the two parts of the new state."""
        u, b, w = self.p["u"], self.p["b"][None], self.p["w"]
        both, new = slice(2 * HIDDEN), slice(2 * HIDDEN, None)
        from_state = np.concatenate([u, np.zeros_like(u[:, new])], 1)
        from_word = np.concatenate([b, w])
        return np.concatenate([from_state, np.concatenate([from_word[:, both], np.zeros_like(from_word[:, new]), from_word[:, new]], 1)])

    def inputs(self, source: np.ndarray) -> np.ndarray:
        """What the unit reads in a window (time by lane): rows for the state, still unset, a one for the bias, and the word.

        Every lane is a column, so that each gate is one stretch of memory.
        """
        read = np.ones((len(source), HIDDEN + 1 + EMBEDDING, source.shape[1]), np.float32)
        read[:, HIDDEN + 1:] = self.p["embed"][source].transpose(0, 2, 1)
        return read

    @staticmethod
    def step(gates: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, ...]:
        """One word: the next state, and the gates that led there."""
        moved = gates.T @ read
        z, r, hn, n = (moved[k:k + HIDDEN] for k in range(0, 4 * HIDDEN, HIDDEN))
        _sigmoid(moved[:2 * HIDDEN])
        n += r * hn
        np.tanh(n, out=n)
        h = read[:HIDDEN] - n
        h *= z
        h += n
        return h, z, r, hn, n

    def output(self, h: np.ndarray, target: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target's class and listed word, and the loss's gradient on h."""
        group = np.where(target < CLASSES * CLASS_WORDS, target // CLASS_WORDS, target - CLASSES * CLASS_WORDS + CLASSES).astype(np.int16)
        # Sorted by class, the words of each class are one stretch of rows.
        order = np.argsort(group, kind="stable")
        group, place = group[order], target[order] % CLASS_WORDS
        # A last column of ones takes the biases into the products.
        states = np.ones((len(h), HIDDEN + 1), np.float32)
        states[:, :HIDDEN] = h[order]
        class_w = np.concatenate([self.p["class_w"], self.p["class_b"][None]])
        word_w = np.concatenate([self.p["word_w"], self.p["word_b"][:, None]], 1)
        said = np.empty(len(h), np.float32)
        if grads is not None:
            dh, class_g, word_g = np.empty_like(h), np.zeros_like(class_w), np.zeros_like(word_w)
        # No state exceeds 1, so small weights keep every logit within the range of exp.
        tame = np.abs(class_w[:-1]).sum(0).max() + abs(class_w[-1].max()) < 80
        for at in range(0, len(h), _BLOCK):
            mine = slice(at, at + _BLOCK)
            logits = class_w.T @ states[mine].T
            said[mine] = _log_shares(logits, group[mine], tame, grads is not None)
            if grads is not None:
                class_g += (logits @ states[mine]).T
                np.matmul(logits.T, self.p["class_w"].T, out=dh[mine])
        tame = np.abs(self.p["word_w"]).sum(1).max() + np.abs(self.p["word_b"].max(1)).max() < 80
        edges = np.searchsorted(group, np.arange(CLASSES + 1))
        inside = np.empty((edges[-1], CLASS_WORDS), np.float32)
        filled = [(c, slice(edges[c], edges[c + 1])) for c in np.flatnonzero(np.diff(edges)).tolist()]
        for c, mine in filled:
            np.matmul(states[mine], word_w[c], out=inside[mine])
        for at in range(0, len(inside), _BLOCK):
            mine = slice(at, min(at + _BLOCK, len(inside)))
            said[mine] += _log_shares(inside[mine].T, place[mine], tame, grads is not None)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        if grads is None:
            return said[back], None
        for c, mine in filled:
            np.matmul(states[mine].T, inside[mine], out=word_g[c])
            dh[mine] += inside[mine] @ self.p["word_w"][c].T
        grads |= {"class_w": class_g[:-1], "class_b": class_g[-1], "word_w": word_g[:, :-1], "word_b": word_g[:, -1]}
        return said[back], dh[back]

    def gradients(self, source: np.ndarray, target: np.ndarray, fresh: np.ndarray, h: np.ndarray) -> tuple[dict, np.ndarray]:
        """Backpropagate through one window (time by lane); the state that comes in is given."""
        gates, read, steps = self.gates(), self.inputs(source), []
        states = np.empty((*source.shape, HIDDEN), np.float32)
        carried = (~fresh).astype(np.float32)
        for t in range(len(source)):
            np.multiply(h, carried[t], out=read[t, :HIDDEN])
            h, *rest = self.step(gates, read[t])
            states[t] = h.T
            steps.append(rest)
        grads: dict = {}
        _, dout = self.output(states.reshape(-1, HIDDEN), target.ravel(), grads)
        dout, dwords = dout.reshape(states.shape), np.empty((*source.shape, EMBEDDING), np.float32)
        moved, dgates, dh = np.empty((4 * HIDDEN, source.shape[1]), np.float32), np.zeros_like(gates), np.zeros_like(h)
        dz, dr, dhn, dn = (moved[k:k + HIDDEN] for k in range(0, 4 * HIDDEN, HIDDEN))
        for t in range(len(source) - 1, -1, -1):
            z, r, hn, n = steps[t]
            dh += dout[t].T
            kept = dh * z
            np.subtract(dh, kept, out=dn)
            np.subtract(read[t, :HIDDEN], n, out=dz)
            dz *= dn
            dz *= z
            n *= n
            n *= dn
            dn -= n
            np.multiply(dn, r, out=dhn)
            np.multiply(dhn, hn, out=dr)
            r *= dr
            dr -= r
            dgates += read[t] @ moved.T
            dread = gates @ moved
            dwords[t] = dread[HIDDEN + 1:].T
            dh = dread[:HIDDEN]
            dh += kept
            dh *= carried[t]
        from_word = np.concatenate([dgates[HIDDEN:, :2 * HIDDEN], dgates[HIDDEN:, 3 * HIDDEN:]], 1)
        grads |= {"u": dgates[:HIDDEN, :3 * HIDDEN], "b": from_word[0], "w": from_word[1:], "embed": np.zeros_like(self.p["embed"])}
        order = np.argsort(source.ravel().astype(np.int16), kind="stable")
        ids = source.ravel()[order]
        first = np.flatnonzero(np.diff(ids, prepend=-1))
        grads["embed"][ids[first]] = np.add.reduceat(dwords.reshape(-1, EMBEDDING)[order], first)
        return grads, h

    def fit(self, texts: list[np.ndarray], updates: int = 0, lanes: int = 256, window: int = 24, rate: float = 4e-3) -> None:
        """Adam over all words of the texts, again from the start until there were `updates`.

        The texts are laid end to end and cut into lanes of equal length; the
        state is carried on between the windows of a lane.
        """
        target = np.concatenate(texts)
        begins = np.zeros(len(target), bool)
        begins[np.cumsum([0, *map(len, texts[:-1])])] = True
        lanes = min(lanes, -(-len(target) // window))
        shape = lanes, -(-len(target) // lanes)
        source, target, fresh = (np.ascontiguousarray(np.resize(x, shape).T) for x in (np.roll(target, 1), target, begins))
        h = np.zeros((HIDDEN, lanes), np.float32)
        starts = range(0, len(source), window)
        for k in range(max(updates, len(starts))):
            at = starts[k % len(starts)]
            grads, h = self.gradients(source[at:at + window], target[at:at + window], fresh[at:at + window], h if at else np.zeros_like(h))
            self.updates += 1
            now = rate * math.sqrt(1 - 0.99**self.updates) / (1 - 0.9**self.updates)
            size = target[at:at + window].size
            for name, g in grads.items():
                first, second = self.first[name], self.second[name]
                g *= 0.1 / size
                first *= 0.9
                first += g
                # A tenth of the gradient, squared, is a hundredth of its square.
                g *= g
                second *= 0.99
                second += g
                np.sqrt(second, out=g)
                g += 1e-6
                np.divide(first, g, out=g)
                g *= now
                self.p[name] -= g

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each whole text, up to the shares of rare words in their class.

        Texts of about equal length run side by side, and each leaves once it
        has ended, so a long text costs what it would cost alone.
        """
        out = np.zeros(len(texts))
        if not texts:
            return out
        longest_first = np.argsort([-len(text) for text in texts], kind="stable")
        for at in range(0, len(texts), LANES):
            lanes = longest_first[at:at + LANES]
            out[lanes] = self._score_lanes([texts[k] for k in lanes])
        return out

    def _score_lanes(self, texts: list[np.ndarray]) -> np.ndarray:
        """`score` of texts sorted by falling length, carrying their states from window to window."""
        gates, sizes = self.gates(), np.array([len(text) for text in texts])
        flat, starts = np.concatenate(texts), np.cumsum(sizes) - sizes
        # The input before a text's first word is the end mark, which closes every text.
        last, h, out = flat[starts + sizes - 1], np.zeros((HIDDEN, len(texts)), np.float32), np.zeros(len(texts))
        for at in range(0, sizes[0], WINDOW):
            running = int(np.searchsorted(-sizes, -at))
            place = at + np.arange(min(WINDOW, sizes[0] - at))[:, None]
            real = place < sizes[:running]
            target = flat[np.where(real, starts[:running] + place, 0)]
            read = self.inputs(np.concatenate([last[None, :running], target[:-1]]))
            h, last, states = h[:, :running], target[-1], np.empty((*target.shape, HIDDEN), np.float32)
            for t in range(len(target)):
                read[t, :HIDDEN] = h
                h = self.step(gates, read[t])[0]
                states[t] = h.T
            values = np.zeros(target.shape)
            values[real] = self.output(states[real], target[real])[0]
            out[:running] += values.sum(0)
        return out


def _sum(a: tuple | None, b: tuple | None) -> tuple | None:
    return a and b and tuple(x + y for x, y in zip(a, b)) or a or b


def training_round() -> Column:
    """The round in which a row of (doc_id, text) is learned from; copies of a text are spread over all rounds."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS))


def learning_tasks(n_words: int) -> int:
    """How many tasks learn in each round, so that every task finds `TASK_WORDS` words in its round."""
    return max(1, n_words // (ROUNDS * TASK_WORDS))


def train(model: GatedModel, texts: DataFrame, table, n_words: int, rate: float = 4e-3) -> int:
    """Train on every row of (doc_id, text), `n_words` words in all; returns how many words were learned from.

    `table` is the broadcast `WordTable`.  Small tables are read by few tasks,
    so that each has enough to learn from and need not go over its words again.
    """
    context, learned = texts.sparkSession.sparkContext, 0
    for k in range(ROUNDS):
        shared, now = context.broadcast(model), rate * (1 - k / ROUNDS)

        def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, held, size, seen = copy.deepcopy(shared.value), [], 0, 0
            before = own.updates
            for batch in batches:
                for texts in _slices(batch.column(0)):
                    ids, _, sizes, _ = table.value.look_up(texts)
                    for text in np.split(ids, np.cumsum(sizes)[:-1]):
                        held.append(text)
                        size += len(text)
                        if size >= _HELD_WORDS:
                            own.fit(held, rate=now)
                            held, size, seen = [], 0, seen + size
            if held:
                own.fit(held, LEAST_UPDATES - (own.updates - before), rate=now)
            if seen + size:
                yield pa.RecordBatch.from_pydict({"n": [seen + size], "updates": [own.updates], "state": [own.state().tobytes()]})

        mine = texts.where(training_round() == k).select("text")
        states = mine.coalesce(learning_tasks(n_words)).mapInArrow(fitted, "n bigint, updates bigint, state binary")
        weighed = states.rdd.map(lambda r: (r.n, r.n * r.updates, r.n * np.frombuffer(r.state, np.float32).astype(float)))
        if total := weighed.treeAggregate(None, _sum, _sum):
            n, updates, state = total
            model.resume(state / n, updates // n)
            learned += n
    return learned


def score_documents(
    docs: DataFrame,
    learn: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    listed_words: int = LISTED_WORDS,
) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    `learn` says which rows are for training.  `n_known` counts words seen in
    training, `base_score` is the log10 probability under word frequencies
    with one added, and `score` that under the network.  A null text is empty:
    it has the end mark alone.  Repeated rows are scored each.  Without any
    training rows all words are unseen.

    Counts and network come from all training documents.  `listed_words` of the vocabulary travel
    with the tasks, the rest is joined.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    vocabulary = stored(count_words(rows.where("learn").select("text")), "vocabulary")
    total = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    listed = sorted(most_frequent(vocabulary, listed_words), key=lambda r: (-r["n"], r["word"]))
    network = CLASSES * CLASS_WORDS
    # The end mark needs a place in the network whatever its rank.
    ranked = sorted(listed, key=lambda r: r["word"] != "")
    rare = [r["word"] for r in ranked[:network]]
    forms = vocabulary.join(docs.sparkSession.createDataFrame([(w,) for w in rare], "word string"), "word", "left_anti")
    sums = {r["form"]: (r["n"], r["v"]) for r in forms.groupBy(form_column("word").alias("form")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    form_counts = np.array([sums.get(k, (0, 0))[0] for k in range(_FORMS)], float)
    form_totals = np.log10([sum(sums.get(k, (0, 0))) + 1 for k in range(_FORMS)])
    known_words = pa.array([r["word"] for r in ranked], pa.string())
    places = np.arange(len(ranked), dtype=np.int32)
    places[network:] = network + word_forms(known_words[network:])
    shares = np.array([math.log10(r["n"] + 1) for r in ranked])
    if END not in rare:  # no training rows
        known_words, places, shares = pa.concat_arrays([known_words, pa.array([END])]), np.append(places, np.int32(0)), np.append(shares, 0.0)
    table = WordTable(known_words, places, shares, form_totals)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(table)

    model = GatedModel(np.array([r["n"] for r in ranked[:network]] or [1.0], float), form_counts)
    train(model, rows.where("learn"), shared, total[0])
    network_shared = context.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        known = shared.value
        coded, sums, far = [], [np.zeros((4, 0))], []
        for texts in _slices(column):
            own, number, sizes, unlisted = known.look_up(texts)
            starts, missed = np.cumsum(sizes) - sizes, number < 0
            coded += np.split(own, starts[1:])
            shares = np.where(missed, 0.0, known.shares[number])
            # A rare word's share of its form: log10(count + 1) less the form's total.
            within = np.where(own >= network, shares - known.forms[np.maximum(own - network, 0)], 0.0)
            sums.append(np.stack([sizes, *(np.add.reduceat(v, starts, dtype=float) for v in (shares > 0, shares, within))]))
            unlisted, cuts = unlisted.to_pylist(), np.cumsum([0, *np.add.reduceat(missed, starts, dtype=np.int64)]).tolist()
            far += [Counter(unlisted[a:b]) for a, b in zip(cuts, cuts[1:])]
        n_tokens, n_known, base, within = np.concatenate(sums, 1)
        said = network_shared.value.score(coded) / math.log(10)
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        values = [n_tokens.astype(np.int64), n_known.astype(np.int64), base, said + within]
        flat = pa.array([w for c in far for w in c], pa.string())
        times = pa.array([n for c in far for n in c.values()], pa.int32())
        ends = pa.array(np.cumsum([0, *map(len, far)], dtype=np.int32))
        return pa.StructArray.from_arrays(
            [*(pa.array(v, k) for v, k in zip(values, kinds)), pa.ListArray.from_arrays(ends, flat), pa.ListArray.from_arrays(ends, times)],
            ["n_tokens", "n_known", "base", "score", "far", "times"],
        )

    kind = "struct<n_tokens:bigint,n_known:bigint,base:double,score:double,far:array<string>,times:array<int>>"
    scored = stored(
        rows.select("doc_id", F.monotonically_increasing_id().alias("row"), F.arrow_udf(score, kind)("text").alias("s")).select("doc_id", "row", "s.*"), "scored"
    )
    far = scored.select("row", F.explode(F.arrays_zip("far", "times")).alias("w")).select("row", F.col("w.far").alias("word"), "w.times")
    rest = far.join(vocabulary, "word").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rest"), F.sum("times").alias("more")
    )
    tokens, distinct = total
    out = scored.drop("far", "times").join(rest, "row", "left").fillna(0, ["rest", "more"])
    return out.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("more")).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.col("rest") - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"),
        (F.col("score") + F.col("rest")).alias("score"),
    )
