"""Scoring documents by masked pseudo-likelihood.

Every word of a document is hidden in turn and predicted from the words on both
sides; the sum of the log-probabilities is the document's score. Words are
hashed into buckets, each with an embedding of its own. A network with one hidden
layer turns the embeddings of the ``REACH`` words before and after into the
probability of every bucket: first of its class, then of the decisions that lead
from the class to the bucket, one for each half, quarter and so on. The context
takes part in each of them, starting from their frequencies in the corpus.
Text whose words follow each other as in the corpus scores higher than the same
words out of order.

The network is trained where the data lies. In each round every task starts
from the common weights, takes steps on its own part of the documents, and
gives back the rows of weights that it changed; these are averaged on the
executors, each weighted by how much the task had to change it. Over the rounds
each document takes part once, with every word as a target, so what is learnt
grows with the corpus, while the model that the driver holds and sends out has
a fixed size.

Missing and empty texts have no words and the score 0. Texts are processed
whole, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from eventlens.llm.text_blocks import StretchHasher, byte_blocks, kept_by_worker, word_bounds

#: Words looked at on either side; buckets of words, the last for places beyond the text; numbers in an embedding, and hidden units.
REACH, BUCKETS, WIDTH = 2, 1 << 16, 16
#: Classes of buckets, and decisions that lead from a class to one of its buckets.
CLASSES, DEPTH = 64, 10
#: Passes of averaging, each over a part of the documents; parts that the weights are averaged in.
ROUNDS, PARTS = 3, 256
#: First step of a row; words in a step; share of the squared gradients that still shortens steps in the next round.
RATE, BATCH, CARRIED = 0.1, 1024, 0.3
#: Rows multiplied at once. Numpy's library would start threads for larger products, which cost more than they save here.
SLICE = 128
#: Words hashed at once: few enough for the processor's cache.
HASHED = 1 << 13
#: Rows of ``WIDTH`` weights: embeddings, decisions, classes and hidden layer.
SIZES = (BUCKETS, BUCKETS, CLASSES, 2 * REACH * WIDTH)


def _product(a: np.ndarray, b: np.ndarray, order: str = "C") -> np.ndarray:
    """``a @ b`` for many rows of ``a``, laid out by rows ("C") or by columns ("F")."""
    whole = len(a) // SLICE * SLICE
    out = np.empty((len(a), b.shape[1]), np.float32, order)
    np.matmul(a[:whole].reshape(-1, SLICE, a.shape[1]), b, out=out[:whole].reshape(-1, SLICE, b.shape[1]))
    np.matmul(a[whole:], b, out=out[whole:])
    return out


def _gradient(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` for many rows of both."""
    whole = len(a) // SLICE * SLICE
    parts = a[:whole].reshape(-1, SLICE, a.shape[1]).transpose(0, 2, 1) @ b[:whole].reshape(-1, SLICE, b.shape[1])
    return parts.sum(axis=0) + a[whole:].T @ b[whole:]


def log_shares(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-share of each class, and log-odds of each decision, from the number of words in each bucket.

    The decisions of a class are numbered from 1; number k leads to 2 k or 2 k + 1.
    """
    below, odds = (counts + 0.5).reshape(CLASSES, -1), np.zeros((CLASSES, 1 << DEPTH), np.float32)
    for depth in reversed(range(DEPTH)):
        odds[:, 1 << depth:2 << depth] = np.log(below[:, 1::2] / below[:, ::2])
        below = below[:, ::2] + below[:, 1::2]
    return np.log(below[:, 0] / below.sum()).astype(np.float32), odds.ravel()


class WindowNetwork:
    """Probabilities of a word's bucket from the buckets around it.

    ``rows`` holds all weights, ``spent`` the squared gradients that each row has seen, which shorten its steps.
    """

    def __init__(self, shares: tuple[np.ndarray, np.ndarray], rows: np.ndarray | None = None,
                 spent: np.ndarray | None = None) -> None:
        self.cuts = np.cumsum([0, *SIZES])
        if rows is None:
            rows = np.random.default_rng(1).normal(0, 0.5, (sum(SIZES), WIDTH)).astype(np.float32)
            rows[self.cuts[1]:self.cuts[3]] = 0  # at first only the shares count
            rows[self.cuts[3]:] *= 0.5
        self.rows, self.shares = rows, shares
        self.spent = np.zeros(len(rows), np.float32) if spent is None else spent
        self.words, self.nodes, self.classes, self.layer = (rows[a:b] for a, b in zip(self.cuts, self.cuts[1:]))
        self.whole = rows.view(f"V{rows.itemsize * WIDTH}")[:, 0]  # a row as one value is written in a third of the time

    def _forward(self, around: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """Inputs, hidden units, log-odds of the classes, and the word's decisions: number, weights, sign, log-odds.

        Classes and decisions come first in their arrays, words second: numpy is quick along long rows.
        """
        seen = self.words.take(around.T, 0).reshape(len(word), -1)
        hidden = np.tanh(_product(seen, self.layer))
        logs = _product(hidden, self.classes.T, "F").T
        logs += self.shares[0][:, None]
        logs -= logs.max(axis=0)
        path = (word & (1 << DEPTH) - 1 | 1 << DEPTH) >> np.arange(DEPTH)[:, None]
        nodes = word >> DEPTH << DEPTH | path >> 1
        weights = self.nodes.take(nodes, 0)
        odds = np.einsum("knd,nd->kn", weights, hidden) + self.shares[1].take(nodes)
        return seen, hidden, logs, nodes, weights, (2 * (path & 1) - 1).astype(np.float32), odds

    def log_probability(self, around: np.ndarray, word: np.ndarray) -> np.ndarray:
        _, _, logs, _, _, sign, odds = self._forward(around, word)
        odds *= sign
        # The log of 1 + exp(-odds), summed over the decisions, without large powers.
        missed = np.log((1 + np.exp(-np.abs(odds))).prod(axis=0)) - np.minimum(odds, 0).sum(axis=0)
        return logs[word >> DEPTH, np.arange(len(word))] - np.log(np.exp(logs).sum(axis=0)) - missed

    def _step(self, first: int, at: np.ndarray, gradient: np.ndarray) -> None:
        """Move the rows ``first + at``, all different, against their gradients."""
        at = at + first
        spent = self.spent.take(at) + np.einsum("ij,ij->i", gradient, gradient) / WIDTH
        self.spent[at] = spent
        gradient *= np.repeat(RATE / np.sqrt(spent + 1e-12), WIDTH).reshape(-1, WIDTH)
        moved = self.rows.take(at, 0)
        moved -= gradient
        self.whole[at] = moved.view(self.whole.dtype)[:, 0]

    @staticmethod
    def _summed(at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different numbers of ``at``, where equal ones are neighbours, and for each the sum of its rows of ``values``."""
        new = np.append(True, at[1:] != at[:-1])
        rows = at[new]
        # Two neighbouring numbers are added as one complex number, which takes half the time.
        half = WIDTH // 2
        places = kept_by_worker("places of halved rows", lambda: np.arange(max(DEPTH, 2 * REACH) * BATCH * half).reshape(-1, half))
        sums = np.zeros(len(rows) * half, np.complex64)
        np.add.at(sums, places.take(np.cumsum(new) - 1, 0).ravel(), values.view(np.complex64).ravel())
        return rows, sums.view(np.float32).reshape(-1, WIDTH)

    def learn(self, around: np.ndarray, word: np.ndarray) -> None:
        """One step of gradient descent on the log-loss, for at most ``BATCH`` words."""
        order = np.argsort(word.astype(np.uint16), kind="stable")  # so words with a decision in common are neighbours
        around, word = around[:, order], word[order]
        seen, hidden, error, nodes, weights, sign, odds = self._forward(around, word)
        np.exp(error, out=error)
        error /= error.sum(axis=0)
        error[word >> DEPTH, np.arange(len(word))] -= 1
        wrong = np.repeat(-sign / (1 + np.exp(np.minimum(sign * odds, 80))), WIDTH).reshape(weights.shape)
        back = _product(error.T, self.classes) + np.einsum("knd,knd->nd", wrong, weights)
        back *= 1 - hidden * hidden
        wrong *= hidden
        near = around.T.ravel()
        order = np.argsort(near.astype(np.uint16), kind="stable")
        moves = [self._summed(near[order], _product(back, self.layer.T).reshape(-1, WIDTH).take(order, 0)),
                 self._summed(nodes.ravel(), wrong.reshape(-1, WIDTH)),
                 (np.arange(CLASSES), _gradient(error.T, hidden)), (np.arange(SIZES[3]), _gradient(seen, back))]
        for first, (at, gradient) in zip(self.cuts, moves):
            self._step(first, at, gradient)


def _buckets(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    bucket = np.empty(len(starts), np.int64)
    for at in range(0, len(starts), HASHED):
        a, b = starts[at:at + HASHED], ends[at:at + HASHED]
        bucket[at:at + HASHED] = StretchHasher(data[a[0]:b[-1]])(a - a[0], b - a[0]) % np.uint64(BUCKETS - 1)
    return bucket


def _blocks(column) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of whole texts: first row, number of rows, and row, bucket and surroundings of each word."""
    for first, data, offsets in byte_blocks(column):
        starts, ends, rows = word_bounds(data, offsets)
        bucket = _buckets(data, starts, ends)
        padded = np.concatenate([np.full(REACH, BUCKETS - 1), bucket, np.full(REACH, BUCKETS - 1)])
        owner = np.concatenate([np.full(REACH, -1), rows, np.full(REACH, -1)])
        n, around = len(rows), []
        for shift in [*range(-REACH, 0), *range(1, REACH + 1)]:
            at = slice(REACH + shift, REACH + shift + n)
            around.append(np.where(owner[at] == rows, padded[at], BUCKETS - 1))
        yield first, len(offsets) - 1, rows, bucket, np.array(around)


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Number of words in each bucket."""
    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in byte_blocks(batch.column(0)):
                starts, ends, _ = word_bounds(data, offsets)
                bucket = _buckets(data, starts, ends)
                seen += np.bincount(bucket, minlength=BUCKETS)
        filled = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(seen[filled])], ["_at", "_n"])

    table = docs.select(text_col).mapInArrow(count, "_at long, _n long").groupBy("_at").agg(F.sum("_n").alias("_n")).toPandas()
    counts = np.zeros(BUCKETS)
    counts[table["_at"].to_numpy()] = table["_n"].to_numpy()
    return counts


def _add_up(batches: Iterator) -> Iterator:
    """Per part of the weights the sums over the tasks that changed them."""
    import pyarrow as pa

    sums = {}
    for batch in batches:
        for part, at, values in zip(*(column.to_pylist() for column in batch.columns)):
            total = sums.setdefault(part, np.zeros((-(-sum(SIZES) // PARTS), WIDTH + 2)))
            total[np.frombuffer(at, np.int32)] += np.frombuffer(values, np.float32).reshape(-1, WIDTH + 2)
    for part, total in sums.items():
        at = np.flatnonzero(total[:, -1]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([at.tobytes()]), pa.array(
            [total[at].tobytes()])], ["_part", "_at", "_values"])


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS
          ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """How frequent classes and decisions are in the corpus, and the weights of the network."""
    network = WindowNetwork(log_shares(bucket_counts(docs, text_col)))
    for number in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((network.shares, network.rows, network.spent))

        def learn(batches: Iterator, shared=shared) -> Iterator:
            import pyarrow as pa

            shares, rows, spent = shared.value
            own = WindowNetwork(shares, rows.copy(), spent.copy())
            for batch in batches:
                for _, _, _, bucket, around in _blocks(batch.column(0)):
                    for at in range(0, len(bucket), BATCH):
                        own.learn(around[:, at:at + BATCH], bucket[at:at + BATCH])
            weight = own.spent - spent
            changed = np.flatnonzero(weight > 0)
            # Per row its weights times what was spent on them here, this amount, and 1 for the task.
            weight = weight[changed, None]
            values = np.hstack([own.rows[changed] * weight, weight, np.ones_like(weight)])
            for part in np.unique(changed % PARTS):
                mine = changed % PARTS == part
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([(changed[mine] // PARTS).astype(np.int32).tobytes()]),
                    pa.array([values[mine].tobytes()])], ["_part", "_at", "_values"])

        schema = "_part int, _at binary, _values binary"
        chosen = docs.filter(F.pmod(F.xxhash64(id_col, F.length(text_col)), F.lit(rounds)) == number).select(text_col)
        sums = chosen.mapInArrow(learn, schema).repartition("_part").mapInArrow(_add_up, schema)
        rows, spent = network.rows.copy(), network.spent.copy()
        for part, at, values in sums.collect():  # one row per part, whatever the corpus
            at = np.frombuffer(at, np.int32) * PARTS + part
            values = np.frombuffer(values).reshape(-1, WIDTH + 2)
            rows[at] = values[:, :WIDTH] / values[:, WIDTH:-1]
            spent[at] += CARRIED * values[:, WIDTH] / values[:, -1]
        network = WindowNetwork(network.shares, rows, spent)
    return network.shares, network.rows


def score(docs: DataFrame, model: tuple[tuple[np.ndarray, np.ndarray], np.ndarray], id_col: str = "doc_id", text_col: str = "text"
          ) -> DataFrame:
    """Per row of ``docs``: its id, its number of words, and the sum and mean of the words' log-probabilities."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator) -> Iterator:
        import pyarrow as pa

        network = WindowNetwork(*shared.value)
        for batch in batches:
            words, sums = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, size, rows, bucket, around in _blocks(batch.column(1)):
                logs = np.zeros(len(bucket))
                for at in range(0, len(bucket), BATCH):
                    part = slice(at, at + BATCH)
                    logs[part] = network.log_probability(around[:, part], bucket[part])
                words[first:first + size] = np.bincount(rows, minlength=size)
                sums[first:first + size] = np.bincount(rows, logs, minlength=size)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(sums)],
                                             [id_col, "n_words", "log_likelihood"])

    schema = StructType([docs.schema[id_col], StructField("n_words", LongType()), StructField(
        "log_likelihood", DoubleType())])
    return docs.select(id_col, text_col).mapInArrow(scored, schema).withColumn(
        "mean_log_likelihood", F.col("log_likelihood") / F.greatest("n_words", F.lit(1)))
