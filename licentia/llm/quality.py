"""Document quality by attention over passages.

A document is a bag of passages, and one label covers the whole bag: a long
text with one page of junk is bad, though most of its passages look fine. The
model encodes every passage, learns from the document labels alone how much
attention each passage deserves (gated attention, Ilse et al., *Attention-based
Deep Multiple Instance Learning*), and scores the attention-weighted mean.

Passages are described by what they are made of (letter case, digits,
punctuation, word lengths, repetition), so the model works in any language and
never sees a document's id, source or language.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 64
_BLOCK_BYTES = 1 << 20
_SCORED_PASSAGES = 1 << 14
_ROWS_COPIED = 500
_SPACE = re.compile(rb"\s")
_MARKS = (b"|", b"!", b"?", b".", b",", b"\"'()-:;", b"#$%&*+/<=>@[\\]^_`{}~")


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)  # 0: control characters and spaces
    for kind, (low, high) in enumerate(((65, 90), (97, 122), (48, 57), (128, 255)), 1):
        kinds[low:high + 1] = kind
    for kind, marks in enumerate(_MARKS, 5):
        kinds[list(marks)] = kind
    return kinds


_KINDS = _byte_kinds()
_N_KINDS = int(_KINDS.max()) + 1
FEATURES = _N_KINDS + 5


def _word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """A text's words, in lists of whole passages from about a megabyte each."""
    words: list[bytes] = []
    start = 0
    while start < len(data):
        space = _SPACE.search(data, start + _BLOCK_BYTES)
        end = space.start() if space else len(data)
        words += data[start:end].split()
        start, whole = end, len(words) - len(words) % PASSAGE_WORDS
        if whole:
            yield words[:whole]
            words = words[whole:]
    if words:
        yield words


def passage_features(text: str | None) -> np.ndarray:
    """One row of features for each passage of ``PASSAGE_WORDS`` words; a text without words has one row of zeros."""
    blocks = [_block_features(words) for words in _word_blocks((text or "").encode("utf-8", "surrogatepass"))]
    return np.concatenate(blocks) if blocks else np.zeros((1, FEATURES), np.float32)


def _block_features(words: list[bytes]) -> np.ndarray:
    starts = np.arange(0, len(words), PASSAGE_WORDS)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    size = np.add.reduceat(lengths, starts)
    passage = np.repeat(np.arange(len(starts)), size)
    kinds = _KINDS[np.frombuffer(b"".join(words), np.uint8)]
    made_of = np.bincount(passage * _N_KINDS + kinds, minlength=len(starts) * _N_KINDS).reshape(-1, _N_KINDS)
    count = np.diff(np.append(starts, len(words)))
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    again = np.append(hashes[1:] == hashes[:-1], False)
    again[starts[1:] - 1] = False  # passages are described one by one
    distinct = [len(set(words[i:i + PASSAGE_WORDS])) for i in starts.tolist()]
    return np.column_stack([
        made_of / size[:, None], np.add.reduceat(again.astype(np.int64), starts) / count, np.array(distinct) / count,
        size / count, np.add.reduceat(lengths ** 2, starts) / count / (size / count) ** 2, np.log1p(count),
    ]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionClassifier:
    """Passage encoder, gated attention and a logistic score, trained together on document labels."""

    def __init__(self, hidden: int = 16, attention: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, hidden), "shift": (hidden,), "view": (hidden, attention),
                  "gate": (hidden, attention), "attend": (attention,), "score": (hidden,), "bias": ()}
        self.weights = {k: rng.normal(0, 0.3, s) if len(s) else np.float64(0) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> tuple:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["shift"])
        view, gate = np.tanh(h @ w["view"]), _sigmoid(h @ w["gate"])
        energy = (view * gate) @ w["attend"]
        a = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        a /= np.add.reduceat(a, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        return h, view, gate, a, z, _sigmoid(z @ w["score"] + w["bias"])

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        """Probability that each document is good."""
        if not bags:
            return np.zeros(0)
        sizes = np.array([len(b) for b in bags])
        x = (np.concatenate(bags) - self.mean) / self.scale
        return self._forward(x, np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes))[-1]

    def score_texts(self, texts: Iterable[str | None]) -> np.ndarray:
        """``scores`` of texts, with the features of only some thousand passages, or of one text, in memory at once."""
        found, bags, passages = [np.zeros(0)], [], 0
        for text in texts:
            bags.append(passage_features(text))
            passages += len(bags[-1])
            if passages >= _SCORED_PASSAGES:
                found.append(self.scores(bags))
                bags, passages = [], 0
        return np.concatenate([*found, self.scores(bags)])

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 200, rate: float = 0.02) -> None:
        """Minimise the log loss by full-batch Adam; the same bags always give the same weights."""
        if not bags:
            return
        x, sizes = np.concatenate(bags).astype(np.float64), np.array([len(b) for b in bags])
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        x = (x - self.mean) / self.scale
        starts, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            for k, g in self._gradient(x, starts, bag, labels).items():
                g = g + 1e-4 * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def _gradient(self, x: np.ndarray, starts: np.ndarray, bag: np.ndarray, labels: np.ndarray) -> dict:
        w = self.weights
        h, view, gate, a, z, p = self._forward(x, starts, bag)
        error = (p - labels) / len(labels)
        to_bag = (error[:, None] * w["score"])[bag]
        to_attention = (h * to_bag).sum(1)
        energy = a * (to_attention - np.add.reduceat(a * to_attention, starts)[bag])
        through = energy[:, None] * w["attend"]
        to_view, to_gate = through * gate * (1 - view ** 2), through * view * gate * (1 - gate)
        to_h = (a[:, None] * to_bag + to_view @ w["view"].T + to_gate @ w["gate"].T) * (1 - h ** 2)
        return {"encode": x.T @ to_h, "shift": to_h.sum(0), "view": h.T @ to_view, "gate": h.T @ to_gate,
                "attend": (view * gate).T @ energy, "score": z.T @ error, "bias": error.sum()}


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [passage_features(t.as_py()).tobytes() for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], ["bag", "label"])


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 2000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> AttentionClassifier:
    """Train on at most ``max_documents`` labelled documents, chosen by a hash of their ids.

    The bound keeps the sample's features, all that reaches the driver, small
    whatever the tables hold. Rows with a NULL id or label teach nothing.
    Without any labelled document every score is the untrained model's.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    chosen = F.broadcast(labels.orderBy(F.xxhash64("id"), "id").limit(max_documents))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
    rows = sorted((r["bag"], r["label"]) for r in
                  sample.select("text", "label").mapInArrow(_features, "bag binary, label double").toLocalIterator())
    model = AttentionClassifier()
    model.fit([np.frombuffer(bag, np.float32).reshape(-1, FEATURES) for bag, _ in rows],
              np.array([label for _, label in rows]))
    return model


def score(docs: DataFrame, model: AttentionClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, score) for every row: the probability, 0 to 1, that the document is good.

    Whole texts are read; NULL and empty texts are scored as a bag without
    words. NULL ids and repeated rows pass through; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score_texts(t.as_py() for t in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], [id_col, "score"])

    docs = docs.select(F.col(id_col), F.col(text_col))
    return docs.mapInArrow(run, f"`{id_col}` {docs.schema[0].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: AttentionClassifier, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, unchanged and without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score_texts(t.as_py() for t in batch.column(text_col))
            for i in range(0, batch.num_rows, _ROWS_COPIED):
                yield batch.slice(i, _ROWS_COPIED).filter(pa.array(found[i:i + _ROWS_COPIED] >= threshold))

    return docs.mapInArrow(run, docs.schema)
