"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist for documents only, so training first labels tokens: words, or
beginnings of words, that occur in toxic documents far more often than chance
allows mark a token as toxic there.  The field then learns from these token
labels how strongly each such feature and each neighbouring label counts.
Forward-backward gives every word's probability of lying in a toxic span; a
logistic curve over their sum and their largest values scores the document.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import Words, by_slices, mix, sequence_hashes
from ledgerflow.sources.tables import read_table

_EDGES = "".join(map(chr, range(1, 65))) + "[\\]^_`{|}~"
_CHUNK = 512
_BATCH = 1 << 19
_RESULT = "score double, spans array<struct<begin: long, end: long, probability: double>>"


def features(word: str) -> list[str]:
    """A word in lower case without punctuation at its ends, and its beginnings of 4 to 8 letters."""
    word = word.lower().strip(_EDGES)
    return [word + "$", *(word[:n] for n in range(4, min(len(word), 8) + 1))] if word else []


def _ratios(factors: np.ndarray, begins: np.ndarray, links: np.ndarray, start: float) -> np.ndarray:
    """Forward pass over many texts in a row: weight of label 1 against label 0 up to each word.

    All chunks of 512 words advance together.  A second pass starts each chunk
    from the end of the one before; with link strengths as bounded in training,
    a chunk forgets what came before it to within rounding.
    """
    n = len(factors)
    columns = -(-n // _CHUNK)
    x, b = np.ones(columns * _CHUNK), np.zeros(columns * _CHUNK, bool)
    x[:n], b[:n] = factors, begins
    x, b = (np.ascontiguousarray(v.reshape(columns, _CHUNK).T) for v in (x, b))
    out, ratio = np.empty_like(x), np.full(columns, start)
    for _ in range(2):
        for t in range(_CHUNK):
            ratio = (links[0, 1] + links[1, 1] * ratio) / (links[0, 0] + links[1, 0] * ratio)
            ratio[b[t]] = start
            ratio = np.minimum(ratio * x[t], 1e30)
            out[t] = ratio
        ratio = np.concatenate([[start], ratio[:-1]])
    return out.T.ravel()[:n]


@dataclass
class SpanModel:
    """A trained field: feature weights, link weights between neighbours, and the document curve."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0
    links: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    curve: np.ndarray = field(default_factory=lambda: np.array([-4.0, 0, 0, 0]))

    def evidence(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word))

    def marginals(self, evidence: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's probability of label 1, and the forward and backward ratios behind it."""
        factors, links = np.exp(np.clip(evidence, -30, 30)), np.exp(self.links)
        first, last = np.zeros(len(factors), bool), np.zeros(len(factors), bool)
        filled = np.diff(bounds) > 0
        first[bounds[:-1][filled]] = True
        last[bounds[1:][filled] - 1] = True
        ahead = _ratios(factors, first, links, 1.0)
        back = _ratios(factors[::-1], last[::-1], links.T, 1.0)[::-1]
        odds = ahead * (back / factors)
        return odds / (1 + odds), ahead, back


def _document_facts(chances: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document: one, the expected number of toxic words (log scale), and its two largest probabilities."""
    facts = np.zeros((len(bounds) - 1, 4))
    facts[:, 0] = 1
    facts[:, 1] = np.log1p(np.diff(np.concatenate([[0], np.cumsum(chances)])[bounds]).clip(0))
    likely = np.flatnonzero(chances > 1e-4)
    owner = np.searchsorted(bounds, likely, "right") - 1
    order = np.lexsort((-chances[likely], owner))
    likely, owner = likely[order], owner[order]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    for k in (0, 1):
        facts[owner[place == k], 2 + k] = chances[likely[place == k]]
    return facts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _without_copies(texts: list[str]) -> list[int]:
    """The first of each group of texts that share one of four sampled five-word runs.

    A text that was copied many times would otherwise make all its words look typical.
    """
    seen, kept = set(), []
    for i, text in enumerate(texts):
        runs = sequence_hashes(Words(pa.array([text])).hashes(), 5)
        marks = {(k, int(mix(runs ^ np.uint64(k)).min())) for k in range(4)} if len(runs) else {text}
        if not marks & seen:
            kept.append(i)
        seen |= marks
    return kept


def train(texts: list[str], toxic: list[int], rounds: int = 40, evidence_needed: float = 10.0) -> SpanModel:
    """Fit a model to labelled documents; with one label only, nothing is toxic."""
    distinct = _without_copies(texts)
    texts, truth = [texts[i] for i in distinct], np.asarray([toxic[i] for i in distinct], bool)
    if not truth.any() or truth.all():
        return SpanModel()
    index: dict[str, int] = {}
    split = [np.fromiter((index.setdefault(w, len(index)) for w in text.split()), np.int64) for text in texts]
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in split])])
    words = np.concatenate(split)
    names = list(index)
    of_word = [features(w) for w in names]

    seen = (Counter(), Counter())
    for ws, label in zip(split, truth):
        seen[int(label)].update({f for w in np.unique(ws).tolist() for f in of_word[w]})
    del split
    share = truth.mean()
    markers = {}
    for name, t in seen[1].items():
        c = seen[0][name]
        gain = t * np.log(t / (t + c) / share) + (c * np.log(c / (t + c) / (1 - share)) if c else 0)
        if t > 2 * (t + c) * share and gain >= evidence_needed:
            markers[name] = len(markers)
    pairs = np.array([(i, markers[f]) for i, fs in enumerate(of_word) for f in fs if f in markers],
                     np.int64).reshape(-1, 2)
    marked = np.zeros(len(names), bool)
    marked[pairs[:, 0]] = True
    labels = marked[words] & np.repeat(truth, np.diff(bounds))
    # texts in batches of about _BATCH words, which bound the memory of each pass
    cuts = np.unique(np.append(np.searchsorted(bounds, np.arange(0, len(words) + 1, _BATCH)), len(texts)))
    batches = [(slice(bounds[i], bounds[j]), bounds[i:j + 1] - bounds[i]) for i, j in zip(cuts[:-1], cuts[1:])]

    # steps follow the gradient of the labels' likelihood, scaled by each weight's past gradients
    weights = np.zeros(len(markers))
    model = SpanModel(bias=-5.0)
    past = [np.full(len(markers), 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    for _ in range(rounds):
        by_word = np.full(len(names), model.bias)
        np.add.at(by_word, pairs[:, 0], weights[pairs[:, 1]])
        surprise, link_surprise, link = np.zeros(len(names)), np.zeros((2, 2)), np.exp(model.links)
        for batch, ends in batches:
            chances, ahead, back = model.marginals(by_word[words[batch]], ends)
            surprise += np.bincount(words[batch], labels[batch] - chances, len(names))
            follows = np.ones(len(chances), bool)
            follows[ends[:-1][np.diff(ends) > 0]] = False
            follows = np.flatnonzero(follows)
            pair = labels[batch][follows - 1] * 2 + labels[batch][follows]
            left, right = (1.0, ahead[follows - 1]), (1.0, back[follows])
            total = sum(link[i, j] * left[i] * right[j] for i in (0, 1) for j in (0, 1))
            link_surprise += np.bincount(pair, minlength=4).reshape(2, 2) - [
                [np.sum(link[i, j] * left[i] * right[j] / total) for j in (0, 1)] for i in (0, 1)]
        gradients = [np.bincount(pairs[:, 1], surprise[pairs[:, 0]], len(markers)) - 0.05 * weights,
                     surprise.sum(), link_surprise]
        past = [p + g * g for p, g in zip(past, gradients)]
        steps = [0.7 * g / np.sqrt(p) for p, g in zip(past, gradients)]
        weights, model.bias = weights + steps[0], float(model.bias + steps[1])
        model.links = np.clip(model.links + steps[2], -2, 2)  # keeps chunks of the forward pass independent
    model.weights = dict(zip(markers, weights.tolist()))

    by_word = np.array([model.evidence(w) for w in names])
    facts = np.concatenate([_document_facts(model.marginals(by_word[words[batch]], ends)[0], ends) for batch, ends in batches])
    curve = np.zeros(facts.shape[1])
    for _ in range(25):
        p = _sigmoid(facts @ curve)
        slope = (facts * (p * (1 - p))[:, None]).T @ facts + 0.1 * np.eye(len(curve))
        curve += np.linalg.solve(slope, facts.T @ (truth - p) - 0.1 * curve)
    model.curve = curve
    return model


def train_on_sample(docs: DataFrame, labels: DataFrame, most_toxic: int = 1000, most_clean: int = 4000,
                    long_text: int = 10_000) -> SpanModel:
    """Fit a model to a bounded sample of the labelled documents.

    At most ``most_toxic`` and ``most_clean`` rows are drawn by a hash of
    ``doc_id``.  Texts over ``long_text`` characters are drawn last, when there
    are too few shorter ones.  Rows without a label or text are not used.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropna()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).dropna()
    known = known.join(texts.select("doc_id", (F.length("text") > long_text).alias("is_long")), "doc_id")
    order = F.col("is_long"), F.xxhash64("doc_id"), F.col("doc_id")
    drawn = (known.filter("toxic = 1").orderBy(*order).limit(most_toxic)
             .unionAll(known.filter("toxic = 0").orderBy(*order).limit(most_clean)))
    rows = texts.join(F.broadcast(drawn.select("doc_id", "toxic").distinct()), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.toxic))
    return train([r.text for r in rows], [r.toxic for r in rows])


def _tag(texts: pa.Array, model: SpanModel, known: dict[str, float]) -> pa.StructArray:
    words = Words(texts)
    split = pc.ascii_split_whitespace(pc.utf8_trim(pc.fill_null(texts, ""), " \t\n\x0b\x0c\r")).flatten()
    split = split.filter(pc.greater(pc.binary_length(split), 0)).dictionary_encode()
    distinct = split.dictionary.to_pylist()
    for word in distinct:
        if word not in known:
            known[word] = model.evidence(word)
    values = np.fromiter(map(known.__getitem__, distinct), np.float64, len(distinct))
    chances, _, _ = model.marginals(values[split.indices.to_numpy()] if len(distinct) else values, words.bounds)
    scores = _sigmoid(_document_facts(chances, words.bounds) @ model.curve)

    inside = chances >= 0.5
    first, last = inside.copy(), inside.copy()
    same = np.diff(words.text_of) == 0
    first[1:] &= ~(inside[:-1] & same)
    last[:-1] &= ~(inside[1:] & same)
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    owner = words.text_of[first]
    peaks = np.maximum.reduceat(chances, first) if len(first) else np.zeros(0)
    spans = pa.StructArray.from_arrays(
        [pa.array(words.starts[first] - words.offsets[owner]), pa.array(words.ends[last] - words.offsets[owner]),
         pa.array(peaks)], ["begin", "end", "probability"])
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(scores), pa.ListArray.from_arrays(pa.array(bounds), spans)],
                                      ["score", "spans"])


def toxicity(text: Column, model: SpanModel) -> Column:
    """Score whole texts: a struct of ``score`` (0 to 1) and the toxic ``spans`` (byte offsets in the text).

    A null or empty text has the score of a text without toxic words.
    """
    known: dict[str, float] = {}  # each task's copy fills as it reads

    def tag(texts: pa.Array) -> pa.StructArray:
        if len(known) > 500_000:
            known.clear()
        return _tag(texts, model, known)

    return by_slices(tag, _RESULT, text)


def score_documents(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` of every row; other columns are ignored."""
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def drop_toxic_documents(docs: DataFrame, model: SpanModel, threshold: float = 0.3) -> DataFrame:
    """The rows that score below the threshold, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), toxicity(F.col("text"), model).alias("found"))
    return rows.filter(F.col("found.score") < threshold).select("row.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fixed quarter of all ids."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train_on_folder(spark: SparkSession, source_dir: str) -> SpanModel:
    """Fit a model to the labelled documents of a folder, without the held-out quarter."""
    labels = read_table(spark, source_dir, "labels").filter(~held_out(F.col("doc_id")))
    return train_on_sample(read_table(spark, source_dir, "documents"), labels)


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document of a folder."""
    scored = score_documents(read_table(spark, source_dir, "documents"), train_on_folder(spark, source_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")
