"""Toxicity scores from a learned lexicon, tolerant of misspelling and aware of quotation.

The lexicon holds words and word stems that labelled toxic documents use and
clean ones do not.  Its trie is intersected with a Levenshtein automaton, so a
word is looked up letter by letter with all spellings within the allowed
distance at once.  Every match counts by its context: terms that are quoted or
reported count less than terms addressed at somebody.  A logistic model over a
few sums of these matches, fitted on the labelled rows, gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.llm.storage import table
from courselens.llm.words import pieces

# Labelled rows that the lexicon and the weights are learned from, at most.
TRAINING_ROWS = 20_000
# Forms frequent in toxic documents that are examined, at most.
LEXICON_TERMS = 50_000
STEM_LETTERS = range(4, 13)
THRESHOLD = 0.7
WINDOW_CHARS = 60
WORD = re.compile(r"\w+")
# Closed quotations in the styles of the corpus; a mark right after a letter or digit, as in 5", opens none.
QUOTATION = re.compile(r'(?<!\w)"[^"]*"|“[^“”]*”|„[^„“”]*[“”]|«[^«»]*»|»[^«»]*«|‹[^‹›]*›|›[^‹›]*‹')
# Verbs that report somebody else's words, in the languages of the corpus.
REPORTING = re.compile(r"\b(said|says|wrote|called|quoted|dijo|llamó|escribió|dit|écrit|appelé|sagte|nannte|schrieb)\b")
END = "$"
_COUNTS = pa.schema([("term", pa.string()), ("n", pa.int64())])


def edits_allowed(term: str) -> int:
    """Misspelt letters that still count as this term: none in short words."""
    letters = len(term.rstrip(END))
    return 0 if letters < 5 else 1 if letters < 9 else 2


class Lexicon:
    """Words (ending in ``$``) and stems, matched through a trie by a Levenshtein automaton.

    A state of the automaton is the set of (trie node, edits so far) pairs
    that the letters read so far can lead to.  States and their transitions
    are made when first needed and kept, so a word costs one dictionary lookup
    a letter, and most words end in the empty state after a few letters.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [0]  # edits allowed by the most tolerant term below each node
        self.terms: dict[int, list[str]] = {}
        for term in terms:
            node = 0
            for letter in term.rstrip(END):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                self.allowed[node] = max(self.allowed[node], edits_allowed(term))
                node = self.children[node][letter]
            self.allowed[node] = max(self.allowed[node], edits_allowed(term))
            self.terms.setdefault(node, []).append(term)
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.stem_edits: list[int | None] = []
        self.word_edits: list[int | None] = []
        self.start = self._number({0: 0})
        self.harmless: set[str] = set()

    def _number(self, edits: dict[int, int]) -> int:
        """The state with these nodes and all that are reached by leaving out letters of a term."""
        queue = list(edits)
        while queue:
            node = queue.pop()
            for child in self.children[node].values():
                if edits[node] + 1 <= self.allowed[child] and edits[node] + 1 < edits.get(child, 9):
                    edits[child] = edits[node] + 1
                    queue.append(child)
        state = frozenset(edits.items())
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            ends = [(used, term[-1] == END) for node, used in state for term in self.terms.get(node, ()) if used <= edits_allowed(term)]
            self.word_edits.append(min((used for used, _ in ends), default=None))
            self.stem_edits.append(min((used for used, whole in ends if not whole), default=None))
        return self.numbers[state]

    def _move(self, state: int, letter: str) -> int:
        edits: dict[int, int] = {}
        for node, used in self.states[state]:
            options = [(node, used + 1), *((child, used + (letter != own)) for own, child in self.children[node].items())]
            for target, cost in options:
                if cost <= self.allowed[target] and cost < edits.get(target, 9):
                    edits[target] = cost
        self.moves[state][letter] = self._number(edits)
        return self.moves[state][letter]

    def match(self, word: str) -> int | None:
        """Edits between the word and the nearest term (stems: a start of the word); None if too many."""
        state, best = self.start, None
        for letter in word:
            state = self.moves[state][letter] if letter in self.moves[state] else self._move(state, letter)
            if not self.states[state]:
                return best
            used = self.stem_edits[state]
            if used is not None and (best is None or used < best):
                best = used
        used = self.word_edits[state]
        return used if best is None or used is not None and used < best else best

    def matches(self, words: Iterable[str]) -> dict[str, int]:
        """The words that match a term, with their edits."""
        new = set(words) - self.harmless
        found = {word: edits for word in new if (edits := self.match(word)) is not None}
        if len(self.harmless) > 500_000:
            self.harmless.clear()
        self.harmless.update(new - found.keys())
        return found


def features(text: str, lexicon: Lexicon) -> list[float]:
    """Exact, misspelt and quoted matches, each damped, and the share of matching words."""
    lowered = text.lower()
    words = WORD.findall(lowered)
    found = lexicon.matches(words)
    if not found:
        return [0.0, 0.0, 0.0, 0.0]
    exact = misspelt = quoted = 0.0
    quotations = QUOTATION.finditer(lowered)
    quotation = next(quotations, None)
    for hit in re.finditer(r"\b(?:" + "|".join(map(re.escape, found)) + r")\b", lowered):
        while quotation and quotation.end() <= hit.start():
            quotation = next(quotations, None)
        inside = quotation is not None and quotation.start() < hit.start()
        if inside or REPORTING.search(lowered, max(0, hit.start() - WINDOW_CHARS), hit.start()):
            quoted += 1
        elif found[hit.group()]:
            misspelt += 1
        else:
            exact += 1
    return [np.log1p(exact), np.log1p(misspelt), np.log1p(quoted), min(1.0, 10 * (exact + misspelt) / len(words))]


@dataclass
class ToxicityModel:
    """Lexicon terms, and the logistic weights of :func:`features` with the intercept last."""

    terms: list[str]
    weights: np.ndarray


def _forms(text: str | None) -> set[str]:
    """Every word of the text (ending in ``$``) and every stem of a word."""
    words = {word for word in WORD.findall((text or "").lower()) if len(word) < 40}
    return {word[:n] for word in words for n in STEM_LETTERS if n < len(word)} | {word + END for word in words}


def _document_counts(texts: DataFrame, among: list[str] | None = None) -> DataFrame:
    """In how many texts each form occurs; only forms of the list ``among``, if given."""
    wanted = None if among is None else set(among)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch["text"].to_pylist():
                counts.update(_forms(text) if wanted is None else _forms(text) & wanted)
            yield pa.RecordBatch.from_pydict({"term": list(counts), "n": list(counts.values())}, _COUNTS)

    return texts.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _choose_terms(counts: dict[str, int]) -> list[str]:
    """For each shortest telling stem, its longest form that is nearly as frequent."""
    longer: dict[str, list[str]] = {}
    for term in counts:
        longer.setdefault(term[:-1], []).append(term)
    chosen = set()
    for term in sorted(counts, key=lambda t: (len(t), t)):
        if any(term[:n] in counts for n in range(1, len(term))):
            continue
        while nearly := [t for t in longer.get(term, []) if counts[t] >= 0.95 * counts[term]]:
            term = max(nearly, key=lambda t: (counts[t], t))
        chosen.add(term)
    return sorted(chosen)


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method, each class weighing half."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (share * (p - y)) + penalty * w)
    return w


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Lexicon and weights from ``labels`` (doc_id, toxic) and their documents.

    At most ``rows`` labelled rows are used, chosen by a hash of the id.  Rows
    with a null id or label, or without a document, teach nothing; without
    toxic examples every document scores low.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()
    n_toxic, n_clean = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    frequent = _document_counts(sample.where("toxic = 1")).where(F.col("n") >= max(3, 0.01 * n_toxic))
    toxic = dict(map(tuple, frequent.orderBy(F.desc("n"), "term").limit(LEXICON_TERMS).collect()))
    clean = dict(map(tuple, _document_counts(sample.where("toxic = 0"), list(toxic)).collect()))
    telling = [(term, n) for term, n in toxic.items() if n * n_clean > 50 * clean.get(term, 0) * n_toxic]
    terms = _choose_terms(dict(telling))
    labelled = _scored(sample, terms, lambda x: x, "array<double>", "toxic").select("toxic", "score").collect()
    sample.unpersist()
    x, y = np.array([r.score for r in labelled]).reshape(-1, 4), np.array([r.toxic for r in labelled])
    if not len(y) or y.min() == y.max():
        return ToxicityModel(terms, np.array([0.0, 0, 0, 0, -5]))
    return ToxicityModel(terms, _fit(x, y))


def _scored(docs: DataFrame, terms: list[str], score, kind: str, *others: str) -> DataFrame:
    """The columns ``others`` and ``score(features)`` of each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in pieces(batches):
            scores = [score(features(text or "", lexicon)) for text in batch["text"].to_pylist()]
            column = pa.array(scores, pa.list_(pa.float64()) if kind != "double" else pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), column], names=[*others, "score"])

    types = docs.select(*others).schema
    return docs.select(*dict.fromkeys(["text", *others])).mapInArrow(
        run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in types), f"score {kind}"])
    )


def _probability(model: ToxicityModel, x: list[float]) -> float:
    return float(1 / (1 + np.exp(-np.clip(np.dot(x, model.weights[:-1]) + model.weights[-1], -30, 30))))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, *others: str) -> DataFrame:
    """One row per document: ``others`` and ``score``, 0 to 1; null and empty texts score as clean ones."""
    return _scored(docs, model.terms, partial(_probability, model), "double", *others)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, by a model learned from all of ``labels``."""
    model = learn(docs, labels)

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.terms)
        for batch in pieces(batches):
            scores = [_probability(model, features(text.as_py() or "", lexicon)) for text in batch["text"]]
            yield batch.filter(pa.array([score < threshold for score in scores], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from a CRC-32 of its id's decimal text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; labels of a third of the ids are held out."""
    docs = table(spark, data_dir, "documents")
    model = learn(docs, table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1))
    return toxicity_scores(docs, model, "doc_id").select(
        "doc_id",
        F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
