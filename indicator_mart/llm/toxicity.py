"""Toxicity scores from a learned lexicon, with misspelled terms and quotations.

Terms are words and word beginnings that labelled toxic texts hold far more
often than clean ones.  They form a trie, which is walked together with a
Levenshtein automaton: one state stands for every place in the trie that the
letters so far could mean, with the edits spent.  Longer terms allow an edit,
and any term allows a letter written as a look-alike sign.

Terms count together where they stand in one window of words, and count less
inside quotation marks, so a text that reports an insult scores below one
that uses it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.llm.texts import id_and_text
from indicator_mart.session import ensure_importable

_WORD = re.compile(r"[^\W\d_][\w@$!]*|[@$!\d][\w@$!]*[^\W\d_][\w@$!]*")
_QUOTED = re.compile(r'["“„«][^"“”„«»\n]+["”“»]')
_LOOK_ALIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "il"}
_STEMS = range(4, 8)  # lengths of the word beginnings that are tried as terms

Term = tuple[str, bool, float]  # letters, whether words may go on after them, weight


def _edits(term: Term) -> int:
    """Misspellings allowed: one in a whole word of six letters or more."""
    letters, goes_on, _ = term
    return int(len(letters) >= 6 and not goes_on)


class Lexicon:
    """Terms with weights, matched against words within each term's edits."""

    def __init__(self, terms: list[Term]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[int]] = [[]]
        self.most = [0]  # edits that some term below a node allows
        for number, term in enumerate(terms):
            node = 0
            self.most[0] = max(self.most[0], _edits(term))
            for letter in term[0]:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                    self.most.append(0)
                node = self.children[node][letter]
                self.most[node] = max(self.most[node], _edits(term))
            self.ends[node].append(number)
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.sets: list[frozenset] = []
        self.open_ended: list[tuple[int, int] | None] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The number of a state: its places and those reached by leaving out a letter of a term."""
        todo = list(places)
        while todo:
            node, edits = todo.pop()
            for child in self.children[node].values():
                if edits + 1 <= self.most[child] and (child, edits + 1) not in places:
                    places.add((child, edits + 1))
                    todo.append((child, edits + 1))
        key = frozenset(places)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            self.open_ended.append(self._accepted(key, stems=True))
        return self.states[key]

    def _accepted(self, places: frozenset, stems: bool) -> tuple[int, int] | None:
        """The edits and number of the nearest term that ends at a state."""
        found = [
            (edits, number)
            for node, edits in places
            for number in self.ends[node]
            if edits <= _edits(self.terms[number]) and (not stems or self.terms[number][1])
        ]
        return min(found) if found else None

    def _move(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.sets[state]:
            for other, child in self.children[node].items():
                if other == letter or other in _LOOK_ALIKE.get(letter, ""):
                    places.add((child, edits))
                elif edits + 1 <= self.most[child]:
                    places.add((child, edits + 1))
            if edits + 1 <= self.most[node]:
                places.add((node, edits + 1))
        return self._state(places) if places else -1

    def find(self, word: str) -> tuple[int, int] | None:
        """The edits and number of the term that a lower-case word means, if any."""
        state, stem = self.start, None
        for letter in word:
            moves = self.moves[state]
            if letter not in moves:
                moves[letter] = self._move(state, letter)
            state = moves[letter]
            if state < 0:
                return stem
            if (here := self.open_ended[state]) is not None:
                stem = here
        whole = self._accepted(self.sets[state], stems=False)
        return whole if whole is not None else stem


def score_text(
    text: str, lexicon: Lexicon, prior: float, known: dict | None = None, window: int = 50, quoted: float = 0.3, misspelled: float = 0.6
) -> float:
    """The probability that a text is toxic: prior odds and the weights of the terms in its strongest window."""
    lower = text.lower()
    words = _WORD.findall(lower)
    known = {} if known is None else known
    hits = {}
    for word in set(words):
        if word not in known:
            if len(known) > 500_000:
                known.clear()
            known[word] = lexicon.find(word.rstrip("!"))
        if known[word] is not None:
            hits[word] = known[word]
    best = 0.0
    if hits:
        quotes = [m.span() for m in _QUOTED.finditer(lower)]
        recent: list[tuple[int, int, float]] = []
        for place, m in enumerate(_WORD.finditer(lower)):
            if m[0] not in hits:
                continue
            edits, term = hits[m[0]]
            inside = any(a < m.start() < b for a, b in quotes)
            recent = [r for r in recent if r[0] > place - window]
            recent.append((place, term, lexicon.terms[term][2] * (quoted if inside else 1.0) * (misspelled if edits else 1.0)))
            strongest: dict[int, float] = {}
            for _, number, weight in recent[-200:]:
                strongest[number] = max(weight, strongest.get(number, 0.0))
            best = max(best, sum(strongest.values()))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, prior + best))))


def _beginnings(words: Column, length: int) -> Column:
    """The first letters of all words that have so many, each with a star; NULL for shorter ones."""
    return F.transform(words, lambda w: F.when(F.length(w) >= length, F.concat(F.substring(w, 1, length), F.lit("*"))))


def _family(words: Column) -> Column:
    """A value that near copies nearly always share: the least hash of three neighbouring words."""
    return F.array_min(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 12_000,
    significance: float = 16.0,
    least_share: float = 0.01,
) -> tuple[list[Term], float]:
    """Terms with weights, and the prior log-odds, from texts with labels.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; rows
    with NULL are left out).  At most ``sample_rows`` labelled rows are read,
    the same ones each time, and near copies among them count once, so that
    what a copied text happens to say is no term.  A term's log-likelihood
    ratio must reach ``significance``, and
    ``least_share`` of the toxic texts must have it.
    """
    rows = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    rows = rows.orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows)
    texts = docs.join(F.broadcast(rows), F.col("doc_id") == F.col("labelled")).select("toxic", "text")
    letters = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}{3,}"), F.lit(0))
    words = texts.select("toxic", letters.alias("words")).withColumn("family", _family(F.col("words"))).dropDuplicates(["toxic", "family"])
    words = words.select("toxic", F.array_distinct("words").alias("words"))
    stems = [_beginnings(F.col("words"), n) for n in _STEMS]
    terms = words.select("toxic", F.explode(F.array_distinct(F.concat("words", F.array(F.lit("")), *stems))).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).where("bad >= 3 or term = ''")
    total = counts.where("term = ''").first()  # every text has the empty term
    if not total or not total.bad or not total.good:
        return [], math.log(((total.bad if total else 0) + 0.5) / ((total.good if total else 0) + 0.5))
    share = total.bad / (total.bad + total.good)
    odds = F.log((F.col("bad") + 0.5) / (total.bad + 1)) - F.log((F.col("good") + 0.5) / (total.good + 1))
    n = F.col("bad") + F.col("good")
    part = lambda x, expected: F.when(x > 0, x * F.log(x / expected)).otherwise(0.0)
    ratio = 2 * (part(F.col("bad"), n * share) + part(F.col("good"), n * (1 - share)))
    strong = counts.where("term <> ''").where((odds > 3.5) & (ratio >= significance) & (F.col("bad") >= least_share * total.bad))
    order = (ratio.desc(), F.length(F.regexp_replace("term", r"\*$", "")).desc(), "term")
    # As many as the rows read allow: each term stands in a hundredth of the toxic texts.
    found = strong.orderBy(*order).select("term", "bad", "good", odds.alias("weight")).collect()
    chosen: list[Term] = []
    counted: list[tuple[int, int]] = []

    def stands_alone(bad: int, good: int) -> bool:
        """Whether so many texts would make a term."""
        if bad < max(3, least_share * total.bad):
            return False
        gain = bad * math.log(bad / ((bad + good) * share)) + (good * math.log(good / ((bad + good) * (1 - share))) if good else 0.0)
        return 2 * gain >= significance and math.log((bad + 0.5) / (total.bad + 1)) - math.log((good + 0.5) / (total.good + 1)) > 3.5

    for term, bad, good, weight in found:
        bare, goes_on = term.rstrip("*"), term.endswith("*")
        # Left out: what a chosen beginning matches already, and a beginning that is a term only by the texts of a chosen longer one.
        if not any(
            (on and bare.startswith(t)) or (goes_on and t.startswith(bare) and not stands_alone(bad - b, good - g))
            for (t, on, _), (b, g) in zip(chosen, counted, strict=True)
        ):
            chosen.append((bare, goes_on, weight))
            counted.append((bad, good))
    return chosen, math.log(share / (1 - share))


def toxicity_score(
    docs: DataFrame, labels: DataFrame, may_learn: Column, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> Column:
    """The score (0 to 1) of the column ``text``, learned from the labels of ``docs``.

    ``may_learn`` is a condition on the labels' ``doc_id``.  A NULL or empty
    text scores the share of toxic labels; with no labels of both kinds every text scores alike.
    """
    ensure_importable(docs.sparkSession)
    usable = labels.select(F.col(key).alias("doc_id"), F.col(label).alias("toxic")).where(may_learn)
    terms, prior = learn_lexicon(id_and_text(docs, key, text), usable)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon, known = Lexicon(terms), {}
        for texts in batches:
            yield pd.Series([score_text(t or "", lexicon, prior, known=known) for t in texts], dtype="float64")

    return score(F.col(text).cast("string"))


def score_documents(
    docs: DataFrame, labels: DataFrame, may_learn: Column, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> DataFrame:
    """``doc_id`` and ``score`` for every document, as ``toxicity_score`` gives it.

    Scores use the text alone.  Rows with the same key are scored each for
    itself; an empty table gives no rows.
    """
    return docs.select(F.col(key).alias("doc_id"), toxicity_score(docs, labels, may_learn, key, text, label).alias("score"))
