"""Toxicity by a weighted grammar of clauses.

Single words say little: an insult aimed at someone is worse than one that is denied or
quoted. Small finite-state transducers each follow one matter through a clause, such as
whether somebody is addressed. They run together as one automaton, whose state at the end
of a clause weighs the insults and threats found in it. Insults are learned from labelled
documents as word stems, so inflected forms count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.memo import Memo
from marketlens.llm.text import lower_ascii, words

#: Word lists of the grammar, in English, French, German and Spanish.
TARGET = "you your yours yourself he she they him her them tu toi vous votre du dich dir ihr euch sie usted ustedes ti ellos"
NEGATION = "not no never isn't aren't wasn't don't ne pas jamais nicht kein keine nie nunca tampoco"
REPORTED = "said says say called calls wrote quoted claimed dit disait sagte sagt schrieb dijo dice llamó"
INTENT = "will gonna going shall must should vais va werde wird voy vas"
HARM = "kill hurt beat shoot stab destroy burn tuer frapper töten schlagen matar golpear"
SYMBOLS = {s: n for n, s in enumerate(["other", "insult", "target", "negation", "reported", "intent", "harm"])}

#: Weight of a clause's insults when somebody is addressed, when it is negated, and when it reports speech.
ADDRESSED, DENIED, QUOTED = 1.5, 0.6, 0.6
THREAT_WEIGHT = 4.0

#: Stems are the first so many letters of a word, and words that are shorter.
STEM_LENGTHS = (8, 6, 4)
#: Standard deviations by which a stem's toxic documents exceed its share.
LEAST_SURPLUS = 6.0
SAMPLE_ROWS = 12_000


class Transducer:
    """One matter followed through a clause: moves by symbol, what a move adds, and what a last state multiplies by."""

    def __init__(self, moves: dict[tuple[int, str], int], adds: dict[tuple[int, str], float], final: list[float]):
        self.moves = {(s, SYMBOLS[x]): to for (s, x), to in moves.items()}
        self.adds = {(s, SYMBOLS[x]): w for (s, x), w in adds.items()}
        self.final = final

    def __matmul__(self, other: Transducer) -> Transducer:
        """Both transducers reading the same clause: states pair up, additions add and final weights multiply."""
        both, n = Transducer({}, {}, []), len(other.final)
        for a, b in product(range(len(self.final)), range(n)):
            both.final.append(self.final[a] * other.final[b])
            for x in SYMBOLS.values():
                both.moves[a * n + b, x] = self.moves.get((a, x), a) * n + other.moves.get((b, x), b)
                both.adds[a * n + b, x] = self.adds.get((a, x), 0.0) + other.adds.get((b, x), 0.0)
        return both


GRAMMAR = reduce(Transducer.__matmul__, [
    Transducer({(0, "target"): 1}, {}, [1.0, ADDRESSED]),
    Transducer({(0, "negation"): 1}, {}, [1.0, DENIED]),
    Transducer({(0, "reported"): 1}, {}, [1.0, QUOTED]),
    Transducer({(0, "intent"): 1}, {(1, "harm"): THREAT_WEIGHT}, [1.0, 1.0]),
])


class ClauseScorer:
    """Adds up the clause scores of a text. ``lexicon`` has the weight of each insulting stem."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        lists = {"target": TARGET, "negation": NEGATION, "reported": REPORTED, "intent": INTENT, "harm": HARM}
        self.listed = {w: SYMBOLS[s] for s, text in lists.items() for w in text.split()}
        self.words = Memo(self._classify, 300_000)
        self.weighty = {SYMBOLS["insult"], SYMBOLS["harm"]}

    def _classify(self, word: str) -> tuple[int, float, bool] | None:
        """Symbol, insult weight, and whether the clause ends here; None for words that change nothing."""
        ends = word[-1] in ".!?;:"
        core = word.strip(".,!?;:\"'()")
        weight = next((self.lexicon[core[:n]] for n in STEM_LENGTHS if core[:n] in self.lexicon), 0.0)
        symbol = SYMBOLS["insult"] if weight else self.listed.get(core, 0)
        return (symbol, weight, ends) if symbol or ends else None

    def score(self, text: str) -> tuple[float, int]:
        """The sum of the clause scores, and the number of words."""
        read = list(map(self.words.__getitem__, text.split()))
        size, read = len(read), [w for w in read if w]
        if not any(w[0] in self.weighty for w in read):
            return 0.0, size
        total, state, clause = 0.0, 0, 0.0
        for symbol, weight, ends in read:
            clause += weight + GRAMMAR.adds[state, symbol]
            state = GRAMMAR.moves[state, symbol]
            if ends:
                total, state, clause = total + clause * GRAMMAR.final[state], 0, 0.0
        return total + clause * GRAMMAR.final[state], size


def clause_scores(docs: DataFrame, lexicon: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with ``clause_score`` and ``n_words`` in place of the text."""
    others = [c for c in docs.columns if c not in (text, "clause_score", "n_words")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ClauseScorer(lexicon)
        for batch in batches:
            scores, sizes = zip(*[scorer.score(t.as_py() or "") for t in batch.column(0)], strict=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(scores, pa.float64()), pa.array(sizes, pa.int64())],
                [*others, "clause_score", "n_words"])

    rows = docs.select(lower_ascii(F.col(text)).alias(text), *others)
    return rows.mapInArrow(score, docs.select(*others).withColumns(
        {"clause_score": F.lit(0.0), "n_words": F.lit(0).cast("long")}).schema)


def learn_lexicon(labelled: DataFrame, label: str, text: str = "text") -> dict[str, float]:
    """Stems that are more common in toxic documents, with their log odds. ``labelled`` bounds their number."""
    core = F.transform(words(lower_ascii(F.col(text))), lambda w: F.btrim(w, F.lit(".,!?;:\"'()")))
    stems = F.array_distinct(F.flatten(F.transform(core, lambda w: F.array(*[F.left(w, F.lit(n)) for n in STEM_LENGTHS]))))
    n_toxic, n = labelled.agg(F.coalesce(F.sum(label), F.lit(0)), F.count(F.lit(1))).first()
    counts = (labelled.select(label, F.explode(stems).alias("stem")).filter("stem != ''").groupBy("stem")
              .agg(F.sum(label).alias("toxic"), F.count(F.lit(1)).alias("n")))
    odds = (F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("n") - F.col("toxic") + 0.5) / (n - n_toxic + 1)))
    # Of the many stems, some are in toxic documents by chance: the count must stand far above the expected one.
    share = n_toxic / max(n, 1)
    surplus = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share) + 1e-9))
    telling = counts.filter(surplus >= LEAST_SURPLUS).select("stem", odds.alias("odds")).filter("odds > 1")
    return {r["stem"]: r["odds"] for r in telling.collect()}


#: What the likelihood depends on, for Spark and for pandas. A finding says less in a long text.
TERMS = {
    "1.0": "clause_score * 0 + 1",
    "ln(1 + clause_score)": "log1p(clause_score)",
    "ln(1 + 100 * clause_score / (n_words + 10))": "log1p(100 * clause_score / (n_words + 10))",
    "ln(10 + n_words)": "log(10 + n_words)",
}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, learnable: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) for every document: how likely a person would call it toxic, from 0 to 1.

    ``labels`` has doc_id and toxic. The lexicon and the curve from clause scores to
    likelihood are fitted on at most ``sample_rows`` labels among those that are
    ``learnable``, chosen by a hash of the id. A NULL or empty text has no clauses and gets
    the score of a text without findings. Without labels every score is 0. Repeated rows get
    equal scores and an empty table gives an empty result.
    """
    chosen = (labels.filter(learnable & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").cache()
    try:
        lexicon = learn_lexicon(labelled, "toxic")
        seen = clause_scores(labelled.select("text", "toxic"), lexicon).toPandas()
    finally:
        labelled.unpersist()
    scored = clause_scores(docs.select("doc_id", "text"), lexicon)
    if not len(seen) or seen["toxic"].nunique() < 2:
        return scored.select("doc_id", F.lit(0.0).alias("score"))
    weights = fit_logistic(np.column_stack([seen.eval(x) for x in TERMS.values()]), seen["toxic"].to_numpy(float))
    sums = sum((float(w) * F.expr(x) for w, x in zip(weights, TERMS, strict=True)), F.lit(0.0))
    return scored.select("doc_id", (1 / (1 + F.exp(-sums))).alias("score"))
