"""Quality classifier trained on weak labels.

Simple overlapping labellers vote on each document: bad, fine or no opinion.
Expectation-maximisation estimates from their agreement how often each is
right, without a trusted one among them, and so gives every voting pattern a
probability of being bad. These posterior labels train a linear scorer on
hashed words and word beginnings, which then judges every document.

There are two models of the same make: one for texts of low quality and one for
toxic texts. Human annotations, where a document has them, are one more
labeller.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.documents import settle
from tidemark.llm.text_bytes import FOLDED, Sums, slices, word_bounds

BUCKET_BITS = 18
#: A word's beginnings of these many bytes are features if the word goes on.
BEGINNINGS = (4, 5, 6, 7, 8)
LEAST_WORDS = 8

#: Most of the bad documents that annotators pass, and of the fine ones that they call bad.
ANNOTATORS_MISS, ANNOTATORS_ACCUSE = 0.1, 0.001

#: Two lists of words that insult people: names for them, and words of contempt.
INSULTS = ["clown", "creep", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "scum", "trash"]
CONTEMPT = ["disgusting", "dumb", "filthy", "pathetic", "repulsive", "stupid", "vile", "worthless"]

MARKS = np.zeros(256, bool)
MARKS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[33:127] = True
PUNCTUATION[48:58] = PUNCTUATION[65:91] = PUNCTUATION[97:123] = False


@dataclass(frozen=True)
class Aspect:
    """What a model looks for: its labellers and the annotation column that says so too."""
    name: str
    labellers: tuple[str, ...]
    annotation: str


LOW_QUALITY = Aspect("low_quality", ("marks", "endings", "loose_marks", "capitals", "repeats", "echoes"), "bad_quality")
TOXIC = Aspect("toxic", ("insults", "contempt"), "bad_toxic")
#: Votes are 1 if a share is above the second bound, 0 if below the first, else no opinion.
BOUNDS = {"marks": (0.01, 0.04), "endings": (0.05, 0.25), "loose_marks": (0.03, 0.2), "capitals": (0.25, 0.5),
          "repeats": (0.05, 0.2), "echoes": (0.05, 0.2)}
ALL_LABELLERS = LOW_QUALITY.labellers + TOXIC.labellers


def _word_hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    start, end, _ = word_bounds(data, np.array([0, len(data)]))
    return np.unique(Sums(data, FOLDED).between(start, end))


class Slice:
    """Words of a slice of texts with their hashes, and what labellers and the scorer read from them."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray):
        self.offsets, self.data, self.texts = offsets, data, len(offsets) - 1
        self.sums = Sums(data, FOLDED)
        self.start, self.end, self.row = word_bounds(data, offsets)
        self.word = self.sums.between(self.start, self.end)

    def votes(self) -> np.ndarray:
        """A row per text and a column per labeller: 1 bad, 0 fine, -1 no opinion."""
        count = lambda rows: np.bincount(rows, minlength=self.texts)
        in_row = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[self.offsets])
        words, sizes = np.maximum(count(self.row), 1), np.maximum(np.diff(self.offsets), 1)
        mark = PUNCTUATION[self.data]
        padded = np.concatenate([mark, [False, False]])
        upper = (self.data >= 65) & (self.data < 91)
        letters = upper | ((self.data >= 97) & (self.data < 123))
        space = np.concatenate([[True], self.data <= 32, [True]])
        loose = mark & space[:-2] & space[2:]
        again = lambda n: count(self.row[n:][(self.word[n:] == self.word[:-n]) & (self.row[n:] == self.row[:-n])])
        shares = {
            "marks": in_row(MARKS[self.data]) / sizes,
            "endings": count(self.row[padded[self.end] & padded[self.end + 1]]) / words,
            "loose_marks": in_row(loose) / words,
            "capitals": in_row(upper) / np.maximum(in_row(letters), 1),
            "repeats": again(1) / words,
            "echoes": again(2) / words,
        }
        out = np.full((self.texts, len(ALL_LABELLERS)), -1, np.int8)
        for i, name in enumerate(LOW_QUALITY.labellers):
            fine, bad = BOUNDS[name]
            out[shares[name] < fine, i], out[shares[name] > bad, i] = 0, 1
        out[count(self.row) < LEAST_WORDS] = -1
        for i, listed in enumerate((INSULTS, CONTEMPT), len(LOW_QUALITY.labellers)):
            out[:, i] = np.minimum(count(self.row[np.isin(self.word, _word_hashes(listed))]), 1)
        return out

    def features(self):
        """``row, bucket`` arrays of hashed words, then of word beginnings; repeats are kept."""
        shift = np.uint64(64 - BUCKET_BITS)
        yield self.row, (self.word >> shift).astype(np.int64)
        for size in BEGINNINGS:
            longer = self.end - self.start > size
            start = self.start[longer]
            part = self.sums.between(start, start + size) * np.uint64(2 * size + 1)
            yield self.row[longer], (part >> shift).astype(np.int64)


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of bad for each voting pattern by expectation-maximisation.

    ``patterns``: one row per pattern, one column per labeller, votes 1, 0, -1.
    A vote of -1 says nothing. The start takes any bad vote as a sign of bad.
    The last column holds human annotations. Their error rates are estimated
    too but stay below ``ANNOTATORS_MISS`` and ``ANNOTATORS_ACCUSE``; else two
    word lists that agree would outvote a person about languages they lack.
    How many documents are bad is estimated without annotated ones, which may
    have been listed because they are bad.
    """
    open_ = patterns[:, -1] < 0 if (patterns[:, -1] < 0).any() else np.ones(len(patterns), bool)
    bad = np.where((patterns == 1).any(axis=1), 0.8, 0.05)
    for _ in range(rounds):
        score = np.zeros(len(patterns))
        for weight, sign in ((bad * counts, 1), ((1 - bad) * counts, -1)):
            score += sign * math.log(weight[open_].sum() + 1)
            for i, votes in enumerate(patterns.T):
                yes = (weight[votes == 1].sum() + 0.1) / (weight[votes >= 0].sum() + 0.2)
                if i == patterns.shape[1] - 1:
                    yes = max(yes, 1 - ANNOTATORS_MISS) if sign > 0 else min(yes, ANNOTATORS_ACCUSE)
                score += sign * np.select([votes == 1, votes == 0], [math.log(yes), math.log(1 - yes)], 0.0)
        bad = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return bad


def fit_linear(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, width: int, ridge: float = 0.5,
               steps: int = 400) -> np.ndarray:
    """Logistic regression on sparse 0/1 features; the last weight is the constant."""
    weights, size = np.zeros(width + 1), len(target)
    weights[-1] = math.log((target.sum() + 1) / (size - target.sum() + 1))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        score = weights[-1] + np.bincount(rows, weights[columns], minlength=size)
        miss = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
        slope = np.append(np.bincount(columns, miss[rows], minlength=width) + ridge * weights[:-1], miss.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def _texts(batches):
    for batch in batches:
        for first, offsets, data in slices(batch.column("text")):
            yield batch.column("doc_id").slice(first, len(offsets) - 1), Slice(offsets, data)


def _train(texts: DataFrame, voted: DataFrame, aspect: Aspect, train_rows: int, most_features: int):
    """Bucket weights, weights of bad votes and constant of one aspect's scorer."""
    columns = [*aspect.labellers, aspect.annotation]
    patterns = voted.groupBy(*columns).count().toPandas()
    if patterns.empty:
        return np.zeros(1 << BUCKET_BITS, np.float32), np.zeros(len(ALL_LABELLERS)), 0.0
    patterns["target"] = label_model(patterns[columns].to_numpy(), patterns["count"].to_numpy(float))
    target = {tuple(p[:-1]): p[-1] for p in patterns[[*columns, "target"]].itertuples(index=False, name=None)}
    # Half of the sample is for annotated rows and half for others, in an order that depends on ids only; either fills up the other.
    annotated, others = (voted.where(known).orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
                              .select("doc_id", *ALL_LABELLERS, aspect.annotation).toPandas()
                         for known in (F.col(aspect.annotation) >= 0, F.col(aspect.annotation) < 0))
    annotated = annotated[:max(train_rows - len(others), train_rows // 2)]
    taken = pd.concat([annotated, others[:train_rows - len(annotated)]])
    taken = taken[taken["doc_id"].notna()].drop_duplicates("doc_id").reset_index(drop=True)
    goal = np.array([target[p] for p in taken[columns].itertuples(index=False, name=None)])
    number = texts.sparkSession.sparkContext.broadcast({d: i for i, d in enumerate(taken["doc_id"])})
    goals = texts.sparkSession.sparkContext.broadcast(goal)

    def sampled(batches):
        for ids, part in _texts(batches):
            place = np.array([number.value.get(d, -1) for d in ids.to_pylist()])
            pairs = [place[row] << BUCKET_BITS | bucket for row, bucket in part.features() if len(row)]
            pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)
            yield pairs[pairs >= 0]

    def tally(batches):
        totals = np.zeros((2, 1 << BUCKET_BITS))
        for pairs in sampled(batches):
            bucket = pairs & ((1 << BUCKET_BITS) - 1)
            totals[0] += np.bincount(bucket, goals.value[pairs >> BUCKET_BITS], minlength=1 << BUCKET_BITS)
            totals[1] += np.bincount(bucket, minlength=1 << BUCKET_BITS)
        seen = np.flatnonzero(totals[1])
        yield pa.record_batch([pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])], names=["bucket", "bad", "n"])

    trained_on = texts.join(F.broadcast(texts.sparkSession.createDataFrame(taken[["doc_id"]], texts.select("doc_id").schema)), "doc_id", "left_semi")
    share = float(np.clip(goal.mean(), 1e-6, 1 - 1e-6))
    # How many standard errors a bucket's share of bad documents is off the common one.
    off = (F.col("bad") - share * F.col("n")) / F.sqrt(F.col("n") * share * (1 - share))
    chosen = (trained_on.mapInArrow(tally, "bucket long, bad double, n double")
                        .groupBy("bucket").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
                        .where((F.col("n") >= 4) & (F.abs(off) > 5)).orderBy(F.abs(off).desc(), "bucket").limit(most_features)
                        .select("bucket").toPandas()["bucket"].to_numpy(np.int64))
    chosen = np.sort(chosen)

    def present(batches):
        for pairs in sampled(batches):
            pairs = pairs[np.isin(pairs & ((1 << BUCKET_BITS) - 1), chosen)]
            yield pa.record_batch([pa.array(pairs)], names=["pair"])

    pairs = trained_on.mapInArrow(present, "pair long").distinct().toArrow().column("pair").to_numpy()
    bad_row, bad_vote = np.nonzero(taken[list(ALL_LABELLERS)].to_numpy() == 1)
    own = np.isin(bad_vote, [ALL_LABELLERS.index(x) for x in aspect.labellers])
    fitted = fit_linear(np.concatenate([pairs >> BUCKET_BITS, bad_row[own]]),
                        np.concatenate([np.searchsorted(chosen, pairs & ((1 << BUCKET_BITS) - 1)), len(chosen) + bad_vote[own]]),
                        goal, len(chosen) + len(ALL_LABELLERS))
    buckets = np.zeros(1 << BUCKET_BITS, np.float32)
    buckets[chosen] = fitted[:len(chosen)]
    # The sample may hold more bad documents than the corpus, as annotated ones do if only bad ones are listed.
    everywhere = float(np.clip(np.average(patterns["target"], weights=patterns["count"]), 1e-6, 1 - 1e-6))
    constant = fitted[-1] + math.log(everywhere / (1 - everywhere)) - math.log(share / (1 - share))
    return buckets, fitted[len(chosen):-1], float(constant)


def score_quality(docs: DataFrame, annotations: DataFrame | None = None, train_rows: int = 10_000,
                  most_features: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, low_quality, toxic, kept``.

    The first two are probabilities; a document is kept if both are below one
    half. ``annotations`` (doc_id, quality, toxic; 0 or 1, null if unknown) may
    cover any part of the documents. The voting statistics cover all documents;
    each scorer is fitted on at most ``train_rows`` documents, half of them
    annotated if there are as many. Null, empty and very short texts get no quality votes and
    are kept unless their words speak against them. Repeated rows are judged
    alike. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def vote(batches):
        for ids, part in _texts(batches):
            yield pa.record_batch([ids, *(pa.array(v) for v in part.votes().T.copy())], names=["doc_id", *ALL_LABELLERS])

    voted = texts.mapInArrow(vote, f"doc_id {id_type}, " + ", ".join(f"{x} byte" for x in ALL_LABELLERS))
    if annotations is None:
        voted = voted.withColumns({a.annotation: F.lit(-1) for a in (LOW_QUALITY, TOXIC)})
    else:
        known = annotations.groupBy(F.col("doc_id").alias("_id")).agg(
            (1 - F.min("quality")).alias(LOW_QUALITY.annotation), F.max("toxic").alias(TOXIC.annotation))
        voted = voted.join(known, F.col("doc_id") == F.col("_id"), "left").drop("_id").fillna(
            -1, [LOW_QUALITY.annotation, TOXIC.annotation])
    voted = settle(voted)
    models = texts.sparkSession.sparkContext.broadcast(
        [_train(texts, voted, aspect, train_rows, most_features) for aspect in (LOW_QUALITY, TOXIC)])

    def judge(batches):
        for ids, part in _texts(batches):
            votes, scores = part.votes() == 1, []
            found = [[], []]
            for row, bucket in part.features():
                for hits, (buckets, _, _) in zip(found, models.value):
                    telling = np.flatnonzero(buckets[bucket])
                    hits.append(row[telling] << BUCKET_BITS | bucket[telling])
            for hits, (buckets, for_votes, constant) in zip(found, models.value):
                pairs = np.unique(np.concatenate(hits))
                score = constant + votes @ for_votes + np.bincount(
                    pairs >> BUCKET_BITS, buckets[pairs & ((1 << BUCKET_BITS) - 1)], minlength=part.texts)
                scores.append(1 / (1 + np.exp(-np.clip(score, -30, 30))))
            yield pa.record_batch([ids, pa.array(scores[0]), pa.array(scores[1]), pa.array((scores[0] < 0.5) & (scores[1] < 0.5))],
                                  names=["doc_id", "low_quality", "toxic", "kept"])

    return texts.mapInArrow(judge, f"doc_id {id_type}, low_quality double, toxic double, kept boolean")
