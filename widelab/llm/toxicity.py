"""Toxicity scores from class-conditional Kneser-Ney models of characters within words.

For each class, the probability of a character after the four before it is its
discounted share plus a backoff weight times a lower-order distribution that
both classes share.  That distribution is counted over the whole corpus,
labelled or not.  It cancels in the ratio of the classes where neither has seen
a 5-gram, so an expression too rare for either class says little, and the model
is two tables: the log-ratio of each 5-gram seen with a label and that of each
context's backoff weights.  A text's toxic and ordinary log-likelihoods are compared word by word.
Differences above a margin add up, normalised by the text's length, so that
ordinary words do not drown a few insults, and a logistic curve fitted on
documents that gave no counts turns the sum into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from widelab.llm.store import stored

ORDER = 5
DISCOUNT = 0.75
#: A word counts by how far its log-likelihood difference exceeds this.
MARGIN = 2.0
ROWS_PER_CLASS = 6000
_PAD = "\x02"
_TEXTS_AT_ONCE = 1000
_WORDS_AT_ONCE = 40_000


def _words(texts: pa.Array) -> pa.Array:
    """The lower-cased words of each text; none for a null text."""
    return pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))


def _grams(word: str) -> Iterator[str]:
    padded = f"{_PAD * (ORDER - 1)}{word}{_PAD}"
    return (padded[i:i + ORDER] for i in range(len(padded) - ORDER + 1))


def _windows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the n-grams of all words, one column each, and where each word's n-grams begin."""
    edge = _PAD * (ORDER - 1)
    points = np.frombuffer((edge + f"{_PAD}{edge}".join(words) + _PAD).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    begins = np.cumsum(counts) - counts
    places = np.arange(counts.sum()) + np.repeat(np.arange(len(words)) * (ORDER - 1), counts)
    return np.stack([points[places + i] for i in range(ORDER)]), begins


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for two, the second a code point or a smaller position; negative if the first is."""
    return (first << 21) | second


def _position(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in the sorted table; -1 if it does not."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


class WordRatios:
    """Sum over a word's characters of log p(toxic) - log p(ordinary).

    Both tables are sorted arrays, so a copy in every task stays small.
    """

    def __init__(self, grams: dict[str, float], contexts: dict[str, float]):
        """``contexts`` names the first characters of every key of ``grams``."""
        self._pairs = self._contexts = self._grams = None
        if not grams:
            return
        points = lambda keys: np.frombuffer("".join(keys).encode("utf-32-le"), dtype="<u4").astype(np.int64).reshape(len(keys), -1).T
        a, b, c, d = points(contexts)
        self._pairs = np.unique(np.concatenate([_pair(a, b), _pair(c, d)]))
        keys = self._context_keys(a, b, c, d)
        order = np.argsort(keys)
        self._contexts, self._context_ratios = keys[order], np.array(list(contexts.values()))[order]
        a, b, c, d, e = points(grams)
        keys = _pair(_position(self._contexts, self._context_keys(a, b, c, d)), e)
        order = np.argsort(keys)
        self._grams, self._gram_ratios = keys[order], np.array(list(grams.values()))[order]

    def _context_keys(self, a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
        return (_position(self._pairs, _pair(a, b)) << 32) | _position(self._pairs, _pair(c, d))

    def _of_words(self, words: list[str]) -> np.ndarray:
        if self._grams is None:
            return np.zeros(len(words))
        (a, b, c, d, e), begins = _windows(words)
        context = _position(self._contexts, self._context_keys(a, b, c, d))
        gram = _position(self._grams, _pair(context, e))
        unseen = np.where(context < 0, 0.0, self._context_ratios[context])
        return np.add.reduceat(np.where(gram < 0, unseen, self._gram_ratios[gram]), begins)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: the difference above the margin by words and by the root of the words; 0 for no words."""
        lists = _words(texts)
        coded = lists.flatten().dictionary_encode()
        ratios = np.concatenate([np.zeros(0), *(self._of_words(coded.dictionary.slice(at, _WORDS_AT_ONCE).to_pylist())
                                                for at in range(0, len(coded.dictionary), _WORDS_AT_ONCE))])
        ratios = np.maximum(ratios - MARGIN, 0)
        total = np.append(0.0, np.cumsum(ratios[coded.indices.to_numpy()]))
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words = np.maximum(np.diff(bounds), 1)
        difference = total[bounds[1:]] - total[bounds[:-1]]
        return np.column_stack([difference / words, difference / np.sqrt(words)])


def _distinct_grams(words: list[str]) -> list[str]:
    grams, _ = _windows(words)
    a, b, c, d, e = grams
    start, end = _pair(a, b), _pair(_pair(c, d), e)
    order = np.lexsort((end, start))
    start, end = start[order], end[order]
    first = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))
    joined = grams[:, order[first]].T.astype("<u4").tobytes().decode("utf-32-le")
    return [joined[i:i + ORDER] for i in range(0, len(joined), ORDER)]


def _corpus_endings(documents: DataFrame) -> DataFrame:
    """Per (n-1)-gram ``ending`` of all texts, after how many different characters it occurs: ``continuations``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                words = pc.unique(_words(batch.column(0).slice(at, _TEXTS_AT_ONCE)).flatten())
                for start in range(0, len(words), _WORDS_AT_ONCE):
                    grams = _distinct_grams(words.slice(start, _WORDS_AT_ONCE).to_pylist())
                    yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string())], ["gram"])

    return (documents.select("text").mapInArrow(find, "gram string").distinct()
            .groupBy(F.substring("gram", 2, ORDER - 1).alias("ending")).agg(F.count(F.lit(1)).alias("continuations")))


def _gram_counts(rows: DataFrame, documents: DataFrame) -> pd.DataFrame:
    """How many toxic and ordinary texts of the bounded sample ``rows`` hold each n-gram, and its ``shared`` probability.

    That is the lower-order probability of its last character, from all ``documents``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = pc.unique(_words(pa.array([text], pa.large_string())).flatten()).to_pylist()
                found[int(toxic)].update({gram for word in words for gram in _grams(word)})
        for toxic, grams in enumerate(found):
            yield pd.DataFrame({"gram": pd.Series(list(grams), dtype=object), "toxic": toxic,
                                "n": pd.Series(list(grams.values()), dtype="int64")})

    of_class = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0))
    counts = (rows.select("text", "toxic").mapInPandas(count, "gram string, toxic int, n long")
              .groupBy("gram").agg(of_class(1).alias("toxic"), of_class(0).alias("ordinary"))
              .withColumn("ending", F.substring("gram", 2, ORDER - 1)))
    endings = stored(_corpus_endings(documents), "corpus-endings")
    context = F.substring("ending", 1, ORDER - 2).alias("context")
    followed = endings.groupBy(context).agg(F.sum("continuations").alias("followed"))
    return (counts.join(endings.select("*", context), "ending").join(followed, "context")
            .select("gram", "toxic", "ordinary", (F.col("continuations") / F.col("followed")).alias("shared")).toPandas())


def _ratios(counts: pd.DataFrame) -> WordRatios:
    """The two tables, from Kneser-Ney estimates of both classes over the shared lower order."""
    context, shared = counts["gram"].str[:-1], counts["shared"]
    logs, weights = {}, {}
    for name in ("toxic", "ordinary"):
        total = counts[name].groupby(context).sum()
        kinds = (counts[name] > 0).groupby(context).sum()
        weight = (DISCOUNT * kinds / total.where(total > 0)).fillna(1.0)
        seen = np.maximum(counts[name] - DISCOUNT, 0) / np.maximum(context.map(total), 1)
        logs[name], weights[name] = np.log(seen + context.map(weight) * shared), np.log(weight)
    grams = dict(zip(counts["gram"], logs["toxic"] - logs["ordinary"]))
    return WordRatios(grams, (weights["toxic"] - weights["ordinary"]).to_dict())


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression with intercept, by Newton steps."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - labels) + 0.1 * w)
    return w


class ToxicityModel:
    def __init__(self, ratios: WordRatios, weights: np.ndarray):
        self.ratios, self.weights = ratios, weights

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.ratios.features(texts) @ self.weights[1:], -30, 30)))


def fit(documents: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Learn from about ``rows_per_class`` labelled documents of each class (all, if there are fewer).

    A quarter of them fits the logistic curve, the others give the counts of
    the classes; the shared backoff counts come from every document.
    Several labels of one document count as toxic if any is.  Labels other than
    0 and 1 teach nothing.  Without labels of both classes every text scores 0.
    """
    spark = documents.sparkSession
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(WordRatios({}, {}), np.array([-30.0, 0, 0]))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("toxic") == 1, min(1.0, rows_per_class / sizes[1])).otherwise(min(1.0, rows_per_class / sizes[0]))
    chosen = known.where(draw < share).withColumn("fits_curve", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most about 2 x rows_per_class ids
    ratios = _ratios(_gram_counts(rows.where(~F.col("fits_curve")), documents))
    model = spark.sparkContext.broadcast(ratios)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = model.value.features(pa.array(batch["text"], pa.large_string()))
            yield pd.DataFrame({"a": features[:, 0], "b": features[:, 1], "toxic": batch["toxic"]})

    curve = rows.where("fits_curve").select("text", "toxic").mapInPandas(measure, "a double, b double, toxic int").toPandas()
    prior = np.log(sizes[1] / sizes[0]) - np.log(max(1, (curve["toxic"] == 1).sum()) / max(1, (curve["toxic"] == 0).sum()))
    weights = _logistic(curve[["a", "b"]].to_numpy(), curve["toxic"].to_numpy())
    return ToxicityModel(ratios, weights + np.array([prior, 0, 0]))


def score_column(text: Column, spark, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; whole texts are read, null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(texts.slice(at, _TEXTS_AT_ONCE)) for at in range(0, len(texts), _TEXTS_AT_ONCE)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return scored(text)


def is_held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of the id, never teaches the model."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity score and decision for every document, learned from labels of the documents not held out."""
    model = fit(documents, labels.where(~is_held_out()))
    scored = documents.select("doc_id", is_held_out().alias("held_out"),
                              score_column(F.col("text"), documents.sparkSession, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
