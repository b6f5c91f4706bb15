"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of 1- to 3-character n-grams per language, hashed to a fixed number of
buckets, give a log-probability matrix of proven size (buckets x languages).
It is broadcast, and texts are scored in numpy by summing its rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

BUCKETS = 1 << 16
ROWS_PER_LANGUAGE = 5000
_WORD = re.compile(r"[^\W\d_]+")
_STEP = 1 << 20


def _ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all 1-, 2- and 3-character n-grams, in blocks of bounded size."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    for at in range(0, len(chars), _STEP):
        block = chars[at:at + _STEP + 2].astype(np.uint64)
        code = block
        for order in (1, 2, 3):
            if order > 1:
                code = code[:-1] * np.uint64(1_000_003) + block[order - 1:]
            starts = code[:_STEP]
            yield ((starts * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def has_letter(text: str | None) -> bool:
    # Word characters include numbers such as ² and Ⅷ, which are no letters.
    return text is not None and any(any(map(str.isalpha, found[0])) for found in _WORD.finditer(text))


def learning_sample(rows: DataFrame, lang: str, key: str, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language (all, if it has fewer), chosen by a hash of the key."""
    shares = [(r[lang], min(1.0, per_language / r["count"])) for r in rows.groupBy(lang).count().collect()]
    share = rows.sparkSession.createDataFrame(shares, "_lang string, _share double")
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("language sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.join(F.broadcast(share), F.col(lang) == F.col("_lang")).where(draw < F.col("_share")).drop("_lang", "_share")


def fit(rows: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order, and the (buckets + 1) x languages log-probability matrix; the last row holds the priors."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for batch in batches:
            for label, body in zip(batch["lang"], batch["text"]):
                if not has_letter(body):
                    continue
                total = totals.setdefault(label, np.zeros(BUCKETS, dtype=np.int64))
                docs[label] = docs.get(label, 0) + 1
                for buckets in _ngram_buckets(body):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for label, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": label, "bucket": np.append(used, BUCKETS),
                                "n": np.append(total[used], docs[label])})

    counts = (rows.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
              .mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())  # at most (buckets + 1) x languages
    languages = sorted(counts["lang"].unique())
    if not languages:
        return [], np.zeros((BUCKETS + 1, 0), dtype=np.float32)
    matrix = np.full((BUCKETS + 1, len(languages)), 0.5)
    matrix[counts["bucket"], counts["lang"].map({x: i for i, x in enumerate(languages)})] += counts["n"]
    matrix[:BUCKETS] /= matrix[:BUCKETS].sum(axis=0)
    matrix[BUCKETS] /= matrix[BUCKETS].sum()
    return languages, np.log(matrix).astype(np.float32)


def predict(text: Column, spark, languages: list[str], matrix: np.ndarray) -> Column:
    """struct(lang, score): the likeliest language and its posterior probability.

    ``und`` with score 0 for a null text, one without a letter, or a model of no language.
    """
    model = spark.sparkContext.broadcast((languages, matrix))

    @F.pandas_udf("lang string, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        names, logs = model.value
        out = []
        for body in texts:
            if not names or not has_letter(body):
                out.append(("und", 0.0))
                continue
            total = logs[BUCKETS].astype(np.float64)
            for buckets in _ngram_buckets(body):
                total = total + logs.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            best = int(np.argmax(total))
            out.append((names[best], float(1 / np.exp(total - total[best]).sum())))
        return pd.DataFrame(out, columns=["lang", "score"])

    return scored(text)


def document_languages(documents: DataFrame, per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """Predicted language of each document, from its text alone.

    Two thirds of the documents, by a checksum of the id, may teach the model
    (``held_out`` false); it learns from at most about ``per_language`` of each
    language, so its cost does not grow with the corpus.  A null id counts as
    an empty string.  Repeated rows are scored each for itself.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    known = documents.where(~held_out & F.col("lang").isNotNull())
    languages, matrix = fit(learning_sample(known, "lang", "doc_id", per_language))
    guess = predict(F.col("text"), documents.sparkSession, languages, matrix)
    return (documents.select("doc_id", held_out.alias("held_out"), guess.alias("guess"))
            .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score")))
