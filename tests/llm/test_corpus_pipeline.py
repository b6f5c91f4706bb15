"""The corpus pipeline on made-up documents: each stage takes out what it should and nothing else."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PASSAGE = "seven wizards box quietly in June while the brown fox jumps over a lazy dog"
#: Columns that the operators use as names of their own.
CLASHING = ["findings", "blob", "row", "fp", "group", "key", "text_hash", "words", "n_hit", "score", "size", "document"]
INSULTS, PLAIN = "vile scum garbage moron", "river stone garden window"


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: toxic and plain ones, copies, a benchmark passage, a credential and odd rows."""
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    rows = [(i, f"{own(i)} {INSULTS if i % 2 else PLAIN} {INSULTS if i % 2 else PLAIN}") for i in range(80)]
    rows += [(100, own(100)), (101, own(100)), (101, own(100)), (110, f"{own(110)} {PASSAGE}"),
             (120, f"{own(120)} token = abcdefghijkl012 end"), (130, None), (131, ""), (None, own(131)), (140, own(140) * 300)]
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in _texts()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHING]).write.parquet(f"{root}/documents.parquet")
    labels = [(i, i % 2) for i in range(80)] + [(3, None), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_take_effect_and_keep_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, [{r["doc_id"] for r in docs.select("doc_id").collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        ids.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert ids[0] - ids[1] == set(range(1, 80, 2))
    assert ids[1] - ids[2] == {101, 131}
    assert ids[2] - ids[3] == {110}
    assert ids[3] == ids[4]
    for name in CLASHING:
        assert [r[0] for r in docs.select(name).distinct().collect()] == [f"own {name}"]
    row = docs.where("doc_id = 120").first()
    assert row["text"].endswith("[assign] end") and row["n_chars"] == len(row["text"])


def test_whole_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert packed["doc_id"].nunique(dropna=False) == 45 and packed.groupby("sequence_id")["length"].sum().max() <= 1024
