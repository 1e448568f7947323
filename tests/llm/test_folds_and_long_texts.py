"""Models never see held-out rows, and texts longer than one batch of text functions are whole in every result."""

import random
import zlib

from pyspark.sql import functions as F

from conftest import data_dir
from thermowatch.llm import bpe, jobs, near_duplicates, pseudonyms, quality_rules
from thermowatch.llm.batches import CHUNK_BYTES


def in_fold(folds, fold):
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def copy_with(spark, scratch, changed, column, value, fold):
    """Folder with documents and labels in which one column differs for the rows of a fold."""
    for name in ("documents", "labels"):
        rows = jobs.table(spark, data_dir("sf0.001"), name)
        if name == changed:
            rows = rows.withColumn(column, F.when(in_fold(*fold), value).otherwise(F.col(column)))
        rows.coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def results(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_held_out_quality_labels_change_no_score(spark, scratch):
    other = copy_with(spark, scratch, "labels", "quality", 1 - F.col("quality"), (5, 0))
    assert jobs.table(spark, other, "labels").exceptAll(jobs.table(spark, data_dir("sf0.001"), "labels")).count() > 5
    scores = [results(jobs.quality_scores(spark, folder), "held_out", "score") for folder in (data_dir("sf0.001"), other)]
    assert scores[0] == scores[1]
    assert all(held == (zlib.crc32(str(doc).encode()) % 5 == 0) for doc, (held, _) in scores[0].items())


def test_held_out_languages_change_no_prediction(spark, scratch):
    other = copy_with(spark, scratch, "documents", "lang", F.lit("xx"), (3, 1))
    found = [results(jobs.predicted_languages(spark, folder), "held_out", "lang_pred", "score")
             for folder in (data_dir("sf0.001"), other)]
    assert found[0] == found[1] and "xx" not in {lang for _, lang, _ in found[1].values()}


def test_texts_longer_than_a_batch(spark):
    draw = random.Random(4)
    words = [f"w{draw.randrange(9000)}" for _ in range(CHUNK_BYTES // 4)]
    texts = {1: " ".join(words), 2: " ".join([*words[:-1], "end"]), 3: "short", 4: " ".join(words[::-1])}
    assert len(texts[1]) > CHUNK_BYTES
    # The address is made up for the test.
    texts[4] += " jane.roe@example.org"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    groups = results(near_duplicates.near_duplicates(docs), "n_shingles", "component_id")
    assert {i: c for i, (_, c) in groups.items()} == {1: 1, 2: 1, 3: 3, 4: 4}
    assert groups[1][0] == len({tuple(words[i:i + 5]) for i in range(len(words) - 4)})
    path = bpe.tokenizer_file()
    assert results(bpe.decode_column(bpe.encode_column(docs, path), path), "decoded") == {i: (t,) for i, t in texts.items()}
    assert results(quality_rules.with_statistics(docs), "n_words")[1] == (len(words),)
    replaced = results(pseudonyms.pseudonymise(docs, "k"), "text")
    assert replaced[1] == (texts[1],) and replaced[4] != (texts[4],) and "jane.roe" not in replaced[4][0]
