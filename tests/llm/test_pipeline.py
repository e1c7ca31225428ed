"""The stages of the corpus pipeline on odd rows, each by itself, and all of them over a folder of tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, source string, n_chars int, score double, id string"


def documents(spark, rows):
    """Documents with columns that clash with names used inside the operators."""
    return spark.createDataFrame([(i, t, s, len(t or ""), 0.5, "x") for i, t, s in rows], SCHEMA)


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture()
def folder(spark, tmp_path):
    """Made-up labels and benchmark items; "blockhead" stands in for real insults."""
    spark.createDataFrame([(i, i % 2, 1) for i in range(100, 160)], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "which river runs through the middle of the old town"), (2, None)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


ODD = [(1, None, "a"), (2, "", "a"), (None, "a text without an id", "a"), (3, " \n", None)]


def test_texts_that_share_an_id_are_judged_apart(spark, folder):
    docs = documents(spark, [(5, "apple", "a"), (5, "berry", "a"), (1, "apple", "a"), (1, "apple", "a"), (None, "apple", "a"), (None, "cherry", "a")])
    assert kept(P.keep_one_copy(spark, docs, folder)) == [(1, "apple"), (5, "berry"), (None, "cherry")]
    leak = "So which river runs through the middle of the old town today"
    docs = documents(spark, [(5, leak, "a"), (5, "berry", "a"), (None, leak, "a"), *ODD])
    assert kept(P.drop_contaminated(spark, docs, folder)) == kept(documents(spark, [(5, "berry", "a"), *ODD]))


def test_toxic_texts_go_and_odd_ones_stay(spark, folder):
    word = lambda i: "".join(chr(97 + int(c)) * 2 for c in str(i * 7919))
    rows = [(i, f"{word(i)} {'you blockhead ' if i % 2 else ''}{word(i + 500)} {word(i + 900)}", "a") for i in range(100, 180)]
    got = P.drop_toxic(spark, documents(spark, [*rows, *ODD]), folder)
    assert kept(got) == kept(documents(spark, [r for r in [*rows, *ODD] if "blockhead" not in (r[1] or "")]))
    assert got.columns == documents(spark, ODD).columns


def test_secrets_are_masked_and_counted_anew(spark, folder):
    # The credential is made up for the test.
    got = {r.doc_id: r for r in P.mask_secrets(spark, documents(spark, [(9, "password=hunter2secret, ok", "a"), *ODD]), folder).collect()}
    assert got[9].text == "[secret], ok" and got[9].n_chars == 12 and got[1].text is None and got[2].text == ""


def test_all_stages_run_over_a_folder(spark, folder):
    rows = [(i, f"document {i} tells of {i * 31} things and {i * 77} more", "big" if i % 4 else "small") for i in range(100, 160)]
    documents(spark, [*rows, *ODD]).write.parquet(f"{folder}/documents.parquet")
    got = P.run(spark, folder)
    assert got.count() > 0 and {r.text for r in got.collect()} <= {t for _, t, _ in [*rows, *ODD]}
    assert [name for name, _ in P.STAGES] == ["toxicity", "near_duplicates", "decontamination", "secrets", "mixing"]


def test_empty_tables_stay_empty(spark, folder):
    docs = documents(spark, ODD).where(F.lit(False))
    for _, stage in P.STAGES:
        got = stage(spark, docs, folder)
        assert got.count() == 0 and set(docs.columns) <= set(got.columns)
