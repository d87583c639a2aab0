"""Every stage of the corpus pipeline on odd rows: nulls, repeats, clashing column names, no rows at all."""

import collections

import pytest

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, row string, number long, label int, size int, "
           "target int, copies int, print long, id long, score double, component_id long")
LONG = " ".join(f"word{i % 977}" for i in range(40_000))
TEXTS = [None, "", " \n", "one", "one two three four five", "one two three four five", "another text about ships and harbours", LONG, LONG]


@pytest.fixture
def folder(spark, tmp_path):
    """Labels for some ids, with nulls and repeats."""
    rows = [(1, 1, 0), (1, 1, 0), (2, None, None), (None, 1, 1), (3, 0, 1), (4, 1, 0)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame([(*r, "x", 1, 0, 7, 7, 2, 5, 6, 0.5, 8) for r in rows], COLUMNS)


STAGES = [s for s in corpus_pipeline.STAGES if s[0] != "tokens"]


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[n for n, _ in STAGES])
def test_stages_keep_columns_and_add_no_rows_of_their_own(spark, folder, name, stage):
    rows = [(i, t, "en", "web") for i, t in enumerate(TEXTS)] + [(None, None, None, None), (None, "no id", None, "web"), (3, "one", "en", "web")]
    docs = documents(spark, rows)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    assert set(map(tuple, found.collect())) <= set(map(tuple, docs.collect()))
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_one_document_of_each_group_stays(spark, folder):
    """Also where ids are null or repeat."""
    a, b, c = "one two three four five", "ships leave the harbour at dawn", "nobody reads long manuals any more"
    docs = documents(spark, [(1, a, "en", "web"), (1, a, "en", "web"), (None, a, None, None), (None, b, None, None), (7, c, None, None), (7, b, "en", "web"), (8, "", None, None),
                             (9, None, None, None)])
    found = collections.Counter(r["text"] or "" for r in corpus_pipeline.distinct_documents(spark, docs, folder).collect())
    assert found == {a: 1, b: 1, c: 1, "": 1}
