"""Every stage of the corpus pipeline on odd rows: nulls, empty texts, repeated rows, clashing columns, no rows."""

import os

import pytest

import corpus_pipeline

# Columns named like those that operators add.
SCHEMA = "doc_id long, text string, n_chars int, toxicity_score string, own_spans int, n_words string, component_id long, label int"
PASSAGE = " ".join(f"word{i}" for i in range(30))
# Made up for the test.
ROWS = [
    (1, PASSAGE + " first"), (2, "Something else before. " + PASSAGE), (2, "Something else before. " + PASSAGE), (3, None), (4, ""),
    (5, "Write to jane@example.com today"), (6, " ".join(f"other{i}" for i in range(40))), (7, " ".join(f"other{i}" for i in range(40)) + " !"),
]


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


@pytest.fixture
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def documents(spark):
    return spark.createDataFrame([(i, t, len(t or ""), "own", 3, "mine", 9, None) for i, t in ROWS], SCHEMA)


def texts(rows):
    assert all((r.toxicity_score, r.own_spans, r.n_words, r.component_id, r.label) == ("own", 3, "mine", 9, None) for r in rows)
    assert all(r.n_chars == len(r.text or "") for r in rows if r.text is not None)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


@pytest.mark.parametrize("name", ["toxicity", "near duplicates", "repeated passages", "personal data"])
def test_stages_keep_columns_and_take_empty_tables(spark, documents, tables, name):
    kept = stage(name)(spark, documents, tables)
    assert kept.schema.simpleString() == documents.schema.simpleString()
    found = texts(kept.collect())
    expected = {
        "toxicity": ROWS,
        "near duplicates": [row for row in ROWS if row[0] not in (2, 7)],
        "repeated passages": [(i, {2: "Something else before.", 7: "!"}.get(i, t)) for i, t in ROWS],
        "personal data": [(i, t and t.replace("jane@example.com", "[EMAIL]")) for i, t in ROWS],
    }[name]
    if name == "personal data":
        assert "jane" not in str(found) and len(found) == len(ROWS)
    else:
        assert found == sorted(expected, key=str)
    assert stage(name)(spark, documents.limit(0), tables).count() == 0


def test_packing_takes_odd_rows(spark, documents, tables):
    packed = stage("packing")(spark, documents, tables).collect()
    assert sorted(r.doc_id for r in packed) == [1, 2, 2, 3, 4, 5, 6, 7]
    assert [r.length for r in packed if r.doc_id in (3, 4)] == [1, 1]
    assert stage("packing")(spark, documents.limit(0), tables).count() == 0


def test_texts_reach_workers_in_small_batches(spark, documents, tables):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size, None)
    spark.conf.unset(size)
    stage("personal data")(spark, documents, tables)
    assert int(spark.conf.get(size)) <= 1000
    spark.conf.set(size, "77")  # a session's own choice stays
    stage("personal data")(spark, documents, tables)
    assert spark.conf.get(size) == "77"
    spark.conf.unset(size)
    if before is not None:
        spark.conf.set(size, before)
