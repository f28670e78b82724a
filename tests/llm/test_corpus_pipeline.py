"""The stages that turn documents into packed sequences. Documents and addresses are made up for the tests."""

import corpus_pipeline as pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = "The harbour opened early that morning and seven boats left for the outer islands before the wind turned north"
OTHER = "Der Bahnhof war am Abend fast leer, nur zwei Reisende warteten noch auf den letzten Zug nach Hause in die Berge"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """A folder with a benchmark of one item and one without text."""
    folder = tmp_path_factory.mktemp("corpus")
    item = "Which of the following planets has the shortest year and what is the main reason for its very high speed around the sun"
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [
        (1, CLEAN, "en", "web", len(CLEAN)),
        (2, CLEAN, "en", None, None),
        (2, CLEAN, "en", None, None),
        (3, OTHER, "de", "web", len(OTHER)),
        (4, f"{OTHER}. {item}. {CLEAN}", "en", "web", 1),
        (5, "Please write to jane.roe@example.com before the end of the week if you want to join the walk", "en", "web", 1),
        (6, "", "en", "web", 0),
        (7, None, None, None, None),
        (None, "12345 67890", None, None, 11),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_nulls_repeated_rows_and_empty_tables(spark, data_dir, name, stage):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found, empty = stage(spark, docs, data_dir), stage(spark, docs.limit(0), data_dir)
    assert empty.count() == 0 and found.count() > 0
    if name != "packing":
        assert found.schema.simpleString() == empty.schema.simpleString() == docs.schema.simpleString()
        assert {r["doc_id"] for r in found.collect()} >= {3, 5}


def test_decisions_of_the_stages_take_effect(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stages = dict(pipeline.STAGES)
    ids = lambda name: [r["doc_id"] for r in stages[name](spark, docs, data_dir).collect()]
    assert not {6, 7, None} & set(ids("language"))
    assert len([i for i in ids("near copies") if i in (1, 2)]) == 1
    assert sorted(map(str, ids("benchmark"))) == sorted(map(str, [1, 2, 2, 3, 5, 6, 7, None]))
    redacted = {r["doc_id"]: r for r in stages["personal data"](spark, docs, data_dir).collect()}
    assert redacted[1]["text"] == CLEAN and redacted[5]["text"].startswith("Please write to [EMAIL] before")
    assert redacted[5]["n_chars"] == len(redacted[5]["text"]) and redacted[7]["n_chars"] is None


def test_a_run_packs_what_all_stages_keep(spark, data_dir):
    pieces = pipeline.run(spark, data_dir).collect()
    assert {r["doc_id"] for r in pieces} == {1, 3, 5} or {r["doc_id"] for r in pieces} == {2, 3, 5}
