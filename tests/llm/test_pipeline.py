"""Every pipeline stage keeps odd rows it has no reason to drop, and all columns of the documents."""

import pytest

import corpus_pipeline

WORDS = ("the harbour town woke slowly while fishermen carried their nets along wet stones and children counted boats that "
         "came home before the storm had reached the outer islands").split()
COLUMNS = "doc_id long, text string, lang string, source string, row string, row_ int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: copies, a repeated row, rows without ID or text, a leaked item and a made-up password."""
    path = str(tmp_path_factory.mktemp("corpus"))
    prose = [" ".join(WORDS[i:] + WORDS[:i]) for i in range(0, 28, 4)]
    leaked = "Which metal is liquid at room temperature and was once used in hats? It is mercury and nothing else at all."
    rows = [(i, text, "en", "s", "kept", i) for i, text in enumerate(prose)]
    rows += [(50, prose[0], "en", "s", "a copy", 1), rows[1], (None, prose[2] + " again", None, None, None, None),
             (60, None, None, None, None, None), (61, "", "en", "s", "", 0), (62, leaked, "en", "s", "leak", 2),
             (63, "remember this password: hunter2hunter2 " + prose[3][::-1], "en", "s", "secret", 3)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_return_documents_also_for_empty_tables(spark, folder, name):
    docs = documents(spark, folder)
    out = stage(name)(spark, docs, folder)
    assert out.schema.simpleString() == docs.schema.simpleString()
    assert stage(name)(spark, docs.limit(0), folder).count() == 0


def test_identification_drops_only_texts_without_language(spark, folder):
    kept = {r.doc_id for r in stage("language identification")(spark, documents(spark, folder), folder).collect()}
    assert {0, 1, 2, 62} <= kept and not kept & {60, 61}


def test_one_row_of_each_group_of_copies_stays_with_its_own_columns(spark, folder):
    kept = stage("near duplicates")(spark, documents(spark, folder), folder).collect()
    ids = [r.doc_id for r in kept]
    assert ids.count(0) == ids.count(1) == 1 and 50 not in ids and len({60, 61} & set(ids)) == 1
    assert {r.row for r in kept if r.doc_id in (0, 1, 2)} == {"kept"}


def test_leaks_go_and_secrets_are_masked(spark, folder):
    docs = documents(spark, folder)
    clean = stage("benchmark decontamination")(spark, docs, folder)
    assert clean.count() == docs.count() - 1 and clean.filter("doc_id = 62").isEmpty()
    masked = {r.doc_id: r.text for r in stage("secret scan")(spark, docs, folder).collect()}
    assert "hunter2" not in masked[63] and "[secret]" in masked[63] and masked[60] is None


def test_a_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in packed if r.piece == 0]
    assert len(ids) == len(set(ids)) and {0, 1, 2, 63} <= set(ids) and not set(ids) & {50, 60, 61, 62}
