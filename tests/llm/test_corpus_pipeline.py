"""The stages of the corpus pipeline on small made-up rows."""

import tempfile

import corpus_pipeline


def test_stages_return_the_columns_of_documents(table):
    # The address is made up.
    schema = "doc_id long, text string, score string, Predicted int, offending string, n_entities int"
    docs = table([(1, "Calm words.", "a", 5, "b", 7), (2, "Write to anna@mail.example.com.", "c", 6, None, 8)], schema)
    folder = tempfile.mkdtemp(prefix="run-")
    table([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    own = {tuple(x)[:1] + tuple(x)[2:] for x in docs.collect()}
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.replace_personal_data):
        found = stage(docs.sparkSession, docs, folder)
        assert found.columns == docs.columns
        assert {tuple(x)[:1] + tuple(x)[2:] for x in found.collect()} == own
