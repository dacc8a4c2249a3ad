import zlib

import pytest

from footfall.llm import queries, queries_sql
from footfall.llm.__main__ import main
from footfall.llm.corpus import read_table
from tests.llm.support import make_documents_df, run_sql
from tests.support import assert_same_rows, sample_folder


@pytest.mark.parametrize(
    "name", ["warc_round_trip", "chosen_path_duplicates", "benchmark_contamination"]
)
def test_query_matches_reference_sql(spark, name):
    data_dir = sample_folder("sf0.001")
    sql = getattr(queries_sql, f"{name.upper()}_SQL")
    assert_same_rows(getattr(queries, name)(spark, data_dir), run_sql(sql, data_dir))


@pytest.mark.parametrize(
    ("query", "table", "is_right", "fold", "folds"),
    [
        (queries.hyperdimensional_languages, "documents", "lang_pred = lang", 2, 4),
        (queries.quality_scores, "labels", "predicted = quality", 0, 5),
    ],
)
def test_models_are_accurate_on_held_out_documents(
    spark, query, table, is_right, fold, folds
):
    data_dir = sample_folder("sf0.01")
    evaluation_df = query(spark, data_dir).join(
        read_table(spark, data_dir, table), "doc_id"
    )
    rows = evaluation_df.selectExpr(
        "doc_id", "held_out", f"{is_right} AS is_right"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    correct_flags = [row.is_right for row in rows if row.held_out]
    assert sum(correct_flags) >= 0.97 * len(correct_flags) > 0


@pytest.fixture(scope="module")
def wordless(spark, tmp_path_factory):
    """Write a corpus of null and empty texts, so no batch contains any words, and return its path."""
    data_dir = tmp_path_factory.mktemp("wordless")
    docs = make_documents_df(spark, [(1, None, "en"), (2, "", "de"), (3, None)])
    tables = {
        "documents": docs,
        "pages": docs.selectExpr("doc_id AS page_id", "text AS url", "text AS html"),
        "benchmark": docs.selectExpr("doc_id AS item_id", "text"),
        "labels": docs.selectExpr("doc_id", "int(doc_id % 2) AS quality"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", queries.QUERIES)
def test_returns_one_row_per_document_when_all_texts_are_null_or_empty(
    spark, wordless, query, tmp_path
):
    main([query.__name__, wordless, str(tmp_path / "result")])
    assert sorted(
        row[0] for row in spark.read.parquet(str(tmp_path / "result")).collect()
    ) == [1, 2, 3]


def test_reads_pseudonymization_key_from_environment(spark, monkeypatch):
    data_dir = sample_folder("sf0.001")
    texts_per_key = []
    # Both keys are dummy values.
    for key in ("one key", "another key"):
        monkeypatch.setenv(queries.KEY_VARIABLE, key)
        texts_per_key.append(
            {
                row.text
                for row in queries.feistel_pseudonyms(spark, data_dir).collect()
                if row.n_replaced
            }
        )
    assert texts_per_key[0] and texts_per_key[0].isdisjoint(texts_per_key[1])
