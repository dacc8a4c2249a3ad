from collections import Counter

import corpus_pipeline
from footfall.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import make_df

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCS = [(seed, generate_text(seed, 60 + 3 * seed)) for seed in range(60)]

# Synthetic cases: low-quality text, duplicates, benchmark contamination and PII.
LOW_QUALITY_DOCS = [
    (seed, generate_text(seed, 60).replace(" ", "### ")) for seed in range(100, 130)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[50][1]),
    (201, replace_random_words(CLEAN_DOCS[51][1], 0, 2)),
]
CONTAMINATED_DOC = (
    300,
    f"{generate_text(300, 200)} {BENCHMARK_ITEM} {generate_text(301, 200)}",
)
PII_DOC = (
    400,
    f"{generate_text(400, 100)} jo.doe@example.com {generate_text(401, 100)} 4111111111111111",
)


def write_corpus(spark, data_dir, rows):
    labels = [
        *((doc_id, 1) for doc_id, _ in CLEAN_DOCS[:40]),
        *((doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[:20]),
        (None, None),
    ]
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM), (2, None)]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    docs = write_corpus(
        spark,
        tmp_path,
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, PII_DOC],
    )
    for (_, stage), affected_rows in zip(
        corpus_pipeline.STAGES,
        [LOW_QUALITY_DOCS, DUPLICATE_DOCS, [CONTAMINATED_DOC], [PII_DOC]],
    ):
        input_docs = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == input_docs.columns
        assert collect_multiset(input_docs, "doc_id", "text") - collect_multiset(
            docs, "doc_id", "text"
        ) == Counter(affected_rows)
    assert docs.where("text RLIKE 'jo.doe|4111111111111111'").isEmpty()

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_multiset(packed_df) == collect_multiset(
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    )
    assert {chunk.doc_id for chunk in packed_df.collect()} == {
        doc_id for doc_id, _ in [*CLEAN_DOCS, PII_DOC]
    }


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    docs = write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    filtered_df, deduplicated_df, decontaminated_df, pseudonymized_df, packed_df = (
        stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        collect_multiset(filtered_df)
        == collect_multiset(decontaminated_df)
        == collect_multiset(pseudonymized_df)
        == collect_multiset(docs)
    )
    assert collect_multiset(docs, "doc_id") - collect_multiset(
        deduplicated_df, "doc_id"
    ) == {(9006,): 1, (9011,): 1}
    assert collect_multiset(packed_df.where("start = 0"), "doc_id") == collect_multiset(
        docs, "doc_id"
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
