import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.packing import assemble_sequences, pack_by_retrieval
from footfall.llm.vocabularies import CachingWordEncoder, WordVocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return WordVocabulary("word_bpe_49k.json")


def get_token_ids(vocabulary, text):
    return vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packs_each_token_exactly_once_into_full_sequences(spark, vocabulary):
    rows = [
        *((seed, generate_text(seed, 7 * seed, "de")) for seed in range(60)),
        *EDGE_CASE_ROWS,
    ]
    rows += [(doc_id, generate_text(1, 100)) for doc_id in range(100, 200)]
    packed_df = pack_by_retrieval(
        make_documents_df(spark, rows),
        vocabulary,
        end_id=1,
        window=128,
        shard_tokens=20_000,
    )

    reconstructed = []
    sequence_lengths = defaultdict(int)
    shards_with_duplicates = set()
    for chunk in sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    ):
        if chunk.start == 0:
            reconstructed.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.start, chunk.offset) == (
            len(reconstructed[-1][2]),
            sequence_lengths[chunk.sequence_id],
        )
        assert len(chunk.ids) == 4 * chunk.length > 0
        reconstructed[-1][2].extend(np.frombuffer(chunk.ids, "<u4").tolist())
        sequence_lengths[chunk.sequence_id] += chunk.length
        if chunk.doc_id in range(100, 200):
            shards_with_duplicates.add(chunk.sequence_id >> 32)

    expected = [
        (doc_id, (*get_token_ids(vocabulary, text), 1)) for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, tuple(token_ids))
        for doc_id, num_tokens, token_ids in reconstructed
        if num_tokens == len(token_ids)
    ) == Counter(expected)
    assert max(sequence_lengths.values()) == 128
    assert all(
        length == 128
        for sequence_id, length in sequence_lengths.items()
        if sequence_id + 1 in sequence_lengths
    )
    assert len(shards_with_duplicates) > 1
    assert {
        row.sequence_id: len(row.ids) // 4
        for row in assemble_sequences(packed_df).collect()
    } == sequence_lengths


def test_same_topic_documents_are_contiguous_regardless_of_partitioning(
    spark, vocabulary
):
    topics = [
        "violin cello orchestra",
        "striker goal stadium",
        "flour yeast oven",
        "orbit comet telescope",
    ]
    docs = make_documents_df(
        spark, [(doc_id, f"{topics[doc_id % 4]} and the rest") for doc_id in range(40)]
    )
    packed_df = pack_by_retrieval(docs, vocabulary, end_id=1, window=7)
    topic_order = [
        chunk.doc_id % 4
        for chunk in packed_df.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(previous != current for previous, current in pairwise(topic_order)) == 3
    assert collect_multiset(
        pack_by_retrieval(docs.coalesce(1), vocabulary, end_id=1, window=7)
    ) == collect_multiset(packed_df)


def test_ranks_neighbours_by_bm25_over_all_seed_document_terms(spark, vocabulary):
    texts = [
        generate_text(0, 400),
        *(generate_text(seed, 5 + seed) for seed in range(1, 80)),
    ]
    term_freqs = [Counter([*get_token_ids(vocabulary, text), 1]) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    idf = {
        term: math.log1p((len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        for term, doc_freq in doc_freqs.items()
    }
    mean_length = sum(tf.total() for tf in term_freqs) / len(texts)

    def bm25_score(doc_id):
        tf = term_freqs[doc_id]
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return sum(
            idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
            for term in term_freqs[0]
        )

    packed_df = pack_by_retrieval(
        make_documents_df(spark, enumerate(texts)), vocabulary, end_id=1, window=2**20
    )
    doc_order = [chunk.doc_id for chunk in packed_df.orderBy("offset").collect()]
    assert doc_order == [0, *sorted(range(1, len(texts)), key=bm25_score, reverse=True)]


def test_distributes_identical_rows_across_shards(large, vocabulary):
    packed_df = pack_by_retrieval(
        make_documents_df(large, [(None, "same")] * 400),
        vocabulary,
        end_id=1,
        shard_tokens=20_000,
    )
    rows_per_shard = Counter(chunk.sequence_id >> 32 for chunk in packed_df.collect())
    assert rows_per_shard.total() == 400 and max(rows_per_shard.values()) < 100


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        pack_by_retrieval(make_documents_df(spark, []), vocabulary, end_id=1).collect()
        == []
    )


def test_encoder_matches_tokenizer_after_cache_eviction(vocabulary):
    encoder = CachingWordEncoder(vocabulary, remembered_words=50)
    for seed in range(5):
        texts = [generate_text(seed, 100), "", f" {generate_text(seed + 1, 100)}\n"]
        token_ids = encoder.encode(pa.array(texts))
        assert [token_ids[i].tolist() for i in range(3)] == [
            get_token_ids(vocabulary, text) for text in texts
        ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("aZéÉßµÿİ東😀7'.,!<|>\xa0\xad"), max_size=6),
        max_size=12,
    )
)
def test_encode_words_matches_tokenizer(vocabulary, words):
    token_ids = vocabulary.encode_words(pa.array(words, pa.string()))
    assert [token_ids[i].tolist() for i in range(len(token_ids))] == [
        get_token_ids(vocabulary, word) for word in words
    ]


def test_rejects_vocabulary_with_whitespace_tokens():
    with pytest.raises(ValueError):
        WordVocabulary("byte_bpe_50k.json")
