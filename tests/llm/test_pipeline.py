import pytest

import corpus_pipeline
from itemlake.llm import queries
from itemlake.llm.corpus import load
from itemlake.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    labels,
    random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)

PASSAGE = random_text(900, 60)
LEAK = random_text(901, 15)
CLEAN_DOCS = {doc_id: random_text(doc_id, 100) for doc_id in range(30)} | {
    30: random_text(30, 3000),
    31: f"{random_text(31, 40)} {PASSAGE}",
}
LOW_QUALITY_DOCS = {
    doc_id: random_text(doc_id, 100).replace(" ", "### ") for doc_id in range(40, 55)
} | dict(enumerate(EDGE_CASE_TEXTS, 60))
DUPLICATE_DOCS = {70: CLEAN_DOCS[1], 71: CLEAN_DOCS[30] + " more"}
BORROWING, LEAKING = 80, 81
ALL_DOCS = (
    CLEAN_DOCS
    | LOW_QUALITY_DOCS
    | DUPLICATE_DOCS
    | {
        BORROWING: f"{random_text(80, 90)}\n{PASSAGE}",
        LEAKING: f"{random_text(81, 50)} {LEAK}",
    }
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, list(ALL_DOCS.values()), list(ALL_DOCS)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels(spark, [1] * 15 + [0] * 10, [*range(15), *range(40, 50)]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark(spark, [LEAK]).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, data_dir):
    null_id_text = random_text(99, 200_000)
    docs = with_conflicting_columns(
        documents(
            spark,
            [*ALL_DOCS.values(), CLEAN_DOCS[2], null_id_text],
            [*ALL_DOCS, 2, None],
        )
    )
    dtypes, expected = docs.dtypes, ALL_DOCS | {None: null_id_text}
    changes = [
        (LOW_QUALITY_DOCS, {}),
        (DUPLICATE_DOCS, {}),
        ((), {BORROWING: f"{random_text(80, 90)}\n"}),
        ((LEAKING,), {}),
    ]
    for (_, stage), (dropped, edited) in zip(corpus_pipeline.STAGES, changes):
        docs = materialize(stage(spark, docs, data_dir))
        expected = {
            doc_id: text for doc_id, text in expected.items() if doc_id not in dropped
        } | edited
        assert (
            docs.dtypes == dtypes
            and dict(docs.select("doc_id", "text").collect()) == expected
        )
    assert docs.count() == len(expected)
    assert {
        piece.doc_id
        for piece in corpus_pipeline.mix_into_shards(spark, docs, data_dir).collect()
    } == set(expected)


def test_run_upsamples_cleaned_corpus_to_150_percent(spark, data_dir):
    spark.conf.unset(corpus_pipeline.ARROW_BATCH_SETTING)
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING, None) is None
    assert {piece.doc_id for piece in pieces} == {*CLEAN_DOCS, BORROWING}
    n_remaining_words = sum(len(text.split()) for text in CLEAN_DOCS.values()) + 90
    assert sum(len(piece.text.split()) for piece in pieces) == 1.5 * n_remaining_words


def test_mix_input_has_whole_words_min_length_and_no_contamination(
    spark, sample_dir, sample_texts
):
    docs = load(spark, sample_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
    texts = dict(docs.select("doc_id", "text").collect())
    assert sum(text != sample_texts[doc_id] for doc_id, text in texts.items()) > 50
    for doc_id, text in texts.items():
        original_words = iter(sample_texts[doc_id].split())
        assert len(text.split()) >= 20 and all(
            word in original_words for word in text.split()
        )
    contaminated_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert contaminated_ids and contaminated_ids.isdisjoint(texts)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_handles_empty_input(spark, data_dir, stage):
    assert to_sorted_tuples(stage(spark, documents(spark, []), data_dir)) == []
