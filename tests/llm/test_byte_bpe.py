from hashlib import sha256
from random import Random
from unicodedata import category

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from itemlake.llm import byte_bpe, queries
from itemlake.llm.byte_bpe import BytePairVocabulary, decode, encode
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairVocabulary.from_rank_file()


def make_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def make_vocabulary(*tokens):
    return BytePairVocabulary(
        BYTE_RANKS | {token.encode(): rank for rank, token in enumerate(tokens, 256)},
        r"\S+|\s",
    )


def assert_round_trip(spark, texts, vocabulary, **options):
    encoded_df = encode(documents(spark, texts), vocabulary, **options).withColumn(
        "back", decode("ids", vocabulary)
    )
    encoder = make_reference_encoder(vocabulary)
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(
        (i, encoder(text), (text or "").encode()) for i, text in enumerate(texts)
    )


def test_edge_case_texts_and_long_words_match_tiktoken_and_round_trip(
    spark, vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  they'LL   x\n\n y  z \u0085 \x1f 12345 ½Ⅷ <|endoftext|>   ",
        random_text(1, 100_000),
        random_text(2, 8000).replace(" ", ""),
        "a" * 30_001,
        "=" * 5000 + " " * 3000 + "\n" * 1001 + "漢字かな" * 2000,
    ]
    assert_round_trip(spark, texts, vocabulary)


def test_pretokenization_matches_tiktoken_for_assigned_code_points(vocabulary):
    encoder = make_reference_encoder(vocabulary)
    find_words = regex.compile(vocabulary.pattern).findall
    for character in (
        char for char in map(chr, range(0x20000)) if category(char) not in ("Cn", "Cs")
    ):
        text = f"{character}'s 1{character}  {character}a"
        assert [
            token_id for word in find_words(text) for token_id in encoder(word)
        ] == encoder(text)


@pytest.mark.parametrize("seed", range(2))
def test_merges_match_tiktoken_for_arbitrary_rank_order(spark, seed):
    rng = Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    words = [
        "".join(rng.choices("abc", k=rng.choice([2, 5, 9, 40, 700])))
        for _ in range(120)
    ]
    texts = [" ".join(rng.choices(words, k=10)) for _ in range(30)]
    assert_round_trip(spark, texts, make_vocabulary(*tokens), slice_bytes=4000)


def test_handles_merges_that_cascade_beyond_segment_lookback(spark):
    # Each pair has higher merge priority than the one to its left, so the last character determines all merges.
    chars = "".join(map(chr, range(0x30, 0x7F)))
    cascading_vocabulary = make_vocabulary(
        *(chars[i : i + 2] for i in reversed(range(len(chars) - 1)))
    )
    texts = [
        "!" * (byte_bpe.SEGMENT_BYTES - len(chars) + offset) + chars
        for offset in range(4)
    ]
    assert_round_trip(spark, texts, cascading_vocabulary)


def test_encodes_edge_case_rows_and_empty_input_without_shuffle(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["ab", "ab", None], [1, 1, None])
    ).selectExpr("*", "1 AS words")
    encoded_df = encode(docs_df, make_vocabulary("ab"))
    assert to_sorted_tuples(encoded_df) == [(1, [256]), (1, [256]), (None, [])]
    assert "Exchange" not in encoded_df._jdf.queryExecution().executedPlan().toString()
    assert to_sorted_tuples(encode(documents(spark, []), make_vocabulary())) == []


def test_decode_preserves_invalid_utf8_and_replaces_unknown_ids(spark):
    cases = [
        ([0xE6, 0xBC], b"\xe6\xbc"),
        ([97, None, -1, 999, 256], "a���ab".encode()),
        ([], b""),
        (None, b""),
    ]
    cases_df = spark.createDataFrame(cases, "ids array<int>, expected binary")
    assert cases_df.filter(
        decode("ids", make_vocabulary("ab")) == F.col("expected")
    ).count() == len(cases)


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="bytes"):
        BytePairVocabulary({b"a": 0})


def test_report_digests_match_tiktoken(spark, sample_dir, sample_texts, vocabulary):
    encoder = make_reference_encoder(vocabulary)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            sample_texts.items(), map(encoder, sample_texts.values())
        )
    ]
    assert to_sorted_tuples(
        queries.encoded_documents(spark, sample_dir)
    ) == to_sorted_tuples(expected)
