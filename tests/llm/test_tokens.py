import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tests.llm.corpora import documents, records, with_clashing_columns
from wardcast.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks, split_into_chunks
from wardcast.llm.inputs import BYTE_BPE_FILE, WORD_BPE_FILE, vocabulary_file
from wardcast.llm.jobs import byte_bpe_round_trip, token_budgets
from wardcast.llm.token_counts import (
    PrefixCounter,
    prefix_token_counts,
    truncate_to_budget,
)

FRAGMENTS = [
    *"aersltvmdhAZ09'.,!<|> \n\t\r\x1c\x00\xa0\u3000éÉßİΣ中。あ😀²",
    # Combining marks, Hangul jamo, characters replaced by normalisation, and a new Unicode letter.
    *"\u0301\u0323\u0338\u1100\u1161\u11a8\u212b\u0958\u200d\U00011db0",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'re",
    "'ll",
    "the",
    "ing",
    "  ",
    "</w>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map(
    "".join
) | st.text(max_size=25)
NON_WHITESPACE_FRAGMENTS = [
    fragment for fragment in FRAGMENTS if not fragment.isspace()
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "twice",
    "twice",
    "naïve 中文 😀 <|endoftext|> we're",
    "ab" * 20_000,
]


@pytest.fixture(scope="module")
def byte_library():
    ranks = read_ranks(vocabulary_file(BYTE_BPE_FILE))
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(str(vocabulary_file(WORD_BPE_FILE)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(vocabulary_file(WORD_BPE_FILE).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=300, derandomize=True)
@given(text=TEXT_STRATEGY)
def test_chunking_at_every_safe_boundary_preserves_tokens(byte_library, text):
    chunks = map(byte_library.encode_ordinary, split_into_chunks(text, 1))
    assert [
        token_id for ids in chunks for token_id in ids
    ] == byte_library.encode_ordinary(text)


def test_encoding_matches_tiktoken_and_round_trips(spark, byte_library):
    codec = ByteBpe(spark, vocabulary_file(BYTE_BPE_FILE), chunk_chars=8)
    docs = with_clashing_columns(
        documents(spark, [(1, text) for text in EDGE_CASE_TEXTS])
    )
    encoded_df = docs.withColumn("ids", codec.encode(F.col("text")))
    rows = records(encoded_df.withColumn("decoded", codec.decode(F.col("ids"))))
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row["ids"] == byte_library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert records(documents(spark, []).select(codec.encode(F.col("text")))) == []


def test_codec_handles_long_whitespace_runs_and_invalid_ids(spark):
    codec = ByteBpe(spark, vocabulary_file(BYTE_BPE_FILE))
    text = " " * 1_100_000 + "x"
    (row,) = records(
        documents(spark, [(1, text)]).select(codec.round_trip("text").alias("coded"))
    )
    assert row["coded"]["decoded"] == text.encode()

    lead_byte_id = read_ranks(vocabulary_file(BYTE_BPE_FILE))[b"\xc3"]
    id_arrays = (
        f"array(array({lead_byte_id}), null, array(1, null), array(-1), array(99999))"
    )
    decoded_df = spark.sql(f"select explode({id_arrays}) as ids").select(
        codec.decode(F.col("ids"))
    )
    assert [row[0] for row in decoded_df.collect()] == [b"\xc3", b"", None, None, None]


@settings(deadline=None, max_examples=600, derandomize=True)
@given(text=TEXT_STRATEGY)
def test_prefix_counts_match_reference_tokenizer(counter, count, text):
    (counts,) = counter.prefix_counts(pa.array([text])).to_pylist()
    assert counts == [count(text[:size]) for size in range(len(text) + 1)]


def test_prefix_counts_for_full_vocabulary_and_long_runs(counter, count):
    vocabulary = Tokenizer.from_file(str(vocabulary_file(WORD_BPE_FILE))).get_vocab()
    stems = sorted(
        {ByteLevel().decode([token.removesuffix("</w>")]) for token in vocabulary}
    )
    texts = [
        " ".join(stems),
        "".join(stems[::50]),
        "a" * 700,
        "!" * 300,
        "中文" * 100,
        "",
        "7",
    ]
    for text, counts in zip(texts, counter.prefix_counts(pa.array(texts)).to_pylist()):
        sizes = [*range(min(len(text), 200)), len(text)]
        assert [counts[size] for size in sizes] == [
            count(text[:size]) for size in sizes
        ]


@pytest.mark.parametrize(
    "start", ["it's", "WE'LL", "what?!'re", "it'ſ", "<|endoftext|>'d"]
)
def test_long_run_after_apostrophe_avoids_per_prefix_encoding(
    counter, count, monkeypatch, start
):
    fallback = counter._finder._odd_steps
    text = start + "overandover" * 500

    def checked_fallback(segment: str):
        assert len(segment) < 20
        return fallback(segment)

    monkeypatch.setattr(counter._finder, "_odd_steps", checked_fallback)
    (counts,) = counter.prefix_counts(pa.array([text])).to_pylist()
    sizes = [*range(60), len(text)]
    assert [counts[size] for size in sizes] == [count(text[:size]) for size in sizes]


@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    text=st.lists(
        st.sampled_from(NON_WHITESPACE_FRAGMENTS), min_size=40, max_size=90
    ).map("".join)
)
def test_counting_from_token_boundary_matches_full_prefix_encoding(
    counter, count, text
):
    expected = [count(text[:size]) for size in range(len(text) + 1)]
    assert counter.prefix_counts(pa.array([text])).to_pylist() == [expected]
    assert counter._finder._odd_steps(text).cumsum().tolist() == expected[1:]


@pytest.mark.parametrize(
    "unit", ["cafe\u0301", "İ", "\u1112\u1161\u11ab", "か\u3099", "=\u0338"]
)
def test_long_word_changed_by_normalisation_has_linear_cost(
    counter, count, monkeypatch, unit
):
    encode = counter._finder._encode
    text = unit * 2000
    lengths = []
    monkeypatch.setattr(
        counter._finder, "_encode", lambda x: lengths.append(len(x)) or encode(x)
    )
    (counts,) = counter.prefix_counts(pa.array([text])).to_pylist()
    sizes = [*range(150), *range(len(text) - 5, len(text) + 1)]
    assert [counts[size] for size in sizes] == [count(text[:size]) for size in sizes]
    assert sum(lengths) < 50 * len(text)


def test_truncation_returns_longest_prefix_within_budget(spark, count):
    texts = [*EDGE_CASE_TEXTS, "one two extraordinarily long"]
    counts = prefix_token_counts(spark, vocabulary_file(WORD_BPE_FILE), F.col("text"))
    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    df = docs.withColumn("counts", counts)
    rows = records(
        df.withColumn("cut", truncate_to_budget(F.col("text"), F.col("counts"), 3))
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row["counts"][-1] == count(row["text"])
        prefixes = (
            [] if row["text"] is None else [row["text"][:size] for size in range(60)]
        )
        assert row["cut"] == max(
            (x for x in prefixes if count(x) <= 3), key=len, default=None
        )
    assert records(documents(spark, []).select(counts)) == []


def test_rejects_vocabulary_without_end_of_word_suffix(spark):
    with pytest.raises(ValueError, match="word ends"):
        prefix_token_counts(spark, vocabulary_file("byte_bpe_50k.json"), F.col("text"))


def test_jobs_match_reference_tokenizers(spark, small_dir, byte_library, count):
    encoded_by_id = {
        row["doc_id"]: row for row in records(byte_bpe_round_trip(spark, small_dir))
    }
    counts_by_id = {
        row["doc_id"]: row for row in records(token_budgets(spark, small_dir))
    }
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = byte_library.encode_ordinary(doc["text"])
        text_bytes = doc["text"].encode()
        assert encoded_by_id.pop(doc["doc_id"]) == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(text_bytes).hexdigest(),
        }
        n_tokens = count(doc["text"])
        expected = {
            "n_bytes": len(text_bytes),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > 2048,
        }
        assert counts_by_id.pop(doc["doc_id"]).items() >= expected.items()
    assert not encoded_by_id and not counts_by_id
