"""Token counts against the tokenizer itself, on whole texts. All texts are made up."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerline.llm import token_counts

PIECES = ["a", "b", " ", "   ", "word", "the ", "漢字", "é", "😀", "\n", "\t", "2024", "▁", "<s>", "</s>", "ing", "\x00", "<0x0A>"]


@pytest.fixture(scope="module")
def encoder():
    return token_counts.Encoder(token_counts.default_model())


def test_chunks_count_like_whole_texts(encoder):
    rng = random.Random(7)
    for _ in range(3000):
        pieces = rng.choice([PIECES, PIECES[:4], PIECES[6:9]])
        text = "".join(rng.choices(pieces, k=rng.randrange(200)))
        chunk = rng.randrange(2, 60)
        overlap = rng.randrange(1, chunk)
        assert token_counts.count_in_chunks(text, encoder, chunk, overlap) == len(encoder.model.encode(text)), (text, chunk, overlap)


@pytest.mark.parametrize("text", [" " * 300_000, "a" * 300_000, "漢" * 100_000, "=-" * 100_000, "one word " * 50_000], ids=["spaces", "a", "han", "signs", "words"])
def test_overlaps_without_a_joint_are_widened(encoder, text):
    assert token_counts.count_in_chunks(text, encoder) == len(encoder.model.encode(text))


def test_token_ends_are_places_in_the_text(encoder):
    text = "the 😀 word\n漢"
    ends = encoder.ends(text)
    assert ends[-1] == len(text) and (ends[1:] >= ends[:-1]).all() and 4 in ends


def test_document_tokens_on_odd_rows(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = token_counts.document_tokens(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in rows:
        n = len(model.encode(texts[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 4096)


def test_clashing_columns_repeated_rows_and_empty_tables(spark):
    rows = [(1, "two words", 5, "x"), (1, "two words", 5, "x"), (2, None, 5, "x"), (3, "", 5, "x"), (None, "a", 5, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, n_bytes string")
    counted = token_counts.count_tokens(documents, token_counts.default_model(), limit=1)
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in counted.collect()) == [
        (0, 1, 1, False), (1, 9, 2, True), (1, 9, 2, True), (2, 0, 0, False), (3, 0, 0, False)]
    assert token_counts.count_tokens(documents.limit(0), token_counts.default_model()).count() == 0
