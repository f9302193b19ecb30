"""Token ids round-trip through the rANS codec and token store, and corruption is detected."""

import os
import random
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanmart.llm.rans import IDS_PER_BLOCK, CorruptBlockError, Frame, decode, encode
from loanmart.llm.token_files import read_token_store, write_token_store
from loanmart.llm.tokenization import default_tokenizer
from tests.llm import corpus


def skewed_ids(count):
    return (
        np.random.default_rng(count)
        .zipf(1.3, count)
        .clip(max=100_000)
        .astype(np.uint32)
    )


@pytest.mark.parametrize(
    "count", [1, 31, 33, IDS_PER_BLOCK, IDS_PER_BLOCK + 1, 5 * IDS_PER_BLOCK - 7]
)
def test_frames_round_trip(count):
    for ids in (skewed_ids(count), np.zeros(count, np.uint32)):
        frame = Frame.from_fields(encode(ids).to_fields())
        assert np.array_equal(decode(frame), ids)
        assert np.array_equal(
            decode(frame, count // 2, count - 1), ids[count // 2 : count - 1]
        )


def test_encoded_size_is_close_to_entropy():
    ids = skewed_ids(30 * IDS_PER_BLOCK)
    counts = np.unique(ids, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    frame = encode(ids)
    assert frame.words.nbytes + frame.states.nbytes < 1.02 * entropy_bytes


def test_corrupt_block_raises_and_other_blocks_still_decode():
    ids = skewed_ids(3 * IDS_PER_BLOCK)
    frame = encode(ids)
    words = frame.words.copy()
    # Flip one bit to simulate corruption.
    words[frame.block_offsets[1] + 5] ^= 1 << 19
    with pytest.raises(CorruptBlockError, match="block 1"):
        decode(replace(frame, words=words))
    assert np.array_equal(
        decode(replace(frame, words=words), 2 * IDS_PER_BLOCK), ids[2 * IDS_PER_BLOCK :]
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_stored_ids_match_full_text_tokenization(strained, tmp_path, vocabulary):
    rng = random.Random(0)
    fragments = [
        *" \t\n\x0b\x1c\x85\u00a0\u0301Σ'.,1",
        "It",
        "'s",
        "naïve",
        "<|endoftext|>",
        "<|",
        "  ",
    ]
    texts = [
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
        *corpus.EDGE_CASE_TEXTS,
    ]
    rows = [(None, "no id"), (-1, "a"), (-1, "a"), (-1, "b"), *enumerate(texts)]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    store_path = str(tmp_path / "store")
    docs = corpus.with_clashing_columns(
        corpus.make_documents_with_ids(strained, rng.sample(rows, len(rows)))
    )
    write_token_store(docs, store_path, tokenizer_path, end_id=2, frame_ids=500)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    expected = [
        (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), token_ids, start in zip(
            rows, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    assert read_token_store(strained, store_path).orderBy("start").collect() == expected
    assert (
        sorted(read_token_store(strained, store_path, between=(0, 99)).collect())
        == expected[4:104]
    )


def test_empty_store_has_no_rows_and_incomplete_store_raises(spark, tmp_path):
    write_token_store(
        corpus.make_documents(spark, []),
        str(tmp_path / "empty"),
        default_tokenizer(),
        2,
    )
    assert read_token_store(spark, str(tmp_path / "empty")).collect() == []
    with pytest.raises(ValueError, match="no finished token store"):
        read_token_store(spark, str(tmp_path))
