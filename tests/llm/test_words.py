import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.batches import pack, iter_text_blocks, unpack
from millrace.llm.words import split_words
from tests.llm.support import random_words


def test_words_split_at_spaces_symbols_and_ideographs():
    texts = ["one, “two” one", "", "日本語 été", "?!"]
    assert split_words(texts).lengths.tolist() == [3, 0, 4, 0]
    assert split_words(texts, symbols=True).lengths.tolist() == [6, 0, 4, 1]
    assert split_words([]).hashes.size == 0


def test_word_hash_is_independent_of_position_in_long_text():
    words = random_words(0, 40_000)
    hashes = split_words([" ".join(words), " ".join(reversed(words))]).hashes.tolist()
    assert hashes == hashes[::-1]
    assert len(set(hashes)) == len(set(words))


def test_ngrams_do_not_cross_document_boundaries():
    *_, batched_trigrams = split_words(["a b", "", "c d"]).ngrams(3)
    *_, single_doc_trigrams = split_words(["c d"]).ngrams(3)
    assert batched_trigrams[2:].tolist() == single_doc_trigrams.tolist()


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64)), np.uint64).tolist() == numbers


def test_text_blocks_preserve_rows_and_split_at_size_threshold():
    texts = ["x" * 500, None, "", "y" * 40] * 5
    blocks = list(iter_text_blocks(pa.table({"text": texts}).to_batches(3), 200))
    assert [text for block in blocks for text in block["text"].to_pylist()] == texts
    assert [block.num_rows for block in blocks] == [1, 4, 4, 4, 4, 3]
