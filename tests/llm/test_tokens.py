"""Encoders and counters against the libraries whose results they equal. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wellpanel.llm.bpe_transducer import BpeTransducer, with_bpe
from wellpanel.llm.id_coder import CorruptBlock, decode, encode
from wellpanel.llm.id_files import read_ids, write_ids
from wellpanel.llm.token_counts import TokenCounter, with_token_counts

PIECES = ["a", "th", "ing", "er", " ", "  ", "\n", "\t", "é", "中文", "😀", "\x00", "0", "12", "'s", "'", "<|endoftext|>", "</s>", "▁", "=", "---", "\xa0", "ab" * 90, "a" * 700, "A", "ß", "é"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def content(name: str) -> bytes:
    with open(vocabulary(name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(5)
    made = ["".join(rng.choice(PIECES[: rng.randint(2, len(PIECES))]) for _ in range(rng.randint(0, 30))) for _ in range(1500)]
    return ["", " ", *made, "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9000))]


def test_token_counts_equal_sentencepiece(texts):
    model = content("piece_bpe_32k.model")
    expected = [len(ids) for ids in sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)]
    assert TokenCounter(model)(texts).tolist() == expected


def test_bpe_equals_tokenizers_and_decodes(texts):
    name = "byte_bpe_50k.json"
    library, bpe = Tokenizer.from_file(vocabulary(name)), BpeTransducer(content(name))
    found = bpe.encode(texts)
    assert [f.tolist() for f in found] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [bpe.decode(f) for f in found] == texts


def test_tokens_that_are_emitted_early_never_change(texts):
    name, word = "byte_bpe_50k.json", texts[-1]
    library, small = Tokenizer.from_file(vocabulary(name)), BpeTransducer(content(name), part=16)
    found = [i for ids in small.stream([word[:5].encode(), word[5:].encode()]) for i in ids.tolist()]
    assert found == library.encode(word, add_special_tokens=False).ids


def test_decoding_keeps_cut_characters_and_marks_broken_ones():
    bpe = BpeTransducer(content("byte_bpe_50k.json"))
    ids = bpe.encode(["😀"])[0].tolist()
    assert len(ids) > 1
    assert "".join(bpe.decode_stream([i] for i in ids)) == "😀"
    assert bpe.decode(ids[:1]) == Tokenizer.from_file(vocabulary("byte_bpe_50k.json")).decode(ids[:1])


def test_columns_for_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "Hello there", None)], "doc_id long, text string, n_tokens string")
    counted = with_token_counts(rows, vocabulary("piece_bpe_32k.model"), limit=1).collect()
    assert [(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in counted] == [(1, 0, 0, False), (1, 0, 0, False), (None, 11, 2, True)]
    coded = with_bpe(rows, vocabulary("byte_bpe_50k.json"), ["ids", "decoded"]).collect()
    assert [(r.ids, r.decoded, r.n_tokens) for r in coded] == [([], "", "x"), ([], "", "y"), ([15496, 612], "Hello there", None)]
    assert with_bpe(rows.limit(0), vocabulary("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 4096, 4097, 9000])
@pytest.mark.parametrize("high", [1, 5, 49408])
def test_coded_ids_come_back(n, high):
    ids = np.random.default_rng(n).integers(0, high, n)
    assert (decode(encode(ids, 49408), 49408) == ids).all()


def test_predictable_ids_take_little_room_and_blocks_stand_alone():
    ids = np.tile(np.arange(50) * 900, 400)
    blocks = encode(ids, 49408)
    assert sum(map(len, blocks)) < len(ids) / 4
    assert (decode(blocks[1:2], 49408) == ids[4096:8192]).all()


def test_frequent_ids_take_little_room_whatever_their_neighbours():
    ids = np.random.default_rng(1).choice([7, 9, 40, 41], 40_000)
    assert sum(map(len, encode(ids, 49408))) * 8 < len(ids) * 3


def test_a_changed_block_is_noticed():
    block = bytearray(encode(np.arange(1000), 49408)[0])
    block[40] ^= 1
    with pytest.raises(CorruptBlock):
        decode([bytes(block)], 49408)


def test_id_files_hold_all_documents_in_order(spark, tmp_dir):
    rows = [(5, "Don't stop <|endoftext|> now"), (3, None), (9, "ΑΣ\x1c! é́ x"), (3, None), (None, "one"), (7, "word " * 3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    write_ids(df, f"{tmp_dir}/ids", vocabulary("word_bpe_49k.json"), end_id=2)
    library, start = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), 0
    found = sorted(read_ids(spark, f"{tmp_dir}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 3, 3, 5, 7, 9]
    texts = dict(rows)
    for r in found:
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_an_empty_table_gives_empty_files(spark, tmp_dir):
    write_ids(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_dir}/ids", vocabulary("word_bpe_49k.json"), end_id=2)
    assert read_ids(spark, f"{tmp_dir}/ids").count() == 0
