"""Files of token ids read back, on texts made up for the tests."""

import glob

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tradelake.llm.queries import tokenizer_file
from tradelake.llm.tokenfiles import Rising, TokenFile, encode_rising, read_token_files, write_token_files

ODD = [None, "", " ", "Plain words, and more.", "Plain words, and more.", "tab\tnew\x1cline\x85  end", "Ünï çødé ǅ İ é ́",
       "a <|endoftext|> in a text", "x" * 3000, "it's 2024's 12345 " * 2000, "日本語 のテキスト"]


@given(st.lists(st.integers(-2**62, 2**62)) | st.lists(st.integers(0, 40), max_size=2000))
def test_rising_numbers_come_back(numbers):
    numbers = np.sort(np.array(numbers, np.int64))
    data = np.frombuffer(b"front" + encode_rising(numbers) + b"rest", np.uint8)
    code = Rising(data, 5)
    assert code.end == len(data) - 4 and len(code) == len(numbers)
    assert code.all().tolist() == numbers.tolist() == [code[i] for i in range(len(code))]
    with pytest.raises(IndexError):
        code[len(numbers)]


def test_codes_take_few_bits():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 1000, 100_000))
    assert len(encode_rising(ends)) * 8 / len(ends) < 2.2 + np.log2(500)


def test_files_give_back_every_document(spark, workdir):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(i, t, -1) for i, t in enumerate(ODD)] + [(None, "no id", -1), (None, None, -1), (4, "a second text of one id", -1), (-5, "first", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    write_token_files(docs, path, f"{workdir}/ids", file_ids=500)
    want, start = [], 0
    for i, t, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        want.append((i, start, ids))
        start += len(ids)
    got = [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read_token_files(spark, f"{workdir}/ids").collect()]
    assert sorted(got, key=lambda r: r[1]) == want

    # The same files, mapped into memory one by one and read at any place.
    files = [TokenFile(np.memmap(f, mode="r")) for f in glob.glob(f"{workdir}/ids/part-*")]
    assert len(files) > 2
    files.sort(key=lambda f: (f.part, f.block))
    assert [(f.document(i), f.tokens(i).tolist()) for f in files for i in range(len(f))] == [(i, ids) for i, _, ids in want]


def test_no_documents(spark, workdir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, tokenizer_file("word_bpe_49k.json"), f"{workdir}/none")
    assert read_token_files(spark, f"{workdir}/none").count() == 0
