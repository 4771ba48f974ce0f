import os
import random
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapeloom.llm import arrays, vbyte
from tapeloom.llm.queries import read_text_table, token_output
from tapeloom.llm.token_files import MAGIC, read_token_files, write_token_files
from tapeloom.llm.tokens import Encoder, default_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_vbyte_layout():
    control, data = vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 0]))
    assert (control.tolist(), data.tolist()) == ([0b11100100, 0], [*range(1, 11), 0])


@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_vbyte_round_trip(values):
    assert vbyte.decode(*vbyte.encode(np.array(values)), len(values)).tolist() == values


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_caching_and_eviction_preserve_token_ids(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, remembered_words=300)
    rng = random.Random(1)
    fragments = [*" \t\n\r\x0b\x1c\x85\xa0́̈ΣσİßAe1'.漢🙂각", "'s", "<|endoftext|>"]
    for _ in range(20):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(fragments, k=30)) for _ in range(40)),
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_edge_case_rows_round_trip_across_blocks(spark, tmp_path, ids_of, monkeypatch):
    monkeypatch.setattr(arrays, "PIECE_BYTES", 500)
    rng = random.Random(2)
    token_dir = tmp_path / "token files"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *(generate_text(rng, 30) for _ in range(100)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [(None, "no id"), (2**62, "twice"), (2**62, "twice")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string"), "place", "start"
    )
    assert write_token_files(docs, str(token_dir), 2).count() > 20

    actual = read_token_files(spark, str(token_dir)).orderBy("start").collect()
    start = 0
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    for row, (doc_id, text) in zip(actual, sorted_rows, strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (
            doc_id,
            start,
            len(ids_of(text)),
        )
        assert np.frombuffer(row.ids, "<u4").tolist() == ids_of(text)
        start += row.n_tokens

    counts = Counter(token_id for _, text in rows for token_id in ids_of(text))
    ranked_ids = np.array(
        sorted(counts, key=lambda token_id: (-counts[token_id], token_id)), "<u4"
    )
    header = MAGIC + len(counts).to_bytes(8, "little") + ranked_ids.tobytes()
    assert all(
        file.read_bytes().startswith(header)
        for file in (token_dir / "tokens").iterdir()
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(token_dir), 2)


def test_empty_table(spark, out_dir):
    assert write_token_files(documents(spark, []), out_dir, 2).collect() == []
    assert read_token_files(spark, out_dir).collect() == []


def test_token_output_on_sample_data(spark, sample_dir, ids_of, as_on_a_cluster):
    expected, start = [], 0
    for doc in (
        read_text_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = ids_of(doc.text)
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(token_output(spark, sample_dir).collect()) == expected
