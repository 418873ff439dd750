import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlens.llm.frames import resolve_tokenizer_path
from marketlens.llm.records import CorruptRecordError, frame_record, parse_records
from marketlens.llm.subwords import TextEncoder
from marketlens.llm.token_files import read_index, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support import rows

END = 2
INPUT_DOCS = [
    (None, "no id"),
    (-5, "twice"),
    (-5, "twice"),
    *enumerate(EDGE_CASE_TEXTS),
    *((n * 2**50, " ".join(random_words(random.Random(n), n))) for n in range(1, 200)),
]


def encode_with_reference_tokenizer(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder()


@pytest.fixture(scope="module")
def corpus(spark, encoder, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tokens") / "a folder")
    write_token_files(
        with_clashing_columns(documents(spark, INPUT_DOCS)), output_dir, encoder, END
    )
    return output_dir


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_reference_tokenizer(name):
    rng = random.Random(12)
    fragments = [
        *" \n\n \t\r\u00a0\u0085\u2003\u3000\x1c\x7fas.é7я語'<",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(6000)]
    ids, offsets = TextEncoder(name).start()(pa.array(texts))
    assert [
        sequence.tolist() for sequence in np.split(ids, offsets[1:-1])
    ] == encode_with_reference_tokenizer(texts, name)


def test_record_matches_documented_binary_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF
        )

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", -3, 1, 2, 513, 2)
    expected = length + masked_crc(length) + payload + masked_crc(payload)
    assert frame_record(-3, np.array([513, 2], "<u2")) == expected


def test_corrupt_or_truncated_record_raises():
    record = frame_record(7, np.array([70_000, 2], "<u4"))
    for offset in range(len(record)):
        bit_flipped = (
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        )
        for corrupt_record in (bit_flipped, record[: max(offset, 1)]):
            with pytest.raises(CorruptRecordError):
                list(parse_records(corrupt_record))


def test_token_files_contain_all_rows_in_doc_id_order(spark, corpus):
    doc_ids, texts = zip(*INPUT_DOCS)
    sequences = [[*ids, END] for ids in encode_with_reference_tokenizer(texts)]
    start_offsets = accumulate(map(len, sequences), initial=0)
    actual = list(map(tuple, read_token_files(spark, corpus).collect()))
    assert actual == list(zip(doc_ids, start_offsets, sequences))

    shards = sorted(Path(corpus, "shards").iterdir())
    shard_sequences = [
        ids.tolist() for shard in shards for _, ids in parse_records(shard.read_bytes())
    ]
    assert len(shards) > 1 and shard_sequences == sequences


def test_index_supports_shuffled_and_filtered_reads(spark, corpus):
    ordered_rows = read_token_files(spark, corpus).collect()
    shuffled, same_seed, other_seed = (
        read_token_files(spark, corpus, None, seed).collect() for seed in (1, 1, 2)
    )
    assert ordered_rows != shuffled == same_seed != other_seed
    assert sorted(shuffled, key=lambda row: row.start) == ordered_rows
    filtered_index_df = read_index(spark, corpus).filter("doc_id IN (3, 5)")
    expected = [
        (r.doc_id, np.array(r.ids, "<u4").tobytes())
        for r in ordered_rows
        if r.doc_id in (3, 5)
    ]
    assert (
        rows(
            read_token_files(spark, corpus, filtered_index_df, packed=True),
            "doc_id",
            "ids",
        )
        == expected
    )


def test_read_ignores_orphan_shard_and_reports_corrupt_shard(spark, encoder, target):
    write_token_files(documents(spark, [(1, "hello")]), target, encoder, end_id=70_000)
    [shard] = Path(target, "shards").iterdir()
    shard.with_name("000000-lost.records").write_bytes(shard.read_bytes()[:9])
    assert rows(read_token_files(spark, target)) == [
        (1, 0, [*encode_with_reference_tokenizer(["hello"])[0], 70_000])
    ]
    shard.write_bytes(shard.read_bytes()[:-1] + b"?")
    with pytest.raises(Exception, match=f"{shard.name}.*checksum"):
        read_token_files(spark, target).collect()


def test_empty_input_writes_empty_corpus_and_overwrite_fails(spark, encoder, target):
    write_token_files(documents(spark, []), target, encoder, END)
    assert read_token_files(spark, target).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_token_files(documents(spark, [(1, "a")]), target, encoder, END)
