"""Token files: exact round trips, random access, and equality with direct encoding."""

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from jobtrail.llm.token_files import TokenFile, TokenFileWriter, export_tokens, load_tokenizer
from tests.llm.rows import documents, odd_texts, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(path, text):
    return [*load_tokenizer(path).tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check(rows, pairs, path):
    order = sorted(pairs, key=lambda p: (p[0] is None, p[0] or 0))
    start, want = 0, []
    for doc_id, text in order:
        ids = plain_ids(path, text)
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == want


@pytest.mark.parametrize("path, by_word, width", [(PATH, True, 2), (BYTES_PATH, False, 4)])
def test_round_trip(spark, path, by_word, width):
    rng = random.Random(5)
    texts = odd_texts() + [prose(rng, rng.randrange(60)) for _ in range(80)]
    ids = [*rng.sample(range(1000), len(texts) - 1), None]
    rows = export_tokens(documents(spark, texts, ids), path, 1, by_word, width).collect()
    check(rows, list(zip(ids, texts)), path)


def test_no_documents(spark):
    assert export_tokens(documents(spark, []), PATH, 1).count() == 0


def test_word_memory_equals_direct_encoding():
    words = load_tokenizer(PATH)
    texts = ["it's. don't, we'll! ABC. É. ”. a.'s x.. '. <|endoftext|> 5th, a　b\x85e é. İ. ΣΑΣ. ﬁ. ſ.", "", None, "a", "a.b.c. a,"]
    words.max_words = 5
    for _ in range(2):
        ids, sizes = words.encode_texts(pa.array(texts))
        direct, direct_sizes = words.encode([t or "" for t in texts])
        assert ids.tolist() == direct.tolist() and sizes.tolist() == direct_sizes.tolist()
    words.max_words = 2_000_000


def test_file_format():
    out = io.BytesIO()
    writer = TokenFileWriter(out, 4)
    lists = [np.arange(n, dtype="<u4") for n in (0, 3, 1000)]
    for n, ids in enumerate(lists):
        writer.add(n if n else None, ids.tobytes())
    writer.close()
    data = out.getvalue()
    # An ordinary decoder reads all frames and passes over the tables.
    assert zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read() == b"".join(i.tobytes() for i in lists)
    file = TokenFile(pa.BufferReader(data))
    assert file.read(2).tolist() == lists[2].tolist() and [i.tolist() for i in file.read_all(1)] == [i.tolist() for i in lists]
    file.frames = file.frames.copy()
    file.frames["check"][1] += 1
    with pytest.raises(ValueError, match="checksum"):
        file.read(1)
