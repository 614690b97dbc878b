"""Encoders, id files, cached counts and packing against the tokenizer libraries."""

from __future__ import annotations

import io
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fareline.llm import id_planes, packing, token_cache
from fareline.llm.encoders import encoder, tokenizer_path
from tests.llm.corpora import no_documents, odd_documents, odd_rows

BYTES, PIECES = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def whole_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(BYTES).encode(text or "", add_special_tokens=False).ids


def test_word_by_word_equals_whole_text():
    parts = ["a", "the", " ", "  ", "\n", "\t", "'s", "é", "ß1", "23", ".", "!", "<|endoftext|>", "　", "\x1c", "中", "▁", "</s>", "don't", "😀", "ª"]
    rng = random.Random(3)
    ids, pieces = encoder(BYTES), encoder(PIECES)
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert ids.ids(text) == ids._whole(text), repr(text)
        assert pieces.count(text) == pieces._whole(text), repr(text)


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("n", [0, 1, 63, 64, 200])
def test_plane_files_round_trip(plane_bits, n):
    rng = np.random.default_rng(n)
    documents = [(None if k == 3 else k, rng.integers(0, 2**32, size, "<u4")) for k, size in enumerate([n, 0, 5, 130, 1])]

    class Kept(io.BytesIO):
        def close(self):
            self.data = self.getvalue()

    out = Kept()
    writer = id_planes.PlaneWriter(out, block_ids=64, plane_bits=plane_bits)
    for doc_id, ids in documents:
        writer.add(doc_id, ids.tobytes())
    writer.close()
    file = io.BytesIO(out.data)
    file.size = lambda: len(out.data)
    reader = id_planes.PlaneReader(file)
    read = [(doc_id, ids.tolist()) for doc_id, ids in reader.documents()]
    assert read == [(doc_id, ids.tolist()) for doc_id, ids in documents]
    together = np.concatenate([ids for _, ids in documents])
    if reader.n_blocks > 1:
        assert reader.block(1).tolist() == together[64:128].tolist()


def test_id_planes_hold_all_documents_in_order(spark, scratch):
    files = id_planes.write_id_planes(odd_documents(spark), BYTES, scratch, end_id=2, block_ids=512, file_ids=3000)
    found = sorted(id_planes.read_id_planes(files).drop("ids").collect(), key=lambda r: r["start"])
    start = 0
    for row, (doc_id, text, *_) in zip(found, sorted(odd_rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = np.array([*whole_ids(text), 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert files.count() > 1
    assert id_planes.read_id_planes(id_planes.write_id_planes(no_documents(spark), BYTES, scratch)).count() == 0


def test_cached_counts_encode_only_what_is_new(spark, scratch):
    cache = f"{scratch}/counts"
    expected = Counter((r[0], len((r[1] or "").encode()), encoder(PIECES)._whole(r[1] or "")) for r in odd_rows())
    counted = token_cache.count_tokens(odd_documents(spark).where("doc_id < 20"), PIECES, cache)
    assert counted.count() == 21
    for _ in range(2):
        counts = token_cache.count_tokens(odd_documents(spark), PIECES, cache)
        assert Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in counts.collect()) == expected
        assert spark.read.parquet(cache).count() == len({r[1] or "" for r in odd_rows()})
    assert token_cache.count_tokens(no_documents(spark), PIECES, cache).count() == 0


def test_packed_pieces_rebuild_every_document(spark):
    pieces = packing.document_pieces(odd_documents(spark), BYTES, end_id=0, window=64, with_ids=True)
    packed = packing.pack_pieces(pieces, window=64)
    rows = packed.collect()
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.assemble_sequences(packed).collect()}
    assert sorted(sequences) == list(range(len(sequences))) and max(map(len, sequences.values())) <= 64
    assert sum(map(len, sequences.values())) == sum(r["length"] for r in rows)
    for r in rows:
        ids = sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert zlib.crc32(ids.tobytes()) == r["ids_crc32"]
    # The pieces of every document, by their places, are its ids as the tokenizer gives them.
    wanted = Counter()
    for doc_id, text, *_ in odd_rows():
        ids = np.array([*whole_ids(text), 0], "<u4")
        wanted[doc_id, len(ids), ids.tobytes()] += 1
    pieces_of = defaultdict(list)
    for r in rows:
        pieces_of[r["doc_id"], r["doc_tokens"], r["start"]].append(sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]].tobytes())
    rebuilt = Counter()
    for (doc_id, n, start), first in pieces_of.items():
        for piece in first if start == 0 else []:
            ids = piece
            while len(ids) < 4 * n:
                ids += pieces_of[doc_id, n, len(ids) // 4][0]
            rebuilt[doc_id, n, ids] += 1
    assert {k: v for k, v in rebuilt.items() if k[0] is not None} == {k: v for k, v in wanted.items() if k[0] is not None}
    by_document = Counter()
    for r in rows:
        by_document[r["doc_id"]] += r["length"]
    lengths = Counter()
    for doc_id, text, *_ in odd_rows():
        lengths[doc_id] += len(whole_ids(text)) + 1
    assert by_document == lengths
    assert packing.pack_pieces(packing.document_pieces(no_documents(spark), BYTES)).count() == 0


@pytest.mark.parametrize("common", [0, 40_000])
def test_histogram_plan_uses_every_piece_once(common):
    rng = np.random.default_rng(1)
    histogram = np.bincount(rng.integers(1, 257, 50_000), minlength=257)
    histogram[200] += common
    plan = packing.pack_histogram(histogram, 256)
    used = np.zeros(257, np.int64)
    for repeats, lengths in plan:
        assert sum(lengths) <= 256
        np.add.at(used, lengths, repeats)
    assert (used == histogram).all()
    if not common:
        padding = sum(repeats * (256 - sum(lengths)) for repeats, lengths in plan)
        assert padding < 0.01 * (histogram * np.arange(257)).sum()
