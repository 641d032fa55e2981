"""Token operators against the public tokenizer libraries."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from inspectra.llm.encoding import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks
from inspectra.llm.packing import best_fit, pack_sequences, place, token_pieces
from inspectra.llm.token_counts import token_counts


def ordered(rows):
    return sorted(rows, key=str)


def test_counts_equal_the_library(spark, odd_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rnd = random.Random(1)
    mixed = ["".join(rnd.choices("ab cs'tlrevemd \n\t 1²é🙂　\xa0.-<|>", k=rnd.randint(0, 40))) for _ in range(500)]
    extra = spark.createDataFrame([(100 + k, t) for k, t in enumerate([*mixed, "a <|endoftext|> b<|endoftext|>"])], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(extra)
    want = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()]
    assert ordered((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts(docs, path).collect()) == ordered(want)


def test_chunked_encoding_equals_the_library_and_decodes(odd_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    want = [(r.doc_id, library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in odd_docs.collect()]
    for chunk_bytes in (700, 1 << 16):
        found = decode_ids(encode_texts(odd_docs, path, chunk_bytes, overlap=64), path).collect()
        assert ordered((r.doc_id, r.ids, bytes(r.decoded)) for r in found) == ordered(want)


def test_packing_is_whole_and_tight(odd_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    pieces = token_pieces(odd_docs, path, end_id=2, limit=64)
    packed = pack_sequences(pieces, limit=64).collect()
    assert ordered((r.doc_id, r.piece, zlib.crc32(r.tokens)) for r in packed) == ordered((r.doc_id, r.piece, zlib.crc32(r.tokens)) for r in pieces.collect())
    used = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 64
    assert pack_sequences(pieces.limit(0), limit=64).count() == 0


def test_bin_completion_beats_best_fit():
    lengths = np.array([6, 6, 5, 5, 4, 4, 7, 3, 10, 3, 3, 4])
    sequence, _ = place(lengths, 10, 1000)
    assert len(set(sequence)) == 6
    assert np.bincount(sequence, lengths).max() <= 10


def test_bin_completion_improves_large_groups():
    lengths = np.repeat([522, 276, 266, 236], [5000, 5000, 5000, 10000])
    sequence, _ = place(lengths, 1024, 1000)
    assert np.bincount(sequence, lengths).max() <= 1024
    assert len(set(sequence)) <= 7600 < 9000 < len(best_fit(Counter(lengths.tolist()), 1024))
