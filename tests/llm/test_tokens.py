"""Token ids, packing and token files: against the tokenizer itself, by exact round trips and by lower bounds."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest import ODD_ROWS
from telcolake.llm.packing import fix_dominating_sets, packed, plan_places, token_pieces
from telcolake.llm.token_files import Codebook, code_lengths, read_token_files, write_token_files
from telcolake.llm.tokens import PieceTokenizer

TEXTS = ["a  b\n c", "x.\n  y <|endoftext|> z", "", "  ", "Don't stop, it's 12,5 $%& é. É…. À la b", "  x  y", "ÀB İx ΣΑΣ. ab", "\x00 nul"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    texts = TEXTS + [r[1] or "" for r in ODD_ROWS]
    own, library = PieceTokenizer(path), Tokenizer.from_file(path)
    for _ in range(2):
        assert [x.tolist() for x in own.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def _check_places(counts, capacity):
    rest = dict(counts)
    filled: dict = {}
    for length, first, end, sequence, each, offset in plan_places(counts, capacity):
        rest[length] -= end - first
        for i in range(end - first):
            filled.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
    assert not any(rest.values())
    for pieces in filled.values():
        pieces.sort()
        assert pieces[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
        assert sum(pieces[-1]) <= capacity
    return len(filled)


def test_plans_are_gapless_and_near_the_lower_bound():
    rng = random.Random(3)
    for capacity in (10, 64, 2048):
        for _ in range(15):
            counts = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(rng.randint(1, 60))}
            used = _check_places(counts, capacity)
            assert used >= -(-sum(k * n for k, n in counts.items()) // capacity)
    assert _check_places({7: 3, 3: 3, 5: 4}, 10) == 5


def test_fixing_sets_never_costs_a_sequence():
    """Against the least number of sequences, found by trying everything."""
    def least(pieces, room=()):
        if not pieces:
            return len(room)
        first, rest = pieces[0], pieces[1:]
        options = {r for r in room if r >= first}
        best = least(rest, (*room, 12 - first))
        for r in options:
            left = list(room)
            left[left.index(r)] -= first
            best = min(best, least(rest, tuple(left)))
        return best

    rng = random.Random(8)
    for _ in range(40):
        pieces = sorted((rng.randint(2, 11) for _ in range(7)), reverse=True)
        counts = {x: pieces.count(x) for x in pieces}
        fixed = sum(times for _, times in fix_dominating_sets(counts, 12))
        rest = sorted((x for x, n in counts.items() for _ in range(n)), reverse=True)
        assert fixed + least(rest) == least(pieces)


def test_packed_documents_hold_every_id(odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = packed(token_pieces(odd_docs, path, 256), 256).collect()
    library = Tokenizer.from_file(path)
    expected = sorted(library.encode(t or "", add_special_tokens=False).ids + [0] for _, t, *_ in ODD_ROWS)
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)
    assert sum(r["length"] for r in rows) == sum(map(len, expected))
    filled: dict = {}
    for r in rows:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in map(sorted, filled.values()):  # gapless from 0, within the capacity
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    whole = sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in rows if r["length"] < 256 and r["start"] == 0)
    assert whole == [x for x in expected if len(x) < 256]
    assert packed(token_pieces(no_docs, path)).count() == 0


def test_code_lengths_are_limited_and_best():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert sorted(code_lengths(counts, 20).tolist()) == [1, 2, 3, 4, 5, 6, 7, 7]
    short = code_lengths(counts, 4)
    assert short.max() == 4 and sum(2.0 ** -short) == 1 and (short * counts).sum() == 135


def test_codes_round_trip():
    rng = np.random.default_rng(1)
    ids = np.unique(rng.zipf(1.3, 5000) % 50_000)
    book = Codebook(ids, code_lengths(rng.integers(1, 10_000, len(ids))))
    blocks = [rng.choice(ids, n) for n in (1, 255, 256, 257, 3000)]
    coded = [book.encode(b) for b in blocks]
    found = book.decode([c[0] for c in coded], [c[1] for c in coded], np.array([len(b) for b in blocks]))
    assert all((a == b).all() for a, b in zip(blocks, found))


def test_token_files_round_trip(spark, odd_docs, no_docs, scratch, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    write_token_files(odd_docs, path, scratch + "/files")
    library = Tokenizer.from_file(path)
    expected = sorted((str(d), library.encode(t or "", add_special_tokens=False).ids + [0]) for d, t, *_ in ODD_ROWS)
    assert sorted((str(r["doc_id"]), list(r["ids"])) for r in read_token_files(spark, scratch + "/files").collect()) == expected
    write_token_files(no_docs, path, scratch + "/none")
    assert read_token_files(spark, scratch + "/none").count() == 0
