"""Token alignment against a version that looks at every byte, on texts made up for the test."""

from __future__ import annotations

import os
import random
import sys
from collections import Counter

import pytest

from scriptorium.llm import alignment, tokens


def _files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _texts():
    rng = random.Random(4)
    words = ["the", "unbelievable", "Straßenbahn", "cat's", "e=mc²", "漢字", "🙂", "tokenization", "3.14159", "</s>", "<|endoftext|>", "▁", "don't", "\n\n", "\t", "  "]
    return [None, "", " ", "a", "same text", "same text", "x" * 5_000, " " * 3_000 + "end", "a\u0000b", "ends with spaces   ", *[
        rng.choice([" ", ""]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]]


def _plain(texts):
    """Tokens, groups and links of each text by the token that owns each byte."""
    import sentencepiece
    from tokenizers import Tokenizer
    byte_file, piece_file = _files()
    bpe, pieces = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    bpe.encode_special_tokens = True
    entry = {k: token for token, k in tokens.read_vocabulary(byte_file).ranks.items()}
    out = []
    for text in texts:
        a, b, whole = [], [], (" " + (text or "")).encode()
        if text:
            a = [(k, entry[k]) for k in bpe.encode(" " + text, add_special_tokens=False).ids]
            b = [(k, bytes([int(p[3:5], 16)]) if pieces.is_byte(k) else p.replace("▁", " ").encode()) for k in pieces.encode(text) for p in [pieces.id_to_piece(k)]]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            out.append(([], [], [], []))
            continue
        owner_a, owner_b = ([n for n, (_, t) in enumerate(side) for _ in t] for side in (a, b))
        groups, begin = [], (0, 0)
        for at in range(1, len(whole) + 1):
            if at == len(whole) or (owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]):
                end = owner_a[at - 1] + 1, owner_b[at - 1] + 1
                groups.append("|".join(",".join(str(k) for k, _ in side[i:j]) for side, i, j in zip((a, b), begin, end, strict=True)))
                begin = end
        out.append((a, b, groups, [(a[i][0], b[j][0]) for i, j in sorted(set(zip(owner_a, owner_b, strict=True)))]))
    return out


@pytest.mark.parametrize("broadcast", [10**6, 0])
def test_alignment_equals_a_plain_version(spark, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    texts = _texts()
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_a int")
    aligned = alignment.align_tokens(docs, *_files())
    got = {r["doc_id"]: r for r in alignment.weigh_links(aligned).collect()}
    want = _plain(texts)
    counts = Counter(pair for *_, links in want for pair in set(links))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    for k, (a, b, groups, links) in enumerate(want):
        assert got[k]["groups"] == ";".join(groups)
        assert [got[k][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] == [
            len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links)]


def test_aligning_takes_no_python_calls_for_each_new_word():
    byte_file, piece_file = _files()
    with open(piece_file, "rb") as f:
        align = alignment.Aligner(tokens.read_vocabulary(byte_file), f.read())
    rng, calls = random.Random(6), []
    align(["warm up"])
    for n in (100, 10_000):  # made-up words, hardly any of them twice
        text = " ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(n))
        seen = Counter()
        sys.setprofile(lambda frame, event, arg, seen=seen: seen.update([event]))
        try:
            align([text])
        finally:
            sys.setprofile(None)
        calls.append(seen["call"])
    assert calls[1] < calls[0] + 100


def test_alignment_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.weigh_links(alignment.align_tokens(docs, *_files())).count() == 0


def test_special_tokens_and_long_runs_of_white_space():
    from tokenizers import Tokenizer
    file = _files()[0]
    tokenizer = Tokenizer.from_file(file)
    texts = ["a <|endoftext|> b", "<|endoftext|>", " " * 2_000 + "<|endoftext|> x", "a" + " \n" * 3_000 + "b", "a" + "\n" * 5_000, "　" * 1_500 + " b"]
    for special in (True, False):
        tokenizer.encode_special_tokens = not special
        encode = tokens.Encoder(tokens.read_vocabulary(file), special)
        assert [encode(t).tolist() for t in texts] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(encode(" " * 1_000_000)) == 1_000_000
