"""Token alignment against a plain computation, one text and one token at a time."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from invented_text import prose
from tokenizers import Tokenizer

from fleetlens.llm.alignment import align_texts, score_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spelled_groups(text):
    """Groups of (ids of the first tokenizer, ids of the second), or none where tokens do not spell the text."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    if not text:
        return []
    wanted = b" " + text.encode()
    letters = {c: b for b, c in byte_letters().items()}
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
         for i in second.encode(text)]
    if b"".join(t for _, t in a) != wanted or b"".join(t for _, t in b) != wanted:
        return []
    groups, left, right, at, upto = [], [], [], 0, 0
    while a or b:
        if at <= upto and a:
            i, token = a.pop(0)
            left.append(i)
            at += len(token)
        else:
            i, token = b.pop(0)
            right.append(i)
            upto += len(token)
        if at == upto and left and right:
            groups.append((left, right))
            left, right = [], []
    return groups


def byte_letters():
    """The letter for each byte: itself where visible, else the next one from U+0100."""
    found, free = {}, 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            found[b] = chr(b)
        else:
            found[b], free = chr(free), free + 1
    return found


ODD = [None, "", " ", "a", "the same words", "a  b\n\n c\t", "\nline", "uses ▁ itself", "日本語の文。", "naïve café — “quoted”", "<|endoftext|> </s> <0x41>",
       "́mark", "🙂🙂", "x" * 300, "12345.678", "tokenizer alignment", "tokenizer alignment", "unbelievably"]


@pytest.mark.parametrize("frequent", [0, 3, 1 << 16])
def test_links_are_counted_over_all_texts(make_docs, frequent):
    import random

    rng = random.Random(3)
    texts = [*ODD, *(prose(rng, 40, "etaoinsh") for _ in range(10)), prose(rng, 40_000, "etaoins")]  # made up, the last one very long
    rows = [(i if i != 4 else None, t, "en", "a") for i, t in enumerate(texts)] + [(3, "a", None, None)]
    found = score_alignment(align_texts(make_docs(rows), *FILES), *FILES, frequent=frequent).collect()
    assert len(found) == len(rows)
    own = [(i, spelled_groups(t)) for i, t, *_ in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in own for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = Counter()
    for i, groups in own:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        expected[i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
                 sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links), text] += 1
    assert Counter((r.id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found) == expected


def test_an_empty_table_has_no_alignment(make_docs):
    assert score_alignment(align_texts(make_docs([]), *FILES), *FILES).count() == 0
