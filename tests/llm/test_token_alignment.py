"""Token alignment against an alignment of whole texts, one by one."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotprice.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(texts):
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    symbols = {s: b for b, s in enumerate(token_alignment._byte_symbols())}

    def spans(tokens):
        at, result = 0, []
        for i, raw in tokens:
            result.append((i, at, at + len(raw)))
            at += len(raw)
        return result

    rows, counts = [], Counter()
    for text in texts:
        groups, links = [], []
        if text:
            a = [(i, bytes(symbols[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
                 for i in second.encode(text) for p in [second.id_to_piece(i)]]
            if all(b"".join(raw for _, raw in t) == (" " + text).encode() for t in (a, b)):
                a, b = spans(a), spans(b)
                cuts = sorted({e for *_, e in a} & {e for *_, e in b})
                for low, high in zip([0, *cuts], cuts):
                    inside = [[t for t in side if low <= t[1] < high] for side in (a, b)]
                    groups.append("|".join(",".join(str(t[0]) for t in side) for side in inside))
                    links += [(x[0], y[0]) for x in inside[0] for y in inside[1] if x[1] < y[2] and y[1] < x[2]]
        else:
            a = b = []
        used = (len(a), len(b)) if groups else (0, 0)
        rows.append((*used, len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
        counts.update(links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, n, len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links), sha)
            for n_a, n_b, n, links, sha in rows]


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 20])
def test_alignment_equals_whole_texts(documents, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    # Made-up texts with odd white space and the strings of special tokens.
    texts = ["The quick brown fox isn't unbelievably quick.", None, "", " ", "  two  spaces  ", "line\n\n  next\tline \n", "café nbsp  x  y",
             "日本語のテキスト。 第二　文", "<|endoftext|> and <s> </s> <0x41>", "a▁b", "good words ▁ bad", "x" * 3000, "tail\n", " tail", "tail",
             "👩‍👩‍👧 é ½²", "zero\x00byte", "The quick brown fox", "it's 'll 123456 !!!???", "end ", "–  dash", "“ quoted ”  twice"] + ["the fox"] * 9
    found = {r.doc_id: r for r in token_alignment.align_tokens(documents(texts).repartition(3), *FILES).collect()}
    for k, expected in enumerate(brute_force(texts)):
        row = found[k]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups_sha256) == expected, texts[k]


def test_alignment_of_an_empty_table(documents):
    assert token_alignment.align_tokens(documents(["x"]).where("false"), *FILES).collect() == []
