"""The alignment against a plain version, on texts the test makes up."""

import hashlib
import os
import random
from collections import Counter

import pytest

from landfall.llm import token_alignment
from landfall.llm.tokenizer_files import read_tokenizer

WORDS = ["the", "interpretation", "don't", "naïve", "日本語", "🙂", "<|endoftext|>", "</s>", "3.14159", "\n\n", "\t", "  ", "Zürich", "qwxzk"]


def made_up_texts():
    rng = random.Random(3)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 40))) for _ in range(40)]
    return [None, "", " ", "x", "a▁b", "\x00", *texts, texts[0], "y" * 5000, " ".join(WORDS * 300)]


def plain_alignment(texts, a_model, b_model):
    a_bytes = {i: t for t, i in token_alignment.byte_level_tokens(a_model.content.value).items()}
    a_library, b_library = a_model.load(), b_model.load()
    a_library.encode_special_tokens = True
    found = []
    for text in texts:
        want = b" " + (text or "").encode()
        a = a_library.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_library.encode(text) if text else []
        spans = []
        for ids, as_bytes in ((a, a_bytes.get), (b, lambda i: bytes([int(b_library.id_to_piece(i)[1:-1], 16)]) if b_library.is_byte(i) else b_library.id_to_piece(i).replace("▁", " ").encode())):
            at, own = 0, []
            for i in ids:
                own.append((at, at + len(as_bytes(i)), i))
                at = own[-1][1]
            spans.append(own if b"".join(map(as_bytes, ids)) == want else None)
        a, b = spans if all(spans) else ([], [])
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups, links, first = [], [], 0
        for cut in cuts:
            inside = [[t for t in side if first <= t[0] < cut] for side in (a, b)]
            groups.append("|".join(",".join(str(i) for *_, i in side) for side in inside))
            links += [(x[2], y[2]) for x in inside[0] for y in inside[1] if x[0] < y[1] and y[0] < x[1]]
            first = cut
        found.append((len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, links in found
    ]


@pytest.mark.parametrize("block_chars", [token_alignment.BLOCK_CHARS, 300])
def test_alignment_equals_the_plain_one(spark, block_chars):
    a, b = (read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], f)) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    texts = made_up_texts()
    docs = spark.createDataFrame([(i or None, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, block int, pair string")
    got = token_alignment.align_documents(docs, a, b, block_chars).collect()
    assert [tuple(r)[1:] for r in sorted(got, key=lambda r: r.doc_id or 0)] == plain_alignment(texts, a, b)
    assert token_alignment.align_documents(docs.limit(0), a, b).count() == 0


def test_both_encoders_of_a_byte_level_file_agree(spark):
    a, b = (read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], f)) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    pair, library = token_alignment.TokenizerPair(a, b), a.load()
    library.encode_special_tokens = True
    texts = [f" a{chr(c)}b 1{chr(c)}2 {chr(c)} {chr(c)}{chr(c)}  !{chr(c)}" for c in range(0, 0x20000, 7) if not 0xD800 <= c < 0xE000]
    for text in texts:
        assert pair._a.encode_ordinary(text) == library.encode(text, add_special_tokens=False).ids
