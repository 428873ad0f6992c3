"""Token alignment against a plain version that compares every two tokens. The
texts are made up for the test."""

import hashlib
import os
from collections import Counter

import pytest

from comtam.llm import token_alignment
from tests.conftest import rows_of

TEXTS = [
    "The quiet river walks over seven stones.", "The quiet river walks over seven stones.", "Ünïcode 漢字 🙂 tëxt", "a", " ", "  two  spaces  ", "line\nends\r\n\tand tabs",
    "", None, "<|endoftext|> is text </s> here <0x41>", "▁ under", "zero\x00byte", "x" * 3000, "don't stop-me now, it's 12,345.67!", "the the the the", "ﬁne ligature", "word " * 4000,
]


@pytest.fixture(scope="module")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def compared(texts, vocabularies):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(vocabularies, "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in plain)}
    documents = []
    for text in texts:
        ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
        spelled = [
            [bytes(byte_of[c] for c in a.id_to_token(x)) for x in ids[0]],
            [bytes([int(b.id_to_piece(x)[3:5], 16)]) if b.is_byte(x) else b.id_to_piece(x).replace("▁", " ").encode() for x in ids[1]],
        ]
        if not text or any(b"".join(s) != b" " + text.encode() for s in spelled):
            documents.append(([], [], []))
            continue
        spans = []
        for own, tokens in zip(ids, spelled, strict=True):
            ends = [sum(map(len, tokens[: k + 1])) for k in range(len(tokens))] if len(tokens) < 200 else []
            if not ends:
                total = 0
                for t in tokens:
                    total += len(t)
                    ends.append(total)
            spans.append([(x, e - len(t), e) for x, t, e in zip(own, tokens, ends, strict=True)])
        links, first = [], 0
        for x, s, e in spans[0]:
            while spans[1][first][2] <= s:
                first += 1
            k = first
            while k < len(spans[1]) and spans[1][k][1] < e:
                links.append((x, spans[1][k][0]))
                k += 1
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups, at = [], [0, 0]
        for end in ends:
            sides = []
            for side in (0, 1):
                begin = at[side]
                while at[side] < len(spans[side]) and spans[side][at[side]][2] <= end:
                    at[side] += 1
                sides.append(",".join(str(x[0]) for x in spans[side][begin : at[side]]))
            groups.append("|".join(sides))
        documents.append((spans, links, groups))
    count = Counter(pair for _, links, _ in documents for pair in set(links))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    return [
        (len(s[0]) if s else 0, len(s[1]) if s else 0, len(g), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for s, links, g in documents
    ]


def test_alignment_is_that_of_comparing_all_tokens(spark, vocabularies, tmp_path):
    spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, pair string, n int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = rows_of(token_alignment.document_alignment(spark, str(tmp_path), vocabularies))
    assert found == sorted(((k, *r) for k, r in enumerate(compared(TEXTS, vocabularies))), key=repr)


def test_rows_without_id_and_repeated_rows_are_documents(spark, vocabularies):
    with open(os.path.join(vocabularies, token_alignment.BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(vocabularies, token_alignment.PIECE_VOCABULARY), "rb") as b:
        files = a.read(), b.read()
    rows = [(None, "some text"), (5, "some text"), (5, "some text")]
    found = token_alignment.align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string"), *files).collect()
    assert sorted((r["doc_id"] or 0) for r in found) == [0, 5, 5]
    assert {r["count_sum"] / r["n_links"] for r in found} == {3}
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
