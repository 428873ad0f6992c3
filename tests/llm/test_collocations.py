"""Collocations against plain counting. The texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from comtam.llm.collocations import collocations
from tests.conftest import rows_of

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def counted(rows, least, top):
    phrases, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                phrases[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, n in phrases.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p[k : k + size] for p, a in often.items() for size in range(2, len(p)) for k in range(len(p) - size + 1) if a >= n[p[k : k + size]]}
        scored = []
        for p, a in often.items():
            score, k = min((1000 * a * total[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, k, x[2].decode(), -x[1], x[3], x[4], total[lang], -x[0]) for k, x in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    word = lambda: rnd.choice("a of the River stone walks quiet né lamp over seven".split())
    rows = [(" ".join(word() + rnd.choice(["", "", "", ",", "\t", "\n", "!"]) for _ in range(rnd.randint(0, 60))), rnd.choice(["en", "de", None])) for _ in range(150)]
    rows += [("In the quiet river of stones we trust", "en")] * 30 + [("x " * 20_000, "de"), (None, "en"), ("", None), (" \n\t", "fr"), ("!?.", "fr"), ("word", "it"), ("漢字 the\x0btext 漢字 the text", "it")]
    return rows


@pytest.mark.parametrize(("least", "top", "room"), [(2, 50, 40), (5, 2000, 1_000_000)])
def test_collocations_are_those_of_plain_counting(spark, texts, least, top, room):
    """With little room, one frequent pair is divided over several trees."""
    documents = spark.createDataFrame([(*r, k, 7) for k, r in enumerate(texts)], "text string, lang string, n long, phrase int").repartition(5)
    assert rows_of(collocations(documents, least, top, room)) == counted(texts, least, top)


def test_no_texts_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
