"""Each operator on small rows against a plain version of its rule. The texts are
made up for the tests; personal data and keys in them belong to nobody."""

import base64
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from comtam.llm import (
    byte_bpe,
    chat,
    decontamination,
    jaccard_join,
    language_id,
    language_model,
    pseudonyms,
    token_files,
    top_k,
    warc,
)
from tests.conftest import rows_of

DOCUMENTS = "doc_id long, text string, lang string, id long, component_id string, score string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def shingles(text):
    w = words(text)
    return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


@pytest.fixture(scope="module")
def texts():
    """Near copies, exact copies, a shared passage and odd texts."""
    rnd = random.Random(5)
    made = lambda n: [rnd.choice("the of and river stone walks quiet green lamp over under seven".split()) + str(rnd.randint(0, 30)) for _ in range(n)]
    base, shared, rows = made(120), made(60), []
    for _ in range(40):
        copy = list(base)
        for _ in range(rnd.randint(0, 5)):
            copy[rnd.randrange(len(copy))] = "changed" + str(rnd.random())
        rows.append(" ".join(copy))
    rows += [" ".join(made(30) + shared + made(30)) for _ in range(20)]
    rows += [None, "", " \n ", "one", "One", "a b c", "!?", " ".join(made(30_000)), "x" * 50_000, rows[0], rows[0].upper(), "Ünï\x00code 漢字\n\n text"]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, None, 1, "x", "y") for k, t in texts]
    return spark.createDataFrame([*rows, rows[3], (None, texts[0][1], None, None, None, None)], DOCUMENTS).repartition(3)


def components(texts):
    sets = {k: shingles(t) for k, t in texts}
    of = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((of[a], of[b]))
                of = {k: low if v == high else v for k, v in of.items()}
    return {(k, len(sets[k]), of[k]) for k in sets}


def test_near_duplicates_are_all_links(documents, texts):
    found = rows_of(jaccard_join.near_duplicates(documents))
    assert len(found) == len(texts) + 2
    assert {r for r in found if r[0] is not None} == components(texts)
    assert [r[2] for r in found if r[0] is None] == [None]
    kept = jaccard_join.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r[2] for r in components(texts)} | {None}


def test_links_between_groups_of_copies_are_found(spark):
    """Two versions of a text just similar enough, each with a shortened copy."""
    rnd = random.Random(3)
    rows = []
    for k in range(24):
        one = [f"w{k}x{n}" for n in range(1004)]
        two = [*one[:430], *(f"v{k}x{n}" for n in range(125)), *one[555:]]
        cut = rnd.randint(120, 230)
        made = [one, one[cut:], two, two[:-cut]]
        rnd.shuffle(made)
        rows += [" ".join(x) for x in made]
    texts = list(enumerate(rows))
    assert set(rows_of(jaccard_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")))) == components(texts)


def test_list_search_counts_occurrences():
    rnd = random.Random(1)
    for _ in range(200):
        lists = [np.array(sorted(rnd.sample(range(60), rnd.choice([1, 2, 3, 40])))) for _ in range(rnd.randint(1, 9))]
        needed = rnd.randint(1, len(lists))
        assert jaccard_join.search_lists(lists, needed) == [k for k, n in sorted(Counter(x for v in lists for x in v.tolist()).items()) if n >= needed]


def test_list_search_costs_less_than_a_heap_sort():
    rnd = np.random.default_rng(5)
    lists = [np.unique(rnd.integers(0, 1 << 40, 50_000)) for _ in range(30)]

    def seconds(call):
        took = []
        for _ in range(3):
            start = time.perf_counter()
            call()
            took.append(time.perf_counter() - start)
        return min(took)

    assert seconds(lambda: jaccard_join.search_lists(lists, 3)) < seconds(lambda: np.sort(np.concatenate(lists), kind="heapsort"))


def test_search_of_lists_cut_into_batches(spark):
    """The lists of one document may come in several Arrow batches."""
    partner = lambda k: [1000 + k, 2000 + k % 2, k]
    rows = [(q, 40, q, 0, 0, [*partner(q), 77], [40] * 4, [*partner(q), 77]) for q in range(9) for _ in range(7)]
    queries = spark.createDataFrame(rows, "query long, size long, own long, skipped long, part long, ids array<long>, sizes array<long>, groups array<long>")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = rows_of(jaccard_join._search(queries))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == sorted(((q, p) for q in range(9) for p in (1000 + q, 2000 + q % 2, 77)), key=repr)


def test_empty_tables(spark, documents):
    none = documents.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    ranks = byte_bpe.ranks_of()
    for df in (
        jaccard_join.near_duplicates(none), language_id.identify(none), decontamination.find_items(none, items), decontamination.find_items(documents, items),
        pseudonyms.pseudonymize(none, "k"), byte_bpe.token_digests(none, ranks), language_model.score_texts(none, none["doc_id"] > 0),
        top_k.top_k(spark.createDataFrame([], "id long, vector array<long>"), spark.createDataFrame([], "id long")),
    ):
        assert df.count() == 0


def test_languages(spark, documents):
    said = {"en": "the cat and the dog walked with the children", "de": "der hund und die katze gehen mit den kindern", "fr": "le chien et les chats vont avec les enfants", "es": "el perro y los gatos van con los niños"}
    rnd = random.Random(2)
    mixed = lambda lang: " ".join(rnd.choices(said[lang].split(), k=25))
    learned = spark.createDataFrame([(mixed(lang), lang) for lang in said for _ in range(20)], "text string, lang string")
    model = language_id.fit_languages(learned)
    fresh = spark.createDataFrame([(mixed(lang), lang, "old") for lang in said for _ in range(10)] + [(None, "und", ""), ("12 !", "und", "")], "text string, lang string, score string")
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in language_id.predict_languages(fresh, model).collect())
    assert {r.lang_pred for r in language_id.identify(documents).collect()} == {"und"}


def test_languages_of_repeated_texts(spark):
    """Most labelled texts are copies of one text for each language."""
    said = {"en": "the cat and the dog walked with the children", "de": "der hund und die katze gehen mit den kindern"}
    copies = spark.range(5000).selectExpr("cast(id as int) as n")
    learned = None
    for lang, text in said.items():
        rows = copies.selectExpr(f"'{text}' as text", f"'{lang}' as lang")
        learned = rows if learned is None else learned.unionByName(rows)
    asked = spark.createDataFrame([(text, lang) for lang, text in said.items()], "text string, lang string")
    assert all(r.lang == r.lang_pred for r in language_id.predict_languages(asked, language_id.fit_languages(learned)).collect())


def test_language_fits_are_small_jobs(spark):
    """Each pass of a fit reads one partition, however many the shuffles have."""
    said = {"en": "the cat and the dog walked with the children", "de": "der hund und die katze gehen mit den kindern"}
    learned = spark.createDataFrame([(f"{text} {k}", lang) for lang, text in said.items() for k in range(30)], "text string, lang string")
    settings = {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    tracker = spark.sparkContext.statusTracker()
    earlier = set(tracker.getJobIdsForGroup(None))
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        language_id.fit_languages(learned)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    stages = [tracker.getStageInfo(s) for job in set(tracker.getJobIdsForGroup(None)) - earlier for s in tracker.getJobInfo(job).stageIds]
    passes = [s.numTasks for s in stages if s and s.name.startswith("treeAggregate")]
    assert passes and set(passes) == {1}


def test_benchmark_items_in_long_documents(spark):
    rnd = random.Random(3)
    made = lambda n: [f"w{rnd.randint(0, 10**6)}" for _ in range(n)]
    items = [made(n) for n in (5, 12, 20, 33, 60)]
    rows = [(k, " ".join(made(3000) + item + made(2000))) for k, item in enumerate(items)]
    rows += [(10, "### ".join(x.upper() for x in items[2])), (11, " ".join(items[3][:15])), (12, " ".join(made(500))), (13, None), (None, " ".join(items[1]))]
    found = decontamination.find_items(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([*((k, " ".join(x)) for k, x in enumerate(items)), (7, None), (8, "")], "item_id long, text string"))
    assert rows_of(found) == sorted([(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (4, 4, 1.0), (10, 2, 1.0)], key=repr)


@pytest.mark.parametrize("split", ["64", "900", "128m"])
def test_archives_read_back_in_any_split(spark, tmp_path, split):
    rnd = random.Random(4)
    pages = [(k, "http://a b", "".join(rnd.choices("abc<>é\n", k=rnd.randint(0, 900)))) for k in range(30)]
    pages += [(31, None, None), (32, "u", "y" * 100), (30, "u", "y" * 100), (33, "u", "z" * 99), (34, "u", "z" * 99), (None, "u", "y" * 100)]
    records = warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    warc.write_archives(records.coalesce(1), str(tmp_path / "a"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = warc.read_archives(spark, str(tmp_path / "a")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    sizes = lambda html: (len((html or "").encode()), hashlib.sha256((html or "").encode()).hexdigest())
    assert sorted((r.record_id, r.payload_bytes, r.digest) for r in found) == sorted((f"urn:page:{'' if k is None else k}", *sizes(h)) for k, _, h in pages)
    assert [(r.record_id, r.refers_to) for r in found if r.type == "revisit"] == [("urn:page:32", "urn:page:30")]


def test_false_starts_inside_a_record_are_joined_again(spark, tmp_path):
    stored = zlib.compressobj(0, zlib.DEFLATED, 31)
    body = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <r>\r\nContent-Length: 90\r\n\r\n" + (warc.MAGIC * 30) + b"\r\n\r\n"
    (tmp_path / "x.warc.gz.part").write_bytes((stored.compress(body) + stored.flush()) + warc.gzip_member(body))
    for split in ("40", "100", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            assert [bytes(r.payload) for r in warc.read_archives(spark, str(tmp_path)).collect()] == [warc.MAGIC * 30] * 2
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")


def test_text_scores(documents, texts):
    held = documents["doc_id"] % 3 == 0
    rows = [(r.doc_id, words(r.text) + [None]) for r in documents.collect()]
    count = Counter(w for k, t in rows if k is None or k % 3 for w in t)
    found = language_model.score_texts(documents, held).collect()
    want = [(k, len(t), sum(count[w] > 0 for w in t), sum(np.log10((count[w] + 1) / (sum(count.values()) + len(count) + 1)) for w in t)) for k, t in rows]
    key = lambda r: (r[0] is None, r[0])
    for a, b in zip(sorted(want, key=key), sorted(((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in found), key=key), strict=True):
        assert a[:3] == b[:3]
        assert a[3] == pytest.approx(b[3])
    assert all(r.score < 0 and r.train_tokens == sum(count.values()) for r in found)


def test_letter_model_is_a_distribution(spark):
    learned = [("the cat sat on the mat " * 5, False), ("a cat and a hat", False)]
    asked = [("the ca" + chr(c), True) for c in range(33, 127) if not 65 <= c < 91]
    df = spark.createDataFrame([(k, *r) for k, r in enumerate(learned + asked)], "doc_id long, text string, held boolean")
    assert sum(10**r.score for r in language_model.score_texts(df, df["held"]).collect() if r.held_out) <= 1


def test_rare_letters_count_in_a_large_table(spark):
    """One text among five million letters of others is learned like any other."""
    often, rare, times = "the cat sat on the mat " * 100, "quiz vex", 2200
    seen, order = Counter(), language_model.ORDER
    marked = lambda text: "\0" * (order - 2) + "\n" + " ".join(text.split()) + "\n"
    for text, n in ((often, times), (rare, 1)):
        m = marked(text)
        for k in range(order - 1, len(m)):
            for length in range(order):
                if "\0" not in m[k - length : k]:
                    seen[m[k - length : k + 1]] += n
    after = {}
    for gram, n in seen.items():
        after.setdefault(gram[:-1], []).append(n)

    def chance(context, c):
        if not context:
            return (seen[c] + 1) / (sum(after[""]) + 256)
        known = after.get(context, [])
        shorter = chance(context[1:], c)
        return (seen[context + c] + len(known) * shorter) / (sum(known) + len(known)) if known else shorter

    m = marked("quiz vex mat")
    want = sum(np.log10(chance(m[k - order + 1 : k].strip("\0"), m[k])) for k in range(order - 1, len(m)))
    df = spark.range(times).selectExpr("id AS doc_id", f"'{often}' AS text").union(spark.createDataFrame([(-1, rare), (-2, "quiz vex mat")], "doc_id long, text string"))
    found = language_model.score_texts(df, df["doc_id"] == -2).where("held_out").first()
    assert found.score == pytest.approx(want, abs=0.01)


def test_preferences(spark):
    turns = [(1, s, 0, "user", "hi") for s in ("chosen", "rejected")] + [(1, "chosen", 1, "assistant", "yes"), (1, "chosen", 1, "assistant", "yes"), (1, "rejected", 1, "assistant", None), (2, "chosen", 0, "user", "x"), (2, "rejected", 0, "user", "x"), (3, "chosen", 0, "assistant", "y"), (None, "chosen", 0, "user", "z"), (4, "other", 0, "user", "z")]
    found = {r.pair_id: r for r in chat.format_preferences(spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert set(found) == {1, 2, 3}
    assert found[1].prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert [s.text for s in found[1].chosen if s.trained] == ["yes<|im_end|>"]
    assert [s.text for s in found[1].rejected if s.trained] == ["<|im_end|>"]
    assert (found[2].prompt_turns, found[2].chosen, found[2].rejected) == (1, [], [])
    assert (found[3].prompt, found[3].rejected) == ("", []) and len(found[3].chosen) == 3


def test_pseudonyms_keep_format_and_links(spark):
    texts = ["card 4981021525375367, 4981 0215 2537 5367; 4981021525375368 fails", "from 217.75.41.129 on 1987-06-05, 05/06/1987, not 2001-02-30", "+1 (325) 555-8094 a.b@example.com password=b7db7aa4a5fcc78305", None, "", "nothing 1.2.3.4.5"]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_replaced string")
    one, again, other = ([r.text for r in pseudonyms.pseudonymize(df, key).orderBy("doc_id").collect()] for key in ("k", "k", "l"))
    assert one == again != other and one[3:] == texts[3:]
    cards = re.findall(r"\d{4} ?\d{4} ?\d{4} ?\d{4}", one[0])
    assert cards[0] == cards[1].replace(" ", "") != "4981021525375367" and cards[2] == "4981021525375368"
    assert "2001-02-30" in one[1] and not any(x in " ".join(one[1:3]) for x in ("217.75.41.129", "1987", "555-8094", "a.b@", "b7db7a"))


def test_digit_permutation_is_one_to_one(spark):
    df = spark.range(1000).selectExpr("lpad(cast(id as string), 3, '0') d")
    assert df.select(pseudonyms.permute_digits(df["d"], "k", "t")).distinct().count() == 1000


def test_top_k_with_ties(spark):
    rnd = random.Random(6)
    rows = [(k, [rnd.randint(-3, 3) for _ in range(6)]) for k in range(200)] + [(k, [2] * 6) for k in range(200, 260)] + [(300, None), (301, [1, None]), (None, [1] * 6), (302, [5, 5])]
    found = top_k.top_k(spark.createDataFrame(rows, "id long, vector array<long>"), spark.createDataFrame([(0,), (7,), (210,), (300,), (302,)], "id long"), 4)
    whole = {k: v for k, v in rows if k is not None and v and len(v) == 6}
    want = []
    for q in (0, 7, 210):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), k) for k, v in whole.items() if k != q)[:4]
        want += [(q, place + 1, k, -s) for place, (s, k) in enumerate(best)]
    assert rows_of(found) == sorted(want, key=repr)


def test_byte_pairs_as_the_library(documents, texts):
    import tiktoken

    ranks = byte_bpe.ranks_of()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    rnd = random.Random(7)
    encoder = byte_bpe.text_encoder(ranks)
    for text in ["".join(rnd.choices(" \n\tab1'.é s,", k=rnd.randint(0, 60))) for _ in range(1000)] + ["ab" * 900, "a   b  \n c"]:
        ids = encoder.encode([text])[0]
        assert ids.tolist() == library.encode_ordinary(text)
        assert encoder.pairs.decode(ids).decode() == text
    found = {r.doc_id: r for r in byte_bpe.encode_texts(documents, ranks).collect()}
    assert all(found[k].ids == library.encode_ordinary(t or "") for k, t in texts)


def test_encoders_go_with_their_job(spark, documents):
    """Workers don't keep an encoder, with all it remembers, beyond the job that needs it."""

    def held(batches):
        import gc

        gc.collect()
        count = sum(type(x).__name__ == "TextEncoder" for x in gc.get_objects())
        for batch in batches:
            yield pa.record_batch({"encoders": pa.array([count] * batch.num_rows, pa.int64())})

    assert byte_bpe.encode_texts(documents, byte_bpe.ranks_of()).where("size(ids) > 0").count()
    assert {r.encoders for r in spark.range(0, 64, 1, 16).mapInArrow(held, "encoders long").collect()} == {0}


def test_token_files(spark, documents, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        token_files.write_token_files(documents, file.read(), str(tmp_path / "t"))
    found = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "t")).collect()}
    for k, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[k].n_tokens, found[k].ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_new_words_are_encoded_together():
    """A word of letters gets the ids it has alone, whatever stands beside it, in one call for all."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    with open(path, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    library, calls = encoder.tokenizer, []

    class Counted:
        def encode(self, text, **options):
            calls.append(text)
            return library.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    rnd = random.Random(8)
    plain = [" ".join("".join(rnd.choices("abcdefgéß漢", k=9)) for _ in range(50)) for _ in range(6)]
    # A Hebrew letter that becomes a letter and a mark, so that its word has two ends.
    for texts, most in ((plain, 1), (["\ufb1d abc", "it's, x1 <|endoftext|> don't."], 20)):
        calls.clear()
        assert [x.tolist() for x in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert 1 <= len(calls) <= most


def test_many_token_files_for_one_range(spark, tmp_path):
    rows = spark.createDataFrame([(i, "one two three " * (i % 4)) for i in range(40)], "doc_id long, text string").coalesce(1)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), encoding="utf-8") as file:
        token_files.write_token_files(rows, file.read(), str(tmp_path / "t"), shard_tokens=20, file_shards=2)
    found = token_files.read_token_files(spark, str(tmp_path / "t"))
    parts = [name.name.split("-")[1] for name in (tmp_path / "t").glob("part-*")]
    assert len(parts) > len(set(parts))
    start = 0
    for row in token_files.with_starts(found).orderBy("doc_id").collect():
        assert (row.start, row.n_tokens) == (start, 3 * (row.doc_id % 4) + 1)
        start += row.n_tokens
    assert start == 40 + 3 * 60


def test_items_with_a_common_phrase(spark):
    """Items that share a long phrase: a document holds only the one it contains whole."""
    phrase = " ".join(f"shared{i}" for i in range(12))
    own = [" ".join(f"item{k}word{i}" for i in range(20)) for k in range(30)]
    items = spark.createDataFrame([(k, f"{phrase} {text}") for k, text in enumerate(own)], "item_id long, text string")
    documents = spark.createDataFrame(
        [(k, f"before it {phrase} {own[k]} and after") for k in range(5)] + [(9, f"only {phrase} here"), (10, None), (11, "")], "doc_id long, text string")
    found = decontamination.find_items(documents, items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(k, k, 1.0) for k in range(5)]


def test_wavelet_queries():
    ids = np.random.default_rng(0).integers(0, 300, 70_000).astype(np.uint32)
    shard = token_files.TokenShard(token_files.TokenShard.pack(np.array([4, 9]), np.array([1, 69_999]), ids))
    assert (shard.ids() == ids).all()
    where = np.flatnonzero(ids == ids[40_000])
    token = int(ids[40_000])
    assert shard.token(40_000) == token and shard.count(token) == len(where) and shard.count(token, 40_000) == (where < 40_000).sum()
    assert [shard.find(token, k) for k in (0, 5, len(where) - 1)] == where[[0, 5, -1]].tolist()
