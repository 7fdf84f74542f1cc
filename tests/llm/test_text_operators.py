"""Operators on texts against brute force, exact round trips and the installed tokenizer libraries."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

import corpus_pipeline
from docshift.llm import byte_bpe, curriculum_mix, host_quality, minhash_join, packed_tokens, pii_spans, toxicity_cnn
from docshift.session import session_settings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n string"
WORDS = "the ring a bell of tin and rain über naïve 漢字 🙂 don't it's x1 22".split()


def made_up_text(rng, n):
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", "\n", "  ", ". "]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [made_up_text(rng, 60) for _ in range(12)]
    near = [t.replace(" bell", " dell", 1) for t in base[:6]]
    return [*base, *near, base[0], base[0].upper().lower(), None, "", "one", "a b " * 3000, "line one of many words here\n" * 9]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_prefix_encoding_equals_tiktoken(spark, docs, texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer("byte_bpe_multi_50k.tiktoken"))
    encoder = byte_bpe.TextEncoder(ranks)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.vocabulary.ranks, special_tokens={})
    want = lambda t: np.array(known.encode_ordinary(t), "<u4").tobytes()
    found = {r.doc_id: r for r in byte_bpe.encoding_digests(docs, tokenizer("byte_bpe_multi_50k.tiktoken")).collect()}
    for i, t in enumerate(texts):
        ids = want(t or "")
        assert found[i].n_tokens == len(ids) // 4
        assert found[i].ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    rng = random.Random(1)
    edited = byte_bpe.EditableText(encoder, made_up_text(rng, 40))
    for _ in range(60):
        a = rng.randint(0, len(edited.text))
        again = edited.replace(a, min(len(edited.text), a + rng.randint(0, 5)), rng.choice(["", "'s", " ", "\n", "word", "re"]))
        assert edited.encoded() == want(edited.text) and again < 12
    grown = byte_bpe.PrefixEncoder(encoder.vocabulary, b"unbelie")
    grown.append(b"vable")
    assert grown.tokens() == byte_bpe.PrefixEncoder(encoder.vocabulary, b"unbelievable").tokens()


def test_ascii_texts_have_the_same_pieces_by_the_quicker_pattern():
    rng = random.Random(3)
    parts = [*map(chr, range(128)), *[" "] * 40, *["'s", "'re", "'ll", "'S", "a", "b", "1"] * 6]
    full = regex.compile(byte_bpe.SPLIT_PATTERN)
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert byte_bpe.ASCII_PATTERN.findall(text) == full.findall(text), text


def test_encoded_ids_decode_to_the_text(docs, texts):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    back = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in back} == {i: t or "" for i, t in enumerate(texts)}


def test_quality_measures_equal_brute_force(docs, texts):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for r in host_quality.quality_report(docs).collect():
        text = texts[r.doc_id] or ""
        words = word.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if word.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_hosts_decide_on_single_failures(spark):
    clean = "some words that make up a perfectly plain line of text number {} with nothing odd in it at all here"
    odd = clean + " ### $$$ ***"
    rows = [(i, clean.format(i), "clean") for i in range(300)] + [(900, odd.format(900), "clean")]
    rows += [(1000 + i, (odd if i % 2 else clean).format(i), "odd") for i in range(300)]
    kept = {r.doc_id for r in host_quality.good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i for i, t, s in rows if s == "clean" or "#" not in t}


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").encode().lower().split()
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = minhash_join.near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}
    left = minhash_join.without_near_duplicates(docs, shingle_words=2)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, g in group.items() if g == i}


def test_signatures_find_pairs_at_any_threshold():
    rng = np.random.default_rng(9)
    assert minhash_join.least_matches(80) == 27 and minhash_join.least_matches(100) == 48
    for percent in (30, 60, 90):  # of 200 elements, so many percent are in both sets
        for _ in range(300):
            both, left, right = np.split(rng.integers(0, 2**63, 200, dtype=np.uint64), [2 * percent, 100 + percent])
            same = minhash_join.signature(np.append(both, left)) == minhash_join.signature(np.append(both, right))
            assert same.sum() >= minhash_join.least_matches(percent)
    with pytest.raises(ValueError):
        minhash_join.least_matches(10)


def test_unlike_signatures_are_not_posted_for_values_shared_by_chance(spark):
    rng = np.random.default_rng(8)
    matches = minhash_join.least_matches(80)
    rows = rng.integers(0, 100, (300, minhash_join.COORDINATES))
    for i in range(20):  # just similar enough to the row 20 places before
        rows[20 + i] = rows[i]
        rows[20 + i, rng.choice(minhash_join.COORDINATES, minhash_join.COORDINATES - matches, replace=False)] += 1000
    classes = spark.createDataFrame([(i, bytes([i // 256, i % 256]), r.tolist()) for i, r in enumerate(rows)], "id long, set_key binary, signature array<int>")
    lists = {}
    for r in minhash_join.prefix_postings(classes, matches).collect():
        lists.setdefault(r.token, set()).add(r.id)
    assert all(any({i, 20 + i} <= ids for ids in lists.values()) for i in range(20))
    assert sum(map(len, lists.values())) < 300


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(7)
    a, b, c, d = (made_up_text(rng, 60) for _ in range(4))
    left = [(1, a), (None, b), (7, c), (7, d), (9, None), (10, None)]
    copies = [(None, a), (None, a + "end"), (None, b), (None, b), (7, d), (8, c), (7, a)]
    docs = spark.createDataFrame(copies + left, "doc_id long, text string")
    found = minhash_join.without_near_duplicates(docs, shingle_words=2).collect()
    assert sorted(map(tuple, found), key=str) == sorted(left, key=str)


def linked_groups(texts):
    """The smallest index reachable over links of 80 % of equal word pairs, by comparing all texts."""
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_texts_nearly_like_many_copies_equal_brute_force(spark):
    """Copies of one text with few changes, and others with so many that some are linked and some just miss."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(80)]
    texts = []
    for i in range(90):
        changed = set(rng.sample(range(80), rng.choice([1, 2, 3]) if i < 50 else rng.choice([5, 6, 7, 8, 9])))
        texts.append(" ".join(f"x{rng.randrange(40)}" if at in changed else w for at, w in enumerate(base)))
    group = linked_groups(texts)
    assert 1 < len(set(group)) < 41
    found = minhash_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_families_that_share_a_passage_with_many_copies_equal_brute_force(spark):
    """Texts that have a passage in common with a large group of copies, and are like each other, not like those."""
    rng = random.Random(18)
    passage = [f"w{i}" for i in range(60)]
    texts = [" ".join(passage + [f"end{i % 7}"]) for i in range(40)]
    for family in range(12):
        own = [f"f{family}-{i}" for i in range(rng.choice([15, 40, 90, 140]))]
        for _ in range(8):
            words = passage + own
            for at in rng.sample(range(len(words)), rng.randint(1, len(words) // 15)):
                words[at] = f"x{rng.randrange(30)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    group = linked_groups(texts)
    assert len(set(group)) > 12
    found = minhash_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_far_pairs_need_no_full_sets(spark):
    """Every pair of signatures that agree often enough is found around any centre, if one of them is far from it."""
    rng = np.random.default_rng(5)
    matches, near = 27, 31
    base = rng.integers(-(2**31), 2**31, (6, minhash_join.COORDINATES))
    rows = [np.where(rng.random(minhash_join.COORDINATES) < rng.choice([0.1, 0.3, 0.5]), rng.integers(0, 3, minhash_join.COORDINATES), base[i % 6]) for i in range(60)]
    classes = spark.createDataFrame([(i, str(i).encode(), list(map(int, r))) for i, r in enumerate(rows)], "id long, set_key binary, signature array<int>")
    met = spark.createDataFrame([(0, i, i) for i in range(60)], "main long, id long, c long")
    away = minhash_join.apart_from_centres(met, classes)
    found = {tuple(sorted(r)) for r in minhash_join.pairs_far_from_centres(away, matches, near).collect()}
    far = [(r != rows[0]).sum() > near for r in rows]
    wanted = {(a, b) for b in range(60) for a in range(b) if (far[a] or far[b]) and (rows[a] == rows[b]).sum() >= matches}
    assert len(wanted) > 50 and wanted <= found


def test_plain_identifiers_equal_the_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(2)
    for _ in range(3000):
        t = "".join(rng.choice("a1@..  +-()29 b") for _ in range(30))
        found = pii_spans.identifiers(t)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in email.finditer(t)]
        assert [s[1:] for s in found if s[0] == "ip"] == [m.span() for m in ip.finditer(t) if all(int(p) < 256 for p in m[0].split("."))]


@pytest.mark.parametrize(
    "text, redacted",  # all made up for the test
    [
        ("mail jo.doe [at] mail dot example dot com now", "mail <EMAIL> now"),
        ("јое@exаmple.com", "<EMAIL>"),
        ("call plus four nine three zero one two three four five six seven please", "call <PHONE> please"),
        ("write to john[@]example[.]com", "write to <EMAIL>"),
        ("host 10[.]0[.]0[.]1 is down", "host <IP> is down"),
        ("call plus 49 301 2345678 please", "call <PHONE> please"),
        ("mail jоe@example.com or john [dot] smith@example.com", "mail <EMAIL> or <EMAIL>"),
        ("mail joe@mail.example [dot] com, not jim@example.com", "mail <EMAIL>, not <EMAIL>"),
        ("card 4111 1111 1111 1111, host 10.0.0.1", "card <CARD>, host <IP>"),
        ("he sat at noon. Then one two three dots (at least)", "he sat at noon. Then one two three dots (at least)"),
    ],
)
def test_disguised_identifiers_are_redacted_in_place(spark, text, redacted):
    docs = spark.createDataFrame([(1, text, 5), (2, None, None)], "doc_id long, text string, n_chars int")
    rows = {r.doc_id: r for r in pii_spans.redacted_documents(docs).collect()}
    assert (rows[1].text, rows[1].n_chars, rows[2].text) == (redacted, len(redacted), None)


def test_plain_fragments_do_not_hide_the_whole():
    text = "јim@example.com joe@example.com"  # made up; the first letter is Cyrillic
    assert pii_spans.all_identifiers(text) == ([("email", 1, 15), ("email", 16, 31)], [("email", 0, 15)])


def test_quick_test_passes_every_disguise():
    rng = random.Random(5)
    parts = ["[", "]", "(", " )", "< ", ">", "@", ".", "at", "AT", "dot", "Dot", "punKt", "arroba", " ", " ", "-", "plus ", "7", "one", "ſix", "FİVE", "zéro", "x", "\n"]
    hits = 0
    for _ in range(30_000):
        t = "".join(rng.choice(parts) for _ in range(12))
        if pii_spans._DISGUISED.search(t):
            hits += 1
            assert pii_spans.maybe_disguised(t), t
            pii_spans.NormalForm(t)
    for _ in range(3000):  # spelled digits in a row
        t = rng.choice(["", "(", "x "]) + "".join(rng.choice(["one", "ſix", "FİVE", "zéro", "Neuf"]) + rng.choice("  -") for _ in range(5)) + rng.choice(["", ".", "x"])
        if pii_spans._DISGUISED.search(t):
            hits += 1
            assert pii_spans.maybe_disguised(t), t
            pii_spans.NormalForm(t)
    assert hits > 5000


def test_packed_ids_of_every_width():
    for width in range(1, 33):
        ids = np.random.default_rng(width).integers(0, 2**width, 1003, dtype=np.uint64).astype(np.uint32)
        block = packed_tokens.pack(ids, width)
        assert (packed_tokens.unpack(block) == ids).all() and (packed_tokens.unpack(block, 5, 900) == ids[5:900]).all()


def test_token_files_equal_the_tokenizer(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    packed_tokens.write_token_files(docs, path, str(tmp_path / "ids"))
    found, at = {r.doc_id: r for r in packed_tokens.read_token_files(spark, str(tmp_path / "ids")).collect()}, 0
    for i, t in enumerate(texts):
        ids = np.array([*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)


def test_mix_meets_its_targets(spark):
    rows = [(i, "word " * (i % 13 + 1), [None, "a", "b", "c"][i % 4]) for i in range(2000)] + [(1, None, "a"), (1, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = curriculum_mix.mix_report(docs, [[5.0], [1.0, 3.0], [0.0, 2.0]]).toPandas()
    assert len(mix) == len(rows) and (mix.taken <= 2 * mix["size"]).all()
    by = mix.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.target.sum() - 1.5 * by["size"].sum()) < 1 and (by.target <= 2 * by["size"] + 1e-6).all()
    assert ((by.taken - by.target).abs() <= 13).all()
    late = mix[(mix.source == "c") & mix.position.notna()]
    assert late.position.min() >= 0.5  # nothing of this source is due in the first half
    mixed = curriculum_mix.mixed_documents(docs, [[5.0], [1.0, 3.0], [0.0, 2.0]])
    assert mixed.columns == docs.columns


def test_training_order_survives_encoding(spark, tmp_path):
    rng = random.Random(6)
    rows = [(i, made_up_text(rng, 400 if i % 3 == 0 else 5), "abc"[i % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    in_files = lambda name: [i for f in sorted((tmp_path / name).glob("part-*")) for i in pq.read_table(f)["doc_id"].to_pylist()]
    with session_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):  # several files of unequal size
        corpus_pipeline.mixed_documents(spark, docs, "").write.parquet(str(tmp_path / "mix"))
        mixed = spark.read.parquet(str(tmp_path / "mix"))
        assert [r.doc_id for r in mixed.select("doc_id").collect()] != in_files("mix")
        corpus_pipeline.encoded_documents(spark, mixed, "").write.parquet(str(tmp_path / "ids"))
    assert in_files("ids") == in_files("mix")
    encoded = spark.read.parquet(str(tmp_path / "ids")).orderBy(*corpus_pipeline.ORDER)
    assert [r.doc_id for r in encoded.collect()] == in_files("mix")


def test_documents_come_when_their_source_is_due(spark):
    """Before each document, a source has given as many words as its schedule asks for until then."""
    rng = random.Random(16)
    rows = [(i, made_up_text(rng, rng.randint(1, 60)), rng.choice("aab")) for i in range(200)]
    schedules = [[1.0, 3.0, 0.0, 2.0], [4.0, 1.0]]
    placed = curriculum_mix.placements(spark.createDataFrame(rows, "doc_id long, text string, source string"), schedules).collect()
    assert sorted(r.doc_id for r in placed) == list(range(200))
    for source, schedule in zip("ab", schedules):
        rest = [r for r in placed if r.source == source]
        given, phases = 0, len(schedule)
        for at, size in sorted((p, r.size) for r in rest for p in r.positions):
            passed = int(min(at * phases, phases - 1e-9))
            asked = (sum(schedule[:passed]) + (at * phases - passed) * schedule[passed]) / sum(schedule)
            assert abs(given - asked * rest[0].target) < 1e-3
            given += size
        assert abs(given - rest[0].target) <= 60


def test_mix_keeps_a_position_column_of_the_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"some words {i}", "a", f"p{i}") for i in range(9)], "doc_id long, text string, source string, Position string")
    corpus_pipeline.mixed_documents(spark, docs, "").write.parquet(str(tmp_path / "mix"))
    mixed = spark.read.parquet(str(tmp_path / "mix"))
    assert mixed.columns[:4] == docs.columns and all(r.Position == f"p{r.doc_id}" for r in mixed.collect())
    encoded = corpus_pipeline.encoded_documents(spark, mixed, "").collect()
    assert sorted((r.doc_id, r.position) for r in encoded) == sorted((r[0], r[4]) for r in mixed.collect())


def test_classifier_on_texts_it_has_not_seen():
    rng = random.Random(3)  # made-up words stand for insults
    def sample(n):
        labels = [i % 4 == 0 for i in range(n)]
        return [toxicity_cnn.hashed_words(made_up_text(rng, 40) + (rng.choice(["blargo", "blarg", "snurfel"]) if y else "") + made_up_text(rng, 40)) for y in labels], np.array(labels, float)
    model = toxicity_cnn.train(*sample(400))
    texts, labels = sample(200)
    scores = np.array([model.score(t) for t in texts])
    assert ((scores >= 0.5) == labels).mean() > 0.95
    assert 0 <= model.score(toxicity_cnn.hashed_words(None)) <= 1


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    for found in (
        host_quality.good_documents(none),
        minhash_join.near_duplicates(none),
        pii_spans.find_identifiers(none),
        curriculum_mix.mix_report(none, [[1.0]]),
        byte_bpe.encode_documents(none, tokenizer("byte_bpe_multi_50k.tiktoken")),
    ):
        assert found.count() == 0
