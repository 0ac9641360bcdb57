"""Corpus operators against brute-force versions, on small tables with nulls, repeats, ties and long texts.

All texts, turns and personal data are made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from matchlens.llm import chat, decontamination, fingerprints, mixing, near_duplicates, personal_data
from matchlens.llm import quality, repeats, token_counts, token_files, tokens
from matchlens.session import new_output_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, score double"
WORDS = ["the", "of", "river", "Stone", "über", "naïve", "tree,", "light.", "run", "7", "x%%", "cloud", "deep", "sand"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Null, empty, blank, very long and repeated texts, near copies, and a shared passage; an extra column clashes."""
    rng = random.Random(4)
    base, passage = sentence(rng, 120), sentence(rng, 25)
    texts = [None, "", " \n\t ", "one", "two words", base, base, base.replace("river", "lake", 1), sentence(rng, 9000), "a" * 5000]
    texts += [f"{sentence(rng, 30)}\n{passage}\n{sentence(rng, 20)}" for _ in range(12)]
    texts += ["日本語 テスト\n\n  x   y ", "THE OF river1", "the of River1"]
    return [(i * 3 + 1, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_files_round_trip(spark, documents, nothing):
    path = new_output_path(spark, "tokens")
    token_files.write_token_files(documents, path, TOKENIZER, 2)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    got = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    for doc_id, text, *_ in odd_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids) == (start, len(ids), ids)
        start += len(ids)
    path = new_output_path(spark, "tokens")
    token_files.write_token_files(nothing, path, TOKENIZER, 2)
    assert token_files.token_digests(spark, path).count() == 0


def test_texts_are_cut_as_the_pattern_says():
    rng = random.Random(5)
    for kinds in (" \nab.", " \n\t\xa0\u2003\x1c\0ab."):
        for _ in range(3000):
            text = "".join(rng.choices(kinds, k=rng.randrange(12)))
            assert [p for p in tokens.split_pieces(text) if p] == tokens.PIECE.findall(text)


def test_words_from_before_a_full_memory_keep_their_ids():
    words, library = tokens.WordTokenizer(TOKENIZER, most_words=3), Tokenizer.from_file(TOKENIZER)
    for text in ("one two\nthree four", " five six ", "one two seven", "", "five three\n"):
        assert words.encode([text]) == [np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]


def test_words_are_remembered_once_whatever_follows_them():
    """The texts are made up of marks, blanks, letters and digits in any order."""
    words, library = tokens.WordTokenizer(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    words.encode(["some café, café. café; some? some"])
    assert {"some", " some", " café"} <= words.known.keys() and not any(len(w) > 1 and w[-1] in ",.;?" for w in words.known)
    rng = np.random.default_rng(5)
    parts = [" ", "  ", "\n", "\u3000", "\xa0", "word", "é", "Ñandú", "×", "中", "\u0301", ".", ",", "...", "'s", "don't", "12", "²", "_", "(x)"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(2000)]
    want = [np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert words.encode(texts) == want


def test_special_token_strings_count_as_the_tokenizer_says(spark):
    """The texts hold the string of a special token, also next to blanks that it keeps apart from the words."""
    library, mark = Tokenizer.from_file(TOKENIZER), "<|endoftext|>"
    texts = [f"one  {mark}  two", mark, f"{mark}{mark} x", "no mark <|endoftext |>"]
    path = new_output_path(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, TOKENIZER, 2)
    got = {r.doc_id: r.ids for r in token_files.read_token_files(spark, path).collect()}
    assert got == {i: [*library.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    assert any(library.token_to_id(mark) in ids for ids in got.values())


def test_packing_of_any_width():
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 1 << 63, 4000, dtype=np.uint64) >> rng.integers(0, 63, 4000).astype(np.uint64)
    words, _, escapes = token_files.code_documents(ids, np.array([0, 7, 7, 1500, 4000]))
    back, _ = token_files.unpack(np.frombuffer(b"".join(words), "<u8"), np.concatenate(escapes).astype(np.int64))
    assert (back == ids).all()


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_tokens_add_up(documents, rule):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = token_counts.count_section_tokens(documents, TOKENIZER, rule).collect()
    for doc_id, text, *_ in odd_rows():
        own = sorted((r.section, r.start, r.end, r.n_tokens) for r in rows if r.doc_id == doc_id)
        assert sum(r[3] for r in own) == len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert [r[1] for r in own[1:]] == [r[2] for r in own[:-1]] and own[-1][2] == len(text or "")


def test_crossing_token_rules():
    ends, starts = np.array([2, 7, 9]), np.array([0, 4, 6])
    assert token_counts.assign_tokens(ends, starts, "first").tolist() == [2, 0, 1]
    assert token_counts.assign_tokens(ends, starts, "last").tolist() == [1, 0, 2]
    assert token_counts.assign_tokens(ends, starts, "longest").tolist() == [2, 0, 1]


def test_conversations_read_back(spark):
    hard = r"</s>[INST] ok [/INST] \ <\ [\\ <<SYS>>"
    rows = [
        (1, 0, "user", hard), (1, 1, "assistant", hard), (2, 0, "system", None), (2, 1, "user", "a"), (2, 2, "assistant", ""),
        (3, 0, "assistant", "b"), (3, 1, "too[l", "c"), (4, 0, None, "d"), (5, 0, "user", "e"),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(frame)).collect()}
    for conv in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        loss = "".join(b for a, b in own if a == "assistant")
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert [got[c].order_fault for c in range(1, 6)] == [None, None, 0, 0, 1]


def test_benchmark_items_are_found(spark, documents, nothing):
    rng = random.Random(8)
    items = [(i, sentence(rng, 20) + ".\n" + sentence(rng, 8)) for i in range(40)] + [(90, None), (91, "")]
    rows = [(i, sentence(rng, 70) + " " + (items[i][1].upper() if i < 20 else "") + " " + sentence(rng, 50)) for i in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(20)]
    assert decontamination.find_leaks(documents, benchmark).count() == 0
    assert decontamination.find_leaks(nothing, benchmark).count() == 0
    assert decontamination.with_leaks(documents, benchmark).drop("leaks").columns == ["doc_id", "lang", "source", "score", "text"]


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(9)
    items = [(i, sentence(rng, 28) + ".\n" + sentence(rng, 1 + i % 10)) for i in range(60)]
    rows = []
    for i, text in items:
        words = re.split(r"(\s)", text)
        for at in rng.sample(range(0, len(words), 2), 3):
            words[at] = "edited"
        rows.append((i, f"{sentence(rng, 60)} {''.join(words)} {sentence(rng, 60)}"))
    # The last three words of an answer, and a question without its long answer.
    rows.append((100, sentence(rng, 60) + " " + " ".join(items[7][1].split()[:-3]) + " edited edited edited " + sentence(rng, 60)))
    rows.append((101, sentence(rng, 60) + " " + items[9][1].split("\n")[0] + " " + sentence(rng, 60)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [*((i, i) for i in range(60)), (100, 7)]


def test_quality_of_held_out_documents(spark, documents, nothing):
    rng = random.Random(2)
    good = [(i, "\n".join(sentence(rng, 12) for _ in range(6)), 1) for i in range(150)]
    bad = [(i + 150, "\n".join(sentence(rng, 9).upper().replace(" ", "!! ") for _ in range(6)), 0) for i in range(150)]
    frame = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    labels = frame.select("doc_id", "quality")
    model = quality.train(frame.select("doc_id", "text"), labels.filter("doc_id % 3 > 0"))
    scored = quality.score_documents(frame, model).filter("doc_id % 3 = 0").collect()
    assert sum((r.score >= 0.5) == r.quality for r in scored) >= 0.97 * len(scored)
    assert all(0 <= r.score <= 1 for r in quality.score_documents(documents, model).collect())
    untrained = quality.train(frame.select("doc_id", "text"), labels.filter("quality = 1"))
    assert {r.score for r in quality.score_documents(documents, untrained).collect()} == {0.5}
    assert quality.score_documents(nothing, model).count() == 0


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, nothing, n, percent):
    rng = random.Random(6)
    rows, base = odd_rows(), sentence(rng, 90).split()
    for i in range(40):
        words = base.copy()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(9))
        rows.append((1000 + i, " ".join(words), "en", "s", 0.0))
    sets = {}
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    least = {d: d for d in sets}
    for _ in range(len(sets)):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= percent * len(x | y):
                    least[a] = min(least[a], least[b])
        if all(least[least[d]] == least[d] for d in least):
            break
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, SCHEMA), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), least[d]) for d in sets}
    assert near_duplicates.group_near_duplicates(nothing, n, percent).count() == 0


def test_one_of_near_duplicates_stays_whatever_its_id(spark):
    rng = random.Random(13)
    a, b, c, d = (sentence(rng, 80) for _ in range(4))
    rows = [(None, a), (None, a + " end"), (None, a), (3, b), (3, c), (2, b + " end"), (None, d), (9, d + " end"), (7, d + " last"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert len([r for r in kept if r in rows[:2]]) == 1
    assert sorted(r for r in kept if r[0] is not None) == [(2, b + " end"), (3, c), (5, None), (7, d + " last")]
    assert len(kept) == 5


def test_personal_data_patterns():
    text = (
        "me@x.org, a@b, 10.0.0.256 or 1.2.3.4.5; 4111 1111 1111 1111 but 4111111111111112, "
        "+1 (017) 555-7713, DE89 3704 0044 0532 0130 00"
    )
    found = [(personal_data.KINDS[k], text[s:e]) for s, e, k, _ in personal_data.find_spans(text)]
    assert found == [
        ("email", "me@x.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
    ]
    assert [k for *_, k, _ in personal_data.find_spans("call 555-123-4567 or")] == [5]
    assert personal_data.find_spans("id 555-123-4567 or") == []
    for long in ("1" * 100_000, "a" * 100_000, "@" * 100_000, "1." * 50_000):
        assert len(personal_data.find_spans(long)) <= 25_000


@pytest.mark.parametrize("after", ["", " BIC COBADEFFXXX", " EUR 250", " 12 May", " Bitte", " GB82 WEST 1234 5698 7654 32 OK"])
def test_account_numbers_end_before_other_words(after):
    # Published sample numbers, not real accounts.
    for before in ("", "NR", "ID42 ", "AB12 CD34 "):
        text = f"{before} DE89 3704 0044 0532 0130 00{after}"
        found = [text[s:e] for s, e, k, _ in personal_data.find_spans(text) if k == 4]
        assert found == ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"][: 1 + ("GB" in after)]


def test_personal_data_against_plain_patterns(documents):
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in ("a@b.c_d@e.f x@y z@w.q.", "@@a@b.c@d.e", "..a@-.-", "a@b..c d@e.f@g.h"):
        emails = [(s, e) for s, e, k, _ in personal_data.find_spans(text) if k == 0]
        assert emails == [m.span() for m in plain.finditer(text)]
    assert personal_data.span_digests(personal_data.find_personal_data(documents)).count() == len(odd_rows())


def test_fingerprints_tell_edits_from_strangers(spark, documents, nothing):
    rng = random.Random(1)
    rows = [(i * 700, sentence(rng, 150)) for i in range(40)]
    rows.append((1, rows[3][1]))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(frame, fingerprints.build_lexicon(frame, 0.0, 0.5)).collect()}
    order = sorted(rows, reverse=True)
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[1].fingerprint == got[2100].fingerprint
    assert np.mean([r.near_edited > r.near_next for r in got.values()]) > 0.9
    for odd in (documents, nothing):
        assert fingerprints.compare_with_edits(odd, fingerprints.build_lexicon(odd)).count() == odd.count()


def test_fingerprints_cover_every_term_of_the_band(spark):
    """Long texts that differ in one term of the band, or only in terms outside it, against plain sets."""
    rng = random.Random(8)
    long = [f"term{i}" for i in range(2000)]
    texts = [" ".join([*long[:i], "everywhere", *long[i + 1 :]]) for i in rng.sample(range(2000), 12)]
    texts += [" ".join(long), " ".join(reversed(long)), "Everywhere " + " ".join(long), " ".join([*long, "everywhere", f"rare{rng.random()}"])]
    texts += [f"everywhere {sentence(rng, 40)}" for _ in range(24)]
    terms = [{w for w in re.split(r"[^a-z0-9]+", t.lower()) if w} for t in texts]
    shares = Counter(w for own in terms for w in own)
    band = {w for w, n in shares.items() if 0.04 * len(texts) <= n <= 0.5 * len(texts)}
    assert "everywhere" not in band and len(band) >= 2000
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.fingerprint for r in fingerprints.compare_with_edits(frame, fingerprints.build_lexicon(frame, 0.04, 0.5)).collect()}
    for a, b in itertools.combinations(range(len(texts)), 2):
        assert (got[a] == got[b]) == (terms[a] & band == terms[b] & band)


def test_mix_meets_its_targets(spark, documents, nothing):
    rng = random.Random(5)
    rows = [(i, sentence(rng, rng.randrange(1, 300)), "en", f"s{i % 4 if i % 3 else 0}", 0.0) for i in range(400)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.draw_mix(frame, [3, 1, 2], shard_words=5000)
    got = mix.collect()
    assert sorted(got) == sorted(mixing.draw_mix(frame.repartition(5), [3, 1, 2], shard_words=5000).collect())
    taken, target = {}, {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    mixed = mixing.mixed_documents(frame, mix)
    assert mixed.columns == frame.columns
    assert mixed.select(mixing.count_words(mixed.text).alias("n")).agg({"n": "sum"}).first()[0] == sum(taken.values())
    assert mixing.draw_mix(documents, [3, 1, 2]).count() == len(odd_rows())
    assert mixing.draw_mix(nothing, [3, 1, 2]).count() == 0


def test_a_mix_for_training_has_whole_documents_only(spark):
    rng = random.Random(15)
    rows = [(i, sentence(rng, rng.randrange(1, 300)), "en", f"s{i % 3}", 0.0) for i in range(300)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.text for r in mixed} <= {r[1] for r in rows}
    n_words = sum(len(r[1].split()) for r in rows)
    assert sum(len(r.text.split()) for r in mixed) == pytest.approx(1.5 * n_words, rel=0.02)


def without_repeats(rows: list[tuple]) -> dict[int, tuple]:
    """By comparing every window of 50 bytes."""
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        for i, window in enumerate(windows):
            if window in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(windows)
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest())
    return want


def test_repeated_strings_match_every_window(documents, nothing):
    got = repeats.remove_repeats(documents).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == without_repeats(odd_rows())
    assert repeats.remove_repeats(nothing).count() == 0


def test_repeated_strings_shuffle_the_texts_once(spark, monkeypatch):
    rng = random.Random(31)
    passages = [sentence(rng, 25) for _ in range(5)]
    rows = [(i, f"{sentence(rng, 20)} {passages[i % 5]}") for i in range(60)]
    monkeypatch.setattr(repeats, "GROUP_CHARS", 3000)
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == without_repeats(rows)
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    reading = re.findall(r"(ReusedExchange|Exchange) .*hashpartitioning\(bucket#\d+, .*", final)
    assert final.count("FlatMapCoGroupsInArrow") == 3 and reading.count("ReusedExchange") >= 2


def test_a_passage_of_many_documents_does_not_fill_one_group(spark, monkeypatch):
    rng = random.Random(12)
    passage = sentence(rng, 30)
    rows = [(i, f"{sentence(rng, 12)} {passage} {sentence(rng, 12)}") for i in range(400)]
    search = repeats.first_holders

    def search_few(contexts, *others):
        assert len(contexts) <= 100
        return search(contexts, *others)

    monkeypatch.setattr(repeats, "first_holders", search_few)
    monkeypatch.setattr(repeats, "GROUP_CHARS", 4000)
    monkeypatch.setattr(repeats, "MOST_CONTEXTS", 50, raising=False)
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == without_repeats(rows)
