"""Languages, quality, shards and licenses."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from couponlens.llm import language, quality
from couponlens.llm.license_texts import TEXTS
from couponlens.llm.licenses import COVERAGE, NOTICES, PHRASES, SHIFT, SHORT, scan_licenses, words_of
from couponlens.llm.shards import deal, shard_documents

WORDS = {"aa": "karo mito sela dunu beri tolo fani".split(), "bb": "schlat drumpf kront glims wrozt plenk".split()}


def made_up(lang: str, draw: random.Random, words: int = 60) -> str:
    return " ".join(draw.choices(WORDS[lang], k=words))


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    draw = random.Random(2)
    rows = [(n, made_up(lang, draw), lang) for n, lang in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language.labelled_sample(docs.where("doc_id < 30"))
    found = language.identify_languages(docs.where("doc_id >= 30"), samples).join(docs, "doc_id").collect()
    assert len(found) == 30 and all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r for r in language.identify_languages(odd_docs, samples).collect()}
    assert [odd[n].lang_pred for n in (0, 1, 2)] == ["und"] * 3 and odd[5].lang_pred in WORDS
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}
    assert language.identify_languages(no_docs, samples).count() == 0 and language.labelled_sample(no_docs) == {}


def test_phrases_are_the_longest_that_occur():
    draw = random.Random(4)
    samples = {lang: made_up(lang, draw, 300) for lang in WORDS}
    text = made_up("aa", draw, 12) + " karomito drum"
    rates, sizes = language.LanguageParser(samples).rates([text])
    for lang, rate in zip(sorted(samples), rates[:, 0]):
        known, rest, phrases = f" {samples[lang]} ", text, 0
        while rest:
            longest = max((n for n in range(1, len(rest) + 1) if rest[:n] in known), default=1)
            rest, phrases = rest[longest:], phrases + 1
        assert round(rate * sizes[0]) == phrases


def phrases_of(text: str, sample: str) -> int:
    """Phrases of a text by looking for the longest next one that the sample holds."""
    known, at, count = f" {sample} ", 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in known:
            end += 1
        at, count = end, count + 1
    return count


def test_phrases_of_long_texts_go_on_across_blocks(monkeypatch):
    draw = random.Random(9)
    samples = {lang: made_up(lang, draw, 1500) for lang in WORDS}
    texts = [made_up("aa", draw, 1200), samples["aa"][5:6000], samples["bb"] + " " + made_up("aa", draw, 300), "x", None,
             " ".join(samples[lang][:700].strip() for lang in "aa bb aa".split()), "karo"]
    for at_once in (language.BLOCKS_AT_ONCE, 3):
        monkeypatch.setattr(language, "BLOCKS_AT_ONCE", at_once)
        rates, sizes = language.LanguageParser(samples).rates(texts)
        for lang, own in zip(sorted(samples), rates):
            assert [round(rate * size) for rate, size in zip(own, sizes)] == [phrases_of(t or "", samples[lang]) for t in texts]
    assert round(rates[0, 1] * sizes[1]) == 1  # a text that the sample holds whole


def test_languages_of_thousands_of_signs_need_little_memory():
    draw = random.Random(5)
    samples = {lang: "".join(chr(draw.randrange(first, first + 3000)) for _ in range(60_000))
               for lang, first in (("aa", 0x4E00), ("bb", 0x6000))}
    parser = language.LanguageParser(samples)
    follow = parser.follow
    assert sum(a.nbytes for a in (follow.start, follow.owner, follow.goal, parser.symbol)) < 150 << 20
    rates, _ = parser.rates([samples["aa"][100:900], samples["bb"][:2000]])
    assert rates.argmin(0).tolist() == [0, 1]


def test_samples_hold_whole_documents(spark):
    rows = [(n, "long word " * (2000 if n % 5 == 0 else 100), "aa") for n in range(90)] + [(99, "only one " * 30_000, "bb")]
    found = language.labelled_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {len(t) for t in found["aa"].split("\n")} == {1000} and len(found["aa"].split("\n")) == 64
    assert found["bb"] == rows[-1][1]


def test_quality_of_held_out_texts(spark, odd_docs, no_docs):
    draw = random.Random(6)
    rows = [(n, made_up("aa", draw, 40) if n % 4 else "!!! ".join(made_up("aa", draw, 40).upper().split()), int(n % 4 > 0))
            for n in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = quality.classify_quality(docs.drop("quality"), docs.where("doc_id < 120")).join(docs, "doc_id").collect()
    assert len(found) == 240 and sum(r.predicted == r.quality for r in found) >= 235
    for labels in (docs, docs.where("quality = 1"), docs.limit(0)):
        scores = quality.classify_quality(odd_docs, labels)
        assert scores.count() == odd_docs.count() and scores.where("score between 0 and 1").count() == odd_docs.count()
    assert quality.classify_quality(no_docs, docs).count() == 0


def test_isotonic_curve_rises():
    at, level = quality.isotonic([0, 1, 2, 3], [0, 2, 1, 3], [2, 2, 2, 3])
    assert list(at) == [0, 1.5, 3] and list(level) == [0, 0.75, 1]


def test_dealing_matches_one_group_at_a_time():
    draw = random.Random(8)
    classes = [(-s, draw.randrange(1, 40), 0) for s in range(60, 0, -1)]
    dealt = deal([(c, n, -c * n) for c, n, _ in classes], 8)
    loads = [0] * 8
    for name, counts in dealt:
        for shard, count in enumerate(counts):
            loads[shard] -= name * count
    assert [sum(c) for _, c in dealt] == [n for _, n, _ in classes] and max(loads) - min(loads) <= 1


def test_shards_are_even_and_keep_copies_together(small_docs, odd_docs, no_docs):
    for docs in (small_docs, odd_docs):
        rows = shard_documents(docs).collect()
        assert len(rows) == docs.count()
        slots, load, home = defaultdict(list), Counter(), defaultdict(set)
        for r in rows:
            slots[r.shard].append(r.slot)
            load[r.shard] += r.size
            home[r.size, r.text_crc32].add(r.shard)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(len(s) == 1 for s in home.values())
    loads = Counter()
    for r in shard_documents(small_docs).collect():
        loads[r.shard] += r.size
    assert max(loads.values()) - min(loads.values()) <= 0.02 * sum(loads.values()) / 8
    assert shard_documents(no_docs).count() == 0


def test_licenses_match_a_direct_search(spark, odd_docs, no_docs):
    texts = [None, "", "MIT License", "mit license mit license, the MIT\nlicence", "CC-BY 4.0 and cc  by",
             "GNU General Public License v3", "the gnu lesser general public license", "apache license é mit",
             "Permission is hereby granted, free of charge, to any one person obtaining a copy", "cc", "gnu general license"]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate([*texts, texts[3]])], "doc_id long, text string, labels string")
    found = {r.doc_id: r for r in scan_licenses(docs.union(docs.where("doc_id = 3"))).collect()}
    for n, text in enumerate([*texts, texts[3]]):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        r = found[n]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert "mit-notice" in found[8].labels and "lgpl-notice" in found[6].labels and found[6].score == 1
    assert not set(NOTICES.values()) & set(found[3].labels.split(","))
    assert scan_licenses(docs.union(docs.where("doc_id = 3"))).count() == len(texts) + 2
    repeated = spark.createDataFrame([(1, "free of " * 9), (2, "rights reserved and " * 20)], "doc_id long, text string")
    assert [(r.labels, r.score < 0.6) for r in scan_licenses(repeated).collect()] == [("", True)] * 2
    assert scan_licenses(odd_docs).count() == odd_docs.count() and scan_licenses(no_docs).count() == 0


def notices_by_hand(text: str) -> set[str]:
    """Labels of notices, each place of a template looked for near where it would be."""
    words, found, places = words_of(text), set(), defaultdict(list)
    for n in range(len(words) - 1):
        places[words[n], words[n + 1]].append(n)
    for template, label in NOTICES.items():
        parts = words_of(template)
        pairs, reach = len(parts) - 1, SHIFT * (4 if len(parts) - 1 > SHORT else 1)
        for start in range(-pairs, len(words)):
            near = sum(any(abs(place - start - n) <= reach for place in places.get((parts[n], parts[n + 1]), ()))
                       for n in range(pairs))
            if near / pairs >= COVERAGE:
                found.add(label)
    return found


def test_whole_licenses_are_found_with_changed_words(spark):
    draw, texts, expected = random.Random(4), [], []
    for name, text in TEXTS.items():  # made-up changes: words replaced, left out and added
        words = text.split()
        for _ in range(4):
            words[draw.randrange(len(words))] = "changed"
        del words[len(words) // 2]
        words.insert(len(words) // 3, "two more")
        texts.append("Some words before. " * 30 + " ".join(words) + " and after")
        expected.append(f"spdx:{name}")
    # the same words in another order are no license
    texts += [" ".join(draw.sample(text.split(), len(text.split()))) for text in TEXTS.values()]
    texts += [" ".join(TEXTS["MIT"].split()[:60]), "of the software and the use of the " * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: set(r.labels.split(",")) - set(PHRASES.values()) - {""} for r in scan_licenses(docs).collect()}
    assert found == {n: notices_by_hand(text) for n, text in enumerate(texts)}
    for n in range(len(texts)):
        assert {label for label in found[n] if label.startswith("spdx:")} == set(expected[n:n + 1])
