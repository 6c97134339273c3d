"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cartlens.llm import decontaminate, language, line_dedup, mixing, packing, personal, quality, sharding, simhash, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, id string, kept string, line string, size string"


def frame(spark, texts, sources=None):
    """Documents with extra columns named like the operators' own."""
    rows = [(i, t, "en", sources[n] if sources else "web", "x", "x", "x", "x", "x") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{int(vocabulary * draw.random() ** 2)}" for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """NULL, empty, blank, very long and repeated texts, a repeated row and rows without an id."""
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, prose(1, 60)), (5, prose(1, 60)), (5, prose(1, 60)), (None, prose(2, 40)), (None, None)]
    return frame(spark, [*texts, (9, prose(3, 60000, 5000))], [None, "a", "a", "a", "b", "b", None, None, "a"])


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_every_operator_takes_odd_and_empty_tables(spark, odd, vocabulary):
    items = spark.createDataFrame([(1, prose(1, 60)), (2, None), (None, "")], "item_id long, text string")
    for docs in (odd, odd.limit(0)):
        n, same = docs.count(), docs.columns
        assert quality.judge_documents(docs).count() == n
        assert quality.quality_filter(docs).columns == same
        assert simhash.near_duplicates(docs).count() == n
        assert simhash.drop_near_duplicates(docs).columns == same
        assert decontaminate.find_leaks(docs, items).select("id").distinct().count() == (2 if n else 0)
        assert decontaminate.drop_leaked(docs, items).columns == same
        assert mixing.mix(docs).count() == docs.select("doc_id", "source").distinct().count()
        assert mixing.mixed_documents(docs).columns == same
        assert language.identify(docs, language.fit(docs)).count() == n
        assert personal.find_personal_data(docs).count() == n
        assert sharding.assign_shards(docs).count() == n
        assert line_dedup.repeated_lines(docs).count() == n
        assert line_dedup.remove_repeated_lines(docs).columns == same
        assert token_counts.count_tokens(docs, vocabulary).count() == n
        packing.pack(docs, vocabulary).collect()


def test_quality_counts_and_verdicts(spark):
    window = "one two three four five"
    texts = {
        1: f"{window} {window} six seven eight nine",
        2: "A line.\nA line.\n\n \nEnd # of | it, with some more words here to read.",
        3: "\n".join(["home | shop | cart | help"] * 3 + ["Only this is text of the page, and it is short."]),
        4: prose(5, 200, 100000) + ".",
    }
    rows = {r.doc_id: r for r in quality.judge_documents(frame(spark, texts.items())).collect()}
    for key, text in texts.items():
        words = text.split()
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (rows[key].n_words, rows[key].n_repeat_words) == (len(words), len(covered))
    assert (rows[2].n_dup_lines, rows[2].n_symbols, rows[1].base_failed) == (1, 2, True)
    assert [rows[k].kept for k in (2, 3, 4)] == [True, False, True]


def test_boilerplate_phrases_fail_short_lines_only(spark):
    article = f"{prose(6, 150, 100000)} changed its privacy policy {prose(7, 150, 100000)}"
    notices = ["This site uses cookies to give you the best experience.", "Privacy policy", "Click here to read our terms of use and privacy policy."]
    texts = [(1, article), (2, "\n".join([article, *notices])), (3, " ".join(notices * 9))]
    rows = {r.doc_id: r for r in quality.judge_documents(frame(spark, texts)).collect()}
    assert (rows[1].kept, rows[1].lost_share) == (True, 0)
    assert [rows[k].clean_text for k in (1, 2, 3)] == [article, article, ""]


def test_simhash_links_all_close_fingerprints(spark):
    draw = random.Random(7)
    seeds = [draw.getrandbits(64) for _ in range(60)]
    values = sorted({s ^ sum(1 << b for b in draw.sample(range(64), k)) for s in seeds for k in (0, 1, 2, 3)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = {tuple(r) for r in simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()}
    close = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert found == close and close


def test_near_copies_leave_one_document(spark):
    base = prose(11, 400, 100000)
    docs = frame(spark, [(3, base), (2, base.upper()), (8, prose(12, 400, 100000)), (9, None), (10, "")])
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [2, 8, 9]


def test_documents_sharing_an_id_stand_for_their_own_groups(spark):
    first, second = prose(13, 400, 100000), prose(14, 400, 100000)
    docs = frame(spark, [(1, first), (5, first.upper()), (5, second), (5, second), (7, second.upper())])
    assert sorted((r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()) == [(1, first), (5, second)]


def test_edit_distance_equals_the_full_table():
    draw = random.Random(3)
    for _ in range(200):
        pattern = [draw.randrange(4) for _ in range(draw.randrange(1, 9))]
        text = [draw.randrange(4) for _ in range(draw.randrange(0, 15))]
        row = list(range(len(pattern) + 1))
        best = row[-1]
        for word in text:
            new = [0]
            for i, p in enumerate(pattern, 1):
                new.append(min(row[i] + 1, new[i - 1] + 1, row[i - 1] + (p != word)))
            row, best = new, min(best, new[-1])
        masks = {w: sum(1 << i for i, p in enumerate(pattern) if p == w) for w in pattern}
        assert decontaminate.edit_distance(masks, len(pattern), text)[0] == best


def test_edited_benchmark_items_are_found(spark):
    item = prose(21, 40, 100000).split()
    edited = item[:5] + ["new"] + item[6:20] + item[22:30] + ["more", "words"] + item[30:]
    broken = [w if i % 3 else "other" for i, w in enumerate(item)]
    texts = {i: " ".join(prose(30 + i, 50).split() + part + prose(40 + i, 50).split()) for i, part in enumerate([item, edited, broken, []])}
    items = spark.createDataFrame([(7, " ".join(item).title() + "!")], "item_id long, text string")
    for block in (1 << 20, 16):
        found = decontaminate.find_leaks(frame(spark, texts.items()), items, block_bytes=block).collect()
        assert sorted((r.id, r.item, r.distance) for r in found) == [(0, 7, 0), (1, 7, 5)]


def test_documents_without_an_id_are_checked_by_their_text(spark):
    item, clean = prose(22, 40, 100000), prose(23, 400, 100000)
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    docs = frame(spark, [(None, f"before {item} after"), (None, clean), (None, clean.upper()), (4, item), (4, "clean words")])
    left = decontaminate.drop_leaked(docs, items)
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, clean.upper()), (0, clean), (4, "clean words")]
    assert sorted(r.doc_id or 0 for r in simhash.drop_near_duplicates(left).collect()) == [0, 4]


def test_mix_meets_its_targets_on_any_partitioning(spark):
    draw = random.Random(5)
    sources = ["a"] * 3000 + ["b"] * 400 + [None] * 200
    docs = frame(spark, [(i, "w " * draw.randrange(1, 60)) for i in range(len(sources))], sources)
    first = {r.id: r for r in mixing.mix(docs.repartition(7)).collect()}
    assert {k: r.copies for k, r in first.items()} == {r.id: r.copies for r in mixing.mix(docs.coalesce(1)).collect()}
    for source in set(sources):
        rows = [r for r in first.values() if r.source == source]
        assert abs(sum(r.copies * r.size for r in rows) - rows[0].target) <= 60
        assert max(r.copies for r in rows) <= 3
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in first.values())


def test_targets_share_what_exceeds_three_times_a_source():
    targets = mixing.word_targets({"a": 100, "b": 1000, "c": 1000}, {"a": 5, "b": 2, "c": 1})
    assert targets == {"a": 300, "b": 1200, "c": 600}


def test_packing_round_trip(spark, vocabulary):
    texts = [(i, prose(i, n)) for i, n in enumerate([3, 40, 700, 90, 5, 0, 61, 30])] + [(9, "a  b\n\n c  d "), (10, None)]
    parts, end = {}, 50256
    for row in packing.pack(frame(spark, texts), vocabulary, length=128).collect():
        ids = np.frombuffer(row.ids, "<u2")
        assert len(ids) == 128 and row.position_resets[0] == 0
        for k, (doc, offset) in enumerate(zip(row.doc_ids, row.doc_offsets)):
            parts.setdefault(doc, {})[offset] = ids[row.cu_seqlens[k] : row.cu_seqlens[k + 1]].tolist()
    encoding = packing.Tokenizer(open(vocabulary, "rb").read()).encoding
    for key, text in texts:
        ids = [i for offset in sorted(parts.get(key, {})) for i in parts[key][offset]]
        assert ids == (encoding.encode_ordinary(text) + [end] if text else [])


def test_best_fit_takes_the_tightest_row():
    rows = packing.best_fit_decreasing([6, 5, 4, 3, 2], 10)
    assert sorted(map(sorted, rows)) == [[0, 2], [1, 3, 4]]


def test_language_accuracy_on_held_out_texts(spark):
    syllables = {"xa": ["ka", "ri", "mo"], "yb": ["ul", "en", "tor"], "zc": ["çé", "ñu", "öß"]}
    draw = random.Random(1)
    make = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(i, make(lang), lang) for i, lang in enumerate(list(syllables) * 40)]
    docs = spark.createDataFrame([*rows, (500, "123 456", "xa"), (501, None, None)], "doc_id long, text string, lang string")
    found = {r.id: r for r in language.identify(docs, language.fit(docs.filter("doc_id < 60"))).collect()}
    assert all(found[i].nearest == lang for i, _, lang in rows)
    assert (found[500].lang, found[501].score) == ("und", 0.0)


def test_language_of_many_copies_is_learned_from_its_other_texts(spark):
    few = [(prose(i, 20), "xa") for i in range(30)]
    docs = spark.createDataFrame([*few, *[few[0]] * 3000, *((f"ñu çé {i}", "yb") for i in range(30))], "text string, lang string")
    model = language.fit(docs, sample=25)
    assert set(model.languages) == {"xa", "yb"}
    assert model.languages.count("xa") == language.CENTROIDS


def test_strict_personal_data_equals_plain_patterns():
    """The addresses and numbers are made up for the test."""
    text = "x@@a.b.c q@w..e a.b@c-d.org,1.2.3.4.5.6.7.8 999.1.1.1, 4111 1111-1111 1111 +1 (555) 010-9999 x 0001.2.3.255 " + "1" * 20000 + " " + "a" * 20000
    wanted = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]{1,50}@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found = personal.strict_spans(text)
    assert [s for s in found if s[1] == 0] == wanted
    assert [text[a:b] for a, kind, b in found if kind == 1] == ["1.2.3.4", "5.6.7.8", "0001.2.3.255"]
    assert [text[a:b] for a, kind, b in found if kind > 1] == ["4111 1111-1111 1111", "+1 (555) 010-9999"]


def test_shards_split_only_where_they_are_too_large(spark):
    docs = frame(spark, [(i, prose(i, 20)) for i in range(500)])
    rows = sharding.assign_shards(docs, limit=4000).collect()
    totals = Counter()
    for row in rows:
        bits = format(row.hash & (1 << 64) - 1, "064b")
        assert bits.startswith(row.shard)
        for depth in range(row.depth + 1):
            totals[bits[:depth]] += row.bytes
    for row in rows:
        assert totals[row.shard] <= 4000 < totals[row.shard[:-1]]


def test_token_totals_count_each_batch_once(spark, workdir):
    change = lambda *rows: spark.createDataFrame(rows, token_counts.CHANGES)
    ledger = token_counts.TokenLedger(spark, workdir + "/ledger").create()
    first = change(("insert", "a", "en", "v1", 10, None), ("insert", "a", "en", "v1", 5, None), ("insert", None, "en", "v1", 7, None))
    assert ledger.commit("1", first) and not ledger.commit("1", first)
    ledger.commit("2", change(("revise", "a", "en", "v1", 8, 10), ("delete", None, "en", "v1", 7, None)))
    assert [tuple(r) for r in ledger.totals().collect()] == [("a", "en", "v1", 2, 13)]


def test_word_hashes_tell_words_apart_wherever_they_stand():
    draw = random.Random(4)
    words = ["ab", "ba", "aab", "aba", "é", "è", "\u00a0", "\x00", "\x00\x00", "x" * 5000, "x" * 5001, *(f"w{i}" for i in range(3000))]
    text = "".join(draw.choice(words) + draw.choice([" ", "\t", "\r\n", "  ", "\x0b\x0c", "\n\n"]) for _ in range(20000)).encode()
    lines, hashes = line_dedup.word_hashes(b" " + text)
    assert lines.tolist() == [n for n, line in enumerate(text.split(b"\n")) for _ in line.split()]
    pairs = set(zip(text.split(), hashes.tolist()))
    assert len(pairs) == len({word for word, _ in pairs}) == len({value for _, value in pairs})
    assert all(len(part) == 0 for blank in (b"", b" \n\t") for part in line_dedup.word_hashes(blank))


def test_similar_lines_equal_brute_force(spark):
    draw = random.Random(9)
    lines = [prose(i, draw.randrange(1, 25), 60) for i in range(40)]
    for line in list(lines):
        words = line.split()
        words[draw.randrange(len(words))] = "changed"
        lines += [" ".join(words), line, ""]
    draw.shuffle(lines)
    docs = frame(spark, [(i, "\n".join(lines[8 * i : 8 * i + 8])) for i in range(20)])
    sets = [frozenset(line.split()) for line in lines]
    wanted = {i: [] for i in range(20)}
    for n, words in enumerate(sets):
        if words and any(5 * len(words & other) >= 4 * len(words | other) for other in sets[:n]):
            wanted[n // 8].append(n % 8)
    assert {r.id: r.removed for r in line_dedup.repeated_lines(docs).collect()} == wanted
    kept = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert kept[0] == "\n".join(line for k, line in enumerate(lines[:8]) if k not in wanted[0])


def test_lines_left_open_by_their_closest_candidates_meet_all_others(spark):
    draw = random.Random(3)
    lines = []
    for family in range(6):
        words = prose(family, 30, 400).split()
        for copy in range(30):
            changed = list(words)
            for place in draw.sample(range(30), draw.randrange(5)):
                changed[place] = f"w{draw.randrange(400)}"
            lines.append(" ".join(changed))
    draw.shuffle(lines)
    sets = [frozenset(line.split()) for line in lines]
    wanted = {n for n, words in enumerate(sets) if any(5 * len(words & other) >= 4 * len(words | other) for other in sets[:n])}
    texts = frame(spark, list(enumerate(lines))).selectExpr("doc_id AS id", "CAST(text AS binary) AS text")
    keys = {xxhash.xxh64_intdigest(line.encode(), line_dedup.SEED): n for n, line in reversed(list(enumerate(lines)))}
    for large in (0, 2, 1000):
        found = line_dedup.lines_with_earlier_match(texts, large=large, tries=1).collect()
        distinct = {n for n in wanted if keys[xxhash.xxh64_intdigest(lines[n].encode(), line_dedup.SEED)] == n}
        assert sorted(keys[r.line % (1 << 64)] for r in found) == sorted(distinct)


def test_long_lines_without_a_match_have_no_candidates(spark):
    texts = frame(spark, [(i, prose(i, 300, 2000)) for i in range(200)]).selectExpr("doc_id AS id", "CAST(text AS binary) AS text")
    ranks = line_dedup.word_ranks(line_dedup.word_counts(texts))
    assert line_dedup.candidates(line_dedup._prefixes(texts, ranks, 0.8), 0.8, 2).isEmpty()


def test_rounding_keeps_each_documents_chance():
    chances, sizes, draw = [0.3, 0.3, 0.55, 0.9], [100, 10, 40, 0], random.Random(6)
    rounded = [mixing.pivot(chances, sizes, [draw.random() for _ in sizes], True) for _ in range(20000)]
    assert set(sum(rounded, [])) == {0.0, 1.0}
    assert np.allclose(np.mean(rounded, axis=0), chances, atol=0.015)


def test_filters_and_shards_keep_columns_named_like_their_own(spark, workdir):
    docs = frame(spark, [(i, prose(i, 60, 100000)) for i in range(20)]).withColumnRenamed("size", "shard")
    kept = quality.quality_filter(docs)
    assert kept.exceptAll(docs).count() == docs.exceptAll(kept).count() == 0
    name = sharding.write_shards(docs, workdir + "/shards", limit=2000)
    found = spark.read.parquet(workdir + "/shards")
    assert name == "shard_" and found.select(name).distinct().count() > 1
    assert found.select(docs.columns).exceptAll(docs).count() == docs.exceptAll(found.select(docs.columns)).count() == 0


def test_rows_that_share_an_id_lose_only_their_own_repeated_lines(spark):
    first, second, third = (prose(i, 12, 100000) for i in (51, 52, 53))
    rows = [(1, first), (7, f"{second}\n{first}"), (7, f"{first}\n{third}"), (None, third), (None, None)]
    left = sorted((r.doc_id or 0, r.text) for r in line_dedup.remove_repeated_lines(frame(spark, rows)).collect() if r.text is not None)
    assert left == [(0, third), (1, first), (7, ""), (7, second)]


def test_letters_of_rare_scripts_count(spark):
    docs = spark.createDataFrame([(1, "\U00020000\U00020001" * 9, "zh"), (2, "plain words here", "en")], "doc_id long, text string, lang string")
    assert {r.id: r.nearest for r in language.identify(docs, language.fit(docs)).collect()} == {1: "zh", 2: "en"}
