"""The text operators against brute-force versions, round trips and held-out rows, on small invented texts."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import byte_pair, decontamination, language, near_duplicates, quality_classifier, quality_rules, repeated_chunks, repeated_strings, sharding, text_blocks, warc
from tessera.llm.queries import ranks_file
from tessera.llm.training_rows import sample_classes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed, n, letters="abcdefghilmnoprstuv"):
    """Made-up words, for the tests only."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 9))) for _ in range(n))


PASSAGE = prose(1, 60)


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts, exact and near copies, shared passages, and odd rows: nulls, blanks, ties, repeats, clashing names."""
    base = prose(2, 200)
    texts = [prose(10 + i, 80) for i in range(20)]
    texts += [base, base, base.upper(), base + " tail", base.replace(" ", ",  ", 3), "start " + base]
    texts += [f"{prose(50 + i, 60)} {PASSAGE} {prose(70 + i, 40)}" for i in range(12)]
    texts += ["", None, "   \n", "!!! ???", "one", "One!", "é" * 300, "a" * 1000, "word " * 3000, PASSAGE + "\0" + PASSAGE, "12 34"]
    rows = [(i, t, "x", i % 3, None) for i, t in enumerate(texts)]
    rows += [rows[3], (None, prose(99, 40), None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, doc int, score double").repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def test_similarity_classes_equal_all_pairs(docs, texts):
    sets = []
    for _, text in texts:
        own = words(text)
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group, links = list(range(len(sets))), [0] * len(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                group = [group[j] if g == group[i] else g for g in group]
    names = {g: min((k for (k, _), h in zip(texts, group) if h == g and k is not None), default=None) for g in group}
    expected = Counter((k, names[g], n) for (k, _), g, n in zip(texts, group, links))
    found = near_duplicates.similarity_classes(docs).collect()
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found) == expected


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 7)
    base = prose(5, 400).split()
    near = [" ".join([*base[: 2 * i], f"new{i}", *base[2 * i + 1 :]]) for i in range(30)]
    frame = spark.createDataFrame(list(enumerate(near)), "doc_id long, text string")
    rows = near_duplicates.similarity_classes(frame).collect()
    assert {(r.class_id, r.n_links) for r in rows} == {(0, 29)}


def test_one_document_of_each_class_stays(docs):
    classes = near_duplicates.similarity_classes(docs).where("class_id is not null")
    kept = near_duplicates.keep_first_of_class(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert set(ids) - {None} == {r.class_id for r in classes.collect()} and ids.count(3) == 1


def test_columns_named_like_helpers_are_kept(docs):
    clashing = docs.withColumn("_doc", F.lit("mine")).withColumn("component", F.lit("too"))
    kept = near_duplicates.keep_first_of_class(clashing)
    assert kept.columns == clashing.columns
    assert {(r[0], r[1]) for r in kept.select("_doc", "component").distinct().collect()} == {("mine", "too")}


def test_long_words_of_two_letters_are_told_apart():
    """The made-up words follow the parity of one bits, a pattern for which polynomial sums agree."""
    signs = np.array([i.bit_count() % 2 for i in range(4096)], np.uint8)
    data = np.concatenate([signs, 1 - signs]) + np.uint8(97)
    first, second = text_blocks.hash_spans(data, np.array([0, 4096]), np.array([4096, 8192]))
    assert first != second
    same = text_blocks.hash_spans(np.concatenate([data, data]), np.array([0, 4096, 8192]), np.array([4096, 8192, 12288]))
    assert same.tolist() == [first, second, first]


def test_samples_stay_bounded_without_keys(spark):
    rows = spark.range(40_000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit("en").alias("lang"))
    assert 300 < sample_classes(rows, "lang", "doc_id", "text", 500).count() < 700


def test_contamination_equals_word_by_word_search(spark, docs, texts):
    items = [(1, PASSAGE), (2, " ".join(PASSAGE.split()[5:10])), (3, None), (4, "!"), (None, prose(10, 80)), (5, prose(11, 14)), (5, "12 34")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[i : i + 13])].add(item)
    expected = Counter()
    for key, text in texts:
        own, hit, found = words(text), set(), set()
        for i in range(len(own)):
            for n in {len(w) for w in windows}:
                if len(own[i : i + n]) == n and tuple(own[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(own[i : i + n])]
        expected[key, len(own), len(hit), tuple(sorted(str(x) for x in found if x)), bool(hit) and 20 * len(hit) >= len(own)] += 1
    for part_bytes in (1 << 20, 200):  # at once, and in parts
        marked = decontamination.mark_contamination(docs, benchmark, part_bytes=part_bytes)
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in marked.collect()) == expected
    clean = decontamination.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(n for row, n in expected.items() if not row[-1])


def strings_by_all_windows(texts):
    data = [(t or "").encode() for _, t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    expected = Counter()
    for (key, _), own in zip(texts, data):
        inside = np.zeros(len(own) + 1, bool)
        for i in range(len(own) - 199):
            inside[i : i + 200] |= seen[own[i : i + 200]] > 1
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside]).astype(int)))
        expected[key, len(own), tuple(edges.tolist()), bytes(b for b, gone in zip(own, inside) if not gone)] += 1
    return expected


def test_repeated_strings_equal_all_windows(docs, texts):
    found = repeated_strings.remove_repeated_strings(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, tuple(r.removed), bytes(r.kept)) for r in found) == strings_by_all_windows(texts)


def test_common_line_gives_few_ranges(spark, monkeypatch):
    """Made-up texts around one line of 150 bytes; some share more on one side of it or on both."""
    halve, sizes = repeated_strings._halves, []

    def counted(parts, length):
        halves = halve(parts, length)
        sizes.append((parts.count(), halves.count()))
        return halves

    monkeypatch.setattr(repeated_strings, "_halves", counted)
    line, r = prose(300, 60)[:150], random.Random(6)
    rows = []
    for i in range(120):
        before, after = prose(400 + i % 50, 40)[-r.randint(0, 90) :], prose(500 + i % 40, 40)[: r.randint(0, 90)]
        rows.append((i, f"{prose(600 + i, 30)}{before}{line}{after}{prose(800 + i, 30)}"))
    found = repeated_strings.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = strings_by_all_windows(rows)
    assert 10 < sum(n for row, n in expected.items() if row[2]) < 110
    assert Counter((r.doc_id, r.n_bytes, tuple(r.removed), bytes(r.kept)) for r in found) == expected
    # Each surrounding has at most two open ranges, one at each end of what it shares, at every step.
    assert sizes and sum(halves for _, halves in sizes) < 20 * sizes[0][0] and all(after <= 4 * sizes[0][0] for _, after in sizes)


def test_shared_passages_stay_in_one_document(docs):
    cut = repeated_chunks.remove_repeated_chunks(docs)
    assert cut.columns == [*docs.columns, "removed_spans"] and cut.count() == docs.count()
    holders = cut.where(F.col("doc_id").between(26, 37)).collect()
    assert sum(not r.removed_spans for r in holders) <= 1
    assert all(r.removed_spans == [] for r in cut.where("doc_id < 20 and doc_id <> 3").collect())
    before = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    for r in cut.where("doc_id is not null").collect():
        assert r.text == (None if before[r.doc_id] is None else repeated_chunks.cut_out(before[r.doc_id], r.removed_spans))


def test_phrases_of_several_documents_are_no_passage(spark):
    """Made-up texts: others hold every 90 bytes of the first, but none holds 100."""
    whole = prose(200, 80)
    starts = repeated_chunks.chunk_bounds(np.frombuffer(whole.encode(), np.uint8), np.array([0, len(whole)])).tolist()
    rows = [whole] + [f"{whole[s : s + 90]}{mark}{prose(1000 * s + i, 20)}" for s in starts for i, mark in enumerate("#+=*")]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert repeated_chunks.remove_repeated_chunks(frame).where("doc_id = 0").first().removed_spans == []


def test_runs_of_chunks_reach_both_ends():
    texts = ["", prose(201, 90), "short", prose(202, 90), ""]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)])
    edges = np.union1d(repeated_chunks.chunk_bounds(data, offsets), offsets).tolist()
    expected = set()
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        own = [e for e in edges if a <= e <= b]
        for e in own:
            expected |= {(e, x) for x in own if x - e >= 100 and not any(e + 100 <= y < x for y in own)}
            expected |= {(x, e) for x in own if e - x >= 100 and not any(x < y <= e - 100 for y in own)}
    low, high, _ = repeated_chunks.chunk_runs(data, offsets, 100)
    assert list(zip(low.tolist(), high.tolist())) == sorted(expected)


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 3, 5, 10, 101):
        assert sorted(r[0] for r in spark.range(n).select(sharding.permute(F.col("id"), n, 3)).collect()) == list(range(n))


def test_shards_are_even_gapless_and_reproducible(docs):
    rows = docs.select("doc_id", F.length("text").alias("size"))
    placed = sharding.assign_shards(rows, 4).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(map(str, placed)) == sorted(map(str, sharding.assign_shards(rows.repartition(7), 4).collect()))
    assert sharding.assign_shards(rows.limit(0), 4).count() == 0


@pytest.mark.parametrize("archive_bytes", [1, 600, warc.ARCHIVE_BYTES])
def test_archives_give_back_every_page(spark, tmp_path, archive_bytes):
    pages = [(1, "u", "x" * 2000), (2, None, "x" * 2000), (3, "a\r\nb: c", "y\r\n\r\n" * 500), (4, "v", None), (5, "v", "é"), (6, "v", "é"), (None, None, "x" * 2000), (7, "w", "z" * (17 << 20))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_streams(warc.page_records(frame), f"{tmp_path}/streams", records_a_file=3)
    warc.normalise(spark, f"{tmp_path}/streams", f"{tmp_path}/archives", archive_bytes=archive_bytes)
    found = set(map(tuple, warc.read_archives(spark, f"{tmp_path}/archives").collect()))
    expected = set()
    for page, _, html in pages:
        data = (html or "").encode()
        refers = "2" if data == b"x" * 2000 and page != 2 else None
        expected.add((page and str(page), len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers))
    assert found == expected

    wanted = spark.createDataFrame([(2,), (7,), (2,), (99,), (None,)], "page_id long")
    assert set(map(tuple, warc.find_records(spark, f"{tmp_path}/archives", wanted).collect())) == {r for r in expected if r[0] in ("2", "7")}
    assert warc.read_index(spark, f"{tmp_path}/archives").count() == len(pages)


def test_archives_of_no_pages(spark, tmp_path):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_streams(warc.page_records(frame), f"{tmp_path}/streams")
    warc.normalise(spark, f"{tmp_path}/streams", f"{tmp_path}/archives")
    assert warc.read_archives(spark, f"{tmp_path}/archives").isEmpty() and warc.read_index(spark, f"{tmp_path}/archives").isEmpty()


def test_records_are_found_in_any_pieces():
    records = [b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (n, b"\r\n" * (n // 2)) for n in (0, 10, 400)]
    stream = b"".join(records)
    for size in (1, 7, 64, 10_000):
        assert list(warc.split_records(stream[i : i + size] for i in range(0, len(stream), size))) == records
    with pytest.raises(ValueError):
        list(warc.split_records([stream[:-1]]))


def test_statistics_equal_plain_counts(docs, texts):
    def counts(text):
        own, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        again = {j for i in range(len(own) - 4) if runs[tuple(own[i : i + 5])] > 1 for j in range(i, i + 5)}
        return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)

    found = quality_rules.text_statistics(docs.select("doc_id", "text")).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == Counter((k, *counts(t)) for k, t in texts)


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented good texts, and bad ones full of marks or of one word; every fifth is held out."""
    rows = [(i, (prose(i, 60), prose(i, 60).replace(" ", "*** "), "spam " * 50)[(i % 3) * (i % 2)], int(i % 2 == 0 or i % 3 == 0), ("ab", "cd")[i % 2]) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, lang string")


def test_learned_rules_separate_labels(labelled, docs):
    judged = quality_rules.judge_quality(labelled, labelled.select("doc_id", "quality")).join(labelled.select("doc_id", "quality"), "doc_id")
    assert judged.where("kept <> (quality = 1)").count() <= 6
    assert quality_rules.judge_quality(docs, labelled.limit(0)).where("not kept and not base_failed").count() == 0


def test_classifier_ranks_held_out_texts(labelled, docs):
    model = quality_classifier.fit_quality(labelled.where("doc_id % 5 > 0"))
    scored = quality_classifier.score_quality(labelled.where("doc_id % 5 = 0"), model).join(labelled, "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in scored]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_quality(docs, model).collect())
    empty = quality_classifier.fit_quality(labelled.limit(0))
    assert {r.score for r in quality_classifier.score_quality(docs, empty).collect()} == {0.5}


def test_languages_are_told_apart(spark, docs):
    letters = {"en": "abcdehiort", "de": "ehinrstuzk", "fr": "aéiloqtuvx", "es": "aciñoqruyz"}  # made-up languages
    rows = [(i, prose(i, 30, letters[name]), name) for i, name in enumerate(list(letters) * 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(frame.where("doc_id % 5 > 0"))
    found = language.identify_language(frame.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = language.identify_language(docs, model).collect()
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) and 0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in language.identify_language(docs, language.fit_languages(frame.limit(0))).collect()} == {"und"}


def test_encoding_by_halves_equals_encoding_at_once(docs):
    encoder = byte_pair.encoding(ranks_file())
    parts = ["a", "the ", "'s", "'re", "'", "  ", "\n", " ", "1", "23", "!", "é", "中", "\t", "...", "́", "<|endoftext|>"]
    r = random.Random(4)
    for _ in range(2000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 40)))
        ids = encoder.encode_ordinary(text)
        assert byte_pair.encode(text, encoder, 1) == byte_pair.encode(text, encoder, 5) == ids
        assert byte_pair.decode(ids, encoder, 2) == text.encode()
    encoded = byte_pair.encode_column(docs, ranks_file())
    assert all(r.token_ids == encoder.encode_ordinary(r.text or "") for r in encoded.collect())
    decoded = byte_pair.decode_column(encoded, ranks_file()).collect()
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in decoded)


def test_very_long_runs_are_encoded():
    encoder = byte_pair.encoding(ranks_file())
    for text in (" " * 2_000_000, "^" * 700_000 + "a b", "word " + " " * 300_000 + "word" + "7" * 100_000, "'s" * 9_000 + "s" * 90_000):
        assert byte_pair.decode(byte_pair.encode(text, encoder), encoder) == text.encode()
    for text in (" " * 30_000 + "a", "x" * 20_000 + "'ll " + "!" * 20_000 + " 12", "é" * 9_000 + "\n" * 9_000):
        assert byte_pair.encode(text, encoder) == encoder.encode_ordinary(text)


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.similarity_classes(none).count() == near_duplicates.keep_first_of_class(none).count() == 0
    assert repeated_strings.remove_repeated_strings(none).count() == repeated_chunks.remove_repeated_chunks(none).count() == 0
    assert decontamination.mark_contamination(none, benchmark).count() == 0
    assert decontamination.mark_contamination(docs, benchmark).where("contaminated").count() == 0
    assert quality_rules.text_statistics(none).count() == byte_pair.encode_column(none, ranks_file()).count() == 0


def test_pipeline_stages_keep_the_columns(spark, data_root):
    import corpus_pipeline

    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, tables), "stage")
        assert docs.columns == columns
    assert rows * 0.7 < docs.count() < rows
    assert corpus_pipeline.tokenize(spark, docs, tables).where("size(token_ids) = 0 and text <> ''").count() == 0


def test_unlabelled_documents_stay(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "some words", None), (2, "één", None), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}
