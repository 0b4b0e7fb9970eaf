"""The corpus operators against brute force on small made-up texts."""

import collections
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartlens.llm import (components, decontamination, fingerprints, language, licenses, mixing, quality,
                          repeated_passages, repeats_index, similarity, text_arrays, token_counts, toxicity)
from cartlens.llm.tables import saved
from cartlens.session import checkpoint_root

WORD = re.compile("[^\x20\x09-\x0D]+")
FOLD = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def shingle_set(text, n):
    words = WORD.findall(text.translate(FOLD))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.fixture(scope="module")
def edited_copies(spark):
    """A hundred edited copies of one text, about half of them apart from all others."""
    rnd = random.Random(8)
    base = [f"w{i}" for i in range(100)]
    texts = {0: " ".join(base)}
    for i in range(1, 100):
        copy = list(base)
        for at in rnd.sample(range(100), rnd.randint(1, 9)):
            copy[at] = rnd.choice(["", "new", f"x{rnd.random()}"])
        texts[i] = " ".join(copy)
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts


@pytest.mark.parametrize("n, percent, crowd", [(3, 90, 32), (5, 80, 32), (2, 50, 32), (3, 90, 1), (2, 50, 1), (3, 80, 5)])
def test_similar_groups_equal_all_pairs(docs, by_id, edited_copies, monkeypatch, n, percent, crowd):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    docs, by_id = edited_copies if n == 3 else (docs, by_id)
    sets = {i: shingle_set(t, n) for i, t in by_id.items()}
    root = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs, n, percent / 100).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(set(root.values())) < len(root)


def _files_below(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_similar_groups_leave_only_their_result_on_disk(edited_copies):
    folder = checkpoint_root(edited_copies[0].sparkSession)
    before = _files_below(folder)
    similarity.similar_groups(edited_copies[0], 3, 0.9)
    left = {os.path.relpath(f, folder).split(os.sep)[1] for f in _files_below(folder) - before}
    assert "similar-groups" in left and left <= {"similar-groups", "component-edges"}


def test_saved_tables_leave_no_shuffle_files(spark):
    blocks = lambda: _files_below_any(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    before = blocks()
    rows = saved(spark.range(1000).selectExpr("id % 7 as k", "id").groupBy("k").agg(F.sum("id").alias("total")), "sums")
    assert blocks() <= before and rows.count() == 7


def _files_below_any(folders):
    return {f for folder in folders for d, _, names in os.walk(folder) for f in names if f.startswith("shuffle_")}


def test_similar_pair_that_both_nearly_match_a_third(spark):
    # Of 1,000 words each, the last two texts share 960, and all three share 940.
    name = lambda kind, n: [f"{kind}{i}" for i in range(n)]
    texts = [name("all", 940) + name("x", 60), name("all", 940) + name("both", 20) + name("y", 40),
             name("all", 940) + name("both", 20) + name("z", 40)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similarity.similar_groups(rows, 1, 0.9).collect()}
    assert got == {0: 0, 1: 1, 2: 1}


def test_components_of_a_long_path_and_a_loop(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(77, 77), (90, 80), (80, 90)], "a long, b long")
    got = {r.id: r.component for r in components.components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 77: 77, 80: 80, 90: 80}


@pytest.mark.parametrize("rows_in_index", [1 << 13, 2, 1])
def test_repeats_are_removed_byte_by_byte(docs, by_id, monkeypatch, rows_in_index):
    monkeypatch.setattr(repeated_passages, "_INDEX_ROWS", rows_in_index)
    largest, index = [], repeated_passages._index_copies
    monkeypatch.setattr(repeated_passages, "_index_copies", lambda rows, length: (
        largest.append(rows.groupBy("seed").count().agg(F.max("count")).first()[0] or 0), index(rows, length))[1])
    seen, want = set(), {}
    for i, text in by_id.items():
        raw = text.encode()
        gone = np.zeros(len(raw), dtype=bool)
        for p in range(len(raw) - 99):
            gone[p:p + 100] |= raw[p:p + 100] in seen
            seen.add(raw[p:p + 100])
        want[i] = (bytes(np.frombuffer(raw, np.uint8)[~gone]), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()))
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 1000
    assert largest[0] <= rows_in_index
    rows = repeated_passages.without_repeats(docs)
    assert rows.columns == docs.columns and rows.where("text is null").count() == 1


def test_index_finds_later_copies():
    rng = np.random.default_rng(0)
    for _ in range(60):
        parts = [bytes(rng.integers(97, 99, rng.integers(0, 30)).astype(np.uint8)) for _ in range(6)]
        data = np.frombuffer(b"\xff".join(parts + parts[:2]) + b"\xff", dtype=np.uint8)
        keys, size, raw, least = rng.permutation(len(data)), 5, data.tobytes(), {}
        for i in range(len(raw) - size + 1):
            least[raw[i:i + size]] = min(least.get(raw[i:i + size], len(raw)), keys[i])
        got = repeats_index.later_copies(data, keys, size)
        assert all(got[i] == (keys[i] > least[raw[i:i + size]])
                   for i in range(len(raw) - size + 1) if b"\xff" not in raw[i:i + size])


def test_token_counts_equal_the_tokenizer(spark, docs, by_id):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = {1001: "a<|endoftext|>b <|endoftext|>", 1002: "I'll  say:  'x'\x85\x1c\n\n 12³ ½ word's", 1003: "z" * 5000}
    rows = docs.select("doc_id", "text").unionAll(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    want = {i: len(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids) for i, t in {**by_id, **odd}.items()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(rows, path).collect()} == want


def test_contained_items_equal_exact_containment(spark, docs, by_id):
    items = {1: by_id[151 + 3 * 8][40:200], 2: "no such words stand here at all", 3: None, 4: "A, b!", 5: "漢字"}
    words = re.compile("[0-9a-z\x80-\U0010ffff]+")
    grams = lambda t, n: {tuple(w[i:i + n]) for w in [words.findall((t or "").translate(FOLD))] for i in range(len(w) - n + 1)}
    want = set()
    for item, text in items.items():
        n = min(5, len(words.findall((text or "").translate(FOLD))))
        want |= {(i, item) for i, t in by_id.items() if n and len(grams(text, n) & grams(t, n)) >= 0.8 * len(grams(text, n))}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table).collect()}
    assert got == want and len({i for _, i in want}) >= 3
    assert decontamination.without_contained_items(docs, table).count() == docs.count() - len({d for d, _ in want})


def test_license_phrases_and_damaged_notices(spark):
    rows = {1: "CC-BY, all rights reserved. All rights, reserved", 2: "cc by cc by", 3: None, 4: "licensed under the new Apache license, version 2.0",
            5: "all rights are reserved", 6: "accc by", 7: "The GNU general public  license"}
    spans = licenses.license_spans(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    exact = collections.defaultdict(list)
    for r in spans:
        if r.label in licenses.BASE_LABELS:
            exact[r.doc_id, r.label] += r.exact
    assert {k: sorted(v) for k, v in exact.items() if v} == {(1, "cc-by"): [0], (1, "reserved"): [2, 5], (2, "cc-by"): [0, 2], (7, "gpl"): [2]}
    assert [(r.label, r.start <= 1, r.end) for r in spans if r.doc_id == 4] == [("apache", True, 9)]


def test_repeated_words_are_no_notice(spark):
    mit = "permission is hereby granted free of charge to any person obtaining a copy of this software"
    rows = [(1, "a copy " * 14), (2, "in source " * 14), (3, "a copy " * 5 + mit + " a copy" * 5), (4, " ".join(reversed(mit.split()))),
            (5, mit.replace("free", "kindly and free").replace("any", "just any"))]
    spans = licenses.license_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.label) for r in spans} == {(3, "mit"), (5, "mit")}
    assert [(r.start <= 10, r.end >= 26, r.coverage) for r in spans if r.doc_id == 3] == [(True, True, 1.0)]


def test_a_word_in_front_does_not_split_an_insult(spark):
    # made-up insults of two words for the test
    rng = np.random.default_rng(5)
    plain = lambda n: " ".join("".join(rng.choice(list("lomira"), 4)) for _ in range(n))
    texts = [plain(20 + i % 3) + (" you dumbhead " if i % 3 == 0 else " ") + plain(20) for i in range(240)]
    model = toxicity.train(texts[:160], [int(i % 3 == 0) for i in range(160)])
    for front in ("", "word ", "lomi ra "):
        found = model.scores([(front + t).encode() for t in texts[160:]]) >= toxicity.THRESHOLD
        assert found.tolist() == [i % 3 == 0 for i in range(160, 240)]


def test_fingerprints_estimate_and_merge(spark, docs, by_id):
    pairs = docs.select("doc_id", "text").crossJoin(docs.where("doc_id in (151, 154, 163)").selectExpr("doc_id other", "text b"))
    rows = fingerprints.with_fingerprint(fingerprints.with_fingerprint(pairs, "text", "x"), "b", "y")
    x, y = F.col("x"), F.col("y")
    for r in rows.select("doc_id", "other", fingerprints.resemblance(x, y).alias("r"), fingerprints.containment(x, y).alias("c"),
                         fingerprints.distinct_count(x).alias("n")).collect():
        a, b = ({tuple(w[i:i + 5]) for w in [WORD.findall(by_id[d])] for i in range(max(1, len(w) - 4)) if w} for d in (r.doc_id, r.other))
        assert abs(r.r - jaccard(a, b)) < 0.15 and abs(r.n - len(a)) <= 0.3 * len(a)
        assert abs(r.c - (len(a & b) / len(a) if a else 1)) < 0.3


def test_next_document_wraps_around(docs, by_id):
    rows, following = fingerprints.next_document_window(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    got = {r.doc_id: r.n for r in rows.select("doc_id", "_copy", F.lead("doc_id").over(following).alias("n")).where("not _copy").collect()}
    ids = list(by_id)
    assert got == dict(zip(ids, ids[1:] + ids[:1]))


def test_mix_reaches_its_targets(spark, docs):
    rows = spark.createDataFrame([(i, "w " * (i % 9), ["a", "b", None][i % 3] if i % 10 else "c") for i in range(3000)],
                                 "doc_id long, text string, source string")
    got = mixing.mix_sources(rows).toPandas()
    assert (got.taken <= 3 * got["size"]).all() and len(got) == 3000
    sources = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(sources.taken - sources.target) <= 8).all()
    # a, b, c, null weigh 5, 2, 1, 5; c holds a tenth of the documents.
    level = sources["size"].sum() / 13
    assert np.allclose(sources.target, [5 * level, 2 * level, level, 5 * level])
    few = spark.createDataFrame([(1, "x " * 10, "a"), (2, "x " * 90, "b")], rows.schema)
    assert {r.source: r.target for r in mixing.mix_sources(few).collect()} == {"a": 30.0, "b": 70.0}
    assert mixing.mix_sources(docs.withColumn("Taken", F.lit("x"))).count() == docs.count()


def test_source_at_its_cap_is_taken_no_more_often(spark):
    rows = spark.range(20_000).selectExpr("id doc_id", "if(id % 50 = 0, '', 'a few words') text", "'a' source")
    rows = rows.unionAll(spark.createDataFrame([(-1, "w " * 500_000, "b")], rows.schema))
    got = {r.source: r for r in mixing.mix_sources(rows).groupBy("source").agg(
        F.max("repetitions").alias("most"), F.sum("taken").alias("taken"),
        F.first("target").alias("target")).collect()}
    assert got["a"].most == 3 and got["a"].taken == got["a"].target == 3 * 19_600 * 3


def test_language_and_toxicity_on_held_out_texts(spark):
    # made-up languages and insults for the test
    rng = np.random.default_rng(1)
    parts = {"xa": ["lo", "mi", "ra"], "xb": ["schk", "tz", "ung"], "unseen": ["ol", "tug", "arn"]}
    make = lambda lang, n: " ".join("".join(rng.choice(parts[lang], rng.integers(1, 4))) for _ in range(n))
    rows = [(i, make(lang, 30), lang) for i in range(160) for lang in [["xa", "xb"][i % 2]]] + [(900, None, "xa"), (901, "12 !", None), (902, "шщъ жюя", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(docs, language.fit_languages(docs.where("doc_id % 4 <> 0"))).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected for i, _, lang in rows[:160])
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[902].rejected
    model = language.fit_languages(docs.where("doc_id % 4 <> 0"))
    more = spark.createDataFrame([(i, make("unseen", 300)) for i in range(5)] + [(5, "lomi ra"), (6, "tzung schk")], "doc_id long, text string")
    far = {r.doc_id: r for r in language.identify_languages(more, model).collect()}
    assert all(far[i].rejected and far[i].score > 0.05 for i in range(5)) and not far[5].rejected and not far[6].rejected

    rude = [(i, t + (" you dumbhead, go" if i % 3 == 0 else "") + " " + make("xa", 20), int(i % 3 == 0)) for i, t, _ in rows[:160]]
    model = toxicity.train([t for _, t, _ in rude], [y for *_, y in rude])
    test = spark.createDataFrame([(1, make("xa", 50)), (2, make("xa", 40) + " dumbheed " + make("xa", 40)), (3, ""), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(test, model).collect()} == {1: 0, 2: 1, 3: 0, 4: 0}


@pytest.mark.parametrize("labels", ["doc_id < 0", "text is null", "text = '!!! ???'", "doc_id = 1"])
def test_languages_without_or_with_few_labels(docs, labels):
    rows = docs.withColumn("score", F.lit("old"))
    model = language.fit_languages(rows.where(labels).withColumn("lang", F.lit("xa")))
    got = language.identify_languages(rows, model).collect()
    assert {r.lang_pred for r in got} == ({"und", "xa"} if labels == "doc_id = 1" else {"und"})
    kept = language.in_known_languages(rows, model)
    assert kept.columns == rows.columns and 0 < kept.count() == sum(not r.rejected for r in got) < len(got)


def test_resampling_prefers_texts_like_the_target(docs, spark):
    rows = spark.createDataFrame([(i, ("good plain words here" if i % 2 else "b@d j#nk l1ne$") * 5) for i in range(100)], "doc_id long, text string")
    got = quality.resample(rows, rows.where("doc_id % 2 = 1 and doc_id < 40"), kept_share=0.5).collect()
    assert sum(r.selected for r in got) == 50 and all(r.selected == (r.doc_id % 2 == 1) for r in got)
    assert quality.resample(docs, docs.limit(0)).where("log_weight = 0").count() == docs.count()


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert similarity.similar_groups(none).count() == repeated_passages.remove_repeats(none).count() == 0
    assert mixing.mix_sources(none).count() == licenses.license_spans(none).count() == 0
    assert decontamination.contained_items(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    rows, _ = fingerprints.next_document_window(none)
    assert rows.count() == 0 and quality.resample(none, none).count() == 0


def test_texts_that_share_an_id_stay_whole(spark):
    part = " ".join(f"word{i}" for i in range(40))
    rows = [(1, part + " one"), (2, part + " two"), (2, "other " + part), (3, part + " three"), (3, part + " three"), (None, part)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, n_bytes string")
    got = sorted(((r.doc_id or 0, bytes(r.kept).decode()) for r in repeated_passages.remove_repeats(docs).collect()))
    assert got == [(0, part), (1, part + " one"), (2, "other " + part), (2, part + " two"), (3, "three"), (3, "three")]
    assert {r.n_bytes for r in repeated_passages.without_repeats(docs).collect()} == {"old"}


def test_toxicity_training_holds_few_copies_of_its_ngrams():
    rnd = random.Random(1)
    names = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 9))) for _ in range(3000)]
    texts = [" ".join(rnd.choices(names, k=400)) for _ in range(4000)]  # made-up words
    tracemalloc.start()
    toxicity.train(texts, [i % 2 for i in range(4000)], rounds=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6


def test_seeds_are_found_in_small_blocks():
    rnd = random.Random(3)
    texts = [" ".join(str(rnd.randrange(5000)) for _ in range(400)) for _ in range(600)]  # made-up numbers
    tracemalloc.start()
    found = sum(len(repeated_passages.seeds(block)[0]) for _, block in text_arrays.blocks(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 20_000
    assert peak < 12e6


def test_repeats_index_holds_few_surroundings_at_a_time():
    class Task:
        """Runs the function of a mapInArrow step in this process."""
        repartition = sortWithinPartitions = lambda self, *columns: self
        mapInArrow = lambda self, run, schema: run

    # Made up for the test: seeds that each stand in eight passages, with one letter changed.
    draw, rows = random.Random(2), []
    for seed in range(1500):
        passage = draw.randbytes(176).hex().encode()[:176]
        rows += [(seed, 1500 * copy + seed, 76, passage[:copy] + b"-" + passage[copy + 1:]) for copy in range(8)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["seed", "doc_id", "place", "bytes"])
    run = repeated_passages._index_copies(Task(), 100)
    tracemalloc.start()
    copies = sum(len(spans) for spans in run(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert copies == 1500 * 7
    assert peak < 60e6


def test_tasks_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n_bytes": [batch.nbytes]})

    docs = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("word "), 10_000).alias("text"))
    found = [r.n_bytes for r in saved(docs.mapInArrow(sizes, "n_bytes long"), "batch-sizes").collect()]
    assert sum(found) >= 400 * 50_000 and max(found) < 5 << 20
