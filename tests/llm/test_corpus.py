"""Corpus operators on small made-up rows, against brute force, round trips or held-out labels."""

import io
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from feedloom.llm import language, mixing, near_duplicates, packing, perplexity, personal_data
from feedloom.llm import quality_classifier, token_frames, tokens, top_k, toxicity, word_pairs
from feedloom.llm.components import components
from feedloom.plans._io import persist
from feedloom.session import work_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"
LONG = "word " * 30_000


def made_up(spark, n=60):
    """Rows with nulls, empty and long texts, repeated rows and a column that operators use inside."""
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdeé", k=5)) for _ in range(300)]
    rows = [(k, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 90))), "en", f"s{k % 3}", 0, "x") for k in range(n)]
    odd = [(None, "no id here", None, None, None, None), (n, None, "en", "s1", 0, "x"), (n + 1, "", "en", None, 0, "x")]
    return spark.createDataFrame(rows + [rows[0]] * 2 + odd + [(n + 2, LONG, "en", "s1", 0, "x")], DOCS)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_have_the_ids_of_whole_texts(name):
    rng = random.Random(2)
    letters = [*"aZébÄß÷İŞ,.!'sS  \n\t\xa0\x1c\x85中😀<|endoftext|>", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(3_000)]
    whole = Tokenizer.from_file(vocabulary(name))
    for text, ids in zip(texts, tokens.PieceEncoder(vocabulary(name)).encode(texts, 7)):
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 7]


def test_token_files_round_trip(spark):
    docs, path = made_up(spark), work_path(spark, "frames")
    shards = token_frames.write_token_frames(docs, path, vocabulary("word_bpe_49k.json"), 1)
    found = token_frames.read_digests(shards, path).orderBy("start").collect()
    assert len(found) == docs.count() and found[0].doc_id is None
    assert all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:]))
    shard = max(shards.collect(), key=lambda s: s.n_docs)
    ids = token_frames.read_documents(f"{path}/{shard.file}", [r.doc_id for r in found])
    assert all(zlib.crc32(ids[r.doc_id].tobytes()) == r.ids_crc32 for r in found if r.doc_id in ids)
    assert token_frames.write_token_frames(docs.limit(0), f"{path}/none", vocabulary("word_bpe_49k.json"), 1).count() == 0


def test_damaged_frame_is_noticed():
    out = io.BytesIO()
    writer = token_frames.FrameWriter(out)
    writer.add(5, b"\1\0\0\0" * 9)
    writer.close()
    reader = token_frames.FrameReader(out)
    reader.entries = reader.entries.copy()
    reader.entries["checksum"][0] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        reader.frame(0)


def test_packing_places_every_token_once(spark):
    docs = made_up(spark)
    pieces = packing.pack_documents(docs, work_path(spark, "pack"), vocabulary("byte_bpe_50k.json"), 1, 128).toPandas()
    placed = pieces.sort_values(["sequence_id", "offset"])
    at = placed["sequence_id"] * 128 + placed["offset"]
    assert (at.to_numpy() == np.cumsum(placed["length"]) - placed["length"]).all()
    assert pieces[pieces["start"] == 0]["doc_tokens"].sum() == pieces["length"].sum()
    assert (pieces["start"] == 0).sum() == docs.count()


def test_packing_shuffles_no_token_ids(spark):
    pieces = packing.pack_documents(made_up(spark), work_path(spark, "pack"), vocabulary("byte_bpe_50k.json"), 1, 128)
    assert "Exchange" not in pieces._jdf.queryExecution().executedPlan().toString()


def test_packed_sequences_hold_the_tokens_of_their_texts(spark):
    texts = ["one text", "another text of the same document", "word " * 3_000]
    docs = spark.createDataFrame([(1, texts[0], "s"), (1, texts[1], "s"), (2, texts[2], "s")], "doc_id long, text string, source string")
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("sequence_id", "offset").collect()
    ids = [k for piece in pieces for k in piece.ids]
    whole = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    ends = [0, *(k + 1 for k, token in enumerate(ids) if token == 1)]
    assert sorted(whole.decode(ids[a : b - 1]) for a, b in zip(ends, ends[1:])) == sorted(texts)


def test_personal_data_spans(spark):
    text = "é a@b.c_x@d.e 1.2.3.4.5 300.1.1.1 +1 (755) 555-9729, 4111 1111 1111 1111"
    docs = spark.createDataFrame([(1, text), (2, None), (2, ""), (3, "7" * 50_000)], "doc_id long, text string")
    found = {(r.document.doc_id, *((s.kind, text[s.start : s.end]) for s in r.spans)) for r in personal_data.find_spans(docs).collect()}
    kinds = [("email", "a@b.c"), ("email", "_x@d.e"), ("ip", "1.2.3.4"), ("phone", "+1 (755) 555-9729"), ("card", "4111 1111 1111 1111")]
    assert found == {(1, *kinds), (2,), (3,)}
    assert personal_data.redact(docs).where("doc_id = 1").first().text == "é <email><email> <ip>.5 300.1.1.1 <phone>, <card>"


def test_contexts_of_known_identifiers_reveal_others(spark):
    rows = [(k, f"write to user{k}@mail.com today and rest") for k in range(20)] + [(99, "write to key-8813-zz today and rest")]
    found = personal_data.find_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [s.kind for s in found.where("document.doc_id = 99").first().spans] == ["context"]


def test_grouped_identifiers_are_found_whole(spark):
    # Made-up identifiers; the last text has ordinary numbers where no identifier stood before.
    grouped = ["GB29 NWBK 6016 1331 9268 19", "0755 555 9729", "(0755) 555-9729"]
    texts = [f"write to user{k}@mail.com today and rest" for k in range(30)] + [f"write to {g} today and rest" for g in grouped]
    rows = spark.createDataFrame(list(enumerate([*texts, "in 2019 1200 people came"])), "doc_id long, text string")
    found = {r.document.doc_id: r.spans for r in personal_data.find_spans(rows).where("document.doc_id >= 30").collect()}
    cut = lambda k: [texts[k][s.start : s.end] for s in found[k]]
    assert [cut(30), cut(31), found[33]] == [[grouped[0]], [grouped[1]], []] and cut(32)[0].endswith("555-9729")


def test_mix_meets_targets(spark):
    known, pieces = mixing.mix(made_up(spark), block_words=16)
    taken = known.join(pieces.groupBy("row").agg(F.sum("words").alias("taken")), "row", "left").fillna(0, ["taken"]).toPandas()
    sums = taken.assign(source=taken["source_size"]).groupby("source").agg(t=("taken", "sum"), w=("target", "first"))
    assert (abs(sums["t"] - sums["w"]) <= 1).all() and (taken["taken"] <= 2 * taken["size"]).all()
    assert abs(sums["w"].sum() - 1.5 * taken["size"].sum()) < 1
    mixed = mixing.mixed_documents(made_up(spark))
    assert mixed.columns == made_up(spark).columns and mixed.count() > 0


def test_permutation_and_its_inverse(spark):
    there = mixing.shuffled(F.col("id"), F.lit(1_000), F.lit(5))
    rows = spark.range(1_000).select("id", there.alias("to")).withColumn("back", mixing.shuffled(F.col("to"), F.lit(1_000), F.lit(5), True))
    assert rows.where("id <> back").count() == 0 and rows.select("to").distinct().count() == 1_000


def test_components(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(70, 60), (60, 80)], "a long, b long")
    assert dict(components(links).collect()) == {k: 0 for k in range(41)} | {k: 60 for k in (60, 70, 80)}


def test_near_duplicates(spark):
    base = [f"w{k}" for k in range(100)]
    near = base[:98] + ["x", "y"]
    far = base[:60] + [f"z{k}" for k in range(40)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(near), " ".join(far), "", None, "two words", LONG]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {k: (k, True) for k in range(8)} | {1: (0, False), 2: (0, False)}
    assert near_duplicates.drop_near_duplicates(docs.union(docs)).count() == 6
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(4)
    for size in (1, 30, 400, 5_000):
        x, y = (rng.integers(0, 2 * size, size).astype("u8") * np.uint64(0x9E3779B97F4A7C15) for _ in "xy")
        apart = near_duplicates.parities(np.unique(x)) ^ near_duplicates.parities(np.unique(y))
        assert sum(int(word).bit_count() for word in apart.view("u8")) <= len(np.setxor1d(x, y))


def test_top_k_with_ties(spark):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.integers(-9, 9, (300, 6)), np.ones((60, 6), "i8")])
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + [(900, None)], "vec_id long, components array<long>")
    for query, found in top_k.top_k(rows, F.col("vec_id") % 20 == 0, 5).toPandas().groupby("query_id"):
        scores = x @ x[query]
        best = [k for k in np.lexsort((np.arange(len(x)), -scores)) if k != query][:5]
        assert found.sort_values("rank")["vec_id"].tolist() == best


def test_top_k_of_odd_vectors(spark):
    # Vectors of two lengths, many copies, and more of them than results; then none at all.
    x = np.zeros((400, 5), "i8")
    x[:300] = [3, -1, 2, 0, 0]
    x[300:] = np.random.default_rng(2).integers(-4, 4, (100, 5))
    rows = spark.createDataFrame([(k, v[:3].tolist() if k < 300 else v.tolist()) for k, v in enumerate(x)], "vec_id long, components array<long>")
    found = top_k.top_k(rows, F.col("vec_id") % 20 == 0, 5).toPandas()
    for query in range(0, 400, 20):
        best = [k for k in np.lexsort((np.arange(400), -(x @ x[query]))) if k != query][:5]
        assert found[found["query_id"] == query].sort_values("rank")["vec_id"].tolist() == best
    assert top_k.top_k(rows.limit(0), F.col("vec_id") % 20 == 0, 5).isEmpty()


def test_kneser_ney_is_a_distribution():
    rng = np.random.default_rng(5)
    counts = np.where(rng.random((40, 40)) < 0.3, rng.integers(1, 9, (40, 40)), 0)
    counts[7], counts[:, 9] = 0, 0  # one word is never followed, another never follows
    before = np.array([(counts == 1).sum(1), (counts == 2).sum(1), (counts > 2).sum(1), counts.sum(1)])
    after = (counts > 0).sum(0)
    tallies = [np.bincount(np.minimum(c, 5).ravel(), minlength=6) for c in (counts, after)]
    chances = [word_pairs.kneser_ney(row, np.repeat(before[:, [k]], 40, 1), after, *tallies) for k, row in enumerate(counts)]
    assert np.allclose(np.sum(chances, 1), 1) and np.min(chances) > 0


def test_word_pairs_are_counted_over_all_blocks(spark, monkeypatch):
    """The chances from many small blocks are those of all texts counted at once."""
    texts = ["a b a b c", "b c a", "", "a b", None, "c c a b"] * 3 + ["new words"]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = []
    for chars in (1, 10**6):
        monkeypatch.setattr(perplexity, "BLOCK_CHARS", chars)
        blocks = persist(spark, perplexity.read_blocks(docs.coalesce(1)), "blocks")
        found.append({r.doc_id: r.log_perplexity for r in word_pairs.log_perplexities(blocks, ["doc_id"]).collect()})
    assert found[0].keys() == set(range(len(texts))) and found[0][2] is None
    seen = [["^", *t.split()] for t in texts if t]
    texts_with = Counter(pair for t in seen for pair in set(zip(t, t[1:])))
    words = sorted({w for t in seen for w in t})
    counts = np.array([[max(0, texts_with[v, w] - 1) for w in words] for v in words])
    before = np.array([(counts == 1).sum(1), (counts == 2).sum(1), (counts > 2).sum(1), counts.sum(1)])
    after = (counts > 0).sum(0)
    pairs = np.array([n - 1 for n in texts_with.values()])
    tallies = [np.bincount(np.minimum(c, 5), minlength=6) for c in (pairs, after)]
    for k, text in enumerate(texts):
        if text:
            at = [words.index(w) for w in ["^", *text.split()]]
            chances = word_pairs.kneser_ney(counts[at[:-1], at[1:]], before[:, at[:-1]], after[at[1:]], *tallies)
            assert np.allclose([found[0][k], found[1][k]], -np.log(chances).mean())


@pytest.mark.parametrize("letters", ["abcdefghij", "\u0430\u0431\u0432\u0433\u0434\u0435\u0436\u0437", "".join(map(chr, range(0x4E00, 0x5200)))])
def test_noise_and_shuffled_words_leave_the_band(spark, letters):
    # Made-up language: each word is followed by one of four others. Ideographs stand without spaces.
    rng = random.Random(8)
    joint = "" if letters[0] > "\u3000" else " "
    words = list(letters) if not joint else ["".join(rng.choices(letters, k=6)) for _ in range(1_000)]
    after = {w: rng.sample(words, 4) for w in words}

    def text(n=600):
        out = [rng.choice(words)]
        while len(out) < n:
            out.append(rng.choice(after[out[-1]]))
        return out

    spaced = lambda found: joint.join(found) if joint else " ".join("".join(found[k : k + 9]) for k in range(0, len(found), 9))
    texts = [text() for _ in range(150)]
    shuffled = [rng.sample(t, len(t)) for t in (text() for _ in range(5))]
    noise = ["".join(rng.choices(letters, k=7)) + " " for _ in range(300)]
    rows = [*map(spaced, texts), *map(spaced, shuffled), "".join(noise)]
    docs = spark.createDataFrame([(k, t, "xx") for k, t in enumerate(rows)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in perplexity.apply_quality_rules(docs).where("kept").collect()}
    assert kept == set(range(150))


def test_quality_rules(spark):
    texts = ["a b c d " * 20, " ".join(f"u{k}" for k in range(60)), "x\n\nx\n x | #", None]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in perplexity.apply_quality_rules(docs).collect()}
    assert (found[0].n_repeat_words, found[0].base_failed, found[1].kept) == (80, True, True)
    assert (found[2].n_words, found[2].word_chars, found[2].n_symbols, found[2].n_dup_lines) == (5, 5, 2, 1)
    assert found[3].base_failed and not found[3].kept


def test_classifiers_learn(spark):
    rng = random.Random(3)
    plain = [" ".join(rng.choices(["lala", "mimi", "toto", "the"], k=30)) for _ in range(80)]
    sample = pd.DataFrame({"text": plain[:40] + [t + " scumbag" for t in plain[40:]], "label": [0] * 40 + [1] * 40})
    docs = spark.createDataFrame([(0, plain[0]), (1, plain[1] + " Scumbag!"), (2, None), (3, ""), (4, plain[2] + " scumbag")], "doc_id long, text string")
    field = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(sample)).collect()}
    assert [field[k].predicted for k in range(5)] == [0, 1, 0, 0, 1]
    assert field[1].spans[0].start == len(plain[1]) + 1
    quality = {r.doc_id: r.score for r in quality_classifier.score(docs, quality_classifier.train(sample), 0.3).collect()}
    assert quality[4] > 0.5 > quality[0]


def test_every_typical_word_labels_tokens():
    # Made-up texts: each toxic one holds two of five insults, one clean text in forty quotes one, and a passage is copied.
    rng = random.Random(6)
    insults = ["scumbag", "halfwit", "dimwit", "nitwit", "twerp"]
    plain = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(300)]
    texts, toxic = [], []
    for k in range(800):
        words = rng.choices(plain, k=30)
        for insult in rng.sample(insults, 2) if k % 2 else [insults[k // 40 % 5]] * (k % 40 == 0):
            words.insert(rng.randrange(30), insult)
        texts.append(" ".join(words) + " read our copied footer here" * (k % 8 == 1))
        toxic.append(k % 2 == 1)
    number = {}
    numbered = [np.array([number.setdefault(w, len(number)) for w in t.encode().split()], "i4") for t in texts]
    marked = toxicity.toxic_words(list(number), numbered, np.array(toxic))
    assert {w.decode() for w, m in zip(number, marked) if m} == set(insults)


def test_quality_of_texts_without_spaces(spark):
    # Made-up texts: a common vocabulary for 60 characters, then words that only one label has.
    rng = random.Random(8)
    endings = [["春天", "花园", "河流"], ["抽奖", "点击", "免费"]]
    texts = ["".join(rng.choices("的一是不了人我在有他", k=60) + rng.choices(endings[k % 2], k=20)) for k in range(240)]
    model = quality_classifier.train(pd.DataFrame({"text": texts[:200], "label": [k % 2 for k in range(200)]}))
    docs = spark.createDataFrame(list(enumerate(texts))[200:], "doc_id long, text string")
    assert all(r.predicted == r.doc_id % 2 for r in quality_classifier.score(docs, model, 0.5).collect())


def test_languages(spark):
    sample = pd.DataFrame({"text": ["the cat sat on the mat " * 9, "der hund und die katze " * 9], "label": ["en", "de"]})
    docs = spark.createDataFrame([(0, "the mat"), (1, "die katze und der hund"), (2, None), (3, "12 !")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.predict(docs, language.train(sample)).collect()}
    assert found == {0: "en", 1: "de", 2: "und", 3: "und"}


def test_languages_of_large_alphabets(spark):
    # Made-up texts: every one opens with the same banner, and two languages have hundreds of letters each.
    rng = random.Random(9)
    scripts = {"zh": range(0x4E00, 0x5000), "ko": range(0xAC00, 0xAE00), "gothic": range(0x10330, 0x1034A)}
    text = lambda lang, n: "".join(chr(rng.choice(scripts[lang])) for _ in range(n))
    rows = [("free licence for everybody " * 20 + text(lang, 3_000), lang) for lang in scripts for _ in range(40)]
    model = language.train(pd.DataFrame(rows, columns=["text", "label"]))
    docs = spark.createDataFrame([(k, text(lang, 30)) for k, lang in enumerate(scripts)] * 2, "doc_id long, text string")
    found = language.predict(docs, model).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(k, lang) for k, lang in enumerate(scripts) for _ in "ab"]
    assert language.predict(docs.limit(0), model).count() == 0
