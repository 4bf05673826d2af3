"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages, vectors and personal values here are made up for the tests.
"""

from __future__ import annotations

import base64
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
import tokenizers
import xxhash
import zstandard
from pyspark.sql import functions as F

from clickrec.llm import scoring, vectors
from clickrec.llm.attention import AttentionModel, Subwords, blocks_of
from clickrec.llm.common import stored
from clickrec.llm.compression import judge_compression, one_byte_a_letter, within_bands
from clickrec.llm.language import (
    UNKNOWN, LanguageModel, code_points, expected_pieces, fit_languages, identify_language,
    log_chances, piece_key, vocabulary_path,
)
from clickrec.llm.mixing import in_training_order, mix_sources
from clickrec.llm.packing import pack_documents, plan_packing
from clickrec.llm.pseudonyms import pseudonymise
from clickrec.llm.scoring import score_texts
from clickrec.llm.sharding import interleave_shards
from clickrec.llm.simhash import covering_masks, fingerprint, simhash_groups, similar_fingerprints
from clickrec.llm.templates import extract_main_text
from clickrec.llm.vectors import similar_vectors

SCHEMA = "doc_id long, text string, lang string, source string, size string, `_slice` int"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, repeated rows, a very long text and columns named like inner ones."""
    word = random.Random(3)
    long = " ".join(word.choice("sun moon star tree leaf rain".split()) for _ in range(30_000))
    rows = [(1, "The sun is up and the day is long", "en", "a"), (2, None, "en", "a"),
            (3, "", None, None), (4, " \n\t ", "de", None), (None, "no id here", None, "b"),
            (5, "same text twice", "en", "b"), (5, "same text twice", "en", "b"),
            (6, long, "en", "c"), (7, "12345 !!", "fr", "c")]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


OPERATORS = [simhash_groups, interleave_shards, mix_sources, judge_compression, pack_documents,
             lambda d: pseudonymise(d, "key"), lambda d: score_texts(d, F.lit(True)),
             lambda d: identify_language(d, fit_languages(d, vocabulary_path()))]


@pytest.mark.parametrize("operator", OPERATORS)
def test_odd_and_empty_tables(odd, operator):
    result = operator(odd)
    if operator is not pack_documents:
        assert sorted(map(str, (r.doc_id for r in result.select("doc_id").collect()))) == sorted(
            map(str, (r.doc_id for r in odd.select("doc_id").collect())))
    assert operator(odd.where("false")).count() == 0


def test_fingerprint_is_bitwise_majority():
    words = "a b c d e f g".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert fingerprint("A b\nC  d e f g") == expected
    assert fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(None) == fingerprint(" ") == 0


def test_masks_cover_any_four_bits():
    masks, pick = covering_masks(4), random.Random(1)
    for _ in range(5000):
        changed = sum(1 << b for b in pick.sample(range(64), 4))
        assert any(not m % 2**64 & changed for m in masks)


@pytest.mark.parametrize("largest", [8192, 3])
def test_fingerprint_links_match_brute_force(spark, largest):
    pick = random.Random(2)
    points = {pick.getrandbits(64) for _ in range(60)}
    for point in list(points)[:20]:
        for _ in range(8):
            point ^= sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5)))
            points.add(point)
    signed = [p - (1 << 64) if p >> 63 else p for p in points]

    def groups(nodes, links):
        label = {n: n for n in nodes}
        for _ in nodes:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        return label

    expected = groups(signed, [(a, b) for a in signed for b in signed
                               if a < b and ((a ^ b) % 2**64).bit_count() <= 4])
    found = similar_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"),
                                 largest=largest)
    assert groups(signed, [(r.a, r.b) for r in found.collect()]) == expected


def test_mixture_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), "en", s) for i, s in
            enumerate(["a"] * 900 + ["b"] * 900 + [None] * 900)]
    mixed = mix_sources(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    by_source = {r["source"]: r for r in mixed.groupBy("row.source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"),
        F.first("source_size").alias("size")).collect()}
    total = sum(r["size"] for r in by_source.values())
    assert math.isclose(sum(r["target"] for r in by_source.values()), 1.5 * total)
    assert by_source["a"]["target"] == 2 * by_source["a"]["size"]
    assert math.isclose(by_source["b"]["target"], 2 * by_source[None]["target"])
    assert all(abs(r["taken"] - r["target"]) <= 7 for r in by_source.values())
    assert in_training_order(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_shards_are_equal_and_match_the_mixture(spark):
    rows = [(i, str(i), "en", "a" if i % 3 else None, "x", 1) for i in range(1000)]
    shards = interleave_shards(spark.createDataFrame(rows, SCHEMA), 7).collect()
    for shard in range(7):
        own = [r for r in shards if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own))) and len(own) in (142, 143)
        assert abs(sum(r.row.source is None for r in own) - 334 / 7) <= 2


def test_packing_plan_is_tight_and_overlap_free():
    pick = random.Random(4)
    counts = Counter(pick.randint(1, 100) for _ in range(3000))
    used = Counter()
    for length, rank, sequence, offset in (runs := sorted(plan_packing(counts, 100))):
        later = [r[1] for r in runs if r[0] == length and r[1] > rank]
        for k in range(min(later, default=counts[length]) - rank):
            used.update((sequence + k, offset + at) for at in range(length))
    assert max(used.values()) == 1 and max(offset for _, offset in used) < 100
    assert len({s for s, _ in used}) <= 1.02 * len(used) / 100 + 1


def test_packed_ids_give_back_the_texts(spark, odd):
    from clickrec.llm.packing import byte_encoder
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(odd.where("doc_id = 6"), path, keep_ids=True).orderBy("piece").collect()
    ids = [i for p in pieces for i in p.ids]
    assert ids.pop() == 2 and all(p.length == 1024 for p in pieces[1:])
    assert byte_encoder(path).decode(ids) == odd.where("doc_id = 6").first().text


def test_packed_ids_follow_the_vocabulary_definition(spark):
    folder = os.environ["TOKENIZER_DIR"]
    exact = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["one <|endoftext|> two", "far" + " " * 1_500_000 + "apart", "we'll  see"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pack_documents(rows, keep_ids=True).orderBy("doc_id", "piece").collect()
    for doc, text in enumerate(texts):
        ids = [i for r in found if r.doc_id == doc for i in r.ids]
        assert ids == exact.encode(text, add_special_tokens=False).ids + [2]


def test_pseudonyms_keep_formats_and_links(spark):
    texts = ["write to ann.lee7@mail.example.org or +1 (555) 555-1234.", "ann.lee7@mail.example.org",
             "card 4539 1488 0343 6467, no card 4539 1488 0343 6468", "at 10.0.0.7, v1.2.3",
             "born 1990-02-28, never 1990-02-31", "nothing here 4.0"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in pseudonymise(rows, "key").orderBy("doc_id").collect()]
    assert new[0].split()[2] == new[1] != texts[1] and new[1].endswith("@mail.example.org")
    card = new[2][5:24].replace(" ", "")
    worth = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(card))]
    assert sum(w - 9 * (w > 9) for w in worth) % 10 == 0 and new[2][5:24] != texts[2][5:24]
    assert new[2][24:] == texts[2][24:] and new[3].endswith(", v1.2.3") and new[3] != texts[3]
    assert new[4] != texts[4] and new[4].endswith("1990-02-31") and new[5] == texts[5]


def test_adjacent_personal_values_are_replaced_as_if_alone(spark):
    # Made-up values.
    values = ["+1 (843) 555-7672", "+44 20 7946 0958", "843-555-7672", "4539148803436467",
              "4539 1488 0343 6467", "3782 822463 10005", "170.106.47.218", "1990-02-28",
              "28.02.1990", "123-45-6789", "ann.lee7@mail.example.org"]
    texts = values + [f"{a} {b}" for a in values for b in values] + ["4539 1488 0343 6467 123"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {texts[r.doc_id]: r.text for r in pseudonymise(rows, "key").collect()}
    assert all(new[v] != v for v in values)
    assert new.pop("4539 1488 0343 6467 123") == new["4539 1488 0343 6467"] + " 123"
    wrong = [f"{a} {b}" for a in values for b in values if new[f"{a} {b}"] != f"{new[a]} {new[b]}"]
    assert not wrong


def test_quality_counts(spark):
    text = "a b c a b c\nx # y\nx # y\n" + " ".join(f"word{i}" for i in range(60))
    row = judge_compression(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (72, 2, 1, 12)
    assert row.word_chars == sum(map(len, text.split())) and not row.base_failed


def test_long_prose_is_kept_and_an_encoded_tail_is_found(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    texts = sorted({r.text for r in spark.read.parquet(f"{folder}/documents.parquet")
                    .join(good, "doc_id").where("lang = 'en'").select("text").collect()})
    random.Random(1).shuffle(texts)
    prose, compressor = "\n".join(texts).encode(), zstandard.ZstdCompressor(level=3)
    assert all(within_bands(prose[:n], compressor) for n in (1 << 14, 1 << 16, 1 << 18, 1 << 20))
    # Made-up encoded data behind running text.
    tail = base64.b64encode(random.Random(1).randbytes(3060))
    assert not within_bands(prose[:1 << 14] + tail, compressor)


def test_languages_are_told_apart_on_held_out_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("text rlike '[a-z]{3}'")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    model = fit_languages(docs.where(~held_out), vocabulary_path())
    found = identify_language(docs.where(held_out), model)
    assert found.agg(F.avg((F.col("lang_pred") == F.col("row.lang")).cast("int"))).first()[0] > 0.95


def test_rare_languages_are_learned(spark):
    common = spark.range(40_000).select("id", F.lit("the sun is up").alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([(-1, "słońce wschodzi", "pl"), (-2, "aurinko nousee", "fi")],
                                 common.schema)
    model = fit_languages(common.union(rare), vocabulary_path(), id_column="id", rounds=1)
    assert model.languages == ("en", "fi", "pl")


def test_word_chances_sum_over_all_segmentations():
    pieces = {"▁": 0.1, "▁a": 0.2, "a": 0.15, "b": 0.05, "ab": 0.3, "ba": 0.1, "aba": 0.1}
    keys = np.array([piece_key(code_points(p)) for p in pieces], np.uint64)
    order = np.argsort(keys)
    chances = np.append(np.array(list(pieces.values()))[order], UNKNOWN)[:, None]
    model = LanguageModel(("x",), keys[order], chances, 3)

    def ways(rest: str):
        """Every segmentation as (probability, pieces)."""
        if not rest:
            yield 1.0, ()
        for n in range(1, min(3, len(rest)) + 1):
            chance = pieces.get(rest[:n], UNKNOWN if n == 1 else 0)
            if chance:
                for other, tail in ways(rest[n:]):
                    yield chance * other, (rest[:n], *tail)

    words, counts = ["ab", "ababba", "q", "aqab", "b"], np.array([3, 1, 2, 5, 1])
    totals = [sum(chance for chance, _ in ways("▁" + w)) for w in words]
    assert np.allclose(log_chances(words, model)[:, 0], np.log(totals))
    uses: Counter = Counter()
    for word, n, total in zip(words, counts, totals):
        for chance, used in ways("▁" + word):
            for piece in used:
                uses[piece] += n * chance / total
    found = expected_pieces(words, counts, 0, model)
    assert np.allclose(found[:-1], [uses[p] for p in np.array(list(pieces))[order]])
    assert math.isclose(found[-1], uses["q"])
    long_word = "ab" * 5000
    assert np.isfinite(log_chances([long_word], model)).all()
    assert log_chances([], model).shape == (0, 1)


def test_vector_links_match_brute_force(spark):
    random_ = np.random.default_rng(6)
    base = random_.normal(size=(40, 8))
    x = np.concatenate([base, base[:30] + random_.normal(scale=0.25, size=(30, 8)), base[:3]])
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    rows += [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    label = np.arange(len(x))
    for _ in x:
        label = np.array([min([label[i], *label[near[i]]]) for i in range(len(x))])
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"), block_rows=16).collect()}
    assert [found[i].n_links for i in range(len(x))] == near.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(len(x))] == label.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in (100, 101, 102))


def test_a_vector_goes_to_few_tasks_however_many_blocks_there_are(spark):
    blocks = spark.range(64)
    pairs = blocks.toDF("a").crossJoin(blocks.toDF("b")).where("a <= b")
    tasks = vectors._in_ranges(pairs, 64, 1 << 20).selectExpr(
        "explode(array(a, b)) as block", "range_a", "range_b").distinct()
    assert {r["count"] for r in tasks.groupBy("block").count().collect()} == {8}


def test_page_text_without_template_and_furniture(spark):
    pages = [(i, f"https://shop.example/{i}", f"<div>We sell shoes</div><nav>Home</nav><article>"
              f"<h1>Story&nbsp;{i}</h1><p>Half<b>way</b><p>There &amp; back</article>"
              f"<div class='comments'>First!</div>") for i in range(12)]
    rows = spark.createDataFrame(pages + [(99, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert found.pop(99) == ""
    assert found == {i: f"Story {i} Halfway There & back" for i in range(12)}


def test_headings_and_sections_named_for_their_subject_stay(spark):
    page = ("<article><h2 id='related-work'>Related work</h2><p>A</p><div class='social-history'>B</div>"
            "<section id='search-for-truth'>C</section><div class='share-buttons'>Share</div></article>")
    deep = "<div>" * 8000 + "end"
    rows = spark.createDataFrame([(1, None, page), (2, None, deep), (2, None, deep)],
                                 "page_id long, url string, html string")
    found = [r.text for r in extract_main_text(rows).orderBy("page_id").collect()]
    assert found == ["Related work A B C", "end", "end"]
    assert extract_main_text(rows.where("false")).count() == 0


# Made-up texts of which one alone could stop a job or spoil its result.
HARD_TEXTS = ["x a@b" + ".cd" * 5000, "a" * 2000 + "@mail.example.org", "\u00a0" * 1_500_000,
              "\u4e00" * 60 + " \u0416" * 60, "9" * 100_000, "1 " * 50_000, "² ½ ① Ⅷ", "<div>" * 20_000]


@pytest.mark.parametrize("operator", OPERATORS)
def test_no_single_text_stops_a_job(spark, operator):
    rows = [(i, t, "en", "a", "x", 1) for i, t in enumerate([*HARD_TEXTS, "plain words here"])]
    found = operator(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({r.doc_id for r in found}) == len(rows)
    for row in found:
        assert "score" not in row or math.isfinite(row.score)


def test_texts_without_letters_have_no_language(spark):
    rows = spark.createDataFrame([(1, "the sun is up", "en"), (2, "² ½ ① Ⅷ", None)],
                                 "doc_id long, text string, lang string")
    model = fit_languages(rows, vocabulary_path())
    assert [r.lang_pred for r in identify_language(rows, model).orderBy("doc_id").collect()] == ["en", "und"]


def test_quality_does_not_depend_on_the_script(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and doc_id % 4 = 0")
    latin = "abcdefghijklmnopqrstuvwxyz"
    latin += latin.upper()
    cyrillic = "".join(chr(0x430 + i) for i in range(26)) + "".join(chr(0x410 + i) for i in range(26))
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(good, "doc_id", "left_semi")
    kept = [judge_compression(d).where("kept").count() for d in (
        docs.where("lang = 'en'"),
        docs.where("lang = 'en'").withColumn("text", F.translate("text", latin, cyrillic)))]
    assert kept[0] == kept[1] > 100


def test_recoding_letters_costs_no_more_than_the_text_is_long():
    text = "Zażółć gęślą jaźń \U0001f600"
    data = text.encode()
    assert one_byte_a_letter(text, data) == bytes(sorted(set(text)).index(c) for c in text)
    started = time.process_time()
    for _ in range(1000):
        one_byte_a_letter(text, data)
    assert time.process_time() - started < 1


def test_vectors_of_many_lengths_all_stay(spark):
    rows = spark.range(1001).select(F.col("id").alias("vec_id"), F.array_repeat(
        F.lit(1.0), (F.col("id") + 1).cast("int")).alias("embedding"))
    found = similar_vectors(rows.union(rows.where("vec_id = 7").selectExpr("5000L", "embedding")))
    assert found.count() == 1002 and found.where("n_links = 1").count() == 2


def test_subwords_of_all_texts_are_counted(spark):
    texts = spark.range(6000).select("id", F.lit("red sun").alias("text"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids, counts = scoring.subword_counts(scoring.word_counts(texts), 6000, path)
    assert counts.tolist() == [6000] * 3 and len(set(ids)) == 3


def test_held_out_texts_score_above_the_word_baseline(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    means = score_texts(docs, ~held_out).where(held_out).agg(F.avg("score"), F.avg("base_score")).first()
    print(means)
    assert means[0] > means[1]


def test_word_baseline_matches_brute_force(spark, sf0001, monkeypatch):
    monkeypatch.setattr(scoring, "COMMON_SHARE", 1e-3)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [0] for r in docs.collect()}
    counts = Counter(w for i, words in texts.items() if i % 2 for w in words)
    scale = math.log10(counts.total() + 0.5 * (len(counts) + 1))
    for row in score_texts(docs, F.col("doc_id") % 2 == 1).collect():
        words = texts[row.doc_id]
        assert row.n_known == sum(counts[w] > 0 for w in words)
        assert math.isclose(row.base_score, sum(math.log10(counts[w] + 0.5) - scale for w in words))
        assert row.score < 0


def test_attention_probabilities_and_gradients():
    words = Subwords(np.arange(300), np.arange(300, 0, -1.0), 3000)
    model = AttentionModel(words)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    first = np.arange(words.n, dtype=np.int32).reshape(-1, 1)
    blocks, begins, _ = blocks_of(list(first))
    assert math.isclose(np.exp(model.log_chances(blocks, begins)[:, 0]).sum(), 1, rel_tol=1e-6)
    blocks, begins, _ = blocks_of([np.arange(40, dtype=np.int32) * 7, np.arange(9, dtype=np.int32)])
    for name, slope in model.gradients(blocks, begins).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        loss = []
        for step in (1e-5, -1e-5):
            model.weights[name][at] += step
            loss.append(-model.log_chances(blocks, begins).sum() / 49)
            model.weights[name][at] -= step
        assert math.isclose(slope[at], (loss[0] - loss[1]) / 2e-5, rel_tol=1e-3)


def test_the_model_is_trained_on_every_distinct_text(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(scoring, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    texts = spark.range(6000).select(F.concat(F.lit("red sun "), F.col("id") % 5000).alias("text"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counts = scoring.subword_counts(scoring.word_counts(texts), 6000, path)
    subwords = Subwords(*counts, scoring.byte_encoder(path).n_vocab + 1)
    scoring.fit_attention(texts, subwords, path)
    assert kept[0].count() == 5000
