"""Corpus operators on small rows, against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import gc
import os
import random
import re
import weakref
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailrisk.llm import exact_dedup, language, licenses, mixing, near_dedup, packing, pieces, preferences, quality, token_files, top_k
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, size string"
WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean plain quay ridge shore trail".split()


def sentence(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts made up for the tests: nulls, blanks, copies, near copies, odd characters, one long text."""
    draw = random.Random(5)
    first = sentence(draw, 80)
    near = first.split()
    near[40] = "changed"
    other = sentence(draw, 3000)
    return [
        None, "", "  \n\t ", first, first, first.replace(" ", "\n"), " ".join(near), "one two", "one  two ", "One TWO",
        other, "é ▁ 日本 🙂 a\x00b\x85c", "<|endoftext|> x <|endoftext|>", "word  double   spaces ", sentence(draw, 60),
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", None, None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {r.doc_id: r for r in frame.collect()}


def test_exact_duplicates(documents, nothing, texts):
    dense = ["".join((t or "").split(" ")).translate({9: None, 10: None, 11: None, 12: None, 13: None}) for t in texts]
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(dense):
        groups.setdefault(t, []).append(i)
    found = by_id(exact_dedup.duplicate_groups(documents))
    assert len(found) == len(texts)
    for members in groups.values():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(members), i == keep)
    assert exact_dedup.duplicate_groups(nothing).count() == 0
    left = exact_dedup.drop_exact_duplicates(documents)
    assert left.columns == documents.columns and left.count() == len(groups)


def near_components(texts, words: int) -> list[int]:
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set()

    sets, component = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                least, most = sorted((component[i], component[j]))
                component = [least if c == most else c for c in component]
    return component


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_match_brute_force(documents, nothing, texts, words):
    found = by_id(near_dedup.near_duplicate_components(documents, words))
    assert [found[i].component_id for i in range(len(texts))] == near_components(texts, words)
    assert near_dedup.near_duplicate_components(nothing).count() == 0


def test_near_copies_of_one_text_form_one_component(spark):
    """Copies that differ from each other more than from their model are linked through it."""
    draw = random.Random(3)
    model = sentence(draw, 120).split()
    rows = [(500, " ".join(model))]
    for i in range(60):
        copy = list(model)
        for at in draw.sample(range(120), 3):
            copy[at] = f"new{i}x{at}"
        rows.append((i, " ".join(copy)))
    texts = [t for _, t in sorted(rows)]
    found = by_id(near_dedup.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), 4))
    expected = near_components(texts, 4)
    assert [found[i].component_id for i in range(60)] == expected[:60] and found[500].component_id == 0


@pytest.mark.parametrize("variants", [1000, 2])
def test_chains_of_near_copies_are_followed(spark, variants):
    """Each text is a changed copy of the one before or of the first, with rare or with common changes."""
    draw = random.Random(variants)
    texts = [sentence(draw, 150).split()]
    for i in range(150):
        copy = list(texts[-1] if i % 3 else texts[0])
        for at in draw.sample(range(0, 150, 5), 1 + i % 7):
            copy[at] = f"new{draw.randrange(variants)}x{at}"
        texts.append(copy)
    texts = [" ".join(t) for t in texts]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_dedup.near_duplicate_components(frame, 4))
    assert [found[i].component_id for i in range(len(texts))] == near_components(texts, 4)


def test_comparisons_do_not_grow_with_the_square_of_a_group(spark, monkeypatch):
    """Copies of one text, made up for the test, of which many share an edit with some others and many are too far from the text."""
    draw = random.Random(7)
    model = sentence(draw, 150).split()
    texts = [" ".join(model)]
    for i in range(500):
        copy = list(model)
        for at in draw.sample(range(0, 148, 5), 1 + i % 6):
            copy[at] = f"new{i}x{at}"
        if i % 2:
            del copy[2 + 5 * draw.randrange(12)]
        texts.append(" ".join(copy))
    compared, confirm = [], near_dedup.confirmed_links

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirm(pairs, *rest)

    monkeypatch.setattr(near_dedup, "confirmed_links", counted)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_dedup.near_duplicate_components(frame, 4))
    assert [found[i].component_id for i in range(len(texts))] == near_components(texts, 4)
    assert sum(compared) < 5 * len(texts), compared


def test_few_shingles_are_stored_to_find_near_copies(spark, monkeypatch):
    """Texts made up for the test: pairs that share most of their words but are too different, and near copies of each."""
    draw, texts = random.Random(11), []
    for _ in range(30):
        model = sentence(draw, 200).split()
        for changed in (0, 12):
            other = model[: 200 - changed] + sentence(draw, 3 * changed).split()
            texts += [" ".join(other), " ".join(other[1:])]
    stored, store = [], near_dedup.materialize

    def counted(frame):
        result = store(frame)
        stored.append(result.count())
        return result

    monkeypatch.setattr(near_dedup, "materialize", counted)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_dedup.near_duplicate_components(frame, 4))
    assert [found[i].component_id for i in range(len(texts))] == near_components(texts, 4)
    assert len({r.component_id for r in found.values()}) == 60
    assert max(stored) < 200 * len(texts) / 3, stored


def test_dropped_results_are_released_at_once(spark):
    gc.disable()
    try:
        frame = spark.range(9).groupBy("id").count()
        frame.collect()
        held = weakref.ref(frame._jdf)
        del frame
        near_dedup.free_shuffle_files(spark)
        assert held() is None
    finally:
        gc.enable()


def test_sketch_agreement_estimates_similarity():
    draw = np.random.default_rng(1)
    pool = draw.integers(0, 2**63, 1200).astype("uint64")
    a, b = np.unique(pool[:1000]), np.unique(pool[200:])
    rows = near_dedup.sketches([a, b, a[:1]], 2000)
    assert abs((rows[0] == rows[1]).mean() - 800 / 1200) < 0.06
    assert (rows != np.uint64(2**64 - 1)).all()


@pytest.mark.parametrize("partitions", [1, 60])
def test_top_k_deals_queries_out_in_even_blocks(spark, monkeypatch, partitions):
    packed, pack = [], top_k.blocks

    def kept(vectors, rows_at_once):
        packed.append((rows_at_once, pack(vectors, rows_at_once)))
        return packed[-1][1]

    monkeypatch.setattr(top_k, "blocks", kept)
    frame = spark.range(0, 9000, 1, partitions).select("id", F.array(F.col("id") % 50, F.col("id") % 7).alias("vector"))
    top_k.exact_top_k(frame, frame.limit(30), 3)
    for sizes in ([r.size for r in made.select("size").collect()] for rows, made in packed if rows == top_k.QUERY_BLOCK):
        assert len(sizes) == 9 and sum(sizes) == 9000  # three tasks with two full blocks and most of a third each


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-3, 4, (150, 6)).tolist()  # small numbers give many ties
    rows = [(i, v) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    found = top_k.exact_top_k(frame.where("id % 10 = 0"), frame, 7).collect()
    for q in range(0, 150, 10):
        scores = [(-int(np.dot(vectors[q], v)), i) for i, v in rows if i != q]
        expected = [(i, -s) for s, i in sorted(scores)[:7]]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == expected
    few = frame.where("id < 4")
    assert top_k.exact_top_k(few, few, 7).count() == 12
    assert top_k.exact_top_k(frame.limit(0), frame, 7).count() == 0


def test_vectors_with_undefined_components_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    frame = spark.createDataFrame(rows, "id long, x array<float>").select("id", top_k.whole_vector(F.col("x"), 64).alias("v"))
    assert {r.id: r.v for r in frame.collect()} == {1: [32, -1], 2: None, 3: None, 4: None, 5: None}


def test_packing_round_trip():
    draw = np.random.default_rng(3)
    documents = [(draw.random(n) * 2.0 ** draw.integers(0, 64, n)).astype("uint64") for n in (1, 0, 255, 256, 257, 900)]
    for ids, (words, blocks, escapes) in zip(documents, packing.pack_each(documents)):
        assert (packing.unpack(words, blocks, [len(ids)], escapes) == ids).all()
    small = np.ones(2560, "uint64")
    assert len(packing.pack(small, [2560])[0]) == 10 * 5  # 60 one-bit ids to a word, five words a block


def test_pieces_encode_as_the_library_does(monkeypatch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    library, codec = Tokenizer.from_file(file), token_files.PieceCodec(file)
    monkeypatch.setattr(token_files, "TABLE_PIECES", 500)
    # Made-up texts of characters on which the cutting of words depends.
    atoms = [*" \n\t\r'ab5!é—\u2019\xa0\u3000\x85²½中の\x00\x1c\x7f\u0301Жσ٣", "  ", "'s", "'ll", " a", "<|endoftext|>"]
    pick = random.Random(5)
    for _ in range(100):
        texts = ["".join(pick.choices(atoms, k=pick.choice((0, 1, 2, 3, 8, 25)))) for _ in range(40)]
        expected = [library.encode(text, add_special_tokens=False).ids + [7] for text in texts]
        assert [ids.tolist() for ids in codec.encode(texts, 7)] == expected


def test_distinct_words_of_known_pieces_are_not_encoded_again():
    codec = token_files.PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    codec.encode([" ".join(f"{a}{n}{b}" for a in "abc" for b in "xyz" for n in range(100))], 2)
    assert len(codec.table) <= 3 + 3 + 3 + 100 + 1  # 900 words


def test_reading_token_files_leaves_rows_in_place(spark, documents, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_token_files(documents, file, str(tmp_path / "ids"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = token_files.read_token_files(spark, str(tmp_path / "ids"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_token_files_match_the_tokenizer(spark, documents, nothing, texts, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(file)
    token_files.write_token_files(documents, file, str(tmp_path / "ids"))
    stored = token_files.read_token_files(spark, str(tmp_path / "ids"))
    stored = stored.withColumn("ids", token_files.stored_ids("words", "block_words", "n_ids", "escapes"))
    start = 0
    for row, text in zip(stored.orderBy("doc_id").collect(), texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (row.start, row.n_ids, row.ids) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_token_files(nothing, file, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_pieces_match_the_library(documents, nothing, texts):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    model = SentencePieceProcessor(model_file=file)
    found = by_id(pieces.encode_documents(documents, file))
    digests = by_id(pieces.encoded_digests(documents, file))
    for i, text in enumerate(texts):
        ids = [model.bos_id(), *model.encode(text or ""), model.eos_id()]
        assert (found[i].ids, found[i].decoded) == (ids, model.decode(ids))
        assert digests[i].ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert pieces.encode_documents(nothing, file).count() == 0


def test_licences(spark, nothing):
    # Licence lines made up for the test.
    texts = [
        "Licensed under the Apache License, Version 2.0.", "GNU General Public License v3; see the MIT license. CC-BY",
        None, "no such thing, submit licenses", "mit license " * 400, "éMIT license",
    ]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    labels = lambda i: {m.label for m in found[i].detections}
    assert labels(0) == {"apache-2.0"} and [m.start for m in found[0].phrases] == [3]
    assert "gpl-3.0" in labels(1) and "gpl" not in labels(1)
    assert [(m.label, m.start) for m in found[1].phrases] == [("gpl", 0), ("cc-by", 9), ("mit", 7)]
    assert found[2].n_words == 0 and not found[2].phrases and not found[3].phrases
    assert len(found[4].phrases) == 400 and found[5].phrases == []
    assert licenses.scan_licenses(nothing).count() == 0


def test_licence_keywords_are_found_in_one_pass(spark):
    # Licence lines made up for the test.
    texts = ["0BSD license or zero-clause BSD", "for noncommercial use only", "a limit on difficult musicals", "(LGPL v3)", "FreeBSD BSD license"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    labels = {i: [m.label for m in row.detections] for i, row in by_id(found).items()}
    assert labels == {0: ["0bsd", "0bsd"], 1: ["non-commercial"], 2: [], 3: ["lgpl-3.0"], 4: ["bsd-2-clause"]}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1 and "Contains(_words" not in plan


def test_licence_rules_hold_their_keyword():
    rules = licenses.signature_rules()
    assert len(rules) > 200 and {priority for priority, *_ in rules} == {1, 2, 3}
    assert all(set(keyword) <= set("abcdefghijklmnopqrstuvwxyz0123456789 ") for _, _, keyword, _ in rules)
    for _, _, keyword, expression in rules:
        # A keyword starts a word: it stands first, or after a space, a bar or a group.
        without_options = re.sub(r"\(\?:[^()]*\)\?", "", expression)
        assert re.search(rf"(?:^| |\||\(\?:|\)\??){keyword}", f"{expression} {without_options}")


def test_mix_comes_near_its_targets(spark, documents, nothing):
    draw = random.Random(9)
    rows = [(i, sentence(draw, draw.choice([3, 20, 150])), None if i % 9 == 0 else f"s{i % 4}") for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(frame).collect()
    assert len(found) == 300 and {r.copies for r in found} <= {0, 1, 2}
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 3
    assert abs(sum({r.source: r.target for r in found}.values()) - 1.5 * sum(r.size for r in found)) < 1e-6
    assert sorted(found) == sorted(mixing.mix_sources(frame.repartition(7)).collect())
    assert mixing.mix_sources(documents).count() == documents.count() and mixing.mix_sources(nothing).count() == 0
    assert mixing.take_mix(documents).columns == documents.columns


def test_mix_of_equally_long_documents_meets_its_targets(spark):
    rows = [(i, "one two three four", f"s{i % 3}") for i in range(1500)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in ("s0", "s1", "s2"):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 4


def test_preferences(spark):
    # Chat turns made up for the test.
    shared = [(0, "system", "Be brief."), (1, "user", "Hi")]
    sides = {
        (1, "chosen"): [*shared, (2, "assistant", "Hello!"), (3, "user", "Bye"), (4, "assistant", "See you")],
        (1, "rejected"): [*shared, (2, "assistant", "What?")],
        (2, "chosen"): shared, (2, "rejected"): [(0, None, None)],
        (3, "chosen"): shared, (3, "rejected"): shared,
    }
    rows = [(p, side, *turn) for (p, side), turns in sides.items() for turn in turns]
    frame = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")
    found = {r.pair_id: r for r in preferences.format_preferences(frame).collect()}
    one = found[1]
    assert one.prompt == "<|system|>\nBe brief.\n<|user|>\nHi\n" and one.rejected == "<|assistant|>\nWhat?\n"
    assert [one.chosen[m.start : m.start + m.length] for m in one.chosen_mask] == ["Hello!", "See you"]
    assert found[2].prompt == "" and found[2].rejected == "<||>\n\n" and found[2].rejected_mask == []
    assert found[3].prompt_turns == 2 and found[3].chosen == found[3].rejected == ""
    assert preferences.format_preferences(frame.limit(0)).count() == 0


def stored(spark, name: str):
    return spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")


def test_quality_on_held_out_documents(spark, documents, nothing):
    labels = stored(spark, "labels")
    found = quality.score_documents(stored(spark, "documents"), labels).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.95
    assert quality.score_documents(documents, labels.limit(0)).where("score = 0.5 AND predicted = 1").count() == documents.count()
    assert quality.score_documents(nothing, labels).count() == 0


def test_quality_features_see_the_longest_word_anywhere():
    words = ["word"] * 3000
    assert quality.features(" ".join([*words, "x" * 500]))[-1] == quality.features(" ".join(["x" * 500, *words]))[-1] == 5


def test_language_on_held_out_documents(spark, documents, nothing):
    table = stored(spark, "documents")
    found = language.identify_languages(table).where("held_out").join(table.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95
    odd = by_id(language.identify_languages(documents))
    assert odd[0].lang_pred == odd[2].lang_pred == "und" and odd[3].lang_pred == "en"
    assert language.identify_languages(nothing).count() == 0


def test_folds(spark):
    found = spark.range(50).select("id", language.held_out("id").alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 3 == 1) for r in found)
