"""Operators on whole texts against the libraries' own results and plain Python. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from medallion.llm import byte_bpe, jaccard_join, language_mix, licence_scan, personal_data, piece_counts, source_mix
from medallion.llm.queries import tokenizer_file

PARTS = [" ", "  ", "\n", "\t", "a", "the", "ing", "é", "ß", "漢字", "😀", "▁", "0", "12", ".", "''", "'s", "<s>", "\x00", "    ", "aaaa"]


def mixed_texts(count: int) -> list[str]:
    draw = random.Random(3)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 40))) for _ in range(count)]
    texts += ["".join(draw.choice(string.printable) for _ in range(draw.randint(1, 200))) for _ in range(count // 4)]
    return texts + ["", " ", "a" * 5000, " " * 300, "=" * 77]


def frame(spark, texts, **more):
    rows = [(i, text, *(values[i] for values in more.values())) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {name} string" for name in more))


def test_piece_counts_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = tokenizer_file("piece_bpe_32k.model")
    texts = mixed_texts(4000)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert piece_counts.PieceCounter(model).count(texts) == [len(ids) for ids in library.encode(texts)]
    found = piece_counts.count_tokens(frame(spark, ["é a", None, "x " * 5000]), model).orderBy("doc_id").collect()
    assert [tuple(row) for row in found][:2] == [(0, 4, 2, False), (1, 0, 0, False)]
    assert found[2].over_limit


def test_byte_encoding_equals_the_library_and_decodes(spark):
    tiktoken = pytest.importorskip("tiktoken")
    raw = tokenizer_file("byte_bpe_50k.tiktoken")
    encoder = byte_bpe.ByteBpe(raw)
    ranks = {token: i for i, token in enumerate(encoder.tokens)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = mixed_texts(4000)
    ids = encoder.encode(texts)
    assert ids == library.encode_ordinary_batch(texts)
    assert [encoder.decode(one).decode() for one in ids] == texts
    # The newest letters and numbers of Unicode, which the library's own tables lack.
    newest = sorted(encoder.unknown)
    beside = [before + one + after for one in newest[:: len(newest) // 500 + 1] for before, after in [("a", "中"), (" ", "1"), ("\n", " ")]]
    assert encoder.encode(beside) == library.encode_ordinary_batch(beside)
    row = byte_bpe.round_trip_digests(frame(spark, [None]), raw).first()
    assert row.n_tokens == 0 and row.ids_sha256 == row.decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_appending_keeps_the_prefix_and_gives_the_same_encoding():
    encoder = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_50k.tiktoken"))
    before, _, _ = encoder.last_tokens([b"understand"])
    longer = encoder.last_tokens([b"understandings"], known=[before])
    assert encoder.tokens_of(*longer) == encoder.encode_words([b"understandings"])
    edited = encoder.last_tokens([b"understood"], known=[before[:7]])  # the first seven bytes are the same
    assert encoder.tokens_of(*edited) == encoder.encode_words([b"understood"])


def test_licence_phrases_are_found_where_they_stand():
    words = "under the mit license apache version 2 cc by nc licensed 0 É".split()
    draw = random.Random(4)
    texts = [draw.choice(" -/\n").join(draw.choice(words) for _ in range(draw.randint(0, 25))) for _ in range(5000)]
    for text, found in zip(texts, licence_scan.LicenceScanner().scan(texts)):
        split = re.split(r"[ \-/\n]+", text) if text else []
        places = [
            at
            for phrase in licence_scan.PHRASES
            for at in range(len(split))
            if split[at : at + len(phrase.split())] == phrase.split()
        ]
        assert found[:4] == (len(split), len(places), min(places, default=None), max(places, default=None))


def test_a_changed_notice_is_still_recognised(spark):
    notice = (
        "Redistribution and use in source and binary forms, with or without changes, are permitted provided that the "
        "following conditions are met"
    )
    rows = licence_scan.scan_licences(frame(spark, [notice, "a walk in the park", None])).orderBy("doc_id").collect()
    assert [(row.base_labels, row.labels) for row in rows] == [("", "bsd"), ("", ""), ("", "")]
    assert 0.75 <= rows[0].score < 1


def test_versions_and_variants_of_a_licence_are_told_apart():
    header = (
        "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public "
        "License as published by the Free Software Foundation{} either version {} of the License, or any later version."
    )
    cases = {
        header.format("program", ";", "", ";", "2"): "gpl-2",
        header.format("program", ":", "", ",", "3"): "gpl-3",
        header.format("library", ";", "Lesser ", ";", "2.1"): "lgpl-2.1",
        header.format("program", ":", "Affero ", ",", "3"): "agpl-3",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        "Licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    }
    both = " and some other words that stand between the two of them ".join(list(cases)[:2])
    found = licence_scan.LicenceScanner().scan([*cases, both])
    assert [row[5] for row in found] == [*cases.values(), "gpl-2,gpl-3"]


def similar_groups(texts: list[str | None]) -> list[int]:
    """Components by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if one == high else one for one in group]
    return group


def test_similar_texts_are_grouped_as_by_comparing_all_pairs(spark):
    draw = random.Random(8)
    texts: list[str | None] = [None, "", "  ", "one", "One", "one two three", "one two"]
    for _ in range(40):
        base = [f"w{draw.randint(0, 400)}" for _ in range(draw.choice([5, 8, 20, 60, 200]))]
        for _ in range(draw.randint(1, 8)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = f"x{draw.randint(0, 9)}"
            texts.append(" ".join(copy))
    texts += [texts[20]] * 5
    found = jaccard_join.similar_components(frame(spark, texts)).orderBy("doc_id").collect()
    assert [row.component_id for row in found] == similar_groups(texts)
    kept = jaccard_join.without_near_copies(frame(spark, texts))
    assert kept.count() == len(set(similar_groups(texts)))


def test_texts_are_fetched_once_for_each_close_pair(spark, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(12))
    texts = [f"{passage} " + " ".join(f"t{i}w{j}" for j in range(30)) for i in range(40)]
    texts += [f"{texts[0]} end", f"{texts[1]} end"]
    # Long texts that share three quarters of their word sequences: their sketches cannot tell them apart.
    texts += [" ".join(f"{'x' if i % 35 == 0 else 'l'}{i}" for i in range(6000)), " ".join(f"l{i}" for i in range(6000))]
    compared, compare = [], jaccard_join.similar_pairs

    def counted(pairs, *others):
        compared.extend(frozenset((row.a, row.b)) for row in pairs.select("a", "b").collect())
        return compare(pairs, *others)

    monkeypatch.setattr(jaccard_join, "similar_pairs", counted)
    found = jaccard_join.similar_components(frame(spark, texts)).orderBy("doc_id").collect()
    assert [row.component_id for row in found] == [*range(40), 0, 1, 42, 43]
    assert len(compared) == len(set(compared)) == 3


def test_long_texts_that_only_share_a_passage_are_not_fetched(spark, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(1500))
    texts = [f"{passage} " + " ".join(f"t{i}w{j}" for j in range(2500)) for i in range(3)]
    texts.append(f"{texts[1]} end")
    fetched, write = [], jaccard_join.stage

    def counted(rows, purpose):
        written = write(rows, purpose)
        fetched.extend(row.row.key for row in written.collect() if purpose == "compared-rows")
        return written

    monkeypatch.setattr(jaccard_join, "stage", counted)
    found = jaccard_join.similar_components(frame(spark, texts)).orderBy("doc_id").collect()
    assert [row.component_id for row in found] == [0, 1, 2, 1]
    assert sorted(fetched) == [1, 3]


def test_sketches_never_differ_in_more_bits_than_the_sets_in_word_sequences():
    import numpy as np

    draw = np.random.default_rng(3)
    for size in (3, 500, 1030, 2040, 5000):
        one = np.unique(draw.integers(0, 1 << 63, size, np.uint64))
        other = np.unique(np.concatenate([one[size // 10 :], draw.integers(0, 1 << 63, size // 8, np.uint64)]))
        for of in (jaccard_join.sketch, jaccard_join.long_sketch):
            first, second = of(one), of(other)
            if len(first) and len(second):
                assert jaccard_join.differing_bits(first, second) <= len(np.setxor1d(one, other))
                assert jaccard_join.differing_bits(second, first) == jaccard_join.differing_bits(first, second)
    assert len(jaccard_join.long_sketch(one)) * 64 >= len(one)


def test_rows_that_share_a_key_are_judged_by_their_own_texts(spark):
    one, other = "one two three four five six seven eight", "a wholly different text of nine words in all"
    rows = [(1, one, "x"), (5, one, "x"), (5, other, "x"), (7, other, "y"), (7, other, "y"), (None, "z", "n"), (None, None, "n"), (8, None, "n")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_shingles string")
    kept = jaccard_join.without_near_copies(table)
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[i] for i in (0, 2, 5, 6, 7)], key=str)
    assert jaccard_join.without_near_copies(table.limit(0)).count() == 0


def test_no_similar_sets_are_without_a_common_signature():
    import numpy as np

    grams, draw, compared = jaccard_join.GramSets(), np.random.default_rng(1), 0
    levels = draw.integers(0, 256, jaccard_join.PART_CLASSES).astype(np.uint8)
    for _ in range(5000):
        one = np.unique(draw.integers(0, 1 << 63, int(np.exp(draw.uniform(0, 6))), np.uint64))
        changed = int(draw.integers(0, len(one) // 4 + 1))
        other = np.unique(np.concatenate([one[changed // 2 :], draw.integers(0, 1 << 63, changed - changed // 2, np.uint64)]))
        common = len(np.intersect1d(one, other))
        if common and 100 * common >= 80 * (len(one) + len(other) - common):
            compared += 1
            assert len(np.intersect1d(grams.signatures(one, levels), grams.signatures(other, levels)))
    assert compared > 2000


def test_personal_data_is_found_and_redacted(spark):
    texts = [
        "Write to ann@mail.example.com or call +1 (212) 555-0101.",
        "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; host 10.0.0.255, not 10.0.0.256.",
        "No data here.",
        None,
        "",
    ]
    rows = [row.text for row in personal_data.redact(frame(spark, texts)).orderBy("doc_id").collect()]
    assert rows[0] == "Write to [EMAIL] or call [PHONE]."
    assert rows[1] == "Card [CARD], not 4111 1111 1111 1112; host [IP], not 10.0.0.256."
    assert rows[2:] == texts[2:]


def test_texts_without_personal_data_are_not_shuffled(spark):
    # Made-up addresses.
    address = F.when(F.col("id") % 10 == 3, F.concat(F.lit(" ann"), "id", F.lit("@mail.example.com"))).otherwise("")
    documents = spark.range(0, 40, 1, 4).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id", address).alias("text"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for more spans than can be broadcast
    try:
        rows = personal_data.redact(documents).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {row.doc_id: row.text for row in rows} == {i: f"text {i}" + " [EMAIL]" * (i % 10 == 3) for i in range(40)}
    assert len(rows) == 40
    assert all(row.part == row.doc_id // 10 for row in rows if row.doc_id % 10 != 3)


def test_named_credentials_are_learned(spark):
    # Made-up credentials and reference numbers.
    texts = [f"text password={hashlib.md5(str(i).encode()).hexdigest()[:18]} text a{i}@b.example" for i in range(200)]
    texts += [f"see chapter{i}verse{i}page and item{i}of{i}list" for i in range(200)]
    found = personal_data.find_personal_data(frame(spark, texts))
    kinds = {row.kind: row["count"] for row in found.select(F.explode("spans.kind").alias("kind")).groupBy("kind").count().collect()}
    assert kinds == {"email": 200, "secret": 200}


def test_phone_numbers_and_ids_without_prefix_are_redacted(spark):
    # Made-up phone numbers, ids and order numbers.
    cases = {
        "Ask at (212) 555-0101 today.": "Ask at [NUMBER] today.",
        "Ask at 212-555-0101 2 times.": "Ask at [NUMBER] 2 times.",
        "London 020 7946 0958, Paris 01 23 45 67 89.": "London [NUMBER], Paris [NUMBER].",
        "Her id is 123-45-6789 or 12345678Z.": "Her id is [NUMBER] or [NUMBER].",
        "phone: 5550101": "phone: [NUMBER]",
    }
    clean = ["On 01.02.2025 12:30 order 4111111111111112 left.", "Pi is 3.14159265, about 1000000000 people know."]
    cards = [f"card 4111 1111 1111 1111 number {i}" for i in range(50)]
    redacted = personal_data.redact(frame(spark, [*cases, *clean, *cards])).orderBy("doc_id").collect()
    assert [row.text for row in redacted][: len(cases) + 2] == [*cases.values(), *clean]


def test_rare_credentials_are_learned_and_clean_numbers_kept(spark):
    # Made-up credentials, addresses and order numbers.
    secrets = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    texts = [f'{"AUTH" if i == 0 else "token"} = "{secret}"' for i, secret in enumerate(secrets)]
    texts += [f"order {10**10 + i} of a{i}@b.example, (212) 555-{1000 + i}" for i in range(3000)]
    spans = personal_data.judge_spans(personal_data.propose_spans(frame(spark, texts)), sample=100)
    kinds = {row.kind: row["count"] for row in spans.groupBy("kind").count().collect()}
    assert kinds == {"email": 3000, "number": 3000, "secret": 60}


def test_many_evident_proposals_do_not_lower_the_threshold():
    assert personal_data._threshold([(0.1, 0, 10), (0.8, 5, 10), (0.9, 990, 1000)], 0.95) == 0.9
    assert personal_data._threshold([(0.1, 0, 10)], 0.95) is None


def test_sources_meet_their_targets(spark):
    draw = random.Random(6)
    texts = ["w " * draw.randint(0, 60) for _ in range(1500)] + [None]
    sources = [draw.choice(["a", "b", "c", "c", "c", "c", None]) for _ in texts]
    mixed = source_mix.queue_documents(frame(spark, texts, source=sources), [5.0, 2.0, 1.0])
    rows = mixed.select("source", "mix.*").collect()
    assert len(rows) == len(texts)
    total = sum(row["size"] for row in rows)
    taken: dict = {}
    for row in rows:
        copies = sum(copy.taken for copy in row.copies)
        assert copies <= 3 * row["size"]
        taken[row.source] = taken.get(row.source, 0) + copies
    for source, target in {(row.source, row.target) for row in rows}:
        assert abs(taken[source] - target) <= 1
    assert abs(sum(taken.values()) - total) <= 4
    assert max(row.target - 3 * row.source_size for row in rows) <= 0


def test_languages_are_identified_in_held_out_documents(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 2
    model = language_mix.learn_languages(documents.where(~held_out))
    judged = language_mix.identify_languages(documents.where(held_out), model)
    assert judged.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark):
    labelled = frame(spark, ["the cat sat", "die katze sass", None], lang=["en", "de", "en"])
    model = language_mix.learn_languages(labelled)
    rows = language_mix.identify_languages(frame(spark, [None, "", "12 !?", "the cat"]), model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "en"]
    nothing = language_mix.learn_languages(labelled.limit(0))
    assert language_mix.identify_languages(frame(spark, ["the cat"]), nothing).first().lang_pred == "und"


def test_documents_stay_where_no_language_is_known(spark):
    documents = frame(spark, ["the cat", "12 !?", None, "é"], lang=[None] * 4)
    kept = corpus_pipeline.keep_languages(spark, documents, "").orderBy("doc_id").collect()
    assert [row.text for row in kept] == ["the cat", "é"]


def test_a_single_letter_counts_wherever_its_text_stands():
    first, _, last = language_mix.gram_counts(["A", "x = 12", "A"])
    assert first.sum() == 1 and (first == last).all()


def test_all_languages_of_a_text_are_selected():
    words = ["the cat sat", "Ärger über Öl", "кот сидит", "η γάτα", "ねこがいる"]
    chances = language_mix.gram_counts(words) + 0.001
    model = language_mix.LanguageModel(tuple("abcde"), (chances / chances.sum(axis=1, keepdims=True)).astype("float32"))
    shares = model.mixtures(language_mix.gram_counts([" ".join(words), words[0]]))
    assert (shares > 0).sum(axis=1).tolist() == [5, 1]


def test_redacting_long_texts_replaces_exactly_the_spans_found(spark):
    # Made-up addresses, around the borders of the blocks that long texts are read in.
    filler = ["é" * 1019, "😀 " * 700, "", "word " * 900]
    texts = [" ".join(f"{part} user{i}@site{i}.org +49 30 123456{i}" for i, part in enumerate(filler[turn:] + filler[:turn])) for turn in range(4)]
    texts.append(" ".join(f"a{i}@b.org" for i in range(3000)))
    documents = frame(spark, [*texts, None, ""])
    found = documents.join(personal_data.find_personal_data(documents), F.xxhash64("text") == F.col("text_id"), "left")
    expected = {}
    for row in found.collect():
        pieces, done = [], 0
        for span in row.spans or []:
            if span.start >= done:
                pieces += [row.text[done : span.start], f"[{span.kind.upper()}]"]
            done = max(done, span.end)
        expected[row.doc_id] = row.text and "".join(pieces) + row.text[done:]
    assert {row.doc_id: row.text for row in personal_data.redact(documents).collect()} == expected
    assert expected[4] == " ".join(["[EMAIL]"] * 3000)
