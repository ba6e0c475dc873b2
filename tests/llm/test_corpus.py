"""Corpus operators against brute force, exact round trips and held-out accuracy. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from funnelcast.llm.language import document_languages, fit_profiles, identify_language
from funnelcast.llm.links import connected_components, group_components
from funnelcast.llm.mixing import mix_sources, repeat_documents, source_targets
from funnelcast.llm.near_duplicates import link_documents
from funnelcast.llm.packing import pack_documents, pack_pieces, plan_bins, token_encoder
from funnelcast.llm.repeated_lines import remove_repeated_lines, split_units
from funnelcast.llm.repeated_passages import remove_repeated_passages
from funnelcast.llm.tables import ROWS_AT_ONCE, in_parts
from funnelcast.llm.toxicity import CharacterModel, document_toxicity, fit_characters, restore, restored_words
from funnelcast.llm.vectors import link_vectors, nearest_vectors
from funnelcast.llm.warc import assemble_captures, read_records, write_archives

DOCS = "doc_id long, text string, lang string, source string, shard int, value string, tile int"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    base = [words(rng, n) for n in (300, 80, 60, 3, 1, 500)]
    edited = base[0].split()
    edited[150] = "changed"
    shared = words(rng, 45)
    return [*base, base[0], base[0], " ".join(edited), f"{words(rng, 70)} {shared} {words(rng, 9)}",
            f"{shared} {words(rng, 50)}", None, "", " \n\t", "a" * 1500, "é" * 400 + shared, base[3].upper(), "....",
            shared[:199], "ab" * 400]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd texts with repeated sources, NULLs and columns named like the operators' own."""
    rows = [(i, t, ["en", None][i % 2], ["x", "y", None][i % 3], i, "v", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_passages_equal_brute_force(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    got = {r.doc_id: r for r in remove_repeated_passages(docs, keep_text=True).collect()}
    for doc_id, text in enumerate(data):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        left = np.frombuffer(text, np.uint8)[~gone].tobytes()
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed) == (len(text), int(gone.sum()))
        assert row.kept_sha256 == hashlib.sha256(left).hexdigest()
        assert row.n_spans == len(row.removed) == int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        assert row.text == left.decode("utf-8", "ignore")


def test_short_passages_are_refused(docs):
    with pytest.raises(ValueError):
        remove_repeated_passages(docs, length=100)


def test_only_the_first_of_equal_lines_stays(spark):
    rows = [(2, "Share  this\r\n\nown é\nshare this\nlast"), (1, "first\nSHARE THIS\n\nfirst"), (None, "LAST\nnew"),
            (3, "twin\n"), (3, "twin\n"), (None, None), (4, "")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), keep_text=True)
    left = sorted(((r.doc_id or 9, r.text, [tuple(s) for s in r.removed]) for r in got.collect()))
    assert left == [(1, "first\nSHARE THIS\n\n", [(18, 5)]), (2, "\nown é\nlast", [(0, 13), (21, 11)]),
                    (3, "", [(0, 5)]), (3, "twin\n", []), (4, "", []), (9, "", []), (9, "new", [(0, 5)])]


def test_repeated_paragraphs_go_whole(spark):
    assert split_units(b"\na\nb\n \n\nc", paragraphs=True) == [b"\n", b"a\nb\n \n\n", b"c"]
    rows = [(1, "a\nb\n\nc"), (2, "a\n\nA\nb\n\nd")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), paragraphs=True, keep_text=True)
    assert {r.doc_id: r.text for r in got.collect()} == {1: "a\nb\n\nc", 2: "a\n\nd"}


def test_only_long_runs_of_repeated_sentences_go(spark):
    run = "One two three four. Five six seven!\nEight nine ten eleven twelve? "
    rows = [(1, f"Own start. {run}End one."), (2, f"Another {run}Last words."), (3, "Five six seven! Alone."), (4, run * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs, sentences=True, min_words=8, keep_text=True).collect()}
    assert split_units(b"A b. C!? \nd", sentences=True) == [b"A b. ", b"C!? \n", b"d"]
    assert got == {1: rows[0][1], 2: "Another One two three four. Last words.", 3: rows[2][1], 4: ""}


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_equal_brute_force(docs, texts, width):
    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()

    sets = [shingles(t) for t in texts]
    reach = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    reach[i] = min(reach[i], reach[j])
    got = sorted(map(tuple, link_documents(docs, words=width).collect()))
    assert got == [(i, len(s), reach[i], reach[i] == i) for i, s in enumerate(sets)]


def test_only_groups_of_many_unlike_rows_are_split(spark):
    copies = [(i, 1, 0) for i in range(20)] + [(20, 1, 1), (21, 1, 1)]
    unlike = [(i, 2, i % 10) for i in range(100, 120)]
    rows = spark.createDataFrame(copies + unlike, "doc_id long, posting long, value long")
    given = []

    def compare(shared, level):
        other = shared.select(F.col("doc_id").alias("b"), "tile", "value")
        return shared.join(other, ["tile", "value"]).select(F.col("doc_id").alias("a"), "b").where("a < b")

    def split(open_rows):
        given.extend(r.posting for r in open_rows.select("posting").distinct().collect())
        return open_rows.withColumn("posting", F.xxhash64("posting", "value"))

    got = {r.id: r.component_id for r in group_components(rows, "posting", 4, compare, split).collect()}
    assert given == [2]
    assert got == {i: 0 for i in range(20)} | {20: 20, 21: 20} | {i: 100 + i % 10 for i in range(100, 120)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(5, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.id: r.component_id for r in connected_components(links).collect()}
    assert got == {i: 5 for i in range(5, 61)} | {100: 100, 101: 100}


def test_packed_pieces_fill_sequences_without_gaps(docs, texts):
    pieces = pack_documents(docs, capacity=64, keep_ids=True).toPandas()
    assert set(pieces.doc_id) == set(range(len(texts)))
    assert pieces.length.max() <= 64 and (pieces.ids.map(len) == pieces.length).all()
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(held.offset) == [0, *held.length.cumsum()[:-1]] and held.length.sum() <= 64
    for _, held in pieces.sort_values("piece").groupby("doc_id"):
        assert list(held.start) == [0, *held.length.cumsum()[:-1]] and (held.length[1:] == 64).all()
        assert held.ids.iloc[-1][-1] == 0


def test_token_ids_are_not_sent_along_to_find_their_places(spark):
    rows = [(i, 0, 0, 1 + i % 7, i, [i] * (1 + i % 7)) for i in range(100)]
    packed = pack_pieces(spark.createDataFrame(
        rows, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"), 10)
    assert "MapInArrow" not in packed._jdf.queryExecution().toString()
    found = packed.collect()
    assert sorted((r.doc_id, r.ids) for r in found) == [(r[0], r[5]) for r in rows]
    taken = [(r.sequence_id, r.offset + i) for r in found for i in range(r.length)]
    assert len(set(taken)) == len(taken) and max(place for _, place in taken) < 10


def test_tasks_hand_over_results_in_small_parts():
    batch = pa.RecordBatch.from_pydict({"n": range(2 * ROWS_AT_ONCE + 1)})
    parts = list(in_parts(iter([batch, batch.slice(0, 0)])))
    assert [p.num_rows for p in parts] == [ROWS_AT_ONCE, ROWS_AT_ONCE, 1]
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()


def test_added_tokens_in_texts_get_their_own_ids():
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    encode = token_encoder(folder)
    assert encode("<|endoftext|>") == [50256]
    for text in ("a <|endoftext|> b", "a  <|endoftext|>  b\n\n", "<|endoftext|><|endoftext|>é", "x\n<|endoftext|>'s",
                 "<|endoftext|", "<<|endoftext|>>", "<|ENDOFTEXT|> 12  ", "tail <|endoftext|> "):
        assert encode(text) == whole.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_is_tokenised():
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    text = f"a b{' ' * 2_000_000}c\n"
    assert token_encoder(folder)(text) == whole.encode(text, add_special_tokens=False).ids


def test_repeated_documents_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 7, 8), (2, "c", "y", 9, 0)],
                                 "doc_id long, text string, source string, copies int, mixed_id int")
    mix = spark.createDataFrame([(1, 2), (2, 0)], "doc_id long, copies int")
    assert list(map(tuple, repeat_documents(docs, mix).collect())) == [(1, "a b", "x", 7, 8)] * 2


def test_plan_uses_every_piece_and_pairs_large_ones():
    counts = {60: 5, 40: 5, 35: 2, 33: 7, 10: 13, 1: 4}
    used: Counter = Counter()
    bins = plan_bins(counts, 100)
    for number, held in bins:
        assert sum(length * n for length, n in held) <= 100
        assert sum(n for length, n in held if 3 * length > 100) <= 2
        for length, n in held:
            used[length] += number * n
    assert {k: v for k, v in used.items() if v} == counts
    assert sum(n for n, _ in bins) <= 11


def test_targets_share_all_words_below_the_cap():
    targets = source_targets({"b": 10, "a": 1000, None: 500})
    assert targets["b"] == 30 and sum(targets.values()) == pytest.approx(1510)
    assert targets[None] == pytest.approx(3 * targets["a"])
    assert source_targets({}) == {}


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, rng.randint(0, 60)), None, rng.choice(["a", "a", "a", "b", None]), 0, "", 0)
            for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mix_sources(docs).toPandas()
    assert (mix.taken <= 3 * mix["size"]).all()
    for _, held in mix.groupby("source", dropna=False):
        assert held.taken.sum() == pytest.approx(held.target.iloc[0], abs=30)
    again = mix_sources(docs.repartition(5)).toPandas()
    assert dict(zip(mix.doc_id, mix.copies, strict=True)) == dict(zip(again.doc_id, again.copies, strict=True))
    assert repeat_documents(docs, mix_sources(docs)).count() == mix.copies.sum()


@pytest.mark.parametrize("seed", [1, 4, 9])
def test_a_document_that_does_not_fit_is_passed_over(spark, seed):
    """One source holds a document of half its words; the target is met without it or around it."""
    rows = [(i, "w " * n, "a") for i, n in enumerate([5000, *[7] * 700, *[1] * 100])] + [(9000 + i, "w " * 50, "b") for i in range(250)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for _, held in mix_sources(docs, seed=seed).toPandas().groupby("source"):
        assert held.taken.sum() == pytest.approx(held.target.iloc[0], rel=0.01)


def test_the_pipeline_packs_token_ids_that_give_the_texts_back(spark):
    texts = {1: "some words, é", 2: "again and again " * 900, 3: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").toPandas().sort_values("start")
    whole = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    got = {i: [int(x) for ids in held.ids for x in ids] for i, held in pieces.groupby("doc_id")}
    assert {i: whole.decode(ids[:-1]) for i, ids in got.items()} == texts and {ids[-1] for ids in got.values()} == {0}


def test_language_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, folder).where("held_out").toPandas()
    truth = pd.read_parquet(f"{folder}/documents.parquet")[["doc_id", "lang"]]
    both = found.merge(truth, on="doc_id")
    assert (both.lang == both.lang_pred).mean() > 0.98 and both.score.between(0, 1).all()


def test_texts_without_letters_have_no_language(docs, texts):
    got = {r.doc_id: r.lang_pred for r in identify_language(docs, fit_profiles(docs)).collect()}
    assert {i for i in got if got[i] == "und"} == {i for i, t in enumerate(texts) if not any(map(str.isalpha, t or ""))}


def test_disguised_words_are_restored():
    counts: Counter = Counter()
    for word in ["idiot", "the", "that", "ton", "dio", "clown", "low"] * 20:
        counts.update(zip("^" + word, word + "$", strict=True))
    model = CharacterModel(counts)
    assert [restore(w, model) for w in ("1d10t", "i.d.i.o.t", "idiooot", "cl0wn", "that")] == \
        ["idiot", "idiot", "idiot", "clown", "that"]
    assert "idiot" in restored_words("so i d i o t !", lambda word: restore(word, model))
    assert restored_words("", str) == restored_words(" ... ", str) == set()


def test_every_letter_pair_counts(spark):
    letters = [chr(0x4E00 + i) for i in range(6000)]
    rows = [(a + b,) for a, b in zip(letters, letters[1:], strict=False)] + [(None,), ("...",)]
    model = fit_characters(spark.createDataFrame(rows, "text string"))
    assert all(pair in model.cost for pair in zip(letters, letters[1:], strict=False))


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = document_toxicity(spark, folder).where("held_out").toPandas()
    both = found.merge(pd.read_parquet(f"{folder}/labels.parquet"), on="doc_id")
    caught = both[both.toxic == 1].predicted.mean()
    assert caught > 0.7 and both[both.toxic == 0].predicted.mean() < 0.01


def vector_rows() -> list[tuple]:
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8)], i % 3) for i in range(300)]
    rows += [(300 + i, [x * 2 + 0.01 for x in rows[i % 5][1]], rows[i % 5][2]) for i in range(40)]
    return rows + [(400, None, 1), (401, [0.0] * 8, 1), (402, [float("nan")] * 8, 1), (403, [None] + [1.0] * 7, 1),
                   (404, rows[0][1], None), (405, rows[0][1][:4], 0), (406, [], 0)]


def test_vector_links_equal_brute_force(spark):
    rows = vector_rows()
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"),
                                             block_rows=50).collect()}
    assert set(got) == {r[0] for r in rows}
    usable = [(i, np.float32(v).astype(float), label) for i, v, label in rows[:340]]
    for i, v, label in usable:
        near = [j for j, w, other in usable if j != i and other == label
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98]
        assert got[i].n_links == len(near)
        assert got[i].component_id <= min([i, *near]) and got[i].kept == (got[i].component_id == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(400, 407))


def test_nearest_vectors_equal_brute_force(spark):
    rows = vector_rows()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = nearest_vectors(vectors, vectors.vec_id % 7 == 0).collect()
    whole = {i: np.floor(np.float32(v).astype(float) * 256) for i, v, _ in [*rows[:340], rows[341], rows[344]]}
    expected = [(q, rank + 1, i, int(-s)) for q in whole if q % 7 == 0
                for rank, (s, i) in enumerate(sorted((-(whole[q] @ w), i) for i, w in whole.items() if i != q)[:5])]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_archives_round_trip(spark, scratch):
    long = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "ü" * 100
    pages = [(1, "http://a/\r\nx", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None),
             (6, "u", long), (7, "u", "\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(table, f"{scratch}/archives", "made-up-marker")
    captures = assemble_captures(read_records(spark, f"{scratch}/archives", "made-up-marker")).collect()
    lines = [r.value for r in spark.read.text(f"{scratch}/archives").collect()]
    for header in ("WARC-Date: 2", "Content-Type: "):
        assert sum(line.startswith(header) for line in lines) == 3 * len(pages)
    got = {int(c.metadata.body.split()[-1]): c for c in captures}
    assert set(got) == set(range(1, 8))
    for page_id, _, html in pages:
        data = (html or "").encode()
        capture = got[page_id]
        assert (capture.payload_bytes, capture.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        again = page_id in (2, 6)
        assert capture.record_type == ("revisit" if again else "response")
        assert ("capture:1>" in capture.refers_to) if again else capture.refers_to is None
        assert capture.response.body == ("" if again else html or "")


def test_stages_keep_rows_with_repeated_or_missing_ids(spark):
    rng = random.Random(8)
    a, b, c, d = (words(rng, 90) for _ in range(4))
    rows = [(1, a, "x", 0), (1, a, "x", 0), (2, b, "x", 0), (2, c, "y", 0), (None, d, "x", 0), (None, d, "y", 0), (7, a, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "").localCheckpoint()
    assert Counter((r.doc_id, r.text) for r in once.collect()) == Counter([(1, a), (2, b), (2, c), (None, d)])
    left = corpus_pipeline.drop_repeated_passages(spark, once, "")
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(str(r.asDict() and type(r)(**r.asDict() | {"n_chars": len(r.text)}))
                                                      for r in once.collect())
    equal = spark.createDataFrame([(None, "one two", "x", 7)] * 3 + [(5, "one two", "x", 7)] * 2, docs.schema)
    assert Counter(r.doc_id for r in corpus_pipeline.mix_by_source(spark, equal, "").collect()) == {None: 3, 5: 2}


def test_empty_tables(spark, nothing, scratch):
    assert remove_repeated_lines(nothing).count() == 0
    assert remove_repeated_passages(nothing).count() == link_documents(nothing).count() == 0
    assert pack_documents(nothing).count() == mix_sources(nothing).count() == 0
    assert identify_language(nothing, fit_profiles(nothing)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert link_vectors(vectors).count() == nearest_vectors(vectors, vectors.vec_id % 50 == 0).count() == 0


def test_large_groups_of_near_copies_stay_whole(spark, monkeypatch):
    """Groups of many blocks: one of near copies, one of texts that share half their words, and pairs in between."""
    from funnelcast.llm import near_duplicates
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 8)
    rng = random.Random(12)
    base, half = words(rng, 120).split(), words(rng, 60)
    rows = []
    for i in range(60):
        copy = list(base)
        copy[rng.randrange(120)] = f"edit{i}"
        rows.append(" ".join(copy))
    for i in range(30):
        own = f"{half} {words(rng, 60)}"
        rows += [own, own + " more"]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in rows]
    reach = list(range(len(sets)))
    for _ in range(3):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    reach[i] = min(reach[i], reach[j])
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.component_id for r in link_documents(docs).collect()} == dict(enumerate(reach))


def test_a_common_passage_brings_no_large_posting(spark, monkeypatch):
    """Unlike texts that share a passage are posted under their own words, and a near copy among them is still found."""
    from funnelcast.llm import near_duplicates
    monkeypatch.setattr(near_duplicates, "COMMON", 8, raising=False)
    largest = []

    def watched(df, group, *others):
        if group == "posting":
            largest.append(df.groupBy(group).count().agg(F.max("count")).first()[0])
        return group_components(df, group, *others)

    monkeypatch.setattr(near_duplicates, "group_components", watched)
    rng = random.Random(5)
    passage = words(rng, 20)
    texts = [f"{passage} {words(rng, 60)}" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[7] + " more"])), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in link_documents(docs).collect()}
    assert got == {i: i for i in range(60)} | {60: 7}
    assert largest[0] <= 8
