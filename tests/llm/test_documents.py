"""Deduplication, decontamination, mixing, quality and tokens on small rows."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareline.llm import fuzzy_lines
from fareline.llm.additive_model import AdditiveModel
from fareline.llm.components import connected_components
from fareline.llm.decontamination import leaked_items, without_leaks
from fareline.llm.fuzzy_lines import line_repeats_by_document, repeated_lines, without_repeated_lines
from fareline.llm.huffman import BLOCK, Codebook, code_lengths
from fareline.llm.mixing import mix_sources, mixed_documents, source_targets
from fareline.llm.near_duplicates import near_duplicates, without_near_duplicates
from fareline.llm.quality import good_documents, score_quality
from fareline.llm.token_counts import count_tokens, token_report
from fareline.llm.token_files import read_token_files, token_checksums, write_token_files
from fareline.llm.tokenizer import UnitEncoder, tokenizer_path
from fareline.session import run_folder
from tests.llm.rows import DOCUMENTS, ODD_TEXTS, documents, sentences

BPE = "byte_bpe_50k.json"


def edited(text: str, edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def shingles(text: str | None, width: int) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    originals = [sentences(i, 60 + 20 * i) for i in range(12)]
    texts = [*ODD_TEXTS, *originals]
    texts += [edited(originals[i], e, 100 * i + e) for i in range(12) for e in (1, 1, 2, 4, 8)]
    texts += [originals[3].upper()] * 3
    sets = [shingles(t, 4) for t in texts]
    low = list(range(len(texts)))
    for _ in texts:  # smallest reachable id by repeated relaxation
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
        if all(low[low[i]] == low[i] for i in low):
            break
    found = near_duplicates(documents(spark, texts), shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), low[i], low[i] == i) for i, s in enumerate(sets)
    }
    assert len(found) == len(texts)


def test_pairs_among_texts_of_one_template_are_linked(spark):
    template = sentences(1, 165)
    texts = []
    for i in range(800):
        text = template + " " + sentences(100 + i, 35)
        texts += [text, edited(text, 5, i)]
    sets = [shingles(t, 4) for t in texts]
    linked = [i for i in range(0, len(texts), 2) if 100 * len(sets[i] & sets[i + 1]) >= 80 * len(sets[i] | sets[i + 1])]
    assert len(linked) > 400
    group = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts), shingle_words=4).collect()}
    assert [i for i in linked if group[i] != group[i + 1]] == []
    assert len(set(group.values())) == len(texts) - len(linked)  # a shared template links nothing


def test_components_of_chains_and_cycles(spark):
    links = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 55), (55, 60), (70, 70), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 0 for i in range(41)} | {50: 50, 55: 50, 60: 50}
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected.items())


def test_reordered_benchmark_passages_are_caught(spark):
    first, second = sentences(1, 20), sentences(2, 20)
    bench = spark.createDataFrame([(7, f"{first}. {second}!"), (8, "Short Item"), (9, None)], "item_id long, text string")
    noise = [sentences(i, 50) for i in range(10, 14)]
    texts = [*ODD_TEXTS, noise[0], f"{noise[1]} {second} {noise[2]} {first.upper()} {noise[3]}", f"{noise[1]} {first[:60]}", "a short, item!", "short"]
    leaks = leaked_items(documents(spark, texts), bench).collect()
    assert [(r.doc_id, r.item_id, r.covered_words, r.coverage) for r in sorted(leaks)] == [(10, 7, 40, 1.0), (12, 8, 2, 1.0)]
    assert without_leaks(documents(spark, texts), bench).count() == len(texts) - 2


def covered_words(text: list[str], item: list[str], seed: int = 5) -> int:
    """Greedy string tiling by trying all places."""
    in_text, in_item = set(), set()
    while True:
        best = (0, 0, 0)
        for i, j in itertools.product(range(len(item)), range(len(text))):
            n = 0
            while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in in_item and j + n not in in_text:
                n += 1
            best = max(best, (n, -i, -j))
        n, i, j = best
        if n < seed:
            return len(in_item)
        in_item |= set(range(-i, -i + n))
        in_text |= set(range(-j, -j + n))


def test_leaks_match_tiling_by_brute_force(spark):
    # Made-up items that share an opening, and texts cut together from them.
    rng, opening = random.Random(1), sentences(50, 8)
    items = [f"{opening} {sentences(60 + i, rng.randrange(4, 25))}" for i in range(20)]
    items += ["\u5b66\u6821\u306e\u8a66\u9a13\u306f\u96e3\u3057\u3044\u3002", "\u5929\u6c14"]
    texts = [sentences(90 + i, 10) for i in range(12)]
    for i in range(12):
        for item in rng.sample(items[:20], 3):
            words = item.split()
            a = rng.randrange(len(words) - 5)
            texts[i] += " " + " ".join(words[a : a + rng.randrange(5, 30)])
    texts += ["\u4eca\u65e5\u3001" + items[20][:-1] + "\u3068\u601d\u3046", "\u597d\u5929\u6c14"]
    split = [re.findall(r"[\u3040-\u9fff]|[a-z0-9]+", t) for t in texts]
    wanted = {}
    for i, item in enumerate(re.findall(r"[\u3040-\u9fff]|[a-z0-9]+", t) for t in items):
        for d, text in enumerate(split):
            n = covered_words(text, item, min(5, len(item)))
            if n >= 0.6 * len(item):
                wanted[d, i] = n
    found = leaked_items(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.covered_words for r in found.collect()} == wanted
    assert {(12, 20), (13, 21)} <= set(wanted) and len(wanted) > 10


def test_repeated_lines_keep_one_occurrence(spark):
    line, other = sentences(5, 30), sentences(6, 30)
    texts = [f"{line}\n{other}\n--", None, f"{line.upper()}!\n\n--", edited(other, 1, 3), sentences(7, 30), "", f"{line}\n{line}"]
    found = {tuple(r) for r in repeated_lines(documents(spark, texts)).collect()}
    assert {(2, 0), (6, 0), (6, 1)} <= found <= {(2, 0), (6, 0), (6, 1), (3, 0)}
    cleaned = {r.doc_id: r.text for r in without_repeated_lines(documents(spark, texts)).collect()}
    assert cleaned[0] == texts[0] and cleaned[1] is None and cleaned[2] == "\n--" and cleaned[6] == ""


def test_every_edited_line_is_found(spark):
    # Made-up edits: changed words, as many as the threshold allows.
    lines = [sentences(i, 11 + i % 88 - (i % 88 % 10 == 9)) for i in range(300)]
    changed = [edited(line, len(line.split()) // 10, i) for i, line in enumerate(lines)]
    found = {r.doc_id for r in repeated_lines(documents(spark, lines + changed)).collect()}
    assert found == set(range(300, 600))


def test_few_word_pairs_find_every_edited_line():
    # Made-up edits: 6 of 60 words are changed, side by side or apart.
    lines = [sentences(i, 60) for i in range(200)]
    changed = [edited(line, 6, i) for i, line in enumerate(lines)]
    for i in range(0, 200, 2):
        words = lines[i].split()
        changed[i] = " ".join([*words[: i // 4], *(f"edit{i}x{k}" for k in range(6)), *words[i // 4 + 6 :]])
    common = np.random.default_rng(3).integers(1, 9, fuzzy_lines.WORD_BINS).astype(np.uint8)
    texts = pa.RecordBatch.from_pydict({"doc_id": range(400), "text": lines + changed})
    keys = [set(k) for batch in fuzzy_lines._lines(iter([texts]), 100_000, common) for k in batch["keys"].to_pylist()]
    assert all(keys[i] & keys[i + 200] for i in range(200))
    assert all(7 <= len(k) <= 13 for k in keys) and sum(map(len, keys)) < 9 * len(keys)


def test_lines_that_differ_in_length_and_words_are_told_apart_by_counts(monkeypatch):
    # Made-up lines of 100 and 106 words: 10 edits are allowed, but the second has 12 words that the first lacks.
    words = np.random.default_rng(5).permutation(1 << 16)[:112].astype(np.uint16)
    lines = fuzzy_lines._Lines(pa.array([words[:100].tobytes(), words[6:].tobytes()]), 100_000)
    asked = []
    monkeypatch.setattr(lines, "_within", lambda i, j, edits: asked.append(i) or np.zeros(len(i), bool))
    assert not lines.close(np.array([0]), np.array([1])).any() and not asked


def test_lines_of_every_document_are_counted(spark):
    found = line_repeats_by_document(documents(spark, ["one", None, "", "\n", "a b\n\nc d\r\n", "é\nü"])).collect()
    assert {r.doc_id: r.n_lines for r in found} == {0: 1, 1: 0, 2: 1, 3: 2, 4: 4, 5: 2}


def test_common_words_are_counted_in_all_documents(spark):
    once, often = (fuzzy_lines._commonness(documents(spark, ["plain words"] * n)) for n in (1, 1000))
    assert sorted(set(once.tolist())) == [0, 1]
    assert sorted(set(often.tolist())) == [0, 10]


def word_edits(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for x, left in enumerate(a, 1):
        before, row = row, [x]
        for y, right in enumerate(b, 1):
            row.append(min(before[y] + 1, row[-1] + 1, before[y - 1] + (left != right)))
    return row[-1]


def test_runs_of_words_are_compared_only_where_words_agree():
    # Made-up lines of the same 200 words in other orders.
    orders = [np.random.default_rng(i).permutation(200).astype(np.uint16) for i in range(20)]
    lines = fuzzy_lines._Lines(pa.array([order.tobytes() for order in orders]), 100_000)
    read = []

    class Counted:
        def __init__(self, values):
            self.values = values

        def __getitem__(self, at):
            read.append(len(at))
            return self.values[at]

    lines.sums = Counted(lines.sums)
    i, j = np.triu_indices(20, 1)
    assert not lines.close(i, j).any() and sum(read) < 1000 * len(i)


@pytest.mark.parametrize("min_similarity", [0.9, 0.7])
def test_repeated_lines_match_brute_force(spark, min_similarity):
    # Made-up edits: words changed, put in and taken out of copies of copies.
    rng, lines = random.Random(9), [sentences(i, 8 + 5 * i).split() for i in range(8)]
    for _ in range(90):
        line = list(rng.choice(lines))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(line) - 1)
            line[at : at + rng.randrange(2)] = [f"edit{rng.randrange(10**9)}"] * rng.randrange(2)
        lines.append(line)
    low = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if word_edits(a, b) <= round(max(len(a), len(b)) * (1 - min_similarity) * 1000) // 1000:
                low = [min(low[i], low[j]) if group in (low[i], low[j]) else group for group in low]
    found = {r.doc_id for r in repeated_lines(documents(spark, [" ".join(line) for line in lines]), min_similarity).collect()}
    assert found == {i for i, smallest in enumerate(low) if i != smallest}


@pytest.mark.parametrize("words", [10, 20, 50, 100])
def test_lines_at_the_threshold_are_close(spark, words):
    # Made-up edits: exactly a tenth of the words is changed, then one more.
    line = sentences(words, words)
    texts = [line, edited(line, words // 10, 1), sentences(words + 1, words), edited(sentences(words + 1, words), words // 10 + 1, 2)]
    assert [tuple(r) for r in repeated_lines(documents(spark, texts)).collect()] == [(1, 0)]


def test_large_families_of_lines_are_compared_in_full(spark):
    # Made-up template lines: 18 words are the same in all, 5 vary; up to 2 of 23 may differ.
    rng, template = random.Random(4), sentences(8, 18).split()
    lines = [[*template[:9], *(f"{slot}x{rng.randrange(12)}" for slot in "abcde"), *template[9:]] for _ in range(250)]
    low = list(range(len(lines)))
    for _ in lines:
        before = list(low)
        for i, a in enumerate(lines):
            for j in range(i):
                if low[i] != low[j] and sum(x != y for x, y in zip(a, lines[j], strict=True)) <= 2:
                    low[i] = low[j] = min(low[i], low[j])
        if low == before:
            break
    found = {r.doc_id for r in repeated_lines(documents(spark, [" ".join(line) for line in lines])).collect()}
    assert found == {i for i, smallest in enumerate(low) if i != smallest}
    assert 20 < len(found) < 230


@pytest.mark.parametrize("weights", [[5, 2, 1], [1]])
def test_targets_match_repeated_sharing(spark, weights):
    sizes = {"a": 10, "b": 500, "c": 3000, "d": 0, None: 40}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r.source: r.target for r in source_targets(rows, weights).collect()}
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    target, free, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while left > 1e-9 and free:
        share = left / sum(weight[s] for s in free)
        left = 0.0
        for s in list(free):
            target[s] += share * weight[s]
            if target[s] > 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                free.discard(s)
    assert found == pytest.approx(target)


def test_texts_without_plain_words_reach_their_target(spark):
    # Made-up tables of numbers: all have the lowest quality weight.
    texts = [" ".join(str(i * k) for k in range(1, 21)) for i in range(1000)] + ["plain words"] * 500
    docs = documents(spark, texts, ["a"] * 1000 + ["b"] * 500)
    mix = mix_sources(docs, [19, 2]).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 20 for r in mix.collect())


def test_mixed_documents_keep_rows_without_ids(spark):
    docs = documents(spark, ["one text", "another text", "one text"])
    docs = docs.withColumn("doc_id", F.when(F.col("text") == "another text", 5).cast("long"))
    assert sorted(r.text for r in mixed_documents(docs, [1]).collect()) == ["another text", "one text", "one text"]


def test_mix_comes_near_targets(spark):
    texts = [sentences(i, 5 + i % 90) for i in range(400)] + ODD_TEXTS
    sources = ["big"] * 300 + ["mid"] * 80 + [None] * (len(texts) - 380)
    docs = documents(spark, texts, sources)
    mix = mix_sources(docs, [5, 2, 1]).cache()
    sums = mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 0.02 * r.target + 5 for r in sums)
    assert mix.filter("taken > 3 * size or times > 3").count() == 0
    assert sorted(mix.collect()) == sorted(mix_sources(docs, [5, 2, 1]).collect())
    mixed = mixed_documents(docs, [5, 2, 1])
    assert mixed.columns == docs.columns and mixed.count() == mix.agg(F.sum("times")).first()[0]


def test_quality_on_held_out_labels(spark):
    # Made-up junk: shouted words with marks.
    texts = [sentences(i, 30) if i % 3 else sentences(i, 30).upper().replace(" ", "!! ") for i in range(600)] + ODD_TEXTS
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(601, None)], "doc_id long, quality int")
    rows = score_quality(docs, labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in held) >= 0.97 * len(held)
    assert good_documents(docs, labels).columns == docs.columns
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(1).uniform(-1, 1, (4000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    assert ((AdditiveModel.fit(x[:3000], y[:3000]).predict(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.85


def test_units_encode_like_whole_texts():
    parts = [" ", "  ", "\n", "\t", "\r\n", "a", "foo", "'s", "'", "é", "漢字", "12", "!", "\xa0", "　", "\x1c", "<|endoftext|>", "\0", "🙂"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(4000)]
    whole = Tokenizer.from_file(tokenizer_path(BPE)).encode_batch(texts, add_special_tokens=False)
    assert UnitEncoder(tokenizer_path(BPE), len, sum).encode(texts) == [len(e.ids) for e in whole]


def test_units_are_encoded_together():
    encoder, calls = UnitEncoder(tokenizer_path(BPE), np.ndarray.tolist, lambda parts: parts[0]), []
    whole = encoder.tokenizer

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return whole.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    texts = [sentences(i, 300) + " d\u00e9j\u00e0 vu\t\u6f22\u5b57" for i in range(8)]
    expected = [whole.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(texts) == expected and sum(calls) <= 2 * len(texts)  # not one for each word
    calls.clear()
    assert encoder.encode(texts[::-1]) == expected[::-1] and calls == []  # all units are known


def test_token_counts(spark):
    docs = documents(spark, [*ODD_TEXTS, sentences(1, 400)])
    rows = {r.doc_id: r for r in token_report(docs, BPE, limit=512).collect()}
    whole = Tokenizer.from_file(tokenizer_path(BPE))
    for i, text in enumerate([*ODD_TEXTS, sentences(1, 400)]):
        n = len(whole.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 512)
    assert count_tokens(docs, "piece_bpe_32k.model", out_col="size").columns == [*docs.columns[:-1], "size"]


def test_token_files_round_trip(spark):
    texts = [*ODD_TEXTS, *(sentences(i, 700) for i in range(5))]
    path = run_folder(spark, "token-files-test")
    write_token_files(documents(spark, texts).orderBy(F.rand(1)), path, BPE, end_id=2)
    rows = read_token_files(spark, path).orderBy("doc_id").collect()
    sums = {r.doc_id: r.ids_crc32 for r in token_checksums(spark, path).collect()}
    whole, start = Tokenizer.from_file(tokenizer_path(BPE)), 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert sums[row.doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("count,ids", [(1, 1), (5, 1), (BLOCK, 3), (3 * BLOCK + 1, 900)])
def test_huffman_round_trip(count, ids):
    values = np.minimum(np.random.default_rng(2).zipf(1.3, count) - 1, ids - 1)
    book = Codebook(code_lengths(np.bincount(values, minlength=ids), max_bits=12))
    code, starts = book.encode(values)
    sizes = np.minimum(BLOCK, count - BLOCK * np.arange(len(starts)))
    assert (book.decode(np.frombuffer(code, np.uint8), starts, sizes) == values).all()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    bench = spark.createDataFrame([], "item_id long, text string")
    path = run_folder(spark, "no-tokens")
    write_token_files(empty, path, BPE, end_id=2)
    results = [
        near_duplicates(empty), without_near_duplicates(empty), leaked_items(empty, bench), repeated_lines(empty),
        mix_sources(empty, [1]), score_quality(empty, labels), token_report(empty, BPE, 5), read_token_files(spark, path),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert leaked_items(documents(spark, ODD_TEXTS), bench).count() == 0
