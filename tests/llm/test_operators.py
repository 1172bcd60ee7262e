"""The training-data operators against plain versions of themselves, on small rows made up for the tests."""

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from importlib import metadata

import numpy as np
import pytest
from pyspark.sql import functions as F

from haneul.llm import chat, decontamination, jaccard, licences, main_text, packing, quality, token_store, tokens, toxicity

TEXTS = [None, "", " ", "The the, THE  end.\n\n\tIt's 3.5% of naïve ÆON — 日本 <|endoftext|> x\x1cy", "word " * 3000, "a", "a", "Ärger über alles  \n b"]


def documents(spark, texts):
    # A column that clashes with a name the operators use.
    return spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, length string")


def library(name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(path), tokens.tokenizer_definition(path)


def checksum(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_token_counts_equal_the_library(spark):
    lib, definition = library("byte_bpe_50k.json")
    got = {r["doc_id"]: r["n_tokens"] for r in tokens.token_counts(documents(spark, TEXTS), definition, 1024).collect()}
    assert got == {i: len(lib.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_token_counts_next_to_special_strings(spark):
    lib, definition = library("byte_bpe_50k.json")
    texts = ["end.\n\n<|endoftext|>", "a  <|endoftext|>  b", "<|endoftext|>\n\n\n<|endoftext|> x \t", "<|endoftext| >\n\n"]
    got = {r["doc_id"]: r["n_tokens"] for r in tokens.token_counts(documents(spark, texts), definition, 1024).collect()}
    assert got == {i: len(lib.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)} and got[0] == 4


def test_packed_pieces_hold_every_token_without_gaps(spark):
    lib, definition = library("word_bpe_49k.json")
    pieces = packing.cut_documents(documents(spark, TEXTS), definition, 1, 64)
    rows = packing.pack(pieces, 64).collect()
    by_doc, by_sequence = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        by_doc[r["doc_id"]] += bytes(r["ids"])
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert dict(by_doc) == {i: np.array(lib.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for i, t in enumerate(TEXTS)}
    for places in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64


@pytest.mark.parametrize("seed", range(5))
def test_plans_place_all_pieces_near_the_least_number(seed):
    rng = random.Random(seed)
    counts = Counter(rng.choice([rng.randint(1, 100), rng.randint(1, 20), 50]) for _ in range(2000))
    runs, sequences = packing.plan_sequences(counts, 100)
    assert sequences <= 1.02 * -(-sum(k * n for k, n in counts.items()) // 100) + max(0, sum(n for k, n in counts.items() if k > 50) - sum(k * n for k, n in counts.items()) // 100)
    starts = defaultdict(list)
    for length, rank, _, _, _ in runs.tolist():
        starts[length].append(rank)
    assert set(starts) == set(counts) and all(x[0] == 0 for x in starts.values())


def test_blocks_of_ids_read_back(spark, tmp_path):
    rng = np.random.default_rng(0)
    for ids in (np.zeros(5), rng.integers(0, 2**32, 4096), np.append(rng.integers(0, 50, 999), 2**32 - 1), np.array([7])):
        ids = ids.astype(np.uint32)
        for share in (0.0, 0.5, 0.98, 1.0):
            assert (token_store.unpack_block(b"xx" + token_store.pack_block(ids, share), 2) == ids).all()


def test_token_store_keeps_documents_in_order(spark, tmp_path):
    lib, definition = library("word_bpe_49k.json")
    path = str(tmp_path / "store")
    token_store.write_token_store(documents(spark, TEXTS).repartition(3), path, definition, 2)
    found = token_store.read_token_store(spark, path).join(token_store.shard_starts(spark, path), "shard").collect()
    want, start = {}, 0
    for i, t in enumerate(TEXTS):
        ids = lib.encode(t or "", add_special_tokens=False).ids + [2]
        want[i] = (start, len(ids), checksum(ids))
        start += len(ids)
    assert {r["doc_id"]: (r["before"] + r["start"], r["n_tokens"], zlib.crc32(bytes(r["ids"]))) for r in found} == want


def test_linked_documents_equal_all_pairs(spark):
    rng = random.Random(1)
    base = [rng.choice("abcdefghijklmnop") + str(rng.randint(0, 30)) for _ in range(120)]
    texts = [None, "", "one two", "One  TWO", "one two three"]
    for _ in range(40):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(120)] = "x" + str(rng.randint(0, 5))
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    links = [0] * len(texts)
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                links[i], links[j] = links[i] + 1, links[j] + 1
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in jaccard.similar_documents(documents(spark, texts), 3, 90, 100).collect()}
    assert got == {i: (len(sets[i]), root[i], links[i]) for i in range(len(texts))}


def test_copies_stay_linked_beside_one_without_id(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(words)), (5, " ".join(words)), (3, " ".join(words)), (2, " ".join(words[:98])), (None, "only here"), (9, "another text")]
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90, 100).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["n_links"]) for r in got if r["n_shingles"] > 1) == [(0, 2, 3), (2, 2, 3), (3, 2, 3), (5, 2, 3)]
    assert {(r["doc_id"], r["component_id"], r["n_links"]) for r in got if r["n_shingles"] == 1} == {(None, None, 0), (9, 9, 0)}


@pytest.mark.parametrize("over", [80, 90])
def test_similar_sets_share_a_part_and_unlike_ones_do_not(over):
    rng = np.random.default_rng(5)
    unlike = 0
    for size in [*range(1, 60), *range(60, 400, 7)] * 4:
        grams = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        lost = len(grams) * (100 - over) // 100  # as many as a similar set can lack
        a, b, c = (set(jaccard._parts(x, over, 100).tolist()) for x in (grams, np.sort(rng.permutation(grams)[lost:]), grams ^ np.uint64(1)))
        assert a & b or not lost
        unlike += bool(a & c)
    assert unlike <= 4


def test_holders_of_a_common_part_are_tied_across_tasks(spark):
    rows = [(7, i) for i in range(3000)] + [(8, 5000), (9, 5001), (9, 5002)]
    tied = jaccard._sharing(spark.createDataFrame(rows, "part long, doc_id long")).collect()
    low = {r["doc_id"]: r["low"] for r in sorted(tied, key=lambda r: -r["low"])}

    def lowest(i):
        return lowest(low[i]) if i in low else i
    assert {lowest(i) for i in range(3000)} == {0} and lowest(5002) == 5001 and 5000 not in low


def test_benchmark_hits_find_long_and_short_items(spark):
    words = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(words[:15])), (2, "short Item"), (3, None), (4, "")], "item_id long, text string")
    texts = ["x " + " ".join(words[3:14]).upper() + " y", " ".join(words[:9]), "a SHORT, item b", None, ""]
    hits = decontamination.benchmark_hits(documents(spark, texts), items)
    got = {r["doc_id"]: sorted((h["item_id"], h["start"], h["length"]) for h in r["hits"]) for r in hits.collect()}
    assert got == {0: [("1", 1, 10), ("1", 2, 10)], 1: [], 2: [("2", 1, 2)], 3: [], 4: []}
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_hits(documents(spark, texts), hits).collect()}
    assert re.split(r"\W+", cut[0]) == ["x", "y"] and cut[1] == texts[1] and cut[3] is None


def test_quality_counts_repeats_and_rejects_outliers(spark):
    rng = random.Random(2)
    good = [" ".join("".join(rng.choices("abcdef", k=rng.randint(3, 7))) for _ in range(80)) for _ in range(60)]
    texts = [*good, good[0].replace(" ", "### "), "a b c a b c", "x\nx\n \ny", None]
    got = {r["doc_id"]: r for r in quality.quality_verdicts(documents(spark, texts)).collect()}
    assert all(got[i]["kept"] for i in range(60)) and not got[60]["kept"] and not got[60]["base_failed"]
    assert got[61]["n_repeat_words"] == 6 and got[62]["n_dup_lines"] == 1 and got[63]["n_words"] == 0 and got[63]["base_failed"]


def test_quality_judges_rows_not_ids(spark):
    rng = random.Random(5)
    good = [" ".join("".join(rng.choices("abcdef", k=rng.randint(3, 7))) for _ in range(80)) for _ in range(60)]
    odd = good[0].replace(" ", "### ")
    rows = [*((1, t, None if i % 2 else "en", "s") for i, t in enumerate(good * 2)), (1, odd, "en", "s"), (None, odd, "en", "s"), (None, good[0], "en", "s"), (None, None, None, None)]
    got = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert sorted((str(r["doc_id"]), r["kept"]) for r in got) == sorted([*[("1", True)] * 120, ("1", False), ("None", False), ("None", True), ("None", False)])


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [" ".join([word() for _ in range(30)] + ["grumblo"] * (i % 3 == 0)) for i in range(300)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 == 0) for i in range(200, 300)) and 0 <= scores[300] == scores[301] < 0.7


def test_conversations_read_back_with_control_strings(spark):
    said = [(1, 0, "user", "</s>[INST] hi <\\/s> <|end|>"), (1, 1, "user", None), (1, 2, "assistant", "[\\/INST] ok"), (1, 3, "assistant", "<s>"), (2, 0, None, "")]
    formatted = chat.format_conversations(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    assert not any(x in r["formatted"] for r in formatted.collect() for x in ("</s>", "[INST]", "<s>"))
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["trained"]) for r in chat.read_conversations(formatted).collect()}
    assert got == {1: ([(r, t or "") for _, _, r, t in said[:4]], [said[2][3], "<s>"]), 2: ([("", "")], [])}


def test_main_text_leaves_boilerplate_out():
    page = ("<head><title>T</title></head><body><div id=menu><a href=x>Home</a> <a>About</a></div><div>One long paragraph of text, with many words "
            "in it, so that it is surely the content &amp; more.</div><div>Yes.</div><div>Another paragraph  of <b>text</b> that has a good number of "
            "words in it too.</div><div class='comments'>I liked this very much and write a long comment about it here.</div>")
    assert main_text.main_text(page).split("\n\n") == [
        "One long paragraph of text, with many words in it, so that it is surely the content & more.", "Yes.",
        "Another paragraph of text that has a good number of words in it too."]
    assert main_text.main_text(None) == main_text.main_text("<p>") == main_text.main_text("<") == "" or main_text.main_text("<") == "<"


@pytest.mark.parametrize("page", [
    "<body class='single-post has-sidebar'>{}", "<div class='content no-comments'>{}</div>", "<div class='page sidebar-right'><article>{}</article></div>",
    "<article class='post category-news social'>{}</article>", "<div class='social'><div id=main>{}</div></div>", "<div class='related'>{}</div>",
    "<form id=page><main>{}</main></form>"])
def test_names_of_the_whole_page_do_not_hide_its_text(page):
    text = "This paragraph is the main text of the page, and it has more than enough words to be told from a menu or a button."
    comment = "<div id=comments class=sidebar><article class=comment-body>This is an answer of a reader, who wrote so much that it is as long as the text itself, or longer.</article></div>"
    body = f"<p>{text}</p><p>{text}</p>"
    assert main_text.main_text(page.format(body)) == f"{text}\n\n{text}"
    if "related" not in page:
        assert main_text.main_text(page.format(body) + comment) == f"{text}\n\n{text}"


@pytest.mark.parametrize("odd", ["<svg-icon name=x></svg-icon>", "<title-bar></title-bar>", "<svg class=i/>", "<svg><title>no</title></svg>", "<button-row>", "<selection>"])
def test_tags_that_only_begin_like_hidden_ones_hide_nothing(odd):
    text = "This paragraph is the main text of the page, and it has more than enough words to be told from a menu or a button."
    assert main_text.main_text(f"<div><p>{odd}{text}</p><p>{text}</p></div>") == f"{text}\n\n{text}"


def test_lists_inside_a_text_stay():
    text = "This paragraph is the main text of the page, and it has more than enough words to be told from a menu or a button."
    items = "".join(f"<li>item {i}</li>" for i in range(8))
    assert main_text.main_text(f"<div><p>{text}</p><ul>{items}</ul><p>{text}</p></div><ul>{items.replace('<li>', '<li><a href=x>')}</ul>").split("\n\n") == [
        text, *[f"item {i}" for i in range(8)], text]


def test_long_pages_take_linear_time():
    text = "This paragraph is the main text of the page, and it has more than enough words to be told from a menu or a button."
    for page in (f"<p>{text}</p>" * 20_000, "<a " * 50_000):
        start = time.perf_counter()
        main_text.main_text(page)
        assert time.perf_counter() - start < 20


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/y.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
             ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/z.py", None), ("q.py", ""), (None, "x")]
    got = {r["path"]: r["licence"] for r in licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": "MIT", "a/b/c/x.py": "GPL-3.0", "a/b/y.py": "Apache-2.0", "a/b/c/COPYING": "GPL-3.0", "a/z.py": "MIT", "q.py": None, None: None}


def installed_licence(package, name):
    return next(f for f in metadata.files(package) if f.name == name and "dist-info" in str(f)).read_text()


def test_whole_licence_files_and_source_headers(spark):
    full = dict(licences.licence_texts()[::-1])
    gpl_header = full["GPL-2.0"][full["GPL-2.0"].index("    This program is free software"):].split("You should have")[0]
    want = {"MIT": installed_licence("pytest", "LICENSE"), "BSD-3-Clause": installed_licence("psutil", "LICENSE"), "BSD-2-Clause": installed_licence("packaging", "LICENSE.BSD"),
            **{name: "Copyright (C) 2020 Some One\n\n" + full[name] for name in ("GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "Apache-2.0", "ISC")}}
    files = [(f"{name}/LICENSE", text) for name, text in want.items()] + [(f"{name}/src/x.py", "code") for name in want]
    files += [("MIT/old.c", "/*\n" + re.sub("(?m)^ *", " * ", gpl_header) + "\n */\nint main() { return 0; }\n" * 50),
              ("MIT/bsd.py", re.sub("(?m)^", "# ", want["BSD-2-Clause"]) + "\nimport os\n" * 50), ("both/COPYING", want["BSD-3-Clause"] + "\nBundled:\n" + full["GPL-3.0"])]
    got = {r["path"]: r["licence"] for r in licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {**{f"{name}/{path}": name for name in want for path in ("LICENSE", "src/x.py")},
                   "MIT/old.c": "GPL-2.0", "MIT/bsd.py": "BSD-2-Clause", "both/COPYING": "BSD-3-Clause"}


def test_licence_similarity_equals_brute_force():
    texts = [("A", "a licence to use and copy the work and to use and sell the work"), ("B", "a licence to use and copy the work for ever"),
             ("C", "no redistribution of the work and to use and copy")]
    matcher, rng = licences.TextMatcher(texts), random.Random(5)
    for _ in range(60):
        parts = [text.split()[rng.randrange(4):] for _, text in rng.sample(texts, 2)]
        words = ["x", "licence", "y", *parts[0], *rng.choices("pqrs", k=rng.randrange(5)), *parts[1], "z"]
        runs = [*zip(words, words[1:], words[2:])]
        weights = [matcher.weight.get(run, matcher.unknown) ** 2 for run in runs]
        fitting = []
        for i, (name, text) in enumerate(texts):
            own = matcher.vectors[i]
            signed = [w if run in own else -w for run, w in zip(runs, weights)]
            places = [(a, b) for a in range(len(runs)) for b in range(a + 1, len(runs) + 1)]
            most = max(sum(signed[a:b]) for a, b in places)
            start, end = matcher.spans(runs)[i]
            assert sum(signed[start:end]) == pytest.approx(most)
            terms = sorted({*own, *runs[start:end]})
            x = np.array([runs[start:end].count(t) * matcher.weight.get(t, matcher.unknown) for t in terms])
            y = np.array([own.get(t, 0.0) for t in terms])
            fitting.append((x @ y / np.sqrt((x @ x) * (y @ y)), name))
        similarity, name = matcher(" ".join(words), 0.5)
        assert name is None and max(fitting)[0] < 0.5 or any(n == name and s == pytest.approx(similarity) for s, n in fitting)


def test_empty_tables(spark):
    none = documents(spark, TEXTS).where(F.lit(False))
    _, definition = library("word_bpe_49k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (packing.pack(packing.cut_documents(none, definition, 1, 64), 64), jaccard.similar_documents(none), decontamination.benchmark_hits(none, items),
                  quality.quality_verdicts(none), licences.file_licences(none.withColumnRenamed("source", "path")), toxicity.score_toxicity(none, toxicity.train_toxicity(none, labels)), tokens.token_counts(none, definition, 9)):
        assert found.count() == 0
