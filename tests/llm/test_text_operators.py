"""Text operators on small tables made up for the tests, against plain versions of what they compute."""

from __future__ import annotations

import os
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fundmart.llm import language_id, suffix_dedup, toxicity
from fundmart.llm.bpe import decode_tokens, encode_texts
from fundmart.llm.common import packed, picked
from fundmart.llm.decontamination import find_passages, mark_contamination
from fundmart.llm.html_extraction import extract_main_text, main_text, parse
from fundmart.llm.line_dedup import drop_repeated_lines
from fundmart.llm.near_dedup import _joining, drop_near_duplicates, near_duplicate_groups
from fundmart.llm.quality_rules import score_quality
from fundmart.llm.sharding import shard_by_bytes
from fundmart.llm.suffix_dedup import drop_repeated_bytes, merge, transform

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ri") for b in ("ba", "do", "fe", "gu", "ti", "so", "va", "ze")]


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


LONG = prose(0, 4000)
BASE = prose(1, 200)
LINES = "\n".join(prose(i, 12) for i in range(20, 26))
# Odd rows: no text, empty and blank ones, a repeated row, a repeated id, no id, a very long text.
ROWS = [
    (1, None), (2, ""), (3, " \n \n \n "), (4, BASE), (5, BASE), (5, BASE), (5, "another text"), (None, BASE + " more"),
    (7, LONG), (8, LINES), (9, "a new line\n" + LINES + "\nand an end"), (10, BASE.replace(WORDS[3], "changed")), (11, "\x00 odd \x1c bytes é" * 9),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The odd rows with further columns named like those the operators use."""
    rows = [(i, t, "x", 1.5, "y") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, h double, `kept` string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_every_operator_keeps_odd_rows_and_accepts_empty_tables(docs, empty):
    benchmark = docs.sparkSession.createDataFrame([(1, BASE[:200]), (2, None)], "item_id int, text string")
    for apply in (
        drop_repeated_lines, drop_repeated_bytes, score_quality, shard_by_bytes, encode_texts, near_duplicate_groups,
        lambda d: mark_contamination(d, benchmark), lambda d: mark_contamination(d, benchmark.limit(0)),
    ):
        assert len(apply(docs).toPandas()) == len(ROWS)
        assert apply(empty).count() == 0


def test_repeated_lines_go_and_single_ones_stay(docs):
    found = drop_repeated_lines(docs).where("doc_id in (8, 9)").orderBy("doc_id").toPandas()
    assert found["text"].tolist() == [LINES, "a new line\nand an end"]
    assert found["n_removed"].tolist() == [0, 6]


def test_unique_paragraphs_between_blank_lines_stay(spark):
    paragraphs = ["", "one", "two", "", "", "three", "", " ", "four", "five", "six", ""]
    texts = [(1, "\n".join(paragraphs)), (2, "\n".join(["new", *paragraphs[:4], "end"]))]
    found = drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").toPandas()
    assert found["text"].tolist() == [texts[0][1], "new\nend"]


def check_repeated_bytes(spark, texts: list[tuple[int, str | None]]) -> None:
    """Compare what is removed with a search of all strings."""
    found = drop_repeated_bytes(spark.createDataFrame(texts, "doc_id long, text string")).toPandas().set_index("doc_id")
    seen: set[bytes] = set()
    for i, text in texts:
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        own = [data[a : a + 50] for a in range(len(data) - 49)]
        for a, string in enumerate(own):
            if string in seen:
                covered[a : a + 50] = True
        seen.update(own)
        assert bytes(found.kept[i]) == bytes(np.frombuffer(data, np.uint8)[~covered])
        assert found.n_spans[i] == np.sum(covered & ~np.append(False, covered[:-1]))


def test_repeated_bytes_match_a_search_of_all_strings(spark):
    texts = [(i, t) for i, t in enumerate([BASE, "x" * 49, "x" * 120, "y" + "x" * 60, BASE[30:300] + "é" * 40, None, LONG[:3000], LONG[100:400] + BASE[:49], BASE])]
    check_repeated_bytes(spark, texts)


def test_a_phrase_in_many_sentences_is_not_merged_in_one_task(spark, monkeypatch):
    merge_bucket = suffix_dedup._first_holders

    def bounded(table, names):
        anchors = table.column("anchor").to_pylist()
        assert max(map(anchors.count, anchors)) <= 3
        return merge_bucket(table, names)

    monkeypatch.setattr(suffix_dedup, "CROWD", 3, raising=False)
    monkeypatch.setattr(suffix_dedup, "_first_holders", bounded)
    phrase = "a phrase of forty bytes in many sentences"
    texts = [(i, prose(i, 12) + phrase + prose(i + 50, 12)) for i in range(12)] + [(12, "new " + prose(3, 12)[-20:] + phrase + "!")]
    check_repeated_bytes(spark, texts)


def test_different_anchors_of_one_slot_are_no_repeat(monkeypatch):
    slots = suffix_dedup.SLOTS
    anchors = {"a": [5, 9], "b": [5 + slots, 9], "c": [5 + 2 * slots, 12, 12]}
    monkeypatch.setattr(suffix_dedup, "fragments", lambda text: (np.array(anchors[text.decode()], np.uint64),))
    batches = suffix_dedup._anchors(iter([pa.RecordBatch.from_pydict({"text": list(anchors)})]))
    (table,) = (suffix_dedup._twice(pa.Table.from_batches([b])) for b in batches)
    assert np.flatnonzero(np.unpackbits(np.frombuffer(table["bits"][0].as_py(), np.uint8), bitorder="little")).tolist() == [9]


def test_bit_tables_stay_compressed_until_a_task_reads_them(spark):
    slots = [0, 9, suffix_dedup.BITS + 1, suffix_dedup.SLOTS - 1]
    table = suffix_dedup._differing(spark.createDataFrame([(s,) for s in slots], "anchor long"))
    assert sum(map(len, table.value.values())) < 1000
    found = suffix_dedup._slots(table)
    assert [8 * int(i) + bit for i in np.flatnonzero(found) for bit in range(8) if found[i] >> bit & 1] == slots


def test_equal_suffixes_are_ordered_by_text():
    for texts in ([b"a"], [b"aaaa", b"aa", b"aaaa", b"b"], [b"ab" * 30, b"ab" * 30, b"ba\xff" * 20]):
        joined = b"\0".join(texts) + b"\0"
        suffixes = [(joined[i : joined.index(0, i)], i) for i in range(len(joined))]
        assert transform(texts)[1].tolist() == [i for _, i in sorted(suffixes)]


def test_merged_transforms_group_equal_prefixes():
    shards = [[b"banana", b"bandana"], [b"ananas", b"canal"]]
    parts = [transform(s) for s in shards]
    groups = merge([t for t, _ in parts], 3)
    joined = [b"\0".join(s) + b"\0" for s in shards]
    prefix = [j[p : p + 3] for j, (_, places) in zip(joined, parts, strict=True) for p in places]
    for i, a in enumerate(prefix):
        for j, b in enumerate(prefix):
            assert (groups[i] == groups[j]) == (i == j or (a == b and b"\0" not in a and len(a) == 3))


def test_near_copies_form_the_groups_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(120):
        words = prose(i % 12, 150).split()
        for at in rng.choice(150, rng.integers(0, 8), replace=False):
            words[at] = f"w{i}"
        rows.append((i, " ".join(words)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=3, percent=85).toPandas().set_index("id")
    sets = [{tuple(w[a : a + 3]) for a in range(len(w) - 2)} for w in (t.split() for _, t in rows)]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert found["component_id"].sort_index().tolist() == label


def test_open_pairs_with_a_low_estimate_are_still_confirmed():
    registers, shingles = np.arange(240, dtype="<u2"), np.arange(100, dtype=np.uint64)
    changed = np.where(registers < 185, registers, registers + 1000).astype("<u2")  # 77 % agree, as for 1 in 500 pairs at 85 %
    main = pa.array([[{"node": 1, "label": 1, "outside": False, "registers": registers.tobytes(), "shingles": shingles[:93].tobytes()}]])
    other = pa.array([[{"node": 2, "label": 2, "outside": True, "registers": changed.tobytes(), "shingles": shingles[8:100].tobytes()}]])
    assert _joining(pa.array([0]), other, main, 85).to_pylist() == [[{"a": 2, "b": 1}]]
    assert _joining(pa.array([0]), other, main, 86).to_pylist() == [[]]  # they share 85 of 100 shingles


def test_one_near_copy_stays(docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sum(t is not None and t.startswith(BASE[:20]) for (t,) in kept.select("text").collect()) < 4


def test_repeated_rows_of_the_smallest_id_stay_once(spark):
    rows = [(1, BASE), (1, BASE), (2, BASE + " more"), (3, LONG), (3, LONG), (3, BASE[:90])]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted({rows[0], rows[3], rows[5]})


def test_benchmark_phrases_exact_and_near(spark):
    item = prose(3, 12).split()
    texts = [(1, "start " + " ".join(item).upper() + " end"), (2, " ".join(item[:5] + ["inserted"] + item[5:])), (3, " ".join(reversed(item)))]
    documents = packed(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id", "text")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")
    exact = find_passages(documents, benchmark).select("id", "item", "start", "stop").collect()
    assert [tuple(r) for r in exact] == [(1, "7", 1, 13)]
    assert {r[0] for r in find_passages(documents, benchmark, slop=1).select("id").collect()} == {1, 2}


def test_tokens_equal_the_tokenizer_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    more = docs.sparkSession.createDataFrame([(1, "It's <|endoftext|>ok ΣΑΣ 漢字 🎉x12"), (2, "aaaaaaa abababab hahaha")], "doc_id long, text string")
    for table in (docs.select("doc_id", "text"), more):
        for _, text, tokens, decoded in decode_tokens(encode_texts(table)).collect():
            expected = library.encode(text or "", add_special_tokens=False).ids
            assert tokens == expected
            assert decoded == library.decode(expected, skip_special_tokens=False)


def test_shards_are_even_and_gapless(spark):
    rows = [(i, prose(i % 300, 20 + i % 30)) for i in range(2000)]
    placed = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), shards=5, rows_per_task=50).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() < 1.05 * sizes.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])


def test_quality_rules_find_junk_without_labels(spark):
    good = [(i, prose(i, 120)) for i in range(200)]
    junk = [(i, " ".join(w + "$#%" for w in prose(i, 120).split())) for i in range(200, 215)] + [(i, prose(i, 90).upper() + " !!" * 60) for i in range(215, 230)]
    found = score_quality(spark.createDataFrame(good + junk, "doc_id long, text string")).toPandas().set_index("doc_id")
    assert found.kept[found.index < 200].all()
    assert not found.kept[found.index >= 200].any()


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, prose(i, 80) + (" you dreadful blockhead " if i % 4 == 0 else " ") + prose(i + 999, 20), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 300"), table.select("doc_id", "toxic"))
    scored = toxicity.score(table, model).where("doc_id >= 300").toPandas()
    assert ((scored["score"] >= 0.3) == (scored["toxic"] == 1)).mean() > 0.95
    assert toxicity.score(spark.createDataFrame([(None,), ("",)], "text string"), model).where("score between 0 and 0.3").count() == 2


def test_pages_keep_their_article_and_nothing_else(spark):
    page = (
        '<html lang="en"><body><nav>menu</nav><div class="cookie-notice">we use cookies</div><div class="post-{0}"><h1>Title {0}</h1><p>{1} &amp; <b>mo</b>re'
        '<p>Second<form>mail</form></div><section class="comments"><p>{1}</p></section><footer>end</footer><script>var a="<p>";</script></body></html>'
    )
    rows = [(i, f"http://site.example/{i}", page.format(i, prose(i, 40))) for i in range(5)] + [(5, None, None), (6, "x", "")]
    found = dict(extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).select("page_id", "text").collect())
    assert found == {i: f"Title {i} {prose(i, 40)} & more Second" for i in range(5)} | {5: "", 6: ""}


def test_titles_and_leads_beside_the_body_stay():
    body = f"<div class=body><p>{prose(1, 90)}</p></div>"
    for whole in ("<article><h1><a href=/>Title</a></h1><p>Lead</p>{}</article>", "<div class=post><h1>Title</h1><p>Lead</p>{}</div>"):
        page = parse(f"<html><body><div><a href=/a>more</a> | <a href=/b>pages</a></div>{whole.format(body)}</body></html>")
        assert main_text(page, None) == f"Title Lead {prose(1, 90)}"
    page = parse(f"<html><body><article><div class=intro>Short</div>{body}</article></body></html>")
    assert main_text(page, "html/body/article/div.intro") == f"Short {prose(1, 90)}"


def test_wrappers_with_telling_names_and_forms_keep_their_article():
    text = prose(1, 90)
    for name in ("has-sidebar", "no-sidebar", "ad-free", "with-menu", "social-science"):
        assert main_text(parse(f'<body><div class="{name}"><p>{text}</p></div><div class="sidebar">x</div>'), None) == text
    assert main_text(parse(f"<form><input name=q><nav>menu</nav><p>{text}</p></form>"), None) == text
    assert main_text(parse(f'<form><div class="comments"><article><p>{text}</p></article></div></form>'), None) == text
    assert main_text(parse(f'<div id="site-nav">x</div><div class="ad ad-12">y</div><p>{text}</p>'), None) == text


def test_broken_pages_take_linear_time():
    for page in ('<a href="x>text</a> ' * 50_000, '<a href="x ' * 90_000, "<div>" * 200_000 + "end", "<!" * 400_000):
        start = time.process_time()
        main_text(parse(page), None)
        assert time.process_time() - start < 20


def test_a_sample_of_a_huge_table_is_not_empty(spark):
    rows = spark.range(300_000)
    assert rows.where(picked("id", 1)).count() == 300_000
    assert 0 < rows.where(picked("id", 1e-4)).count() < 100
    assert picked("id", 20_000 / 1e12)._jc.toString() != picked("id", 0)._jc.toString()


def test_languages_follow_text_and_then_host(spark):
    known = [("en", "the house and the garden with the tree"), ("de", "das haus und der garten mit dem baum")] * 20
    model = language_id.train(spark.createDataFrame(known, "lang string, text string"))
    rows = [(i, f"http://a.example.de/{i}", '<html lang="de"><p>der baum und das haus mit dem garten</p>') for i in range(9)]
    rows += [(9, "http://a.example.de/9", None), (10, "http://b.example.com", '<html lang="de"><p>the tree and the house with the garden, and the house')]
    found = language_id.identify_languages(spark.createDataFrame(rows, "page_id int, url string, html string"), model).toPandas().set_index("page_id")
    assert (found.lang[found.index < 10] == "de").all()
    assert found.lang[10] == "en"


def test_pipeline_keeps_documents_columns_until_the_last_stage(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "tokens", "n_tokens"]
    assert 0 < result.count() < docs.count()


def test_cutting_lines_keeps_other_columns(spark):
    docs = spark.createDataFrame([(8, LINES, 7, 8, 9), (9, LINES + "\nend", 7, 8, 9), (10, None, 7, 8, 9)], "doc_id long, text string, n_removed int, n_lines int, `a.b` int")
    cut = corpus_pipeline.cut_repeated_lines(spark, docs, "")
    assert cut.columns == docs.columns
    assert [tuple(r) for r in cut.orderBy("doc_id").collect()] == [(8, LINES, 7, 8, 9), (9, "end", 7, 8, 9), (10, None, 7, 8, 9)]
