"""Operators that compare, clean, extract and order documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotprice.llm import near_duplicates, queries
from lotprice.llm.components import connected_components
from lotprice.llm.decontaminate import benchmark_matches
from lotprice.llm.dom import parse
from lotprice.llm.main_text import aligned_slots, allowed, main_texts
from lotprice.llm.mixing import cycle_shares, mix_sources, pfair_cycle
from lotprice.llm.quality_rank import quality_score, train_quality_rank
from lotprice.llm.quality_rules import quality_rules, train_ngram_classifier
from lotprice.llm.repeated_passages import cut_passages, repeated_passages
from lotprice.llm.toxicity import toxicity, train_toxicity


def words(seed, n):
    choose = random.Random(seed)
    return ["".join(choose.choice("abcdefghijklmnop") for _ in range(choose.randint(2, 8))) for _ in range(n)]


def changed(text, seed, n):
    choose, result = random.Random(seed), list(text)
    for place in choose.sample(range(len(result)), n):
        result[place] = f"new{seed}"
    return result


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[i: i + size]) for i in range(len(found) - size + 1)} or ({tuple(found)} if found else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("group_docs", [256, 8])  # the second deals large clusters over several groups
def test_near_duplicates_match_brute_force(documents, monkeypatch, group_docs):
    monkeypatch.setattr(near_duplicates, "GROUP_DOCS", group_docs)
    monkeypatch.setattr(near_duplicates, "ANCHORS", 4)
    base = words(1, 120)
    texts = [" ".join(changed(base, k, k % 9)) for k in range(60)]
    texts += [" ".join(words(100 + k, 40)) for k in range(10)] + [None, "", " ", "One", "one", "one two", texts[3].upper()]
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents(texts), words=2).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == brute_groups(texts, 2, 80)
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows.values())
    kept = near_duplicates.without_near_duplicates(documents(texts).unionByName(documents(texts[:1])), words=2)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in rows.items() if r.kept)


def test_trees_miss_few_pairs_at_the_last_depth(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FIRST_DEPTH", near_duplicates.LAST_DEPTH)
    texts = []
    for k in range(600):  # 80 of 100 words in common
        texts += [" ".join(f"{k}w{i}" for i in range(90)), " ".join(f"{k}w{i}" for i in range(10, 100))]
    rows = near_duplicates.near_duplicate_groups(documents(texts), words=1).collect()
    assert sum(r.kept for r in rows) - 600 <= 8  # 0.3 % are expected


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{100 + k: 100 for k in range(30)}}


def test_repeated_passages_are_found_and_cut(documents):
    shared = [" ".join(words(50 + k, 60)) for k in range(20)]
    texts = [f"{' '.join(words(k, 40))} {shared[k % 20]} {' '.join(words(200 + k, 30 + k))}" for k in range(40)]
    clean = [" ".join(words(900 + k, 150)) for k in range(20)]
    docs = documents(texts + clean + [None, "", shared[0]])
    passages = repeated_passages(docs)
    rows = passages.collect()
    assert {(r.doc_id, r.first_doc_id) for r in rows} == {(k, k - 20) for k in range(20, 40)} | {(62, 0)}
    assert all(texts[r.doc_id].encode()[r.start: r.end].decode() in texts[r.first_doc_id] for r in rows if r.doc_id < 40)
    cut = {r.doc_id: r for r in cut_passages(docs, passages).collect()}
    assert all(cut[k].text == texts[k] for k in range(20)) and all(len(cut[k].text) == cut[k].n_chars for k in range(40))
    assert cut[60].text is None and all(cut[40 + k].text == clean[k] for k in range(20))


def test_repeated_passages_reach_as_far_as_the_texts_agree(documents):
    # Digits end each passage, as the words around it hold none.
    shared = [f"{k}1 {' '.join(words(2000 + k, 49))} 1{k}" for k in range(100)]
    texts = [f"{' '.join(words(3000 + k, 40))} {shared[k % 100]} {' '.join(words(4000 + k, 40))}" for k in range(200)]
    texts[100] = "é" + shared[0] + "è"
    texts[0] = "ũ" + shared[0] + "é"
    docs = documents(texts)
    passages = repeated_passages(docs)
    rows = {r.doc_id: r for r in passages.collect()}
    assert set(rows) == set(range(100, 200))
    for k, row in rows.items():
        found = texts[k].encode()[row.start: row.end].decode("utf-8", "ignore")
        assert shared[k - 100] in found and found.strip() in texts[k - 100]
        assert row.n_words >= 50 or k == 100
    cut = {r.doc_id: r.text for r in cut_passages(docs, passages).collect()}
    assert cut[100] == "éè" and not any(c.isdigit() for k in range(101, 200) for c in cut[k])


def test_passages_repeated_inside_a_document_stay_once(documents):
    shared, between = " ".join(words(5000, 60)), [" ".join(words(5001 + k, 30)) for k in range(3)]
    docs = documents([f"{between[0]} 1{shared}1 {between[1]} 2{shared}2 {between[2]} 3{shared}3"])
    passages = repeated_passages(docs)
    assert [(r.doc_id, r.first_doc_id, r.n_words) for r in passages.collect()] == [(0, 0, 59)] * 2
    assert cut_passages(docs, passages).first().text == f"{between[0]} 1{shared}1 {between[1]} 22 {between[2]} 33"


def test_benchmark_items_are_found_with_a_few_edits(spark, documents):
    item, other = words(1, 40), words(2, 30)
    around = " ".join(words(3, 50))
    texts = [f"{around} {' '.join(item)}. {around}", f"{around} {' '.join(changed(item, 5, 4))}",
             f"{around} {' '.join(changed(item, 6, 12))}", f"{' '.join(other[:10] + other[12:]).upper()}!", around, None, ""]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "?!")],
                                      "item_id long, text string")
    rows = documents(texts).select("doc_id", F.explode(benchmark_matches(benchmark)("text")).alias("m")).select("doc_id", "m.*")
    assert sorted(map(tuple, rows.collect())) == [(0, 1, 0), (1, 1, 4), (3, 2, 2)]


def test_mix_stays_within_a_block_of_the_target(spark):
    sizes, weights = {"a": 900, "b": 300, None: 80}, {"a": 5.0, "b": 3.0, None: 1.0}
    rows = [(f"{s}{k}", s, 1) for s, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, mix_bucket int")
    mixed = mix_sources(docs, weights, block_rows=4, slots=90).orderBy("mix_position").collect()
    assert sorted(r.doc_id for r in mixed) == sorted(r[0] for r in rows)
    seen, left = Counter(), Counter(sizes)
    for n, row in enumerate(mixed, 1):
        seen[row.source] += 1
        left[row.source] -= 1
        if n % 4 == 0:
            assert all(abs(seen[s] / 4 - n / 4 * w / 9) < 1 for s, w in weights.items())
        if not left[row.source]:
            break
    assert sum(map(len, pfair_cycle(cycle_shares({"x": 1e-9, "y": 1.0}, 50)).values())) == 50


def test_long_mix_keeps_its_weights_and_all_columns(spark):
    docs = spark.range(300_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "None").alias("source"),
        F.lit(1).alias("bucket"), F.lit(2).alias("of"), F.lit(3).alias("turn"), F.lit(4).alias("row"))
    mixed = mix_sources(docs, {None: 1.0, "None": 2.0}).orderBy("mix_position").toPandas()
    assert list(mixed.columns) == [*docs.columns, "mix_position"] and len(mixed) == mixed["doc_id"].nunique() == 300_000
    assert mixed[["bucket", "of", "turn", "row"]].drop_duplicates().values.tolist() == [[1, 2, 3, 4]]
    seen = mixed["source"].isna().cumsum().to_numpy()
    target = (mixed.index.to_numpy() + 1) / 3
    assert abs(seen - target).max() < 8
    assert cycle_shares({"rare": 1, "often": 999_999}, 100) == {"rare": 1, "often": 999_999}


def test_main_text_of_a_site_with_a_constant_notice(spark):
    # Made-up pages: the notice has no telling name and is recognised as template.
    def page(k, extra=""):
        return (f"<html><body><div class=menu>Home</div><div><p>Visit our shop today</div>{extra}<div><h1>Title {k}</h1>"
                f"<p>First &amp; <b>bold</b>\n text {k}<p>Second{k}</div><section id='comments'><p>me {k}</section>"
                f"<script>var a = '<p>no</p>'</script><footer>Us {k}</footer>")
    pages = [(k, f"https://Site.example:80/{k}", page(k, "<div class=ad>Buy</div>" if k % 5 == 0 else "")) for k in range(30)]
    pages += [(50, "http://other.example/", "<p>Alone"), (51, None, None), (52, "x", "")]
    rows = {r.page_id: r for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(rows[k].text == f"Title {k}\nFirst & bold text {k}\nSecond{k}" for k in range(30))
    assert [(rows[k].text, rows[k].n_chars) for k in (50, 51, 52)] == [("Alone", 5), ("", 0), ("", 0)]
    assert aligned_slots("page(div,p)", "page(h1,div,p)") == ["0", "0/h1", "1", "2"]
    parse("<div>" * 3000 + "deep")


@pytest.mark.parametrize("name", ["elementor-widget-container", "content-sidebar-wrap", "layout no-sidebar",
                                  "site comments-open"])
@pytest.mark.parametrize("around", ["", "article", "main"])
def test_names_of_layout_and_state_do_not_hide_an_article(name, around):
    # A made-up page whose outer element has a name that only sounds like a sidebar, widget or comments.
    inner = (f"<div class='{name}'><h1>Title</h1><p>The text of the article</p></div>"
             "<div class='ad-slot'>Buy</div><div id=comments class=comments-area><p>me</div>")
    html = f"<body><div class='main-menu'>Home</div><{around or 'div'}>{inner}</{around or 'div'}><footer>Us</footer>"
    form, blocks = parse(html)
    kept = allowed(form, blocks)
    assert [text for node, text in blocks if kept[node]] == ["Title", "The text of the article"]


def test_deeply_nested_pages_keep_their_article(spark):
    deep = "<div>" * 260
    html = [f"<div><p>First</p>{deep}<p>Deep</p>{'</div>' * 260}<p>Last</p></div>",
            f"<div><p>First</p>{deep}<nav><div><p>Home</p></div></nav><div class=comments><p>me</p></div>"
            f"{'</div>' * 260}<p>Last</p></div>"]
    pages = spark.createDataFrame([(k, None, text) for k, text in enumerate(html)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_texts(pages).collect()} == {0: "First\nDeep\nLast", 1: "First\nLast"}


def test_main_text_of_a_site_with_many_copies_of_a_page(spark):
    def page(title, text):
        return f"<html><body><div><p>Visit our shop today</div><div><h1>{title}</h1><p>{text}</div>"
    texts = [("Often", "Crawled again and again")] * 60 + [(f"Title {k}", f"Text {k}") for k in range(4)]
    # On twenty pages of another site one notice differs.
    pages = [(k, f"http://copies.example/{k}", page(*text)) for k, text in enumerate(texts)]
    pages += [(100 + k, f"http://notice.example/{k}", page(f"Title {k}", f"Text {k}").replace("today", "today" if k else "never"))
              for k in range(20)]
    rows = {r.page_id: r.text for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(rows[k].endswith("\n".join(text)) for k, text in enumerate(texts))
    assert rows[100] == "Visit our shop never\nTitle 0\nText 0" and rows[101] == "Title 1\nText 1"


def test_main_text_of_small_sites_leaves_out_constant_texts(spark):
    pages = [(10 * n + k, f"http://site{n}.example/{k}", f"<div><p>Visit our shop today</p><h1>Title {k}</h1><p>Text {k}</div>")
             for n in (2, 3, 9) for k in range(n)]
    rows = {r.page_id: r.text for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(rows[10 * n + k] == f"Title {k}\nText {k}" for n in (3, 9) for k in range(n))
    assert rows[20] == "Visit our shop today\nTitle 0\nText 0"


def test_pipeline_keeps_clean_documents(spark, documents, tmp_path):
    good = [" ".join(words(k, 80)).capitalize() for k in range(60)]
    bad = [" ".join(w + "###" for w in words(500 + k, 80)) for k in range(20)]
    leak = " ".join(words(700, 40))
    docs = documents(good + bad + [good[0], f"{good[1][:200]} {leak} x"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(k < 60)) for k in range(80)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in result) == list(range(60))


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name, columns in {"documents": "doc_id long, text string, source string, lang string",
                          "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
                          "pages": "page_id long, url string, html string"}.items():
        spark.createDataFrame([], columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    for query in (queries.quality_scores, queries.page_texts, queries.near_duplicates, queries.quality_verdicts,
                  queries.language_scores, queries.source_mix, queries.toxicity_scores, queries.benchmark_leaks,
                  queries.shared_passages, queries.token_counts, queries.token_files, queries.token_alignment,
                  corpus_pipeline.run):
        result = query(spark, str(tmp_path))
        assert result.columns[0] in ("doc_id", "page_id") and result.count() == 0, query


def test_without_labels_every_document_is_kept(documents):
    docs = documents(["some text", None])
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"), F.lit(None).cast("int").alias("toxic"))
    found = docs.select(quality_score(train_quality_rank(docs, labels))("text").alias("score"),
                        quality_rules(train_ngram_classifier(docs, labels))("text").probability.alias("probability"),
                        toxicity(train_toxicity(docs, labels))("text").toxic.alias("toxic"))
    assert list(map(tuple, found.collect())) == [(0.5, 0.5, False)] * 2
