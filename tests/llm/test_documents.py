"""Document operators against brute force, round trips and hand-made rows. All texts here are made up for the tests."""

import gzip
import io
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from mintmark.llm import graph
from mintmark.llm.decontaminate import contamination_report, remove_contamination
from mintmark.llm.fingerprints import decoded, fingerprint, fingerprint_documents, likeness
from mintmark.llm.frames import SEPARATORS
from mintmark.llm.html_text import extract_text, main_text
from mintmark.llm.language_id import identify_languages
from mintmark.llm.licenses import TEMPLATES, scan_licenses
from mintmark.llm.line_dedup import dedup_lines
from mintmark.llm.mixture import mix
from mintmark.llm.ngram_join import similar_documents
from mintmark.llm.toxicity import BlockMaxIndex, score_toxicity, terms_of, words_of
from mintmark.llm.warc import page_id_of, read_warc, records, write_warc

ODD = [(90, None), (91, ""), (92, "  \n "), (None, "no id here at all"), (93, "same row"), (93, "same row")]


def words(rng, n, letters="abcdefgh"):
    return [f"{rng.choice(letters)}{rng.randrange(40)}" for _ in range(n)]


def documents(spark, rows):
    """A document table with extra columns whose names the operators use inside."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"_id": F.lit("x"), "score": F.lit(1), "node": F.lit("y"), "n_words": F.lit(2)})


def edited(rng, text, changes):
    text = list(text)
    for _ in range(changes):
        text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
    return text


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(5)
    base = words(rng, 120)
    texts = [edited(rng, base, rng.randrange(9)) for _ in range(60)] + [base] * 5 + [words(rng, rng.randrange(1, 60)) for _ in range(40)]
    rows = [(i, rng.choice([" ", "\n"]).join(t).upper() if i % 3 else " ".join(t)) for i, t in enumerate(texts)] + ODD
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(documents(spark, rows), k=4, percent=85).collect()}
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for _ in root:
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root if i is not None):
            break
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert len({r for _, r in got.values()}) < len(got) - 20


def test_components_end_with_the_round_that_finds_them(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "stored", lambda df, purpose, stored=graph.stored: rounds.append(purpose) or stored(df, purpose))
    stars = [(1, 5), (5, 1), (1, 6), (7, 1), (2, 8), (9, 2), (3, 3)]
    found = lambda edges: sorted(map(tuple, graph.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found(stars) == [(1, 1), (2, 2), (5, 1), (6, 1), (7, 1), (8, 2), (9, 2)] and len(rounds) == 1
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(60)]
    root = {i: i for edge in edges if edge[0] != edge[1] for i in edge}
    for _ in root:
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    assert found(edges) == sorted(root.items())


def test_line_runs(spark):
    run = "\n".join(" ".join(f"{c}{i}" for i in range(20)) for c in "abc")
    rows = [(1, f"first\n{run}\nlast"), (2, f"second\n{run}\nmore"), (3, run.split("\n")[0]), (4, "\n".join(["k k"] * 60)), *ODD]
    docs = documents(spark, rows)
    result = dedup_lines(docs, min_words=50)
    assert result.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in result.where("doc_id < 90").collect()}
    assert got[1] == rows[0][1] and got[2] == "second\nmore" and got[3] == rows[2][1]
    assert got[4] == "\n".join(["k k"] * 25)  # fifty words of a line that repeats stay
    assert sorted(map(str, (tuple(r) for r in result.where("doc_id >= 90 or doc_id is null").select("doc_id", "text").collect()))) == sorted(map(str, ODD))


def test_contamination_equals_brute_force(spark):
    rng = random.Random(7)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([30, 12, 10, 4, 1])] + [(7, None), (8, "..."), (9, "École Élan " + "mot " * 8)]
    rows = [(i, ", ".join(words(rng, 40))) for i in range(30)]
    rows += [(40, "Start. " + items[0][1].upper().replace(" ", "--") + "! End."), (41, items[3][1] + " tail"), (42, "école élan " + "mot " * 8),
             (43, "École Élan " + "mot " * 9), *ODD]
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
    want = {}
    for i, text in rows:
        w, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(10, len(p))
            windows = {tuple(p[j:j + n]) for j in range(len(p) - n + 1)} if p else set()
            for j in range(len(w)):
                if tuple(w[j:j + n]) in windows:
                    hit.update(range(j, j + n))
                    found.add(str(item))
        want[i] = (len(w), len(hit), sorted(found) or None)
    docs, bench = documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in contamination_report(docs, bench).collect()} == want
    clean = {r["doc_id"]: r["text"] for r in remove_contamination(docs, bench, max_share=1.0).collect()}
    assert clean[40] == "Start! End." and all(clean[i] == t for i, t in rows if not want[i][1])
    assert contamination_report(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_contamination_report_shuffles_no_texts(spark, capsys):
    docs, bench = documents(spark, [(1, "one two three"), (2, "four")]), spark.createDataFrame([(1, "two three")], "item_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = contamination_report(docs, bench)
        report.explain("formatted")
        assert {r["doc_id"]: r["n_hit"] for r in report.collect()} == {1: 2, 2: 0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("text#" in columns for columns in shuffled)


def test_contamination_with_too_many_windows_to_broadcast(spark, monkeypatch):
    docs = documents(spark, [(1, "zero one two three"), (2, "four"), (3, None)])
    bench = spark.createDataFrame([(1, "One two"), (2, "four"), (3, "two one")], "item_id long, text string")
    monkeypatch.setattr("mintmark.llm.decontaminate.MAX_BROADCAST_WINDOWS", 0)
    assert {r["doc_id"]: (r["n_hit"], r["item_ids"]) for r in contamination_report(docs, bench).collect()} == {1: (2, ["1"]), 2: (1, ["2"]), 3: (0, None)}


def test_only_ascii_letters_are_folded(spark):
    greek = [f"ΛΟΓΟΣ{c}Σ" for c in "ΑΒΓΔΕΖΗΘΙΚ"]  # lower-casing would turn a final sigma into another letter
    docs = documents(spark, [(1, " ".join(greek)), (2, ". ".join(greek)), (3, " ".join(greek).lower())])
    bench = spark.createDataFrame([(1, " ".join(greek))], "item_id long, text string")
    assert {r["doc_id"]: r["n_hit"] for r in contamination_report(docs, bench).collect()} == {1: 10, 2: 10, 3: 0}


def test_long_text_of_benchmark_passages(spark):
    rng = random.Random(2)
    items = [words(rng, 12) for _ in range(50)]
    text = [w for _ in range(2_000) for w in rng.choice(items) + words(rng, 2, "xyz")]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    row = contamination_report(documents(spark, [(1, " ".join(text))]), bench).first()
    assert row["n_hit"] == 24_000 and len(row["spans"]) == 2_000 and len(row["item_ids"]) == 50


def test_long_contaminated_text_keeps_all_other_words(spark):
    rng = random.Random(8)
    before, passage, after = words(rng, 20_000), words(rng, 15, "xyz"), words(rng, 10_000)
    docs = documents(spark, [(1, ", ".join(before + passage + after) + "."), (2, " ".join(passage)), *ODD])
    bench = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in remove_contamination(docs, bench).collect()}
    assert clean[1] == ", ".join(before + after) + "." and 2 not in clean
    assert clean[90] is None and clean[91] == "" and clean[92] == "  \n "


def test_licenses(spark):
    notice = "Some text.\nLicensed under the Apache License, Version 2.0.\nMore text."
    rows = [(1, notice), (2, TEMPLATES["MIT"][2].replace("software", "work")), (3, "The licence of birds is to sing all day long."), *ODD]
    got = {r["doc_id"]: r for r in scan_licenses(documents(spark, rows)).collect()}
    assert (got[1]["license"], got[1]["score"]) == ("Apache-2.0", 1.0) and got[2]["license"] == "MIT"
    assert got[3]["license"] is None and got[90]["notices"] == [] and len(got) == 8


def test_licence_versions_and_variants_have_their_own_names(spark):
    gpl = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.")
    rows = [(1, gpl), (2, gpl.replace("version 2", "version 3")), (3, gpl.replace("General", "Affero General").replace("version 2", "version 3")),
            (4, "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.")]
    got = {r["doc_id"]: r["license"] for r in scan_licenses(documents(spark, rows)).collect()}
    assert got == {1: "GPL-2.0", 2: "GPL-3.0", 3: "AGPL-3.0", 4: "CC-BY-ND-4.0"}


def test_mixture_keeps_its_budgets(spark):
    rows = [(i, "web" if i % 3 else "books", "en" if i % 2 else None, f"s{i % 5}", 10 + i % 7) for i in range(3000)] + [(None, "web", "en", "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, n_tokens long")
    got = mix(docs, {("web",): 1.0, ("books",): 3.0}, budget=30_000, max_epochs=2).cache()
    sums = {r["domain"]: r["sum(n_tokens)"] for r in got.groupBy("domain").sum("n_tokens").collect()}
    assert 0 <= 22_500 - sums["books"] <= 17 * 10 and 0 <= 7_500 - sums["web"] <= 17 * 10
    # books can give 26,000 tokens in two epochs; what they lack goes to the web
    got = mix(docs, {("web",): 1.0, ("books",): 9.0}, budget=60_000, max_epochs=2)
    sums = {r["domain"]: r["sum(n_tokens)"] for r in got.groupBy("domain").sum("n_tokens").collect()}
    have = sum(r[4] for r in rows if r[1] == "books")
    assert sums["books"] == 2 * have and 0 <= 60_000 - 2 * have - sums["web"] <= 170
    assert mix(docs.limit(0), {}).count() == 0


def test_warc_round_trip(spark, tmp_path):
    big = "<p>" + "é" * 600
    pages = [(1, "http://a/1", big), (5, "http://a/5", big), (3, None, None), (4, "http://b/4", "WARC/1.1\r\n\r\nlooks like a record"), (6, "http://b/6", "<p>x"), (7, "http://b/7", "<p>x")]
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), str(tmp_path / "w"))
    found = read_warc(spark, str(tmp_path / "w"))
    got = {r["page_id"]: r for r in found.select("*", page_id_of("record_id").alias("page_id"), page_id_of("refers_to").alias("source")).collect()}
    assert (got[1]["record_type"], got[1]["source"], got[1]["payload_length"]) == ("revisit", 5, len(big.encode()))
    assert all(got[i]["record_type"] == "response" and bytes(got[i]["payload"]).decode() == (html or "") for i, _, html in pages[1:])
    assert found.where("record_type = 'revisit'").count() == 1 and found.where(F.col("target_uri").startswith("http://b/")).count() == 3
    archive = next((tmp_path / "w").glob("*.gz")).read_bytes()
    with pytest.raises(ValueError):
        list(records(io.BytesIO(gzip.decompress(archive)[:-30].rstrip())))


def test_records_are_read_wherever_a_buffer_ends():
    record = lambda size: (f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {size}\r\n\r\n").encode() + b"x" * size + b"\r\n\r\n"
    border = 1 << 20
    for offset in range(-6, 7):
        size = border - len(record(border - 100)) + border - 100 + offset  # the first record ends about where the first buffer does
        found = [len(r["payload"]) for r in records(io.BytesIO(record(size) + record(3) + record(0)))]
        assert found == [size, 3, 0]


def test_html(spark):
    page = ("<html><head><title>t</title></head><body><header>Site</header><nav>Menu</nav><article><h1>A&amp;B</h1><p>One <b>two</b>\n three."
            "<p>ok<script>var x='</p>'</script></p><div class='user-comments'>nice</div></article><footer>f</footer></body><foot")
    assert main_text(page) == "A&B One two three. ok"
    assert main_text("<body><div id=menu>Home News</div><div><p>A long enough passage about rivers and their banks.</p><p>yes</p></div></body>").endswith("banks. yes")
    rows = spark.createDataFrame([(1, None, page), (2, "u", None), (3, "u", "")], "page_id long, url string, html string")
    assert {r["page_id"]: r["n_chars"] for r in extract_text(rows).collect()} == {1: 21, 2: 0, 3: 0}


@pytest.mark.parametrize("wrapper", ["div id='page' class='sidebar-right'", "div class='has-sidebar'", "form"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_html_wrappers_with_telling_names_keep_the_article(wrapper, tag):
    text = "A long enough passage about rivers and their banks, and what grows there."
    page = f"<body><{wrapper}><div class='sidebar'>Home News</div><{tag}><p>{text}</p></{tag}></{wrapper.split()[0]}><footer>f</footer></body>"
    assert main_text(page) == text


LONG = "A long enough passage about rivers and their banks, and about all that grows there in a year. " * 4


def test_html_keeps_headline_intro_and_later_parts():
    nav = "<div><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></div>"
    split = f"<body>{nav}<div><h1>The title</h1><p>An intro.</p></div><div><p>{LONG}</p></div></body>"
    assert main_text(split) == f"The title An intro. {LONG.strip()}"
    between = f"<body>{nav}<div><p>{LONG}</p></div><div><p>Yes.</p></div><div><p>{LONG}</p></div></body>"
    assert main_text(between) == f"{LONG.strip()} Yes. {LONG.strip()}"
    second = f"<body><article><h1>One</h1><p>{LONG}</p></article><article><p>A short second part.</p></article><article><a href=x>Another story</a></article></body>"
    assert main_text(second) == f"One {LONG.strip()} A short second part."


def test_html_of_odd_tables(spark):
    rows = spark.createDataFrame([(1, "u", "<p>x"), (1, "u", "<p>x"), (2, "u", "<p>" + "word " * 400_000)], "page_id long, url string, html string")
    assert sorted(r["n_chars"] for r in extract_text(rows).collect()) == [1, 1, 1_999_999] and extract_text(rows.limit(0)).count() == 0


def test_nearest_examples_equal_brute_force():
    rng = np.random.default_rng(3)

    def vector(group):
        terms = np.unique(np.concatenate([rng.integers(0, 40, 3), 40 + 100 * group + rng.integers(0, 100, 20)]))
        weights = rng.random(len(terms)) + 0.1
        return terms, (weights / np.linalg.norm(weights)).astype(np.float32)

    vectors = [vector(i % 5) for i in range(1000)]
    index, queries = BlockMaxIndex(vectors, 540), range(0, 1000, 50)
    dense = np.zeros((1000, 540))
    for i, (terms, weights) in enumerate(vectors):
        dense[i, terms] = weights
    nearest, opened = index.nearest([vectors[i] for i in queries], 10)
    for i, found in zip(queries, nearest):
        want = dense @ dense[i]
        assert [s for s, _ in found[:10]] == pytest.approx(np.sort(want)[::-1][:10].tolist(), abs=2e-5)
        assert all(want[j] == pytest.approx(s, abs=2e-5) for s, j in found)
    assert opened < 0.5


def test_toxicity_and_language_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(docs, labels.where(~held)).join(labels.where(held), "doc_id")
    right = scored.select(F.avg(((F.col("score") >= 0.3) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right >= 0.9
    found = identify_languages(docs, docs.where(~held)).join(docs.where(held).select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_toxic_documents_are_found_in_every_language(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(docs, labels.where(~held)).join(labels.where(held), "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    toxic = F.col("toxic") == 1
    rows = scored.groupBy("lang").agg(F.avg(F.when(toxic, (F.col("score") >= 0.3).cast("int"))).alias("recall"),
                                      F.avg(F.when(~toxic, (F.col("score") >= 0.3).cast("int"))).alias("false"),
                                      F.min(F.size("evidence")).alias("evidence")).collect()
    assert len(rows) == 4 and all(r["recall"] >= 0.85 and r["false"] <= 0.05 and r["evidence"] > 0 for r in rows), rows


def test_toxicity_splits_words_at_ascii_separators_only():
    text = "Éa-b\tC\u00a0d\u2003e,\n\x7ff \U0001F600G \u0130x"
    assert [w for w in words_of(text) if w] == [w for w in re.split(SEPARATORS, text.lower()) if w]
    assert [w for w in words_of("A.b") if w] == ["a", "b"] and not any(words_of(None))


def test_terms_of_scripts_without_spaces():
    assert "\u574f\u4eba" in terms_of("\u4f60\u662f\u4e00\u4e2a\u574f\u4eba") and terms_of("words") == ["words", "wor-", "word-"]


def test_models_take_odd_rows(spark):
    docs, none = documents(spark, ODD + [(94, "12 34 !")]), spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in score_toxicity(docs, none).collect()} == {0.0}
    labelled = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, None, "en"), (3, "le chat et le chien", "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, labelled).collect()}
    assert got[90] == got[91] == got[94] == "und" and got[93] in ("en", "fr")


def test_fingerprints(spark):
    rng = random.Random(9)
    texts = [" ".join(words(rng, 300)) for _ in range(20)]
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(100, texts[0]), (101, None), (102, "é")]
    got = {r["doc_id"]: r for r in fingerprint_documents(documents(spark, rows)).collect()}
    assert len(got) == len(rows) and got[0]["fingerprint"] == got[100]["fingerprint"]
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        moved = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert decoded(got[i]["edited_fingerprint"]) == fingerprint(moved)
        assert got[i]["near_next"] == likeness(fingerprint(text), fingerprint(after))
    assert all(got[i]["near_edited"] > 0.6 > got[i]["near_next"] for i, t in rows[:19])
