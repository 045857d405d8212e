"""Operators that read texts, against plain Python versions and on odd rows."""

from __future__ import annotations

import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import class_model, decontaminate, divergence_rules, language_id, packing, quality_model
from ledgerline.llm.near_copies import entries, linked_documents, without_near_copies
from ledgerline.llm.page_text import main_text, with_main_text
from ledgerline.llm.url_filter import Rule, filtered_urls
from ledgerline.llm.words import read_texts

WORDS = "the of and to in that was for on with as his they be at one have this from or had by hot but some".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden".split()


def prose(words: list[str], n: int, seed: int) -> str:
    """Made-up text that differs with the seed."""
    return " ".join(words[(seed * 7919 + i * i * (seed + 3) + i // 3) % len(words)] + "x" * ((seed + i) % 3) for i in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: prose of two languages, nulls, ties, repeated rows, one long text, clashing columns."""
    texts = [(i, prose(WORDS if i % 2 else GERMAN, 60 + i, i), "en" if i % 2 else "de") for i in range(40)]
    texts += [(40, None, "en"), (41, "", None), (42, " \n\t", "de"), (None, "of", "en"), (43, "two words", "en")]
    texts += [texts[1], texts[1], (1, texts[3][1], "en"), (44, texts[1][1], None), (45, prose(WORDS, 60_000, 5), "en")]
    texts += [(46, "%%% ### $$$ &&& " * 40, "en"), (47, "again and again and " * 40, "en")]
    rows = [(*row, f"src{row[0]}.org", 7, 0.5, True) for row in texts]
    schema = "doc_id long, text string, lang string, source string, n_words long, score double, kept boolean"
    return spark.createDataFrame(rows, schema).repartition(3).checkpoint()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_base_counts(odd):
    references = divergence_rules.language_references(odd)
    found = divergence_rules.divergence_verdicts(odd, references).collect()
    assert len(found) == odd.count()
    for row in found:
        words, text = words_of(row["text"]), row["text"] or ""
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + j for i, x in enumerate(windows) if times[x] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        expected = (
            len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
        )
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    kept = {row["doc_id"]: row["kept"] for row in found}
    assert not kept[46] and not kept[47] and not kept[41]


def test_poor_texts_are_not_their_own_reference(spark):
    # Made-up texts: prose of one language, shouted keywords with a language of their own each, and a clean text of a rare one.
    random = np.random.default_rng(3)
    rows = [(i, " ".join(random.choice(WORDS, 200)), "en") for i in range(60)]
    rows += [(100 + i, " ".join(f"{w.upper()}!!" for w in random.choice(WORDS, 200)), f"x{i}") for i in range(20)]
    docs = spark.createDataFrame([*rows, (200, " ".join(random.choice(GERMAN, 200)), "de")], "doc_id long, text string, lang string")
    references = divergence_rules.language_references(docs)
    assert references.names == ["en"]
    found = {r["doc_id"]: r for r in divergence_rules.divergence_verdicts(docs, references, language="lang").collect()}
    assert all(found[i]["kept"] for i in range(60)) and found[200]["kept"]
    assert not any(found[100 + i]["kept"] or found[100 + i]["base_failed"] for i in range(20))
    few = divergence_rules.language_references(docs, least_texts=1, least_words=1, most=3)
    assert len(few.names) == 3 and "en" in few.names


def test_divergence_rules_without_rows(odd):
    none = odd.where("false")
    references = divergence_rules.language_references(none)
    assert divergence_rules.divergence_verdicts(none, references).count() == 0
    assert divergence_rules.divergence_verdicts(odd, references).where("kept").count() > 0


def test_quality_model_on_held_out_rows(odd, data_dir, spark):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").select("doc_id", "quality")
    rows = quality_model.with_statistics(docs).join(labels, "doc_id")
    classes = quality_model.fit(rows.where("doc_id % 4 != 0"), "quality")
    found = quality_model.scored(rows.where("doc_id % 4 = 0"), classes)
    right = found.where(F.col("score").between(0, 1) & ((F.col("score") >= 0.3).cast("int") == F.col("quality")))
    assert right.count() >= 0.95 * found.count() > 0
    own = quality_model.scored(quality_model.with_statistics(odd), {})
    assert own.where("score = 0.5").count() == odd.count()


def test_class_model_base_score_and_gain(odd):
    rows = odd.withColumn("training", F.col("doc_id") % 5 != 0)
    found = class_model.scored_texts(rows, "text", "training").collect()
    texts = [(row["doc_id"], row["text"], row["training"]) for row in rows.collect()]
    count = Counter(w.lower() for _, t, training in texts if training for w in [*words_of(t), b"."])
    total, distinct = sum(count.values()), len(count)
    expected = Counter()
    for doc_id, text, _ in texts:
        score = sum(math.log10((count[w.lower()] + 0.1) / (total + 0.1 * (distinct + 1))) for w in [*words_of(text), b"."])
        expected[doc_id, len(words_of(text)) + 1, round(score, 6)] += 1
    assert Counter((r["doc_id"], r["n_tokens"], round(r["base_score"], 6)) for r in found) == expected
    assert {r["train_tokens"] for r in found} == {total}
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)
    assert class_model.scored_texts(rows.where("false"), "text", "training").count() == 0


def test_every_training_word_has_its_own_class(spark):
    # Made-up texts of two kinds of words with one ending, rarer than 500 others; one kind is used like alpha, the other like beta.
    common = " ".join(f"common{i}" for i in range(500))
    texts = [(" ".join(f"the a{(i + 7 * j) % 300}xx of b{(i + 11 * j) % 300}xx" for j in range(20)), True) for i in range(200)]
    texts += [(" ".join(f"the alpha{j} of beta{j}" for j in range(5)), True)] * 100
    rows = spark.createDataFrame([*texts, *[(common, True)] * 60], "text string, training boolean").checkpoint()
    counts = class_model.token_counts(rows).checkpoint()
    held, _ = class_model.held_counts(counts)
    classes, _ = class_model.fit_classes(rows, counts, held)
    of = {r["word"]: r["class"] for r in classes.collect()}
    assert len(of) == counts.count()
    kinds = []
    for kind in "ab":
        words = class_model.read_texts(class_model.pa.array([" ".join(f"{kind}{i}xx" for i in range(300))]))
        kinds.append({of[x] for x in class_model.tokens(words)[0][:-1].tolist() if x in of})
    assert not kinds[0] & kinds[1]


def test_class_model_is_the_same_however_many_words_tasks_hold(odd):
    rows = odd.withColumn("training", F.col("doc_id") % 5 != 0)
    found = [
        sorted(round(r["score"], 6) for r in class_model.scored_texts(rows, "text", "training", most).collect())
        for most in (0, 20, 1000)
    ]
    assert found[0] == found[1] == found[2]


@pytest.mark.parametrize("most", [0, 20, 1000])
def test_pairs_of_classes_are_counted_alike_in_both_ways(odd, spark, most):
    counts = class_model.token_counts(odd.withColumn("training", F.lit(True))).checkpoint()
    held, _ = class_model.held_counts(counts, most)
    sent = spark.sparkContext.broadcast(held)
    classes = counts.select("word", F.when(F.col("word") == int(class_model.END), 47).otherwise(F.pmod("word", F.lit(40))).cast("int").alias("class"))
    runs = class_model.word_runs(odd, sent)
    found = class_model.neighbour_counts(runs, sent, np.arange(len(held) // 2), classes, 3)
    between = class_model.class_pairs(runs, sent, classes)
    assert between.sum() == counts.agg(F.sum("n")).first()[0]
    assert (class_model.between_counts(found) == between).all()


def test_stored_runs_and_counts_take_few_bytes(odd, spark):
    counts = class_model.token_counts(odd.withColumn("training", F.lit(True))).checkpoint()
    held, _ = class_model.held_counts(counts)
    sent = spark.sparkContext.broadcast(held)
    runs = class_model.word_runs(odd, sent)
    classes = counts.select("word", F.when(F.col("word") == int(class_model.END), 47).otherwise(0).alias("class"))
    found = class_model.neighbour_counts(runs, sent, np.arange(len(held)), classes, 1)

    def stored_bytes(rows):
        return sum(len(pa.array([value]).buffers()[-1]) for row in rows.collect() for value in row if value is not None)

    assert stored_bytes(runs) < 2 * counts.agg(F.sum("n")).first()[0]
    assert stored_bytes(found.select("word", "cell", "n")) < 12 * counts.count() + 500


def test_words_held_by_every_task_are_those_seen_most(spark):
    counts = spark.createDataFrame(
        [(int(class_model.END), 9, 8), *((i, 100 - i, 50) for i in range(1, 60))], "word long, seen long, n long"
    ).checkpoint()
    for most in (0, 1, 10, 60):
        words, n = class_model.held_counts(counts, most)
        assert words[0] == class_model.END and n[0] == 8 and len(words) <= most + 1
        assert sorted(words[1:]) == list(range(1, len(words)))
    assert len(words) == 60


def test_languages(odd):
    found = {row["doc_id"]: row for row in language_id.identified(odd).collect()}
    for i in range(40):
        assert (found[i]["language"], found[i]["kept"]) == ("en" if i % 2 else "de", True)
    assert not found[41]["kept"] and not found[40]["kept"]
    assert language_id.identified(odd.where("false")).count() == 0


def test_texts_of_rare_languages_are_kept(odd, spark):
    french = "les enfants jouent dans le jardin pendant que leurs parents préparent un bon repas"
    added = [(500, french, "fr"), (501, french + " pour tous", "fr"), (502, "12 34", "fr"), (503, GERMAN[0] * 9, None)]
    added = spark.createDataFrame(added, "doc_id long, text string, lang string").withColumn("source", F.lit("a.fr"))
    docs = odd.select("doc_id", "text", "lang", "source").union(added)
    found = {r["doc_id"]: r for r in language_id.identified(docs).collect()}
    assert found[500]["kept"] and found[501]["kept"] and not found[502]["kept"]
    alone = {r["doc_id"]: r for r in language_id.identified(added, keep_text=True).collect()}
    assert (alone[500]["language"], alone[500]["kept"], alone[500]["text"]) == ("fr", True, french)
    assert (alone[502]["kept"], alone[503]["language"], alone[503]["kept"]) == (False, "und", False)


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_small_sets_share_enough_index_entries(percent):
    random = np.random.default_rng(5)
    for _ in range(20_000):
        union = random.integers(1, 1 << 62, random.integers(2, 40)).astype(np.uint64)
        apart = random.integers(0, len(union) * (100 - percent) // 100 + 1)
        cut = random.integers(0, apart + 1)
        a, b = np.sort(union[cut:]), np.sort(np.concatenate([union[:cut], union[apart:]]))
        left, right = ({band: (spare, set(x.tolist())) for band, spare, x in entries(s, percent)} for s in (a, b))
        assert any(len(left[k][1] & right[k][1]) >= max(left[k][0], right[k][0]) for k in left.keys() & right.keys())


def test_links_match_brute_force(odd, spark):
    base = prose(WORDS, 400, 9).split()
    near = []
    for i in range(60):  # made-up copies with more and more edits
        words = list(base[: 400 - i % 7])
        for j in range(i // 6):
            words[(i * 37 + j * 53) % len(words)] = f"edit{i}{j}"
        near.append((100 + i, " ".join(words)))
    for i in range(30):
        near.append((200 + i, " ".join(base[: 4 + i])))
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string")).checkpoint()
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]

    def grams(text: str | None) -> frozenset:
        words = [w.lower() for w in words_of(text)]
        return frozenset([tuple(words[i : i + 4]) for i in range(len(words) - 3)] or ([tuple(words)] if words else []))

    sets = [grams(text) for _, text in rows]
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and component[i] != component[j]:
                component = [component[j] if x == component[i] else x for x in component]
    smallest: dict[int, int] = {}
    for (doc_id, _), x in zip(rows, component, strict=True):
        if doc_id is not None:
            smallest[x] = min(doc_id, smallest.get(x, doc_id))
    expected = Counter((rows[i][0], len(sets[i]), smallest.get(x)) for i, x in enumerate(component))
    found = Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in linked_documents(docs).collect())
    assert found == expected
    left = without_near_copies(docs)
    assert left.columns == docs.columns and left.count() == len(set(component))
    assert linked_documents(docs.where("false")).count() == 0


def test_benchmark_passages(odd, spark):
    passage = prose(WORDS, 40, 77)
    changed = passage.replace("that", "thxt", 1).upper().replace(" ", "  ", 5)
    added = [(300, "before it " + passage + " after"), (301, "é é " + changed), (302, passage[: len(passage) // 2])]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(added, "doc_id long, text string"))
    items = spark.createDataFrame([(5, passage), (6, "short"), (7, None)], "item_id long, text string")
    found = decontaminate.copied_passages(docs, "text", items, "item_id", "text").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(300, 5), (301, 5)}
    row = next(r for r in found if r["doc_id"] == 300)
    assert added[0][1].encode()[row["start"] : row["end"]].decode() == passage and row["edits"] == 0
    assert decontaminate.copied_passages(docs, "text", items.where("false"), "item_id", "text").count() == 0


def test_short_benchmark_passages_must_be_copied_as_they_are(spark):
    # Made-up texts: id 1 has the passage, 2 has it inside longer words, 3 with an edit.
    texts = [(1, "So: Seven  green owls! Yes"), (2, "eleventy-seven green owlsy"), (3, "seven grean owls"), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(5, "seven green owls"), (6, "owls")], "item_id long, text string")
    found = decontaminate.copied_passages(docs, "text", items, "item_id", "text").collect()
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in found] == [(1, 5, 0)]
    assert decontaminate.copied_passages(docs, "text", items, "item_id", "text", least_bytes=40).count() == 0
    left = decontaminate.without_passages(docs, "text", items, "text")
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {2, 3, 4}


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar">
      <header>Site</header><nav><a href=/>Home</a></nav><div id="cookie-notice">We use cookies</div>
      <div class="layout"><div class="sidebar">Latest</div><div class="post"><h1>A&nbsp;title &amp; more</h1>
      <p>First <b>bo</b>ld   text<br>goes on<p>Second &eacute; paragraph that is long enough to be the article.
      <ul><li>One<li>Two</ul></div><section class="comments"><p>Nice!</p></section></div><footer>End</footer>"""
    expected = "A title & more First bold text goes on Second é paragraph that is long enough to be the article. One Two"
    assert main_text(page) == expected
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "plain  text")], "id long, html string")
    found = {r["id"]: r["text"] for r in with_main_text(rows).collect()}
    assert found == {1: expected, 2: "", 3: "", 4: "", 5: "plain text"}


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><body><p>{0}</p></body></html>",
        "<html><head><style>p {{}}</style><p>{0}</html>",
        "<head><title>T</title>{0}",
        '<body><article class="post comments-open"><p>{0}</p></article><footer>End</footer></body>',
        '<body><div><p class=ad>Buy <b>now<p>{0}</div></body>',
        '<body><div><p class=ad>Buy</div><div><p>{0}</div></body>',
        '<body><ul><li class=share>Share<ul><li>this</ul><li>{0}</ul>',
        '<body><div><span class="ad">Buy <span>now</span> or never</span>{0}</div>',
        '<body><article><p>{0}</p><article class="comment"><p>Nice!</p></article></article>',
        '<body><main class="sidebar-left"><p>{0}</p></main><nav><ul><li><a href=/>Home</nav>',
    ],
)
def test_articles_are_whole_where_end_tags_are_left_out(page):
    article = "The first words of an article that goes on for long enough to be the main text of its page."
    assert main_text(page.format(article)) == article


def test_packed_tokens_restore_every_text(odd):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    odd_text = "It's x<|endoftext|>Y. <|ENDOFTEXT|> (ab.c)?! ÑANDÚ ß x\x85y don'T 日本。語 e.g.: 'Tis"
    docs = odd.withColumn("text", F.when(F.col("doc_id") == 2, odd_text).otherwise(F.col("text"))).withColumn(
        "row", F.monotonically_increasing_id()
    )
    docs = docs.checkpoint()
    pieces = packing.packed_pieces(packing.token_pieces(docs, "text", path, end_id=2).checkpoint()).collect()
    texts = {r["row"]: r["text"] or "" for r in docs.collect()}
    found: dict[int, bytes] = {row: b"" for row in texts}
    for piece in sorted(pieces, key=lambda p: p["start"]):
        assert len(found[piece["row"]]) == 4 * piece["start"] and len(piece["ids"]) == 4 * piece["length"]
        found[piece["row"]] += piece["ids"]
    for row, text in texts.items():
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert found[row] == b"".join(i.to_bytes(4, "little") for i in ids)
    end = Counter()
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == end[piece["sequence_id"]]
        end[piece["sequence_id"]] += piece["length"]
    assert max(end.values()) <= 4096


def test_packing_holds_a_bounded_number_of_ids_at_once(spark, monkeypatch):
    sizes = [4096, 1, 4095, *range(1, 3000, 7), *[4096] * 30]
    rows = [(i, n, b"\0" * 4 * n) for i, n in enumerate(sizes)]
    batches = [pa.RecordBatch.from_pylist([{"row": i, "length": n} for i, n, _ in part]) for part in (rows[:5], rows[5:])]
    shares = [pa.Table.from_batches(share) for share in packing.shares(iter(batches), "length", 50_000)]
    assert [i for share in shares for i in share["row"].to_pylist()] == list(range(len(sizes)))
    assert max(sum(share["length"].to_pylist()) for share in shares) < 50_000 + 4096
    assert len(shares) <= sum(sizes) // 40_000 + 1
    monkeypatch.setattr(packing.shares, "__defaults__", (50_000,))
    pieces = spark.createDataFrame(rows, "row long, length long, ids binary").coalesce(1).checkpoint()
    end = Counter()
    for piece in sorted(packing.packed_pieces(pieces).collect(), key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == end[piece["sequence_id"]]
        end[piece["sequence_id"]] += piece["length"]
    assert sum(end.values()) == sum(sizes) and max(end.values()) <= 4096


def test_url_rules_and_models(spark):
    rules = [Rule("org", "/", "allow"), Rule("spam.org", "/a/", "block")]
    rows = [(i, f"http://{'www.' if i % 3 else ''}good{i}.org/news/{i}?x") for i in range(200)]
    rows += [(i, f"https://WIN.spam.org/a/casino-{i}") for i in range(200, 400)]
    rows += [(400, None), (401, ""), (402, "no host"), (403, "http://evil.com/a/casino-9"), (404, "http://good.com/news/9")]
    rows += [(405, "http://notspam.org"), (406, "x://spam.org/a#/b")]
    found = {r["id"]: r for r in filtered_urls(spark.createDataFrame(rows, "id long, url string"), "url", rules).collect()}
    assert len(found) == len(rows)
    assert (found[200]["host"], found[200]["path"], found[200]["rule"]) == ("win.spam.org", "/a/casino-200", "spam.org/a/")
    assert (found[1]["path"], found[1]["verdict"]) == ("/news/1", "allow")
    assert (found[405]["rule"], found[406]["path"], found[406]["rule"]) == (None, "/a", "org/")
    assert (found[403]["verdict"], found[404]["verdict"]) == ("block", "allow")
    assert all(found[i]["host"] == found[i]["path"] == "" and found[i]["rule"] is None for i in (400, 401, 402))


def test_near_copies_are_dropped_however_files_are_split(spark, workdir):
    # Made-up texts: ids 0 to 39 differ, 100 to 139 repeat them.
    rows = [(i + 100 * copy, prose(WORDS, 60 + i, i)) for i in range(40) for copy in (0, 1)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(9).write.parquet(f"{workdir}/docs")
    docs = spark.read.parquet(f"{workdir}/docs")
    expected = {r["component_id"] for r in linked_documents(docs).collect()}
    left = without_near_copies(docs)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert sorted(r["doc_id"] for r in left.collect()) == sorted(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    twice = docs.withColumn("part", F.explode(F.array(F.lit(1), F.lit(2))))
    assert without_near_copies(twice).count() == len(expected)


def test_held_words_take_few_bytes_each():
    pytest.importorskip("tokenizers")
    encoder = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = read_texts(pa.array([" ".join(f"w{i}" for i in range(50_000))]))
    encoder.encode(texts)  # tables that all encoders share are made here
    encoder.clear()
    tracemalloc.start()
    encoder.encode(texts)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 80 * 50_000
