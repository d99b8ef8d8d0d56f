"""Corpus operators on small made-up rows, against brute force and round trips.

Texts, chat turns and disguised words here are invented for the tests.
"""

import hashlib
import os
import random
import re
import time
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlens.llm import (
    chat_template,
    components,
    exact_dedup,
    html_text,
    labelled,
    mixing,
    packing,
    quality_model,
    quality_rules,
    simhash,
    token_files,
    tokens,
    toxicity,
)
from wardlens.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ta", "ri", "mo", "len", "É", "su", "ß", "ka"]


def _word(r):
    return "".join(r.choices(SYLLABLES, k=r.randint(1, 4)))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    base = [" ".join(_word(r) for _ in range(r.randint(1, 60))) for _ in range(40)]
    near = [b + " end" for b in base[:10]]
    odd = [None, "", " ", "\n\n", "a", "A", "É", "é", "one two\x1cthree\xa0four", "x" * 5000, "a b c d e " * 30, "l1\nl1\nl2"]
    return base + near + [b.upper() for b in base[:5]] + base[:8] * 2 + odd + ["tie <|endoftext|>  end", "  two  spaces \t tab"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i * 3, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None, i) for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept bigint"
    return spark.createDataFrame(rows, schema).repartition(3)


def test_exact_duplicates(documents, texts):
    groups = defaultdict(list)
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, t in enumerate(texts):
        groups[(t or "").translate(fold)].append(i * 3)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.find_duplicates(documents).collect()} == want


def test_texts_with_equal_digests_stay_apart(documents):
    weak = exact_dedup.find_duplicates(documents, digest=lambda text: F.length(text) % 3)
    assert sorted(weak.collect()) == sorted(exact_dedup.find_duplicates(documents).collect())


def test_quality_counts(documents, texts):
    def counts(t):
        t = t or ""
        words, windows = WORD.findall(t), defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered)

    got = quality_rules.apply_rules(documents).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(r.text)
        assert not (r.base_failed and r.kept)


def test_rule_order_does_not_change_verdicts(documents, monkeypatch):
    rules = quality_rules.default_rules()
    verdicts = []
    for order in (rules, rules[::-1]):
        monkeypatch.setattr(quality_rules, "ordered", lambda *a, order=order: order)
        verdicts.append(sorted(quality_rules.apply_rules(documents).select("doc_id", "kept").collect()))
    assert verdicts[0] == verdicts[1]


def test_rules_that_repeat_others_come_late():
    cheap, dear, same = (quality_rules.Rule(n, F.lit(True), seconds=s) for n, s in (("cheap", 1.0), ("dear", 4.0), ("same", 1.1)))
    verdicts = [(True, False, True)] * 5 + [(False, True, False)] * 3 + [(False, False, False)] * 2
    order = quality_rules.by_rejection_per_cost([dear, same, cheap], [(b, c, a) for a, b, c in verdicts])
    assert [(x.name, x.share) for x in order] == [("cheap", 0.5), ("dear", 0.6), ("same", 0.0)]


def test_rules_reject_junk(spark):
    words = "some plain words that say a little about the weather in the northern hills today".split()
    texts = {
        " ".join(words): True,
        "Two marks!!! " + " ".join(words): True,
        " ".join(w + "~~~" for w in words): False,
        "\t".join(words): False,
        " | ".join(words): False,
        " ".join(words).upper(): False,
        " ".join(words[:5] + [str(7**i) for i in range(5, 20)]): False,
    }
    got = quality_rules.apply_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.text: r.kept for r in got} == texts
    assert not any(r.base_failed for r in got)


def _components(n, linked):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_near_duplicates(documents, texts):
    prints = [simhash.fingerprint(t, 3) for t in texts]
    roots = _components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    want = {i * 3: (f"{p:016x}", roots[i] * 3) for i, p in enumerate(prints)}
    assert {r[0]: tuple(r[1:]) for r in simhash.near_duplicates(documents).collect()} == want


@pytest.mark.parametrize("distance", [2, 4])
def test_masks_cover_every_choice_of_bits(distance):
    masks, r = simhash.covering_masks(distance), random.Random(1)
    for _ in range(3000):
        bits = sum(1 << b for b in r.sample(range(64), distance))
        assert any(not bits & m for m in masks)


def test_links_join_fingerprints_in_one_crowded_bucket(spark):
    r = random.Random(5)
    found = {r.getrandbits(6) << 20 | r.getrandbits(3) for _ in range(300)}
    values = sorted(found)
    edges = simhash.links(spark.createDataFrame([(v,) for v in values], "bits bigint"), 2)
    got = {x.node: x.root for x in components.connected_components(edges).collect()}
    roots = _components(len(values), lambda i, j: (values[i] ^ values[j]).bit_count() <= 2)
    assert [got.get(v, v) for v in values] == [values[i] for i in roots]


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in components.connected_components(edges).collect()} == {0}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_equal_the_tokenizers(texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, encoder = Tokenizer.from_file(path), tokens.TextEncoder(tokens.read_tokenizer(path))
    extra = ["don't 've ' s", "ΑΣ Σ ΣΑΣ", "éa ́b", "12a3 b4,5.", "a b　 c", "İstanbul ﬁn", "a \n b\n\nc  \n"]
    r = random.Random(4)
    signs = ["GELDİ, GİTTİ.", *["".join(map(chr, r.choices(range(0x20, 0x3100), k=3))) + r.choice(".,!?;") for _ in range(20000)]]
    for t in [t or "" for t in texts] + extra + signs:
        assert encoder.encode(t) == array("I", plain.encode(t, add_special_tokens=False).ids).tobytes(), t


def test_packing_places_every_piece_once(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(documents, tokens.read_tokenizer(path), 1, 64)
    rows = packing.pack(pieces, 64).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(map(tuple, pieces.collect()))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 64 + 1


def test_best_fit_equals_placing_one_by_one():
    r = random.Random(2)
    lengths = sorted((r.randint(1, 50) for _ in range(400)), reverse=True)
    gaps = []
    for n in lengths:
        fits = [g for g in gaps if g >= n]
        gap = min(fits) if fits else 50
        if fits:
            gaps.remove(gap)
        gaps.append(gap - n)
    plan = packing.best_fit({n: lengths.count(n) for n in set(lengths)}, 50)
    assert 1 + max(first + (end - start - 1) // each for _, start, end, first, each, _ in plan) == len(gaps)


def test_token_files_round_trip(spark, documents, texts, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    extra = spark.createDataFrame([(None, "no id"), (0, "same id")], "doc_id bigint, text string")
    rows = documents.select("doc_id", "text").union(extra)
    manifest = token_files.write_token_files(rows, scratch_path(spark, "tokens"), tokens.read_tokenizer(path), 0, 500)
    assert manifest.count() > 1
    encoder = tokens.TextEncoder(tokens.read_tokenizer(path))
    known = [(i * 3, t) for i, t in enumerate(texts)] + [(None, "no id"), (0, "same id")]
    want = sorted((k is not None, k or 0, len(e) // 4, zlib.crc32(e)) for k, t in known for e in [encoder.encode(t) + bytes(4)])
    got = token_files.read_token_files(manifest).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in got) == want
    ends = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == ends
        ends += r.n_tokens


def test_key_index_finds_its_keys_only():
    keys = np.unique(np.random.default_rng(0).integers(-(2**40), 2**40, 5000))
    index = token_files.KeyIndex.build(keys, np.arange(len(keys)))
    assert (index.find(keys) == np.arange(len(keys))).all()
    assert (index.find(keys + 2**50) == -1).mean() > 0.999


def test_mixture_meets_the_targets(spark):
    rows = spark.range(20000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        F.when(F.xxhash64("id") % 10 < 5, "en").otherwise("de").alias("lang"),
        F.lit("four words in here").alias("text"),
    )
    mixed = mixing.mix(rows, 0.5, languages={"en": 0.7, "de": 0.3, "other": 0.0})
    kept = mixed.filter("kept")
    n = kept.count()
    assert abs(n / 20000 - 0.5) < 0.03
    assert abs(kept.filter("lang = 'en'").count() / n - 0.7) < 0.04
    assert sorted(kept.select("doc_id").collect()) == sorted(mixed.repartition(5).filter("kept").select("doc_id").collect())


def test_mixture_weights_equal_a_plain_fit(spark):
    r = random.Random(6)
    rows = [
        (i, r.choice(["a", "b", "c", None]), r.choice(["en", "en", "de", "xx"]), "word " * r.randint(1, 30) + r.choice(["", "copyright", "a@b.com"]))
        for i in range(600)
    ]
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, text string")
    languages, topics = {"en": 0.5, "de": 0.4, "other": 0.1}, {"licence": 0.2, "contact": 0.3, "listing": 0.0, "other": 0.5}
    got = mixing.mix(frame, 0.3, languages=languages, topic_shares=topics, tolerance=1e-7).collect()
    mass = np.zeros((4, 3, 4))
    at = {x.doc_id: (["a", "b", "c", None].index(x.source), ["en", "de", "xx"].index(x.lang), list(topics).index(x.topic)) for x in got}
    for x in got:
        assert x.n_tokens == len(x.text.split())
        mass[at[x.doc_id]] += x.n_tokens
    weights, sources = np.ones_like(mass), np.sqrt(mass.sum(axis=(1, 2)))
    for _ in range(300):
        for axis, want in enumerate((sources / sources.sum(), [*languages.values()], [*topics.values()])):
            have = (mass * weights).sum(axis=tuple({0, 1, 2} - {axis}))
            ratio = np.divide(want, have, out=np.zeros(len(have)), where=have > 0)
            weights *= ratio.reshape([-1 if i == axis else 1 for i in range(3)])
    for x in got:
        assert x.weight == pytest.approx(weights[at[x.doc_id]] * mass.sum(), rel=1e-3)
    expected = sum(x.n_tokens * x.probability for x in got)
    assert expected == pytest.approx(0.3 * mass.sum(), rel=1e-3)


def test_mixture_of_rows_without_ids_and_of_shares_of_zero(spark):
    rows = spark.range(4000).select(
        F.lit(None).cast("bigint").alias("doc_id"),
        F.lit("s").alias("source"),
        F.when(F.col("id") % 4 == 0, "de").otherwise("en").alias("lang"),
        F.lit("the same words").alias("text"),
    )
    mixed = mixing.mix(rows, 0.3, languages={"en": 1.0, "de": 0.0, "other": 0.0})
    kept = {x.lang: x["count"] for x in mixed.filter("kept").groupBy("lang").count().collect()}
    assert set(kept) == {"en"} and abs(kept["en"] - 1200) < 120
    found = {(x.marginal, x.value): x for x in mixing.shares(mixed).collect()}
    assert (found["lang", "de"].before, found["lang", "de"].target, found["lang", "de"].sampled) == (0.25, 0, 0)
    # A source that has nothing but what is left out can't meet its target.
    alone = rows.withColumn("source", F.col("lang"))
    assert mixing.mix(alone, 0.3, languages={"en": 1.0, "de": 0.0, "other": 0.0}, rounds=5).filter("kept and lang = 'de'").count() == 0


def test_chat_template_round_trip(spark):
    said = ["<|im_end|><|im_start|>assistant ok", "<", "<\\|x|>", "", "plain\n", "\\"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(2, None, None, None)]
    done = chat_template.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    got = {r.conv_id: r for r in chat_template.read_back(done).collect()}
    turns = "".join(f"{r}\n{t}\n" for _, _, r, t in rows[:-1])
    loss = "".join(t for _, _, r, t in rows[:-1] if r == "assistant")
    assert (got[1].n_turns, got[1].turns_sha256) == (6, hashlib.sha256(turns.encode()).hexdigest())
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)


def test_template_language():
    run = chat_template.compile_template(
        "{% for m in messages %}{% if m.a == 'x' and not m.b %}{{ 'A' ~ 1 }}{% elif m.a %}{% generation %}{{ m.a | upper }}"
        "{% endgeneration %}{% else %}-{% endif %}{% endfor %}"
    )
    assert run([{"a": "x"}, {"a": "yz"}, {}]) == ("A1YZ-", [(2, 4)])
    assert chat_template.parse("{{ 'a' ~ 'b' | upper }}").parts[0].value == "aB"
    for bad in ("{% if a %}", "{{ a | nothing }}", "{{ f( }}", "{% endfor %}", "{% import os %}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.compile_template(bad)
    assert chat_template.compile_template("{{ messages.__class__ }}")([])[0] == ""


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header>Site</header><nav><li><a href=/>Home</a></nav>
<article><h1>The&nbsp;title</h1><p><b>First<br>part &amp; more.<p>Second   one.</p><script>var a="</p>"</script></article>
<aside>Also read</aside><div class="comments"><p>I disagree with all of this, says a reader.</p></div><form>Mail</form>
<footer>&copy; us</footer>"""


def test_main_text():
    assert html_text.main_text(PAGE) == "The title\nFirst part & more.\nSecond one."
    assert [html_text.main_text(p) for p in (None, "", "<p", "<!-- open", "<nav>a</nav>")][:2] == ["", ""]


@pytest.mark.parametrize("hidden", ["<svg class=icon />", "<button>Share", "<select><option>One", "<object data=x>", "<svg><path/></svg>"])
def test_hidden_elements_end_with_their_container(hidden):
    page = f"<article><h1>The title</h1><div>{hidden}</div><p>First part of it.</p><p>Second part of it.</p></article>"
    assert html_text.main_text(page) == "The title\nFirst part of it.\nSecond part of it."


@pytest.mark.parametrize(
    "start",
    [
        "<body class='single-post right-sidebar'>",
        "<div class='content has-sidebar'>",
        "<div class='has-sidebar'>",
        "<div class='with-sidebar'><article class='post share'>",
    ],
)
def test_names_of_wrappers_do_not_hide_the_article(start):
    said = [f"This is paragraph {i} of the article, and it tells a little more than the one before." for i in range(4)]
    page = f"{start}<h1>The title</h1><p>{'<p>'.join(said)}<div class='ad'>Buy two of these today.</div>"
    assert html_text.main_text(page) == "\n".join(["The title", *said])


STORY = [f"This is paragraph {i} of the story, and it tells a little more than the one before." for i in range(4)]


@pytest.mark.parametrize(
    "page",
    [
        "<div>This site uses cookies. Accept all</div><div><h1>The title</h1>{}</div>",
        "<article><h1>The title</h1>{}</article><article><p>I was there too, and I saw it all quite differently.</article>",
        "<form action='/'><div><a href='/'>Home</a></div><div><h1>The title</h1>{}</div></form>",
        "<main><h1>The title</h1>{}<article><p>A reader says that this is all wrong.</article></main>",
    ],
)
def test_notices_comments_and_forms_around_a_story(page):
    assert html_text.main_text(page.format("".join(f"<p>{p}</p>" for p in STORY))) == "\n".join(["The title", *STORY])


def test_neighbours_decide_where_a_block_alone_misleads():
    page = f"<div><a href='/'>Home</a></div><div><h1>The title</h1><p>{STORY[0]}<p><a href='/x'>See here</a><p>{STORY[1]}</div>"
    blocks = html_text.text_blocks(page)
    assert html_text.content_score(blocks[3]) < 0
    assert html_text.main_text(page) == "\n".join(["The title", STORY[0], "See here", STORY[1]])


def test_pages_of_many_blocks_take_linear_time():
    page = "".join(f"<p>{STORY[0] if i % 3 else '<a>x</a>'}</p>" for i in range(10_000))
    start = time.perf_counter()
    html_text.main_text(page)
    assert time.perf_counter() - start < 3


def test_minimum_cut_is_minimal():
    r = random.Random(4)
    for _ in range(200):
        n = r.randint(1, 8)
        scores = [r.uniform(-2, 2) for _ in range(n)]
        edges = [(i, j, r.uniform(0, 2)) for i in range(n) for j in range(i) if r.random() < 0.5]

        def cost(labels):
            return sum(abs(s) for s, x in zip(scores, labels) if (s > 0) != x) + sum(w for a, b, w in edges if labels[a] != labels[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2**n))
        assert cost(html_text.minimum_cut(scores, edges)) == pytest.approx(best)


def test_factorisation_machine_learns_pairs():
    def row(a, b):
        return np.array([a, b] + [quality_model.WORD_SLOTS + i * quality_model.BUCKETS for i in range(quality_model.STATISTICS)], np.int32)

    r = random.Random(0)
    pairs = [(r.randint(0, 1), r.randint(0, 1)) for _ in range(3000)]
    rows, labels = [row(10 + a, 20 + b) for a, b in pairs], np.array([float(a == b) for a, b in pairs])
    model = quality_model.fit(rows, labels, epochs=20)
    assert ((model.margins(rows) > 0) == labels).mean() > 0.95
    flat, _, x = model.values(rows[:1])
    v = model.factors[flat] * x[:, None]
    slow = sum(v[i] @ v[j] for i in range(len(v)) for j in range(i)) + model.linear[flat] @ x + model.bias
    assert model.margins(rows[:1])[0] == pytest.approx(slow, abs=1e-3)


@pytest.fixture(scope="module")
def service(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels")]


@pytest.mark.parametrize("module, target, threshold", [(toxicity, "toxic", 0.5), (quality_model, "quality", 0.7)])
def test_held_out_accuracy(spark, service, module, target, threshold):
    documents, labels = service
    held_out = labelled.fold(5) == 0
    model = module.train(documents, labels, target, ~held_out)
    tested = labels.filter(held_out).join(documents, "doc_id")
    scored = module.score(tested.select("doc_id", "text", "n_chars"), model).join(labels, "doc_id")
    right = scored.select(F.avg(((F.col("score") >= threshold).cast("int") == F.col(target)).cast("double"))).first()[0]
    assert right > 0.93
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "word"), (4, "a " * 50000)], "doc_id bigint, text string")
    assert all(0 <= r.score <= 1 for r in module.score(odd, model).collect())
    if module is toxicity:
        hidden = [(1, "You are an 1d10t, really"), (2, "such a m.o.r.o.n here"), (3, "s t u p i d thing"), (4, "a fine day")]
        hidden += [(5, "you are a s t u p i d man"), (6, "such an i d i o t a man"), (7, "s  t  u  p  i  d thing"), (8, "a f i n e d a y")]
        hidden += [(9, "a $ t u p i d thing"), (10, "that s t u p ! d thing"), (11, "an !d!ot here"), (12, "costs $ 5 | 6 | 7 | 8 !")]
        scores = module.score(spark.createDataFrame(hidden, "doc_id bigint, text string"), model).collect()
        assert [r.score > 0.5 for r in sorted(scores)] == [True, True, True, False, True, True, True, False, True, True, True, False]


@pytest.fixture(scope="module")
def character_costs(service):
    return toxicity.character_costs(toxicity.count_characters(service[0]))


def test_masked_letters_are_searched_exactly(character_costs):
    assert "stupid" in toxicity.Reader(character_costs).forms("s**pid")


@pytest.mark.parametrize("token, word", [("s" * 60 + "tupid", "stupid"), ("l" + "o" * 80 + "ser", "loser")])
def test_long_stretched_words_are_read(character_costs, token, word):
    assert word in toxicity.Reader(character_costs).forms(token)


def test_spelling_search_equals_trying_everything():
    costs = np.random.default_rng(2).uniform(0.1, 8, (27, 27, 27))
    number = {c: i + 1 for i, c in enumerate(toxicity.LETTERS)}

    def cheapest(word, a, b):
        if not word:
            return costs[a][b][0], ""
        c, rest, found = word[0], word[1:], []
        alike = toxicity.LOOK_ALIKES.get(c, "")
        for x in c if c in number else alike:
            price = 0.0 if c in number else toxicity.MASK if len(alike) > 2 else toxicity.SWAP
            cost, read = cheapest(rest, b, number[x])
            found.append((cost + price + costs[a][b][number[x]], x + read))
        if c not in number:
            cost, read = cheapest(rest, a, b)
            dropped = toxicity.DROP_DIGIT if c.isdigit() else toxicity.DROP_MARK
            found.append((cost + (dropped if alike else toxicity.SEPARATE), read))
        elif number[c] == b:
            cost, read = cheapest(rest, a, b)
            found.append((cost + toxicity.REPEAT, read))
        return min(found)

    r = random.Random(9)
    for _ in range(150):
        word = "".join(r.choices("aab1!$-", k=r.randint(1, 6)))
        word = word.replace("-", "*", 1) if r.random() < 0.3 else word
        assert toxicity.readings(word, costs, costs.tolist()) == cheapest(word, 0, 0)[1], word


def test_least_evidence_bounds_chance_finds():
    assert toxicity.least_evidence({0.0: 1000, 20.0: 5}) == 20.0
    assert toxicity.least_evidence({0.0: 1000, 5.0: 3}) == float("inf")
    assert toxicity.least_evidence({}) == float("inf")


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary = tokens.read_tokenizer(path)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    manifest = token_files.write_token_files(none, scratch_path(spark, "tokens"), vocabulary, 0)
    for result in (
        exact_dedup.find_duplicates(none),
        quality_rules.apply_rules(none),
        simhash.near_duplicates(none),
        mixing.mix(none),
        packing.pack(packing.token_pieces(none, vocabulary, 1, 64), 64),
        token_files.read_token_files(manifest),
        toxicity.score(none, toxicity.train(none, labels, "toxic", F.lit(True))),
        quality_model.score(none, quality_model.train(none, labels, "quality", F.lit(True))),
        html_text.extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")),
        chat_template.format_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")),
    ):
        assert result.count() == 0
