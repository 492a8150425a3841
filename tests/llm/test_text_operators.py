"""Each text operator on small tables with odd rows: nulls, empty texts, repeated rows, clashing columns."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from motorlot.llm import (
    decontaminate,
    language,
    line_runs,
    main_text,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    sentence_spans,
    shards,
    textblocks,
)
from motorlot.llm.components import connected_components

# Invented sentences, made up for these tests.
EN = "the quick brown fox jumps over the lazy dog and then it runs away from the hunters"
DE = "der schnelle braune fuchs springt über den faulen hund und läuft dann vor den jägern weg"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def _words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Store rows as a table, in one file, and read it back."""

    def store(rows, schema="doc_id long, text string"):
        path = str(tmp_path_factory.mktemp("docs") / "table")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        return spark.read.parquet(path)

    return store


ODD = [(None, None), (1, ""), (1, ""), (2, "   \n\n"), (3, "?!... --"), (None, "x"), (4, "é" * 30_000), (5, "word " * 3000)]

OPERATORS = {
    "language": lambda docs: language.identify_languages(docs, language.LanguageModel((), np.zeros(0), np.zeros((0, 0)))),
    "lines": line_runs.remove_repeated_lines,
    "quality": lambda docs: quality_model.score_quality(docs, np.zeros((1 << quality_model.BUCKET_BITS) + 1, np.float32)),
    "spans": sentence_spans.remove_repeated_spans,
    "near duplicates": near_duplicates.link_near_duplicates,
    "rules": lambda docs: quality_rules.apply_rules(quality_rules.measure_texts(docs), {("symbols", 0): 0.5}),
    "shards": shards.assign_shards,
    "leaks": lambda docs: decontaminate.remove_leaks(docs, docs.selectExpr("doc_id as item_id", "text").where("doc_id = 3")),
    "main text": lambda docs: main_text.extract_pages(docs.withColumnRenamed("text", "html")),
}
CLASHING = "doc_id long, text string, row string, score string, size string, shard string, n_words string, kept string, key string"


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_clashing_columns(stored, name):
    run = OPERATORS[name]
    assert sorted(str(r.doc_id) for r in run(stored(ODD)).collect()) == sorted(str(i) for i, _ in ODD)
    clashing = stored([(*row, *"abcdefg") for row in ODD], CLASHING)
    assert run(clashing).count() == len(ODD)
    assert run(stored([])).count() == 0


def test_language_learns_from_labelled_texts(spark):
    rows = [(t, lang) for t, lang in ((EN, "en"), (DE, "de")) for _ in range(5)] + [(None, "en"), (EN, None)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert language.score_texts(model, ["the dog runs", "der hund läuft", None, "123 !", "5 ½ ²"])[0] == ["en", "de", "und", "und", "und"]
    empty = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert language.score_texts(empty, [EN])[0] == ["und"]


def test_quality_model_separates_classes(spark):
    rows = [(k, _words(80, k) if k % 2 else _words(80, k).upper() + "!!", k % 2) for k in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality_model.fit_quality(frame.where("doc_id < 120"), frame.where("doc_id < 120").select("doc_id", "label"))
    scored = quality_model.score_quality(frame, weights).where("doc_id >= 120").collect()
    assert all((r.score >= 0.5) == bool(r.label) for r in scored)


def test_a_line_as_long_as_a_passage_counts_by_itself(stored):
    passage, short = " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(49))
    texts = [f"a\n{passage}\nb", f"c\n {passage}\nd", passage, f"e\n{short}\nf", f"g\n{short}\nh"]
    found = line_runs.remove_repeated_lines(stored(list(enumerate(texts)))).collect()
    assert {r.doc_id: r.text for r in found} == dict(enumerate([texts[0], "c\nd", "", *texts[3:]]))


@pytest.mark.parametrize("ends", [("\n",), ("\n", "\r\n", "\t\u3000\n")])
def test_line_runs_match_brute_force(stored, ends):
    rng = random.Random(3)
    rows = [(k, ends[k % len(ends)].join(rng.choice(["a", "b", "c", "", " d"]) + str(rng.randrange(6)) for _ in range(rng.randrange(12)))) for k in range(60)]
    for length, size in ((1, 0), (2, 0), (3, 0), (2, 5), (1, 7)):
        seen, expected = set(), {}
        for k, text in rows:
            lines, gone = text.split("\n"), set()
            at = [i for i, line in enumerate(lines) if line.strip()]
            for i in range(len(at)):
                run = ()
                for j in range(i, len(at)):  # every run that starts here, the longest earlier one last
                    run += (lines[at[j]].strip(),)
                    if run in seen and len(run) >= length and len("".join(run)) >= size:
                        gone |= set(at[i : j + 1])
                    seen.add(run)
            expected[k] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        found = line_runs.remove_repeated_lines(stored(rows), length, size).collect()
        assert {r.doc_id: r.text for r in found} == expected
        assert all(r.n_removed == r.n_lines - len(expected[r.doc_id].split("\n")) for r in found if expected[r.doc_id])


def test_short_code_lines_stay_and_long_copies_go(stored):
    code = "\n".join(f"made up statement {k}" for k in range(300))
    texts = ["a\n}\nend", "b\n}\nend", code, f"c\n{code}\n}}\nend", "same\n" * 200, "same\n" * 90]
    found = {r.doc_id: r.text for r in line_runs.remove_repeated_lines(stored(list(enumerate(texts)))).collect()}
    assert found == dict(enumerate([*texts[:3], "c\n}\nend", "same\n", ""]))


def test_repeated_passage_is_cut_from_later_documents(stored):
    passage = ". ".join(_words(9, 100 + k).capitalize() for k in range(7)) + "."
    rows = [(k, f"{_words(12, k)}. {passage} {_words(12, 50 + k)}.") for k in range(4)]
    found = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(stored(rows)).collect()}
    assert found[0] == rows[0][1]
    assert all(found[k] == f"{_words(12, k)}. {_words(12, 50 + k)}." for k in (1, 2, 3))


def test_copies_of_one_long_sentence_and_of_whole_texts_are_cut(stored):
    long, short, tail = _words(50, 1), _words(16, 2), f"{_words(9, 3)}. {_words(9, 4)}. end"
    texts = [long, short, tail, f"{_words(5, 5)}. {long}. {_words(5, 6)}.", f"{_words(5, 7)}. {short}. {_words(5, 8)}.", long, short, tail, _words(15, 9), _words(15, 9)]
    found = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(stored(list(enumerate(texts)))).collect()}
    assert found == dict(enumerate([*texts[:3], f"{_words(5, 5)}. {_words(5, 6)}.", texts[4], "", "", "", *texts[8:]]))


def test_repeated_passages_in_scripts_without_spaces_are_cut(stored):
    # Made-up strings of letters, not real sentences.
    def letters(first: str, n: int, seed: int) -> str:
        return "".join(chr(ord(first) + k) for k in random.Random(seed).choices(range(40), k=n))

    def han(seed):
        return letters("\u4e00", 20, seed)

    thai = " ".join(letters("\u0e01", 40, k) for k in range(2))
    passage = f"{han(1)}。{han(2)}！"
    texts = [f"{han(3)}。{passage}{han(4)}？", f"{han(5)}。{passage}{han(6)}？", f"{han(7)}。{han(8)}", f"{han(7)}。{han(8)}", thai, f"{letters('ก', 9, 7)} {thai} {letters('ก', 9, 8)}"]
    found = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(stored(list(enumerate(texts)))).collect()}
    assert found == dict(enumerate([texts[0], f"{han(5)}。{han(6)}？", texts[2], "", thai, f"{letters('ก', 9, 7)} {letters('ก', 9, 8)}"]))


def test_near_duplicates_match_brute_force(stored, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)  # so that the large group is split into blocks
    rng, rows = random.Random(5), []
    base = _words(200, 1).split()
    for k in range(70):
        words = base[:] if k < 50 else _words(60, k).split()
        for _ in range(k % 9):
            words[rng.randrange(len(words))] = "changed"
        rows.append((k, " ".join(words)))
    rows += [(70, rows[60][1]), (71, rows[60][1].upper())]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.lower().split() for _, t in rows)]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    found = {r.doc_id: r for r in near_duplicates.link_near_duplicates(stored(rows)).collect()}
    assert [found[k].n_links for k in range(len(rows))] == links
    assert found[60].class_id == found[70].class_id == found[71].class_id and found[60].first_of_class
    classes = list(range(len(sets)))
    for _ in sets:
        classes = [min(c for c, b in zip(classes, sets) if len(a & b) >= 0.8 * len(a | b)) for a in sets]
    assert [found[k].class_id for k in range(len(rows))] == classes


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 31)} | {k: 100 for k in range(101, 130)}


def test_packing_is_a_round_trip(stored):
    rows = [(None, None), (1, ""), (2, " " * 400_000 + "a")] + [(k, _words(40 * k, k)) for k in range(3, 40)]
    pieces = packing.pack_documents(stored(rows), VOCABULARY).toPandas()
    with open(VOCABULARY, "rb") as file:
        encoding = packing.load_encoding(file.read())
    for doc_id, text in rows[1:]:
        ids = np.append(packing.encode(encoding, text), packing.END_OF_TEXT).astype("<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        assert own.length.sum() == len(ids) and own.length.max() <= packing.SEQUENCE
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)]
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= packing.SEQUENCE
    assert pieces.sequence_id.nunique() <= 1.05 * pieces.length.sum() / packing.SEQUENCE + 1
    assert packing.pack_documents(stored([]), VOCABULARY).count() == 0


def test_ids_equal_those_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(VOCABULARY, "rb") as file:
        encoding = packing.load_encoding(file.read())
    for text in (EN, DE, "it's  \n\n 12\t3 ", "<|endoftext|>x", "　日本語 👍🏽", "   "):
        assert packing.encode(encoding, text).tolist() == other.encode(text, add_special_tokens=False).ids


def test_rule_counts_and_cutoffs():
    import pyarrow as pa

    counts = quality_rules.count_texts(pa.array(["a b c\na b c\n# é\n\n", None, "x"]))
    assert [counts[k].tolist() for k in quality_rules.COUNTS[:5]] == [[8, 0, 1], [8, 0, 1], [1, 0, 0], [1, 0, 0], [6, 0, 0]]
    assert quality_rules.at_most(1, 3, 0.5) == pytest.approx(0.5)
    none, bad = [0] * 60, [0] * 5 + [9] * 55
    assert quality_rules.choose_cutoff(none, bad, 2000, 0.01, 0.01) == quality_rules.CUTOFFS[5]
    assert quality_rules.choose_cutoff(none, bad, 20, 0.01, 0.01) is None


def test_shards_are_even_and_contiguous(stored):
    rows = [(k, "é" * (k % 97)) for k in range(5000)]
    found = shards.assign_shards(stored(rows)).toPandas().sort_values("doc_id")
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 40 and sizes.max() - sizes.min() < 2 * found["size"].max()
    assert found.shard.is_monotonic_increasing
    assert (found.groupby("shard").cumcount() == found.slot).all()


@pytest.mark.parametrize("block", [100_000, 5])
def test_leaks_match_brute_force(stored, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", block)
    rng = random.Random(2)
    items = [(k, " ".join(rng.choices("abc", k=n))) for k, n in enumerate((14, 12, 3, 11, 0))] + [(None, None)]
    docs = [(k, " ".join(rng.choices("ABcd", weights=(9, 9, 9, 1), k=60))) for k in range(40)]
    windows = {}
    for item, text in items[:4]:
        words = text.split()
        for i in range(len(words) - min(10, len(words)) + 1):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    found = {r.doc_id: r for r in decontaminate.remove_leaks(stored(docs), stored(items, "item_id long, text string")).collect()}
    for k, text in docs:
        words, hit, leaked = text.lower().split(), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if names := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    leaked |= names
        assert (found[k].n_hit, found[k].leaked_items) == (len(hit), sorted(leaked))
        assert found[k].text.split() == [w for i, w in enumerate(text.split()) if i not in hit]


def test_leaks_are_found_and_cut_in_one_pass(stored):
    """A second pass would hold as many Python workers again in an executor's memory."""
    items = stored([(1, EN)], "item_id long, text string")
    plan = decontaminate.remove_leaks(stored(ODD), items)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_word_blocks_take_little_memory():
    """Blocks of long and short texts are hashed within 50 MB, whatever the batch holds."""
    batch = pa.RecordBatch.from_pydict({"text": [EN * 40] * 4000})
    tracemalloc.start()
    for block in textblocks.text_blocks([batch]):
        decontaminate._words(*textblocks.utf8(block.column("text")))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="sidebar"><p>One, two, three.</div>
    <div id=content><h2>Title</h2><p>First, <b>bo</b>ld &amp;  plain.<p title="a>b">Second,<br>long, line.<script>x</script>
    <div class="comments"><p>Nice, really, nice, thanks.</div></div><form>Subscribe</form><footer>End</footer>"""
    assert main_text.extract_main_text(page) == "Title First, bold & plain. Second, long, line."
    assert [main_text.extract_main_text(p) for p in (None, "", "<p", "<script>x", "plain")] == ["", "", "", "", "plain"]
    assert not re.search("<", main_text.extract_main_text("<div>" * 2000 + "deep"))


def test_main_text_keeps_wrappers_named_after_what_they_also_hold():
    article, around = "<h2>Title</h2><p>First, plain.</p><p>Second, long, line.</p>", "<div class=sidebar><p>One, two, three, four.</p></div>"
    for inner in (article, f"<article>{article}</article>", f"<main>{article}</main>"):
        for name in ("content has-sidebar", "page widget", "social-share"):
            page = f'<body><nav><a href=/>Home</a></nav><div class="{name}"><div class="row with-menu">{inner}</div>{around}</div><footer>End</footer>'
            assert main_text.extract_main_text(page) == "Title First, plain. Second, long, line."
    comments = f"<div class=comments>{'<p>Nice, really, nice.</p>' * 5}</div>"
    assert main_text.extract_main_text(f"<div>{article}</div>{comments}") == "Title First, plain. Second, long, line."
    assert main_text.extract_main_text("<div class=cookie-consent><p>We use cookies.</p></div>") == ""
