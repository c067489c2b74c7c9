"""Spelling variants, ranked search and quality rules against brute force, on rows invented here."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flashframe.llm import search, spelling

BLANKS = r"[^\x20\x09-\x0D]+"
LINE = "This line was made up for the test and stands in many documents."


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty, blank and long texts, copies, a repeated row, no id, other letters and clashing columns."""
    dice = random.Random(5)
    parts = ["the", "ér", "on", "Tion", "a", "In", "ß", "st", "42"]
    word = lambda: "".join(dice.choice(parts) for _ in range(dice.randrange(1, 5)))
    lines = [" ".join(word() for _ in range(dice.randrange(1, 30))) for _ in range(300)]
    texts = [None, "", " \n\t", "½ ×÷ 東京 # $5,000\x1c\x85 x", "a b c d e f g h " * 40, LINE, "ß" * 9000]
    texts += ["\n".join([*dice.sample(lines, dice.randrange(1, 12)), *[LINE] * dice.randrange(3)]) for _ in range(150)]
    texts += [texts[20]] * 12
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1, "odd") for i, t in enumerate(texts)]
    fields = "doc_id bigint, text string, source string, n_words int, host string"
    return spark.createDataFrame([*rows, rows[30]], fields).repartition(3)


def quality_counts(text):
    words = re.findall(BLANKS, text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(BLANKS, line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def boilerplate_verdicts(rows, documents, least_left):
    """Per row: its counts, whether they fail it, and whether enough is left without common lines."""
    plain = lambda line: " ".join(re.findall(BLANKS, re.sub("[A-Z]", lambda c: c[0].lower(), re.sub("[0-9]", "0", line))))
    holders = defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            holders[r.source, plain(line)].add(r.text)
    for r in rows:
        counts = quality_counts(r.text)
        left = sum(
            len(re.findall(BLANKS, line))
            for line in (r.text or "").split("\n")
            if len(holders[r.source, plain(line)]) < documents
        )
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        yield r.doc_id, *counts, failed, not failed and left >= least_left * counts[0]


def corpus_words(rows, letters=7, least=2):
    counts = Counter()
    for r in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            run = re.sub("[A-Z]", lambda c: c[0].lower(), run)
            check = zlib.crc32(f"{r.doc_id}:{run}".encode())
            if check % 31 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= letters and n >= least}


def spelling_variants(words):
    """Near words share a word with a gap: one letter left out, or one replaced by a mark."""
    holders = defaultdict(set)
    for w in words:
        holders[w].add(w)
        for i in range(len(w)):
            holders[w[:i] + w[i + 1 :]].add(w)
            holders[w[:i] + "*" + w[i + 1 :]].add(w)
    near = defaultdict(set)
    for gap, own in holders.items():
        for w in own:
            near[w] |= {o for o in own if o != w and (len(o) != len(w) or "*" in gap)}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 10 * n else None
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n, len(near[w]), words.get(form[w])


@pytest.mark.parametrize("tile", [3, 8192])
def test_spelling_variants_match_brute_force(docs, tile, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", tile)
    got = spelling.variants(spelling.word_counts(docs, slips=True)).collect()
    expected = list(spelling_variants(corpus_words(docs.collect())))
    assert Counter(map(tuple, got)) == Counter(expected) and any(r[1] for r in expected)


def test_forms_lead_to_the_root(spark):
    words = {"thereon": 1, "thereo": 3, "thereone": 10, "theréone": 100, "theréane": 1000, "thereons": 9, "eherton": 500}
    got = spelling.variants(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()
    assert Counter(map(tuple, got)) == Counter(spelling_variants(words))
    assert {r.word: r.root for r in got}["thereon"] == "theréane"


def best_documents(rows, queries, k=10):
    of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    held = [(r.doc_id, Counter(of(r.text))) for r in rows]
    count, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    for item, text in set(queries):
        scores = []
        for doc_id, c in held:
            m = 25 + 75 * sum(c.values()) * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in of(text)
                if t in c
            )
            if score > 0:
                scores.append((-score, doc_id))
        for i, (score, doc_id) in enumerate(sorted(scores)[:k], 1):
            yield item, i, doc_id, -score


def test_parts_of_the_search_index_are_read_one_at_a_time(docs):
    parts = search.index(docs.coalesce(1), part_bytes=5000)
    files = parts.select(F.input_file_name().alias("file")).distinct().count()
    assert files == parts.count() > 5


@pytest.mark.parametrize("part_bytes,block", [(2000, 3), (2**24, 1000)])
def test_search_matches_brute_force(spark, docs, part_bytes, block):
    rows = docs.collect()
    texts = [r.text for r in rows if r.text][::15] + [None, "", "?", "nowhere", "東京 the THE the"]
    queries = [(i, t) for i, t in enumerate(texts)]
    asked = spark.createDataFrame([*queries, queries[0]], "item_id int, text string")
    got = search.ranked(docs, asked, block=block, part_bytes=part_bytes).collect()
    assert sorted(map(tuple, got)) == sorted(best_documents(rows, queries))
