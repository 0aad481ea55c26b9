"""Operators on documents against plain Python, on small texts made up for the tests."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tickwise.llm import (decontamination, host_rules, line_dedup, ngram_join, packing, passages, personal_data,
                          quality_model, token_files, url_templates)
from tickwise.llm.components import connected_components
from tickwise.session import new_work_dir

WORDS = ["".join(chr(97 + i // 17**k % 17) for k in range(3)) for i in range(4000)]
LONG_LINE = "This line stands in many documents and is long enough to count."


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def changed(text: str, every: int) -> str:
    return " ".join(f"new{i}" if i % every == 3 else word for i, word in enumerate(text.split()))


@pytest.fixture(scope="module")
def texts():
    """Copies, near-copies, shared lines, a shared passage, and odd texts."""
    base, passage = prose(1, 200), prose(2, 60)
    rows = [base, base, changed(base, 150), changed(base, 9), None, "", " \n\t", "one", "two words", "two words",
            "same " * 300, "é ß 漢字 " * 20, prose(3, 20_000), f"{prose(4, 80)} {passage} {prose(5, 70)}",
            f"{prose(6, 30)} {passage} {prose(7, 90)}"]
    rows += [f"{prose(20 + i, 60)}\n  {LONG_LINE.upper() if i % 2 else LONG_LINE} \n{prose(40 + i, 60)}\n\n" for i in range(6)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as a table, with columns whose names operators use inside."""
    rows = [(i, text, "en", None if i == 3 else "site", 1, "x") for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, words string").repartition(3)


def empty(docs):
    return docs.filter("doc_id < 0")


def words_of(text, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_text_rules(docs, texts):
    found = {row.doc_id: row for row in host_rules.judge(docs).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words = words_of(text)
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {at + k for at, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)} if len(words) < 2000 else set()
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert found[i].base_failed == (len(words) < 50 or len(repeated) * 2 > len(words))
    assert host_rules.judge(empty(docs)).count() == 0


def test_failing_host_takes_its_documents_along(spark):
    rows = [(i, "bad" if i < 200 else f"good{i % 7}", prose(i, 60) if i % 20 == 0 or i >= 200 else "short") for i in range(400)]
    judged = host_rules.judge(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {(row.host[:4], row.host_failed) for row in judged.collect()} == {("bad", True), ("good", False)}


def test_host_fails_by_repeated_short_lines(spark):
    def page(i):
        lines = [prose(9000 + k, 2) for k in range(20 * i, 20 * i + 20)]
        return "\n".join(np.random.default_rng(i).permutation(lines * 2 + lines[:10]))

    rows = [(i, "bad", page(i)) if i < 100 else (i, f"good{i % 7}", prose(i, 60)) for i in range(200)]
    judged = host_rules.judge(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert not any(row.base_failed for row in judged)
    assert {(row.host[:4], row.host_failed) for row in judged} == {("bad", True), ("good", False)}


def test_shared_lines_stay_in_the_last_document_only(docs, texts):
    found = {row.doc_id: row for row in line_dedup.drop_shared_lines(docs).collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if line.strip().lower() != LONG_LINE.lower() or i == max(texts)]
        assert (found[i].n_lines, found[i].n_dropped) == (len(lines), len(lines) - len(kept))
        assert (found[i].text or "") == "\n".join(kept)
    assert line_dedup.drop_shared_lines(empty(docs)).count() == 0


def groups_by_comparing_all(texts):
    """Shingle count and group of every text, all pairs being compared."""
    sets = {}
    for i, text in texts.items():
        words = words_of(text, lower=True)
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if x == high else x for i, x in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_are_grouped_as_by_comparing_all(docs, texts):
    expected = groups_by_comparing_all(texts)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.similar_groups(docs).collect()}
    assert found == expected
    assert found[2][1] == 0 and found[3][1] == 3
    assert ngram_join.similar_groups(empty(docs)).count() == 0


def test_near_copies_are_grouped_where_partitions_cut_the_rows_of_a_shingle(spark):
    # 1 and 2 are only linked by 3. The last two texts make common what 1 and 2 have besides, so all three meet on what they share.
    head, core, tail = prose(101, 4), prose(102, 24), prose(103, 4)
    words = core.split()
    texts = {1: f"{core} {tail}", 2: f"{head} {core}", 3: core, 4: " ".join([*words[-4:], tail] * 10), 5: " ".join([head, *words[:4]] * 10)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    cuts = {"spark.sql.shuffle.partitions": "30", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in cuts}
    try:
        for key, value in cuts.items():
            spark.conf.set(key, value)
        found = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.similar_groups(docs).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == groups_by_comparing_all(texts)
    assert [found[i][1] for i in texts] == [1, 1, 1, 4, 5]


def test_variants_of_a_text_that_differ_too_much_are_told_apart_without_their_texts(spark, monkeypatch):
    draw, base = np.random.default_rng(9), prose(104, 130).split()

    def changed(words, name, n):
        places = set(draw.choice(len(words), n, replace=False).tolist())
        return [f"{name}x{at}" if at in places else word for at, word in enumerate(words)]

    variants = [changed(base, f"own{i}", 2) for i in range(40)]
    texts = dict(enumerate(" ".join(words) for words in [*variants, changed(variants[5], "more", 1), changed(variants[30], "last", 1)]))
    compared, verify = [], ngram_join._verify
    monkeypatch.setattr(ngram_join, "_verify", lambda pairs, *rest: compared.append(pairs.distinct().count()) or verify(pairs, *rest))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.similar_groups(docs).collect()}
    assert found == groups_by_comparing_all(texts)
    assert found[40][1] == found[5][1] and found[41][1] == found[30][1]
    assert sum(compared) < 861 / 2  # pairs there are


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    found = {row.node: row.component for row in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_shared_passages(docs):
    found = {row.doc_id: row.passages for row in passages.shared_passages(docs).collect()}
    assert [(x.start, x.end, x.other) for x in found[13]] == [(80, 140, 14)]
    assert [(x.start, x.end, x.other) for x in found[14]] == [(30, 90, 13)]
    assert (found[1][0].start, found[1][-1].end) == (0, 200)
    assert not found[12] and not found[4] and not found[15]
    assert passages.shared_passages(empty(docs)).count() == 0


def test_passages_with_a_word_put_in_or_left_out(spark):
    rows, pairs = [], []
    for seed in range(120):
        words = prose(3000 + seed, (51, 60, 75)[seed % 3]).split()
        middle = len(words) // 2
        edited = words[:middle] + ["extra"] + words[middle:] if seed % 2 else words[:middle] + words[middle + 1:]
        if len(edited) > 50:
            pairs.append(len(rows))
            rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(edited))]
    found = {row.doc_id: row.passages for row in passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(any(x.other == i + 1 for x in found[i]) for i in pairs) >= 0.95 * len(pairs)
    assert all(0 <= x.start < x.end <= len(rows[i][1].split()) for i in found for x in found[i])


def test_passage_is_found_where_the_first_document_has_only_most_of_it(spark):
    rows = []
    for seed in range(30):
        passage = prose(5000 + seed, 50)
        rows += [" ".join(passage.split()[:44]) + " " + prose(6000 + seed, 30), f"{passage} {prose(7000 + seed, 30)}", f"{passage} {prose(8000 + seed, 30)}"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {row.doc_id: [tuple(x) for x in row.passages] for row in passages.shared_passages(docs).collect()}
    assert found == {i: [(0, 50, i + 1 if i % 3 == 1 else i - 1)] if i % 3 else [] for i in range(len(rows))}


def test_passage_is_whole_where_a_third_document_has_most_of_it(spark):
    rows = []
    for seed in range(40):
        passage = prose(9000 + seed, 64)
        rows += [" ".join(passage.split()[:60]) + " " + prose(9100 + seed, 30), f"{prose(9200 + seed, 20)} {passage} {prose(9300 + seed, 30)}",
                 f"{passage} {prose(9400 + seed, 30)}"]
    found = {row.doc_id: row.passages for row in passages.shared_passages(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    for i in range(0, len(rows), 3):
        assert max(x.end for x in found[i]) == 60
        assert (20, 84, i + 2) in found[i + 1] and (0, 64, i + 1) in found[i + 2]


def similar_starts(own: list[str], others: list[list[str]]) -> set[int]:
    """First words of the passages of 50 words that another text has with a similarity of 0.8 or more."""
    def passages_of(words):
        shingles = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        return [set(shingles[i:i + 46]) for i in range(len(shingles) - 45)]

    theirs = [x for words in others for x in passages_of(words)]
    return {i for i, x in enumerate(passages_of(own)) if any(5 * len(x & y) >= 4 * len(x | y) for y in theirs)}


def test_every_similar_passage_is_found(spark):
    """Copies of three texts, each with its own words changed, put in and left out, against comparing all passages."""
    rng, rows = np.random.default_rng(5), []
    for i in range(24):
        words = prose(9500 + i % 3, 130).split()[int(rng.integers(30)):]
        for at in sorted(rng.choice(len(words), 3, replace=False), reverse=True):
            words[at:at + int(rng.integers(2))] = [f"own{i}"] * int(rng.integers(2))
        rows.append(words)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    found = {row.doc_id: row.passages for row in passages.shared_passages(docs).collect()}
    links = spark.createDataFrame([(i, x.other) for i in found for x in found[i]], "a long, b long")
    group = {row.node: row.component for row in connected_components(links).collect()}
    for i, words in enumerate(rows):
        assert all(group[i] == group[j] for j in range(i) if similar_starts(words, [rows[j]]))
        inside = {at for x in found[i] for at in range(x.start, x.end)}
        starts = similar_starts(words, [x for j, x in enumerate(rows) if j != i])
        assert starts and all(len(inside & set(range(at, at + 50))) >= 45 for at in starts)
        for x in found[i]:
            assert similar_starts(words[max(0, x.start - 5):x.end + 5], [rows[x.other]])


def test_passages_of_one_repeated_word(spark):
    rows = [f"{prose(1, 30)} {'same ' * 300}{prose(2, 30)}", f"{prose(3, 10)} {'same ' * 90}{prose(4, 40)}", "same " * 49, "other " * 80]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {row.doc_id: [tuple(x) for x in row.passages] for row in passages.shared_passages(docs).collect()}
    assert found == {0: [(30, 330, 1)], 1: [(10, 100, 0)], 2: [], 3: []}


@pytest.mark.parametrize("period", [2, 7, 18])
def test_passages_of_a_phrase_repeated_over_and_over(spark, period):
    phrase = [f"p{i}" for i in range(period)]
    rows = [(i, " ".join([f"{i}a{k}" for k in range(60)] + (phrase * 600)[:n] + [f"{i}z{k}" for k in range(60)])) for i, n in enumerate([600, 51, 333])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.passages for row in passages.shared_passages(docs).collect()}
    for i, n in enumerate([600, 51, 333]):
        assert {k for x in found[i] for k in range(x.start, x.end)} == set(range(60, 60 + n))
    batch = pa.RecordBatch.from_pydict({"doc_id": [0], "text": [" ".join(phrase * 600)]})
    assert sum(part.num_rows for part in passages._groups(iter([batch]))) <= 600 * period / passages.RUN + 2


def test_contamination_counts_words_inside_windows(spark):
    item = prose(1, 20)
    docs = spark.createDataFrame([(1, f"{prose(2, 30)} {item.upper()}! {prose(3, 30)}"), (2, " ".join(item.split()[:12])), (3, None),
                                  (4, "a b a-b"), (5, f"{item} {item}")], "doc_id long, text string")
    items = spark.createDataFrame([("x", item), ("y", "A b"), ("z", None), ("w", item), (None, prose(2, 30))], "item_id string, text string")
    found = {row.doc_id: (row.n_words, row.n_hit, sorted(row["items"]), row.contaminated)
             for row in decontamination.contamination(docs, items).collect()}
    assert found == {1: (80, 20, ["w", "x"], True), 2: (12, 0, [], False), 3: (0, 0, [], False), 4: (4, 4, ["y"], True), 5: (40, 40, ["w", "x"], True)}
    assert {row.n_hit for row in decontamination.contamination(docs, items.limit(0)).collect()} == {0}


@pytest.mark.parametrize("most_sent", [decontamination.BROADCAST_WINDOWS, 0])
def test_contamination_of_odd_rows(spark, monkeypatch, most_sent):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", most_sent)
    item = prose(1, 20)
    docs = spark.createDataFrame([(1, f"{prose(2, 30)} {item}"), (1, f"{item} {prose(2, 9)}"), (1, None), (2, item), (2, item), (3, ""),
                                  (None, item), (None, prose(2, 30)), (4, f"one {item[:-1]}")], "doc_id long, text string")
    items = spark.createDataFrame([("x", item), ("y", item), ("z", "one"), ("z", "one")], "item_id string, text string")
    found = {row.doc_id: (row.n_words, row.n_hit, sorted(row["items"])) for row in decontamination.contamination(docs, items).collect()}
    assert found == {1: (50, 20, ["x", "y"]), 2: (20, 20, ["x", "y"]), 3: (0, 0, []), None: (30, 0, []), 4: (21, 20, ["x", "y", "z"])}


def test_contamination_does_not_shuffle_texts(spark, docs):
    items = spark.createDataFrame([("x", prose(1, 20))], "item_id string, text string")
    plan = decontamination.contamination(docs, items)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "ShuffledHashJoin" not in plan


def token_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4") for i, text in texts.items()}


def test_packed_pieces_cover_every_id_once(docs, texts):
    ids, rows = token_ids(texts), packing.pack(docs, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        own = ids[row.doc_id][row.start:row.start + row.length].tobytes()
        assert bytes(row.ids) == own and row.ids_crc32 == zlib.crc32(own) and row.doc_tokens == len(ids[row.doc_id])
        by_doc.setdefault(row.doc_id, []).append((row.start, row.length))
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for spans, size in [*((by_doc[i], len(own)) for i, own in ids.items()), *((x, None) for x in by_sequence.values())]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == size if size else end <= 4096
    assert packing.pack(empty(docs)).count() == 0


def test_token_files_round_trip(spark, docs, texts):
    path, start = new_work_dir(spark, "test-tokens"), 0
    token_files.write_tokens(docs, path)
    found = {row.doc_id: (row.start, bytes(row.ids)) for row in token_files.read_tokens(spark, path).collect()}
    for i, ids in sorted(token_ids(texts).items()):
        assert found[i] == (start, ids.tobytes())
        start += len(ids)


# The identifiers below are invented.
@pytest.mark.parametrize("text, kind, span", [
    ("mail john [at] example [dot] com now", "email", "john [at] example [dot] com"),
    ("anne at example dot org", "email", "anne at example dot org"),
    ("jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
    ("host 10[.]0[.]0[.]1 up", "ip", "10[.]0[.]0[.]1"),
    ("call five five five one two three four five six seven", "phone", "five five five one two three four five six seven"),
    ("card four" + " one" * 15 + " ok", "card", "four" + " one" * 15),
])
def test_disguised_identifiers(text, kind, span):
    (start, end, number), = personal_data.disguised(text, personal_data.identifiers(text))
    assert (personal_data.KINDS[number], text[start:end]) == (kind, span)


def test_plain_identifiers(spark):
    text = "é a.b@c.de 1.2.3.4 999.1.1.1; 4111 1111 1111 1111, +44 (20) 1234-5678, 4111111111111112"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "look at example.com, un un un un un un un un un un un")], "doc_id long, text string")
    found = {row.doc_id: [(x.kind, text[x.start:x.end]) for x in row.spans] for row in personal_data.find_personal_data(rows).collect()}
    assert found == {1: [("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 1234-5678")], 2: [], 3: []}


def test_url_rules_and_templates(spark):
    urls = [None, "no host", "https://A.org?x=/b/", "http://x.a.org/b/1#c", "http://a.org/b/2", "http://ba.org/b/2"]
    urls += [f"http://ads.net/track/{i}/go" for i in range(40)] + [f"http://ads.net/news/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"a.org/b/": "block", "a.org/b/2": "allow"} | {f"ads.net/track/{i}": "block" for i in range(1, 4)}
    found = {row.page_id: tuple(row)[1:] for row in url_templates.judge_urls(pages, rules).collect()}
    assert [found[i] for i in range(6)] == [("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "", None, "allow"),
                                            ("x.a.org", "/b/1", "a.org/b/", "block"), ("a.org", "/b/2", "a.org/b/2", "allow"),
                                            ("ba.org", "/b/2", None, "allow")]
    # Tracks 0 and 4 to 9 have no rule of their own, but all labelled pages of their template are blocked.
    assert {found[6 + i][3] for i in range(40)} == {"block"} and {found[46 + i][3] for i in range(40)} == {"allow"}


def test_pages_without_a_rule_are_judged_by_other_branches_of_their_host(spark):
    hosts = ["m.casino.example.com", "news.example.com", "shop.example.com", "blog.example.net"]
    urls = [f"https://{host}/{lang}/{100 + i}{end}" for host in hosts for lang in ("en", "de", "fr")
            for i, end in enumerate(["", "/", ".html", "?page=2&ref=x", "#top"] * 6)]
    rules = {"casino.example.com/de/": "block", "casino.example.com/fr/": "block", "news.example.com/de/": "block",
             "news.example.com/fr/": "allow", "shop.example.com/de/": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {(row.host, row.verdict) for row in url_templates.judge_urls(pages, rules).filter("rule is null").collect()}
    # The shop's only labels are those of one branch, and the blog has none.
    assert found == {(hosts[0], "block"), *((host, "allow") for host in hosts[1:])}


def test_quality_model_on_held_out_documents(spark):
    rng = np.random.default_rng(5)
    bad, rude = rng.random(600) < 0.3, rng.random(600) < 0.2
    texts = [(" ".join([prose(i, 6)] * 20) if bad[i] else prose(i, 120)) + (" zounds" if rude[i] else "") for i in range(600)]
    docs = spark.createDataFrame([(i, text, f"host{i % 5}", "en") for i, text in enumerate(texts)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(not bad[i]), int(rude[i])) for i in range(0, 600, 2)], "doc_id long, quality int, toxic int")
    found = {row.doc_id: row for row in quality_model.rate_documents(docs, labels).collect()}
    held_out = range(1, 600, 2)
    assert np.mean([(found[i].quality >= 0.5) != bad[i] for i in held_out]) > 0.95
    assert np.mean([(found[i].toxic >= 0.5) == rude[i] for i in held_out]) > 0.95
    assert {row.kept for row in quality_model.rate_documents(docs, labels.limit(0)).collect()} == {True}


def test_hash_of_kept_text_is_that_of_the_source_when_nothing_is_shared(spark):
    row, = line_dedup.drop_shared_lines(spark.createDataFrame([(1, "a\r\n b ")], "doc_id long, text string")).collect()
    assert hashlib.sha256(row.text.encode()).hexdigest() == hashlib.sha256(b"a\r\n b ").hexdigest()
