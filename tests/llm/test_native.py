"""Benchmark passages and URL rules, against plain Python on made-up rows."""

import random
import re

from eventloom.llm.decontamination import find_contamination
from eventloom.llm.urlrules import judge_urls, rule_table

SITES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected_hits(docs, items):
    passages = {}
    for item, text in items:
        w = words(text)
        for i in range(len(w) - 9) if len(w) > 9 else range(bool(w)):
            passages.setdefault(tuple(w[i : i + 10]), set()).add("" if item is None else str(item))
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for size in range(1, 11):
            for i in range(len(w) - size + 1):
                if own := passages.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        out.append((doc_id, len(w), len(hit), sorted(found), bool(hit)))
    return sorted(out, key=repr)


def test_contamination_matches_brute_force(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["a", "B", "É", "é", "x1", "Don't", "zz", "q"]) + rng.choice("abcdefg")
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.randrange(11, 30))) for i in range(12)] + [(20, None), (21, "?!"), (None, "Two Words"), (22, text(9)), (3, text(12))]
    items += [items[0], (30, items[1][1].upper())]
    docs = [(None, None), (1, ""), (2, "..."), (3, "two words"), (4, "a " * 40)]
    for i in range(10, 80):
        w = words(rng.choice(items)[1])
        a = rng.randrange(len(w) + 1)
        docs.append((i, text(rng.randrange(20)) + " ".join(w[a : a + rng.randrange(8, 14)]) + " " + text(rng.randrange(20))))
    docs += docs[10:12] + [(10, text(30))]
    rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, mark int")
    got = find_contamination(rows, spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["doc_id", "text", "mark", "n_words", "n_hit", "items", "contaminated"]
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()), key=repr)
    assert got == expected_hits(docs, items)


def shuffled_columns(df):
    """Names of all columns that the plan's shuffles carry."""
    found, nodes = set(), [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            found |= {node.output().apply(i).name() for i in range(node.output().size())}
    return found


def test_contamination_is_found_without_shuffling_texts(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    items = [(1, passage), (2, "Short One"), (3, None)]
    # Made up for the test: rows that share an id or have none.
    docs = [(i, t) for i in (None, 7) for t in (f"x {passage} y", "nothing in here", f"a short one {passage}", None, "", passage, passage)]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    got = find_contamination(rows, spark.createDataFrame(items, "item_id long, text string")).drop("text")
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected_hits(docs, items)
    assert "id" in shuffled_columns(got) and not shuffled_columns(got) & {"c1", "text", "words"}


def expected_rule(url):
    rest = url.partition("://")[2] if url else ""
    rest = re.split("[?#]", rest)[0]
    host, slash, path = rest.partition("/")
    host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
    fits = [(len(h + p), h + p, v) for h, p, v in SITES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_url_rules(spark):
    urls = [None, "", "no scheme.com/", "http://", "http://com", "http://COM/", "://x.com/a?b#c", "http://x.com?/en/", "http://x.com#/"]
    hosts = ["example.com", "www.Example.com", "a.www.example.com", "notexample.com", "x.net", "net", "xnet", "a.example.com:80", "é.com", "www.example.org"]
    urls += [f"https://{h}{p}" for h in hosts for p in ("", "/", "/en", "/en/", "/EN/", "/en/x?y=http://z.net/es/", "/es/1", "/fr/#a", "/x/en/\n")]
    pages = spark.createDataFrame([(i % 90, u, "old") for i, u in enumerate(urls + urls[:20])], "page_id long, url string, verdict string")
    rows = judge_urls(pages, rule_table(spark)).collect()
    assert len(rows) == len(urls) + 20
    for r in rows:
        host, path, rule, verdict = expected_rule(r.url)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow"), r


def test_other_patterns(spark):
    rules = rule_table(spark, [("||a.org^b*c", "block"), ("part", "block")], ["spam"])
    cases = {"http://a.org/b/x/c": "||", "http://a.org/bc": "||", "http://a.org/x": None, "http://b.org/apartment": "part", "http://spam-x.org": "junk", "http://spammer.org": None}
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    for r in judge_urls(pages, rules).collect():
        want = cases[r.url]
        assert r.verdict == ("block" if want else "allow")
        assert r.rule == {"||": "a.org^b*c", "part": "part"}.get(want)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, items).collect() == []
    assert judge_urls(spark.createDataFrame([], "url string"), rule_table(spark)).collect() == []
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert not find_contamination(one, items).first().contaminated
