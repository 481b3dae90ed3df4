"""The whole way from documents to packed sequences, on made-up rows with known faults."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from eventloom.llm.tokens import vocabulary


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioumnrst") for _ in range(rng.randrange(2, 8)))
    text = lambda n: [word() for _ in range(n)]
    clean = {i: text(60) for i in range(200)}
    toxic = {}
    for i in range(200, 260):  # the made-up beginning stands for an insult
        toxic[i] = text(40)
        for at in (5, 15, 25):
            toxic[i][at] = "zzkra" + word()
    item, passage = text(12), text(30)
    copies = {300: clean[3], 301: clean[3][:30] + ["changed"] + clean[3][31:]}
    leaked = {310: text(20) + item[1:11] + text(20), 311: item}
    repeated = {320: text(25) + passage + text(5), 321: text(9) + passage + text(14)}
    long = {330: text(3000)}
    odd = {340: None, 341: "", None: "a text without an id"}
    docs = clean | toxic | copies | leaked | repeated | long
    rows = [(i, " ".join(t), len(" ".join(t)), "x", 1.5, [7], True) for i, t in docs.items()]
    rows += [(i, t, len(t or ""), None, None, None, None) for i, t in odd.items()]
    rng.shuffle(rows)
    schema = "doc_id long, text string, n_chars long, toxicity string, n_words double, items array<int>, contaminated boolean"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i in toxic)) for i in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    # Other columns reach the last stage unchanged, whatever their names.
    docs_now, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    names = docs_now.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        folder = str(tmp_path / name.replace(" ", "-"))
        stage(spark, docs_now, str(tmp_path)).write.parquet(folder)
        docs_now = spark.read.parquet(folder)
        assert docs_now.columns == names
        kept[name] = {r.doc_id: r for r in docs_now.collect()}
        assert len(kept[name]) == docs_now.count()
    all_ids = set(docs) | set(odd)
    assert set(kept["toxicity"]) == all_ids - set(toxic)
    assert set(kept["near duplicates"]) == all_ids - set(toxic) - set(copies)
    assert set(kept["decontamination"]) == all_ids - set(toxic) - set(copies) - set(leaked)
    left = kept["decontamination"]
    assert left[321].text.split() == repeated[321][:9] + repeated[321][39:] and left[321].n_chars == len(left[321].text)
    assert all(left[i].text == " ".join(t) for i, t in (clean | long | {320: repeated[320]}).items())
    assert left[340].text is None and all((r.toxicity, r.n_words, r["items"], r.contaminated) == ("x", 1.5, [7], True) for i, r in left.items() if i in docs)

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    encoder = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    lengths, used = {}, {}
    for r in packed:
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.length
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert lengths == {i: len(encoder.encode(r.text or "", add_special_tokens=False).ids) + 1 for i, r in left.items()}
    for pieces in used.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *pieces], pieces)) and sum(n for _, n in pieces) <= 2048
    assert len(used) <= sum(lengths.values()) // 2048 + 2
