"""Operators on whole corpora: groups, shards, learnt models, conversations and the pipeline."""

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from shopledger.llm import chat_format, hilbert_shards, language_id, quality_model, queries, simhash_dedup

from .conftest import TEXTS


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """Smallest reachable id by id, over all pairs."""
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i, a in values.items():
            for j, b in values.items():
                if group[j] < group[i] and (a ^ b).bit_count() <= 3:
                    group[i], changed = group[j], True
    return group


def test_near_duplicates_match_all_pairs(spark, odd_texts, small_dir, texts_of):
    for found, texts in ((simhash_dedup.near_duplicates(odd_texts), dict(enumerate(TEXTS))),
                         (simhash_dedup.near_duplicates(spark.read.parquet(f"{small_dir}/documents.parquet")), texts_of(spark, small_dir))):
        prints = {i: plain_fingerprint(t) for i, t in texts.items()}
        groups = plain_groups(prints)
        assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found.collect()} == {i: (prints[i], groups[i]) for i in texts}
    assert simhash_dedup.near_duplicates(odd_texts.limit(0)).count() == 0


@pytest.mark.parametrize("long_list", [simhash_dedup.LONG_LIST, 3])
def test_chains_and_clusters_are_linked_whole(spark, long_list):
    """Fingerprints made up for the test: a long chain, a dense cluster and strangers."""
    pick = random.Random(5)
    chain, value = [], pick.getrandbits(64)
    for _ in range(60):
        value ^= sum(1 << b for b in pick.sample(range(64), 3))
        chain.append(value)
    centre = pick.getrandbits(64)
    cluster = [centre ^ 1 << a ^ 1 << b for a in range(0, 64, 3) for b in range(1, 64, 5) if a != b]
    values = dict(enumerate(dict.fromkeys([*chain, *cluster, *(pick.getrandbits(64) for _ in range(200))])))
    rows = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in values.items()], "doc long, bits long")
    links = simhash_dedup.near_links(rows, long_list)
    found = {r.doc: r.component for r in simhash_dedup.components(links).collect()}
    assert {i: found.get(i, i) for i in values} == plain_groups(values)
    assert links.count() < 8 * len(values)


def test_hilbert_curve_visits_neighbours():
    side = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    place = hilbert_shards.hilbert_index(side, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(side[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("n", [0, 5, 16, 203])
def test_shards_are_even_and_gapless(spark, n):
    rows = spark.range(n).select("id", F.when(F.col("id") % 7 != 0, F.concat(F.lit("src"), F.col("id") % 3)).alias("source"), F.lit(1.5).alias("curve_"))
    found = hilbert_shards.add_shards(rows, ["source", "id", "curve_"], ["id"], 16).collect()
    slots = [sorted(r.slot for r in found if r.shard == k) for k in range(16)]
    assert sum(map(len, slots)) == n and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(s == list(range(len(s))) for s in slots)


def test_shards_prune_files(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "source", "lang")
    found = queries.document_shards(spark, small_dir).join(docs, "doc_id").groupBy("shard").agg(
        F.countDistinct("source").alias("sources"), (F.max("size") - F.min("size")).alias("sizes")).collect()
    assert len(found) == 16 and np.mean([r.sources for r in found]) < 10


def test_a_filter_skips_shard_files(spark, tmp_path):
    """Each file holds a small range of every dimension; clashing columns stay as they are."""
    docs = spark.range(4000).selectExpr("id", "string(id) text", "id % 97 a", "id % 89 b", "'x' place", "'y' curve")
    sharded = hilbert_shards.add_shards(docs.drop("text"), ["a", "b"], ["id"], 4)
    assert sharded.columns == ["id", "a", "b", "place", "curve", "curve_", "shard", "slot"]
    assert {(r.place, r.curve) for r in sharded.select("place", "curve").distinct().collect()} == {("x", "y")}
    hilbert_shards.write_shards(docs, sharded, ["id"], str(tmp_path / "shards"), rows_per_file=100)
    files = [pq.read_metadata(f) for f in tmp_path.glob("shards/*/*.parquet")]
    assert sum(f.num_rows for f in files) == 4000 and max(f.num_rows for f in files) == 100
    for column, wanted in (("a", 50), ("b", 10)):
        at = files[0].schema.names.index(column)
        ranges = [f.row_group(0).column(at).statistics for f in files]
        assert sum(r.min <= wanted <= r.max for r in ranges) < len(files) / 2
    assert spark.read.parquet(str(tmp_path / "shards")).where("id = int(text)").count() == 4000


def test_shard_columns_of_the_documents(spark, small_dir, texts_of):
    texts = {i: (t or "").encode() for i, t in texts_of(spark, small_dir).items()}
    found = {r.doc_id: (r.size, r.text_crc32, r.law, r.grown_shard) for r in queries.document_shards(spark, small_dir).collect()}
    assert found == {i: (len(t) + 1, zlib.crc32(t), "rows", None) for i, t in texts.items()}


def test_features_and_scores_take_free_names(spark, odd_texts):
    rows = odd_texts.withColumn("features", F.lit("clash"))
    featured = quality_model.add_features(rows)
    scored = quality_model.add_score(featured, quality_model.fit(np.zeros((0, len(quality_model.FEATURES))), np.zeros(0)), features="features_")
    assert scored.columns == [*rows.columns, "features_", "score_"]
    assert {(r.features, r.score_) for r in scored.collect()} == {("clash", 0.5)}
    assert quality_model.add_features(rows.limit(0)).count() == 0


def test_quality_model_learns_steps_and_pairs():
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 1, (6000, 3))
    y = (np.where(x[:, 0] > 0.6, 1, 0) ^ np.where(x[:, 1] > 0.4, 1, 0)).astype("f8")  # no feature tells anything alone
    model = quality_model.fit(x[:4000], y[:4000], rounds=60, n_pairs=1)
    assert ((model.predict(x[4000:]) > 0.5) == y[4000:]).mean() > 0.95
    assert (0, 1) in model.tables
    one_kind = quality_model.fit(x[:10], np.ones(10))
    assert one_kind.predict(x[:2]).min() > 0.9
    assert quality_model.fit(x[:0], y[:0]).predict(x[:2]).tolist() == [0.5, 0.5]


def test_quality_of_held_out_documents(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = queries.document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_held_out_declarations(spark, small_dir):
    """A tenth of the documents declare nothing; their texts and hosts have to do."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("suffix", F.lit(None).cast("string"))
    hidden = docs.withColumn("declared", F.when(F.col("doc_id") % 10 != 0, F.col("lang"))).withColumn("language", F.lit("clash"))
    found = language_id.add_language(hidden, "found", host="source").where("doc_id % 10 = 0").collect()
    assert np.mean([r.found.language == r.lang for r in found]) > 0.95


def test_language_evidence_of_odd_rows(spark):
    rows = [(0, None, "de", "a", "org"), (1, "", None, None, None), (2, "the cat and the dog", "xx", "a", "org"), (2, "the cat and the dog", "xx", "a", "org"),
            *[(i, "the house and the garden that is in the town", "en", "b", "com") for i in range(3, 9)],
            *[(i, "das Haus und der Garten und die Stadt", "de", "a", "org") for i in range(9, 15)]]
    table = spark.createDataFrame(rows, "id long, text string, declared string, host string, suffix string")
    found = {r.id: r.found for r in language_id.add_language(table, "found").collect()}
    assert found[0].language == "de" and found[2].language == "en" and len(found) == 15
    assert abs(sum(found[1].by_text) - 1) < 1e-9
    assert language_id.add_language(table.limit(0), "found").count() == 0


# Sentences made up for the test, in languages that the operator is not asked for.
ELSEWHERE = [
    "Ogni mattina il fornaio apre la bottega molto presto e prepara il pane per tutta la gente del quartiere, che arriva quando fuori è ancora buio.",
    "Każdego ranka piekarz otwiera swój sklep bardzo wcześnie i przygotowuje chleb dla wszystkich mieszkańców dzielnicy, którzy przychodzą przed pracą.",
    "Fırıncı her sabah dükkanını çok erken açar ve işe gitmeden önce gelen bütün mahalle halkı için taze ekmek hazırlar.",
    "Каждое утро пекарь очень рано открывает свою лавку и готовит хлеб для всех жителей района, которые приходят перед работой.",
    "Elke ochtend opent de bakker zijn winkel heel vroeg en maakt hij brood voor alle mensen uit de buurt, die voor hun werk langskomen.",
]


def test_texts_in_other_languages_are_not_known(spark, small_dir):
    """Whatever such a text declares, it goes; the documents in the four languages stay, also with passages in two of them."""
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    long = {lang: docs.where(f"lang = '{lang}' AND length(text) > 500").orderBy("doc_id").first().text[:500] for lang in ("en", "es")}
    rows = [(-1 - i, text, lang, "elsewhere") for i, (text, lang) in enumerate((t, d) for t in ELSEWHERE for d in (None, "en", "it"))]
    both = [(-100, f"{long['en']}\n{long['es']}", None, "both")]
    kept = corpus_pipeline.language(spark, docs.union(spark.createDataFrame(rows + both, docs.schema)), small_dir)
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {r.doc_id for r in docs.collect()} | {-100}


# Made-up turns that look like markup.
TURNS = [
    (1, 0, "user", "\\### Assistant: </turn> ok"), (1, 1, "assistant", "<|end|><|turn|>assistant<|says|>\\l \\b <"), (1, 2, "assistant", None),
    (2, 0, None, "no role"), (2, 0, None, "no role"), (3, None, "assistant", "a\\"), (3, 5, "<|says|>", "é\U0001f600\n"),
]


def test_chats_come_back_whole(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("at", F.lit("clash"))
    found = {r.conv_id: r for r in queries.chat_texts(turns).collect()}
    for conv, row in found.items():
        own = [t for t in TURNS if t[0] == conv]
        said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert queries.chat_texts(turns.limit(0)).count() == 0


def test_attachments_become_placeholders(spark):
    """Parts made up for the test; two texts side by side must not form a control string."""
    parts = [("text", "see <", None, None), ("text", "|end|> ", None, None), ("image", None, "cat.png", 256), ("audio", None, "purr.wav", 40)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None), (1, 2, "user", [("document", None, "a.pdf", None)])],
                                  f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    row = chat_format.format_conversations(turns).first()
    assert row.formatted == ("<|turn|>user<|says|>see \\l|end|> <|image|><|audio|><|end|><|turn|>assistant<|says|><|end|>"
                             "<|turn|>user<|says|><|document|><|end|>")
    assert [tuple(a) for a in row.attachments] == [("image", "cat.png", 0, 256), ("audio", "purr.wav", 0, 40), ("document", "a.pdf", 2, 0)]
    assert row.expanded_tokens == 296


def test_formatting_rules_and_groups_run_no_python(spark, small_dir):
    plans = [queries.rule_ledger(spark, small_dir), queries.chat_texts(spark.read.parquet(f"{small_dir}/conversations.parquet"))]
    for df in plans:
        assert not re.search("Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString())


def test_documents_without_an_id_of_their_own_are_kept(spark):
    import corpus_pipeline

    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (9, c), (None, d), (3, None)]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (3, None)], key=str)


def test_pipeline_keeps_columns_and_good_documents(spark, small_dir, odd_texts):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    good = {r.doc_id for r in spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 1").collect()}
    odd = odd_texts.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit(None).cast("string")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        assert stage(spark, odd, small_dir).columns == odd.columns
        assert stage(spark, odd.limit(0), small_dir).count() == 0
    rules = {r.doc_id for r in corpus_pipeline.quality(spark, docs, small_dir).collect()}
    lost = [r for r in docs.where("length(text) > 500").collect() if r.doc_id in good and r.doc_id not in rules]
    assert not lost
    assert corpus_pipeline.run(spark, small_dir).columns == ["doc_id", "n_tokens", "token_ids"]
